import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from streamfold.llm.likelihood import WindowNetwork, scored, text_blocks, train, vocabulary, windows, with_likelihood, with_paths

from .rows import TEXTS, documents, empty


def sentences(rng, n):
    """Made-up sentences with a fixed order of word kinds."""
    kinds = ["the a one this".split(), "old red big wet".split(), "dog cat cow hen".split(), "saw bit hid ate".split()]
    return [" ".join(rng.choice(kinds[i % 4]) for i in range(rng.randint(20, 60))) for _ in range(n)]


def scores(spark, corpus, texts):
    """Log-likelihoods of texts under a model of another corpus."""
    known = vocabulary(blocks := text_blocks(documents(spark, list(enumerate(corpus))), []))
    weights = train(with_paths(blocks, known), known.width)
    docs = documents(spark, list(enumerate(texts))).select("doc_id", "text")
    rows = scored(with_paths(text_blocks(docs, ["doc_id"]), known), docs.select("doc_id").schema, known.width, weights, "score")
    return [r.score.log_likelihood for r in sorted(rows.collect())]


def test_held_out_text_beats_the_same_words_in_disorder(spark):
    rng = random.Random(8)
    held_out = sentences(rng, 40)
    mixed = [" ".join(rng.sample(t.split(), len(t.split()))) for t in held_out]
    found = scores(spark, sentences(rng, 1_500), held_out + mixed)
    assert np.mean([a > b for a, b in zip(found[:40], found[40:])]) > 0.9


def test_words_of_like_frequency_are_told_apart_by_their_neighbours(spark):
    rng = random.Random(3)
    # Made-up words of two kinds that take turns, all about equally frequent.
    turns = lambda order: " ".join(f"{order[i % len(order)]}{rng.randrange(150)}" for i in range(60))
    found = scores(spark, [turns("ab") for _ in range(3_000)], [turns("ab") for _ in range(40)] + [turns("aabb") for _ in range(40)])
    assert np.mean([a > b for a, b in zip(found[:40], found[40:])]) > 0.9


def test_rare_words_do_not_share_the_count_of_a_common_one(spark):
    # A made-up word whose short hash is that of "river".
    twin = next(w for i in range(10**7) if (zlib.crc32((w := f"x{i}").encode()) - zlib.crc32(b"river")) % (1 << 16) == 0)
    counts = {r.word: r.n for r in vocabulary(text_blocks(documents(spark, [(1, "river " * 500 + twin)]), [])).words.collect()}
    assert counts == {"river": 500, twin: 1}


def test_gradient_follows_the_loss():
    rng = np.random.default_rng(1)
    model = WindowNetwork(3)
    around, target = windows(pa.array([rng.integers(0, 8, 200)], pa.list_(pa.int32())), model.edge)
    loss = lambda: -model.log_probability(around, target).mean()
    before = loss()
    for _ in range(20):
        model.step(around, target, 0.5)
    assert loss() < before


def test_odd_documents(spark):
    rows = with_likelihood(documents(spark), "score", keep=["doc_id"]).collect()
    assert len(rows) == len(TEXTS)
    by_id = {r.doc_id: r.score for r in rows}
    assert all((by_id[i].n_words, by_id[i].log_likelihood, by_id[i].per_word) == (0, 0.0, None) for i in (3, 4, 5))
    assert by_id[1].log_likelihood == pytest.approx(by_id[8].log_likelihood) and by_id[1].log_likelihood < 0
    assert with_likelihood(empty(spark), "score").count() == 0
