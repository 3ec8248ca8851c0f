import random
import string

from streamfold.llm.frames import unpack
from streamfold.llm.quality import keep_good, repeated_words, with_quality

from .rows import PROSE, TEXTS, documents, empty


def test_counts_and_verdicts(spark):
    noise = "".join(random.Random(1).choices(string.ascii_letters + string.digits + " ", k=20_000))
    docs = documents(spark, [*TEXTS, (11, noise), (12, f"{PROSE}\n# a | b\n\n# a | b\nend")])
    rows = {r.doc_id: r for r in unpack(with_quality(docs, "verdict", keep=["doc_id"]), "verdict", "doc_id").collect()}
    assert rows[1].kept and rows[8].kept and not rows[1].base_failed
    assert (rows[3].n_words, rows[4].n_words, rows[5].n_words, rows[6].n_words) == (0, 0, 0, 1)
    assert not any(rows[i].kept for i in (3, 4, 5, 6, 7, 10))
    assert rows[7].n_repeat_words == rows[7].n_words == 1200
    assert not rows[11].base_failed and not rows[11].kept  # only compression shows that this is noise
    assert (rows[12].n_symbols, rows[12].n_dup_lines) == (4, 1)
    assert rows[1].word_chars == len(PROSE.replace(" ", ""))


def test_short_noise_is_dropped_and_short_prose_kept(spark):
    rng = random.Random(5)
    # Made-up noise of 50 random words or more.
    word = lambda size: "".join(rng.choices(string.ascii_letters + string.digits, k=size))
    noise = [(size, " ".join(word(size // 55) for _ in range(54))) for size in (300, 1_000, 2_000)]
    kept = keep_good(documents(spark, [*noise, (1, " ".join(PROSE.split()[:55])), (2, PROSE)]))
    assert sorted(r.doc_id for r in kept.collect()) == [1, 2]


def test_repeated_words_counts_first_occurrences_too():
    assert repeated_words(b"a b c x a b c".split()) == 6
    assert repeated_words(b"a a a a".split()) == 4
    assert repeated_words(b"a b".split()) == 0


def test_filter_keeps_columns(spark):
    docs = documents(spark)
    kept = keep_good(docs)
    assert kept.schema == docs.schema
    assert sorted(r.doc_id for r in kept.collect()) == [1, 2, 8]
    assert keep_good(empty(spark)).count() == 0
