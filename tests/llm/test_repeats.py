import hashlib
import random

import numpy as np
from streamfold.llm import repeats
from streamfold.llm.repeats import remove_repeats

from .rows import TEXTS, documents, empty


def by_definition(docs, least=50):
    data = [(d, (t or "").encode()) for d, t in docs]
    first = {}
    for d, t in data:
        for i in range(len(t) - least + 1):
            first[t[i : i + least]] = min(first.get(t[i : i + least], d), d)
    out = []
    for d, t in data:
        gone = bytearray(len(t))
        for i in range(len(t) - least + 1):
            if first[t[i : i + least]] < d:
                gone[i : i + least] = b"\1" * least
        kept = bytes(c for c, g in zip(t, gone) if not g)
        runs = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((d, len(t), sum(gone), runs, hashlib.sha256(kept).hexdigest()))
    return sorted(out)


def made_up(rng, n):
    pool = ["".join(rng.choices("ab cdé", k=rng.randint(5, 150))) for _ in range(8)] + ["a" * 200, "ab" * 90]
    return [(i, "".join(rng.choice(pool)[rng.randint(0, 20) :] for _ in range(rng.randint(0, 5)))) for i in range(n)]


def test_removes_exactly_what_earlier_documents_have(spark, monkeypatch):
    # Small shares and buckets, so that matches have to meet across both.
    monkeypatch.setattr(repeats, "SHARE_BYTES", 1_000)
    monkeypatch.setattr(repeats, "BUCKET_BYTES", 3_000)
    docs = made_up(random.Random(6), 80)
    rows = remove_repeats(documents(spark, docs).repartition(4)).drop("text").collect()
    assert sorted(map(tuple, rows)) == by_definition(docs)


def test_smaller_owners_are_the_nearest_in_a_run():
    rng = np.random.default_rng(2)
    for top in (2, 5, 100):
        owners, run = rng.integers(0, top, 300), np.sort(rng.integers(0, 12, 300))
        want = [max((j for j in range(i) if run[j] == run[i] and owners[j] < owners[i]), default=-1) for i in range(300)]
        assert repeats.previous_smaller(owners, run).tolist() == want


def test_strings_with_one_digest_are_told_apart_by_their_bytes():
    data = np.frombuffer(b"aaaabbbbaaaacccc", np.uint8)
    same = np.full(4, 7, np.uint64)
    order, new = repeats.same_strings(same, same, np.full(4, 4), data, np.arange(0, 16, 4))
    strings = np.cumsum(new)[np.argsort(order)]
    assert all(strings[i] != strings[j] for i, j in ((0, 1), (0, 3), (1, 2), (1, 3), (2, 3)))


def test_odd_documents(spark):
    docs = [t for t in TEXTS if t[0] != 10] + [(11, "word " * 3_000), (12, "word " * 20)]
    rows = remove_repeats(documents(spark, [*docs, (None, TEXTS[0][1])])).collect()
    assert sorted(tuple(r)[:5] for r in rows if r.doc_id is not None) == by_definition(docs)
    assert [r.text for r in rows if r.doc_id is None] == [TEXTS[0][1]]
    assert remove_repeats(empty(spark)).count() == 0
