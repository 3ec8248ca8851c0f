import itertools
import random

import numpy as np
import xxhash

from streamfold.llm.graph import components
from streamfold.llm.simhash import close_links, fingerprint, keep_first, near_duplicates, roots, trie_links

from .rows import TEXTS, documents, empty


def close_groups(prints, bits=3):
    x = np.array(prints, dtype=np.uint64)
    a, b = np.nonzero(np.triu(np.bitwise_count(x[:, None] ^ x[None, :]) <= bits, 1))
    return roots(len(x), a, b)


def crowd(rng, n, centres=5, flips=5):
    base = [rng.getrandbits(63) for _ in range(centres)]
    out = set()
    while len(out) < n:
        x = rng.choice(base)
        for _ in range(rng.randint(0, flips)):
            x ^= 1 << rng.randrange(63)
        out.add(x)
    return sorted(out)


def test_fingerprint_is_the_majority_of_each_bit():
    words = "The quick Brown fox jumps over a lazy dog".lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]), 42) for i in range(len(words) - 2)]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert fingerprint("The  quick Brown\nfox jumps over a lazy dog ") % 2**64 == want
    assert fingerprint("Hi there") % 2**64 == xxhash.xxh64_intdigest("hi there", 42)
    assert fingerprint(None) == fingerprint(" ") == 0


def test_trie_join_finds_what_all_pairs_find():
    rng = random.Random(3)
    for _ in range(60):
        prints = crowd(rng, rng.randint(1, 60))
        got = trie_links(np.zeros(len(prints), int), np.array(prints, dtype=np.uint64))
        assert (got == close_groups(prints)).all()


def test_crowded_subtries_are_cut_again_without_loss(spark):
    prints = crowd(random.Random(4), 600, 8, 6)
    links = close_links(spark.createDataFrame([(p, i) for i, p in enumerate(prints)], "fingerprint long, node long"), limit=40)
    found = {r.node: r.component for r in components(links).collect()}
    assert [found.get(i, i) for i in range(len(prints))] == close_groups(prints).tolist()


def test_components_of_long_chains(spark):
    edges = [(i, i + 1) for i in range(0, 40)] + [(100, 90), (90, 95), (7, 7), (None, 3)]
    found = {r.node: r.component for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(41)}, 90: 90, 95: 90, 100: 90}


def test_groups_of_odd_documents(spark):
    rows = near_duplicates(documents(spark)).collect()
    assert len(rows) == len(TEXTS)
    group = {r.doc_id: r.component_id for r in rows}
    assert group[8] == group[1] == 1 and group[3] == group[4] == group[5] == 3 and group[6] == 6
    prints = {r.doc_id: r.fingerprint % 2**64 for r in rows}
    for a, b in itertools.combinations(prints, 2):
        if (prints[a] ^ prints[b]).bit_count() <= 3:
            assert group[a] == group[b]
    kept = keep_first(documents(spark))
    assert kept.schema == documents(spark).schema
    assert {r.doc_id for r in kept.collect()} == set(group.values())
    assert near_duplicates(empty(spark)).count() == 0
