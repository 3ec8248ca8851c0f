import hashlib
import random
from collections import defaultdict

import numpy as np
from streamfold.llm.lines import drop_shared_lines, keep_bitmaps, kept_mask, later_lines

from .rows import PROSE, TEXTS, documents, empty


def by_definition(docs):
    """(doc_id, lines, dropped, digest of the rest), from the rule itself."""
    has = defaultdict(set)
    for doc, text in docs:
        for line in (text or "").split("\n"):
            key = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in line.strip(" \t\n\v\f\r"))
            has[key].add(doc)
    out = []
    for doc, text in docs:
        lines = (text or "").split("\n")
        kept = []
        for line in lines:
            key = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in line.strip(" \t\n\v\f\r"))
            if len(key) < 20 or len(has[key]) < 3 or doc == max(has[key]):
                kept.append(line)
        out.append((doc, len(lines), len(lines) - len(kept), hashlib.sha256("\n".join(kept).encode()).hexdigest()))
    return sorted(out)


def made_up(rng, n):
    pool = [f"Line {i} of the usual notice, é" for i in range(12)] + ["short", "", "  LINE 3 of the usual notice, é\t", "\vnineteen characters\r", "twenty characters ok"]
    return [(i, "\n".join(rng.choices(pool, k=rng.randint(0, 6)))) for i in range(n)]


def test_drops_exactly_the_lines_that_a_later_document_has(spark):
    # One line stands in every document, so it fills several ranges of the sort.
    docs = [(i, t + "\nAll rights reserved by the publisher") for i, t in made_up(random.Random(3), 400)]
    rows = drop_shared_lines(documents(spark, docs).repartition(5)).collect()
    assert sorted(tuple(r)[:4] for r in rows) == by_definition(docs)


def test_odd_documents(spark):
    docs = [*TEXTS, (12, "\n".join([PROSE] * 3)), (13, PROSE + "\r\n" + PROSE)]
    rows = drop_shared_lines(documents(spark, [*docs, (None, PROSE)])).collect()
    assert sorted(tuple(r)[:4] for r in rows if r.doc_id is not None) == by_definition(docs)
    assert [(r.text, r.n_dropped) for r in rows if r.doc_id is None] == [(PROSE, 0)]
    assert drop_shared_lines(empty(spark)).count() == 0


def test_bitmaps_cover_only_documents_that_lose_lines(spark):
    line = "a line of more than twenty characters"
    docs = [(1, f"x\n{line}\ny"), (2, line), (3, f"{line}\n{line}"), (4, "other")]
    found = {r.doc_id: kept_mask(bytes(r.keep), 3).tolist() for r in keep_bitmaps(documents(spark, docs)).collect()}
    assert found == {1: [True, False, True], 2: [False, True, True]}


def test_any_cut_into_ranges_leaves_the_same_lines():
    rows = sorted(((k, 0, -doc, line) for k in range(4) for doc in range(k * 2 + 1) for line in range(doc % 3)), key=lambda r: r)
    rows = [(k, low, -doc, line) for k, low, doc, line in rows]
    docs = defaultdict(set)
    for k, _, doc, _ in rows:
        docs[k].add(doc)
    want = sorted((d, line, k) for k, _, d, line in rows if len(docs[k]) >= 3 and d < max(docs[k]))
    for cuts in ([], [3], [1, 2, 3, 4], list(range(len(rows)))):
        found, left_open = [], []
        for part in np.split(np.arange(len(rows)), cuts):
            mine = [rows[i] for i in part]
            for high, low, doc, line in later_lines(iter(mine), 3):
                (found if high is None else left_open).append((high, doc, line))
        seen = defaultdict(set)
        for k, doc, _ in left_open:
            seen[k].add(doc)
        found = [(d, line) for _, d, line in found] + [(d, line) for k, d, line in left_open if line is not None and len(seen[k]) >= 3 and d < max(seen[k])]
        assert sorted(found) == sorted((d, line) for d, line, _ in want)
