import hashlib
import zlib

import pytest
from streamfold.llm import manifest as M

NAMES = "doc_id long, source string, lang string, n_chars long, text string, tree string, digest int, path string"


def H(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return H(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def climb(nodes):
    """(root, proofs) of one tree, a level at a time."""
    proofs, under = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        for i in range(0, len(nodes), 2):
            for j in range(i, min(i + 2, len(nodes))):
                for x in under[j]:
                    proofs[x].append((nodes[i] if j > i else "", nodes[j + 1] if j == i and j + 1 < len(nodes) else ""))
        nodes = [H(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)]
        under = [sum(under[i : i + 2], []) for i in range(0, len(under), 2)]
    return nodes[0], proofs


def by_definition(rows):
    groups = {}
    for row in sorted(rows, key=lambda r: r[0]):
        groups.setdefault((row[2] is not None, (row[2] or "").encode()), []).append(row)
    names = sorted(groups)
    trees = [climb([leaf(r) for r in groups[n]]) for n in names]
    root, onward = climb([t[0] for t in trees])
    out = []
    for n, (subroot, proofs), rest in zip(names, trees, onward):
        for row, proof in zip(groups[n], proofs):
            path = proof + rest
            now = row
            if zlib.crc32(str(row[0]).encode()) % 7 == 0 and row[3] is not None:
                now = (*row[:3], row[3] + 1, row[4])
            folded = leaf(now)
            for before, after in path:
                folded = H(before, folded, after)
            out.append((row[0], leaf(row), subroot, root, H(*(a + b for a, b in path)), folded, folded == root))
    return sorted(out)


def written(spark, rows, folder):
    spark.createDataFrame([(*r, "x", 1, "y") for r in rows], NAMES).repartition(3).write.parquet(f"{folder}/documents.parquet")
    return str(folder)


# With narrow bands ancestors come from several joins, with a wide one from a single join.
@pytest.mark.parametrize("band", [2, 12])
def test_manifest_equals_one_built_level_by_level(spark, tmp_path, band):
    langs = [None, "de", "", "été", "en", "en", "en"]
    rows = [(i * 3 % 101, None if i % 5 == 0 else "web", langs[i % 7] if i else "lone", None if i % 11 == 0 else i, None if i % 13 == 0 else "é" * i) for i in range(75)]
    found = M.document_manifest(spark, written(spark, rows, tmp_path), band).collect()
    assert sorted(map(tuple, found)) == by_definition(rows)
    assert {r.verified for r in found} == {True, False}


def test_single_rows_and_empty_tables(spark, tmp_path):
    row = (8, None, None, None, "")
    found = M.document_manifest(spark, written(spark, [row], tmp_path / "one")).collect()
    assert [tuple(r) for r in found] == by_definition([row])
    assert found[0].leaf == found[0].subroot == found[0].root
    assert M.document_manifest(spark, written(spark, [], tmp_path / "none")).count() == 0


def test_repeated_rows_are_leaves_of_their_own(spark):
    docs = spark.createDataFrame([(1, "a")] * 3 + [(None, "b")], "doc_id long, lang string")
    rows = M.manifest(docs, ["doc_id", "lang"]).collect()
    assert len(rows) == 4 and len({r.root for r in rows}) == 1
    assert len({tuple(r.path) for r in rows if r.lang == "a"}) == 3
