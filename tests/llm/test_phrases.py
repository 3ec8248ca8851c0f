import random
import re
from collections import Counter

from streamfold.llm import phrases
from streamfold.llm.phrases import collocations

from .rows import TEXTS, documents, empty


def by_definition(docs, least, top=2_000):
    f, n = Counter(), Counter()
    for lang, text in docs:
        lang, text = lang or "und", "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\n-\r]", text):
            words = re.findall(r"[^ \t]+", piece)
            n[lang] += len(words)
            for i in range(len(words)):
                for k in range(1, 6):
                    if i + k <= len(words):
                        f[lang, tuple(words[i : i + k])] += 1
    found = {}
    for (lang, p), a in f.items():
        if a < least or len(p) < 2:
            continue
        cuts = [(1000 * a * n[lang] // (f[lang, p[:k]] * f[lang, p[k:]]), k) for k in range(1, len(p))]
        score, k = min(cuts)
        found[lang, p] = (a, f[lang, p[:k]], f[lang, p[k:]], n[lang], score)
    longer = [(lang, q, v[0]) for (lang, q), v in found.items()]

    def inside(lang, p, a):
        return any(of == lang and len(q) > len(p) and b >= a and any(q[i : i + len(p)] == p for i in range(len(q))) for of, q, b in longer)

    out = []
    for lang in n:
        rows = [(" ".join(p), *v) for (of, p), v in found.items() if of == lang and not inside(lang, p, v[0])]
        rows.sort(key=lambda r: (-r[5], -r[1], r[0].encode()))
        out += [(lang, i + 1, *r) for i, r in enumerate(rows[:top])]
    return sorted(out)


def made_up(rng, n):
    fixed = ["New York City", "in front of the old house", "by and large", "Été à Paris"]
    loose = ["a", "the", "of", "York", "by", "é", "漢字", "x\x01", " "]
    ends = [" ", " ", "  ", "\t", ". ", ", ", "\n", "?!", "\r\n", ";"]
    return [(rng.choice(["en", "de", None]), "".join(rng.choice(fixed + loose * 2) + rng.choice(ends) for _ in range(rng.randint(0, 60)))) for _ in range(n)]


def frame(spark, docs):
    return spark.createDataFrame([(i, lang, t, 1, "n") for i, (lang, t) in enumerate(docs)], "doc_id long, lang string, text string, n int, phrase string")


def test_phrases_equal_counts_of_every_phrase(spark):
    docs = made_up(random.Random(5), 400)
    rows = collocations(frame(spark, docs).repartition(5), least=12).collect()
    want = by_definition(docs, 12)
    assert len(want) > 50 and {len(r[2].split(" ")) for r in want} == {2, 3, 4, 5}
    assert sorted(map(tuple, rows)) == want
    rows = collocations(frame(spark, docs), least=12, top=7).collect()
    assert sorted(map(tuple, rows)) == by_definition(docs, 12, 7)


def test_odd_documents(spark):
    docs = documents(spark).selectExpr("*", "CAST(NULL AS string) AS lang")
    assert sorted(map(tuple, collocations(docs).collect())) == by_definition([(None, t) for _, t in TEXTS], 100)
    assert collocations(empty(spark).selectExpr("*", "'en' AS lang")).count() == 0


def test_scores_of_counts_beyond_64_bits(spark, monkeypatch):
    # Made-up counts: their products have more than 64 bits.
    counts = {"a": 7 * 10**13 + 1, "b": 3 * 10**13 + 9, "a b": 10**13 + 3}
    total = 9 * 10**16 + 7
    tables = (spark.createDataFrame([("en", p, n) for p, n in counts.items()], "lang string, phrase string, n long"),
              spark.createDataFrame([("en", total)], "lang string, total long"))
    monkeypatch.setattr(phrases, "phrase_counts", lambda docs, least: tables)
    score = 1000 * counts["a b"] * total // (counts["a"] * counts["b"])
    assert collocations(None).first().score == score
