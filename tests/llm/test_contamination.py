import random
import re

from streamfold.llm import contamination
from streamfold.llm.contamination import Phrases, merged_spans, remove_matches, with_matches, words_of

from .rows import PROSE, TEXTS, documents, empty

ITEMS = "item_id long, text string, spans string"


def by_definition(docs, items, window):
    words = lambda t: re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    out = []
    for doc in map(words, docs):
        hit, owners = set(), set()
        for item, text in items:
            own = words(text)
            for i in range(max(1, len(own) - window + 1) if own else 0):
                phrase = own[i : i + window]
                for at in range(len(doc) - len(phrase) + 1):
                    if doc[at : at + len(phrase)] == phrase:
                        hit |= set(range(at, at + len(phrase)))
                        owners.add(item)
        out.append((len(doc), len(hit), owners))
    return out


def test_index_finds_every_phrase():
    rng = random.Random(5)
    for _ in range(200):
        letters = "a b c D é x1".split()[: rng.randint(2, 6)]
        text = lambda most: rng.choice([" ", "-"]).join(rng.choices([*letters, "zz"], k=rng.randint(0, most)))
        docs = [text(40) for _ in range(rng.randint(1, 6))] + [None]
        items, window = [(i, text(9)) for i in range(rng.randint(0, 5))], rng.randint(1, 4)
        phrases, words = Phrases(items, window), [words_of(d) for d in docs]
        got = [
            (len(w), sum(b - a for a, b in merged_spans(spans)), set().union(*(phrases.owners[p] for p in phrase)))
            for w, (spans, phrase) in zip(words, phrases.find(words))
        ]
        assert got == by_definition(docs, items, window)


def test_passages_are_found_and_cut_out(spark, monkeypatch):
    passage = " ".join(PROSE.split()[10:30])
    items = spark.createDataFrame([(5, passage.upper(), ""), (5, passage, ""), (6, None, ""), (None, "one", ""), (7, "nothing like it", "")], ITEMS)
    for block in (contamination.BLOCK_BYTES, 60):  # one block of items, then several
        monkeypatch.setattr(contamination, "BLOCK_BYTES", block)
        rows = {r.doc_id: r.found for r in with_matches(documents(spark), items, "found", keep=["doc_id"]).collect()}
        assert rows[1]["items"] == rows[2]["items"] == [5] and rows[6]["items"] == [] and len(rows[6].spans) == 1
        clean = remove_matches(documents(spark), items)
        assert clean.schema == documents(spark).schema
        texts = [(r.doc_id, r.text) for r in clean.collect()]
        assert (1, PROSE.replace(passage.rstrip(".,"), "")) in texts and (6, "") in texts and (3, None) in texts
        assert len(texts) == len(TEXTS)
    assert remove_matches(documents(spark), items.limit(0)).count() == len(TEXTS)
    assert remove_matches(empty(spark), items).count() == 0
