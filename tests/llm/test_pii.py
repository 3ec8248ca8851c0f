import time
import random
import re

import pytest

from streamfold.llm.pii import all_spans, luhn, plain_spans, redact, redact_text

from .rows import TEXTS, documents, empty

# All identifiers here are made up for the tests.


def by_definition(text):
    digits = lambda s: re.sub("[^0-9]", "", s)
    found = lambda pattern, ok: [m.span() for m in re.finditer(pattern, text) if ok(m[0])]
    return {
        "email": found(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        "ip": found(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
        "card": found(r"[0-9]([ -]?[0-9])+", lambda s: 13 <= len(digits(s)) <= 19 and luhn(digits(s))),
        "phone": found(r"\+[0-9][ ().0-9-]+[0-9]", lambda s: 9 <= len(digits(s)) <= 15),
    }


@pytest.mark.parametrize("letters", ["a.b@1 -_", "+(5) -.12", "0123456789 -", "1.22.300@"])
def test_plain_spans_follow_their_definition(letters):
    rng = random.Random(letters)
    for _ in range(5_000):
        text = "".join(rng.choices(letters, k=rng.randint(0, 40)))
        assert plain_spans(text) == by_definition(text), text


@pytest.mark.parametrize(
    "text, hidden",
    [
        ("ask jane [dot] doe (at) example [dot] com today", "jane [dot] doe (at) example [dot] com"),
        ("ask bob at example dot org please", "bob at example dot org"),
        ("mail ｊohn＠ехample．com now", "ｊohn＠ехample．com"),
        ("jo​hn@exam​ple.com", "jo​hn@exam​ple.com"),
        ("call +1 four one five five five five zero one nine nine ok", "+1 four one five five five five zero one nine nine"),
        ("host 10 dot 0 dot 0 dot 1 is up", "10 dot 0 dot 0 dot 1"),
        ("host one nine two dot one six eight dot zero dot one is up", "one nine two dot one six eight dot zero dot one"),
        ("call plus one four one five 5550199 ok", "plus one four one five 5550199"),
        ("ask maria.del.carmen.de.la.cruz (at) example.com today", "maria.del.carmen.de.la.cruz (at) example.com"),
        ("write to jane.doe at example.com. Thanks", "jane.doe at example.com"),
        ("ask bob at example dot pl or so", "bob at example dot pl"),
    ],
)
def test_disguised_identifiers_map_back_to_the_source(text, hidden):
    plain, full = all_spans(text)
    assert hidden in [text[a:b] for spans in full.values() for a, b in spans]
    assert all(set(plain[k]) <= set(full[k]) for k in plain)


def test_an_address_that_is_disguised_in_part_goes_whole():
    assert redact_text("ask jane [dot] doe@example.com today") == "ask [EMAIL] today"


def test_prose_is_left_alone():
    for text in ("Read more at example.com today.", "Look at the dot in the map.", "Sold at 3.50 each."):
        assert redact_text(text) == text
    for text in ("Look at the dot on the map.", "Meet at noon. One two buckle my shoe.", "Élan vital, 3.14, 1999-2004"):
        assert redact_text(text) == text


def test_long_runs_take_linear_time():
    for text in ("a" * 200_000 + "@", "0" * 9_000 + ".1.1.1", "1" * 200_000, "1." * 100_000, "+" * 200_000, "@" * 200_000, "a dot " * 50_000 + "(at) a.b", "a at " * 50_000 + "b.c", "7" * 1_000_000):
        start = time.process_time()
        all_spans(text)
        assert time.process_time() - start < 5


def test_redact_keeps_rows_and_columns(spark):
    docs = documents(spark, [*TEXTS, (11, "a@b.org 10.0.0.1")])
    rows = redact(docs)
    assert rows.schema == docs.schema
    texts = [(r.doc_id, r.text) for r in rows.collect()]
    assert (11, "[EMAIL] [IP]") in texts and (3, None) in texts and len(texts) == len(TEXTS) + 1
    assert redact(empty(spark)).count() == 0
