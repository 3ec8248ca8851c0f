"""Personal data in texts, also where it is disguised.

Plain identifiers are found in the text as it stands.  Disguised ones are found
in a normalised copy: look-alike characters, spelled digits and written-out
"at" and "dot" are rewritten by a chain of transducers.  Each transducer keeps
a record of what it replaced, so a span found in the copy is mapped back to the
characters of the source.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, LongType, StringType, StructField, StructType

from streamfold.llm.domains import TOP_LEVEL_DOMAINS
from streamfold.llm.frames import annotate, free_name, unpack

KINDS = ("email", "ip", "card", "phone")
LOCAL_PART_BACKWARDS = re.compile(r"[A-Za-z0-9._%+-]+")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
NUMBER_CHAIN = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++)++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

DIGIT_WORDS = dict(zip("zero one two three four five six seven eight nine".split(), "0123456789"))
ANY_DIGIT_WORD = "(?:" + "|".join(DIGIT_WORDS) + ")"
# At least three spelled digits in a row; single ones are ordinary prose.  A number may begin with "plus" and hold "dot".
SPELLED = re.compile(
    rf"(?<![a-z])(?:plus[ -]{{1,2}})?{ANY_DIGIT_WORD}(?:(?:[ -]{{1,2}}| dot ){ANY_DIGIT_WORD}){{2,}}(?![a-z])"
)
SPELLED_SIGNS = DIGIT_WORDS | {"plus": "+", "dot": "."}
SPELLED_SIGN = re.compile("|".join(SPELLED_SIGNS))
# "name (at) host [dot] org", "name at host dot org", "name at host.org": an "at" counts only before a dot of any form.
OPEN, CLOSE = r"[ ]?[(\[{<][ ]?", r"[ ]?[)\]}>][ ]?"
AT = rf"(?:{OPEN}at{CLOSE}|[ ]at[ ])"
DOT = rf"(?:{OPEN}(?:dot|\.){CLOSE}|[ ]dot[ ])"
DOT_BACKWARDS = r"(?:[ ]?[)\]}>][ ]?(?:tod|\.)[ ]?[(\[{<][ ]?|[ ]tod[ ])"
ANY_AT = re.compile(rf"{AT}|@")
WRITTEN_LOCAL_BACKWARDS = re.compile(rf"[a-z0-9_%+-]++(?:(?:\.|{DOT_BACKWARDS})[a-z0-9_%+-]++)*+")
WRITTEN_DOMAIN = re.compile(rf"[a-z0-9-]++(?:(?:\.|{DOT})[a-z0-9-]++)++")
BRACKETED = re.compile(rf"{OPEN}(?:at|dot|\.){CLOSE}")
DOTTED_NUMBER = re.compile(rf"(?<![0-9.])[0-9]{{1,3}}(?:(?:\.|{DOT})[0-9]{{1,3}}){{3}}(?![0-9.])")
JOINT = re.compile(rf"({DOT})|({AT})")
ANY_DOT = re.compile(rf"\.|{DOT}")
DISGUISED_JOINT = re.compile(r"[(\[{<] ?(?:at|dot|\.) ?[)\]}>]| dot | at [a-z0-9-]++\.[a-z0-9]")
# Bare words also occur in prose ("look at the dot in", "more at example.com").  There the address must end in a
# top-level domain, and the word before "at" must not be one that usually stands before a place.
BEFORE_PLACES = set(
    """a all also and are arrive arrived article articles available away be been blog book booked buy bought call check
    click code contact details directly docs documentation download downloaded downloads example examples find first for
    found free from get go good guide had has hosted help her here him homepage i in information is it items join just
    laugh learn listed live located look looked looking me meet meeting met more music news not now off on online only
    or order ordered our out page pages photos post posted posts price prices prose published purchase read recipes
    register registered released review reviews sale see seen shop sign site sold songs source staff stare start
    stay stayed stop stopped store story streaming team text that the them then there these they this those tickets time
    today together up us version video videos view visit visited was watch we website were work worked working works
    yesterday you""".split()
)
ARTICLES = {"a", "an", "the", "this", "that", "each", "every"}

# Characters that look like another: full-width forms, Cyrillic and Greek letters.
LOOK_ALIKES = {0xFF01 + i: chr(0x21 + i) for i in range(94)} | {
    ord(a): b
    for a, b in zip("АВЕКМНОРСТУХаеорсухіјѕԁԛԝ" "ΑΒΕΖΗΙΚΜΝΟΡΤΥΧονι", "ABEKMHOPCTYXaeopcyxijsdqw" "ABEZHIKMNOPTYXovi")
}
LOOK_ALIKE = re.compile("[" + re.escape("".join(map(chr, LOOK_ALIKES))) + "\u200b-\u200d\u2060\ufeff]")
INVISIBLE = re.compile("[\u200b-\u200d\u2060\ufeff]+")

FIELDS = StructType(
    [StructField(f"n_{k}", LongType()) for k in KINDS]
    + [StructField("base_sha256", StringType()), StructField("spans", StringType())]
)


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def emails(text: str) -> list[tuple[int, int]]:
    """Addresses, found from each @ outwards so that long runs of letters cost nothing."""
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        local = LOCAL_PART_BACKWARDS.match(text[free:at][::-1])
        domain = local and DOMAIN.match(text, at + 1)
        if domain:
            found.append((at - local.end(), domain.end()))
        free = domain.end() if domain else at + 1
        at = text.find("@", free)
    return found


def ips(text: str) -> list[tuple[int, int]]:
    found = []
    for chain in NUMBER_CHAIN.finditer(text):
        parts, at = chain[0].split("."), chain.start()
        for i in range(0, len(parts) - 3, 4):
            end = at + sum(map(len, parts[i : i + 4])) + 3
            if all(len(p) <= 3 and int(p or 0) <= 255 for p in (p.lstrip("0") for p in parts[i : i + 4])):
                found.append((at, end))
            at = end + 1
    return found


def digits_between(pattern: re.Pattern, text: str, least: int, most: int) -> list[tuple[int, int, str]]:
    found = []
    for m in pattern.finditer(text):
        digits = re.sub("[^0-9]", "", m[0])
        if least <= len(digits) <= most:
            found.append((*m.span(), digits))
    return found


def plain_spans(text: str) -> dict[str, list[tuple[int, int]]]:
    """Identifiers in the text as it stands: sorted spans that do not overlap within a kind."""
    return {
        "email": emails(text) if "@" in text else [],
        "ip": ips(text),
        "card": [(a, b) for a, b, d in digits_between(CARD, text, 13, 19) if luhn(d)],
        "phone": [(a, b) for a, b, _ in digits_between(PHONE, text, 9, 15)] if "+" in text else [],
    }


class Rewritten:
    """A text and, for each piece that was replaced, where it came from."""

    def __init__(self, text: str):
        self.text, self.steps = text, []

    def apply(self, edits: list[tuple[int, int, str]]) -> None:
        """Replace sorted, disjoint pieces (start, end, by) of the current text."""
        if not edits:
            return
        out, new_at, old_at, starts, olds = [], 0, 0, [0], [(0, 0, True)]
        for start, end, by in edits:
            out += [self.text[old_at:start], by]
            new_at += start - old_at
            starts += [new_at, new_at + len(by)]
            olds += [(start, end, False), (end, end, True)]
            new_at, old_at = new_at + len(by), end
        out.append(self.text[old_at:])
        self.text = "".join(out)
        self.steps.append((starts, olds))

    def source(self, start: int, end: int) -> tuple[int, int]:
        """The source characters that a span of the current text stands for."""
        for starts, olds in reversed(self.steps):
            i, j = bisect_right(starts, start) - 1, bisect_right(starts, end - 1) - 1
            first, last = olds[i], olds[j]
            start, end = (
                first[0] + (start - starts[i] if first[2] else 0),
                last[0] + end - starts[j] if last[2] else last[1],
            )
        return start, end


def look_alikes(r: Rewritten) -> None:
    """Plain letters for look-alikes; characters without width go."""
    r.text = r.text.translate(LOOK_ALIKES)  # one for one, so no offset moves
    r.apply([(*m.span(), "") for m in INVISIBLE.finditer(r.text)])


def spelled_digits(r: Rewritten) -> None:
    """Figures for three or more spelled digits in a row, closed up, and signs for "plus" and "dot" among them."""
    edits = []
    for run in SPELLED.finditer(r.text.lower() if r.text.isascii() else lower_ascii(r.text)):
        words = [*SPELLED_SIGN.finditer(run[0])]
        ends = [*(w.start() for w in words[1:]), len(run[0])]
        edits += [(run.start() + w.start(), run.start() + e, SPELLED_SIGNS[w[0]]) for w, e in zip(words, ends)]
    r.apply(edits)


def known_end(domain: str) -> int:
    """Where a domain's last label that is a top-level domain ends; 0 if none is, or if the domain begins like prose."""
    labels, ends = ANY_DOT.split(domain), [*(m.start() for m in ANY_DOT.finditer(domain)), len(domain)]
    if labels[0] in ARTICLES and " dot " in domain:
        return 0
    return max((end for label, end in zip(labels[1:], ends[1:]) if label in TOP_LEVEL_DOMAINS), default=0)


def written_addresses(text: str) -> Iterator[tuple[int, int]]:
    """Addresses in lower case with written-out or real signs, found from each "at" outwards like plain ones."""
    backwards, free = text[::-1], 0
    for at in ANY_AT.finditer(text):
        if at.start() < free:
            continue
        local = WRITTEN_LOCAL_BACKWARDS.match(backwards, len(text) - at.start(), len(text) - free)
        domain = local and WRITTEN_DOMAIN.match(text, at.end())
        if not domain:
            continue
        start, end = at.start() - len(local[0]), domain.end()
        if " " in BRACKETED.sub("", text[start:end]):
            end = at.end() + known_end(domain[0])
            if end == at.end() or at[0] == " at " and local[0][::-1] in BEFORE_PLACES:
                continue
        yield start, end
        free = end


def at_and_dot(r: Rewritten) -> None:
    """Real signs for the written-out ones inside something shaped like an address."""
    for shape in (written_addresses, lambda text: (m.span() for m in DOTTED_NUMBER.finditer(text))):
        edits, text = [], lower_ascii(r.text)
        for start, end in shape(text):
            for joint in JOINT.finditer(text, start, end):
                edits.append((*joint.span(), "." if joint[1] else "@"))
        r.apply(edits)


ASCII_LOWER = {ord("A") + i: chr(ord("a") + i) for i in range(26)}


def lower_ascii(text: str) -> str:
    """Lower-case A to Z only, which never changes the length of a text."""
    return text.translate(ASCII_LOWER)


def disguised_spans(text: str, plain: dict[str, list[tuple[int, int]]]) -> dict[str, list[tuple[int, int]]]:
    """Further identifiers that show only once disguises are undone, as spans of the source."""
    low = text.lower()
    tricks = [
        (look_alikes, not text.isascii() and LOOK_ALIKE.search(text)),
        (spelled_digits, sum(w in low for w in DIGIT_WORDS) > 1 or not text.isascii()),
        (at_and_dot, DISGUISED_JOINT.search(low)),
    ]
    if not tricks[0][1] and not (tricks[1][1] and SPELLED.search(low)) and not tricks[2][1]:
        return {}
    r = Rewritten(text)
    for rewrite, _ in tricks:
        rewrite(r)
    if r.text == text:
        return {}
    more = {}
    for kind, spans in plain_spans(r.text).items():
        mapped = [r.source(*s) for s in spans]
        more[kind] = [s for s in mapped if not covered(plain[kind], s)]
    return more


def covered(spans: list[tuple[int, int]], span: tuple[int, int]) -> bool:
    """Whether a span lies within one of the sorted, disjoint spans."""
    i = bisect_left(spans, (span[0] + 1,)) - 1
    return i >= 0 and spans[i][1] >= span[1]


def listed(spans: dict[str, list[tuple[int, int]]]) -> str:
    return ",".join(f"{k}:{a}:{b}" for k in KINDS for a, b in sorted(spans.get(k, [])))


def all_spans(text: str) -> tuple[dict, dict]:
    plain = plain_spans(text)
    more = disguised_spans(text, plain)
    return plain, {k: sorted(plain[k] + more.get(k, [])) for k in KINDS}


def with_personal_data(docs: DataFrame, into: str, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Find personal data in each whole text; the result is a struct column ``into``.

    It holds the number of plain identifiers of each kind, a digest of their
    spans, and all spans, disguised ones included, as kind:start:end in code
    points with the end exclusive.  Null and empty texts have none.  Repeated
    rows are treated alike, other columns are untouched, and an empty table
    gives an empty table.
    """

    def measure(texts: list) -> list[tuple]:
        rows = []
        for text in texts:
            plain, full = all_spans(text or "")
            digest = hashlib.sha256(listed(plain).encode()).hexdigest()
            rows.append((*(len(plain[k]) for k in KINDS), digest, listed(full)))
        return rows

    return annotate(docs, measure, FIELDS, into, text, keep)


def redact_text(text: str) -> str:
    """The text with identifiers replaced by their kind in brackets; overlapping ones go as one, named by the first."""
    spans = sorted((a, b, k) for k, found in all_spans(text)[1].items() for a, b in found)
    out, at = [], 0
    for a, b, kind in spans:
        if a >= at:
            out += [text[at:a], f"[{kind.upper()}]"]
        at = max(at, b)
    return "".join([*out, text[at:]])


def redact(docs: DataFrame, text: str = "text") -> DataFrame:
    """The same rows and columns with personal data in ``text`` replaced; null texts stay null."""
    new = free_name(docs, "redacted")
    fields = StructType([StructField("text", StringType())])

    def measure(texts: list) -> list[tuple]:
        return [(None if t is None else redact_text(t),) for t in texts]

    return annotate(docs, measure, fields, new, text).withColumn(text, F.col(f"{new}.text")).drop(new)


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, digest and spans of the personal data in each document."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return unpack(with_personal_data(docs, "found", keep=["doc_id"]), "found", "doc_id")
