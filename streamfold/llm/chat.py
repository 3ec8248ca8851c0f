"""Chat formatting: whole conversations as one token sequence with a loss mask.

A conversation is rendered once and encoded once.  The tokenizer reports where
each token lies in the rendered text; the tokens of the assistant's texts are
found by binary search in those sorted offsets, so the mask is exact however
the text is cut into tokens.

Template, per turn: ``<|im_start|>`` role ``<|im_sep|>`` text ``<|im_end|>``.
The three marks are special tokens, so no token ever crosses a turn's border.
A control string inside a role or text is escaped: ``<`` and ``|`` are never
left with nothing but backslashes between them without one more backslash.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

START, SEP, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
TURN = re.compile(re.escape(START) + "(.*?)" + re.escape(SEP) + "(.*?)" + re.escape(END), re.S)
TRAINED_ROLE = "assistant"

FIELDS = StructType(
    [
        StructField("formatted", StringType()),
        StructField("input_ids", ArrayType(IntegerType())),
        StructField("loss_tokens", ArrayType(ArrayType(IntegerType()))),
        StructField("loss_spans", ArrayType(ArrayType(LongType()))),
    ]
)


def escape(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def render(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The conversation's text, and where the trained texts lie in it, in order."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"{START}{escape(role)}{SEP}", escape(text)
        if role == TRAINED_ROLE and body:
            spans.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, END]
        at += len(head) + len(body) + len(END)
    return "".join(parts), spans


def parse(formatted: str) -> list[tuple[str, str]]:
    """The turns of a rendered conversation, as they were."""
    return [(unescape(role), unescape(text)) for role, text in TURN.findall(formatted)]


def masked_tokens(offsets: np.ndarray, spans: list[tuple[int, int]]) -> tuple[list, list]:
    """Token ranges [first, last) that overlap each span, and the characters those tokens cover."""
    if not spans:
        return [], []
    want = np.array(spans)
    first = np.searchsorted(offsets[:, 1], want[:, 0], side="right")
    last = np.searchsorted(offsets[:, 0], want[:, 1], side="left")
    covered = np.stack([offsets[first, 0], offsets[last - 1, 1]], axis=1)
    return np.stack([first, last], axis=1).tolist(), covered.tolist()


def load_tokenizer(tokenizer_file: str):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.add_special_tokens([START, SEP, END])
    return tokenizer


def format_conversations(turns: DataFrame, tokenizer_file: str) -> DataFrame:
    """One row per conversation: conv_id, formatted text, token ids and the loss mask.

    ``turns`` holds one row per turn (conv_id, turn, role, text).  Turns are
    ordered by ``turn``, nulls first, and equal ones by role and text; repeated
    rows are repeated turns.  A null role or text is an empty one.  Rows with a
    null conv_id form one conversation.  Other columns are ignored, and an
    empty table gives an empty table.

    ``loss_tokens`` are the token ranges that count for the loss, and
    ``loss_spans`` the characters of ``formatted`` that these tokens cover.  A
    conversation is one training sequence, so it is built in one task; only its
    own turns are held there.
    """
    grouped = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))
    schema = StructType([grouped.schema["conv_id"], *FIELDS])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        types = to_arrow_schema(FIELDS)
        tokenizer = load_tokenizer(tokenizer_file)
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                part = batch.slice(at, 200)
                rendered = [render([(t["role"] or "", t["text"] or "") for t in c]) for c in part.column(1).to_pylist()]
                encoded = tokenizer.encode_batch([text for text, _ in rendered], add_special_tokens=False)
                rows = [
                    (text, e.ids, *masked_tokens(np.array(e.offsets, dtype=np.int64).reshape(-1, 2), spans))
                    for (text, spans), e in zip(rendered, encoded)
                ]
                columns = [pa.array(c, f.type) for c, f in zip(zip(*rows), types)]
                yield pa.RecordBatch.from_arrays([part.column(0), *columns], names=schema.names)

    return grouped.mapInArrow(run, schema)


def read_back(formatted: DataFrame) -> DataFrame:
    """What the rendered conversations say, taken from the output alone.

    conv_id, the number of turns, a digest of all turns, the text under the loss
    mask as length and digest, and the length of the rendered text.
    """
    import hashlib

    schema = StructType(
        [formatted.schema["conv_id"], StructField("n_turns", LongType()), StructField("turns_sha256", StringType())]
        + [StructField("loss_chars", LongType()), StructField("loss_sha256", StringType())]
        + [StructField("formatted_chars", LongType()), StructField("n_tokens", LongType())]
    )

    def digest(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for conv_id, text, spans, n_tokens in zip(*(c.to_pylist() for c in batch.columns)):
                turns = parse(text)
                loss = "".join(unescape(text[a:b]) for a, b in spans)
                said = "".join(f"{role}\n{body}\n" for role, body in turns)
                rows.append((conv_id, len(turns), digest(said), len(loss), digest(loss), len(text), n_tokens))
            columns = zip(*rows) if rows else [[]] * len(schema)
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int64()))],
                names=schema.names,
            )

    columns = ["conv_id", "formatted", "loss_spans", F.size("input_ids").cast("long").alias("n_tokens")]
    return formatted.select(*columns).mapInArrow(run, schema)
