"""Record contracts: decode, validate and encode JSON payloads as Columns.

Payloads are parsed once into a VARIANT (``try_parse_json``), which keeps the
JSON type of every field: a quoted number stays a STRING, ``null`` is VOID and
an absent field is SQL NULL.  Each check below is a Column expression, so
validation and decoding run inside whole-stage code generation with no Python.

A contract lists wire field names (exact case) with their JSON kind.  The
first failing check names the reason, in this order: ``null_value``,
``malformed_json`` (not a JSON object), ``missing_field`` (a required field
absent or null), ``wrong_type`` (a present field of the wrong JSON kind) and,
for strict contracts, ``unknown_field``.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# JSON kinds as ``schema_of_variant`` reports them.
_INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")
_NUMBER_TYPES = _INTEGER_TYPES + ("DOUBLE", "FLOAT")

REASONS = ("null_value", "malformed_json", "missing_field", "wrong_type", "unknown_field")


@dataclass(frozen=True)
class Field:
    name: str  # wire name, exact case
    kind: str  # 'string' | 'number' | 'integer' | 'boolean'
    required: bool = True


@dataclass(frozen=True)
class Contract:
    fields: tuple[Field, ...]
    strict: bool  # reject fields the contract does not name

    @property
    def names(self) -> list[str]:
        return [f.name for f in self.fields]


ORDER = Contract(
    (
        Field("orderId", "string"),
        Field("customerId", "string"),
        Field("productId", "string"),
        Field("amount", "number"),
        Field("timestamp", "number"),
    ),
    strict=True,
)

CUSTOMER = Contract(
    (Field("customerId", "string"), Field("tier", "string"), Field("timestamp", "number")),
    strict=True,
)

POST = Contract(
    (
        Field("Id", "integer"),
        Field("Text", "string"),
        Field("Lang", "string"),
        Field("Retweet", "boolean", required=False),
        Field("CreatedAt", "integer", required=False),
    ),
    strict=False,
)


def parse(value: Column) -> Column:
    """JSON text to VARIANT; null for null, cut-off or otherwise invalid text."""
    return F.try_parse_json(value)


def _path(name: str) -> str:
    return "$." + name


def field_kind(v: Column, name: str) -> Column:
    """JSON kind of a top-level field: 'STRING', 'BIGINT', 'VOID' (null) ... or NULL when absent."""
    return F.schema_of_variant(F.try_variant_get(v, _path(name), "variant"))


def _kind_ok(kind: str, t: Column) -> Column:
    if kind == "string":
        return t == "STRING"
    if kind == "boolean":
        return t == "BOOLEAN"
    if kind == "integer":
        return t.isin(*_INTEGER_TYPES)
    if kind == "number":
        return t.isin(*_NUMBER_TYPES) | t.startswith("DECIMAL")
    raise ValueError(f"unknown field kind {kind!r}")


def _any(cols: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, cols) if cols else F.lit(False)


def unknown_fields(v: Column, contract: Contract) -> Column:
    """True when the object has a field the contract does not name."""
    keys = F.map_keys(F.try_variant_get(v, "$", "map<string,variant>"))
    return F.size(F.array_except(keys, F.array(*[F.lit(n) for n in contract.names]))) > 0


def reason_from(value: Column, v: Column, contract: Contract, kinds: dict[str, Column], unknown: Column | None) -> Column:
    """The first contract violation from precomputed JSON kinds of the fields."""
    missing = [(kinds[f.name].isNull() | (kinds[f.name] == "VOID")) for f in contract.fields if f.required]
    wrong = [
        (kinds[f.name].isNotNull() & (kinds[f.name] != "VOID") & ~_kind_ok(f.kind, kinds[f.name]))
        for f in contract.fields
    ]
    out = (
        F.when(value.isNull(), F.lit("null_value"))
        .when(v.isNull() | ~F.schema_of_variant(v).startswith("OBJECT"), F.lit("malformed_json"))
        .when(_any(missing), F.lit("missing_field"))
        .when(_any(wrong), F.lit("wrong_type"))
    )
    if contract.strict and unknown is not None:
        out = out.when(unknown, F.lit("unknown_field"))
    return out


def reason(value: Column, contract: Contract, v: Column | None = None) -> Column:
    """The first contract violation of a payload, or NULL when it is valid."""
    v = parse(value) if v is None else v
    kinds = {f.name: field_kind(v, f.name) for f in contract.fields}
    return reason_from(value, v, contract, kinds, unknown_fields(v, contract) if contract.strict else None)


def is_whole(v: Column, contract: Contract) -> Column:
    """Whether a payload has exactly the fields of a strict contract without optional ones, each of its kind.

    The schema of a variant lists its fields by name, and quotes names that are not
    plain words, so one comparison tells the same as the checks of ``reason``.
    """
    kinds = {"string": "STRING", "boolean": "BOOLEAN", "integer": f"({'|'.join(_INTEGER_TYPES)})",
             "number": rf"({'|'.join(_NUMBER_TYPES)}|DECIMAL\([0-9]+,[0-9]+\))"}
    fields = ", ".join(f"{f.name}: {kinds[f.kind]}" for f in sorted(contract.fields, key=lambda f: f.name))
    return F.schema_of_variant(v).rlike(f"^OBJECT<{fields}>\\z")


# A JSON string without escapes, and a number without sign or exponent that a decimal holds in full.
_PLAIN_KINDS = {"string": r'"[^"\\\x00-\x1F]*+"', "number": r"(?:0|[1-9][0-9]{0,17}+)(?:\.[0-9]{1,18}+)?+"}


def is_plain(value: Column, contract: Contract) -> Column:
    """Whether a payload is valid and so plainly written that its fields can be cut out of the text.

    Such a text is an object without spaces between its parts.  It has as many plain
    strings and numbers as a strict contract without optional fields, in any order,
    and each of the contract's names.
    Most payloads are, and are read several times faster than by parsing them.
    """
    field = "|".join(f'"{f.name}":{_PLAIN_KINDS[f.kind]}' for f in contract.fields)
    shape = value.rlike(rf"^\{{(?:{field})(?:,(?:{field})){{{len(contract.fields) - 1}}}\}}\z")
    return reduce(lambda a, b: a & b, [value.contains(f'"{f.name}":') for f in contract.fields], shape)


def _cut(value: Column, name: str, spark_type: str) -> Column:
    """A field of a plain payload."""
    if spark_type == "string":
        return F.substring_index(F.substring_index(value, f'"{name}":"', -1), '"', 1)
    rest = F.substring_index(value, f'"{name}":', -1)
    return F.substring_index(F.substring_index(rest, ",", 1), "}", 1).try_cast(spark_type)


def epoch_seconds_to_timestamp(x: Column) -> Column:
    """Decimal epoch seconds (nine places) floored to a microsecond timestamp."""
    return F.timestamp_micros(F.floor(x * F.lit(1000000)).cast("bigint"))


def timestamp_to_epoch_seconds(ts: Column) -> Column:
    """A timestamp as decimal epoch seconds with nine places (exact)."""
    return (F.unix_micros(ts).cast("decimal(21,0)") / F.lit(1000000)).cast("decimal(21,9)")


def _get(v: Column, name: str, spark_type: str) -> Column:
    return F.try_variant_get(v, _path(name), spark_type)


def checked(value: Column, contract: Contract, columns=None) -> Column:
    """One struct per payload: ``reason`` (NULL when valid) and the decoded
    columns of ``columns(v)``.

    The payload is parsed once and bound to a lambda variable, so the many
    checks and field reads share one parse even after the optimizer moves the
    validity filter below the projection.
    """
    def build(v: Column) -> Column:
        fields = columns(v) if columns else []
        return F.struct(reason(value, contract, v).alias("reason"), *fields)

    return F.transform(F.array(F.try_parse_json(value)), build)[0]


def order_columns(v: Column, get: Callable[[Column, str, str], Column] = _get) -> list[Column]:
    return [
        get(v, "orderId", "string").alias("order_id"),
        get(v, "customerId", "string").alias("customer_id"),
        get(v, "productId", "string").alias("product_id"),
        get(v, "amount", "double").alias("amount"),
        epoch_seconds_to_timestamp(get(v, "timestamp", "decimal(38,9)")).alias("timestamp"),
    ]


def customer_columns(v: Column, get: Callable[[Column, str, str], Column] = _get) -> list[Column]:
    return [
        get(v, "customerId", "string").alias("customer_id"),
        get(v, "tier", "string").alias("tier"),
        epoch_seconds_to_timestamp(get(v, "timestamp", "decimal(38,9)")).alias("timestamp"),
    ]


def post_columns(v: Column) -> list[Column]:
    created = F.coalesce(_get(v, "CreatedAt", "bigint"), F.lit(0).cast("bigint"))
    return [
        created.alias("created_at"),
        F.timestamp_millis(created).alias("created_time"),
        _get(v, "Id", "bigint").alias("id"),
        _get(v, "Lang", "string").alias("lang"),
        F.coalesce(_get(v, "Retweet", "boolean"), F.lit(False)).alias("retweet"),
        _get(v, "Text", "string").alias("text"),
    ]


# Output names of the column builders above, in their order.
COLUMN_NAMES = {
    "order_columns": ["order_id", "customer_id", "product_id", "amount", "timestamp"],
    "customer_columns": ["customer_id", "tier", "timestamp"],
    "post_columns": ["created_at", "created_time", "id", "lang", "retweet", "text"],
}


def _kept(log: DataFrame, contract: Contract, columns, valid: bool, carry: list[Column]) -> DataFrame:
    """``carry`` columns plus the checked fields (reason and decoded
    columns), for the valid or for the invalid rows.

    The payload is parsed once into a column, the JSON kind of each field is
    computed once into its own column, and the reason and field reads refer
    to those columns (each step is generated code).  Rows are then kept by a
    generator (``explode`` of an array that is null for unwanted rows) rather
    than a Filter, which the optimizer would push below an earlier
    repartition and evaluate with its own copy of the checks.  Valid rows of a
    strict contract need no reason, so one comparison replaces the checks, and
    only those that are not plain text are parsed.
    """
    v, text = F.col("_v"), F.col("_value")
    if valid and contract.strict and all(f.required for f in contract.fields):
        told = log.select(*carry, F.col("value").alias("_value"), F.coalesce(is_plain(F.col("value"), contract), F.lit(False)).alias("_plain"))
        names = [c for c in told.columns if c not in ("_value", "_plain")]
        parsed = told.select("*", F.when(~F.col("_plain"), F.try_parse_json(text)).alias("_v"))
        fields = F.when(F.col("_plain"), F.array(F.struct(*columns(text, _cut)))).when(is_whole(v, contract), F.array(F.struct(*columns(v))))
        return parsed.select(*names, F.explode(fields).alias("_k")).select(*names, "_k.*")
    parsed = log.select(*carry, F.col("value").alias("_value"), F.try_parse_json(F.col("value")).alias("_v"))
    names = [c for c in parsed.columns if c not in ("_value", "_v")]
    kind_cols = {f.name: f"_k_{i}" for i, f in enumerate(contract.fields)}
    extra = [field_kind(v, f.name).alias(kind_cols[f.name]) for f in contract.fields]
    if contract.strict:
        extra.append(unknown_fields(v, contract).alias("_unknown"))
    kinds = parsed.select("*", *extra)
    why = reason_from(
        F.col("_value"), v, contract, {n: F.col(c) for n, c in kind_cols.items()},
        F.col("_unknown") if contract.strict else None,
    )
    fields = columns(v) if columns else []
    with_c = kinds.select(*names, F.struct(why.alias("reason"), *fields).alias("_c"))
    cond = F.col("_c.reason").isNull() if valid else F.col("_c.reason").isNotNull()
    kept = with_c.select(*names, F.explode(F.when(cond, F.array(F.col("_c")))).alias("_k"))
    return kept.select(*names, "_k.*")


def _envelope() -> list[Column]:
    return [F.col("partition"), F.col("offset"), F.col("timestamp").alias("record_time"), F.col("key")]


def _decode(df: DataFrame, contract: Contract, columns, keep: list[str]) -> DataFrame:
    out = _kept(df, contract, columns, True, _envelope() + [F.col(c) for c in keep])
    return out.select("partition", "offset", "record_time", "key", *COLUMN_NAMES[columns.__name__], *keep)


def decode_orders(log: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Valid order records as typed columns; invalid ones produce no row."""
    return _decode(log, ORDER, order_columns, keep or [])


def decode_customers(log: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Valid customer tier updates as typed columns."""
    return _decode(log, CUSTOMER, customer_columns, keep or [])


def decode_posts(log: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Valid posts as typed, snake-case columns; unknown fields are ignored."""
    return _decode(log, POST, post_columns, keep or [])


def rejects(log: DataFrame, contract: Contract) -> DataFrame:
    """Every record that breaks the contract, with its first reason."""
    out = _kept(log, contract, None, False, [F.col("topic"), F.col("partition"), F.col("offset")])
    return out.select("topic", "partition", "offset", "reason")


def split_valid(log: DataFrame, contract: Contract, columns) -> tuple[DataFrame, DataFrame]:
    """(valid typed rows, rejects with reason) of one log."""
    good = _decode(log, contract, columns, [])
    return good, rejects(log, contract)


def encode_json(*cols: Column) -> Column:
    """A JSON object of the given columns, nulls written as JSON null."""
    return F.to_json(F.struct(*cols), {"ignoreNullFields": "false"})


def json_get(value: Column, name: str, spark_type: str = "string") -> Column:
    """Read a top-level field by name from JSON text without a schema (NULL
    when absent or not convertible)."""
    return F.try_variant_get(F.try_parse_json(value), _path(name), spark_type)


def json_put(value: Column, name: str, new: Column) -> Column:
    """Set (add or replace) a top-level field of a JSON object by name; other
    fields are kept as they are."""
    fields = F.from_json(value, "map<string,variant>")
    new_v = F.try_variant_get(F.try_parse_json(F.to_json(F.struct(new.alias("v")))), "$.v", "variant")
    rest = F.map_filter(fields, lambda k, _: k != F.lit(name))
    return F.to_json(F.map_concat(rest, F.create_map(F.lit(name), new_v)))
