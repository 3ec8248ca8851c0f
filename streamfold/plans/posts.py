"""The post pipeline: decode posts, drop retweets, branch on language, mark
non-English text as translated, merge, tokenize and emit one scored row per
watched word.

The pipeline is one scan with no shuffle: branching is a label column, not
one filtered copy of the input per branch.  Translation and scores are
placeholders (see ``streamfold.functions.text``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamfold.functions import models as M
from streamfold.functions import records as R
from streamfold.functions.text import (
    DEFAULT_WATCHLIST,
    SCORE_NAMES,
    indexed_matches,
    is_english,
    placeholder_score,
    tokenize,
    translated_unless_english,
)
from streamfold.operators.transforms import branch_label, filter_not, route
from streamfold.plans import inputs
from streamfold.session import new_run_dir, stored
from streamfold.sources.topics import decode_topic, publish

BRANCH_PREFIX = "branch-"
ENTITY_SENTIMENT_COLUMNS = ["key", "created_at", "id", "position", "entity", "text"] + list(SCORE_NAMES)
TOP_TOKENS = 20


def language_branch() -> F.Column:
    return branch_label([("english", is_english(F.col("lang")))], "other", BRANCH_PREFIX)


def decode_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inputs.posts(spark, tables_dir)


def validate_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every failing post record with the first broken rule, set aside in a quarantine folder."""
    return stored(R.rejects(inputs.post_log(spark, tables_dir), R.POST), "post-quarantine")


def drop_retweets(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = filter_not(inputs.posts(spark, tables_dir), F.col("retweet"))
    return p.select("partition", "offset", "id", "lang", "text")


def branch_posts_by_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = inputs.posts(spark, tables_dir)
    return p.select("partition", "offset", "id", "lang", language_branch().alias("branch"))


def translated(posts: DataFrame) -> DataFrame:
    """Non-retweets with their branch and text marked as translated unless English."""
    return filter_not(posts, F.col("retweet")).withColumns(
        {"branch": language_branch(), "text": translated_unless_english(F.col("text"), F.col("lang"))}
    )


def merged_translated_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return translated(inputs.posts(spark, tables_dir)).select("partition", "offset", "id", "lang", "branch", "text")


def route_posts_to_sinks(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Each language branch of the non-retweets through its own transform to
    its own folder, reading the input once; returns both folders read back."""
    folder = folder or new_run_dir(spark, "routed-posts")
    p = filter_not(inputs.posts(spark, tables_dir), F.col("retweet")).select("partition", "offset", "id", "lang", "text")
    handlers = {
        "english": lambda d: d.select("partition", "offset", "id", "text"),
        "other": lambda d: d.select("partition", "offset", "id", F.concat(F.lit("Translated: "), F.col("text")).alias("text")),
    }
    sinks = {n: (lambda d, n=n: d.write.parquet(f"{folder}/{n}")) for n in handlers}
    route(p, [("english", is_english(F.col("lang")))], "other", handlers, sinks)
    back = [spark.read.parquet(f"{folder}/{n}").select(F.lit(n).alias("sink"), "*") for n in handlers]
    return back[0].unionByName(back[1])


def post_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = inputs.posts(spark, tables_dir)
    return p.select("partition", "offset", "id", F.posexplode(tokenize(F.col("text"))).alias("position", "token"))


def entity_rows(posts: DataFrame, watchlist=DEFAULT_WATCHLIST) -> DataFrame:
    """One row per watched-word token of the translated non-retweets:
    the post's columns plus position (in the prefixed text) and entity."""
    t = translated(posts)
    m = t.select("*", F.inline(indexed_matches(tokenize(F.col("text")), watchlist)))
    return m


SENTIMENT_VALUE_SCHEMA = "created_at bigint, id bigint, position int, entity string, text string, " \
    "sentiment_score double, sentiment_magnitude double, salience double"


def with_scores(rows: DataFrame) -> DataFrame:
    return rows.withColumns({n: placeholder_score(F.col("id"), F.col("position"), n) for n in SCORE_NAMES})


def entity_sentiment(posts: DataFrame, watchlist=DEFAULT_WATCHLIST) -> DataFrame:
    """Scored entity records: key, created_at, id, position, entity, text and the placeholder scores."""
    return with_scores(entity_rows(posts, watchlist)).select(*ENTITY_SENTIMENT_COLUMNS)


def write_entity_sentiment(rows: DataFrame, path: str) -> DataFrame:
    """Write keyed JSON records (nulls as null); returns the records read back."""
    return publish(rows, F.col("key"), [F.col(c) for c in ENTITY_SENTIMENT_COLUMNS[1:]], path)


def run_post_entity_sentiment(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                              watchlist=DEFAULT_WATCHLIST) -> str:
    """Batch job: invalid posts set aside with a reason, scored entity rows
    written as JSON records keyed by the input key to ``crypto-sentiment``.
    Returns the output folder."""
    out_dir = out_dir or new_run_dir(spark, "post-entity-sentiment")
    log = inputs.post_log(spark, tables_dir)
    R.rejects(log, R.POST).write.parquet(f"{out_dir}/quarantine")
    write_entity_sentiment(entity_sentiment(R.decode_posts(log), watchlist), f"{out_dir}/crypto-sentiment")
    return out_dir


def post_entity_sentiment(spark: SparkSession, tables_dir: str, watchlist=DEFAULT_WATCHLIST) -> DataFrame:
    """The scored entity rows, as read back from the topic folder.  Each record
    is processed as it comes, so a redelivered post repeats its rows."""
    records = spark.read.parquet(f"{run_post_entity_sentiment(spark, tables_dir, None, watchlist)}/crypto-sentiment")
    return decode_topic(records, SENTIMENT_VALUE_SCHEMA)


def model_entity_sentiment(posts: DataFrame, watchlist=DEFAULT_WATCHLIST) -> DataFrame:
    """Entity rows of English non-retweets, scored by the market words around each mention."""
    t = filter_not(posts, F.col("retweet")).where(is_english(F.col("lang")))
    t = t.withColumn("_tokens", tokenize(F.col("text")))
    t = t.withColumn("_matches", indexed_matches(F.col("_tokens"), watchlist))
    rows = t.select("*", F.inline("_matches"))
    same = F.size(F.filter(F.col("_matches"), lambda m: m["entity"] == F.col("entity")))
    scores = M.mention_sentiment(F.col("_tokens"), F.col("position"), F.size("_matches"), same)
    return rows.select("key", "created_at", "id", "position", "entity", "text", *scores)


def entity_sentiment_model(spark: SparkSession, tables_dir: str, watchlist=DEFAULT_WATCHLIST) -> DataFrame:
    return model_entity_sentiment(inputs.posts(spark, tables_dir), watchlist)


def entity_keyed_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = entity_rows(inputs.posts(spark, tables_dir))
    return rows.select(F.col("entity").alias("key"), "partition", "offset", "id", "position", "created_at")


def entity_mentions_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = entity_rows(inputs.posts(spark, tables_dir))
    hour = F.date_trunc("hour", F.col("created_time"))
    # Distinct posts are counted after reducing to (entity, hour, id).
    per_post = rows.groupBy("entity", hour.alias("hour_start"), "id").agg(F.count(F.lit(1)).alias("n"))
    return per_post.groupBy("entity", "hour_start").agg(F.sum("n").alias("mentions"), F.count(F.lit(1)).alias("posts"))


def entity_sentiment_by_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = with_scores(entity_rows(inputs.posts(spark, tables_dir)))
    per_post = rows.groupBy("entity", "lang", "id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("sentiment_score").alias("s")
    )
    return per_post.groupBy("entity", "lang").agg(
        F.sum("n").alias("mentions"), F.count(F.lit(1)).alias("posts"), (F.sum("s") / F.sum("n")).alias("avg_sentiment")
    )


def post_language_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = inputs.posts(spark, tables_dir)
    return p.groupBy(F.to_date(F.col("created_time")).alias("day"), "lang").agg(
        F.count(F.lit(1)).alias("posts"), F.count_if(F.col("retweet")).alias("retweets")
    ).select("day", "lang", language_branch().alias("branch"), "posts", "retweets")


def approx_top_tokens(spark: SparkSession, tables_dir: str, k: int = TOP_TOKENS) -> DataFrame:
    """The k most frequent tokens of the non-retweets.

    Counts are exact (a grouped count with partial aggregation, one row per
    distinct token per task), which is within any error bound; only the k
    largest are returned.
    """
    p = filter_not(inputs.posts(spark, tables_dir), F.col("retweet"))
    tokens = p.select(F.explode(tokenize(F.col("text"))).alias("token")).where(F.col("token") != "")
    counts = tokens.groupBy("token").agg(F.count(F.lit(1)).alias("occurrences"))
    return counts.orderBy(F.desc("occurrences"), F.asc("token")).limit(k)


def post_field_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per top-level field name (case-sensitive): records having it and how
    many of those hold JSON null; payloads are read without a schema."""
    log = inputs.post_log(spark, tables_dir)
    v = F.try_parse_json(F.col("value"))
    objs = log.select(F.try_variant_get(v, "$", "map<string,variant>").alias("m")).where(F.col("m").isNotNull())
    fields = objs.select(F.explode("m").alias("field", "fv"))
    is_null = F.schema_of_variant(F.col("fv")) == "VOID"
    return fields.groupBy("field").agg(F.count(F.lit(1)).alias("records"), F.count_if(is_null).alias("null_values"))


# ---- the same results in SQL ------------------------------------------------
# DuckDB statements used as independent checks (tables registered as views).

_POSTS_SQL = "WITH " + inputs.VALID_POSTS_SQL
_TRANSLATED_SQL = """,
translated AS (
    SELECT *, CASE WHEN lang = 'en' THEN 'branch-english' ELSE 'branch-other' END AS branch,
           CASE WHEN lang = 'en' THEN text ELSE 'Translated: ' || text END AS out_text
    FROM posts WHERE NOT retweet),
tokens AS (
    SELECT *, unnest(toks) AS token, unnest(generate_series(0, len(toks) - 1)) AS position
    FROM (SELECT *, string_split(replace(lower(out_text), '#', ''), ' ') AS toks FROM translated)),
mentions AS (SELECT * FROM tokens WHERE token IN ('bitcoin', 'ethereum'))"""


def _score_sql(name: str) -> str:
    return (f"CAST(('0x' || substr(md5(concat_ws(':', id, position, '{name}')), 1, 8)) AS BIGINT) / 4294967296.0 AS {name}")


DECODED_POSTS_SQL = _POSTS_SQL + """
SELECT "partition", "offset", record_time, key, created_at, created_time, id, lang, retweet, text FROM posts"""

POST_REJECTS_SQL = "WITH " + inputs.POST_CHECKS_SQL + """
SELECT topic, "partition", "offset", reason FROM post_checked WHERE reason IS NOT NULL"""

NON_RETWEETS_SQL = _POSTS_SQL + """
SELECT "partition", "offset", id, lang, text FROM posts WHERE NOT retweet"""

POST_BRANCHES_SQL = _POSTS_SQL + """
SELECT "partition", "offset", id, lang, CASE WHEN lang = 'en' THEN 'branch-english' ELSE 'branch-other' END AS branch
FROM posts"""

MERGED_TRANSLATED_SQL = _POSTS_SQL + _TRANSLATED_SQL + """
SELECT "partition", "offset", id, lang, branch, out_text AS text FROM translated"""

ROUTED_POSTS_SQL = _POSTS_SQL + _TRANSLATED_SQL + """
SELECT CASE WHEN lang = 'en' THEN 'english' ELSE 'other' END AS sink, "partition", "offset", id, out_text AS text
FROM translated"""

POST_TOKENS_SQL = _POSTS_SQL + """
SELECT "partition", "offset", id, CAST(position AS INTEGER) AS position, token FROM (
    SELECT *, unnest(toks) AS token, unnest(generate_series(0, len(toks) - 1)) AS position
    FROM (SELECT *, string_split(replace(lower(text), '#', ''), ' ') AS toks FROM posts))"""

ENTITY_SENTIMENT_SQL = _POSTS_SQL + _TRANSLATED_SQL + f"""
SELECT key, created_at, id, CAST(position AS INTEGER) AS position, token AS entity, out_text AS text,
       {_score_sql('sentiment_score')}, {_score_sql('sentiment_magnitude')}, {_score_sql('salience')}
FROM mentions"""

ENTITY_KEYED_MENTIONS_SQL = _POSTS_SQL + _TRANSLATED_SQL + """
SELECT token AS key, "partition", "offset", id, CAST(position AS INTEGER) AS position, created_at FROM mentions"""

MENTIONS_PER_HOUR_SQL = _POSTS_SQL + _TRANSLATED_SQL + """
SELECT token AS entity, date_trunc('hour', created_time) AS hour_start, count(*) AS mentions, count(DISTINCT id) AS posts
FROM mentions GROUP BY ALL"""

SENTIMENT_BY_LANGUAGE_SQL = _POSTS_SQL + _TRANSLATED_SQL + f""",
scored AS (SELECT *, {_score_sql('sentiment_score')} FROM mentions)
SELECT token AS entity, lang, count(*) AS mentions, count(DISTINCT id) AS posts, avg(sentiment_score) AS avg_sentiment
FROM scored GROUP BY ALL"""

LANGUAGE_COUNTS_SQL = _POSTS_SQL + """
SELECT CAST(created_time AS DATE) AS day, lang, CASE WHEN lang = 'en' THEN 'branch-english' ELSE 'branch-other' END AS branch,
       count(*) AS posts, count(*) FILTER (WHERE retweet) AS retweets
FROM posts GROUP BY ALL"""

FIELD_INVENTORY_SQL = """
WITH objs AS (SELECT value FROM post_log WHERE json_valid(value) AND json_type(value) = 'OBJECT'),
fields AS (SELECT value, unnest(json_keys(value)) AS field FROM objs)
SELECT field, count(*) AS records, count(*) FILTER (WHERE json_type(value, '$."' || field || '"') = 'NULL') AS null_values
FROM fields GROUP BY field"""
