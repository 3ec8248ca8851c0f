"""Web-archive revisit records: what the server meant by "not modified".

A crawler that gets a 304 answer stores a revisit record without a body.  The
page it stands for is the latest earlier full response of the same address,
provided that the validators agree; the 304's own headers then update those of
the stored response, as far as HTTP permits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamfold.operators.joins import asof_join
from streamfold.operators.scans import bucket_seconds_for

# Headers that a 304 answer may renew; those that describe the body stay as stored.
RENEWED = ("cache-control", "content-location", "date", "etag", "expires", "last-modified", "vary")


def canonical_url(url: Column) -> Column:
    """An address without what does not change the page: scheme, "www.", default
    port, fragment, case of the host, trailing slash and the order of parameters."""
    plain = F.regexp_replace(F.trim(url), "#.*$", "")
    rest = F.regexp_replace(plain, "^(?i:https?)://", "")
    host = F.regexp_replace(F.regexp_replace(F.lower(F.regexp_extract(rest, "^[^/?]*", 0)), r"^www[0-9]*\.", ""), ":(80|443)$", "")
    path = F.regexp_replace(F.regexp_extract(rest, r"^[^/?]*([^?]*)", 1), "/+$", "")
    query = F.regexp_extract(rest, r"\?(.*)$", 1)
    sorted_query = F.array_join(F.array_sort(F.array_remove(F.split(query, "&"), "")), "&")
    return F.concat(host, path, F.when(sorted_query != "", F.concat(F.lit("?"), sorted_query)).otherwise(""))


def header(headers: Column, name: str) -> Column:
    """A header by its lower-case name; null if absent or empty."""
    return F.nullif(F.trim(F.try_element_at(headers, F.lit(name))), F.lit(""))


def lower_names(headers: Column) -> Column:
    """The headers with lower-case names; of names that differ in case the last counts."""
    pairs = F.transform(F.map_entries(headers), lambda e: F.struct(F.lower(e["key"]).alias("key"), e["value"].alias("value")))
    merged = F.aggregate(
        pairs,
        F.expr("cast(map() as map<string,string>)"),
        lambda acc, e: F.map_concat(F.map_filter(acc, lambda k, _: k != e["key"]), F.map_from_entries(F.array(e))),
    )
    return F.coalesce(merged, F.expr("cast(map() as map<string,string>)"))


def validators_agree(old: Column, new: Column) -> Column:
    """Entity tags decide if both records have one (weak comparison), else the
    dates of last change; a revisit without validators rests on the address alone."""
    tag = lambda h: F.regexp_replace(header(h, "etag"), "^W/", "")
    changed = lambda h: header(h, "last-modified")
    return (
        F.when(tag(old).isNotNull() & tag(new).isNotNull(), tag(old) == tag(new))
        .when(changed(old).isNotNull() & changed(new).isNotNull(), changed(old) == changed(new))
        .otherwise(tag(new).isNull() & changed(new).isNull())
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Resolve each revisit record to the response that it repeats.

    ``records`` holds record_id (long, unique), record_type ('response' or
    'revisit'; others are ignored), url, crawled_at (timestamp), headers
    (map<string,string>) and body.  Returns one row per revisit: record_id, url,
    crawled_at, status, response_id, headers and body.  ``status`` is

    * ``resolved``: response_id, the merged headers and the response's body;
    * ``changed``: the latest earlier response has other validators, so the
      revisit keeps its own headers and has no body; response_id names it;
    * ``missing``: no earlier response (also for a null url or time).

    Of responses at one instant the greatest record_id counts.  Other columns
    are ignored.  Bodies take no part in the as-of join: they are fetched by
    record id afterwards, once each.
    """
    slim = records.where(F.col("record_type").isin("response", "revisit")).select(
        "record_id", "record_type", "url", "crawled_at", canonical_url(F.col("url")).alias("page"), lower_names(F.col("headers")).alias("headers")
    )
    # Earlier means strictly earlier: a microsecond is the finest step of a timestamp.
    revisits = slim.where("record_type = 'revisit'").drop("record_type").withColumn("before", F.col("crawled_at") - F.expr("INTERVAL '0.000001' SECOND"))
    responses = slim.where("record_type = 'response'").select("record_id", "page", "crawled_at", "headers")
    joined = asof_join(
        revisits, responses, "page", "page", "before", "crawled_at", ["record_id"], "response",
        bucket_seconds=bucket_seconds_for(records, "crawled_at"),
    )
    old, new = F.col("response.headers"), F.col("headers")
    renewed = F.map_filter(new, lambda k, v: k.isin(*RENEWED) & v.isNotNull())
    merged = F.map_concat(F.map_filter(old, lambda k, _: ~F.coalesce(F.map_contains_key(renewed, k), F.lit(False))), renewed)
    status = F.when(F.col("response").isNull(), "missing").when(validators_agree(old, new), "resolved").otherwise("changed")
    found = joined.withColumn("status", status).select(
        "record_id", "url", "crawled_at", "status", F.col("response.record_id").alias("response_id"),
        F.when(F.col("status") == "resolved", merged).otherwise(new).alias("headers"),
        F.when(F.col("status") == "resolved", F.col("response.record_id")).alias("body_of"),
    )
    bodies = records.where("record_type = 'response'").select(F.col("record_id").alias("body_of"), "body")
    return found.join(bodies, "body_of", "left").drop("body_of")
