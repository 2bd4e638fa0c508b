"""Resolve "not modified" revisit records of a web archive to the responses they stand for.

A revisit has no body of its own. It takes that of the latest full response of
the same canonical URL captured strictly before it, if their validators agree:
entity tags compare weakly, and only where one side lacks a tag do the
modification dates decide. The revisit's headers then update the response's,
as far as a "304 Not Modified" may change them.

Captures of one URL are searched in periods of time, with the last response
before each period carried in, so a URL with very many captures spreads over
many tasks. Bodies are never moved: a resolved revisit names its response.

Captures without a URL or time are ``unresolved``. Repeated captures each give a
row. Of responses captured at the same moment, the one with the greatest id counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Header fields that a "304 Not Modified" may replace in the stored response.
UPDATABLE_HEADERS = ("age", "cache-control", "content-location", "date", "etag", "expires", "last-modified", "vary")


def canonical_url(url: str | Column) -> Column:
    """The URL without scheme, ``www.``, default port, fragment, tracking parameters and closing slash; the host in lower case."""
    url = F.trim(F.col(url) if isinstance(url, str) else url)
    rest = F.regexp_replace(F.regexp_replace(url, "#.*$", ""), r"^[A-Za-z][A-Za-z0-9+.-]*://", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(rest, r"^[^/?]*", 0)), r"^www\.|:(80|443)$", "")
    path = F.regexp_replace(F.regexp_extract(rest, r"^[^/?]*([^?]*)", 1), "/+$", "")
    query = F.array_sort(F.filter(F.split(F.regexp_extract(rest, r"\?(.*)$", 1), "&"), lambda p: (p != "") & ~p.rlike("^utm_")))
    return F.concat(host, path, F.when(F.size(query) > 0, F.concat(F.lit("?"), F.array_join(query, "&"))).otherwise(""))


def _headers(column: str) -> Column:
    """Header fields with lower-case names; of names that differ only in case the last one in order counts."""
    entries = F.transform(F.map_entries(column), lambda e: F.struct(F.lower(e["key"]).alias("key"), e["value"].alias("value")))
    names = F.array_distinct(F.transform(entries, lambda e: e["key"]))
    return F.coalesce(F.transform(names, lambda n: F.element_at(F.array_sort(F.filter(entries, lambda e: e["key"] == n)), -1)),
                      F.array().cast("array<struct<key:string,value:string>>"))


def _field(headers: Column, name: str) -> Column:
    return F.get(F.filter(headers, lambda e: e["key"] == name), F.lit(0))["value"]


def resolve_revisits(captures: DataFrame, period_seconds: int = 30 * 86_400) -> DataFrame:
    """One row for each revisit: ``record_id, url_key, outcome, response_id, response_time, headers``.

    ``captures`` has ``record_id`` (long), ``url``, ``captured_at`` (timestamp),
    ``is_revisit`` (boolean) and ``headers`` (map of strings). The outcome is
    ``resolved``, ``changed`` (the validators disagree), ``unvalidated`` (nothing
    to compare) or ``unresolved`` (no earlier response); only a resolved revisit
    has merged headers, others keep their own.
    """
    events = captures.select(
        F.col("record_id").cast("long").alias("record_id"), canonical_url("url").alias("url_key"), F.unix_micros(F.col("captured_at").cast("timestamp")).alias("at"),
        F.coalesce(F.col("is_revisit"), F.lit(False)).alias("is_revisit"), _headers("headers").alias("headers"))
    events = events.withColumn("period", F.floor(F.col("at") / (period_seconds * 1_000_000)))
    response = F.when(~F.col("is_revisit") & F.col("at").isNotNull(), F.struct("at", "record_id", "headers"))

    earlier = Window.partitionBy("url_key", "period").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    last = (events.filter(~F.col("is_revisit") & F.col("at").isNotNull() & F.col("url_key").isNotNull())
            .groupBy("url_key", "period").agg(F.max(F.struct("at", "record_id", "headers")).alias("last")))
    # Every period that has a capture learns the last response before it.
    periods = events.filter("is_revisit").select("url_key", "period").distinct().join(last, ["url_key", "period"], "full")
    before = Window.partitionBy("url_key").orderBy("period").rowsBetween(Window.unboundedPreceding, -1)
    carried = periods.select("url_key", "period", F.last("last", ignorenulls=True).over(before).alias("carried")).filter("carried is not null")

    found = events.withColumn("within", F.max(response).over(earlier)).filter("is_revisit").join(carried, ["url_key", "period"], "left")
    found = found.withColumn("response", F.when(F.col("at").isNotNull() & F.col("url_key").isNotNull(), F.coalesce("within", "carried")))
    old = F.coalesce(F.col("response.headers"), F.array().cast("array<struct<key:string,value:string>>"))
    new = F.col("headers")
    tag = lambda h: F.regexp_replace(_field(h, "etag"), "^W/", "")
    agree = F.coalesce(tag(new) == tag(old), _field(new, "last-modified") == _field(old, "last-modified"))
    outcome = F.when(F.col("response").isNull(), "unresolved").when(agree, "resolved").when(~agree, "changed").otherwise("unvalidated")
    updates = F.filter(new, lambda e: e["key"].isin(*UPDATABLE_HEADERS))
    kept = F.filter(old, lambda e: ~F.exists(updates, lambda u: u["key"] == e["key"]))
    merged = F.when(F.col("outcome") == "resolved", F.concat(kept, updates)).otherwise(new)
    return found.withColumn("outcome", outcome).select(
        "record_id", "url_key", "outcome", F.col("response.record_id").alias("response_id"),
        F.timestamp_micros("response.at").alias("response_time"), F.map_from_entries(F.array_sort(merged)).alias("headers"))
