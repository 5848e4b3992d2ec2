"""Resolve web archive records that only say "not modified" to the response they stand for."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Query parameters that don't change what a page shows.
TRACKING = r"^(utm_[^=]*|gclid|fbclid|session_?id|phpsessid|jsessionid)(=|$)"
#: Header fields that a "304 Not Modified" response may renew (RFC 9110, 15.4.5, and RFC 9111, 3.2).
RENEWED = ("cache-control", "content-location", "date", "etag", "expires", "last-modified", "vary")


def canonical_url(url: Column) -> Column:
    """The URL without scheme, credentials, ``www``, default port, fragment, tracking parameters and last slash, its parameters sorted."""
    rest = F.regexp_replace(F.regexp_replace(F.trim(url), r"#.*$", ""), r"^[A-Za-z][A-Za-z0-9+.-]*://", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(rest, r"^([^/?]*)", 1)), r"^[^@]*@|^(?=www)|:(80|443)?$", "")
    host = F.regexp_replace(host, r"^www\d*\.", "")
    path = F.regexp_replace(F.regexp_extract(rest, r"^[^/?]*([^?]*)", 1), r"/+$", "")
    kept = F.array_sort(F.filter(F.split(F.regexp_extract(rest, r"\?(.*)$", 1), "&"), lambda p: (p != "") & ~F.lower(p).rlike(TRACKING)))
    return F.concat(host, path, F.when(F.size(kept) > 0, F.concat(F.lit("?"), F.array_join(kept, "&"))).otherwise(""))


def _lower_keys(headers: Column) -> Column:
    """Header names in lower case, the first of equal names kept; null as empty."""
    entries = F.transform(F.map_entries(headers), lambda e: F.struct(F.lower(e["key"]).alias("key"), e["value"].alias("value")))
    names = F.array_distinct(F.transform(entries, lambda e: e["key"]))
    return F.coalesce(F.map_from_arrays(names, F.transform(names, lambda n: F.filter(entries, lambda e: e["key"] == n)[0]["value"])),
                      F.create_map().cast("map<string,string>"))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Find for each revisit record the latest earlier full response of its URL, and merge their headers.

    ``records`` has ``record_id`` (string), ``url``, ``at`` (timestamp), ``kind`` (``response`` or ``revisit``),
    ``status`` (int), ``headers`` (map of strings) and ``payload_digest``.  Returns one row per revisit: ``record_id``,
    ``url``, ``outcome``, ``response_id``, ``response_at``, ``status``, ``headers`` and ``payload_digest``.

    Outcomes: ``resolved`` if the entity tags agree, or without both tags the modification dates do; ``changed`` if they
    differ, so the response isn't the one the server meant; ``unverified`` if there is nothing to compare; ``unmatched`` if
    there is no earlier response with status 200, or the record has no URL or time.  Resolved and unverified rows
    carry a response.  An empty table gives no rows.  A response at the same moment isn't earlier; of several at one moment the largest id counts.

    Payloads are not moved: the response's id and digest say where the body is.  The search runs per
    URL and day, and each day starts from the last response of the days before, so one
    URL with very many captures is spread over its days.
    """
    r = records.select(F.col("record_id").cast("string"), "url", canonical_url(F.col("url")).alias("page"), F.col("at").cast("timestamp").alias("at"),
                       "kind", "status", _lower_keys(F.col("headers")).alias("headers"), "payload_digest")
    r = r.withColumn("moment", F.unix_micros("at")).withColumn("day", F.floor(F.col("moment") / 86_400_000_000))
    response = F.when((F.col("kind") == "response") & (F.col("status") == 200) & F.col("page").isNotNull() & F.col("at").isNotNull(),
                      F.struct("moment", "record_id", "at", "status", "payload_digest", F.map_entries("headers").alias("headers")))
    # Records without a URL match nothing, so each gets a key of its own instead of sharing one task.
    r = r.withColumn("response", response).withColumn("page", F.coalesce("page", F.concat(F.lit("\n"), F.coalesce("record_id", F.lit("")))))
    days = r.groupBy("page", "day").agg(F.max("response").alias("latest"))
    before = Window.partitionBy("page").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("page", "day", F.max("latest").over(before).alias("carried")).filter("carried is not null")
    earlier = Window.partitionBy("page", "day").orderBy("moment").rangeBetween(Window.unboundedPreceding, -1)
    found = (r.withColumn("today", F.max("response").over(earlier)).filter("kind = 'revisit'")
              .join(days, ["page", "day"], "left").withColumn("found", F.coalesce("today", "carried")))
    old = F.map_from_entries("found.headers")
    tag = lambda h: F.regexp_replace(h["etag"], "^W/", "")
    same = F.coalesce(tag(F.col("headers")) == tag(old), F.col("headers")["last-modified"] == old["last-modified"])
    outcome = F.when(F.col("found").isNull() | F.col("at").isNull(), "unmatched").when(same, "resolved").when(~same, "changed").otherwise("unverified")
    renewed = F.map_filter("headers", lambda k, v: k.isin(*RENEWED) & v.isNotNull())
    merged = F.map_concat(F.map_filter(old, lambda k, v: ~F.map_contains_key(renewed, k)), renewed)
    kept = lambda c: F.when(F.col("outcome").isin("resolved", "unverified"), c)
    return found.withColumn("outcome", outcome).select(
        "record_id", "url", "outcome", kept(F.col("found.record_id")).alias("response_id"), kept(F.col("found.at")).alias("response_at"),
        kept(F.col("found.status")).alias("status"), kept(merged).alias("headers"), kept(F.col("found.payload_digest")).alias("payload_digest"))
