"""Resolve not-modified revisits of a web archive to the full response that they stand for.

A revisit (status 304) has no body of its own. It stands for the latest earlier full response of the same page, if the
validators agree, with the headers that a not-modified answer may update (RFC 9111, section 3.2).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dispatchlens.operators.ranking import number_rows
from dispatchlens.session import checkpointed

#: Headers that describe the stored body or one connection: a not-modified answer doesn't change them.
FIXED_HEADERS = (
    "connection", "content-encoding", "content-length", "content-range", "content-type", "keep-alive", "proxy-authenticate",
    "proxy-authentication-info", "proxy-authorization", "te", "trailer", "transfer-encoding", "upgrade",
)


def canonical_url(url: Column) -> Column:
    """One spelling for the addresses of a page: no scheme, port of the scheme, fragment or tracking parameters; lower-case host, sorted query."""
    bare = F.regexp_replace(F.btrim(url), r"#.*$", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(bare, r"^(?:[A-Za-z][\w+.-]*://)?([^/?]*)", 1)), r":(80|443)$", "")
    rest = F.regexp_extract(bare, r"^(?:[A-Za-z][\w+.-]*://)?[^/?]*([^?]*)", 1)
    query = F.array_sort(F.filter(F.split(F.regexp_extract(bare, r"\?(.*)$", 1), "&"), lambda p: ~p.rlike("^(utm_[^=]*=.*|)$")))
    path = F.when(rest == "", "/").otherwise(rest)
    return F.concat(host, path, F.when(F.size(query) > 0, F.concat(F.lit("?"), F.array_join(query, "&"))).otherwise(""))


def _lower_keys(headers: Column) -> Column:
    """Headers by lower-case name, as pairs; the first of several with one name stays."""
    pairs = F.transform(F.map_entries(F.coalesce(headers, F.create_map().cast("map<string,string>"))), lambda e: F.struct(F.lower(e["key"]).alias("key"), e["value"].alias("value")))
    return F.map_from_entries(F.filter(pairs, lambda e, i: (i == 0) | ~F.exists(F.slice(pairs, 1, F.greatest(i, F.lit(1))), lambda p: p["key"] == e["key"])))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """One row per revisit: ``record_id``, ``url_key``, ``fetched_at``, ``outcome``, ``response_id`` and merged ``headers``.

    ``records`` has ``record_id``, ``url``, ``fetched_at``, ``status`` and ``headers`` (a map). A response counts as full with status 200; at one
    moment, responses come before revisits. ``outcome`` is ``resolved``, ``changed`` if the revisit's ETag differs from the response's
    (or its Last-Modified, where one has no ETag), or ``missing`` if nothing earlier is known; only the first has a response and its headers. NULL URLs never match, revisits without a time
    come before all others, and repeated records are each resolved.

    Records are numbered by page and time and looked up inside partitions of that order, so that one page may hold any share of them.
    """
    headers = _lower_keys(F.col("headers"))
    full = F.col("status") == 200
    rows = records.where(full | (F.col("status") == 304)).select(
        "record_id", canonical_url(F.col("url")).alias("url_key"), "fetched_at", (~full).cast("int").alias("revisit"), headers.alias("headers")
    )
    order = ["url_key", "fetched_at", "revisit", "record_id"]
    numbered = number_rows(rows, order, "at")
    size = F.greatest(F.lit(1), F.lit(numbered.count() // int(records.sparkSession.conf.get("spark.sql.shuffle.partitions"))))
    parts = checkpointed(numbered.withColumn("part", F.floor(F.col("at") / size)))
    response = F.when(F.col("revisit") == 0, F.struct("record_id", "headers"))
    before = Window.partitionBy("url_key", "part").orderBy("at")
    found = parts.withColumn("inside", F.last(response, ignorenulls=True).over(before)).where("revisit = 1")
    # the last response of a page in each earlier part: a row for each page and part
    ends = parts.groupBy("url_key", "part").agg(F.max_by(response, F.when(F.col("revisit") == 0, F.col("at"))).alias("end"))
    earlier = Window.partitionBy("url_key").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select("url_key", "part", F.last("end", ignorenulls=True).over(earlier).alias("carried"))
    stored = F.when(F.col("url_key").isNotNull(), F.coalesce("inside", "carried"))
    # a not-modified answer compares tags weakly, and dates only where a tag is missing
    tag = lambda headers: F.regexp_replace(F.btrim(F.col(headers)["etag"]), "^W/", "")
    dated = F.col("headers")["last-modified"] != F.col("stored.headers")["last-modified"]
    differs = F.coalesce(tag("headers") != tag("stored.headers"), dated, F.lit(False))
    outcome = F.when(F.col("stored").isNull(), "missing").when(differs, "changed").otherwise("resolved")
    updates = F.map_filter("headers", lambda k, _: ~k.isin(*FIXED_HEADERS))
    kept = F.map_filter("stored.headers", lambda k, _: ~F.array_contains(F.map_keys(updates), k))
    resolved = F.col("outcome") == "resolved"
    return (
        found.join(carried, ["url_key", "part"], "left")
        .withColumn("stored", stored)
        .withColumn("outcome", outcome)
        .select(
            "record_id", "url_key", "fetched_at", "outcome",
            F.when(resolved, F.col("stored.record_id")).alias("response_id"),
            F.when(resolved, F.map_concat(kept, updates)).alias("headers"),
        )
    )
