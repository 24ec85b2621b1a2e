"""Not-modified revisits of web archives, resolved to the response that they stand for."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: A 304 answer never replaces these headers of the stored response: they describe its body or one connection.
KEPT_HEADERS = (
    "connection content-encoding content-length content-range content-type keep-alive "
    "proxy-authenticate proxy-authentication-info proxy-authorization te trailer transfer-encoding upgrade"
).split()


def canonical_url(url: Column) -> Column:
    """The URL with lower-case scheme and host, sorted parameters, and no default port or fragment."""
    url = F.regexp_replace(F.trim(url), r"#.*\z", "")
    origin = F.lower(F.regexp_extract(url, r"^([^:/?#]+://[^/?#]*)", 1))
    origin = F.regexp_replace(F.regexp_replace(origin, r"^(http://.*):80\z", "$1"), r"^(https://.*):443\z", "$1")
    rest = F.regexp_replace(url, r"^[^:/?#]+://[^/?#]*", "")
    path, query = F.substring_index(rest, "?", 1), F.regexp_extract(rest, r"\?(.*)\z", 1)
    query = F.array_join(F.array_sort(F.filter(F.split(query, "&"), lambda x: x != "")), "&")
    path = F.when(path == "", "/").otherwise(path)
    return F.when(origin == "", url).otherwise(F.concat(origin, path, F.when(query != "", F.concat(F.lit("?"), query)).otherwise("")))


def _by_name(headers: Column) -> Column:
    """Headers with lower-case names; of names that differ only by case the first counts."""
    names = F.transform(F.map_keys(headers), lambda n: F.lower(n))
    once = F.array_distinct(names)
    values = F.transform(once, lambda n: F.element_at(F.map_values(headers), F.array_position(names, n).cast("int")))
    return F.coalesce(F.map_from_arrays(once, values), F.create_map().cast("map<string,string>"))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Resolves each revisit to the latest earlier full response (status 200) of its canonical URL.

    ``records`` has record_id, url, fetched_at, kind ("response" or "revisit"), status, headers
    (map) and payload. Returns for each revisit: record_id, url (canonical), refers_to, outcome,
    headers, payload_sha1 and payload_length. The outcome is

    - "resolved": entity tags agree, or else modification dates, or there is none to compare;
    - "changed": they differ, so the response is not the one that the server meant;
    - "missing": no earlier response, or a null url or time.

    Only resolved revisits have headers (the response's, updated by the permitted ones of the
    revisit) and payload columns. Of records at the same time, the smaller record_id is earlier.

    Visits are matched within an hour of one URL. The last response of each hour is then carried
    forward, so the many visits of a busy URL are never in one task together.
    """
    rows = records.select(
        "record_id", canonical_url(F.col("url")).alias("url"), "fetched_at", F.date_trunc("hour", "fetched_at").alias("hour"), "kind",
        _by_name(F.col("headers")).alias("headers"),
        F.when((F.col("kind") == "response") & (F.col("status") == 200), F.struct(
            "record_id", F.sha1(F.col("payload").cast("binary")).alias("sha1"), F.octet_length("payload").alias("length"), _by_name(F.col("headers")).alias("headers"),
        )).alias("full"),
    ).where("kind = 'revisit' OR full IS NOT NULL")
    before = Window.partitionBy("url", "hour").orderBy("fetched_at", "record_id").rowsBetween(Window.unboundedPreceding, -1)
    hours = rows.where("full IS NOT NULL AND url IS NOT NULL AND hour IS NOT NULL").groupBy("url", "hour").agg(F.max_by("full", F.struct("fetched_at", "record_id")).alias("last"))
    # Hours with revisits alone need the carried response too.
    hours = rows.where("kind = 'revisit'").select("url", "hour").distinct().join(hours, ["url", "hour"], "full")
    earlier = Window.partitionBy("url").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = hours.select("url", "hour", F.last("last", ignorenulls=True).over(earlier).alias("carried"))
    matched = rows.withColumn("near", F.last("full", ignorenulls=True).over(before)).where("kind = 'revisit'").join(carried, ["url", "hour"], "left")
    known = F.col("url").isNotNull() & F.col("fetched_at").isNotNull()
    matched = matched.withColumn("found", F.when(known, F.coalesce("near", "carried")))

    tag = lambda h: F.regexp_replace(h["etag"], "^W/", "")
    mine, theirs = F.col("headers"), F.col("found.headers")
    same = F.coalesce(tag(mine) == tag(theirs), mine["last-modified"] == theirs["last-modified"], F.lit(True))
    outcome = F.when(F.col("found").isNull(), "missing").when(same, "resolved").otherwise("changed")
    update = F.map_filter(mine, lambda name, _: ~name.isin(KEPT_HEADERS))
    merged = F.map_concat(F.map_filter(theirs, lambda name, _: ~F.array_contains(F.map_keys(update), name)), update)
    resolved = F.col("outcome") == "resolved"
    return matched.withColumn("outcome", outcome).select(
        "record_id", "url", F.col("found.record_id").alias("refers_to"), "outcome", F.when(resolved, merged).alias("headers"),
        F.when(resolved, F.col("found.sha1")).alias("payload_sha1"), F.when(resolved, F.col("found.length")).alias("payload_length"),
    )
