"""Not-modified records of a web archive, resolved to the response they confirm.

When a server answers that a page has not changed, the archive stores a revisit record without a
body.  Each is joined to the latest earlier full response of the same canonical URL, its validators
are checked, and its newer headers are merged into the stored ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Headers that describe the stored body or one connection; a not-modified answer must not
#: replace them.
FIXED_HEADERS = ["connection", "content-encoding", "content-length", "content-range", "content-type",
                 "keep-alive", "proxy-authenticate", "proxy-authorization", "te", "trailer",
                 "transfer-encoding", "upgrade"]


def canonical_url(url: Column) -> Column:
    """A URL without scheme, ``www.``, default port, fragment and closing slash, its host in lower
    case and its parameters in order."""
    plain = F.regexp_replace(F.trim(url), "#.*$", "")
    host = F.lower(F.regexp_extract(plain, r"^(?:[A-Za-z][A-Za-z0-9+.-]*://)?([^/?]*)", 1))
    host = F.regexp_replace(F.regexp_replace(host, r"^www\.", ""), r":(80|443)$", "")
    rest = F.regexp_extract(plain, r"^(?:[A-Za-z][A-Za-z0-9+.-]*://)?[^/?]*([^?]*)", 1)
    query = F.array_join(F.array_sort(F.split(F.regexp_extract(plain, r"\?(.+)$", 1), "&")), "&")
    return F.concat(host, F.regexp_replace(rest, "/+$", ""), F.when(query != "", F.concat(F.lit("?"), query))
                    .otherwise(""))


def lower_names(headers: Column) -> Column:
    """Headers by lower-case name; of names that differ in case alone, the first one counts."""
    names = F.array_distinct(F.transform(F.map_keys(headers), F.lower))
    return F.map_from_arrays(names, F.transform(names, lambda name: F.element_at(
        F.filter(F.map_entries(headers), lambda e: F.lower(e["key"]) == name), 1)["value"]))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Give every revisit the body and headers it stands for.

    ``records`` has ``record_id``, ``url``, ``captured_at``, ``kind`` (response or revisit),
    ``headers`` (a map) and ``body``.  Returns one row per revisit: ``record_id``, ``url_key``,
    ``captured_at``, ``original_id``, ``outcome``, ``headers`` and ``body``.  The outcome is

    - ``resolved``: the entity tags agree (weak comparison), or without tags on both sides the
      modification dates do, or the revisit names no validator;
    - ``changed``: a validator differs or is unknown for the response; no body is given;
    - ``missing``: no earlier response, or no URL or time.

    Rows that repeat a ``record_id`` count once; those without one are left out.

    Of responses at the same moment the one with the larger id counts.  The join looks within a
    day first and carries each day's last response over to later ones, so a URL that is captured
    all the time is spread over as many tasks as it has days."""
    headers = lower_names(F.coalesce("headers", F.create_map().cast("map<string,string>")))
    rows = records.where("record_id is not null").select("record_id", "captured_at", "kind", canonical_url(F.col("url")).alias("url_key"),
                          headers.alias("headers"), "body")
    tag = F.regexp_replace(F.col("headers")["etag"], "^W/", "")
    found = F.struct("captured_at", "record_id", tag.alias("tag"), F.col("headers")["last-modified"].alias("modified"))
    narrow = rows.where("url_key is not null and captured_at is not null").select(
        "record_id", "url_key", "kind", F.to_date("captured_at").alias("day"),
        F.unix_micros(F.col("captured_at").cast("timestamp")).alias("at"), found.alias("own"))
    response = F.when(F.col("kind") == "response", F.col("own"))
    same_day = Window.partitionBy("url_key", "day").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    days = Window.partitionBy("url_key").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    last = narrow.groupBy("url_key", "day").agg(F.max(response).alias("last"))
    last = last.withColumn("carried", F.max("last").over(days)).drop("last")
    matched = (narrow.withColumn("original", F.max(response).over(same_day)).where("kind = 'revisit'")
               .join(last, ["url_key", "day"])
               .select("record_id", "own", F.coalesce("original", "carried").alias("original")))
    tags, dates = (F.col("own.tag"), F.col("original.tag")), (F.col("own.modified"), F.col("original.modified"))
    agrees = (F.when(tags[0].isNotNull(), F.coalesce(tags[0] == tags[1], F.lit(False)))
              .when(dates[0].isNotNull(), F.coalesce(dates[0] == dates[1], F.lit(False))).otherwise(True))
    matched = matched.select("record_id", F.col("original.record_id").alias("original_id"),
                             F.when(F.col("original").isNull(), "missing").when(agrees, "resolved")
                             .otherwise("changed").alias("outcome")).dropDuplicates(["record_id"])
    stored = rows.where("kind = 'response'").select(
        F.col("record_id").alias("original_id"), F.col("headers").alias("stored"), F.col("body").alias("stored_body")).dropDuplicates(["original_id"])
    revisits = rows.where("kind = 'revisit'").drop("kind", "body").dropDuplicates(["record_id"])
    newer = F.map_filter("headers", lambda name, _: ~name.isin(FIXED_HEADERS))
    kept = F.map_filter("stored", lambda name, _: ~F.array_contains(F.map_keys(newer), name))
    resolved = F.col("outcome") == "resolved"
    return (revisits.join(matched, "record_id", "left").join(stored, "original_id", "left")
            .select("record_id", "url_key", "captured_at", "original_id",
                    F.coalesce("outcome", F.lit("missing")).alias("outcome"),
                    F.when(resolved, F.map_concat(kept, newer)).otherwise(F.col("headers")).alias("headers"),
                    F.when(resolved, F.col("stored_body")).alias("body")))
