"""Resolve "not modified" records of a web archive.

When a crawler asks for a page that has not changed, the server sends headers only and the
archive stores a *revisit* record without a body. Such a record stands for the latest
earlier full response of the same page, if the validators agree. Pages are the same when
their canonical urls are.

The response is found by an as-of join on small key columns; bodies move once, to the
revisits that need them. A page's captures are cut into time slices, and the last response
of a slice is carried to later ones, so a url with any number of captures is shared out.

Records with equal times are in the order of their ids. Revisits without a url or time, or
before the first response, have no response. Repeated records give repeated results. Extra
columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SLICE_SECONDS = 6 * 3600
#: Headers that describe the stored body or one connection; a revisit does not change them.
FIXED_HEADERS = (
    "connection", "content-encoding", "content-length", "content-range", "content-type", "keep-alive",
    "proxy-authenticate", "proxy-authentication-info", "proxy-authorization", "proxy-connection", "te", "trailer",
    "transfer-encoding", "upgrade",
)


def canonical_url(url: Column) -> Column:
    """Host and path without scheme, ``www.``, user, default port, fragment and closing slash."""
    bare = F.regexp_replace(F.trim(url), r"#.*$", "")
    rest = F.regexp_replace(bare, r"^(?i:https?)://([^/?@]*@)?", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(rest, r"^[^/?]*", 0)), r"^www\.|:(80|443)?$", "")
    path = F.regexp_replace(F.regexp_extract(rest, r"^[^/?]*(.*)$", 1), r"/+(\?|$)", "$1")
    return F.concat(host, path)


def latest_responses(records: DataFrame) -> DataFrame:
    """``record_id, response_id`` of every revisit with an earlier full response."""
    at = F.struct("captured_at", "record_id")
    keys = records.where("url is not null and captured_at is not null").select(
        canonical_url(F.col("url")).alias("page"), at.alias("at"), "record_type",
        F.floor(F.unix_timestamp("captured_at") / SLICE_SECONDS).alias("slice"))
    response = F.when(F.col("record_type") == "response", F.col("at"))
    within = Window.partitionBy("page", "slice").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    near = keys.withColumn("near", F.last(response, ignorenulls=True).over(within)).where("record_type = 'revisit'")
    slices = keys.groupBy("page", "slice").agg(F.max(response).alias("last"))
    before = Window.partitionBy("page").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = slices.select("page", "slice", F.last("last", ignorenulls=True).over(before).alias("carried"))
    found = near.join(carried, ["page", "slice"]).select(
        F.col("at.record_id").alias("record_id"), F.coalesce("near", "carried")["record_id"].alias("response_id"))
    return found.where("response_id is not null").distinct()


def _lower_keys(headers: Column) -> Column:
    """Headers by lower-case name; of names that differ in case only, the last counts."""
    entries = F.map_entries(F.coalesce(headers, F.create_map().cast("map<string,string>")))
    return F.aggregate(entries, F.create_map().cast("map<string,string>"), lambda merged, e: F.map_concat(
        F.map_filter(merged, lambda k, _: k != F.lower(e["key"])), F.create_map(F.lower(e["key"]), e["value"])))


def validators_agree(old: Column, new: Column) -> Column:
    """Entity tags decide if both sides have one, else modification times, else nothing objects."""
    def tag(headers: Column) -> Column:
        return F.regexp_replace(F.trim(headers["etag"]), "^W/", "")

    return F.coalesce(tag(old) == tag(new), F.trim(old["last-modified"]) == F.trim(new["last-modified"]), F.lit(True))


def merged_headers(old: Column, new: Column) -> Column:
    """The stored headers, updated by those a revisit may change."""
    updates = F.map_filter(new, lambda name, _: ~name.isin(*FIXED_HEADERS))
    return F.map_concat(F.map_filter(old, lambda name, _: ~F.map_contains_key(updates, name)), updates)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """One row per revisit of ``records``: ``record_id, url, captured_at, outcome, response_id, headers, body``.

    ``records`` has ``record_id, url, captured_at, record_type`` (``response`` or ``revisit``),
    ``headers`` (a map) and ``body``. The outcome is ``resolved``, ``changed`` (validators differ)
    or ``no response``; only resolved revisits get a body and merged headers.
    """
    revisits = records.where("record_type = 'revisit'").select(
        "record_id", "url", "captured_at", _lower_keys(F.col("headers")).alias("new"))
    responses = records.where("record_type = 'response'").select(
        F.col("record_id").alias("response_id"), _lower_keys(F.col("headers")).alias("old"), "body").dropDuplicates(
        ["response_id"])
    joined = revisits.join(latest_responses(records), "record_id", "left").join(responses, "response_id", "left")
    outcome = (F.when(F.col("response_id").isNull(), "no response")
               .when(validators_agree(F.col("old"), F.col("new")), "resolved").otherwise("changed"))
    resolved = F.col("outcome") == "resolved"
    return joined.withColumn("outcome", outcome).select(
        "record_id", "url", "captured_at", "outcome", "response_id",
        F.when(resolved, merged_headers(F.col("old"), F.col("new"))).otherwise(F.col("new")).alias("headers"),
        F.when(resolved, F.col("body")).alias("body"))
