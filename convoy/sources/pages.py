"""Scanning landed API pages.

Each fetched HTTP response is landed as one row of a pages table.  These scanners parse the JSON bodies against
explicit schemas inside Spark (``from_json``), one row per record, keeping
the page id and the record's position.  IDs that arrive as JSON numbers are
read into string fields, which keeps their decimal text.

Scores, tags and vehicles bodies are parsed with ``FAILFAST``: one
unparsable page fails the job, because a silently missing page would
change the report.  Trips pages are per vehicle; a failed or unparsable one
goes to a quarantine and the job goes on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TAG = "struct<id:string,name:string,parentTagId:string>"

SCORE_RECORD = T.StructType([
    T.StructField("tagId", T.StringType()),
    T.StructField("tagScore", T.DoubleType()),
    T.StructField("driveTimeMilliseconds", T.LongType()),
    T.StructField("driveDistanceMeters", T.LongType()),
    T.StructField("behaviors", T.ArrayType(T.StructType([
        T.StructField("behaviorType", T.StringType()), T.StructField("count", T.LongType())]))),
    T.StructField("speeding", T.ArrayType(T.StructType([
        T.StructField("speedingType", T.StringType()),
        T.StructField("durationMilliseconds", T.LongType())]))),
])
TAG_RECORD = T.StructType([T.StructField("id", T.StringType()), T.StructField("name", T.StringType()),
                           T.StructField("parentTagId", T.StringType())])
VEHICLE_RECORD = T.StructType([
    T.StructField("id", T.StringType()), T.StructField("name", T.StringType()),
    T.StructField("tags", T.ArrayType(TAG_RECORD)),
])
TRIP_RECORD = T.StructType([
    T.StructField("startMs", T.StringType()), T.StructField("endMs", T.StringType()),
    T.StructField("driverId", T.StringType()), T.StructField("distanceMeters", T.LongType()),
    T.StructField("vehicleId", T.StringType()),
])
PAGINATION = T.StructType([
    T.StructField("hasNextPage", T.BooleanType()), T.StructField("has_next_page", T.BooleanType()),
    T.StructField("endCursor", T.StringType()),
])


def envelope(record: T.StructType, array: str = "data") -> T.StructType:
    return T.StructType([T.StructField(array, T.ArrayType(record)),
                         T.StructField("pagination", PAGINATION)])


def _is_ok(resource: str):
    return ((F.col("resource") == F.lit(resource)) & (F.col("status") == 200)
            & F.col("body").isNotNull())


def is_json(body: Column) -> Column:
    """Whether a text is exactly one JSON value; false for NULL.

    It is parsed as the first of two elements of an array, the second being the
    text's own digest, which the text can't hold: so nothing may follow the
    value.  Single quotes and numbers like NaN are no JSON; repeated keys are.
    """
    mark = F.md5(body)
    parts = F.from_json(F.concat(F.lit("["), body, F.lit(',"'), mark, F.lit('"]')), "array<string>",
                        {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    return F.coalesce((F.size(parts) == 2) & (F.try_element_at(parts, F.lit(2)) == mark), F.lit(False))


def ok_pages(pages: DataFrame, resource: str) -> DataFrame:
    return pages.where(_is_ok(resource))


def latest_landing_ids(pages: DataFrame) -> DataFrame:
    """The ``page_id`` of each page's latest ``fetched_at``, then largest id.

    A page is identified by resource, request key, requested period, page
    number and cursor: trip requests of one vehicle for different periods
    share a request key and are different pages.
    """
    return pages.groupBy("resource", "request_key", "period_start", "page_no", "cursor").agg(
        F.max_by("page_id", F.struct("fetched_at", "page_id")).alias("page_id")).select("page_id")


def latest_landings(pages: DataFrame) -> DataFrame:
    """One landing per page: the latest.  Chosen without the bodies, which are then read once."""
    return pages.join(latest_landing_ids(pages), "page_id", "left_semi")


def _records(pages: DataFrame, resource: str, record: T.StructType, keep: list[str],
             array: str = "data", strict: bool = True) -> DataFrame:
    options = {"mode": "FAILFAST"} if strict else {}
    parse = F.from_json("body", envelope(record, array), options)
    if strict:
        parse = F.when(is_json(F.col("body")), parse).otherwise(
            F.raise_error(F.concat(F.lit("not JSON: page "), F.col("page_id").cast("string"))))
    # The parse repeats the page condition: the optimizer may evaluate the
    # projection on rows the filter would drop (other resources' bodies),
    # and a strict parse must only ever see this resource's pages.
    parsed = ok_pages(pages, resource).select(
        *keep, F.when(_is_ok(resource), parse).alias("j"))
    return parsed.select(*keep, F.posexplode(f"j.{array}").alias("record_no", "r"))


def scan_score_pages(pages: DataFrame) -> DataFrame:
    """Score records with their page's requested period."""
    r = _records(pages, "scores", SCORE_RECORD, ["page_id", "period_start", "period_end"])
    return r.select("page_id", "record_no", "period_start", "period_end", "r.*")


def scan_tag_pages(pages: DataFrame) -> DataFrame:
    """Tag records as ``tagId``, ``tagName``, ``parentTagId``."""
    r = _records(pages, "tags", TAG_RECORD, ["page_id"])
    return r.select("page_id", "record_no", F.col("r.id").alias("tagId"),
                    F.col("r.name").alias("tagName"), F.col("r.parentTagId").alias("parentTagId"))


def scan_vehicle_pages(pages: DataFrame) -> DataFrame:
    """Vehicle records with their nested tag lists."""
    r = _records(pages, "vehicles", VEHICLE_RECORD, ["page_id"])
    return r.select("page_id", "record_no", "r.id", "r.name", "r.tags")


def trip_page_problems(pages: DataFrame) -> DataFrame:
    """Trips pages with their problem, or NULL: failed, or a body that is not JSON."""
    failed = F.col("error").isNotNull() | (F.col("status") != 200)
    unparsable = ~is_json(F.col("body"))
    reason = F.when(failed, F.lit("failed")).when(unparsable, F.lit("unparsable"))
    return pages.where(F.col("resource") == F.lit("trips")).withColumn("reason", reason)


def scan_trip_pages(pages: DataFrame) -> DataFrame:
    """Trip records stamped with the requested vehicle (the page's request key)."""
    good = trip_page_problems(pages).where(F.col("reason").isNull())
    parsed = good.select("page_id", "request_key", "period_start", "period_end",
                         F.from_json("body", envelope(TRIP_RECORD, "trips")).alias("j"))
    r = parsed.select("page_id", "request_key", "period_start", "period_end",
                      F.posexplode("j.trips").alias("record_no", "r"))
    return r.select("page_id", "record_no", F.col("request_key").alias("vehicleId"),
                    "period_start", "period_end", "r.startMs", "r.endMs", "r.driverId")


def trip_page_quarantine(pages: DataFrame) -> DataFrame:
    """One row per failed or unparsable trips page, with its reason."""
    return trip_page_problems(pages).where(F.col("reason").isNotNull()).select(
        "page_id", "request_key", "period_start", "reason")


def page_fetch_errors(pages: DataFrame) -> DataFrame:
    """Every landed request that failed or whose body cannot be parsed."""
    failed = F.col("error").isNotNull() | (F.col("status") != 200)
    unparsable = ~is_json(F.col("body"))
    reason = F.when(failed, F.lit("failed")).when(unparsable, F.lit("unparsable"))
    return pages.withColumn("reason", reason).where(F.col("reason").isNotNull()).select(
        "page_id", "resource", "request_key", "period_start", "attempts", "reason")


def page_chain_check(pages: DataFrame) -> DataFrame:
    """Completeness, repeated landings and record count of every cursor chain.

    Bodies are parsed leniently here: an unparsable last page makes its
    chain incomplete instead of failing the check.
    """
    p = pages.where(F.col("resource").isin("tags", "vehicles", "scores") & (F.col("status") == 200))
    chain = ["resource", "request_key", "period_start"]
    valid = is_json(F.col("body"))
    parsed = latest_landings(p).withColumn("valid", valid).withColumn(
        "j", F.when(F.col("valid"), F.from_json("body", envelope(
            T.StructType([T.StructField("id", T.StringType())])))))
    flag = F.coalesce(F.col("j.pagination.hasNextPage"), F.col("j.pagination.has_next_page"),
                      F.lit(False))
    per_page = parsed.select(*chain, "page_no", F.coalesce(F.size("j.data"), F.lit(0)).alias("n"),
                             (F.col("valid") & ~flag).alias("ends"))
    tail = per_page.groupBy(*chain).agg(
        F.sum(F.greatest("n", F.lit(0))).cast("bigint").alias("records"),
        F.max_by("ends", "page_no").alias("complete"))
    landed = p.groupBy(*chain).agg(
        F.count(F.lit(1)).alias("landed_pages"),
        F.count_distinct(F.struct("page_no", "cursor")).alias("distinct_pages"))
    on = [landed[c].eqNullSafe(tail[c]) for c in chain]
    return landed.join(tail, on, "left").select(
        *[landed[c] for c in chain], "landed_pages", "distinct_pages", "records", "complete")
