"""Jobs over the landed raw API pages."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from convoy.functions import time as T
from convoy.functions.time import Period
from convoy.operators import scores as sc
from convoy.plans.report import build_report
from convoy.plans import history, parts
from convoy.session import new_work_dir, write_scratch
from convoy.settings import DEFAULT_GROUPS, LOCAL_TZ
from convoy.sources import pages as pg
from convoy.sources.tables import FleetTables

DEFAULT_PAGES_WEEK = (dt.date(2023, 1, 23), dt.date(2023, 1, 29))


def _pages(spark, data_dir) -> DataFrame:
    return FleetTables(spark, data_dir).pages()


def scan_score_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed scores pages as nested score rows with their requested period."""
    return pg.scan_score_pages(_pages(spark, data_dir))


def scan_tag_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed tags pages as tag rows."""
    return pg.scan_tag_pages(_pages(spark, data_dir))


def scan_vehicle_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed vehicles pages as vehicle rows with nested tags."""
    return pg.scan_vehicle_pages(_pages(spark, data_dir))


def _quarantined(pages: DataFrame, path: str | None) -> None:
    pg.trip_page_quarantine(pages).write.mode("overwrite").parquet(
        path or new_work_dir(pages.sparkSession, "trip-pages-quarantined"))


def scan_trip_pages(spark: SparkSession, data_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Landed per-vehicle trips responses as trip rows.

    Failed and unparsable pages are written to ``quarantine_path``, by default a fresh shared folder.
    """
    _quarantined(_pages(spark, data_dir), quarantine_path)
    return pg.scan_trip_pages(_pages(spark, data_dir))


def page_fetch_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed requests that failed or whose body is not JSON."""
    return pg.page_fetch_errors(_pages(spark, data_dir))


def page_chain_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completeness, repeated landings and record counts of every cursor chain."""
    return pg.page_chain_check(_pages(spark, data_dir))


def report_inputs(pages: DataFrame) -> dict[str, DataFrame]:
    """The report's ``tags``, ``vehicles`` and ``scores`` from raw pages that hold each page once."""
    return {
        "tags": pg.scan_tag_pages(pages).select(F.col("tagId").alias("id"), F.col("tagName").alias("name"), "parentTagId"),
        "vehicles": pg.scan_vehicle_pages(pages).select("id", "name", "tags"),
        "scores": pg.scan_score_pages(pages).withColumns({
            "startTime": T.iso_utc(F.col("period_start")), "endTime": T.iso_utc(F.col("period_end"))}),
    }


def report_from_pages(spark: SparkSession, data_dir: str, period_days=DEFAULT_PAGES_WEEK,
                      groups: Sequence[str] = DEFAULT_GROUPS, tz: str = LOCAL_TZ,
                      errors_path: str | None = None) -> DataFrame:
    """The weekly report built straight from landed pages instead of flat tables.

    Each page counts once (its latest landing).  Score and trip pages are
    those requested for the period; trips belong to their request's period
    and vehicle, whatever their payload says.  The period's failed and
    unparsable trip pages are written to ``errors_path``, by default a fresh
    shared folder.
    """
    period = Period(period_days[0], period_days[1], tz)
    pages = pg.latest_landings(_pages(spark, data_dir))
    in_period = F.col("period_start") == period.start_ts
    _quarantined(pages.where(in_period), errors_path)
    tables = report_inputs(pages.where(in_period | F.col("resource").isin("tags", "vehicles")))
    trips = pg.scan_trip_pages(pages).where(in_period)
    return build_report(**tables, trips=trips, period=period, groups=groups,
                        event_types=sc.FIXED_EVENT_TYPES, trips_in_period=True)


def land_pages_to_tables(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse every page's latest landing once into typed tables under ``out_dir``.

    Scores and trips are partitioned by the requested period; tags and
    vehicles are single snapshots.  Writes use dynamic partition overwrite,
    so a rerun replaces exactly the partitions it writes.  Failed or
    unparsable pages go to ``quarantine``.  Returns, per resource and period,
    the records written and the pages quarantined.
    """
    out = (out_dir or new_work_dir(spark, "landed-pages")).rstrip("/")
    raw = _pages(spark, data_dir)
    ids, _ = write_scratch(pg.latest_landing_ids(raw), "latest-landings")
    latest = raw.join(ids, "page_id", "left_semi")
    period_key = F.coalesce(T.iso_utc(F.col("period_start")), F.lit("none"))
    tables = {
        "scores": pg.scan_score_pages(latest),
        "tags": pg.scan_tag_pages(latest).withColumn("period_start", F.lit(None).cast("timestamp")),
        "vehicles": pg.scan_vehicle_pages(latest).withColumn("period_start",
                                                             F.lit(None).cast("timestamp")),
        "trips": pg.scan_trip_pages(latest),
    }
    for name, df in tables.items():
        (df.withColumn("period", period_key).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("period")
         .parquet(f"{out}/{name}"))
    errors = pg.page_fetch_errors(raw)
    (errors.withColumn("period", period_key).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("period").parquet(f"{out}/quarantine"))

    written = None
    for name in tables:
        counts = spark.read.schema(tables[name].schema).parquet(f"{out}/{name}").groupBy("period_start").agg(
            F.count(F.lit(1)).alias("records")).withColumn("resource", F.lit(name))
        written = counts if written is None else written.unionByName(counts)
    bad = spark.read.schema(errors.schema).parquet(f"{out}/quarantine").groupBy("resource", "period_start").agg(
        F.count(F.lit(1)).alias("quarantined_pages"))
    keys = raw.select("resource", "period_start").distinct()
    result = keys.join(written, [keys["resource"] == written["resource"],
                                 keys["period_start"].eqNullSafe(written["period_start"])],
                       "left").select(keys["resource"], keys["period_start"], "records")
    result = result.join(bad, [result["resource"] == bad["resource"],
                               result["period_start"].eqNullSafe(bad["period_start"])],
                         "left").select(result["resource"], result["period_start"],
                F.coalesce("records", F.lit(0)).cast("bigint").alias("records"),
                F.coalesce("quarantined_pages", F.lit(0)).cast("bigint").alias("quarantined_pages"))
    return result


def pending_trip_requests(spark: SparkSession, data_dir: str, groups: Sequence[str] = DEFAULT_GROUPS,
                          tz: str = LOCAL_TZ) -> DataFrame:
    """For every period not yet loaded and every attributed vehicle, whether its trips have landed.

    One row per period and vehicle, with the bounds to request in epoch
    milliseconds: ``landed`` if any answer is good, ``failed`` if all are bad,
    else ``never requested``.  The pairs are the result; landings are summed
    before they meet them.
    """
    periods = history.skip_loaded_periods(spark, data_dir, tz).select("run_id", "period_start", "period_end")
    vehicles = parts.vehicle_group_attribution(spark, data_dir, groups).select("vehicleId").distinct()
    landings = pg.trip_page_problems(_pages(spark, data_dir)).groupBy(
        F.col("request_key").alias("vehicleId"), "period_start", "period_end").agg(
        F.bool_or(F.col("reason").isNull()).alias("good"), F.sum("attempts").cast("bigint").alias("attempts"))
    state = F.when(F.col("good"), "landed").when(F.col("good").isNotNull(), "failed").otherwise("never requested")
    return periods.crossJoin(vehicles).join(landings, ["vehicleId", "period_start", "period_end"], "left").select(
        "run_id", "vehicleId", F.unix_millis("period_start").alias("start_ms"), F.unix_millis("period_end").alias("end_ms"),
        state.alias("state"), F.coalesce("attempts", F.lit(0)).cast("bigint").alias("attempts"))
