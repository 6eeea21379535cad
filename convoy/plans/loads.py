"""Loading reports into the report table, each period once.

Every job takes the target ``ReportTable`` explicitly.  The check always
comes first: a period already in the target (under its local 23:59:59 cutoff
or the older 22:59:59 form) is skipped before any report is computed.  A
failure to read or write the target raises; only a missing table counts as
"nothing loaded yet".
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from convoy.functions import time as T
from convoy.functions.time import Period
from convoy.functions.trips import with_trip_times
from convoy.operators import dimensions as dims
from convoy.operators import scores as sc
from convoy.plans.history import LOCAL_CUTOFF_TIME, cutoff_time, is_week_cutoff
from convoy.plans.pages import report_inputs
from convoy.plans.report import PERIOD_KEY, build_period_reports, build_report, week_periods
from convoy.plans.trip_totals import TripTotals
from convoy.session import remove_scratch, write_scratch
from convoy.settings import DEFAULT_AS_OF, DEFAULT_GROUPS, DEFAULT_RANGE, LOCAL_TZ
from convoy.sources import pages as pg
from convoy.sources import replies as rp
from convoy.sources.report_table import MissingColumnError, ReportTable
from convoy.sources.tables import FleetTables

DEFAULT_BACKFILL_AS_OF = "2023-02-01T12:00:00Z"
DEFAULT_FIRST_WEEK = dt.date(2022, 8, 1)


def load_once(target: ReportTable, period: Period, build: Callable[[], DataFrame]) -> DataFrame:
    """Append the report that ``build`` returns unless the period's cutoff is loaded; returns the target.

    ``build`` is only called for a period that is not loaded.
    """
    stored = target.read() if target.exists() else None
    cutoff = F.col("fecha_corte")
    if stored is not None and not stored.where(
            is_week_cutoff(cutoff) & (F.to_date(cutoff) == F.lit(period.last_day))).isEmpty():
        return stored
    report = build()
    missing = [c for c in report.columns if c not in stored.columns] if stored is not None else []
    if missing:
        raise MissingColumnError(f"report column(s) {', '.join(missing)} not in the target table")
    return _append_once(target, report)


def load_period_once(spark: SparkSession, data_dir: str, target: ReportTable, period: Period,
                     match_end: bool, groups: Sequence[str]) -> DataFrame:
    """Append one period's report over the landed tables unless its cutoff is loaded."""
    t = FleetTables(spark, data_dir)
    return load_once(target, period, lambda: build_report(
        t.tags(), t.vehicles(), t.trips(), t.scores(), period, groups, match_end=match_end))


def _append_once(target: ReportTable, rows: DataFrame) -> DataFrame:
    """Append ``rows``, computed once, unless there are none; returns the target."""
    rows, scratch = write_scratch(rows, "report")
    if rows.isEmpty():
        return target.read() if target.exists() else rows
    result = target.append(rows)
    remove_scratch(rows.sparkSession, scratch)
    return result


def weekly_load_once(spark: SparkSession, data_dir: str, target: ReportTable,
                     as_of: str = DEFAULT_AS_OF, groups: Sequence[str] = DEFAULT_GROUPS,
                     tz: str = LOCAL_TZ) -> DataFrame:
    """Load last week's report into ``target`` unless that week is there already."""
    return load_period_once(spark, data_dir, target, Period.last_week(as_of, tz), False, groups)


def weekly_run_from_api(spark: SparkSession, data_dir: str, target: ReportTable,
                        as_of: str = DEFAULT_AS_OF, groups: Sequence[str] = DEFAULT_GROUPS,
                        tz: str = LOCAL_TZ, max_tries: int = rp.MAX_TRIES) -> DataFrame:
    """The scheduled run from the API to the report table: fetch last week, build its report, append it.

    Nothing is fetched for a week that ``target`` holds.  A tags, vehicles or
    scores request that fails for good stops the run; a failed trips request
    lands as an error row, and the report goes without that vehicle's trips.
    """
    period = Period.last_week(as_of, tz)
    return load_once(target, period, lambda: _report_from_api(
        FleetTables(spark, data_dir).replies(), period, groups, max_tries))


def _report_from_api(replies: DataFrame, period: Period, groups: Sequence[str], max_tries: int) -> DataFrame:
    week = F.col("period_start") == period.start_ts
    resource = F.col("resource")
    pages, _ = write_scratch(rp.fetch_chains(replies.where(
        resource.isin("tags", "vehicles") | ((resource == "scores") & week)), max_tries), "fetched-pages")
    failed = pages.where(F.col("error").isNotNull()).select("resource", "request_key", "page_no", "error").first()
    if failed:
        raise RuntimeError(f"{failed.resource} request {failed.request_key}, page {failed.page_no}: {failed.error}")
    tables = report_inputs(pages)
    vehicles = dims.attributed_vehicles(tables["tags"], tables["vehicles"], groups)
    asked = replies.sparkSession.range(1).select(period.start_ts.alias("period_start"), period.end_ts.alias("period_end"))
    trip_pages, _ = write_scratch(rp.fetch_trips(replies, vehicles, asked, max_tries), "fetched-trips")
    return build_report(**tables, trips=pg.scan_trip_pages(trip_pages), period=period, groups=groups, trips_in_period=True)


def range_load_once(spark: SparkSession, data_dir: str, target: ReportTable,
                    days: Sequence[int] = DEFAULT_RANGE, groups: Sequence[str] = DEFAULT_GROUPS,
                    tz: str = LOCAL_TZ) -> DataFrame:
    """Load an explicit range's report unless its cutoff day is there already.

    An impossible or reversed range raises before anything is read.
    """
    period = Period.from_days(*days, tz=tz)
    return load_period_once(spark, data_dir, target, period, True, groups)


def _discover_types(scores: DataFrame, periods: DataFrame) -> list[str]:
    starts = periods.select(T.iso_utc(F.col("start_ts")).alias("startTime")).distinct()
    return sc.discover_event_types(sc.flatten_score_events(scores.join(starts, "startTime",
                                                                       "left_semi")))


def backfill_missing_weeks(spark: SparkSession, data_dir: str, target: ReportTable,
                           as_of: str = DEFAULT_BACKFILL_AS_OF,
                           first_week: dt.date = DEFAULT_FIRST_WEEK,
                           groups: Sequence[str] = DEFAULT_GROUPS, tz: str = LOCAL_TZ) -> DataFrame:
    """Load every complete week from ``first_week`` to last week that the target lacks.

    The target is read once to find the loaded weeks; all missing weeks are
    computed in one plan and published in one new version.
    A rerun after a stop finds exactly the weeks still missing.
    """
    last_monday = Period.last_week(as_of, tz).first_day
    mondays = spark.range(1).select(F.explode(F.sequence(
        F.lit(first_week), F.lit(last_monday), F.expr("INTERVAL 7 DAYS"))).alias("monday"))
    if target.exists():
        loaded = target.read().where(is_week_cutoff(F.col("fecha_corte"))).select(
            F.date_sub(F.to_date("fecha_corte"), 6).alias("monday")).distinct()
        mondays = mondays.join(loaded, "monday", "left_anti")
    periods = week_periods(mondays, tz)
    t = FleetTables(spark, data_dir)
    types = _discover_types(t.scores(), periods)
    reports = build_period_reports(periods, t.tags(), t.vehicles(), t.trips(), t.scores(), groups,
                                   event_types=types, tz=tz).drop(*PERIOD_KEY)
    return _append_once(target, reports)


def last_landings(trips: DataFrame, tz: str = LOCAL_TZ) -> DataFrame:
    """Per local week (``monday``), when its last trip landed."""
    return with_trip_times(trips, tz).where(F.col("start_ms").isNotNull()).groupBy(
        F.col("week_start").alias("monday")).agg(F.max("landedAt").alias("last_landed"))


def stale_weeks(weeks: DataFrame, loaded_sundays: DataFrame, grace_hours: int = 24,
                tz: str = LOCAL_TZ) -> DataFrame:
    """Loaded weeks that received a trip more than ``grace_hours`` after their end."""
    week_end = T.day_last_second(F.date_add("monday", 6), tz)
    late_weeks = weeks.where(F.col("last_landed") > F.timestamp_add("HOUR", F.lit(grace_hours), week_end)).select("monday")
    return late_weeks.join(
        loaded_sundays.select(F.date_sub("load_date", 6).alias("monday")), "monday", "left_semi")


def restatement_merge(spark: SparkSession, data_dir: str, target: ReportTable,
                      grace_hours: int = 24, groups: Sequence[str] = DEFAULT_GROUPS,
                      tz: str = LOCAL_TZ, totals: TripTotals | None = None) -> DataFrame:
    """Replace the stored rows of loaded weeks that received late trips with a fresh report.

    With stored trip ``totals`` only the trips landed since their last refresh
    are read; without them, all trips.

    The new rows and all others are published together.  A stale week whose new
    report is empty keeps its old rows.  Rerunning gives the same table.
    """
    history = target.read()
    loaded = history.where(is_week_cutoff(F.col("fecha_corte"))).select(
        F.to_date("fecha_corte").alias("load_date")).distinct()
    t = FleetTables(spark, data_dir)
    if totals:
        totals.refresh(t.trips())
    landings = totals.last_landings() if totals else last_landings(t.trips(), tz)
    # Finding the stale weeks is work; keep the few rows for the places that use them.
    weeks, weeks_scratch = write_scratch(stale_weeks(landings, loaded, grace_hours, tz), "stale-weeks")
    periods = week_periods(weeks, tz)
    types = _discover_types(t.scores(), periods)
    fresh, scratch = write_scratch(
        build_period_reports(periods, t.tags(), t.vehicles(), t.trips(), t.scores(), groups,
                             event_types=types, tz=tz, day_counts=totals and totals.day_counts()).drop(*PERIOD_KEY), "restated")
    days = fresh.select(F.to_date("fecha_corte").alias("_day")).distinct()
    stored_week = F.when(is_week_cutoff(F.col("fecha_corte")), F.to_date("fecha_corte"))
    kept = history.join(days, stored_week == F.col("_day"), "left_anti")
    result = target.replace(kept.unionByName(fresh, allowMissingColumns=True))
    for path in (weeks_scratch, scratch):
        remove_scratch(spark, path)
    return result


def repaired_rows(history: DataFrame) -> DataFrame:
    """The report table with one load per week, under its local cutoff.

    Per date, the 23:59:59 rows win when present, else the 22:59:59 rows are
    restamped to 23:59:59.  Rows at other times of day stay as they are.
    """
    cutoff, day = F.col("fecha_corte"), F.to_date("fecha_corte")
    is_local = cutoff_time(cutoff) == F.lit(LOCAL_CUTOFF_TIME)
    local_days = history.where(is_local).select(day.alias("_day")).distinct()
    others = history.where(~is_local | cutoff.isNull())
    week = F.when(is_week_cutoff(cutoff), day)
    restamped = F.timestamp_add("SECOND", F.lit(86399), week.cast("timestamp_ntz"))
    return history.where(is_local).unionByName(
        others.join(local_days, week == F.col("_day"), "left_anti")
        .withColumn("fecha_corte", F.coalesce(restamped, cutoff)))


def history_cutoff_repair(spark: SparkSession, target: ReportTable) -> DataFrame:
    """Bring the weeks loaded twice or under the fixed offset to one local-cutoff load."""
    return target.replace(repaired_rows(target.read()))
