"""Reading the report table's load history.

A week is *loaded* when the report table holds a row whose ``fecha_corte``
is that week's Sunday at 23:59:59 (local cutoff) or 22:59:59 (the fixed
six-hour offset older loads used during daylight time).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from convoy.functions import time as T
from convoy.operators import dimensions as dims
from convoy.plans import periods as periods_mod
from convoy.plans.report import daily_group_trips
from convoy.settings import DEFAULT_GROUPS, LOCAL_TZ
from convoy.sources.tables import FleetTables

LOCAL_CUTOFF_TIME = "23:59:59"
FIXED_CUTOFF_TIME = "22:59:59"


def cutoff_time(fecha_corte: Column) -> Column:
    return F.date_format(fecha_corte, "HH:mm:ss")


def is_week_cutoff(fecha_corte: Column) -> Column:
    return cutoff_time(fecha_corte).isin(LOCAL_CUTOFF_TIME, FIXED_CUTOFF_TIME)


def loaded_days(history: DataFrame) -> DataFrame:
    """Distinct dates that hold a loaded period under either cutoff."""
    return history.where(is_week_cutoff(F.col("fecha_corte"))).select(
        F.to_date("fecha_corte").alias("load_date")).distinct()


def scan_loaded_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and distinct groups per stored cutoff."""
    h = FleetTables(spark, data_dir).report_history()
    return h.groupBy("fecha_corte").agg(F.count(F.lit(1)).alias("rows"),
                                        F.countDistinct("parentTagId").alias("groups"))


def dst_duplicate_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sundays loaded twice: once under 22:59:59 and once under 23:59:59."""
    h = FleetTables(spark, data_dir).report_history().where(is_week_cutoff(F.col("fecha_corte")))
    t = cutoff_time(F.col("fecha_corte"))
    g = h.groupBy(F.to_date("fecha_corte").alias("local_sunday")).agg(
        F.sum((t == F.lit(FIXED_CUTOFF_TIME)).cast("int")).cast("bigint").alias("rows_2259"),
        F.sum((t == F.lit(LOCAL_CUTOFF_TIME)).cast("int")).cast("bigint").alias("rows_2359"))
    return g.where((F.col("rows_2259") > 0) & (F.col("rows_2359") > 0))


def pending_periods(runs: DataFrame, history: DataFrame, tz: str = LOCAL_TZ) -> DataFrame:
    """Valid run requests whose cutoff is not yet loaded, one request per cutoff.

    Requests sharing a cutoff keep the lowest ``run_id``: a min over a struct
    led by ``run_id``, a plain aggregate with no sort.
    """
    p = (periods_mod.run_periods(runs, tz).where(F.col("valid"))
         .withColumn("fecha_corte", T.local_cutoff(F.col("end_ts"), tz))
         .withColumn("load_date", F.to_date("fecha_corte")))
    p = p.join(loaded_days(history), "load_date", "left_anti")
    first = p.groupBy("fecha_corte").agg(
        F.min(F.struct("run_id", "start_ts", "end_ts")).alias("r"))
    return first.select(F.col("r.run_id").alias("run_id"),
                        F.col("r.start_ts").alias("period_start"),
                        F.col("r.end_ts").alias("period_end"), "fecha_corte")


def skip_loaded_periods(spark: SparkSession, data_dir: str, tz: str = LOCAL_TZ) -> DataFrame:
    """From all run requests, the valid periods the report table does not yet hold."""
    t = FleetTables(spark, data_dir)
    return pending_periods(t.runs(), t.report_history(), tz)


def event_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Behaviour types in the scores that the report table has no column for.

    The table's columns are read from its schema, not its rows.
    """
    t = FleetTables(spark, data_dir)
    columns = t.report_history().columns
    types = t.scores().select(
        "startTime",
        F.explode(F.array_distinct(F.transform(F.coalesce("behaviors", F.array()),
                                               lambda b: b["behaviorType"]))).alias("behaviorType"))
    drift = types.where(F.col("behaviorType").isNotNull() & ~F.col("behaviorType").isin(columns))
    return drift.groupBy("behaviorType").agg(F.min("startTime").alias("first_start"),
                                             F.count(F.lit(1)).alias("score_rows"))


def weekly_group_assignment(tags: DataFrame, vehicles: DataFrame, trips: DataFrame,
                            groups: Sequence[str], tz: str = LOCAL_TZ) -> DataFrame:
    """Assigned and total trips per group name and report week (Monday to Sunday 23:59:59)."""
    vehicle_groups = dims.attributed_vehicles(tags, vehicles, groups)
    daily = daily_group_trips(trips, vehicle_groups, tz)
    in_week = ~(F.col("tail") & (F.weekday("local_date") == 6))
    return daily.where(in_week).groupBy(
        "parentTagName", T.week_monday(F.col("local_date")).alias("week_start")).agg(
        F.sum("assigned").cast("bigint").alias("current_assigned"),
        F.sum("trips").cast("bigint").alias("current_total"))


def history_restatement_diff(spark: SparkSession, data_dir: str,
                             groups: Sequence[str] = DEFAULT_GROUPS, tz: str = LOCAL_TZ) -> DataFrame:
    """Stored trip counts of each loaded week against what the trips give today."""
    t = FleetTables(spark, data_dir)
    stored = t.report_history().select(
        "fecha_corte", "parentTagId", "parentTagName",
        F.col("viajesAsignados").alias("stored_assigned"),
        F.col("totalViajes").alias("stored_total")).distinct()
    stored = stored.withColumn("week_start", F.date_sub(F.to_date("fecha_corte"), 6))
    current = weekly_group_assignment(t.tags(), t.vehicles(), t.trips(), groups, tz)
    return stored.join(current, ["parentTagName", "week_start"], "left").select(
        "fecha_corte", "parentTagId", "parentTagName", "stored_assigned", "stored_total",
        "current_assigned", "current_total",
        (F.col("current_total") - F.col("stored_total")).alias("delta_total"))
