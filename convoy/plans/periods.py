"""Reporting periods for many run requests at once.

A run request is either ``weekly`` (the last complete local week before its
``as_of``) or ``range`` (an inclusive local date range given day first).
Each job here derives the period of every request as column expressions,
so one job covers any number of requests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from convoy.functions import time as T
from convoy.settings import LOCAL_TZ
from convoy.sources.tables import FleetTables

WEEKLY = "weekly"
RANGE = "range"


def run_periods(runs: DataFrame, tz: str = LOCAL_TZ) -> DataFrame:
    """Every run request with ``start_ts``, ``end_ts`` and ``valid``.

    Bounds are NULL for a range with a missing field or an impossible date.
    A reversed range keeps its bounds but is not valid.
    """
    week_start, week_end = T.previous_week_bounds(F.col("as_of"), tz)
    range_start, range_end = T.range_bounds(F.col("dia_i"), F.col("mes_i"), F.col("ano_i"),
                                            F.col("dia_f"), F.col("mes_f"), F.col("ano_f"), tz)
    is_weekly = F.col("kind") == F.lit(WEEKLY)
    is_range = F.col("kind") == F.lit(RANGE)
    whole = is_range & range_start.isNotNull() & range_end.isNotNull()
    return (
        runs.withColumn("start_ts", F.when(is_weekly, week_start).when(whole, range_start))
        .withColumn("end_ts", F.when(is_weekly, week_end).when(whole, range_end))
        .withColumn("valid", F.coalesce(F.col("start_ts") <= F.col("end_ts"), F.lit(False)))
        .withColumn("match_end", is_range)
    )


def previous_week_bounds(spark: SparkSession, data_dir: str, tz: str = LOCAL_TZ) -> DataFrame:
    """For every request's ``as_of``, the bounds of the last complete local week."""
    start, end = T.previous_week_bounds(F.col("as_of"), tz)
    return FleetTables(spark, data_dir).runs().select(
        "run_id", "as_of", start.alias("start_ts"), end.alias("end_ts"))


def date_range_bounds(spark: SparkSession, data_dir: str, tz: str = LOCAL_TZ) -> DataFrame:
    """For every range request, its inclusive local bounds and whether it is valid."""
    runs = FleetTables(spark, data_dir).runs().where(F.col("kind") == F.lit(RANGE))
    return run_periods(runs, tz).select("run_id", "start_ts", "end_ts", "valid")


def format_iso_bounds(spark: SparkSession, data_dir: str, tz: str = LOCAL_TZ) -> DataFrame:
    """Each request's bounds as the API's ISO text, in UTC and as local wall time."""
    p = run_periods(FleetTables(spark, data_dir).runs(), tz)
    return p.select(
        "run_id",
        T.iso_utc(F.col("start_ts")).alias("start_iso"),
        T.iso_utc(F.col("end_ts")).alias("end_iso"),
        T.iso_local(F.col("start_ts"), tz).alias("start_local_iso"),
        T.iso_local(F.col("end_ts"), tz).alias("end_local_iso"),
    )


def epoch_millis_bounds(spark: SparkSession, data_dir: str, tz: str = LOCAL_TZ) -> DataFrame:
    """Each request's bounds as epoch milliseconds, the trips endpoint's form."""
    p = run_periods(FleetTables(spark, data_dir).runs(), tz)
    return p.select("run_id", F.unix_millis("start_ts").alias("start_ms"),
                    F.unix_millis("end_ts").alias("end_ms"))


def stamp_cutoff(spark: SparkSession, data_dir: str, tz: str = LOCAL_TZ) -> DataFrame:
    """Each request's load key: the local cutoff and the fixed six-hour form."""
    p = run_periods(FleetTables(spark, data_dir).runs(), tz)
    return p.select("run_id", T.local_cutoff(F.col("end_ts"), tz).alias("fecha_corte"),
                    T.fixed_cutoff(F.col("end_ts")).alias("fecha_corte_fixed"))
