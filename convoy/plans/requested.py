"""Answers for every run request at once: what was known when it was asked, and trip durations from stored summaries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from convoy.functions import time as T
from convoy.functions.trips import assigned_flag, drive_ms, epoch_ms
from convoy.operators import dimensions as dims
from convoy.plans.periods import run_periods
from convoy.plans.report import PERIOD_KEY, period_days
from convoy.session import write_scratch
from convoy.settings import DEFAULT_GROUPS, LOCAL_TZ
from convoy.sources.tables import FleetTables

def counts_as_known(trips: DataFrame, questions: DataFrame) -> DataFrame:
    """For each question, its days' trips by group name: those landed by then (``known``) and all (``final``), each with ``assigned`` and ``trips``.

    ``trips`` has parentTagName, local_date, ``tail`` (started after the day's last second), at_us (when it landed) and assigned (0 or 1);
    ``questions`` a row for each run_id, parentTagName and local_date, with at_us and ``whole`` (the tail counts, too).
    Both meet in the order of time, so one running total per group and day answers all its questions.
    """
    events = trips.withColumn("trips", F.lit(1)).unionByName(questions, allowMissingColumns=True)
    by_time = Window.partitionBy("parentTagName", "local_date").orderBy("at_us", F.col("run_id").isNotNull())
    frames = {"known": by_time.rowsBetween(Window.unboundedPreceding, Window.currentRow),
              "final": by_time.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)}
    sums = {f"{kind}_{count}{part}": F.sum(F.when(F.col("tail") == (part == "_tail"), F.col(count))).over(frame)
            for kind, frame in frames.items() for count in ("assigned", "trips") for part in ("", "_tail")}
    return events.select("run_id", "parentTagName", "whole", *[x.alias(c) for c, x in sums.items()]).where("run_id IS NOT NULL").groupBy(
        "run_id", "parentTagName").agg(*[
            F.sum(F.coalesce(c, F.lit(0)) + F.when(F.col("whole"), F.coalesce(f"{c}_tail", F.lit(0))).otherwise(0)).cast("bigint").alias(c)
            for c in sums if not c.endswith("_tail")])


def reports_as_known(spark: SparkSession, data_dir: str, groups: Sequence[str] = DEFAULT_GROUPS, tz: str = LOCAL_TZ) -> DataFrame:
    """Each group's assigned share for every requested run, as known when it was asked for and as known today."""
    t = FleetTables(spark, data_dir)
    runs = run_periods(t.runs(), tz).where("valid")
    start = F.col("start_ms")
    vehicles = dims.attributed_vehicles(t.tags(), t.vehicles(), groups).select("vehicleId", "parentTagName")
    trips = t.trips().withColumn("start_ms", epoch_ms(F.col("startMs"))).where(start.isNotNull()).select(
        "vehicleId", T.local_date_from_millis(start, tz).alias("local_date"), T.after_last_second(start, tz).alias("tail"),
        F.unix_micros("landedAt").alias("at_us"), assigned_flag(F.col("driverId")).alias("assigned"))
    days = period_days(runs.select("run_id", "as_of", *PERIOD_KEY), tz, "run_id", "as_of")
    questions = days.crossJoin(F.broadcast(vehicles.select("parentTagName").distinct())).select(
        "run_id", "parentTagName", "local_date", F.unix_micros("as_of").alias("at_us"), (F.col("local_date") < F.col("last_day")).alias("whole"))
    found = counts_as_known(trips.join(vehicles, "vehicleId").drop("vehicleId"), questions).where("final_trips > 0")
    return found.select("run_id", "parentTagName", *[x for kind in ("known", "final") for x in (
        f"{kind}_assigned", F.col(f"{kind}_trips").alias(f"{kind}_total"),
        F.try_divide(F.col(f"{kind}_assigned"), F.col(f"{kind}_trips")).alias(f"{kind}_ratio"))])


def duration_summaries(trips: DataFrame, vehicles: DataFrame, tz: str = LOCAL_TZ, size: int = 1024) -> DataFrame:
    """Per group name and local start date, the number of trip durations and a mergeable sketch of their minutes.

    A quantile from sketches of this size is off by about 0.3% of the ranks,
    however many are merged; one takes at most some 25 KB.
    """
    start = epoch_ms(F.col("startMs"))
    minutes = drive_ms(start, epoch_ms(F.col("endMs"))) / F.lit(60_000)
    rows = trips.select("vehicleId", T.local_date_from_millis(start, tz).alias("local_date"), minutes.alias("minutes")).where("minutes IS NOT NULL")
    return rows.join(vehicles.select("vehicleId", "parentTagName"), "vehicleId").groupBy("parentTagName", "local_date").agg(
        F.count("*").alias("trips"), F.kll_sketch_agg_double("minutes", size).alias("sketch"))


def duration_quantiles(periods: DataFrame, summaries: DataFrame, tz: str = LOCAL_TZ, size: int = 1024) -> DataFrame:
    """Trips and median, 90th and 99th percentile minutes per period and group name, from daily summaries alone.

    Periods that begin on the same day share one running merge, so summaries
    are merged once per first day, however many periods there are.
    """
    asked = periods.select(*PERIOD_KEY).distinct().select(
        *PERIOD_KEY, *[F.to_date(T.local_wall(F.col(c), tz)).alias(day) for c, day in (("start_ts", "first_day"), ("end_ts", "last_day"))])
    days = asked.groupBy("first_day").agg(F.max("last_day").alias("until")).select(
        "first_day", F.explode(F.sequence("first_day", "until")).alias("local_date"))
    in_order = Window.partitionBy("first_day", "parentTagName").orderBy("local_date")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    merged = days.join(summaries, "local_date").select(
        "first_day", "parentTagName", "local_date", F.lead("local_date").over(in_order).alias("next_date"),
        F.sum("trips").over(so_far).alias("trips"), F.kll_merge_agg_double("sketch", size).over(so_far).alias("sketch")).select(
        "first_day", "parentTagName", "local_date", "next_date", "trips", *[
            F.kll_sketch_get_quantile_double("sketch", F.lit(q / 100)).alias(f"p{q}_min") for q in (50, 90, 99)])
    # A period's answer is that of its last day with trips.
    return asked.join(merged, "first_day").where("local_date <= last_day AND (next_date IS NULL OR next_date > last_day)").select(
        *PERIOD_KEY, "parentTagName", "trips", "p50_min", "p90_min", "p99_min")


def requested_duration_quantiles(spark: SparkSession, data_dir: str, groups: Sequence[str] = DEFAULT_GROUPS, tz: str = LOCAL_TZ) -> DataFrame:
    """Typical and extreme trip durations per group for every requested period.

    The trips are read once, to store a summary per group and day; all periods
    are then answered from these.
    """
    t = FleetTables(spark, data_dir)
    summaries, _ = write_scratch(duration_summaries(t.trips(), dims.attributed_vehicles(t.tags(), t.vehicles(), groups), tz), "duration-summaries")
    runs = run_periods(t.runs(), tz).where("valid")
    return runs.select("run_id", *PERIOD_KEY).join(duration_quantiles(runs, summaries, tz), PERIOD_KEY).drop(*PERIOD_KEY)
