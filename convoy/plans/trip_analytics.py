"""Trip analytics: weekly and daily activity of vehicles, drivers and groups.

Shared rules: a trip's start is the integer in ``startMs`` (a ``.0`` suffix
allowed); rows without one are ignored.  Its week is the local
Monday-to-Sunday week holding the start, identified by that Monday's date.
Repeated rows count each time.

Scale: every job first aggregates trips per vehicle (and week or day), so
the hot pool vehicle is collapsed by the map-side partial aggregate, and
only the vehicle-level result is joined to the vehicle dimension.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from convoy.functions import time as T
from convoy.functions.trips import (assigned_flag, drive_ms, epoch_ms, is_real_driver,
                                    is_unassigned, with_trip_times)
from convoy.functions.units import MS_PER_HOUR
from convoy.operators import dimensions as dims
from convoy.settings import DEFAULT_GROUPS, LOCAL_TZ
from convoy.sources.tables import FleetTables


def started_trips(trips: DataFrame, tz: str = LOCAL_TZ) -> DataFrame:
    """Trips with a parsed start, plus local date and week Monday."""
    return with_trip_times(trips, tz).where(F.col("start_ms").isNotNull())


def vehicle_week_counts(trips: DataFrame, tz: str = LOCAL_TZ) -> DataFrame:
    """Per vehicle and week: trips, assigned, unassigned, distance and drive time."""
    t = started_trips(trips, tz)
    dur = drive_ms(F.col("start_ms"), F.col("end_ms"))
    return t.groupBy("vehicleId", "week_start").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum(assigned_flag(F.col("driverId"))).cast("bigint").alias("assigned"),
        F.sum(is_unassigned(F.col("driverId")).cast("int")).cast("bigint").alias("unassigned"),
        F.sum("distanceMeters").alias("metres"),
        F.count("distanceMeters").alias("with_distance"),
        F.sum(dur).alias("drive_ms"),
    )


def group_week_counts(tags: DataFrame, vehicles: DataFrame, trips: DataFrame,
                      groups: Sequence[str], tz: str = LOCAL_TZ) -> DataFrame:
    """``vehicle_week_counts`` of attributed vehicles, with their group name."""
    attributed = dims.attributed_vehicles(tags, vehicles, groups).select("vehicleId",
                                                                          "parentTagName")
    return vehicle_week_counts(trips, tz).join(attributed, "vehicleId")


def vehicle_assignment_ratio(spark: SparkSession, data_dir: str, tz: str = LOCAL_TZ) -> DataFrame:
    """Share of each vehicle's weekly trips with an assigned driver, known vehicle or not."""
    c = vehicle_week_counts(FleetTables(spark, data_dir).trips(), tz)
    return c.select("vehicleId", "week_start", "trips", "assigned",
                    (F.col("assigned") / F.col("trips")).alias("ratio"))


def driver_weekly_activity(spark: SparkSession, data_dir: str, tz: str = LOCAL_TZ) -> DataFrame:
    """Per real driver and week: trips, distinct vehicles and hours at the wheel."""
    t = started_trips(FleetTables(spark, data_dir).trips(), tz).where(is_real_driver(F.col("driverId")))
    per_vehicle = t.groupBy("driverId", "week_start", "vehicleId").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum(drive_ms(F.col("start_ms"), F.col("end_ms"))).alias("drive_ms"))
    return per_vehicle.groupBy("driverId", "week_start").agg(
        F.sum("trips").cast("bigint").alias("trips"),
        F.count(F.lit(1)).alias("vehicles"),
        (F.coalesce(F.sum("drive_ms"), F.lit(0)) / F.lit(MS_PER_HOUR)).alias("drive_hours"),
    )


def _group_week_totals(spark, data_dir, groups, tz) -> DataFrame:
    t = FleetTables(spark, data_dir)
    return group_week_counts(t.tags(), t.vehicles(), t.trips(), groups, tz)


def assignment_ratio_trend(spark: SparkSession, data_dir: str,
                           groups: Sequence[str] = DEFAULT_GROUPS, tz: str = LOCAL_TZ) -> DataFrame:
    """Each group name's weekly assigned share next to the share seven days earlier."""
    weekly = _group_week_totals(spark, data_dir, groups, tz).groupBy("parentTagName", "week_start").agg(
        (F.sum("assigned") / F.sum("trips")).alias("ratio"))
    prev = weekly.select("parentTagName", F.date_add("week_start", 7).alias("week_start"),
                         F.col("ratio").alias("prev_ratio"))
    return weekly.join(prev, ["parentTagName", "week_start"], "left").select(
        "parentTagName", "week_start", "ratio", "prev_ratio",
        (F.col("ratio") - F.col("prev_ratio")).alias("change"))


def assignment_change_by_vehicle(spark: SparkSession, data_dir: str,
                                 groups: Sequence[str] = DEFAULT_GROUPS, tz: str = LOCAL_TZ) -> DataFrame:
    """How much each vehicle moved its group's assigned share against the week before.

    A vehicle counts for its assigned trips beyond what the group's mean share
    of both weeks would give it.  The contributions of a group and week add up
    to the change of its share, so growth and a better share aren't mixed up.
    """
    keys = ["parentTagName", "week_start"]
    now = _group_week_totals(spark, data_dir, groups, tz).groupBy(*keys, "vehicleId").agg(
        F.sum("trips").cast("bigint").alias("trips"), F.sum("assigned").cast("bigint").alias("assigned"))
    # Each count appears in its own week and, as the earlier one, in the next.
    earlier = now.select("parentTagName", F.date_add("week_start", 7).alias("week_start"), "vehicleId",
                         F.col("trips").alias("prev_trips"), F.col("assigned").alias("prev_assigned"))
    counts = ["trips", "assigned", "prev_trips", "prev_assigned"]
    both = now.unionByName(earlier, allowMissingColumns=True).groupBy(*keys, "vehicleId").agg(
        *[F.coalesce(F.sum(c), F.lit(0).cast("bigint")).alias(c) for c in counts])
    totals = both.groupBy(*keys).agg(*[F.sum(c).alias(f"_{c}") for c in counts]).where("_trips > 0 AND _prev_trips > 0")
    mean = (F.col("_assigned") / F.col("_trips") + F.col("_prev_assigned") / F.col("_prev_trips")) / 2
    change = ((F.col("assigned") - mean * F.col("trips")) / F.col("_trips")
              - (F.col("prev_assigned") - mean * F.col("prev_trips")) / F.col("_prev_trips"))
    return both.join(totals, keys).select(*keys, "vehicleId", *counts, F.round(change, 9).alias("contribution"))


def top_unassigned_vehicles(spark: SparkSession, data_dir: str, k: int = 5,
                            groups: Sequence[str] = DEFAULT_GROUPS, tz: str = LOCAL_TZ) -> DataFrame:
    """Per group name and week, the ``k`` vehicles with most trips without a driver.

    The rank filter lets Spark keep only ``k`` rows per group and week in each
    task before the shuffle (window group limit).
    """
    c = _group_week_totals(spark, data_dir, groups, tz).where(F.col("unassigned") >= 1)
    w = Window.partitionBy("parentTagName", "week_start").orderBy(F.desc("unassigned"),
                                                                  F.asc("vehicleId"))
    return (c.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("parentTagName", "week_start", "rank", "vehicleId", "unassigned", "trips"))


def trip_distance_by_group(spark: SparkSession, data_dir: str,
                           groups: Sequence[str] = DEFAULT_GROUPS, tz: str = LOCAL_TZ) -> DataFrame:
    """Per group name and week, kilometres and hours according to the trips themselves."""
    g = _group_week_totals(spark, data_dir, groups, tz).groupBy("parentTagName", "week_start").agg(
        F.sum("trips").cast("bigint").alias("trips"),
        (F.sum("metres") / F.lit(1000)).alias("km"),
        F.sum("with_distance").alias("with_distance"),
        (F.sum("drive_ms") / F.lit(MS_PER_HOUR)).alias("hours"),
    )
    return g.select("parentTagName", "week_start", "trips", "km",
                    (F.col("km") / F.col("with_distance")).alias("km_per_trip"), "hours")


def group_week_rollup(spark: SparkSession, data_dir: str,
                      groups: Sequence[str] = DEFAULT_GROUPS, tz: str = LOCAL_TZ) -> DataFrame:
    """Trips and assigned trips per group and week, per group, and fleet-wide, in one pass."""
    c = _group_week_totals(spark, data_dir, groups, tz)
    r = c.rollup("parentTagName", "week_start").agg(
        F.sum("trips").cast("bigint").alias("trips"),
        F.sum("assigned").cast("bigint").alias("assigned"),
        F.grouping_id().alias("gid"))
    level = (F.when(F.col("gid") == 0, F.lit("group_week")).when(F.col("gid") == 1, F.lit("group"))
             .otherwise(F.lit("all")))
    return r.select(level.alias("level"), "parentTagName", "week_start", "trips", "assigned")


def daily_trip_counts(spark: SparkSession, data_dir: str, tz: str = LOCAL_TZ) -> DataFrame:
    """Trips, assigned trips and active vehicles per local calendar day."""
    t = started_trips(FleetTables(spark, data_dir).trips(), tz)
    per_vehicle = t.groupBy("local_date", "vehicleId").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum(assigned_flag(F.col("driverId"))).alias("assigned"))
    return per_vehicle.groupBy("local_date").agg(
        F.sum("trips").cast("bigint").alias("trips"),
        F.sum("assigned").cast("bigint").alias("assigned"),
        F.count(F.lit(1)).alias("vehicles"))


def hourly_weekday_heatmap(spark: SparkSession, data_dir: str, tz: str = LOCAL_TZ) -> DataFrame:
    """Trip starts by local weekday (1 = Monday) and hour, with their share of all starts.

    The aggregate has at most 7 x 24 rows, so the share's total is a window
    over that bounded table.
    """
    t = started_trips(FleetTables(spark, data_dir).trips(), tz)
    wall = T.local_wall_from_millis(F.col("start_ms"), tz)
    cells = t.groupBy((F.weekday(wall) + 1).alias("weekday"), F.hour(wall).alias("hour")).agg(
        F.count(F.lit(1)).alias("trips"))
    return cells.withColumn("share", F.col("trips") / F.sum("trips").over(Window.partitionBy()))


def late_trips(spark: SparkSession, data_dir: str, grace_hours: int = 24,
               tz: str = LOCAL_TZ) -> DataFrame:
    """Per week, trips that landed more than ``grace_hours`` after the week's end."""
    t = started_trips(FleetTables(spark, data_dir).trips(), tz)
    week_end = T.day_last_second(F.date_add("week_start", 6), tz)
    delay_h = (F.unix_micros("landedAt") - F.unix_micros(week_end)) / F.lit(3_600_000_000)
    late = delay_h > F.lit(grace_hours)
    g = t.withColumn("delay_h", delay_h).withColumn("late", late).groupBy("week_start").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum(F.col("late").cast("int")).cast("bigint").alias("late_trips"),
        F.max(F.when(F.col("late"), F.col("delay_h"))).alias("max_delay_hours"))
    return g.select("week_start", "trips", "late_trips",
                    (F.col("late_trips") / F.col("trips")).alias("late_share"), "max_delay_hours")


def orphan_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips whose vehicle is missing from the vehicle list, summarised per vehicle ID.

    Trips are summarised per vehicle before the anti join, so only one row
    per vehicle ID meets the vehicle table.
    """
    t = FleetTables(spark, data_dir)
    start = epoch_ms(F.col("startMs"))
    per_vehicle = t.trips().groupBy("vehicleId").agg(
        F.count(F.lit(1)).alias("trips"), F.min(start).alias("first_ms"), F.max(start).alias("last_ms"))
    known = t.vehicles().select(F.col("id").alias("vehicleId"))
    return per_vehicle.join(known, "vehicleId", "left_anti").select(
        "vehicleId", "trips", F.timestamp_millis("first_ms").alias("first_start"),
        F.timestamp_millis("last_ms").alias("last_start"))


def driver_vehicle_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which real drivers drove which vehicles, how often and over what span."""
    t = FleetTables(spark, data_dir).trips().where(is_real_driver(F.col("driverId")))
    start = epoch_ms(F.col("startMs"))
    return t.groupBy("driverId", "vehicleId").agg(
        F.count(F.lit(1)).alias("trips"),
        F.timestamp_millis(F.min(start)).alias("first_start"),
        F.timestamp_millis(F.max(start)).alias("last_start"))


def fleet_utilization(spark: SparkSession, data_dir: str,
                      first_week: dt.date = dt.date(2022, 8, 1),
                      last_week: dt.date = dt.date(2023, 1, 23),
                      groups: Sequence[str] = DEFAULT_GROUPS, tz: str = LOCAL_TZ) -> DataFrame:
    """Per group name and week, the share of the group's vehicles that made a trip."""
    t = FleetTables(spark, data_dir)
    group_dim = dims.group_dimension(t.tags(), groups)
    attributed = dims.vehicle_group_attribution(dims.vehicle_dimension(t.vehicles()), group_dim, groups)
    fleet = attributed.groupBy("parentTagName").agg(F.count(F.lit(1)).alias("vehicles"))
    weeks = F.sequence(F.lit(first_week), F.lit(last_week), F.expr("INTERVAL 7 DAYS"))
    grid = (group_dim.select("parentTagName").distinct()
            .join(fleet, "parentTagName", "left")
            .select("parentTagName", F.coalesce("vehicles", F.lit(0)).alias("vehicles"),
                    F.explode(weeks).alias("week_start")))
    active = (vehicle_week_counts(t.trips(), tz).select("vehicleId", "week_start")
              .join(attributed.select("vehicleId", "parentTagName"), "vehicleId")
              .groupBy("parentTagName", "week_start").agg(F.count(F.lit(1)).alias("active_vehicles")))
    return grid.join(active, ["parentTagName", "week_start"], "left").select(
        "parentTagName", "week_start", "vehicles",
        F.coalesce("active_vehicles", F.lit(0)).alias("active_vehicles"),
        F.when(F.col("vehicles") > 0, F.coalesce("active_vehicles", F.lit(0)) / F.col("vehicles"))
        .alias("utilization"))
