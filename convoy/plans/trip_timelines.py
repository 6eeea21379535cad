"""Per-vehicle and per-driver timelines: overlaps, idle gaps and shifts.

Intervals are the distinct (start, end) pairs parsed from the trip rows with
``end >= start``; other rows are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from convoy.functions.trips import epoch_ms, is_real_driver, is_unassigned
from convoy.operators import intervals as iv
from convoy.operators.sequences import frequent_sequences
from convoy.sources.tables import FleetTables


def trip_intervals(trips: DataFrame, *keys: str) -> DataFrame:
    t = trips.select(*keys, epoch_ms(F.col("startMs")).alias("start"),
                     epoch_ms(F.col("endMs")).alias("end"))
    return t.where(F.col("start").isNotNull() & (F.col("end") >= F.col("start"))).distinct()


def trip_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vehicle, trips overlapping another trip and the peak number at once."""
    t = trip_intervals(FleetTables(spark, data_dir).trips(), "vehicleId")
    return iv.overlaps(t, "vehicleId").select("vehicleId", "trips", "overlapping",
                                              "max_concurrent")


def vehicle_idle_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vehicle, the idle time between consecutive trips."""
    t = trip_intervals(FleetTables(spark, data_dir).trips(), "vehicleId")
    return iv.idle_gaps(t, "vehicleId").select("vehicleId", "intervals", "gaps", "idle_hours",
                                               "max_idle_hours")


def driver_shifts(spark: SparkSession, data_dir: str, break_hours: float = 4) -> DataFrame:
    """Each real driver's trips grouped into shifts separated by long breaks."""
    trips = FleetTables(spark, data_dir).trips().where(is_real_driver(F.col("driverId")))
    t = trip_intervals(trips, "vehicleId", "driverId")
    s = iv.sessions(t, "driverId", int(break_hours * 3_600_000))
    return s.select("driverId", F.col("session_no").cast("int").alias("shift_no"),
                    F.timestamp_millis("start").alias("shift_start"), F.timestamp_millis("end").alias("shift_end"),
                    F.col("intervals").alias("trips"), (F.col("busy_ms") / F.lit(3_600_000)).alias("drive_hours"))


def frequent_vehicle_sequences(spark: SparkSession, data_dir: str, min_shifts: int = 20, break_hours: float = 4) -> DataFrame:
    """Vehicles that drivers often take one after another within a shift, whatever the length of the sequence."""
    trips = FleetTables(spark, data_dir).trips().where(is_real_driver(F.col("driverId")))
    shifts = iv.sessions(trip_intervals(trips, "vehicleId", "driverId"), "driverId", int(break_hours * 3_600_000), part="vehicleId")
    found = frequent_sequences(shifts.select("driverId", F.col("rows.vehicleId").alias("taken")), "taken", "driverId", min_shifts)
    return found.select(F.array_join("pattern", ">").alias("vehicles"), F.size("pattern").alias("length"),
                        F.col("sequences").alias("shifts"), F.col("owners").alias("drivers"))


def suggest_trip_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who probably drove each trip without a driver: whoever drove the vehicle both just before and just after.

    A neighbouring trip that several drivers tie for names nobody.
    """
    rows = trip_intervals(FleetTables(spark, data_dir).trips(), "vehicleId", "driverId")
    open_trips = rows.where(is_unassigned(F.col("driverId"))).drop("driverId")
    driven = rows.where(is_real_driver(F.col("driverId")))
    only_driver = F.when(F.min("driverId") == F.max("driverId"), F.min("driverId")).alias("value")
    before = iv.latest_at_or_before(
        open_trips.withColumn("at", F.col("start")),
        driven.groupBy("vehicleId", F.col("end").alias("at")).agg(only_driver), "vehicleId").withColumnRenamed("found", "before")
    both = iv.latest_at_or_before(
        before.withColumn("at", -F.col("end")),
        driven.groupBy("vehicleId", (-F.col("start")).alias("at")).agg(only_driver), "vehicleId")
    previous, following = F.col("before.value"), F.col("found.value")
    hour = F.lit(3_600_000)
    return both.select(
        "vehicleId", F.timestamp_millis("start").alias("start_ts"), F.timestamp_millis("end").alias("end_ts"),
        previous.alias("previous_driver"), following.alias("next_driver"),
        F.when(previous == following, previous).alias("suggested_driver"),
        ((F.col("start") - F.col("before.at")) / hour).alias("gap_before_hours"),
        ((-F.col("found.at") - F.col("end")) / hour).alias("gap_after_hours"))


def driver_double_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips that one driver seems to make in two vehicles at once, a sign of shared or forgotten logins."""
    trips = FleetTables(spark, data_dir).trips().where(is_real_driver(F.col("driverId")))
    pairs = iv.pairs_at_once(trip_intervals(trips, "vehicleId", "driverId"), "driverId", "vehicleId")
    swap = F.col("first.vehicleId") > F.col("second.vehicleId")
    a, b = F.when(swap, F.col("second")).otherwise(F.col("first")), F.when(swap, F.col("first")).otherwise(F.col("second"))
    overlap = F.least("first.end", "second.end") - F.col("second.start")
    return pairs.select(
        "driverId", a["vehicleId"].alias("vehicle_a"), F.timestamp_millis(a["start"]).alias("start_a"), F.timestamp_millis(a["end"]).alias("end_a"),
        b["vehicleId"].alias("vehicle_b"), F.timestamp_millis(b["start"]).alias("start_b"), F.timestamp_millis(b["end"]).alias("end_b"),
        (overlap / 60_000).alias("overlap_minutes"))
