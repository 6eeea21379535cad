"""Trips: period selection, group attribution and assignment ratios.

Trips are by far the largest input, and one pool vehicle can hold a large
share of them.  Every aggregate here therefore groups trips by vehicle
first, so the map-side partial aggregation collapses hot vehicles before any
shuffle, and only then joins the (much smaller) per-vehicle result to the
vehicle dimension.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from convoy.functions.time import Period
from convoy.functions.trips import assigned_flag, epoch_ms


def trips_in_period(trips: DataFrame, period: Period) -> DataFrame:
    """Trip rows whose parsed start lies within the period, bounds included.

    Between bounds of equally many digits, numbers sort like their text.  That
    wider range on the text lets the Parquet scan skip what other periods hold;
    texts under "1" stay in, as they may have leading zeros.
    """
    low, high = map(str, period.outer_ms())
    if len(low) == len(high):
        trips = trips.where(F.col("startMs").between(low, f"{high}.0") | (F.col("startMs") < "1"))
    return trips.where(epoch_ms(F.col("startMs")).between(period.start_ms, period.end_ms))


def flag_trips(trips: DataFrame) -> DataFrame:
    """Trip columns of the report plus ``indicador`` (1 = a driver was assigned)."""
    return trips.select(
        F.col("vehicleId").cast("string").alias("vehicleId"),
        F.col("startMs").cast("string").alias("startMs"),
        F.col("endMs").cast("string").alias("endMs"),
        F.col("driverId").cast("string").alias("driverId"),
        assigned_flag(F.col("driverId")).alias("indicador"),
    )


def trips_to_vehicles(trips: DataFrame, attribution: DataFrame) -> DataFrame:
    """Each trip with its assignment flag and the group name of its vehicle."""
    return flag_trips(trips).join(
        attribution.select("vehicleId", "parentTagName"), "vehicleId", "left"
    ).select("vehicleId", "startMs", "endMs", "driverId", "indicador", "parentTagName")


def per_vehicle_counts(trips: DataFrame, *keys: str) -> DataFrame:
    """Trips and assigned trips per vehicle (and extra keys), before any join."""
    return trips.groupBy(F.col("vehicleId").cast("string").alias("vehicleId"), *keys).agg(
        F.sum(assigned_flag(F.col("driverId"))).cast("bigint").alias("assigned"),
        F.count(F.lit(1)).alias("trips"),
    )


def with_dated_parent(trips: DataFrame, tag_history: DataFrame) -> DataFrame:
    """``trips`` with ``parentTagId``: the parent of its vehicle's first tag when the trip started.

    ``tag_history`` has the spans (vehicleId, parentTagId, valid_from), each
    valid until the vehicle's next.  A start before the first takes that one;
    a vehicle without spans, or a trip without a start, has no parent.
    """
    spans = tag_history.groupBy(F.col("vehicleId").cast("string").alias("_vehicle")).agg(
        F.sort_array(F.collect_list(F.struct("valid_from", "parentTagId"))).alias("_spans"))
    start = epoch_ms(F.col("startMs"))
    begun = F.filter("_spans", lambda s: F.unix_micros(s["valid_from"]) <= start * 1000)
    span = F.coalesce(F.try_element_at(begun, F.lit(-1)), F.get("_spans", 0))
    return trips.join(spans, F.col("vehicleId").cast("string") == F.col("_vehicle"), "left").withColumn(
        "parentTagId", F.when(start.isNotNull(), span["parentTagId"])).drop("_vehicle", "_spans")


def assignment_ratio(trips: DataFrame, attribution: DataFrame, key: str = "vehicleId") -> DataFrame:
    """Per group name: assigned trips, all trips and their share.

    Groups that share a name pool their trips.  Trips of vehicles without a
    group do not count.  ``attribution`` names the group of each ``key``, by
    default the vehicle.
    """
    extra = [key] if key != "vehicleId" else []
    counts = per_vehicle_counts(trips, *extra).join(attribution.select(key, "parentTagName"), key)
    return counts.groupBy("parentTagName").agg(
        F.sum("assigned").cast("bigint").alias("viajesAsignados"),
        F.sum("trips").cast("bigint").alias("totalViajes"),
    ).withColumn("proporcionAsignados", F.col("viajesAsignados") / F.col("totalViajes"))
