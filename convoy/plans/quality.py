"""Data-quality jobs: find, explain and set aside input rows the report cannot trust."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from convoy.functions.trips import epoch_ms
from convoy.operators import dimensions as dims
from convoy.session import new_work_dir
from convoy.settings import DEFAULT_GROUPS
from convoy.sources.tables import FleetTables

TRIP_COLUMNS = ["vehicleId", "startMs", "endMs", "driverId", "distanceMeters", "startAddress",
                "endAddress", "landedAt"]
_TIE_ORDER = ["endMs", "driverId", "distanceMeters", "startAddress", "endAddress"]


def _nulls_last(*cols: str) -> list:
    out = []
    for c in cols:
        out += [F.col(c).isNull(), F.col(c)]
    return out


def dedup_trips(trips: DataFrame) -> DataFrame:
    """One row per trip (vehicle and start text), keeping the latest landing.

    The winner is the minimum of a struct that sorts by newest landing, then by
    the other columns with NULLs last; it carries each column once.
    Rows without a start are only merged with identical rows.
    """
    keyed = trips.where(F.col("startMs").isNotNull())
    rank = F.struct((-F.unix_micros("landedAt")).alias("age"), *[
        c for name in _TIE_ORDER for c in (F.col(name).isNull().alias(f"no_{name}"), F.col(name))])
    best = keyed.groupBy("vehicleId", "startMs").agg(
        F.min(rank).alias("w"), F.min("landedAt").alias("first_landed_at"),
        F.count(F.lit(1)).alias("copies"))
    merged = best.select("vehicleId", "startMs", *[f"w.{name}" for name in _TIE_ORDER],
                         F.timestamp_micros(-F.col("w.age")).alias("landedAt"), "first_landed_at", "copies")
    loose = trips.where(F.col("startMs").isNull()).groupBy(*TRIP_COLUMNS).agg(
        F.count(F.lit(1)).alias("copies")).withColumn("first_landed_at", F.col("landedAt"))
    return merged.unionByName(loose.select(*TRIP_COLUMNS, "first_landed_at", "copies"))


def trip_dedup(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Repeated and re-landed trip rows collapsed to one row per trip.

    The result is written as a Parquet table to ``out_path``, by default a fresh
    shared folder, and read back.
    """
    out_path = out_path or new_work_dir(spark, "trips-deduplicated")
    result = dedup_trips(FleetTables(spark, data_dir).trips())
    result.write.mode("overwrite").parquet(out_path)
    return spark.read.parquet(out_path)


def trip_problems(trips: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Trip rows with ``reasons``: every problem that applies, possibly none."""
    known = vehicles.select(F.col("id").alias("vehicleId"), F.lit(True).alias("_known")).distinct()
    start, end = epoch_ms(F.col("startMs")), epoch_ms(F.col("endMs"))
    checks = [
        ("no_start", start.isNull()),
        ("no_end", end.isNull()),
        ("end_before_start", F.coalesce(end < start, F.lit(False))),
        ("unknown_vehicle", F.col("_known").isNull()),
        ("empty_driver", F.coalesce(F.col("driverId") == F.lit(""), F.lit(False))),
    ]
    reasons = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]),
                       lambda r: r.isNotNull())
    return trips.join(known, "vehicleId", "left").withColumn("reasons", reasons).drop("_known")


def trip_validation(spark: SparkSession, data_dir: str, clean_path: str | None = None,
                    quarantine_path: str | None = None) -> DataFrame:
    """Quarantined trip rows, one per row and problem, as written to ``quarantine_path``.

    Rows without a problem go to ``clean_path``.  Both default to fresh shared folders.
    """
    clean_path = clean_path or new_work_dir(spark, "trips-clean")
    quarantine_path = quarantine_path or new_work_dir(spark, "trips-quarantined")
    t = FleetTables(spark, data_dir)
    checked = trip_problems(t.trips(), t.vehicles())
    quarantine = checked.select("vehicleId", "startMs", "endMs", "driverId", "landedAt",
                                F.explode("reasons").alias("reason"))
    checked.where(F.size("reasons") == 0).drop("reasons").write.mode("overwrite").parquet(clean_path)
    quarantine.write.mode("overwrite").parquet(quarantine_path)
    return spark.read.parquet(quarantine_path)


def score_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suspicious weekly score rows, counted per tag, week and reason."""
    t = FleetTables(spark, data_dir)
    known = t.tags().select(F.col("id").alias("tagId"), F.lit(True).alias("_known")).distinct()
    repeats = t.scores().groupBy("tagId", "startTime").agg(F.count(F.lit(1)).alias("_n"))
    types = F.filter(F.transform(F.coalesce("behaviors", F.array()), lambda b: b["behaviorType"]),
                     lambda x: x.isNotNull())
    checks = [
        ("null_score", F.col("tagScore").isNull()),
        ("score_range", F.coalesce((F.col("tagScore") < 0) | (F.col("tagScore") > 100)
                                   | F.isnan("tagScore"), F.lit(False))),
        ("negative_measure", F.coalesce(F.col("driveTimeMilliseconds") < 0, F.lit(False))
         | F.coalesce(F.col("driveDistanceMeters") < 0, F.lit(False))),
        ("null_event_field",
         F.exists(F.coalesce("behaviors", F.array()),
                  lambda b: b["behaviorType"].isNull() | b["count"].isNull())
         | F.exists(F.coalesce("speeding", F.array()),
                    lambda s: s["speedingType"].isNull() | s["durationMilliseconds"].isNull())),
        ("repeated_type", F.size(types) > F.size(F.array_distinct(types))),
        ("unknown_tag", F.col("_known").isNull()),
        ("repeated_request", F.col("_n") > 1),
    ]
    reasons = F.filter(F.array(*[F.when(c, F.lit(n)) for n, c in checks]), lambda r: r.isNotNull())
    rows = (t.scores().join(known, "tagId", "left").join(repeats, ["tagId", "startTime"])
            .select("tagId", "startTime", F.explode(reasons).alias("reason")))
    return rows.groupBy("tagId", "startTime", "reason").agg(F.count(F.lit(1)).alias("score_rows"))


def unattributed_vehicles(spark: SparkSession, data_dir: str,
                          groups: Sequence[str] = DEFAULT_GROUPS) -> DataFrame:
    """Vehicles the report leaves out, each with the first reason that applies."""
    t = FleetTables(spark, data_dir)
    g = dims.group_dimension(t.tags(), groups).select("parentTagId").distinct()
    first = F.get(F.col("tags"), 0)
    v = t.vehicles().select(F.col("id").alias("vehicleId"), F.col("name").alias("vehicleName"),
                            "tags", first["id"].alias("first_tag_id"),
                            first["parentTagId"].alias("first_parent"))
    is_group_parent = g.select(F.col("parentTagId").alias("first_parent"), F.lit(True).alias("_gp"))
    is_group_tag = g.select(F.col("parentTagId").alias("first_tag_id"), F.lit(True).alias("_gt"))
    j = v.join(is_group_parent, "first_parent", "left").join(is_group_tag, "first_tag_id", "left")
    reason = (F.when(F.col("tags").isNull(), F.lit("no_tags"))
              .when(F.size("tags") == 0, F.lit("empty_tags"))
              .when(F.col("_gp").isNotNull(), F.lit(None))
              .when(F.col("_gt").isNotNull(), F.lit("tagged_with_group"))
              .otherwise(F.lit("parent_not_group")))
    return j.withColumn("reason", reason).where(F.col("reason").isNotNull()).select(
        "vehicleId", "vehicleName", "first_tag_id", "reason")


def vehicle_tag_coverage(spark: SparkSession, data_dir: str,
                         groups: Sequence[str] = DEFAULT_GROUPS) -> DataFrame:
    """Per group: vehicles by the first-tag rule against vehicles linked by any tag."""
    t = FleetTables(spark, data_dir)
    g = dims.group_dimension(t.tags(), groups)
    v = t.vehicles()
    first = (v.select(F.get(F.col("tags"), 0)["parentTagId"].alias("parentTagId"))
             .groupBy("parentTagId").agg(F.count(F.lit(1)).alias("first_tag_vehicles")))
    links = v.select(F.col("id").alias("vehicleId"), F.explode("tags").alias("t")).select(
        "vehicleId", F.explode(F.array_distinct(F.array(F.col("t.id"), F.col("t.parentTagId"))))
        .alias("parentTagId"))
    any_tag = links.where(F.col("parentTagId").isNotNull()).groupBy("parentTagId").agg(
        F.countDistinct("vehicleId").alias("any_tag_vehicles"))
    return (g.join(first, "parentTagId", "left").join(any_tag, "parentTagId", "left")
            .select("parentTagId", "parentTagName",
                    F.coalesce("first_tag_vehicles", F.lit(0)).alias("first_tag_vehicles"),
                    F.coalesce("any_tag_vehicles", F.lit(0)).alias("any_tag_vehicles")))
