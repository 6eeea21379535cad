"""Merging the latest landed tags and vehicles snapshots into their tables, and the vehicles' tag history.

For every id in a snapshot, the record from the most recently fetched page
wins (then the larger page id, then the later record); ids missing from the
snapshot keep their stored row.  The merge is a pure function of the stored
table and the landed pages, so running it again with the same pages gives
the same table.  The merged table replaces ``target`` in one step; a target
that does not exist yet (by default one in a fresh shared folder) starts from
the landed table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from convoy.session import new_work_dir
from convoy.sources import pages as pg
from convoy.sources.tables import FleetTables
from convoy.sources.versioned_table import VersionedTable


def _winners(records: DataFrame, pages: DataFrame, key: str, fields: list[str]) -> DataFrame:
    # A record without an id has no row to go to.
    stamped = records.where(F.col(key).isNotNull()).join(pages.select("page_id", "fetched_at"), "page_id")
    order = F.struct("fetched_at", "page_id", "record_no")
    return stamped.groupBy(key).agg(
        F.max_by(F.struct(*fields, "fetched_at"), order).alias("w"))


def _target(spark: SparkSession, target: VersionedTable | None, landed: DataFrame) -> tuple[VersionedTable, DataFrame]:
    target = target or VersionedTable(spark, new_work_dir(spark, "snapshot"))
    return target, target.read() if target.exists() else landed


def tag_snapshot_upsert(spark: SparkSession, data_dir: str, target: VersionedTable | None = None) -> DataFrame:
    """The tag table after merging the landed tags snapshot."""
    t = FleetTables(spark, data_dir)
    pages = t.pages()
    records = pg.scan_tag_pages(pages).withColumnRenamed("tagId", "id").withColumnRenamed(
        "tagName", "name")
    snap = _winners(records, pages, "id", ["name", "parentTagId"]).select(
        "id", F.col("w.name").alias("name"), F.col("w.parentTagId").alias("parentTagId"))
    target, stored = _target(spark, target, t.tags())
    stored = stored.select("id", "name", "parentTagId", "description")
    updated = snap.join(stored.select("id", "description"), "id", "left")
    kept = stored.join(snap.select("id"), "id", "left_anti")
    merged = updated.select("id", "name", "parentTagId", "description").unionByName(kept)
    return target.replace(merged)


def vehicle_snapshot_upsert(spark: SparkSession, data_dir: str,
                            target: VersionedTable | None = None) -> DataFrame:
    """The vehicle table after merging the landed vehicles snapshot."""
    t = FleetTables(spark, data_dir)
    pages = t.pages()
    records = pg.scan_vehicle_pages(pages)
    snap = _winners(records, pages, "id", ["name", "tags"]).select(
        "id", F.col("w.name").alias("name"), F.col("w.tags").alias("tags"),
        F.col("w.fetched_at").alias("updatedAtTime"))
    target, stored = _target(spark, target, t.vehicles())
    stored = stored.select("id", "name", "vin", "tags", "updatedAtTime")
    updated = snap.join(stored.select("id", "vin"), "id", "left")
    kept = stored.join(snap.select("id"), "id", "left_anti")
    merged = updated.select("id", "name", "vin", "tags", "updatedAtTime").unionByName(kept)
    return target.replace(merged)


def vehicle_tag_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each vehicle had which first tag and parent, from its table row and every landed page record.

    Each row holds until the vehicle's next one; the last is open (``valid_to`` NULL).
    """
    t = FleetTables(spark, data_dir)
    pages = t.pages()
    first = F.get("tags", 0)
    tag = F.struct(first["id"].alias("tagId"), first["parentTagId"].alias("parentTagId")).alias("tag")
    landed = pg.scan_vehicle_pages(pages).join(pages.select("page_id", "fetched_at"), "page_id").select(
        F.col("id").alias("vehicleId"), F.col("fetched_at").alias("valid_from"), tag,
        F.struct(F.lit(1).alias("landed"), F.col("page_id").alias("page"), F.col("record_no").alias("record")).alias("rank"))
    stored = t.vehicles().select(
        F.col("id").alias("vehicleId"), F.col("updatedAtTime").alias("valid_from"), tag,
        F.struct(F.lit(0).alias("landed"), F.lit(0).cast("long").alias("page"), F.lit(0).alias("record")).alias("rank"))
    versions = landed.unionByName(stored).where("vehicleId IS NOT NULL").groupBy("vehicleId", "valid_from").agg(
        F.max_by("tag", "rank").alias("tag"))
    in_order = Window.partitionBy("vehicleId").orderBy("valid_from")
    changed = versions.withColumn("_before", F.lag("tag").over(in_order)).where(~F.col("tag").eqNullSafe(F.col("_before")))
    return changed.select("vehicleId", "tag.tagId", "tag.parentTagId", "valid_from",
                          F.lead("valid_from").over(in_order).alias("valid_to"))
