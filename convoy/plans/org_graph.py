"""Jobs that walk the organisation tree and the driver-vehicle graph."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from convoy.functions.trips import is_real_driver
from convoy.functions.units import MS_PER_HOUR
from convoy.operators import dimensions as dims
from convoy.operators import graph
from convoy.operators.spelling import pairs_within
from convoy.settings import DEFAULT_GROUPS
from convoy.sources.tables import FleetTables


def tag_root_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every tag with the root of its tree, its depth and its path, or why there is none."""
    tags = FleetTables(spark, data_dir).tags()
    walked = graph.walk_to_roots(tags)
    names = tags.select(F.col("id").alias("root_id"), F.col("name").alias("root_name"))
    ok = F.col("status") == F.lit(graph.OK)
    return walked.join(names, "root_id", "left").select(
        "tagId", "root_id", "root_name",
        F.when(ok, F.size("path") - 1).cast("int").alias("depth"),
        F.when(ok, F.reverse("path")).alias("path"), "status")


def subtree_members(tags: DataFrame, group_dim: DataFrame) -> DataFrame:
    """``(parentTagId, tagId)`` for every tag in each group's subtree, the group included."""
    walked = graph.walk_to_roots(tags)
    pairs = walked.select("tagId", F.explode(F.array_distinct("path")).alias("parentTagId"))
    return pairs.join(group_dim.select("parentTagId").distinct(), "parentTagId")


def group_subtree_totals(spark: SparkSession, data_dir: str,
                         groups: Sequence[str] = DEFAULT_GROUPS) -> DataFrame:
    """Weekly drive time and safety events rolled up each group's whole subtree."""
    t = FleetTables(spark, data_dir)
    members = subtree_members(t.tags(), dims.group_dimension(t.tags(), groups))
    rows = t.scores().distinct()
    per_row = rows.select(
        "tagId", "startTime", "driveTimeMilliseconds",
        F.aggregate(F.coalesce("behaviors", F.array()), F.lit(0).cast("bigint"),
                    lambda acc, b: acc + F.coalesce(b["count"], F.lit(0))).alias("events"))
    return per_row.join(members, "tagId").groupBy("parentTagId", "startTime").agg(
        F.countDistinct("tagId").alias("tags_scored"),
        (F.sum("driveTimeMilliseconds") / F.lit(MS_PER_HOUR)).alias("drive_hours"),
        F.sum("events").cast("bigint").alias("events"))


def tag_integrity(spark: SparkSession, data_dir: str,
                  groups: Sequence[str] = DEFAULT_GROUPS) -> DataFrame:
    """Tags that make group matching fragile, one row per tag and reason."""
    tags = FleetTables(spark, data_dir).tags()
    ids = tags.select(F.col("id").alias("parentTagId"), F.lit(True).alias("_parent_known")).distinct()
    shared = tags.groupBy("name").agg((F.count(F.lit(1)) > 1).alias("_shared"))
    walked = graph.walk_to_roots(tags).select(
        F.col("tagId").alias("id"),
        (F.size(F.filter("path", lambda x: x == F.col("tagId"))) > 1).alias("_on_cycle"))
    t = tags.join(ids, "parentTagId", "left").join(shared, "name").join(walked, "id")
    checks = [
        ("missing_parent", F.col("parentTagId").isNotNull() & F.col("_parent_known").isNull()),
        ("cycle", F.col("_on_cycle")),
        ("shared_name", F.col("_shared")),
        ("outer_space", F.col("name").rlike(r"^\s|\s$")),
        ("near_group_name", F.upper(F.trim("name")).isin(list(groups))
         & ~F.col("name").isin(list(groups))),
    ]
    reasons = F.filter(F.array(*[F.when(c, F.lit(n)) for n, c in checks]), lambda r: r.isNotNull())
    return t.select(F.col("id").alias("tagId"), "name", F.explode(reasons).alias("reason"))


def driver_vehicle_pools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drivers and vehicles split into pools: components of the drove-this-vehicle graph.

    Trips are reduced to distinct driver-vehicle pairs first; only that
    edge list takes part in the rounds.
    """
    trips = FleetTables(spark, data_dir).trips().where(is_real_driver(F.col("driverId")))
    edges = trips.select(F.struct(F.lit("driver").alias("node_type"), F.col("driverId").alias("node_id")).alias("driver"),
                         F.struct(F.lit("vehicle").alias("node_type"), F.col("vehicleId").alias("node_id")).alias("vehicle"))
    linked = graph.components(edges.where("vehicle.node_id IS NOT NULL").distinct(), "driver", "vehicle")
    pools = linked.where("node.node_type = 'vehicle'").groupBy("component").agg(F.min("node.node_id").alias("pool_id"))
    nodes = linked.join(pools, "component").select("node.node_type", "node.node_id", "pool_id")
    sizes = nodes.groupBy("pool_id").agg(
        F.sum((F.col("node_type") == "vehicle").cast("int")).cast("bigint").alias("pool_vehicles"),
        F.sum((F.col("node_type") == "driver").cast("int")).cast("bigint").alias("pool_drivers"))
    return nodes.join(sizes, "pool_id").select("node_type", "node_id", "pool_id", "pool_vehicles",
                                               "pool_drivers")


def alike_tag_names(spark: SparkSession, data_dir: str, groups: Sequence[str] = DEFAULT_GROUPS, edits: int = 2) -> DataFrame:
    """Pairs of tag names that differ by a slip of spelling: case, outer white space and at most ``edits`` characters.

    Names whose digits differ are different things, such as two depots' numbers.
    """
    space = r"\p{IsWhite_Space}+"
    plain = F.lower(F.regexp_replace("name", f"^{space}|{space}$", ""))
    names = FleetTables(spark, data_dir).tags().where("name IS NOT NULL").groupBy("name").agg(F.count(F.lit(1)).alias("tags")).withColumn("plain", plain)
    plains = names.select("plain", F.regexp_replace("plain", "[^0-9]", "").alias("digits")).distinct()
    near = pairs_within(plains, "plain", edits, "digits")
    # Names of one plain form are alike, too.
    alike = near.unionByName(near.select(F.col("b").alias("a"), F.col("a").alias("b"), "distance")).unionByName(
        plains.select(F.col("plain").alias("a"), F.col("plain").alias("b"), F.lit(0).alias("distance")))
    one, other = (names.select(F.col("plain").alias(p), F.col("name").alias(f"name_{p}"), F.col("tags").alias(f"tags_{p}")) for p in "ab")
    known = list(groups)
    return alike.join(one, "a").join(other, "b").where("name_a < name_b").select(
        "name_a", "name_b", "tags_a", "tags_b", "distance", (F.col("name_a").isin(known) | F.col("name_b").isin(known)).alias("group_name"))
