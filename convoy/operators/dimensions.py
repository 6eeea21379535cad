"""Organisational groups and vehicles, and the attribution of one to the other.

A *group* is a tag whose own name is on the allow-list (exact text, case and
spaces included; it need not be a root).  A vehicle belongs to the group
whose id is the parent of the vehicle's *first* tag, as the vehicle record
embeds it.  Later tags are ignored, and a vehicle tagged with the group
itself has no group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from convoy.settings import NO_GROUP_LABEL


def group_dimension(tags: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Allow-listed tags as ``(parentTagId, parentTagName)``, one row per tag."""
    return tags.where(F.col("name").isin(list(groups))).select(
        F.col("id").cast("string").alias("parentTagId"),
        F.col("name").alias("parentTagName"),
    )


def vehicle_dimension(vehicles: DataFrame) -> DataFrame:
    """Each vehicle with the id, name and parent of its first tag.

    ``get`` yields NULL for a NULL or empty tag list instead of failing.
    """
    first = F.get(F.col("tags"), 0)
    return vehicles.select(
        F.col("id").cast("string").alias("vehicleId"),
        F.col("name").alias("vehicleName"),
        first["id"].cast("string").alias("tagId"),
        first["name"].alias("tagName"),
        first["parentTagId"].cast("string").alias("parentTagId"),
    )


def vehicle_group_attribution(vehicle_dim: DataFrame, group_dim: DataFrame,
                              groups: Sequence[str],
                              no_group_label: str = NO_GROUP_LABEL) -> DataFrame:
    """Vehicles with the name of their group; vehicles without one drop out.

    A vehicle with no group is labelled ``no_group_label`` first and then
    filtered by the allow-list, so it only survives if the label itself is
    allow-listed.  The group table is tiny next to the vehicles; adaptive
    execution broadcasts it from its measured size.
    """
    return (
        vehicle_dim.join(group_dim.distinct(), "parentTagId", "left")
        .withColumn("parentTagName", F.coalesce(F.col("parentTagName"), F.lit(no_group_label)))
        .where(F.col("parentTagName").isin(list(groups)))
        .select("vehicleId", "vehicleName", "tagId", "tagName", "parentTagId", "parentTagName")
    )


def attributed_vehicles(tags: DataFrame, vehicles: DataFrame, groups: Sequence[str],
                        no_group_label: str = NO_GROUP_LABEL) -> DataFrame:
    """``vehicle_group_attribution`` straight from the tag and vehicle tables."""
    return vehicle_group_attribution(vehicle_dimension(vehicles), group_dimension(tags, groups),
                                     groups, no_group_label)
