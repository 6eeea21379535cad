"""Flattening and pivoting the weekly safety-score feed.

A score row carries two nested lists: ``behaviors`` (event counts by type)
and ``speeding`` (time spent in each speeding band).  The report keeps every
behaviour and, of the speeding bands, only ``maxSpeed``.  Its count is NULL,
so the pivot turns it into 0 where present; the converted duration is kept
in the long table for other uses.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from convoy.functions.units import hours_3dp, km_3dp
from convoy.settings import BEHAVIOR_TYPES, MAX_SPEED

EVENT_FIELDS = "evento string, count bigint, durationMilliseconds bigint"


def _event_array():
    """One array of (evento, count, durationMilliseconds) per score row."""
    behaviors = F.transform(
        F.coalesce(F.col("behaviors"), F.array()),
        lambda b: F.struct(
            b["behaviorType"].alias("evento"),
            b["count"].cast("bigint").alias("count"),
            F.lit(None).cast("bigint").alias("durationMilliseconds"),
        ),
    )
    speeding = F.transform(
        F.filter(F.coalesce(F.col("speeding"), F.array()),
                 lambda s: s["speedingType"] == F.lit(MAX_SPEED)),
        lambda s: F.struct(
            F.lit(MAX_SPEED).alias("evento"),
            F.lit(None).cast("bigint").alias("count"),
            s["durationMilliseconds"].cast("bigint").alias("durationMilliseconds"),
        ),
    )
    return F.concat(behaviors.cast(f"array<struct<{EVENT_FIELDS}>>"),
                    speeding.cast(f"array<struct<{EVENT_FIELDS}>>"))


def flatten_score_events(scores: DataFrame, carry: Sequence[str] = ("tagId", "startTime")) -> DataFrame:
    """Long table: one row per behaviour and per ``maxSpeed`` entry.

    A score row that contributes neither keeps one row with NULL ``evento``
    (``inline_outer`` on an empty array).  Done in one pass over the scan,
    with no union and no shuffle.
    """
    return scores.select(
        *carry,
        F.col("tagScore").cast("double").alias("tagScore"),
        hours_3dp(F.col("driveTimeMilliseconds")).alias("DriveDistanceHours"),
        km_3dp(F.col("driveDistanceMeters")).alias("DriveDistanceKilometers"),
        F.inline_outer(_event_array()),
    ).select(
        *carry, "tagScore", "evento", "count",
        hours_3dp(F.col("durationMilliseconds")).alias("DurationHours"),
        "DriveDistanceHours", "DriveDistanceKilometers",
    )


def score_events(scores: DataFrame) -> DataFrame:
    """The long event table with its public columns."""
    return flatten_score_events(scores).select(
        "tagId", "startTime", "tagScore", "evento", "count", "DurationHours",
        "DriveDistanceHours", "DriveDistanceKilometers",
    )


def order_event_types(types: Iterable[str]) -> list[str]:
    """Report column order: known behaviours, other behaviours A-Z, then maxSpeed."""
    found = set(types)
    known = [t for t in BEHAVIOR_TYPES if t in found]
    other = sorted(t for t in found if t not in BEHAVIOR_TYPES and t != MAX_SPEED)
    tail = [MAX_SPEED] if MAX_SPEED in found else []
    return known + other + tail


def discover_event_types(events: DataFrame) -> list[str]:
    """Event types present in ``events``, in report column order.

    This is the only value brought to the driver: the set of distinct type
    names, which is what a pivot without explicit values would gather too.
    """
    rows = events.where(F.col("evento").isNotNull()).select("evento").distinct().collect()
    return order_event_types(r[0] for r in rows)


FIXED_EVENT_TYPES = list(BEHAVIOR_TYPES) + [MAX_SPEED]

MATRIX_KEYS = ("parentTagId", "startTime", "parentTagScore", "DriveDistanceHours",
               "DriveDistanceKilometers")


def score_matrix(events: DataFrame, event_types: Sequence[str],
                 extra_keys: Sequence[str] = ()) -> DataFrame:
    """Pivot the long table to one row per scored tag, period and measures.

    Grouping keys are the tag, its period, score, hours and kilometres, NULL
    being a value like any other.  Each event column sums ``count`` with NULL
    as 0, and is NULL when the row group has no such event.  Written as one
    conditional aggregation, so it is a single hash aggregate with a
    map-side partial step and no extra pass to discover pivot values.
    """
    typed = events.where(F.col("evento").isNotNull())
    keys = [
        F.col("tagId").alias("parentTagId"), F.col("startTime"), *[F.col(k) for k in extra_keys],
        F.col("tagScore").alias("parentTagScore"), F.col("DriveDistanceHours"),
        F.col("DriveDistanceKilometers"),
    ]
    aggs = [
        F.sum(F.when(F.col("evento") == F.lit(t), F.coalesce(F.col("count"), F.lit(0)))).alias(t)
        for t in event_types
    ]
    if not aggs:
        return typed.select(*keys).distinct()
    return typed.groupBy(*keys).agg(*aggs)


def event_free_scores(scores: DataFrame) -> DataFrame:
    """The distinct measures of score rows without a typed behaviour or a ``maxSpeed`` entry, keyed like the matrix."""
    no_event = ~F.exists(_event_array(), lambda e: e["evento"].isNotNull())
    return scores.where(no_event).select(
        F.col("tagId").alias("parentTagId"), "startTime", F.col("tagScore").cast("double").alias("parentTagScore"),
        hours_3dp(F.col("driveTimeMilliseconds")).alias("DriveDistanceHours"),
        km_3dp(F.col("driveDistanceMeters")).alias("DriveDistanceKilometers")).distinct()


def groups_with_scores(matrix: DataFrame, group_dim: DataFrame) -> DataFrame:
    """Every group with its own score-matrix rows; groups without scores keep one NULL row.

    A right join keeps all groups and drops other tags' scores; child scores
    are not rolled up.
    """
    return matrix.join(group_dim, "parentTagId", "right")
