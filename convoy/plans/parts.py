"""The report's intermediate steps, each runnable as a job of its own.

These expose what the weekly report computes on the way, so that each step
can be inspected, tested and reused.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from convoy.functions.time import Period
from convoy.functions.trips import epoch_ms
from convoy.operators import dimensions as dims
from convoy.operators import scores as sc
from convoy.operators import trips as tr
from convoy.settings import DEFAULT_GROUPS, LOCAL_TZ
from convoy.sources.tables import FleetTables

# Default period of the step jobs: the local week of Monday 2022-12-05.
DEFAULT_WEEK = (dt.date(2022, 12, 5), dt.date(2022, 12, 11))
DEFAULT_WEEK_START_ISO = "2022-12-05T06:00:00.000Z"


def _period(days, tz) -> Period:
    return Period(days[0], days[1], tz)


def group_dimension(spark: SparkSession, data_dir: str,
                    groups: Sequence[str] = DEFAULT_GROUPS) -> DataFrame:
    """The allow-listed groups as ``(parentTagId, parentTagName)``."""
    return dims.group_dimension(FleetTables(spark, data_dir).tags(), groups)


def vehicle_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vehicle with its first tag's id, name and parent."""
    return dims.vehicle_dimension(FleetTables(spark, data_dir).vehicles())


def vehicle_group_attribution(spark: SparkSession, data_dir: str,
                              groups: Sequence[str] = DEFAULT_GROUPS) -> DataFrame:
    """Vehicles that belong to an allow-listed group through their first tag."""
    t = FleetTables(spark, data_dir)
    return dims.attributed_vehicles(t.tags(), t.vehicles(), groups)


def assignment_ratio(spark: SparkSession, data_dir: str, period_days=DEFAULT_WEEK,
                     groups: Sequence[str] = DEFAULT_GROUPS, tz: str = LOCAL_TZ) -> DataFrame:
    """Per group name: trips of the period with an assigned driver, all trips, share."""
    t = FleetTables(spark, data_dir)
    trips = tr.trips_in_period(t.trips(), _period(period_days, tz))
    return tr.assignment_ratio(trips, dims.attributed_vehicles(t.tags(), t.vehicles(), groups))


def trips_to_vehicles(spark: SparkSession, data_dir: str, period_days=DEFAULT_WEEK,
                      groups: Sequence[str] = DEFAULT_GROUPS, tz: str = LOCAL_TZ) -> DataFrame:
    """Each trip of the period with its assignment flag and its vehicle's group."""
    t = FleetTables(spark, data_dir)
    trips = tr.trips_in_period(t.trips(), _period(period_days, tz))
    return tr.trips_to_vehicles(trips, dims.attributed_vehicles(t.tags(), t.vehicles(), groups))


def trips_in_period(spark: SparkSession, data_dir: str, period_days=DEFAULT_WEEK,
                    tz: str = LOCAL_TZ) -> DataFrame:
    """Trips starting within the period, with start and end as instants."""
    trips = tr.trips_in_period(FleetTables(spark, data_dir).trips(), _period(period_days, tz))
    return trips.select(
        "vehicleId", "startMs",
        F.timestamp_millis(epoch_ms(F.col("startMs"))).alias("start_ts"),
        F.timestamp_millis(epoch_ms(F.col("endMs"))).alias("end_ts"),
        "driverId", "landedAt",
    )


def score_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """All score rows flattened to one row per safety event."""
    return sc.score_events(FleetTables(spark, data_dir).scores())


def score_matrix(spark: SparkSession, data_dir: str,
                 event_types: Sequence[str] = tuple(sc.FIXED_EVENT_TYPES)) -> DataFrame:
    """One wide row per scored tag and period, one summed column per event type."""
    events = sc.flatten_score_events(FleetTables(spark, data_dir).scores())
    return sc.score_matrix(events, event_types).select(*sc.MATRIX_KEYS, *event_types)


def scores_by_group(spark: SparkSession, data_dir: str, start_time: str = DEFAULT_WEEK_START_ISO,
                    groups: Sequence[str] = DEFAULT_GROUPS,
                    event_types: Sequence[str] = tuple(sc.FIXED_EVENT_TYPES)) -> DataFrame:
    """Each group with its own score-matrix row for one period start."""
    t = FleetTables(spark, data_dir)
    events = sc.flatten_score_events(t.scores().where(F.col("startTime") == F.lit(start_time)))
    matrix = sc.score_matrix(events, event_types)
    joined = sc.groups_with_scores(matrix, dims.group_dimension(t.tags(), groups))
    return joined.select("parentTagId", "parentTagName", "parentTagScore", "DriveDistanceHours",
                         "DriveDistanceKilometers", *event_types)
