"""The weekly group report and its variants.

For one period, per allow-listed group: the group's own safety score, drive
hours and kilometres, the sum of each safety-event type, and how many of the
trips of the group's vehicles had an assigned driver.

Plan shape (all lazy, one action):

    groups         = allow-listed tags
    group_scores   = score_matrix(period's score rows)  RIGHT JOIN groups
    vehicle_groups = first-tag parent of each vehicle   JOIN groups
    ratios         = trips of the period, counted per vehicle, JOIN vehicle_groups,
                     summed per group name
    report         = ratios RIGHT JOIN group_scores ON group name, + load key
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from convoy.functions import time as T
from convoy.functions.time import Period
from convoy.functions.trips import epoch_ms
from convoy.operators import dimensions as dims
from convoy.operators import scores as sc
from convoy.operators import trips as tr
from convoy.plans import periods as periods_mod
from convoy.plans.snapshots import vehicle_tag_history
from convoy.settings import DEFAULT_AS_OF, DEFAULT_GROUPS, DEFAULT_RANGE, LOCAL_TZ, NO_GROUP_LABEL
from convoy.sources.tables import FleetTables

HEAD_COLUMNS = ["parentTagId", "parentTagName", "parentTagScore", "DriveDistanceHours",
                "DriveDistanceKilometers"]
TRIP_COLUMNS = ["viajesAsignados", "totalViajes", "proporcionAsignados"]


def report_columns(event_types: Sequence[str]) -> list[str]:
    return HEAD_COLUMNS + list(event_types) + TRIP_COLUMNS + ["fecha_corte"]


def build_report(tags: DataFrame, vehicles: DataFrame, trips: DataFrame, scores: DataFrame,
                 period: Period, groups: Sequence[str] = DEFAULT_GROUPS, match_end: bool = False,
                 event_types: Sequence[str] | None = None,
                 no_group_label: str = NO_GROUP_LABEL, trips_in_period: bool = False,
                 keep_event_free: bool = False, tag_history: DataFrame | None = None) -> DataFrame:
    """The report of one period from the four input tables.

    Score rows are those whose ``startTime`` is the period start in ISO UTC
    text (and, with ``match_end``, whose ``endTime`` is the period end); the
    equality is pushed into the Parquet scan.  Event columns are the types
    found in those rows unless ``event_types`` fixes them.  With
    ``trips_in_period`` the trips are taken as already belonging to the period
    (trips fetched per period); otherwise they are selected by their start.
    Score rows without an event are left out unless ``keep_event_free``.  With
    the vehicles' ``tag_history`` a trip counts for the group its vehicle had
    when it started, not for today's.
    """
    period_scores = scores.where(F.col("startTime") == period.start_iso)
    if match_end:
        period_scores = period_scores.where(F.col("endTime") == period.end_iso)
    events = sc.flatten_score_events(period_scores)
    types = list(event_types) if event_types is not None else sc.discover_event_types(events)
    group_dim = dims.group_dimension(tags, groups)
    matrix = sc.score_matrix(events, types)
    if keep_event_free:
        matrix = matrix.unionByName(sc.event_free_scores(period_scores), allowMissingColumns=True)
    group_scores = sc.groups_with_scores(matrix, group_dim)

    period_trips = trips if trips_in_period else tr.trips_in_period(trips, period)
    if tag_history is None:
        vehicle_groups = dims.vehicle_group_attribution(dims.vehicle_dimension(vehicles), group_dim,
                                                        groups, no_group_label)
        ratios = tr.assignment_ratio(period_trips, vehicle_groups)
    else:
        ratios = tr.assignment_ratio(tr.with_dated_parent(period_trips, tag_history), group_dim.distinct(), "parentTagId")

    return (
        ratios.join(group_scores, "parentTagName", "right")
        .withColumn("fecha_corte", period.fecha_corte_fixed)
        .select(*report_columns(types))
    )


def weekly_report(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF,
                  groups: Sequence[str] = DEFAULT_GROUPS, tz: str = LOCAL_TZ) -> DataFrame:
    """Report of the last complete local week before ``as_of``."""
    t = FleetTables(spark, data_dir)
    return build_report(t.tags(), t.vehicles(), t.trips(), t.scores(),
                        Period.last_week(as_of, tz), groups)


def range_report(spark: SparkSession, data_dir: str, days: Sequence[int] = DEFAULT_RANGE,
                 groups: Sequence[str] = DEFAULT_GROUPS, tz: str = LOCAL_TZ) -> DataFrame:
    """Report of an explicit inclusive local range ``(d, m, y, d, m, y)``, as one period.

    An impossible date or a reversed range raises before any data is read.
    """
    period = Period.from_days(*days, tz=tz)
    t = FleetTables(spark, data_dir)
    return build_report(t.tags(), t.vehicles(), t.trips(), t.scores(), period, groups,
                        match_end=True)


# ---------------------------------------------------------------------------
# Many periods in one plan
# ---------------------------------------------------------------------------

PERIOD_KEY = ["start_ts", "end_ts", "match_end"]


def daily_group_trips(trips: DataFrame, attribution: DataFrame, tz: str = LOCAL_TZ, key: str = "vehicleId") -> DataFrame:
    """Trips and assigned trips per group name, local start date and ``tail`` flag.

    ``attribution`` names the group of each ``key``, a column of the trips.

    ``tail`` marks starts in the last 999 ms of a local day, which lie after a
    period's last second.  Trips are first counted per vehicle and day, so
    the partial aggregation absorbs hot vehicles before the shuffle, and
    only vehicle-days meet the vehicle table.
    """
    start = F.col("start_ms")
    parsed = trips.withColumn("start_ms", epoch_ms(F.col("startMs"))).where(start.isNotNull())
    per_vehicle_day = tr.per_vehicle_counts(
        parsed.withColumn("local_date", T.local_date_from_millis(start, tz)).withColumn("tail", T.after_last_second(start, tz)),
        "local_date", "tail", *([key] if key != "vehicleId" else []))
    return _by_group(per_vehicle_day, attribution, key)


def _by_group(counts: DataFrame, attribution: DataFrame, key: str) -> DataFrame:
    return (
        counts.join(attribution.select(key, "parentTagName"), key)
        .groupBy("parentTagName", "local_date", "tail")
        .agg(F.sum("assigned").alias("assigned"), F.sum("trips").alias("trips"))
    )


def week_periods(mondays: DataFrame, tz: str = LOCAL_TZ) -> DataFrame:
    """The local weeks that start on ``monday``, as periods."""
    return mondays.select(
        T.day_start(F.col("monday"), tz).alias("start_ts"),
        T.day_last_second(F.date_add("monday", 6), tz).alias("end_ts"),
        F.lit(False).alias("match_end"))


def period_days(periods: DataFrame, tz: str = LOCAL_TZ, *more: str) -> DataFrame:
    """One row per period and local day it covers, marking the last day; with ``more`` columns of ``periods``."""
    first = F.to_date(T.local_wall(F.col("start_ts"), tz))
    last = F.to_date(T.local_wall(F.col("end_ts"), tz))
    return periods.select(*PERIOD_KEY, *more, F.explode(F.sequence(first, last)).alias("local_date"),
                          last.alias("last_day"))


def build_period_reports(periods: DataFrame, tags: DataFrame, vehicles: DataFrame,
                         trips: DataFrame, scores: DataFrame,
                         groups: Sequence[str] = DEFAULT_GROUPS,
                         event_types: Sequence[str] = tuple(sc.FIXED_EVENT_TYPES),
                         tz: str = LOCAL_TZ, no_group_label: str = NO_GROUP_LABEL,
                         tag_history: DataFrame | None = None,
                         day_counts: DataFrame | None = None) -> DataFrame:
    """Report rows for every distinct period of ``periods`` in one plan.

    ``periods`` has ``start_ts``, ``end_ts`` (instants at local day bounds) and
    ``match_end`` (score rows must also match the period end, as explicit
    ranges require).  The result has the period key plus the report columns.

    Trips reach periods through daily per-group totals joined to the days a
    period covers: an equi-join on the date, never a range join of trips
    against periods.  ``tag_history`` works as in ``build_report``.
    With the stored ``day_counts`` of ``TripTotals`` the trips aren't read.
    """
    p = periods.select(*PERIOD_KEY).distinct().withColumns({
        "start_iso": T.iso_utc(F.col("start_ts")),
        "end_iso": T.iso_utc(F.col("end_ts")),
    })
    group_dim = dims.group_dimension(tags, groups)

    # Every period gets every group: the allow-list is a parameter, so the
    # expansion is bounded by its length, then resolved to tag ids.
    names = F.array(*[F.lit(g) for g in groups])
    group_rows = p.withColumn("parentTagName", F.explode(names)).join(group_dim, "parentTagName")

    starts = p.select(F.col("start_iso").alias("startTime")).distinct()
    events = sc.flatten_score_events(scores.join(starts, "startTime", "left_semi"),
                                     carry=("tagId", "startTime", "endTime"))
    by_start = sc.score_matrix(events, event_types)
    by_start_end = sc.score_matrix(events, event_types, extra_keys=("endTime",))
    measures = [c for c in HEAD_COLUMNS if c not in ("parentTagId", "parentTagName")]
    weekly_rows = group_rows.where(~F.col("match_end")).join(
        by_start.withColumnRenamed("startTime", "start_iso"), ["parentTagId", "start_iso"], "left")
    range_rows = group_rows.where(F.col("match_end")).join(
        by_start_end.withColumnRenamed("startTime", "start_iso").withColumnRenamed("endTime", "end_iso"),
        ["parentTagId", "start_iso", "end_iso"], "left")
    keep = [*PERIOD_KEY, "parentTagId", "parentTagName", *measures, *event_types]
    group_scores = weekly_rows.select(*keep).unionByName(range_rows.select(*keep))

    if tag_history is None:
        vehicle_groups = dims.vehicle_group_attribution(dims.vehicle_dimension(vehicles), group_dim,
                                                        groups, no_group_label)
        daily = daily_group_trips(trips, vehicle_groups, tz) if day_counts is None else _by_group(day_counts, vehicle_groups, "vehicleId")
    elif day_counts is not None:
        raise ValueError("stored counts don't tell when in a day a trip started, as groups of their time need")
    else:
        daily = daily_group_trips(tr.with_dated_parent(trips, tag_history), group_dim.distinct(), tz, "parentTagId")
    period_trips = (
        period_days(p, tz).join(daily, "local_date")
        .where(~(F.col("tail") & (F.col("local_date") == F.col("last_day"))))
        .groupBy(*PERIOD_KEY, "parentTagName")
        .agg(F.sum("assigned").cast("bigint").alias("viajesAsignados"),
             F.sum("trips").cast("bigint").alias("totalViajes"))
        .withColumn("proporcionAsignados", F.col("viajesAsignados") / F.col("totalViajes"))
    )
    return (
        group_scores.join(period_trips, [*PERIOD_KEY, "parentTagName"], "left")
        .withColumn("fecha_corte", T.fixed_cutoff(F.col("end_ts")))
        .select(*PERIOD_KEY, *report_columns(event_types))
    )


def multi_period_report(spark: SparkSession, data_dir: str,
                        groups: Sequence[str] = DEFAULT_GROUPS, tz: str = LOCAL_TZ) -> DataFrame:
    """Report rows for every valid run request, tagged with its ``run_id``.

    Requests for the same period share one computation; each request then
    gets its own copy of that period's group rows.
    """
    t = FleetTables(spark, data_dir)
    runs = periods_mod.run_periods(t.runs(), tz).where(F.col("valid"))
    reports = build_period_reports(runs, t.tags(), t.vehicles(), t.trips(), t.scores(), groups,
                                   tz=tz)
    return runs.select("run_id", *PERIOD_KEY).join(reports, PERIOD_KEY).select(
        "run_id", *report_columns(sc.FIXED_EVENT_TYPES))


def report_by_dated_groups(spark: SparkSession, data_dir: str, as_of: str = "2023-02-01T12:00:00Z",
                           first_week: dt.date = dt.date(2022, 8, 1), groups: Sequence[str] = DEFAULT_GROUPS,
                           tz: str = LOCAL_TZ) -> DataFrame:
    """Reports of all complete weeks from ``first_week`` on, each trip counted for the group its vehicle belonged to then."""
    t = FleetTables(spark, data_dir)
    mondays = spark.range(1).select(F.explode(F.sequence(
        F.lit(first_week), F.lit(Period.last_week(as_of, tz).first_day), F.expr("INTERVAL 7 DAYS"))).alias("monday"))
    return build_period_reports(week_periods(mondays, tz), t.tags(), t.vehicles(), t.trips(), t.scores(), groups, tz=tz,
                                tag_history=vehicle_tag_history(spark, data_dir)).drop(*PERIOD_KEY)
