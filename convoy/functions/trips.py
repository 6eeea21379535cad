"""Trip-record expressions: epoch text parsing, assignment flag, real drivers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from convoy.functions import time as T

# Epoch milliseconds arrive as text; an integer with an optional ".0" suffix
# is accepted, anything else means "no value".
_EPOCH_TEXT = r"^([0-9]+)(\.0)?$"

# driverId value the API uses for "no driver assigned".
UNASSIGNED_DRIVER = "0"


def epoch_ms(text: Column) -> Column:
    """The integer in an epoch-millisecond text column, else NULL."""
    return F.regexp_extract(text, _EPOCH_TEXT, 1).try_cast("bigint")


def assigned_flag(driver_id: Column) -> Column:
    """0 when the driver is exactly ``"0"``, otherwise 1 (NULL and empty included)."""
    return F.when(driver_id == F.lit(UNASSIGNED_DRIVER), F.lit(0)).otherwise(F.lit(1))


def is_unassigned(driver_id: Column) -> Column:
    return F.coalesce(driver_id == F.lit(UNASSIGNED_DRIVER), F.lit(False))


def is_real_driver(driver_id: Column) -> Column:
    """A driver that identifies a person: not NULL, not empty, not ``"0"``."""
    return (driver_id.isNotNull() & (driver_id != F.lit(""))
            & (driver_id != F.lit(UNASSIGNED_DRIVER)))


def with_trip_times(trips, tz: str):
    """Add ``start_ms``, ``end_ms``, the local start date and its week Monday."""
    return (
        trips.withColumn("start_ms", epoch_ms(F.col("startMs")))
        .withColumn("end_ms", epoch_ms(F.col("endMs")))
        .withColumn("local_date", T.local_date_from_millis(F.col("start_ms"), tz))
        .withColumn("week_start", T.week_monday(F.col("local_date")))
    )


def drive_ms(start_ms: Column, end_ms: Column) -> Column:
    """Trip duration in ms when the end is known and not before the start."""
    return F.when(end_ms >= start_ms, end_ms - start_ms)
