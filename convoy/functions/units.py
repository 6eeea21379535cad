"""Unit conversions of the score feed, rounded half-up to three decimals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_HOUR = 3_600_000
METRES_PER_KM = 1_000


def hours_3dp(ms: Column) -> Column:
    return F.round(ms / F.lit(MS_PER_HOUR), 3)


def km_3dp(metres: Column) -> Column:
    return F.round(metres / F.lit(METRES_PER_KM), 3)


def hours(ms: Column) -> Column:
    return ms / F.lit(MS_PER_HOUR)
