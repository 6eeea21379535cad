"""Trips of a period: what the scan may skip, and starts written in unusual ways."""

import datetime as dt

from convoy.functions.time import Period
from convoy.operators import trips as tr

WEEK = Period(dt.date(2022, 12, 5), dt.date(2022, 12, 11))
FIRST, LAST = 1670220000000, 1670824799000


def test_scan_gets_text_bounds(spark, sf0001, capsys):
    tr.trips_in_period(spark.read.parquet(f"{sf0001}/vehicle_trips.parquet"), WEEK).explain("formatted")
    pushed = next(line for line in capsys.readouterr().out.splitlines() if "PushedFilters" in line)
    low, high = WEEK.outer_ms()
    assert f"GreaterThanOrEqual(startMs,{low})" in pushed and f"LessThanOrEqual(startMs,{high}.0)" in pushed
    assert low == FIRST - 86_400_000 and high == LAST + 86_401_000


def test_unusual_starts_count(spark):
    # Made-up starts: at the bounds, with zeros in front or a suffix, then just outside and unreadable.
    inside = [FIRST, LAST, f"000{FIRST}", f"{FIRST + 5}.0", f"{LAST}.0", f"0{LAST}.0"]
    outside = [FIRST - 1, LAST + 1, f"0{LAST + 1}", "", None, "5", "x", f"{FIRST}.5", f"{FIRST}0"]
    rows = spark.createDataFrame([(str(s) if s is not None else None,) for s in inside + outside], "startMs string")
    assert sorted(r.startMs for r in tr.trips_in_period(rows, WEEK).collect()) == sorted(map(str, inside))
