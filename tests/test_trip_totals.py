"""Stored trip totals: any split of the arrivals, reruns, and a stop half way give the same table."""

from pathlib import Path

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

import convoy.plans as plans
from convoy.plans import loads
from convoy.plans import trip_totals as tt
from convoy.sources.report_table import ReportTable
from tests.rows import assert_same, duck, spark_rows

SQL = (Path(plans.__file__).parent / "daily_totals_refresh.sql").read_text()


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_matches_sql(spark, request, folder):
    data = request.getfixturevalue(folder)
    assert_same(tt.daily_totals_refresh(spark, data), duck(data), SQL, tt.COLUMNS)


def made_up(spark):
    """Landings made up for the test; several share an instant, and trips land again with other values, also on other days."""
    hour = 3_600_000
    rows = [("a", n % 7 * 20 * hour, (n % 7 * 20 + n % 3) * hour, [None, "0", "5", ""][n % 4], [None, n * 100][n % 2], n // 3) for n in range(60)]
    rows += [("b", None, hour, "5", 1, 3), ("b", 5 * hour, None, "0", 7, 21)]
    df = spark.createDataFrame([(v, None if s is None else str(1_670_220_000_000 + s), None if e is None else f"{1_670_220_000_000 + e}.0", d, m, at)
                                for v, s, e, d, m, at in rows], "vehicleId string, startMs string, endMs string, driverId string, distanceMeters long, at long")
    return df.withColumn("landedAt", F.timestamp_seconds(F.col("at") + 1_670_300_000))


def test_any_split_gives_the_same(spark, tmp_path):
    trips = made_up(spark).withColumn("n", F.row_number().over(Window.orderBy("at", "driverId", "startMs"))).cache()
    whole = tt.TripTotals(spark, str(tmp_path / "whole"))
    assert whole.refresh(trips) and not whole.refresh(trips)
    expected = spark_rows(whole.read())
    parts = tt.TripTotals(spark, str(tmp_path / "parts"))
    assert parts.read().count() == 0 and not parts.refresh(trips.limit(0))
    for until in (5, 32, 33, 33, 62):  # cuts fall between rows of one instant
        parts.refresh(trips.where(F.col("n") <= until))
    assert spark_rows(parts.read()) == expected


def test_stopped_refresh_leaves_no_trace(spark, tmp_path, monkeypatch):
    trips, totals = made_up(spark), tt.TripTotals(spark, str(tmp_path))
    totals.refresh(trips.where("at < 9"))
    before = spark_rows(totals.read())

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m, pytest.raises(RuntimeError):
        m.setattr(totals._complete, "replace", stop)
        totals.refresh(trips)
    assert spark_rows(totals.read()) == before
    assert totals.refresh(trips)
    whole = tt.TripTotals(spark, str(tmp_path / "whole"))
    whole.refresh(trips)
    assert spark_rows(totals.read()) == spark_rows(whole.read())


def test_reads_only_new_landings(spark, sf001, tmp_path):
    trips = spark.read.parquet(f"{sf001}/vehicle_trips.parquet")
    totals = tt.TripTotals(spark, str(tmp_path))
    totals.refresh(trips.where("landedAt < '2022-12-01'"))
    days = len(totals._refreshes()[-1].days)
    totals.refresh(trips.where("landedAt < '2022-12-02'"))
    assert 0 < len(totals._refreshes()[-1].days) < days  # only touched days are worked out anew


def test_restatement_from_totals_equals_one_from_trips(spark, sf001, tmp_path):
    history, merged = spark.read.parquet(f"{sf001}/report_history.parquet"), []
    totals = tt.TripTotals(spark, str(tmp_path / "stored"))
    totals.refresh(spark.read.parquet(f"{sf001}/vehicle_trips.parquet").where("landedAt < '2022-11-15'"))  # the merge takes in the rest
    for name, stored in (("trips", None), ("totals", totals)):
        target = ReportTable(spark, str(tmp_path / name))
        target.replace(history)
        merged.append(spark_rows(loads.restatement_merge(spark, sf001, target, totals=stored)))
    assert merged[0] == merged[1] != spark_rows(history)
