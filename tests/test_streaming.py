"""Streaming jobs end in the batch answer, and a restart adds nothing."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

import convoy.streaming as streaming_pkg
from convoy.streaming import jobs
from tests.rows import FLEET_TABLES, assert_same, duck, made_up_trips

SQL = Path(streaming_pkg.__file__).parent

ORDER = {
    "streaming_trip_landing": ["vehicleId", "startMs", "endMs", "driverId", "distanceMeters",
                               "startAddress", "endAddress", "landedAt"],
    "streaming_assignment_ratio": ["parentTagName", "week_start", "trips", "assigned", "ratio"],
    "streaming_score_events": ["tagId", "startTime", "evento", "count"],
    "streaming_late_trip_alerts": ["week_start", "late_trips", "first_late_landed_at"],
}


@pytest.mark.parametrize("name", sorted(ORDER))
def test_stream_matches_batch(spark, odd_dir, name):
    df = getattr(jobs, name)(spark, odd_dir).select(*ORDER[name])
    assert_same(df, duck(odd_dir), (SQL / f"{name}.sql").read_text())


def test_restart_adds_nothing(spark, odd_dir, tmp_path):
    first = jobs.streaming_trip_landing(spark, odd_dir, work_dir=str(tmp_path / "landing"))
    rows = sorted(map(str, first.collect()))
    again = jobs.streaming_trip_landing(spark, odd_dir, work_dir=str(tmp_path / "landing"))
    assert sorted(map(str, again.collect())) == rows
    events = jobs.streaming_score_events(spark, odd_dir, work_dir=str(tmp_path / "events"))
    n = events.count()
    assert jobs.streaming_score_events(spark, odd_dir, work_dir=str(tmp_path / "events")).count() == n


@pytest.fixture
def split_dir(spark, odd_dir, tmp_path):
    """The odd tables with the trips dealt over five files."""
    for name in FLEET_TABLES:
        table = spark.read.parquet(f"{odd_dir}/{name}.parquet")
        table.repartition(5 if name == "vehicle_trips" else 1).write.parquet(str(tmp_path / f"{name}.parquet"))
    return str(tmp_path)


def test_tables_of_several_files_in_several_batches(spark, odd_dir, split_dir, tmp_path):
    landed = jobs.streaming_trip_landing(spark, split_dir, work_dir=str(tmp_path / "w1"), files_per_batch=2)
    assert landed.count() == landed.select("vehicleId", "startMs").distinct().count() > 0
    assert landed.count() == jobs.streaming_trip_landing(spark, odd_dir).count()
    late = jobs.streaming_late_trip_alerts(spark, split_dir, work_dir=str(tmp_path / "w2"), files_per_batch=2)
    assert_same(late.select(*ORDER["streaming_late_trip_alerts"]), duck(odd_dir), (SQL / "streaming_late_trip_alerts.sql").read_text())
    weeks = [r.week_start for r in spark.read.parquet(str(tmp_path / "w2/alerts")).collect()]
    assert sorted(weeks) == sorted(r.week_start for r in late.collect())


def test_replayed_batch_keeps_its_alerts(spark, odd_dir, tmp_path):
    work = tmp_path / "late"
    jobs.streaming_late_trip_alerts(spark, odd_dir, work_dir=str(work))
    before = spark.read.parquet(str(work / "alerts")).count()
    for f in (work / "_checkpoint/commits").glob("*0*"):
        f.unlink()  # as if the stream had stopped before it committed the batch
    jobs.streaming_late_trip_alerts(spark, odd_dir, work_dir=str(work))
    assert spark.read.parquet(str(work / "alerts")).count() == before > 0


def test_landing_shuffles_trips_once(spark, tmp_path, monkeypatch):
    made_up_trips(spark, 100).write.parquet(str(tmp_path / "vehicle_trips.parquet"))
    written, split = [], DataFrameWriter.partitionBy
    monkeypatch.setattr(DataFrameWriter, "partitionBy", lambda self, *cols: (written.append(self._df), split(self, *cols))[1])
    assert jobs.streaming_trip_landing(spark, str(tmp_path)).count() == 100
    plans = [df._jdf.queryExecution().executedPlan().toString() for df in written]
    assert [plan.count("Exchange") for plan in plans] == [1]
