"""Calendar vectors: week edges, year end and both daylight-saving changes."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from convoy.functions import time as T
from convoy.functions.time import Period
from convoy.plans import periods

UTC = dt.timezone.utc

# (as_of, start ISO, end ISO, start ms, end ms, fixed-offset cutoff, local cutoff)
WEEKS = [
    ("2024-01-17 12:00:00", "2024-01-08T06:00:00.000Z", "2024-01-15T05:59:59.000Z",
     1704693600000, 1705298399000, "2024-01-14 23:59:59", "2024-01-14 23:59:59"),
    ("2024-01-15 05:59:59", "2024-01-01T06:00:00.000Z", "2024-01-08T05:59:59.000Z",
     1704088800000, 1704693599000, "2024-01-07 23:59:59", "2024-01-07 23:59:59"),
    ("2024-01-15 06:00:00", "2024-01-08T06:00:00.000Z", "2024-01-15T05:59:59.000Z",
     1704693600000, 1705298399000, "2024-01-14 23:59:59", "2024-01-14 23:59:59"),
    ("2025-01-08 12:00:00", "2024-12-30T06:00:00.000Z", "2025-01-06T05:59:59.000Z",
     1735538400000, 1736143199000, "2025-01-05 23:59:59", "2025-01-05 23:59:59"),
    ("2022-04-06 12:00:00", "2022-03-28T06:00:00.000Z", "2022-04-04T04:59:59.000Z",
     1648447200000, 1649048399000, "2022-04-03 22:59:59", "2022-04-03 23:59:59"),
    ("2022-07-13 12:00:00", "2022-07-04T05:00:00.000Z", "2022-07-11T04:59:59.000Z",
     1656910800000, 1657515599000, "2022-07-10 22:59:59", "2022-07-10 23:59:59"),
    ("2022-11-02 12:00:00", "2022-10-24T05:00:00.000Z", "2022-10-31T05:59:59.000Z",
     1666587600000, 1667195999000, "2022-10-30 23:59:59", "2022-10-30 23:59:59"),
]


def _runs(spark, rows):
    schema = ("run_id bigint, kind string, as_of timestamp, dia_i int, mes_i int, ano_i int, "
              "dia_f int, mes_f int, ano_f int")
    return spark.createDataFrame(rows, schema)


@pytest.mark.parametrize("vector", WEEKS)
def test_previous_week_vectors(spark, vector):
    as_of, s_iso, e_iso, s_ms, e_ms, fixed, local = vector
    when = dt.datetime.fromisoformat(as_of).replace(tzinfo=UTC)
    p = periods.run_periods(_runs(spark, [(1, "weekly", when, None, None, None, None, None, None)]))
    row = p.select(
        T.iso_utc(F.col("start_ts")).alias("s"), T.iso_utc(F.col("end_ts")).alias("e"),
        F.unix_millis("start_ts").alias("sm"), F.unix_millis("end_ts").alias("em"),
        T.fixed_cutoff(F.col("end_ts")).alias("fixed"), T.local_cutoff(F.col("end_ts")).alias("local"),
    ).first()
    assert (row.s, row.e, row.sm, row.em) == (s_iso, e_iso, s_ms, e_ms)
    assert str(row.fixed) == fixed and str(row.local) == local

    lit = Period.last_week(when)
    lrow = spark.range(1).select(lit.start_iso.alias("s"), lit.end_ms.alias("em")).first()
    assert (lrow.s, lrow.em) == (s_iso, e_ms)


def test_ranges(spark):
    rows = [
        (1, "range", dt.datetime(2026, 4, 1, tzinfo=UTC), 1, 5, 2026, 7, 5, 2026),
        (2, "range", dt.datetime(2026, 4, 1, tzinfo=UTC), 30, 2, 2022, 4, 3, 2022),
        (3, "range", dt.datetime(2026, 4, 1, tzinfo=UTC), 10, 3, 2022, 4, 3, 2022),
        (4, "range", dt.datetime(2026, 4, 1, tzinfo=UTC), None, 3, 2022, 4, 3, 2022),
        (5, "range", dt.datetime(2026, 4, 1, tzinfo=UTC), 31, 11, 2022, 4, 12, 2022),
    ]
    got = {r.run_id: r for r in periods.run_periods(_runs(spark, rows)).select(
        "run_id", F.unix_millis("start_ts").alias("s"), F.unix_millis("end_ts").alias("e"),
        "valid").collect()}
    assert (got[1].s, got[1].e, got[1].valid) == (1777615200000, 1778219999000, True)
    assert got[2].s is None and got[2].valid is False
    assert got[3].s is not None and got[3].e is not None and got[3].valid is False
    assert got[4].s is None and got[4].valid is False
    assert got[5].s is None and got[5].valid is False


def test_impossible_or_reversed_parameters_raise():
    with pytest.raises(ValueError):
        Period.from_days(30, 2, 2022, 4, 3, 2022)
    with pytest.raises(ValueError):
        Period.from_days(10, 3, 2022, 4, 3, 2022)


def test_results_do_not_depend_on_session_zone(spark):
    when = dt.datetime(2022, 11, 2, 12, tzinfo=UTC)
    df = periods.run_periods(_runs(spark, [(1, "weekly", when, None, None, None, None, None,
                                            None)]))
    before = df.select(T.iso_utc(F.col("start_ts")), T.local_cutoff(F.col("end_ts"))).first()
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        after = df.select(T.iso_utc(F.col("start_ts")), T.local_cutoff(F.col("end_ts"))).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert tuple(before) == tuple(after)


def test_a_range_with_a_missing_or_impossible_side_has_no_period(spark, tmp_path):
    rows = [(1, "range", None, None, 1, 2023, 7, 1, 2023), (2, "range", None, 1, 1, 2023, None, 1, 2023),
            (3, "range", None, 30, 2, 2023, 3, 3, 2023), (4, "range", None, 1, 1, 2023, 31, 11, 2022),
            (5, "range", None, 1, 1, 2023, 7, 1, 2023)]
    spark.createDataFrame(rows, "run_id long, kind string, as_of timestamp, dia_i int, mes_i int, ano_i int, dia_f int, "
                                "mes_f int, ano_f int").write.parquet(str(tmp_path / "run_requests.parquet"))
    for job in (periods.date_range_bounds, periods.format_iso_bounds, periods.epoch_millis_bounds, periods.stamp_cutoff):
        for r in job(spark, str(tmp_path)).drop("valid").collect():
            assert all((v is None) == (r.run_id < 5) for v in r[1:]), (job.__name__, r)
