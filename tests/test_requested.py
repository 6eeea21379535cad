"""Answers per run request: exact counts, and quantiles within their stated ranks."""

import math

import numpy as np
from pyspark.sql import functions as F

from convoy.functions.time import local_date_from_millis
from convoy.functions.trips import drive_ms, epoch_ms
from convoy.operators import dimensions as dims
from convoy.plans import requested
from convoy.plans.periods import run_periods
from convoy.plans.report import PERIOD_KEY, period_days
from convoy.settings import DEFAULT_GROUPS
from convoy.sources.tables import FleetTables
from tests.rows import made_up_trips, shuffled_rows


def test_quantiles_within_one_percent_of_ranks(spark, sf001):
    t = FleetTables(spark, sf001)
    start = epoch_ms(F.col("startMs"))
    minutes = t.trips().select("vehicleId", local_date_from_millis(start).alias("local_date"),
                               (drive_ms(start, epoch_ms(F.col("endMs"))) / 60_000).alias("m")).where("m IS NOT NULL")
    runs = run_periods(t.runs()).where("valid")
    days = period_days(runs.select(*PERIOD_KEY).distinct()).join(runs.select("run_id", *PERIOD_KEY), PERIOD_KEY)
    rows = minutes.join(dims.attributed_vehicles(t.tags(), t.vehicles(), DEFAULT_GROUPS), "vehicleId").join(days, "local_date")
    exact = {(r[0], r[1]): np.array(r[2]) for r in rows.groupBy("run_id", "parentTagName").agg(F.sort_array(F.collect_list("m"))).collect()}
    got = {(r.run_id, r.parentTagName): r for r in requested.requested_duration_quantiles(spark, sf001).collect()}
    assert got.keys() == exact.keys() and got
    for key, values in exact.items():
        r, n = got[key], len(values)
        assert r.trips == n and r.p50_min <= r.p90_min <= r.p99_min
        for q in (50, 90, 99):
            low, high = values[max(math.floor((q - 1) / 100 * n) - 1, 0)], values[min(math.ceil((q + 1) / 100 * n), n) - 1]
            assert low <= r[f"p{q}_min"] <= high


def test_known_shares_grow_with_requests_not_their_square(spark, tmp_path):
    def asked(n):
        folder = tmp_path / str(n)
        made_up_trips(spark, 2000).write.parquet(str(folder / "vehicle_trips.parquet"))
        spark.sql("SELECT '1' AS id, 'FLT-01' AS name, string(NULL) AS parentTagId").write.parquet(str(folder / "org_tags.parquet"))
        spark.sql("SELECT 'v' AS id, 'v' AS name, array(named_struct('id', '2', 'name', 't', 'parentTagId', '1')) AS tags").write.parquet(
            str(folder / "fleet_vehicles.parquet"))
        spark.range(n).selectExpr(
            "id AS run_id", "'range' AS kind", "timestamp'2022-08-20 00:00:00' + make_dt_interval(0, 0, 7 * id) AS as_of", "int(id % 20 + 1) AS dia_i",
            "8 AS mes_i", "2022 AS ano_i", "int(id div 20 % 20 + 1) AS dia_f", "9 AS mes_f", "2022 AS ano_f").write.parquet(str(folder / "run_requests.parquet"))
        return shuffled_rows(requested.reports_as_known(spark, str(folder)))

    few, many = asked(100), asked(400)
    assert 0 < many < 5 * few


def test_periods_from_one_day_share_their_merges(spark):
    days, ends = 64, 8
    summaries = spark.range(days * 50).selectExpr("'A' AS parentTagName", f"date_add(date'2022-08-01', int(id % {days})) AS local_date", "double(id) AS minutes").groupBy(
        "parentTagName", "local_date").agg(F.count("*").alias("trips"), F.kll_sketch_agg_double("minutes", 1024).alias("sketch")).localCheckpoint()
    periods = spark.range(days * ends).selectExpr(
        "timestamp'2022-08-01 05:00:00' AS start_ts", f"timestamp'2022-08-02 04:59:59' + make_dt_interval(int(id % {days})) AS end_ts",
        "id % 2 = 0 AS match_end").distinct().localCheckpoint()
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")
    try:
        found = requested.duration_quantiles(periods, summaries, "America/Mexico_City")
        merged = found.select("trips", "p50_min", "end_ts")
        assert shuffled_rows(merged) < 7 * days
        assert {r.trips for r in merged.collect()} == {50 * (i + 1) for i in range(days)}
    finally:
        spark.conf.set(threshold, before)
