"""Page scanning on small made-up landed pages."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from convoy.plans import history, parts, snapshots
from convoy.plans import pages as jobs
from convoy.sources import pages as pg
from convoy.sources.versioned_table import VersionedTable

SCHEMA = ("page_id bigint, resource string, request_key string, period_start timestamp, "
          "period_end timestamp, page_no int, cursor string, attempts int, status int, "
          "fetched_at timestamp, body string, error string")
T0 = dt.datetime(2023, 1, 23, 6, tzinfo=dt.timezone.utc)
T1 = dt.datetime(2023, 1, 30, 5, 59, 59, tzinfo=dt.timezone.utc)

# Made-up API responses, including a truncated body and numeric IDs.
SCORES = '{"data": [{"tagId": 41, "tagScore": 90.5, "behaviors": [{"behaviorType": "crash", "count": 2}]}], "pagination": {"has_next_page": false}}'
TRIPS = '{"trips": [{"startMs": 1674460800000, "driverId": 0}, {"startMs": "1674460900000.0"}]}'
TRUNCATED = '{"trips": [{"startMs": 16744'


def _pages(spark, extra=()):
    rows = [
        (1, "scores", "scores:1", T0, T1, 0, None, 1, 200, T1, SCORES, None),
        (2, "trips", "v1", T0, T1, 0, None, 1, 200, T1, TRIPS, None),
        (3, "trips", "v2", T0, T1, 0, None, 1, 200, T1, TRUNCATED, None),
        (4, "trips", "v3", T0, T1, 0, None, 3, 503, T1, None, "gave up"),
        *extra,
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_scores_scan_ignores_bad_trip_pages(spark):
    rows = pg.scan_score_pages(_pages(spark)).collect()
    assert [(r.tagId, r.tagScore, r.record_no) for r in rows] == [("41", 90.5, 0)]


def test_trip_scan_quarantines(spark):
    p = _pages(spark)
    trips = sorted((r.vehicleId, r.startMs, r.driverId) for r in pg.scan_trip_pages(p).collect())
    assert trips == [("v1", "1674460800000", "0"), ("v1", "1674460900000.0", None)]
    bad = sorted((r.page_id, r.reason) for r in pg.trip_page_quarantine(p).collect())
    assert bad == [(3, "unparsable"), (4, "failed")]


def test_truncated_scores_page_fails(spark):
    broken = (5, "scores", "scores:1", T0, T1, 1, "c1", 1, 200, T1, '{"data": [{"tagId"', None)
    with pytest.raises(Exception):
        pg.scan_score_pages(_pages(spark, [broken])).collect()


def test_only_whole_json_counts(spark):
    # Made-up bodies: valid ones, then damaged ones.
    good = ['{"data": []}', '{"a": 1, "a": 2}', " {} ", '{"data": [{"id": "1"}], "pagination": {}}', '"]"', "[1, -2.5e3, null]", '{"a": "\\u00e9 \'NaN\' ]"}']
    bad = ["", "{} tail", '{"data": [', "{},{}", None, "][", '{"data":[]}]', '{"data":[]}] junk', "{'data':[]}", '{"a":NaN}', '{"a":-Infinity}', "{a: 1}",
           '{"a":01}', '{"a":1,}', "{}//", '{"a":"\n"}', "[1] , [2", "{}]["]

    def refused(constant):
        raise ValueError(constant)

    for body in good:
        json.loads(body, parse_constant=refused)
    for body in filter(None, bad):
        with pytest.raises(ValueError):
            json.loads(body, parse_constant=refused)
    df = spark.createDataFrame([(b,) for b in good + bad], "body string").select(pg.is_json(F.col("body")).alias("ok"))
    assert [r.ok for r in df.collect()] == [True] * len(good) + [False] * len(bad)


@pytest.mark.parametrize("body", ["", '{"data": []} tail', '{"data": []}]', "{'data': []}", '{"data": [{"id": NaN}]}'])
def test_damaged_tag_page_fails(spark, body):
    broken = (6, "tags", "tags", None, None, 0, None, 1, 200, T1, body, None)
    with pytest.raises(Exception, match="not JSON"):
        pg.scan_tag_pages(_pages(spark, [broken])).collect()


def _folder(spark, tmp_path, pages):
    pages.write.parquet(str(tmp_path / "api_pages.parquet"))
    return str(tmp_path)


def test_landing_works_without_tags(spark, tmp_path):
    data = _folder(spark, tmp_path, _pages(spark))
    got = {r.resource: (r.records, r.quarantined_pages) for r in
           jobs.land_pages_to_tables(spark, data, str(tmp_path / "out")).collect()}
    assert got == {"scores": (1, 0), "trips": (2, 2)}


def test_bad_trip_pages_are_written(spark, tmp_path):
    data = _folder(spark, tmp_path, _pages(spark))
    assert jobs.scan_trip_pages(spark, data, str(tmp_path / "bad")).count() == 2
    assert sorted(r.page_id for r in spark.read.parquet(str(tmp_path / "bad")).collect()) == [3, 4]


def test_pending_requests(spark, odd_dir):
    rows = jobs.pending_trip_requests(spark, odd_dir).collect()
    periods = history.skip_loaded_periods(spark, odd_dir).count()
    vehicles = parts.vehicle_group_attribution(spark, odd_dir).select("vehicleId").distinct().count()
    assert len(rows) == len({(r.run_id, r.vehicleId) for r in rows}) == periods * vehicles
    assert {r.state for r in rows} <= {"landed", "failed", "never requested"}
    assert all((r.state == "never requested") == (r.attempts == 0) for r in rows)


def test_pages_report_records_errors(spark, sf001, tmp_path):
    assert jobs.report_from_pages(spark, sf001, errors_path=str(tmp_path / "errors")).count() > 0
    assert {r.reason for r in spark.read.parquet(str(tmp_path / "errors")).collect()} <= {"failed", "unparsable"}


def test_vehicle_pages_keep_absent_and_empty_tags_apart(spark):
    body = '{"data": [{"id": 7, "name": "a", "tags": [{"id": 11, "parentTagId": 1}]}, {"id": "8", "tags": []}, {"id": "9"}]}'
    rows = pg.scan_vehicle_pages(_pages(spark, [(7, "vehicles", "vehicles", None, None, 0, None, 1, 200, T1, body, None)])).collect()
    assert [(r.record_no, r.id, r.name) for r in rows] == [(0, "7", "a"), (1, "8", None), (2, "9", None)]
    assert [r.tags for r in rows] == [[("11", None, "1")], [], None]


def test_chain_check(spark):
    def page(number, key, page_no, cursor, body):
        return (number, "tags", key, None, None, page_no, cursor, 1, 200, T1, body, None)

    # Made-up chains: one whole with a page landed twice, one that goes on without a cursor, one cut short.
    more, last = '{"data": [{}, {}], "pagination": {"hasNextPage": true, "endCursor": "c"}}', '{"data": [{}]}'
    rows = [page(11, "whole", 0, None, more), page(12, "whole", 0, None, more), page(13, "whole", 1, "c", last),
            page(14, "open", 0, None, '{"data": [], "pagination": {"has_next_page": true}}'), page(15, "cut", 0, None, '{"data": [')]
    got = {r.request_key: tuple(r)[3:] for r in pg.page_chain_check(_pages(spark, rows)).collect()}
    assert got == {"whole": (3, 2, 3, True), "open": (1, 1, 0, False), "cut": (1, 1, 0, False), "scores:1": (1, 1, 1, True)}


def test_snapshot_merges_repeat_without_change(spark, tmp_path):
    # Made-up snapshots, each with a record that has no id.
    rows = [(21, "tags", "tags", None, None, 0, None, 1, 200, T1, '{"data": [{"name": "lost"}, {"id": 1, "name": "new"}]}', None),
            (22, "vehicles", "vehicles", None, None, 0, None, 1, 200, T1, '{"data": [{"name": "lost"}, {"id": 7, "name": "new", "tags": []}]}', None)]
    data = _folder(spark, tmp_path, _pages(spark, rows))
    spark.sql("SELECT '1' id, 'old' name, '0' parentTagId, 'text' description").write.parquet(f"{data}/org_tags.parquet")
    spark.sql(f"SELECT '8' id, 'kept' name, 'x' vin, CAST(NULL AS array<{pg.TAG}>) tags, timestamp'2022-01-01' updatedAtTime").write.parquet(f"{data}/fleet_vehicles.parquet")
    for merge, expected in ((snapshots.tag_snapshot_upsert, [("1", "new")]), (snapshots.vehicle_snapshot_upsert, [("7", "new"), ("8", "kept")])):
        target = VersionedTable(spark, f"{data}/{merge.__name__}")
        for _ in range(3):
            assert sorted((r.id, r.name) for r in merge(spark, data, target).collect()) == expected
