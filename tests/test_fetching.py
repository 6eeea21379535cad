"""Fetching from recorded answers: retries, cursor chains and the run from the API to the report table."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from convoy.plans import loads
from convoy.sources.replies import fetch_chains, fetch_trips
from convoy.sources.report_table import MissingColumnError, ReportTable

WEEK = (dt.datetime(2022, 12, 5, 6), dt.datetime(2022, 12, 12, 5, 59, 59))
SCHEMA = ("reply_id long, chain_id long, resource string, request_key string, period_start timestamp, "
          "period_end timestamp, after string, attempt int, status int, body string")


def page(data=(), **pagination) -> str:
    return json.dumps({"data": list(data), "pagination": pagination})


def replies(spark, rows):
    """Made-up answers, given as (chain, resource, key, period, after, attempt, status, body)."""
    return spark.createDataFrame([(n, c, r, k, *p, a, t, s, b) for n, (c, r, k, p, a, t, s, b) in enumerate(rows)], SCHEMA)


def tags(chain, after, attempt, status, body):
    return chain, "tags", f"tags-{chain}", (None, None), after, attempt, status, body


def landed(pages):
    return sorted((r.request_key, r.page_no, r.cursor, r.attempts, r.status, r.error is None) for r in pages.collect())


def test_chains_end_where_they_should(spark):
    more = {"hasNextPage": True}
    got = landed(fetch_chains(replies(spark, [
        # Leads back to its second page; the answer to "stray" is never asked for.
        tags(1, None, 1, 200, page(**more, endCursor="a")), tags(1, "a", 1, 200, page(has_next_page=True, endCursor="b")),
        tags(1, "b", 1, 200, page(**more, endCursor="a")), tags(1, "stray", 1, 200, page(**more, endCursor="b")),
        # A true flag without a cursor; the same answer recorded twice.
        tags(2, None, 1, 200, page(**more)), tags(2, None, 1, 200, page(**more)),
        # A lost answer, then half a body, then a good one; the next page is never answered well in time.
        tags(3, None, 1, None, None), tags(3, None, 2, 200, '{"data": ['), tags(3, None, 3, 200, page(**more, endCursor="x")),
        tags(3, "x", 1, 503, None), tags(3, "x", 2, 503, None), tags(3, "x", 3, 429, "{}"), tags(3, "x", 4, 200, page()),
        # A cursor that has no answer at all.
        tags(4, None, 1, 200, page(**more, endCursor="gone")),
        # A cursor beside a false flag.
        tags(5, None, 1, 200, page(hasNextPage=False, endCursor="y")), tags(5, "y", 1, 200, page()),
    ])))
    assert got == [
        ("tags-1", 0, None, 1, 200, True), ("tags-1", 1, "a", 1, 200, True), ("tags-1", 2, "b", 1, 200, True),
        ("tags-2", 0, None, 1, 200, True),
        ("tags-3", 0, None, 3, 200, True), ("tags-3", 1, "x", 3, 429, False),
        ("tags-4", 0, None, 1, 200, True), ("tags-4", 1, "gone", 3, 0, False),
        ("tags-5", 0, None, 1, 200, True)]


def test_long_chain_lands_every_page_in_order(spark):
    rows = [tags(1, str(n) if n else None, 1, 200, page(hasNextPage=n < 20, endCursor=str(n + 1))) for n in range(21)]
    pages = fetch_chains(replies(spark, rows)).collect()
    assert sorted((r.page_no, r.cursor) for r in pages) == [(n, str(n) if n else None) for n in range(21)]
    assert len({r.page_id for r in pages}) == 21


def test_no_answers_no_pages(spark):
    assert fetch_chains(replies(spark, [])).isEmpty()


def trips(vehicle, attempt, status, body, period=WEEK):
    return int(vehicle), "trips", vehicle, period, None, attempt, status, body


def test_each_vehicle_gets_a_page_or_an_error_row(spark):
    vehicles = spark.createDataFrame([("101",), ("102",), ("103",), ("101",)], "vehicleId string")
    periods = spark.createDataFrame([WEEK], "period_start timestamp, period_end timestamp")
    got = landed(fetch_trips(replies(spark, [
        trips("101", 1, 503, None), trips("101", 2, 200, '{"trips": []}'), trips("102", 1, 200, ""),
        trips("104", 1, 200, "{}")]), vehicles, periods))
    assert got == [("101", 0, None, 2, 200, True), ("102", 0, None, 3, 200, False), ("103", 0, None, 3, 0, False)]


def account(spark, folder, score_status=200, behaviour="crash"):
    """A made-up account: group 1 with vehicles 101 and 102, and vehicle 103 outside it."""
    score = {"tagId": 1, "tagScore": 90, "driveTimeMilliseconds": 3_600_000, "driveDistanceMeters": 5000,
             "behaviors": [{"behaviorType": behaviour, "count": 2}], "speeding": []}
    vehicle = lambda i, parent: {"id": i, "name": f"V{i}", "tags": [{"id": 9, "name": "D", "parentTagId": parent}]}
    replies(spark, [
        tags(1, None, 1, 200, page([{"id": 1, "name": "G"}])),
        (2, "vehicles", "vehicles", (None, None), None, 1, 200, page([vehicle(101, 1)], hasNextPage=True, endCursor="v")),
        (2, "vehicles", "vehicles", (None, None), "v", 1, 200, page([vehicle("102", "1"), vehicle(103, 7)])),
        (3, "scores", "scores:w", WEEK, None, 1, score_status, page([score])),
        trips("101", 1, 200, '{"trips": [{"driverId": 0}, {"driverId": 5, "startMs": 1}, {}]}'),
        trips("102", 1, 503, None), trips("103", 1, 200, '{"trips": [{"driverId": 5}]}'),
    ]).write.parquet(f"{folder}/api_replies.parquet")


def test_weekly_run_loads_once(spark, tmp_path):
    account(spark, tmp_path)
    target = ReportTable(spark, str(tmp_path / "report"))
    for folder in ("", "/missing"):  # a loaded week is not fetched again
        rows = loads.weekly_run_from_api(spark, f"{tmp_path}{folder}", target, groups=["G"]).collect()
        assert [(r.parentTagId, r.parentTagName, r.parentTagScore, r.crash, r.viajesAsignados, r.totalViajes) for r in rows] == [
            ("1", "G", 90.0, 2, 2, 3)]
        assert rows[0].fecha_corte == dt.datetime(2022, 12, 11, 23, 59, 59)


def test_weekly_run_stops_at_a_failed_score_page(spark, tmp_path):
    account(spark, tmp_path, score_status=503)
    target = ReportTable(spark, str(tmp_path / "report"))
    with pytest.raises(RuntimeError, match="scores:w"):
        loads.weekly_run_from_api(spark, str(tmp_path), target, groups=["G"])
    assert not target.exists()


def test_weekly_run_names_a_column_the_table_lacks(spark, tmp_path):
    account(spark, tmp_path, behaviour="newEvent")
    target = ReportTable(spark, str(tmp_path / "report"))
    target.replace(spark.sql("SELECT '1' AS parentTagId, timestamp_ntz'2022-12-04 23:59:59' AS fecha_corte"))
    with pytest.raises(MissingColumnError, match="newEvent"):
        loads.weekly_run_from_api(spark, str(tmp_path), target, groups=["G"])
    assert target.read().count() == 1
