"""The paced fetch with a made-up client, and against the joins that replay the same recorded answers."""

import dataclasses
import json

from pyspark.sql import functions as F

from convoy.plans import fetching
from convoy.sources import client as cl
from convoy.sources import replies as rp


def chain(resource, answers):
    """A client and chain made up for the test; ``answers`` are looked up by cursor and try."""
    calls, pauses = [], []

    def client(request, timeout):
        calls.append((request.after, request.attempt, timeout))
        found = answers[request.after, request.attempt]
        if isinstance(found, Exception):
            raise found
        return found

    pace = cl.Pace(sleep=pauses.append)
    rows = list(cl.tries({"resource": resource, "request_key": "k", "period_start": None, "period_end": None}, client, pace))
    return [(r["request_no"], r["attempt"], r["status"], r["good"], r["wait_ms"]) for r in rows], calls, pauses


def page(**pagination):
    return 200, json.dumps({"data": [], "pagination": pagination})


def test_calls_and_pauses():
    log, calls, pauses = chain("scores", {
        (None, 1): TimeoutError(), (None, 2): (200, '{"data": ['), (None, 3): page(has_next_page=True, endCursor="b"),
        ("b", 1): (503, "{}"), ("b", 2): page(hasNextPage=True, endCursor="c"), ("c", 1): page(hasNextPage=True, endCursor="b")})
    assert log == [(0, 1, None, False, 0), (0, 2, 200, False, 10_000), (0, 3, 200, True, 10_000),
                   (1, 1, 503, False, 500), (1, 2, 200, True, 10_000), (2, 1, 200, True, 500)]
    assert calls == [(None, 1, 30), (None, 2, 30), (None, 3, 30), ("b", 1, 30), ("b", 2, 30), ("c", 1, 30)]
    assert pauses == [10, 10, 0.5, 10, 0.5]
    # Trips have no pages; three failed tries end a chain; a flag without a cursor too.
    assert chain("trips", {(None, 1): (200, "[]"), (None, 2): page(hasNextPage=True, endCursor="b")})[0] == [(0, 1, 200, False, 0), (0, 2, 200, True, 5_000)]
    assert len(chain("tags", {(None, n): (200, '{"a": NaN}') for n in (1, 2, 3)})[0]) == 3
    assert chain("tags", {(None, 1): page(hasNextPage=True)})[0] == [(0, 1, 200, True, 0)]
    assert chain("vehicles", {(None, 1): page(hasNextPage=True, endCursor="x"), ("x", 1): (200, "{}")})[2] == []


def test_lands_what_the_replay_lands(spark, sf001, tmp_path):
    log = fetching.paced_api_fetch(spark, sf001, pages_path=str(tmp_path / "pages"))
    assert log.columns == ["chain_id", "request_no", "attempt", "after", "status", "good", "wait_ms"]
    assert log.count() == log.dropDuplicates(["chain_id", "request_no", "attempt"]).count()
    pages = spark.read.parquet(str(tmp_path / "pages"))
    kept = ["resource", "request_key", "period_start", "page_no", "cursor", "attempts", "status", F.md5("body").alias("body")]
    lists = rp.fetch_chains(spark.read.parquet(f"{sf001}/api_replies.parquet").where("resource != 'trips'"))
    assert sorted(map(str, pages.where("resource != 'trips'").select(*kept).collect())) == sorted(map(str, lists.select(*kept).collect()))
    assert pages.where("body IS NULL").count() == pages.where("error IS NOT NULL").count()


def test_requests_at_once(spark):
    chains = spark.range(40).selectExpr("id AS chain_id", "'tags' AS resource", "CAST(id AS string) AS request_key",
                                        "CAST(NULL AS timestamp) AS period_start", "CAST(NULL AS timestamp) AS period_end")

    def answer(request, timeout):
        return 200, json.dumps({"data": [{"id": request.request_key}]})

    sent = cl.fetch(chains, answer, dataclasses.replace(cl.Pace(), requests_at_once=3))
    assert sorted(int(json.loads(r.body)["data"][0]["id"]) for r in sent.collect()) == list(range(40))
    assert sent.select(F.input_file_name().alias("f")).distinct().count() <= 3
    assert cl.fetch(chains.limit(0), answer).count() == 0
