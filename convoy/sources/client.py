"""Fetching from the API with a client of the caller's, paced and logged.

A chain is a series of requests that depend on each other: the pages of one
list, each asked for with the cursor that the page before it handed out, or
one vehicle's trips.  Chains are spread over a bounded number of tasks, and a
task sends one request after another, which bounds the requests under way.
Every try is written down before anything reads it, so looking at a fetch
never repeats it.  Only when an executor is lost are its unfinished chains
asked for again.
"""

from __future__ import annotations

import json
import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from convoy.session import new_work_dir

CHAIN = ["chain_id", "resource", "request_key", "period_start", "period_end"]


@dataclass(frozen=True)
class Request:
    """One request: what to ask for, from which cursor on, and which try it is.  ``context`` is what came with the chain."""

    resource: str
    request_key: str
    period_start: Any
    period_end: Any
    after: str | None
    attempt: int
    context: Any = None


#: Sends a request, waiting at most so many seconds, and returns status and body; raises or returns None without an answer.
Client = Callable[[Request, float], tuple[int, str | None] | None]


@dataclass(frozen=True)
class Pace:
    """How hard the API may be pressed.  Pauses are in milliseconds."""

    tries: int = 3
    timeout_seconds: float = 30
    requests_at_once: int = 4
    retry_ms: dict[str, int] = field(default_factory=lambda: {"trips": 5_000})
    other_retry_ms: int = 10_000
    next_page_ms: dict[str, int] = field(default_factory=lambda: {"scores": 500})
    sleep: Callable[[float], None] = time.sleep


def _refuse(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def parse_object(body: str | None) -> dict | None:
    """The JSON object that a body holds, or None if it holds anything else."""
    try:
        found = json.loads(body or "", parse_constant=_refuse)
    except (ValueError, RecursionError):
        return None
    return found if isinstance(found, dict) else None


def next_cursor(answer: dict) -> str | None:
    """The cursor of the page after this one; either spelling of the flag counts."""
    page = answer.get("pagination")
    if not isinstance(page, dict) or True not in (page.get("hasNextPage"), page.get("has_next_page")):
        return None
    cursor = page.get("endCursor")
    return str(cursor) if cursor not in (None, "") else None


def tries(chain: dict, client: Client, pace: Pace) -> Iterator[dict]:
    """Send a chain's requests and tell of every try.  A request that fails for good ends its chain."""
    resource = chain["resource"]
    after, sent, number, wait = None, {None}, 0, 0
    while True:
        for attempt in range(1, pace.tries + 1):
            if attempt > 1:
                wait = pace.retry_ms.get(resource, pace.other_retry_ms)
            if wait:
                pace.sleep(wait / 1000)
            try:
                reply = client(Request(*(chain[c] for c in CHAIN[1:]), after, attempt, chain.get("context")), pace.timeout_seconds)
            except Exception:  # a lost connection and an expired wait are failed tries like any other
                reply = None
            status, body = reply or (None, None)
            answer = parse_object(body) if status == 200 else None
            yield {"request_no": number, "attempt": attempt, "after": after, "status": status, "good": answer is not None, "wait_ms": wait,
                   "body": body if answer is not None else None, "final": answer is not None or attempt == pace.tries}
            if answer is not None:
                break
        else:
            return
        after = next_cursor(answer) if resource != "trips" else None
        if after in sent:
            return
        sent.add(after)
        number, wait = number + 1, pace.next_page_ms.get(resource, 0)


def fetch(chains: DataFrame, client: Client, pace: Pace = Pace(), path: str | None = None) -> DataFrame:
    """Every try of every chain's requests, written to the new folder ``path`` (by default a fresh shared one) and read back.

    ``chains`` has one row for each chain, with the columns of ``CHAIN`` and
    optionally ``context``, anything the client needs for that chain.  Good
    answers keep their body.  The client is sent to the executors.
    """
    schema = ("chain_id long, resource string, request_key string, period_start timestamp, period_end timestamp, request_no int, "
              "attempt int, after string, status int, good boolean, wait_ms long, body string, final boolean, fetched_at timestamp")
    kinds = {"request_no": pa.int32(), "attempt": pa.int32(), "after": pa.string(), "status": pa.int32(), "good": pa.bool_(),
             "wait_ms": pa.int64(), "body": pa.string(), "final": pa.bool_()}

    def sent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = batch.slice(i, 1)
                for one in tries(row.to_pylist()[0], client, pace):
                    head = [row.column(c) for c in CHAIN]
                    now = pa.array([time.time_ns() // 1000], pa.timestamp("us", "UTC"))
                    yield pa.RecordBatch.from_arrays([*head, *(pa.array([one[c]], t) for c, t in kinds.items()), now], [*CHAIN, *kinds, "fetched_at"])

    columns = [*CHAIN, *(["context"] if "context" in chains.columns else [])]
    path = path or new_work_dir(chains.sparkSession, "sent-requests")
    chains.select(*columns).repartition(pace.requests_at_once).mapInArrow(sent, schema).write.parquet(path)
    return chains.sparkSession.read.schema(schema).parquet(path)


def request_log(sent: DataFrame) -> DataFrame:
    """One row for each try, without the answers."""
    return sent.select("chain_id", "request_no", "attempt", "after", "status", "good", "wait_ms")


def raw_pages(sent: DataFrame) -> DataFrame:
    """One raw page for each request: its good answer, or an error row if it failed for good."""
    return sent.where("final").select(
        F.xxhash64("resource", "request_key", F.unix_micros("period_start"), F.unix_micros("period_end"), F.coalesce("after", F.lit(""))).alias("page_id"),
        "resource", "request_key", "period_start", "period_end", F.col("request_no").alias("page_no"), F.col("after").alias("cursor"),
        F.col("attempt").alias("attempts"), F.coalesce("status", F.lit(0)).alias("status"), "fetched_at", "body",
        F.when(~F.col("good"), F.format_string("no good answer in %d tries", "attempt")).alias("error"))
