"""Fetching from recorded API answers.

``api_replies`` holds what the API answered to each try of each request, so
a fetch can be run, repeated and checked without a network.  A request is one
page of a cursor chain, or one vehicle's trips for a period.  It is tried up to
``max_tries`` times; a status other than 200, a body that is not JSON and a
missing answer are failed tries.  Every request lands as exactly one row of a
raw pages table: its first good answer, or an error row without a body.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from convoy.session import remove_scratch, write_scratch
from convoy.sources.client import CHAIN, Request
from convoy.sources.pages import PAGINATION, is_json

MAX_TRIES = 3

_FIRST = ""  # stands for the cursor of a chain's first request
_CHAIN = ["chain_id", "resource", "request_key", "period_start", "period_end"]
_TRIPS = ["request_key", "period_start", "period_end"]


def _outcomes(replies: DataFrame, keys: list[str], max_tries: int) -> DataFrame:
    """Per request, the reply that answers it, the tries it took and the cursor it hands out.

    Works on the few columns that decide; bodies are fetched by ``reply_id`` afterwards.
    """
    page = F.from_json("body", T.StructType([T.StructField("pagination", PAGINATION)]))["pagination"]
    more = F.coalesce(page["hasNextPage"], page["has_next_page"], F.lit(False))
    good = (F.col("status") == 200) & is_json(F.col("body"))
    tries = replies.where(F.col("attempt") <= max_tries).select(
        *keys, "attempt", "reply_id", "status", good.alias("good"),
        F.when(more & (page["endCursor"] != _FIRST), page["endCursor"]).alias("next"))
    return tries.groupBy(*keys).agg(
        F.min(F.when(F.col("good"), F.struct("attempt", "reply_id", "next"))).alias("hit"),
        F.max_by("status", "attempt").alias("last_status"))


def _land(requests: DataFrame, outcomes: DataFrame, keys: list[str], replies: DataFrame, max_tries: int) -> DataFrame:
    bodies = replies.select(F.col("reply_id").alias("_reply"), "body")
    found = requests.join(outcomes, keys, "left").join(bodies, F.col("hit.reply_id") == F.col("_reply"), "left")
    failed = F.col("hit").isNull()
    cursor = F.nullif("cursor", F.lit(_FIRST))
    return found.select(
        # The id follows from the request, so fetching again gives the same one.
        F.xxhash64("resource", "request_key", F.unix_micros("period_start"), F.unix_micros("period_end"), "cursor").alias("page_id"),
        "resource", "request_key", "period_start", "period_end", "page_no", cursor.alias("cursor"),
        F.coalesce("hit.attempt", F.lit(max_tries)).alias("attempts"),
        F.when(failed, F.coalesce("last_status", F.lit(0))).otherwise(200).alias("status"),
        F.current_timestamp().alias("fetched_at"), "body",
        F.when(failed, F.format_string("no good answer in %d tries", F.lit(max_tries))).alias("error"))


def _follow(links: DataFrame, chains: DataFrame) -> DataFrame:
    """The cursors each chain reaches from its first request, with their page number.

    Each round looks twice as far ahead as the one before, so a chain of n
    pages takes about log2(n) rounds.  A cursor counts once, at its first
    place, which ends chains that lead back to an earlier page.
    """
    spark = links.sparkSession
    reached = chains.select("chain_id", F.lit(_FIRST).alias("cursor"), F.lit(0).alias("page_no"))
    known, step, scratch = -1, 1, []
    while True:
        reached, path = write_scratch(reached, "reached-pages")
        links, links_path = write_scratch(links, "page-links")
        count = reached.count()
        for old in scratch:
            remove_scratch(spark, old)
        scratch = [path, links_path]
        if count == known:
            remove_scratch(spark, links_path)
            return reached
        known = count
        ahead = reached.join(links, ["chain_id", "cursor"]).select(
            "chain_id", F.col("next").alias("cursor"), (F.col("page_no") + step).alias("page_no"))
        reached = reached.unionByName(ahead).groupBy("chain_id", "cursor").agg(F.min("page_no").alias("page_no"))
        after = links.select("chain_id", F.col("cursor").alias("next"), F.col("next").alias("_next"))
        links = links.join(after, ["chain_id", "next"]).select("chain_id", "cursor", F.col("_next").alias("next"))
        step *= 2


def fetch_chains(replies: DataFrame, max_tries: int = MAX_TRIES) -> DataFrame:
    """Every page of the cursor chains in ``replies``, each once.

    A chain ends at a page without a next-page flag or cursor, at a cursor seen
    before, or at a request that fails for good, which lands as an error row.
    Answers to cursors that no page hands out are never asked for.
    """
    asked = replies.withColumn("cursor", F.coalesce("after", F.lit(_FIRST)))
    outcomes, _ = write_scratch(_outcomes(asked, ["chain_id", "cursor"], max_tries), "page-outcomes")
    links = outcomes.select("chain_id", "cursor", F.col("hit.next").alias("next")).where("next IS NOT NULL")
    chains = replies.select(*_CHAIN).dropDuplicates(["chain_id"])
    requests = _follow(links, chains).join(chains, "chain_id")
    return _land(requests, outcomes, ["chain_id", "cursor"], replies, max_tries)


def fetch_trips(replies: DataFrame, vehicles: DataFrame, periods: DataFrame, max_tries: int = MAX_TRIES) -> DataFrame:
    """One trips page or error row per ``vehicleId`` of ``vehicles`` and period of ``periods``.

    The pairs are the requests to make.  ``periods`` holds ``period_start`` and ``period_end``.
    """
    requests = vehicles.select(F.col("vehicleId").alias("request_key")).distinct().crossJoin(
        periods.select("period_start", "period_end").distinct()).select(
        F.lit("trips").alias("resource"), *_TRIPS, F.lit(0).alias("page_no"), F.lit(_FIRST).alias("cursor"))
    trips = replies.where(F.col("resource") == "trips")
    return _land(requests, _outcomes(trips, _TRIPS, max_tries), _TRIPS, trips, max_tries)


def recorded_chains(replies: DataFrame) -> DataFrame:
    """Every recorded chain with its answers as ``context``, for ``recorded_answer``; the smallest id wins among answers to one try."""
    answer = F.struct("status", "body")
    by_try = replies.groupBy("chain_id", "after", "attempt").agg(F.min_by(answer, "reply_id").alias("answer"))
    answers = by_try.groupBy("chain_id").agg(F.collect_list(F.struct("after", "attempt", "answer.*")).alias("context"))
    chains = replies.groupBy("chain_id").agg(F.min_by(F.struct(*CHAIN[1:]), "reply_id").alias("chain"))
    return chains.join(answers, "chain_id").select("chain_id", "chain.*", "context")


def recorded_answer(request: Request, timeout_seconds: float) -> tuple[int, str | None] | None:
    """A client that answers from a chain's recorded answers instead of a network."""
    for r in request.context:
        if r["after"] == request.after and r["attempt"] == request.attempt and r["status"] is not None:
            return r["status"], r["body"]
    return None
