"""Ordered scans over each vehicle's or driver's time intervals, split by time.

A window over all of one key's rows puts that key in one task, and one pool
vehicle can hold a large share of all trips.  So every running quantity here
is computed per ``(key, chunk)``, a chunk being a fixed span of time (a day
by default), and combined with a carry-in from all earlier chunks of the
key.  The carry comes from a table with one row per key and chunk, which is
small next to the trips; only that table is scanned per key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DAY_MS = 86_400_000


def chunk_of(ms: Column, chunk_ms: int = DAY_MS) -> Column:
    return F.floor(ms / F.lit(chunk_ms)).cast("bigint")


def _before(keys: Sequence[str], order: Sequence[str]):
    return Window.partitionBy(*keys, "chunk").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, -1)


def _chunk_window(keys: Sequence[str]):
    return Window.partitionBy(*keys).orderBy("chunk")


def prefix_max(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str,
               out: str) -> DataFrame:
    """``out`` = max of ``value`` over the key's rows ordered before this row.

    ``df`` needs a ``chunk`` column that never decreases along ``order``.
    """
    per_chunk = df.groupBy(*keys, "chunk").agg(F.max(value).alias("_cmax"))
    carry = per_chunk.select(*keys, "chunk", F.max("_cmax").over(
        _chunk_window(keys).rowsBetween(Window.unboundedPreceding, -1)).alias("_carry"))
    local = F.max(value).over(_before(keys, order))
    return (df.join(carry, [*keys, "chunk"]).withColumn(out, F.greatest(local, F.col("_carry")))
            .drop("_carry"))


def overlaps(intervals: DataFrame, key: str, chunk_ms: int = DAY_MS) -> DataFrame:
    """Per key: intervals, intervals meeting another, and the peak concurrency.

    ``intervals`` holds distinct ``(key, start, end)`` with ``end >= start``,
    closed: intervals that touch at an end overlap.
    """
    # Sweep line: one more at work from each start, one less after each end.  At
    # equal times starts come first, so touching intervals count as concurrent.
    events = intervals.select(key, F.inline(F.array(
        F.struct(F.col("start").alias("at"), F.lit(0).alias("is_end")),
        F.struct(F.col("end").alias("at"), F.lit(1).alias("is_end"))))).withColumn("chunk", chunk_of(F.col("at"), chunk_ms))
    change = F.lit(1) - 2 * F.col("is_end")
    chunks = _chunk_window([key])
    per_chunk = events.groupBy(key, "chunk").agg(F.sum(change).alias("_change"), F.min(F.struct("at", "is_end")).alias("_first"))
    carry = per_chunk.select(
        key, "chunk", F.lead("_first.is_end").over(chunks).alias("_next_chunk"),
        F.coalesce(F.sum("_change").over(chunks.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_carry"))
    within = Window.partitionBy(key, "chunk").orderBy("at", "is_end")
    active = F.sum(change).over(within.rowsBetween(Window.unboundedPreceding, 0)) + F.col("_carry")
    swept = events.join(carry, [key, "chunk"]).select(
        key, "is_end", active.alias("active"), F.coalesce(F.lead("is_end").over(within), F.col("_next_chunk")).alias("next"))
    # An interval is alone if it starts with no other at work and the next event is its own end.
    alone = (F.col("is_end") == 0) & (F.col("active") == 1) & (F.col("next") == 1)
    return swept.groupBy(key).agg(
        F.count_if(F.col("is_end") == 0).alias("trips"),
        F.count_if((F.col("is_end") == 0) & ~alone).alias("overlapping"),
        F.max("active").cast("bigint").alias("max_concurrent"))


def idle_gaps(intervals: DataFrame, key: str, chunk_ms: int = DAY_MS) -> DataFrame:
    """Per key: intervals, positive gaps after the latest earlier end, idle hours."""
    t = prefix_max(intervals.withColumn("chunk", chunk_of(F.col("start"), chunk_ms)),
                   [key], ["start", "end"], "end", "prev_end")
    gap = F.when(F.col("start") > F.col("prev_end"), F.col("start") - F.col("prev_end"))
    return t.withColumn("gap", gap).groupBy(key).agg(
        F.count(F.lit(1)).alias("intervals"),
        F.count("gap").alias("gaps"),
        (F.coalesce(F.sum("gap"), F.lit(0)) / F.lit(3_600_000)).alias("idle_hours"),
        (F.max("gap") / F.lit(3_600_000)).alias("max_idle_hours"))


def sessions(intervals: DataFrame, key: str, break_ms: int, chunk_ms: int = DAY_MS, part: str | None = None) -> DataFrame:
    """Each key's intervals gathered into sessions split by breaks longer than ``break_ms``.

    Returns, numbered from 1 per key: ``start``, ``end``, the number of
    intervals and their summed length ``busy_ms``.  Sessions are first formed
    within each chunk, which leaves at most one per break that fits into it;
    those few rows per key are then joined across chunks.  With ``part``, a
    column of the intervals, ``rows`` lists the session's intervals in order,
    as structs of start, end and that column.
    """
    def numbered(df: DataFrame, keys: list[str], out: str) -> DataFrame:
        w = Window.partitionBy(*keys).orderBy("start", "end")
        df = df.withColumn("_until", F.max("end").over(w.rowsBetween(Window.unboundedPreceding, -1)))
        opens = F.coalesce(F.col("start") > F.col("_until") + F.lit(break_ms), F.lit(True)).cast("int")
        return df.withColumn(out, F.sum(opens).over(w.rowsBetween(Window.unboundedPreceding, 0)))

    span = [F.min("start").alias("start"), F.max("end").alias("end")]
    t = numbered(intervals.withColumn("chunk", chunk_of(F.col("start"), chunk_ms)), [key, "chunk"], "_part")
    listed = [F.collect_list(F.struct("start", "end", part)).alias("rows")] if part else []
    parts = t.groupBy(key, "chunk", "_part").agg(
        F.count(F.lit(1)).alias("intervals"), F.sum(F.col("end") - F.col("start")).alias("busy_ms"), *span, *listed)
    joined = [F.sort_array(F.flatten(F.collect_list("rows"))).alias("rows")] if part else []
    return numbered(parts, [key], "session_no").groupBy(key, "session_no").agg(
        F.sum("intervals").alias("intervals"), F.sum("busy_ms").alias("busy_ms"), *span, *joined)


def pairs_at_once(intervals: DataFrame, key: str, part: str, chunk_ms: int = DAY_MS) -> DataFrame:
    """Every two intervals of one key but different parts that share more than an instant.

    ``intervals`` holds distinct rows of key, part, ``start`` and ``end``.  Returns
    the key and the structs ``first`` and ``second`` (part, start, end), the
    second being the one that starts later, then the one with the greater part.

    The second starts within the first, so the first is laid over chunks of
    time and the second falls into one of them; no key gathers in one task.
    Long intervals use chunks 64 times as long, or 64 times that, so each
    covers few.
    """
    levels = 4
    length = F.floor((F.col("end") - F.col("start")) / chunk_ms)
    level = F.when(length < 64, 0).when(length < 64**2, 1).when(length < 64**3, 2).otherwise(levels - 1)
    row = F.struct(part, "start", "end")

    def at(ms: Column, n: Column) -> Column:
        return F.floor(ms / (F.lit(chunk_ms) * F.pow(F.lit(64), n))).cast("long")

    first = intervals.select(key, row.alias("first"), level.alias("_level")).select(
        key, "first", "_level", F.explode(F.sequence(at(F.col("first.start"), F.col("_level")), at(F.col("first.end"), F.col("_level")))).alias("_chunk"))
    second = intervals.select(key, row.alias("second"), F.explode(F.array(*map(F.lit, range(levels)))).alias("_level")).withColumn(
        "_chunk", at(F.col("second.start"), F.col("_level")))
    a, b = F.col("first"), F.col("second")
    ordered = (a["start"] < b["start"]) | (a["start"] == b["start"]) & (a[part] < b[part])
    return first.join(second, [key, "_level", "_chunk"]).where(
        ordered & (a[part] != b[part]) & (F.least(a["end"], b["end"]) > b["start"])).select(key, "first", "second")


def latest_at_or_before(queries: DataFrame, points: DataFrame, key: str, chunk_ms: int = DAY_MS) -> DataFrame:
    """``queries`` with ``found``: the key's latest point at or before the query's ``at``.

    Both have the key and a number ``at``; ``points`` also has ``value`` and holds
    each ``at`` of a key once.  ``found`` is ``(at, value)``, NULL without such a
    point.  Negate ``at`` on both sides to look ahead instead.
    """
    point = F.struct("at", "value")
    rows = queries.withColumn("_asks", F.lit(1)).unionByName(
        points.select(key, "at", point.alias("_point"), F.lit(0).alias("_asks")), allowMissingColumns=True).withColumn(
        "chunk", chunk_of(F.col("at"), chunk_ms))
    carry = rows.groupBy(key, "chunk").agg(F.max("_point").alias("_last")).select(
        key, "chunk", F.max("_last").over(_chunk_window([key]).rowsBetween(Window.unboundedPreceding, -1)).alias("_carry"))
    so_far = Window.partitionBy(key, "chunk").orderBy("at", "_asks").rowsBetween(Window.unboundedPreceding, 0)
    return rows.join(carry, [key, "chunk"]).withColumn(
        "found", F.coalesce(F.max("_point").over(so_far), F.col("_carry"))).where("_asks = 1").select(*queries.columns, "found")
