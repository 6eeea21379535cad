"""Repair of damaged conversations by the cheapest edits.

A good conversation is empty, or an optional system turn followed by pairs of a
user and an assistant turn.  Rows can be kept, given another role or deleted,
and turns without text can be inserted; the edits' initials in order are the
conversation's audit.  Of all cheapest repairs, the one with the least audit in
ASCII order is taken.

The rows of all conversations are sorted and cut into segments of similar size,
so a very long conversation is spread over many tasks.  Within a segment, costs
come from dynamic programming.  The steps that keep a repair cheapest link its
nodes; audits of 1, 2, 4, 8 ... edits are ranked by joining the ranks of their
halves, and the path with the least rank is read off the doubled links.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from convoy.session import write_scratch

DELETE, INSERT, KEEP, REROLE = range(4)  # in the order of their initials
INITIALS = "DIKR"
COST = {DELETE: 2, INSERT: 5, KEEP: 0, REROLE: 1}
TRUNCATED_COST = 5
ROLES = ["system", "user", "assistant"]
FAULTS = ["blank", "duplicate", "truncated"]
_SPACE = " \t\n\v\f\r"
#: States of the conversation so far: empty, and ending in each of ROLES.
_EMPTY, _SYSTEM, _USER, _ASSISTANT = range(4)
_NEXT = np.array([_USER, _USER, _ASSISTANT, _USER])
_FAR = 1 << 40
#: Cost of ending in each state; system and user turns need insertions after them.
_AT_END = np.array([0, 10, 5, 0])
_SEGMENT = 33  # the lower bits of a place count the rows of its segment


def _with_insertions(cost: np.ndarray) -> np.ndarray:
    for _ in range(3):
        cost = np.minimum(cost, cost[..., _NEXT] + COST[INSERT])
    return cost


def row_steps(role: np.ndarray, fault: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row, state and edit: the cost, and the state after it.  Roles and faults are numbers from 1, or 0 for none."""
    cost = np.full((len(role), 4, 4), _FAR)
    after = np.zeros((len(role), 4, 4), np.int64)
    extra = np.where(fault == 3, TRUNCATED_COST, 0)
    stays = (fault == 0) | (fault == 3)
    for state in range(4):
        cost[:, state, DELETE], after[:, state, DELETE] = COST[DELETE], state
        fits = stays & ((role == _NEXT[state]) | ((role == _SYSTEM) & (state == _EMPTY)))
        cost[fits, state, KEEP], after[:, state, KEEP] = extra[fits], role
        other = stays & (role != _NEXT[state])
        cost[other, state, REROLE], after[:, state, REROLE] = COST[REROLE] + extra[other], _NEXT[state]
    return cost, after


def remaining_costs(cost: np.ndarray, after: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The least cost from every node to the end of its run of rows, with insertions.

    Run r holds the rows from ``first[r]`` to before ``first[r + 1]`` and ends
    at the costs ``end[r]``.  It has a node more than rows: node ``i + r`` lies
    before row i, and each has four states.
    """
    runs = len(first) - 1
    length = np.diff(first)
    found = np.full((first[-1] + runs, 4), _FAR)
    found[first[1:] + np.arange(runs)] = end
    order = np.argsort(-length, kind="stable")
    alive = np.searchsorted(-length[order], -np.arange(1, length.max(initial=0) + 1), "right")
    for back, n in enumerate(alive, 1):  # all runs at once, from their last rows on
        run = order[:n]
        row = first[run + 1] - back
        later = found[row + run + 1]
        steps = cost[row] + np.take_along_axis(later[:, None, :], after[row], 2)
        steps[:, :, INSERT] = _FAR
        found[row + run] = _with_insertions(steps.min(2))
    return found


def least_paths(letters: np.ndarray, targets: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The path with the least string of letters from each start, as (start's number, node, letter) step by step.

    ``letters`` tells which of four steps each node has, ``targets`` where
    they lead.  A node's steps have different letters, so its least letter
    names one step; ranks of ever longer strings come from that of both halves.
    """
    count = len(letters)
    ends = ~letters.any(1)
    ahead = np.where(ends, np.arange(count), targets[np.arange(count), letters.argmax(1)])
    rank, length = np.where(ends, 0, letters.argmax(1) + 1), np.where(ends, 0, 1)
    while (ahead != (further := ahead[ahead])).any():
        length = length + length[ahead]
        rank = np.unique(rank * (rank.max() + 1) + rank[ahead], return_inverse=True)[1]
        ahead = further
    length = length + length[ahead]
    rank = np.unique(rank * (rank.max() + 1) + rank[ahead], return_inverse=True)[1]
    # The least string that starts with each letter; the least of these is the node's.
    string = np.where(letters, np.arange(4) * (rank.max() + 1) + rank[targets], _FAR)
    letter = string.argmin(1)
    links = [np.where(ends, np.arange(count), targets[np.arange(count), letter])]
    steps = length[starts]
    while 1 << len(links) < steps.max(initial=0):
        links.append(links[-1][links[-1]])
    path = np.repeat(np.arange(len(starts)), steps)
    done = np.arange(len(path)) - np.repeat(np.cumsum(steps) - steps, steps)
    node = starts[path]
    for k, link in enumerate(links):
        node = np.where(done >> k & 1, link[node], node)
    return path, node, letter[node]


def cheapest_edits(role: np.ndarray, fault: np.ndarray, first: np.ndarray, entry: np.ndarray, end: np.ndarray,
                   last: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Edits of every run from its ``entry`` state on, as (run, row, edit, state after it), in order.

    ``last`` marks runs that end their conversation; only there, insertions may follow the last row.
    """
    runs = len(first) - 1
    cost, after = row_steps(role, fault)
    left = remaining_costs(cost, after, first, end)
    node_run = np.repeat(np.arange(runs), np.diff(first) + 1)
    node = np.arange(len(node_run))
    row = node - node_run
    at_end = node == (first[1:] + np.arange(runs))[node_run]
    inner = np.flatnonzero(~at_end)
    price, there = np.full((len(node), 4, 4), _FAR), np.zeros((len(node), 4, 4), np.int64)
    price[inner], there[inner] = cost[row[inner]], (4 * (inner + 1))[:, None, None] + after[row[inner]]
    price[:, :, INSERT], there[:, :, INSERT] = COST[INSERT], 4 * node[:, None] + _NEXT
    price[at_end & ~last[node_run], :, INSERT] = _FAR
    total = price + left.reshape(-1)[there]
    best = (total == left[:, :, None]) & (left[:, :, None] < _FAR)
    path, at, edit = least_paths(best.reshape(-1, 4), there.reshape(-1, 4), 4 * (first[:-1] + np.arange(runs)) + entry)
    return path, row[at // 4], edit, there.reshape(-1, 4)[at, edit] % 4


def _numbered(rows: DataFrame) -> DataFrame:
    """Rows in order of conversation and turn, with their ``place``; range partitions cut long conversations."""
    digest = F.md5(F.coalesce("text", F.lit("")))
    keyed = rows.withColumns({"_digest": digest, "_row": F.monotonically_increasing_id()})
    order = ["conv_id", "turn", "role", "_digest", "_row"]
    placed = keyed.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id())
    return write_scratch(placed.drop("_row"), "conversation-rows")[0]


def _faults(rows: DataFrame) -> DataFrame:
    """Place, conversation, role and first fault of each row, without its text."""
    trimmed = F.rtrim(F.coalesce("text", F.lit("")), F.lit(_SPACE))
    # One row for each distinct text of a conversation, so no common text gathers in one task.
    firsts = rows.groupBy("conv_id", "role", "_digest").agg(F.min("place").alias("place")).select("place", F.lit(True).alias("_new"))
    fault = F.when(F.col("_kind") == "", 1).when(F.col("_new").isNull(), 2).when(~F.col("_kind").isin(*".!?"), 3).otherwise(0)
    slim = rows.select("place", "conv_id", "role", F.right(trimmed, F.lit(1)).alias("_kind")).join(firsts, "place", "left")
    role = F.coalesce(F.array_position(F.array(*map(F.lit, ROLES)), F.col("role")), F.lit(0))
    return slim.select("place", "conv_id", role.cast("int").alias("role"), fault.alias("fault"),
                       F.shiftright("place", _SEGMENT).cast("int").alias("segment"))


class _Runs:
    """The rows of some segments: a run is one conversation's part of one segment."""

    def __init__(self, batches: Iterator[pa.RecordBatch]):
        self.rows = pa.Table.from_batches(batches).combine_chunks()
        conv = self.rows.column("conv_id").combine_chunks().dictionary_encode(null_encoding="encode").indices.to_numpy()
        self.role, self.fault, segment = (self.rows.column(c).to_numpy() for c in ("role", "fault", "segment"))
        self.first = np.r_[np.flatnonzero(np.r_[True, (conv[1:] != conv[:-1]) | (segment[1:] != segment[:-1])]), len(conv)]
        self.segment = segment[self.first[:-1]]
        self.opens = np.r_[True, self.segment[1:] != self.segment[:-1]]
        self.closes = np.r_[self.opens[1:], True]

    def only(self, chosen: np.ndarray) -> None:
        """Drop all other runs."""
        length = np.diff(self.first)
        kept = np.repeat(chosen, length)
        self.role, self.fault, self.segment = self.role[kept], self.fault[kept], self.segment[chosen]
        self.first = np.r_[0, np.cumsum(length[chosen])]


def _crossings(slim: DataFrame) -> tuple[dict[int, np.ndarray], dict[int, int]]:
    """How conversations that go on in the next segment get there.

    Returns the costs that remain after each such segment, by state, and the
    state in which each next segment starts.  Only a few numbers a segment
    reach the driver.
    """
    bounds = slim.groupBy("segment").agg(F.min_by(F.struct("conv_id"), "place").alias("low"), F.max_by(F.struct("conv_id"), "place").alias("high")).collect()
    bounds.sort(key=lambda r: r.segment)
    following = {a.segment: b.segment for a, b in zip(bounds, bounds[1:]) if a.high == b.low}
    if not following:
        return {}, {}
    whole = {r.segment for r in bounds if r.low == r.high}
    entered = set(following.values())

    def entrances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first := next(batches, None)) is not None:
            runs = _Runs([first, *batches])
            runs.only(runs.opens & np.isin(runs.segment, list(entered)))
            cost, after = row_steps(runs.role, runs.fault)
            at = runs.first[:-1] + np.arange(len(runs.segment))
            for state in range(4):
                end = np.full((len(at), 4), _FAR)
                end[:, state] = 0
                found = remaining_costs(cost, after, runs.first, end)[at]
                yield pa.RecordBatch.from_arrays([pa.array(runs.segment), pa.array([state] * len(at), pa.int32()), pa.array(found.tolist(), pa.list_(pa.int64()))],
                                                 ["segment", "state", "costs"])

    def parted(segments: set[int]) -> DataFrame:
        return slim.where(F.col("segment").isin(*segments)).repartition("segment").sortWithinPartitions("place")

    through = {(r.segment, r.state): np.array(r.costs) for r in parted(entered).mapInArrow(entrances, "segment int, state int, costs array<long>").collect()}
    left: dict[int, np.ndarray] = {}
    for segment in sorted(following, reverse=True):
        there = following[segment]
        end = left[there] if there in whole and there in following else _AT_END
        left[segment] = np.min([through[there, state] + end[state] for state in range(4)], 0)

    def exits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first := next(batches, None)) is not None:
            runs = _Runs([first, *batches])
            runs.only(runs.closes & np.isin(runs.segment, list(following)))
            end = np.array([left[s] for s in runs.segment]).reshape(-1, 4)
            for state in range(4):
                run, _, _, after = cheapest_edits(runs.role, runs.fault, runs.first, np.full(len(end), state), end, np.zeros(len(end), bool))
                final = np.searchsorted(run, np.arange(len(end)), "right") - 1
                yield pa.RecordBatch.from_arrays([pa.array(runs.segment), pa.array([state] * len(end), pa.int32()), pa.array(after[final].astype(np.int32))],
                                                 ["segment", "state", "after"])

    ways = {(r.segment, r.state): r.after for r in parted(set(following)).mapInArrow(exits, "segment int, state int, after int").collect()}
    starts: dict[int, int] = {}
    for segment in sorted(following):
        starts[following[segment]] = ways[segment, starts.get(segment, _EMPTY) if segment in whole else _EMPTY]
    return left, starts


def repair(rows: DataFrame) -> DataFrame:
    """The cheapest edits of every conversation in ``rows`` (conv_id, turn, role, text), one row each.

    Columns: ``conv_id``; ``segment`` and ``step``, the order within it;
    ``edit`` (K, R, D or I); ``turn``, ``was_role`` and ``fault`` of the row
    before; ``role`` and ``text`` after, null if deleted.  Rows are taken by
    turn, nulls first, equal turns by role and text.  A row's fault is
    ``blank`` (null or white space), ``duplicate`` (an earlier row of the
    conversation has its role and text) or ``truncated`` (the last character
    is none of ``.!?``), the first that holds.  Blank and duplicate rows are
    deleted; unknown and null roles are replaced or deleted.  Null ids form
    one conversation; other columns are ignored.
    """
    placed = _numbered(rows.select("conv_id", "turn", "role", "text"))
    slim, _ = write_scratch(_faults(placed), "conversation-faults")
    left, starts = _crossings(slim)

    def edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first := next(batches, None)) is None:
            return
        runs = _Runs([first, *batches])
        goes_on = runs.closes & np.isin(runs.segment, list(left))
        end = np.array([left[s] if on else _AT_END for s, on in zip(runs.segment.tolist(), goes_on)])
        entry = np.array([starts.get(s, _EMPTY) if opens else _EMPTY for s, opens in zip(runs.segment.tolist(), runs.opens)])
        run, row, edit, after = cheapest_edits(runs.role, runs.fault, runs.first, entry, end, ~goes_on)
        added, gone = edit == INSERT, edit == DELETE
        source = pa.array(np.where(added, runs.first[run], row))
        old = runs.rows.take(source)
        role = pa.array(ROLES).take(pa.array(np.maximum(after - 1, 0), mask=gone))
        fault = pa.array(FAULTS).take(pa.array(np.maximum(old.column("fault").to_numpy() - 1, 0), mask=added | (old.column("fault").to_numpy() == 0)))
        place = pa.array(old.column("place").to_numpy(), mask=added)
        table = pa.table([old.column("conv_id"), old.column("segment"), pa.array(np.arange(len(run))), place, pa.array(list(INITIALS)).take(pa.array(edit)), fault, role],
                         ["conv_id", "segment", "step", "place", "edit", "fault", "role"])
        yield from table.to_batches(10_000)

    kind = slim.schema["conv_id"].dataType.simpleString()
    found = slim.repartition("segment").sortWithinPartitions("place").mapInArrow(
        edits, f"conv_id {kind}, segment int, step long, place long, edit string, fault string, role string")
    texts = placed.select("place", "turn", F.col("role").alias("was_role"), "text")
    text = F.when(F.col("edit") == "I", "").when(F.col("edit") != "D", F.col("text"))
    return found.join(texts, "place", "left").select("conv_id", "segment", "step", "edit", "turn", "was_role", "fault", "role", text.alias("text"))


def audits(repaired: DataFrame) -> DataFrame:
    """One row for each conversation of ``repair``'s result.

    ``gaps``: turn numbers missing between the least and the greatest;
    ``blank``, ``duplicate`` and ``truncated`` rows; ``illegal``: neighbours
    whose roles can't follow each other; ``cost`` and initials (``audit``) of
    the edits; and the SHA-256 of the repaired ``role:text`` lines.  Rows are
    read one after another, so long conversations take no more memory.
    """

    def told(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: list[tuple] = []
        now = None  # id, least turn, last turn, distinct turns, counts of faults, illegal, cost, edits, digest, initial of the row before

        def close() -> None:
            if now:
                conv, low, high, turns, faults, illegal, cost, edits, digest, _, _ = now
                done.append((conv, 0 if low is None else high - low + 1 - turns, *faults, illegal, cost, "".join(edits), digest.hexdigest()))

        names = ["conv_id", "gaps", *FAULTS, "illegal", "cost", "audit", "repaired_sha256"]
        for batch in batches:
            for conv, edit, turn, was, fault, role, text in zip(*(batch.column(i).to_pylist() for i in range(7))):
                if now is None or now[0] != conv:
                    close()
                    now = [conv, None, None, 0, [0, 0, 0], 0, 0, [], hashlib.sha256(), None, False]
                if edit != "I":
                    if turn is not None and turn != now[2]:
                        now[1] = turn if now[1] is None else now[1]
                        now[2], now[3] = turn, now[3] + 1
                    initial = (was or "")[:1]
                    now[5] += now[9] is not None and now[9] + initial not in ("su", "ua", "au")
                    now[9] = initial
                    if fault:
                        now[4][FAULTS.index(fault)] += 1
                now[6] += COST[INITIALS.index(edit)] + (TRUNCATED_COST if fault == "truncated" and edit != "D" else 0)
                now[7].append(edit)
                if edit != "D":
                    now[8].update(f"{chr(10) if now[10] else ''}{role}:{text}".encode("utf-8", "surrogatepass"))
                    now[10] = True
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c, batch.column(0).type if not i else None) for i, c in enumerate(zip(*done))], names)
                done.clear()
        close()
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c, batch.column(0).type if not i else None) for i, c in enumerate(zip(*done))], names)

    kind = repaired.schema["conv_id"].dataType.simpleString()
    rows = repaired.repartition("conv_id").sortWithinPartitions("conv_id", "segment", "step")
    return rows.select("conv_id", "edit", "turn", "was_role", "fault", "role", "text").mapInArrow(
        told, f"conv_id {kind}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string")
