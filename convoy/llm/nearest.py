"""Exact top-k inner products by pivot-table elimination.

Vectors become points of equal norm by one more coordinate, so that the
largest inner product is the smallest distance.  Each point keeps its
distances to a table of pivots.  By the triangle inequality the largest
difference between two points' distances to a pivot bounds their own distance
from below.  A query evaluates the candidates of lowest bound first, and stops
where the bounds exceed its k-th best distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from convoy.llm.near_duplicates import groups_of
from convoy.session import write_scratch

FIRST = 64
STEP = 8192


def _exact_type(norm: float) -> type:
    """The fastest type that holds every inner product of vectors of this squared norm exactly."""
    return np.float32 if norm < 2**24 else np.float64


def _vectors(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def choose_pivots(sample: np.ndarray, count: int) -> np.ndarray:
    """Points of the sample far from each other, each the farthest from those before."""
    sample = np.unique(sample, axis=0).astype(np.float64)
    chosen = [sample[0]] if len(sample) else []
    far = np.full(len(sample), np.inf)
    while len(chosen) < min(count, len(sample)):
        far = np.minimum(far, ((sample - chosen[-1]) ** 2).sum(1))
        chosen.append(sample[int(far.argmax())])
    return np.array(chosen)


def _with_distances(batches: Iterator[pa.RecordBatch], pivots: np.ndarray, norm: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            x = _vectors(batch.column(1)).astype(np.float64)
            own = (x**2).sum(1)
            last = np.sqrt(np.maximum(norm - own, 0))
            p_last = np.sqrt(np.maximum(norm - (pivots**2).sum(1), 0))
            apart = np.sqrt(np.maximum(2 * norm - 2 * (x @ pivots.T + last[:, None] * p_last), 0)).astype(np.float32)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.FixedSizeListArray.from_arrays(
                pa.array(apart.ravel()), apart.shape[1]).cast(pa.list_(pa.float32()))], ["id", "v", "query", "far"])


def best_of(q_ids: np.ndarray, q: np.ndarray, q_far: np.ndarray, ids: np.ndarray, x: np.ndarray, far: np.ndarray,
            k: int, norm: float) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query its position, the positions in ``ids`` (ascending) of its best rows, and their scores.

    Scores and positions travel as one number, so that equal scores go to the
    smaller id.  In the common space a squared distance is ``2 * norm - 2 *
    score``; the slack covers rounding of the stored distances.
    """
    kind, span, none = _exact_type(norm), len(x) + 1, np.iinfo(np.int64).min
    x, slack = x.astype(kind), 1e-4 * norm + 1e-3
    for i in range(0, len(q), 256):
        mine = slice(i, i + 256)
        asked = q[mine].astype(kind)
        top = np.full((len(asked), k), none)
        for j in range(0, len(x), STEP):
            part = slice(j, j + STEP)
            bound = np.zeros((len(asked), len(x[part])), np.float32)
            for a, b in zip(q_far[mine].T, far[part].T):
                np.maximum(bound, np.abs(a[:, None] - b[None, :]), out=bound)
            bound *= bound
            open_ = q_ids[mine][:, None] != ids[part][None, :]
            low = np.zeros(bound.shape, bool)
            np.put_along_axis(low, np.argpartition(bound, min(FIRST, bound.shape[1]) - 1, 1)[:, :FIRST], True, 1)
            for turn in (low, ~low):  # the lowest bounds first, then all that the k-th best doesn't rule out
                worst = top.min(1)
                limit = np.where(worst == none, np.inf, 2 * norm - 2.0 * (worst // span) + slack)
                todo = turn & open_ & (bound <= limit[:, None])
                some = np.flatnonzero(todo.any(0))
                if len(some):
                    keys = (asked @ x[part][some].T).astype(np.int64) * span + (span - 1 - j - some)
                    keys[~todo[:, some]] = none
                    if len(some) > k:
                        keys = np.partition(keys, len(some) - k, 1)[:, -k:]
                    top = np.sort(np.concatenate([top, keys], 1), 1)[:, -k:]
        for r, found in enumerate(top[:, ::-1]):
            found = found[found != none]
            yield i + r, span - 1 - found % span, found // span


def _search(batches: Iterator[pa.RecordBatch], k: int, norm: float) -> Iterator[pa.RecordBatch]:
    for table in groups_of(batches):
        cells = table.column(0).to_numpy()
        starts = [*np.flatnonzero(np.r_[True, cells[1:] != cells[:-1]]), len(cells)]
        for start, end in zip(starts, starts[1:]):
            own = table.slice(start, end - start).combine_chunks()
            ids, asks = own.column("id").to_numpy(), own.column("asks").to_numpy(zero_copy_only=False)
            v, far = (_vectors(own.column(c).combine_chunks()) for c in ("v", "far"))
            c = np.flatnonzero(~asks)
            c = c[np.argsort(ids[c], kind="stable")]
            out = [(np.full(len(at), ids[asks][r]), ids[c][at], s) for r, at, s in
                   best_of(ids[asks], v[asks], far[asks], ids[c], v[c], far[c], k, norm)]
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x).astype(np.int64)) for x in zip(*out)],
                                                 ["query_id", "id", "score"])


def top_inner_products(vectors: DataFrame, is_query: Column, k: int = 20, pivots: int = 24, id_col: str = "vec_id",
                       vector_col: str = "embedding", query_block: int = 2048, candidate_block: int = 32768) -> DataFrame:
    """The ``k`` highest inner products of every query with all other rows: ``query_id, rank, <id>, score``.

    ``vector_col`` holds arrays of whole numbers.  Null vectors, and those with
    a null element, take no part; nor do null ids.  A query never meets rows
    of its own id; equal scores rank by smaller id.  Vectors must have one
    length, and squared norms under 2**46.  An empty table gives no rows.  Queries and candidates meet in
    blocks of bounded size.
    """
    whole = F.col(vector_col).isNotNull() & ~F.exists(vector_col, lambda x: x.isNull()) & F.col(id_col).isNotNull()
    rows = vectors.where(whole).select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<long>").alias("v"), is_query.alias("query"))
    square = F.aggregate("v", F.lit(0).cast("double"), lambda s, x: s + x * x)
    norm, count, asked = rows.agg(F.max(square), F.count("*"), F.count_if("query")).first()
    if not count:
        return vectors.sparkSession.createDataFrame([], f"query_id long, rank int, {id_col} long, score long")
    if norm >= 2**46:
        raise ValueError("squared norms must be under 2**46")
    sample = np.array([r.v for r in rows.orderBy(F.xxhash64("id"), "id").select("v").limit(1024).collect()])
    table, _ = write_scratch(rows.mapInArrow(partial(_with_distances, pivots=choose_pivots(sample, pivots), norm=norm),
                                             "id long, v array<long>, query boolean, far array<float>"), "pivot-table")
    groups, slices = -(-asked // query_block) or 1, -(-count // candidate_block)
    drawn = F.xxhash64("id")
    sides = [table.where(side).select(F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias("other"),
                                      F.pmod(drawn, F.lit(blocks)).cast("int").alias("own"), F.lit(asks).alias("asks"), "id", "v", "far")
             for side, blocks, others, asks in (("query", groups, slices, True), ("true", slices, groups, False))]
    cell = [F.col("own") * slices + F.col("other"), F.col("other") * slices + F.col("own")]
    met = sides[0].withColumn("cell", cell[0]).unionByName(sides[1].withColumn("cell", cell[1])).select("cell", "asks", "id", "v", "far")
    found = met.repartition("cell").sortWithinPartitions("cell").mapInArrow(
        partial(_search, k=k, norm=norm), "query_id long, id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", F.col("id").alias(id_col), "score")
