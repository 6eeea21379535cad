"""Sums of long vectors over a whole table, and hashed n-grams."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from convoy.llm.arrow_text import gram_hashes, matrix_column

_BLOCK = 8192


def corpus_sum(df: DataFrame, add: Callable[[pa.RecordBatch, np.ndarray], None], size: int) -> np.ndarray:
    """A vector of ``size`` numbers to which ``add(batch, total)`` adds what each batch holds.

    Tasks sum their rows first; their totals are added up block by block on
    the executors, so the driver gets ``size`` numbers whatever the data.
    """
    blocks = -(-size // _BLOCK)

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(blocks * _BLOCK)
        for batch in batches:
            add(batch, total[:size])
        if total.any():
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(blocks)), matrix_column(total.reshape(blocks, _BLOCK))], ["block", "sums"])

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, values in zip(batch.column(0).to_pylist(), batch.column(1)):
                sums[block] = sums.get(block, 0) + np.frombuffer(values.as_py())
        if sums:
            yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int64()), matrix_column(np.stack(list(sums.values())))], ["block", "sums"])

    kind, total = "block long, sums binary", np.zeros(blocks * _BLOCK)
    for r in df.mapInArrow(partial, kind).repartition(min(blocks, 32), "block").mapInArrow(merged, kind).collect():
        total[r.block * _BLOCK:(r.block + 1) * _BLOCK] = np.frombuffer(r.sums)
    return total[:size]


def gram_counts(text: np.ndarray, sizes: tuple[int, ...], buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """The buckets that a text's n-grams (of bytes or code points) fall into, and how many fall into each; blocks keep memory small."""
    total = np.zeros(buckets, np.int64)
    reach = max(sizes) - 1
    for i in range(0, max(1, len(text)), 1 << 20):
        part = text[max(0, i - reach):i + (1 << 20)]
        total += np.bincount(gram_hashes(part, sizes) & np.uint32(buckets - 1), minlength=buckets)
    found = np.flatnonzero(total)
    return found, total[found]
