"""Near-duplicate documents: MinHash signatures, a multi-index Hamming join, exact confirmation.

A document is its set of word shingles.  Its signature has 24 MinHash symbols
of 20 bits, split into 6 chunks of 4.  By the pigeonhole principle two
signatures that differ in at most 11 symbols share a chunk with at most one
error, so each document is filed under every chunk with each one of its
symbols left out: 24 keys, and no pair below the distance is missed.  Two
documents of similarity 0.85 stay above it about once in a million pairs.

Work then narrows in steps that each stay linear in the rows:

1. equal sets collapse to one node, however many copies there are;
2. nodes under one key are compared by a longer 64-symbol sketch and joined
   into loose groups (very large keys join without comparing, which only makes
   a group larger);
3. inside a loose group, full shingle sets decide every link, by products of
   bounded incidence blocks; only a spanning set of the links leaves a task;
4. components of those links are the result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from convoy.llm.arrow_text import byte_rows, column_matrix, hashed_rows, matrix_column, mixed, shingle_hashes
from convoy.operators.graph import components
from convoy.session import write_scratch

CHUNKS, CHUNK_SYMBOLS, SYMBOL_BITS = 6, 4, 20
SKETCH_SYMBOLS = 64
#: Sketches further apart than this belong to sets of similarity under 0.85, but for some three pairs in a million.
SKETCH_DISTANCE = 23
#: Nodes compared with each other in one step of a task.
BLOCK = 4096
#: Shingles of the full sets that a part of a loose group holds; comparing two parts takes some 70 bytes for each.
PART_SHINGLES = 2_000_000
_FACTORS = np.random.default_rng(711).integers(0, 2**63, SKETCH_SYMBOLS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_NIBBLES = np.array([(x & 15 > 0) + (x >> 4 > 0) for x in range(256)], np.uint8)


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """Each text's sorted, distinct shingle hashes; ASCII letters compare without case."""
    for hashes in hashed_rows(texts):
        yield np.unique(shingle_hashes(hashes, words)) if hashes is not None else np.zeros(0, np.uint64)


def set_name(shingles: np.ndarray) -> np.ndarray:
    """128 bits that stand for the whole set."""
    return np.array([mixed(shingles).sum(), mixed(shingles ^ np.uint64(0x5851F42D4C957F2D)).sum()], np.uint64)


def signature(shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The chunk keys with one symbol left out each, and the sketch of 64 four-bit symbols."""
    low = np.full(SKETCH_SYMBOLS, 2**64 - 1, np.uint64)
    for i in range(0, len(shingles), 4096):
        np.minimum(low, (shingles[None, i:i + 4096] * _FACTORS[:, None]).min(1), out=low)
    low = mixed(low)
    n = CHUNKS * CHUNK_SYMBOLS
    symbols = (low[:n] >> np.uint64(64 - SYMBOL_BITS)).reshape(CHUNKS, CHUNK_SYMBOLS)
    keys = np.empty((CHUNKS, CHUNK_SYMBOLS), np.uint64)
    for out in range(CHUNK_SYMBOLS):
        kept = np.delete(symbols, out, 1)
        keys[:, out] = mixed((kept[:, 0] << np.uint64(40) | kept[:, 1] << np.uint64(20) | kept[:, 2])
                             ^ mixed(np.arange(CHUNKS, dtype=np.uint64) * np.uint64(CHUNK_SYMBOLS) + np.uint64(out + 1)))
    nibbles = (low & np.uint64(15)).astype(np.uint8)
    return keys.ravel().view(np.int64), nibbles[::2] | nibbles[1::2] << 4


def _described(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        names, sketches, keys, sizes = [], [], [], []
        for s in shingle_sets(batch.column(1), words):
            sizes.append(len(s))
            names.append(set_name(s))
            k, sketch = signature(s)
            keys.append(k)
            sketches.append(sketch)
        if sizes:
            n = CHUNKS * CHUNK_SYMBOLS
            keys = pa.ListArray.from_arrays(pa.array(np.arange(len(sizes) + 1, dtype=np.int32) * n),
                                            pa.array(np.concatenate(keys)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(sizes, pa.int64()), matrix_column(np.stack(names)),
                 matrix_column(np.stack(sketches)), keys], ["id", "text_key", "n_shingles", "node", "sketch", "keys"])


def groups_of(batches: Iterator[pa.RecordBatch], longest: int | None = None) -> Iterator[pa.Table]:
    """Sorted batches cut anew so that no run of equal first columns is split, unless it has more than ``longest`` rows."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        first = batch.column(0).to_numpy(zero_copy_only=False)
        if held and first[-1] == held[0].column(0)[0].as_py():
            held.append(batch)
            if longest and sum(b.num_rows for b in held) > longest:
                yield pa.Table.from_batches(held).combine_chunks()
                held = []
            continue
        cut = int(np.flatnonzero(first != first[-1])[-1]) + 1 if first[0] != first[-1] else 0
        if cut or held:
            ahead = [*held, *([batch.slice(0, cut)] if cut else [])]
            yield pa.Table.from_batches(ahead).combine_chunks()
        held = [batch.slice(cut)]
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def lowest_linked(linked: np.ndarray) -> np.ndarray:
    """The smallest position reachable from each row of a symmetric link matrix with a true diagonal."""
    labels = np.arange(len(linked), dtype=np.int32)
    while True:
        new = np.where(linked, labels[None, :], np.int32(len(linked))).min(1)
        new = np.minimum(new, new[new])
        if (new == labels).all():
            return labels
        labels = new


def _apart(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return _NIBBLES[a ^ b].sum(-1, dtype=np.int32)


def _loose_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between nodes under one key whose sketches are close: ``(a, b)`` with a chain for each group.

    A key of more than a block of nodes comes in pieces; all of them are linked to its first node.
    """
    long_key, hub = None, None
    for table in groups_of(batches, BLOCK):
        keys = table.column(0).to_numpy()
        nodes, sketches = column_matrix(table.column(1), np.uint64, 2), column_matrix(table.column(2), np.uint8, 32)
        if keys[0] == long_key:
            more = nodes[:np.searchsorted(keys != long_key, True)]
            yield pa.RecordBatch.from_arrays([matrix_column(np.tile(hub, (len(more), 1))), matrix_column(more)], ["a", "b"])
        starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
        sizes = np.diff(np.r_[starts, len(keys)])
        if keys[-1] != long_key and sizes[-1] > BLOCK:
            long_key, hub = keys[-1], nodes[starts[-1]]
        length = np.repeat(sizes, sizes)
        a, b = [], []
        for step in range(1, 16):  # short runs, all at once
            i = np.flatnonzero((length[step:] <= 16) & (keys[step:] == keys[:-step]))
            if not len(i):
                break
            i = i[_apart(sketches[i], sketches[i + step]) <= SKETCH_DISTANCE]
            a.append(i)
            b.append(i + step)
        for start, size in zip(starts[sizes > 16], sizes[sizes > 16]):
            rows = np.arange(start, start + size)
            if size <= BLOCK:
                own = sketches[rows]
                near = np.stack([_apart(own[i], own) <= SKETCH_DISTANCE for i in range(size)])
                root = rows[lowest_linked(near)]
            else:
                root = np.full(size, start)
            a.append(root[root != rows])
            b.append(rows[root != rows])
        a, b = np.concatenate(a or [keys[:0]]).astype(int), np.concatenate(b or [keys[:0]]).astype(int)
        if len(a):
            yield pa.RecordBatch.from_arrays([matrix_column(nodes[a]), matrix_column(nodes[b])], ["a", "b"])


def _sets(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    """The full shingle sets of the texts that stand for their node, once in a task."""
    done = set()
    for batch in batches:
        keep, sets = [], []
        for i, (s, node) in enumerate(zip(shingle_sets(batch.column(3), words), batch.column(2).to_pylist())):
            if node not in done and set_name(s).tobytes() == node:
                done.add(node)
                keep.append(i)
                sets.append(s.tobytes())
        kept = batch.take(pa.array(keep, pa.int64()))
        yield pa.RecordBatch.from_arrays([*kept.columns[:3], pa.array(sets, pa.binary())], ["part", "loose", "node", "sets"])


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Intersection sizes of all pairs of sorted sets."""
    sizes = [len(s) for s in sets]
    _, item, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner, shared = np.repeat(np.arange(len(sets)), sizes), count[item] > 1
    owner, item = owner[shared], np.unique(item[shared], return_inverse=True)[1]
    total = np.zeros((len(sets), len(sets)), np.float32)
    order = np.argsort(item, kind="stable")
    owner, item = owner[order], item[order]
    width = 2048
    for low in range(0, int(item[-1]) + 1 if len(item) else 0, width):
        i, j = np.searchsorted(item, [low, low + width])
        has = np.zeros((len(sets), width), np.float32)
        has[owner[i:j], item[i:j] - low] = 1
        total += has @ has.T
    np.fill_diagonal(total, sizes)
    return total


def _exact_links(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """A spanning set of the links among the full sets of each part of a loose group."""
    for table in groups_of(batches):
        parts = table.column(0).to_pylist()
        nodes = table.column(1).to_pylist()
        data = list(byte_rows(table.column(2)))
        starts = [i for i in range(len(parts)) if not i or parts[i] != parts[i - 1]] + [len(parts)]
        a, b = [], []
        for start, end in zip(starts, starts[1:]):
            own = {nodes[i]: data[i] for i in range(start, end)}
            if len(own) < 2:
                continue
            names, sets = list(own), [x.view(np.uint64) if x.ctypes.data % 8 == 0 else np.frombuffer(x.tobytes(), np.uint64)
                                      for x in own.values()]
            both = overlaps(sets)
            sizes = both.diagonal()
            root = lowest_linked(100 * both >= percent * (sizes[:, None] + sizes[None, :] - both))
            for i in np.flatnonzero(root != np.arange(len(root))):
                a.append(names[root[i]])
                b.append(names[i])
        yield pa.RecordBatch.from_arrays([pa.array(a, pa.binary()), pa.array(b, pa.binary())], ["a", "b"])


def _by_group(df: DataFrame, keys: list[str], f: Callable, schema: str) -> DataFrame:
    return df.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(f, schema)


def near_duplicates(docs: DataFrame, shingle_words: int = 5, min_percent: int = 80, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """One row per document: id, ``n_shingles``, ``component_id`` (smallest id reachable over links) and ``kept``.

    Two documents are linked if ``100 * |A & B| >= min_percent * |A | B|`` for
    their sets of distinct ``shingle_words``-word shingles (fewer words: the
    whole sequence; ASCII white space separates words).  Thresholds under 85
    lose links more often than the module says.  ``kept`` marks the document
    whose id names its component.

    A null or blank text has no shingles and stands alone.  Rows with a null
    id take part; they keep a null component only when no linked row has an
    id.  Repeated rows give repeated results, further columns don't matter and
    an empty table gives an empty result.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    # Ids may be missing or repeat; with the text's hash they name one text.
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("text_key"))
    described, _ = write_scratch(rows.mapInArrow(
        partial(_described, words=shingle_words),
        f"id {id_type}, text_key long, n_shingles long, node binary, sketch binary, keys array<long>"), "signatures")
    full = described.where("n_shingles > 0")
    nodes = full.groupBy("node").agg(F.min("id").alias("first_id"), F.first("sketch").alias("sketch"), F.first("keys").alias("keys"))
    filed = nodes.select(F.explode("keys").alias("key"), "node", "sketch")
    loose = components(_by_group(filed, ["key"], _loose_links, "a binary, b binary"), "a", "b")
    loose, _ = write_scratch(loose, "loose-groups")

    # Groups of more nodes or shingles than a task should hold are cut into parts; every two parts meet in one task.
    stands = full.groupBy("node").agg(F.min(F.struct("id", "text_key")).alias("first"), F.first("n_shingles").alias("n_shingles"))
    loose, _ = write_scratch(loose.join(stands, "node"), "loose-texts")
    sizes = loose.groupBy("component").agg(F.ceil(F.greatest(
        F.count("*") / BLOCK, F.sum("n_shingles") / PART_SHINGLES)).cast("int").alias("parts"))
    own = F.pmod(F.xxhash64("node"), F.col("parts"))
    members = loose.join(sizes, "component").select(
        "first", "node", F.col("component").alias("loose"),
        F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda x: F.struct(
            F.least(x, own).alias("i"), F.greatest(x, own).alias("j"))).alias("places"))
    texts = members.join(rows, F.col("first.id").eqNullSafe(F.col("id")) & (F.col("first.text_key") == F.col("text_key"))).select("places", "loose", "node", "text")
    places = texts.schema["places"].dataType.simpleString()
    sets = texts.mapInArrow(partial(_sets, words=shingle_words), f"part {places}, loose binary, node binary, sets binary")
    parts = sets.select(F.explode("part").alias("p"), "loose", "node", "sets").select(
        F.xxhash64("loose", "p.i", "p.j").alias("part"), "node", "sets")
    links = _by_group(parts, ["part"], partial(_exact_links, percent=min_percent), "a binary, b binary")
    if sizes.where("parts > 1").isEmpty():  # each task saw whole groups: its links are stars already
        linked = links.select(F.col("b").alias("node"), F.col("a").alias("component"))
    else:
        linked = components(links, "a", "b")
    named = nodes.select("node", "first_id").join(linked, "node", "left").select(
        "node", "first_id", F.coalesce("component", "node").alias("component"))
    lowest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = named.join(lowest, "component").select("node", "component_id")
    component_id = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("id"))
    return described.select("id", "n_shingles", "node").join(named, "node", "left").select(
        F.col("id").alias(id_col), "n_shingles", component_id.alias("component_id"),
        F.col("id").eqNullSafe(component_id).alias("kept"))
