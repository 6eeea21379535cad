"""Benchmark passages in documents, found by latent semantic retrieval.

Document frequencies of the whole corpus weigh words.  A randomised singular
value decomposition of the benchmark's TF-IDF passages gives a latent space,
in which windows of every document are compared with the passages by cosine.
Candidates must then share a long common subsequence of words with the item and
hold its answer: its rarest words, three at least.  Windows with fewer than two
such words of any item nearby could not pass and are not projected.

A document that quotes a long run of an item's words verbatim holds part of it,
whatever the cosine: the hashes of all such runs are looked up exactly.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from convoy.llm.arrow_text import MARKS, hashed_rows, shingle_hashes
from convoy.llm.corpus_sums import corpus_sum

BUCKETS = 1 << 18
WINDOW, STEP = 32, 16
PASSAGE = 64


@dataclasses.dataclass
class PassageIndex:
    """A block of benchmark items: their words, latent space and passages."""

    idf: np.ndarray
    vocabulary: np.ndarray
    basis: np.ndarray
    latent: np.ndarray
    owner: np.ndarray
    items: list[np.ndarray]
    answers: list[np.ndarray]
    rare: np.ndarray
    least_run: int
    runs: np.ndarray
    run_owner: np.ndarray


def passages_of(words: np.ndarray) -> list[np.ndarray]:
    """The words in overlapping passages of ``PASSAGE`` words, all covered."""
    return [words[i:i + PASSAGE] for i in range(0, max(1, len(words) - PASSAGE // 2), PASSAGE // 2)]


def weighted(words: np.ndarray, vocabulary: np.ndarray, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions in the sorted vocabulary and TF-IDF weights of a passage of unit length."""
    kinds, count = np.unique(words, return_counts=True)
    value = count * idf[kinds & np.uint64(BUCKETS - 1)]
    at = np.minimum(np.searchsorted(vocabulary, kinds), len(vocabulary) - 1)
    known = vocabulary[at] == kinds
    return at[known], value[known] / np.sqrt((value**2).sum())


def randomised_basis(texts: DataFrame, vocabulary: np.ndarray, idf: np.ndarray, rank: int) -> np.ndarray:
    """Leading right singular vectors of the matrix of TF-IDF passages, whose rows stay on the executors.

    One pass sums ``A^T (A R)`` for a random ``R``; the singular vectors follow
    from it and ``R`` alone.
    """
    random = np.random.default_rng(97).standard_normal((len(vocabulary), min(len(vocabulary), rank + 16)))

    def add(batch: pa.RecordBatch, total: np.ndarray) -> None:
        sums = total.reshape(random.shape)
        for words in hashed_rows(batch.column(0), MARKS):
            for passage in passages_of(words) if words is not None and len(words) else ():
                at, x = weighted(passage, vocabulary, idf)
                sums[at] += x[:, None] * (x @ random[at])

    y = corpus_sum(texts, add, random.size).reshape(random.shape)
    shift = 1e-7 * max(np.linalg.norm(y), 1e-12)
    y = y + shift * random
    core = random.T @ y
    values, vectors = np.linalg.eigh((core + core.T) / 2)
    root = vectors[:, values > 1e-12 * values.max()] / np.sqrt(values[values > 1e-12 * values.max()])
    left, size, _ = np.linalg.svd(y @ root, full_matrices=False)
    return left[:, (size**2 > 2 * shift) & (np.arange(len(size)) < rank)].astype(np.float32)


def common_subsequence(item: np.ndarray, words: np.ndarray) -> int:
    """Length of the longest common subsequence, a machine word of the item's positions at a time."""
    places: dict[int, int] = {}
    for i, w in enumerate(item.tolist()):
        places[w] = places.get(w, 0) | 1 << i
    full = state = (1 << len(item)) - 1
    for w in words.tolist():
        if hit := state & places.get(w, 0):
            state = (state + hit | state - hit) & full
    return len(item) - state.bit_count()


def runs_of(words: np.ndarray, length: int) -> np.ndarray:
    """Hashes of every run of ``length`` words; none if there are fewer words."""
    return shingle_hashes(words, length) if len(words) >= length else words[:0]


def quotes(words: np.ndarray, windows: int, index: PassageIndex) -> dict[int, set[int]]:
    """The items of which a document repeats a whole run of words, by the window that holds the run."""
    runs, found = runs_of(words, index.least_run), {}
    if not len(runs) or not len(index.runs):
        return found
    at = np.minimum(np.searchsorted(index.runs, runs), len(index.runs) - 1)
    places = np.flatnonzero(index.runs[at] == runs)
    if len(places):
        for window, first in np.unique(np.c_[np.minimum(places // STEP, windows - 1), at[places]], axis=0).tolist():
            last = np.searchsorted(index.runs, index.runs[first], "right")
            found.setdefault(window, set()).update(index.run_owner[first:last].tolist())
    return found


def build_index(texts: DataFrame, items: list[np.ndarray], idf: np.ndarray, rank: int, least_run: int) -> PassageIndex:
    """``texts``: the benchmark's text column; ``items``: the same block of items as hashed words."""
    vocabulary = np.unique(np.concatenate(items))
    basis = randomised_basis(texts, vocabulary, idf, rank)
    latent, owner = [], []
    for i, words in enumerate(items):
        for passage in passages_of(words):
            at, x = weighted(passage, vocabulary, idf)
            latent.append(x @ basis[at])
            owner.append(i)
    answers = []
    for words in items:
        kinds = np.unique(words)
        rare = np.argsort(-idf[kinds & np.uint64(BUCKETS - 1)], kind="stable")
        answers.append(kinds[rare[:max(3, len(kinds) // 4)]])
    latent = np.array(latent, np.float32)
    runs = [np.unique(runs_of(words, least_run)) for words in items]
    run_owner, runs = np.repeat(np.arange(len(items)), [len(r) for r in runs]), np.concatenate(runs)
    order = np.argsort(runs, kind="stable")
    return PassageIndex(idf, vocabulary, basis, latent / np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-6),
                        np.array(owner), items, answers, np.unique(np.concatenate(answers)), least_run, runs[order], run_owner[order])


def matches(words: np.ndarray, index: PassageIndex, least_cosine: float, least_common: float,
            least_answer: float) -> Iterator[tuple[int, float, float, float]]:
    """Items found in a document: position, cosine, share of the common subsequence and of the answer's words."""
    starts = np.arange(0, max(1, len(words) - WINDOW + STEP), STEP)
    ends = np.minimum(starts + WINDOW, len(words))
    at = np.minimum(np.searchsorted(index.rare, words), len(index.rare) - 1)
    rare = np.r_[0, np.cumsum(index.rare[at] == words)]
    able = rare[np.minimum(ends + STEP, len(words))] - rare[np.maximum(starts - STEP, 0)] >= 2
    quoted = quotes(words, len(starts), index)
    verbatim = set().union(*quoted.values())
    able[list(quoted)] = True
    found: dict[int, dict] = {}
    for n in np.flatnonzero(able):
        start, end = int(starts[n]), int(ends[n])
        place, x = weighted(words[start:end], index.vocabulary, index.idf)
        cosine = index.latent @ (x @ index.basis[place])
        close = cosine >= least_cosine
        if n in quoted:
            close |= np.isin(index.owner, list(quoted[n]))
        for p in np.flatnonzero(close):
            windows = found.setdefault(int(index.owner[p]), {})
            windows[start, end] = max(windows.get((start, end), -1.0), float(cosine[p]))
    for i, windows in found.items():
        item, best = index.items[i], (0.0, 0.0)
        for start, end in windows:
            near = words[max(0, start - len(item)):end + len(item)]
            common = common_subsequence(item, near) / len(item)
            answer = float(np.isin(index.answers[i], near).mean())
            best = max(best, (common, answer))
        if i in verbatim or best[0] >= least_common and best[1] >= least_answer:
            yield i, max(windows.values()), *best


def contaminated(docs: DataFrame, benchmark: DataFrame, least_cosine: float = 0.4, least_common: float = 0.6,
                 least_answer: float = 0.5, least_words: int = 5, rank: int = 256, block_items: int = 256, least_run: int = 13,
                 id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Documents that hold a benchmark item or part of it: id, item id, ``cosine``, ``common`` and ``answer``, one row per pair.

    ``common`` is the share of the item's words in the longest common
    subsequence with a stretch of the document, ``answer`` the share of its
    rarest words found there.  ``least_run`` words of the item in a row are a
    part of it, whatever these shares.  Case, punctuation and white space don't
    count.

    The benchmark is searched in blocks of ``block_items`` items, so what is
    broadcast stays bounded however large it grows.  Null and empty texts, and
    items of fewer than ``least_words`` words, match nothing.  Repeated rows
    give one row per pair of ids; rows with null ids are reported like others.
    """
    from functools import reduce

    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text IS NOT NULL")

    def count(batch: pa.RecordBatch, total: np.ndarray) -> None:
        last = np.zeros(BUCKETS, np.int64)
        for words in hashed_rows(batch.column(0), MARKS):
            at, place = (words & np.uint64(BUCKETS - 1)).astype(np.int64), np.arange(len(words))
            last[at] = place
            total[at[last[at] == place]] += 1  # one place for each bucket of the text
            total[-1] += 1

    df = corpus_sum(rows.select("text"), count, BUCKETS + 1)
    idf = np.log((1 + df[-1]) / (1 + df[:-1])) + 0.1
    items = benchmark.select(F.col(item_col).alias("item"), F.col(item_text_col).alias("text")).where("text IS NOT NULL").distinct()
    blocks = -(-items.count() // block_items)
    types = docs.schema[id_col].dataType.simpleString(), benchmark.schema[item_col].dataType.simpleString()
    kind, found = f"id {types[0]}, place int, cosine double, common double, answer double", []
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block)
        listed = sorted(own.collect(), key=str)
        hashed = list(hashed_rows(pa.array([r.text for r in listed], pa.string()), MARKS))
        used = [i for i, words in enumerate(hashed) if len(words) >= least_words]
        if not used:
            continue
        shared = spark.sparkContext.broadcast(build_index(own.select("text"), [hashed[i] for i in used], idf, rank, least_run))

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                hits = [(d, *m) for d, words in enumerate(hashed_rows(batch.column(1), MARKS)) if len(words)
                        for m in matches(words, shared.value, least_cosine, least_common, least_answer)]
                if hits:
                    d, place, *shares = zip(*hits)
                    yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(d)), pa.array(place, pa.int32()), *map(pa.array, shares)],
                                                     ["id", "place", "cosine", "common", "answer"])

        names = spark.createDataFrame([(n, listed[i].item) for n, i in enumerate(used)], f"place int, item {types[1]}")
        found.append(rows.mapInArrow(search, kind).join(F.broadcast(names), "place"))
    if not found:
        return spark.createDataFrame([], f"{id_col} {types[0]}, {item_col} {types[1]}, cosine double, common double, answer double")
    return reduce(DataFrame.unionByName, found).groupBy(F.col("id").alias(id_col), F.col("item").alias(item_col)).agg(
        *(F.max(c).alias(c) for c in ("cosine", "common", "answer")))
