"""Toxicity of texts: embeddings of word parts, averaged over the text, in a linear softmax.

A word is the bag of its character n-grams, so a misspelt insult shares most of
its vectors with the right spelling.  Embeddings and softmax are trained
together, one text at a time, in numpy.  Both are linear, so that for scoring
each n-gram's vector folds into one number.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SIZES, BUCKETS, DIMENSIONS, EMPTY = (3, 4, 5, 6), 1 << 18, 4, 30
_BLOCK = 1 << 20
_EDGE = 32
#: White space and marks that end a word; signs that stand in for letters (@ $ * ! 0) stay in it.
_ENDS = np.zeros(0x3100, bool)
_ENDS[[*b"\t\n\v\f\r \x1c\x1d\x1e\x1f.,;:?\"()[]{}<>/\\|", 0x85, 0xA0, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x3000]] = True


@dataclasses.dataclass
class ToxicityModel:
    """Log odds of a text: ``offset`` plus the mean of its n-grams' ``weights``."""

    weights: np.ndarray
    offset: float


def part_buckets(text: str) -> np.ndarray:
    """Buckets of all character n-grams of a text's words, in lower case; a word's edges count as a character."""
    found = []
    reach = max(SIZES) - 1
    text = f" {text.lower()} "
    for start in range(0, len(text), _BLOCK):  # n-grams that start in the block
        code = np.frombuffer(text[start:start + _BLOCK + reach].encode("utf-32-le", "surrogatepass"), np.uint32).copy()
        edge = _ENDS[np.minimum(code, len(_ENDS) - 1)]
        code[edge] = _EDGE
        edges = np.r_[0, np.cumsum(edge)]
        h = np.zeros(len(code), np.uint32)
        for size in range(1, max(SIZES) + 1):
            if len(code) < size:
                break
            h = (h[:len(code) - size + 1] ^ code[size - 1:]) * np.uint32(0x01000193)
            if size in SIZES:
                # Only the first and the last character may be an edge.
                whole = edges[size - 1:-1] == edges[1:len(edges) - size + 1]
                whole[_BLOCK:] = False
                mixed = h[whole] * np.uint32(0x9E3779B1 + 2 * size)
                found.append((mixed ^ (mixed >> np.uint32(15))) * np.uint32(0x2C1B3C6D) >> np.uint32(14))
    return np.concatenate(found) if found else np.zeros(0, np.uint32)


def bag(text: str) -> tuple[np.ndarray, np.ndarray]:
    """A text's buckets, each once, and how many of its n-grams fall into each."""
    return np.unique(part_buckets(text), return_counts=True)


def mean_weight(weights: np.ndarray, at: np.ndarray, n: np.ndarray | int = 1) -> float:
    """The mean weight of a text's known n-grams; some empty ones keep very short texts near 0."""
    w = weights[at]
    return float((w * n).sum(dtype=np.float64) / (EMPTY + ((w != 0) * n).sum()))


def fit(bags: list[tuple[np.ndarray, np.ndarray]], toxic: np.ndarray, epochs: int = 10, rate: float = 0.1, scale: float = 100.0) -> tuple[np.ndarray, float]:
    """Folded weights of embeddings and softmax, trained by gradient steps text by text; n-grams of fewer than five texts stay 0."""
    texts = np.zeros(BUCKETS, np.int64)
    for at, _ in bags:
        texts[at] += 1
    known = np.flatnonzero(texts >= min(5, len(bags)))
    number = np.full(BUCKETS, -1)
    number[known] = np.arange(len(known))
    r = np.random.default_rng(71)
    vectors, heads, bias = r.normal(0, 0.05, (len(known), DIMENSIONS)).astype(np.float32), r.normal(0, 0.5, (DIMENSIONS, 2)).astype(np.float32), np.zeros(2, np.float32)
    rows = []
    for at, n in bags:
        kept = number[at] >= 0
        rows.append((number[at[kept]], (scale * n[kept] / (EMPTY + n[kept].sum())).astype(np.float32)))
    for epoch in range(epochs):
        for i in r.permutation(len(rows)):
            at, share = rows[i]
            mean = share @ vectors[at]
            error = np.exp((z := mean @ heads + bias) - z.max())
            error /= error.sum()
            error[int(toxic[i])] -= 1
            if abs(error[0]) > 0.01:
                error *= np.float32(rate * (1 - epoch / epochs))
                vectors[at] -= share[:, None] * (heads @ error)
                heads -= np.outer(mean, error)
                bias -= error
    weights = np.zeros(BUCKETS)
    weights[known] = scale * (vectors @ (heads[:, 1] - heads[:, 0]))
    return weights, float(bias[1] - bias[0])


def fit_curve(z: np.ndarray, toxic: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve through weighted rows, by Newton steps with a light penalty."""
    x, b = np.c_[z, np.ones(len(z))], np.array([1.0, 0.0])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ b, -30, 30)))
        hessian = x.T @ (x * (weight * p * (1 - p))[:, None]) + 1e-2 * np.eye(2)
        b = b - np.linalg.solve(hessian, x.T @ (weight * (p - toxic)) + 1e-2 * (b - [1, 0]))
    return max(float(b[0]), 1e-3), float(b[1])


def train(docs: DataFrame, labels: DataFrame, sample_rows: int = 4000, id_col: str = "doc_id", text_col: str = "text",
          toxic_col: str = "toxic") -> ToxicityModel | None:
    """A model from whole texts and labels of 0 or 1; None unless documents of both are found.

    Labels meet texts by id; ids with contradictory labels don't count.  About
    ``sample_rows`` labelled ids are drawn by a hash, half of each label where
    there are enough, and at most twice as many texts; a fifth of them, left
    out of training, fits the curve from log odds to scores.
    """
    marks = labels.where(F.col(toxic_col).isin(0, 1) & F.col(id_col).isNotNull()).groupBy(F.col(id_col).alias("id")).agg(
        F.min(toxic_col).alias("low"), F.max(toxic_col).alias("high")).where("low = high").select("id", F.col("high").cast("int").alias("toxic"))
    counts = {r.toxic: r["count"] for r in marks.groupBy("toxic").count().collect()}
    if len(counts) < 2:
        return None
    draw = F.pmod(F.xxhash64("id", F.lit(3)), F.lit(1 << 30)) / (1 << 30)
    share = {y: min(1.0, sample_rows / 2 / n) for y, n in counts.items()}
    drawn = marks.where(draw < F.when(F.col("toxic") == 1, share[1]).otherwise(share[0]))

    def fitted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = sorted((t.as_py(), y) for b in batches for t, y in zip(b.column(0), b.column(1).to_pylist()))
        toxic = np.array([y for _, y in rows], int)
        if not 0 < toxic.sum() < len(toxic):
            return
        bags = [bag(t) for t, _ in rows]
        held = np.arange(len(bags)) % 5 == 4 if len(bags) >= 50 else np.zeros(len(bags), bool)
        used = np.flatnonzero(~held)
        weights, bias = fit([bags[i] for i in used], toxic[used])
        tried = np.flatnonzero(held) if held.any() else used
        z = np.array([mean_weight(weights, *bags[i]) + bias for i in tried])
        slope, offset = fit_curve(z, toxic[tried], np.where(toxic[tried] == 1, 1 / share[1], 1 / share[0]) * min(share.values()))
        yield pa.RecordBatch.from_arrays([pa.array([(slope * weights).astype(np.float32).tobytes()]), pa.array([slope * bias + offset])], ["w", "b"])

    # The sampled ids are few, so the texts stay where they are until most are gone.
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text")).join(F.broadcast(drawn), "id")
    sample = texts.orderBy(F.xxhash64("id", "text")).limit(2 * sample_rows).select("text", "toxic")
    got = sample.repartition(1).mapInArrow(fitted, "w binary, b double").first()
    return ToxicityModel(np.frombuffer(got.w, np.float32), got.b) if got else None


def score(docs: DataFrame, model: ToxicityModel | None, least: float = 0.3, text_col: str = "text") -> DataFrame:
    """``docs`` with ``score`` (0 to 1, higher: more likely toxic) and ``predicted`` (1 from ``least`` on).

    Columns of those names are replaced.  A null text is scored as an empty
    one; without a model every score is 0.
    """
    from pyspark.sql.pandas.functions import arrow_udf

    shared = docs.sparkSession.sparkContext.broadcast(model)

    @arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        m, found = shared.value, []
        for text in texts:
            if not m:
                found.append(0.0)
                continue
            z = m.offset + mean_weight(m.weights, part_buckets(text.as_py()))
            found.append(1 / (1 + np.exp(-np.clip(z, -30, 30))))
        return pa.array(found, pa.float64())

    return docs.withColumn("score", scored(F.coalesce(text_col, F.lit("")))).withColumn("predicted", (F.col("score") >= least).cast("int"))
