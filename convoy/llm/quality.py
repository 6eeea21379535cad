"""Text quality by naive Bayes support vectors.

Indicators of byte n-grams, and of a word that repeats 2 to 9 times in a row,
are scaled by the log ratio of their counts in good and bad texts.  A linear
hinge-loss model is fitted to them by dual coordinate descent, and a logistic
curve on rows left out of training turns margins into scores.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from convoy.llm.arrow_text import byte_rows, hashed_rows, word_hashes
from convoy.llm.corpus_sums import corpus_sum, gram_counts

SIZES, BUCKETS, RUNS = (1, 2, 3), 1 << 14, 8
WIDTH = BUCKETS + RUNS


@dataclasses.dataclass
class QualityModel:
    weights: np.ndarray
    bias: float
    slope: float
    offset: float


def indicators(text: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Positions of the n-grams and of the repeats that a text with these hashed words has."""
    changes = np.flatnonzero(np.r_[True, words[1:] != words[:-1], True]) if len(words) else np.zeros(1, int)
    longest = int(np.diff(changes).max(initial=1))
    return np.r_[gram_counts(text, SIZES, BUCKETS)[0], BUCKETS + np.arange(min(RUNS, longest - 1))]


def log_ratios(good: np.ndarray, bad: np.ndarray, smooth: float = 1.0) -> np.ndarray:
    good, bad = good + smooth, bad + smooth
    return np.log(good / good.sum()) - np.log(bad / bad.sum())


def _scaled(at: np.ndarray, ratio: np.ndarray) -> np.ndarray:
    return ratio[at] / max(np.sqrt((ratio[at]**2).sum()), 1e-12)


def dual_descent(rows: list[tuple[np.ndarray, np.ndarray]], y: np.ndarray, cost: np.ndarray, epochs: int = 15) -> np.ndarray:
    """Weights, the bias last, of a linear hinge-loss model: one dual variable a row, each solved in turn."""
    w, alpha = np.zeros(WIDTH + 1), np.zeros(len(rows))
    norm = np.array([(x**2).sum() + 1 for _, x in rows])
    for epoch in range(epochs):
        for i in np.random.default_rng(epoch).permutation(len(rows)):
            at, x = rows[i]
            slope = y[i] * (x @ w[at] + w[-1]) - 1
            new = min(max(alpha[i] - slope / norm[i], 0), cost[i])
            if new != alpha[i]:
                w[at] += (new - alpha[i]) * y[i] * x
                w[-1] += (new - alpha[i]) * y[i]
                alpha[i] = new
    return w


def fit_curve(margin: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve, by Newton steps with a light penalty."""
    x, b = np.c_[margin, np.ones(len(margin))], np.array([1.0, 0.0])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ b, -30, 30)))
        hessian = x.T @ (x * (p * (1 - p))[:, None]) + 1e-2 * np.eye(2)
        b = b - np.linalg.solve(hessian, x.T @ (p - good) + 1e-2 * (b - [1, 0]))
    return float(b[0]), float(b[1])


def train(labelled: DataFrame, sample_rows: int = 4000, text_col: str = "text", good_col: str = "good") -> QualityModel | None:
    """A model from texts and a true or false label; None unless both labels occur.

    Indicator counts cover every labelled row; null texts count as empty.  The
    hinge-loss model is fitted on at most about ``sample_rows`` whole texts,
    half of each label where there are enough.
    """
    rows = labelled.select(F.coalesce(text_col, F.lit("")).alias("text"), F.col(good_col).cast("boolean").alias("good")).where("good IS NOT NULL")

    def add(batch: pa.RecordBatch, total: np.ndarray) -> None:
        for text, words, good in zip(byte_rows(batch.column(0)), hashed_rows(batch.column(0)), batch.column(1).to_pylist()):
            start = 0 if good else WIDTH + 1
            total[start + indicators(text, words)] += 1
            total[start + WIDTH] += 1

    sums = corpus_sum(rows, add, 2 * WIDTH + 2).reshape(2, -1)
    counts = sums[:, -1]
    if not counts.all():
        return None
    ratio = log_ratios(sums[0, :-1], sums[1, :-1])

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        drawn = sorted((text.tobytes(), good) for b in batches for text, good in zip(byte_rows(b.column(0)), b.column(1).to_pylist()))
        good = np.array([g for _, g in drawn], bool)
        if not len(good):
            return
        x = [(at, _scaled(at, ratio)) for at in (
            indicators(text, word_hashes(text)) for text in (np.frombuffer(t, np.uint8) for t, _ in drawn))]
        held = np.arange(len(x)) % 4 == 3
        used = np.flatnonzero(~held) if len(x) >= 40 else np.arange(len(x))
        held = np.flatnonzero(held) if len(x) >= 40 else used
        w = dual_descent([x[i] for i in used], np.where(good[used], 1.0, -1.0), np.full(len(used), 1.0))
        margin = np.array([v @ w[at] + w[-1] for at, v in (x[i] for i in held)])
        slope, offset = fit_curve(margin, good[held])
        yield pa.RecordBatch.from_arrays([pa.array([(w[:-1] * ratio).tobytes()]), *(pa.array([float(v)]) for v in (w[-1], slope, offset))],
                                         ["w", "bias", "slope", "offset"])

    draw = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / (1 << 30)
    good_share, bad_share = sample_rows / 2 / counts
    # The first condition needs the text alone, so it holds before labels are joined and most texts stay where they are.
    drawn = rows.where(draw < float(max(good_share, bad_share))).where(draw < F.when(F.col("good"), float(good_share)).otherwise(float(bad_share)))

    def fitted(sample: DataFrame):
        return sample.dropDuplicates(["text", "good"]).repartition(1).mapInArrow(fit, "w binary, bias double, slope double, offset double").first()

    # Of few different texts, none may be drawn; then one of each label will do.
    got = fitted(drawn) or fitted(rows.groupBy("good").agg(F.min_by("text", draw).alias("text")).select("text", "good"))
    return QualityModel(np.r_[np.frombuffer(got.w), ratio], got.bias, got.slope, got.offset) if got else None


def score(docs: DataFrame, model: QualityModel | None, least: float = 0.7, text_col: str = "text") -> DataFrame:
    """``docs`` with ``score`` (0 to 1, higher is better) and ``predicted`` (1 from ``least`` on).

    Columns of those names are replaced.  A null text is scored as an empty
    one; without a model every score is 0.5.
    """
    from pyspark.sql.pandas.functions import arrow_udf

    shared = docs.sparkSession.sparkContext.broadcast(model)

    @arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        m, found = shared.value, []
        for text, words in zip(byte_rows(texts), hashed_rows(texts)):
            z = 0.0
            if m:
                at = indicators(text, words)
                length = max(np.sqrt((m.weights[WIDTH + at]**2).sum()), 1e-12)
                z = m.slope * (m.weights[at].sum() / length + m.bias) + m.offset
            found.append(1 / (1 + np.exp(-np.clip(z, -30, 30))))
        return pa.array(found, pa.float64())

    return docs.withColumn("score", scored(F.coalesce(text_col, F.lit("")))).withColumn("predicted", (F.col("score") >= least).cast("int"))
