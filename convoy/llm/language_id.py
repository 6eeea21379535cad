"""Language identification by sparse multinomial logistic regression on TF-IDF character n-grams.

Follow-the-regularised-leader with elastic-net penalties keeps most weights at
zero; a temperature fitted on rows left out of training calibrates the scores.
N-grams are runs of one to three characters in lower case, whatever their script.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from convoy.llm.arrow_text import byte_rows, code_points
from convoy.llm.corpus_sums import corpus_sum, gram_counts

UNKNOWN = "und"
SIZES, BUCKETS = (1, 2, 3), 1 << 14


@dataclasses.dataclass
class LanguageModel:
    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float


def features(text: np.ndarray, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets and TF-IDF values of unit length."""
    at, count = gram_counts(code_points(text), SIZES, BUCKETS)
    value = (1 + np.log(count)) * idf[at]
    return at, value / max(np.sqrt((value**2).sum()), 1e-12)


def _softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(-1, keepdims=True))
    return e / e.sum(-1, keepdims=True)


def fit_regularised(rows: list[tuple[np.ndarray, np.ndarray]], y: np.ndarray, classes: int, epochs: int = 4, alpha: float = 0.5,
                    beta: float = 1.0, l1: float = 0.002, l2: float = 0.001) -> np.ndarray:
    """Weights by per-coordinate follow-the-regularised-leader steps, one row at a time."""
    z, n = np.zeros((BUCKETS, classes)), np.zeros((BUCKETS, classes))

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return -np.sign(z) * np.maximum(np.abs(z) - l1, 0) / ((beta + np.sqrt(n)) / alpha + l2)

    for epoch in range(epochs):
        for i in np.random.default_rng(epoch).permutation(len(rows)):
            at, x = rows[i]
            w = weights(z[at], n[at])
            error = _softmax(x @ w)
            error[y[i]] -= 1
            g = x[:, None] * error
            z[at] += g - (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / alpha * w
            n[at] += g * g
    return weights(z, n)


def fit_temperature(logits: np.ndarray, y: np.ndarray) -> float:
    """The temperature with the best likelihood."""
    tried = np.geomspace(0.02, 20, 60)
    loss = [-np.log(_softmax(logits / t)[np.arange(len(y)), y] + 1e-12).mean() for t in tried]
    return float(tried[int(np.argmin(loss))]) if len(y) else 1.0


def train(labelled: DataFrame, sample_rows: int = 4000, text_col: str = "text", lang_col: str = "lang") -> LanguageModel | None:
    """A model from labelled texts; None if there are none.

    Document frequencies cover every labelled row.  The regression is fitted
    on at most about ``sample_rows`` whole texts, the same number of each
    language where there are enough; the draw depends on the text alone, and
    each text counts once.
    """
    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where("text IS NOT NULL AND lang IS NOT NULL")

    def add(batch: pa.RecordBatch, total: np.ndarray) -> None:
        for text in byte_rows(batch.column(0)):
            total[gram_counts(code_points(text), SIZES, BUCKETS)[0]] += 1
            total[-1] += 1

    df = corpus_sum(rows.select("text"), add, BUCKETS + 1)
    idf = np.log((1 + df[-1]) / (1 + df[:-1])) + 1
    counts = {r.lang: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not counts:
        return None
    languages, each = sorted(counts), sample_rows / len(counts)
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, each / n)])
    draw = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / (1 << 30)

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        drawn = sorted((lang, text.tobytes()) for b in batches for lang, text in zip(b.column(1).to_pylist(), byte_rows(b.column(0))))
        if not drawn:
            return
        y = np.array([languages.index(lang) for lang, _ in drawn])
        x = [features(np.frombuffer(text, np.uint8), idf) for _, text in drawn]
        left_out = np.arange(len(x)) % 5 == 4
        used = np.flatnonzero(~left_out)
        w = fit_regularised([x[i] for i in used], y[used], len(languages))
        held = np.flatnonzero(left_out)
        logits = np.array([v @ w[at] for at, v in (x[i] for i in held)]).reshape(-1, len(languages))
        yield pa.RecordBatch.from_arrays([pa.array([w.tobytes()]), pa.array([fit_temperature(logits, y[held])])], ["w", "t"])

    def fitted(sample: DataFrame):
        return sample.dropDuplicates(["text", "lang"]).repartition(1).mapInArrow(fit, "w binary, t double").first()

    # A corpus of few different texts may leave none drawn; then one of each language will do.
    got = fitted(rows.where(draw < share[F.col("lang")])) or fitted(rows.groupBy("lang").agg(F.min_by("text", draw).alias("text")).select("text", "lang"))
    return LanguageModel(languages, idf, np.frombuffer(got.w).reshape(BUCKETS, -1), got.t)


def predict(docs: DataFrame, model: LanguageModel | None, text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the calibrated probability of that language.

    Columns of those names are replaced.  A text that is null or has no letter,
    and every text if there is no model, gets ``und`` and the score 0.
    """
    from pyspark.sql.pandas.functions import arrow_udf

    shared = docs.sparkSession.sparkContext.broadcast(model)

    @arrow_udf("struct<lang: string, score: double>")
    def guess(texts: pa.Array) -> pa.Array:
        m = shared.value
        langs, scores = [], []
        for text in byte_rows(texts):
            lang, score = UNKNOWN, 0.0
            if text is not None and m:
                at, value = features(text, m.idf)
                p = _softmax(value @ m.weights[at] / m.temperature)
                lang, score = m.languages[int(p.argmax())], float(p.max())
            langs.append(lang)
            scores.append(score)
        return pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])

    letters = F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False))
    found = guess(F.when(letters, F.col(text_col)))
    return docs.withColumn("_guess", found).withColumns({"lang_pred": F.col("_guess.lang"), "score": F.col("_guess.score")}).drop("_guess")
