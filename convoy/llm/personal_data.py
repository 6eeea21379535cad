"""Personal data in texts: fixed patterns, and more spans learned by weak supervision.

Four patterns (e-mail and IP addresses, card and phone numbers) always count.
Other suspicious stretches are candidates on which simple labelers vote:
shapes, check digits, word lists and the surroundings.  They are account
numbers, access secrets, IBANs, national numbers written as 3-2-4 digits and
phone numbers without a country code.
Expectation-maximisation over all vote patterns of the corpus estimates how
reliable each labeler is; a logistic span classifier trained on the resulting
probabilities decides.
"""

from __future__ import annotations

import dataclasses
import re
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from convoy.session import write_scratch

BASE_KINDS = ("email", "ip", "card", "phone")
LEARNED_KINDS = ("account", "secret", "iban", "national", "local_phone")
KINDS = BASE_KINDS + LEARNED_KINDS

_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_SECRET = re.compile(r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*+[0-9])[A-Za-z0-9_-]{20,}+")
_IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])")
_NATIONAL = re.compile(r"(?<![0-9+-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])")
_LOCAL_PHONE = re.compile(r"(?<![0-9+/.-])(?:\([0-9]{2,5}\) ?|[0-9]{3,5}[ /-])[0-9]{3,4}[ -]?[0-9]{4}(?![0-9/-])")
_ANY_DIGIT = re.compile("[0-9]")
#: Words near a span that speak for and against personal data.
FOR = re.compile(r"token|secret|passw|api|key|bearer|auth|credential|login|account|iban|card|konto|cuenta|compte", re.I)
AGAINST = re.compile(r"isbn|issn|doi|version|build|commit|checksum|sha\d|md5|page|figure|order|https?:", re.I)
#: Words ahead of a short number that tell what it is.
NAMED = {"national": re.compile(r"ssn|social|security|tax|national|passport|\bid\b", re.I),
         "local_phone": re.compile(r"phone|\btel|call|mobile|\bfax|ruf|tél|móvil", re.I)}

Span = tuple[str, int, int]


def _emails(text: str) -> Iterator[Span]:
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and (text[start - 1].isascii() and text[start - 1].isalnum() or text[start - 1] in "._%+-"):
            start -= 1
        if start < at and (m := _DOMAIN.match(text, at + 1)):
            yield "email", start, m.end()
            end = m.end()
        at = text.find("@", max(at + 1, end))


def luhn(digits: str) -> bool:
    """Whether a card number's check digit is right."""
    odd = sum(map(int, digits[-1::-2]))
    return (odd + sum(int(d) * 2 - 9 * (d > "4") for d in digits[-2::-2])) % 10 == 0


def base_spans(text: str) -> list[Span]:
    """The spans of the four patterns, by kind and start; ends are exclusive, in code points."""
    found = list(_emails(text))
    if not _ANY_DIGIT.search(text):
        return found
    found += [("ip", *m.span()) for m in _IP.finditer(text) if all(len(x.lstrip("0")) <= 3 and int(x[-3:]) <= 255 for x in m[0].split("."))]
    for kind, pattern, low, high in (("card", _DIGITS, 13, 19), ("phone", _PHONE, 9, 15)):
        for m in pattern.finditer(text):
            digits = re.sub("[^0-9]", "", m[0])
            if low <= len(digits) <= high and (kind == "phone" or luhn(digits)):
                found.append((kind, *m.span()))
    return found


def valid_iban(value: str) -> bool:
    """Whether an IBAN's check digits are right."""
    value = value.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in value[4:] + value[:4])) % 97 == 1


def candidates(text: str, known: list[Span]) -> Iterator[tuple[Span, list[int], list[float]]]:
    """Further suspicious spans with the labelers' votes and the classifier's features.

    Secrets may hold a known span, such as digits that look like a card's;
    account numbers are clear of all others.

    A vote is 1 for personal data, -1 against, 0 for no opinion.
    """
    if not _ANY_DIGIT.search(text):
        return
    taken = [(a, b) for _, a, b in known]

    def free(m: re.Match) -> bool:
        return not any(m.start() < b and a < m.end() for a, b in taken)

    spans = [("iban", *m.span()) for m in _IBAN.finditer(text) if valid_iban(m[0])]
    ibans = {a for _, a, _ in spans}
    spans += [("secret", *m.span()) for m in _SECRET.finditer(text) if m.start() not in ibans and re.search("[A-Za-z]", m[0])]
    taken += [(a, b) for _, a, b in spans]
    spans += [("account", *m.span()) for m in _DIGITS.finditer(text) if 13 <= m.end() - m.start() <= 30 and free(m)]
    for kind, pattern in (("national", _NATIONAL), ("local_phone", _LOCAL_PHONE)):
        spans += [(kind, *m.span()) for m in pattern.finditer(text) if free(m)]
    for kind, a, b in spans:
        value, ahead, after = text[a:b], text[max(0, a - 30):a], text[b:b + 2]
        digits = sum(c.isdigit() for c in value)
        length, kinds = b - a, len(set(value))
        if kind == "account" and not 13 <= digits <= 19:
            continue
        secret = kind == "secret"
        votes = [
            int(secret and length in (32, 40, 64)),
            int(secret and bool(re.fullmatch("[0-9a-f]+|[A-Z0-9]+", value))),
            1 if NAMED.get(kind, FOR).search(ahead) else 0,
            -1 if AGAINST.search(ahead) else 0,
            1 if re.search(r"[=:]\s*[\"']?\Z", ahead) else 0,
            -1 if ahead[-1:] in ("/", "#", ".", "_") and ahead else 0,
            # An IBAN's check digits are right; an account number has a card's length but a wrong check digit.
            1 if kind == "iban" else 0 if kind in NAMED else -1 if kinds <= 4 or not secret else 1 if kinds >= 10 else 0,
        ]
        yield (kind, a, b), votes, [1.0, secret, kind == "iban", kind in NAMED, min(length, 200) / 32, digits / length, kinds / 16, value[0] == "0",
                                    after[:1] in ("", " ", "\n", "\"", "'"), *votes]


@dataclasses.dataclass
class SpanModel:
    reliability: np.ndarray
    weights: np.ndarray


def reliabilities(votes: np.ndarray, count: np.ndarray, rounds: int = 50) -> tuple[np.ndarray, np.ndarray]:
    """Expectation-maximisation over distinct vote patterns.

    Returns each labeler's chances of a vote of -1, 0 and 1 (last axis) on
    spans that aren't and are personal data, and each pattern's probability.
    Starts from the majority of the votes.
    """
    p = 1 / (1 + np.exp(-votes.sum(1).astype(float)))
    cast = np.stack([votes == v for v in (-1, 0, 1)], -1).astype(float)
    for _ in range(rounds):
        share = np.stack([(1 - p) * count, p * count])
        chance = np.einsum("cn,nlv->clv", share, cast) + 1.0
        chance /= chance.sum(-1, keepdims=True)
        prior = (share.sum(1) + 1) / (count.sum() + 2)
        fit = np.log(prior)[:, None] + np.einsum("clv,nlv->cn", np.log(chance), cast)
        p = 1 / (1 + np.exp(np.clip(fit[0] - fit[1], -30, 30)))
    return chance, p


def fit_classifier(x: np.ndarray, p: np.ndarray, penalty: float = 1.0) -> np.ndarray:
    """Logistic weights for soft labels, by Newton steps."""
    w = np.zeros(x.shape[1])
    for _ in range(25):
        q = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w = w - np.linalg.solve(x.T @ (x * (q * (1 - q))[:, None]) + penalty * np.eye(len(w)), x.T @ (q - p) + penalty * w)
    return w


def learn(docs: DataFrame, sample_spans: int = 20000, text_col: str = "text") -> SpanModel | None:
    """Labeler reliabilities from all candidates, and a classifier from at most ``sample_spans`` of them; None if there are none."""

    def spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(votes, x) for t in batch.column(0) for text in [t.as_py()] for _, votes, x in candidates(text, base_spans(text))]
            yield pa.RecordBatch.from_arrays([pa.array([v for v, _ in found], pa.list_(pa.int32())),
                                              pa.array([list(map(float, x)) for _, x in found], pa.list_(pa.float64()))], ["votes", "x"])

    texts = docs.select(F.col(text_col).alias("text")).where("text IS NOT NULL")
    table, _ = write_scratch(texts.mapInArrow(spans, "votes array<int>, x array<double>"), "spans")
    patterns = table.groupBy("votes").count().collect()  # at most 3 ** 7
    if not patterns:
        return None
    chance, p = reliabilities(np.array([r.votes for r in patterns]), np.array([r["count"] for r in patterns]))
    soft = {tuple(r.votes): v for r, v in zip(patterns, p)}
    sample = table.orderBy(F.xxhash64("x"), "x").limit(sample_spans).collect()
    return SpanModel(chance, fit_classifier(np.array([r.x for r in sample]), np.array([soft[tuple(r.votes)] for r in sample])))


def all_spans(text: str, model: SpanModel | None) -> tuple[list[Span], list[Span]]:
    """The base spans, and the further ones that the classifier takes for personal data."""
    base = base_spans(text)
    more = [span for span, _, x in candidates(text, base) if np.dot(x, model.weights) > 0] if model else []
    return base, sorted(more, key=lambda s: (KINDS.index(s[0]), s[1]))


_SPANS = "array<struct<kind: string, start: int, end: int>>"


def find(docs: DataFrame, model: SpanModel | None, text_col: str = "text") -> DataFrame:
    """``docs`` with ``base`` and ``learned``: arrays of kind, start and exclusive end in code points.

    Columns of those names are replaced.  A null text is an empty one.
    """
    from pyspark.sql.pandas.functions import arrow_udf

    shared = docs.sparkSession.sparkContext.broadcast(model)
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    @arrow_udf(f"struct<base: {_SPANS}, learned: {_SPANS}>")
    def found(texts: pa.Array) -> pa.Array:
        both = [all_spans(t.as_py() or "", shared.value) for t in texts]
        return pa.StructArray.from_arrays([pa.array([[dict(zip(("kind", "start", "end"), s)) for s in x[i]] for x in both], kind)
                                           for i in (0, 1)], ["base", "learned"])

    return docs.withColumn("_found", found(F.col(text_col))).withColumns(
        {"base": F.col("_found.base"), "learned": F.col("_found.learned")}).drop("_found")


def redacted(text: str, spans: list[Span]) -> str:
    """The text with each stretch of spans replaced by the kind of its first, in brackets."""
    merged: list[list] = []
    for kind, a, b in sorted(spans, key=lambda s: (s[1], -s[2])):
        if merged and a < merged[-1][2]:
            merged[-1][2] = max(merged[-1][2], b)
        else:
            merged.append([kind, a, b])
    cuts = [("", 0, 0), *merged, ("", len(text), len(text))]
    return "".join(text[x[2]:y[1]] + (f"[{y[0]}]" if y[0] else "") for x, y in pairwise(cuts))


def redact(docs: DataFrame, model: SpanModel | None, text_col: str = "text") -> DataFrame:
    """``docs`` with personal data in ``text_col`` replaced; null texts stay null."""
    from pyspark.sql.pandas.functions import arrow_udf

    shared = docs.sparkSession.sparkContext.broadcast(model)

    @arrow_udf("string")
    def clean(texts: pa.Array) -> pa.Array:
        out = []
        for t in texts:
            text = t.as_py()
            base, more = all_spans(text, shared.value) if text else ([], [])
            out.append(redacted(text, base + more) if base or more else text)
        return pa.array(out, pa.string())

    return docs.withColumn(text_col, clean(F.col(text_col)))
