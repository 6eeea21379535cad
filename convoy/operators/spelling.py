"""Texts that differ by few edits, found without comparing every two of them.

Two texts within k edits share one of k + 1 parts: cut the shorter one into
that many, and some part occurs unchanged in the longer one, at most k places
away.  So texts meet by an equi-join on parts, and only those pairs are
compared in full.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _part(text: Column, length: Column, part: Column, parts: int, shift: Column | None = None) -> Column:
    """The part of a text that lies where ``part`` of a text of ``length`` characters lies, moved by ``shift``."""
    first = F.floor(part * length / parts)
    end = F.floor((part + 1) * length / parts)
    start = first if shift is None else first + shift
    return F.when((start >= 0) & (start + end - first <= F.length(text)), F.substring(text, (start + 1).cast("int"), (end - first).cast("int")))


def pairs_within(texts: DataFrame, text: str, edits: int, *same: str) -> DataFrame:
    """Pairs of different texts at most ``edits`` insertions, deletions and replacements apart, as (a, b, distance), a < b.

    ``texts`` holds distinct texts without nulls; columns ``same`` must be equal.
    """
    parts = edits + 1
    each = F.explode(F.sequence(F.lit(0), F.lit(edits)))
    t = texts.select(F.col(text).alias("t"), *same)
    n = F.length("t")
    short = t.select("*", each.alias("part")).select(
        F.col("t").alias("short"), *same, "part", n.alias("length"), _part(F.col("t"), n, F.col("part"), parts).alias("held"))
    long = t.select("*", F.explode(F.sequence(F.greatest(n - edits, F.lit(0)), n)).alias("length")).select("*", each.alias("part")).select(
        "*", F.explode(F.sequence(F.lit(-edits), F.lit(edits))).alias("shift")).select(
        F.col("t").alias("long"), *same, "part", "length", _part(F.col("t"), F.col("length"), F.col("part"), parts, F.col("shift")).alias("held")).distinct()
    met = short.join(long, [*same, "part", "length", "held"]).where("short != long")
    pairs = met.select(F.least("short", "long").alias("a"), F.greatest("short", "long").alias("b")).distinct()
    return pairs.withColumn("distance", F.levenshtein("a", "b", edits)).where("distance >= 0")
