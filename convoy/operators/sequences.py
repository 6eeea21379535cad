"""Frequent patterns in sequences, grown one item at a time."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from convoy.session import remove_scratch, write_scratch


def _without_repeats(items: Column) -> Column:
    """An array without items equal to the one before."""
    return F.filter(items, lambda x, i: (i == 0) | (x != F.get(items, i - 1)))


def frequent_sequences(sequences: DataFrame, items: str, owner: str, least: int) -> DataFrame:
    """Every pattern of two or more items that at least ``least`` rows contain.

    A row contains a pattern if its array ``items`` has the pattern's items in
    that order, with or without others between.  No item follows itself in a
    pattern.  Returns ``pattern`` (array), ``sequences`` (rows that contain it)
    and ``owners`` (distinct values of ``owner`` among them).

    Each round keeps, for every frequent pattern and row, what follows the
    pattern's earliest occurrence, and extends it by each item found there.
    A pattern's beginning is at least as frequent as the pattern, so nothing is
    missed.  Rounds end with the longest frequent pattern.
    """
    spark = sequences.sparkSession
    # A row that ends with the pattern can't extend it, but counts.
    rests = sequences.select(F.lit(None).cast(sequences.schema[items].dataType).alias("pattern"), F.col(owner).alias("owner"),
                             _without_repeats(F.col(items)).alias("rest"))
    found, path = [], None
    while True:
        item = F.explode(F.array_distinct("rest")).alias("item")
        grown = rests.select("pattern", "owner", "rest", item)
        if path:
            grown = grown.where(F.col("item") != F.element_at("pattern", -1))
        grown = grown.select(
            F.concat(F.coalesce("pattern", F.array().cast(sequences.schema[items].dataType)), F.array("item")).alias("pattern"), "owner",
            F.slice("rest", F.array_position("rest", F.col("item")).cast("int") + 1, F.size("rest")).alias("rest"))
        grown, new = write_scratch(grown, "sequence-rests")
        if path:
            remove_scratch(spark, path)
        path = new
        # Rows of one owner are counted first, so a common pattern doesn't gather in one task.
        counted, _ = write_scratch(grown.groupBy("pattern", "owner").agg(F.count("*").alias("n")).groupBy("pattern").agg(
            F.sum("n").alias("sequences"), F.count("*").alias("owners")).where(F.col("sequences") >= least), "sequence-counts")
        found.append(counted)
        if counted.isEmpty():
            break
        rests = grown.where(F.size("rest") > 0).join(counted.select("pattern"), "pattern", "left_semi")
    return reduce(DataFrame.unionByName, found).where(F.size("pattern") > 1)
