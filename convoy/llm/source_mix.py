"""Mixing sources to target weights by Sainte-Laguë apportionment.

The mix is dealt in equal blocks of words.  Sources compete for blocks with
their targets, then the shards of a source with their sizes; the highest
quotients ``votes / (2 * won + 1)`` win.  A shard fills its quota from its
documents in a seeded order.  DataFrame functions only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from convoy.session import write_scratch

WORD = r"[^\x20\x09-\x0D]+"


def apportioned(claims: DataFrame, group: Sequence[str], name: str, votes: str, seats: str) -> DataFrame:
    """``claims`` with ``won``: how many of the group's ``seats`` each claim gets by highest quotients.

    Every claim is within ``n / 2 + 1`` seats of its exact share, n being the
    claims of the group, so only quotients in that reach are compared: about
    three rows a claim, however many seats there are.  Equal quotients go to
    the smaller name.  Claims without votes win nothing.
    """
    whole = Window.partitionBy(*group)
    share = F.col(seats) * F.col(votes) / F.col("_votes")
    reach = share * F.col("_claims") / (2 * F.col(seats)) + 0.5
    sure = F.when(F.col("_votes") * F.col(seats) > 0, F.greatest(F.lit(0), F.floor(share - reach))).otherwise(0)
    rows = claims.withColumns({"_votes": F.sum(votes).over(whole), "_claims": F.count("*").over(whole)}).withColumn(
        "_sure", sure.cast("long")).withColumn("_open", F.col(seats) - F.sum("_sure").over(whole))
    last = F.when(F.col("_votes") * F.col(seats) > 0, F.ceil(share + reach)).otherwise(0).cast("long")
    tried = rows.withColumn("_k", F.explode(F.sequence(F.col("_sure"), last)))
    best = Window.partitionBy(*group).orderBy(F.desc("_quotient"), F.asc_nulls_last(name), "_k")
    extra = tried.withColumn("_quotient", F.col(votes) / (2 * F.col("_k") + 1)).withColumn("_place", F.row_number().over(best))
    taken = F.sum(((F.col("_place") <= F.col("_open")) & (F.col(votes) > 0)).cast("long"))
    return extra.groupBy(*claims.columns).agg((F.first("_sure") + taken).alias("won"))


def source_targets(sources: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """``sources`` (``source``, ``source_size``, ...) with ``target`` words.

    Weights repeat over the sources by code point, null last.  Together the
    targets are ``share`` times all sizes; none is above ``most`` times its
    source's size, and what that cuts off goes to the others by weight.
    """
    rank = F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(F.asc_nulls_last("source"))) - 1
    weighed = sources.withColumn("_weight", F.element_at(F.array(*map(F.lit, map(float, weights))), rank % len(weights) + 1))
    # With the sources in order of limit per weight, taking the first k out at their limits leaves the others a level.
    # It rises while the next source is over its limit and falls after that, so the highest one is where nobody is.
    cap = most * F.col("source_size")
    order = Window.partitionBy(F.lit(0)).orderBy(cap / F.col("_weight"), F.asc_nulls_last("source"))
    before, rest = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    total = share * F.sum("source_size").over(Window.partitionBy(F.lit(0)))
    level = (total - F.coalesce(F.sum(cap).over(before), F.lit(0.0))) / F.sum("_weight").over(rest)
    return weighed.withColumn("_level", level).withColumn("target", F.least(
        cap, F.max("_level").over(Window.partitionBy(F.lit(0))) * F.col("_weight"))).drop("_level", "_weight")


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: int = 2,
                block_words: int = 64, shard_docs: int = 4096, seed: int = 17, id_col: str = "doc_id",
                text_col: str = "text", source_col: str = "source", also: Sequence[str] = ()) -> DataFrame:
    """One row per document: id, ``size`` (words), ``source_size``, ``target``, ``taken`` and the columns in ``also``.

    ``taken`` is how many words the mix reads from the document, repeats
    counted: at most ``most`` times its size, possibly part of it.  A source's
    taken words come within a block a shard of its target.  The same rows and
    seed give the same result, however they are partitioned.

    A null text has no words; null sources form one source.  Repeated rows
    each count; further columns don't matter; an empty table gives none.
    Sources are taken to be few enough for one row each in a single task.
    """
    size = F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long")
    sized, _ = write_scratch(docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), size.alias("size"), *also)
                             .withColumn("draw", F.xxhash64(F.lit(seed), F.col("id").cast("string"))), "sizes")
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("docs"))
    shards = F.ceil(F.col("docs") / shard_docs).cast("long")
    quota = source_targets(sources, weights, share, most).withColumn("_all", F.lit(0)).withColumn(
        "_blocks", F.round(F.sum("target").over(Window.partitionBy(F.lit(0))) / block_words).cast("long"))
    quota = apportioned(quota, ["_all"], "source", "target", "_blocks").select(
        "source", "source_size", "target", shards.alias("shards"), F.col("won").alias("source_blocks"))
    quota, _ = write_scratch(quota, "source-quotas")

    def same(a: Column, b: Column) -> Column:
        return a.eqNullSafe(b)

    # One row for each source: small enough to be sent to every task when the optimiser's size check says so.
    named = quota.withColumnRenamed("source", "_source")
    placed = sized.join(named, same(sized["source"], named["_source"])).drop("_source").withColumn(
        "shard", F.pmod(F.col("draw"), F.col("shards")))
    cells = placed.groupBy("source", "shard").agg(F.sum("size").alias("shard_size"), F.first("source_blocks").alias("source_blocks"))
    cells = apportioned(cells, ["source"], "shard", "shard_size", "source_blocks").select(
        F.col("source").alias("_source"), F.col("shard").alias("_shard"), "shard_size", (F.col("won") * block_words).alias("words"))
    ahead = Window.partitionBy("source", "shard").orderBy("draw", "id", "size", *also).rowsBetween(Window.unboundedPreceding, -1)
    filled = placed.withColumn("before", F.coalesce(F.sum("size").over(ahead), F.lit(0))).join(
        cells, same(F.col("source"), F.col("_source")) & (F.col("shard") == F.col("_shard")))
    copies = F.when(F.col("shard_size") > 0, F.expr("words div shard_size")).otherwise(0)
    part = F.greatest(F.lit(0), F.least("size", F.col("words") - copies * F.col("shard_size") - F.col("before")))
    return filled.select(F.col("id").alias(id_col), "size", "source_size", "target",
                         F.least(copies * F.col("size") + part, most * F.col("size")).cast("long").alias("taken"), *also)
