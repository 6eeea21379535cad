"""Graph walks on DataFrames: tag-tree ancestry and connected components.

Both are iterative joins.  Each round's result is written to the shared
checkpoint folder, which cuts the lineage (so a lost executor only recomputes
one round) and keeps plans small.  The loops stop on their own: both need
about as many rounds as the log of the longest path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from convoy.session import ensure_checkpoint_dir, remove_scratch, write_scratch

OK, MISSING_PARENT, CYCLE = "ok", "missing_parent", "cycle"


def walk_to_roots(tags: DataFrame) -> DataFrame:
    """Every tag's walk up its ``parentTagId`` chain.

    Returns ``tagId``, ``status`` (``ok``, ``missing_parent`` or ``cycle``),
    ``root_id`` (for ``ok``) and ``path``: the ids visited from the tag upward
    (the tag first).  For ``ok`` the path ends at the root; otherwise it ends
    where the walk stopped.  Each round a tag jumps to the end of the walk of
    the tag it points at, so the walked length doubles per round.
    """
    spark = tags.sparkSession
    ensure_checkpoint_dir(spark)
    state = tags.select(F.col("id").alias("tagId"), F.col("parentTagId").alias("cur")).select(
        "tagId", "cur", F.array("tagId").alias("path"),
        F.when(F.col("cur").isNull(), F.lit(OK)).alias("status"),
        F.when(F.col("cur").isNull(), F.col("tagId")).alias("root_id"),
    ).checkpoint()
    while True:
        active = state.where(F.col("status").isNull())
        if active.isEmpty():
            return state.drop("cur")
        b = state.select(F.col("tagId").alias("b_id"), F.col("cur").alias("b_cur"),
                         F.col("path").alias("b_path"), F.col("status").alias("b_status"),
                         F.col("root_id").alias("b_root"))
        step = active.join(b, active["cur"] == b["b_id"], "left")
        joined_path = F.concat("path", "b_path")
        repeats = F.size(F.array_distinct(joined_path)) < F.size(joined_path)
        status = (F.when(F.col("b_id").isNull(), F.lit(MISSING_PARENT))
                  .when(repeats, F.lit(CYCLE))
                  .otherwise(F.col("b_status")))
        moved = step.select(
            "tagId", F.col("b_cur").alias("cur"),
            F.when(F.col("b_id").isNull(), F.col("path")).otherwise(joined_path).alias("path"),
            status.alias("status"),
            F.when(status == F.lit(OK), F.col("b_root")).alias("root_id"))
        state = state.where(F.col("status").isNotNull()).unionByName(moved).checkpoint()


def components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """Connected components of an undirected graph given as ``(left, right)`` edges.

    Returns one row per node that has an edge: ``node`` and ``component``, the
    smallest node of its component.  Both columns must share one orderable
    type; edges with a NULL end are left out and loops keep their node.

    Each round links every node's larger neighbours, then its smaller ones, to
    the smallest node it knows.  Long chains fold up in about log(length)
    rounds, and the edge list never grows, whatever the size of a hub.
    """
    spark = edges.sparkSession
    given = edges.select(F.col(left).alias("u"), F.col(right).alias("v")).where("u IS NOT NULL AND v IS NOT NULL")
    links, path = write_scratch(given.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct(),
                                "components")
    loops, first = links.where("u = v").select("u", "v"), path
    links = links.where("u != v")
    while True:
        # A node's larger neighbours move to the smallest it knows, then its smaller ones do.
        above = links.groupBy(F.col("u").alias("v")).agg(F.min("v").alias("low"))
        large = links.join(above, "v", "left").select("u", F.coalesce("low", "v").alias("v"))
        lowest = large.groupBy("u").agg(F.min("v").alias("low"))
        small = large.join(lowest, "u").select(F.explode(F.array(
            F.struct(F.col("u"), F.col("low").alias("v")), F.struct(F.col("v").alias("u"), F.col("low").alias("v"))))
            .alias("e")).select("e.*").where("u != v").distinct()
        links, new = write_scratch(small, "components")
        if path != first:
            remove_scratch(spark, path)
        path = new
        ends = links.select(F.explode(F.array(F.struct(F.col("u").alias("n"), F.lit(1).alias("up")),
                                              F.struct(F.col("v").alias("n"), F.lit(0).alias("up")))).alias("e"))
        ups = F.sum("e.up")
        if ends.groupBy("e.n").agg(ups.alias("up"), F.count("*").alias("all")).where("up > 1 OR up = 1 AND all > 1").isEmpty():
            break  # every node points straight at its component's smallest
    roots = links.select(F.col("v").alias("u"), "v").unionByName(loops).distinct()
    lone = roots.join(links.select("u"), "u", "left_anti")
    return links.unionByName(lone).select(F.col("u").alias("node"), F.col("v").alias("component"))
