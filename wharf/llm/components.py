"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wharf.session import new_work_dir


def components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (``a``, ``b``: bigint) with a label its component shares.

    Returns ``node``, ``label``. Each round hooks every node to the neighbour with
    the smallest hash, if that is below its own, and contracts the graph, so the
    edges left shrink until none remain. The hash changes with the round, so that
    even a long chain shrinks by a share in each. Rounds are written as tables, which cuts the lineage and survives
    lost executors. Self-loops, repeated edges and edges with a null end are
    harmless; nodes without a neighbour are left out.
    """
    work = new_work_dir(spark, "components")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{work}/{name}")
        return spark.read.parquet(f"{work}/{name}")

    left = stored(edges.where("a <> b").select("a", "b").distinct(), "edges-0")
    labels = None
    turn = 0
    while not left.isEmpty():
        turn += 1
        both = left.select("a", "b").union(left.select(F.col("b").alias("a"), F.col("a").alias("b")))
        rank = lambda node: F.struct(F.xxhash64(node, F.lit(turn)).alias("hash"), F.col(node).alias("node"))
        hooks = stored(both.groupBy(F.col("a").alias("node")).agg(F.min(rank("b")).alias("near"))
                       .select("node", F.least(rank("node"), "near")["node"].alias("hook")), f"hooks-{turn}")
        left = stored(
            left.join(hooks.select(F.col("node").alias("a"), F.col("hook").alias("ha")), "a")
            .join(hooks.select(F.col("node").alias("b"), F.col("hook").alias("hb")), "b")
            .where("ha <> hb")
            .select(F.least("ha", "hb").alias("a"), F.greatest("ha", "hb").alias("b")).distinct(), f"edges-{turn}")
        if labels is None:
            labels = hooks.select("node", F.col("hook").alias("label"))
        else:
            moved = hooks.select(F.col("node").alias("label"), "hook")
            labels = stored(labels.join(moved, "label", "left")
                            .select("node", F.coalesce("hook", "label").alias("label")), f"labels-{turn}")
    if labels is None:
        return left.select(F.col("a").alias("node"), F.col("b").alias("label"))
    return labels
