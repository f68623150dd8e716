"""Redirect chains: where every redirect finally leads.

Each redirect is followed one hop per join against the redirect table (title →
target), carrying the titles seen so far, until the chain reaches a title that is not a
redirect or returns to a title it has seen. Chains that have ended leave the join.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkgraph.graph import Graph
from linkgraph.session import checkpoint, checkpoint_dir


def redirect_chains(spark: SparkSession, g: Graph) -> DataFrame:
    """``id, final_title, hops, status`` for every redirect vertex.

    ``status`` is ``page`` (the chain ends at an existing non-redirect vertex),
    ``missing`` (it ends at a title with no vertex) or ``loop`` (it comes back to a
    title already on the chain). ``final_title`` is the last title reached.
    """
    checkpoint_dir(spark)
    step = g.vertices.filter(F.col("redirect_title").isNotNull()).select(
        F.col("id").alias("cur"), F.col("redirect_title").alias("nxt")
    )
    moving = step.select(F.col("cur").alias("id"), F.col("nxt").alias("cur"), F.array("cur").alias("seen"))
    ended = []
    while True:
        looped = F.array_contains("seen", F.col("cur"))
        state = checkpoint(moving.withColumn("looped", looped).join(step, "cur", "left"))
        on = ~F.col("looped") & F.col("nxt").isNotNull()
        ended.append(state.filter(~on).select("id", "cur", F.size("seen").alias("hops"), "looped"))
        moving = state.filter(on).select("id", F.col("nxt").alias("cur"), F.concat("seen", F.array("cur")).alias("seen"))
        if moving.isEmpty():
            break
    ids = g.vertices.select(F.col("id").alias("cur"), F.lit(True).alias("exists"))
    end = reduce(DataFrame.unionByName, ended).join(ids, "cur", "left")
    status = F.when(F.col("looped"), "loop").when(F.col("exists").isNull(), "missing").otherwise("page")
    return end.select("id", F.col("cur").alias("final_title"), "hops", status.alias("status"))
