"""Page titles as numbers, for algorithms that join the links many times."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkgraph.session import checkpoint, growing


class NumberedGraph(NamedTuple):
    """``id, n`` of every vertex, and the distinct links ``src, dst`` between vertices as numbers, self-loops left out."""

    ids: DataFrame
    links: DataFrame


def numbered(vertices: DataFrame, edges: DataFrame) -> NumberedGraph:
    """Number the distinct ids of ``vertices``; the numbers' order has nothing to do with the titles' or the links'."""
    ids = vertices.select("id").distinct().sortWithinPartitions(F.xxhash64("id"))
    ids = checkpoint(ids.select("id", F.monotonically_increasing_id().alias("n")), merge=True)
    ends = [growing(ids.select(F.col("id").alias(f"{side}_id"), F.col("n").alias(side))) for side in ("src", "dst")]
    links = edges.filter("src != dst").select(F.col("src").alias("src_id"), F.col("dst").alias("dst_id"))
    return NumberedGraph(ids, checkpoint(links.join(ends[0], "src_id").join(ends[1], "dst_id").select("src", "dst").distinct(), merge=True))
