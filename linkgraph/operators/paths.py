"""All shortest directed paths between two titles.

A forward breadth-first search carries a distinct frontier (anti-joined against the
visited set) one level per job until the end title is reached or the length limit
passes. A backward search from the end over the same number of levels marks the
vertices that lie on some shortest path, and paths are then listed level by level
through those vertices only, so no partial path that cannot finish is ever built.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkgraph.graph import Graph, existing_edges
from linkgraph.session import checkpoint, checkpoint_dir

DEFAULT_LIMIT = 4


CHECKPOINT_EVERY = 4


def _keep(df: DataFrame, level: int, cached: list) -> DataFrame:
    """Persist a level's table, checkpointing every few levels to bound the lineage.

    Persisted tables are collected in ``cached`` and released by the caller at the
    end: uncaching one would make Spark rebuild every cache built on top of it.
    """
    if level % CHECKPOINT_EVERY == 0:
        return checkpoint(df)
    kept = df.persist()
    cached.append(kept)
    return kept


def _bfs_levels(spark: SparkSession, edges: DataFrame, source: str, target: str, limit: int, cached: list):
    """Vertices by distance from ``source``, level by level, until ``target`` is found.

    Returns ``(levels, distance)``: per-level frontiers (level 0 is the source) and
    the distance of ``target`` (None if not reached within ``limit``). One action per
    level both materialises the frontier and tells whether to go on.
    """
    frontier = spark.createDataFrame([(source,)], "id string")
    visited = frontier
    levels = [frontier]
    found = None
    for d in range(1, limit + 1):
        f = frontier.withColumnRenamed("id", "src")
        nxt = _keep(
            edges.join(f, "src").select(F.col("dst").alias("id")).distinct().join(visited, "id", "left_anti"),
            d,
            cached,
        )
        seen = nxt.agg(F.count("*").alias("n"), F.count_if(F.col("id") == F.lit(target)).alias("hit")).first()
        levels.append(nxt)
        if seen["hit"]:
            found = d
            break
        if seen["n"] == 0:
            break
        visited = _keep(visited.unionByName(nxt), d, cached)
        frontier = nxt
    return levels, found


def shortest_paths(spark: SparkSession, g: Graph, start: str, end: str, limit: int = DEFAULT_LIMIT) -> DataFrame:
    """``length, vertices``: every shortest path from ``start`` to ``end`` through vertex ids.

    No rows when either end is not a vertex or no path of at most ``limit`` edges
    exists; one row of length 0 when ``start == end``.
    """
    checkpoint_dir(spark)
    schema = "length int, vertices array<string>"
    ids = g.vertices.select("id")
    present = ids.filter(F.col("id").isin(start, end)).distinct().count()
    if present < (1 if start == end else 2):
        return spark.createDataFrame([], schema)
    if start == end:
        return spark.createDataFrame([(0, [start])], schema)
    edges = existing_edges(ids, g.edges.select("src", "dst")).select("src", "dst").persist()
    cached = [edges]
    fwd, dist = _bfs_levels(spark, edges, start, end, limit, cached)
    if dist is None:
        for c in reversed(cached):
            c.unpersist()
        return spark.createDataFrame([], schema)
    reverse = edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    back, _ = _bfs_levels(spark, reverse, end, start, dist, cached)
    # On-path vertices at forward level k: reached at distance k and at distance dist-k from the end.
    on_path = [fwd[k].join(back[dist - k], "id", "left_semi") for k in range(dist + 1)]
    paths = on_path[0].select(F.array("id").alias("vertices"), F.col("id").alias("last"))
    for k in range(1, dist + 1):
        step = edges.join(on_path[k].select(F.col("id").alias("dst")), "dst", "left_semi")
        paths = paths.join(step, paths.last == step.src).select(
            F.concat("vertices", F.array("dst")).alias("vertices"), F.col("dst").alias("last")
        )
        if k % CHECKPOINT_EVERY == 0:
            paths = checkpoint(paths)
    out = checkpoint(paths.select(F.lit(dist).cast("int").alias("length"), "vertices"))
    for c in reversed(cached):
        c.unpersist()
    return out
