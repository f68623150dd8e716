"""Weakly connected components by large-star / small-star rounds.

Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014): each
round is two ``groupBy(min)`` + join steps over an undirected edge set, converging
in a logarithmic number of rounds, independent of the graph's diameter. Every round's
edges are checkpointed to the session's reliable checkpoint folder (evaluated once,
cached while written), so plans stay short and a lost executor recomputes at most
one round.

Titles are numbered first, so that the rounds shuffle and compare numbers. Components are
labelled by their smallest vertex id, of texts in code-point order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from linkgraph.graph import existing_edges
from linkgraph.operators.numbers import numbered
from linkgraph.session import checkpoint, checkpoint_dir, growing

DEFAULT_MAX_ROUNDS = 64


def _undirected(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Distinct pairs ``(u, v)`` with ``u < v`` between existing vertices; self-loops dropped."""
    e = existing_edges(vertices.select("id"), edges.select("src", "dst"))
    return (
        e.filter(F.col("src") != F.col("dst"))
        .select(F.least("src", "dst").alias("u"), F.greatest("src", "dst").alias("v"))
        .distinct()
    )


def _large_star(e: DataFrame) -> DataFrame:
    """Link every neighbour larger than a node to the smallest member of its neighbourhood."""
    both = e.select(F.col("u").alias("x"), F.col("v").alias("y")).unionByName(
        e.select(F.col("v").alias("x"), F.col("u").alias("y"))
    )
    m = both.groupBy("x").agg(F.min("y").alias("my")).select("x", F.least("x", "my").alias("m"))
    larger = both.filter(F.col("y") > F.col("x"))
    return larger.join(growing(m), "x").select(F.col("m").alias("u"), F.col("y").alias("v")).distinct()


def _small_star(e: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them."""
    m = e.groupBy("v").agg(F.min("u").alias("m"))
    moved = e.join(growing(m), "v").filter(F.col("u") != F.col("m")).select(F.col("m").alias("u"), F.col("u").alias("v"))
    centre = m.select(F.col("m").alias("u"), F.col("v"))
    return moved.unionByName(centre).distinct()


def _is_star_forest(e: DataFrame) -> bool:
    """True when every node has at most one smaller neighbour and no centre is a leaf."""
    two_parents = e.groupBy("v").count().filter(F.col("count") > 1).select(F.lit(1).alias("bad"))
    chained = e.join(growing(e.select(F.col("v").alias("u")).distinct()), "u", "left_semi").select(F.lit(1).alias("bad"))
    return two_parents.unionByName(chained).limit(1).count() == 0


def _star_forest(e: DataFrame, max_rounds: int) -> DataFrame:
    """``id, component`` of every node of the pairs ``u < v`` that isn't the smallest of its component."""
    for _ in range(max_rounds):
        e = checkpoint(_small_star(_large_star(e)), merge=True)
        if _is_star_forest(e):
            return e.select(F.col("v").alias("id"), F.col("u").alias("component"))
    raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")


def connected_components(
    spark: SparkSession,
    vertices: DataFrame,
    edges: DataFrame,
    max_rounds: int = DEFAULT_MAX_ROUNDS,
) -> DataFrame:
    """``id, component`` for every distinct vertex id.

    Direction is ignored and edges with an end that is not a vertex are ignored; a
    vertex without edges is its own component. Raises if ``max_rounds`` is reached.
    """
    checkpoint_dir(spark)
    if not isinstance(vertices.schema["id"].dataType, StringType):
        parent = _star_forest(checkpoint(_undirected(vertices, edges), merge=True), max_rounds)
        ids = vertices.select("id").distinct()
        return ids.join(growing(parent), "id", "left").select("id", F.coalesce("component", "id").alias("component"))
    ids, links = numbered(vertices, edges)
    parent = _star_forest(links.select(F.least("src", "dst").alias("u"), F.greatest("src", "dst").alias("v")), max_rounds)
    grouped = ids.join(growing(parent.withColumnRenamed("id", "n")), "n", "left")
    grouped = checkpoint(grouped.select("id", F.coalesce("component", "n").alias("group")), merge=True)
    names = grouped.groupBy("group").agg(F.min("id").alias("component"))
    return grouped.join(growing(names), "group").select("id", "component")


# Reference SQL: every vertex reaches its component through the undirected closure.
COMPONENTS_CTE = """WITH RECURSIVE
V AS (SELECT DISTINCT * FROM graph_vertices WHERE id IS NOT NULL),
E AS (SELECT DISTINCT src, dst FROM graph_edges WHERE src IS NOT NULL),
L AS (SELECT src, dst FROM E WHERE src <> dst AND src IN (SELECT id FROM V) AND dst IN (SELECT id FROM V)),
U AS (SELECT src AS a, dst AS b FROM L UNION SELECT dst AS a, src AS b FROM L),
REACH(id, reach) AS (SELECT id, id FROM V UNION SELECT REACH.id, U.b FROM REACH JOIN U ON REACH.reach = U.a),
CC AS (SELECT id, MIN(reach) AS component FROM REACH GROUP BY id)"""

CONNECTED_COMPONENTS_SQL = COMPONENTS_CTE + "\nSELECT id, component FROM CC"
COMPONENT_COUNT_SQL = COMPONENTS_CTE + "\nSELECT COUNT(DISTINCT component) AS components FROM CC"
COMPONENT_SIZE_DISTRIBUTION_SQL = COMPONENTS_CTE + """
SELECT size, COUNT(*) AS components FROM (SELECT component, COUNT(*) AS size FROM CC GROUP BY component) GROUP BY size"""
TOP_COMPONENTS_SQL = COMPONENTS_CTE + """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY size DESC, component) AS INTEGER) AS rank, component, size
FROM (SELECT component, COUNT(*) AS size FROM CC GROUP BY component) ORDER BY size DESC, component LIMIT 5"""
