"""Unweighted PageRank on the ranked subgraph, with its transition weights.

Ranked vertices are articles (namespace ``'0'``, not a redirect) that have a topic;
ranked edges join two ranked vertices. Each iteration joins the rank table to the
weighted edges (hash-partitioned by ``src`` once and checkpointed, so the edges are
not shuffled again) and sums contributions per ``dst`` with map-side partial
aggregation, so a hub target never gathers its in-links in one task. Ranks are
checkpointed every few iterations, which bounds the plan and the work redone after
a lost executor.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkgraph.graph import existing_edges
from linkgraph.session import checkpoint, checkpoint_dir, growing, step_partitions

DEFAULT_ITERATIONS = 10
DEFAULT_RESET = 0.15


def rankable(vertices: DataFrame) -> Column:
    """Predicate of a ranked vertex: namespace exactly ``'0'``, no redirect, a topic."""
    return (F.col("namespace") == "0") & F.col("redirect_title").isNull() & F.col("category").isNotNull()


def ranked_vertices(vertices: DataFrame) -> DataFrame:
    return vertices.filter(rankable(vertices)).select("id")


def transition_weights(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """``src, dst, weight``: ranked edges, weight = 1 / ranked out-degree of ``src``."""
    ranked = ranked_vertices(vertices)
    er = existing_edges(ranked, edges.select("src", "dst")).distinct()
    outdeg = er.groupBy("src").agg(F.count("*").alias("outdeg"))
    return er.join(growing(outdeg), "src").select("src", "dst", (F.lit(1.0) / F.col("outdeg")).alias("weight"))


# Iterations between reliable checkpoints of the rank table.
CHECKPOINT_EVERY = 3


def pagerank(
    spark: SparkSession,
    vertices: DataFrame,
    edges: DataFrame,
    iterations: int = DEFAULT_ITERATIONS,
    reset: float = DEFAULT_RESET,
) -> DataFrame:
    """``id, pagerank`` of every ranked vertex.

    Ranks start at 1; each iteration sets ``r(v) = reset + (1 - reset) * sum(r(u) / outdeg(u))``
    over ranked edges ``u -> v`` (rank reaching a sink is not passed on); finally all
    ranks are scaled by one factor so that they sum to the number of ranked vertices.

    Each iteration is one join and one aggregation: contributions are stacked with a
    zero row per ranked vertex and summed per id (partial aggregation first, so a hub
    never gathers its in-links unreduced).
    """
    checkpoint_dir(spark)
    ranked = checkpoint(ranked_vertices(vertices), merge=True)
    n = ranked.count()
    if n == 0:
        return ranked.select("id", F.lit(None).cast("double").alias("pagerank"))
    weights = checkpoint(transition_weights(vertices, edges).select("src", "dst", "weight").repartition(step_partitions(spark), "src"))
    zeros = ranked.select("id", F.lit(0.0).alias("c"))
    ranks = ranked.select("id", F.lit(1.0).alias("pagerank"))
    for i in range(1, iterations + 1):
        r = ranks.withColumnRenamed("id", "src")
        contrib = weights.join(growing(r), "src").select(F.col("dst").alias("id"), (F.col("weight") * F.col("pagerank")).alias("c"))
        summed = contrib.unionByName(zeros).groupBy("id").agg(F.sum("c").alias("s"))
        ranks = summed.select("id", (F.lit(reset) + F.lit(1.0 - reset) * F.col("s")).alias("pagerank"))
        if i % CHECKPOINT_EVERY == 0 or i == iterations:
            ranks = checkpoint(ranks, merge=True)
    total = ranks.agg(F.sum("pagerank")).first()[0]
    return ranks.select("id", (F.col("pagerank") * F.lit(n / total)).alias("pagerank"))


def pagerank_cte_parts(iterations: int = DEFAULT_ITERATIONS, reset: float = DEFAULT_RESET) -> list[str]:
    """Reference SQL pieces after ``V`` and ``E`` (distinct pairs): ranked subgraph, unrolled rounds, ``PR``."""
    parts = [
        "R AS (SELECT id FROM V WHERE namespace = '0' AND redirect_title IS NULL AND category IS NOT NULL)",
        "RE AS (SELECT src, dst FROM E WHERE src IN (SELECT id FROM R) AND dst IN (SELECT id FROM R))",
        "OD AS (SELECT src, COUNT(*) AS d FROM RE GROUP BY src)",
        "W AS (SELECT RE.src, RE.dst, 1.0::DOUBLE / OD.d AS weight FROM RE JOIN OD ON RE.src = OD.src)",
        "P0 AS (SELECT id, 1.0::DOUBLE AS r FROM R)",
    ]
    for i in range(1, iterations + 1):
        parts.append(
            f"P{i} AS (SELECT R.id, {reset}::DOUBLE + {1 - reset}::DOUBLE * COALESCE(SUM(P.r * W.weight), 0) AS r "
            f"FROM R LEFT JOIN W ON W.dst = R.id LEFT JOIN P{i - 1} P ON P.id = W.src GROUP BY R.id)"
        )
    last = f"P{iterations}"
    parts.append(
        f"PR AS (SELECT id, r * (SELECT COUNT(*) FROM {last}) / (SELECT SUM(r) FROM {last}) AS pagerank FROM {last})"
    )
    return parts


def _pagerank_cte(iterations: int = DEFAULT_ITERATIONS, reset: float = DEFAULT_RESET) -> str:
    """Reference SQL: the ranked subgraph and ``iterations`` unrolled rounds, then scaling."""
    head = [
        "V AS (SELECT DISTINCT * FROM graph_vertices WHERE id IS NOT NULL)",
        "E AS (SELECT DISTINCT src, dst FROM graph_edges WHERE src IS NOT NULL)",
    ]
    return "WITH " + ",\n".join(head + pagerank_cte_parts(iterations, reset))


PAGERANK_SQL = _pagerank_cte() + "\nSELECT id, pagerank FROM PR"
PAGERANK_MEAN_SQL = _pagerank_cte() + "\nSELECT AVG(pagerank) AS mean FROM PR"
TOP_PAGERANK_SQL = _pagerank_cte() + """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY ROUND(pagerank, 6) DESC, id) AS INTEGER) AS rank, id, pagerank
FROM PR ORDER BY ROUND(pagerank, 6) DESC, id LIMIT 5"""
TOP_PAGERANK_BY_CATEGORY_SQL = _pagerank_cte() + """
SELECT category, rank, id, pagerank, clickstream FROM (
  SELECT V.category, CAST(ROW_NUMBER() OVER (PARTITION BY V.category ORDER BY ROUND(PR.pagerank, 6) DESC, PR.id) AS INTEGER)
    AS rank, PR.id, PR.pagerank, V.clickstream FROM PR JOIN V ON PR.id = V.id) WHERE rank <= 3"""
TRANSITION_WEIGHTS_SQL = _pagerank_cte() + "\nSELECT src, dst, weight FROM W"
