"""The directed property graph: a vertex table and an edge table.

Vertices are identified by page title (``id``); edges refer to titles by ``src`` and
``dst`` and ``dst`` need not be a vertex (links to missing pages are kept).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkgraph.session import growing
from linkgraph.tables import GRAPH_EDGES, GRAPH_VERTICES, read_table

CLICKS = "internal_clickstream"


@dataclass(frozen=True)
class Graph:
    """A pair of DataFrames: ``vertices`` keyed by ``id`` and ``edges`` keyed by ``(src, dst)``."""

    vertices: DataFrame
    edges: DataFrame


def fail_unless(condition: Column, message: Column | str) -> Column:
    """A predicate that is true where ``condition`` holds and fails the job elsewhere.

    Used as a filter, it cannot be pruned away by the optimizer, so the check runs
    whenever the rows are read.
    """
    msg = F.lit(message) if isinstance(message, str) else message
    return F.when(condition, F.lit(True)).otherwise(F.raise_error(msg).cast("boolean"))


def clean_vertices(raw: DataFrame) -> DataFrame:
    """Distinct vertex rows with a non-null id; fails if two differing rows share an id.

    One aggregation keyed by id keeps the smallest and largest full row per id
    (constant memory per key, combined map-side), so repeated rows of one hot id
    never gather in one task.
    """
    if "id" not in raw.columns:
        raise ValueError("vertex table has no id column")
    v = raw.filter(F.col("id").isNotNull())
    others = [c for c in v.columns if c != "id"]
    if not others:
        return v.select("id").distinct()
    row = F.struct(*[F.col(c) for c in others])
    per_id = v.groupBy("id").agg(F.min(row).alias("_lo"), F.max(row).alias("_hi"))
    checked = per_id.filter(
        fail_unless(
            F.col("_lo").eqNullSafe(F.col("_hi")),
            F.concat(F.lit("two differing vertex rows share the id "), F.col("id")),
        )
    )
    return checked.select(*[F.col("id") if c == "id" else F.col(f"_lo.{c}").alias(c) for c in v.columns])


def clean_edges(raw: DataFrame) -> DataFrame:
    """Distinct ``(src, dst)`` pairs with a non-null src; clicks summed per pair.

    A pair's clicks are the sum of its non-null ``internal_clickstream`` values, null
    when it has none. Partial aggregation collapses repeated pairs before the shuffle.
    """
    for c in ("src", "dst"):
        if c not in raw.columns:
            raise ValueError(f"edge table has no {c} column")
    clicks = F.col(CLICKS) if CLICKS in raw.columns else F.lit(None).cast("long")
    return (
        raw.filter(F.col("src").isNotNull())
        .select("src", "dst", clicks.alias(CLICKS))
        .groupBy("src", "dst")
        .agg(F.sum(CLICKS).alias(CLICKS))
    )


def valid_graph(vertices: DataFrame, edges: DataFrame) -> Graph:
    """Drop vertices with a null id and edges with a null src, keeping every other row."""
    if "id" not in vertices.columns:
        raise ValueError("vertex table has no id column")
    for c in ("src", "dst"):
        if c not in edges.columns:
            raise ValueError(f"edge table has no {c} column")
    v = vertices.drop("text") if "text" in vertices.columns else vertices
    e = edges.drop("text") if "text" in edges.columns else edges
    return Graph(v.filter(F.col("id").isNotNull()), e.filter(F.col("src").isNotNull()))


def check_vertex_ids(raw: DataFrame) -> None:
    """Raise if two differing vertex rows share an id (one aggregation over the whole table).

    The lazy guard in :func:`clean_vertices` only sees the ids a query reads after
    predicate pushdown; this check covers the whole table.
    """
    v = raw.filter(F.col("id").isNotNull())
    others = [c for c in v.columns if c != "id"]
    if not others:
        return
    row = F.struct(*[F.col(c) for c in others])
    per_id = v.groupBy("id").agg(F.min(row).alias("_lo"), F.max(row).alias("_hi"))
    bad = per_id.filter(~F.col("_lo").eqNullSafe(F.col("_hi"))).select("id").limit(1).collect()
    if bad:
        raise ValueError(f"two differing vertex rows share the id {bad[0]['id']!r}")


def load_graph(spark: SparkSession, tables_dir: str, check: bool = True) -> Graph:
    """The saved graph of a data folder, cleaned: distinct vertices and distinct edge pairs.

    With ``check`` the whole vertex table is first checked for conflicting rows.
    """
    raw = read_table(spark, tables_dir, GRAPH_VERTICES)
    if check:
        check_vertex_ids(raw)
    return Graph(clean_vertices(raw), clean_edges(read_table(spark, tables_dir, GRAPH_EDGES)))


def existing_edges(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Edges whose two ends are vertex ids (two semi joins)."""
    ids = growing(vertices.select("id"))
    return edges.join(ids.withColumnRenamed("id", "src"), "src", "left_semi").join(
        ids.withColumnRenamed("id", "dst"), "dst", "left_semi"
    ).select(*edges.columns)
