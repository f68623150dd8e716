"""Rankings, property charts and previews of the vertex table.

Full rankings are numbered without a global window: rows are range-sorted once and
checkpointed, each sorted partition counts its rows, and a row's number is its
partition's offset plus its position inside the partition (from
``monotonically_increasing_id``). Short top-N lists use a distributed take-ordered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from linkgraph.session import checkpoint, checkpoint_dir

# Above this N a top-N list is numbered by the distributed method and then cut.
MAX_TAKE_ORDERED = 100_000
NO_VALUE = "no value"


def number_rows(spark: SparkSession, df: DataFrame, order: list[Column], name: str = "row_id") -> DataFrame:
    """All rows of ``df`` in ``order`` (a total order), numbered 1, 2, ... without gaps."""
    checkpoint_dir(spark)
    ordered = checkpoint(
        df.orderBy(*order).select("*", F.spark_partition_id().alias("_pid"), F.monotonically_increasing_id().alias("_mid"))
    )
    counts = ordered.groupBy("_pid").agg(F.count("*").alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition of the sorted table: a window over it is tiny.
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    within = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    return ordered.join(F.broadcast(offsets), "_pid").select(
        (F.col("_off") + within + 1).cast("long").alias(name), *df.columns
    )


def top_rows(spark: SparkSession, df: DataFrame, order: list[Column], n: int | None, name: str = "row_id") -> DataFrame:
    """The first ``n`` rows by ``order`` (all when ``n`` is None), numbered from 1."""
    if n is not None and n <= MAX_TAKE_ORDERED:
        top = df.orderBy(*order).limit(n)
        return top.select(F.row_number().over(Window.orderBy(*order)).cast("long").alias(name), *df.columns)
    numbered = number_rows(spark, df, order, name)
    return numbered if n is None else numbered.filter(F.col(name) <= n)


def property_order(prop: str) -> list[Column]:
    return [F.desc_nulls_last(prop), F.asc("id")]


def property_histogram(vertices: DataFrame, prop: str = "category") -> DataFrame:
    """``value, count``: vertices per value of a text property, null shown as ``no value``."""
    value = F.coalesce(F.col(prop).cast("string"), F.lit(NO_VALUE)).alias("value")
    return vertices.groupBy(value).agg(F.count("*").alias("count"))


def property_ranking(spark: SparkSession, vertices: DataFrame, prop: str = "clickstream") -> DataFrame:
    """``id, value, rank``: every vertex by descending property, nulls last, ties by id."""
    v = vertices.select("id", F.col(prop).alias("value"))
    ranked = number_rows(spark, v, [F.desc_nulls_last("value"), F.asc("id")], "rank")
    return ranked.select("id", "value", "rank")


def property_profile(spark: SparkSession, vertices: DataFrame, prop: str = "category", n: int = 10) -> DataFrame:
    """Chart bars ``rank, label, amount`` for a property: value counts of a text
    property, or the ranking of a numeric one; the first ``n`` bars."""
    if prop not in vertices.columns:
        raise ValueError(f"the vertex table has no column {prop!r}")
    if isinstance(vertices.schema[prop].dataType, NumericType):
        bars = vertices.select(F.col("id").alias("label"), F.col(prop).alias("amount"))
        order = [F.desc_nulls_last("amount"), F.asc("label")]
    else:
        bars = property_histogram(vertices, prop).select(F.col("value").alias("label"), F.col("count").alias("amount"))
        order = [F.desc("amount"), F.asc("label")]
    top = top_rows(spark, bars, order, n, "rank")
    return top.select(F.col("rank").cast("int"), "label", F.col("amount").cast("long"))


def vertex_preview(vertices: DataFrame, n: int = 500) -> DataFrame:
    """The first ``n`` vertices by id, tags rendered as ``Array(a, b)``."""
    rendered = F.concat(F.lit("Array("), F.array_join("tags", ", "), F.lit(")"))
    cols = [rendered.alias("tags") if c == "tags" else F.col(c) for c in vertices.columns]
    return vertices.orderBy("id").limit(n).select(*cols)


def edge_preview(edges: DataFrame, n: int = 500) -> DataFrame:
    """The first ``n`` edge pairs by ``src, dst``."""
    return edges.orderBy("src", "dst").limit(n)


# Reference SQL over the cleaned vertex and edge tables (default properties).
_V = "WITH V AS (SELECT DISTINCT * FROM graph_vertices WHERE id IS NOT NULL)"
PROPERTY_HISTOGRAM_SQL = _V + "\nSELECT COALESCE(category, 'no value') AS value, COUNT(*) AS count FROM V GROUP BY 1"
PROPERTY_RANKING_SQL = _V + """
SELECT id, clickstream AS value, ROW_NUMBER() OVER (ORDER BY clickstream DESC NULLS LAST, id) AS rank FROM V"""
PROPERTY_PROFILE_SQL = _V + """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY count DESC, value) AS INTEGER) AS rank, value AS label, count AS amount
FROM (SELECT COALESCE(category, 'no value') AS value, COUNT(*) AS count FROM V GROUP BY 1)
ORDER BY count DESC, value LIMIT 10"""
VERTEX_PREVIEW_SQL = _V + """
SELECT id, redirect_title, namespace, 'Array(' || array_to_string(tags, ', ') || ')' AS tags, tag, category, clickstream
FROM V ORDER BY id LIMIT 500"""
EDGE_PREVIEW_SQL = """WITH E AS (SELECT src, dst, CAST(SUM(internal_clickstream) AS BIGINT) AS internal_clickstream
  FROM graph_edges WHERE src IS NOT NULL GROUP BY src, dst)
SELECT src, dst, internal_clickstream FROM E ORDER BY src, dst LIMIT 500"""
RANKED_EXPORT_SQL = _V + """
SELECT ROW_NUMBER() OVER (ORDER BY clickstream DESC NULLS LAST, id) AS row_id, id, redirect_title, namespace, tag,
  category, clickstream FROM V"""
GRAPH_LOAD_SQL = "SELECT * FROM graph_vertices WHERE id IS NOT NULL"
GRAPH_SAVE_SQL = "SELECT * FROM graph_vertices"
