"""The statistics report of a graph as rows ``section, metric, key, value``.

Every metric is an aggregate of the cleaned tables, turned into text (integers in
plain decimal, doubles rounded half-up to 6 decimals) and stacked with
``unionByName``: one lazy plan, recomputed on every run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from linkgraph.graph import Graph
from linkgraph.operators import stats
from linkgraph.operators.components import COMPONENTS_CTE
from linkgraph.operators.pagerank import pagerank_cte_parts

COLUMNS = ("section", "metric", "key", "value")


def as_text(c: Column, is_double: bool) -> Column:
    return F.format_string("%.6f", F.round(c, 6)) if is_double else c.cast("string")


def _scalars(df: DataFrame, section: str) -> DataFrame:
    """One row per column of a one-row aggregate."""
    rows = []
    for f in df.schema.fields:
        is_double = isinstance(f.dataType, (DoubleType, FloatType))
        rows.append(
            F.struct(
                F.lit(section).alias("section"),
                F.lit(f.name).alias("metric"),
                F.lit(None).cast("string").alias("key"),
                as_text(F.col(f.name), is_double).alias("value"),
            )
        )
    return df.select(F.inline(F.array(*rows)))


def _keyed(df: DataFrame, section: str, metric: str, key: str, value: str, is_double: bool = False) -> DataFrame:
    return df.select(
        F.lit(section).alias("section"),
        F.lit(metric).alias("metric"),
        F.coalesce(F.col(key).cast("string"), F.lit("null")).alias("key"),
        as_text(F.col(value), is_double).alias("value"),
    )


def graph_report(g: Graph, components: DataFrame, ranks: DataFrame) -> DataFrame:
    """The whole report: size, degrees, redirects, namespaces, topics, components, clicks, PageRank.

    ``components`` is ``id, component`` and ``ranks`` is ``id, pagerank`` of the ranked vertices.
    """
    cc_count = stats.component_count(components).select(F.col("components").alias("count"))
    clicks = stats.click_coverage(g).select(
        F.col("vertices_with_clicks").alias("vertices"), F.col("edges_with_clicks").alias("edges")
    )
    parts = [
        _scalars(stats.graph_size(g), "size"),
        _scalars(stats.average_degrees(g), "degrees"),
        _scalars(stats.redirect_counts(g), "redirects"),
        _keyed(stats.namespace_counts(g), "namespaces", "count", "namespace", "count"),
        _keyed(stats.category_counts(g), "categories", "count", "category", "count"),
        _scalars(cc_count, "components"),
        _keyed(stats.top_components(components), "components", "top", "component", "size"),
        _scalars(clicks, "clicks"),
        _keyed(stats.top_clicked(g), "clicks", "top", "id", "clickstream"),
        _scalars(stats.pagerank_mean(ranks), "pagerank"),
        _keyed(stats.top_pagerank(ranks), "pagerank", "top", "id", "pagerank", is_double=True),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def report_text(report: DataFrame) -> DataFrame:
    """The report as text lines ``section.metric[key] = value`` (one column ``value``)."""
    key = F.when(F.col("key").isNotNull(), F.concat(F.lit("["), F.col("key"), F.lit("]"))).otherwise(F.lit(""))
    return report.select(
        F.concat_ws("", F.col("section"), F.lit("."), F.col("metric"), key, F.lit(" = "),
                    F.coalesce(F.col("value"), F.lit("null"))).alias("value")
    )


def _graph_stats_sql() -> str:
    """Reference SQL of :func:`graph_report` on the saved tables (DuckDB dialect)."""
    ctes = ",\n".join(pagerank_cte_parts())
    return f"""{COMPONENTS_CTE},
{ctes},
EC AS (SELECT src, dst, SUM(internal_clickstream) AS c FROM graph_edges WHERE src IS NOT NULL GROUP BY src, dst),
CS AS (SELECT component, COUNT(*) AS size FROM CC GROUP BY component),
M(section, metric, key, value) AS (
  SELECT 'size', 'vertices', NULL, CAST((SELECT COUNT(*) FROM V) AS VARCHAR)
  UNION ALL SELECT 'size', 'edges', NULL, CAST((SELECT COUNT(*) FROM E) AS VARCHAR)
  UNION ALL SELECT 'degrees', 'average_in', NULL,
    printf('%.6f', ROUND((SELECT COUNT(*) FROM E) / (SELECT COUNT(DISTINCT dst) FROM E), 6))
  UNION ALL SELECT 'degrees', 'average_out', NULL,
    printf('%.6f', ROUND((SELECT COUNT(*) FROM E) / (SELECT COUNT(DISTINCT src) FROM E), 6))
  UNION ALL SELECT 'redirects', 'articles', NULL, CAST((SELECT COUNT(*) FROM V WHERE redirect_title IS NULL) AS VARCHAR)
  UNION ALL SELECT 'redirects', 'redirects', NULL,
    CAST((SELECT COUNT(*) FROM V WHERE redirect_title IS NOT NULL) AS VARCHAR)
  UNION ALL SELECT 'namespaces', 'count', namespace, CAST(COUNT(*) AS VARCHAR) FROM V GROUP BY namespace
  UNION ALL SELECT 'categories', 'count', COALESCE(category, 'null'), CAST(COUNT(*) AS VARCHAR) FROM V GROUP BY category
  UNION ALL SELECT 'components', 'count', NULL, CAST((SELECT COUNT(*) FROM CS) AS VARCHAR)
  UNION ALL SELECT * FROM (SELECT 'components', 'top', component, CAST(size AS VARCHAR) FROM CS
    ORDER BY size DESC, component LIMIT 5)
  UNION ALL SELECT 'clicks', 'vertices', NULL, CAST((SELECT COUNT(clickstream) FROM V) AS VARCHAR)
  UNION ALL SELECT 'clicks', 'edges', NULL, CAST((SELECT COUNT(c) FROM EC) AS VARCHAR)
  UNION ALL SELECT * FROM (SELECT 'clicks', 'top', id, CAST(clickstream AS VARCHAR) FROM V
    WHERE clickstream IS NOT NULL ORDER BY clickstream DESC, id LIMIT 5)
  UNION ALL SELECT 'pagerank', 'mean', NULL, printf('%.6f', ROUND((SELECT AVG(pagerank) FROM PR), 6))
  UNION ALL SELECT * FROM (SELECT 'pagerank', 'top', id, printf('%.6f', ROUND(pagerank, 6)) FROM PR
    ORDER BY ROUND(pagerank, 6) DESC, id LIMIT 5))
SELECT section, metric, key, value FROM M"""


GRAPH_STATS_SQL = _graph_stats_sql()
