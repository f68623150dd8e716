"""Graph statistics: sizes, degrees, counts per property, top-k lists.

Inputs are cleaned vertex and edge tables (see :mod:`linkgraph.graph`). Scalar
metrics of one table share one aggregation; top-k lists use ``orderBy().limit()``,
which Spark plans as a distributed take-ordered, and are numbered after the limit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkgraph.functions.wikitext import namespace_label
from linkgraph.graph import CLICKS, Graph

# Shared SQL for the cleaned tables, used by the reference queries below.
V_SQL = "V AS (SELECT DISTINCT * FROM graph_vertices WHERE id IS NOT NULL)"
E_SQL = (
    "E AS (SELECT src, dst, CAST(SUM(internal_clickstream) AS BIGINT) AS internal_clickstream "
    "FROM graph_edges WHERE src IS NOT NULL GROUP BY src, dst)"
)


def numbered(df: DataFrame, order: list[Column], n: int, name: str = "rank") -> DataFrame:
    """The first ``n`` rows by ``order``, numbered from 1 (the window runs on ``n`` rows only)."""
    top = df.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias(name), *df.columns)


def graph_size(g: Graph) -> DataFrame:
    """``vertices, edges``: distinct vertex ids and distinct edge pairs, in one aggregation."""
    both = g.vertices.select(F.lit(True).alias("is_v")).unionByName(g.edges.select(F.lit(False).alias("is_v")))
    return both.agg(
        F.count_if(F.col("is_v")).alias("vertices"),
        F.count_if(~F.col("is_v")).alias("edges"),
    )


GRAPH_SIZE_SQL = f"""WITH {V_SQL}, {E_SQL}
SELECT (SELECT COUNT(DISTINCT id) FROM V) AS vertices, (SELECT COUNT(*) FROM E) AS edges"""


def in_degrees(g: Graph) -> DataFrame:
    return g.edges.groupBy(F.col("dst").alias("id")).agg(F.count("*").alias("in_degree"))


IN_DEGREES_SQL = f"WITH {E_SQL} SELECT dst AS id, COUNT(*) AS in_degree FROM E GROUP BY dst"


def out_degrees(g: Graph) -> DataFrame:
    return g.edges.groupBy(F.col("src").alias("id")).agg(F.count("*").alias("out_degree"))


OUT_DEGREES_SQL = f"WITH {E_SQL} SELECT src AS id, COUNT(*) AS out_degree FROM E GROUP BY src"


def average_degrees(g: Graph) -> DataFrame:
    """Edge pairs per distinct target and per distinct source; null for no edges."""
    n = F.count("*")
    return g.edges.agg(
        F.try_divide(n, F.count_distinct("dst")).cast("double").alias("average_in"),
        F.try_divide(n, F.count_distinct("src")).cast("double").alias("average_out"),
    )


AVERAGE_DEGREES_SQL = f"""WITH {E_SQL}
SELECT CASE WHEN COUNT(*) > 0 THEN COUNT(*) / COUNT(DISTINCT dst) END AS average_in,
       CASE WHEN COUNT(*) > 0 THEN COUNT(*) / COUNT(DISTINCT src) END AS average_out FROM E"""


def redirect_counts(g: Graph) -> DataFrame:
    r = F.col("redirect_title")
    return g.vertices.agg(F.count_if(r.isNull()).alias("articles"), F.count_if(r.isNotNull()).alias("redirects"))


REDIRECT_COUNTS_SQL = f"""WITH {V_SQL}
SELECT COUNT(*) FILTER (WHERE redirect_title IS NULL) AS articles,
       COUNT(*) FILTER (WHERE redirect_title IS NOT NULL) AS redirects FROM V"""


def namespace_counts(g: Graph) -> DataFrame:
    counts = g.vertices.groupBy("namespace").agg(F.count("*").alias("count"))
    return counts.select("namespace", "count", namespace_label(F.col("namespace")).alias("type_namespace"))


NAMESPACE_COUNTS_SQL = f"""WITH {V_SQL}
SELECT namespace, COUNT(*) AS count,
  CASE namespace WHEN '0' THEN 'Article' WHEN '4' THEN 'Wikipedia' WHEN '6' THEN 'File'
    WHEN '8' THEN 'MediaWiki' ELSE 'has-no-namespace' END AS type_namespace
FROM V GROUP BY namespace"""


def category_counts(g: Graph) -> DataFrame:
    return g.vertices.groupBy("category").agg(F.count("*").alias("count"))


CATEGORY_COUNTS_SQL = f"WITH {V_SQL} SELECT category, COUNT(*) AS count FROM V GROUP BY category"


def click_coverage(g: Graph) -> DataFrame:
    """``vertices_with_clicks, edges_with_clicks`` in one aggregation over both tables."""
    both = g.vertices.select(F.lit(True).alias("is_v"), F.col("clickstream").isNotNull().alias("has")).unionByName(
        g.edges.select(F.lit(False).alias("is_v"), F.col(CLICKS).isNotNull().alias("has"))
    )
    return both.agg(
        F.count_if(F.col("is_v") & F.col("has")).alias("vertices_with_clicks"),
        F.count_if(~F.col("is_v") & F.col("has")).alias("edges_with_clicks"),
    )


CLICK_COVERAGE_SQL = f"""WITH {V_SQL}, {E_SQL}
SELECT (SELECT COUNT(clickstream) FROM V) AS vertices_with_clicks,
       (SELECT COUNT(internal_clickstream) FROM E) AS edges_with_clicks"""


def top_clicked(g: Graph, n: int = 5) -> DataFrame:
    v = g.vertices.filter(F.col("clickstream").isNotNull()).select("id", "clickstream")
    return numbered(v, [F.desc("clickstream"), F.asc("id")], n)


TOP_CLICKED_SQL = f"""WITH {V_SQL}
SELECT CAST(ROW_NUMBER() OVER (ORDER BY clickstream DESC, id) AS INTEGER) AS rank, id, clickstream
FROM V WHERE clickstream IS NOT NULL ORDER BY clickstream DESC, id LIMIT 5"""


def top_clicked_links(g: Graph, n: int = 10) -> DataFrame:
    e = g.edges.filter(F.col(CLICKS).isNotNull()).select("src", "dst", F.col(CLICKS).alias("clicks"))
    return numbered(e, [F.desc("clicks"), F.asc("src"), F.asc("dst")], n)


TOP_CLICKED_LINKS_SQL = f"""WITH {E_SQL}
SELECT CAST(ROW_NUMBER() OVER (ORDER BY internal_clickstream DESC, src, dst) AS INTEGER) AS rank,
  src, dst, internal_clickstream AS clicks
FROM E WHERE internal_clickstream IS NOT NULL ORDER BY internal_clickstream DESC, src, dst LIMIT 10"""


def category_traffic(g: Graph) -> DataFrame:
    c = F.col("clickstream")
    return g.vertices.groupBy("category").agg(
        F.count("*").alias("pages"),
        F.coalesce(F.sum(c), F.lit(0)).cast("long").alias("visits"),
        F.count(c).alias("pages_with_visits"),
    )


CATEGORY_TRAFFIC_SQL = f"""WITH {V_SQL}
SELECT category, COUNT(*) AS pages, CAST(COALESCE(SUM(clickstream), 0) AS BIGINT) AS visits,
  COUNT(clickstream) AS pages_with_visits FROM V GROUP BY category"""


def degree_distribution(g: Graph) -> DataFrame:
    """``in_degree, vertices``: how many vertex ids have each in-degree, 0 included."""
    indeg = g.edges.groupBy(F.col("dst").alias("id")).agg(F.count("*").alias("d"))
    per_vertex = g.vertices.select("id").join(indeg, "id", "left").select(F.coalesce("d", F.lit(0)).alias("in_degree"))
    return per_vertex.groupBy("in_degree").agg(F.count("*").alias("vertices"))


DEGREE_DISTRIBUTION_SQL = f"""WITH {V_SQL}, {E_SQL},
D AS (SELECT dst, COUNT(*) AS d FROM E GROUP BY dst)
SELECT CAST(COALESCE(d, 0) AS BIGINT) AS in_degree, COUNT(*) AS vertices
FROM (SELECT DISTINCT id FROM V) v LEFT JOIN D ON v.id = D.dst GROUP BY 1"""


def component_size_distribution(components: DataFrame) -> DataFrame:
    sizes = components.groupBy("component").agg(F.count("*").alias("size"))
    return sizes.groupBy("size").agg(F.count("*").alias("components"))


def component_count(components: DataFrame) -> DataFrame:
    return components.agg(F.count_distinct("component").alias("components"))


def top_components(components: DataFrame, n: int = 5) -> DataFrame:
    sizes = components.groupBy("component").agg(F.count("*").alias("size"))
    return numbered(sizes, [F.desc("size"), F.asc("component")], n)


def top_pagerank(ranks: DataFrame, n: int = 5) -> DataFrame:
    r = ranks.select("id", "pagerank")
    return numbered(r, [F.desc(F.round("pagerank", 6)), F.asc("id")], n)


def pagerank_mean(ranks: DataFrame) -> DataFrame:
    return ranks.agg(F.avg("pagerank").alias("mean"))
