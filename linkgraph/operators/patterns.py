"""Graph pattern matching: one-hop edges, filtered two-hop walks, anonymous steps.

Matches are walks: different element names may bind the same vertex. Filters are
applied to each element *before* the joins (the walk table is joined outward from
filtered elements), and the two hops meet in one join on the middle vertex, where
adaptive execution splits hub partitions.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkgraph.graph import CLICKS, Graph, existing_edges

_OPS = {
    "=": lambda c, v: c == v,
    "==": lambda c, v: c == v,
    "!=": lambda c, v: c != v,
    "<>": lambda c, v: c != v,
    ">": lambda c, v: c > v,
    ">=": lambda c, v: c >= v,
    "<": lambda c, v: c < v,
    "<=": lambda c, v: c <= v,
}


@dataclass(frozen=True)
class Filter:
    """``element.property <op> value``, the value passed as a typed literal."""

    element: str
    prop: str
    op: str
    value: Any

    def column(self, prefix: str = "") -> Column:
        if self.op not in _OPS:
            raise ValueError(f"unknown comparison {self.op!r}")
        return _OPS[self.op](F.col(prefix + self.prop), F.lit(self.value))


DEFAULT_TWO_HOP_FILTERS = (Filter("a", "category", "=", "history"), Filter("c", "category", "=", "history"))


def check_elements(filters, elements: tuple[str, ...]) -> None:
    """Raise if a filter names an element that the pattern doesn't have."""
    unknown = sorted({f.element for f in filters} - set(elements))
    if unknown:
        raise ValueError(f"the pattern has no element {', '.join(unknown)}; it has {', '.join(elements)}")


def _where(df: DataFrame, filters, element: str) -> DataFrame:
    for f in filters:
        if f.element == element:
            df = df.filter(f.column())
    return df


def one_hop(g: Graph) -> DataFrame:
    """``n1_id, n2_id, internal_clickstream``: every edge between two existing vertices."""
    e = existing_edges(g.vertices, g.edges)
    return e.select(F.col("src").alias("n1_id"), F.col("dst").alias("n2_id"), CLICKS)


def one_hop_matches(g: Graph) -> DataFrame:
    """One-hop matches as nested records: ``n1`` (vertex row), ``e`` (edge row), ``n2``."""
    v = g.vertices
    vs = v.select(F.col("id").alias("_k"), F.struct(*v.columns).alias("_v"))
    e = g.edges.select("src", "dst", F.struct(*g.edges.columns).alias("e"))
    m = e.join(vs.withColumnRenamed("_v", "n1"), e.src == F.col("_k")).drop("_k")
    m = m.join(vs.withColumnRenamed("_v", "n2"), m.dst == F.col("_k")).drop("_k")
    return m.select("n1", "e", "n2")


def two_hop_walks(g: Graph, filters=DEFAULT_TWO_HOP_FILTERS) -> DataFrame:
    """``a_id, b_id, c_id`` of every walk a→b→c between existing vertices that passes ``filters``.

    Vertex filters name ``a``, ``b`` or ``c``; edge filters name ``e1`` (a→b) or
    ``e2`` (b→c) and may test ``src``, ``dst`` or ``internal_clickstream``.
    """
    v = g.vertices
    check_elements(filters, ("a", "b", "c", "e1", "e2"))
    a = _where(v, filters, "a").select(F.col("id").alias("a_id"))
    b = _where(v, filters, "b").select(F.col("id").alias("b_id"))
    c = _where(v, filters, "c").select(F.col("id").alias("c_id"))
    e1 = _where(g.edges, filters, "e1").select(F.col("src").alias("a_id"), F.col("dst").alias("b_id"))
    e2 = _where(g.edges, filters, "e2").select(F.col("src").alias("b_id"), F.col("dst").alias("c_id"))
    first = e1.join(a, "a_id", "left_semi").join(b, "b_id", "left_semi")
    second = e2.join(c, "c_id", "left_semi").join(b, "b_id", "left_semi")
    return first.join(second, "b_id").select("a_id", "b_id", "c_id")


def step_edges(g: Graph, filters, named, start: str, edge: str, end: str) -> DataFrame:
    """``src, dst`` of the edges that can be one step of a pattern; only named ends have to be vertices."""
    e = _where(g.edges, filters, edge).select("src", "dst")
    for side, name in (("src", start), ("dst", end)):
        if name in named:
            e = e.join(_where(g.vertices, filters, name).select(F.col("id").alias(side)), side, "left_semi")
    return e.select("src", "dst")


def two_step_search(g: Graph, named: tuple[str, ...], filters: tuple[Filter, ...] = ()) -> DataFrame:
    """Search (a)-[e1]->(b), (b)-[e2]->(c) for the distinct combinations of its ``named`` elements.

    Returns ``a_id, e1_src, e1_dst, b_id, e2_src, e2_dst, c_id``, null for anonymous elements.
    Named vertices are vertices of the graph, anonymous ones any title. An anonymous ``b``
    leaves the two steps unconnected, so that every first step goes with every second one.
    Raises for a filter on an anonymous element or an unknown property. Each step is
    reduced to what the result shows before the two are joined.
    """
    check_elements(filters, named)
    for f in filters:
        table = g.edges if f.element in ("e1", "e2") else g.vertices
        if f.prop not in table.columns:
            raise ValueError(f"{f.element} has no property {f.prop}")

    def shown(step: DataFrame, number: int, start: str, edge: str, end: str) -> DataFrame:
        sides = [s for s, name in (("src", start), ("dst", end)) if {name, edge} & set(named)]
        if not sides:
            return step.limit(1).select(F.lit(True).alias(f"any{number}"))
        return step.select(*(F.col(s).alias(f"{s}{number}") for s in sides)).distinct()

    first = shown(step_edges(g, filters, named, "a", "e1", "b"), 1, "a", "e1", "b")
    second = shown(step_edges(g, filters, named, "b", "e2", "c"), 2, "b", "e2", "c")
    both = first.join(second, F.col("dst1") == F.col("src2")) if "b" in named else first.crossJoin(second)
    columns = [("a", "id", "src1"), ("e1", "src", "src1"), ("e1", "dst", "dst1"), ("b", "id", "dst1"),
               ("e2", "src", "src2"), ("e2", "dst", "dst2"), ("c", "id", "dst2")]
    return both.select(
        *((F.col(c) if e in named else F.lit(None).cast("string")).alias(f"{e}_{p}") for e, p, c in columns)
    )


def walk_edges(g: Graph, filters=DEFAULT_TWO_HOP_FILTERS) -> DataFrame:
    """Distinct ``src, dst`` of all edges on the walks of :func:`two_hop_walks`, without listing the walks."""
    every = ("a", "b", "c", "e1", "e2")
    check_elements(filters, every)
    first, second = step_edges(g, filters, every, "a", "e1", "b"), step_edges(g, filters, every, "b", "e2", "c")
    into = first.join(second.select(F.col("src").alias("dst")), "dst", "left_semi").select("src", "dst")
    onward = second.join(first.select(F.col("dst").alias("src")), "src", "left_semi").select("src", "dst")
    return into.unionByName(onward).distinct()


def edge_ends(edges: DataFrame) -> DataFrame:
    """``id``: every title at an end of ``edges``, once."""
    return edges.select(F.explode(F.array("src", "dst")).alias("id")).distinct()


def walks_as_matches(walks: DataFrame, g: Graph) -> DataFrame:
    """Two-hop walks as nested records ``a, e1, b, e2, c`` (vertex structs hold ``id``)."""
    return walks.select(
        F.struct(F.col("a_id").alias("id")).alias("a"),
        F.struct(F.col("a_id").alias("src"), F.col("b_id").alias("dst")).alias("e1"),
        F.struct(F.col("b_id").alias("id")).alias("b"),
        F.struct(F.col("b_id").alias("src"), F.col("c_id").alias("dst")).alias("e2"),
        F.struct(F.col("c_id").alias("id")).alias("c"),
    )


def anonymous_next(g: Graph, start: str) -> DataFrame:
    """``a_id, b_id``: out-neighbours ``b`` of ``start`` (both vertices) that have an out-edge themselves.

    The last step ``(b)-[]->()`` is anonymous, so its target need not be a vertex.
    """
    ids = g.vertices.select("id")
    first = g.edges.filter(F.col("src") == F.lit(start)).select(F.col("src").alias("a_id"), F.col("dst").alias("b_id"))
    first = first.join(ids.select(F.col("id").alias("a_id")), "a_id", "left_semi")
    first = first.join(ids.select(F.col("id").alias("b_id")), "b_id", "left_semi")
    onward = g.edges.select(F.col("src").alias("b_id"))
    return first.join(onward, "b_id", "left_semi").select("a_id", "b_id")


# Reference SQL for the sample searches over the cleaned tables.
CLEANED_TABLES = """WITH V AS (SELECT DISTINCT * FROM graph_vertices WHERE id IS NOT NULL),
E AS (SELECT src, dst, CAST(SUM(internal_clickstream) AS BIGINT) AS internal_clickstream
      FROM graph_edges WHERE src IS NOT NULL GROUP BY src, dst)"""
ONE_HOP_SQL = CLEANED_TABLES + """
SELECT src AS n1_id, dst AS n2_id, internal_clickstream FROM E
WHERE src IN (SELECT id FROM V) AND dst IN (SELECT id FROM V)"""
TWO_HOP_WALKS = CLEANED_TABLES + """,
T AS (SELECT DISTINCT e1.src AS a_id, e1.dst AS b_id, e2.dst AS c_id FROM E e1 JOIN E e2 ON e1.dst = e2.src
      JOIN V a ON a.id = e1.src JOIN V b ON b.id = e1.dst JOIN V c ON c.id = e2.dst
      WHERE a.category = 'history' AND c.category = 'history')"""
TWO_HOP_SQL = TWO_HOP_WALKS + "\nSELECT a_id, b_id, c_id FROM T"
MATCH_VERTICES_SQL = TWO_HOP_WALKS + """
SELECT V.id, V.redirect_title, V.category FROM V
WHERE V.id IN (SELECT a_id FROM T UNION SELECT b_id FROM T UNION SELECT c_id FROM T)"""
MATCH_EDGES_SQL = TWO_HOP_WALKS + "\nSELECT a_id AS src, b_id AS dst FROM T UNION SELECT b_id, c_id FROM T"
ANONYMOUS_SQL = CLEANED_TABLES + """
SELECT src AS a_id, dst AS b_id FROM E
WHERE src = 'Lyfa Kygachéba' AND src IN (SELECT id FROM V) AND dst IN (SELECT id FROM V) AND dst IN (SELECT src FROM E)"""
PATTERN_SEARCH_SQL = CLEANED_TABLES + """
SELECT 1 AS search, src AS a_id, src AS e1_src, dst AS e1_dst, dst AS b_id,
  NULL AS e2_src, NULL AS e2_dst, NULL AS c_id FROM E
WHERE internal_clickstream > 500 AND src IN (SELECT id FROM V) AND dst IN (SELECT id FROM V) AND dst IN (SELECT src FROM E)
UNION ALL
SELECT 2, NULL, NULL, NULL, b.id, NULL, NULL, c.id FROM E JOIN V b ON E.src = b.id JOIN V c ON E.dst = c.id
WHERE b.category = 'history' AND c.category <> 'history' AND b.id IN (SELECT dst FROM E)
UNION ALL
SELECT 3, NULL, NULL, NULL, NULL, E.src, E.dst, c.id FROM E JOIN V c ON E.dst = c.id WHERE c.clickstream < 100"""
FLATTEN_MATCHES_SQL = CLEANED_TABLES + """
SELECT a.id AS n1_id, a.redirect_title AS n1_redirect_title, a.namespace AS n1_namespace, a.tags AS n1_tags,
  a.tag AS n1_tag, a.category AS n1_category, a.clickstream AS n1_clickstream,
  b.id AS n2_id, b.redirect_title AS n2_redirect_title, b.namespace AS n2_namespace, b.tags AS n2_tags,
  b.tag AS n2_tag, b.category AS n2_category, b.clickstream AS n2_clickstream,
  E.src AS e_src, E.dst AS e_dst, E.internal_clickstream AS e_internal_clickstream
FROM E JOIN V a ON a.id = E.src JOIN V b ON b.id = E.dst"""
