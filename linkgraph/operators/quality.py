"""Link-graph quality reports: missing targets, redirect problems, orphans, traffic views.

All take cleaned tables (see :mod:`linkgraph.graph`) and are joins and aggregations
keyed by title; aggregations run before joins so hub titles are pre-combined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkgraph.graph import CLICKS, Graph
from linkgraph.operators.stats import E_SQL, V_SQL


def dangling_targets(g: Graph) -> DataFrame:
    """``title, linking_pages`` for every link target that is not a vertex id.

    Edge pairs are distinct, so counting rows per target counts distinct sources
    (a plain partial aggregation, no distinct-aggregate expansion).
    """
    missing = g.edges.join(g.vertices.select(F.col("id").alias("dst")), "dst", "left_anti")
    return missing.groupBy(F.col("dst").alias("title")).agg(F.count("*").alias("linking_pages"))


DANGLING_TARGETS_SQL = f"""WITH {V_SQL}, {E_SQL}
SELECT dst AS title, COUNT(DISTINCT src) AS linking_pages FROM E
WHERE dst NOT IN (SELECT id FROM V) GROUP BY dst"""


def broken_redirects(g: Graph) -> DataFrame:
    """Redirects whose target is no vertex id: ``id, redirect_title``."""
    r = g.vertices.filter(F.col("redirect_title").isNotNull()).select("id", "redirect_title")
    ids = g.vertices.select(F.col("id").alias("redirect_title"))
    return r.join(ids, "redirect_title", "left_anti").select("id", "redirect_title")


BROKEN_REDIRECTS_SQL = f"""WITH {V_SQL}
SELECT id, redirect_title FROM V WHERE redirect_title IS NOT NULL
AND redirect_title NOT IN (SELECT id FROM V)"""


def double_redirects(g: Graph) -> DataFrame:
    """Redirects to a redirect: ``id, redirect_title`` (the middle page), ``next_title``."""
    r = g.vertices.filter(F.col("redirect_title").isNotNull()).select("id", "redirect_title")
    t = r.select(F.col("id").alias("redirect_title"), F.col("redirect_title").alias("next_title"))
    return r.join(t, "redirect_title").select("id", "redirect_title", "next_title")


DOUBLE_REDIRECTS_SQL = f"""WITH {V_SQL}
SELECT r.id, r.redirect_title, t.redirect_title AS next_title FROM V r JOIN V t ON r.redirect_title = t.id
WHERE r.redirect_title IS NOT NULL AND t.redirect_title IS NOT NULL"""


def resolved_edges(g: Graph) -> DataFrame:
    """Links to redirects re-aimed at the redirect target (one step), duplicates merged.

    ``via_redirect`` tells whether any merged link was re-aimed.
    """
    redirects = g.vertices.filter(F.col("redirect_title").isNotNull()).select(
        F.col("id").alias("dst"), F.col("redirect_title").alias("target")
    )
    aimed = g.edges.join(redirects, "dst", "left").select(
        "src",
        F.coalesce("target", "dst").alias("dst"),
        CLICKS,
        F.col("target").isNotNull().alias("re_aimed"),
    )
    return aimed.groupBy("src", "dst").agg(
        F.sum(CLICKS).alias(CLICKS), F.bool_or("re_aimed").alias("via_redirect")
    )


RESOLVED_EDGES_SQL = f"""WITH {V_SQL}, {E_SQL}
SELECT e.src, COALESCE(v.redirect_title, e.dst) AS dst,
  CAST(SUM(e.internal_clickstream) AS BIGINT) AS internal_clickstream,
  BOOL_OR(v.redirect_title IS NOT NULL) AS via_redirect
FROM E e LEFT JOIN V v ON e.dst = v.id GROUP BY 1, 2"""


def orphan_articles(g: Graph) -> DataFrame:
    """Articles (namespace ``'0'``, not redirects) linked from no other vertex."""
    articles = g.vertices.filter((F.col("namespace") == "0") & F.col("redirect_title").isNull()).select("id")
    ids = g.vertices.select(F.col("id").alias("src"))
    linked = (
        g.edges.filter(F.col("src") != F.col("dst"))
        .join(ids, "src", "left_semi")
        .select(F.col("dst").alias("id"))
    )
    return articles.join(linked, "id", "left_anti")


ORPHAN_ARTICLES_SQL = f"""WITH {V_SQL}, {E_SQL}
SELECT id FROM V WHERE namespace = '0' AND redirect_title IS NULL
AND id NOT IN (SELECT dst FROM E WHERE src <> dst AND src IN (SELECT id FROM V))"""


def reciprocal_links(g: Graph) -> DataFrame:
    """Unordered pairs ``a < b`` linked both ways."""
    fwd = g.edges.filter(F.col("src") < F.col("dst")).select(F.col("src").alias("a"), F.col("dst").alias("b"))
    back = g.edges.filter(F.col("src") > F.col("dst")).select(F.col("dst").alias("a"), F.col("src").alias("b"))
    return fwd.join(back, ["a", "b"], "left_semi")


RECIPROCAL_LINKS_SQL = f"""WITH {E_SQL}
SELECT e.src AS a, e.dst AS b FROM E e JOIN E r ON e.src = r.dst AND e.dst = r.src WHERE e.src < e.dst"""


def category_link_matrix(g: Graph) -> DataFrame:
    """``src_category, dst_category, links`` over links between two categorised vertices."""
    cat = g.vertices.filter(F.col("category").isNotNull()).select("id", "category")
    e = g.edges.select("src", "dst")
    joined = e.join(cat.select(F.col("id").alias("src"), F.col("category").alias("src_category")), "src").join(
        cat.select(F.col("id").alias("dst"), F.col("category").alias("dst_category")), "dst"
    )
    return joined.groupBy("src_category", "dst_category").agg(F.count("*").alias("links"))


CATEGORY_LINK_MATRIX_SQL = f"""WITH {V_SQL}, {E_SQL}
SELECT s.category AS src_category, d.category AS dst_category, COUNT(*) AS links
FROM E JOIN V s ON E.src = s.id JOIN V d ON E.dst = d.id
WHERE s.category IS NOT NULL AND d.category IS NOT NULL GROUP BY 1, 2"""


def link_click_share(g: Graph) -> DataFrame:
    """Per vertex: clicks arriving over links (``internal``), from outside (``external``), share."""
    internal = g.edges.groupBy(F.col("dst").alias("id")).agg(F.sum(CLICKS).alias("i"))
    v = g.vertices.select("id", F.col("clickstream").alias("x")).join(internal, "id", "left")
    v = v.filter(F.col("i").isNotNull() | F.col("x").isNotNull())
    i = F.coalesce("i", F.lit(0)).cast("long")
    x = F.coalesce("x", F.lit(0)).cast("long")
    return v.select(
        "id",
        i.alias("internal"),
        x.alias("external"),
        F.when(i + x != 0, i.cast("double") / (i + x).cast("double")).alias("share"),
    )


LINK_CLICK_SHARE_SQL = f"""WITH {V_SQL}, {E_SQL},
I AS (SELECT dst, SUM(internal_clickstream) AS i FROM E GROUP BY dst),
J AS (SELECT v.id, I.i, v.clickstream AS x FROM V v LEFT JOIN I ON v.id = I.dst
      WHERE I.i IS NOT NULL OR v.clickstream IS NOT NULL)
SELECT id, CAST(COALESCE(i, 0) AS BIGINT) AS internal, CAST(COALESCE(x, 0) AS BIGINT) AS external,
  CASE WHEN COALESCE(i, 0) + COALESCE(x, 0) <> 0
       THEN COALESCE(i, 0) / (COALESCE(i, 0) + COALESCE(x, 0)) END AS share FROM J"""


def suggest_topics(g: Graph) -> DataFrame:
    """``id, category, links, categorised_links`` for articles without a topic: the one that most pages they link to have.

    Ties go to the first topic in code-point order. Articles that link to no page with a topic are left out.
    """
    v = g.vertices
    open_articles = v.filter("namespace = '0' and redirect_title is null and category is null").select(F.col("id").alias("src"))
    topics = v.filter(F.col("category").isNotNull()).select(F.col("id").alias("dst"), "category")
    linked = g.edges.select("src", "dst").join(open_articles, "src", "left_semi").join(topics, "dst")
    counts = linked.groupBy(F.col("src").alias("id"), "category").agg(F.count("*").alias("links"))
    best = F.min(F.struct((-F.col("links")).alias("less"), "category")).alias("best")
    return counts.groupBy("id").agg(best, F.sum("links").alias("categorised_links")).select(
        "id", "best.category", (-F.col("best.less")).alias("links"), "categorised_links"
    )


SUGGEST_TOPICS_SQL = f"""WITH {V_SQL}, {E_SQL},
C AS (SELECT a.id, t.category, COUNT(*) AS links FROM V a JOIN E ON E.src = a.id JOIN V t ON t.id = E.dst
      WHERE a.namespace = '0' AND a.redirect_title IS NULL AND a.category IS NULL AND t.category IS NOT NULL GROUP BY 1, 2)
SELECT id, category, links, CAST(total AS BIGINT) AS categorised_links
FROM (SELECT *, SUM(links) OVER (PARTITION BY id) AS total,
             ROW_NUMBER() OVER (PARTITION BY id ORDER BY links DESC, category) AS place FROM C) WHERE place = 1"""


def link_click_ratio(g: Graph) -> DataFrame:
    """Per link with click data: its clicks, the source page's external visits, and clicks per visit.

    A ratio can exceed 1, as readers also come to the source page over links.
    """
    visits = g.vertices.select(F.col("id").alias("src"), F.col("clickstream").alias("source_visits"))
    clicked = g.edges.filter(F.col(CLICKS).isNotNull()).select("src", "dst", F.col(CLICKS).alias("clicks"))
    ratio = F.when(F.col("source_visits") != 0, F.col("clicks").cast("double") / F.col("source_visits"))
    return clicked.join(visits, "src", "left").select("src", "dst", "clicks", "source_visits", ratio.alias("ratio"))


LINK_CLICK_RATIO_SQL = f"""WITH {V_SQL}, {E_SQL}
SELECT E.src, E.dst, CAST(E.internal_clickstream AS BIGINT) AS clicks, V.clickstream AS source_visits,
  CASE WHEN V.clickstream <> 0 THEN CAST(E.internal_clickstream AS DOUBLE) / V.clickstream END AS ratio
FROM E LEFT JOIN V ON E.src = V.id WHERE E.internal_clickstream IS NOT NULL"""


def redirect_traffic(g: Graph) -> DataFrame:
    """Visits landing on redirects credited one step to their targets: ``id, own, via_redirects, total``."""
    via = (
        g.vertices.filter(F.col("redirect_title").isNotNull())
        .groupBy(F.col("redirect_title").alias("id"))
        .agg(F.sum("clickstream").alias("via"))
    )
    pages = g.vertices.filter(F.col("redirect_title").isNull()).select("id", "clickstream")
    joined = pages.join(via, "id", "left")
    own = F.coalesce("clickstream", F.lit(0)).cast("long")
    via_c = F.coalesce("via", F.lit(0)).cast("long")
    return joined.select("id", own.alias("own"), via_c.alias("via_redirects"), (own + via_c).alias("total")).filter(
        F.col("total") > 0
    )


REDIRECT_TRAFFIC_SQL = f"""WITH {V_SQL},
R AS (SELECT redirect_title AS id, SUM(clickstream) AS via FROM V WHERE redirect_title IS NOT NULL GROUP BY 1)
SELECT * FROM (
  SELECT v.id, CAST(COALESCE(v.clickstream, 0) AS BIGINT) AS own, CAST(COALESCE(R.via, 0) AS BIGINT) AS via_redirects,
    CAST(COALESCE(v.clickstream, 0) + COALESCE(R.via, 0) AS BIGINT) AS total
  FROM V v LEFT JOIN R ON v.id = R.id WHERE v.redirect_title IS NULL) WHERE total > 0"""


def uncategorized_articles(g: Graph) -> DataFrame:
    """Articles whose primary tag has no topic: ``id, tag``."""
    return g.vertices.filter(
        (F.col("namespace") == "0") & F.col("redirect_title").isNull() & F.col("category").isNull()
    ).select("id", "tag")


UNCATEGORIZED_ARTICLES_SQL = f"""WITH {V_SQL}
SELECT id, tag FROM V WHERE namespace = '0' AND redirect_title IS NULL AND category IS NULL"""


def backlink_count(g: Graph, title: str) -> DataFrame:
    """``title, backlinks``: distinct namespace-0 pages linking to ``title`` (itself a namespace-0 page)."""
    ns0 = g.vertices.filter(F.col("namespace") == "0").select("id")
    hit = ns0.filter(F.col("id") == F.lit(title))
    srcs = g.edges.filter(F.col("dst") == F.lit(title)).join(hit.select(F.col("id").alias("dst")), "dst", "left_semi")
    srcs = srcs.join(ns0.select(F.col("id").alias("src")), "src", "left_semi")
    return srcs.agg(F.count_distinct("src").alias("backlinks")).select(F.lit(title).alias("title"), "backlinks")


BACKLINK_COUNT_SQL = f"""WITH {V_SQL}, {E_SQL},
N AS (SELECT id FROM V WHERE namespace = '0')
SELECT 'Lyfa Kygachéba' AS title, COUNT(DISTINCT src) AS backlinks FROM E
WHERE dst = 'Lyfa Kygachéba' AND dst IN (SELECT id FROM N) AND src IN (SELECT id FROM N)"""


def rewrite_quotes(c: Column) -> Column:
    """``"`` → ``'``."""
    return F.replace(c, F.lit('"'), F.lit("'"))


def rewrite_title(c: Column) -> Column:
    """``&`` → ``and`` (no spaces added) and ``"`` → ``'``."""
    return rewrite_quotes(F.replace(c, F.lit("&"), F.lit("and")))


def sanitize_labels(vertices: DataFrame) -> DataFrame:
    """Titles for viewers that cannot escape: ``&`` → ``and`` and ``"`` → ``'`` in ids, only the quote rule in redirects."""
    return vertices.select(
        rewrite_title(F.col("id")).alias("id"),
        rewrite_quotes(F.col("redirect_title")).alias("redirect_title"),
        "category",
    )


def sanitize_edge_labels(edges: DataFrame) -> DataFrame:
    """The same rewriting for ``src`` and ``dst``."""
    return edges.select(*[rewrite_title(F.col(c)).alias(c) if c in ("src", "dst") else F.col(c) for c in edges.columns])


SANITIZE_LABELS_SQL = f"""WITH {V_SQL}
SELECT replace(replace(id, '&', 'and'), '"', '''') AS id, replace(redirect_title, '"', '''') AS redirect_title,
  category FROM V"""


def align_columns(g: Graph) -> DataFrame:
    """The vertex table completed with a row per missing link target, other columns null."""
    missing = g.edges.select(F.col("dst").alias("id")).distinct().join(g.vertices.select("id"), "id", "left_anti")
    return g.vertices.unionByName(missing, allowMissingColumns=True)


ALIGN_COLUMNS_SQL = f"""WITH {V_SQL}, {E_SQL}
SELECT * FROM V UNION ALL
SELECT DISTINCT dst AS id, NULL AS redirect_title, NULL AS namespace, NULL AS tags, NULL AS tag, NULL AS category,
  NULL AS clickstream FROM E WHERE dst NOT IN (SELECT id FROM V)"""
