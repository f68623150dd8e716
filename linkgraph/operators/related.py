"""Related articles: the articles most often linked together with each one, by Jaccard similarity.

Two articles share a linker if one page links to both. Ordinary pages list the pairs of
articles that they link to; the pairs are counted with partial sums. A hub, with thousands of
links, would list millions of pairs. Instead each article carries the hubs that link to it, so hubs
that a pair shares are counted by comparing two short lists.

Pairs that share hubs only still have to be found. Among articles with the same hubs, those
with fewer linkers are more similar to any other article. So only the first few of each such group
can be among the most similar ones of an article that shares no ordinary linker with them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkgraph.graph import Graph
from linkgraph.session import checkpoint

#: Links from which on a page counts as a hub.
HUB_LINKS = 2000


def related_articles(g: Graph, k: int = 5, hub_links: int = HUB_LINKS) -> DataFrame:
    """``id, rank, related_id, common, similarity``: the ``k`` most similar articles of each article.

    Articles are vertices of namespace ``'0'`` without a redirect. ``common`` is the number of
    pages that link to both, ``similarity`` its share of the pages that link to at least one.
    Ties go to the smaller id; articles without a common linker are not related.
    """
    articles = g.vertices.filter("namespace = '0' AND redirect_title IS NULL").select(F.col("id").alias("dst"))
    links = checkpoint(g.edges.select("src", "dst").join(articles, "dst", "left_semi"))
    hubs = links.groupBy("src").agg(F.count("*").alias("links")).filter(F.col("links") >= hub_links).select("src", F.lit(True).alias("is_hub"))
    marked = links.join(hubs, "src", "left")
    per_article = marked.groupBy("dst").agg(F.count("*").alias("linkers"), F.array_sort(F.collect_list(F.when(F.col("is_hub"), F.col("src")))).alias("hubs"))
    article = checkpoint(per_article.select("dst", F.struct(F.col("dst").alias("id"), "linkers", "hubs").alias("article")))

    ordinary = marked.filter("is_hub IS NULL").join(article, "dst").select("src", "article")
    a, b = (ordinary.select("src", F.col("article").alias(side)) for side in ("a", "b"))
    together = a.join(b, "src").filter("a.id < b.id").select("a", "b", F.lit(1).alias("shared"))

    # Articles by their hubs, and for each such group the articles that come first for others.
    with_hubs = article.filter("size(article.hubs) > 0").select("article", F.col("article.hubs").alias("hubs"))
    place = F.row_number().over(Window.partitionBy("hubs").orderBy("article.linkers", "article.id"))
    first = with_hubs.withColumn("place", place).filter(F.col("place") <= k + 1)
    groups = with_hubs.select("hubs").distinct().select("hubs", F.explode("hubs").alias("hub"))
    meeting = groups.join(groups.select("hub", F.col("hubs").alias("other_hubs")), "hub").select("hubs", "other_hubs").distinct()
    by_hubs = (
        with_hubs.join(meeting, "hubs").select(F.col("article").alias("x"), F.col("other_hubs").alias("hubs"))
        .join(first.select("hubs", F.col("article").alias("y")), "hubs").filter("x.id != y.id")
        .select(F.when(F.col("x.id") < F.col("y.id"), F.col("x")).otherwise(F.col("y")).alias("a"),
                F.when(F.col("x.id") < F.col("y.id"), F.col("y")).otherwise(F.col("x")).alias("b"), F.lit(0).alias("shared"))
    )
    pairs = together.unionByName(by_hubs).groupBy("a", "b").agg(F.sum("shared").alias("shared"))
    common = F.col("shared") + F.size(F.array_intersect("a.hubs", "b.hubs"))
    found = pairs.withColumn("common", common).select(
        F.explode(F.array(F.struct("a.id", F.col("b.id").alias("related_id")), F.struct("b.id", F.col("a.id").alias("related_id")))).alias("pair"),
        "common",
        (F.col("common") / (F.col("a.linkers") + F.col("b.linkers") - F.col("common"))).alias("similarity"),
    )
    # A row_number filter is planned as a top-k in each partition before the shuffle.
    rank = F.row_number().over(Window.partitionBy("id").orderBy(F.desc("similarity"), "related_id"))
    best = found.select("pair.*", "common", "similarity").withColumn("rank", rank).filter(F.col("rank") <= k)
    return best.select("id", "rank", "related_id", "common", "similarity")


# Reference SQL: all pairs of articles with a common linker.
RELATED_ARTICLES_SQL = """WITH A AS (SELECT DISTINCT id FROM graph_vertices WHERE id IS NOT NULL AND namespace = '0' AND redirect_title IS NULL),
L AS (SELECT DISTINCT src, dst FROM graph_edges WHERE src IS NOT NULL AND dst IN (SELECT id FROM A)),
N AS (SELECT dst, COUNT(*) AS n FROM L GROUP BY dst),
P AS (SELECT a.dst AS id, b.dst AS related_id, COUNT(*) AS common FROM L a JOIN L b ON a.src = b.src AND a.dst <> b.dst GROUP BY 1, 2),
S AS (SELECT id, related_id, common, common::DOUBLE / (na.n + nb.n - common) AS similarity
      FROM P JOIN N na ON na.dst = id JOIN N nb ON nb.dst = related_id)
SELECT id, CAST(rank AS INTEGER) AS rank, related_id, common, similarity
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY id ORDER BY similarity DESC, related_id) AS rank FROM S) WHERE rank <= 5"""
