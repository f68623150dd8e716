"""Strongly connected components: pages that reach each other by following links.

Pages that link to each other belong together at once; such groups are merged first. What is
left is solved by colouring (Orzan, 2004): every page takes the smallest number of all pages
that reach it, and pages from which that one can be reached in turn form its component. A
component never has two colours, so only links within a colour stay for the next round, in which
all colours are worked on at the same time. Links that can't lie on a cycle are trimmed before.

Numbers spread one link at a time. So that long cycles take few steps, pages with a single
link to them also get links from the page two, four, eight and so on steps back.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkgraph.operators.components import connected_components
from linkgraph.operators.numbers import numbered
from linkgraph.session import checkpoint as checkpointed

#: Times that dead ends are cut off before each colouring.
TRIMS = 3

checkpoint = partial(checkpointed, merge=True)


def _trimmed(links: DataFrame) -> DataFrame:
    """Links whose start has a link to it and whose end has a link from it, after some rounds of this."""
    for _ in range(TRIMS):
        entered, left = links.select(F.col("dst").alias("src")), links.select(F.col("src").alias("dst"))
        links = links.join(entered, "src", "left_semi").join(left, "dst", "left_semi").select("src", "dst")
    return links


def _with_shortcuts(links: DataFrame) -> DataFrame:
    """Add links that skip 2, 4, 8, ... steps wherever each page on the way has a single link to it."""
    jumps = links.groupBy("dst").agg(F.min("src").alias("src"), F.count("*").alias("n")).filter("n = 1").select("src", "dst")
    jumps, parts = checkpoint(jumps), [links]
    left = jumps.count()
    while left > 1:
        further = jumps.select("src", F.col("dst").alias("by")).join(jumps.select(F.col("src").alias("by"), "dst"), "by")
        jumps = checkpoint(further.filter("src != dst").select("src", "dst"))
        if jumps.isEmpty():
            break
        parts.append(jumps)
        left //= 2  # a chain has no more steps than links
    return reduce(DataFrame.unionByName, parts).distinct()


def _smallest_reaching(links: DataFrame) -> DataFrame:
    """``n, colour``: the smallest number among all pages that lead to ``n`` over ``links``, itself included."""
    colours = checkpoint(
        links.select(F.explode(F.array("src", "dst")).alias("n")).distinct().select("n", F.col("n").alias("colour"), F.lit(True).alias("new"))
    )
    while True:
        spreading = colours.filter("new").select(F.col("n").alias("src"), "colour")
        reached = links.join(spreading, "src").groupBy(F.col("dst").alias("n")).agg(F.min("colour").alias("offer"))
        better = F.coalesce(F.col("offer") < F.col("colour"), F.lit(False))
        colours = checkpoint(
            colours.join(reached, "n", "left").select("n", F.when(better, F.col("offer")).otherwise(F.col("colour")).alias("colour"), better.alias("new"))
        )
        if colours.filter("new").isEmpty():
            return colours.select("n", "colour")


def _leading_to(roots: DataFrame, links: DataFrame) -> DataFrame:
    """``n`` of all pages from which one of ``roots`` can be reached over ``links``, the roots included."""
    found = frontier = checkpoint(roots)
    while not frontier.isEmpty():
        before = links.join(frontier.select(F.col("n").alias("dst")), "dst", "left_semi").select(F.col("src").alias("n")).distinct()
        frontier = checkpoint(before.join(found, "n", "left_anti"))
        found = checkpoint(found.unionByName(frontier))
    return found


def strong_components(spark: SparkSession, vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """``id, component`` for every distinct vertex id; a component is named by its smallest id.

    Edges with an end that is not a vertex are ignored. A vertex on no cycle through others
    is its own component.
    """
    ids, links = numbered(vertices, edges)
    mutual = links.intersect(links.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).filter("src < dst")
    ends = mutual.select(F.explode(F.array("src", "dst")).alias("id"))
    merged = checkpoint(connected_components(spark, ends, mutual))
    for side in ("src", "dst"):
        names = merged.select(F.col("id").alias(side), F.col("component").alias("name"))
        links = links.join(names, side, "left").withColumn(side, F.coalesce("name", side)).drop("name")
    links, groups = checkpoint(_trimmed(links.filter("src != dst").distinct())), []
    while not links.isEmpty():
        hops = checkpoint(_with_shortcuts(links))
        colours = _smallest_reaching(hops)
        start, end = (colours.select(F.col("n").alias(s), F.col("colour").alias(f"{s}_colour")) for s in ("src", "dst"))
        same = lambda some: some.join(start, "src").join(end, "dst").filter("src_colour = dst_colour").select("src", "dst")
        solved = _leading_to(colours.filter("n = colour").select("n"), checkpoint(same(hops)))
        groups.append(colours.join(solved, "n", "left_semi"))
        for side in ("src", "dst"):
            links = links.join(solved.select(F.col("n").alias(side)), side, "left_anti")
        links = checkpoint(_trimmed(same(links)))

    found = ids.join(merged.select(F.col("id").alias("n"), F.col("component").alias("group")), "n", "left").withColumn("group", F.coalesce("group", "n"))
    if groups:
        roots = reduce(DataFrame.unionByName, groups).select(F.col("n").alias("group"), "colour")
        found = found.join(roots, "group", "left").withColumn("group", F.coalesce("colour", "group"))
    found = checkpoint(found.select("id", "group"))
    return found.join(found.groupBy("group").agg(F.min("id").alias("component")), "group").select("id", "component")


# Reference SQL: every pair of pages of which each reaches the other.
STRONG_COMPONENTS_SQL = """WITH RECURSIVE
V AS (SELECT DISTINCT id FROM graph_vertices WHERE id IS NOT NULL),
L AS (SELECT DISTINCT src, dst FROM graph_edges WHERE src IN (SELECT id FROM V) AND dst IN (SELECT id FROM V)),
REACH(id, reach) AS (SELECT id, id FROM V UNION SELECT REACH.id, L.dst FROM REACH JOIN L ON REACH.reach = L.src)
SELECT a.id, MIN(a.reach) AS component FROM REACH a JOIN REACH b ON a.id = b.reach AND a.reach = b.id GROUP BY a.id"""
