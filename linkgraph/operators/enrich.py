"""Joins that enrich the raw graph with topics and clicks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkgraph.functions.wikitext import primary_tag
from linkgraph.graph import CLICKS
from linkgraph.session import growing


def vertex_categories(vertices: DataFrame, category_map: DataFrame, position: int = 2) -> DataFrame:
    """Add ``tag`` (the tag at ``position``, white space as ``_``) and its topic ``category``.

    ``category_map`` holds one row per subcategory.
    """
    tagged = vertices.withColumn("tag", primary_tag(F.col("tags"), position))
    cmap = category_map.select(F.col("sub_category").alias("tag"), "category")
    return tagged.join(cmap, "tag", "left").select(*vertices.columns, "tag", "category")


def vertex_clicks(vertices: DataFrame, totals: DataFrame) -> DataFrame:
    """Add ``clickstream``: the page's external visits, null (not 0) without data."""
    return vertices.join(growing(totals.select("id", "clickstream")), "id", "left").select(*vertices.columns, "clickstream")


def edge_clicks(links: DataFrame, clicks: DataFrame) -> DataFrame:
    """Distinct ``(src, dst)`` links with the clicks made along each, summed over lines.

    Clicks are summed per pair before the join, so a pair never gets two rows; clicks
    on pairs that are not links are dropped.
    """
    pairs = links.select("src", "dst").distinct()
    per_pair = clicks.groupBy(F.col("prev_title").alias("src"), F.col("curr_title").alias("dst")).agg(
        F.sum(CLICKS).alias(CLICKS)
    )
    return pairs.join(growing(per_pair), ["src", "dst"], "left")


def unmatched_link_clicks(links: DataFrame, clicks: DataFrame) -> DataFrame:
    """Link clicks on pairs that were not parsed as links: ``prev_title, curr_title, n``."""
    per_pair = clicks.groupBy("prev_title", "curr_title").agg(F.sum(CLICKS).alias("n"))
    pairs = links.select(F.col("src").alias("prev_title"), F.col("dst").alias("curr_title")).distinct()
    return per_pair.join(pairs, ["prev_title", "curr_title"], "left_anti")
