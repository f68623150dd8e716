"""Jobs over the raw inputs of a data folder: dump, clickstream and category lists.

Each takes ``(spark, tables_dir)`` and returns a DataFrame. Jobs that the graph
build also performs read the build's stage tables, so the dump is parsed once per
input however many of these jobs run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkgraph.graph import Graph
from linkgraph.jobs.context import built_components, built_pagerank, graph_build
from linkgraph.operators import enrich, extract
from linkgraph.operators.stats import numbered
from linkgraph.plans.build import important_links, open_built_graph
from linkgraph.plans.report import graph_report
from linkgraph.sources import categories as cats
from linkgraph.sources import clickstream as cs
from linkgraph.sources import dump
from linkgraph.tables import CATEGORY_LISTS, CLICKSTREAM_LINES, DUMP_BLOCKS, read_table


def dump_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page records of the dump: ``dump_file, page_offset, xml``."""
    build = graph_build(spark, tables_dir)
    offsets = build.table("block_offsets")
    parts = dump.block_table(read_table(spark, tables_dir, DUMP_BLOCKS))
    records = dump.page_records(parts, build.table("block_edges"), offsets)
    return dump.with_page_offsets(records, offsets)


def parse_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted pages ``title, namespace, text``; rejected records go to the rejects table."""
    build = graph_build(spark, tables_dir)
    build.table("dump_rejects")
    parts = dump.block_table(read_table(spark, tables_dir, DUMP_BLOCKS))
    records = dump.page_records(parts, build.table("block_edges"), build.table("block_offsets"))
    return extract.parse_pages(records)


def dump_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page records that cannot be parsed: ``dump_file, page_offset, xml``."""
    return graph_build(spark, tables_dir).table("dump_rejects")


def _accepted_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph_build(spark, tables_dir).table("page_facts").filter("accepted")


def category_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``title, tags`` of every page."""
    return _accepted_facts(spark, tables_dir).select("title", "tags")


def redirects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``title, redirect_title`` of every redirect page."""
    facts = _accepted_facts(spark, tables_dir)
    return facts.filter(F.col("redirect_title").isNotNull()).select("title", "redirect_title")


def wiki_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``src, dst``: every internal link occurrence."""
    return graph_build(spark, tables_dir).table("links_raw")


def top_linked_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``rank, dst, in_degree``: the ten most linked-to titles by distinct linking pages."""
    links = graph_build(spark, tables_dir).table("links_raw")
    indeg = links.distinct().groupBy("dst").agg(F.count("*").alias("in_degree"))
    out = numbered(indeg, [F.desc("in_degree"), F.asc("dst")], 10)
    return out.select(F.col("rank").cast("int"), "dst", "in_degree")


def search_built_graph(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links between pages of more than mean PageRank, in the graph that was built and is opened by its name."""
    build = graph_build(spark, tables_dir)
    build.run()
    return important_links(open_built_graph(spark, build.root))


def ingest_dump(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw vertex table ``id, redirect_title, namespace, tags`` (links and rejects written alongside)."""
    build = graph_build(spark, tables_dir)
    build.table("links_raw")
    build.table("dump_rejects")
    return build.table("vertices_raw")


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, CLICKSTREAM_LINES)


def clickstream_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All clickstream lines typed; fails on any malformed line."""
    return cs.clickstream_strict(_lines(spark, tables_dir))


def clickstream_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cs.clickstream_rejects(_lines(spark, tables_dir))


def get_clickstream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Well-formed ``external`` and ``link`` rows; the two click tables and the rejects are written."""
    build = graph_build(spark, tables_dir)
    for stage in ("clicks_external", "clicks_link", "clickstream_rejects"):
        build.table(stage)
    return build.table("clicks_typed")


def click_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``id, clickstream``: external visits per page."""
    return cs.click_totals(cs.external_visits(cs.typed_clicks(_lines(spark, tables_dir))))


def category_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cats.category_scan(read_table(spark, tables_dir, CATEGORY_LISTS))


def map_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph_build(spark, tables_dir).table("categories")


def category_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cats.category_conflicts(cats.category_scan(read_table(spark, tables_dir, CATEGORY_LISTS)))


def join_vertex_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph_build(spark, tables_dir).table("vertices_categorised")


def join_vertex_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph_build(spark, tables_dir).table("vertices")


def join_edge_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph_build(spark, tables_dir).table("edges")


def unmatched_link_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Link clicks on pairs that the dump does not link: ``prev_title, curr_title, n``."""
    build = graph_build(spark, tables_dir)
    return enrich.unmatched_link_clicks(build.table("links_raw"), build.table("clicks_link"))


def build_graph(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The built graph's final vertex table."""
    return graph_build(spark, tables_dir).run().vertices


def final_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The built graph's final edge table."""
    return graph_build(spark, tables_dir).run().edges


def entry_top_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``rank, id, pagerank, category, clickstream``: the ten highest-ranked pages of the built graph."""
    v = graph_build(spark, tables_dir).run().vertices.filter(F.col("pagerank").isNotNull())
    v = v.select("id", "pagerank", "category", "clickstream")
    out = numbered(v, [F.desc(F.round("pagerank", 6)), F.asc("id")], 10)
    return out.select(F.col("rank").cast("int"), "id", "pagerank", "category", "clickstream")


def built_graph_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The statistics report of the graph built from the raw inputs."""
    build = graph_build(spark, tables_dir)
    g = build.run()
    report_graph = Graph(g.vertices, g.edges.select("src", "dst", "internal_clickstream"))
    return graph_report(report_graph, built_components(build), built_pagerank(build))
