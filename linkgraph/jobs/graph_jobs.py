"""Jobs over a saved graph (``graph_vertices`` and ``graph_edges`` of a data folder).

Each takes ``(spark, tables_dir)`` and returns a DataFrame. Vertex and edge tables are
cleaned first (distinct vertices with an id, distinct edge pairs with summed clicks);
components and PageRank are computed once per input and shared.
"""

from __future__ import annotations

import posixpath
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkgraph.graph import Graph, clean_edges, load_graph, valid_graph
from linkgraph.jobs.context import kept, saved_components, saved_graph, saved_pagerank
from linkgraph.operators import patterns, quality, ranking, reshape, stats
from linkgraph.operators.bridges import component_bridges as bridges_of
from linkgraph.operators.components import connected_components as components_of
from linkgraph.operators.motifs import motif_search as search_motif
from linkgraph.operators.pagerank import pagerank as pagerank_of
from linkgraph.operators.pagerank import transition_weights as weights_of
from linkgraph.operators.paths import shortest_paths as all_shortest_paths
from linkgraph.operators.redirects import redirect_chains as follow_redirects
from linkgraph.operators.related import related_articles as related_of
from linkgraph.operators.strong_components import strong_components as strong_components_of
from linkgraph.plans.report import graph_report
from linkgraph.session import fresh_folder, growing
from linkgraph.sinks import exports
from linkgraph.sinks.gexf import write_gexf
from linkgraph.sources.graph_store import graph_path, save_graph
from linkgraph.tables import GRAPH_EDGES, GRAPH_VERTICES, read_table

# Parameters of the sample searches.
PATTERN_START = "Lyfa Kygachéba"
BACKLINK_TITLE = "Lyfa Kygachéba"
#: Named elements and filters of each two-step search.
PATTERN_SEARCHES = (
    (("a", "e1", "b"), (patterns.Filter("e1", "internal_clickstream", ">", 500),)),
    (("b", "c"), (patterns.Filter("b", "category", "=", "history"), patterns.Filter("c", "category", "!=", "history"))),
    (("e2", "c"), (patterns.Filter("c", "clickstream", "<", 100),)),
)
#: Motifs and their filters: loops of three, chains of four steps, and well-used mutual links with a common target.
MOTIF_SEARCHES = (
    ("(a)-[]->(b);(b)-[]->(c);(c)-[]->(a)", ()),
    (
        "(a)-[]->(b);(b)-[]->(c);(c)-[]->(d);(d)-[]->(e)",
        (patterns.Filter("a", "id", "=", "Lyfa Kygachéba"), patterns.Filter("e", "category", "=", "history")),
    ),
    (
        "(a)-[e]->(b);(b)-[]->(a);(a)-[]->(c);(b)-[]->(c);(c)-[]->()",
        (patterns.Filter("e", "internal_clickstream", ">", 20),),
    ),
)
PATH_START = "Munö Maku Shuby"
PATH_END = "St. Becheru Beségy"
PATH_LIMIT = 4


def _g(spark: SparkSession, tables_dir: str) -> Graph:
    return saved_graph(spark, tables_dir)


def _edges_only(spark: SparkSession, tables_dir: str) -> Graph:
    """The cleaned edge table alone, for jobs that never read vertices (no vertex check)."""
    return Graph(spark.createDataFrame([], "id string"), clean_edges(read_table(spark, tables_dir, GRAPH_EDGES)))


def graph_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The saved graph opened as is: vertices with an id (repeats kept); edges with a null src dropped."""
    g = valid_graph(read_table(spark, tables_dir, GRAPH_VERTICES), read_table(spark, tables_dir, GRAPH_EDGES))
    return g.vertices


def graph_save(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save the graph under a name; read the vertices back."""
    g = Graph(read_table(spark, tables_dir, GRAPH_VERTICES), read_table(spark, tables_dir, GRAPH_EDGES))
    root = fresh_folder(spark, "saved-graphs")
    save_graph(g, root, "graph")
    return spark.read.parquet(graph_path(spark, root, "graph", "vertices"))


def connected_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    return saved_components(spark, tables_dir)


def strong_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages that readers can reach from each other in both directions: the wiki's navigable core and its islands."""
    g = _g(spark, tables_dir)
    return strong_components_of(spark, g.vertices, g.edges)


def component_bridges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links that alone hold two parts of the link graph together."""
    g = _g(spark, tables_dir)
    return bridges_of(spark, g.vertices, g.edges)


def related_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five reading suggestions for each article: those most often linked together with it."""
    return related_of(_g(spark, tables_dir))


def component_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.component_count(saved_components(spark, tables_dir))


def component_size_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.component_size_distribution(saved_components(spark, tables_dir))


def top_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = stats.top_components(saved_components(spark, tables_dir))
    return out.select(F.col("rank").cast("int"), "component", "size")


def pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    return saved_pagerank(spark, tables_dir)


def topic_pagerank(spark: SparkSession, tables_dir: str, topic: str = "history") -> DataFrame:
    """PageRank on the articles of one topic and the links between them."""
    g = _g(spark, tables_dir)
    return pagerank_of(spark, g.vertices.filter(F.col("category") == topic), g.edges)


def pagerank_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.pagerank_mean(saved_pagerank(spark, tables_dir))


def top_pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = stats.top_pagerank(saved_pagerank(spark, tables_dir))
    return out.select(F.col("rank").cast("int"), "id", "pagerank")


def top_pagerank_by_category(spark: SparkSession, tables_dir: str, per_topic: int = 3) -> DataFrame:
    """``category, rank, id, pagerank, clickstream``: the best-ranked pages of every topic."""
    g = _g(spark, tables_dir)
    ranked = growing(saved_pagerank(spark, tables_dir)).join(g.vertices.select("id", "category", "clickstream"), "id")
    w = Window.partitionBy("category").orderBy(F.desc(F.round("pagerank", 6)), F.asc("id"))
    # A row_number filter is planned as a per-partition top-k before the shuffle.
    top = ranked.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= per_topic)
    return top.select("category", F.col("rank").cast("int"), "id", "pagerank", "clickstream")


def transition_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    g = _g(spark, tables_dir)
    return weights_of(g.vertices, g.edges)


def graph_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.graph_size(_g(spark, tables_dir))


def in_degrees(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.in_degrees(_edges_only(spark, tables_dir))


def out_degrees(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.out_degrees(_edges_only(spark, tables_dir))


def average_degrees(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.average_degrees(_edges_only(spark, tables_dir))


def redirect_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.redirect_counts(_g(spark, tables_dir))


def namespace_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.namespace_counts(_g(spark, tables_dir))


def category_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.category_counts(_g(spark, tables_dir))


def click_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.click_coverage(_g(spark, tables_dir))


def top_clicked(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = stats.top_clicked(_g(spark, tables_dir))
    return out.select(F.col("rank").cast("int"), "id", "clickstream")


def top_clicked_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = stats.top_clicked_links(_edges_only(spark, tables_dir))
    return out.select(F.col("rank").cast("int"), "src", "dst", "clicks")


def category_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.category_traffic(_g(spark, tables_dir))


def degree_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.degree_distribution(_g(spark, tables_dir))


def graph_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole statistics report of the saved graph, recomputed on every run."""
    raw = load_graph(spark, tables_dir)
    g = Graph(kept(spark, raw.vertices, "vertices"), kept(spark, raw.edges, "edges"))
    components = kept(spark, components_of(spark, g.vertices, g.edges), "components")
    return graph_report(g, components, kept(spark, pagerank_of(spark, g.vertices, g.edges), "pagerank"))


def stats_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save the report as text and JSON; return the saved JSON rows."""
    folder = fresh_folder(spark, "stats")
    exports.stats_export(spark, graph_stats(spark, tables_dir), folder, "graph")
    return spark.read.json(posixpath.join(folder, "graph.json"))


def dangling_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.dangling_targets(_g(spark, tables_dir))


def broken_redirects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.broken_redirects(_g(spark, tables_dir))


def double_redirects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.double_redirects(_g(spark, tables_dir))


def redirect_chains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every redirect finally leads, and whether it ends at a page, a missing title or a loop."""
    return follow_redirects(spark, _g(spark, tables_dir))


def resolved_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.resolved_edges(_g(spark, tables_dir))


def orphan_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.orphan_articles(_g(spark, tables_dir))


def reciprocal_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.reciprocal_links(_edges_only(spark, tables_dir))


def category_link_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.category_link_matrix(_g(spark, tables_dir))


def link_click_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    distinct_rows = clean_edges(read_table(spark, tables_dir, GRAPH_EDGES).distinct())
    return quality.link_click_share(Graph(_g(spark, tables_dir).vertices, distinct_rows))


def link_click_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.link_click_ratio(_g(spark, tables_dir))


def redirect_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.redirect_traffic(_g(spark, tables_dir))


def uncategorized_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.uncategorized_articles(_g(spark, tables_dir))


def backlink_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.backlink_count(_g(spark, tables_dir), BACKLINK_TITLE)


def sanitize_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.sanitize_labels(_g(spark, tables_dir).vertices)


def align_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.align_columns(_g(spark, tables_dir))


def property_histogram(spark: SparkSession, tables_dir: str, prop: str = "category") -> DataFrame:
    return ranking.property_histogram(_g(spark, tables_dir).vertices, prop)


def property_ranking(spark: SparkSession, tables_dir: str, prop: str = "clickstream") -> DataFrame:
    return ranking.property_ranking(spark, _g(spark, tables_dir).vertices, prop)


def property_profile(spark: SparkSession, tables_dir: str, prop: str = "category", n: int = 10) -> DataFrame:
    return ranking.property_profile(spark, _g(spark, tables_dir).vertices, prop, n)


def ranked_export(spark: SparkSession, tables_dir: str, prop: str = "clickstream", n: int | None = None) -> DataFrame:
    """Export the vertices ranked by ``prop`` to a new CSV folder; return the rows written."""
    target = fresh_folder(spark, "ranked-export")
    return exports.ranked_export(spark, _g(spark, tables_dir).vertices, target, prop, n, "csv")


def vertex_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ranking.vertex_preview(_g(spark, tables_dir).vertices)


def edge_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ranking.edge_preview(_edges_only(spark, tables_dir).edges)


def one_hop_pattern(spark: SparkSession, tables_dir: str) -> DataFrame:
    return patterns.one_hop(_g(spark, tables_dir))


def flatten_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-hop matches as nested records, flattened to ``n1_*``, ``n2_*``, ``e_*`` columns."""
    return reshape.flatten(patterns.one_hop_matches(_g(spark, tables_dir)).select("n1", "n2", "e"))


def two_hop_pattern(spark: SparkSession, tables_dir: str) -> DataFrame:
    return patterns.two_hop_walks(_g(spark, tables_dir))


def anonymous_pattern(spark: SparkSession, tables_dir: str) -> DataFrame:
    return patterns.anonymous_next(_g(spark, tables_dir), PATTERN_START)


def pattern_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three two-step searches: well-used links that lead on, ways out of history, links to little-read pages."""
    g = _g(spark, tables_dir)
    found = [
        patterns.two_step_search(g, named, filters).select(F.lit(number).alias("search"), "*")
        for number, (named, filters) in enumerate(PATTERN_SEARCHES, 1)
    ]
    return reduce(DataFrame.unionByName, found)


def motif_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Searches for patterns of several steps, written as text: loops, long chains, mutual links."""
    g = _g(spark, tables_dir)
    found = [
        search_motif(g, motif, filters).select(F.lit(number).alias("search"), "vertices")
        for number, (motif, filters) in enumerate(MOTIF_SEARCHES, 1)
    ]
    return reduce(DataFrame.unionByName, found)


def suggest_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.suggest_topics(_g(spark, tables_dir))


def match_vertices(spark: SparkSession, tables_dir: str) -> DataFrame:
    g = _g(spark, tables_dir)
    ends = patterns.edge_ends(patterns.walk_edges(g))
    return g.vertices.join(ends, "id", "left_semi").select("id", "redirect_title", "category")


def match_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return patterns.walk_edges(_g(spark, tables_dir))


def shortest_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    return all_shortest_paths(spark, _g(spark, tables_dir), PATH_START, PATH_END, PATH_LIMIT)


def _export_subgraph(spark: SparkSession, g: Graph, result: DataFrame, folder: str) -> str:
    """Write the distinct vertices and edges of a match or path table as GEXF."""
    attrs = ("redirect_title", "namespace", "category")
    v = reshape.match_vertices(result, g.vertices, attrs)
    e = reshape.match_edges(result).join(g.edges, ["src", "dst"], "left")
    return write_gexf(spark, v, e, folder)


def pattern_search_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two-hop walks with the default filters; their subgraph is written as GEXF."""
    g = _g(spark, tables_dir)
    edges = patterns.walk_edges(g)
    vertices = g.vertices.join(patterns.edge_ends(edges), "id", "left_semi")
    write_gexf(spark, vertices, g.edges.join(edges, ["src", "dst"], "left_semi"), fresh_folder(spark, "pattern-gexf"))
    return patterns.two_hop_walks(g)


def shortest_path_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All shortest paths between the sample titles; their subgraph is written as GEXF."""
    g = _g(spark, tables_dir)
    paths = all_shortest_paths(spark, g, PATH_START, PATH_END, PATH_LIMIT)
    _export_subgraph(spark, g, paths, fresh_folder(spark, "path-gexf"))
    return paths


def subgraph_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The anonymous-pattern result of the sample title as a GEXF subgraph; returns the document lines."""
    g = _g(spark, tables_dir)
    hops = patterns.anonymous_next(g, PATTERN_START)
    matches = hops.select(
        F.struct(F.col("a_id").alias("id")).alias("a"),
        F.struct(F.col("a_id").alias("src"), F.col("b_id").alias("dst")).alias("e"),
        F.struct(F.col("b_id").alias("id")).alias("b"),
    )
    folder = _export_subgraph(spark, g, matches, fresh_folder(spark, "subgraph-gexf"))
    return spark.read.text(folder)


def gexf_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole saved graph as a GEXF document; returns its lines."""
    g = _g(spark, tables_dir)
    folder = write_gexf(spark, g.vertices, g.edges, fresh_folder(spark, "graph-gexf"))
    return spark.read.text(folder)

