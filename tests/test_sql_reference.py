"""Saved-graph queries against their reference SQL, run by DuckDB on the same tables."""

import math

import duckdb
import pytest
from linkgraph_testdata import tables

from linkgraph.jobs import build_jobs as bj
from linkgraph.jobs import graph_jobs as gj
from linkgraph.operators import components as cc
from linkgraph.operators import motifs as mo
from linkgraph.operators import pagerank as pr
from linkgraph.operators import patterns as pt
from linkgraph.operators import quality as q
from linkgraph.operators import ranking as rk
from linkgraph.operators import related as rl
from linkgraph.operators import strong_components as sc
from linkgraph.operators import stats as st
from linkgraph.plans import report as rp
from linkgraph.sources import categories as cat
from linkgraph.sources import clickstream as cs

CASES = {
    "graph_size": (gj.graph_size, st.GRAPH_SIZE_SQL),
    "in_degrees": (gj.in_degrees, st.IN_DEGREES_SQL),
    "out_degrees": (gj.out_degrees, st.OUT_DEGREES_SQL),
    "average_degrees": (gj.average_degrees, st.AVERAGE_DEGREES_SQL),
    "redirect_counts": (gj.redirect_counts, st.REDIRECT_COUNTS_SQL),
    "namespace_counts": (gj.namespace_counts, st.NAMESPACE_COUNTS_SQL),
    "category_counts": (gj.category_counts, st.CATEGORY_COUNTS_SQL),
    "click_coverage": (gj.click_coverage, st.CLICK_COVERAGE_SQL),
    "suggest_topics": (gj.suggest_topics, q.SUGGEST_TOPICS_SQL),
    "pattern_search": (gj.pattern_search, pt.PATTERN_SEARCH_SQL),
    "motif_search": (gj.motif_search, mo.MOTIF_SEARCH_SQL),
    "link_click_ratio": (gj.link_click_ratio, q.LINK_CLICK_RATIO_SQL),
    "top_clicked": (gj.top_clicked, st.TOP_CLICKED_SQL),
    "top_clicked_links": (gj.top_clicked_links, st.TOP_CLICKED_LINKS_SQL),
    "category_traffic": (gj.category_traffic, st.CATEGORY_TRAFFIC_SQL),
    "degree_distribution": (gj.degree_distribution, st.DEGREE_DISTRIBUTION_SQL),
    "dangling_targets": (gj.dangling_targets, q.DANGLING_TARGETS_SQL),
    "broken_redirects": (gj.broken_redirects, q.BROKEN_REDIRECTS_SQL),
    "double_redirects": (gj.double_redirects, q.DOUBLE_REDIRECTS_SQL),
    "resolved_edges": (gj.resolved_edges, q.RESOLVED_EDGES_SQL),
    "orphan_articles": (gj.orphan_articles, q.ORPHAN_ARTICLES_SQL),
    "reciprocal_links": (gj.reciprocal_links, q.RECIPROCAL_LINKS_SQL),
    "category_link_matrix": (gj.category_link_matrix, q.CATEGORY_LINK_MATRIX_SQL),
    "link_click_share": (gj.link_click_share, q.LINK_CLICK_SHARE_SQL),
    "redirect_traffic": (gj.redirect_traffic, q.REDIRECT_TRAFFIC_SQL),
    "uncategorized_articles": (gj.uncategorized_articles, q.UNCATEGORIZED_ARTICLES_SQL),
    "backlink_count": (gj.backlink_count, q.BACKLINK_COUNT_SQL),
    "sanitize_labels": (gj.sanitize_labels, q.SANITIZE_LABELS_SQL),
    "align_columns": (gj.align_columns, q.ALIGN_COLUMNS_SQL),
    "connected_components": (gj.connected_components, cc.CONNECTED_COMPONENTS_SQL),
    "strong_components": (gj.strong_components, sc.STRONG_COMPONENTS_SQL),
    "related_articles": (gj.related_articles, rl.RELATED_ARTICLES_SQL),
    "component_count": (gj.component_count, cc.COMPONENT_COUNT_SQL),
    "component_size_distribution": (gj.component_size_distribution, cc.COMPONENT_SIZE_DISTRIBUTION_SQL),
    "top_components": (gj.top_components, cc.TOP_COMPONENTS_SQL),
    "pagerank": (gj.pagerank, pr.PAGERANK_SQL),
    "pagerank_mean": (gj.pagerank_mean, pr.PAGERANK_MEAN_SQL),
    "top_pagerank": (gj.top_pagerank, pr.TOP_PAGERANK_SQL),
    "top_pagerank_by_category": (gj.top_pagerank_by_category, pr.TOP_PAGERANK_BY_CATEGORY_SQL),
    "transition_weights": (gj.transition_weights, pr.TRANSITION_WEIGHTS_SQL),
    "one_hop_pattern": (gj.one_hop_pattern, pt.ONE_HOP_SQL),
    "two_hop_pattern": (gj.two_hop_pattern, pt.TWO_HOP_SQL),
    "match_vertices": (gj.match_vertices, pt.MATCH_VERTICES_SQL),
    "match_edges": (gj.match_edges, pt.MATCH_EDGES_SQL),
    "anonymous_pattern": (gj.anonymous_pattern, pt.ANONYMOUS_SQL),
    "flatten_matches": (gj.flatten_matches, pt.FLATTEN_MATCHES_SQL),
    "property_histogram": (gj.property_histogram, rk.PROPERTY_HISTOGRAM_SQL),
    "property_ranking": (gj.property_ranking, rk.PROPERTY_RANKING_SQL),
    "property_profile": (gj.property_profile, rk.PROPERTY_PROFILE_SQL),
    "vertex_preview": (gj.vertex_preview, rk.VERTEX_PREVIEW_SQL),
    "edge_preview": (gj.edge_preview, rk.EDGE_PREVIEW_SQL),
    "ranked_export": (gj.ranked_export, rk.RANKED_EXPORT_SQL),
    "graph_load": (gj.graph_load, rk.GRAPH_LOAD_SQL),
    "graph_save": (gj.graph_save, rk.GRAPH_SAVE_SQL),
    "category_scan": (bj.category_scan, cat.CATEGORY_SCAN_SQL),
    "map_categories": (bj.map_categories, cat.MAP_CATEGORIES_SQL),
    "category_conflicts": (bj.category_conflicts, cat.CATEGORY_CONFLICTS_SQL),
    "clickstream_rejects": (bj.clickstream_rejects, cs.CLICKSTREAM_REJECTS_SQL),
    "get_clickstream": (bj.get_clickstream, cs.GET_CLICKSTREAM_SQL),
    "click_totals": (bj.click_totals, cs.CLICK_TOTALS_SQL),
    "graph_stats": (gj.graph_stats, rp.GRAPH_STATS_SQL),
}


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def duck(tables_dir, sql):
    con = duckdb.connect()
    for t in ("graph_vertices", "graph_edges", "category_lists", "clickstream_lines"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{tables_dir}/{t}.parquet'")
    return [tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()]


# Queries that do not read the cleaned vertex table; the others fail on the odd tables.
EDGE_ONLY = {
    "in_degrees", "out_degrees", "average_degrees", "reciprocal_links", "top_clicked_links", "edge_preview",
    "graph_load", "graph_save", "category_scan", "map_categories", "category_conflicts", "clickstream_rejects",
    "get_clickstream", "click_totals",
}


@pytest.mark.parametrize("data", ["sf0.001", "odd", "sf0.01"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, data, name):
    fn, sql = CASES[name]
    d = tables(data)
    if data == "odd" and name not in EDGE_ONLY:
        # The odd tables hold ids with two differing vertex rows: the job must fail.
        with pytest.raises(Exception, match="share the id"):
            fn(spark, d).collect()
        return
    got = [tuple(_norm(x) for x in r) for r in fn(spark, d).collect()]
    want = duck(d, sql)
    assert sorted(got, key=_key) == sorted(want, key=_key)
