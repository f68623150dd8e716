"""Random small graphs: components against union-find, PageRank against power iteration,
shortest paths against breadth-first enumeration. Graphs include self-loops, repeated
pairs, links to missing pages and isolated vertices."""

import math

import brute
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from linkgraph.graph import Graph, clean_edges
from linkgraph.operators.components import connected_components
from linkgraph.operators.pagerank import pagerank
from linkgraph.operators.paths import shortest_paths
from test_graph_queries import _all_shortest

NAMES = [f"P{i}" for i in range(12)] + ["Missing"]

graphs = st.tuples(
    st.lists(st.tuples(st.sampled_from(NAMES[:12]), st.sampled_from(["0", "4"]), st.sampled_from(["history", None])),
             min_size=1, max_size=12, unique_by=lambda t: t[0]),
    st.lists(st.tuples(st.sampled_from(NAMES), st.sampled_from(NAMES)), max_size=30),
)

SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))


def _graph(spark, verts, pairs):
    v = spark.createDataFrame(
        [(i, None, ns, cat) for i, ns, cat in verts],
        "id string, redirect_title string, namespace string, category string",
    )
    e = spark.createDataFrame([(s, d, None) for s, d in pairs], "src string, dst string, internal_clickstream long")
    return Graph(v, clean_edges(e))


@SETTINGS
@given(graphs)
def test_components_match_union_find(spark, g):
    verts, pairs = g
    graph = _graph(spark, verts, pairs)
    got = {r.id: r.component for r in connected_components(spark, graph.vertices, graph.edges).collect()}
    assert got == brute.components({v[0] for v in verts}, pairs)


@SETTINGS
@given(graphs)
def test_pagerank_matches_power_iteration(spark, g):
    verts, pairs = g
    graph = _graph(spark, verts, pairs)
    ranked = {i for i, ns, cat in verts if ns == "0" and cat is not None}
    want = brute.pagerank(ranked, set(pairs))
    got = {r.id: r.pagerank for r in pagerank(spark, graph.vertices, graph.edges).collect()}
    assert set(got) == set(want)
    for k, x in want.items():
        assert math.isclose(got[k], x, rel_tol=1e-9, abs_tol=1e-12)


@SETTINGS
@given(graphs, st.sampled_from(NAMES), st.sampled_from(NAMES), st.integers(min_value=1, max_value=4))
def test_shortest_paths_match_enumeration(spark, g, a, b, limit):
    verts, pairs = g
    graph = _graph(spark, verts, pairs)
    ids = {v[0] for v in verts}
    want = sorted(_all_shortest(ids, set(pairs), a, b, limit))
    got = sorted(list(r.vertices) for r in shortest_paths(spark, graph, a, b, limit).collect())
    assert got == want
