"""Saved-graph algorithms, searches and reports against plain-Python versions."""

import math
from collections import defaultdict, deque

import brute
import pytest
from linkgraph_testdata import tables

from linkgraph.jobs import graph_jobs as gj
from linkgraph.operators.components import connected_components
from linkgraph.operators.enrich import vertex_clicks
from linkgraph.operators.pagerank import transition_weights

SCALES = ["sf0.001", "sf0.01"]


@pytest.fixture(scope="module", params=SCALES)
def data(request):
    return tables(request.param)


@pytest.fixture(scope="module")
def graph(data):
    return brute.saved_graph(data)


def _ranked(v):
    return {i for i, r in v.items() if r[2] == "0" and r[1] is None and r[5] is not None}


def test_connected_components(spark, data, graph):
    v, e = graph
    want = brute.components(set(v), e)
    got = {r.id: r.component for r in gj.connected_components(spark, data).collect()}
    assert got == want


def test_component_reports(spark, data, graph):
    v, e = graph
    comp = brute.components(set(v), e)
    sizes = defaultdict(int)
    for c in comp.values():
        sizes[c] += 1
    assert gj.component_count(spark, data).first().components == len(sizes)
    top = sorted(sizes.items(), key=lambda x: (-x[1], x[0]))[:5]
    assert [(r.component, r.size) for r in gj.top_components(spark, data).orderBy("rank").collect()] == top
    hist = defaultdict(int)
    for s in sizes.values():
        hist[s] += 1
    assert {r.size: r.components for r in gj.component_size_distribution(spark, data).collect()} == dict(hist)


def test_pagerank(spark, data, graph):
    v, e = graph
    want = brute.pagerank(_ranked(v), e)
    got = {r.id: r.pagerank for r in gj.pagerank(spark, data).collect()}
    assert set(got) == set(want)
    for k in want:
        assert math.isclose(got[k], want[k], rel_tol=1e-9)
    mean = gj.pagerank_mean(spark, data).first().mean
    assert math.isclose(mean, 1.0, rel_tol=1e-9)
    top = sorted(want.items(), key=lambda x: (-round(x[1], 6), x[0]))[:5]
    assert [r.id for r in gj.top_pagerank(spark, data).orderBy("rank").collect()] == [i for i, _ in top]


def test_transition_weights(spark, data, graph):
    v, e = graph
    ranked = _ranked(v)
    pairs = [(s, d) for s, d in e if s in ranked and d in ranked]
    out = defaultdict(int)
    for s, _ in pairs:
        out[s] += 1
    got = {(r.src, r.dst): r.weight for r in gj.transition_weights(spark, data).collect()}
    assert got == {(s, d): 1 / out[s] for s, d in pairs}


def test_top_pagerank_by_category(spark, data, graph):
    v, e = graph
    pr = brute.pagerank(_ranked(v), e)
    by_cat = defaultdict(list)
    for i, x in pr.items():
        by_cat[v[i][5]].append((i, x))
    want = {
        (c, k + 1, i)
        for c, xs in by_cat.items()
        for k, (i, _) in enumerate(sorted(xs, key=lambda t: (-round(t[1], 6), t[0]))[:3])
    }
    got = {(r.category, r.rank, r.id) for r in gj.top_pagerank_by_category(spark, data).collect()}
    assert got == want


def _all_shortest(v, e, s, t, limit):
    if s not in v or t not in v:
        return []
    if s == t:
        return [[s]]
    adj = defaultdict(list)
    for a, b in e:
        if a in v and b in v:
            adj[a].append(b)
    dist = {s: 0}
    q = deque([s])
    while q:
        x = q.popleft()
        for y in adj[x]:
            if y not in dist:
                dist[y] = dist[x] + 1
                q.append(y)
    if t not in dist or dist[t] > limit:
        return []
    paths = []

    def walk(path):
        x = path[-1]
        if x == t:
            paths.append(path)
            return
        for y in adj[x]:
            if dist.get(y) == dist[x] + 1 and dist[y] <= dist[t]:
                walk(path + [y])

    walk([s])
    return [p for p in paths if len(p) - 1 == dist[t]]


def test_shortest_paths(spark, data, graph):
    v, e = graph
    want = sorted(_all_shortest(v, e, gj.PATH_START, gj.PATH_END, gj.PATH_LIMIT))
    got = sorted(list(r.vertices) for r in gj.shortest_paths(spark, data).collect())
    assert got == want
    assert all(r.length == len(r.vertices) - 1 for r in gj.shortest_paths(spark, data).collect())


def test_two_hop_and_matches(spark, data, graph):
    v, e = graph
    hist = {i for i, r in v.items() if r[5] == "history"}
    pairs = [(s, d) for s, d in e if s in v and d in v]
    out = defaultdict(list)
    for s, d in pairs:
        out[s].append(d)
    want = {(a, b, c) for a, b in pairs if a in hist for c in out[b] if c in hist}
    got = [tuple(r) for r in gj.two_hop_pattern(spark, data).collect()]
    assert len(got) == len(set(got)) and set(got) == want
    ids = {x for w in want for x in w}
    assert {(r.id, r.redirect_title, r.category) for r in gj.match_vertices(spark, data).collect()} == {
        (i, v[i][1], v[i][5]) for i in ids
    }
    assert {tuple(r) for r in gj.match_edges(spark, data).collect()} == {
        p for a, b, c in want for p in ((a, b), (b, c))
    }
    assert {tuple(r) for r in gj.pattern_search_export(spark, data).collect()} == want


def test_one_hop_anonymous_backlinks(spark, data, graph):
    v, e = graph
    one = {(s, d): c for (s, d), c in e.items() if s in v and d in v}
    assert {(r.n1_id, r.n2_id): r.internal_clickstream for r in gj.one_hop_pattern(spark, data).collect()} == one
    srcs = {s for s, _ in e}
    start = gj.PATTERN_START
    want = {(start, b) for (s, b) in e if s == start and start in v and b in v and b in srcs}
    assert {tuple(r) for r in gj.anonymous_pattern(spark, data).collect()} == want
    flat = gj.flatten_matches(spark, data)
    assert len(flat.columns) == 17 and flat.count() == len(one)


def test_property_queries(spark, data, graph):
    v, _ = graph
    ranked = sorted(v.values(), key=lambda r: (r[6] is None, -(r[6] or 0), r[0]))
    got = {r.id: (r.value, r.rank) for r in gj.property_ranking(spark, data).collect()}
    assert got == {r[0]: (r[6], k + 1) for k, r in enumerate(ranked)}
    exported = gj.ranked_export(spark, data).orderBy("row_id").collect()
    assert [r.id for r in exported] == [r[0] for r in ranked]
    assert [r.row_id for r in exported] == list(range(1, len(ranked) + 1))
    counts = defaultdict(int)
    for r in v.values():
        counts[r[5] if r[5] is not None else "no value"] += 1
    assert {r.value: r["count"] for r in gj.property_histogram(spark, data).collect()} == dict(counts)
    bars = sorted(counts.items(), key=lambda x: (-x[1], x[0]))[:10]
    got_bars = [(r.label, r.amount) for r in gj.property_profile(spark, data).orderBy("rank").collect()]
    assert got_bars == bars


def test_previews(spark, data, graph):
    v, e = graph
    got = gj.vertex_preview(spark, data).collect()
    assert [r.id for r in got] == sorted(v)[:500]
    assert all(r.tags == "Array(" + ", ".join(v[r.id][3]) + ")" for r in got)
    assert [(r.src, r.dst) for r in gj.edge_preview(spark, data).collect()] == sorted(e)[:500]


def test_graph_stats(spark, data, graph):
    v, e = graph
    rows = {(r.section, r.metric, r.key): r.value for r in gj.graph_stats(spark, data).collect()}
    assert rows[("size", "vertices", None)] == str(len(v))
    assert rows[("size", "edges", None)] == str(len(e))
    dsts = {d for _, d in e}
    assert rows[("degrees", "average_in", None)] == f"{len(e) / len(dsts):.6f}"
    assert rows[("components", "count", None)] == str(len(set(brute.components(set(v), e).values())))
    assert float(rows[("pagerank", "mean", None)]) == pytest.approx(1.0)
    assert rows[("redirects", "redirects", None)] == str(sum(1 for r in v.values() if r[1] is not None))


def _chain(v, start):
    seen = [start]
    cur = v[start][1]
    hops = 1
    while True:
        row = v.get(cur)
        if cur in seen:
            return cur, hops, "loop"
        if row is None:
            return cur, hops, "missing"
        if row[1] is None:
            return cur, hops, "page"
        seen.append(cur)
        cur = row[1]
        hops += 1


def test_redirect_chains(spark, data, graph):
    v, _ = graph
    want = {i: _chain(v, i) for i, r in v.items() if r[1] is not None}
    got = {r.id: (r.final_title, r.hops, r.status) for r in gj.redirect_chains(spark, data).collect()}
    assert got == want


def test_redirect_chain_cases(spark):
    # Made-up titles: a chain to a page, a self-redirect, a two-cycle, a missing target, a long chain.
    rows = [("A", "B"), ("B", "C"), ("C", None), ("D", "D"), ("E", "F"), ("F", "E"), ("G", "Nowhere")]
    rows += [(f"L{i}", f"L{i + 1}") for i in range(50)] + [("L50", None)]
    v = {i: (i, r) for i, r in rows}
    from linkgraph.graph import Graph
    from linkgraph.operators.redirects import redirect_chains

    vdf = spark.createDataFrame(rows, "id string, redirect_title string")
    g = Graph(vdf, spark.createDataFrame([], "src string, dst string, internal_clickstream long"))
    got = {r.id: (r.final_title, r.hops, r.status) for r in redirect_chains(spark, g).collect()}
    assert got == {i: _chain(v, i) for i, r in rows if r is not None}
    assert got["D"] == ("D", 1, "loop") and got["A"] == ("C", 2, "page") and got["L0"] == ("L50", 50, "page")


def test_topic_pagerank_sees_only_its_topic(spark):
    # Made-up pages: two history articles that link to each other, one of them also to a page of another topic.
    from linkgraph.graph import Graph
    from linkgraph.operators.pagerank import pagerank

    rows = [("A", None, "0", "history"), ("B", None, "0", "history"), ("C", None, "0", "nature")]
    v = spark.createDataFrame(rows, "id string, redirect_title string, namespace string, category string")
    e = spark.createDataFrame([("A", "B"), ("B", "A"), ("A", "C"), ("C", "A")], "src string, dst string")
    got = {r.id: r.pagerank for r in pagerank(spark, v.filter("category = 'history'"), e).collect()}
    assert got == {"A": pytest.approx(1.0), "B": pytest.approx(1.0)}


def test_filter_on_unknown_element_fails(spark, graph):
    from linkgraph.graph import Graph
    from linkgraph.operators.patterns import Filter, two_hop_walks

    v = spark.createDataFrame([("A", "x")], "id string, category string")
    g = Graph(v, spark.createDataFrame([("A", "A", 1)], "src string, dst string, internal_clickstream long"))
    with pytest.raises(ValueError, match="no element z"):
        two_hop_walks(g, [Filter("z", "category", "=", "x")])


def test_two_step_search_with_anonymous_middle(spark):
    # Made-up titles: X is no vertex.
    from linkgraph.graph import Graph
    from linkgraph.operators.patterns import Filter, two_step_search

    v = spark.createDataFrame([("A", 1), ("B", 2)], "id string, clickstream long")
    e = spark.createDataFrame([("A", "B", 5), ("B", "X", None), ("X", "A", 7)], "src string, dst string, internal_clickstream long")
    g = Graph(v, e)
    got = {(r.a_id, r.c_id) for r in two_step_search(g, ("a", "c")).collect()}
    assert got == {("A", "A"), ("A", "B"), ("B", "A"), ("B", "B")}
    assert [tuple(r) for r in two_step_search(g, ("b",), (Filter("b", "clickstream", ">", 1),)).collect()] == [(None,) * 3 + ("B",) + (None,) * 3]
    for wrong in (Filter("c", "clickstream", ">", 1), Filter("b", "size", ">", 1)):
        with pytest.raises(ValueError):
            two_step_search(g, ("b",), (wrong,))


def test_share_of_repeated_edge_rows(spark, scratch):
    # Made-up rows: the same edge row twice counts once.
    import os

    v = spark.createDataFrame([("A", 10), ("B", 10)], "id string, clickstream long")
    e = spark.createDataFrame([("A", "B", 30), ("A", "B", 30)], "src string, dst string, internal_clickstream long")
    v.write.parquet(os.path.join(scratch, "graph_vertices.parquet"))
    e.write.parquet(os.path.join(scratch, "graph_edges.parquet"))
    got = {r.id: r.internal for r in gj.link_click_share(spark, scratch).collect()}
    assert got == {"A": 0, "B": 30}


def test_tables_that_grow_with_the_graph_are_not_broadcast(spark):
    v = spark.createDataFrame([("a", "0", None, "x"), ("b", "0", None, "x")], "id string, namespace string, redirect_title string, category string")
    e = spark.createDataFrame([("a", "b"), ("b", "a"), ("a", "gone")], "src string, dst string")
    visits = spark.createDataFrame([("a", 3)], "id string, clickstream long")
    weights, clicked = transition_weights(v, e), vertex_clicks(v, visits)
    assert {tuple(r) for r in weights.collect()} == {("a", "b", 1.0), ("b", "a", 1.0)}
    assert {(r.id, r.clickstream) for r in clicked.collect()} == {("a", 3), ("b", None)}
    for found in (weights, clicked):
        assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


def test_component_names_are_not_broadcast(spark):
    v, e = spark.createDataFrame([("a",), ("b",), ("c",)], "id string"), spark.createDataFrame([("b", "a")], "src string, dst string")
    found = connected_components(spark, v, e)
    assert {tuple(r) for r in found.collect()} == {("a", "a"), ("b", "a"), ("c", "c")}
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
