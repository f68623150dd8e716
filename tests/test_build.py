"""The dump → graph build against the plain-Python rules in ``brute``."""

import math
import os
from collections import Counter

import brute
import pytest
from linkgraph_testdata import tables
from pyspark.sql import functions as F

from linkgraph.jobs import build_jobs as bj
from linkgraph.plans.build import STAGES, BuildInputs, GraphBuild, open_built_graph, rebuild
from linkgraph.tables import read_table

SCALES = ["sf0.001", "odd", "sf0.01"]


@pytest.fixture(scope="module", params=SCALES)
def data(request):
    return tables(request.param)


def test_dump_scan(spark, data):
    got = sorted(tuple(r) for r in bj.dump_scan(spark, data).collect())
    assert got == sorted(brute.records(data))


def test_parse_and_rejects(spark, data):
    recs = brute.records(data)
    want_pages = sorted(p for p in (brute.parse(x) for _, _, x in recs) if p is not None)
    want_rejects = sorted(r for r in recs if brute.parse(r[2]) is None)
    assert sorted(tuple(r) for r in bj.parse_pages(spark, data).collect()) == want_pages
    assert sorted(tuple(r) for r in bj.dump_rejects(spark, data).collect()) == want_rejects


def test_links_tags_redirects(spark, data):
    pages = brute.pages(data)
    want_links = Counter((t, d) for t, _, text in pages for d in brute.links_of(text))
    assert Counter(tuple(r) for r in bj.wiki_links(spark, data).collect()) == want_links
    want_tags = sorted((t, brute.tags_of(text)) for t, _, text in pages)
    assert sorted((r.title, list(r.tags)) for r in bj.category_tags(spark, data).collect()) == want_tags
    want_red = sorted((t, brute.redirect_of(text)) for t, _, text in pages if brute.redirect_of(text))
    assert sorted(tuple(r) for r in bj.redirects(spark, data).collect()) == want_red


def test_top_linked_pages(spark, data):
    pairs = {(t, d) for t, _, text in brute.pages(data) for d in brute.links_of(text)}
    indeg = Counter(d for _, d in pairs)
    want = sorted(indeg.items(), key=lambda x: (-x[1], x[0]))[:10]
    got = [(r.dst, r.in_degree) for r in bj.top_linked_pages(spark, data).orderBy("rank").collect()]
    assert got == want


def test_clickstream(spark, data):
    want = brute.clicks(data)
    got = [tuple(r) for r in bj.get_clickstream(spark, data).collect()]
    assert Counter(got) == Counter(c for c in want if c[2] in ("external", "link"))
    totals = Counter()
    for _, c, t, n in want:
        if t == "external":
            totals[c] += n
    assert dict((r.id, r.clickstream) for r in bj.click_totals(spark, data).collect()) == dict(totals)


def test_clickstream_scan_fails_on_malformed(spark, data):
    with pytest.raises(Exception, match="malformed clickstream line"):
        bj.clickstream_scan(spark, data).collect()


def test_map_categories(spark, data):
    got = {r.sub_category: r.category for r in bj.map_categories(spark, data).collect()}
    assert got == brute.category_map(data)


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


def test_build_graph(spark, data):
    want_v, want_e = brute.build(data)
    got_v = {r.id: r.asDict() for r in bj.build_graph(spark, data).collect()}
    assert set(got_v) == set(want_v)
    for i, w in want_v.items():
        g = got_v[i]
        for k in ("redirect_title", "namespace", "tag", "category", "clickstream", "component"):
            assert g[k] == w[k], (i, k, g[k], w[k])
        assert list(g["tags"]) == w["tags"]
        assert _close(g["pagerank"], w["pagerank"]), (i, g["pagerank"], w["pagerank"])
    got_e = {(r.src, r.dst): r for r in bj.final_edges(spark, data).collect()}
    assert set(got_e) == set(want_e)
    for k, w in want_e.items():
        assert got_e[k].internal_clickstream == w["internal_clickstream"]
        assert _close(got_e[k].weight, w["weight"])


def test_entry_top_pages(spark, data):
    want_v, _ = brute.build(data)
    ranked = [(v["id"], v["pagerank"]) for v in want_v.values() if v["pagerank"] is not None]
    want = [i for i, _ in sorted(ranked, key=lambda x: (-round(x[1], 6), x[0]))[:10]]
    got = [r.id for r in bj.entry_top_pages(spark, data).orderBy("rank").collect()]
    assert got == want


def test_built_graph_stats(spark, data):
    want_v, want_e = brute.build(data)
    rows = {(r.section, r.metric, r.key): r.value for r in bj.built_graph_stats(spark, data).collect()}
    assert rows[("size", "vertices", None)] == str(len(want_v))
    assert rows[("size", "edges", None)] == str(len(want_e))
    assert rows[("redirects", "redirects", None)] == str(sum(1 for v in want_v.values() if v["redirect_title"]))
    assert rows[("components", "count", None)] == str(len({v["component"] for v in want_v.values()}))
    assert rows[("clicks", "edges", None)] == str(sum(1 for e in want_e.values() if e["internal_clickstream"] is not None))
    ranked = sorted(((v["id"], v["pagerank"]) for v in want_v.values() if v["pagerank"] is not None),
                    key=lambda x: (-round(x[1], 6), x[0]))[:5]
    assert {k[2] for k in rows if k[:2] == ("pagerank", "top")} == {i for i, _ in ranked}


def test_unmatched_link_clicks(spark, data):
    pairs = {(t, d) for t, _, text in brute.pages(data) for d in brute.links_of(text)}
    sums = Counter()
    for p, c, t, n in brute.clicks(data):
        if t == "link":
            sums[(p, c)] += n
    want = {k: v for k, v in sums.items() if k not in pairs}
    got = {(r.prev_title, r.curr_title): r.n for r in bj.unmatched_link_clicks(spark, data).collect()}
    assert got == want


def test_intermediate_stages(spark, data):
    want_v, want_e = brute.build(data)
    raw = {r.id: r for r in bj.ingest_dump(spark, data).collect()}
    assert set(raw) == set(want_v)
    assert all(list(raw[i].tags) == v["tags"] and raw[i].namespace == v["namespace"] for i, v in want_v.items())
    cat = {r.id: (r.tag, r.category) for r in bj.join_vertex_categories(spark, data).collect()}
    assert cat == {i: (v["tag"], v["category"]) for i, v in want_v.items()}
    clicks = {r.id: r.clickstream for r in bj.join_vertex_clicks(spark, data).collect()}
    assert clicks == {i: v["clickstream"] for i, v in want_v.items()}
    edges = {(r.src, r.dst): r.internal_clickstream for r in bj.join_edge_clicks(spark, data).collect()}
    assert edges == {k: e["internal_clickstream"] for k, e in want_e.items()}


def test_same_name_with_new_inputs(spark, scratch):
    # Made-up clickstream: the second month has another count and is written over the first month's files.
    def stored(name, rows, schema):
        path = os.path.join(scratch, name)
        spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(path)
        return spark.read.parquet(path)

    def clicks(count):
        lines = [("f", 1, f"other-search\tA\texternal\t{count}")]
        build = GraphBuild(spark, os.path.join(scratch, "graph"), BuildInputs(
            stored("blocks", [], "dump_file string, block_no int, text string"),
            stored("lines", lines, "source_file string, line_no long, line string"),
            stored("lists", [], "list_file string, title string"),
        ))
        return [r.n for r in build.table("clicks_typed").collect()]

    assert clicks(10) == [10]
    assert clicks(20) == [20]


def test_origin_follows_files_and_options(spark, data):
    inputs = BuildInputs(*(read_table(spark, data, t) for t in ("dump_blocks", "clickstream_lines", "category_lists")))
    one, same, other = GraphBuild(spark, "r", inputs), GraphBuild(spark, "r", inputs), GraphBuild(spark, "r", inputs, tag_position=1)
    fewer = GraphBuild(spark, "r", BuildInputs(inputs.dump_blocks, inputs.clickstream_lines.filter("line_no > 1"), inputs.category_lists))
    assert [one.origin(s) for s in STAGES] == [same.origin(s) for s in STAGES]
    assert one.origin("vertices_raw") == other.origin("vertices_raw") == fewer.origin("vertices_raw")
    assert len({b.origin("vertices_final") for b in (one, other, fewer)}) == 3


def test_rebuild_with_late_clicks(spark, data, scratch):
    tables = [read_table(spark, data, t) for t in ("dump_blocks", "clickstream_lines", "category_lists")]
    late = F.col("source_file").endswith("-late.tsv")
    first = GraphBuild(spark, scratch, BuildInputs(tables[0], tables[1].filter(~late), tables[2]))
    before = {r.id: r.clickstream for r in first.run().vertices.collect()}
    times = {stage: os.stat(os.path.join(scratch, stage, "_SUCCESS")).st_mtime_ns for stage in STAGES}
    changed = {r.id: (r.before, r.after) for r in rebuild(GraphBuild(spark, scratch, BuildInputs(*tables))).collect()}
    want, want_edges = brute.build(data)
    assert changed == {i: (before[i], v["clickstream"]) for i, v in want.items() if v["clickstream"] != before[i]} and changed
    again = {stage for stage in STAGES if os.stat(os.path.join(scratch, stage, "_SUCCESS")).st_mtime_ns != times[stage]}
    assert again == {stage for stage, used in STAGES.items() if "clickstream_lines" in used}
    g = open_built_graph(spark, scratch)
    assert {r.id: (r.clickstream, r.component) for r in g.vertices.collect()} == {i: (v["clickstream"], v["component"]) for i, v in want.items()}
    assert {(r.src, r.dst): r.internal_clickstream for r in g.edges.collect()} == {k: e["internal_clickstream"] for k, e in want_edges.items()}
    assert rebuild(GraphBuild(spark, scratch, BuildInputs(*tables))).count() == 0
