"""A ten-page wiki built end to end, with expected values worked out by hand.

The pages, clicks and lists are made up for the test. The dump is cut into blocks of
several sizes (tags and entities split anywhere), one block is repeated and a second
file ends in the middle of a page.
"""

import bz2
import os
import xml.etree.ElementTree as ET
from xml.sax.saxutils import escape

import pytest

from linkgraph.operators.paths import shortest_paths
from linkgraph.operators.patterns import two_hop_walks
from linkgraph.plans.build import BuildInputs, GraphBuild, file_inputs, important_links, open_built_graph
from linkgraph.sinks.gexf import write_gexf
from linkgraph.sources import dump
from linkgraph.sources.categories import TOPICS

PAGES = [
    ("Alpha", "0", "[[Beta]] [[beta|again]] [[Gamma#History]] [[Missing]] [[User:Bob]] [[#Top]]\n"
     "[http://example.org x] [[Category:First]] [[Category:Modern art]]"),
    ("Beta", "0", "[[Delta]] [[Category:First]] [[Category:Algebra]]"),
    ("Gamma", "0", "[[Delta]] [[Old_name]] [[Category:Paris, Texas]] [[Category:Algebra]]"),
    ("Delta", "0", "[[Alpha]] [[R&D]] [[Category:First]] [[Category:Shared]]"),
    ("R&D", "0", "[[Category:First]] [[Category:Algebra]]"),
    ("Old name", "0", "#REDIRECT [[Alpha]]"),
    ("Island", "0", "No links. <!-- [[Hidden]] --> {{Box|[[Templated]] {{Inner|[[Deeper]]}}}}"),
    ("Wikipedia:About", "4", "[[Help:Links]] [[Category:First]]"),
    ("Help:Links", "12", "Plain text."),
]


def page_xml(title, ns, text):
    return (
        f"  <page>\n    <title>{escape(title)}</title>\n    <ns>{ns}</ns>\n    <revision>\n"
        f"      <text bytes=\"{len(text)}\" xml:space=\"preserve\">{escape(text)}</text>\n"
        "    </revision>\n  </page>\n"
    )


def dump_text():
    head = '<mediawiki xml:lang="en">\n  <siteinfo>\n    <sitename>Testwiki</sitename>\n  </siteinfo>\n'
    broken = "  <page>\n    <title>Broken</title>\n    <ns>0</ns>\n    <revision>\n      <text>never closed\n    </revision>\n  </page>\n"
    body = "".join(page_xml(*p) for p in PAGES[:4]) + broken + "".join(page_xml(*p) for p in PAGES[4:])
    return head + body + "</mediawiki>\n"


# A second file that stops inside a page: the cut page is no record.
TRUNCATED = "<mediawiki>\n" + page_xml("Tail page", "0", "[[Alpha]]") + "  <page>\n    <title>Cut"

CLICKS = [
    "other-search\tAlpha\texternal\t100",
    "other-empty\tAlpha\texternal\t50",
    "other-search\tOld_name\texternal\t10",
    "Alpha\tBeta\tlink\t30",
    "Gamma\tOld_name\tlink\t12",
    "Beta\tAlpha\tlink\t11",
    "Alpha\tDelta\tother\t99",
    "prev\tcurr\ttype\tn",
]
LISTS = [("culture_depth4.csv", "Modern_art"), ("culture_depth4.csv", "Shared"),
         ("mathematics_depth4.csv", "Algebra"), ("mathematics_depth4.csv", "Shared")]

EXPECTED_VERTICES = {
    # id: (redirect_title, tag, category, clickstream, component, pagerank)
    "Alpha": (None, "Modern_art", "culture", 150, "Alpha", 0.848884),
    "Beta": (None, "Algebra", "mathematics", None, "Alpha", 1.068921),
    "Gamma": (None, "_Texas", None, None, "Alpha", None),
    "Delta": (None, "Shared", "culture", None, "Alpha", 1.233310),
    "R&D": (None, "Algebra", "mathematics", None, "Alpha", 0.848884),
    "Old name": ("Alpha", None, None, 10, "Alpha", None),
    "Island": (None, None, None, None, "Island", None),
    "Wikipedia:About": (None, None, None, None, "Help:Links", None),
    "Help:Links": (None, None, None, None, "Help:Links", None),
    "Tail page": (None, None, None, None, "Alpha", None),
}
EXPECTED_EDGES = {
    ("Alpha", "Beta"): (30, 1.0),
    ("Alpha", "Gamma"): (None, None),
    ("Alpha", "Missing"): (None, None),
    ("Beta", "Delta"): (None, 1.0),
    ("Gamma", "Delta"): (None, None),
    ("Gamma", "Old name"): (12, None),
    ("Delta", "Alpha"): (None, 0.5),
    ("Delta", "R&D"): (None, 0.5),
    ("Old name", "Alpha"): (None, None),
    ("Wikipedia:About", "Help:Links"): (None, None),
    ("Tail page", "Alpha"): (None, None),
}


def blocks_of(spark, size):
    rows = []
    for name, text in (("wiki-1.xml", dump_text()), ("wiki-2.xml", TRUNCATED)):
        for i in range(0, len(text), size):
            rows.append((name, i // size, text[i : i + size]))
    rows.append(rows[1])  # a repeated block row
    return spark.createDataFrame(rows, "dump_file string, block_no int, text string")


def inputs(spark, size):
    lines = spark.createDataFrame(
        [("clicks-1.tsv", i + 1, line) for i, line in enumerate(CLICKS)], "source_file string, line_no long, line string"
    )
    lists = spark.createDataFrame(
        [(f, str(i + 1), t, "1", "14", None, None) for i, (f, t) in enumerate(LISTS)],
        "list_file string, number string, title string, pageid string, namespace string, length string, touched string",
    )
    return BuildInputs(blocks_of(spark, size), lines, lists)


@pytest.mark.parametrize("size", [7, 31, 200, 100_000])
def test_records_do_not_depend_on_cutting(spark, size):
    got = sorted((r.dump_file, r.page_offset) for r in dump.dump_scan(blocks_of(spark, size)).collect())
    text = dump_text()
    want = []
    start = 0
    while (i := text.find("<page>", start)) >= 0:
        want.append(("wiki-1.xml", len(text[:i].encode("utf-8"))))
        start = i + 1
    want.append(("wiki-2.xml", TRUNCATED.index("<page>")))
    assert got == sorted(want)


def test_record_runs_from_first_start_to_next_end(spark, scratch):
    text = "</page>é<page>A<page>B</page></page> x<page>C</page><page>D</page><page>E"
    want = [(9, "<page>A<page>B</page>"), (39, "<page>C</page>"), (53, "<page>D</page>")]
    for size in (1, 2, 5, 8, 13, 40, 100):
        rows = [("w", i // size, text[i : i + size]) for i in range(0, len(text), size)]
        blocks = spark.createDataFrame(rows, "dump_file string, block_no int, text string")
        assert sorted((r.page_offset, r.xml) for r in dump.dump_scan(blocks).collect()) == want, size
    path = os.path.join(scratch, "w.xml")
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    assert sorted(r.xml for r in dump.dump_text_records(spark, path).collect()) == sorted(x for _, x in want)


def test_build_from_files(spark, scratch):
    folder = os.path.join(scratch, "raw")
    os.makedirs(folder)
    files = {"wiki-1.xml.bz2": bz2.compress(dump_text().encode()), "wiki-2.xml": TRUNCATED.encode()}
    files["clicks.tsv"] = "".join(f"{line}\n" for line in CLICKS).encode()
    for topic in TOPICS:
        name = f"{topic}_depth4.csv"
        rows = "".join(f"{i},{t},1,14,,\n" for i, (f, t) in enumerate(LISTS) if f == name)
        files[name] = f"number,title,pageid,namespace,length,touched\n{rows}".encode()
    for name, data in files.items():
        with open(os.path.join(folder, name), "wb") as f:
            f.write(data)
    dumps = [os.path.join(folder, n) for n in ("wiki-1.xml.bz2", "wiki-2.xml")]
    raw = file_inputs(spark, dumps, os.path.join(folder, "clicks.tsv"), folder)
    build = GraphBuild(spark, os.path.join(scratch, "from-files"), raw)
    check_vertices(build.run())
    check_edges_and_rejects(build)
    assert build.table("clickstream_rejects").count() == 1


@pytest.fixture(scope="module")
def built(spark):
    import tempfile

    root = tempfile.mkdtemp(prefix="linkgraph-golden-")
    build = GraphBuild(spark, root, inputs(spark, 31))
    return build, build.run()


def check_vertices(g):
    got = {r.id: r for r in g.vertices.collect()}
    assert set(got) == set(EXPECTED_VERTICES)
    for i, (red, tag, cat, clicks, comp, pr) in EXPECTED_VERTICES.items():
        r = got[i]
        assert (r.redirect_title, r.tag, r.category, r.clickstream, r.component) == (red, tag, cat, clicks, comp), i
        assert (r.pagerank is None) == (pr is None), i
        if pr is not None:
            assert round(r.pagerank, 6) == pr, i
    assert got["Help:Links"].namespace == "12"


def check_edges_and_rejects(build):
    g = build.run()
    got = {(r.src, r.dst): (r.internal_clickstream, r.weight) for r in g.edges.collect()}
    assert got == EXPECTED_EDGES
    rejects = build.table("dump_rejects").collect()
    assert [r.xml.split("<title>")[1].split("<")[0] for r in rejects] == ["Broken"]


def test_golden_build(built):
    build, g = built
    check_vertices(g)
    check_edges_and_rejects(build)
    bad_lines = build.table("clickstream_rejects").collect()
    assert [r.line_no for r in bad_lines] == [8]


def test_golden_searches(spark, built):
    _, g = built
    paths = sorted(list(r.vertices) for r in shortest_paths(spark, g, "Alpha", "Delta").collect())
    assert paths == [["Alpha", "Beta", "Delta"], ["Alpha", "Gamma", "Delta"]]
    assert shortest_paths(spark, g, "Alpha", "Island").count() == 0
    long = sorted(list(r.vertices) for r in shortest_paths(spark, g, "Old name", "R&D").collect())
    assert long == [["Old name", "Alpha", "Beta", "Delta", "R&D"], ["Old name", "Alpha", "Gamma", "Delta", "R&D"]]
    assert shortest_paths(spark, g, "Old name", "R&D", limit=3).count() == 0
    assert [list(r.vertices) for r in shortest_paths(spark, g, "Island", "Island").collect()] == [["Island"]]
    walks = {tuple(r) for r in two_hop_walks(g, ()).filter("a_id = 'Alpha'").collect()}
    assert walks == {("Alpha", "Beta", "Delta"), ("Alpha", "Gamma", "Delta"), ("Alpha", "Gamma", "Old name")}


def test_golden_gexf(spark, built, scratch):
    _, g = built
    out = os.path.join(scratch, "graph.gexf")
    write_gexf(spark, g.vertices, g.edges, out)
    parts = sorted(f for f in os.listdir(out) if f.startswith("part-"))
    doc = "".join(open(os.path.join(out, f), encoding="utf-8").read() for f in parts)
    root = ET.fromstring(doc)
    ns = {"g": "http://gexf.net/1.2"}
    nodes = root.findall(".//g:node", ns)
    edges = root.findall(".//g:edge", ns)
    assert {n.get("id") for n in nodes} == set(EXPECTED_VERTICES)
    inside = [e for e in EXPECTED_EDGES if set(e[:2]) <= set(EXPECTED_VERTICES)]
    assert {(e.get("source"), e.get("target")) for e in edges} == {tuple(e[:2]) for e in inside}
    assert len(edges) == len(inside) < len(EXPECTED_EDGES) and len({e.get("id") for e in edges}) == len(edges)
    rd = next(n for n in nodes if n.get("id") == "R&D")
    assert rd.get("label") == "R&D"


def test_golden_ranked_only(spark, built):
    build, _ = built
    ranked = build.run(ranked_only=True)
    assert {r.id for r in ranked.vertices.collect()} == {"Alpha", "Beta", "Delta", "R&D"}
    assert {(r.src, r.dst) for r in ranked.edges.collect()} == {
        ("Alpha", "Beta"), ("Beta", "Delta"), ("Delta", "Alpha"), ("Delta", "R&D")
    }
    paths = [list(r.vertices) for r in shortest_paths(spark, ranked, "Alpha", "Delta").collect()]
    assert paths == [["Alpha", "Beta", "Delta"]]


def test_golden_search_by_rank(spark, built, scratch):
    build, _ = built
    found = important_links(open_built_graph(spark, build.root)).collect()
    ranks = {r.id: r.pagerank for r in build.table("vertices_final").collect()}
    high = {i for i, r in ranks.items() if r is not None and round(r, 6) > 1}
    assert {(r.src, r.dst) for r in found} == {e[:2] for e in map(tuple, EXPECTED_EDGES) if set(e[:2]) <= high}
    assert found and all(r.weight is not None and r.src_pagerank == ranks[r.src] for r in found)
    with pytest.raises(FileNotFoundError):
        open_built_graph(spark, scratch)


def test_golden_gexf_sanitized(spark, built, scratch):
    _, g = built
    out = os.path.join(scratch, "sanitized.gexf")
    write_gexf(spark, g.vertices, g.edges, out, single_file=True, sanitize=True)
    parts = sorted(f for f in os.listdir(out) if f.startswith("part-"))
    assert len(parts) == 1
    root = ET.fromstring(open(os.path.join(out, parts[0]), encoding="utf-8").read())
    ids = {n.get("id") for n in root.findall(".//{http://gexf.net/1.2}node")}
    assert "RandD" in ids and "R&D" not in ids


def test_flatten_without_prefixes(spark):
    from linkgraph.operators.reshape import flatten

    df = spark.createDataFrame([(("a", ("x", 1)), ("b",))], "n struct<id:string,inner:struct<k:string,v:int>>, m struct<id2:string>")
    assert flatten(df, prefixed=False).columns == ["id", "k", "v", "id2"]
    assert flatten(df).columns == ["n_id", "n_inner_k", "n_inner_v", "m_id2"]
