"""Sinks: ranked exports, saved reports and graph save/load round trips."""

import os
import xml.etree.ElementTree as ET

import pytest
from linkgraph_testdata import tables
from pyspark.sql import functions as F

from linkgraph.graph import Graph, fail_unless, load_graph
from linkgraph.jobs import graph_jobs as gj
from linkgraph.sinks import exports
from linkgraph.sources.graph_store import load_graph as load_named
from linkgraph.sources.graph_store import save_graph


def test_ranked_export_writes_and_refuses_existing(spark, scratch):
    g = load_graph(spark, tables("sf0.001"))
    target = os.path.join(scratch, "top")
    rows = exports.ranked_export(spark, g.vertices, target, "clickstream", 7, "json")
    back = spark.read.json(target)
    assert sorted(r.row_id for r in back.collect()) == list(range(1, 8))
    assert [r.row_id for r in rows.orderBy("row_id").collect()] == list(range(1, 8))
    assert "tags" not in back.columns
    with pytest.raises(FileExistsError):
        exports.ranked_export(spark, g.vertices, target, "clickstream", 7, "json")


def test_ranked_export_all_rows_csv(spark, scratch):
    g = load_graph(spark, tables("sf0.01"))
    target = os.path.join(scratch, "all")
    rows = exports.ranked_export(spark, g.vertices, target, "clickstream")
    back = spark.read.option("header", True).csv(target)
    n = g.vertices.count()
    assert back.count() == n
    assert sorted(int(r.row_id) for r in back.collect()) == list(range(1, n + 1))
    ordered = rows.orderBy("row_id").collect()
    values = [r.clickstream for r in ordered]
    present = [v for v in values if v is not None]
    assert present == sorted(present, reverse=True)
    assert values[len(present):] == [None] * (len(values) - len(present))


def test_stats_export_files(spark, scratch):
    report = gj.graph_stats(spark, tables("sf0.001"))
    exports.stats_export(spark, report, scratch, "demo")
    saved = spark.read.json(os.path.join(scratch, "demo.json"))
    assert saved.count() == report.count()
    assert {r.graph for r in saved.collect()} == {"demo"}
    text = spark.read.text(os.path.join(scratch, "demo.txt")).collect()
    assert any(r.value.startswith("size.vertices = ") for r in text)


@pytest.mark.parametrize("job", [gj.gexf_export, gj.subgraph_export])
def test_gexf_documents_have_a_node_at_each_end(spark, job):
    root = ET.fromstring("\n".join(r.value for r in job(spark, tables("sf0.001")).collect()))
    nodes = {n.get("id") for n in root.iter("{http://gexf.net/1.2}node")}
    ends = [e.get(end) for e in root.iter("{http://gexf.net/1.2}edge") for end in ("source", "target")]
    assert ends and set(ends) <= nodes


def small_graph(spark, *ids):
    return Graph(spark.createDataFrame([(i,) for i in ids], "id string"), spark.createDataFrame([(i, i) for i in ids], "src string, dst string"))


def saved_ids(spark, root):
    back = load_named(spark, root, "g")
    return sorted(r.id for r in back.vertices.collect()), sorted(r.src for r in back.edges.collect())


def test_graph_save_replaces_and_reloads(spark, scratch):
    with pytest.raises(FileNotFoundError):
        load_named(spark, scratch, "g")
    for ids in (["A", "B"], ["C"], ["D", "E", "F"]):
        save_graph(small_graph(spark, *ids), scratch, "g")
        assert saved_ids(spark, scratch) == (ids, ids)
    back = load_named(spark, scratch, "g")
    save_graph(Graph(back.vertices.filter("id > 'D'"), back.edges.filter("src > 'D'")), scratch, "g")
    assert saved_ids(spark, scratch) == (["E", "F"], ["E", "F"])


def test_failed_save_leaves_the_old_graph(spark, scratch):
    save_graph(small_graph(spark, "A"), scratch, "g")
    save_graph(small_graph(spark, "B"), scratch, "g")
    new = small_graph(spark, "C", "D")
    with pytest.raises(Exception, match="lost halfway"):
        save_graph(Graph(new.vertices, new.edges.filter(fail_unless(F.col("src") == "C", "lost halfway"))), scratch, "g")
    assert saved_ids(spark, scratch) == (["B"], ["B"])
    save_graph(new, scratch, "g")
    assert saved_ids(spark, scratch) == (["C", "D"], ["C", "D"])


def test_graph_load_keeps_repeats_and_checks_columns(spark):
    d = tables("odd")
    raw = spark.read.parquet(os.path.join(d, "graph_vertices.parquet"))
    assert gj.graph_load(spark, d).count() == raw.filter("id IS NOT NULL").count()
    from linkgraph.graph import valid_graph

    with pytest.raises(ValueError):
        valid_graph(raw.drop("id"), spark.read.parquet(os.path.join(d, "graph_edges.parquet")))
