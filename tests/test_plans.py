"""Plan shape: pruning and pushdown reach the scan, no cartesian products, no Python rows."""

import pytest
from linkgraph_testdata import tables

from linkgraph.jobs import build_jobs as bj
from linkgraph.jobs import graph_jobs as gj


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "fn",
    [gj.graph_size, gj.in_degrees, gj.dangling_targets, gj.two_hop_pattern, gj.one_hop_pattern,
     gj.reciprocal_links, gj.resolved_edges, gj.category_link_matrix, gj.top_clicked_links,
     bj.click_totals, bj.category_conflicts],
)
def test_no_cartesian_or_python(spark, fn):
    p = plan(fn(spark, tables("sf0.001")))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in p


def test_scan_reads_only_needed_columns(spark):
    p = plan(gj.in_degrees(spark, tables("sf0.001")))
    assert "ReadSchema: struct<src:string,dst:string,internal_clickstream:bigint>" in p or "ReadSchema: struct<src:string,dst:string>" in p


def test_filters_reach_the_scan(spark):
    p = plan(gj.two_hop_pattern(spark, tables("sf0.001")))
    assert "PushedFilters: [IsNotNull(src)" in p


def test_build_parses_on_the_jvm(spark):
    df = bj.dump_scan(spark, tables("sf0.001"))
    p = plan(df)
    assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p


def test_in_block_records_need_no_shuffle(spark):
    import os

    from linkgraph.sources import dump

    blocks = spark.read.parquet(os.path.join(tables("sf0.01"), "dump_blocks.parquet"))
    p = plan(dump.inside_records(dump._block_parts(blocks)))
    assert "Exchange" not in p
    assert "ReadSchema: struct<dump_file:string,block_no:int,text:string>" in p


def test_fragments_are_the_only_text_shuffled(spark):
    import os

    from linkgraph.sources import dump

    blocks = spark.read.parquet(os.path.join(tables("sf0.01"), "dump_blocks.parquet"))
    edges = dump.block_edges(dump._block_parts(blocks))
    p = plan(dump.gap_records(edges, dump.block_offsets(edges)))
    # The only hash shuffles are keyed by file and gap (fragments) or by file and chunk (lengths).
    for line in p.splitlines():
        if "Exchange hashpartitioning" in line:
            assert "gap" in line or "_chunk" in line or "dump_file" in line, line


def small_graph(spark):
    """Six articles on a cycle and a page without links."""
    v = [(f"Page {i}", "0", None, "history") for i in range(7)]
    e = [(f"Page {i}", f"Page {(i + 1) % 6}") for i in range(6)]
    return (
        spark.createDataFrame(v, "id string, namespace string, redirect_title string, category string"),
        spark.createDataFrame(e, "src string, dst string"),
    )


def test_component_rounds_shuffle_numbers(spark, monkeypatch):
    from linkgraph.operators import components as cc

    seen, large_star = [], cc._large_star
    monkeypatch.setattr(cc, "_large_star", lambda e: seen.append({kind for _, kind in e.dtypes}) or large_star(e))
    found = {r.id: r.component for r in cc.connected_components(spark, *small_graph(spark)).collect()}
    assert found == {f"Page {i}": "Page 0" for i in range(6)} | {"Page 6": "Page 6"}
    assert seen and all(kinds == {"bigint"} for kinds in seen)


def test_pagerank_steps_have_few_partitions(spark, monkeypatch):
    from linkgraph.operators import pagerank as pr
    from linkgraph.session import STEP_PARTITIONS_PER_CORE, checkpoint

    most, left = STEP_PARTITIONS_PER_CORE * spark.sparkContext.defaultParallelism, []

    def watched(df, **options):
        kept = checkpoint(df, **options)
        left.append(kept.rdd.getNumPartitions())
        return kept

    monkeypatch.setattr(pr, "checkpoint", watched)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(most + 9))
    try:
        ranks = [r.pagerank for r in pr.pagerank(spark, *small_graph(spark)).collect()]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert len(ranks) == 7 and abs(sum(ranks) - 7) < 1e-9
    assert left and max(left) <= most
