"""Shared state of the jobs over one data folder: its built graph and saved-graph results.

Jobs take ``(spark, tables_dir)``. Tables they write go under the session's work
root (see :mod:`linkgraph.session`), in a folder named by a fingerprint of the input
tables (paths, sizes and modification times), so jobs over the same inputs share one
graph build and one run of each iterative algorithm, and a rerun resumes.
"""

from __future__ import annotations

import hashlib
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkgraph.graph import Graph, load_graph
from linkgraph.operators.components import connected_components
from linkgraph.operators.pagerank import pagerank
from linkgraph.plans.build import BuildInputs, GraphBuild
from linkgraph.session import fresh_folder, table_complete, work_root
from linkgraph.tables import (
    CATEGORY_LISTS,
    CLICKSTREAM_LINES,
    DUMP_BLOCKS,
    GRAPH_EDGES,
    GRAPH_VERTICES,
    read_table,
    table_path,
)


def fingerprint(spark: SparkSession, tables_dir: str, names: tuple[str, ...]) -> str:
    """A short hash of the named tables' paths, sizes and modification times."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    h = hashlib.sha1()
    for name in names:
        p = jvm.org.apache.hadoop.fs.Path(table_path(tables_dir, name))
        fs = p.getFileSystem(conf)
        summary = fs.getContentSummary(p)
        status = fs.getFileStatus(p)
        h.update(f"{p.toString()}|{summary.getLength()}|{summary.getFileCount()}|{status.getModificationTime()}".encode())
    return h.hexdigest()[:16]


RAW_INPUTS = (DUMP_BLOCKS, CLICKSTREAM_LINES, CATEGORY_LISTS)
SAVED_GRAPH = (GRAPH_VERTICES, GRAPH_EDGES)


def graph_build(spark: SparkSession, tables_dir: str) -> GraphBuild:
    """The staged build of the raw inputs of ``tables_dir`` (stages run on demand)."""
    root = posixpath.join(work_root(spark), "graphs", fingerprint(spark, tables_dir, RAW_INPUTS))
    inputs = BuildInputs(
        read_table(spark, tables_dir, DUMP_BLOCKS),
        read_table(spark, tables_dir, CLICKSTREAM_LINES),
        read_table(spark, tables_dir, CATEGORY_LISTS),
    )
    return GraphBuild(spark, root, inputs)


def built_graph(spark: SparkSession, tables_dir: str) -> Graph:
    return graph_build(spark, tables_dir).run()


# Inputs whose vertex table passed the whole-table id check in this process.
_CHECKED: set[str] = set()


def saved_graph(spark: SparkSession, tables_dir: str) -> Graph:
    """The saved graph of ``tables_dir``, cleaned; the vertex-id check runs once per input."""
    key = fingerprint(spark, tables_dir, SAVED_GRAPH)
    g = load_graph(spark, tables_dir, check=key not in _CHECKED)
    _CHECKED.add(key)
    return g


def _saved_result(spark: SparkSession, tables_dir: str, name: str, compute) -> DataFrame:
    path = posixpath.join(work_root(spark), "saved", fingerprint(spark, tables_dir, SAVED_GRAPH), name)
    if not table_complete(spark, path):
        compute().write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def kept(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder and read back, for results that one job reads several times."""
    path = fresh_folder(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)


def saved_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``id, component`` of the saved graph, computed once per input."""
    g = saved_graph(spark, tables_dir)
    return _saved_result(spark, tables_dir, "components", lambda: connected_components(spark, g.vertices, g.edges))


def saved_pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``id, pagerank`` of the saved graph's ranked vertices, computed once per input."""
    g = saved_graph(spark, tables_dir)
    return _saved_result(spark, tables_dir, "pagerank", lambda: pagerank(spark, g.vertices, g.edges))


def built_components(build: GraphBuild) -> DataFrame:
    return build.table("vertices_final").select("id", "component")


def built_pagerank(build: GraphBuild) -> DataFrame:
    return build.table("vertices_final").filter(F.col("pagerank").isNotNull()).select("id", "pagerank")
