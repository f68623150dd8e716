"""Reading the input tables of a data folder by name."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

DUMP_BLOCKS = "dump_blocks"
CLICKSTREAM_LINES = "clickstream_lines"
CATEGORY_LISTS = "category_lists"
GRAPH_VERTICES = "graph_vertices"
GRAPH_EDGES = "graph_edges"


def table_path(tables_dir: str, name: str) -> str:
    return posixpath.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One Parquet table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(tables_dir, name))
