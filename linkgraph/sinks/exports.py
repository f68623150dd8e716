"""Ranked vertex exports and saved statistics reports."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkgraph.operators.ranking import property_order, top_rows
from linkgraph.plans.report import report_text
from linkgraph.session import checkpoint, path_exists


def ranked_rows(spark: SparkSession, vertices: DataFrame, prop: str = "clickstream", n: int | None = None) -> DataFrame:
    """Vertices without ``tags``, by descending ``prop`` (nulls last, ties by id), numbered ``row_id`` from 1."""
    if prop not in vertices.columns:
        raise ValueError(f"the vertex table has no column {prop!r}")
    v = vertices.drop("tags")
    return top_rows(spark, v, property_order(prop), n, "row_id")


def ranked_export(
    spark: SparkSession,
    vertices: DataFrame,
    target: str,
    prop: str = "clickstream",
    n: int | None = None,
    fmt: str = "csv",
) -> DataFrame:
    """Write all or the top ``n`` ranked vertices to a new folder ``target``; return the rows written.

    CSV gets a header; any other Spark format name works. Fails, writing nothing,
    when ``target`` already exists.
    """
    if path_exists(spark, target):
        raise FileExistsError(f"export target already exists: {target}")
    rows = checkpoint(ranked_rows(spark, vertices, prop, n))
    writer = rows.write.mode("errorifexists").format(fmt)
    if fmt == "csv":
        writer = writer.option("header", True)
    writer.save(target)
    return rows


def stats_export(spark: SparkSession, report: DataFrame, folder: str, graph_name: str) -> str:
    """Save a report as ``<folder>/<graph_name>.json`` and ``<folder>/<graph_name>.txt`` (folders of parts).

    Both carry the graph name and the creation time (``yyyy-MM-dd HH:mm``).
    """
    created = F.date_format(F.current_timestamp(), "yyyy-MM-dd HH:mm")
    stamped = report.select(F.lit(graph_name).alias("graph"), created.alias("created"), *report.columns)
    stamped.write.mode("errorifexists").json(posixpath.join(folder, f"{graph_name}.json"))
    header = spark.createDataFrame([(0, "")], "o int, k string").select(
        "o", "k", F.concat(F.lit(f"graph = {graph_name}\ncreated = "), created).alias("value")
    )
    body = report_text(report).select(F.lit(1).alias("o"), F.col("value").alias("k"), "value")
    header.unionByName(body).orderBy("o", "k").select("value").write.mode("errorifexists").text(
        posixpath.join(folder, f"{graph_name}.txt")
    )
    return folder
