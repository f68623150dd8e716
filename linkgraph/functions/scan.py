"""Distributed prefix scans over ordered rows of many files.

A running total over every block of a file would put the whole file in one task.
Instead rows are cut into fixed-size chunks: chunk totals are scanned per file (a
few rows per file), rows are scanned within their chunk (bounded groups), and the
two are combined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_CHUNK = 4096


def exclusive_scan(
    df: DataFrame,
    group_col: str,
    order_col: str,
    sum_col: str,
    max_col: str,
    chunk: int = DEFAULT_CHUNK,
) -> DataFrame:
    """Add ``prefix_sum`` and ``prefix_max``: the sum of ``sum_col`` and the max of
    ``max_col`` over the rows of the same group that come strictly before, by
    ``order_col``. The sum is 0 and the max null for the first row.
    """
    d = df.withColumn("_chunk", F.floor(F.col(order_col) / F.lit(chunk)))
    before_chunk = Window.partitionBy(group_col).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = (
        d.groupBy(group_col, "_chunk")
        .agg(F.sum(sum_col).alias("_cs"), F.max(max_col).alias("_cm"))
        .select(
            group_col,
            "_chunk",
            F.coalesce(F.sum("_cs").over(before_chunk), F.lit(0)).alias("_ps"),
            F.max("_cm").over(before_chunk).alias("_pm"),
        )
    )
    before_row = Window.partitionBy(group_col, "_chunk").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    within = d.select(
        "*",
        F.coalesce(F.sum(sum_col).over(before_row), F.lit(0)).alias("_rs"),
        F.max(max_col).over(before_row).alias("_rm"),
    )
    return within.join(chunks, [group_col, "_chunk"]).select(
        *df.columns,
        (F.col("_ps") + F.col("_rs")).alias("prefix_sum"),
        F.greatest(F.col("_pm"), F.col("_rm")).alias("prefix_max"),
    )
