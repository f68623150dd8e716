"""Page records of MediaWiki XML dumps.

A dump arrives as consecutive text blocks per file (``dump_file, block_no, text``).
A page record starts at a ``<page>`` and ends at the first ``</page>`` that follows; the
next record starts after it. Tags and pages may be cut anywhere between blocks. The cutter
works without moving whole block texts:

* every block is split at its own complete ``</page>`` tags; records between two of them
  come out where the block is read (no shuffle);
* what is left at block edges (the text up to a block's first ``</page>`` and the page
  begun after its last one) is shipped as small fragments and concatenated per *gap* (the
  run of text between two blocks holding page ends), which reveals tags and records cut
  by block boundaries;
* byte offsets come from a chunked prefix scan over block lengths.

Repeated block rows (same file and block number) are removed first, shuffling only
their copies when the repeated keys are small enough to broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkgraph.functions.scan import exclusive_scan
from linkgraph.session import fresh_folder, spread

OPEN = "<page>"
CLOSE = "</page>"


def distinct_blocks(blocks: DataFrame) -> DataFrame:
    """One row per ``(dump_file, block_no)``; copies of a block are identical rows.

    The keys that occur more than once are found on the two key columns only and written
    once, so Spark knows their size when it chooses how to join them to the blocks.
    """
    spark, keys = blocks.sparkSession, ["dump_file", "block_no"]
    path = fresh_folder(spark, "repeated-blocks")
    blocks.groupBy(*keys).count().filter(F.col("count") > 1).select(*keys).write.parquet(path)
    repeated = spark.read.schema(blocks.select(*keys).schema).parquet(path)
    if repeated.isEmpty():
        return blocks
    once = blocks.join(repeated, keys, "left_anti")
    return once.unionByName(blocks.join(repeated, keys, "left_semi").dropDuplicates(keys))


def _split_pages(df: DataFrame, text_col: str, first: int) -> DataFrame:
    """Split a text at ``</page>``. Adds ``pieces``, ``starts`` (their byte offsets) and ``records``.

    ``records`` is an array of ``struct(off, xml)``, one for each piece from number ``first``
    that holds a ``<page>`` and is followed by a ``</page>``.
    """
    starts = (
        "aggregate(pieces, array(CAST(0 AS BIGINT)), "
        f"(acc, p) -> concat(acc, array(element_at(acc, -1) + octet_length(p) + {len(CLOSE)})))"
    )
    records = f"""
        transform(
          filter(
            transform(slice(pieces, {first}, greatest(size(pieces) - {first}, 0)),
                      (p, i) -> named_struct('p', p, 'i', i, 'at', instr(p, '{OPEN}'))),
            r -> r.at > 0),
          r -> named_struct(
                 'off', element_at(starts, r.i + {first}) + octet_length(substring(r.p, 1, r.at - 1)),
                 'xml', concat(substring(r.p, r.at), '{CLOSE}')))
        """
    split = df.withColumn("pieces", F.split(F.col(text_col), CLOSE, -1))
    return split.withColumn("starts", F.expr(starts)).withColumn("records", F.expr(records))


def _block_parts(blocks: DataFrame) -> DataFrame:
    """Per block: records inside it, its head and tail fragments and its byte length.

    The tail starts at the first ``<page>`` after the last ``</page>``, or else takes the
    last characters, which can be a part of such a tag.
    """
    last, has_end = "element_at(pieces, -1)", F.size("pieces") > 1
    cut = f"CASE WHEN instr({last}, '{OPEN}') > 0 THEN instr({last}, '{OPEN}') ELSE greatest(char_length({last}) - {len(OPEN) - 2}, 1) END"
    head = F.when(has_end, F.concat(F.element_at("pieces", 1), F.lit(CLOSE))).otherwise(F.element_at("pieces", 1))
    return _split_pages(blocks, "text", first=2).select(
        "dump_file",
        "block_no",
        F.octet_length("text").cast("long").alias("bytes"),
        has_end.alias("has_end"),
        "records",
        head.alias("head"),
        F.when(has_end, F.expr(f"substring({last}, {cut})")).alias("tail"),
        F.when(has_end, F.expr(f"element_at(starts, size(pieces)) + octet_length(substring({last}, 1, {cut} - 1))")).alias("tail_off"),
    )


def block_edges(parts: DataFrame) -> DataFrame:
    """The small per-block part of :func:`block_table`: lengths, page-end flag and edge fragments."""
    return parts.select("dump_file", "block_no", "bytes", "has_end", "head", "tail", "tail_off")


def block_offsets(edges: DataFrame) -> DataFrame:
    """Per block: ``base`` (byte offset of the block in its file) and ``prev_end``
    (the last earlier block of the file that holds a ``</page>`` tag, -1 if none).

    ``edges`` is :func:`block_edges` (or :func:`block_table`)."""
    summary = edges.select(
        "dump_file",
        "block_no",
        "bytes",
        F.when(F.col("has_end"), F.col("block_no")).alias("end_block"),
    )
    scanned = exclusive_scan(summary, "dump_file", "block_no", "bytes", "end_block")
    return scanned.select(
        "dump_file",
        "block_no",
        F.col("prefix_sum").cast("long").alias("base"),
        F.coalesce(F.col("prefix_max"), F.lit(-1)).alias("prev_end"),
    )


def gap_records(edges: DataFrame, offsets: DataFrame) -> DataFrame:
    """Records cut by block boundaries, with absolute byte offsets (anchor block -1)."""
    heads = edges.select("dump_file", "block_no", F.col("head").alias("piece"), F.lit(0).cast("long").alias("off"))
    tails = edges.filter(F.col("has_end")).select(
        "dump_file", "block_no", F.col("tail").alias("piece"), F.col("tail_off").alias("off")
    )
    fragments = heads.withColumn("is_tail", F.lit(False)).unionByName(tails.withColumn("is_tail", F.lit(True)))
    placed = fragments.join(offsets, ["dump_file", "block_no"]).select(
        "dump_file",
        F.when(F.col("is_tail"), F.col("block_no")).otherwise(F.col("prev_end")).alias("gap"),
        F.struct("block_no", (F.col("base") + F.col("off")).alias("abs"), "piece").alias("frag"),
    )
    gaps = placed.groupBy("dump_file", "gap").agg(F.sort_array(F.collect_list("frag")).alias("frags"))
    gap_text = gaps.select(
        "dump_file",
        F.col("frags")[0]["abs"].alias("gap_base"),
        F.array_join(F.transform("frags", lambda f: f["piece"]), "").alias("gap_text"),
    )
    split = _split_pages(gap_text, "gap_text", first=1)
    return split.select("dump_file", "gap_base", F.inline_outer("records")).filter(F.col("xml").isNotNull()).select(
        "dump_file",
        F.lit(-1).alias("anchor_block"),
        (F.col("gap_base") + F.col("off")).alias("local_off"),
        "xml",
    )


def block_table(blocks: DataFrame) -> DataFrame:
    """Per-block split results (records, fragments, lengths) of deduplicated blocks."""
    return _block_parts(distinct_blocks(spread(blocks)))


def inside_records(parts: DataFrame) -> DataFrame:
    """Records that begin and end inside one block, keyed by block and in-block byte offset."""
    # inline_outer + a null filter: plain inline would make Spark add a size(records) > 0
    # filter that evaluates the record cutting a second time.
    return (
        parts.select("dump_file", F.col("block_no").alias("anchor_block"), F.inline_outer("records"))
        .filter(F.col("xml").isNotNull())
        .select("dump_file", "anchor_block", F.col("off").alias("local_off"), "xml")
    )


def page_records(parts: DataFrame, edges: DataFrame | None = None, offsets: DataFrame | None = None) -> DataFrame:
    """Page records keyed for offset lookup: ``dump_file, anchor_block, local_off, xml``.

    ``parts`` is :func:`block_table`; ``edges`` and ``offsets`` are its
    :func:`block_edges` and :func:`block_offsets` (derived when not given; pass
    materialised copies to avoid a second pass over the blocks). ``page_offset`` is
    the anchor block's byte base plus ``local_off``; records cut by block boundaries
    carry absolute offsets and anchor block -1 (see :func:`with_page_offsets`).
    """
    if edges is None:
        edges = block_edges(parts)
    if offsets is None:
        offsets = block_offsets(edges)
    return inside_records(parts).unionByName(gap_records(edges, offsets))


def with_page_offsets(records: DataFrame, offsets: DataFrame) -> DataFrame:
    """Replace ``anchor_block, local_off`` by the record's byte offset ``page_offset``.

    Joins only the per-block offset table (one small row per block) to the records.
    """
    bases = offsets.select("dump_file", F.col("block_no").alias("anchor_block"), "base")
    others = [c for c in records.columns if c not in ("dump_file", "anchor_block", "local_off")]
    return records.join(bases, ["dump_file", "anchor_block"], "left").select(
        "dump_file",
        (F.coalesce(F.col("base"), F.lit(0)) + F.col("local_off")).alias("page_offset"),
        *others,
    )


def dump_scan(blocks: DataFrame) -> DataFrame:
    """One row per page record: ``dump_file, page_offset`` (bytes, zero-based) and ``xml``.

    Text outside pages is ignored and a ``<page>`` with no later ``</page>`` in its
    file gives no record. The result does not depend on how the file was cut.
    """
    parts = block_table(blocks)
    edges = block_edges(parts)
    offsets = block_offsets(edges)
    return with_page_offsets(page_records(parts, edges, offsets), offsets)


def dump_text_records(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Page records ``dump_file, xml`` of plain or compressed dump files read in parallel splits.

    Splittable codecs (plain, bzip2) are read by many tasks. A file that breaks off inside
    a page gives no record for it, unless its very last character is a ``<``.
    """
    # Lines end after the "<" of a page's end tag, which tells a finished page from a cut one.
    lines = spark.read.option("lineSep", CLOSE[1:]).text(paths)
    return lines.filter(F.col("value").contains(OPEN) & F.col("value").endswith(CLOSE[0])).select(
        F.input_file_name().alias("dump_file"),
        F.concat(F.expr(f"substring(value, instr(value, '{OPEN}'))"), F.lit(CLOSE[1:])).alias("xml"),
    )
