"""GEXF 1.2 output of a (sub)graph, written as a distributed text sink.

Node and edge elements are rendered by built-in string expressions (with XML
escaping), stacked with a header and a footer and range-sorted by section and key,
so the part files of the output folder, read in name order, form one document.
``single_file=True`` merges the sorted parts into one part file for small graphs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkgraph.graph import existing_edges
from linkgraph.operators.quality import rewrite_quotes, rewrite_title, sanitize_edge_labels

NODE_ATTRIBUTES = (("0", "redirect", "redirect_title"), ("1", "namespace", "namespace"), ("2", "category", "category"))

HEADER = """<?xml version="1.0" encoding="UTF-8"?>
<gexf xmlns="http://gexf.net/1.2" version="1.2">
  <graph mode="static" defaultedgetype="directed">
    <attributes class="node">
{attributes}
    </attributes>
    <nodes>"""
MIDDLE = """    </nodes>
    <edges>"""
FOOTER = """    </edges>
  </graph>
</gexf>"""


def xml_escape(c: Column) -> Column:
    """Escape text for an XML attribute value."""
    out = F.replace(c, F.lit("&"), F.lit("&amp;"))
    for raw, esc in (("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&apos;")):
        out = F.replace(out, F.lit(raw), F.lit(esc))
    return out


def _attr(name: str, value: Column) -> Column:
    """`` name="value"``, or null when the value is null (dropped by ``concat_ws``)."""
    return F.concat(F.lit(f' {name}="'), xml_escape(value.cast("string")), F.lit('"'))


def gexf_lines(spark: SparkSession, vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """``section, key, line`` rows of the document; sort by ``section, key`` to read it."""
    attributes = "\n".join(
        f'      <attribute id="{i}" title="{title}" type="string"/>' for i, title, _ in NODE_ATTRIBUTES
    )
    fixed = spark.createDataFrame(
        [(0, "", HEADER.format(attributes=attributes)), (2, "", MIDDLE), (4, "", FOOTER)],
        "section int, key string, line string",
    )
    values = [
        F.when(
            F.col(col).isNotNull(),
            F.concat(F.lit(f'<attvalue for="{i}"'), _attr("value", F.col(col)), F.lit("/>")),
        )
        for i, _, col in NODE_ATTRIBUTES
        if col in vertices.columns
    ]
    node = F.concat(
        F.lit("      <node"),
        _attr("id", F.col("id")),
        _attr("label", F.col("id")),
        F.lit("><attvalues>"),
        F.concat_ws("", *values) if values else F.lit(""),
        F.lit("</attvalues></node>"),
    )
    nodes = vertices.select(F.lit(1).alias("section"), F.col("id").alias("key"), node.alias("line"))
    label = (
        _attr("label", F.col("internal_clickstream"))
        if "internal_clickstream" in edges.columns
        else F.lit(None).cast("string")
    )
    edge_key = F.concat_ws("\u0000", F.col("src"), F.col("dst"))
    edge = F.concat_ws(
        "",
        F.lit("      <edge"),
        _attr("id", F.concat(F.lit("e"), F.col("_n").cast("string"))),
        _attr("source", F.col("src")),
        _attr("target", F.col("dst")),
        label,
        F.lit("/>"),
    )
    numbered = edges.withColumn("_n", F.monotonically_increasing_id())
    edge_rows = numbered.select(F.lit(3).alias("section"), edge_key.alias("key"), edge.alias("line"))
    return fixed.unionByName(nodes).unionByName(edge_rows)


def write_gexf(
    spark: SparkSession,
    vertices: DataFrame,
    edges: DataFrame,
    path: str,
    single_file: bool = False,
    sanitize: bool = False,
) -> str:
    """Write the graph as a GEXF document under folder ``path``; returns ``path``.

    Edges to titles that are no vertex are left out, as the format requires a node at each
    end. Node ids are titles (escaped); every edge gets an id; null attributes are omitted.
    ``sanitize`` rewrites titles for viewers that cannot read escapes (``&`` → ``and``,
    ``"`` → ``'``); it can merge two titles into one node id, so it is off by default.
    """
    edges = existing_edges(vertices, edges)
    if sanitize:
        vertices = vertices.withColumn("id", rewrite_title(F.col("id")))
        if "redirect_title" in vertices.columns:
            vertices = vertices.withColumn("redirect_title", rewrite_quotes(F.col("redirect_title")))
        edges = sanitize_edge_labels(edges)
    lines = gexf_lines(spark, vertices, edges)
    if single_file:
        lines = lines.repartition(1).sortWithinPartitions("section", "key")
    else:
        lines = lines.orderBy("section", "key")
    lines.select("line").write.mode("errorifexists").text(path)
    return path
