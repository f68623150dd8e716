"""Page parsing and per-page extraction: titles, namespaces, tags, redirects and links.

Everything here is a narrow transformation of page records (no shuffle): ``from_xml``
parses each record on the JVM and the wikitext rules are built-in expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkgraph.functions import wikitext

PAGE_SCHEMA = "title STRING, ns STRING, revision STRUCT<text: STRING>, _corrupt_record STRING"
XML_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt_record",
    "ignoreSurroundingSpaces": "false",
}


def parse_records(records: DataFrame) -> DataFrame:
    """Add ``title, namespace, text`` and ``accepted`` to page records (column ``xml``).

    A record is accepted when it is well-formed XML with a ``title`` and a
    ``revision/text`` element; entities and character references are decoded once.
    """
    p = F.from_xml(F.col("xml"), PAGE_SCHEMA, XML_OPTIONS)
    parsed = records.withColumn("_p", p)
    accepted = (
        F.col("_p._corrupt_record").isNull()
        & F.col("_p.title").isNotNull()
        & F.col("_p.revision.text").isNotNull()
    )
    return parsed.select(
        *records.columns,
        F.col("_p.title").alias("title"),
        F.col("_p.ns").alias("namespace"),
        F.col("_p.revision.text").alias("text"),
        accepted.alias("accepted"),
    )


def parse_pages(records: DataFrame) -> DataFrame:
    """Accepted pages: ``title, namespace, text``."""
    return parse_records(records).filter("accepted").select("title", "namespace", "text")


def raw_vertices(facts: DataFrame) -> DataFrame:
    """The raw vertex table: ``id, redirect_title, namespace, tags``."""
    return facts.select(F.col("title").alias("id"), "redirect_title", "namespace", "tags")


def raw_links(facts: DataFrame) -> DataFrame:
    """The raw link table: one ``src, dst`` row per link occurrence."""
    return facts.select(F.col("title").alias("src"), F.explode("links").alias("dst"))
