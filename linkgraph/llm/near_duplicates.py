"""Near-duplicate documents by SimHash.

A document's fingerprint has a bit set where more than half of its word shingles' hashes
have it. Fingerprints that differ in a few bits only are linked. To find those pairs, the
64 bits are cut into two more blocks than bits may differ: by the pigeonhole principle a
close pair agrees in at least two whole blocks, so only fingerprints that share two blocks
are compared. Copies share one fingerprint and are compared once; a bucket that many
different fingerprints share is compared in bounded parts, part against part.
"""

from __future__ import annotations

from itertools import batched, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkgraph.llm.texts import column_function, stored
from linkgraph.operators.components import connected_components

SEED = 42
#: Different fingerprints that one comparison takes from a bucket.
PART = 4096


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """The SimHash of a text as a signed 64-bit number; zero for a text without words.

    A-Z count as a-z; words end at ASCII white space. A text shorter than a shingle is one shingle.
    """
    words = (text or "").encode(errors="replace").lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size))))
    ones, total = np.zeros(64, np.int64), len(words) - size + 1
    for some in batched(shingles, 1 << 16):
        hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in some), "<u8", len(some))
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(0, dtype=np.uint32)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<i8")[0])


def fingerprint_column(text: Column, shingle_words: int = 3) -> Column:
    def prepare():
        return lambda value: fingerprint(value, shingle_words)

    return column_function(prepare, "long", pa.int64())(text)


def close_links(fingerprints: list[int], max_bits: int) -> list[dict[str, int]]:
    """Links that join all fingerprints reachable from each other in steps of at most ``max_bits`` bits.

    There is one link fewer than members in each such group, however many pairs are close.
    """
    rest, links = np.array(fingerprints, np.int64), []
    while len(rest):
        reached, rest = [rest[0]], rest[1:]
        while reached and len(rest):
            x = reached.pop()
            near = np.bitwise_count((rest ^ x).view(np.uint64)) <= max_bits
            if near.any():
                found, rest = rest[near], rest[~near]
                links += [{"src": int(x), "dst": int(y)} for y in found]
                reached.extend(found)
    return links


def _block_masks(max_bits: int) -> list[int]:
    """A signed mask for each two of ``max_bits + 2`` blocks of the 64 bits."""
    edges = np.linspace(0, 64, max_bits + 3).astype(int).tolist()
    blocks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [m - (1 << 64) if m >> 63 else m for m in (a | b for a, b in combinations(blocks, 2))]


def linked_fingerprints(fingerprints: DataFrame, max_bits: int = 3, part: int = PART) -> DataFrame:
    """``src, dst``: links between the distinct values of ``fingerprint`` that join every group of close ones."""
    keys = F.posexplode(F.array(*(F.col("fingerprint").bitwiseAND(F.lit(m)) for m in _block_masks(max_bits))))
    rows = fingerprints.select("fingerprint", keys.alias("blocks", "bits"))
    shared = rows.groupBy("blocks", "bits").count().filter("count > 1")
    parts = F.ceil(F.col("count") / part).cast("int")
    own = F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int")
    # Each part meets every other part of its bucket, and itself, in one comparison.
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    meetings = (
        rows.join(shared.select("blocks", "bits", parts.alias("parts")), ["blocks", "bits"])
        .withColumn("own", own)
        .select("*", other.alias("other"))
        .groupBy("blocks", "bits", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b"))
        .agg(F.collect_list("fingerprint").alias("members"))
    )
    link = pa.struct([("src", pa.int64()), ("dst", pa.int64())])

    def prepare():
        return lambda members: close_links(members, max_bits)

    links = column_function(prepare, "array<struct<src:long,dst:long>>", pa.list_(link))
    return meetings.select(F.explode(links("members")).alias("link")).select("link.*").distinct()


def near_duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_bits: int = 3
) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs``.

    ``component_id`` is the smallest id that can be reached over links, the document's own
    included. Null and empty texts have fingerprint zero and are linked like any others.
    Rows without an id get null as component when they have no linked document with one;
    a repeated row is returned as often as it comes. Other columns are not looked at.
    """
    prints = stored(
        docs.select(F.col(id_col).alias("doc_id"), fingerprint_column(F.col(text_col), shingle_words).alias("fingerprint")),
        "fingerprints",
    )
    first = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    links = stored(linked_fingerprints(first, max_bits), "fingerprint-links")
    ends = links.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
    groups = connected_components(docs.sparkSession, ends, links).withColumnRenamed("id", "fingerprint")
    members = first.join(groups, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    smallest = members.groupBy("component").agg(F.min("first").alias("component_id"))
    labelled = stored(members.join(smallest, "component").select("fingerprint", "component_id"), "fingerprint-groups")
    return prints.join(labelled, "fingerprint").select("doc_id", "fingerprint", "component_id")


def without_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """``docs`` with one document, that of the smallest ``doc_id``, left of each group of near duplicates.

    All columns stay. Rows without an id stay too, and so do all rows that repeat the id
    of a document that is left.
    """
    groups = near_duplicate_groups(docs, shingle_words=shingle_words, max_bits=max_bits)
    extra = groups.filter(F.col("doc_id") != F.col("component_id")).select("doc_id")
    return docs.join(extra, "doc_id", "left_anti").select(*(docs[c] for c in docs.columns))
