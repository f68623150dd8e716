"""Which sources of a language differ in their words, and by which words.

Only terms that enough documents of a language have are compared. They are found by
refining prefixes: the first pass counts the documents of each short prefix, and each
further pass extends only prefixes that enough documents had, until whole terms remain. What
a pass keeps reaches the next one as a bitmap of fixed size. A prefix may slip through it by
a clash of hashes; it then falls at its own count.

A term's share of a group's terms is a whole number of billionths, smoothed by one
occurrence, so all figures are exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkgraph.llm.texts import LETTERS, stored

#: Bytes of the prefixes that each pass but the last counts; six, with a document's number, make a 64-bit key.
PREFIX_BYTES = (3, 6)
BLOCK_DOCUMENTS, BLOCK_BYTES = 1 << 15, 32 << 20
#: Bits that stand for the prefixes kept by a pass: eight megabytes.
BITS = 1 << 26
#: Words that a task holds before it hands on their counts; a longer document is held whole.
BLOCK_WORDS = 3_000_000
ROWS_AT_ONCE, RUN_BYTES = 50_000, 1 << 20
SHARE = 1_000_000_000
#: Terms whose shares are compared at once, and numbers in one matrix of shares.
BLOCK_TERMS, MATRIX = 50_000, 4_000_000


def different(numbers: np.ndarray) -> np.ndarray:
    """Different numbers in order. With counts asked for, numpy sorts; without, it hashes, which takes far longer for millions."""
    return np.unique(numbers, return_counts=True)[0]


def cut_at_spaces(data: bytes) -> Iterator[bytes]:
    """Some bytes in runs of about a megabyte that end at spaces."""
    at = 0
    while at < len(data):
        end = data.find(b" ", at + RUN_BYTES)
        end = len(data) if end < 0 else end
        yield data[at:end]
        at = end


class KeptPrefixes:
    """The prefixes of a length that enough documents of a language have, as a bitmap."""

    def __init__(self, length: int, counts: DataFrame):
        place = F.xxhash64("lang", "term").bitwiseAND(F.lit(BITS - 1))
        per_row = 32768  # bits in each value that the aggregate function makes
        rows = (
            counts.select(F.floor(place / per_row).alias("row"), (place % per_row).alias("bit"))
            .groupBy("row").agg(F.bitmap_construct_agg("bit").alias("bits"))
        )
        self.length, bitmap = length, np.zeros((BITS // per_row, per_row // 8), np.uint8)
        for row, bits in rows.collect():
            bitmap[row] = np.frombuffer(bits, np.uint8)
        self.bitmap = bitmap.tobytes()

    def may_have(self, lang: str, terms: list[bytes]) -> np.ndarray:
        """Which terms' prefixes can be among those of a language."""
        seed = xxhash.xxh64_intdigest(lang.encode(), 42)
        places = np.fromiter((xxhash.xxh64_intdigest(t[: self.length], seed) for t in terms), np.uint64, len(terms)) & np.uint64(BITS - 1)
        return np.frombuffer(self.bitmap, np.uint8)[places >> np.uint64(3)] >> (places & np.uint64(7)).astype(np.uint8) & 1 == 1


class Numbers(dict):
    """Numbers values in the order they come in."""

    def __missing__(self, value) -> int:
        number = self[value] = len(self)
        return number


def prefix_keys(data: np.ndarray, ends: np.ndarray, first: int, length: int) -> np.ndarray:
    """Document and prefix, as one number, of each different pair in some documents' terms; ``ends`` has the documents' ends."""
    is_term = np.concatenate(([False], data != ord(" "), [False] * length))
    starts = np.flatnonzero(is_term[1:] & ~is_term[:-1])
    data, inside, prefix = np.append(data, np.zeros(length, np.uint8)), np.ones(len(starts), bool), np.zeros(len(starts), np.int64)
    for k in range(length):
        inside &= is_term[starts + k + 1]
        prefix = prefix * 256 + data[starts + k] * inside
    counts = np.diff(np.searchsorted(starts, ends), prepend=0)
    return different(np.repeat(np.arange(first, first + len(ends)), counts) << 8 * PREFIX_BYTES[-1] | prefix)


def count_prefixes(batches: Iterator[pa.RecordBatch], length: int, kept: KeptPrefixes | None) -> Iterator[pa.RecordBatch]:
    """``lang, term, documents``: how many documents of a block have each prefix of ``length`` bytes."""
    bits = 8 * PREFIX_BYTES[-1]

    def rows(langs: list[str], keys: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        names, pairs = Numbers(), different(np.concatenate(keys))
        number = np.array([names[lang] for lang in langs])
        found, documents = np.unique(number[pairs >> bits] << bits | pairs & (1 << bits) - 1, return_counts=True)
        for lang, own in names.items():
            at = np.flatnonzero(found >> bits == own)
            # Big-endian from the left end, so that the zeros after a short term are cut off.
            terms = (found[at] << 64 - 8 * length).astype(">i8").view("S8").tolist()
            if kept:
                possible = kept.may_have(lang, terms)
                terms, at = list(compress(terms, possible)), at[possible]
            yield pa.record_batch([pa.repeat(lang, len(terms)), pa.array(terms, pa.binary()), documents[at]], names=["lang", "term", "documents"])

    langs, keys, held = [], [], 0
    for batch in batches:
        texts, at = batch["text"].to_pylist(), 0
        while at < len(texts):
            some, size = [], 0
            while at < len(texts) and size < RUN_BYTES and len(langs) + len(some) < BLOCK_DOCUMENTS:
                some.append(texts[at].translate(LETTERS))
                size, at = size + len(some[-1]) + 1, at + 1
            first = len(langs)
            langs += batch["lang"].slice(at - len(some), len(some)).to_pylist()
            if len(some) == 1:
                runs = [np.frombuffer(run, np.uint8) for run in cut_at_spaces(some[0])]
                keys += [prefix_keys(run, np.array([len(run)]), first, length) for run in runs]
            else:
                data = np.frombuffer(b" ".join(some), np.uint8)
                keys.append(prefix_keys(data, np.cumsum([len(text) + 1 for text in some]), first, length))
            held += size
            if held > BLOCK_BYTES or len(langs) >= BLOCK_DOCUMENTS:
                yield from rows(langs, keys)
                langs, keys, held = [], [], 0
    if langs:
        yield from rows(langs, keys)


def term_counts(documents: list[np.ndarray], groups: list[tuple[int, int]], terms: Numbers, langs: Numbers, sources: Numbers, kept: KeptPrefixes) -> pa.RecordBatch:
    """The rows of :func:`count_terms` for documents of numbered terms, each with the numbers of its language and source."""
    names, words = list(terms), np.concatenate(documents).astype(np.int64)
    document = np.repeat(np.arange(len(documents)), [len(d) for d in documents])
    lang, source = np.array(groups).T
    pairs = different(document * len(names) + words)
    used, n_documents = np.unique(lang[pairs // len(names)] * len(names) + pairs % len(names), return_counts=True)
    rows, n = np.unique((lang[document] * len(names) + words) * len(sources) + source[document], return_counts=True)
    rows, of_source = np.divmod(rows, len(sources))
    # The first row of each language and term; they are in the same order as those of "used".
    first, in_documents = np.flatnonzero(np.append(True, rows[1:] != rows[:-1])), np.zeros(len(rows), np.int64)
    in_documents[first] = n_documents
    possible = np.zeros(len(langs) * len(names), bool)
    for name, number in langs.items():
        own = used[used // len(names) == number]
        possible[own] = kept.may_have(name, [names[i] for i in own % len(names)])
    of_lang, term = np.divmod(rows, len(names))
    taken = [pa.array(values, kind).take(pa.array(at)) for values, kind, at in
             ((langs, pa.string(), of_lang), (sources, pa.string(), of_source), (names, pa.binary(), term))]
    return pa.record_batch([*taken, n, in_documents], names=["lang", "source", "term", "n", "documents"]).filter(pa.array(possible[rows]))


def count_terms(batches: Iterator[pa.RecordBatch], kept: KeptPrefixes) -> Iterator[pa.RecordBatch]:
    """``lang, source, term, n, documents`` of a block's terms whose prefixes are kept.

    ``n`` counts the uses in a source. ``documents`` counts those of the whole language; only one
    of a term's sources has it.
    """

    def rows() -> Iterator[pa.RecordBatch]:
        if documents:
            found = term_counts(documents, groups, terms, langs, sources, kept)
            yield from (found.slice(at, ROWS_AT_ONCE) for at in range(0, len(found), ROWS_AT_ONCE))

    documents, groups, size, terms, langs, sources = [], [], 0, Numbers(), Numbers(), Numbers()
    for batch in batches:
        for lang, source, text in zip(batch["lang"].to_pylist(), batch["source"].to_pylist(), batch["text"]):
            runs = [run.split() for run in cut_at_spaces(text.as_py().translate(LETTERS))]
            numbers = [np.fromiter(map(terms.__getitem__, run), np.int32, len(run)) for run in runs if run]
            if numbers:
                documents.append(np.concatenate(numbers))
                groups.append((langs[lang], sources[source]))
                size += len(documents[-1])
            if size > BLOCK_WORDS:
                yield from rows()
                documents, groups, size, terms = [], [], 0, Numbers()
    yield from rows()


def kept_terms(docs: DataFrame, least: int = 3) -> DataFrame:
    """``lang, term, n, sources``: the terms that at least ``least`` rows of a language have; no column may be null.

    Terms are runs of ASCII letters and characters outside ASCII; only A-Z are lower-cased.
    ``sources`` lists the sources that use the term, with their counts ``n``.
    """
    texts, kept = docs.select("lang", "source", F.col("text").cast("binary").alias("text")), None
    for length in PREFIX_BYTES:
        rows = texts.select("lang", "text").mapInArrow(partial(count_prefixes, length=length, kept=kept), "lang string, term binary, documents long")
        counts = rows.groupBy("lang", "term").agg(F.sum("documents").alias("documents"))
        kept = KeptPrefixes(length, counts.filter(F.col("documents") >= least))
    rows = texts.mapInArrow(partial(count_terms, kept=kept), "lang string, source string, term binary, n long, documents long")
    # Tasks have summed up their rows; dealt by term once, they serve both groupings.
    by_source = rows.repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))
    found = by_source.groupBy("lang", "term").agg(
        F.sum("n").alias("n"), F.sum("documents").alias("documents"), F.collect_list(F.struct("source", "n")).alias("sources")
    )
    return found.filter(F.col("documents") >= least).select("lang", F.col("term").cast("string").alias("term"), "n", "sources")


def share(n: Column, total: Column) -> Column:
    """One more than the billionths of ``total`` that ``n`` and one smoothing occurrence are; exact for any 64-bit counts."""
    whole = (n + 1).cast("decimal(20,0)") * F.lit(SHARE).cast("decimal(10,0)")
    return F.call_function("div", whole, total.cast("decimal(20,0)")) + 1


def shares(n: np.ndarray, total: np.ndarray) -> np.ndarray:
    """The same for arrays, by long division in steps of three digits."""
    found, rest = np.divmod(n + 1, total)
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, total)
        found = found * 1000 + digits
    return found + 1


def sum_divergences(terms: pa.Table, groups: pa.Table) -> pa.Table:
    """``lang, source, item, value``: how far each source is from each other one, over some terms of one language."""
    names, totals = groups["source"].combine_chunks(), groups["total"].to_numpy()
    sums, size = np.zeros((len(names), len(names)), np.int64), max(1, MATRIX // len(names))
    for at in range(0, terms.num_rows, size):
        lists = terms["sources"].slice(at, size).combine_chunks()
        used, counts = lists.flatten(), np.zeros((len(lists), len(names)), np.int64)
        counts[pc.list_parent_indices(lists).to_numpy(), pc.index_in(used.field("source"), names).to_numpy()] = used.field("n").to_numpy()
        own = shares(counts, totals)
        for item in range(len(names)):
            other = own[:, item : item + 1]
            sums[:, item] += ((own - other) ** 2 // other).sum(0)
    source, item = np.nonzero(~np.eye(len(names), dtype=bool))
    columns = [groups["lang"].take(pa.array(source)), names.take(pa.array(source)), names.take(pa.array(item)), sums[source, item]]
    return pa.table(columns, names=["lang", "source", "item", "value"])


def source_divergence(docs: DataFrame, least: int = 3, top: int = 200, block_terms: int = BLOCK_TERMS) -> DataFrame:
    """``lang, source, part, item, value, rank``: what sets each source of each language apart.

    With p and q as shares of a term in billionths, its divergence is (p - q)² / q, rounded
    down. Part ``pair`` has for each source the sum over all kept terms against each other
    source of the language. Part ``term`` has the ``top`` terms that are more frequent in the
    source than in the language. Ranks go by falling value, then by item.

    Every row counts as a document. Null in any column read counts as an empty string; a
    source without terms is compared like any other. Other columns are not used.
    """
    texts = docs.select(*(F.coalesce(docs[c], F.lit("")).alias(c) for c in ("lang", "source", "text")))
    terms = stored(kept_terms(texts, least), "kept-terms", free=True)
    per_lang = terms.groupBy("lang").agg(F.count("*").alias("kept"), F.sum("n").alias("lang_n"))
    per_group = terms.select("lang", F.inline("sources")).groupBy("lang", "source").agg(F.sum("n").alias("group_n"))
    groups = stored(
        texts.select("lang", "source").distinct().join(per_lang, "lang", "left").join(per_group, ["lang", "source"], "left").na.fill(0)
        .select("lang", "source", "kept", *((F.col(n) + F.col("kept")).alias(t) for n, t in (("group_n", "total"), ("lang_n", "lang_total")))),
        "source-sizes",
    )

    blocks = (1 + F.floor(F.col("kept") / block_terms)).cast("int")
    sizes = groups.select("lang", blocks.alias("blocks")).distinct()
    left = terms.join(sizes, "lang").select("lang", F.pmod(F.xxhash64("term"), "blocks").cast("int").alias("block"), "sources")
    right = groups.select("lang", "source", F.greatest("total", F.lit(1)).alias("total"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("block"))
    keys = ["lang", "block"]
    sums = left.groupBy(keys).cogroup(right.groupBy(keys)).applyInArrow(sum_divergences, "lang string, source string, item string, value long")
    pairs = sums.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))

    p, q = share(F.col("uses.n"), F.col("total")), share(F.col("n"), F.col("lang_total"))
    used = terms.select("lang", "term", "n", F.explode("sources").alias("uses")).withColumn("source", F.col("uses.source"))
    compared = used.join(groups, ["lang", "source"]).select("lang", "source", F.col("term").alias("item"), p.alias("p"), q.alias("q"))
    value = F.call_function("div", (F.col("p") - F.col("q")) * (F.col("p") - F.col("q")), F.col("q"))
    over = compared.filter("p > q").select("lang", "source", "item", value.alias("value"))

    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = [rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank")) for part, rows in (("pair", pairs), ("term", over))]
    return ranked[0].unionByName(ranked[1].filter(F.col("rank") <= top))
