"""Dropping lines that documents share, by log-template mining.

A fixed-depth tree parses each line: its number of tokens, then its leading tokens, lead to
a leaf. A leaf's lines are taken in the order of their documents' ids. A line that agrees with
an earlier template of its leaf in enough tokens, place by place, falls under it; any other is
a template itself. Tokens with a digit are variable and agree with nothing, so rows of
numbers count as one line only if they are equal. The document that a template comes from
keeps its lines; documents of larger ids lose the lines under that template.

To find a line's templates without comparing it with all of them, its tokens are cut into one
more run than places may differ: a template that agrees has at least one whole run in common.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import batched, chain, groupby
from typing import Any

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from linkgraph.llm.texts import column_function, stored

#: Leading tokens that the tree looks at; a shorter line leads to a leaf by those it has.
DEPTH = 3
#: The least share of a line's tokens that have to agree with a template.
FIXED = 0.8
DIGIT = re.compile(r"\d")
#: The code of a token with a digit.
VARIABLE = 0


class TokenCodes(dict):
    """A 32-bit code of each token, to compare lines place by place."""

    MOST = 300_000

    def __missing__(self, token: str) -> int:
        if len(self) >= self.MOST:
            self.clear()
        code = self[token] = VARIABLE if DIGIT.search(token) else xxhash.xxh32_intdigest(token.encode(errors="replace")) or 1
        return code


def _hash(data: bytes) -> int:
    return xxhash.xxh64_intdigest(data) - (1 << 63)


def token_lines(text: str | None) -> Iterator[tuple[int, bytes, list[str]]]:
    """The number of each line that is not blank, its tokens with a space between them, and its tokens."""
    for number, line in enumerate((text or "").split("\n")):
        tokens = line.split()
        if tokens:
            yield number, " ".join(tokens).encode(errors="replace"), tokens


def least_agreeing(n_tokens: int, fixed: float) -> int:
    """In how many places a line of so many tokens has to agree with a template."""
    return math.ceil(fixed * n_tokens - 1e-9)


class LeafTemplates:
    """The templates of one leaf, in the order they came in.

    Places are spread over the runs again whenever the templates have doubled, so that each run
    gets its share of the places that tell templates apart. This changes how many templates a
    line is compared with, never the one that it falls under.
    """

    FIRST_SPREAD = 256

    def __init__(self, n_tokens: int, depth: int, fixed: float) -> None:
        self.least = least_agreeing(n_tokens, fixed)
        # All lines of a leaf agree in the leading tokens, so only the others tell them apart.
        edges = np.linspace(min(depth, n_tokens), n_tokens, n_tokens - self.least + 2).astype(int).tolist()
        self.runs = list(zip(edges, edges[1:]))
        self.order: np.ndarray | None = None
        self.templates = np.empty((4, n_tokens), np.uint32)
        self.sources: list[tuple[int, Any]] = []
        self.having: dict[tuple[int, bytes], list[int]] = defaultdict(list)

    def keys(self, tokens: np.ndarray) -> list[tuple[int, bytes]]:
        """The runs of a line that have no variable token."""
        tokens = tokens if self.order is None else tokens[self.order]
        certain = tokens != VARIABLE
        return [(a, tokens[a:b].tobytes()) for a, b in self.runs if certain[a:b].all()]

    def spread(self) -> None:
        """Deal the places out to the runs, those with the most different tokens first."""
        known = self.templates[: len(self.sources)]
        start = self.runs[0][0]
        ranked = start + np.argsort([-len(np.unique(column)) for column in known[:, start:].T], kind="stable")
        dealt = [ranked[i :: len(self.runs)] for i in range(len(self.runs))]
        edges = (start + np.cumsum([0, *map(len, dealt)])).tolist()
        self.runs = list(zip(edges, edges[1:]))
        self.order = np.concatenate((np.arange(start), *dealt))
        self.having.clear()
        for number, template in enumerate(known):
            for k in self.keys(template):
                self.having[k].append(number)

    def place(self, line: int, doc_id: Any, tokens: np.ndarray) -> tuple[int, Any]:
        """The line and the document of the first template that a line agrees with; itself if there is none."""
        certain = tokens != VARIABLE
        if np.count_nonzero(certain) < self.least:
            return line, doc_id
        keys = self.keys(tokens)
        alike = [n for k in keys for n in self.having.get(k, ())]
        if alike:
            numbers = np.array(alike)
            agreeing = numbers[((self.templates[numbers] == tokens) & certain).sum(1) >= self.least]
            if len(agreeing):
                return self.sources[agreeing.min()]
        number = len(self.sources)
        if number == len(self.templates):
            self.templates = np.concatenate((self.templates, np.empty_like(self.templates)))
        self.templates[number] = tokens
        self.sources.append((line, doc_id))
        for k in keys:
            self.having[k].append(number)
        if number + 1 >= self.FIRST_SPREAD and (number + 1).bit_count() == 1:
            self.spread()
        return line, doc_id


def under_templates(rows: Iterator[tuple], depth: int, fixed: float) -> Iterator[tuple[int, Any]]:
    """The line and the template's document for those of ``rows (leaf, line, doc_id, tokens)``, sorted, under another line's template."""
    codes = TokenCodes()
    for _, own in groupby(rows, key=lambda row: row[0]):
        first, second = next(own), next(own, None)
        if second is None:
            continue
        leaf = LeafTemplates(first[3].count(b" ") + 1, depth, fixed)
        for _, line, doc_id, tokens in chain((first, second), own):
            words = tokens.decode().split(" ")
            template, owner = leaf.place(line, doc_id, np.fromiter(map(codes.__getitem__, words), np.uint32, len(words)))
            if template != line:
                yield line, owner


def line_templates(docs: DataFrame, depth: int = DEPTH, fixed: float = FIXED) -> DataFrame:
    """``line, owner``: for lines under another line's template, the document that the template comes from."""
    id_type = docs.schema["doc_id"].dataType.simpleString()
    arrow_id = to_arrow_type(docs.schema["doc_id"].dataType)

    def different_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = {}
        for batch in batches:
            rows = []
            for at, (doc_id, text) in enumerate(zip(batch["doc_id"].to_pylist(), batch["text"])):
                for _, joined, tokens in token_lines(text.as_py()):
                    if least_agreeing(len(tokens), fixed) == len(tokens):
                        continue
                    line = _hash(joined)
                    if line in seen and seen[line] <= doc_id:
                        continue
                    if len(seen) >= TokenCodes.MOST:
                        seen.clear()
                    seen[line] = doc_id
                    leading = ["0" if DIGIT.search(t) else t for t in tokens[:depth]]
                    leaf = _hash(" ".join([str(len(tokens)), *leading]).encode(errors="replace"))
                    rows.append((leaf, line, at, joined))
            if rows:
                leaves, lines, places, tokens = zip(*rows)
                ids = batch["doc_id"].take(pa.array(places))
                yield pa.record_batch([pa.array(leaves), pa.array(lines), ids, pa.array(tokens)], names=["leaf", "line", "doc_id", "tokens"])

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        for some in batched(under_templates(rows, depth, fixed), 10_000):
            lines, owners = zip(*some)
            yield pa.record_batch([pa.array(lines), pa.array(owners, arrow_id)], names=["line", "owner"])

    lines = docs.select("doc_id", "text").dropna().mapInArrow(different_lines, f"leaf long, line long, doc_id {id_type}, tokens binary")
    leaves = lines.repartition("leaf").sortWithinPartitions("leaf", "doc_id", "line")
    return leaves.mapInArrow(placed, f"line long, owner {id_type}").groupBy("line").agg(F.min("owner").alias("owner"))


def recurring_lines(docs: DataFrame, depth: int = DEPTH, fixed: float = FIXED) -> DataFrame:
    """``doc_id, lines``: the numbers, from 0, of lines whose template comes from a document with a smaller id."""
    one = pa.struct([("line_no", pa.int32()), ("line", pa.int64())])

    def prepare():
        return lambda text: [{"line_no": number, "line": _hash(joined)} for number, joined, _ in token_lines(text)]

    numbered = column_function(prepare, "array<struct<line_no:int,line:long>>", pa.list_(one))
    found = stored(docs.select("doc_id", F.explode(numbered("text")).alias("s")).select("doc_id", "s.*"), "lines", free=True)
    templates = stored(line_templates(docs, depth, fixed), "line-templates", free=True)
    known = found.groupBy("line").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).join(templates, "line", "left")
    owners = known.select("line", F.coalesce("owner", "first").alias("first"), "last").filter("first < last").select("line", "first")
    return (
        found.join(stored(owners, "line-owners", free=True), "line")
        .filter(F.col("doc_id") != F.col("first"))
        .groupBy("doc_id").agg(F.collect_set("line_no").alias("lines"))
    )


def _without_lines(doc: dict | None) -> str | None:
    """A text without the lines of some numbers."""
    if doc is None or doc["text"] is None:
        return None
    gone = set(doc["lines"])
    return "\n".join(line for number, line in enumerate(doc["text"].split("\n")) if number not in gone)


def without_recurring_lines(docs: DataFrame, depth: int = DEPTH, fixed: float = FIXED, dropped: str | None = None) -> DataFrame:
    """``docs`` with the lines gone from ``text`` that documents of smaller ids have too.

    Every row and column stays, and so does a null text; a text that has only such lines
    becomes empty. A line that repeats inside one document only is left, as are lines of
    rows without an id. Rows with the same id are taken for one document. ``dropped`` names
    an extra column for the number of lines that went.
    """
    gone = recurring_lines(docs, depth, fixed).select(F.col("doc_id").alias("_id"), F.col("lines").alias("_lines"))
    rows = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("_doc"))
    joined = rows.join(gone, F.col("_doc.doc_id") == F.col("_id"), "left")
    # Only texts that lose lines pass through the function.
    losing = F.when(F.col("_lines").isNotNull(), F.struct(F.col("_doc.text").alias("text"), F.col("_lines").alias("lines")))
    text = F.when(F.col("_lines").isNull(), F.col("_doc.text")).otherwise(column_function(lambda: _without_lines, "string", pa.string())(losing))
    columns = [text.alias(c) if c == "text" else F.col("_doc")[c].alias(c) for c in docs.columns]
    extra = [F.coalesce(F.size("_lines"), F.lit(0)).alias(dropped)] if dropped else []
    return joined.select(*columns, *extra)
