"""Finding test questions and answers inside training documents.

Benchmark items are normalised to words and cut into windows of consecutive words. One
Aho-Corasick automaton over all windows scans each document once; hits are mapped back to
character offsets of the original text.
"""

from __future__ import annotations

import re
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkgraph.llm.texts import character_offsets, column_function

WINDOW = 13
#: Every task holds the automaton, so the benchmark has to be of a bounded size.
MAX_BENCHMARK_BYTES = 64 << 20
#: ASCII digits and lower-case letters, and every byte of a non-ASCII character, stay; the rest becomes a space.
WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)


def _flat(text: str | None) -> bytes:
    """A text's UTF-8 bytes, as many as before, with everything but word characters turned into spaces."""
    return (text or "").encode(errors="replace").translate(WORD_BYTES)


@lru_cache(maxsize=2)
def window_automaton(texts: tuple[str | None, ...], window: int) -> ahocorasick.Automaton | None:
    """The automaton over all windows; each gives its number of words and the positions of its texts."""
    found: dict[bytes, tuple[int, set[int]]] = {}
    for position, text in enumerate(texts):
        words = _flat(text).split()
        size = min(window, len(words))
        for i in range(len(words) - size + 1 if words else 0):
            found.setdefault(b" %b " % b" ".join(words[i : i + size]), (size, set()))[1].add(position)
    if not found:
        return None
    automaton = ahocorasick.Automaton()
    for words, (size, positions) in found.items():
        automaton.add_word(words.decode("latin-1"), (size, tuple(positions)))
    automaton.make_automaton()
    return automaton


def find_windows(text: str | None, automaton: ahocorasick.Automaton | None) -> dict:
    """What a text holds of the windows: counts of words and hit words, item positions, and character spans."""
    flat = _flat(text)
    words = flat.split()
    none = {"n_words": len(words), "n_hit": 0, "items": [], "spans": []}
    if not words or automaton is None:
        return none
    hits = list(automaton.iter((b" %b " % b" ".join(words)).decode("latin-1")))
    if not hits:
        return none
    starts = 1 + np.cumsum([0, *(len(w) + 1 for w in words[:-1])])
    ends = np.searchsorted(starts, [end for end, _ in hits])
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, ends, -1)
    np.add.at(change, ends - [size for _, (size, _) in hits], 1)
    hit = np.cumsum(change[:-1]) > 0
    places = np.array([m.span() for m in re.finditer(rb"[^ ]+", flat)])
    bounds = np.flatnonzero(np.diff(np.concatenate(([0], hit.view(np.int8), [0]))))
    characters = character_offsets((text or "").encode(errors="replace"))
    spans = [
        {"start": int(characters[places[a][0]]), "end": int(characters[places[b - 1][1]])}
        for a, b in zip(bounds[::2], bounds[1::2])
    ]
    return none | {"n_hit": int(hit.sum()), "items": sorted({p for _, (_, ps) in hits for p in ps}), "spans": spans}


def benchmark_hits(text: Column, benchmark: DataFrame, window: int = WINDOW) -> Column:
    """Which items of ``benchmark (item_id, text)`` a text holds, and where.

    Gives ``n_words``, ``n_hit`` (words inside any window found), ``items`` (their distinct
    ids as text, in text order) and ``spans`` (character offsets of the hit passages). Null
    texts have no words; items without words, or without an id, match but are not named.
    """
    size = benchmark.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    if size > MAX_BENCHMARK_BYTES:
        raise ValueError(f"the benchmark has {size} bytes; {MAX_BENCHMARK_BYTES} is the most that one scan takes")
    rows = benchmark.select(F.col("item_id").cast("string"), "text").dropna(subset="text").collect()
    ids, texts = [r[0] for r in rows], tuple(r[1] for r in rows)

    def prepare():
        automaton = window_automaton(texts, window)

        def scan(value: str | None) -> dict:
            found = find_windows(value, automaton)
            return found | {"items": sorted({ids[p] for p in found["items"]} - {None})}

        return scan

    span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
    arrow = pa.struct(
        [("n_words", pa.int64()), ("n_hit", pa.int64()), ("items", pa.list_(pa.string())), ("spans", pa.list_(span))]
    )
    returns = "n_words long, n_hit long, items array<string>, spans array<struct<start:long,end:long>>"
    return column_function(prepare, returns, arrow)(text)


def is_contaminated(hits: Column) -> Column:
    """Whether at least a twentieth of the words lie in benchmark passages."""
    return (hits["n_hit"] > 0) & (20 * hits["n_hit"] >= hits["n_words"])


def without_benchmark(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` without its contaminated documents; all columns stay."""
    judged = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("doc"), benchmark_hits(docs["text"], benchmark, window).alias("hits"))
    return judged.filter(~is_contaminated(F.col("hits"))).select("doc.*")
