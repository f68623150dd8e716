"""Language-model scores of documents: stupid backoff (Brants et al., 2007) as joins.

A word's score after its context is the n-gram's count over the context's count. Where
nobody else has the n-gram, the next shorter one takes its place, with a fixed factor. The corpus
itself is the model's text, but a document's own n-grams don't count for it: otherwise
whatever only one document has would look certain there.

Documents lie in blocks of some million characters. Their words are numbered once, and all later
steps read these numbers instead of the texts. Each block gives its different n-grams
in the order of their hashes with their counts, dealt into parts by ranges of the hash. Each part adds
up the counts of all blocks and answers each with the sums alone, in the order that it asked. After words and
pairs, each round extends only n-grams whose shorter ones other documents have too, since
no other n-gram can be shared. With all counts, each block scores its documents. On the way, a block's
n-grams of a part are one row with two packed arrays, so the rows stay few and small.
"""

from __future__ import annotations

import math
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkgraph.llm.texts import letter_words, stored

BACKOFF = 0.4
#: Words in the longest n-grams.
ORDER = 3
#: An n-gram's hash is a polynomial of its words' hashes in this number, modulo 2 to the 64th.
MULTIPLIER = np.int64(0x5851F42D4C957F2D)
#: Characters of text in a block. There are as many parts of the n-grams as blocks.
BLOCK_CHARACTERS = 8_000_000


class WordNumbers(dict):
    """Numbers words in the order they come in, and keeps the 64-bit hash of each."""

    def __init__(self) -> None:
        self.hashes = array("q")

    def __missing__(self, word: bytes) -> int:
        self.hashes.append(xxhash.xxh64_intdigest(word) - (1 << 63))
        number = self[word] = len(self)
        return number


def pack(numbers: np.ndarray) -> bytes:
    """Numbers as compressed bytes: all first bytes, then all second ones and so on, so that small numbers take little."""
    data = numbers.view(np.uint8).reshape(-1, numbers.itemsize).T.tobytes()
    return len(data).to_bytes(8, "little") + pa.compress(data, "zstd", asbytes=True)


def unpack(data: bytes, kind: type = np.int64) -> np.ndarray:
    data = pa.decompress(memoryview(data)[8:], int.from_bytes(data[:8], "little"), "zstd")
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


NUMBERED = ["block", "doc_ids", "n_words", "document", "sizes", "words", "hashes"]


def number_words(texts: pa.Table) -> pa.Table:
    """One row with a block's different ids, its size, each text's document and number of words, each word's number, and the hashes of these.

    Every text without an id is a document of its own; their numbers follow those of the ids.
    """
    numbers, coded = WordNumbers(), []
    for text in texts["text"]:
        words = letter_words(text.as_py())
        coded.append(np.fromiter(map(numbers.__getitem__, words), np.int32, len(words)))
    ids = texts["doc_id"].combine_chunks().dictionary_encode()
    document = pc.coalesce(ids.indices.cast(pa.int64()), pa.array(np.arange(len(ids)) + len(ids.dictionary))).to_numpy()
    arrays = (document, np.array([len(c) for c in coded], np.int64), np.concatenate(coded), np.array(numbers.hashes, np.int64))
    columns = [texts["block"][:1].combine_chunks(), pa.ListArray.from_arrays([0, len(ids.dictionary)], ids.dictionary)]
    return pa.table([*columns, [arrays[1].sum()], *([pack(a)] for a in arrays)], names=NUMBERED)


class Words:
    """The word hashes of a block's texts in a row, with the document of each word and its place in its text."""

    def __init__(self, block: pa.Table):
        document, sizes, hashes = (unpack(block[c][0].as_py()) for c in ("document", "sizes", "hashes"))
        self.hashes = hashes[unpack(block["words"][0].as_py(), np.int32)]
        self.document = np.repeat(document, sizes)
        self.place = np.arange(len(self.hashes)) - np.repeat(np.cumsum(sizes) - sizes, sizes)

    def ngrams(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """The hashes of all n-grams of ``length`` words, and the positions of their last words."""
        ends = np.flatnonzero(self.place >= length - 1)
        found = np.zeros(len(ends), np.int64)
        for back in range(length - 1, -1, -1):
            found = found * MULTIPLIER + self.hashes[ends - back]
        return found + length, ends


def asked(words: Words, length: int, shorter: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of ``length`` words to count and their ends; from three words on, those whose ``shorter`` ones other documents have."""
    ngrams, ends = words.ngrams(length)
    if length > 2:
        shared = (shorter[ends] > 0) & (shorter[ends - 1] > 0)
        ngrams, ends = ngrams[shared], ends[shared]
    return ngrams, ends


def in_others(words: Words, sums: pa.Table, lengths: range) -> Iterator[np.ndarray]:
    """For each length: how often other documents have the n-gram that ends at each word, given its ``sums`` over all blocks."""
    found = None
    for length in lengths:
        ngrams, ends = asked(words, length, found)
        found = np.zeros(len(words.hashes), np.int64)
        if len(ngrams):
            own_sums = sums.filter(pc.equal(sums["length"], length)).sort_by("part")["counts"].to_pylist()
            place = np.unique(ngrams, return_inverse=True)[1]
            total = np.concatenate([unpack(part) for part in own_sums])[place]
            again = total > 1
            place, total, ends = place[again], total[again], ends[again]
            _, pair, own = np.unique(words.document[ends] * len(ngrams) + place, return_inverse=True, return_counts=True)
            found[ends] = total - own[pair]
        yield found


def block_ngrams(block: pa.Table, sums: pa.Table | None, lengths: range, parts: int) -> pa.Table:
    """``part, block, length, ngrams, counts``: a block's different n-grams of some lengths by part, given the ``sums`` of shorter ones."""
    words, shorter, rows = Words(block), None, []
    if sums is not None:
        *_, shorter = in_others(words, sums, range(2, lengths[0]))
    for length in lengths:
        ngrams, counts = np.unique(asked(words, length, shorter)[0], return_counts=True)
        # Parts are even ranges of the hash, so each has neighbours in the sorted list.
        edges = np.searchsorted(((ngrams >> 32) + (1 << 31)) * parts >> 32, np.arange(parts + 1))
        for part in np.flatnonzero(edges[1:] > edges[:-1]):
            own = slice(edges[part], edges[part + 1])
            # Sorted hashes go by their differences; these may wrap around.
            rows.append((part, length, pack(np.diff(ngrams[own], prepend=np.int64(0))), pack(counts[own])))
    part, length, *packed = zip(*rows) if rows else [()] * 4
    columns = [pa.array(part, pa.int64()), pa.repeat(block["block"][0], len(rows)), pa.array(length, pa.int32()), *(pa.array(c, pa.binary()) for c in packed)]
    return pa.table(columns, names=["part", "block", "length", "ngrams", "counts"])


def add_up(table: pa.Table) -> pa.Table:
    """``part, block, length, counts``: for each row of n-grams, their counts in all blocks."""
    ngrams = [np.cumsum(unpack(v)) for v in table["ngrams"].to_pylist()]
    different, place = np.unique(np.concatenate(ngrams), return_inverse=True)
    totals = np.bincount(place, np.concatenate([unpack(v) for v in table["counts"].to_pylist()]), len(different)).astype(np.int64)[place]
    sums = [pack(own) for own in np.split(totals, np.cumsum([len(n) for n in ngrams])[:-1])]
    return table.select(["part", "block", "length"]).append_column("counts", pa.array(sums, pa.binary()))


def score_block(block: pa.Table, sums: pa.Table, order: int, backoff: float, total: int) -> pa.Table:
    """``doc_id, n_words, log_score`` of a block's documents, given the ``sums`` of its n-grams."""
    words, ids = Words(block), block["doc_ids"].combine_chunks().flatten()
    sizes = np.bincount(words.document, minlength=len(ids))
    context = np.maximum(total - sizes[words.document], 1)
    # A word that nobody else has counts as one seen once, with one more factor.
    score = order * math.log(backoff) - np.log(context)
    for length, found in enumerate(in_others(words, sums, range(1, order + 1)), 1):
        seen = found > 0
        score[seen] = (order - length) * math.log(backoff) + np.log(found[seen] / context[seen])
        context = np.append(0, found[:-1]) if len(found) else found  # the same words but the last
    # Texts without an id come last and get no score.
    sums, sizes = np.bincount(words.document, score, len(ids))[: len(ids)], sizes[: len(ids)]
    mean = pa.array(sums / np.maximum(sizes, 1), mask=sizes == 0)
    return pa.table([ids, sizes.astype(np.int64), mean], names=["doc_id", "n_words", "log_score"])


def ngram_scores(docs: DataFrame, order: int = ORDER, backoff: float = BACKOFF, block_characters: int = BLOCK_CHARACTERS) -> DataFrame:
    """``doc_id, n_words, log_score`` of every document with an id, the other documents being the language model's text.

    ``order`` is the number of words in the longest n-grams. ``log_score`` is the mean natural
    logarithm over the words; null for a document without words. Rows with the same id are
    scored together as one document; those without one only count for others.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    blocks = 1 + (docs.agg(F.sum(F.length("text"))).first()[0] or 0) // block_characters
    # Documents without an id are spread by their texts.
    key = F.xxhash64("doc_id", F.when(F.col("doc_id").isNull(), F.col("text")))
    texts = docs.select(F.pmod(key, F.lit(blocks)).cast("int").alias("block"), "doc_id", "text")
    numbered = texts.groupBy("block").applyInArrow(
        number_words, f"block int, doc_ids array<{id_type}>, n_words long, document binary, sizes binary, words binary, hashes binary"
    )
    numbered = stored(numbered, "numbered-words", free=True)
    total, words = numbered.agg(F.sum("n_words")).first()[0] or 0, numbered.groupBy("block")

    def add_all(ngrams: DataFrame) -> DataFrame:
        return stored(ngrams.groupBy("part").applyInArrow(add_up, "part long, block int, length int, counts binary"), "ngram-counts", free=True)

    schema, first = "part long, block int, length int, ngrams binary, counts binary", range(1, min(2, order) + 1)
    sums = add_all(words.applyInArrow(lambda block: block_ngrams(block, None, first, blocks), schema))
    for length in range(3, order + 1):
        extended = words.cogroup(sums.groupBy("block")).applyInArrow(
            lambda block, known: block_ngrams(block, known, range(length, length + 1), blocks), schema
        )
        sums = sums.unionByName(add_all(extended))
    return words.cogroup(sums.groupBy("block")).applyInArrow(
        lambda block, known: score_block(block, known, order, backoff, total), f"doc_id {id_type}, n_words long, log_score double"
    )
