"""Packing tokenised documents into training sequences of a fixed capacity.

Documents are tokenised and cut into pieces of at most one sequence. Pieces are dealt into
randomised groups of bounded size, and each group is packed on its own by first-fit
decreasing: the largest piece first, into the first sequence with room for it. A tournament
tree over the sequences' free space finds that sequence in logarithmic time.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from linkgraph.llm.texts import column_function, word_table

CAPACITY = 4096
#: Characters of text per group: some thousand sequences, and a task's memory in the tens of megabytes.
GROUP_CHARACTERS = 12_000_000
SIGNS = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"
#: Letters before this one are a single character each, also in lower case and in normal form C.
LATIN_END = "\u0130"
#: How byte-level BPE writes the bytes of non-ASCII letters: those without a printable Latin-1 character from U+0100 on.
BYTE_LETTERS = {b: 0x100 + n for n, b in enumerate([*range(33), *range(127, 161), 173])}


class WordIds(dict):
    """Token ids of white-space-free strings, as little-endian 32-bit numbers.

    The tokenizer has to split words at white space and between letters and signs, to
    lower-case them, and to hand letters to its model as byte-level BPE writes them;
    strings for which that isn't plain go to it as a whole.

    A full table becomes the earlier one, and words move back from there when they are met
    again. So common words stay known however many rare ones a corpus has.
    """

    MOST, LONGEST = 400_000, 100

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer, self.model, self.earlier = tokenizer, tokenizer.model, {}

    def __missing__(self, word: str) -> bytes:
        ids = self.earlier.get(word)
        if ids is None:
            ids = self.found(word)
        if len(word) <= self.LONGEST:
            if len(self) >= self.MOST:
                self.earlier = dict(self)
                self.clear()
            self[word] = ids
        return ids

    def found(self, word: str) -> bytes:
        core = word.rstrip(SIGNS)
        # Lower-casing can add a combining mark, which belongs to the sign after it.
        if core != word and core.isalpha() and core.lower().isalpha():
            return self[core] + self[word[len(core) :]]
        if word.isalpha() and max(word) < LATIN_END:
            lower = word.lower()
            if lower != word:
                return self[lower]
            written = word if word.isascii() else word.encode().decode("latin-1").translate(BYTE_LETTERS)
            return np.array([t.id for t in self.model.tokenize(written)], "<u4").tobytes()
        return np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()

    def of_text(self, text: str | None) -> bytes:
        return b"".join(map(self.__getitem__, (text or "").replace("\n", " ").split(" ")))


def word_ids(tokenizer: str) -> WordIds:
    """An empty table for the tokenizer with this JSON."""
    return WordIds(Tokenizer.from_str(tokenizer))


def cut_pieces(ids: bytes, capacity: int) -> list[dict]:
    """A document's ids in pieces of at most ``capacity``, each with its start and the document's length."""
    step, n = 4 * capacity, len(ids) // 4
    return [{"start": at // 4, "doc_tokens": n, "ids": ids[at : at + step]} for at in range(0, len(ids), step)]


def first_fit_decreasing(lengths: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """The sequence of each piece and its offset there."""
    leaves = 1 << max(0, len(lengths) - 1).bit_length()
    room = [capacity] * (2 * leaves)  # of node i: the most free space of any sequence below it
    sequences, offsets = [0] * len(lengths), [0] * len(lengths)
    for item in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        length, node = lengths[item], 1
        while node < leaves:
            node *= 2
            node += room[node] < length
        sequences[item], offsets[item] = node - leaves, capacity - room[node]
        room[node] -= length
        while node > 1:
            node //= 2
            room[node] = max(room[2 * node], room[2 * node + 1])
    return sequences, offsets


def pack(
    docs: DataFrame,
    tokenizer: str,
    end_id: int,
    capacity: int = CAPACITY,
    group_characters: int = GROUP_CHARACTERS,
) -> DataFrame:
    """One row for each piece: ``doc_id, start, length, doc_tokens, sequence_id, offset, ids``.

    ``tokenizer`` is the content of a tokenizers JSON file. ``ids`` holds the piece's token
    ids as little-endian unsigned 32-bit numbers; the pieces of a sequence fill it from
    offset 0 without gaps. Every document ends with ``end_id``, so null and empty texts are
    one id long. Repeated rows are packed as often as they come; other columns are not used.
    """

    def prepare():
        known, end = word_table(word_ids, tokenizer), end_id.to_bytes(4, "little")
        return lambda text: cut_pieces(known.of_text(text) + end, capacity)

    arrow = pa.list_(pa.struct([("start", pa.int64()), ("doc_tokens", pa.int64()), ("ids", pa.binary())]))
    pieces = column_function(prepare, "array<struct<start:long,doc_tokens:long,ids:binary>>", arrow)
    characters = docs.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    groups = 1 + characters // group_characters
    rows = (
        docs.select("doc_id", F.explode(pieces("text")).alias("piece"))
        .select("doc_id", "piece.*", F.floor(F.rand(7) * groups).alias("group"))
    )

    def pack_group(table: pa.Table) -> pa.Table:
        lengths = np.array([len(ids.as_py()) // 4 for ids in table["ids"]])
        sequences, offsets = first_fit_decreasing(lengths.tolist(), capacity)
        numbered = (table["group"][0].as_py() << 32) + np.array(sequences, np.int64)
        columns = [table["doc_id"], table["start"], lengths, table["doc_tokens"], numbered, np.array(offsets), table["ids"]]
        return pa.table(columns, names=["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
    return rows.groupBy("group").applyInArrow(pack_group, schema)
