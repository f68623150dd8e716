"""Token counts of texts of any length.

A text longer than a chunk is encoded in overlapping chunks. Two neighbours are spliced at a
token boundary that both have in their overlap and that is proven stable: no piece of the
vocabulary holds the two characters on its sides next to each other, so no merge can ever
cross it and the tokens on either side don't depend on what lies beyond. Where an overlap
has no such boundary, it is widened until it has one or the text ends.
"""

from __future__ import annotations

from functools import lru_cache

import pyarrow as pa
import sentencepiece
from pyspark.sql import Column

from linkgraph.llm.texts import character_offsets, column_function

CHUNK = 20_000
OVERLAP = 200
SPACE = "▁"


@lru_cache(maxsize=2)
def _processor(model: bytes) -> tuple[sentencepiece.SentencePieceProcessor, frozenset[str]]:
    """The processor, and every two characters that follow each other in some piece."""
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    pieces = (processor.id_to_piece(i) for i in range(processor.get_piece_size()) if not processor.is_byte(i))
    return processor, frozenset(p[i : i + 2] for p in pieces for i in range(len(p) - 1))


def _boundaries(processor, text: str, start: int) -> list[int]:
    """Where the tokens of ``text`` end, as offsets in the document that holds it at ``start``."""
    characters = character_offsets(text.encode(errors="replace"))
    return [start + int(characters[piece.end]) for piece in processor.encode(text, return_type="proto").pieces]


def count_tokens(text: str | None, model: bytes, chunk: int = CHUNK, overlap: int = OVERLAP) -> int:
    """As many tokens as encoding the whole text at once gives; none for a null or empty text."""
    if not text:
        return 0
    processor, joined = _processor(model)
    if len(text) <= chunk + overlap:
        return len(processor.encode(text))

    def stable(at: int) -> bool:
        return text[at - 1 : at + 1].replace(" ", SPACE) not in joined

    total, begin, start = 0, -1, 0  # tokens up to begin are counted; the current chunk starts at start
    while True:
        wide, following = overlap, start + chunk
        while True:
            end = min(len(text), following + wide)
            ends = _boundaries(processor, text[start:end], start)
            if end == len(text):
                return total + sum(e > begin for e in ends)
            common = set(ends) & set(_boundaries(processor, text[following:end], following))
            splice = next((e for e in sorted(common, reverse=True) if following < e < end and stable(e)), None)
            if splice is not None:
                break
            wide *= 2
        total += sum(begin < e <= splice for e in ends)
        begin, start = splice, following


def token_count_column(text: Column, model: bytes, chunk: int = CHUNK, overlap: int = OVERLAP) -> Column:
    """The number of tokens that the sentencepiece model, given as its file's bytes, makes of each text."""

    def prepare():
        return lambda value: count_tokens(value, model, chunk, overlap)

    return column_function(prepare, "long", pa.int64())(text)
