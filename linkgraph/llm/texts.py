"""Column functions over texts, run in Arrow batches."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkgraph.session import fresh_folder

#: Lower-case ASCII letters, and every byte of a non-ASCII character, stay; the rest becomes a space.
LETTERS = bytes(
    b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)


def column_function(prepare: Callable[[], Callable[[Any], Any]], returns: str, arrow: pa.DataType) -> Callable[..., Column]:
    """A function from one column to another.

    ``prepare`` runs once in each task and gives the function for single values. Marked
    as non-deterministic so that a filter on the result never runs it a second time.
    """

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        each = prepare()
        for batch in batches:
            yield pa.array((each(value.as_py()) for value in batch), arrow)

    return F.arrow_udf(run, returns).asNondeterministic()


@lru_cache(maxsize=1)
def word_table(make: Callable[[str], Any], key: str) -> Any:
    """What a worker process knows about words: ``make(key)``, shared by all its tasks that ask for the same.

    Workers outlive a job's steps, and these tables are large. So a worker has one at a time: the
    next step's table takes the place of the last one's.
    """
    return make(key)


def letter_words(text: str | None) -> list[bytes]:
    """The lower-cased words of a text as UTF-8; ASCII digits, signs and white space separate them."""
    return (text or "").lower().encode(errors="replace").translate(LETTERS).split()


#: Whether Spark deletes a query's shuffle files as soon as the query ends.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, name: str, free: bool = False) -> DataFrame:
    """Write ``df`` once to the shared work folder and read it back, so later steps and lost tasks start there.

    With ``free``, the shuffle files that writing it took are deleted right afterwards.
    """
    conf, path = df.sparkSession.conf, fresh_folder(df.sparkSession, f"{name}-{uuid.uuid4().hex[:4]}")
    before = conf.get(FREE_SHUFFLES)
    conf.set(FREE_SHUFFLES, str(free or before == "true").lower())
    try:
        df.write.parquet(path)
    finally:
        conf.set(FREE_SHUFFLES, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def remainder(doc_id: str, folds: int) -> Column:
    """The fold of a document: CRC-32 of its id, written as text, modulo ``folds``."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds


def character_offsets(data: bytes) -> np.ndarray:
    """For each offset in some UTF-8 bytes, its end included, the number of characters that start before it."""
    starts = (np.frombuffer(data, np.uint8) & 0xC0) != 0x80  # the other bytes continue a character
    return np.concatenate(([0], np.cumsum(starts)))
