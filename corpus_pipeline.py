"""Prepare a corpus for training: documents in, packed token sequences out.

Each stage takes ``(spark, docs, tables_dir)`` and returns what the next one reads; all but
the last return the columns of ``documents``. Every stage's result is written before the
next one starts, so a failed run can go on from there.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkgraph.llm.decontamination import without_benchmark
from linkgraph.llm.jobs import END_ID, LANGUAGE_FOLDS, table, tokenizer_file
from linkgraph.llm.language_id import UNKNOWN, language_column, learn_languages
from linkgraph.llm.line_templates import without_recurring_lines
from linkgraph.llm.near_duplicates import without_near_duplicates
from linkgraph.llm.packing import pack
from linkgraph.llm.texts import remainder
from linkgraph.session import fresh_folder

#: Documents whose likeliest language is less certain than this go.
LEAST_CERTAINTY = 0.5


def in_a_known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents whose text is in one of the languages of the labelled documents."""
    labelled = docs.filter(remainder("doc_id", LANGUAGE_FOLDS) != 0)
    model = learn_languages(labelled, tokenizer_file("piece_bpe_32k.model"))
    found = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("doc"), language_column(docs["text"], model).alias("found"))
    return found.filter((F.col("found.lang") != UNKNOWN) & (F.col("found.score") >= LEAST_CERTAINTY)).select("doc.*")


def without_shared_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep each line template in one document only."""
    return without_recurring_lines(docs)


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return without_near_duplicates(docs)


def without_test_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that consist of benchmark passages to a twentieth or more."""
    return without_benchmark(docs, table(spark, tables_dir, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenise what is left and pack it into sequences."""
    return pack(docs, tokenizer_file("word_bpe_49k.json").decode(), END_ID)


STAGES = [
    ("language", in_a_known_language),
    ("shared lines", without_shared_lines),
    ("near duplicates", one_of_each_group),
    ("test passages", without_test_passages),
    ("packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``tables_dir``."""
    docs, folder = table(spark, tables_dir, "documents"), fresh_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = posixpath.join(folder, str(number))
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
