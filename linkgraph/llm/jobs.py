"""Ready-made jobs ``(spark, tables_dir) -> DataFrame`` over the tables of a training corpus."""

from __future__ import annotations

import os
import posixpath

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkgraph.llm.centroid_clusters import centroid_clusters
from linkgraph.llm.decontamination import benchmark_hits, is_contaminated
from linkgraph.llm.language_id import language_column, learn_languages
from linkgraph.llm.line_templates import without_recurring_lines
from linkgraph.llm.near_duplicates import near_duplicate_groups
from linkgraph.llm.nearest_neighbours import nearest_neighbours
from linkgraph.llm.ngram_scores import ngram_scores
from linkgraph.llm.packing import pack
from linkgraph.llm.quality import learn_quality, quality_column
from linkgraph.llm.source_divergence import source_divergence
from linkgraph.llm.source_mixing import mix_sources
from linkgraph.llm.texts import remainder
from linkgraph.llm.token_counts import token_count_column
from linkgraph.llm.toxicity import learn_toxicity, toxicity_column

LANGUAGE_FOLDS = 5
TOXICITY_FOLDS = 3
#: From this score on a document counts as toxic.
TOXIC = 0.7
#: From this score on a document's text counts as sound.
SOUND = 0.5
TOKEN_LIMIT = 4096
#: The id that ends a document in packed sequences.
END_ID = 2


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(posixpath.join(tables_dir, f"{name}.parquet"))


def tokenizer_file(name: str) -> bytes:
    """A tokenizer's file from the folder that ``TOKENIZER_DIR`` names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document lie in passages of benchmark items, and which items those are."""
    hits: Column = benchmark_hits(F.col("text"), table(spark, tables_dir, "benchmark"))
    found = table(spark, tables_dir, "documents").select("doc_id", hits.alias("hits"))
    return found.select(
        "doc_id",
        "hits.n_words",
        "hits.n_hit",
        F.size("hits.items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "hits.items"), 256).alias("items_sha256"),
        is_contaminated(F.col("hits")).alias("contaminated"),
        "hits.spans",
    )


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The SimHash fingerprint of each document and the smallest id among its near duplicates."""
    groups = near_duplicate_groups(table(spark, tables_dir, "documents"), shingle_words=3, max_bits=3)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each document by its text, learnt from four fifths of the labelled documents."""
    docs, fold = table(spark, tables_dir, "documents"), remainder("doc_id", LANGUAGE_FOLDS)
    model = learn_languages(docs.filter(fold != 0), tokenizer_file("piece_bpe_32k.model"))
    found = docs.select("doc_id", (fold == 0).alias("held_out"), language_column(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each tokenised document lies in training sequences of 4,096 tokens."""
    pieces = pack(table(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json").decode(), END_ID)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds a context of 4,096 tokens."""
    tokens = token_count_column(F.col("text"), tokenizer_file("piece_bpe_32k.model"))
    counted = table(spark, tables_dir, "documents").select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), tokens.alias("n_tokens")
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The probability that each document's text is sound, and whether to keep it."""
    docs = table(spark, tables_dir, "documents")
    scored = docs.select("doc_id", quality_column(F.col("text"), learn_quality(docs)).alias("score"))
    return scored.withColumn("keep", F.col("score") >= SOUND)


def deduplicated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's text without the lines that it shares with documents of smaller ids, and how many went."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    return without_recurring_lines(docs, dropped="n_dropped")


def document_ngram_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well the corpus's own n-gram model predicts each document."""
    return ngram_scores(table(spark, tables_dir, "documents"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is toxic, learnt from two thirds of the labelled documents."""
    docs, fold = table(spark, tables_dir, "documents"), remainder("doc_id", TOXICITY_FOLDS)
    model = learn_toxicity(docs.filter(fold != 1), table(spark, tables_dir, "labels"))
    scored = docs.select("doc_id", (fold == 1).alias("held_out"), toxicity_column(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC).cast("int"))


def similar_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth embedding among all embeddings."""
    vectors = table(spark, tables_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.filter("vec_id % 100 = 0"), k=10)


def diverging_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the sources of each language differ in their words, and each source's most telling words."""
    return source_divergence(table(spark, tables_dir, "documents"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix takes that is half as large again as the corpus and favours some sources."""
    return mix_sources(table(spark, tables_dir, "documents")).drop("source")


def vector_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cluster of each embedding, its squared distance to the centroid, and how tight the clusters are."""
    members, centroids = centroid_clusters(table(spark, tables_dir, "embeddings"))
    inertia = F.sum("distance").alias("cluster_inertia")
    # One row for each centroid.
    clusters = members.groupBy("cluster").agg(inertia).join(centroids, "cluster").select(
        "cluster",
        "cluster_inertia",
        F.sum("cluster_inertia").over(Window.partitionBy()).alias("inertia"),
        F.sha2(F.array_join("centroid", ","), 256).alias("centroid_sha256"),
    )
    return members.join(F.broadcast(clusters), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
