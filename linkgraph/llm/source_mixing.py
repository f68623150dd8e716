"""Mixing sources to target weights: how many words of each document a training mix takes.

Each source has a budget of words. Its documents are put in random order by a hash of their
ids, and the mix takes them in that order, as often as needed, until the budget is used up to
the word. The order's key range is cut into even parts, which are sorted and summed up on
their own; the totals of the parts before complete the running sums. So no source, however
large, is sorted or summed in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkgraph.llm.texts import stored
from linkgraph.operators.ranking import number_rows

#: Weights of the sources in order of their names, repeating.
WEIGHTS = (5, 2, 1)
#: Words of the mix, as a multiple of the corpus's, and how often a document can come in full.
MIX_SIZE, MOST_EPOCHS = 1.5, 2
#: Documents in a part of a source's random order.
PART_ROWS = 100_000
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sources: DataFrame, words: float, most_epochs: int = MOST_EPOCHS) -> DataFrame:
    """Add ``target`` to ``source_size, weight``: the words that each source gives to a mix of ``words`` words.

    Targets are in proportion to the weights. A source gives ``most_epochs`` times its size
    at most; what it lacks is shared by the others in the same way.
    """
    limit, scale, full = F.col("source_size") * most_epochs, 0.0, -1
    while True:
        is_full = F.col("weight") * F.lit(scale) > limit
        found = sources.agg(
            F.count_if(is_full), F.coalesce(F.sum(F.when(is_full, limit)), F.lit(0)), F.sum(F.when(~is_full, F.col("weight")))
        ).first()
        if found[0] == full or not found[2]:
            return sources.withColumn("target", F.when(is_full, limit).otherwise(F.col("weight") * F.lit(scale)).cast("double"))
        full, scale = found[0], (words - found[1]) / found[2]


def mix_sources(
    docs: DataFrame,
    weights: tuple[int, ...] = WEIGHTS,
    mix_size: float = MIX_SIZE,
    most_epochs: int = MOST_EPOCHS,
    part_rows: int = PART_ROWS,
    seed: int = 12,
) -> DataFrame:
    """``doc_id, source, size, source_size, target, taken`` for every row of ``docs``.

    ``size`` is the number of words, that of a null or empty text being 0, and ``taken`` the
    words that the mix takes, repeats counted: a whole number of times the document, and for
    documents that come up in a source's last round, once more; the one at the budget's edge
    only in part. Documents without a source form one that comes last. Rows that share an id
    lie side by side in the order. The same table gives the same mix on every run. Other
    columns are not used.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sizes = stored(docs.select("doc_id", "source", size.alias("size")), "document-sizes")
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("rows"))
    numbered = number_rows(docs.sparkSession, totals, [F.asc_nulls_last("source")], "number")
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.pmod(F.col("number") - 1, F.lit(len(weights))) + 1).cast("int"))
    sources = stored(numbered.withColumn("weight", weight), "source-sizes")
    words = mix_size * (sources.agg(F.sum("source_size")).first()[0] or 0)
    targets = source_targets(sources, words, most_epochs).withColumnRenamed("source", "name")

    # The upper 31 bits of the key, as a fraction of their range, give the part.
    key = F.xxhash64("doc_id", F.lit(seed))
    part = F.shiftright(F.shiftrightunsigned("key", 33) * (1 + F.floor(F.col("rows") / part_rows)), 31)
    rows = sizes.join(targets, F.col("source").eqNullSafe(F.col("name"))).withColumn("key", key).withColumn("part", part)
    earlier = Window.partitionBy("number").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy("number", "part").agg(F.sum("size").alias("words")).select(
        "number", "part", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("before_part")
    )
    inside = Window.partitionBy("number", "part").orderBy("key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = rows.withColumn("in_part", F.coalesce(F.sum("size").over(inside), F.lit(0))).join(parts, ["number", "part"])

    budget = F.round("target").cast("long")
    epochs = F.coalesce(F.floor(budget / F.nullif("source_size", F.lit(0))), F.lit(0))
    left = budget - epochs * F.col("source_size") - F.col("before_part") - F.col("in_part")
    taken = epochs * F.col("size") + F.greatest(F.lit(0), F.least("size", left))
    return placed.select("doc_id", "source", "size", "source_size", "target", taken.cast("long").alias("taken"))
