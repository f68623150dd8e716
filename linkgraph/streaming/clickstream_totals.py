"""External-visit totals kept up to date while clickstream files arrive.

A Structured Streaming query reads clickstream line files (``source_file, line_no,
line``) as they land in a folder, in any order, late files included. The stream's state
holds the key of every line seen, so a line that is delivered again, in whatever file,
counts once. On large inputs, set Spark's RocksDB state store, which keeps this state on disk.

Each micro-batch adds its visits to the totals of the batch before and writes:

* ``totals/{0,1}``       - the totals after every even and every odd batch;
* ``rejects/batch_id=N`` - the batch's malformed lines.

A batch never overwrites the totals that it starts from, and the checkpoint records which
files each batch read, so a stop, a failure or a restart neither loses nor double-counts a line.
"""

from __future__ import annotations

import math
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from linkgraph.session import mark, marks
from linkgraph.sources import clickstream as cs

LINE_SCHEMA = "source_file STRING, line_no BIGINT, line STRING"
DONE = "_batch-"
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
#: At most so many partitions of the state for each core. Every task reports on all of them to the driver.
STATE_PARTITIONS_PER_CORE = 4


def _totals_after(spark: SparkSession, out_dir: str, before: float = math.inf) -> DataFrame | None:
    """``id, clickstream`` after the last batch whose number is less than ``before``; None if there is none."""
    done = [
        (number, path)
        for path in (posixpath.join(out_dir, "totals", side) for side in "01")
        for number in (int(m.removeprefix(DONE)) for m in marks(spark, path, DONE))
        if number < before
    ]
    return spark.read.schema("id STRING, clickstream BIGINT").parquet(max(done)[1]) if done else None


def _batch_writer(out_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        spark, lines = batch.sparkSession, batch.persist()
        try:
            visits = cs.click_totals(cs.external_visits(cs.typed_clicks(lines))).select("id", "clickstream")
            before = _totals_after(spark, out_dir, batch_id)
            if before is not None:
                visits = before.unionByName(visits).groupBy("id").agg(F.sum("clickstream").alias("clickstream"))
            path = posixpath.join(out_dir, "totals", str(batch_id % 2))
            visits.write.mode("overwrite").parquet(path)
            mark(spark, path, f"{DONE}{batch_id}")
            cs.clickstream_rejects(lines).write.mode("overwrite").parquet(posixpath.join(out_dir, "rejects", f"batch_id={batch_id}"))
        finally:
            lines.unpersist()

    return write


def start_clickstream_totals(
    spark: SparkSession,
    input_dir: str,
    out_dir: str,
    checkpoint_location: str,
    files_per_trigger: int = 1,
    available_now: bool = True,
    processing_time: str = "1 minute",
) -> StreamingQuery:
    """Start the stream over Parquet line files anywhere below ``input_dir``.

    With ``available_now`` the query processes every file present and stops;
    otherwise it polls every ``processing_time``. The first start settles the number of the
    state's partitions: Spark's for shuffles, but no more than a few for each core.
    """
    lines = (
        spark.readStream.schema(LINE_SCHEMA)
        .option("maxFilesPerTrigger", files_per_trigger)
        .option("maxFileAge", "36500d")
        .option("recursiveFileLookup", "true")
        .parquet(input_dir)
        .dropDuplicates(["source_file", "line_no"])
    )
    writer = lines.writeStream.foreachBatch(_batch_writer(out_dir)).option("checkpointLocation", checkpoint_location)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    before = spark.conf.get(SHUFFLE_PARTITIONS)
    spark.conf.set(SHUFFLE_PARTITIONS, min(int(before), STATE_PARTITIONS_PER_CORE * spark.sparkContext.defaultParallelism))
    try:
        return writer.start()  # the stream keeps the settings of its start
    finally:
        spark.conf.set(SHUFFLE_PARTITIONS, before)


def read_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    """``id, clickstream``: the totals after the last complete batch."""
    totals = _totals_after(spark, out_dir)
    return spark.createDataFrame([], "id string, clickstream long") if totals is None else totals


def read_rejects(spark: SparkSession, out_dir: str) -> DataFrame:
    """Malformed lines set aside so far."""
    return spark.read.parquet(posixpath.join(out_dir, "rejects")).select("source_file", "line_no", "line")
