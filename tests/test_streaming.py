"""Visit totals from a stream of made-up clickstream lines, delivered late, twice and across restarts."""

import os

from linkgraph.streaming.clickstream_totals import read_rejects, read_totals, start_clickstream_totals


def test_totals_are_current_and_count_each_line_once(spark, scratch):
    incoming, out, progress = (os.path.join(scratch, d) for d in ("incoming", "out", "progress"))
    first = [("a.tsv", 1, "other-search\tNew_Page\texternal\t10"), ("a.tsv", 2, "other-search\tNew_Page\texternal\t10"), ("a.tsv", 3, "broken")]
    late = [("b.tsv", 1, "other-empty\tNew_Page\texternal\t5"), ("b.tsv", 2, "other-empty\tOther\texternal\t7")]
    steps = [(first, {"New Page": 20}), (first + late, {"New Page": 25, "Other": 7}), (late, {"New Page": 25, "Other": 7})]
    for number, (lines, want) in enumerate(steps):
        rows = spark.createDataFrame(lines, "source_file string, line_no long, line string")
        rows.coalesce(1).write.parquet(os.path.join(incoming, str(number)))
        start_clickstream_totals(spark, incoming, out, progress).awaitTermination()
        assert {r.id: r.clickstream for r in read_totals(spark, out).collect()} == want
    assert [tuple(r)[:2] for r in read_rejects(spark, out).collect()] == [("a.tsv", 3)]


def test_state_partitions_go_by_cores(spark, scratch):
    incoming, out, progress = (os.path.join(scratch, d) for d in ("incoming", "out", "progress"))
    rows = spark.createDataFrame([("a.tsv", 1, "other-search\tNew_Page\texternal\t10")], "source_file string, line_no long, line string")
    rows.write.parquet(incoming)
    before, most = spark.conf.get("spark.sql.shuffle.partitions"), 4 * spark.sparkContext.defaultParallelism
    spark.conf.set("spark.sql.shuffle.partitions", most + 5)
    try:
        query = start_clickstream_totals(spark, incoming, out, progress)
        query.awaitTermination()
        assert spark.conf.get("spark.sql.shuffle.partitions") == str(most + 5)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert query.recentProgress[0]["stateOperators"][0]["numShufflePartitions"] == most
    assert [tuple(r) for r in read_totals(spark, out).collect()] == [("New Page", 10)]
