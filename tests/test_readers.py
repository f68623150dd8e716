"""Readers of raw files: dump files in any codec, clickstream TSV files, topic list CSVs."""

import bz2
import gzip
import os

import pytest
from test_golden import PAGES, dump_text

from linkgraph.operators import extract
from linkgraph.sources import categories as cats
from linkgraph.sources import clickstream as cs
from linkgraph.sources.dump import dump_text_records


@pytest.mark.parametrize("codec", ["plain", "gzip", "bzip2"])
def test_dump_files_in_parallel_splits(spark, scratch, codec):
    text = dump_text().encode("utf-8")
    name = {"plain": "wiki.xml", "gzip": "wiki.xml.gz", "bzip2": "wiki.xml.bz2"}[codec]
    data = {"plain": text, "gzip": gzip.compress(text), "bzip2": bz2.compress(text)}[codec]
    path = os.path.join(scratch, name)
    with open(path, "wb") as f:
        f.write(data)
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200")
    try:
        records = dump_text_records(spark, path)
        titles = sorted(r.title for r in extract.parse_pages(records).collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert titles == sorted(t for t, _, _ in PAGES)


def test_clickstream_files(spark, scratch):
    # Made-up lines; one has a bad count and one starts with a quote.
    lines = ['other-search\t"Heroes"\texternal\t120', "A\tB\tlink\t1,204", "A\tB_c\tlink\t15"]
    path = os.path.join(scratch, "clicks.tsv")
    with open(path, "w", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")
    raw = cs.read_clickstream_files(spark, path)
    rows = sorted(tuple(r) for r in cs.clickstream_rows(raw).collect())
    assert rows == [("A", "B c", "link", 15), ("other-search", '"Heroes"', "external", 120)]
    assert [r.line for r in cs.clickstream_rejects(raw).collect()] == ["A\tB\tlink\t1,204"]


def test_category_files(spark, scratch):
    for topic, titles in (("culture", ["Shared", "Art"]), ("mathematics", ["Shared", "Algebra"])):
        with open(os.path.join(scratch, f"{topic}_depth4.csv"), "w", encoding="utf-8") as f:
            f.write("number,title,pageid,namespace,length,touched\n")
            for i, t in enumerate(titles):
                f.write(f"{i + 1},{t},{100 + i},14,,\n")
    for topic in cats.TOPICS:
        p = os.path.join(scratch, f"{topic}_depth4.csv")
        if not os.path.exists(p):
            with open(p, "w", encoding="utf-8") as f:
                f.write("number,title,pageid,namespace,length,touched\n")
    lists = cats.read_category_files(spark, scratch)
    got = {r.sub_category: r.category for r in cats.map_categories(cats.category_scan(lists)).collect()}
    assert got == {"Shared": "culture", "Art": "culture", "Algebra": "mathematics"}
