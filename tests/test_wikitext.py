"""Page parsing and wikitext rules on made-up records and random strings of tricky tokens."""

import html

import brute
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from linkgraph.functions import wikitext
from linkgraph.functions.entities import html_unescape
from linkgraph.functions.wikitext import category_tags, link_targets, redirect_target
from linkgraph.operators import extract
from linkgraph.sources.clickstream import clickstream_rejects

# Made-up page records: empty, padded, escaped, and missing or unclosed elements.
RECORDS = [
    '<page><title>A</title><ns>0</ns><revision><text bytes="0" xml:space="preserve" /></revision></page>',
    "<page><title>B</title><ns>0</ns><revision><text/></revision></page>",
    '<page><title>D</title><ns>0</ns><revision><text xml:space="preserve">  x  </text></revision></page>',
    '<page><title> E </title><ns>10</ns><redirect title="Z" /><revision><text>&amp;amp; &lt;b&gt;</text></revision></page>',
    "<page><ns>0</ns><revision><text>no title</text></revision></page>",
    "<page><title>F</title><ns>0</ns><revision><id>1</id></revision></page>",
    "<page><title>G</title><ns>0</ns><revision><text>never closed</revision></page>",
]


def test_parse_records(spark):
    df = spark.createDataFrame([(r,) for r in RECORDS], "xml string")
    got = [tuple(r) for r in extract.parse_records(df).select("title", "namespace", "text", "accepted").collect()]
    assert got == [
        ("A", "0", "", True),
        ("B", "0", "", True),
        ("D", "0", "  x  ", True),
        (" E ", "10", "&amp; <b>", True),
        (None, "0", "no title", False),
        ("F", "0", None, False),
        (None, None, None, False),
    ]


# Building blocks of made-up wikitext: link, template, comment and entity pieces.
TOKENS = [
    "[[", "]]", "[", "]", "|", "#", ":", "_", " ", "  ", "\n", "{{", "}}", "<!--", "-->", "<nowiki>", "</nowiki>",
    "Category:", "category:", "User:", "User talk:", "File:", "Image:", "#REDIRECT", "#redirect ", "&amp;", "&lt;",
    "&eacute;", "&#233;", "&#xE9;", "&bogus;", "a", "B", "é", "ß", "x y", ",", "Alpha", "beta_gamma",
]
texts = st.lists(st.sampled_from(TOKENS), max_size=40).map("".join)


@settings(max_examples=40, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(texts, min_size=1, max_size=25))
def test_rules_match_plain_python(spark, batch):
    df = spark.createDataFrame([(t,) for t in batch], "t string")
    rows = df.select(
        "t",
        link_targets(F.col("t")).alias("links"),
        category_tags(F.col("t")).alias("tags"),
        redirect_target(F.col("t")).alias("redirect"),
        html_unescape(F.col("t")).alias("decoded"),
    ).collect()
    for r in rows:
        assert list(r.links) == brute.links_of(r.t), r.t
        assert list(r.tags) == brute.tags_of(r.t), r.t
        assert r.redirect == brute.redirect_of(r.t), r.t
        assert r.decoded == html.unescape(r.t), r.t


def test_clean_category_tags(spark):
    # Made-up wikitext with a sort key, a comma in a name, underscores and padding.
    text = "[[Category:Paris, Texas]] [[Category:Modern_art|M]] [[Category: Padded ]] [[Category:|x]]"
    df = spark.createDataFrame([(text,), ("no tags",)], "t string")
    raw, clean = zip(*[(list(r.a), list(r.b)) for r in df.select(
        category_tags(F.col("t")).alias("a"), category_tags(F.col("t"), clean=True).alias("b")).collect()])
    assert raw[0] == ["Paris", " Texas", "Modern_art|M", " Padded ", "|x"] and raw[1] == [""]
    assert clean[0] == ["Paris, Texas", "Modern art", "Padded"] and clean[1] == []


def _one(spark, text, column):
    return spark.createDataFrame([(text,)], "t string").select(column(F.col("t")).alias("x")).first().x


def test_templates_go_at_any_depth(spark):
    # Made-up markup: a link inside the outermost of thirty templates, and an opening marker that never closes.
    text = "{{a [[Outer]] " * 30 + "}}" * 30 + " [[Kept]] {{ [[Open]]"
    assert _one(spark, text, wikitext.link_targets) == ["Kept", "Open"]


def test_references_as_browsers_decode_them(spark):
    cases = ["&#00000039;", "&#x0000027;", "&#150;", "&amp", "&amp;lt;", "a&ltb", "&notit;", "&nosuch;", "&#0;", "&#99999999999;", "&#65 B"]
    for case in cases:
        assert _one(spark, case, html_unescape) == html.unescape(case), case


def test_primary_tag_turns_every_white_space_to_underscores(spark):
    tag = spark.sql("select array('x', 'a\u00a0b c') as t").select(wikitext.primary_tag(F.col("t")).alias("x")).first().x
    assert tag == "a_b_c"


def test_count_before_carriage_return_is_malformed(spark):
    lines = spark.createDataFrame([("f", 1, "a\tb\tlink\t12\r"), ("f", 2, "a\tb\tlink\t12")], "source_file string, line_no long, line string")
    assert [r.line_no for r in clickstream_rejects(lines).collect()] == [1]
