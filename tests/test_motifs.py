"""Motif searches against plain Python on small random graphs with a page that links to and from all others."""

from itertools import product

import numpy as np
import pytest

from linkgraph.graph import Graph
from linkgraph.operators.motifs import motif_search, parse_motif
from linkgraph.operators.patterns import Filter

IDS = [f"P{i}" for i in range(7)]


def graph(spark, seed=1):
    """Seven pages, one title without a page, and clicks on some links."""
    draw = np.random.default_rng(seed)
    pairs = {(a, b): int(draw.integers(0, 9)) or None for a, b in product([*IDS, "Missing"], repeat=2) if "P0" in (a, b) or draw.random() < 0.2}
    edges = spark.createDataFrame([(*p, n) for p, n in pairs.items()], "src string, dst string, internal_clickstream long")
    vertices = spark.createDataFrame([(v, "history" if i % 2 else None) for i, v in enumerate(IDS)], "id string, category string")
    return Graph(vertices, edges), pairs


def expected(pairs, motif, allowed=lambda **values: True):
    """Try every way to give the named vertices an id."""
    steps = parse_motif(motif)
    names = list(dict.fromkeys(v for s, _, d in steps for v in (s, d) if v))
    found = []
    for ids in product(IDS, repeat=len(names)):
        at = dict(zip(names, ids))
        if all(any((not s or at[s] == a) and (not d or at[d] == b) for a, b in pairs) for s, _, d in steps) and allowed(**at):
            found.append(ids)
    return sorted(found)


@pytest.mark.parametrize(
    "motif",
    [
        "(a)-[]->(b);(b)-[]->(c);(c)-[]->(a)",
        "(a)-[]->(b); (b)-[]->(c); (c)-[]->(d); (d)-[]->(a); (a)-[]->(c)",
        "(b)-[]->(a);(b)-[]->(c);()-[]->(b)",
        "(a)-[]->(a);(a)-[]->(b);(a)-[]->(b);(b)-[]->()",
        "(a)-[]->(a)",
        "(a)-[]->();(B)-[]->(b)",
        "()-[]->()",
    ],
)
def test_shapes(spark, motif):
    g, pairs = graph(spark)
    assert sorted(tuple(r.vertices) for r in motif_search(g, motif).collect()) == expected(pairs, motif)


def test_filters_on_chains(spark):
    g, pairs = graph(spark, seed=2)
    motif = "(a)-[e]->(b);(b)-[]->(c);(c)-[]->(d)"
    filters = (Filter("a", "id", "=", "P2"), Filter("d", "category", "=", "history"), Filter("e", "internal_clickstream", ">", 2))
    want = expected(pairs, motif, lambda a, b, c, d: a == "P2" and int(d[1]) % 2 and (pairs[a, b] or 0) > 2)
    assert want and sorted(tuple(r.vertices) for r in motif_search(g, motif, filters).collect()) == want
    none = Graph(g.vertices, g.edges.limit(0))
    assert motif_search(none, motif).count() == motif_search(none, "()-[]->()").count() == 0


@pytest.mark.parametrize("motif", ["", "(a)", "(a)-[]->(b);", "(a)-[e]->(b);(b)-[e]->(c)", "(a)-[a]->(b)", "(a)<-[]-(b)", "(a)-[]->(b)(c)"])
def test_malformed_motifs(spark, motif):
    with pytest.raises(ValueError):
        parse_motif(motif)


def test_unknown_filters(spark):
    g, _ = graph(spark)
    for f in (Filter("z", "id", "=", "P1"), Filter("a", "size", "=", 1)):
        with pytest.raises(ValueError):
            motif_search(g, "(a)-[]->(b)", (f,))
