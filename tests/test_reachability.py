"""Strong components, bridges and related articles against plain Python on small graphs."""

from collections import defaultdict

import brute
import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from linkgraph.graph import Graph
from linkgraph.operators.bridges import component_bridges
from linkgraph.operators.related import related_articles
from linkgraph.operators.strong_components import strong_components

NAMES = [f"P{i}" for i in range(14)]
PAIRS = st.lists(st.tuples(st.sampled_from([*NAMES, "Missing"]), st.sampled_from([*NAMES, "Missing"])), max_size=32)
SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))


def tables(spark, ids, pairs):
    return spark.createDataFrame([(i,) for i in ids], "id string"), spark.createDataFrame(list(pairs), "src string, dst string")


def expected_groups(ids, pairs):
    after = defaultdict(set)
    for s, d in pairs:
        if s in ids and d in ids:
            after[s].add(d)
    reach = {}
    for i in ids:
        seen, stack = {i}, [i]
        while stack:
            new = after[stack.pop()] - seen
            seen |= new
            stack.extend(new)
        reach[i] = seen
    return {i: min(j for j in reach[i] if i in reach[j]) for i in ids}


def expected_bridges(ids, pairs):
    links = {(s, d) for s, d in pairs if s in ids and d in ids and s != d}
    whole = len(set(brute.components(ids, links).values()))
    return {x for x in links if len(set(brute.components(ids, links - {x}).values())) > whole}


def check(spark, ids, pairs):
    vertices, edges = tables(spark, ids, pairs)
    assert {r.id: r.component for r in strong_components(spark, vertices, edges).collect()} == expected_groups(set(ids), pairs)
    found = [tuple(r) for r in component_bridges(spark, vertices, edges).collect()]
    assert len(found) == len(set(found)) and set(found) == expected_bridges(set(ids), pairs)


def test_random_graphs(spark):
    """Sixty graphs of rising density, side by side in one table."""
    draw, ids, pairs = np.random.default_rng(4), [], []
    for graph in range(60):
        size = int(draw.integers(2, 16))
        ids += [f"{graph}-{i}" for i in range(size)]
        pairs += [(f"{graph}-{s}", f"{graph}-{d}") for s, d in draw.integers(0, size + 1, (size * (graph % 12 + 2) // 4, 2))]
    check(spark, ids, pairs)


def ring(name, n):
    return [(f"{name}{i}", f"{name}{(i + 1) % n}") for i in range(n)]


@pytest.mark.parametrize(
    "pairs",
    [
        ring("a", 90) + ring("b", 3) + [("a5", "b0")],  # two rings joined by one link
        ring("a", 90)[:-1] + [("a40", "x"), ("x", "a40"), ("a89", "a88")],  # a chain with mutual links
        ring("a", 60)[:-1] + [(d, s) for s, d in ring("a", 60)[:-1]] + [("a59", "y"), ("y", "z"), ("z", "a0")],  # a series, linked both ways
        [("a", "b"), ("a", "a"), ("c", "Missing")],
        [],
    ],
)
def test_long_cycles_and_chains(spark, pairs):
    check(spark, sorted({x for p in pairs for x in p} - {"Missing"} | {"alone"}), pairs)


@SETTINGS
@given(PAIRS, st.sampled_from([2, 4, 100]))
def test_related_articles_with_hubs(spark, pairs, hub_links):
    vertices = spark.createDataFrame([(n, "4" if n == "P1" else "0", "P3" if n == "P2" else None) for n in NAMES], "id string, namespace string, redirect_title string")
    # One page links to every page.
    links = set(pairs) | {("P0", n) for n in NAMES}
    linkers = {n: {s for s, d in links if d == n} for n in NAMES if n not in ("P1", "P2")}
    want = set()
    for a in linkers:
        ranked = sorted((-len(linkers[a] & linkers[b]) / len(linkers[a] | linkers[b]), b) for b in linkers if b != a)
        want |= {(a, rank, b, len(linkers[a] & linkers[b]), -s) for rank, (s, b) in enumerate(ranked[:5], 1) if s}
    graph = Graph(vertices, spark.createDataFrame(list(links), "src string, dst string"))
    assert {tuple(r) for r in related_articles(graph, hub_links=hub_links).collect()} == want


def test_repeated_steps_leave_few_partitions(spark):
    from linkgraph.session import STEP_PARTITIONS_PER_CORE, checkpoint

    most = STEP_PARTITIONS_PER_CORE * spark.sparkContext.defaultParallelism
    merged = checkpoint(spark.range(0, 1000, 1, most + 9), merge=True)
    assert merged.rdd.getNumPartitions() == most and merged.count() == 1000
