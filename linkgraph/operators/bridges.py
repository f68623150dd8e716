"""Bridges: links whose removal would split a weakly connected component.

A link is a bridge if no cycle covers it, direction ignored. Runs of pages with just two
neighbours are merged into one link each, since their links are bridges together or not at
all; so long chains cost few rounds. A spanning tree is grown from one page of each component.
Every link outside the tree closes a cycle. It gives a random number to both of its ends, and
the numbers below each tree link are combined by exclusive or: each cycle that lies wholly below
cancels out, so the result is zero if and only if no cycle passes the link. (Two 64-bit
numbers make a false zero practically impossible.)
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkgraph.operators.components import connected_components
from linkgraph.operators.numbers import numbered
from linkgraph.session import checkpoint


def _merged_chains(spark: SparkSession, pairs: DataFrame) -> DataFrame:
    """``link, chain, end_a, end_b`` for each of ``pairs`` (``a, b, link``): the run of pages with two neighbours it is part of.

    A ring of such pages has no ends.
    """
    ends = pairs.select(F.explode(F.array("a", "b")).alias("n"), "link")
    degree = ends.groupBy("n").agg(F.count("*").alias("degree"), F.min("link").alias("src"), F.max("link").alias("dst"))
    joints = checkpoint(degree.filter("degree = 2"))
    chains = connected_components(spark, joints.select(F.explode(F.array("src", "dst")).alias("id")), joints)
    named = pairs.join(chains.withColumnRenamed("id", "link"), "link", "left").withColumn("chain", F.coalesce("component", "link"))
    named = checkpoint(named.select("a", "b", "link", "chain"))
    outer = named.select("chain", F.explode(F.array("a", "b")).alias("n")).join(joints, "n", "left_anti")
    two_ends = outer.groupBy("chain").agg(F.min("n").alias("end_a"), F.max("n").alias("end_b"))
    return checkpoint(named.select("link", "chain").join(two_ends, "chain", "left"))


def _spanning_tree(spark: SparkSession, links: DataFrame) -> DataFrame:
    """``n, parent, chain`` for every page of ``links`` (``a, b, chain``): the way it was first reached, null for the start."""
    near = checkpoint(links.select("a", "b", "chain").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"), "chain")))
    degree = near.groupBy(F.col("a").alias("id")).agg(F.count("*").alias("degree"))
    groups = connected_components(spark, degree, links.select(F.col("a").alias("src"), F.col("b").alias("dst")))
    start = degree.join(groups, "id").groupBy("component").agg(F.max(F.struct("degree", "id")).alias("best"))
    none = F.lit(None).cast("long")
    tree = frontier = checkpoint(start.select(F.col("best.id").alias("n"), none.alias("parent"), none.alias("chain")))
    while not frontier.isEmpty():
        reached = near.join(frontier.select(F.col("n").alias("a")), "a").groupBy(F.col("b").alias("n")).agg(F.min(F.struct("a", "chain")).alias("way"))
        new = reached.join(tree.select("n"), "n", "left_anti")
        frontier = checkpoint(new.select("n", F.col("way.a").alias("parent"), "way.chain"))
        tree = tree.unionByName(frontier)
    return checkpoint(tree)


def _uncovered(tree: DataFrame, links: DataFrame) -> DataFrame:
    """``chain`` of the tree's links that no cycle covers."""
    values = [F.xxhash64("chain", F.lit(seed)).alias(f"x{seed}") for seed in (1, 2)]
    closing = links.join(tree.select("chain"), "chain", "left_anti").select(F.explode(F.array("a", "b")).alias("n"), *values)
    own = closing.groupBy("n").agg(*(F.bit_xor(x).alias(x) for x in ("x1", "x2")))
    # After k rounds "up" is the page 2^k steps above, and x1, x2 combine the values of all pages below by fewer steps.
    below = checkpoint(tree.join(own, "n", "left").na.fill(0, ["x1", "x2"]).select("n", "chain", F.col("parent").alias("up"), "x1", "x2"))
    while not below.filter("up IS NOT NULL").isEmpty():
        given = below.filter("up IS NOT NULL").groupBy(F.col("up").alias("n")).agg(F.bit_xor("x1").alias("y1"), F.bit_xor("x2").alias("y2"))
        above = below.select(F.col("n").alias("up"), F.col("up").alias("higher"))
        mixed = [F.col(f"x{i}").bitwiseXOR(F.coalesce(f"y{i}", F.lit(0))).alias(f"x{i}") for i in (1, 2)]
        below = checkpoint(below.join(given, "n", "left").join(above, "up", "left").select("n", "chain", F.col("higher").alias("up"), *mixed))
    return below.filter("chain IS NOT NULL AND x1 = 0 AND x2 = 0").select("chain")


def component_bridges(spark: SparkSession, vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """``src, dst`` of every edge without which its two ends would be in different weakly connected components.

    Edges with an end that is not a vertex are ignored and never listed, nor are self-loops
    and links between pages that link to each other.
    """
    ids, links = numbered(vertices, edges)
    pair = links.groupBy(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b"))
    both = pair.agg(F.count("*").alias("n"), F.min("src").alias("src"), F.min("dst").alias("dst"))
    pairs = checkpoint(both.select("*", F.monotonically_increasing_id().alias("link")))
    chains = _merged_chains(spark, pairs)
    # A chain that ends where it starts is a cycle, and so is a ring.
    merged = chains.filter("end_a != end_b").select(F.col("end_a").alias("a"), F.col("end_b").alias("b"), "chain").distinct()
    merged = checkpoint(merged)
    single = _uncovered(_spanning_tree(spark, merged), merged)
    found = pairs.filter("n = 1").join(chains.join(single, "chain", "left_semi").select("link"), "link", "left_semi")
    names = [ids.select(F.col("id").alias(f"{side}_id"), F.col("n").alias(side)) for side in ("src", "dst")]
    return found.select("src", "dst").join(names[0], "src").join(names[1], "dst").select(F.col("src_id").alias("src"), F.col("dst_id").alias("dst"))
