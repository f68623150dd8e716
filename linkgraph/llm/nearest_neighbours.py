"""Nearest neighbours of vectors by low-dimensional stable projections.

Gaussian projections to a few dimensions keep distances in a known way: the squared
projected distance over the squared true one follows a chi-square distribution. A kd-tree
over the projected vectors gives candidates by rising projected distance; they are verified
on the original vectors until the test says that a nearer one is unlikely to come (Sun et
al., "SRS", 2014). The vectors are spread over trees of bounded size.
"""

from __future__ import annotations

import heapq
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkgraph.llm.texts import stored

#: Dimensions after projection; the chi-square distribution has a closed form for even numbers.
PROJECTED = 8
#: The chance, for a true neighbour at the rim, to be reached before the search stops.
CONFIDENCE = 0.97
TREE_ROWS, QUERY_ROWS, LEAF = 8192, 1024, 64


def chi_square_quantile(share: float, dimensions: int) -> float:
    """The value below which the given share of a chi-square distribution lies, for an even number of dimensions."""
    low, high = 0.0, 1000.0
    for _ in range(80):
        x = (low + high) / 2
        above = math.exp(-x / 2) * sum((x / 2) ** i / math.factorial(i) for i in range(dimensions // 2))
        low, high = (x, high) if 1 - above < share else (low, x)
    return high


class ProjectedTree:
    """A kd-tree over projected vectors that searches by the original ones."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, projected: int = PROJECTED, seed: int = 7):
        self.projection = np.random.default_rng(seed).standard_normal((vectors.shape[1], projected))
        self.ids, self.vectors, self.low = ids, vectors, vectors @ self.projection
        self.nodes: list[tuple[np.ndarray, np.ndarray, np.ndarray | tuple[int, int]]] = []
        self.root = self._build(np.arange(len(ids)))

    def _build(self, rows: np.ndarray) -> int:
        points = self.low[rows]
        least, most, content = points.min(0), points.max(0), rows
        if len(rows) > LEAF:
            half = len(rows) // 2
            order = np.argpartition(points[:, np.argmax(most - least)], half)
            content = (self._build(rows[order[:half]]), self._build(rows[order[half:]]))
        self.nodes.append((least, most, content))
        return len(self.nodes) - 1

    def _nearest_possible(self, node: int, point: np.ndarray) -> float:
        least, most, _ = self.nodes[node]
        away = np.maximum(np.maximum(least - point, point - most), 0)
        return float(away @ away)

    def search(self, own: int, vector: np.ndarray, k: int, reach: float) -> tuple[np.ndarray, np.ndarray]:
        """Distances and ids of the ``k`` nearest found, ties by id. ``reach`` is the chi-square value of the stopping test."""
        point = vector @ self.projection
        distances, ids = np.array([]), np.array([], np.int64)
        queue = [(self._nearest_possible(self.root, point), self.root)]
        while queue:
            squared, node = heapq.heappop(queue)
            if len(ids) == k and squared > reach * distances[-1] ** 2:
                break
            content = self.nodes[node][2]
            if isinstance(content, tuple):
                for child in content:
                    heapq.heappush(queue, (self._nearest_possible(child, point), child))
                continue
            rows = content[self.ids[content] != own]
            distances = np.concatenate((distances, np.sqrt(((self.vectors[rows] - vector) ** 2).sum(1))))
            ids = np.concatenate((ids, self.ids[rows]))
            best = np.lexsort((ids, distances))[:k]
            distances, ids = distances[best], ids[best]
        return distances, ids


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 10, confidence: float = CONFIDENCE, tree_rows: int = TREE_ROWS
) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` nearest of ``vectors`` to each of ``queries``, nearest first.

    Both have ``vec_id, embedding``. The score is the Euclidean distance; ties go to the smaller id, and a
    query's own id is no candidate. Vectors that are null, zero, or hold a null or
    non-finite number take no part, and only vectors of the same length are compared.
    Other columns are not used.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = finite & F.exists("embedding", lambda x: x != 0)

    def clean(rows: DataFrame) -> DataFrame:
        return rows.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).filter(usable)

    # Of equal vectors, those after the first k + 1 by id are among nobody's k nearest.
    copy = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    points = stored(clean(vectors).withColumn("copy", copy).filter(F.col("copy") <= k + 1).drop("copy"), "vectors")
    asked = stored(clean(queries), "query-vectors")
    trees, blocks = (1 + rows.count() // size for rows, size in ((points, tree_rows), (asked, QUERY_ROWS)))
    numbers = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    deal = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    keys = ["tree", "block", "size"]
    left = points.select("*", F.size("embedding").alias("size"), deal(trees).alias("tree"), numbers(blocks).alias("block"))
    right = asked.select("*", F.size("embedding").alias("size"), deal(blocks).alias("block"), numbers(trees).alias("tree"))
    reach = chi_square_quantile(confidence, PROJECTED)

    def matrix(table: pa.Table) -> np.ndarray:
        return table["embedding"].combine_chunks().flatten().to_numpy().reshape(table.num_rows, -1)

    def search(candidates: pa.Table, some: pa.Table) -> pa.Table:
        names, found = ["query_id", "vec_id", "score"], []
        if candidates.num_rows and some.num_rows:
            tree = ProjectedTree(candidates["vec_id"].to_numpy(), matrix(candidates))
            for own, vector in zip(some["vec_id"].to_pylist(), matrix(some)):
                distances, ids = tree.search(own, vector, k, reach)
                found.append((np.full(len(ids), own), ids, distances))
        if not found:
            return pa.table([pa.array([], t) for t in (pa.int64(), pa.int64(), pa.float64())], names=names)
        return pa.table([np.concatenate(c) for c in zip(*found)], names=names)

    pairs = left.groupBy(keys).cogroup(right.groupBy(keys)).applyInArrow(search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return pairs.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
