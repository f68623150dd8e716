"""Clusters of vectors around centroids, by a vector-approximation file (Weber et al., 1998).

Each vector has a short code beside it: for every dimension, the one of 16 cells that its
value lies in. From the codes, lookup tables give an interval for the distance to each
centroid. The full vector is compared only with centroids whose intervals overlap that of
the nearest one.

All arithmetic is on whole numbers and exact, so every run gives the same clusters. A round
reads the table once and sends only each task's sums to the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkgraph.graph import fail_unless
from linkgraph.llm.texts import stored

CELLS = 16
#: Components up to this size keep squared distances within 64 bits.
LARGEST = 1 << 27
ROWS_AT_ONCE = 2048


class Clusters(NamedTuple):
    """``vec_id, cluster, distance`` of each vector, and ``cluster, centroid``; distances are squared."""

    members: DataFrame
    centroids: DataFrame


class Cells:
    """The cells of each dimension: their smallest and largest values, as arrays of dimension by cell."""

    def __init__(self, least: np.ndarray, most: np.ndarray, mean: np.ndarray, spread: np.ndarray):
        least, most, steps = least.astype(np.int64), most.astype(np.int64), np.linspace(-2, 2, CELLS - 1)
        starts = np.clip(np.ceil(mean[:, None] + spread[:, None] * steps), least[:, None], most[:, None]).astype(np.int64)
        self.starts = starts
        self.low = np.hstack([least[:, None], starts])
        self.high = np.hstack([starts - 1, most[:, None]])

    def codes(self, vectors: np.ndarray) -> np.ndarray:
        """Two cells in each byte; a last dimension without a partner has a byte of its own."""
        cells = np.zeros((len(vectors), vectors.shape[1] + vectors.shape[1] % 2), np.uint8)
        for d, starts in enumerate(self.starts):
            cells[:, d] = np.searchsorted(starts, vectors[:, d], side="right")
        return cells[:, ::2] * CELLS + cells[:, 1::2]


class Nearest:
    """Finds the nearest of some centroids by codes first."""

    def __init__(self, cells: Cells, centroids: np.ndarray):
        self.centroids = centroids
        x, low, high = centroids.T[:, None, :], cells.low[:, :, None], cells.high[:, :, None]
        self.least = self._by_byte(np.maximum(np.maximum(low - x, x - high), 0) ** 2)
        self.most = self._by_byte(np.maximum(np.abs(x - low), np.abs(x - high)) ** 2)

    @staticmethod
    def _by_byte(tables: np.ndarray) -> np.ndarray:
        """Join the tables of each two dimensions into one of 256 entries."""
        if len(tables) % 2:
            tables = np.concatenate([tables, np.zeros_like(tables[:1])])
        pairs = tables[::2, :, None, :] + tables[1::2, None, :, :]
        return pairs.reshape(len(pairs), CELLS * CELLS, -1)

    def __call__(self, codes: np.ndarray, vectors: np.ndarray) -> np.ndarray:
        """The number of each vector's nearest centroid, the smaller one if two are as near."""
        least, most = (sum(table[codes[:, at]] for at, table in enumerate(tables)) for tables in (self.least, self.most))
        possible = least <= most.min(1, keepdims=True)
        found = possible.argmax(1)
        open_rows = np.flatnonzero(possible.sum(1) > 1)
        row, centroid = np.nonzero(possible[open_rows])
        distances = np.full((len(open_rows), len(self.centroids)), np.iinfo(np.int64).max)
        distances[row, centroid] = squared(vectors[open_rows[row]], self.centroids[centroid])
        found[open_rows] = distances.argmin(1)
        return found


def squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances between the rows of two matrices."""
    return ((a.astype(np.int64) - b) ** 2).sum(1)


def matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray | None]]:
    """Some rows at a time, with their vectors and, if they have them, their codes."""
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS_AT_ONCE):
            rows = batch.slice(at, ROWS_AT_ONCE)
            vectors = rows["vector"].flatten().to_numpy().reshape(rows.num_rows, -1)
            codes = np.frombuffer(b"".join(rows["codes"].to_pylist()), np.uint8) if "codes" in rows.schema.names else None
            yield rows, vectors, codes if codes is None else codes.reshape(rows.num_rows, -1)


def whole_vectors(vectors: DataFrame, dimensions: int, scale: int) -> DataFrame:
    """``vec_id, vector``: components times ``scale``, rounded down; see :func:`centroid_clusters` for what takes part."""
    x = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("x"))
    finite = F.forall("x", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    fits = F.forall("x", lambda v: F.abs(v * scale) < LARGEST)
    # One condition, as Spark may test several filters in another order.
    kept = F.when((F.size("x") == dimensions) & finite, fail_unless(fits, "a vector's component is too large for exact distances"))
    return x.filter(kept).select("vec_id", F.transform("x", lambda v: F.floor(v * scale).cast("int")).alias("vector"))


def centroid_clusters(
    vectors: DataFrame, k: int = 40, rounds: int = 5, dimensions: int = 64, scale: int = 256, seed: str = "2"
) -> Clusters:
    """Cluster the ``embedding`` of every row by ``rounds`` rounds of k-means.

    Vectors with another number of components, or with one that is null or not finite, take
    no part; components are multiplied by ``scale`` and rounded down. The first centroids are
    the vectors whose ids, after ``seed:``, have the smallest SHA-256 hashes; there are fewer than ``k`` if
    there are fewer vectors. A centroid without vectors stays where it is. Repeated rows count as often as
    they come. Fails if a scaled component reaches 2 to the 27th. Other columns are not used.
    """
    spark, points = vectors.sparkSession, stored(whole_vectors(vectors, dimensions, scale), "whole-vectors")
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = points.orderBy(F.asc_nulls_last(order), "vector").limit(k).collect()
    centroids = np.array([row.vector for row in first], np.int64)
    schema = "cluster int, centroid array<long>"
    if not first:
        return Clusters(points.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), spark.createDataFrame([], schema))

    ranges = points.select(F.posexplode("vector").alias("d", "x")).groupBy("d").agg(F.min("x"), F.max("x"), F.avg("x"), F.stddev_pop("x"))
    cells = Cells(*np.array(sorted(map(tuple, ranges.collect())), float).T[1:])

    def with_codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, some, _ in matrices(batches):
            yield rows.append_column("codes", pa.array([code.tobytes() for code in cells.codes(some)], pa.binary()))

    coded = stored(points.mapInArrow(with_codes, "vec_id long, vector array<int>, codes binary"), "coded-vectors")

    def sums(nearest: Nearest):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sizes, totals = np.zeros(len(nearest.centroids), np.int64), np.zeros_like(nearest.centroids)
            for _, some, codes in matrices(batches):
                found = nearest(codes, some)
                for cluster in np.unique(found):
                    own = some[found == cluster]
                    sizes[cluster] += len(own)
                    totals[cluster] += own.sum(0, dtype=np.int64)
            used = np.flatnonzero(sizes)
            yield pa.record_batch([pa.array(used, pa.int32()), sizes[used], pa.array(list(totals[used]), pa.list_(pa.int64()))], names=["cluster", "n", "total"])

        return run

    for _ in range(rounds):
        rows = coded.mapInArrow(sums(Nearest(cells, centroids)), "cluster int, n long, total array<long>")
        summed = rows.select("cluster", "n", F.posexplode("total").alias("d", "x")).groupBy("cluster", "d").agg(F.sum("n").alias("n"), F.sum("x").alias("x"))
        centroids = centroids.copy()
        for cluster, d, n, x in summed.collect():  # a number for each centroid and dimension
            centroids[cluster, d] = x // n

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nearest = Nearest(cells, centroids)
        for rows, some, codes in matrices(batches):
            found = nearest(codes, some)
            yield pa.record_batch([rows["vec_id"], found.astype(np.int32), squared(some, centroids[found])], names=["vec_id", "cluster", "distance"])

    members = stored(coded.mapInArrow(assign, "vec_id long, cluster int, distance long"), "clusters")
    return Clusters(members, spark.createDataFrame([(i, c.tolist()) for i, c in enumerate(centroids)], schema))
