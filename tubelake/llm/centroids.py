"""Cluster vectors around centroids that a vantage-point tree makes quick to search.

Vectors become integers, so sums, means and distances are exact and results do not
depend on how the rows are spread.  Each round builds a tree over the centroids and
sends it to all tasks; it holds ``clusters`` vectors, however many rows there are.
Tasks look up the nearest centroid of each vector and add up their members; only
these sums are shuffled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tubelake.llm.stage import staged

#: Distances between integers up to this size fit 64 bits for up to 128 of them.
LARGEST = 1 << 27
BLOCK_NUMBERS = 1 << 20


class VantageTree:
    """Each node is one centroid; its children hold those nearer to it than the median, and the rest."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        self.point: list[int] = []
        self.child: list[list[int]] = []
        self.low: list[list[float]] = []
        self.high: list[list[float]] = []
        self._grow(np.arange(len(centroids)))
        self.point, self.child, self.low, self.high = map(np.array, (self.point, self.child, self.low, self.high))

    def _grow(self, members: np.ndarray) -> int:
        node, rest = len(self.point), members[1:]
        self.point.append(int(members[0]))
        for column, empty in ((self.child, -1), (self.low, 0.0), (self.high, 0.0)):
            column.append([empty, empty])
        if len(rest):
            far = np.sqrt(((self.centroids[rest] - self.centroids[members[0]]) ** 2).sum(axis=1))
            near = far <= np.median(far)
            for side, own in enumerate((near, ~near)):
                if own.any():
                    self.low[node][side], self.high[node][side] = far[own].min(), far[own].max()
                    self.child[node][side] = self._grow(rest[own])
        return node

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and squared distance of each vector's nearest centroid, the smaller number if equally near.

        Every vector has its own queue of branches and opens the most promising one
        first.  It stops when no branch can be as near as the best found; one that
        could be equally near is still opened.  All vectors take their next step together.
        """
        best = np.full(len(vectors), np.iinfo(np.int64).max)
        number = np.full(len(vectors), len(self.point))
        queue = np.full((len(vectors), len(self.point)), np.inf)
        queue[:, 0] = 0
        active = np.arange(len(vectors))
        while len(active):
            node = queue[active].argmin(axis=1)
            reach = queue[active, node]
            open_ = reach <= np.sqrt(best[active])
            active, node, reach = active[open_], node[open_], reach[open_]
            queue[active, node] = np.inf
            point = self.point[node]
            square = ((vectors[active] - self.centroids[point]) ** 2).sum(axis=1)
            better = (square < best[active]) | ((square == best[active]) & (point < number[active]))
            best[active[better]], number[active[better]] = square[better], point[better]
            distance = np.sqrt(square)
            for side in (0, 1):
                child = self.child[node, side]
                least = np.maximum(self.low[node, side] - distance, distance - self.high[node, side])
                least = np.maximum(reach, least - 1e-9 * (1 + distance))  # never above the true bound by rounding
                there = child >= 0
                queue[active[there], child[there]] = least[there]
        return number, best


def cluster_vectors(spark: SparkSession, vectors: DataFrame, clusters: int = 16, rounds: int = 3, length: int = 64,
                    scale: int = 64, seed: int = 1, vec_id: str = "vec_id", vector: str = "embedding") -> tuple[DataFrame, np.ndarray]:
    """``vec_id``, ``cluster`` and ``distance`` (squared) of each vector, and the final centroids.

    Each component x counts as floor(scale * x).  The first centroids are the vectors
    with the smallest hashes of seed and id; every round replaces each by the floor of
    its members' mean, and one without members stays.

    Rows take no part without an id, or if the vector has another length or a
    component that is null, not finite or beyond 2^27 after scaling.  Repeated rows each
    count.  With fewer vectors than ``clusters``, each starts a cluster; without any,
    the result is empty.
    """
    usable = F.forall(F.col(vector), lambda x: x.isNotNull() & (F.abs(x.cast("double")) * scale < LARGEST))
    kept = vectors.where(F.col(vec_id).isNotNull() & (F.size(vector) == length)).where(usable) \
        .select(F.col(vec_id).alias("vec_id"), F.col(vector).cast("array<double>").alias("v"))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = kept.orderBy(order, "v").select("v").limit(clusters).collect()
    centroids = np.floor(np.array([r.v for r in first], np.float64).reshape(-1, length) * scale).astype(np.int64)
    if not len(centroids):
        return kept.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), centroids

    def numbers(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
        step = max(1, BLOCK_NUMBERS // length)
        for batch in batches:
            for begin in range(0, batch.num_rows, step):
                part = batch.slice(begin, step)
                own = np.asarray(part.column("v").flatten()).reshape(-1, length)
                yield part, np.floor(own * scale).astype(np.int64)

    for _ in range(rounds):
        tree = spark.sparkContext.broadcast(VantageTree(centroids))

        def add_up(batches, tree=tree):
            totals, counts = np.zeros((len(tree.value.point), length), np.int64), np.zeros(len(tree.value.point), np.int64)
            for _, own in numbers(batches):
                number, _ = tree.value.nearest(own)
                np.add.at(totals, number, own)
                counts += np.bincount(number, minlength=len(counts))
            at = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(at, length)), pa.array(np.tile(np.arange(length), len(at))),
                 pa.array(totals[at].ravel()), pa.array(np.repeat(counts[at], length))], names=["cluster", "place", "total", "members"])

        sums = kept.select("v").mapInArrow(add_up, "cluster long, place long, total long, members long") \
            .groupBy("cluster", "place").agg(F.sum("total").alias("total"), F.sum("members").alias("members"))
        centroids = centroids.copy()
        for row in sums.collect():  # at most clusters * length rows
            centroids[row.cluster, row.place] = row.total // row.members
        tree.unpersist()

    tree = spark.sparkContext.broadcast(VantageTree(centroids))

    def assign(batches):
        for part, own in numbers(batches):
            number, distance = tree.value.nearest(own)
            yield pa.RecordBatch.from_arrays([part.column("vec_id"), pa.array(number.astype(np.int32)), pa.array(distance)],
                                             names=["vec_id", "cluster", "distance"])

    kind = kept.schema["vec_id"].dataType.simpleString()
    return kept.mapInArrow(assign, f"vec_id {kind}, cluster int, distance long"), centroids


def clustered_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The cluster of each embedding, with the summed distances of its cluster and of all, and a digest of its centroid."""
    found, centroids = cluster_vectors(spark, spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
    found = staged(spark, found, "clusters")
    digests = [(number, hashlib.sha256(",".join(map(str, own.tolist())).encode()).hexdigest()) for number, own in enumerate(centroids)]
    sums = {r.cluster: r.total for r in found.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    rows = [(number, sums.get(number, 0), sum(sums.values()), digest) for number, digest in digests]
    about = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(about), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
