"""Exact nearest neighbours with a random-projection tree.

The tree splits vectors at the median of a random projection until leaves are small.
A vector beyond a border is at least as far from a query as the border is, so a query
skips every leaf that lies beyond a border farther away than its ``k`` nearest so far.

All vectors pass by the queries in ``SLICES`` slices.  Only the nearest so far are kept
of each, so what a slice gives depends on the number of queries alone.  The tree is
fitted to at most ``SAMPLE`` vectors, but every vector is searched.  Equal vectors are
one entry with their smallest ids, which are all that a list of neighbours can show of them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tubelake.llm.stage import staged

SAMPLE = 20_000
LEAF = 300
SLICES = 32
#: Queries that a task holds at once.
QUERIES = 10_000
#: Share of the vectors' size by which sums in another order may differ, with room to spare.
ROUNDING = 1e-9
NONE = np.iinfo(np.int64).max


class Tree:
    """Node ``n`` has the children ``2n + 1`` and ``2n + 2``; all leaves have the same depth."""

    def __init__(self, sample: np.ndarray, depth: int, random: np.random.Generator):
        self.depth = depth
        self.normals = random.standard_normal((2 ** depth - 1, sample.shape[1]))
        self.normals /= np.linalg.norm(self.normals, axis=1, keepdims=True)
        self.borders = np.zeros(2 ** depth - 1)
        members = {0: np.arange(len(sample))}
        for node in range(2 ** depth - 1):
            own = members.pop(node)
            side = sample[own] @ self.normals[node]
            self.borders[node] = np.median(side) if len(own) else 0
            right = side > self.borders[node]
            members[2 * node + 1], members[2 * node + 2] = own[~right], own[right]

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        node = np.zeros(len(vectors), np.int64)
        for _ in range(self.depth):
            right = np.einsum("ij,ij->i", vectors, self.normals[node]) > self.borders[node]
            node = 2 * node + 1 + right
        return node - (2 ** self.depth - 1)

    def distances(self, vectors: np.ndarray) -> np.ndarray:
        """How far each leaf is from each vector at least, a row for each leaf."""
        margins = (vectors @ self.normals.T - self.borders).T
        least = np.zeros((2 ** (self.depth + 1) - 1, len(vectors)))
        for node, margin in enumerate(margins):
            least[2 * node + 1] = np.maximum(least[node], margin)
            least[2 * node + 2] = np.maximum(least[node], -margin)
        return least[2 ** self.depth - 1:]


class Search:
    """The ``count`` nearest vectors so far of each query, nearest first, ties by id."""

    def __init__(self, tree: Tree, ids: np.ndarray, queries: np.ndarray, count: int):
        self.tree, self.ids, self.queries = tree, ids, queries
        self.leaves, self.squares = tree.distances(queries), (queries ** 2).sum(axis=1)
        self.scores, self.found = np.full((len(ids), count), np.inf), np.full((len(ids), count), NONE)

    def look(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Compare the queries with more vectors."""
        leaves = self.tree.leaves(vectors)
        places = np.argsort(leaves, kind="stable")
        leaves, ids, vectors = leaves[places], ids[places], vectors[places]
        squares = (vectors ** 2).sum(axis=1)
        bounds = np.flatnonzero(np.append(True, leaves[1:] != leaves[:-1])).tolist() + [len(leaves)]
        for begin, end in zip(bounds[:-1], bounds[1:], strict=True):
            most = squares[begin:end].max()
            open_ = np.flatnonzero(self.leaves[leaves[begin]] - ROUNDING * np.sqrt(self.squares + most) <= self.scores[:, -1])
            if len(open_):
                self.compare(open_, ids[begin:end], vectors[begin:end], squares[begin:end])

    def compare(self, open_: np.ndarray, ids: np.ndarray, vectors: np.ndarray, squares: np.ndarray) -> None:
        count = self.scores.shape[1]
        about = self.squares[open_, None] + squares - 2 * self.queries[open_] @ vectors.T
        limit = self.scores[open_, -1] ** 2
        if len(ids) > count:
            limit = np.minimum(limit, np.partition(about, count - 1, axis=1)[:, count - 1])
        query, other = np.nonzero(about <= (limit + 2 * ROUNDING * (self.squares[open_] + squares.max()))[:, None])
        if not len(query):
            return
        query = open_[query]
        score = np.sqrt(((vectors[other] - self.queries[query]) ** 2).sum(axis=1))
        better = np.unique(query)
        owner = np.concatenate([np.repeat(better, count), query])
        scores, found = np.append(self.scores[better], score), np.append(self.found[better], ids[other])
        places = np.lexsort((found, scores, owner))
        first = np.searchsorted(owner[places], better)
        places = places[first[:, None] + np.arange(count)]
        self.scores[better], self.found[better] = scores[places], found[places]

    def result(self) -> pa.RecordBatch:
        there = self.found != NONE
        return pa.RecordBatch.from_arrays([pa.array(np.repeat(self.ids, there.sum(axis=1))), pa.array(self.found[there]), pa.array(self.scores[there])],
                                          names=["query", "id", "score"])


def search_slices(spark: SparkSession, vectors: DataFrame, queries: DataFrame, tree: Tree, count: int) -> DataFrame:
    """``query``, ``id`` and ``score`` of the ``count`` nearest ``vectors`` in each slice; both tables have ``id`` and ``v``."""
    shared = spark.sparkContext.broadcast(tree)
    groups = -(-queries.count() // QUERIES) or 1
    part = F.col("slice") * groups + F.col("group")
    slices, all_groups = (F.explode(F.sequence(F.lit(0), F.lit(n - 1))) for n in (SLICES, groups))
    asked = queries.withColumn("group", F.pmod(F.xxhash64("id"), F.lit(groups))).withColumn("slice", slices)
    there = vectors.withColumn("slice", F.pmod(F.xxhash64("id"), F.lit(SLICES))).withColumn("group", all_groups)
    rows = asked.select(part.alias("part"), F.lit(0).alias("turn"), "id", "v").union(there.select(part, F.lit(1), "id", "v"))

    def search(batches):
        now, asked, running = None, [], None
        for batch in batches:
            keys = np.asarray(batch.column("part")) * 2 + np.asarray(batch.column("turn"))
            ids, own = np.asarray(batch.column("id")), np.asarray(batch.column("v").flatten()).reshape(len(keys), -1)
            bounds = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])).tolist() + [len(keys)] if len(keys) else [0]
            for begin, end in zip(bounds[:-1], bounds[1:], strict=True):
                key, turn = divmod(int(keys[begin]), 2)
                if key != now:
                    if running:
                        yield running.result()
                    now, asked, running = key, [], None
                if turn == 0:
                    asked.append((ids[begin:end], own[begin:end]))
                elif asked:
                    running = running or Search(shared.value, *map(np.concatenate, zip(*asked, strict=True)), count)
                    running.look(ids[begin:end], own[begin:end])
        if running:
            yield running.result()

    return rows.repartition(SLICES * groups, "part").sortWithinPartitions("part", "turn").mapInArrow(search, "query long, id long, score double")


def nearest(spark: SparkSession, vectors: DataFrame, queries: DataFrame, k: int = 10, vec_id: str = "vec_id",
            vector: str = "embedding", leaf: int = LEAF, seed: int = 7) -> DataFrame:
    """The ``k`` nearest of each query: ``query_id``, ``rank``, ``vec_id``, ``score`` (Euclidean distance).

    A query's own id is no neighbour of it; ties go to the smaller id, and repeated
    ids count once.  Rows take no part if the id or vector is null, or the vector is
    zero, holds a null or non-finite number, or has another length than most.
    """
    def usable(table: DataFrame) -> DataFrame:
        rows = table.select(F.col(vec_id).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("v"))
        finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return rows.where(F.col("id").isNotNull() & F.col("v").isNotNull()).where(finite & F.exists("v", lambda x: x != 0))

    every = usable(vectors).dropDuplicates(["id"])
    common = every.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    length = common["n"] if common else 1
    first = F.row_number().over(Window.partitionBy("v").orderBy("id"))
    classes = staged(spark, every.where(F.size("v") == length).withColumn("turn", first).where(F.col("turn") <= k + 1)
                     .groupBy("v").agg(F.sort_array(F.collect_list("id")).alias("ids")), "nearest")
    asked = staged(spark, usable(queries).dropDuplicates(["id"]).where(F.size("v") == length), "nearest")
    sample = classes.orderBy(F.xxhash64("ids")).select("v").limit(SAMPLE).toArrow().column("v").combine_chunks()
    sample = np.asarray(sample.flatten(), float).reshape(-1, length)
    tree = Tree(sample, max(0, int(np.log2(max(1, len(sample) / leaf)))), np.random.default_rng(seed))
    patterns = asked.groupBy("v").agg(F.min("id").alias("id"))  # equal queries search once
    found = search_slices(spark, classes.select(F.col("ids")[0].alias("id"), "v"), patterns.select("id", "v"), tree, k + 1)
    best = F.row_number().over(Window.partitionBy("query").orderBy("score", "id"))
    found = found.withColumn("turn", best).where(F.col("turn") <= k + 1) \
        .join(classes.select(F.col("ids")[0].alias("id"), "ids"), "id") \
        .select("query", "score", F.explode("ids").alias("vec_id"))
    turn = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.join(asked.join(patterns.withColumnRenamed("id", "query"), "v").select("query", F.col("id").alias("query_id")), "query") \
        .where(F.col("query_id") != F.col("vec_id")).withColumn("rank", turn).where(F.col("rank") <= k) \
        .select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth embedding."""
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    return nearest(spark, vectors, vectors.where("vec_id % 100 = 0"))
