"""Clusters against plain integer arithmetic, on vectors made up for these tests."""

import hashlib
import math
import random

import numpy as np

from tubelake.llm import centroids


def test_tree_finds_the_nearest_and_the_first_of_ties():
    draw = np.random.default_rng(3)
    for many, length, spread in ((1, 3, 5), (2, 1, 2), (16, 2, 3), (40, 5, 2), (64, 8, 100), (16, 4, 1 << 27)):
        points, vectors = draw.integers(-spread, spread, (many, length)), draw.integers(-spread, spread, (500, length))
        number, distance = centroids.VantageTree(points).nearest(vectors)
        squares = ((vectors[:, None, :] - points[None]) ** 2).sum(axis=2)
        assert (distance == squares.min(axis=1)).all() and (number == squares.argmin(axis=1)).all()


def plain(rows, clusters, rounds, length, scale):
    own = [(i, [math.floor(scale * x) for x in v]) for i, v in rows
           if i is not None and v is not None and len(v) == length and all(x is not None and math.isfinite(x) for x in v)]
    own.sort(key=lambda r: (hashlib.sha256(f"1:{r[0]}".encode()).hexdigest(), r[1]))
    points = [v for _, v in own[:clusters]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, p, strict=True)), number) for number, p in enumerate(points))

    for _ in range(rounds):
        members = {}
        for _, v in own:
            members.setdefault(nearest(v)[1], []).append(v)
        for number, vs in members.items():
            points[number] = [sum(column) // len(vs) for column in zip(*vs, strict=True)]
    return sorted((i, nearest(v)[1], nearest(v)[0]) for i, v in own), points


def test_clusters_match_plain_rounds(spark):
    draw = random.Random(4)
    rows = [(i, [draw.choice([-0.3, 0.1, 0.25, draw.random()]) for _ in range(4)]) for i in range(300)]
    rows += rows[:5] + [(i, [0.5] * 4) for i in range(400, 500)]  # repeated rows, and one common vector
    rows += [(901, None), (902, [0.1, None, 0.2, 0.3]), (903, [0.1] * 5), (904, [float("nan")] * 4), (905, [float("inf")] * 4),
             (906, []), (None, [0.1] * 4), (907, [0.0] * 4)]
    table = spark.createDataFrame([(*r, "old") for r in rows], "vec_id long, embedding array<float>, cluster string").repartition(7)
    rows = [(i, None if v is None else [None if x is None else float(np.float32(x)) for x in v]) for i, v in rows]
    for clusters, rounds in ((6, 3), (1, 1), (1000, 1)):
        got, points = centroids.cluster_vectors(spark, table, clusters, rounds, 4)
        want, its = plain(rows, clusters, rounds, 4, 64)
        assert points.tolist() == its
        assert sorted(map(tuple, got.collect())) == want
    got, points = centroids.cluster_vectors(spark, table.limit(0))
    assert got.count() == 0 and len(points) == 0
