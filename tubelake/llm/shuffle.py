"""A uniform random order of all rows, cut into shards of exactly fixed sizes.

Shuffling by independent random choices gives shards of uneven size.  Here the
number of rows that each source partition sends to each shard is drawn first,
from the multivariate hypergeometric distribution that a uniform permutation
would give.  Then every source puts its rows into random order and deals them out
by those counts, and every shard puts what it received into random order again.
The result is a uniform permutation, and shard sizes differ by one row at most.

All row work is done by DataFrame functions.  Random order comes from hashes of a
row's stored position, so a task that runs again deals its rows as before.
"""

from __future__ import annotations

import json

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tubelake.llm.stage import staged

SOURCES = 4096
BLOCK_ROWS = 1 << 18


def hypergeometric(random: np.random.Generator, good: int, bad: int, drawn: int) -> int:
    """How many of ``drawn`` balls are good, taken from ``good + bad`` without putting back.

    Exact for any size: the probabilities relative to the most likely count follow
    from the ratios of neighbours, as far as they matter in double precision.
    """
    low, high = max(0, drawn - bad), min(drawn, good)
    if low == high:
        return low
    total = good + bad
    peak = min(max((drawn + 1) * (good + 1) // (total + 2), low), high)
    spread = 12 * int((drawn * (good / total) * (bad / total)) ** 0.5 + 3)
    up = np.arange(peak, min(high, peak + spread), dtype=np.float64)
    down = np.arange(peak, max(low, peak - spread), -1, dtype=np.float64)
    above = np.cumprod((good - up) * (drawn - up) / ((up + 1) * (bad - drawn + up + 1)))
    below = np.cumprod(down * (bad - drawn + down) / ((good - down + 1) * (drawn - down + 1)))
    chances = np.cumsum(np.concatenate([below[::-1], [1.0], above]))
    return int(peak - len(below) + np.searchsorted(chances, random.random() * chances[-1], side="right"))


def communication_matrix(sources: list[int], shards: list[int], seed: int) -> list[list[int]]:
    """Rows that each source sends to each shard; row and column sums are the given sizes."""
    random = np.random.default_rng(seed)
    left, matrix = list(shards), []
    for size in sources:
        row, rest, pool = [], size, sum(left)
        for shard, free in enumerate(left):
            pool -= free
            count = hypergeometric(random, free, pool, rest)
            row.append(count)
            left[shard] -= count
            rest -= count
        matrix.append(row)
    return matrix


def shuffle_into_shards(spark: SparkSession, rows: DataFrame, shards: int = 8, seed: int = 1,
                        sources: int = SOURCES, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``rows`` with ``shard`` (from 0) and ``slot``, the place in the shard without gaps from 0.

    Null values and repeated rows are placed like any others.  With fewer rows
    than shards, some shards stay empty.  Select narrow rows first: they are
    exchanged twice.
    """
    names = [c for c in rows.columns if c not in ("shard", "slot")]
    width = len(names)
    plain = rows.select(*[F.col(c).alias(f"c{i}") for i, c in enumerate(names)],
                        F.monotonically_increasing_id().alias("place"), F.spark_partition_id().alias("part"))
    stored = staged(spark, plain, "shuffle").withColumn("source", F.pmod("part", F.lit(sources)))
    sizes = {r.source: r["count"] for r in stored.groupBy("source").count().collect()}  # one row per source
    total, order = sum(sizes.values()), sorted(sizes)
    matrix = communication_matrix([sizes[s] for s in order],
                                  [total // shards + (s < total % shards) for s in range(shards)], seed)
    ends = json.dumps([{"source": s, "ends": np.cumsum(row).tolist()} for s, row in zip(order, matrix, strict=True)])
    dealt = spark.range(1).select(F.inline(F.from_json(F.lit(ends), "array<struct<source:int,ends:array<bigint>>>")))

    def random_order(*keys: str, salt: int) -> Column:
        return F.row_number().over(Window.partitionBy(*keys).orderBy(F.xxhash64("place", F.lit(seed), F.lit(salt)), "place"))

    sent = stored.withColumn("turn", random_order("source", salt=1)).join(F.broadcast(dealt), "source") \
        .withColumn("shard", F.size(F.filter("ends", lambda end: end < F.col("turn"))))
    blocks = -(-total // (shards * block_rows)) or 1
    sent = sent.withColumn("block", F.pmod(F.xxhash64("place", F.lit(seed), F.lit(2)), F.lit(blocks)).cast("int")) \
        .select(*[f"c{i}" for i in range(width)], "place", "shard", "block")
    sent = staged(spark, sent, "shuffle")
    before = sent.groupBy("shard", "block").count().withColumn(
        "before", F.sum("count").over(Window.partitionBy("shard").orderBy("block")) - F.col("count"))
    return sent.withColumn("turn", random_order("shard", "block", salt=3)) \
        .join(before.drop("count"), ["shard", "block"]) \
        .select(*[F.col(f"c{i}").alias(c) for i, c in enumerate(names)], "shard",
                (F.col("before") + F.col("turn") - 1).cast("long").alias("slot"))


def shuffled_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents in eight shards whose row counts differ by one at most."""
    text = F.coalesce("text", F.lit(""))
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    return shuffle_into_shards(spark, docs).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
