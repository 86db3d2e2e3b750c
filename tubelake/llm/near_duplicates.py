"""Groups of near-duplicate documents by HyperMinHash sketches, confirmed on full shingle sets.

A document is the set of its word shingles.  Its sketch has ``REGISTERS`` buckets.
Each holds the smallest hash that fell there as a count of leading zeros and ten
more bits.  Sets too small to reach every bucket are hashed in further rounds.
Two sketches agree in a bucket with the probability of the sets' similarity, so
documents that agree in a whole band of buckets are compared.  The share of equal
buckets, corrected for chance hits, estimates their similarity first.  What may
reach the threshold is then decided on the full sets.

Documents with equal sets are treated as one.  In each band's bucket, all are first
compared with the one that shares most buckets with others, its hub, which joins
large groups in one step.  In small buckets, pairs that are still apart are compared
one by one.  In large ones, :func:`possible_links` looks them up by what sets each
document apart from the others, so that near copies which are just too different
from each other never meet.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tubelake.llm.stage import staged
from tubelake.llm.text import LOWER, NOT_SPACE, Block, find_words, map_text, mix, run_hashes, window_hashes, word_hashes
from tubelake.operators.graph import connected_components

BANDS, ROWS = 32, 6
REGISTERS = BANDS * ROWS
MANTISSA = 10
#: Two different smallest hashes look equal in about this share of buckets.
CHANCE = 0.4 / 2 ** MANTISSA
#: An estimate this far below the threshold is more than four standard errors away.
SLACK = 0.125
#: In buckets of up to this many documents, pairs are compared directly.
SMALL = 10
#: So many documents tell what is common in a large bucket.
CENTRAL = 15


def shingle_sets(part: pa.RecordBatch, text: str, size: int) -> list[np.ndarray]:
    """For each text the sorted hashes of its distinct runs of ``size`` words, or of all its words if fewer."""
    block = Block.of(part.column(text))
    block.data = LOWER[block.data]
    words = find_words(block, NOT_SPACE)
    hashes = word_hashes(block, words)
    runs = window_hashes(hashes, size)
    sets = []
    for first, end in zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True):
        if end - first >= size:
            own = np.sort(runs[first:end - size + 1])
            sets.append(own[np.append(True, own[1:] != own[:-1])])
        elif end > first:
            sets.append(run_hashes(hashes[first:end], np.array([0]), np.array([end - first])))
        else:
            sets.append(hashes[:0])
    return sets


def sketch(hashes: np.ndarray) -> np.ndarray:
    """HyperMinHash registers of a set that is not empty."""
    least = np.full(REGISTERS, np.iinfo(np.uint64).max, np.uint64)
    begin, rounds = 0, max(1, -(-4 * REGISTERS // len(hashes)))
    while begin == 0 or (least >> np.uint64(52) == 4095).any():
        turns = np.arange(begin, begin + rounds, dtype=np.uint64)
        values = mix(hashes[None, :] + turns[:, None] * np.uint64(0xD1342543DE82EF95))
        slots = ((values >> np.uint64(32)) * np.uint64(REGISTERS)) >> np.uint64(32)
        found = (np.minimum(turns, 4094)[:, None] << np.uint64(52)) | (mix(values) >> np.uint64(12))
        np.minimum.at(least, slots.astype(np.int64).ravel(), found.ravel())
        begin += rounds
    value = least & np.uint64((1 << 52) - 1)
    _, exponent = np.frexp(value.astype(np.float64))
    zeros = np.minimum(52 - exponent, 63).astype(np.uint64)
    rest = (value << (zeros + np.uint64(13))) >> np.uint64(64 - MANTISSA)
    return ((zeros << np.uint64(MANTISSA)) | rest).astype(np.uint16)


def _near(links: DataFrame, sketches: DataFrame, threshold: float) -> DataFrame:
    """Links whose sketches, corrected for chance hits, leave the threshold within reach."""
    def estimate(batches):
        for batch in batches:
            a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint16).reshape(-1, REGISTERS) for c in ("s1", "s2"))
            similar = ((a == b).mean(axis=1) - CHANCE) / (1 - CHANCE)
            yield batch.select(["a", "b"]).filter(pa.array(similar >= threshold - SLACK))

    both = links.join(sketches.select(F.col("doc").alias("a"), F.col("sketch").alias("s1")), "a") \
        .join(sketches.select(F.col("doc").alias("b"), F.col("sketch").alias("s2")), "b")
    return both.select("a", "b", "s1", "s2").mapInArrow(estimate, links.select("a", "b").schema)


def possible_links(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a``, ``b`` within a hub's group that may join different components.

    ``members`` has ``hub``, ``doc``, ``component`` and ``weight``; ``sets`` has ``doc`` and its sorted
    ``shingles``.  The core of a group is what most of its ``CENTRAL`` weightiest documents share.
    Let D(A) be the shingles that only one of A and the core has.  A and B differ in
    |D(A)| + |D(B)| - 2 |D(A) and D(B)| shingles, and are linked if these are at most
    (100 - percent) / (100 + percent) of |A| + |B|.  What D(A) exceeds that share of |A| by is
    A's surplus, and twice what D(A) and D(B) share must make up for both surpluses:

    * If two surpluses sum to zero or less, both documents are also linked with that of the
      smallest surplus.  These links are enough.
    * In any other pair, one document is too far off for that link, and both share part of
      their differences.  Sets that must share m shingles have one in common among all but m - 1
      of each.  m follows from the smallest surplus of those too far off.  Shingles that the
      core lacks come first, so copies with changes of their own never meet.
    """
    spark, whole = members.sparkSession, 100 + percent
    heaviest = [F.max(F.when(F.pmod(F.xxhash64("doc"), F.lit(CENTRAL)) == i, F.struct("weight", "doc")))["doc"] for i in range(CENTRAL)]
    central = members.groupBy("hub").agg(F.array_compact(F.array(*heaviest)).alias("doc")).select("hub", F.size("doc").alias("many"), F.explode("doc").alias("doc"))
    core = central.join(sets, "doc").select("hub", "many", F.explode("shingles").alias("part")).groupBy("hub", "many", "part").count() \
        .where("2 * count > many").groupBy("hub").agg(F.array_sort(F.collect_list("part")).alias("core"))
    own = members.join(sets, "doc").join(core, "hub", "left").withColumn("core", F.coalesce("core", F.array().cast("array<long>")))
    own = own.select("hub", "doc", "component", F.size("shingles").cast("long").alias("n"),
                     F.concat(F.array_except("shingles", "core"), F.array_except("core", "shingles")).alias("apart")) \
        .withColumn("surplus", whole * F.size("apart") - (100 - percent) * F.col("n"))
    own = staged(spark, own, "near")
    own = own.join(own.groupBy("hub").agg(F.min(F.struct("surplus", "doc")).alias("least")), "hub")
    spokes = own.where("surplus + least.surplus <= 0 and doc <> least.doc").select("doc", "least.doc")
    far = F.col("surplus") + F.col("least.surplus") > 0
    own = own.join(own.where(far).groupBy("hub").agg(F.min("surplus").alias("distant")), "hub")
    # all but (m - 1) shingles, with the least m that any far partner, or any partner of a far document, leaves
    brief, full = (F.size("apart") + 1 - F.ceil((F.col("surplus") + F.col(x)) / (2 * whole)) for x in ("distant", "least.surplus"))
    keys = own.select("hub", "doc", "component", "surplus", F.size("apart").alias("size"), far.alias("far"), brief.alias("brief"), full.alias("full"),
                      F.posexplode("apart").alias("place", "part")).where("place < brief or far and place < full") \
        .select(F.xxhash64("hub", "part").alias("key"), "doc", "component", "surplus", (F.col("size") - F.col("place")).alias("rest"),
                F.expr("place < brief").alias("brief"), F.expr("far and place < full").alias("full"))
    keys = staged(spark, keys, "near", by="key")
    mixed = keys.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("key")
    keys = keys.join(mixed, "key")
    one, other = (keys.where(role).select("key", *(F.col(c).alias(f"{c}{i}") for c in ("doc", "component", "surplus", "rest")))
                  for i, role in ((1, "brief"), (2, "full")))
    pairs = one.join(other, "key").where(f"component1 <> component2 and surplus1 + surplus2 <= {2 * whole} * least(rest1, rest2)").select("doc1", "doc2")
    return spokes.toDF("doc1", "doc2").union(pairs).select(F.least("doc1", "doc2").alias("a"), F.greatest("doc1", "doc2").alias("b")).distinct()


def near_duplicate_groups(spark: SparkSession, docs: DataFrame, doc: str = "doc_id", text: str = "text",
                          size: int = 4, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs``.

    Documents are linked if they share at least ``percent`` % of their joint
    shingles; a component is what links reach, named by its smallest id.  The
    document of that id is the one to keep.  Documents without words are linked
    with nothing, and neither are those without an id, whose component is null.
    """
    fields = [T.StructField("n_shingles", T.LongType()), T.StructField("content", T.LongType()), T.StructField("sketch", T.BinaryType())]

    def compute(part: pa.RecordBatch) -> list:
        sets = shingle_sets(part, text, size)
        content = [_set_hash(x) for x in sets]
        return [pa.array(list(map(len, sets)), pa.int64()), pa.array(content, pa.int64()),
                pa.array([sketch(x).tobytes() if len(x) else None for x in sets], pa.binary())]

    rows = docs.select(F.col(doc).cast("long").alias("doc"), F.col(text).alias("text"))
    text = "text"
    read = staged(spark, map_text(rows, compute, fields, carry=["doc"]), "near")
    # one document stands for all with the same set
    known = read.where("doc is not null and content is not null")
    classes = staged(spark, known.groupBy("content", "n_shingles").agg(F.min_by(F.struct("doc", "sketch"), "doc").alias("x"))
                     .select("content", "n_shingles", "x.doc", "x.sketch"), "near")

    def bands(batches):
        salt = np.arange(BANDS, dtype=np.uint64)[None, :]
        for batch in batches:
            own = np.frombuffer(b"".join(batch.column("sketch").to_pylist()), np.uint16).reshape(-1, BANDS, ROWS).astype(np.uint64)
            keys = mix(own[:, :, 0] | own[:, :, 1] << np.uint64(16) | own[:, :, 2] << np.uint64(32) | own[:, :, 3] << np.uint64(48))
            keys = mix(keys + (own[:, :, 4] | own[:, :, 5] << np.uint64(16) | salt << np.uint64(32)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(np.asarray(batch.column(c)), BANDS)) for c in ("doc", "n_shingles")]
                + [pa.array(keys.ravel().view(np.int64))], names=["doc", "n", "band"])

    buckets = classes.select("doc", "n_shingles", "sketch").mapInArrow(bands, "doc long, n long, band long")
    shared = buckets.groupBy("band").agg(F.count(F.lit(1)).alias("many")).where("many > 1")
    buckets = staged(spark, buckets.join(shared, "band"), "near")
    central = buckets.groupBy("doc").agg(F.sum("many").alias("weight"))
    hubs = buckets.join(central, "doc").groupBy("band").agg(F.max(F.struct("weight", "doc")).alias("hub")).select("band", F.col("hub.doc").alias("hub"))
    possible = (100 * F.least("n1", "n2") >= percent * F.greatest("n1", "n2"))

    # in buckets by document, so that joins with the sets move the other side only
    asked = buckets.select("doc").distinct().join(classes.select("doc", F.col("content").alias("known")), "doc")
    sets = map_text(rows.join(asked, "doc"), lambda part: _sets_of(part, size), [T.StructField("shingles", T.ArrayType(T.LongType()))],
                    carry=["doc"], also=["known"])
    sets = staged(spark, sets.where("shingles is not null").dropDuplicates(["doc"]), "near", by="doc")

    def confirmed(links: DataFrame) -> DataFrame:
        near = staged(spark, _near(links, classes, percent / 100), "near")
        both = near.join(sets.select(F.col("doc").alias("a"), F.col("shingles").alias("x")), "a") \
            .join(sets.select(F.col("doc").alias("b"), F.col("shingles").alias("y")), "b") \
            .select("a", "b", F.size(F.array_intersect("x", "y")).alias("both"), (F.size("x") + F.size("y")).alias("sum"))
        return staged(spark, both.where(100 * F.col("both") >= percent * (F.col("sum") - F.col("both"))).select("a", "b"), "near")

    spokes = buckets.join(hubs, "band").where("doc <> hub").select(F.col("doc").alias("a"), F.col("hub").alias("b")).distinct()
    links = confirmed(spokes)
    groups = connected_components(links, "a", "b")
    placed = buckets.join(groups.withColumnRenamed("node", "doc"), "doc", "left") \
        .select("band", "doc", "n", "many", F.coalesce("component", "doc").alias("component"))
    apart = placed.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    placed = staged(spark, placed.join(apart.select("band"), "band"), "near")
    members = placed.where(F.col("many") > SMALL).join(hubs, "band").select("hub", "doc", "component").distinct()
    members = staged(spark, members.join(central, "doc"), "near")
    placed = placed.where(F.col("many") <= SMALL)
    one, other = (placed.select("band", F.col("doc").alias(d), F.col("n").alias(n), F.col("component").alias(c))
                  for d, n, c in (("a", "n1", "c1"), ("b", "n2", "c2")))
    pairs = one.join(other, "band").where((F.col("a") < F.col("b")) & (F.col("c1") != F.col("c2")) & possible).select("a", "b")
    if not members.isEmpty():
        pairs = pairs.union(possible_links(members, sets, percent))
    pairs = pairs.distinct()
    links = links.union(confirmed(pairs.join(spokes.union(spokes.select("b", "a")), ["a", "b"], "left_anti")))
    groups = staged(spark, connected_components(links, "a", "b"), "near")

    named = classes.select("content", "n_shingles", "doc").join(groups.withColumnRenamed("node", "doc"), "doc", "left") \
        .select("content", "n_shingles", F.coalesce("component", "doc").alias("component_id"))
    return read.select("doc", "n_shingles", "content").join(named, ["content", "n_shingles"], "left") \
        .select(F.col("doc").alias("doc_id"), "n_shingles", F.coalesce("component_id", "doc").alias("component_id")) \
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def _set_hash(own: np.ndarray) -> int | None:
    return int(run_hashes(own, np.array([0]), np.array([len(own)]))[0].view(np.int64)) if len(own) else None


def _sets_of(part: pa.RecordBatch, size: int) -> list:
    """The shingles of each text whose set has the hash ``known``: rows that repeat an id may hold other texts."""
    sets = shingle_sets(part, "text", size)
    known = part.column("known").to_pylist()
    return [pa.array([x.view(np.int64) if _set_hash(x) == own else None for x, own in zip(sets, known, strict=True)], pa.list_(pa.int64()))]


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The near-duplicate group of each document, by shingles of four words."""
    return near_duplicate_groups(spark, spark.read.parquet(f"{sf_dir}/documents.parquet"))
