"""Connected components, and channel communities linked by shared comment authors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tubelake.operators.approx import comments_with_channels
from tubelake.session import ensure_checkpoint_dir


def author_channel_edges(comments: DataFrame, videos: DataFrame) -> DataFrame:
    """Distinct (author, channel) pairs of stored comments on stored videos."""
    return (comments_with_channels(comments.select("video_id", "author_name"), videos)
            .where(F.col("author_name").isNotNull() & F.col("channel_id").isNotNull())
            .select("author_name", "channel_id").distinct())


def connected_components(edges: DataFrame, first: str, second: str) -> DataFrame:
    """``node`` and ``component``, the smallest node that links of any length reach.

    Every node with a link gets a row; null ends and links to itself add nothing.
    Each round hangs the neighbours of a node below its smallest one, first the
    larger neighbours, then the smaller ones, until nothing moves.  A path of n nodes
    takes about log n rounds.  Each round is an aggregation and a join, which
    adaptive execution splits at a node with very many links.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    links = edges.select(F.col(first).alias("u"), F.col(second).alias("v")) \
        .where("u is not null and v is not null and u <> v")
    links = links.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct().checkpoint()
    state = None
    while True:
        both = links.union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("_m")).withColumn("_m", F.least("u", "_m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("_m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("_m"))
        links = large.join(least, "u").where("v <> _m").select(F.col("v").alias("u"), F.col("_m").alias("v")) \
            .union(least.select("u", F.col("_m").alias("v"))).distinct().checkpoint()
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")) \
        .union(links.select("v", F.col("v").alias("component")).distinct())


def commenter_channel_components(comments: DataFrame, videos: DataFrame) -> DataFrame:
    """Connected components of channels linked by a shared comment author.

    Each channel is linked with the smallest channel of each of its authors, never
    with all of them, so a very active author costs one row per channel.
    """
    nodes = (comments_with_channels(comments.select("video_id"), videos)
             .where(F.col("channel_id").isNotNull()).select("channel_id").distinct())
    edges = author_channel_edges(comments, videos)
    least = edges.groupBy("author_name").agg(F.min("channel_id").alias("_least"))
    found = connected_components(edges.join(least, "author_name"), "channel_id", "_least")
    labels = nodes.join(found.withColumnRenamed("node", "channel_id"), "channel_id", "left") \
        .select("channel_id", F.coalesce("component", "channel_id").alias("component"))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component").select("channel_id", "component", "component_size")
