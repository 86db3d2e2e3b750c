"""Merge the newest harvested video rows into the stored videos."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tubelake.operators.extract import VIDEO_COLUMNS


def latest_extracted_videos(videos_rows: DataFrame) -> DataFrame:
    """Per video id, the row of the highest harvest, then lowest (channel, page, pos).

    A min over a struct is a partial aggregation, so a video repeated in many
    pages never gathers in one task.
    """
    best = (videos_rows.where(F.col("video_id").isNotNull()).groupBy("video_id")
            .agg(F.min(F.struct((-F.col("harvest_id")).alias("_h"), "channel_id", "page_no",
                                "pos", *[F.col(c).alias(f"_{c}") for c in VIDEO_COLUMNS]))
                 .alias("b")))
    return best.select(*[F.col(f"b._{c}").alias(c) for c in VIDEO_COLUMNS])


def merge_latest_videos(stored: DataFrame, videos_rows: DataFrame) -> DataFrame:
    """The stored videos with every extracted video replaced by its newest row."""
    latest = latest_extracted_videos(videos_rows)
    kept = (stored.where(F.col("video_id").isNotNull())
            .join(latest.select("video_id"), "video_id", "left_anti"))
    return kept.select(*VIDEO_COLUMNS).unionByName(latest)
