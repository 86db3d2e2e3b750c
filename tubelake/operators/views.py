"""Per-channel views: one channel's rows from each stored table.

The id is always compared as a literal value, never pasted into SQL text, so an
id such as ``x" OR "1"="1`` matches only a channel with exactly that id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _require(channel_id: str) -> str:
    if channel_id is None or channel_id == "":
        raise ValueError("a channel id is required")
    return channel_id


def channel_row(channels: DataFrame, channel_id: str) -> DataFrame:
    """The stored channel row with this id; no row if unknown."""
    return channels.where(F.col("channel_id") == F.lit(_require(channel_id)))


def channel_playlists(playlists: DataFrame, channel_id: str) -> DataFrame:
    """The channel's stored playlists."""
    return playlists.where(F.col("channel_id") == F.lit(_require(channel_id)))


def channel_videos(videos: DataFrame, channel_id: str) -> DataFrame:
    """The channel's stored videos."""
    return videos.where(F.col("channel_id") == F.lit(_require(channel_id)))


def channel_comments(comments: DataFrame, videos: DataFrame, channel_id: str) -> DataFrame:
    """Stored comments on the channel's videos, comment columns only, each once."""
    own = channel_videos(videos.select("video_id", "channel_id"), channel_id).select("video_id")
    return comments.join(own, "video_id", "left_semi").select(*comments.columns)


def busiest_channel_sql(table: str = "videos") -> str:
    """SQL naming the channel with most stored videos (ties: smallest id)."""
    return (f"(SELECT channel_id FROM {table} WHERE channel_id IS NOT NULL "
            "GROUP BY channel_id ORDER BY COUNT(*) DESC, channel_id LIMIT 1)")


def busiest_channel(videos: DataFrame) -> str:
    """The channel id with most stored videos, as a value for the views."""
    row = (videos.where(F.col("channel_id").isNotNull()).groupBy("channel_id")
           .agg(F.count(F.lit(1)).alias("n"))
           .orderBy(F.desc("n"), F.asc("channel_id")).limit(1).collect())
    if not row:
        raise ValueError("no stored videos to choose a channel from")
    return row[0]["channel_id"]


CHANNEL_ROW_SQL = f"SELECT * FROM channels WHERE channel_id = {busiest_channel_sql()}"
CHANNEL_PLAYLISTS_SQL = f"SELECT * FROM playlists WHERE channel_id = {busiest_channel_sql()}"
CHANNEL_VIDEOS_SQL = f"SELECT * FROM videos WHERE channel_id = {busiest_channel_sql()}"
CHANNEL_COMMENTS_SQL = f"""
SELECT m.* FROM video_comments m
WHERE m.video_id IN (SELECT video_id FROM videos WHERE channel_id = {busiest_channel_sql()})"""
