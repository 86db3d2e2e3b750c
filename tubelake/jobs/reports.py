"""Report jobs: each reads the stored tables from a folder and returns a DataFrame.

Every job has the signature ``job(spark, data_dir, **params)`` where
``data_dir`` holds ``<table>.parquet`` for each table it reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tubelake.operators import integrity, reports, requests, views
from tubelake.sources.tables import read_stored, read_table


def _t(spark, data_dir, *names):
    return [read_table(spark, data_dir, n) for n in names]


def videos_with_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.videos_with_channels(*_t(spark, data_dir, "videos", "channels"))


def channels_by_video_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.channels_by_video_count(*_t(spark, data_dir, "videos", "channels"))


def channels_by_video_count_folded(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.channels_by_video_count(*_t(spark, data_dir, "videos", "channels"),
                                           fold_names=True)


def top_viewed_videos(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    return reports.top_viewed_videos(*_t(spark, data_dir, "videos", "channels"), n=n)


def video_comment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.video_comment_counts(*_t(spark, data_dir, "videos"))


def videos_by_likes(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.videos_by_likes(*_t(spark, data_dir, "videos", "channels"))


def video_like_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.video_like_counts(*_t(spark, data_dir, "videos"))


def channel_total_views(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.channel_total_views(*_t(spark, data_dir, "videos", "channels"))


def channel_total_views_folded(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.channel_total_views(*_t(spark, data_dir, "videos", "channels"),
                                       fold_names=True)


def channels_publishing_in_year(spark: SparkSession, data_dir: str,
                                year: int = 2023) -> DataFrame:
    return reports.channels_publishing_in(*_t(spark, data_dir, "videos", "channels"), year=year)


def channels_publishing_in_year_distinct(spark: SparkSession, data_dir: str,
                                         year: int = 2023) -> DataFrame:
    return reports.channels_publishing_in(*_t(spark, data_dir, "videos", "channels"),
                                          year=year, distinct=True)


def channel_average_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.channel_average_duration(*_t(spark, data_dir, "videos", "channels"))


def channel_average_duration_folded(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.channel_average_duration(*_t(spark, data_dir, "videos", "channels"),
                                            fold_names=True)


def videos_by_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.videos_by_comments(*_t(spark, data_dir, "videos", "channels"))


def video_duration_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.video_duration_seconds(*_t(spark, data_dir, "videos"))


def channel_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.channel_summary(
        *_t(spark, data_dir, "channels", "videos", "playlists", "video_comments"))


def reported_vs_stored_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.reported_vs_stored_videos(*_t(spark, data_dir, "channels", "videos"))


def reported_vs_stored_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.reported_vs_stored_comments(*_t(spark, data_dir, "videos", "video_comments"))


def monthly_publishing(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.monthly_publishing(*_t(spark, data_dir, "videos"))


def tag_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.tag_frequency(*_t(spark, data_dir, "videos"))


def caption_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.caption_share(*_t(spark, data_dir, "videos"))


def duration_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.duration_buckets(*_t(spark, data_dir, "videos"))


def engagement_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.engagement_rates(*_t(spark, data_dir, "videos"))


def top_videos_per_channel(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    return reports.top_videos_per_channel(*_t(spark, data_dir, "videos"), k=k)


def top_commenters(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    return reports.top_commenters(*_t(spark, data_dir, "video_comments", "videos"), k=k)


def comment_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.comment_daily_activity(*_t(spark, data_dir, "video_comments"))


def comment_keyword_search(spark: SparkSession, data_dir: str,
                           keyword: str = "café") -> DataFrame:
    return reports.comment_keyword_search(*_t(spark, data_dir, "video_comments"),
                                          keyword=keyword)


def channel_name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.channel_name_collisions(*_t(spark, data_dir, "channels"))


def playlist_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.playlist_summary(*_t(spark, data_dir, "playlists"))


def stale_playlist_channel_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.stale_playlist_channel_names(*_t(spark, data_dir, "playlists", "channels"))


def warehouse_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    return integrity.warehouse_orphans(read_stored(spark, data_dir))


def check_column_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    return integrity.check_column_limits(read_stored(spark, data_dir))


def _channel(spark, data_dir, channel_id):
    if channel_id is None:
        channel_id = views.busiest_channel(read_table(spark, data_dir, "videos"))
    return channel_id


def channel_row(spark: SparkSession, data_dir: str, channel_id: str | None = None) -> DataFrame:
    """One channel's stored row (by default the channel with most stored videos)."""
    cid = _channel(spark, data_dir, channel_id)
    return views.channel_row(read_table(spark, data_dir, "channels"), cid)


def channel_playlists(spark: SparkSession, data_dir: str,
                      channel_id: str | None = None) -> DataFrame:
    cid = _channel(spark, data_dir, channel_id)
    return views.channel_playlists(read_table(spark, data_dir, "playlists"), cid)


def channel_videos(spark: SparkSession, data_dir: str,
                   channel_id: str | None = None) -> DataFrame:
    cid = _channel(spark, data_dir, channel_id)
    return views.channel_videos(read_table(spark, data_dir, "videos"), cid)


def channel_comments(spark: SparkSession, data_dir: str,
                     channel_id: str | None = None) -> DataFrame:
    cid = _channel(spark, data_dir, channel_id)
    return views.channel_comments(*_t(spark, data_dir, "video_comments", "videos"), cid)


def parse_channel_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests.parse_channel_ids(read_table(spark, data_dir, "channel_requests"))


def channels_exist(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests.channels_exist(
        requests.parse_channel_ids(read_table(spark, data_dir, "channel_requests")),
        read_table(spark, data_dir, "channels"))


def new_channel_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests.new_channel_ids(
        requests.parse_channel_ids(read_table(spark, data_dir, "channel_requests")),
        read_table(spark, data_dir, "channels"))


def commenter_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.commenter_retention(*_t(spark, data_dir, "video_comments", "videos"))


def publishing_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.publishing_gaps(*_t(spark, data_dir, "videos"))
