import pytest

from sql_compare import assert_same
from tubelake.jobs import reports as jobs
from tubelake.operators import integrity, reports, requests, views

CASES = [
    ("videos_with_channels", reports.VIDEOS_WITH_CHANNELS_SQL, False),
    ("channels_by_video_count", reports.CHANNELS_BY_VIDEO_COUNT_SQL, True),
    ("top_viewed_videos", reports.TOP_VIEWED_VIDEOS_SQL, True),
    ("video_comment_counts", reports.VIDEO_COMMENT_COUNTS_SQL, False),
    ("videos_by_likes", reports.VIDEOS_BY_LIKES_SQL, True),
    ("video_like_counts", reports.VIDEO_LIKE_COUNTS_SQL, False),
    ("channel_total_views", reports.CHANNEL_TOTAL_VIEWS_SQL, False),
    ("channels_publishing_in_year", reports.CHANNELS_PUBLISHING_IN_YEAR_SQL, False),
    ("channels_publishing_in_year_distinct", reports.CHANNELS_PUBLISHING_IN_YEAR_DISTINCT_SQL, False),
    ("channel_average_duration", reports.CHANNEL_AVERAGE_DURATION_SQL, False),
    ("videos_by_comments", reports.VIDEOS_BY_COMMENTS_SQL, True),
    ("video_duration_seconds", reports.VIDEO_DURATION_SECONDS_SQL, False),
    ("channel_summary", reports.CHANNEL_SUMMARY_SQL, False),
    ("reported_vs_stored_videos", reports.REPORTED_VS_STORED_VIDEOS_SQL, False),
    ("reported_vs_stored_comments", reports.REPORTED_VS_STORED_COMMENTS_SQL, False),
    ("monthly_publishing", reports.MONTHLY_PUBLISHING_SQL, False),
    ("tag_frequency", reports.TAG_FREQUENCY_SQL, False),
    ("caption_share", reports.CAPTION_SHARE_SQL, False),
    ("duration_buckets", reports.DURATION_BUCKETS_SQL, False),
    ("engagement_rates", reports.ENGAGEMENT_RATES_SQL, False),
    ("top_videos_per_channel", reports.TOP_VIDEOS_PER_CHANNEL_SQL, False),
    ("top_commenters", reports.TOP_COMMENTERS_SQL, True),
    ("comment_daily_activity", reports.COMMENT_DAILY_ACTIVITY_SQL, False),
    ("comment_keyword_search", reports.COMMENT_KEYWORD_SEARCH_SQL, False),
    ("playlist_summary", reports.PLAYLIST_SUMMARY_SQL, False),
    ("stale_playlist_channel_names", reports.STALE_PLAYLIST_CHANNEL_NAMES_SQL, False),
    ("commenter_retention", reports.COMMENTER_RETENTION_SQL, False),
    ("publishing_gaps", reports.PUBLISHING_GAPS_SQL, False),
    ("warehouse_orphans", integrity.WAREHOUSE_ORPHANS_SQL, False),
    ("check_column_limits", integrity.CHECK_COLUMN_LIMITS_SQL, False),
    ("channel_row", views.CHANNEL_ROW_SQL, False),
    ("channel_playlists", views.CHANNEL_PLAYLISTS_SQL, False),
    ("channel_videos", views.CHANNEL_VIDEOS_SQL, False),
    ("channel_comments", views.CHANNEL_COMMENTS_SQL, False),
    ("parse_channel_ids", requests.PARSE_CHANNEL_IDS_SQL, False),
    ("channels_exist", requests.CHANNELS_EXIST_SQL, False),
    ("new_channel_ids", requests.NEW_CHANNEL_IDS_SQL, False),
]


@pytest.mark.parametrize("name,sql,ordered", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_report_matches_sql(spark, request, name, sql, ordered, which):
    data_dir = request.getfixturevalue(which)
    assert_same(getattr(jobs, name)(spark, data_dir), data_dir, sql, ordered=ordered)
