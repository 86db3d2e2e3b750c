import pytest

from sql_compare import assert_same
from tubelake.jobs import harvest as jobs
from tubelake.operators import pages_sql as S

CASES = [
    ("dedup_landed_pages", S.DEDUP_LANDED_PAGES_SQL),
    ("harvest_request_cost", S.HARVEST_REQUEST_COST_SQL),
    ("valid_page_chains", S.VALID_PAGE_CHAINS_SQL),
    ("page_chain_gaps", S.PAGE_CHAIN_GAPS_SQL),
    ("extract_channels", S.EXTRACT_CHANNELS_SQL),
    ("extract_playlists", S.EXTRACT_PLAYLISTS_SQL),
    ("extract_upload_ids", S.EXTRACT_UPLOAD_IDS_SQL),
    ("batch_video_ids", S.BATCH_VIDEO_IDS_SQL),
    ("extract_comments", S.EXTRACT_COMMENTS_SQL),
    ("extract_videos", S.EXTRACT_VIDEOS_SQL),
    ("channel_stat_changes", S.CHANNEL_STAT_CHANGES_SQL),
    ("video_view_growth", S.VIDEO_VIEW_GROWTH_SQL),
    ("unfetched_videos", S.UNFETCHED_VIDEOS_SQL),
    ("harvest_coverage", S.HARVEST_COVERAGE_SQL),
    ("check_primary_keys", S.CHECK_PRIMARY_KEYS_SQL),
    ("check_foreign_keys", S.CHECK_FOREIGN_KEYS_SQL),
    ("extract_rejects", S.EXTRACT_REJECTS_SQL),
    ("reject_reason_summary", S.REJECT_REASON_SUMMARY_SQL),
    ("channel_preview", S.CHANNEL_PREVIEW_SQL),
    ("catalogue_history", S.CATALOGUE_HISTORY_SQL),
    ("plan_next_harvest", S.PLAN_NEXT_HARVEST_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_page_job_matches_sql(spark, request, name, sql, which):
    data_dir = request.getfixturevalue(which)
    assert_same(getattr(jobs, name)(spark, data_dir), data_dir, sql)
