import tempfile
from tubelake import schemas


def stored_ids(wh):
    return {t: sorted(r[0] for r in wh.keys(t).collect()) for t in schemas.LOAD_ORDER}


class Stop(Exception):
    pass


def test_upsert_replaces_older_copies_and_is_idempotent(spark, sf01):
    from tubelake.jobs.harvest import extraction
    from tubelake.plans.upsert import merge_latest_videos
    from tubelake.sources.tables import read_table
    stored = read_table(spark, sf01, "videos")
    rows = extraction(spark, sf01).videos
    once = merge_latest_videos(stored, rows)
    twice = merge_latest_videos(once, rows)
    a = sorted(tuple(r) for r in once.collect())
    assert a == sorted(tuple(r) for r in twice.collect())
    ids = [r[0] for r in a]
    assert len(ids) == len(set(ids))
    latest = {}
    for r in rows.collect():
        k = (-r.harvest_id, r.channel_id, r.page_no, r.pos)
        if r.video_id not in latest or k < latest[r.video_id][0]:
            latest[r.video_id] = (k, r.view_count)
    merged = {r.video_id: r.view_count for r in once.collect()}
    assert all(merged[v] == c for v, (_k, c) in latest.items())
    assert set(merged) == set(ids) | set(latest)
