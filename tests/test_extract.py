import datetime

from small_harvest import LANDED_AT, _body, _comment, _upload, _video, pages_df
from tubelake.operators import extract as X
from tubelake.operators import pages as P
from tubelake.plans.harvest import HarvestExtraction


def ids(df, col):
    return sorted(r[col] for r in df.select(col).collect())


def test_small_harvest_extraction(spark):
    x = HarvestExtraction(pages_df(spark))
    assert ids(x.channels, "channel_id") == ["A"]
    up = {(r.channel_id, r.position): r.video_id for r in x.upload_ids.collect()}
    assert up == {("A", 0): "a1", ("A", 1): "a2", ("A", 2): "a3", ("A", 3): "a4", ("B", 0): "b1"}
    videos = {r.video_id: r for r in x.videos.collect()}
    assert sorted(videos) == ["a1", "a2", "b1"]
    assert videos["a1"].tags == "x,y,z" and videos["a1"].caption == "true"
    assert videos["a1"].published_date == datetime.date(2023, 1, 1)
    a2 = videos["a2"]
    assert (a2.view_count, a2.like_count, a2.favorite_count, a2.comment_count) == (0, 0, 0, 0)
    assert a2.tags == "" and a2.caption == ""
    assert ids(x.comments, "comment_id") == ["k1", "k3"]
    assert ids(x.playlists, "playlist_id") == ["p1"]
    rejects = sorted((r.resource, r.request_key, r.page_no, r.pos, r.item_id, r.reason)
                     for r in x.rejects.collect())
    assert rejects == sorted([
        ("channels", "A,B", 0, 1, "B", "missing_field"),
        ("playlistItems", "upB", 0, 1, None, "missing_field"),
        ("videos", "A", 0, 3, "a4", "missing_field"),
        ("videos", "A", 0, 2, "a3", "bad_value"),
        ("playlists", "A", 0, 0, "p0", "missing_field"),
        ("commentThreads", "a2", 0, None, None, "request_failed"),
        ("playlists", "A", 1, None, None, "request_failed"),
    ])


def test_chain_with_missing_page(spark):
    rows = [("playlistItems", "up", 0, None, _body([_upload("v1")], "t")),
            ("playlistItems", "up", 2, None, _body([_upload("v3")]))]
    st = P.valid_page_chains(P.landed_pages(pages_df(spark, rows)))
    got = [(r.page_no, r.last_in_chain, r.ended_by) for r in st.collect()]
    assert got == [(0, True, "missing")]


def test_chain_ends(spark):
    rows = [("playlists", "c1", 0, None, _body([], "t")),
            ("playlists", "c1", 1, None, _body([], "t")),
            ("playlists", "c1", 2, "backendError", None),
            ("playlists", "c2", 1, None, _body([])),
            ("playlists", "c3", 0, "quotaExceeded", None),
            ("playlists", "c4", 0, None, _body([])),
            ("playlists", "c4", 1, None, _body([]))]
    landed = P.landed_pages(pages_df(spark, rows))
    got = sorted((r.request_key, r.page_no, r.last_in_chain, r.ended_by)
                 for r in P.valid_page_chains(landed).collect())
    assert got == [("c1", 0, False, "failed"), ("c1", 1, True, "failed"),
                   ("c4", 0, True, "complete")]
    gaps = {r.request_key: (r.landed_pages, r.read_pages, r.unread_pages, r.max_page_no, r.ended_by)
            for r in P.page_chain_gaps(landed).collect()}
    assert gaps == {"c1": (3, 2, 1, 2, "failed"), "c2": (1, 0, 1, 1, "no_first_page"),
                    "c3": (1, 0, 1, 0, "no_first_page"), "c4": (2, 1, 1, 1, "complete")}


def test_dedup_prefers_good_then_earliest(spark):
    good = _body([_upload("v1")])
    rows = [("playlistItems", "up", 0, None, good[:10]),          # truncated copy, landed first
            ("playlistItems", "up", 0, None, good),
            ("playlistItems", "up", 0, None, good),
            ("playlistItems", "up", 1, "backendError", None),
            ("playlistItems", "up", 1, None, "{not json")]
    d = P.dedup_landed_pages(pages_df(spark, rows)).orderBy("page_no").collect()
    assert [(r.page_no, r.copies, r.good) for r in d] == [(0, 3, True), (1, 2, False)]
    assert d[0].body == good
    assert d[0].fetched_at == LANDED_AT + datetime.timedelta(seconds=1)
    assert d[1].error == "backendError"


def test_failed_video_batch_and_missing_id(spark):
    rows = [("channels", "A", 0, None, _body([{
                "id": "A", "snippet": {"title": "t", "description": ""},
                "contentDetails": {"relatedPlaylists": {"uploads": "upA"}},
                "statistics": {"videoCount": "1", "viewCount": "1", "subscriberCount": "1"}}])),
            ("playlistItems", "upA", 0, None, _body([_upload("a1"), _upload("a2"), _upload("a3")])),
            ("videos", "A", 0, "backendError", None),
            ("videos", "A", 1, None, _body([
                {"snippet": {"title": "no id"}},
                _video("a2", None, "2023-01-01T00:00:00Z", {"likeCount": None}),
                _video("a3", "ok", "2023-01-01T00:00:00Z", {"likeCount": None})]))]
    x = HarvestExtraction(pages_df(spark, rows))
    v = x.videos.collect()
    assert [(r.video_id, r.like_count) for r in v] == [("a3", 0)]
    reasons = sorted((r.resource, r.page_no, r.pos, r.reason) for r in x.rejects.collect())
    assert reasons == [("videos", 0, None, "request_failed"), ("videos", 1, 0, "missing_field"),
                       ("videos", 1, 1, "missing_field")]


def test_comment_cap_counts_before_validation(spark):
    items = [{"id": "bad"}] + [_comment(f"c{i}", "u", "t", "2023-01-01T00:00:00Z")
                               for i in range(100)]
    rows = [("channels", "A", 0, None, _body([{
                "id": "A", "snippet": {"title": "t", "description": ""},
                "contentDetails": {"relatedPlaylists": {"uploads": "upA"}},
                "statistics": {"videoCount": "1", "viewCount": "1", "subscriberCount": "1"}}])),
            ("playlistItems", "upA", 0, None, _body([_upload("a1"), _upload("a1")])),
            ("commentThreads", "a1", 0, None, _body(items))]
    x = HarvestExtraction(pages_df(spark, rows))
    assert x.comments.count() == 99


def test_batches(spark):
    from pyspark.sql import functions as F
    for n, expected in [(0, []), (50, [50]), (51, [50, 1]), (120, [50, 50, 20])]:
        df = spark.range(n).select(F.lit(1).cast("bigint").alias("harvest_id"),
                                   F.lit("A").alias("channel_id"),
                                   F.col("id").cast("int").alias("position"),
                                   F.format_string("v%03d", "id").alias("video_id"))
        got = X.batch_video_ids(df).orderBy("batch_no").collect()
        assert [r.n_ids for r in got] == expected
        if n:
            assert got[0].ids.split(",")[:2] == ["v000", "v001"]


def test_json_lines_pages_read_with_declared_schema(spark, tmp_path):
    import json as _json
    from small_harvest import PAGES as ROWS
    from tubelake.sources.tables import read_pages
    path = tmp_path / "pages.jsonl"
    with open(path, "w") as f:
        for i, (r, k, p, e, b) in enumerate(ROWS):
            line = {"harvest_id": 1, "resource": r, "request_key": k, "page_no": p,
                    "fetched_at": f"2026-11-02T10:00:{i:02d}Z"}
            if e is not None:
                line["error"] = e
            else:
                line["body"] = _json.loads(b)  # the body lands as a nested object
            f.write(_json.dumps(line) + "\n")
    pages = read_pages(spark, str(path), fmt="json")
    x = HarvestExtraction(pages)
    assert ids(x.channels, "channel_id") == ["A"]
    assert ids(x.videos, "video_id") == ["a1", "a2", "b1"]
    assert ids(x.comments, "comment_id") == ["k1", "k3"]
    assert ids(x.playlists, "playlist_id") == ["p1"]
