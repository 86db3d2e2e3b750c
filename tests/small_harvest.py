"""A small hand-written harvest covering defaults, rejects, chains and the comment cap.

All ids, names and texts are made up for the tests.
"""

import datetime
import json

from tubelake.schemas import HARVEST_PAGES


def _channel(cid, title, uploads, stats):
    return {"id": cid, "snippet": {"title": title, "description": ""},
            "contentDetails": {"relatedPlaylists": {"uploads": uploads}}, "statistics": stats}


def _video(vid, title, published, stats=None, duration="PT1S", **extra):
    item = {"id": vid, "snippet": {"title": title, "description": "", "publishedAt": published,
                                   "thumbnails": {"default": {"url": "u"}}},
            "contentDetails": {"duration": duration}}
    if stats is not None:
        item["statistics"] = stats
    item["snippet"].update(extra.get("snippet", {}))
    item["contentDetails"].update(extra.get("details", {}))
    return item


def _comment(cid, author, text, published):
    return {"id": cid, "snippet": {"topLevelComment": {"id": cid, "snippet": {
        "authorDisplayName": author, "textOriginal": text, "publishedAt": published}}}}


def _upload(vid):
    return {"snippet": {"resourceId": {"videoId": vid}}}


def _body(items, token=None):
    b = {"items": items}
    if token:
        b["nextPageToken"] = token
    return json.dumps(b)


PAGES = [
    ("channels", "A,B", 0, None, _body([
        _channel("A", "Alpha", "upA", {"videoCount": "9", "viewCount": "500", "subscriberCount": "7"}),
        _channel("B", "Beta", "upB", {"videoCount": "2", "viewCount": "5"})])),
    ("playlistItems", "upA", 0, None, _body([_upload("a1"), _upload("a2")], "t1")),
    ("playlistItems", "upA", 1, None, _body([_upload("a3"), _upload("a4")])),
    ("playlistItems", "upA", 2, None, _body([_upload("a5")])),
    ("playlistItems", "upB", 0, None, _body([_upload("b1"), {"snippet": {}}, _upload("b2")])),
    ("videos", "A", 0, None, _body([
        _video("a1", "Full", "2023-01-01T00:30:00Z",
               {"viewCount": "120", "likeCount": "8", "favoriteCount": "0", "commentCount": "250"},
               "PT4M13S", snippet={"tags": ["x", "y,z"]}, details={"caption": "true"}),
        _video("a2", "Defaults", "2022-12-31T23:59:59Z", {}, "PT47S"),
        _video("a3", "Bad count", "2023-03-01T00:00:00Z", {"viewCount": "many"}),
        _video("a4", "No statistics", "2023-03-01T00:00:00Z", None)])),
    ("videos", "B", 0, None, _body([
        _video("b1", "Orphan", "2023-05-01T00:00:00Z", {"viewCount": "5"}, "PT1H")])),
    ("commentThreads", "a1", 0, None, _body([_comment("k1", "u1", "first", "2023-01-02T08:00:00Z")], "t1")),
    ("commentThreads", "a1", 1, None, _body([_comment("k2", "u2", "second page", "2023-01-03T08:00:00Z")])),
    ("commentThreads", "a2", 0, "comments disabled", None),
    ("commentThreads", "a3", 0, None, _body([_comment("k3", "u3", "orphan", "2023-03-02T08:00:00Z")])),
    ("playlists", "A", 0, None, _body([
        {"id": "p0", "snippet": {"title": "Partial"}},
        {"id": "p1", "snippet": {"title": "Kept", "channelId": "A", "channelTitle": "Alpha",
                                 "publishedAt": "2021-06-01T10:00:00Z"},
         "contentDetails": {"itemCount": 2}}], "t1")),
    ("playlists", "A", 1, "quota exceeded", None),
    ("playlists", "A", 2, None, _body([
        {"id": "p2", "snippet": {"title": "Past the failure", "channelId": "A",
                                 "channelTitle": "Alpha", "publishedAt": "2021-07-01T10:00:00Z"},
         "contentDetails": {"itemCount": 1}}])),
]

LANDED_AT = datetime.datetime(2026, 11, 2, 10, 0, 0)


def pages_df(spark, rows=PAGES, harvest_id=1):
    data = [(harvest_id, r, k, p, LANDED_AT + datetime.timedelta(seconds=i), e, b)
            for i, (r, k, p, e, b) in enumerate(rows)]
    return spark.createDataFrame(data, HARVEST_PAGES)
