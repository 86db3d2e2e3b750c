import pytest

import brute
from tubelake.operators import pages as P
from tubelake.plans.harvest import HarvestExtraction
from tubelake.sources.tables import read_table


def as_set(df):
    return {tuple(r) for r in df.collect()}


@pytest.fixture(scope="module", params=["sf01", "odd"])
def both(request, spark):
    data_dir = request.getfixturevalue(request.param)
    pages = read_table(spark, data_dir, "harvest_pages")
    rows = [r.asDict() for r in pages.collect()]
    return HarvestExtraction(pages), brute.extract(rows)


def test_dedup_matches(spark, both):
    x, b = both
    got = {(r.harvest_id, r.resource, r.request_key, r.page_no): (r.copies, r.good)
           for r in P.dedup_landed_pages(x.pages).collect()}
    assert got == {k: (v["copies"], v["good"]) for k, v in b["pages"].items()}


def test_chains_match(both):
    x, b = both
    got = {(r.harvest_id, r.resource, r.request_key, r.page_no): r.ended_by
           for r in P.valid_page_chains(x.landed).collect()}
    assert got == b["read"]


@pytest.mark.parametrize("name", ["channels", "upload_ids", "videos", "comments", "playlists"])
def test_extractor_matches(both, name):
    x, b = both
    df = x.videos.drop("fetched_at") if name == "videos" else getattr(x, name)
    assert as_set(df) == b[name]


def test_rejects_match(both):
    x, b = both
    rows = [r.asDict() for r in x.pages.collect()]
    assert as_set(x.rejects) == brute.rejects(rows)


def test_landed_items_are_the_landed_json(both):
    import json
    x, b = both
    got = {}
    for r in P.landed_page_items(x.landed).collect():
        got[(r.harvest_id, r.resource, r.request_key, r.page_no, r.pos)] = (
            json.loads(r.item), r.next_page_token)
    want = {}
    for key, row in b["pages"].items():
        if row["good"]:
            for pos, item in enumerate(row["parsed"].get("items") or []):
                want[key + (pos,)] = (item, row["parsed"].get("nextPageToken"))
    assert got == want
