"""Histories, harvest plans, retention, gaps, search and tag sets on rows made up for these tests."""

import datetime
from itertools import combinations

import pytest
from tubelake.operators import discovery, reports


def test_retention_by_channel_and_month(spark):
    videos = spark.createDataFrame([("v1", "A"), ("v2", "B"), ("v3", None)], "video_id string, channel_id string")
    day = datetime.date
    comments = spark.createDataFrame([
        ("v1", "ann", day(2023, 12, 31)), ("v1", "ann", day(2023, 12, 1)), ("v1", "ann", day(2024, 2, 1)), ("v1", "bob", day(2023, 12, 5)),
        ("v2", "ann", day(2024, 2, 2)), ("v3", "ann", day(2024, 2, 2)), ("gone", "ann", day(2024, 2, 2)), ("v1", None, day(2024, 2, 2)),
        ("v1", "cat", None)], "video_id string, author_name string, published_date date")
    got = reports.commenter_retention(comments, videos)
    assert sorted(map(tuple, got.collect())) == [("A", day(2023, 12, 1), 0, 2, 2, 1.0), ("A", day(2023, 12, 1), 2, 1, 2, 0.5),
                                                 ("B", day(2024, 2, 1), 0, 1, 1, 1.0)]


def test_equal_gaps_name_the_first(spark):
    days = [("A", d) for d in (1, 1, 5, 7, 11)] + [("B", 3), ("B", 3), (None, 1), (None, 9)]
    videos = spark.createDataFrame([(c, datetime.date(2024, 3, d)) for c, d in days] + [("B", None)], "channel_id string, published_date date")
    assert [tuple(r) for r in reports.publishing_gaps(videos).collect()] == [("A", 4, 10 / 3, 4, datetime.date(2024, 3, 1))]


def test_tag_sets_match_all_subsets(spark):
    tags = ["a,b,c", "c,b,a,a", "a,b", ",a,,", "", None, "b,c,d", " a,b", "d"]
    videos = spark.createDataFrame([(str(i), t) for i, t in enumerate(tags)], "video_id string, tags string")
    own = [set((t or "").split(",")) - {""} for t in tags]
    want = {}
    for size in (2, 3, 4):
        for group in combinations(sorted(set().union(*own)), size):
            n = sum(set(group) <= x for x in own)
            if n >= 2:
                chance = 1.0
                for tag in group:
                    chance *= sum(tag in x for x in own) / len(tags)
                want[",".join(group)] = (size, n, round(n / len(tags) / chance, 9))
    got = discovery.tag_associations(videos)
    assert {r.tags: (r.n_tags, r.n_videos, round(r.lift, 9)) for r in got.collect()} == want
    assert discovery.tag_associations(videos.limit(0)).isEmpty()
