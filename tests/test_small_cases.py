"""Edge cases of the reports on rows built here; names and ids are made up."""

import datetime

from tubelake import schemas
from tubelake.functions.columns import duration_seconds, strip_space
from tubelake.operators import integrity, reports, requests, views


def channels_df(spark, rows):
    return spark.createDataFrame([(c, n, None, None, None, None, None) for c, n in rows],
                                 schemas.CHANNELS)


def videos_df(spark, rows):
    """rows: (video_id, channel_id, views, likes, published_date, duration)."""
    return spark.createDataFrame(
        [(v, c, f"t-{v}", "", d, "", "", views, likes, 0, 0, dur, "")
         for v, c, views, likes, d, dur in rows], schemas.VIDEOS)


def test_durations(spark):
    cases = {"PT47S": 47, "PT4M13S": 253, "PT1H": 3600, "P1DT2H3M4S": 93784, "P1W": 604800,
             "P0D": 0, "PT": None, "P1M": None, "unknown": None, "PT4M13S\n": None, None: None}
    df = spark.createDataFrame([(k,) for k in cases], "d string")
    got = {r.d: r.s for r in df.select("d", duration_seconds(df.d).alias("s")).collect()}
    assert got == cases


def test_strip_unicode_space(spark):
    df = spark.createDataFrame([(" A,\t",), (" B \n",), ("in ner",)], "t string")
    assert [r[0] for r in df.select(strip_space(df.t)).collect()] == ["A,", "B", "in ner"]


def test_parse_ids_keeps_order_repeats_and_empties(spark):
    req = spark.createDataFrame([(1, None, " A,\tB ,,A"), (2, None, "")], schemas.CHANNEL_REQUESTS)
    got = [(r.request_id, r.position, r.channel_id)
           for r in requests.parse_channel_ids(req).orderBy("request_id", "position").collect()]
    assert got == [(1, 0, "A"), (1, 1, "B"), (1, 2, ""), (1, 3, "A")]


def test_exists_compares_exactly(spark):
    req = spark.createDataFrame([(1, None, "A,a,Z")], schemas.CHANNEL_REQUESTS)
    got = [r.stored for r in requests.channels_exist(
        requests.parse_channel_ids(req), channels_df(spark, [("A", "x")])).orderBy("position")
        .collect()]
    assert got == [True, False, False]


def test_folded_names_group_case_and_accents(spark):
    ch = channels_df(spark, [("c1", "Café"), ("c2", "cafe"), ("c3", "CAFE")])
    v = videos_df(spark, [(f"v{i}", f"c{i}", 1, 1, None, "PT1S") for i in (1, 2, 3)])
    assert reports.channels_by_video_count(v, ch).count() == 3
    assert [tuple(r) for r in reports.channels_by_video_count(v, ch, fold_names=True)
            .collect()] == [("CAFE", 3)]


def test_top_k_breaks_ties_by_lower_id(spark):
    ch = channels_df(spark, [("c", "n")])
    v = videos_df(spark, [(f"v{i:02d}", "c", 100, 1, None, "PT1S") for i in range(12)])
    got = [r.video_title for r in reports.top_viewed_videos(v, ch).collect()]
    assert got == [f"t-v{i:02d}" for i in range(10)]


def test_null_likes_absent_when_ranked_present_when_listed(spark):
    ch = channels_df(spark, [("c", "n")])
    v = videos_df(spark, [("v1", "c", 1, None, None, "PT1S"), ("v2", "c", 1, 5, None, "PT1S")])
    assert [r.like_count for r in reports.videos_by_likes(v, ch).collect()] == [5]
    assert sorted((r.like_count is None) for r in reports.video_like_counts(v).collect()) == \
        [False, True]


def test_year_boundaries(spark):
    ch = channels_df(spark, [("c", "n")])
    days = [datetime.date(2022, 12, 31), datetime.date(2023, 1, 1), datetime.date(2023, 12, 31),
            datetime.date(2024, 1, 1)]
    v = videos_df(spark, [(f"v{i}", "c", 1, 1, d, "PT1S") for i, d in enumerate(days)])
    assert reports.channels_publishing_in(v, ch, 2023).count() == 2
    assert reports.channels_publishing_in(v, ch, 2023, distinct=True).count() == 1


def test_column_limits_at_the_boundaries(spark):
    ch = spark.createDataFrame(
        [("a" * 255, "n", "", "u", 2147483647, 0, 0), ("b" * 256, "n", "", "u", 2147483648, 0, 0)],
        schemas.CHANNELS)
    empty = {t: spark.createDataFrame([], s) for t, (s, _k, _f) in schemas.WAREHOUSE_TABLES.items()}
    got = {(r.key_value[:1], r.column_name, r.problem) for r in
           integrity.check_column_limits(dict(empty, channels=ch)).collect()}
    assert got == {("b", "channel_id", "char_length"), ("b", "video_count", "int_range")}


def test_views_take_ids_literally(spark):
    ch = channels_df(spark, [("A", "x"), ('x" OR "1"="1', "y")])
    assert views.channel_row(ch, 'x" OR "1"="1').count() == 1
    assert views.channel_row(ch, "' OR 1=1 --").count() == 0
    try:
        views.channel_row(ch, "")
    except ValueError:
        pass
    else:
        raise AssertionError("an empty id must be refused")
