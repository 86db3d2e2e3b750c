"""Reports over the stored warehouse tables.

The first ten reproduce the fixed questions of the original dashboard
(videos with channels, video counts per channel, most viewed, ...).  Names are
compared exactly unless a ``*_folded`` report groups them case- and
accent-insensitively.  Joins always go through ``channel_id``; channels are cut
down to ``(channel_id, channel_name)`` first so that the two ``view_count`` and
``description`` columns never collide and only two columns are scanned.

Each ``*_SQL`` constant states the same result in plain SQL over tables
registered under their own names; tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tubelake.functions.columns import duration_seconds, folded, strip_space

# Seconds of an ISO 8601 duration, in SQL (used by several statements below).
DURATION_SECONDS_SQL = r"""
CASE WHEN regexp_full_match({c}, '^P(?:([0-9]+)W)?(?:([0-9]+)D)?(?:T(?:([0-9]+)H)?(?:([0-9]+)M)?(?:([0-9]+)S)?)?$')
      AND regexp_matches({c}, '[0-9]') THEN
  COALESCE(TRY_CAST(NULLIF(regexp_extract({c}, '^P(?:([0-9]+)W)?(?:([0-9]+)D)?(?:T(?:([0-9]+)H)?(?:([0-9]+)M)?(?:([0-9]+)S)?)?$', 1), '') AS BIGINT), 0) * 604800
+ COALESCE(TRY_CAST(NULLIF(regexp_extract({c}, '^P(?:([0-9]+)W)?(?:([0-9]+)D)?(?:T(?:([0-9]+)H)?(?:([0-9]+)M)?(?:([0-9]+)S)?)?$', 2), '') AS BIGINT), 0) * 86400
+ COALESCE(TRY_CAST(NULLIF(regexp_extract({c}, '^P(?:([0-9]+)W)?(?:([0-9]+)D)?(?:T(?:([0-9]+)H)?(?:([0-9]+)M)?(?:([0-9]+)S)?)?$', 3), '') AS BIGINT), 0) * 3600
+ COALESCE(TRY_CAST(NULLIF(regexp_extract({c}, '^P(?:([0-9]+)W)?(?:([0-9]+)D)?(?:T(?:([0-9]+)H)?(?:([0-9]+)M)?(?:([0-9]+)S)?)?$', 4), '') AS BIGINT), 0) * 60
+ COALESCE(TRY_CAST(NULLIF(regexp_extract({c}, '^P(?:([0-9]+)W)?(?:([0-9]+)D)?(?:T(?:([0-9]+)H)?(?:([0-9]+)M)?(?:([0-9]+)S)?)?$', 5), '') AS BIGINT), 0)
END"""


def _names(channels: DataFrame) -> DataFrame:
    return channels.select("channel_id", "channel_name")


def _joined(videos: DataFrame, channels: DataFrame) -> DataFrame:
    return videos.join(_names(channels), "channel_id", "inner")


# --- the dashboard's ten questions -------------------------------------------

VIDEOS_WITH_CHANNELS_SQL = """
SELECT v.title AS video_title, c.channel_name
FROM videos v JOIN channels c ON v.channel_id = c.channel_id"""


def videos_with_channels(videos: DataFrame, channels: DataFrame) -> DataFrame:
    """Every stored video's title with its channel's name."""
    return _joined(videos.select("channel_id", "title"), channels).select(
        F.col("title").alias("video_title"), "channel_name")


CHANNELS_BY_VIDEO_COUNT_SQL = """
SELECT c.channel_name, COUNT(*) AS no_videos
FROM videos v JOIN channels c ON v.channel_id = c.channel_id
GROUP BY c.channel_name
ORDER BY no_videos DESC, channel_name ASC NULLS LAST"""


def channels_by_video_count(videos: DataFrame, channels: DataFrame,
                            fold_names: bool = False) -> DataFrame:
    """Stored videos per channel name, most first.

    Channels sharing a name merge.  With ``fold_names`` names equal ignoring
    case and accents count as one and the smallest member names the group.
    """
    j = _joined(videos.select("channel_id"), channels)
    if fold_names:
        out = (j.groupBy(folded(F.col("channel_name")).alias("_k"))
               .agg(F.min("channel_name").alias("channel_name"),
                    F.count(F.lit(1)).alias("no_videos"))
               .drop("_k"))
    else:
        out = j.groupBy("channel_name").agg(F.count(F.lit(1)).alias("no_videos"))
    return out.select("channel_name", "no_videos").orderBy(
        F.desc("no_videos"), F.asc_nulls_last("channel_name"))


TOP_VIEWED_VIDEOS_SQL = """
SELECT v.view_count AS views, c.channel_name, v.title AS video_title
FROM videos v JOIN channels c ON v.channel_id = c.channel_id
WHERE v.view_count IS NOT NULL
ORDER BY v.view_count DESC, v.video_id ASC
LIMIT 10"""


def top_viewed_videos(videos: DataFrame, channels: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most viewed videos; ties go to the lower video id.

    ``orderBy(...).limit(n)`` plans as a top-k (TakeOrderedAndProject): each
    task keeps only its best ``n`` rows, so nothing but ``n`` rows per task
    is ever shuffled.
    """
    j = _joined(videos.select("video_id", "channel_id", "title", "view_count")
                .where(F.col("view_count").isNotNull()), channels)
    return (j.orderBy(F.desc("view_count"), F.asc("video_id")).limit(n)
            .select(F.col("view_count").alias("views"), "channel_name",
                    F.col("title").alias("video_title")))


VIDEO_COMMENT_COUNTS_SQL = """
SELECT comment_count AS no_comments, title AS video_title
FROM videos WHERE comment_count IS NOT NULL"""


def video_comment_counts(videos: DataFrame) -> DataFrame:
    """Each video's reported comment count (not a count of stored comments)."""
    return videos.where(F.col("comment_count").isNotNull()).select(
        F.col("comment_count").alias("no_comments"), F.col("title").alias("video_title"))


VIDEOS_BY_LIKES_SQL = """
SELECT v.title AS video_title, c.channel_name, v.like_count
FROM videos v JOIN channels c ON v.channel_id = c.channel_id
WHERE v.like_count IS NOT NULL
ORDER BY v.like_count DESC, v.video_id ASC"""


def videos_by_likes(videos: DataFrame, channels: DataFrame) -> DataFrame:
    """All videos with known likes, most liked first."""
    j = _joined(videos.select("video_id", "channel_id", "title", "like_count")
                .where(F.col("like_count").isNotNull()), channels)
    return (j.orderBy(F.desc("like_count"), F.asc("video_id"))
            .select(F.col("title").alias("video_title"), "channel_name", "like_count"))


VIDEO_LIKE_COUNTS_SQL = """
SELECT like_count, title AS video_title FROM videos"""


def video_like_counts(videos: DataFrame) -> DataFrame:
    """Each video's like count with its title, nulls kept."""
    return videos.select("like_count", F.col("title").alias("video_title"))


CHANNEL_TOTAL_VIEWS_SQL = """
SELECT c.channel_name, CAST(SUM(v.view_count) AS BIGINT) AS total_views
FROM videos v JOIN channels c ON v.channel_id = c.channel_id
GROUP BY c.channel_name"""


def channel_total_views(videos: DataFrame, channels: DataFrame,
                        fold_names: bool = False) -> DataFrame:
    """Sum of stored video views per channel name (the channel's own count is ignored)."""
    j = _joined(videos.select("channel_id", "view_count"), channels)
    if fold_names:
        return (j.groupBy(folded(F.col("channel_name")).alias("_k"))
                .agg(F.min("channel_name").alias("channel_name"),
                     F.sum("view_count").alias("total_views"))
                .select("channel_name", "total_views"))
    return j.groupBy("channel_name").agg(F.sum("view_count").alias("total_views"))


def _year_range(year: int):
    # A date range, unlike year(d) = y, is pushed down to the Parquet scan.
    d = F.col("published_date")
    return (d >= F.make_date(F.lit(year), F.lit(1), F.lit(1))) & (
        d < F.make_date(F.lit(year + 1), F.lit(1), F.lit(1)))


CHANNELS_PUBLISHING_IN_YEAR_SQL = """
SELECT c.channel_name
FROM videos v JOIN channels c ON v.channel_id = c.channel_id
WHERE v.published_date >= DATE '2023-01-01' AND v.published_date < DATE '2024-01-01'"""

CHANNELS_PUBLISHING_IN_YEAR_DISTINCT_SQL = """
SELECT DISTINCT c.channel_name
FROM videos v JOIN channels c ON v.channel_id = c.channel_id
WHERE v.published_date >= DATE '2023-01-01' AND v.published_date < DATE '2024-01-01'"""


def channels_publishing_in(videos: DataFrame, channels: DataFrame, year: int = 2023,
                           distinct: bool = False) -> DataFrame:
    """Channel names of videos published in ``year``: once per video, or once."""
    j = _joined(videos.select("channel_id", "published_date").where(_year_range(year)),
                channels).select("channel_name")
    return j.distinct() if distinct else j


CHANNEL_AVERAGE_DURATION_SQL = f"""
SELECT c.channel_name, AVG({DURATION_SECONDS_SQL.format(c='v.duration')}) AS average_duration
FROM videos v JOIN channels c ON v.channel_id = c.channel_id
GROUP BY c.channel_name"""


def channel_average_duration(videos: DataFrame, channels: DataFrame,
                             fold_names: bool = False) -> DataFrame:
    """Mean video length in seconds per channel name; unreadable lengths are skipped."""
    j = _joined(videos.select("channel_id", "duration"), channels).withColumn(
        "_s", duration_seconds(F.col("duration")))
    if fold_names:
        return (j.groupBy(folded(F.col("channel_name")).alias("_k"))
                .agg(F.min("channel_name").alias("channel_name"),
                     F.avg("_s").alias("average_duration"))
                .select("channel_name", "average_duration"))
    return j.groupBy("channel_name").agg(F.avg("_s").alias("average_duration"))


VIDEOS_BY_COMMENTS_SQL = """
SELECT v.title AS video_title, c.channel_name, v.comment_count AS comments
FROM videos v JOIN channels c ON v.channel_id = c.channel_id
WHERE v.comment_count IS NOT NULL
ORDER BY v.comment_count DESC, v.video_id ASC"""


def videos_by_comments(videos: DataFrame, channels: DataFrame) -> DataFrame:
    """All videos with a reported comment count, most commented first."""
    j = _joined(videos.select("video_id", "channel_id", "title", "comment_count")
                .where(F.col("comment_count").isNotNull()), channels)
    return (j.orderBy(F.desc("comment_count"), F.asc("video_id"))
            .select(F.col("title").alias("video_title"), "channel_name",
                    F.col("comment_count").alias("comments")))


# --- channel and video reports ---------------------------------------------

VIDEO_DURATION_SECONDS_SQL = f"""
SELECT video_id, duration, {DURATION_SECONDS_SQL.format(c='duration')} AS seconds FROM videos"""


def video_duration_seconds(videos: DataFrame) -> DataFrame:
    """Every video's text duration with its seconds (null when unreadable)."""
    return videos.select("video_id", "duration",
                         duration_seconds(F.col("duration")).alias("seconds"))


CHANNEL_SUMMARY_SQL = f"""
WITH v AS (
  SELECT channel_id, COUNT(*) AS n_videos, CAST(SUM(view_count) AS BIGINT) AS total_views,
         CAST(SUM(like_count) AS BIGINT) AS total_likes,
         AVG({DURATION_SECONDS_SQL.format(c='duration')}) AS avg_duration_seconds,
         MIN(published_date) AS first_published, MAX(published_date) AS last_published
  FROM videos GROUP BY channel_id),
cm AS (
  SELECT v.channel_id, COUNT(*) AS n_comments
  FROM video_comments m JOIN videos v ON m.video_id = v.video_id GROUP BY v.channel_id),
p AS (SELECT channel_id, COUNT(*) AS n_playlists FROM playlists GROUP BY channel_id)
SELECT c.channel_id, c.channel_name, COALESCE(v.n_videos, 0) AS n_videos, v.total_views,
       v.total_likes, COALESCE(cm.n_comments, 0) AS n_comments,
       COALESCE(p.n_playlists, 0) AS n_playlists, v.avg_duration_seconds,
       v.first_published, v.last_published
FROM channels c LEFT JOIN v ON c.channel_id = v.channel_id
LEFT JOIN cm ON c.channel_id = cm.channel_id
LEFT JOIN p ON c.channel_id = p.channel_id"""


def comments_per_video(comments: DataFrame) -> DataFrame:
    """Stored comments counted per video.

    Aggregating before any join collapses a very popular video's comments to
    one row map-side, so its skew never reaches a join.
    """
    return comments.groupBy("video_id").agg(F.count(F.lit(1)).alias("n_comments"))


def channel_summary(channels: DataFrame, videos: DataFrame, playlists: DataFrame,
                    comments: DataFrame) -> DataFrame:
    """One row per stored channel with its videos, views, likes, comments,
    playlists, mean length and publishing span."""
    per_channel = videos.groupBy("channel_id").agg(
        F.count(F.lit(1)).alias("n_videos"),
        F.sum("view_count").alias("total_views"),
        F.sum("like_count").alias("total_likes"),
        F.avg(duration_seconds(F.col("duration"))).alias("avg_duration_seconds"),
        F.min("published_date").alias("first_published"),
        F.max("published_date").alias("last_published"))
    comment_counts = (comments_per_video(comments)
                      .join(videos.select("video_id", "channel_id"), "video_id")
                      .groupBy("channel_id").agg(F.sum("n_comments").alias("n_comments")))
    playlist_counts = playlists.groupBy("channel_id").agg(
        F.count(F.lit(1)).alias("n_playlists"))
    out = (_names(channels)
           .join(per_channel, "channel_id", "left")
           .join(comment_counts, "channel_id", "left")
           .join(playlist_counts, "channel_id", "left"))
    return out.select(
        "channel_id", "channel_name",
        F.coalesce("n_videos", F.lit(0)).cast("bigint").alias("n_videos"),
        "total_views", "total_likes",
        F.coalesce("n_comments", F.lit(0)).cast("bigint").alias("n_comments"),
        F.coalesce("n_playlists", F.lit(0)).cast("bigint").alias("n_playlists"),
        "avg_duration_seconds", "first_published", "last_published")


REPORTED_VS_STORED_VIDEOS_SQL = """
SELECT c.channel_id, c.video_count AS reported, COALESCE(v.n, 0) AS stored,
       c.video_count - COALESCE(v.n, 0) AS missing
FROM channels c LEFT JOIN (SELECT channel_id, COUNT(*) AS n FROM videos GROUP BY channel_id) v
  ON c.channel_id = v.channel_id"""


def reported_vs_stored_videos(channels: DataFrame, videos: DataFrame) -> DataFrame:
    """Each channel's reported video count against the videos stored for it."""
    stored = videos.groupBy("channel_id").agg(F.count(F.lit(1)).alias("stored"))
    j = channels.select("channel_id", F.col("video_count").alias("reported")).join(
        stored, "channel_id", "left")
    s = F.coalesce("stored", F.lit(0)).cast("bigint")
    return j.select("channel_id", "reported", s.alias("stored"),
                    (F.col("reported") - s).alias("missing"))


REPORTED_VS_STORED_COMMENTS_SQL = """
SELECT v.video_id, v.comment_count AS reported, COALESCE(m.n, 0) AS stored,
       v.comment_count - COALESCE(m.n, 0) AS missing
FROM videos v LEFT JOIN (SELECT video_id, COUNT(*) AS n FROM video_comments GROUP BY video_id) m
  ON v.video_id = m.video_id"""


def reported_vs_stored_comments(videos: DataFrame, comments: DataFrame) -> DataFrame:
    """Each video's reported comment count against its stored top-level comments."""
    j = videos.select("video_id", F.col("comment_count").alias("reported")).join(
        comments_per_video(comments), "video_id", "left")
    s = F.coalesce("n_comments", F.lit(0)).cast("bigint")
    return j.select("video_id", "reported", s.alias("stored"),
                    (F.col("reported") - s).alias("missing"))


MONTHLY_PUBLISHING_SQL = """
SELECT channel_id, CAST(date_trunc('month', published_date) AS DATE) AS month,
       COUNT(*) AS n_videos, CAST(SUM(view_count) AS BIGINT) AS total_views
FROM videos WHERE published_date IS NOT NULL
GROUP BY channel_id, CAST(date_trunc('month', published_date) AS DATE)"""


def monthly_publishing(videos: DataFrame) -> DataFrame:
    """Videos published per channel per calendar month, with their views."""
    return (videos.where(F.col("published_date").isNotNull())
            .groupBy("channel_id", F.trunc("published_date", "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("n_videos"), F.sum("view_count").alias("total_views")))


TAG_FREQUENCY_SQL = """
WITH t AS (
  SELECT DISTINCT video_id, channel_id, unnest(string_split(tags, ',')) AS tag
  FROM videos WHERE tags IS NOT NULL)
SELECT tag, COUNT(DISTINCT video_id) AS n_videos, COUNT(DISTINCT channel_id) AS n_channels
FROM t WHERE tag <> '' GROUP BY tag"""


def video_tags(videos: DataFrame) -> DataFrame:
    """Distinct ``(video_id, channel_id, tag)``: the non-empty comma pieces of ``tags``."""
    return (videos.select("video_id", "channel_id",
                          F.explode(F.split(F.col("tags"), ",", -1)).alias("tag"))
            .where(F.col("tag") != "")
            .distinct())


def tag_frequency(videos: DataFrame) -> DataFrame:
    """Videos and channels per tag; tags compare exactly."""
    return video_tags(videos).groupBy("tag").agg(
        F.count(F.lit(1)).alias("n_videos"),
        F.countDistinct("channel_id").alias("n_channels"))


CAPTION_SHARE_SQL = """
SELECT channel_id, COUNT(*) AS n_videos,
       COUNT(*) FILTER (WHERE caption = 'true') AS n_captioned,
       (COUNT(*) FILTER (WHERE caption = 'true'))::DOUBLE / COUNT(*) AS share
FROM videos WHERE channel_id IS NOT NULL GROUP BY channel_id"""


def caption_share(videos: DataFrame) -> DataFrame:
    """Share of each channel's videos whose caption is exactly ``'true'``."""
    cap = (F.col("caption") == "true")
    return (videos.where(F.col("channel_id").isNotNull())
            .groupBy("channel_id")
            .agg(F.count(F.lit(1)).alias("n_videos"),
                 F.count(F.when(cap, 1)).alias("n_captioned"))
            .withColumn("share", F.col("n_captioned") / F.col("n_videos")))


DURATION_BANDS = [("<1m", 0, 60), ("1-5m", 60, 300), ("5-20m", 300, 1200),
                  ("20-60m", 1200, 3600)]

DURATION_BUCKETS_SQL = f"""
WITH s AS (SELECT view_count, {DURATION_SECONDS_SQL.format(c='duration')} AS sec FROM videos)
SELECT CASE WHEN sec IS NULL THEN 'unknown' WHEN sec < 60 THEN '<1m' WHEN sec < 300 THEN '1-5m'
            WHEN sec < 1200 THEN '5-20m' WHEN sec < 3600 THEN '20-60m' ELSE '>=1h' END AS band,
       COUNT(*) AS n_videos, CAST(SUM(view_count) AS BIGINT) AS total_views
FROM s GROUP BY 1"""


def duration_buckets(videos: DataFrame) -> DataFrame:
    """Videos and views per length band (``unknown`` for unreadable lengths)."""
    s = duration_seconds(F.col("duration"))
    band = F.when(s.isNull(), "unknown")
    for name, _lo, hi in DURATION_BANDS:
        band = band.when(s < hi, name)
    band = band.otherwise(">=1h")
    return (videos.select(band.alias("band"), "view_count").groupBy("band")
            .agg(F.count(F.lit(1)).alias("n_videos"), F.sum("view_count").alias("total_views")))


ENGAGEMENT_RATES_SQL = """
SELECT video_id, channel_id, like_count::DOUBLE / view_count AS like_rate,
       comment_count::DOUBLE / view_count AS comment_rate
FROM videos
WHERE view_count > 0 AND like_count IS NOT NULL AND comment_count IS NOT NULL"""


def engagement_rates(videos: DataFrame) -> DataFrame:
    """Likes and comments per view of each video with usable counters."""
    v = videos.where((F.col("view_count") > 0) & F.col("like_count").isNotNull()
                     & F.col("comment_count").isNotNull())
    views = F.col("view_count").cast("double")
    return v.select("video_id", "channel_id",
                    (F.col("like_count") / views).alias("like_rate"),
                    (F.col("comment_count") / views).alias("comment_rate"))


TOP_VIDEOS_PER_CHANNEL_SQL = """
SELECT channel_id, rank, video_id, view_count FROM (
  SELECT channel_id, video_id, view_count,
         CAST(ROW_NUMBER() OVER (PARTITION BY channel_id ORDER BY view_count DESC, video_id) AS INTEGER) AS rank
  FROM videos WHERE channel_id IS NOT NULL AND view_count IS NOT NULL)
WHERE rank <= 3"""


def top_videos_per_channel(videos: DataFrame, k: int = 3) -> DataFrame:
    """Each channel's ``k`` most viewed videos, ranked 1..k.

    ``row_number() <= k`` lets Spark insert a partial window group limit before
    the shuffle, so a channel owning a large share of the videos still sends
    only ``k`` rows per task.
    """
    w = Window.partitionBy("channel_id").orderBy(F.desc("view_count"), F.asc("video_id"))
    return (videos.select("channel_id", "video_id", "view_count")
            .where(F.col("channel_id").isNotNull() & F.col("view_count").isNotNull())
            .withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .select("channel_id", F.col("rank").cast("int").alias("rank"),
                    "video_id", "view_count"))


TOP_COMMENTERS_SQL = """
WITH av AS (SELECT author_name, video_id, COUNT(*) AS n FROM video_comments
            WHERE author_name IS NOT NULL GROUP BY author_name, video_id)
SELECT av.author_name, CAST(SUM(av.n) AS BIGINT) AS n_comments, COUNT(av.video_id) AS n_videos,
       COUNT(DISTINCT v.channel_id) AS n_channels
FROM av LEFT JOIN videos v ON av.video_id = v.video_id
GROUP BY av.author_name
ORDER BY n_comments DESC, author_name ASC
LIMIT 100"""


def top_commenters(comments: DataFrame, videos: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` authors with most stored comments, with videos and channels reached.

    Comments are first counted per (author, video), so the popular video is
    spread over its authors before the join to ``videos``.
    """
    per_video = (comments.where(F.col("author_name").isNotNull())
                 .groupBy("author_name", "video_id").agg(F.count(F.lit(1)).alias("n")))
    j = per_video.join(videos.select("video_id", "channel_id"), "video_id", "left")
    out = j.groupBy("author_name").agg(
        F.sum("n").alias("n_comments"),
        F.count("video_id").alias("n_videos"),
        F.countDistinct("channel_id").alias("n_channels"))
    return out.orderBy(F.desc("n_comments"), F.asc("author_name")).limit(k)


COMMENT_DAILY_ACTIVITY_SQL = """
SELECT published_date, COUNT(*) AS n_comments, COUNT(DISTINCT video_id) AS n_videos,
       COUNT(DISTINCT author_name) AS n_authors
FROM video_comments WHERE published_date IS NOT NULL GROUP BY published_date"""


def comment_daily_activity(comments: DataFrame) -> DataFrame:
    """Stored comments per publishing day, with the videos and authors they touch."""
    return (comments.where(F.col("published_date").isNotNull())
            .groupBy("published_date")
            .agg(F.count(F.lit(1)).alias("n_comments"),
                 F.countDistinct("video_id").alias("n_videos"),
                 F.countDistinct("author_name").alias("n_authors")))


COMMENT_KEYWORD_SEARCH_SQL = """
SELECT comment_id, video_id FROM video_comments
WHERE contains(lower(text), lower('café'))"""


def comment_keyword_search(comments: DataFrame, keyword: str = "café") -> DataFrame:
    """Comments whose text contains ``keyword``, ignoring case only."""
    return comments.where(F.lower(F.col("text")).contains(F.lower(F.lit(keyword)))).select(
        "comment_id", "video_id")


def channel_name_collisions(channels: DataFrame) -> DataFrame:
    """Channels whose names collide once case, accents and edge white space are ignored.

    The group is found with an aggregation and joined back (rather than a window
    over the name) so a name shared by very many channels is not one task.
    """
    named = (channels.where(F.col("channel_name").isNotNull())
             .select("channel_id", "channel_name",
                     strip_space(F.col("channel_name")).alias("_trim"))
             .withColumn("_k", folded(F.col("_trim"))))
    groups = (named.groupBy("_k").agg(F.min("_trim").alias("group_name"),
                                      F.count(F.lit(1)).alias("group_size"))
              .where(F.col("group_size") > 1))
    return named.join(groups, "_k").select("channel_id", "channel_name", "group_name",
                                           "group_size")


PLAYLIST_SUMMARY_SQL = """
SELECT channel_id, COUNT(*) AS n_playlists, CAST(SUM(video_count) AS BIGINT) AS total_items,
       MAX(published_date) AS latest_published
FROM playlists WHERE channel_id IS NOT NULL GROUP BY channel_id"""


def playlist_summary(playlists: DataFrame) -> DataFrame:
    """Playlists per channel with their listed items and latest date."""
    return (playlists.where(F.col("channel_id").isNotNull()).groupBy("channel_id")
            .agg(F.count(F.lit(1)).alias("n_playlists"),
                 F.sum("video_count").alias("total_items"),
                 F.max("published_date").alias("latest_published")))


STALE_PLAYLIST_CHANNEL_NAMES_SQL = """
SELECT p.playlist_id, p.channel_id, p.channel_name AS playlist_channel_name, c.channel_name
FROM playlists p JOIN channels c ON p.channel_id = c.channel_id
WHERE p.channel_name IS DISTINCT FROM c.channel_name"""


def stale_playlist_channel_names(playlists: DataFrame, channels: DataFrame) -> DataFrame:
    """Playlists whose copied channel name differs from the channel's stored name."""
    j = playlists.select("playlist_id", "channel_id",
                         F.col("channel_name").alias("playlist_channel_name")).join(
        _names(channels), "channel_id")
    return j.where(~F.col("playlist_channel_name").eqNullSafe(F.col("channel_name"))).select(
        "playlist_id", "channel_id", "playlist_channel_name", "channel_name")


# --- habits of commenters and channels ----------------------------------------

COMMENTER_RETENTION_SQL = """
WITH a AS (SELECT DISTINCT v.channel_id, c.author_name, date_trunc('month', c.published_date) AS month
           FROM video_comments c JOIN videos v ON c.video_id = v.video_id
           WHERE v.channel_id IS NOT NULL AND c.author_name IS NOT NULL AND c.published_date IS NOT NULL),
b AS (SELECT *, MIN(month) OVER (PARTITION BY channel_id, author_name) AS cohort FROM a),
s AS (SELECT channel_id, cohort, COUNT(DISTINCT author_name) AS cohort_size FROM b GROUP BY ALL)
SELECT channel_id, CAST(cohort AS DATE) AS cohort_month, CAST(date_diff('month', cohort, month) AS INTEGER) AS months_later,
       COUNT(*) AS n_authors, cohort_size, COUNT(*) / cohort_size AS retention
FROM b JOIN s USING (channel_id, cohort) GROUP BY channel_id, cohort, month, cohort_size"""


def commenter_retention(comments: DataFrame, videos: DataFrame) -> DataFrame:
    """How many of each channel's new commenters of a month comment there again, by months since.

    Comments are cut down to one row per channel, author and month before authors are
    assigned to the month of their first comment on the channel.
    """
    owners = videos.where(F.col("channel_id").isNotNull()).select("video_id", "channel_id")
    active = comments.where(F.col("author_name").isNotNull() & F.col("published_date").isNotNull()) \
        .select("video_id", "author_name", F.trunc("published_date", "month").alias("month")).distinct() \
        .join(owners, "video_id").select("channel_id", "author_name", "month").distinct()
    cohort = F.min("month").over(Window.partitionBy("channel_id", "author_name"))
    later = (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    counts = active.withColumn("cohort_month", cohort).withColumn("months_later", later.cast("int")) \
        .groupBy("channel_id", "cohort_month", "months_later").agg(F.count(F.lit(1)).alias("n_authors"))
    size = F.max(F.when(F.col("months_later") == 0, F.col("n_authors"))).over(Window.partitionBy("channel_id", "cohort_month"))
    return counts.withColumn("cohort_size", size).withColumn("retention", F.col("n_authors") / F.col("cohort_size"))


PUBLISHING_GAPS_SQL = """
WITH d AS (SELECT DISTINCT channel_id, published_date AS day FROM videos WHERE channel_id IS NOT NULL AND published_date IS NOT NULL),
g AS (SELECT *, CAST(LEAD(day) OVER (PARTITION BY channel_id ORDER BY day) - day AS INTEGER) AS gap FROM d)
SELECT channel_id, COUNT(*) AS publishing_days, AVG(gap) AS mean_gap_days, MAX(gap) AS longest_gap_days,
       arg_max(day, CAST(gap AS BIGINT) * 1000000 - date_diff('day', DATE '1970-01-01', day)) AS longest_gap_start
FROM g GROUP BY channel_id HAVING COUNT(*) > 1"""


def publishing_gaps(videos: DataFrame) -> DataFrame:
    """Publishing days of each channel, the mean gap between them and the longest, if there are two days or more.

    Days are made distinct first, so a channel's window holds one row per day at most.
    """
    days = videos.where(F.col("channel_id").isNotNull() & F.col("published_date").isNotNull()) \
        .select("channel_id", F.col("published_date").alias("day")).distinct()
    gap = F.datediff(F.lead("day").over(Window.partitionBy("channel_id").orderBy("day")), "day")
    longest = F.max(F.when(F.col("gap").isNotNull(), F.struct("gap", (-F.unix_date("day")).alias("early"), "day")))
    return days.withColumn("gap", gap).groupBy("channel_id") \
        .agg(F.count(F.lit(1)).alias("publishing_days"), F.avg("gap").alias("mean_gap_days"), longest.alias("_l")) \
        .where("publishing_days > 1") \
        .select("channel_id", "publishing_days", "mean_gap_days", F.col("_l.gap").alias("longest_gap_days"), F.col("_l.day").alias("longest_gap_start"))
