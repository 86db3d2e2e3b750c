"""Finding stored videos: a word index with ranked search, and tags that go together."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def words(text: Column) -> Column:
    """Runs of Unicode letters, marks and digits, lower-cased."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"([\p{L}\p{M}\p{Nd}]+)"), F.lit(1))


VIDEO_SEARCH_SQL = r"""
WITH v AS (SELECT video_id, title, regexp_extract_all(lower(concat_ws(' ', title, description, tags)), '[\p{L}\p{M}\p{Nd}]+') AS w FROM videos),
s AS (SELECT COUNT(*) AS n, AVG(len(w)) AS mean FROM v),
h AS (SELECT video_id, title, len(w) AS l, word, COUNT(*) AS f FROM (SELECT *, unnest(w) AS word FROM v)
      WHERE word IN ('café', 'live') GROUP BY ALL),
k AS (SELECT word, COUNT(*) AS n FROM h GROUP BY word),
r AS (SELECT video_id, title, SUM(ln(1 + (s.n - k.n + 0.5) / (k.n + 0.5)) * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * l / s.mean))) AS score
      FROM h JOIN k USING (word), s GROUP BY video_id, title)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY round(score, 9) DESC, video_id) AS INTEGER) AS rank, video_id, title, score
FROM r ORDER BY rank LIMIT 20"""


def word_index(videos: DataFrame) -> DataFrame:
    """``word``, ``video_id``, its count ``f`` there and the video's word count ``length``, sorted by word.

    Words come from title, description and tags.  Each video also has one row with a null
    word, which tells how many videos there are and how long they are.  Searches read only
    the parts of the files that can hold their words, and frequent words span several files.
    """
    own = videos.select("video_id", words(F.concat_ws(" ", "title", "description", "tags")).alias("w"))
    return own.select("video_id", F.size("w").cast("long").alias("length"), F.explode(F.concat("w", F.array(F.lit(None).cast("string")))).alias("word")) \
        .groupBy("word", "video_id", "length").agg(F.count("word").alias("f")) \
        .repartitionByRange("word", "video_id").sortWithinPartitions("word", "video_id")


def search_videos(index: DataFrame, videos: DataFrame, phrase: str, k: int = 20) -> DataFrame:
    """The ``k`` best videos for ``phrase``: ``rank``, ``video_id``, ``title`` and ``score`` (Okapi BM25).

    A word counts more the fewer videos hold it, and the more often it occurs in a short
    text.  Case, order and repeats in the phrase do not matter; ties go to the lower id.
    """
    asked = index.sparkSession.range(1).select(F.explode(words(F.lit(phrase))).alias("word")).distinct()
    asked = [r.word for r in asked.collect()]
    sizes = index.where("word is null").agg(F.count(F.lit(1)).alias("n"), F.avg("length").alias("mean")).first()
    hits = index.where(F.col("word").isin(asked)) if asked else index.where("false")
    known = {r.word: r["count"] for r in hits.groupBy("word").count().collect()}
    rare = F.lit(0.0)
    for word, n in known.items():
        rare = F.when(F.col("word") == word, F.log(F.lit(1 + (sizes.n - n + 0.5) / (n + 0.5)))).otherwise(rare)
    often = 2.2 * F.col("f") / (F.col("f") + 1.2 * (0.25 + 0.75 * F.col("length") / F.lit(sizes.mean or 1.0)))
    best = hits.groupBy("video_id").agg(F.sum(rare * often).alias("score")) \
        .orderBy(F.round("score", 9).desc(), "video_id").limit(k)
    rank = F.row_number().over(Window.orderBy(F.round("score", 9).desc(), "video_id"))  # of k rows
    return best.join(videos.select("video_id", "title"), "video_id").select(rank.alias("rank"), "video_id", "title", "score")


def tag_associations(videos: DataFrame, least: int = 2, one_in: int = 1000) -> DataFrame:
    """Sets of two or more tags that videos carry together: ``tags``, ``n_tags``, ``n_videos`` and ``lift``.

    A set needs ``least`` videos and one in ``one_in`` of all.  Its lift compares their
    number with what single tags would give by chance.  The sets grow from frequent
    patterns, never from all pairs.
    """
    total = videos.count()
    tagged = videos.select(F.array_distinct(F.filter(F.split("tags", ","), lambda x: x != "")).alias("items")).where(F.size("items") > 0)
    n_tagged = tagged.count()
    enough = max(least, -(-total // one_in))
    if n_tagged < enough:
        return videos.sparkSession.createDataFrame([], "tags string, n_tags int, n_videos bigint, lift double")
    found = FPGrowth(itemsCol="items", minSupport=(enough - 0.5) / n_tagged).fit(tagged).freqItemsets
    single = found.where(F.size("items") == 1).select(F.col("items")[0].alias("tag"), (F.col("freq") / total).alias("share"))
    sets = found.where(F.size("items") > 1).select(F.array_sort("items").alias("items"), "freq")
    return sets.select("items", "freq", F.explode("items").alias("tag")).join(single, "tag") \
        .groupBy("items", "freq").agg(F.product("share").alias("chance")) \
        .select(F.array_join("items", ",").alias("tags"), F.size("items").alias("n_tags"), F.col("freq").alias("n_videos"),
                (F.col("freq") / total / F.col("chance")).alias("lift"))
