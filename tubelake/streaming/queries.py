"""Streaming versions of the page jobs.

Each function turns a stream of landed rows into a streaming DataFrame that
Spark maintains with its state store; :func:`tubelake.streaming.sinks.run_to_end`
writes the updates to a changelog whose newest rows are the current result.
All of them give, once every row is consumed, the same answer as the batch
job over the whole table.

Results about the items on pages need the kept copy of each page, and a better
copy can still land later.  So their stream keeps the current copies
(:func:`kept_pages_stream`), and the results are derived from those.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tubelake.functions.columns import utc_hour, utc_instant
from tubelake.operators import pages as P
from tubelake.operators.extract import video_items, videos_from_items
from tubelake.schemas import ITEM_DDL, PAGE_KEY


def with_good(stream: DataFrame) -> DataFrame:
    """Landed rows with ``good`` and the parsed envelope."""
    return P.parse_envelopes(stream)


def dedup_pages_stream(stream: DataFrame) -> DataFrame:
    """One row per page, kept exactly as :func:`pages.dedup_landed_pages` keeps it.

    The kept copy is the minimum of (not good, landing time, body, error), a
    running minimum, so a late good copy still replaces a failed one.
    """
    s = with_good(stream)
    return (s.groupBy(*PAGE_KEY)
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.min(F.struct((~F.col("good")).alias("bad"), "fetched_at", "body",
                                "error")).alias("_k")))


def dedup_pages_result(latest_rows: DataFrame) -> DataFrame:
    return latest_rows.select(*PAGE_KEY, F.col("_k.fetched_at").alias("fetched_at"),
                              F.col("_k.error").alias("error"), F.col("_k.body").alias("body"),
                              "copies", (~F.col("_k.bad")).alias("good"))


def failed_requests_windowed_stream(stream: DataFrame) -> DataFrame:
    """Landed and failed rows per resource in tumbling UTC hours of landing time.

    Harvests may arrive in any order, so no window is ever closed; the state is one
    row per hour and resource.
    """
    return (with_good(stream).groupBy(F.window("fetched_at", "1 hour").alias("w"), "resource")
            .agg(F.count(F.lit(1)).alias("landed_rows"),
                 F.count(F.when(~F.col("good"), 1)).alias("failed_rows"))
            .select(F.col("w.start").alias("window_start"), "resource", "landed_rows",
                    "failed_rows"))


def kept_pages_stream(stream: DataFrame, resource: str) -> DataFrame:
    """The kept copy of every page of one resource, as :func:`dedup_pages_stream` keeps it."""
    return dedup_pages_stream(stream.where(F.col("resource") == resource))


def kept_pages(latest_rows: DataFrame) -> DataFrame:
    """The current copies of :func:`kept_pages_stream` with their items, as :func:`pages.landed_pages` gives them."""
    return P.parse_envelopes(dedup_pages_result(latest_rows).drop("good"))


def comment_counts_hourly(pages: DataFrame) -> DataFrame:
    """Distinct comments per video and UTC hour of publishing, across harvests.

    A comment without an id or with an unreadable time does not count.
    """
    items = (pages.where((F.col("resource") == "commentThreads") & F.col("good"))
             .select(F.col("request_key").alias("video_id"), F.explode("items").alias("item"))
             .withColumn("j", F.from_json("item", ITEM_DDL["commentThreads"])))
    top = F.col("j.snippet.topLevelComment")
    ts = utc_instant(top.getField("snippet").getField("publishedAt"))
    c = (items.select("video_id", top.getField("id").alias("comment_id"),
                      utc_hour(ts).alias("hour_start"))
         .where(F.col("comment_id").isNotNull() & F.col("hour_start").isNotNull()))
    return c.distinct().groupBy("video_id", "hour_start").agg(F.count(F.lit(1)).alias("n_comments"))


def latest_video_stats(pages: DataFrame, upload_ids: DataFrame) -> DataFrame:
    """Per video: the newest listed row (highest harvest, latest landing, then
    lowest channel, page and position)."""
    c = videos_from_items(video_items(pages), upload_ids)
    newest = F.struct((-F.col("harvest_id")).alias("harvest"), (-F.unix_micros("fetched_at")).alias("landed"), "channel_id", "page_no", "pos")
    kept = ["channel_id", "harvest_id", "fetched_at", "view_count", "like_count", "comment_count"]
    pick = c.groupBy("video_id").agg(F.min_by(F.struct(*kept), newest).alias("_b"))
    return pick.select("video_id", "_b.*")
