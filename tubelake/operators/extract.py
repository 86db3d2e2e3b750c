"""Flatten landed pages into typed channel, playlist, video and comment rows.

Every extractor first validates all items of the pages it reads and tags each
item with a ``reason`` (null when the item is kept): ``missing_field`` for a
missing or null required field, ``bad_value`` for a counter or date that does
not parse.  The same tagged items feed :func:`extract_rejects`, so kept rows and
rejects can never disagree.

Items are parsed from their JSON text with the resource's declared schema;
JSON null and a missing key read alike and are both treated as missing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tubelake.functions.columns import date_before_t, digits_to_bigint
from tubelake.operators import pages as P
from tubelake.schemas import ITEM_DDL, PAGE_KEY

REJECT_COLUMNS = ["harvest_id", "resource", "request_key", "page_no", "pos", "item_id",
                  "reason"]


def _items(page_rows: DataFrame, resource: str) -> DataFrame:
    """Items of good pages with their 0-based place and parsed struct ``j``."""
    return (page_rows.where(F.col("good"))
            .select(*PAGE_KEY, "fetched_at", F.posexplode("items").alias("pos", "item"))
            .withColumn("pos", F.col("pos").cast("int"))
            .withColumn("j", F.from_json("item", ITEM_DDL[resource])))


def _reason(required: list[Column], parsed: list[tuple[Column, Column]]) -> Column:
    """``missing_field`` if a required value is null, else ``bad_value`` if a
    present value (first of each pair) failed to parse (second is null)."""
    missing = reduce(lambda a, b: a | b, [c.isNull() for c in required])
    bad = reduce(lambda a, b: a | b, [raw.isNotNull() & val.isNull() for raw, val in parsed])
    return F.when(missing, F.lit("missing_field")).when(bad, F.lit("bad_value"))


# --- channels -----------------------------------------------------------------

def channel_items(landed: DataFrame) -> DataFrame:
    """All items of good ``channels`` pages, typed and tagged with a reason."""
    it = _items(landed.where(F.col("resource") == "channels"), "channels")
    stats = F.col("j.statistics")
    raw = {"video_count": stats.getField("videoCount"),
           "view_count": stats.getField("viewCount"),
           "subscriber_count": stats.getField("subscriberCount")}
    typed = {k: digits_to_bigint(v) for k, v in raw.items()}
    required = [F.col("j.id"), F.col("j.snippet.title"), F.col("j.snippet.description"),
                F.col("j.contentDetails.relatedPlaylists.uploads"), *raw.values()]
    return it.select(
        *PAGE_KEY, "pos", "fetched_at",
        F.col("j.id").alias("channel_id"),
        F.col("j.snippet.title").alias("channel_name"),
        F.col("j.snippet.description").alias("description"),
        F.col("j.contentDetails.relatedPlaylists.uploads").alias("uploads_playlist_id"),
        *[typed[k].alias(k) for k in raw],
        _reason(required, [(raw[k], typed[k]) for k in raw]).alias("reason"))


CHANNEL_COLUMNS = ["channel_id", "channel_name", "description", "uploads_playlist_id",
                   "video_count", "view_count", "subscriber_count"]


def channels_from_items(items: DataFrame) -> DataFrame:
    return (items.where(F.col("reason").isNull())
            .select("harvest_id", "request_key", "page_no", "pos", *CHANNEL_COLUMNS))


def extract_channels(landed: DataFrame) -> DataFrame:
    """Typed channel rows of items that have every required field."""
    return channels_from_items(channel_items(landed))


# --- uploads lists --------------------------------------------------------------

def uploads_of_channels(channel_items: DataFrame) -> DataFrame:
    """Per harvest and channel id, the uploads playlist of its first channel item.

    Only the uploads id is needed here; other fields may be missing, as the
    harvester asks for the uploads list with its own channel request.
    """
    it = channel_items.where(F.col("channel_id").isNotNull()
                                     & F.col("uploads_playlist_id").isNotNull())
    return (it.groupBy("harvest_id", "channel_id")
            .agg(F.min(F.struct("page_no", "pos", "request_key", "uploads_playlist_id"))
                 .alias("_first"))
            .select("harvest_id", "channel_id",
                    F.col("_first.uploads_playlist_id").alias("uploads_playlist_id")))


def upload_items(landed: DataFrame, status: DataFrame) -> DataFrame:
    """Items of read uploads-list pages with their list position and the list's
    first item without a video id (``_bad``)."""
    rows = P.read_pages(landed, status, "playlistItems")
    it = (_items(rows, "playlistItems")
          .withColumn("video_id", F.col("j.snippet.resourceId.videoId")))
    chain = ["harvest_id", "request_key"]
    first_bad = (it.where(F.col("video_id").isNull()).groupBy(*chain)
                 .agg(F.min(F.struct("page_no", "pos")).alias("_bad")))
    counts = rows.where(F.col("good")).select(
        *chain, "page_no", F.coalesce(F.size("items"), F.lit(0)).alias("n"))
    offsets = P.page_offsets(counts, chain)
    tagged = (it.join(first_bad, chain, "left")
              .join(offsets, [*chain, "page_no"], "left")
              .withColumn("position", (F.col("offset") + F.col("pos")).cast("int")))
    return tagged.select(*PAGE_KEY, "pos", "fetched_at", "video_id", "position", "_bad")


def upload_ids_from_items(uploads: DataFrame, channel_items: DataFrame) -> DataFrame:
    kept = uploads.where(F.col("_bad").isNull()
                         | (F.struct("page_no", "pos") < F.col("_bad")))
    chan = uploads_of_channels(channel_items).withColumnRenamed("uploads_playlist_id",
                                                               "request_key")
    return (kept.join(chan, ["harvest_id", "request_key"])
            .select("harvest_id", "channel_id", "position", "video_id"))


def extract_upload_ids(landed: DataFrame, status: DataFrame) -> DataFrame:
    """Each harvested channel's uploaded video ids in list order.

    Repeated ids stay; the list ends before the first item without a video id.
    """
    return upload_ids_from_items(upload_items(landed, status), channel_items(landed))


def upload_list_rejects(uploads: DataFrame, channel_items: DataFrame) -> DataFrame:
    """The item that ends each channel's uploads list early."""
    ending = uploads.where(F.struct("page_no", "pos") == F.col("_bad"))
    lists = (uploads_of_channels(channel_items).select(
        "harvest_id", F.col("uploads_playlist_id").alias("request_key")).distinct())
    return (ending.join(lists, ["harvest_id", "request_key"], "left_semi")
            .select("harvest_id", "resource", "request_key", "page_no", "pos",
                    F.col("video_id").alias("item_id"), F.lit("missing_field").alias("reason")))


def batch_video_ids(upload_ids: DataFrame, size: int = 50) -> DataFrame:
    """Ordered, comma-joined request batches of at most ``size`` video ids."""
    return (upload_ids.withColumn("batch_no", F.floor(F.col("position") / size).cast("int"))
            .groupBy("harvest_id", "channel_id", "batch_no")
            .agg(F.sort_array(F.collect_list(F.struct("position", "video_id"))).alias("_b"))
            .select("harvest_id", "channel_id", "batch_no",
                    F.array_join(F.transform("_b", lambda x: x["video_id"]), ",").alias("ids"),
                    F.size("_b").cast("int").alias("n_ids")))


# --- videos -------------------------------------------------------------------

VIDEO_COLUMNS = ["video_id", "channel_id", "title", "description", "published_date",
                 "thumbnail_url", "tags", "view_count", "like_count", "favorite_count",
                 "comment_count", "duration", "caption"]


def video_items(landed: DataFrame) -> DataFrame:
    """All items of good ``videos`` pages (one page per batch), typed and tagged."""
    it = _items(landed.where(F.col("resource") == "videos"), "videos")
    stats = F.col("j.statistics")
    raw = {"view_count": stats.getField("viewCount"),
           "like_count": stats.getField("likeCount"),
           "favorite_count": stats.getField("favoriteCount"),
           "comment_count": stats.getField("commentCount")}
    typed = {k: F.coalesce(digits_to_bigint(v), F.when(v.isNull(), F.lit(0).cast("bigint")))
             for k, v in raw.items()}
    published = F.col("j.snippet.publishedAt")
    day = date_before_t(published)
    required = [F.col("j.id"), F.col("j.snippet.title"), F.col("j.snippet.description"),
                published, F.col("j.snippet.thumbnails.default.url"), stats,
                F.col("j.contentDetails.duration")]
    return it.select(
        *PAGE_KEY, "pos", "fetched_at",
        F.col("j.id").alias("video_id"),
        F.col("request_key").alias("channel_id"),
        F.col("j.snippet.title").alias("title"),
        F.col("j.snippet.description").alias("description"),
        day.alias("published_date"),
        F.col("j.snippet.thumbnails.default.url").alias("thumbnail_url"),
        F.concat_ws(",", F.col("j.snippet.tags")).alias("tags"),
        *[typed[k].alias(k) for k in raw],
        F.col("j.contentDetails.duration").alias("duration"),
        F.coalesce(F.col("j.contentDetails.caption"), F.lit("")).alias("caption"),
        _reason(required, [(published, day)] + [(raw[k], typed[k]) for k in raw]).alias("reason"))


def videos_from_items(items: DataFrame, upload_ids: DataFrame) -> DataFrame:
    listed = upload_ids.select("harvest_id", "channel_id", "video_id")
    return (items.where(F.col("reason").isNull())
            .join(listed, ["harvest_id", "channel_id", "video_id"], "left_semi")
            .select("harvest_id", "page_no", "pos", "fetched_at", *VIDEO_COLUMNS))


def extract_videos(landed: DataFrame, upload_ids: DataFrame) -> DataFrame:
    """Typed video rows of valid items whose (channel, video) is in the uploads list."""
    return videos_from_items(video_items(landed), upload_ids)


# --- comments -----------------------------------------------------------------

COMMENT_COLUMNS = ["comment_id", "video_id", "author_name", "text", "published_date"]


def comment_items(landed: DataFrame, limit: int = 100) -> DataFrame:
    """The first ``limit`` items of each good first comment page, typed and tagged.

    Only page 0 is read and the cap counts items before validation, as the
    harvester asked for one page of at most ``limit`` threads per video.
    """
    first = landed.where((F.col("resource") == "commentThreads") & (F.col("page_no") == 0))
    it = _items(first, "commentThreads").where(F.col("pos") < limit)
    top = F.col("j.snippet.topLevelComment")
    published = top.getField("snippet").getField("publishedAt")
    day = date_before_t(published)
    required = [top.getField("id"), top.getField("snippet").getField("authorDisplayName"),
                top.getField("snippet").getField("textOriginal"), published]
    return it.select(
        *PAGE_KEY, "pos", "fetched_at",
        F.col("j.id").alias("thread_id"),
        top.getField("id").alias("comment_id"),
        F.col("request_key").alias("video_id"),
        top.getField("snippet").getField("authorDisplayName").alias("author_name"),
        top.getField("snippet").getField("textOriginal").alias("text"),
        day.alias("published_date"),
        _reason(required, [(published, day)]).alias("reason"))


def comments_from_items(items: DataFrame, upload_ids: DataFrame) -> DataFrame:
    listed = upload_ids.select("harvest_id", "video_id")
    return (items.where(F.col("reason").isNull())
            .join(listed, ["harvest_id", "video_id"], "left_semi")
            .select("harvest_id", "pos", *COMMENT_COLUMNS))


def extract_comments(landed: DataFrame, upload_ids: DataFrame, limit: int = 100) -> DataFrame:
    """Top-level comments of listed videos' first comment page, at most ``limit`` each."""
    return comments_from_items(comment_items(landed, limit), upload_ids)


# --- playlists ----------------------------------------------------------------

PLAYLIST_COLUMNS = ["playlist_id", "title", "channel_id", "channel_name", "published_date",
                    "video_count"]


def playlist_items(landed: DataFrame, status: DataFrame) -> DataFrame:
    """Items of every read page of each channel's playlist listing, typed and tagged."""
    it = _items(P.read_pages(landed, status, "playlists"), "playlists")
    published = F.col("j.snippet.publishedAt")
    day = date_before_t(published)
    raw_count = F.col("j.contentDetails.itemCount")
    count = digits_to_bigint(raw_count)
    required = [F.col("j.id"), F.col("j.snippet.title"), F.col("j.snippet.channelId"),
                F.col("j.snippet.channelTitle"), published, raw_count]
    return it.select(
        *PAGE_KEY, "pos", "fetched_at",
        F.col("j.id").alias("playlist_id"),
        F.col("j.snippet.title").alias("title"),
        F.col("j.snippet.channelId").alias("channel_id"),
        F.col("j.snippet.channelTitle").alias("channel_name"),
        day.alias("published_date"),
        count.alias("video_count"),
        _reason(required, [(published, day), (raw_count, count)]).alias("reason"))


def playlists_from_items(items: DataFrame) -> DataFrame:
    return (items.where(F.col("reason").isNull())
            .select("harvest_id", "request_key", "page_no", "pos", *PLAYLIST_COLUMNS))


def extract_playlists(landed: DataFrame, status: DataFrame) -> DataFrame:
    """Typed playlist rows; a bad item is skipped and the rest of the page stays."""
    return playlists_from_items(playlist_items(landed, status))


# --- rejects ------------------------------------------------------------------

def _item_rejects(items: DataFrame, id_col: str) -> DataFrame:
    return items.where(F.col("reason").isNotNull()).select(
        "harvest_id", "resource", "request_key", "page_no", "pos",
        F.col(id_col).alias("item_id"), "reason")


def _failed(rows: DataFrame) -> DataFrame:
    return rows.select("harvest_id", "resource", "request_key", "page_no",
                       F.lit(None).cast("int").alias("pos"),
                       F.lit(None).cast("string").alias("item_id"),
                       F.lit("request_failed").alias("reason"))


def rejects_from_items(landed: DataFrame, status: DataFrame, items: dict) -> DataFrame:
    """Failed requests and tagged items into one reject table (see :func:`extract_rejects`).

    ``items`` maps ``channels``, ``playlistItems``, ``videos``, ``commentThreads``
    and ``playlists`` to their tagged items.
    """
    res = F.col("resource")
    direct = landed.where(~F.col("good") & (res.isin("channels", "videos")
                                            | ((res == "commentThreads")
                                               & (F.col("page_no") == 0))))
    chain_fail = P.failed_chain_pages(status.where(res.isin("playlistItems", "playlists")))
    lists = (uploads_of_channels(items["channels"]).select(
        "harvest_id", F.col("uploads_playlist_id").alias("request_key"))
        .withColumn("resource", F.lit("playlistItems")).distinct())
    pl_fail = chain_fail.where(res == "playlists")
    up_fail = chain_fail.where(res == "playlistItems").join(
        lists, ["harvest_id", "resource", "request_key"], "left_semi")
    parts = [
        _failed(direct),
        _failed(pl_fail),
        _failed(up_fail),
        _item_rejects(items["channels"], "channel_id"),
        upload_list_rejects(items["playlistItems"], items["channels"]),
        _item_rejects(items["videos"], "video_id"),
        _item_rejects(items["commentThreads"], "thread_id"),
        _item_rejects(items["playlists"], "playlist_id"),
    ]
    return reduce(DataFrame.unionByName, [p.select(*REJECT_COLUMNS) for p in parts])


class TaggedItems(dict):
    """Every resource's typed items tagged with a reason, by resource name.

    Built on first use, so a job reading one resource never touches the others
    (or the chain status, which only uploads lists and playlists need).
    """

    def __init__(self, landed: DataFrame, status, limit: int = 100):
        super().__init__()
        self._landed, self._status, self._limit = landed, status, limit

    def _status_df(self) -> DataFrame:
        return self._status() if callable(self._status) else self._status

    def __missing__(self, resource: str) -> DataFrame:
        build = {
            "channels": lambda: channel_items(self._landed),
            "playlistItems": lambda: upload_items(self._landed, self._status_df()),
            "videos": lambda: video_items(self._landed),
            "commentThreads": lambda: comment_items(self._landed, self._limit),
            "playlists": lambda: playlist_items(self._landed, self._status_df()),
        }[resource]
        self[resource] = build()
        return self[resource]


def tagged_items(landed: DataFrame, status, limit: int = 100) -> TaggedItems:
    """Tagged items of every resource; ``status`` may be a DataFrame or a function giving one."""
    return TaggedItems(landed, status, limit)


def extract_rejects(landed: DataFrame, status: DataFrame, limit: int = 100) -> DataFrame:
    """Every failed request and every dropped item, with a reason.

    Failed requests are the pages a harvester asked for: every channels and
    videos page, each first comment page, and in a paged list the failed page
    that ended it.  Uploads lists report only the item that ended the list, and
    only lists a channel item pointed to.
    """
    return rejects_from_items(landed, status, tagged_items(landed, status, limit))


def reject_reason_summary(rejects: DataFrame) -> DataFrame:
    """Rejects per harvest, resource and reason, with the request keys they touch."""
    return (rejects.groupBy("harvest_id", "resource", "reason")
            .agg(F.count(F.lit(1)).alias("n_rejects"),
                 F.countDistinct("request_key").alias("n_request_keys")))
