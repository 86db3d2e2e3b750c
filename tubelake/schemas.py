"""Declared schemas of landed pages, API items and warehouse tables.

Nothing is inferred: pages, items and tables are always read with these
schemas.  API counters are declared as strings because the API sends them
quoted, and a quoted number read into a bigint field silently becomes null.
"""

from __future__ import annotations

from pyspark.sql import types as T

PAGE_KEY = ["harvest_id", "resource", "request_key", "page_no"]
CHAIN_KEY = ["harvest_id", "resource", "request_key"]

# Resources that are read by following nextPageToken chains.
PAGED_RESOURCES = ["playlistItems", "playlists", "commentThreads"]

HARVEST_PAGES = T.StructType([
    T.StructField("harvest_id", T.LongType()),
    T.StructField("resource", T.StringType()),
    T.StructField("request_key", T.StringType()),
    T.StructField("page_no", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("error", T.StringType()),
    T.StructField("body", T.StringType()),
])

CHANNEL_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("submitted_at", T.TimestampType()),
    T.StructField("id_text", T.StringType()),
])

# Envelope of response pages.  Items stay JSON text so that one malformed
# item cannot spoil the page, and so each resource parses its own shape.
PAGE_BODY_DDL = "array<struct<nextPageToken:string, items:string, endOfPage:int>>"

ITEM_DDL = {
    "channels": (
        "id string, snippet struct<title:string, description:string>, "
        "contentDetails struct<relatedPlaylists:struct<uploads:string>>, "
        "statistics struct<videoCount:string, viewCount:string, subscriberCount:string>"),
    "playlistItems": "snippet struct<resourceId:struct<videoId:string>>",
    "videos": (
        "id string, snippet struct<title:string, description:string, publishedAt:string, "
        "thumbnails:struct<default:struct<url:string>>, tags:array<string>>, "
        "statistics struct<viewCount:string, likeCount:string, favoriteCount:string, "
        "commentCount:string>, contentDetails struct<duration:string, caption:string>"),
    "commentThreads": (
        "id string, snippet struct<topLevelComment:struct<id:string, "
        "snippet:struct<authorDisplayName:string, textOriginal:string, publishedAt:string>>>"),
    "playlists": (
        "id string, snippet struct<title:string, channelId:string, channelTitle:string, "
        "publishedAt:string>, contentDetails struct<itemCount:string>"),
}

CHANNELS = T.StructType([
    T.StructField("channel_id", T.StringType()),
    T.StructField("channel_name", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("uploads_playlist_id", T.StringType()),
    T.StructField("video_count", T.LongType()),
    T.StructField("view_count", T.LongType()),
    T.StructField("subscriber_count", T.LongType()),
])

PLAYLISTS = T.StructType([
    T.StructField("playlist_id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("channel_id", T.StringType()),
    T.StructField("channel_name", T.StringType()),
    T.StructField("published_date", T.DateType()),
    T.StructField("video_count", T.LongType()),
])

VIDEOS = T.StructType([
    T.StructField("video_id", T.StringType()),
    T.StructField("channel_id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("published_date", T.DateType()),
    T.StructField("thumbnail_url", T.StringType()),
    T.StructField("tags", T.StringType()),
    T.StructField("view_count", T.LongType()),
    T.StructField("like_count", T.LongType()),
    T.StructField("favorite_count", T.LongType()),
    T.StructField("comment_count", T.LongType()),
    T.StructField("duration", T.StringType()),
    T.StructField("caption", T.StringType()),
])

COMMENTS = T.StructType([
    T.StructField("comment_id", T.StringType()),
    T.StructField("video_id", T.StringType()),
    T.StructField("author_name", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("published_date", T.DateType()),
])

# Warehouse tables: name -> (schema, primary key, (foreign key, parent table)).
WAREHOUSE_TABLES = {
    "channels": (CHANNELS, "channel_id", None),
    "playlists": (PLAYLISTS, "playlist_id", ("channel_id", "channels")),
    "videos": (VIDEOS, "video_id", ("channel_id", "channels")),
    "video_comments": (COMMENTS, "comment_id", ("video_id", "videos")),
}

# Load order: parents before children.
LOAD_ORDER = ["channels", "playlists", "videos", "video_comments"]

TABLE_SCHEMAS = {
    "harvest_pages": HARVEST_PAGES,
    "channel_requests": CHANNEL_REQUESTS,
    "channels": CHANNELS,
    "playlists": PLAYLISTS,
    "videos": VIDEOS,
    "video_comments": COMMENTS,
}

# Column limits of the original relational tables: 32-bit INT counters,
# VARCHAR(255) short text and TEXT (65,535 bytes) for long text.
INT_MIN = -2147483648
INT_MAX = 2147483647
VARCHAR_CHARS = 255
TEXT_BYTES = 65535
LONG_TEXT_COLUMNS = {"description", "tags", "text"}
