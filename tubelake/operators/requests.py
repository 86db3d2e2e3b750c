"""User requests of channel ids: parsing and checks against stored channels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tubelake.functions.columns import strip_space


def parse_channel_ids(requests: DataFrame) -> DataFrame:
    """One row per comma-separated piece of each request's ``id_text``.

    Pieces keep their order, repeats and inner text; only leading and trailing
    Unicode white space is removed, and empty pieces stay as ``''``.  A null or
    empty text yields no rows.
    """
    return (requests.where(F.col("id_text").isNotNull() & (F.col("id_text") != ""))
            .select("request_id",
                    F.posexplode(F.split(F.col("id_text"), ",", -1)).alias("position", "piece"))
            .select("request_id", F.col("position").cast("int").alias("position"),
                    strip_space(F.col("piece")).alias("channel_id")))


def channels_exist(requested: DataFrame, channels: DataFrame) -> DataFrame:
    """Whether each requested id is a stored channel id (exact comparison)."""
    stored = channels.select("channel_id").distinct().withColumn("stored", F.lit(True))
    return (requested.join(stored, "channel_id", "left")
            .select("request_id", "position", "channel_id",
                    F.coalesce("stored", F.lit(False)).alias("stored")))


def new_channel_ids(requested: DataFrame, channels: DataFrame) -> DataFrame:
    """Requested non-empty ids not stored yet, once per request, at their first place."""
    return (requested.where(F.col("channel_id") != "")
            .join(channels.select("channel_id"), "channel_id", "left_anti")
            .groupBy("request_id", "channel_id")
            .agg(F.min("position").alias("first_position")))


# Unicode white space in SQL regular expressions (RE2 syntax).
_SPACE_CLASS = r"[\t\n\x0b\x0c\r\x1c-\x1f\x{85}\p{Z}]"

PARSE_CHANNEL_IDS_SQL = f"""
SELECT request_id, CAST(t.i - 1 AS INTEGER) AS position,
       regexp_replace(regexp_replace(parts[t.i], '^{_SPACE_CLASS}+', ''), '{_SPACE_CLASS}+$', '') AS channel_id
FROM (SELECT request_id, string_split(id_text, ',') AS parts FROM channel_requests
      WHERE id_text IS NOT NULL AND id_text <> '') r,
     generate_series(1, len(r.parts)) AS t(i)"""

CHANNELS_EXIST_SQL = f"""
WITH p AS ({PARSE_CHANNEL_IDS_SQL})
SELECT p.request_id, p.position, p.channel_id,
       p.channel_id IN (SELECT channel_id FROM channels WHERE channel_id IS NOT NULL) AS stored
FROM p"""

NEW_CHANNEL_IDS_SQL = f"""
WITH p AS ({PARSE_CHANNEL_IDS_SQL})
SELECT request_id, channel_id, MIN(position) AS first_position FROM p
WHERE channel_id <> '' AND channel_id NOT IN (SELECT channel_id FROM channels WHERE channel_id IS NOT NULL)
GROUP BY request_id, channel_id"""
