"""Harvest jobs: read landed pages from a folder, extract, audit and report.

Each job has the signature ``job(spark, data_dir, **params)``; ``data_dir``
holds ``harvest_pages.parquet`` and, where a job compares with stored rows,
the stored tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tubelake.operators import extract as X
from tubelake.operators import harvest_reports as H
from tubelake.operators import pages as P
from tubelake.operators import requests as R
from tubelake.plans.harvest import HarvestExtraction
from tubelake.session import new_run_dir
from tubelake.sources.tables import read_stored, read_table


def pages_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "harvest_pages")


UPLOADS = ["channels", "playlistItems"]


def extraction(spark: SparkSession, data_dir: str, resources: list[str] | None = None,
               limit: int = 100) -> HarvestExtraction:
    """Extraction over the folder's landed pages, deduplicated once into a run folder.

    Only pages of ``resources`` (all by default) are read.  The resource is part of
    a page's key, so leaving others out first changes no page that stays.
    """
    pages = pages_of(spark, data_dir)
    if resources is not None:
        pages = pages.where(F.col("resource").isin(resources))
    return HarvestExtraction(pages, limit=limit, work_dir=new_run_dir(spark, "extraction"))


def dedup_landed_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated pages, written as a table and read back from it."""
    out = new_run_dir(spark, "dedup_landed_pages") + "/pages"
    P.dedup_landed_pages(pages_of(spark, data_dir)).write.mode("error").parquet(out)
    return spark.read.parquet(out)


def landed_page_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.landed_page_items(P.landed_pages(pages_of(spark, data_dir), with_body=False))


def harvest_request_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.harvest_request_cost(P.landed_pages(pages_of(spark, data_dir), with_body=False))


def valid_page_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.valid_page_chains(extraction(spark, data_dir, P.PAGED_RESOURCES).landed)


def page_chain_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.page_chain_gaps(extraction(spark, data_dir, P.PAGED_RESOURCES).landed)


def extract_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    return extraction(spark, data_dir, ["channels"]).channels


def extract_upload_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return extraction(spark, data_dir, UPLOADS).upload_ids


def batch_video_ids(spark: SparkSession, data_dir: str, size: int = 50) -> DataFrame:
    return X.batch_video_ids(extraction(spark, data_dir, UPLOADS).upload_ids, size=size)


def extract_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    return extraction(spark, data_dir, [*UPLOADS, "videos"]).videos.drop("fetched_at")


def extract_comments(spark: SparkSession, data_dir: str, limit: int = 100) -> DataFrame:
    return extraction(spark, data_dir, [*UPLOADS, "commentThreads"], limit).comments


def extract_playlists(spark: SparkSession, data_dir: str) -> DataFrame:
    return extraction(spark, data_dir, ["playlists"]).playlists


def extract_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return extraction(spark, data_dir).rejects


def reject_reason_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.reject_reason_summary(extraction(spark, data_dir).rejects)


def requested_ids(spark: SparkSession, data_dir: str, request_id: int | None = None) -> DataFrame:
    """Parsed ids of one request (by default the request with the smallest id)."""
    req = read_table(spark, data_dir, "channel_requests")
    if request_id is None:
        chosen = req.agg(F.min("request_id").alias("request_id"))
        req = req.join(chosen, "request_id", "left_semi")
    else:
        req = req.where(F.col("request_id") == F.lit(request_id))
    return R.parse_channel_ids(req)


def channel_preview(spark: SparkSession, data_dir: str, request_id: int | None = None) -> DataFrame:
    return H.channel_preview(extraction(spark, data_dir, ["channels"]).channels,
                             requested_ids(spark, data_dir, request_id))


def channel_stat_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.channel_stat_changes(extraction(spark, data_dir, ["channels"]).channels)


def video_view_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.video_view_growth(extraction(spark, data_dir, [*UPLOADS, "videos"]).videos)


def unfetched_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    x = extraction(spark, data_dir, [*UPLOADS, "videos"])
    return H.unfetched_videos(x.upload_ids, x.videos)


def harvest_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    x = extraction(spark, data_dir, ["channels"])
    return H.harvest_coverage(x.pages, x.channel_items, x.channels)


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.check_primary_keys(extraction(spark, data_dir), read_stored(spark, data_dir))


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.check_foreign_keys(extraction(spark, data_dir), read_stored(spark, data_dir))


def _stored_once(spark: SparkSession, rows: DataFrame, name: str) -> DataFrame:
    """``rows`` written as a table of their own, and read from it."""
    path = f"{new_run_dir(spark, name)}/{name}"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def catalogue_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """All versions of channel and video texts, written as a table."""
    x = extraction(spark, data_dir, [*UPLOADS, "videos"])
    return _stored_once(spark, H.catalogue_history(x.channels, x.videos), "catalogue_history")


def plan_next_harvest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The requests left undone, written as a table that the next harvest reads."""
    x = extraction(spark, data_dir)
    plan = H.plan_next_harvest(x.landed, x.status, x.channel_items, x.upload_ids, x.videos)
    return _stored_once(spark, plan, "plan_next_harvest")
