"""One harvest's extraction, sharing a single deduplication and item parse."""

from __future__ import annotations

from functools import cached_property, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tubelake.operators import extract as X
from tubelake.operators import pages as P
from tubelake.schemas import PAGE_KEY

_ITEM_KEYS = [*PAGE_KEY, "pos", "fetched_at"]


def pack_items(items: dict[str, DataFrame]) -> DataFrame:
    """All resources' tagged items in one table: shared keys plus one struct per resource."""
    parts = []
    for resource, df in items.items():
        payload = [c for c in df.columns if c not in _ITEM_KEYS]
        parts.append(df.select(*_ITEM_KEYS, F.struct(*payload).alias(f"_{resource}")))
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def unpack_items(packed: DataFrame, resources: list[str]) -> dict[str, DataFrame]:
    return {r: packed.where(F.col("resource") == r).select(*_ITEM_KEYS, f"_{r}.*")
            for r in resources}


class HarvestExtraction:
    """Lazily built extraction results over one set of landed pages.

    ``pages`` are raw landed rows.  Every result derives from one deduplicated
    ``landed`` plan, one chain status and one validated item set per resource,
    so kept rows and rejects always agree.  :meth:`staged` writes those once
    and continues from the written copy, which also cuts the lineage.
    """

    RESOURCES = ["channels", "playlistItems", "videos", "commentThreads", "playlists"]

    def __init__(self, pages: DataFrame, limit: int = 100, work_dir: str | None = None,
                 **preset: DataFrame):
        self.pages = pages
        self.limit = limit
        self.work_dir = work_dir
        self.__dict__.update(preset)

    def _written(self, df: DataFrame, name: str, partition: str | None = None) -> DataFrame:
        """``df`` written once below ``work_dir`` and read back, when a folder is given.

        Every use of the deduplicated pages pushes different filters into it,
        so without this each use would scan and shuffle the landed pages again.
        """
        if self.work_dir is None:
            return df
        path = f"{self.work_dir}/{name}"
        w = df.write.mode("overwrite")
        if partition:
            w = w.partitionBy(partition)
        w.parquet(path)
        return self.pages.sparkSession.read.schema(df.schema).parquet(path)  # also when no page is left

    @cached_property
    def landed(self) -> DataFrame:
        return self._written(P.landed_pages(self.pages, with_body=False), "landed", "resource")

    @cached_property
    def status(self) -> DataFrame:
        return self._written(P.chain_status(self.landed), "status")

    @cached_property
    def items(self) -> dict[str, DataFrame]:
        return X.tagged_items(self.landed, lambda: self.status, self.limit)

    @cached_property
    def channel_items(self) -> DataFrame:
        return self.items["channels"]

    @cached_property
    def channels(self) -> DataFrame:
        return X.channels_from_items(self.items["channels"])

    @cached_property
    def upload_ids(self) -> DataFrame:
        return X.upload_ids_from_items(self.items["playlistItems"], self.items["channels"])

    @cached_property
    def videos(self) -> DataFrame:
        return X.videos_from_items(self.items["videos"], self.upload_ids)

    @cached_property
    def comments(self) -> DataFrame:
        return X.comments_from_items(self.items["commentThreads"], self.upload_ids)

    @cached_property
    def playlists(self) -> DataFrame:
        return X.playlists_from_items(self.items["playlists"])

    @cached_property
    def rejects(self) -> DataFrame:
        return X.rejects_from_items(self.landed, self.status, self.items)

    def staged(self, path: str) -> "HarvestExtraction":
        """Write pages, chain status, tagged items and upload lists below ``path``
        and return an extraction that reads them back."""
        spark = self.pages.sparkSession
        self.landed.write.mode("overwrite").partitionBy("resource").parquet(f"{path}/landed")
        landed = spark.read.parquet(f"{path}/landed")
        P.chain_status(landed).write.mode("overwrite").parquet(f"{path}/status")
        status = spark.read.parquet(f"{path}/status")
        tagged = X.tagged_items(landed, status, self.limit)
        (pack_items({r: tagged[r] for r in self.RESOURCES})
         .write.mode("overwrite").partitionBy("resource").parquet(f"{path}/items"))
        items = unpack_items(spark.read.parquet(f"{path}/items"), self.RESOURCES)
        X.upload_ids_from_items(items["playlistItems"], items["channels"]).write.mode(
            "overwrite").parquet(f"{path}/upload_ids")
        return HarvestExtraction.from_staged(self.pages, path, self.limit)

    @classmethod
    def from_staged(cls, pages: DataFrame, path: str, limit: int = 100) -> "HarvestExtraction":
        """The extraction written by :meth:`staged` at ``path``."""
        spark = pages.sparkSession
        return cls(pages, limit, landed=spark.read.parquet(f"{path}/landed"),
                   status=spark.read.parquet(f"{path}/status"),
                   items=unpack_items(spark.read.parquet(f"{path}/items"), cls.RESOURCES),
                   upload_ids=spark.read.parquet(f"{path}/upload_ids"))
