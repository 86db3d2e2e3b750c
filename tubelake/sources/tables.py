"""Readers for the landed and stored tables, always with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tubelake import schemas


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<data_dir>/<name>.parquet``.

    The declared schema is applied so that a reader never infers types, and
    column pruning and filters still reach the Parquet scan.
    """
    schema = schemas.TABLE_SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(data_dir, name))


def read_pages(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Scan landed API response pages.

    ``fmt`` is ``parquet`` for landed page tables or ``json`` for JSON Lines
    files with one page per line; both use the declared page schema.
    """
    reader = spark.read.schema(schemas.HARVEST_PAGES)
    if fmt == "json":
        return reader.option("mode", "PERMISSIVE").json(path)
    return reader.parquet(path)


def read_stored(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The four stored warehouse tables found in ``data_dir``."""
    return {name: read_table(spark, data_dir, name) for name in schemas.LOAD_ORDER}
