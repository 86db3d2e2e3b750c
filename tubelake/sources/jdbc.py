"""Copy warehouse tables to and from a relational database through Spark's JDBC source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tubelake import schemas


def write_jdbc(tables: dict[str, DataFrame], url: str, properties: dict[str, str],
               batch_size: int = 1000) -> None:
    """Append the four tables to the database, parents first, in batches."""
    for name in schemas.LOAD_ORDER:
        (tables[name].write.option("batchsize", str(batch_size))
         .jdbc(url, name, mode="append", properties=properties))


def read_jdbc(spark: SparkSession, url: str, properties: dict[str, str],
              partitions: int = 8) -> dict[str, DataFrame]:
    """Read the four tables back, each split into ``partitions`` parallel scans on a
    hash of its key so no single connection reads a whole table.

    The predicates use MySQL's ``CRC32``; other databases need their own hash.
    """
    out = {}
    for name in schemas.LOAD_ORDER:
        key = schemas.WAREHOUSE_TABLES[name][1]
        predicates = [f"MOD(ABS(CRC32({key})), {partitions}) = {i}" for i in range(partitions)]
        out[name] = spark.read.jdbc(url, name, predicates=predicates, properties=properties)
    return out
