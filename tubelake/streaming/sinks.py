"""A changelog sink for streaming aggregations in update mode.

Each micro-batch's changed rows are written as partition ``epoch=<batch id>``
of a Parquet folder with dynamic partition overwrite, so a batch replayed
after a failure replaces its own partition instead of adding rows.  The
current result is the newest version of every key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from tubelake.plans.warehouse import path_exists


def changelog_writer(path: str):
    """A ``foreachBatch`` function appending each batch's rows to ``path``."""
    def write(batch: DataFrame, epoch_id: int) -> None:
        (batch.withColumn("epoch", F.lit(int(epoch_id)))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("epoch").parquet(path))
    return write


def latest(spark: SparkSession, path: str, keys: list[str], schema: StructType | None = None) -> DataFrame:
    """The newest row of every key in a changelog (a partial aggregation per key).

    With the ``schema`` of its rows, a changelog that no batch has written to is empty.
    """
    if schema is None:
        log = spark.read.parquet(path)
    else:
        full = StructType([*schema.fields, StructField("epoch", IntegerType())])
        log = spark.read.schema(full).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], full)
    cols = [c for c in log.columns if c not in keys and c != "epoch"]
    best = log.groupBy(*keys).agg(F.max(F.struct("epoch", *cols)).alias("_b"))
    return best.select(*keys, *[F.col(f"_b.{c}").alias(c) for c in cols])


def run_to_end(query_df: DataFrame, path: str, checkpoint: str, output_mode: str = "update"):
    """Run a streaming query over everything available, then stop it."""
    q = (query_df.writeStream.outputMode(output_mode).foreachBatch(changelog_writer(path))
         .option("checkpointLocation", checkpoint).start())
    try:
        q.processAllAvailable()
    finally:
        q.stop()
    return q
