"""Tables written between the steps of a job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tubelake.session import new_run_dir

CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Scratch:
    """Tables of one job that can go before the job ends."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark, self.name, self.made = spark, name, {}

    def staged(self, df: DataFrame) -> DataFrame:
        """As ``staged`` below, in a new folder of this job."""
        path = new_run_dir(self.spark, self.name)
        table = write_rows(self.spark, df, path)
        self.made[id(table)] = table, path
        return table

    def drop(self, *tables: DataFrame) -> None:
        """Remove the files of tables that this object wrote; nothing may read them afterwards."""
        for table in tables:
            _, path = self.made.pop(id(table))
            folder = self.spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(folder, True)


def write_rows(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new folder, drop the shuffle files of that step, and read it from there."""
    before = spark.conf.get(CLEANUP, "false")
    spark.conf.set(CLEANUP, "true")
    try:
        df.write.option("compression", "zstd").parquet(f"{path}/rows")
    finally:
        spark.conf.set(CLEANUP, before)
    return spark.read.schema(df.schema).parquet(f"{path}/rows")


def staged(spark: SparkSession, df: DataFrame, name: str, by: str | None = None) -> DataFrame:
    """Write ``df`` once to the shared folder of the session and read it from there.

    With ``by``, the rows are stored in buckets of that column, as many as the session has
    shuffle partitions.  Later joins on it then move the other side only.

    Later steps then start from stored rows, also after executors are lost.  The
    shuffle files of the step are dropped as soon as it ends, since nothing reads
    them again; the session's own setting comes back afterwards.
    """
    path = new_run_dir(spark, name)
    if not by:
        return write_rows(spark, df, path)
    before = spark.conf.get(CLEANUP, "false")
    spark.conf.set(CLEANUP, "true")
    try:
        buckets, table = int(spark.conf.get("spark.sql.shuffle.partitions")), path.rsplit("/", 1)[1].replace("-", "_")
        df.repartition(buckets, by).write.bucketBy(buckets, by).option("compression", "zstd") \
            .option("path", f"{path}/rows").format("parquet").saveAsTable(table)
        return spark.table(table)
    finally:
        spark.conf.set(CLEANUP, before)
