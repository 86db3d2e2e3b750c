"""Results stay whole for long link chains, late rows and missing references."""

from pyspark.sql import functions as F

from tubelake.operators.graph import connected_components
from tubelake.operators.reports import top_commenters
from tubelake.schemas import HARVEST_PAGES
from tubelake.streaming.queries import failed_requests_windowed_stream


def test_a_path_of_many_nodes_is_one_component(spark):
    path = spark.range(300).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    apart = spark.createDataFrame([(1000, 1001), (1001, 1001), (None, 5)], "a long, b long")
    got = {r.node: r.component for r in connected_components(path.union(apart), "a", "b").collect()}
    assert got == {**{n: 0 for n in range(301)}, 1000: 1000, 1001: 1000}


def test_failed_requests_count_rows_however_late(spark, tmp_path):
    rows = [(1, "videos", "k", i, f"2026-{month}-01 00:00:00", "backendError", None)
            for i, month in enumerate(["12", "11", "10", "09"])]
    names = ["harvest_id", "resource", "request_key", "page_no", "fetched_at", "error", "body"]
    for number, row in enumerate(rows):  # the newest lands first
        df = spark.createDataFrame([row], "a long, b string, c string, d int, e string, f string, g string").toDF(*names)
        df.withColumn("fetched_at", F.to_timestamp("fetched_at")).select(*HARVEST_PAGES.fieldNames()) \
            .coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))
        stream = spark.readStream.schema(HARVEST_PAGES).option("maxFilesPerTrigger", 1).parquet(str(tmp_path / "in"))
        query = failed_requests_windowed_stream(stream).writeStream.format("memory").queryName(f"late{number}") \
            .outputMode("complete").option("checkpointLocation", str(tmp_path / "state")).trigger(availableNow=True).start()
        query.awaitTermination()
    total = spark.table(f"late{number}").agg(F.sum("landed_rows"), F.sum("failed_rows")).first()
    assert tuple(total) == (4, 4)


def test_comments_without_a_video_count_no_video(spark):
    comments = spark.createDataFrame([("c1", "v1", "Ann"), ("c2", None, "Ann"), ("c3", None, "Bo")],
                                     "comment_id string, video_id string, author_name string")
    videos = spark.createDataFrame([("v1", "ch1")], "video_id string, channel_id string")
    assert [tuple(r) for r in top_commenters(comments, videos).collect()] == [("Ann", 2, 1, 1), ("Bo", 1, 0, 0)]
