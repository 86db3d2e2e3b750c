"""Models over stored videos: channel engagement segments and a view predictor.

Both use Spark ML, which trains on partitioned data with a handful of passes
and never gathers rows on one machine.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tubelake.functions.columns import duration_seconds

PROFILE_FEATURES = ["log_views", "like_rate", "comment_rate", "log_duration"]


def channel_engagement_profile(channels: DataFrame, videos: DataFrame) -> DataFrame:
    """Per stored channel with videos: size, like and comment rates and typical length."""
    v = videos.select("channel_id", "view_count", "like_count", "comment_count",
                      duration_seconds(F.col("duration")).alias("_s"))
    agg = v.groupBy("channel_id").agg(
        F.count(F.lit(1)).alias("n_videos"),
        F.sum("view_count").alias("total_views"),
        F.sum("like_count").alias("_likes"),
        F.sum("comment_count").alias("_comments"),
        F.avg("_s").alias("avg_duration_seconds"))
    views = F.greatest(F.coalesce(F.col("total_views"), F.lit(0)), F.lit(1)).cast("double")
    return (channels.select("channel_id").join(agg, "channel_id")
            .select("channel_id", "n_videos", "total_views",
                    (F.coalesce(F.col("_likes"), F.lit(0)) / views).alias("like_rate"),
                    (F.coalesce(F.col("_comments"), F.lit(0)) / views).alias("comment_rate"),
                    "avg_duration_seconds")
            .withColumn("log_views", F.log1p(F.coalesce(F.col("total_views"), F.lit(0))))
            .withColumn("log_duration", F.log1p(F.coalesce(F.col("avg_duration_seconds"),
                                                           F.lit(0.0)))))


def channel_engagement_clusters(channels: DataFrame, videos: DataFrame, k: int = 4,
                                seed: int = 7) -> DataFrame:
    """Segment channels by engagement with k-means on standardised features.

    Output: one row per stored channel with videos, its ``cluster`` (0..k-1),
    the profile it was clustered on and its distance to the cluster centre.
    """
    profile = channel_engagement_profile(channels, videos)
    n = profile.count()
    k = max(1, min(k, n))
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=PROFILE_FEATURES, outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
        KMeans(k=k, seed=seed, featuresCol="_features", predictionCol="cluster")])
    model = pipe.fit(profile)
    centres = model.stages[-1].clusterCenters()
    out = model.transform(profile)
    spark = channels.sparkSession
    centre_df = spark.createDataFrame(
        [(i, [float(x) for x in c]) for i, c in enumerate(centres)], "cluster int, _c array<double>")
    dist = F.sqrt(F.aggregate(
        F.zip_with(vector_to_array(F.col("_features")), F.col("_c"), lambda a, b: (a - b) * (a - b)),
        F.lit(0.0), lambda acc, x: acc + x))
    return (out.withColumn("cluster", F.col("cluster").cast("int"))
            .join(F.broadcast(centre_df), "cluster")
            .select("channel_id", "cluster", "n_videos", "total_views", "like_rate",
                    "comment_rate", "avg_duration_seconds", dist.alias("distance")))


VIEW_FEATURES = ["log_duration", "n_tags", "captioned", "age_days", "log_subscribers"]


def view_features(videos: DataFrame, channels: DataFrame) -> DataFrame:
    """Features for predicting views: length, tag count, caption, age and channel size.

    Age counts days before the newest publishing date in the table, so the
    features do not depend on when the job runs.
    """
    newest = videos.agg(F.max("published_date")).first()[0]
    tags = F.when(F.col("tags").isNull() | (F.col("tags") == ""), F.lit(0)).otherwise(
        F.size(F.filter(F.split("tags", ",", -1), lambda t: t != "")))
    return (videos.where(F.col("view_count").isNotNull())
            .join(channels.select("channel_id", "subscriber_count"), "channel_id", "left")
            .withColumn("_newest", F.lit(newest).cast("date"))
            .select("video_id", "channel_id", "view_count",
                    F.log1p(F.coalesce(duration_seconds(F.col("duration")), F.lit(0)))
                    .alias("log_duration"),
                    tags.cast("double").alias("n_tags"),
                    (F.coalesce(F.col("caption"), F.lit("")) == "true").cast("double").alias("captioned"),
                    F.coalesce(F.datediff("_newest", "published_date"), F.lit(0))
                    .cast("double").alias("age_days"),
                    F.log1p(F.coalesce(F.col("subscriber_count"), F.lit(0)))
                    .alias("log_subscribers"),
                    F.log1p(F.col("view_count")).alias("label")))


def holdout(df: DataFrame, percent: int = 20) -> DataFrame:
    """Deterministic split by a hash of the video id: ``test`` or ``train``."""
    bucket = F.pmod(F.xxhash64("video_id"), F.lit(100))
    return df.withColumn("split", F.when(bucket < percent, "test").otherwise("train"))


def predict_video_views(videos: DataFrame, channels: DataFrame) -> DataFrame:
    """Train a regularised linear model of log views and predict held-out videos.

    Output: every video with known views, its split, actual and predicted
    views.  Accuracy should be judged on the ``test`` rows only.
    """
    data = holdout(view_features(videos, channels))
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=VIEW_FEATURES, outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
        LinearRegression(featuresCol="_features", labelCol="label", regParam=0.01,
                         elasticNetParam=0.0, predictionCol="_pred")])
    model = pipe.fit(data.where(F.col("split") == "train"))
    return (model.transform(data)
            .select("video_id", "channel_id", "split", "view_count",
                    F.greatest(F.expm1("_pred"), F.lit(0.0)).alias("predicted_views"),
                    "label", F.col("_pred").alias("predicted_label")))
