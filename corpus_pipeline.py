"""Prepare a text corpus for training: filter, deduplicate, decontaminate, pack.

``STAGES`` lists the steps in order.  Each takes (spark, docs, sf_dir) and works on
all that the one before kept.  ``run`` writes every step's result to the shared
folder of the session and reads it again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tubelake.llm import decontaminate, near_duplicates, packing, suffixes, toxicity
from tubelake.llm.stage import staged


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose score does not make them toxic."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    network = toxicity.fit_toxicity(docs, labels.where(~toxicity.held_out()))
    return toxicity.score_toxicity(spark, docs, network).where(~toxicity.is_toxic()).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares 80 % of its shingles of five words."""
    groups = near_duplicates.near_duplicate_groups(spark, docs, size=5)
    gone = groups.where(~F.col("kept")).select("doc_id").distinct()
    return docs.join(gone, "doc_id", "left_anti").select(docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without passages of 150 bytes or more that an earlier document holds; emptied ones go."""
    cut = suffixes.remove_repeated_bytes(spark, docs, size=150)
    return cut.where("n_removed = 0 or length(trim(text)) > 0").withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of which less than a twentieth is benchmark text."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return decontaminate.find_contamination(spark, docs, benchmark).where(~decontaminate.is_contaminated()).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of each remaining document in training sequences."""
    return packing.pack_by_bytes(docs)


STAGES = [("toxicity", drop_toxic), ("near duplicates", drop_near_duplicates), ("repeated passages", drop_repeated_passages),
          ("benchmark decontamination", drop_contaminated), ("packing", pack_sequences)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(spark, stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
