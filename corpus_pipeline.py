"""Prepare the documents of a corpus folder for language-model training.

Each stage takes (spark, docs, corpus folder) and returns the documents it
keeps; its result is written and read again before the next stage starts, so a
lost executor never sets the pipeline back by more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from presswork.llm import decontamination, language, mixing, near_duplicates, sharding
from presswork.llm.storage import stored


def identify_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop the documents whose language cannot be told."""
    return language.keep_identified(docs, language.fit(docs.where(language.fold("doc_id", 4) != 2)))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.one_of_each_group(docs)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop the documents that hold passages of the folder's benchmark."""
    return decontamination.without_copies(docs, spark.read.parquet(f"{root}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat or leave out documents until every source has its target size."""
    return mixing.mixed(docs)


def assign_shards(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Add each document's training shard."""
    return sharding.with_shard(docs)


STAGES = [
    ("identify_languages", identify_languages),
    ("drop_near_duplicates", drop_near_duplicates),
    ("drop_benchmark_copies", drop_benchmark_copies),
    ("mix_sources", mix_sources),
    ("assign_shards", assign_shards),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents of the corpus folder ``root``."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name)
    return docs
