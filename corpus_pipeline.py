"""From raw documents to training shards.

Each stage takes (spark, documents, root) and returns the documents that go on,
where ``root`` is the folder of the other tables.  ``run`` writes what a stage
returns as Parquet, under the cluster's shared checkpoint folder, and hands the
written table to the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feederlake.llm.benchmark_leaks import drop_leaked
from feederlake.llm.language import drop_unidentified
from feederlake.llm.mixing import mix_documents
from feederlake.llm.near_duplicates import drop_near_duplicates
from feederlake.llm.sharding import shard_documents
from feederlake.llm.tables import stored


def identify_language(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    """Documents whose language can be told."""
    return drop_unidentified(documents)


def remove_near_duplicates(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(documents)


def decontaminate(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    return drop_leaked(documents, spark.read.parquet(f"{root}/benchmark.parquet"))


def mix_sources(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    """Documents as often as the mix of sources by weight takes them."""
    return mix_documents(documents)


def shard(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    """Documents with their shard and their slot in it."""
    return shard_documents(documents, as_read=bool(documents.inputFiles()))


STAGES = [
    ("language", identify_language),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages, one after the other, over the documents under ``root``."""
    documents = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        documents = stored(stage(spark, documents, root), f"corpus-{name}")
    return documents
