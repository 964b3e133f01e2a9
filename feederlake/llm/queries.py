"""Corpus queries: each applies one operator to whole tables under a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from .benchmark_leaks import benchmark_leaks
from .byte_pairs import token_digests
from .conversation_trie import conversation_nodes
from .language import predict_language
from .mixing import mix_plan
from .near_duplicates import near_duplicate_classes
from .pivot_search import nearest_vectors
from .quality import score_quality
from .repeated_lines import drop_repeated_lines
from .resampling import draw_like_target
from .sharding import shard_plan
from .toxicity import score_toxicity


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def vector_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The five vectors of largest inner product for every fiftieth vector."""
    return nearest_vectors(_table(spark, root, "embeddings"))


def duplicate_classes(spark: SparkSession, root: str) -> DataFrame:
    """The class of near duplicates that each document belongs to."""
    return near_duplicate_classes(_table(spark, root, "documents"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """A quality score for every document, from its text and its source."""
    return score_quality(_table(spark, root, "documents"), _table(spark, root, "labels"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix of sources by weight takes."""
    return mix_plan(_table(spark, root, "documents"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Each document's place in a uniform shuffle into eight shards of equal row counts."""
    return shard_plan(_table(spark, root, "documents"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """A toxicity score for every document."""
    return score_toxicity(_table(spark, root, "documents"), _table(spark, root, "labels"))


def leaked_items(spark: SparkSession, root: str) -> DataFrame:
    """The benchmark items that documents hold."""
    return benchmark_leaks(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document."""
    return predict_language(_table(spark, root, "documents"))


def texts_without_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document's text without the passages of lines that occurred before."""
    return drop_repeated_lines(_table(spark, root, "documents"))


def documents_like_benchmark(spark: SparkSession, root: str) -> DataFrame:
    """Every document's importance for the benchmark's kind of text, and its rank if it was drawn."""
    return draw_like_target(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def document_tokens(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of every document, with digests of its token ids and of the text decoded from them.

    ``tokenizer_dir`` holds the vocabulary file; by default the environment variable TOKENIZER_DIR names it.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return token_digests(_table(spark, root, "documents"), f"{folder}/byte_bpe_multi_50k.tiktoken")


def conversation_prefixes(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct beginning of the conversations, with what computing it once saves."""
    return conversation_nodes(_table(spark, root, "conversations"))
