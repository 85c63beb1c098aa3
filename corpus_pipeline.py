"""From raw documents to the shards of a training corpus.

Low-quality documents go first, then near-copies and documents that hold benchmark
passages. The rest is mixed so that small sources count for more, and dealt out to
shards of equal size. Every stage reads all that the one before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewlake.llm import jobs, leaks, mixing, near_copies, quality, sharding
from reviewlake.llm.tables import stored
from reviewlake.sources.tables import table_path


def keep_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents that the nearest labelled texts vote for."""
    return quality.good_documents(docs, jobs.quality_voters(spark, docs, tables_dir), jobs.LEAST_QUALITY)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of every group of near-copies."""
    return near_copies.without_near_copies(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents without passages of the benchmark."""
    return leaks.without_leaks(docs, spark.read.parquet(table_path(tables_dir, "benchmark")))


def mix_by_source(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Every document once, and those of sources below their weight twice."""
    return mixing.repeat_documents(docs)


def deal_to_shards(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The shard and place of every document, repeats included."""
    return sharding.shard_documents(docs)


STAGES = [
    ("quality", keep_quality),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("mix", mix_by_source),
    ("shards", deal_to_shards),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder of tables."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
