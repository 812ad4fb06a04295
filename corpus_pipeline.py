"""Build an ordered training corpus from raw documents: filter, deduplicate, decontaminate and mix.

Each stage takes a Spark session, the previous stage's output and the source directory. See the operators for
how nulls, duplicate rows and empty tables are handled. Extra columns are passed through.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargeatlas.llm.decontamination import drop_contaminated
from chargeatlas.llm.jobs import read_table
from chargeatlas.llm.line_chunks import apply_chunk_deduplication
from chargeatlas.llm.mixing import mix_sources
from chargeatlas.llm.near_duplicates import drop_near_duplicates
from chargeatlas.llm.quality import filter_by_quality
from chargeatlas.session import scratch_folder


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text."""
    return filter_by_quality(docs)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove line chunks seen in an earlier document, drop documents left empty, and recompute ``n_chars``."""
    return apply_chunk_deduplication(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-ID document in each cluster of exact and near duplicates, and all documents with null text."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Assign each document a training ``position``. None are dropped; small sources are upsampled to their weight."""
    return mix_sources(docs)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix_to_target_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materialising each output in the shared scratch directory for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    scratch_dir = scratch_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs
