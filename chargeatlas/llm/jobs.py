"""Text jobs that read the ``documents``, ``benchmark``, ``pages`` and ``findings`` tables from a source folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargeatlas.llm import (
    decontamination,
    licenses,
    line_chunks,
    mixing,
    near_duplicates,
    quality,
    substrings,
)
from chargeatlas.llm.columns import split_words
from chargeatlas.llm.language import LanguageIdentifier
from chargeatlas.llm.positional_index import PositionalIndex
from chargeatlas.llm.secret_scan import SecretClassifier, scan_secrets
from chargeatlas.llm.warc import WarcArchive
from chargeatlas.session import scratch_folder


def read_table(spark: SparkSession, source: str, table: str) -> DataFrame:
    """Read a Parquet table from the source folder."""
    return spark.read.parquet(f"{source.rstrip('/')}/{table}.parquet")


def archived_pages(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write the pages to ``target`` as dictionary-compressed WARC files and read back a record inventory."""
    archive = WarcArchive.write(
        read_table(spark, source, "pages"), target or scratch_folder(spark, "warc")
    )
    return archive.inventory().selectExpr(
        "page_id",
        "payload_bytes",
        "payload_sha1 AS payload_digest",
        "record_type",
        "refers_to",
    )


def document_licenses(spark: SparkSession, source: str) -> DataFrame:
    """Detect licence texts and notices in each document."""
    detected = licenses.scan_licenses(read_table(spark, source, "documents"))
    return detected.withColumn("licenses", F.array_join("licenses", ","))


def training_order(spark: SparkSession, source: str) -> DataFrame:
    """Assign documents to training positions, rebalancing sources and maintaining their mixture weights throughout."""
    return mixing.mix_sources(
        read_table(spark, source, "documents").select("doc_id", "source", "text")
    ).drop("text")


def near_duplicate_classes(spark: SparkSession, source: str) -> DataFrame:
    """Cluster documents with their exact and near duplicates."""
    return near_duplicates.find_duplicate_classes(
        read_table(spark, source, "documents")
    )


def document_secrets(
    spark: SparkSession, source: str, findings: DataFrame | None = None
) -> DataFrame:
    """Train on labelled findings and classify candidate secrets, using each document's source as its path."""
    classifier = SecretClassifier.train(
        read_table(spark, source, "findings") if findings is None else findings
    )
    return scan_secrets(
        read_table(spark, source, "documents"), classifier, path_column="source"
    )


def document_languages(spark: SparkSession, source: str) -> DataFrame:
    """Train a language identifier on three quarters of the documents and predict the language of every document."""
    docs = read_table(spark, source, "documents")
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    return (
        LanguageIdentifier.train(docs.filter(~is_held_out))
        .identify(docs)
        .withColumn("held_out", is_held_out)
        .selectExpr(
            "doc_id",
            "held_out",
            "best_lang AS lang_pred",
            "probability AS score",
            "cross_entropy",
            "rejected",
        )
    )


def benchmark_overlap(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Build a positional index in ``target`` and count each document's words that overlap a benchmark passage."""
    index = PositionalIndex.build(
        read_table(spark, source, "documents"),
        target or scratch_folder(spark, "postings"),
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return decontamination.find_contamination(
        index, read_table(spark, source, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        F.size("near_item_ids").cast("long").alias("n_near_items"),
    )


def quality_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Compute quality metrics for each document and flag whether it passes the quality rules."""
    return quality.assess_quality(read_table(spark, source, "documents")).drop(
        "rejected_by"
    )


def repeated_line_chunks(spark: SparkSession, source: str) -> DataFrame:
    """Remove and count line chunks that already appear in an earlier document."""
    return line_chunks.remove_repeated_chunks(read_table(spark, source, "documents"))


def repeated_passages(spark: SparkSession, source: str) -> DataFrame:
    """Count each document's words in passages duplicated from earlier documents and hash the remaining words."""
    remaining_text = F.concat_ws(" ", split_words(F.col("text")))
    return substrings.remove_repeated_passages(
        read_table(spark, source, "documents")
    ).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(remaining_text, 256).alias("kept_sha256"),
    )


JOBS = (
    archived_pages,
    document_licenses,
    training_order,
    near_duplicate_classes,
    document_secrets,
    document_languages,
    benchmark_overlap,
    quality_verdicts,
    repeated_line_chunks,
    repeated_passages,
)
