"""Source file listings that incremental jobs use to track which files have already been ingested."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargeatlas.operators.frames import literal_table
from chargeatlas.sources.tables import conform_to_schema, declared_schema, table_paths


def list_files(spark: SparkSession, source: str, table: str) -> DataFrame:
    """List each data file's ``path`` and ``stamp`` (a hash of path, size and modification time) without opening it."""
    files = spark.read.load(
        table_paths(spark, source, table), "binaryFile", recursiveFileLookup=True
    )
    return files.select(
        "path", F.xxhash64("path", "length", "modificationTime").alias("stamp")
    )


def files_by_stamp(spark: SparkSession, source: str, table: str) -> dict[int, str]:
    """Collect the file listing to the driver as a mapping from ``stamp`` to ``path``.

    This is safe to collect because the driver already holds a listing of this size to plan any scan of the table.
    """
    return dict(list_files(spark, source, table).select("stamp", "path").collect())


def read_files(spark: SparkSession, paths: Iterable[str], table: str) -> DataFrame:
    """Read Parquet files with a source table's declared schema, or return an empty DataFrame if there are no paths."""
    files = sorted(paths)
    return (
        conform_to_schema(spark.read.parquet(*files), table)
        if files
        else literal_table(spark, [], declared_schema(table))
    )
