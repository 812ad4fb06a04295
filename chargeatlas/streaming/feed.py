"""Streaming readers for source tables."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from chargeatlas.sources.listing import files_by_stamp, read_files
from chargeatlas.sources.store import TableStore
from chargeatlas.sources.tables import SCHEMAS, SourceError, declared_schema

MAX_FILES_PER_BATCH = 1000
# By default, Spark skips files modified more than a week before the newest file.
_MAX_FILE_AGE = "36500d"


def read_feed(
    spark: SparkSession,
    path: str,
    table: str,
    files_per_batch: int = MAX_FILES_PER_BATCH,
) -> DataFrame:
    """Stream Parquet files from ``path`` regardless of age, at most ``files_per_batch`` per micro-batch."""
    reader = spark.readStream.schema(declared_schema(table))
    return reader.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=_MAX_FILE_AGE
    ).parquet(path)


def replay(store: TableStore, source: str, table: str, batches: int) -> DataFrame:
    """Stream a source table's unprocessed files in approximately ``batches`` micro-batches.

    The data is first split into files in the store and committed with the source file fingerprints. A rewritten change
    feed file is treated as new, since duplicate changes are harmless. Other tables reject rewrites to avoid duplicate rows.
    """
    staging_table = f"replayed_{table}"
    metadata = store.notes(staging_table)
    files = files_by_stamp(store.spark, source, table)
    seen_fingerprints = set(metadata.get("stamps", ()))
    if (new_fingerprints := files.keys() - seen_fingerprints) or not metadata:
        if seen_fingerprints - files.keys() and "change_id" not in SCHEMAS[table]:
            raise SourceError(
                f"files of {table} that were streamed have been replaced; use a new target"
            )
        new_df = read_files(
            store.spark, (files[fingerprint] for fingerprint in new_fingerprints), table
        )
        draft = store.draft(
            staging_table, new_df, maxRecordsPerFile=math.ceil(new_df.count() / batches)
        )
        metadata = {
            "stamps": sorted(seen_fingerprints | new_fingerprints),
            "pieces": len(store.rows(draft).inputFiles()),
        }
        store.extend(draft, **metadata)
    path_glob = f"{store.root}/{staging_table}/{{{','.join(store.current(staging_table).folders)}}}"
    return read_feed(
        store.spark,
        path_glob,
        table,
        min(math.ceil(metadata["pieces"] / batches), MAX_FILES_PER_BATCH),
    )


def deduplicate_changes(changes_df: DataFrame) -> DataFrame:
    """Deduplicate on ``change_id``, regardless of how late duplicates arrive.

    Streaming deduplication has no map-side step, so each Arrow batch is deduplicated before the shuffle.
    This prevents a change that is redelivered millions of times from skewing a single task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(np.unique(batch["change_id"], return_index=True)[1])

    return changes_df.mapInArrow(deduplicate_batches, changes_df.schema).dropDuplicates(
        ["change_id"]
    )
