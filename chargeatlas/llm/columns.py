"""Column expressions shared by the text operators."""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"
NON_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]"
_REPLICATION_BATCH_SIZE = 65536


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Spark would otherwise re-evaluate it per array element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def nested_literal(value: object, sql_type: str) -> Column:
    """Build a nested constant column from a single JSON literal."""
    return F.from_json(F.lit(json.dumps(value)), sql_type)


def split_words(text: Column, separators: str = WHITESPACE_PATTERN) -> Column:
    """Split text into non-empty tokens. Null text gives an empty array."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), separators), "")


def index_range(count: Column) -> Column:
    """Return the indices from 0 to ``count - 1``, or an empty array if ``count`` is not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(
        F.array().cast("array<int>")
    )


def sha256_bytes(value: Column | str) -> Column:
    return F.unhex(F.sha2(value, 256))


def document_key() -> Column:
    """Build a null-safe join key from the ID and text hash, distinguishing documents with null or duplicate IDs."""
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    )


def wrap_rows_in_struct(docs: DataFrame, **columns: Column) -> DataFrame:
    """Nest each input row in a ``row`` struct and add ``columns`` alongside it, avoiding column name collisions."""
    return docs.select(
        F.struct("*").alias("row"),
        *(column.alias(name) for name, column in columns.items()),
    )


def deduplicate_by_key(df: DataFrame, key: str, has_duplicates: Column) -> DataFrame:
    """Deduplicate by ``key``, shuffling only the rows flagged by ``has_duplicates``."""
    return df.filter(~has_duplicates).unionByName(
        df.filter(has_duplicates).dropDuplicates([key])
    )


def replicate_rows(df: DataFrame, count: Column, index_column: str) -> DataFrame:
    """Replicate each row ``count`` times with a zero-based index, exploding in batches to limit array size."""
    batches = df.filter(count > 0).withColumn(
        index_column,
        F.explode(F.sequence(F.lit(0), count - 1, F.lit(_REPLICATION_BATCH_SIZE))),
    )
    return batches.withColumn(
        index_column,
        F.explode(
            F.sequence(
                index_column,
                F.least(F.col(index_column) + _REPLICATION_BATCH_SIZE, count) - 1,
            )
        ),
    )
