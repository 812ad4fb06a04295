"""Bounded-memory counting of high-cardinality values."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import AbstractContextManager, nullcontext
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargeatlas.operators.frames import union_all
from chargeatlas.operators.joins import estimate_task_count
from chargeatlas.operators.lineage import materialise_table
from chargeatlas.session import default_settings

VALUES_PER_TASK = 500_000
CELLS_PER_TASK = 1_500_000
_CHUNK_BYTES = 8 * 1024 * 1024
_ROW_GROUPS_PER_TASK = 5


def count_values(tables: Iterable[tuple[DataFrame, int]]) -> int:
    """Return the total value count for ``(df, values_per_row)`` pairs, without computing the values themselves."""
    widths_df = union_all(
        df.select(F.lit(values_per_row).alias("width")) for df, values_per_row in tables
    )
    return widths_df.agg(F.sum("width")).first()[0] or 0


def materialise_splittable(df: DataFrame) -> DataFrame:
    """Materialise ``df`` with row groups small enough for ``small_splits``, even at several values per row."""
    return materialise_table(df, rows_per_group=VALUES_PER_TASK // _ROW_GROUPS_PER_TASK)


def small_splits(spark: SparkSession, most_values: int) -> AbstractContextManager[None]:
    """Temporarily scale the number of scan tasks per table with ``most_values`` instead of file size.

    A task buffers all of its output for a wide shuffle, and a default split of a narrow table has tens of
    millions of values. Spark still never splits a row group or creates a split smaller than the file open cost.
    """
    num_tasks = estimate_task_count(spark, most_values, VALUES_PER_TASK)
    if num_tasks == spark.sparkContext.defaultParallelism:
        return nullcontext()
    # Leave headroom: splits are sized in bytes, and the number of values per byte varies within a file.
    return default_settings(
        spark, {"spark.sql.files.minPartitionNum": str(2 * num_tasks)}
    )


def partial_counts(df: DataFrame, keys: Sequence[str], most_values: int) -> DataFrame:
    """Pre-aggregate identical rows into a partial ``count``, partitioned by ``keys`` for the caller to sum.

    A plain ``groupBy`` holds every distinct value of an input split in memory, then those of a fixed share of
    the shuffle. Here identical rows are counted per chunk, which is enough to stop a frequent row becoming a
    hot key, and the task count scales with ``most_values``, an upper bound on the number of distinct keys.
    Compute the result under ``small_splits`` to bound the size of the scan tasks as well.
    """
    columns = df.columns

    def count_chunk_rows(chunk: pa.Table) -> Iterable[pa.RecordBatch]:
        counts = chunk.group_by(columns, use_threads=False).aggregate(
            [([], "count_all")]
        )
        return (
            counts.select([*columns, "count_all"])
            .rename_columns([*columns, "count"])
            .to_batches()
        )

    schema = ", ".join(
        f"`{name}` {dtype}" for name, dtype in [*df.dtypes, ("count", "bigint")]
    )
    num_tasks = estimate_task_count(df.sparkSession, most_values, VALUES_PER_TASK)
    return _summarise_chunks(df, count_chunk_rows, schema).repartition(num_tasks, *keys)


def column_frequencies(tables: Sequence[DataFrame]) -> DataFrame:
    """Return the ``count`` of each ``value``, including null, in each string column.

    ``number`` is the column index across all tables. Memory is bounded as in ``partial_counts``, but rows
    are not unpivoted into individual cells.
    """

    def count_table_values(df: DataFrame, column_offset: int) -> DataFrame:
        def count_chunk_values(chunk: pa.Table) -> Iterator[pa.RecordBatch]:
            for column_index, column in enumerate(chunk.columns, column_offset):
                values, counts = column.value_counts().flatten()
                column_indices = pa.repeat(
                    pa.scalar(column_index, pa.int32()), len(values)
                )
                yield pa.record_batch(
                    [column_indices, values, counts], ["number", "value", "count"]
                )

        return _summarise_chunks(
            df, count_chunk_values, "number int, value string, count bigint"
        )

    widths = [len(df.columns) for df in tables]
    num_tasks = estimate_task_count(
        tables[0].sparkSession, count_values(zip(tables, widths)), CELLS_PER_TASK
    )
    return (
        union_all(map(count_table_values, tables, accumulate(widths, initial=0)))
        .repartition(num_tasks, "number", "value")
        .groupBy("number", "value")
        .agg(F.sum("count").alias("count"))
    )


def _summarise_chunks(
    df: DataFrame,
    summarise: Callable[[pa.Table], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    chunk_bytes = _CHUNK_BYTES

    def summarise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chunk, buffered_bytes = [batch], batch.nbytes
            while (
                buffered_bytes < chunk_bytes
                and (next_batch := next(batches, None)) is not None
            ):
                chunk.append(next_batch)
                buffered_bytes += next_batch.nbytes
            yield from summarise(pa.Table.from_batches(chunk))

    return df.mapInArrow(summarise_partition, schema)
