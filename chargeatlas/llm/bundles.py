"""Exact corpus-wide document frequencies of word n-grams.

Shuffling one row per n-gram, once to aggregate and again to join the counts back, would take many times the size
of the text. Instead, the corpus is stored as compressed bundles of a few megabytes. Each bundle pre-aggregates its
n-grams and emits one array of hashes per hash range, and each range returns an array of totals in the same order.
An n-gram is therefore shuffled once per bundle regardless of how often it occurs. The number of ranges scales with
the corpus, so every bundle and range fits in a single task.

Up to a few hundred gigabytes, this shuffles about eight bytes per n-gram. Beyond that the arrays get short, and the
cost approaches one row in each direction per distinct n-gram in a bundle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from chargeatlas.llm.staging import checkpoint_and_release_shuffle
from chargeatlas.llm.words import (
    NGrams,
    TokenizedBatch,
    split_batches,
    lengths_to_offsets,
)
from chargeatlas.operators.joins import get_shuffle_partitions

BUNDLE_BYTES = 3 * 1024 * 1024
_TEXT_BYTES_PER_RANGE = 6 * 1024 * 1024


class BundleStore:
    """Rows with a ``text`` column, checkpointed as compressed Arrow batches keyed by bundle ID."""

    def __init__(self, df: DataFrame, bundle_bytes: int = BUNDLE_BYTES) -> None:
        def serialise_bundles(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in split_batches(batches, bundle_bytes):
                yield pa.record_batch(
                    {
                        "packed": [_serialise_batch(chunk)],
                        "text_bytes": [chunk["text"].nbytes],
                    }
                )

        observation = Observation()
        self._stored = checkpoint_and_release_shuffle(
            df.mapInArrow(serialise_bundles, "packed binary, text_bytes long")
            .observe(observation, F.sum("text_bytes").alias("text_bytes"))
            .select(F.monotonically_increasing_id().alias("bundle"), "packed")
        )
        self._ranges = max(
            get_shuffle_partitions(df.sparkSession),
            (observation.get["text_bytes"] or 0) // _TEXT_BYTES_PER_RANGE,
        )

    def map_with(
        self,
        side_input: DataFrame,
        func: Callable[[pa.RecordBatch, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Apply ``func`` to each bundle and its cogrouped ``side_input`` rows, adding ``bundle`` to the result."""

        def process_bundle(bundle_table: pa.Table, side_table: pa.Table) -> pa.Table:
            result = func(_deserialise_batch(bundle_table["packed"][0]), side_table)
            _release_memory()
            return result.append_column(
                "bundle", pa.repeat(bundle_table["bundle"][0], len(result))
            )

        cogrouped = self._stored.groupBy("bundle").cogroup(side_input.groupBy("bundle"))
        return cogrouped.applyInArrow(process_bundle, f"{schema}, bundle long")

    def map_with_frequencies(
        self,
        ngram_size: int,
        keep_short: bool,
        func: Callable[[pa.RecordBatch, NGrams, np.ndarray], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Apply ``func`` to each bundle's rows, its n-grams, and the corpus-wide document frequency of each key."""
        num_ranges = self._ranges

        def extract_ngrams(batch: pa.RecordBatch) -> NGrams:
            return NGrams(TokenizedBatch(batch["text"]), ngram_size, keep_short)

        def emit_partial_counts(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for bundle_id, payload in zip(batch["bundle"], batch["packed"]):
                    yield _counts_by_range(
                        bundle_id,
                        extract_ngrams(_deserialise_batch(payload)),
                        num_ranges,
                    )
            _release_memory()

        def process_bundle(batch: pa.RecordBatch, frequencies: pa.Table) -> pa.Table:
            return func(
                batch,
                extract_ngrams(batch),
                pc.list_flatten(frequencies.sort_by("range")["totals"]).to_numpy(),
            )

        frequencies = checkpoint_and_release_shuffle(
            self._stored.mapInArrow(
                emit_partial_counts,
                "range long, bundle long, keys array<long>, counts array<int>",
            )
            .groupBy("range")
            .applyInArrow(
                _sum_ngram_counts, "range long, bundle long, totals array<long>"
            )
        )
        return self.map_with(frequencies, process_bundle, schema)


def _release_memory() -> None:
    """Release unused Arrow memory to the OS. Spark keeps idle workers alive while later stages need the memory."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def _serialise_batch(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(
        sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")
    ) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _deserialise_batch(payload: pa.BinaryScalar) -> pa.RecordBatch:
    return pa.ipc.open_stream(payload.as_py()).read_next_batch()


def _counts_by_range(
    bundle_id: pa.Scalar, ngrams: NGrams, num_ranges: int
) -> pa.RecordBatch:
    _, key_indices, _ = ngrams.counts()
    counts = np.bincount(key_indices, minlength=len(ngrams.keys)).astype(np.int32)
    range_ids, sizes = np.unique(
        ((ngrams.keys >> 32) * num_ranges) >> 32, return_counts=True
    )
    return pa.record_batch(
        {
            "range": range_ids.astype(np.int64),
            "bundle": pa.repeat(bundle_id, len(range_ids)),
            "keys": pa.ListArray.from_arrays(
                lengths_to_offsets(sizes), ngrams.keys.view(np.int64)
            ),
            "counts": pa.ListArray.from_arrays(lengths_to_offsets(sizes), counts),
        }
    )


def _sum_ngram_counts(asked: pa.Table) -> pa.Table:
    _, key_indices = np.unique(
        pc.list_flatten(asked["keys"]).to_numpy(), return_inverse=True
    )
    totals = np.bincount(
        key_indices, pc.list_flatten(asked["counts"]).to_numpy()
    ).astype(np.int64)
    offsets = lengths_to_offsets(pc.list_value_length(asked["keys"]).to_numpy())
    return asked.select(["range", "bundle"]).append_column(
        "totals", pa.ListArray.from_arrays(offsets, totals[key_indices])
    )
