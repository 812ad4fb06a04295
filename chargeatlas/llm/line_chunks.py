"""Deduplicate repeated blocks of lines using content-defined chunking.

A text is split after each line whose rolling hash is a local minimum. A boundary depends only on nearby lines, so
a block pasted into several texts is chunked the same way in each, regardless of its position.
Chunks are first counted by hash. Those with a repeated hash are then grouped and compared by their exact content.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargeatlas.llm.columns import (
    NON_WHITESPACE_PATTERN,
    wrap_rows_in_struct,
    document_key,
    index_range,
    let,
)
from chargeatlas.llm.staging import checkpoint_and_release_shuffle
from chargeatlas.operators.frames import evaluate_once
from chargeatlas.operators.joins import lookup_join


@dataclass(frozen=True)
class ChunkingConfig:
    """Parameters for content-defined chunking.

    The rolling hash covers ``window`` lines. At a boundary it must be lower than the hashes of ``radius`` lines on
    either side. Chunks therefore have more than ``radius`` lines, unless the whole text is shorter, and
    ``2 * radius + 1`` lines on average.
    """

    window: int = 2
    radius: int = 1

    def __post_init__(self) -> None:
        if self.window < 1 or self.radius < 1:
            raise ValueError("window and radius are at least one line")

    def chunks(self, text: Column) -> Column:
        """Split the text into chunks, each an array of lines. Returns null for null text."""

        def split_at_boundaries(lines: Column, ends: Column) -> Column:
            def slice_chunk(end: Column, i: Column) -> Column:
                start = F.coalesce(F.get(ends, i - 1), F.lit(0))
                return F.slice(lines, start + 1, end - start)

            return F.transform(ends, slice_chunk)

        def chunk_lines(lines: Column) -> Column:
            rolling_hashes = let(
                F.transform(lines, lambda line: F.xxhash64(line)), self._rolling_hashes
            )
            return let(
                let(rolling_hashes, self._chunk_ends),
                lambda ends: split_at_boundaries(lines, ends),
            )

        return F.when(text.isNotNull(), let(F.split(text, "\n"), chunk_lines))

    def _rolling_hashes(self, line_hashes: Column) -> Column:
        """Compute a cyclic polynomial hash (Buzhash) per line: the XOR of the window's hashes, each rotated by its lag."""

        def rotate_lagged_hash(i: Column, lag: int) -> Column:
            line_hash = F.coalesce(F.get(line_hashes, i - lag), F.lit(0))
            return F.shiftleft(line_hash, lag).bitwiseOR(
                F.shiftrightunsigned(line_hash, 64 - lag)
            )

        def hash_window(current_hash: Column, i: Column) -> Column:
            return reduce(
                lambda acc, lag: acc.bitwiseXOR(rotate_lagged_hash(i, lag)),
                range(1, self.window),
                current_hash,
            )

        return F.transform(line_hashes, hash_window)

    def _chunk_ends(self, rolling_hashes: Column) -> Column:
        line_count = F.size(rolling_hashes)
        radius = self.radius

        def is_boundary(end: Column) -> Column:
            neighbours = (
                F.get(rolling_hashes, end - 1 + offset)
                for offset in range(-radius, radius + 1)
                if offset
            )
            return (
                (end > radius)
                & (end < line_count - radius)
                & (F.get(rolling_hashes, end - 1) < F.least(*neighbours))
            )

        return F.concat(
            F.filter(index_range(line_count), is_boundary), F.array(line_count)
        )


def remove_repeated_chunks(
    docs: DataFrame, chunking: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Remove all but the first occurrence of each chunk with at least two non-blank lines.

    Occurrences are ordered by ``doc_id`` (nulls last), then by text hash as a tie-breaker, then by position.
    Returns one row per input row: ``doc_id``, the remaining ``text``, ``n_lines``, ``n_removed_lines`` and
    ``n_removed_chunks``. Null text stays null and has zero lines. Rows with the same id and text count as one
    document: they are not deduplicated against each other and get the same result.
    """
    return _strip_duplicate_chunks(docs, chunking).select(
        "doc.doc_id",
        "text",
        F.coalesce(F.array_size(F.split("row.text", "\n")), F.lit(0))
        .cast("long")
        .alias("n_lines"),
        F.coalesce("n_removed_lines", F.lit(0)).alias("n_removed_lines"),
        F.coalesce(F.array_size("removed"), F.lit(0))
        .cast("long")
        .alias("n_removed_chunks"),
    )


def apply_chunk_deduplication(
    docs: DataFrame, chunking: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Return the input rows with text deduplicated as in ``remove_repeated_chunks``, dropping rows that become blank."""
    return (
        _strip_duplicate_chunks(docs, chunking)
        .filter(F.isnull("removed") | F.col("text").rlike(NON_WHITESPACE_PATTERN))
        .select(F.col("row").withField("text", F.col("text")).alias("row"))
        .select("row.*")
    )


def _strip_duplicate_chunks(docs: DataFrame, chunking: ChunkingConfig) -> DataFrame:
    def rebuild_text(chunks: Column) -> Column:
        retained_chunks = F.transform(
            F.array_except(index_range(F.size(chunks)), F.col("removed")),
            lambda i: chunks[i],
        )
        return F.array_join(F.flatten(retained_chunks), "\n")

    original_text = F.col("row.text")
    text = F.when(F.isnull("removed"), original_text).otherwise(
        let(chunking.chunks(original_text), rebuild_text)
    )
    rows = lookup_join(
        wrap_rows_in_struct(docs, doc=document_key()),
        _find_duplicate_chunks(docs, chunking),
        "doc",
        "left",
        uses="rows",
    )
    return rows.withColumn("text", evaluate_once(text))


def _find_duplicate_chunks(docs: DataFrame, chunking: ChunkingConfig) -> DataFrame:
    """Return the indices and total line count of the chunks to remove, for each document that has any."""
    chunks = (
        docs.select(document_key().alias("doc"), "text")
        .select(
            "doc", F.posexplode(chunking.chunks(F.col("text"))).alias("number", "lines")
        )
        .filter(
            F.size(F.filter("lines", lambda line: line.rlike(NON_WHITESPACE_PATTERN)))
            >= 2
        )
        .withColumn("hash", F.xxhash64("lines"))
    )
    repeated_hashes = chunks.groupBy("hash").count().filter("count > 1")
    candidates = checkpoint_and_release_shuffle(
        lookup_join(chunks, repeated_hashes, "hash", "left_semi", uses="count").drop(
            "hash"
        )
    )
    sort_key = F.struct(F.isnull("doc.doc_id").alias("lacks_id"), "doc", "number")
    # All later occurrences are removed, so it is enough to flag which of a document's candidates are first occurrences.
    first_occurrences = (
        candidates.groupBy("lines")
        .agg(F.min(sort_key).alias("first"))
        .select("first.doc", "first.number")
    )
    return (
        candidates.select("doc", "number", F.size("lines").alias("n_lines"))
        .unionByName(
            first_occurrences.withColumn("is_first", F.lit(True)),
            allowMissingColumns=True,
        )
        .groupBy("doc", "number")
        .agg(
            F.max("n_lines").alias("n_lines"),
            F.count("n_lines").alias("rows"),
            F.max("is_first").alias("is_first"),
        )
        .filter(F.isnull("is_first"))
        .groupBy("doc", "rows")
        .agg(
            F.collect_list("number").alias("removed"),
            F.sum("n_lines").alias("n_removed_lines"),
        )
    )
