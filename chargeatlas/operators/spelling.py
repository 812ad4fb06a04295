"""Blocking keys for matching strings within an edit distance without comparing every pair.

If a string is split into ``k + 1`` segments, ``k`` edits leave at least one unchanged and shift it by
only a few positions (Li, Deng, Wang and Feng, "Pass-Join", VLDB 2011). So for two strings within distance
``k``, the ``segment_keys`` of one always overlap the ``probe_keys`` of the other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargeatlas.operators.frames import union_all
from chargeatlas.operators.joins import broadcast_if_small
from chargeatlas.operators.lineage import materialise_all

# Each entry is (string length minus the indexed string's length, segment index, position shift).
SegmentSpecs = list[tuple[int, int, int]]


def _index_segment_specs(max_edits: int) -> SegmentSpecs:
    return [(0, segment, 0) for segment in range(max_edits + 1)]


def _probe_segment_specs(max_edits: int) -> SegmentSpecs:
    return [
        (length_diff, segment, shift)
        for length_diff in range(-max_edits, max_edits + 1)
        for segment in range(max_edits + 1)
        for shift in range(-segment, segment + 1)
        if abs(length_diff - shift) <= max_edits - segment
    ]


def _segments(text: Column, max_edits: int, cuts: SegmentSpecs) -> Column:
    """Return the ``segment`` key and the remaining text (``rest``) for each segment spec in ``cuts``."""

    def extract_segment(spec: Column) -> Column:
        indexed_length = F.length(text) - spec.growth
        start, end = (
            F.floor(indexed_length * i / (max_edits + 1)).cast("int") + spec.shift
            for i in (spec.segment, spec.segment + 1)
        )
        key = F.xxhash64(
            indexed_length, spec.segment, F.substring(text, start + 1, end - start)
        )
        return F.struct(
            key.alias("segment"),
            F.concat(F.left(text, start), F.substr(text, end + 1)).alias("rest"),
        )

    specs = F.expr(f"array({', '.join(map(str, cuts))})").cast(
        "array<struct<growth:int,segment:int,shift:int>>"
    )
    return F.transform(specs, extract_segment)


def segment_keys(text: Column, max_edits: int) -> Column:
    """Return one index key for each of the string's ``max_edits + 1`` segments."""
    return F.array_distinct(
        _segments(text, max_edits, _index_segment_specs(max_edits))["segment"]
    )


def probe_keys(text: Column, max_edits: int) -> Column:
    """Return the key of every substring that could be an unchanged segment of a string within ``max_edits`` edits."""
    return F.array_distinct(
        _segments(text, max_edits, _probe_segment_specs(max_edits))["segment"]
    )


def split_skewed_keys(
    probe_df: DataFrame, index_df: DataFrame, max_edits: int, max_block_size: int
) -> tuple[DataFrame, DataFrame]:
    """Refine the join column ``key`` until no key has over ``max_block_size`` distinct indexed strings in ``rest``.

    Rows that shared a key and are within ``max_edits`` edits still share a key afterwards. A skewed key is split by
    segment. Removing the unchanged segment from two strings does not increase their edit distance, so a
    segment that is itself skewed, such as a common prefix, is split again by the segments of the remaining text.
    """

    def refine_keys(df: DataFrame, cuts: SegmentSpecs) -> DataFrame:
        segments_df = df.withColumn(
            "_cut",
            F.explode(F.array_distinct(_segments(F.col("rest"), max_edits, cuts))),
        )
        return segments_df.withColumns(
            {"key": F.xxhash64("key", "_cut.segment"), "rest": F.col("_cut.rest")}
        ).drop("_cut")

    probe_dfs, resolved_dfs = [probe_df], []
    while True:
        # Strings of at most max_edits characters all match each other, so splitting them gains nothing.
        block_sizes = (
            index_df.filter(F.length("rest") > max_edits)
            .groupBy("key")
            .agg(F.count_distinct("rest").alias("texts"))
        )
        skewed_keys = broadcast_if_small(
            block_sizes.filter(F.col("texts") > max_block_size).select("key")
        )
        if skewed_keys.isEmpty():
            return union_all(probe_dfs).drop("rest"), union_all(
                [*resolved_dfs, index_df]
            ).drop("rest")
        resolved_dfs.append(index_df.join(skewed_keys, "key", "left_anti"))
        probe_df, index_df = materialise_all(
            refine_keys(
                probe_df.join(skewed_keys, "key", "left_semi"),
                _probe_segment_specs(max_edits),
            ),
            refine_keys(
                index_df.join(skewed_keys, "key", "left_semi"),
                _index_segment_specs(max_edits),
            ),
        )
        probe_dfs.append(probe_df)


def edit_distance(left: Column | str, right: Column | str, max_edits: int) -> Column:
    """Return the Levenshtein distance in code points, or null if it exceeds ``max_edits``."""
    return F.nullif(F.levenshtein(left, right, max_edits), F.lit(-1)).cast("long")
