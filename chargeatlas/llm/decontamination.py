"""Detect benchmark contamination in training documents using a positional index."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargeatlas.llm.columns import wrap_rows_in_struct, document_key, index_range, let
from chargeatlas.llm.positional_index import PositionalIndex, extract_terms
from chargeatlas.llm.staging import checkpoint_and_release_shuffle
from chargeatlas.operators.joins import broadcast_if_small
from chargeatlas.session import scratch_folder

DEFAULT_WINDOW_SIZE = 10


def find_contamination(
    index: PositionalIndex,
    benchmark: DataFrame,
    window: int = DEFAULT_WINDOW_SIZE,
    max_gap: int = 2,
) -> DataFrame:
    """Search the index for every sequence of ``window`` consecutive words in each benchmark ``text``.

    Returns one row per indexed row, even with null or duplicate IDs: ``doc_id``, ``n_words``, ``n_hit`` (words
    covered by an exact match), ``item_ids`` (exactly matched items, sorted) and ``near_item_ids`` (items that match
    only with up to ``max_gap`` inserted words).

    An item shorter than ``window`` forms a single window. Null or empty text has no words, in both documents and
    the benchmark. Benchmark rows sharing an ``item_id`` count as one item; rows with a null ID count towards
    ``n_hit`` but are not listed.
    """
    windows = _windows(benchmark, window)
    phrases = _assign_window_ids(windows)
    matches = checkpoint_and_release_shuffle(index.search(phrases, max_gap))
    is_exact = F.col("gap") == 0
    matched_word_counts = (
        matches.filter(is_exact)
        .select("doc", F.explode(F.sequence("first", "last")).alias("position"))
        .groupBy("doc")
        .agg(F.count_distinct("position").alias("n_hit"))
    )
    phrase_items = broadcast_if_small(
        windows.join(phrases, "terms").select("phrase", "item_id").distinct()
    )
    matched_items = (
        matches.join(phrase_items, "phrase")
        .groupBy("doc", "item_id")
        .agg(F.min("gap").alias("gap"))
        .groupBy("doc")
        .agg(
            F.sort_array(F.collect_list(F.when(is_exact, F.col("item_id")))).alias(
                "item_ids"
            ),
            F.sort_array(F.collect_list(F.when(~is_exact, F.col("item_id")))).alias(
                "near_item_ids"
            ),
        )
    )
    return (
        index.documents()
        .join(
            broadcast_if_small(matched_items.join(matched_word_counts, "doc", "left")),
            "doc",
            "left",
        )
        .select(
            "doc.doc_id",
            "n_words",
            F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
            *(
                F.coalesce(column, F.array()).alias(column)
                for column in ("item_ids", "near_item_ids")
            ),
        )
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = DEFAULT_WINDOW_SIZE,
    max_gap: int = 0,
) -> DataFrame:
    """Drop rows matching any benchmark window. All others, including duplicates and empty texts, are unchanged."""
    index = PositionalIndex.build(docs, scratch_folder(docs.sparkSession, "postings"))
    contaminated = (
        index.search(_assign_window_ids(_windows(benchmark, window)), max_gap)
        .select("doc")
        .distinct()
    )
    return (
        wrap_rows_in_struct(docs, doc=document_key())
        .join(broadcast_if_small(contaminated), "doc", "left_anti")
        .select("row.*")
    )


def _windows(benchmark: DataFrame, window_size: int) -> DataFrame:
    def sliding_windows(terms: Column) -> Column:
        num_windows = F.least(
            F.size(terms), F.greatest(F.size(terms) - (window_size - 1), F.lit(1))
        )
        return F.transform(
            index_range(num_windows),
            lambda start: F.slice(terms, start + 1, window_size),
        )

    return benchmark.select(
        "item_id",
        F.explode(let(extract_terms(F.col("text")), sliding_windows)).alias("terms"),
    )


def _assign_window_ids(windows: DataFrame) -> DataFrame:
    """Assign an ID to each distinct window. The result is materialised, so the IDs are stable after executor loss."""
    return broadcast_if_small(
        windows.select("terms")
        .distinct()
        .withColumn("phrase", F.monotonically_increasing_id())
    )
