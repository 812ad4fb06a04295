"""Character n-gram models that are too large to broadcast. Texts are scored by joining to the model tables instead."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargeatlas.llm.character_models import (
    ALPHABET_SIZE,
    NormalisedTexts,
    decode_ngrams,
)
from chargeatlas.llm.columns import nested_literal
from chargeatlas.llm.staging import checkpoint_and_release_shuffle
from chargeatlas.llm.words import split_batches
from chargeatlas.operators.joins import lookup_join

_CHUNK_BYTES = 1 << 19
# Decimal sums are order-independent, so ties and threshold checks do not depend on partitioning.
_BITS = "array<decimal(20, 15)>"
_PROBABILITY = "decimal(28, 27)"


@dataclass(frozen=True)
class StoredModels:
    """Model tables with the discounted probability (``own``) per ``gram`` and its sum (``spent``) per ``context``.

    Both columns are maps keyed by language. Iterating yields the languages, as it does for a dictionary of models.
    """

    languages: list[str]
    grams: DataFrame
    contexts: DataFrame

    @classmethod
    def of(cls, languages: list[str], estimates: DataFrame) -> StoredModels:
        """Build and checkpoint the model tables from the ``probability`` of each ``lang`` and ``gram``."""
        by_language = F.map_from_entries(
            F.collect_list(F.struct("lang", "probability"))
        )
        total_probability = F.sum(F.col("probability").cast(_PROBABILITY)).cast(
            "double"
        )
        context_totals = estimates.groupBy("lang", _context().alias("context")).agg(
            total_probability.alias("probability")
        )
        ngrams = estimates.groupBy("gram").agg(by_language.alias("own"))
        return cls(
            languages,
            checkpoint_and_release_shuffle(ngrams),
            checkpoint_and_release_shuffle(
                context_totals.groupBy("context").agg(by_language.alias("spent"))
            ),
        )

    def __iter__(self) -> Iterator[str]:
        return iter(self.languages)

    def scored(self, df: DataFrame, order: int) -> DataFrame:
        """Replace ``text`` with its ``length`` and its cross-entropy under each model, in ``bits`` per character.

        Both are null for a text with no letters.
        """
        rows_with_id = checkpoint_and_release_shuffle(
            df.withColumn("row", F.monotonically_increasing_id())
        )
        ngram_counts = _ngrams_by_row(rows_with_id.select("row", "text"), order)
        surprisals = self._surprisals(
            checkpoint_and_release_shuffle(
                ngram_counts.groupBy("gram").agg(F.count("*").alias("rows"))
            ),
            order,
        )
        means_by_model = F.sort_array(
            F.collect_list(
                F.struct("model", (F.col("total") / F.col("length")).alias("mean"))
            )
        )
        scores = (
            lookup_join(ngram_counts, surprisals, "gram", "inner", uses="rows")
            .select("row", "count", F.posexplode("bits").alias("model", "cost"))
            .groupBy("row", "model")
            .agg(
                F.sum(F.col("count") * F.col("cost")).cast("double").alias("total"),
                F.sum("count").alias("length"),
            )
            .groupBy("row", "length")
            .agg(means_by_model["mean"].alias("bits"))
        )
        return (
            rows_with_id.drop("text")
            .join(scores.hint("merge"), "row", "left")
            .drop("row")
        )

    def _surprisals(self, query_ngrams: DataFrame, order: int) -> DataFrame:
        """Add each model's surprisal in ``bits`` for each distinct ``gram``, interpolating from its shortest suffix up.

        N-grams that share a context or a lower-order suffix differ in only one character, so no join key is skewed.
        """
        languages = nested_literal(self.languages, "array<string>")

        def interpolate(lang: Column, lower_order_prob: Column) -> Column:
            return (
                F.zeroifnull(F.col("own")[lang])
                + (1 - F.zeroifnull(F.col("spent")[lang])) * lower_order_prob
            )

        def add_probabilities(ngrams: DataFrame, length: int) -> DataFrame:
            if length == 1:
                with_lower_order = ngrams.withColumn(
                    "lower",
                    F.array_repeat(F.lit(1 / ALPHABET_SIZE), len(self.languages)),
                )
            else:
                suffixes = query_ngrams.select(
                    F.right("gram", F.lit(length - 1)).alias("gram")
                ).distinct()
                suffix_probs = add_probabilities(suffixes, length - 1).selectExpr(
                    "gram AS ending", "probabilities AS lower"
                )
                with_lower_order = ngrams.withColumn(
                    "ending", F.right("gram", F.lit(length - 1))
                ).join(suffix_probs, "ending")
            return (
                with_lower_order.join(
                    self.grams.filter(F.length("gram") == length), "gram", "left"
                )
                .withColumn("context", _context())
                .join(
                    self.contexts.filter(F.length("context") == length - 1),
                    "context",
                    "left",
                )
                .select(
                    *ngrams.columns,
                    F.zip_with(languages, "lower", interpolate).alias("probabilities"),
                )
            )

        bits = F.transform(
            "probabilities", lambda probability: -F.log2(probability)
        ).cast(_BITS)
        return add_probabilities(query_ngrams, order).select(
            *query_ngrams.columns, bits.alias("bits")
        )


def _context() -> Column:
    return F.left("gram", F.length("gram") - 1)


def _ngrams_by_row(texts: DataFrame, order: int) -> DataFrame:
    """Count the n-grams of each text that contains a letter.

    A very long text may produce several partial counts for the same n-gram.
    """

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches, _CHUNK_BYTES):
            normalised = NormalisedTexts(chunk["text"], order)
            for ngrams, text_indices, ngram_indices in normalised.grams():
                pair_keys = text_indices.astype(np.int64) * len(ngrams) + ngram_indices
                pair_keys, counts = np.unique(
                    pair_keys[normalised.has_letter[text_indices]], return_counts=True
                )
                pair_text_indices, pair_ngram_indices = np.divmod(
                    pair_keys, max(len(ngrams), 1)
                )
                columns = {
                    "row": chunk["row"].take(pair_text_indices),
                    "gram": decode_ngrams(ngrams).take(pair_ngram_indices),
                }
                yield pa.record_batch({**columns, "count": counts.astype(np.int32)})

    return texts.mapInArrow(count_ngrams, "row long, gram string, count int")
