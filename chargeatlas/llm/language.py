"""Language identification with one interpolated Kneser-Ney character model per language.

Spark counts the n-grams of all labelled text and derives the continuation counts and discounted probabilities.
Small enough models are packed into sorted hash arrays and broadcast; larger ones stay in tables and are joined
to the n-grams of the input texts. Each text is assigned the language with the lowest per-character cross-entropy.
The prediction is rejected if that cross-entropy exceeds a threshold calibrated on held-out texts of the same
language and similar length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chargeatlas.llm.character_models import (
    CharacterModel,
    NormalisedTexts,
    decode_ngrams,
    compute_surprisals,
)
from chargeatlas.llm.columns import nested_literal
from chargeatlas.llm.staging import checkpoint_and_release_shuffle
from chargeatlas.llm.stored_models import StoredModels
from chargeatlas.llm.words import split_batches
from chargeatlas.operators.joins import max_broadcast_rows

UNDETERMINED = "und"
MAX_LANGUAGES = 2000
_PIECE_BYTES = 1 << 21
_CALIBRATION_FOLDS = 10
_MIN_CALIBRATION_TEXTS = 20
_LENGTH_BANDS = 6
_STEPS_PER_BIT = 100


@dataclass(frozen=True)
class LanguageIdentifier:
    """Trained per-language models, with cross-entropy rejection thresholds by language and length band."""

    order: int
    models: dict[str, CharacterModel] | StoredModels
    limits: dict[str, list[float | None]] = field(default_factory=dict)

    @classmethod
    def train(
        cls,
        labelled_docs: DataFrame,
        order: int = 4,
        discount: float = 0.75,
        false_rejections: float = 0.01,
        max_grams: int | None = None,
    ) -> LanguageIdentifier:
        """Train on the full ``text`` of every row that contains a letter and has a non-null ``lang``.

        Rejection thresholds target a false rejection rate of ``false_rejections``. They are calibrated on models
        trained with a tenth of the texts, including all their duplicates, held out. Where there are too few held-out
        texts, nothing is rejected. The final models use every text and fit slightly better, so the thresholds err
        towards acceptance.

        All n-grams are kept by default. Set ``max_grams`` to cap the total across languages, trading accuracy for
        size: the rarest n-grams are pruned and their probability mass backs off to lower orders.
        """
        if order < 2 or not 0 < discount < 1:
            raise ValueError(
                "the order is at least 2, and the discount lies between 0 and 1"
            )
        examples = labelled_docs.select(
            F.col("lang").cast("string").alias("lang"),
            F.make_valid_utf8("text").alias("text"),
        )
        examples = examples.filter(F.isnotnull("lang") & F.col("text").rlike(r"\p{L}"))
        is_held_out = F.pmod(F.xxhash64("text"), _CALIBRATION_FOLDS) == 0
        train_counts, held_out_counts = (
            checkpoint_and_release_shuffle(_count_ngrams(examples.filter(split), order))
            for split in (~is_held_out, is_held_out)
        )
        counts = (
            train_counts.unionByName(held_out_counts)
            .groupBy("lang", "gram")
            .agg(F.sum("occurrences").alias("occurrences"))
        )
        calibration_model = cls(
            order, _fit_models(train_counts, order, discount, max_grams)
        )
        thresholds = (
            calibration_model._limits(examples.filter(is_held_out), false_rejections)
            if calibration_model.models
            else {}
        )
        return cls(order, _fit_models(counts, order, discount, max_grams), thresholds)

    def identify(self, docs: DataFrame) -> DataFrame:
        """Predict each row's language independently from its full text, even with null or duplicate IDs.

        Returns ``doc_id``, ``best_lang`` (ties broken alphabetically), its ``cross_entropy`` in bits per character,
        its ``probability`` among the known languages, a ``rejected`` flag, and ``lang`` (``und`` if rejected).
        The result is ``und`` with probability 0 if the text is null or has no letters, or if no models were trained.
        """
        min_entropy = F.array_min("bits")
        best_lang = F.get(
            nested_literal(list(self.models), "array<string>"),
            F.array_position("bits", min_entropy).cast("int") - 1,
        )
        odds = F.transform(
            "bits",
            lambda bits: F.pow(2, (F.col("cross_entropy") - bits) * F.col("length")),
        )
        threshold = F.get(
            nested_literal(self.limits, "map<string, array<double>>")[F.col("best")],
            _length_band(),
        )
        is_rejected = F.isnull("best") | F.coalesce(
            F.col("cross_entropy") > threshold, F.lit(False)
        )
        return (
            self._scored(docs.select("doc_id", F.make_valid_utf8("text").alias("text")))
            .withColumns({"best": best_lang, "cross_entropy": min_entropy})
            .select(
                "doc_id",
                F.coalesce("best", F.lit(UNDETERMINED)).alias("best_lang"),
                "cross_entropy",
                F.zeroifnull(
                    F.try_divide(F.lit(1), F.aggregate(odds, F.lit(0.0), F.try_add))
                ).alias("probability"),
                is_rejected.alias("rejected"),
                F.when(is_rejected, UNDETERMINED)
                .otherwise(F.col("best"))
                .alias("lang"),
            )
        )

    def _scored(self, df: DataFrame) -> DataFrame:
        """Replace ``text`` with ``length`` and ``bits`` (cross-entropy per model; null if the text has no letters)."""
        if isinstance(self.models, StoredModels):
            return self.models.scored(df, self.order)
        broadcast_models = df.sparkSession.sparkContext.broadcast(
            cloudpickle.dumps((self.order, list(self.models.values())))
        )

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            order, models = cloudpickle.loads(broadcast_models.value)
            for chunk in split_batches(batches, _PIECE_BYTES):
                texts = NormalisedTexts(chunk["text"], order)
                totals = np.zeros((len(models), len(chunk)))
                for ngrams, text_indices, ngram_indices in texts.grams():
                    for total, surprisals in zip(
                        totals, compute_surprisals(models, ngrams)
                    ):
                        total += np.bincount(
                            text_indices, surprisals[ngram_indices], len(chunk)
                        )
                cross_entropies = (totals / np.maximum(texts.lengths, 1)).T.tolist()
                scored = chunk.drop_columns("text").append_column(
                    "length", pa.array(texts.lengths)
                )
                yield scored.append_column(
                    "bits",
                    pa.array(
                        cross_entropies, pa.list_(pa.float64()), mask=~texts.has_letter
                    ),
                )

        passthrough_schema = df.drop("text").schema.toNullable().toDDL()
        return df.mapInArrow(
            score_batches, f"{passthrough_schema}, length long, bits array<double>"
        )

    def _limits(
        self, held_out: DataFrame, false_rejections: float
    ) -> dict[str, list[float | None]]:
        """Compute thresholds as split-conformal quantiles of held-out cross-entropy under the true language."""
        label_entropy = F.col("bits")[
            F.array_position(
                nested_literal(list(self.models), "array<string>"), F.col("lang")
            )
            - 1
        ]
        entropy_bin = F.ceil(label_entropy * _STEPS_PER_BIT) / _STEPS_PER_BIT
        band_window = Window.partitionBy("lang", "band")
        quantile_rank = (1 - false_rejections) * (F.sum("count").over(band_window) + 1)
        quantiles = (
            self._scored(held_out.filter(F.col("lang").isin(list(self.models))))
            .groupBy("lang", _length_band().alias("band"), entropy_bin.alias("step"))
            .count()
            .withColumn(
                "is_enough",
                F.sum("count").over(band_window.orderBy("step")) >= quantile_rank,
            )
            .filter("is_enough")
            .groupBy("lang", "band")
            .min("step")
        )
        thresholds = {
            (lang, band): threshold for lang, band, threshold in quantiles.collect()
        }
        return {
            lang: [thresholds.get((lang, band)) for band in range(_LENGTH_BANDS)]
            for lang in self.models
        }


def _length_band() -> Column:
    """Bucket text lengths by powers of four, since cross-entropy has higher variance for short texts."""
    return F.least(
        F.floor(F.log2(F.col("length") + 1) / 2), F.lit(_LENGTH_BANDS - 1)
    ).cast("int")


def _count_ngrams(examples: DataFrame, order: int) -> DataFrame:
    def emit_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in batch["lang"].unique():
                for chunk in split_batches(
                    [batch.filter(pc.equal(batch["lang"], lang))], _PIECE_BYTES
                ):
                    for ngrams, _, ngram_indices in NormalisedTexts(
                        chunk["text"], order
                    ).grams():
                        decoded = decode_ngrams(ngrams)
                        columns = {
                            "lang": pa.repeat(lang, len(decoded)),
                            "gram": decoded,
                            "count": np.bincount(ngram_indices),
                        }
                        yield pa.record_batch(columns)

    partial_counts = examples.mapInArrow(
        emit_partial_counts, "lang string, gram string, count long"
    )
    return partial_counts.groupBy("lang", "gram").agg(
        F.sum("count").alias("occurrences")
    )


def _fit_models(
    counts: DataFrame, order: int, discount: float, max_grams: int | None
) -> dict[str, CharacterModel] | StoredModels:
    """Fit one model per language in ``counts``, sorted by name. Return ``StoredModels`` if too large to broadcast."""
    languages = sorted(
        lang
        for (lang,) in counts.select("lang")
        .distinct()
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"the labels name more than {MAX_LANGUAGES} languages")
    if not languages:
        return {}
    estimates = checkpoint_and_release_shuffle(
        _estimate_kneser_ney(counts, order, discount)
    )
    if max_grams is not None:
        estimates = _prune_rare_ngrams(estimates, max_grams // len(languages))
    if estimates.count() > max_broadcast_rows(counts.sparkSession, numbers_per_row=1):
        return StoredModels.of(languages, estimates)
    arrow_table = estimates.select("lang", "gram", "probability").toArrow()
    language_tables = (
        (lang, arrow_table.filter(pc.field("lang") == lang)) for lang in languages
    )
    return {
        lang: CharacterModel.of(
            table["gram"].to_pylist(), table["probability"].to_numpy(), order
        )
        for lang, table in language_tables
    }


def _estimate_kneser_ney(
    highest_order_counts: DataFrame, order: int, discount: float
) -> DataFrame:
    """Estimate the discounted probability of every n-gram up to ``order``.

    The highest order uses raw counts; lower orders use continuation counts (distinct preceding characters).
    """
    ngram = F.col("gram")
    suffixes = [
        F.struct(
            F.substring(ngram, start + 1, order).alias("gram"),
            F.substring(ngram, start, 1).alias("before"),
        )
        for start in range(1, order)
    ]
    lower_order_counts = (
        highest_order_counts.select("lang", "occurrences", F.inline(F.array(*suffixes)))
        .groupBy("lang", "gram")
        .agg(
            F.sum("occurrences").alias("occurrences"),
            F.count_distinct("before").alias("count"),
        )
    )
    context_total = F.sum("count").over(
        Window.partitionBy("lang", F.left(ngram, F.length(ngram) - 1))
    )
    return (
        highest_order_counts.withColumn("count", F.col("occurrences"))
        .unionByName(lower_order_counts)
        .select(
            "lang",
            "gram",
            "occurrences",
            ((F.col("count") - discount) / context_total).alias("probability"),
        )
    )


def _prune_rare_ngrams(estimates: DataFrame, max_per_language: int) -> DataFrame:
    """Prune each language to at most ``max_per_language`` n-grams using the lowest power-of-two count cutoff."""
    bucketed = estimates.withColumn("grade", F.floor(F.log2("occurrences")))
    cumulative_count = F.sum("count").over(
        Window.partitionBy("lang").orderBy(F.desc("grade"))
    )
    retained_buckets = (
        bucketed.groupBy("lang", "grade")
        .count()
        .withColumn("so_far", cumulative_count)
        .filter(F.col("so_far") <= max_per_language)
    )
    return bucketed.join(
        F.broadcast(retained_buckets), ["lang", "grade"], "left_semi"
    ).select("lang", "gram", "probability")
