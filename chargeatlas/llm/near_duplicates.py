"""Group near-duplicate documents into classes using weighted MinHash over TF-IDF shingles.

1. Deduplicate identical texts and compute each shingle's document frequency over the distinct texts.
2. Prune texts whose unique shingles alone put them below the threshold. Sample the rest with improved consistent
   weighted sampling (ICWS) and hash the samples into LSH bands.
3. Verify each text in an LSH bucket against the bucket's most representative text by weighted Jaccard
   similarity. A group of n near duplicates therefore costs about n comparisons.
4. If a comparison fails, other members of that bucket may still be similar. An exact prefix filter on the rarest
   shingles finds every edge between the classes involved, without capping buckets or comparing all their pairs.

A class is a connected component of the graph of verified pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from chargeatlas.llm.bundles import BundleStore
from chargeatlas.llm.columns import (
    wrap_rows_in_struct,
    replicate_rows,
    deduplicate_by_key,
    sha256_bytes,
)
from chargeatlas.llm.staging import checkpoint_and_release_shuffle
from chargeatlas.llm.weighted_sampling import band_hashes
from chargeatlas.llm.words import NGrams
from chargeatlas.operators.components import with_component
from chargeatlas.operators.joins import broadcast_if_small, lookup_join
from chargeatlas.operators.lineage import (
    materialise_with_count,
    materialise_with_metrics,
)

_ROUNDING_TOLERANCE = 1e-9
_TEXTS_PER_TILE = 256
_PROFILE_TYPE = pa.struct(
    {
        "total": pa.float64(),
        "rarity": pa.float64(),
        "bands": pa.list_(pa.int64()),
        "shingles": pa.list_(pa.int64()),
        "weights": pa.list_(pa.float64()),
        "slacks": pa.list_(pa.float64()),
    }
)
_TEXTS_SCHEMA = (
    "digest binary, first_id long, copies long, profile struct<total: double, rarity: double, bands: array<long>, "
    "shingles: array<long>, weights: array<double>, slacks: array<double>>"
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold, shingling and LSH parameters for near-duplicate detection.

    A shingle is ``shingle_words`` lower-cased, whitespace-separated words; a shorter text is one shingle. Among N
    distinct texts, a shingle's weight is ``(1 + ln tf) * (1 + ln(N / df) / ln N)``. Duplication must not drive a
    text's weights to zero, or its duplicates would go undetected. The IDF term therefore lies between 1 and 2, and
    df counts only the other texts with the shingle, with a minimum of one: a shingle unique to a pair is as rare as
    one unique to either text.
    With the default bands, a pair exactly at the threshold shares a bucket with probability 0.9996.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 20
    samples_per_band: int = 5

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.bands, self.samples_per_band) < 1
        ):
            raise ValueError(
                "the threshold lies in (0, 1], and the other parameters are positive"
            )

    @property
    def slack(self) -> float:
        """The maximum ratio of unshared to shared weight for a pair that meets the threshold."""
        return 1 / (self.threshold - _ROUNDING_TOLERANCE) - 1


def find_duplicate_classes(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``class_id`` (the smallest id in the class) and ``class_size`` (in rows) for each input row.

    Identical texts, including empty ones, always share a class, so duplicate rows do too. Each row with null text
    forms its own class. ``class_id`` is null only if no row in the class has an id.
    """
    return _assign_duplicate_classes(docs, similarity).select(
        "doc_id",
        F.coalesce("class_id", "doc_id").alias("class_id"),
        F.coalesce("class_size", F.lit(1)).alias("class_size"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one unchanged row per class, chosen by smallest id (nulls last), then smallest text hash."""
    is_representative = (F.col("digest") == F.col("kept_digest")) & F.col(
        "doc_id"
    ).eqNullSafe(F.col("class_id"))
    representatives = _assign_duplicate_classes(docs, similarity).filter(
        F.isnull("class_size") | is_representative
    )
    return deduplicate_by_key(
        representatives, "digest", F.coalesce("copies", F.lit(1)) > 1
    ).select("row.*")


def _assign_duplicate_classes(
    docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Join each row to its class columns, which are null for rows already ruled out as duplicates."""
    texts = _build_text_profiles(docs, similarity)
    members = checkpoint_and_release_shuffle(
        _with_class(
            texts.drop("profile"),
            texts.select("digest", "profile.*").dropna(),
            similarity,
        )
    )
    representative = F.min(F.struct(F.isnull("first_id"), "first_id", "digest"))
    classes = members.groupBy("class").agg(
        representative["first_id"].alias("class_id"),
        representative["digest"].alias("kept_digest"),
        F.sum("copies").alias("class_size"),
        F.count("*").alias("texts"),
    )
    assignments = lookup_join(
        members.select("digest", "copies", "class"),
        classes,
        "class",
        "inner",
        uses="texts",
    )
    rows = wrap_rows_in_struct(
        docs, doc_id=F.col("doc_id").cast("long"), digest=sha256_bytes("text")
    )
    return lookup_join(
        rows, assignments.drop("class", "texts"), "digest", "left", uses="copies"
    )


def _build_text_profiles(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return the distinct texts that have exact duplicates or may have near duplicates; only the latter get a profile."""
    observation = Observation()
    bundles = BundleStore(
        docs.filter(F.isnotnull("text"))
        .groupBy("text")
        .agg(
            F.min("doc_id").cast("long").alias("first_id"), F.count("*").alias("copies")
        )
        .observe(observation, F.count("*").alias("texts"))
        .select(
            sha256_bytes("text").alias("digest"),
            "first_id",
            "copies",
            F.lower("text").alias("text"),
        )
    )
    profile_fn = partial(_profile_bundle, similarity, max(observation.get["texts"], 2))
    return checkpoint_and_release_shuffle(
        bundles.map_with_frequencies(
            similarity.shingle_words, True, profile_fn, _TEXTS_SCHEMA
        ).drop("bundle")
    )


def _profile_bundle(
    similarity: SimilarityConfig,
    corpus_size: int,
    rows: pa.RecordBatch,
    shingles: NGrams,
    frequencies: np.ndarray,
) -> pa.Table:
    text_indices, key_indices, term_freqs = shingles.counts()
    keys = shingles.keys[key_indices]
    doc_freqs = frequencies[key_indices]
    weights = (1 + np.log(term_freqs)) * (
        2 - np.log(np.maximum(doc_freqs - 1, 1)) / np.log(corpus_size)
    )
    totals, shared_totals = (
        np.bincount(text_indices, values, len(rows))
        for values in (weights, weights * (doc_freqs > 1))
    )
    is_candidate = (shared_totals > 0) & (
        totals - shared_totals <= similarity.slack * shared_totals
    )
    offsets = np.searchsorted(text_indices, np.arange(len(rows) + 1))

    def build_profile(text_index: int) -> dict[str, object]:
        indices = np.arange(offsets[text_index], offsets[text_index + 1])
        # Sort by ascending document frequency, then by hash, so that every text uses the same order.
        sorted_indices = indices[np.argsort(doc_freqs[indices], kind="stable")]
        sorted_indices = sorted_indices[doc_freqs[sorted_indices] > 1]
        # For each shingle, the slack this text consumes if it is the pair's first shared shingle.
        slacks = totals[text_index] / np.cumsum(weights[sorted_indices][::-1])[::-1] - 1
        bands = band_hashes(
            keys[indices],
            weights[indices],
            similarity.bands,
            similarity.samples_per_band,
        )
        return {
            "total": totals[text_index],
            "rarity": -np.log(doc_freqs[indices]).mean(),
            "bands": bands.view(np.int64),
            "shingles": keys[sorted_indices].view(np.int64),
            "weights": weights[sorted_indices],
            "slacks": slacks[slacks <= similarity.slack],
        }

    selected_indices = np.flatnonzero(is_candidate | (rows["copies"].to_numpy() > 1))
    profiles = pa.array(
        [build_profile(i) if is_candidate[i] else None for i in selected_indices],
        _PROFILE_TYPE,
    )
    return pa.table(rows.drop_columns("text").take(selected_indices)).append_column(
        "profile", profiles
    )


def _with_class(
    members: DataFrame, profiles: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    is_match = F.col("similarity") >= similarity.threshold - _ROUNDING_TOLERANCE
    scored_pairs, metrics = materialise_with_metrics(
        _compared(_generate_bucket_pairs(profiles), profiles),
        failed=F.count_if(~is_match),
    )
    labelled = with_component(members, "digest", scored_pairs.filter(is_match))
    if metrics["failed"]:
        labelled = checkpoint_and_release_shuffle(labelled)
        pairs, pair_count = materialise_with_count(
            _generate_cross_component_pairs(
                labelled, scored_pairs.filter(~is_match), profiles, similarity
            )
        )
        if pair_count:
            edges = (
                _compared(pairs, profiles)
                .filter(is_match)
                .selectExpr("component_a AS a", "component_b AS b")
            )
            return with_component(labelled, "component", edges, "class")
    return labelled.withColumnRenamed("component", "class")


def _generate_bucket_pairs(profiles: DataFrame) -> DataFrame:
    """Pair each text ``a`` with the pivot ``b`` of each of its LSH buckets: the text with the most common shingles."""
    entries = profiles.select("digest", "rarity", F.explode("bands").alias("bucket"))
    pivots = (
        entries.groupBy("bucket")
        .agg(
            F.min(F.struct("rarity", "digest"))["digest"].alias("b"),
            F.count("*").alias("size"),
        )
        .filter("size > 1")
    )
    pairs = lookup_join(entries, pivots, "bucket", "inner", uses="size").select(
        F.col("digest").alias("a"), "b"
    )
    return checkpoint_and_release_shuffle(pairs.filter("a != b").distinct())


def _generate_cross_component_pairs(
    labelled: DataFrame,
    failed: DataFrame,
    profiles: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Generate all candidate pairs that could connect two components involved in failed comparisons.

    For a similar pair, the two texts' slacks at their first shared shingle sum to at most ``similarity.slack``.
    """
    failed_digests = broadcast_if_small(
        failed.select(F.explode(F.array("a", "b")).alias("digest")).distinct()
    )
    affected_components = broadcast_if_small(
        labelled.join(failed_digests, "digest").select("component").distinct()
    )
    affected_texts = broadcast_if_small(
        labelled.join(affected_components, "component").select("digest", "component")
    )
    prefix = F.arrays_zip(
        F.slice("shingles", 1, F.size("slacks")).alias("shingle"),
        F.col("slacks").alias("slack"),
    )
    entries = profiles.join(affected_texts, "digest").select(
        "digest", "component", F.inline(prefix)
    )
    min_slack_entry = F.min(F.struct("slack", "component"))
    cross_component_shingles = (
        entries.groupBy("shingle")
        .agg(
            min_slack_entry.alias("lead"),
            F.count("*").alias("texts"),
            F.ceil(F.count("*") / _TEXTS_PER_TILE).alias("tiles"),
            (F.min("component") != F.max("component")).alias("is_contested"),
        )
        .filter("is_contested")
    )
    candidates = lookup_join(
        entries, cross_component_shingles, "shingle", "inner", uses="texts"
    )
    candidates = checkpoint_and_release_shuffle(
        candidates.filter(F.col("slack") + F.col("lead.slack") <= similarity.slack)
    )

    def project_join_side(rows: DataFrame, side: str) -> DataFrame:
        side_columns = (
            f"digest AS {side}",
            f"component AS component_{side}",
            f"slack AS slack_{side}",
        )
        return rows.selectExpr(
            "shingle",
            "tile",
            *side_columns,
            f"component = lead.component AS leads_{side}",
        )

    # Avoid joining the minimum-slack (``lead``) component to itself, and salt frequent shingles by tile to limit skew.
    replicated_non_lead = replicate_rows(
        candidates.filter("component != lead.component"), F.col("tiles"), "tile"
    )
    salted_candidates = candidates.withColumn(
        "tile", F.pmod(F.xxhash64("digest"), "tiles")
    )
    return (
        project_join_side(replicated_non_lead, "a")
        .join(project_join_side(salted_candidates, "b"), ["shingle", "tile"])
        .filter(F.col("slack_a") + F.col("slack_b") <= similarity.slack)
        .filter("leads_b OR component_a < component_b")
        .select("a", "b", "component_a", "component_b")
        .distinct()
    )


def _compared(pairs: DataFrame, profiles: DataFrame) -> DataFrame:
    """Add the weighted Jaccard ``similarity`` to each pair. The total weights account for unshared shingles."""

    def select_vectors(side: str) -> DataFrame:
        return profiles.selectExpr(
            f"digest AS {side}", f"struct(total, shingles, weights) AS of_{side}"
        )

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            similarities = pa.array(
                map(_weighted_jaccard, batch["of_a"], batch["of_b"]), pa.float64()
            )
            yield batch.drop_columns(["of_a", "of_b"]).append_column(
                "similarity", similarities
            )

    joined = pairs
    for side in "ab":
        referenced_vectors = select_vectors(side).join(
            pairs.groupBy(side).count(), side
        )
        joined = lookup_join(
            joined, referenced_vectors, side, "inner", uses="count", may_broadcast=False
        ).drop("count")
    schema = f"{pairs.schema.toNullable().toDDL()}, similarity double"
    return joined.select(*pairs.columns, "of_a", "of_b").mapInArrow(
        score_batches, schema
    )


def _weighted_jaccard(a: pa.StructScalar, b: pa.StructScalar) -> float:
    _, indices_a, indices_b = np.intersect1d(
        a["shingles"].values,
        b["shingles"].values,
        assume_unique=True,
        return_indices=True,
    )
    intersection = np.minimum(
        a["weights"].values.to_numpy()[indices_a],
        b["weights"].values.to_numpy()[indices_b],
    ).sum()
    return intersection / (a["total"].as_py() + b["total"].as_py() - intersection)
