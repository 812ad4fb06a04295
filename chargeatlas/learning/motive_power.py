"""Impute the plug-in class of vehicles whose motive power is missing from the register.

The model is a categorical naive Bayes classifier, trained in a single aggregation pass. Feature values are hashed
into a fixed number of buckets, so the model stays small enough to broadcast regardless of feature cardinality.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargeatlas.functions.text import trimmed_upper
from chargeatlas.learning.validation import ImputationResult, is_held_out
from chargeatlas.models.vehicles import EV_TYPES, ev_type
from chargeatlas.operators.frames import named
from chargeatlas.operators.joins import broadcast_if_small
from chargeatlas.operators.lineage import run_concurrently, materialise

OTHER = "OTHER"
CLASSES = (*EV_TYPES, OTHER)
_HASH_BUCKETS = 1 << 20
# Additive smoothing: the pseudocount for each feature value, split across classes in proportion to their priors.
_SMOOTHING_PSEUDOCOUNT = 0.5


def impute_motive_power(vehicles: DataFrame) -> ImputationResult:
    """Predict class probabilities for every staged vehicle from its model, type, usage, district and year."""
    features = {
        "model": [trimmed_upper("vehicle_make"), trimmed_upper("vehicle_model")],
        "model_family": [F.substring_index(trimmed_upper("vehicle_model"), " ", 1)],
        "role": [trimmed_upper("vehicle_type"), trimmed_upper("vehicle_usage")],
        "district": [F.col("district_name")],
        "year": [F.year("first_registration_month_date")],
    }
    buckets = {
        name: F.pmod(F.xxhash64(F.lit(name), *cols), F.lit(_HASH_BUCKETS))
        for name, cols in features.items()
    }
    known_class = F.when(
        F.isnotnull("motive_power"), F.coalesce(ev_type(), F.lit(OTHER))
    )
    encoded = vehicles.select(
        "vehicle_id", known_class.alias("known_class"), *named(buckets)
    )
    labelled = encoded.filter(F.isnotnull("known_class")).withColumn(
        "held_out", is_held_out("vehicle_id")
    )
    counts = materialise(
        labelled.unpivot(
            ["known_class", "held_out"], list(features), "feature", "bucket"
        )
        .groupBy("bucket", "held_out", "known_class")
        .count()
    )
    predictions, holdout_predictions = run_concurrently(
        vehicles.sparkSession,
        lambda: _classify(encoded, counts, features),
        lambda: _classify(
            labelled.filter("held_out"), counts.filter("NOT held_out"), features
        ),
    )
    majority_class_count = F.greatest(
        *(F.count_if(F.col("known_class") == label) for label in CLASSES)
    )
    validation = holdout_predictions.agg(
        F.count("*").alias("held_out_rows"),
        F.expr("avg(int(predicted_class != known_class)) AS error_rate"),
        (1 - F.try_divide(majority_class_count, F.count("*"))).alias(
            "baseline_error_rate"
        ),
    )
    return ImputationResult(predictions, validation)


def _classify(df: DataFrame, counts: DataFrame, features: Collection[str]) -> DataFrame:
    """Classify rows by multiplying each class prior by its feature likelihoods. Unseen feature values are ignored."""
    totals = dict(counts.groupBy("known_class").sum("count").collect())
    class_counts = {
        label: totals.get(label, 0) / len(features) + 1 for label in CLASSES
    }
    smoothing = _SMOOTHING_PSEUDOCOUNT / sum(class_counts.values())
    likelihoods = broadcast_if_small(
        counts.groupBy("bucket")
        .pivot("known_class", list(CLASSES))
        .sum("count")
        .withColumns(
            {
                label: F.zeroifnull(label) / count + smoothing
                for label, count in class_counts.items()
            }
        )
    )
    score_cols = {label: f"score_{label}" for label in CLASSES}
    scored = df.withColumns(
        {score_cols[label]: F.lit(count) for label, count in class_counts.items()}
    )
    for feature in features:
        scored = (
            scored.join(likelihoods, F.expr(f"{feature} = bucket"), "left")
            .withColumns(
                {
                    col: F.expr(f"{col} * coalesce({label}, 1)")
                    for label, col in score_cols.items()
                }
            )
            .drop("bucket", *CLASSES)
        )
    top_class = F.greatest(
        *(
            F.expr(f"({col} AS score, '{label}' AS label)")
            for label, col in score_cols.items()
        )
    )
    return scored.select(
        "vehicle_id",
        "known_class",
        top_class["label"].alias("predicted_class"),
        *(
            F.expr(f"{col} / ({' + '.join(score_cols.values())}) AS p_{label.lower()}")
            for label, col in score_cols.items()
        ),
    )
