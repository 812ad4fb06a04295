"""Anomaly scores for prioritising station records for manual review."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargeatlas.functions.sphere import AXES, Vector, distance_km, chord_to_km
from chargeatlas.geo.sites import with_unit_vector
from chargeatlas.learning.peers import with_peer_statistic
from chargeatlas.models.stations import stage_stations
from chargeatlas.operators.frames import named, union_all
from chargeatlas.operators.grid import bounding_ball
from chargeatlas.operators.lineage import materialise

# Maps each anomaly signal to its feature column.
_SIGNALS = {
    "power": "operative_kw",
    "position": "km_from_centre",
    "churn": "change_count",
    "movement": "moved_km",
}
_PEER_LEVELS = (
    ("operator_name", "tla_name_key"),
    ("operator_name",),
    ("tla_name_key",),
)
_MIN_PEERS = 20
_IQR_PER_STDDEV = 1.349
# Lower bound on the log-scale spread, so that low-variance peer groups do not inflate small differences.
_MIN_SPREAD = 0.5
# Conventional outlier threshold for robust z-scores.
REVIEW_THRESHOLD = 3.5


def score_stations(stations: DataFrame, changes: DataFrame) -> DataFrame:
    """Score each station's deviation from its peers in power, distance from centroid, change count and distance moved.

    Peers are grouped by operator and region, falling back to one of the two if the group is too small. Each
    score is a robust z-score of the log-transformed feature, counting only values above the peer median. Power
    also counts values below the median, unless the station is out of service. The overall score is the maximum
    of the four. Stations with no region are always flagged for review.
    """
    features = materialise(_compute_features(stations, changes))
    quartiles = F.struct(
        *(
            F.percentile_approx(F.log1p(column), [0.25, 0.5, 0.75]).alias(name)
            for name, column in _SIGNALS.items()
        )
    )

    def compute_score(name: str) -> Column:
        q1, median, q3 = (F.col(f"peers.{name}")[index] for index in range(3))
        spread = F.greatest((q3 - q1) / _IQR_PER_STDDEV, F.lit(_MIN_SPREAD))
        z_score = (F.log1p(_SIGNALS[name]) - median) / spread
        lower_tail_score = (
            F.when(F.col("operative_kw") > 0, -z_score)
            if name == "power"
            else F.lit(None)
        )
        return F.greatest(z_score, lower_tail_score, F.lit(0.0))

    highest = F.greatest(
        *(F.expr(f"({name}_score AS score, '{name}' AS signal)") for name in _SIGNALS)
    )
    reason = F.when(highest["score"] > REVIEW_THRESHOLD, highest["signal"]).when(
        F.isnull("tla_name_key"), "no_region"
    )
    return (
        with_peer_statistic(
            features, features, _PEER_LEVELS, quartiles, _MIN_PEERS, "peers"
        )
        .select(
            *features.columns,
            *named({f"{name}_score": compute_score(name) for name in _SIGNALS}),
        )
        .withColumns({"anomaly_score": highest["score"], "review_reason": reason})
    )


def _compute_features(stations: DataFrame, changes: DataFrame) -> DataFrame:
    """Compute per-station features. Stations with no region use the centroid of all stations that have one."""
    located = materialise(
        with_unit_vector(stations).selectExpr(
            "station_id",
            "upper(station_operator) AS operator_name",
            "tla_name_key",
            "operative_kw",
            *AXES,
        )
    )
    valid_changes = stage_stations(
        changes.filter(F.isnotnull("changed_at")), keep=["change_id"], details=()
    )
    change_positions = (
        with_unit_vector(valid_changes)
        .select("station_id", "change_id", *AXES)
        .distinct()
    )
    change_stats = (
        union_all([change_positions, located.select("station_id", *AXES)])
        .groupBy("station_id")
        .agg(F.count("change_id").alias("change_count"), *bounding_ball())
        .select(
            "station_id",
            "change_count",
            chord_to_km(2 * F.col("radius")).alias("moved_km"),
        )
    )
    vector_sum = F.struct(*(F.sum(axis).alias(axis) for axis in AXES))
    with_centroid = with_peer_statistic(
        located,
        located.dropna(subset="tla_name_key"),
        [["tla_name_key"]],
        vector_sum,
        1,
        "centre",
    )
    distance = distance_km(Vector.named(), Vector.named("centre.").direction())
    return (
        with_centroid.withColumn("km_from_centre", distance)
        .drop("centre", *AXES)
        .join(change_stats, "station_id")
    )
