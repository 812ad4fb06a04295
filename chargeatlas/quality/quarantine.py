"""Split a source into valid staged rows and quarantined raw rows with rejection reasons."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargeatlas.models.stations import stage_stations
from chargeatlas.models.vehicles import stage_vehicles
from chargeatlas.operators.joins import broadcast_if_small
from chargeatlas.operators.lineage import run_concurrently, materialise
from chargeatlas.sources.store import TableStore


class Split(NamedTuple):
    """The accepted and rejected rows of a source. Each source row appears in exactly one of the two."""

    accepted: DataFrame
    rejected: DataFrame

    def store(self, store: TableStore, entity: str) -> DataFrame:
        """Write ``accepted_<entity>`` and ``quarantined_<entity>``, and return the quarantined rows."""
        _, quarantined_df = run_concurrently(
            store.spark,
            lambda: store.write(f"accepted_{entity}", self.accepted),
            lambda: store.write(f"quarantined_{entity}", self.rejected),
        )
        return quarantined_df


def _find_duplicates(df: DataFrame, column: str, flag_column: str) -> DataFrame:
    """Return the duplicate non-null values of ``column``, flagged with ``flag_column``.

    Aggregating and joining back handles skewed keys better than a window function.
    """
    counts = df.filter(F.isnotnull(column)).groupBy(column).count()
    return broadcast_if_small(
        counts.filter(F.col("count") > 1).select(column, F.lit(True).alias(flag_column))
    )


def _rejection_reasons(rules: Mapping[str, Column]) -> Column:
    return F.concat_ws(
        ",", *(F.when(condition, reason) for reason, condition in rules.items())
    )


def split_register(register: DataFrame, regions: DataFrame) -> Split:
    """Reject vehicles with an invalid or duplicate ID, an invalid month, an unknown region or no motive power."""
    staged_df = stage_vehicles(
        register, keep=[F.struct(*register.columns).alias("raw")]
    )
    official_regions = broadcast_if_small(
        regions.select(
            F.col("tla_name").alias("district_name"), F.lit(True).alias("is_official")
        )
    )
    rejection_rules = {
        "bad_id": F.isnull("vehicle_id"),
        "repeated_id": F.col("is_repeated"),
        "bad_month": F.isnull("first_registration_month_date")
        | ~F.col("first_registration_month").between(1, 12),
        "unknown_region": F.isnull("is_official"),
        "no_motive_power": F.isnull("motive_power"),
    }
    checked_df = (
        staged_df.join(
            _find_duplicates(staged_df, "vehicle_id", "is_repeated"),
            "vehicle_id",
            "left",
        )
        .join(official_regions, "district_name", "left")
        .withColumn("reasons", _rejection_reasons(rejection_rules))
    )
    is_valid = F.col("reasons") == ""
    return Split(
        checked_df.filter(is_valid).select(staged_df.drop("raw").columns),
        checked_df.filter(~is_valid).select("raw.*", "reasons"),
    )


def split_stations(documents: DataFrame) -> Split:
    """Reject documents that are not JSON objects or that lack a unique ID, a unique global ID, a point or a date."""
    staged_df = materialise(
        stage_stations(
            documents, keep=["station_cols", F.isnotnull("document").alias("is_object")]
        )
    )
    rejection_rules = {
        "bad_id": F.isnull("station_id"),
        "repeated_id": F.col("has_repeated_id"),
        "no_global_id": F.isnull("station_global_id"),
        "repeated_global_id": F.col("has_repeated_global_id"),
        "no_point": F.isnull("point_lon"),
        "bad_date": F.isnull("first_operation_date"),
    }
    checked_df = (
        staged_df.join(
            _find_duplicates(staged_df, "station_id", "has_repeated_id"),
            "station_id",
            "left",
        )
        .join(
            _find_duplicates(staged_df, "station_global_id", "has_repeated_global_id"),
            "station_global_id",
            "left",
        )
        .withColumn(
            "reasons",
            F.when(F.col("is_object"), _rejection_reasons(rejection_rules)).otherwise(
                "not_an_object"
            ),
        )
    )
    is_valid = F.col("reasons") == ""
    return Split(
        checked_df.filter(is_valid).select(
            staged_df.drop("station_cols", "is_object").columns
        ),
        checked_df.filter(~is_valid).select("station_id", "station_cols", "reasons"),
    )
