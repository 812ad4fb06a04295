"""Streaming jobs over the vehicle register and its change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargeatlas.changes.feeds import is_deletion, is_late
from chargeatlas.models.balance import balance_from_counts
from chargeatlas.models.demand import count_registrations, demand_facts
from chargeatlas.models.vehicles import (
    BEV,
    PHEV,
    count_ev_type,
    ev_type,
    stage_vehicles,
)
from chargeatlas.sources.store import Version
from chargeatlas.sources.tables import REGISTER_COLUMNS, VEHICLE_CHANGES, VEHICLES
from chargeatlas.streaming.base import AppendingJob, UpdatingJob, UpsertingJob
from chargeatlas.streaming.feed import deduplicate_changes


class VehicleChangeLog(AppendingJob):
    """A typed, deduplicated log of register changes. Changes missing a vehicle ID or timestamp are quarantined."""

    name = "vehicle_change_log"
    feed = VEHICLE_CHANGES
    partition_by = ("verdict",)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        passthrough_cols = [
            "change_id",
            "change_type",
            "changed_at",
            is_late().alias("is_late"),
            F.struct(*REGISTER_COLUMNS).alias("raw"),
        ]
        verdict = (
            F.when(F.isnull("vehicle_id"), "no_id")
            .when(F.isnull("changed_at"), "no_time")
            .otherwise("accepted")
        )
        return (
            stage_vehicles(deduplicate_changes(stream_df), passthrough_cols)
            .withColumn("verdict", verdict)
            .withColumn("raw", F.when(F.col("verdict") != "accepted", F.col("raw")))
        )

    def result(self) -> DataFrame:
        return (
            super()
            .result()
            .filter(F.col("verdict") == "accepted")
            .drop("raw", "verdict")
        )

    def quarantine(self) -> DataFrame:
        """Return quarantined changes with their raw values and rejection reason."""
        rejected_df = super().result().filter(F.col("verdict") != "accepted")
        return rejected_df.select(
            "change_id",
            "change_type",
            "changed_at",
            "raw.*",
            F.col("verdict").alias("reason"),
        )


class LiveBalance(UpdatingJob):
    """The supply-demand balance for the register rows ingested so far, using static stations and boundaries.

    State holds one count per region and month. The balance table is small, so each batch rebuilds it in full.
    """

    name = "live_balance"
    feed = VEHICLES
    output_mode = "complete"

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return count_registrations(demand_facts(stage_vehicles(stream_df)))

    def apply(self, batch: Version, batch_id: int) -> None:
        models = self.models
        balance = balance_from_counts(
            models.regions, self.store.rows(batch), models.openings, models.settings
        )
        self.store.write(self.name, balance.rows, batch=batch_id)

    def result(self) -> DataFrame:
        return self.store.read(self.name)


class RegisterActivity(UpsertingJob):
    """Register change counts per district over seven-day event-time windows that slide daily at midnight."""

    name = "register_activity"
    feed = VEHICLE_CHANGES
    output_mode = "update"
    keys = ("district_name", "window_start")

    def transform(self, stream_df: DataFrame) -> DataFrame:
        changes_df = (
            stage_vehicles(
                stream_df.filter(~is_deletion()),
                keep=["change_id", "changed_at", is_late().alias("is_late")],
            )
            .select(
                "change_id",
                "changed_at",
                "is_late",
                "district_name",
                ev_type().alias("ev_type"),
            )
            .dropna(subset=["changed_at", "district_name"])
        )
        sliding_window = F.window("changed_at", "7 days", "1 day")
        return (
            deduplicate_changes(changes_df)
            .groupBy(
                "district_name",
                sliding_window["start"].cast("date").alias("window_start"),
            )
            .agg(
                F.count("*").alias("change_count"),
                count_ev_type(BEV).alias("bev_changes"),
                count_ev_type(PHEV).alias("phev_changes"),
                F.count_if("is_late").alias("late_changes"),
            )
        )

    def first_rows(self, batch_df: DataFrame) -> DataFrame:
        return batch_df

    def revise(self, batch_df: DataFrame) -> tuple[DataFrame, DataFrame]:
        return batch_df, batch_df
