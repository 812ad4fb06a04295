"""Streaming jobs over the station change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chargeatlas.changes.feeds import change_sequence_key, is_deletion
from chargeatlas.changes.tables import create_station_cdc_table
from chargeatlas.models.stations import (
    deduplicate_documents,
    enrich_stations,
    region_or_unmatched,
    with_station_id,
)
from chargeatlas.operators.frames import union_all
from chargeatlas.operators.joins import broadcast_if_small
from chargeatlas.operators.lineage import materialise
from chargeatlas.operators.ordering import find_runs
from chargeatlas.plans.graph import Models
from chargeatlas.sources.store import TableStore, Version
from chargeatlas.sources.tables import STATION_CHANGES
from chargeatlas.streaming.base import AppendingJob, UpdatingJob, UpsertingJob
from chargeatlas.streaming.feed import deduplicate_changes


class LocatedUpdates(AppendingJob):
    """Deduplicated station updates, parsed and enriched with their region."""

    name = "located_station_updates"
    feed = STATION_CHANGES

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return deduplicate_changes(
            enrich_stations(
                stream_df.filter(~is_deletion()),
                self.models.region_index,
                keep=["change_id", "changed_at"],
            )
            .filter(F.isnotnull("station_id"))
            .select(
                "change_id",
                "station_id",
                "changed_at",
                "longitude",
                "latitude",
                "tla_name_key",
                F.size("covering").cast("long").alias("covering_boundaries"),
                "operative_kw",
            )
        )


class RegionCapacity(UpdatingJob):
    """Live station counts and power per region, updated incrementally from the stations changed in each batch."""

    name = "region_capacity"
    feed = STATION_CHANGES

    def __init__(self, store: TableStore, models: Models) -> None:
        super().__init__(store, models)
        self._stations = create_station_cdc_table(
            store, f"{self.name}_stations", self._describe
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Pass the stream through. The merge ignores duplicate and stale changes, so no streaming state is needed."""
        return stream_df

    def apply(self, batch: Version, batch_id: int) -> None:
        self._stations.start_from(
            lambda: deduplicate_documents(self.models.sources.stations)
        )
        self._stations.merge(self.store.rows(batch))
        self._stations.table.refresh_totals(self.name, self._total, ["tla_name_key"])

    def result(self) -> DataFrame:
        return self.store.read(self.name)

    def _describe(self, documents_df: DataFrame) -> DataFrame:
        enriched_df = enrich_stations(documents_df, self.models.region_index)
        return enriched_df.select(
            "station_id",
            region_or_unmatched(),
            "operative_groups",
            "operative_kw",
            "is_fast",
        )

    @staticmethod
    def _total(stations_df: DataFrame) -> DataFrame:
        return stations_df.groupBy("tla_name_key").agg(
            F.count("*").alias("station_count"),
            F.count_if(F.col("operative_groups") > 0).alias("working_station_count"),
            F.count_if("is_fast").alias("fast_station_count"),
            F.try_sum("operative_kw").alias("operative_kw"),
        )


class StationOutages(UpsertingJob):
    """Periods during which a station reported no operative connectors.

    Every status report is logged. Each batch recomputes from the log only the outages that are open or end at or
    after the station's earliest new report, so a late report can split, extend or end an outage.
    """

    name = "station_outages"
    feed = STATION_CHANGES
    keys = ("station_id", "start_change_id")
    sorted_by = "station_id"
    max_log_folders = 256

    def transform(self, stream_df: DataFrame) -> DataFrame:
        status = (
            F.when(is_deletion(), "REMOVED")
            .when(F.col("operative_groups") > 0, "RESTORED")
            .otherwise("DOWN")
        )
        enriched_df = enrich_stations(
            stream_df, keep=["change_id", "change_type", "changed_at"]
        )
        reports_df = enriched_df.select(
            "station_id", "changed_at", "change_id", status.alias("report")
        )
        return deduplicate_changes(
            reports_df.dropna(subset=["station_id", "changed_at"])
        )

    def apply(self, batch: Version, batch_id: int) -> None:
        log = self.store.current(self.batch_table)
        if log and len(log.folders) >= self.max_log_folders:
            self.store.write(
                log.table,
                self.store.rows(log).sortWithinPartitions(self.sorted_by),
                **log.notes,
            )
        if not log or log.notes["batch"] < batch_id:
            self.store.extend(batch, batch=batch_id)
        super().apply(batch, batch_id)

    def first_rows(self, batch_df: DataFrame) -> DataFrame:
        return _find_outages(batch_df)

    def revise(self, batch_df: DataFrame) -> tuple[DataFrame, DataFrame]:
        def get_earliest_changes(changes_df: DataFrame) -> DataFrame:
            return broadcast_if_small(
                changes_df.groupBy("station_id").agg(
                    F.min(change_sequence_key()).alias("since")
                )
            )

        station_filter = self.table.keys_of(batch_df)
        affected_df = materialise(
            self.table.read(station_filter)
            .join(get_earliest_changes(batch_df), "station_id")
            .filter("ended_at IS NULL OR ended_at >= since.changed_at")
        )
        starts_df = affected_df.selectExpr(
            "station_id", "started_at AS changed_at", "start_change_id AS change_id"
        )
        log_df = self.store.read(self.batch_table).filter(station_filter)
        reports_df = log_df.join(
            get_earliest_changes(union_all([batch_df, starts_df])), "station_id"
        )
        return affected_df, _find_outages(
            reports_df.filter(change_sequence_key() >= F.col("since"))
        )


def _find_outages(reports_df: DataFrame) -> DataFrame:
    runs_df = find_runs(
        reports_df,
        "station_id",
        ["changed_at", "change_id"],
        "report",
        lambda status: status == "DOWN",
    )
    return runs_df.select(
        F.col("first_event.change_id").alias("start_change_id"),
        "station_id",
        F.col("first_event.changed_at").alias("started_at"),
        F.col("next_event.changed_at").alias("ended_at"),
        F.col("event_count").alias("down_reports"),
        F.coalesce("next_event.report", F.lit("OPEN")).alias("outcome"),
    )


class StationBursts(UpsertingJob):
    """Station changes sessionised into bursts with gaps of under an hour, which can indicate faulty equipment.

    Bursts below ``min_changes`` are also stored, because a late change may merge them into one that qualifies.
    Changes within a clock hour always belong to the same burst and are pre-aggregated, so a station's window
    partition is bounded by the number of hours it spans rather than its number of changes.
    """

    name = "station_bursts"
    feed = STATION_CHANGES
    keys = ("station_id", "first_changed_at")
    sorted_by = "station_id"
    min_changes = 3

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return deduplicate_changes(
            with_station_id(stream_df)
            .select("station_id", "changed_at", "change_id")
            .dropna()
        )

    def first_rows(self, batch_df: DataFrame) -> DataFrame:
        return _merge_into_bursts(_aggregate_by_hour(batch_df))

    def revise(self, batch_df: DataFrame) -> tuple[DataFrame, DataFrame]:
        bounds_df = batch_df.groupBy("station_id").agg(
            F.min("changed_at").alias("since"), F.max("changed_at").alias("until")
        )
        affected_df = materialise(
            self.table.read(self.table.keys_of(batch_df))
            .join(broadcast_if_small(bounds_df), "station_id")
            .filter(
                "last_changed_at + INTERVAL 1 HOUR > since AND first_changed_at - INTERVAL 1 HOUR < until"
            )
        )
        return affected_df, _merge_into_bursts(
            union_all([_aggregate_by_hour(batch_df), affected_df])
        )

    def result(self) -> DataFrame:
        return super().result().filter(F.col("change_count") >= self.min_changes)


def _aggregate_by_hour(changes_df: DataFrame) -> DataFrame:
    return changes_df.groupBy(
        "station_id",
        F.col("changed_at").cast("date").alias("day"),
        F.hour("changed_at"),
    ).agg(
        F.min("changed_at").alias("first_changed_at"),
        F.max("changed_at").alias("last_changed_at"),
        F.count("*").alias("change_count"),
    )


def _merge_into_bursts(intervals_df: DataFrame) -> DataFrame:
    """Merge each station's intervals that overlap or are less than an hour apart."""
    station_window = Window.partitionBy("station_id").orderBy(
        "first_changed_at", "last_changed_at"
    )
    prev_max_end = F.max("last_changed_at").over(
        station_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals_df.withColumn(
            "follows_a_pause",
            F.col("first_changed_at") >= prev_max_end + F.expr("INTERVAL 1 HOUR"),
        )
        .withColumn("burst", F.count_if("follows_a_pause").over(station_window))
        .groupBy("station_id", "burst")
        .agg(
            F.min("first_changed_at").alias("first_changed_at"),
            F.max("last_changed_at").alias("last_changed_at"),
            F.sum("change_count").alias("change_count"),
        )
        .drop("burst")
    )
