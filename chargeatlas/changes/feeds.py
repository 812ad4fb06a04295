"""Change data capture (CDC) logic shared by all change feed consumers.

A change is valid if it has an id and a ``changed_at``. Changes for each id apply after the snapshot,
ordered by ``changed_at``, then ``change_id``, regardless of publication time. Rows with the same
``change_id`` are duplicates. ``DELETE`` removes the record, and any other type upserts the full record.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import date
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargeatlas.functions.months import truncate_to_month
from chargeatlas.models.vehicles import vehicle_id
from chargeatlas.operators.frames import union_all
from chargeatlas.operators.lineage import materialise, materialise_with_count
from chargeatlas.sources.keyed import KeyedTable

Transform = Callable[[DataFrame], DataFrame]


def is_deletion() -> Column:
    return F.col("change_type").eqNullSafe("DELETE")


def is_late() -> Column:
    """Return whether a change was published more than 24 hours after its event time."""
    return F.expr("published_at > changed_at + INTERVAL 24 HOURS")


def change_sequence_key() -> Column:
    """Return the sort key that orders changes for the same id."""
    return F.struct("changed_at", "change_id")


def start_of_day(day: date) -> Column:
    """Return midnight at the start of ``day`` as a timestamp without a time zone."""
    return F.lit(day.isoformat()).cast("timestamp_ntz")


def with_vehicle_id(register: DataFrame) -> DataFrame:
    """Add a normalised ``vehicle_id`` to raw register rows, so that ``007`` and ``7.0`` map to the same vehicle."""
    return register.select(vehicle_id().alias("vehicle_id"), "*")


def split_into_batches(feed: DataFrame, cuts: Sequence[date]) -> list[DataFrame]:
    """Split a feed by ``published_at`` at the given cutoff dates. Each row belongs to exactly one batch."""
    published_at = F.col("published_at")
    return [
        feed.filter(
            published_at >= start_of_day(start_date) if start_date else F.lit(True)
        ).filter(published_at < start_of_day(end_date) if end_date else F.lit(True))
        for start_date, end_date in pairwise([None, *sorted(cuts), None])
    ]


def compute_timeliness_metrics(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Compute change counts, duplicate counts and latency metrics per feed and publication month."""
    change_keys = ["change_id", "changed_at", "published_at"]
    delay_seconds = (F.col("published_at") - F.col("changed_at")).cast("decimal(20,6)")
    return (
        union_all(
            df.select(F.lit(name).alias("feed"), *change_keys)
            for name, df in feeds.items()
        )
        .groupBy("feed", *change_keys)
        .count()
        .groupBy("feed", truncate_to_month(F.col("published_at")).alias("month_date"))
        .agg(
            F.count("*").alias("change_count"),
            F.sum(F.col("count") - 1).alias("redelivered_copies"),
            F.count_if(F.isnull("changed_at")).alias("undated_changes"),
            F.count_if(is_late()).alias("late_changes"),
            F.count_if(
                truncate_to_month(F.col("changed_at"))
                < truncate_to_month(F.col("published_at"))
            ).alias("restating_changes"),
            (F.max(delay_seconds).cast("double") / 3600).alias("longest_delay_hours"),
        )
    )


class CdcTable:
    """A stored table kept in sync with a change feed, regardless of arrival order, batching or replays.

    ``add_key`` adds the key column to raw records. ``transform`` converts raw records, with their
    ``change_id``, into table rows. The sequence key of each id's latest change is retained as a tombstone
    after a deletion, so older late-arriving changes are ignored. ``settings`` is the configuration that
    ``transform`` depends on: rows built with different settings must not be mixed.
    """

    def __init__(
        self,
        table: KeyedTable,
        add_key: Transform,
        transform: Transform,
        settings: object = None,
    ) -> None:
        self.table = table
        (self._key,) = table.keys
        self._identify = add_key
        self._derive = transform
        self._settings = repr(settings)
        if (
            stored_settings := self.table.notes.get("settings", self._settings)
        ) != self._settings:
            raise ValueError(
                f"{table.name} was built under {stored_settings}; use a new target for other settings"
            )

    def start_from(self, load_snapshot: Callable[[], DataFrame]) -> None:
        """Initialise the table from a snapshot. If the table already exists, the snapshot is not loaded."""
        if not self.table.exists:
            initial_df = self._derive(
                load_snapshot().withColumn("change_id", F.lit(None).cast("long"))
            )
            sequence_key = F.lit(None).cast(
                "struct<changed_at:timestamp_ntz,change_id:long>"
            )
            self.table.create(
                initial_df.withColumn("_position", sequence_key),
                settings=self._settings,
            )

    def merge(self, batch: DataFrame) -> None:
        """Apply each key's latest change if it is newer than the stored version. Skip the write if there are none."""
        valid_changes = self._identify(batch).dropna(subset=[self._key, "changed_at"])
        has_history = self.table.notes["revision"] > 0
        if has_history and self.table.sorted_by:
            # The keys are read up front to prune the history scan. Materialise to avoid parsing each record twice.
            valid_changes = materialise(valid_changes)
        latest = (
            valid_changes.groupBy(self._key)
            .agg(
                F.max_by(F.struct(*batch.columns), change_sequence_key()).alias(
                    "change"
                )
            )
            .select(self._key, "change.*")
            .withColumn("_position", change_sequence_key())
        )
        if has_history:
            markers = self.table.markers().filter(self.table.keys_of(valid_changes))
            applied = markers.selectExpr(
                f"{self._key} AS _applied_id", "_position AS _applied"
            )
            latest = latest.join(
                applied,
                F.expr(f"{self._key} = _applied_id AND _position <= _applied"),
                "left_anti",
            )
        pending_changes, change_count = materialise_with_count(latest)
        if change_count:
            upserts = pending_changes.filter(~is_deletion()).select(batch.columns)
            self.table.replace(
                pending_changes.select(self._key, "_position"), self._derive(upserts)
            )

    def read(self) -> DataFrame:
        return self.table.read().drop("_position")
