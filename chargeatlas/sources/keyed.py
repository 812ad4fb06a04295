"""Merge-on-read tables that support upserts and deletes by key without a full rewrite."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from chargeatlas.operators.frames import union_all
from chargeatlas.operators.joins import materialise_with_size_check, max_broadcast_rows
from chargeatlas.operators.lineage import materialise, materialise_with_count
from chargeatlas.operators.screening import BloomFilter
from chargeatlas.sources.store import TableStore

_MAX_IN_LIST_KEYS = 1000
# Write amplification limit: early compaction rewrites at most this many rows per key replaced since the last one.
_REWRITES_PER_MARKER = 10


def build_pushdown_filter(df: DataFrame, key: str) -> Column:
    """Build a Parquet pushdown predicate matching all non-null ``key`` values in ``df``, and possibly others."""
    values = [
        value
        for (value,) in df.select(key)
        .dropna()
        .distinct()
        .limit(_MAX_IN_LIST_KEYS + 1)
        .collect()
    ]
    if len(values) <= _MAX_IN_LIST_KEYS:
        return F.col(key).isin(values)
    return F.col(key).between(*df.agg(F.min(key), F.max(key)).first())


class KeyedTable:
    """A merge-on-read table with upserts and deletes by key.

    Each load appends a revision containing a delete marker (tombstone) for every replaced key, plus the new rows
    for those keys. Reads filter out rows superseded by a later marker, so a load writes only the changes and
    takes effect in a single commit.

    Compaction removes superseded rows after ``max_revisions`` loads. It runs earlier if there are too many
    markers to broadcast, which forces reads to shuffle the marked rows, and enough to justify a rewrite.
    Set ``sorted_by`` to a key column to sort the files and enable data skipping on selective reads.
    """

    def __init__(
        self,
        store: TableStore,
        name: str,
        keys: Sequence[str],
        max_revisions: int = 32,
        sorted_by: str | None = None,
    ) -> None:
        self.store = store
        self.name = name
        self.keys = list(keys)
        self.max_revisions = max_revisions
        self.sorted_by = sorted_by

    @property
    def exists(self) -> bool:
        return self.store.exists(self.name)

    @property
    def notes(self) -> dict[str, Any]:
        return self.store.notes(self.name)

    def create(self, df: DataFrame, **notes: Any) -> None:
        """Write the initial revision. Duplicate and null keys are allowed."""
        initial_df = self._in_order(_with_revision(df, 0, is_marker=False))
        self.store.write(self.name, initial_df, revision=0, compacted_at=0, **notes)

    def replace(self, markers: DataFrame, df: DataFrame, **notes: Any) -> None:
        """Delete all rows for the keys in ``markers`` and insert ``df``. ``markers`` must have one row per key."""
        if self._is_due_for_compaction():
            self.compact()
        previous_notes = self.notes
        metrics = Observation()
        revision = previous_notes["revision"] + 1
        batch = union_all(
            [
                _with_revision(df, revision, is_marker=False),
                _with_revision(markers, revision, is_marker=True),
            ]
        )
        draft = self.store.draft(
            self.name,
            self._in_order(batch.observe(metrics, F.count_if("_is_marker").alias("n"))),
        )
        progress = {
            "revision": revision,
            "new_markers": previous_notes.get("new_markers", 0) + metrics.get["n"],
        }
        self.store.extend(draft, **(previous_notes | notes | progress))

    def synchronise(self, snapshot: DataFrame) -> None:
        """Update the table to match ``snapshot``, writing only the changed rows. Keys must be unique."""
        if not self.exists:
            self.create(snapshot)
            return
        changes, change_count = materialise_with_count(
            union_all(
                [
                    snapshot.withColumn("_sign", F.lit(1)),
                    self.read().withColumn("_sign", F.lit(-1)),
                ]
            )
            .groupBy(snapshot.columns)
            .agg(F.sum("_sign").alias("_sign"))
            .filter("_sign != 0")
        )
        if change_count:
            self.replace(
                changes.select(self.keys).distinct(),
                changes.filter("_sign > 0").drop("_sign"),
            )

    def read(self, keys: Column | str = "true") -> DataFrame:
        """Return the current rows, optionally filtered by a predicate on the key columns."""
        return self._live_rows(keys).drop("_revision", "_is_marker")

    def markers(self) -> DataFrame:
        """Return the delete markers from previous loads, including any non-key columns written with them."""
        return self.store.read(self.name).filter("_is_marker")

    def compact(self) -> None:
        """Rewrite the table without superseded rows, retaining the latest marker per key, even for deleted keys."""
        markers = self.markers()
        latest_df = markers.groupBy(self.keys).agg(
            F.max_by(F.struct(*markers.columns), "_revision").alias("marker")
        )
        compacted_df = union_all([self._live_rows(), latest_df.select("marker.*")])
        progress = {"compacted_at": self.notes["revision"], "new_markers": 0}
        self.store.write(
            self.name, self._in_order(compacted_df), **(self.notes | progress)
        )

    def refresh_totals(
        self,
        name: str,
        aggregate: Callable[[DataFrame], DataFrame],
        group_cols: Sequence[str],
    ) -> DataFrame:
        """Incrementally refresh the aggregate table ``name`` by adding new rows and subtracting superseded ones.

        The measures returned by ``aggregate`` must be additive across keys. The last processed revision is stored
        with the result, so the refresh resumes correctly wherever a previous run stopped.
        """
        revision = self.notes["revision"]
        last_processed = self.store.notes(name).get("revision", -1)
        if last_processed == revision:
            return self.store.read(name)
        if last_processed < self.notes["compacted_at"]:
            return self.store.write(name, aggregate(self.read()), revision=revision)
        totals = self.store.read(name)
        measures = [field for field in totals.schema if field.name not in group_cols]
        added, removed = map(aggregate, self._changes_since(last_processed))
        updated_totals = (
            union_all(
                [
                    totals,
                    added,
                    removed.withColumns(
                        {field.name: -F.col(field.name) for field in measures}
                    ),
                ]
            )
            .groupBy(*group_cols)
            .agg(
                *(
                    F.sum(field.name).cast(field.dataType).alias(field.name)
                    for field in measures
                )
            )
            .filter(" OR ".join(f"{field.name} != 0" for field in measures))
        )
        return self.store.write(name, updated_totals, revision=revision)

    def keys_of(self, df: DataFrame) -> Column:
        """Build a pushdown predicate for the ``sorted_by`` values in ``df``. Matches all rows of an unsorted table."""
        return (
            build_pushdown_filter(df, self.sorted_by) if self.sorted_by else F.lit(True)
        )

    def _is_due_for_compaction(self) -> bool:
        notes = self.notes
        if notes["revision"] - notes["compacted_at"] >= self.max_revisions:
            return True
        marker_count = notes.get("new_markers", 0)
        if not marker_count or marker_count <= max_broadcast_rows(
            self.store.spark, len(self.keys) + 1
        ):
            return False
        return self.store.read(self.name).count() <= _REWRITES_PER_MARKER * marker_count

    def _in_order(self, df: DataFrame) -> DataFrame:
        return df.sortWithinPartitions(self.sorted_by) if self.sorted_by else df

    def _live_rows(self, keys: Column | str = "true") -> DataFrame:
        df = self.store.read(self.name).filter(keys).filter("NOT _is_marker")
        notes = self.notes
        if notes["revision"] == notes["compacted_at"]:
            return df
        markers, bloom_filter = self._lookup(
            self._marks(keys).filter(F.col("_marked_at") > notes["compacted_at"])
        )
        is_superseded = self._is_marked() & F.expr("_marked_at > _revision")
        if bloom_filter is None:
            return df.join(markers, is_superseded, "left_anti")
        flagged_df = bloom_filter.with_verdict(df, self.keys, "_may_be_marked")
        may_be_superseded = F.col("_may_be_marked") & (
            F.col("_revision") < notes["revision"]
        )
        verified_df = flagged_df.filter(may_be_superseded).join(
            markers, is_superseded, "left_anti"
        )
        return union_all([flagged_df.filter(~may_be_superseded), verified_df]).drop(
            "_may_be_marked"
        )

    def _lookup(self, markers: DataFrame) -> tuple[DataFrame, BloomFilter | None]:
        """Materialise the markers and add a join hint.

        If they are too large to broadcast, also return a Bloom filter so that unmarked rows can skip the shuffle.
        """
        materialised_df, is_small, metrics = materialise_with_size_check(
            markers, marks=F.count("*")
        )
        if is_small:
            return materialised_df.hint("broadcast"), None
        marker_keys = materialised_df.select(*(f"_marked_{key}" for key in self.keys))
        return materialised_df.hint("merge"), BloomFilter.of(
            marker_keys, metrics["marks"]
        )

    def _changes_since(self, revision: int) -> tuple[DataFrame, DataFrame]:
        """Return the rows added and the rows removed since ``revision``."""
        key_filter = self.keys_of(
            self.store.read(self.name).filter(F.col("_revision") > revision)
        )
        markers, bloom_filter = self._lookup(
            self._marks(key_filter)
            .groupBy(*(f"_marked_{key}" for key in self.keys))
            .agg(
                F.max("_marked_at").alias("_last"),
                F.expr(
                    f"max(if(_marked_at <= {revision}, _marked_at, 0)) AS _last_seen"
                ),
            )
            .filter(F.col("_last") > revision)
        )
        is_added = f"_revision > {revision} AND _revision >= coalesce(_last, 0)"
        is_removed = f"_revision BETWEEN _last_seen AND {revision}"
        df = self.store.read(self.name).filter(key_filter).filter("NOT _is_marker")
        if bloom_filter is not None:
            flagged_df = bloom_filter.with_verdict(df, self.keys, "_may_be_marked")
            df = flagged_df.filter(f"_may_be_marked OR _revision > {revision}").drop(
                "_may_be_marked"
            )
        changes = materialise(
            df.join(markers, self._is_marked(), "left").filter(
                f"({is_added}) OR ({is_removed})"
            )
        )
        return changes.filter(is_added), changes.filter(is_removed)

    def _marks(self, keys: Column | str) -> DataFrame:
        markers = self.markers().filter(keys)
        return markers.selectExpr(
            *(f"{key} AS _marked_{key}" for key in self.keys), "_revision AS _marked_at"
        )

    def _is_marked(self) -> Column:
        return F.expr(" AND ".join(f"{key} = _marked_{key}" for key in self.keys))


def _with_revision(df: DataFrame, revision: int, is_marker: bool) -> DataFrame:
    return df.withColumns(
        {"_revision": F.lit(revision).cast("long"), "_is_marker": F.lit(is_marker)}
    )
