"""Entry points that stream all available data from a table in ``source`` and return the stored result.

Rerunning a job with the same ``target`` resumes from its checkpoint and processes any new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chargeatlas.plans.graph import Models
from chargeatlas.settings import Settings
from chargeatlas.sources.store import TableStore
from chargeatlas.streaming.base import StreamJob
from chargeatlas.streaming.feed import replay
from chargeatlas.streaming.register import (
    LiveBalance,
    RegisterActivity,
    VehicleChangeLog,
)
from chargeatlas.streaming.stations import (
    LocatedUpdates,
    RegionCapacity,
    StationBursts,
    StationOutages,
)

BATCHES = 3
STREAM_JOBS = (
    VehicleChangeLog,
    LiveBalance,
    RegisterActivity,
    LocatedUpdates,
    RegionCapacity,
    StationOutages,
    StationBursts,
)


def _catch_up(
    job: type[StreamJob],
    spark: SparkSession,
    source: str,
    target: str | None,
    batches: int,
    settings: Settings | None = None,
) -> DataFrame:
    store = TableStore.at(spark, target)
    return job(store, Models.over(spark, source, settings)).catch_up(
        replay(store, source, job.feed, batches)
    )


def vehicle_change_log(
    spark: SparkSession, source: str, target: str | None = None, batches: int = BATCHES
) -> DataFrame:
    """Ingest the register feed into a typed, deduplicated log of valid changes."""
    return _catch_up(VehicleChangeLog, spark, source, target, batches)


def live_balance(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    batches: int = BATCHES,
    settings: Settings | None = None,
) -> DataFrame:
    """Update the supply-demand balance as register files arrive."""
    return _catch_up(LiveBalance, spark, source, target, batches, settings)


def register_activity(
    spark: SparkSession, source: str, target: str | None = None, batches: int = BATCHES
) -> DataFrame:
    """Count register changes per district over sliding seven-day windows."""
    return _catch_up(RegisterActivity, spark, source, target, batches)


def located_station_updates(
    spark: SparkSession, source: str, target: str | None = None, batches: int = BATCHES
) -> DataFrame:
    """Parse incoming station updates and assign each to a region."""
    return _catch_up(LocatedUpdates, spark, source, target, batches)


def region_capacity(
    spark: SparkSession, source: str, target: str | None = None, batches: int = BATCHES
) -> DataFrame:
    """Maintain the charging capacity of each region as stations open, fail, move and close."""
    return _catch_up(RegionCapacity, spark, source, target, batches)


def station_outages(
    spark: SparkSession, source: str, target: str | None = None, batches: int = BATCHES
) -> DataFrame:
    """Detect when a station loses its last operative connector, and when it recovers."""
    return _catch_up(StationOutages, spark, source, target, batches)


def station_bursts(
    spark: SparkSession, source: str, target: str | None = None, batches: int = BATCHES
) -> DataFrame:
    """Detect bursts of three or more changes per station."""
    return _catch_up(StationBursts, spark, source, target, batches)
