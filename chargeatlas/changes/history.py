"""Point-in-time station and fleet history, reconstructed from snapshots and change feeds."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chargeatlas.changes.feeds import (
    change_sequence_key,
    is_deletion,
    start_of_day,
    with_vehicle_id,
)
from chargeatlas.functions.decimals import safe_divide
from chargeatlas.functions.energy import fleet_kwh, output_kwh, vehicle_rates
from chargeatlas.functions.months import MonthRange, truncate_to_month
from chargeatlas.models.balance import DEMAND_KWH, SUPPLY_KWH
from chargeatlas.models.stations import enrich_stations, region_or_unmatched
from chargeatlas.models.vehicles import (
    BEV,
    PHEV,
    count_ev_type,
    ev_type,
    stage_vehicles,
)
from chargeatlas.operators.covers import AreaIndex
from chargeatlas.operators.frames import union_all
from chargeatlas.operators.joins import broadcast_if_small
from chargeatlas.operators.lineage import materialise
from chargeatlas.operators.ordering import find_runs
from chargeatlas.settings import Assumptions, SupplyRules


def build_station_history(
    snapshot: DataFrame, changes: DataFrame, regions: AreaIndex | None
) -> DataFrame:
    """Build an SCD Type 2 history with one row per station and period of unchanged tracked attributes.

    ``valid_from`` is null for the snapshot version. ``valid_to`` is exclusive, and null for the current
    version. Without ``regions``, region changes are not tracked.
    """
    region_cols = ["tla_name_key"] if regions else []
    tracked = F.struct(
        "station_operator",
        *region_cols,
        "first_operational_month",
        "operative_groups",
        "operative_kw",
    )
    # Break timestamp ties by greatest raw document for snapshot rows (all null), and by highest change_id for changes.
    precedence = F.struct(
        "change_id", F.when(F.isnull("change_id"), F.col("station_cols"))
    )
    documents = union_all([snapshot, changes.filter(F.isnotnull("changed_at"))])
    states = (
        enrich_stations(
            documents,
            regions,
            keep=["changed_at", "change_type", precedence.alias("precedence")],
        )
        .filter(F.isnotnull("station_id"))
        .groupBy("station_id", "changed_at")
        .agg(F.max_by(F.when(~is_deletion(), tracked), "precedence").alias("state"))
    )
    return find_runs(
        states, "station_id", ["changed_at"], "state", is_reported=F.isnotnull
    ).select(
        "station_id",
        F.col("run_number").alias("version_number"),
        F.col("first_event.changed_at").alias("valid_from"),
        F.col("next_event.changed_at").alias("valid_to"),
        F.isnull("next_event").alias("is_current"),
        "state.*",
    )


def compute_month_end_supply(
    versions: DataFrame, months: MonthRange, rules: SupplyRules
) -> DataFrame:
    """Compute supply per region and month, using each opened station's version as of month end."""
    start_month = F.greatest(
        truncate_to_month(F.col("valid_from")), "first_operational_month"
    )
    end_month = F.add_months(truncate_to_month(F.col("valid_to")), -1)
    return (
        versions.filter(F.isnotnull("first_operational_month"))
        .withColumn("month_date", F.explode(months.months(start_month, end_month)))
        .groupBy(region_or_unmatched(), "month_date")
        .agg(
            F.count("*").alias("station_count"),
            F.sum("operative_groups").alias("operative_groups"),
            F.try_sum("operative_kw").alias("operative_kw"),
        )
        .withColumn(
            SUPPLY_KWH,
            output_kwh(F.col("operative_kw"), rules.hours_per_day, "month_date"),
        )
    )


def _clip_versions_to_year(versions: DataFrame, year: int) -> DataFrame:
    """Return the versions that overlap ``year``, with the overlap duration in ``seconds``."""
    start = F.greatest("valid_from", start_of_day(date(year, 1, 1)))
    end = F.least("valid_to", start_of_day(date(year + 1, 1, 1)))
    return versions.filter(start < end).withColumn(
        "seconds", (end - start).cast("decimal(14,6)")
    )


def compute_operator_reliability(versions: DataFrame, year: int) -> DataFrame:
    """Compute downtime per operator for a year, attributing each station to its operator at the time."""
    is_down = F.col("operative_groups") == 0
    seconds = F.col("seconds")
    listed_seconds = F.sum(seconds)
    down_seconds = F.sum(F.when(is_down, seconds).otherwise(0))
    return (
        _clip_versions_to_year(versions, year)
        .groupBy(F.upper("station_operator").alias("operator_name"))
        .agg(
            F.count_distinct("station_id").alias("station_count"),
            F.count_distinct(F.when(is_down, F.col("station_id"))).alias(
                "stations_with_downtime"
            ),
            safe_divide(down_seconds, F.lit(3600)).alias("down_hours"),
            safe_divide(listed_seconds - down_seconds, listed_seconds).alias(
                "uptime_share"
            ),
        )
    )


def compute_yearly_uptime(versions: DataFrame, year: int) -> DataFrame:
    """Compute each station's uptime share and time-weighted mean power over the time it was listed in a year."""
    seconds = F.col("seconds")
    listed_seconds = F.sum(seconds)
    up_seconds = F.sum(F.when(F.col("operative_groups") > 0, seconds).otherwise(0))
    return (
        _clip_versions_to_year(versions, year)
        .groupBy("station_id")
        .agg(
            listed_seconds.cast("double").alias("listed_seconds"),
            up_seconds.cast("double").alias("up_seconds"),
            safe_divide(up_seconds, listed_seconds).alias("uptime_share"),
            safe_divide(
                F.sum(F.col("operative_kw") * seconds.cast("double")), listed_seconds
            ).alias("mean_operative_kw"),
        )
    )


def compute_month_end_demand(
    register: DataFrame,
    changes: DataFrame,
    months: MonthRange,
    assumptions: Assumptions,
) -> DataFrame:
    """Compute month-end plug-in counts and demand per region, net of deregistrations and moves."""
    required_cols = ["district_name", "first_registration_month_date", "ev_type"]
    month = truncate_to_month(F.col("changed_at"))
    # Only a vehicle's last change of each month matters, so its window partition has at most one row per month.
    vehicle_window = Window.partitionBy("vehicle_id").orderBy("since")
    monthly_changes = materialise(
        stage_vehicles(
            changes.filter(month <= months.last_month),
            keep=["change_id", "change_type", "changed_at"],
        )
        .filter(F.isnotnull("vehicle_id"))
        .withColumn("ev_type", F.when(~is_deletion(), ev_type()))
        .groupBy("vehicle_id", F.greatest(month, months.first_month).alias("since"))
        .agg(F.max_by(F.struct(*required_cols), change_sequence_key()).alias("record"))
        .select(
            "vehicle_id",
            "since",
            F.lead("since").over(vehicle_window).alias("replaced_in"),
            "record.*",
        )
    )
    first_changes = broadcast_if_small(
        monthly_changes.groupBy("vehicle_id").agg(F.min("since").alias("replaced_in"))
    )
    snapshot = (
        stage_vehicles(register)
        .withColumn("ev_type", ev_type())
        .join(first_changes, "vehicle_id", "left")
    )
    return (
        union_all([monthly_changes, snapshot.select("replaced_in", *required_cols)])
        .filter(F.isnotnull("ev_type"))
        .dropna(subset=required_cols)
        .groupBy(
            F.col("district_name").alias("tla_name"),
            F.greatest(
                "since", "first_registration_month_date", months.first_month
            ).alias("since"),
            F.add_months("replaced_in", -1).alias("until"),
        )
        .agg(
            count_ev_type(BEV).alias("bev_count"),
            count_ev_type(PHEV).alias("phev_count"),
        )
        .withColumn(
            "month_date", F.explode(months.months(F.col("since"), F.col("until")))
        )
        .groupBy("tla_name", "month_date")
        .agg(
            F.sum("bev_count").alias("bev_count"),
            F.sum("phev_count").alias("phev_count"),
        )
        .withColumn(
            DEMAND_KWH,
            fleet_kwh(
                F.col("bev_count"),
                F.col("phev_count"),
                vehicle_rates(assumptions.columns()),
            ),
        )
    )


def count_plug_in_moves(register: DataFrame, changes: DataFrame) -> DataFrame:
    """Count plug-in moves by origin and destination district, to show where demand shifts.

    A move is a district change between consecutive records of a plug-in, counted under its class after the move.
    ``vehicle_count`` counts distinct vehicles per district pair. If a vehicle has duplicate snapshot rows,
    the greatest district name is used as its initial district.
    """
    ev_state = F.when(
        ~is_deletion() & ev_type().isNotNull(),
        F.struct("district_name", ev_type().alias("ev_type")),
    )
    records = stage_vehicles(
        union_all([register, changes.filter(F.isnotnull("changed_at"))]),
        keep=["change_id", "change_type", "changed_at"],
    )
    changed_ids = broadcast_if_small(
        with_vehicle_id(changes).select("vehicle_id").distinct()
    )
    states = (
        records.join(changed_ids, "vehicle_id", "left_semi")
        .groupBy("vehicle_id", "changed_at")
        .agg(
            F.max(F.struct("change_id", ev_state.alias("state")))["state"].alias(
                "state"
            )
        )
    )
    return (
        find_runs(
            states, "vehicle_id", ["changed_at"], "state", is_reported=F.isnotnull
        )
        .selectExpr(
            "vehicle_id", "state.district_name AS from_district", "next_event.state.*"
        )
        .filter("from_district != district_name")
        .groupBy("from_district", F.col("district_name").alias("to_district"))
        .agg(
            F.count_distinct("vehicle_id").alias("vehicle_count"),
            count_ev_type(BEV).alias("bev_moves"),
            count_ev_type(PHEV).alias("phev_moves"),
        )
    )
