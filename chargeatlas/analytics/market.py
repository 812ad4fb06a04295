"""Charging market reports. ``stations`` has one row per station id, with its region already assigned."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chargeatlas.analytics.labels import UNKNOWN
from chargeatlas.functions.connectors import OPERATIVE, STATUSES
from chargeatlas.functions.decimals import safe_divide
from chargeatlas.functions.months import MonthRange
from chargeatlas.models.connectors import unpack_connectors
from chargeatlas.models.stations import region_or_unmatched
from chargeatlas.operators.monthly import running_totals
from chargeatlas.settings import FAST_CHARGER_KW


def compute_operator_shares(stations: DataFrame) -> DataFrame:
    """Compute each operator's power share and rank within a region, and the region's Herfindahl index.

    Stations are aggregated first, so each window partition has one row per operator.
    """
    region_window = Window.partitionBy("tla_name_key")
    return (
        stations.groupBy(
            region_or_unmatched(),
            F.coalesce(F.upper("station_operator"), F.lit(UNKNOWN)).alias(
                "operator_name"
            ),
        )
        .agg(
            F.count("*").alias("station_count"),
            F.try_sum("operative_kw").alias("operative_kw"),
        )
        .withColumn(
            "kw_share",
            safe_divide(
                F.col("operative_kw"), F.try_sum("operative_kw").over(region_window)
            ),
        )
        .withColumn(
            "share_rank",
            F.rank().over(region_window.orderBy(F.desc("operative_kw"))).cast("long"),
        )
        .withColumn(
            "region_concentration", F.sum(F.col("kw_share") ** 2).over(region_window)
        )
    )


def compute_plug_mix(stations: DataFrame) -> DataFrame:
    """Count physical plugs per region, plug type and power band, by status, 24-hour access and free charging."""

    def count_plugs(condition: Column, prefix: str) -> Column:
        return F.try_sum(
            F.when(condition, F.coalesce("connector_count", F.lit(1))).otherwise(0)
        ).alias(f"{prefix}_plugs")

    status = F.col("connector_status")
    power = F.col("power_kw")
    band = (
        F.when(power >= FAST_CHARGER_KW, "FAST")
        .when(power < FAST_CHARGER_KW, "STANDARD")
        .otherwise("UNRATED")
    )
    return (
        unpack_connectors(
            stations,
            keep=["tla_name_key", "station_is24hours", "station_haschargingcost"],
        )
        .groupBy(
            region_or_unmatched(),
            F.coalesce(F.upper("connector_type"), F.lit(UNKNOWN)).alias("plug_type"),
            band.alias("power_band"),
        )
        .agg(
            *(
                count_plugs(status == known_status, known_status.lower())
                for known_status in STATUSES
            ),
            count_plugs(status.isNull() | ~status.isin(*STATUSES), "other"),
            count_plugs(
                (status == OPERATIVE) & F.col("station_is24hours"), "all_hours"
            ),
            count_plugs(
                (status == OPERATIVE) & ~F.col("station_haschargingcost"), "free"
            ),
        )
    )


def compute_network_growth(stations: DataFrame, calendar: MonthRange) -> DataFrame:
    """Compute the stations, fast stations and kW added per region and month, with running totals."""
    openings = (
        stations.filter(F.isnotnull("first_operational_month"))
        .groupBy(
            region_or_unmatched(), F.col("first_operational_month").alias("month_date")
        )
        .agg(
            F.count("*").alias("stations"),
            F.count_if("is_fast").alias("fast_stations"),
            F.try_sum("operative_kw").alias("kw"),
        )
    )
    measures = ["stations", "fast_stations", "kw"]
    totals = running_totals(openings, "tla_name_key", measures, calendar)
    return totals.withColumnsRenamed({name: f"new_{name}" for name in measures})
