"""Theoretical charging supply. A connector group's current status applies to every month since its station opened."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargeatlas.functions.connectors import (
    OPERATIVE,
    ConnectorGroup,
    parse_connector_groups,
    filter_operative_groups,
    array_sum,
)
from chargeatlas.functions.energy import KW_TYPE, output_kwh
from chargeatlas.functions.months import MonthRange
from chargeatlas.models.connectors import status_flag
from chargeatlas.models.stations import UNMATCHED
from chargeatlas.operators.monthly import explode_months_since, running_totals
from chargeatlas.settings import SupplyRules

_GROUP_MEASURES = ("group_count", "operative_groups", "unrated_groups", "operative_kw")


def expand_connector_months(
    connectors_df: DataFrame, calendar: MonthRange, rules: SupplyRules
) -> DataFrame:
    """Return the detail behind regional supply: one row per connector group and calendar month since it opened."""
    is_active = status_flag(OPERATIVE)
    monthly_kwh = F.when(
        is_active == 1, output_kwh(F.col("power_kw"), rules.hours_per_day, "month_date")
    ).otherwise(0)
    return explode_months_since(
        connectors_df, "first_operational_month", calendar
    ).select(
        "connector_config_id",
        "station_id",
        "month_date",
        "power_kw",
        is_active.alias("active_connector_flag"),
        monthly_kwh.alias("theoretical_output_kwh"),
    )


def supply_facts(located_df: DataFrame, rules: SupplyRules) -> DataFrame:
    """Return the opening month, regions and connector group totals for each located document."""

    def get_power_kw(fields: Column) -> Column:
        group = ConnectorGroup(fields)
        kw = (group.exact_power_kw if rules.exact_power else group.power_kw).cast(
            KW_TYPE
        )
        return (
            F.try_multiply(kw, F.coalesce(group.plug_count, F.lit(1))).try_cast(KW_TYPE)
            if rules.weight_by_plugs
            else kw
        )

    boundaries = F.col("covering")
    if rules.count_once:
        boundaries = F.filter(
            boundaries,
            lambda boundary: boundary["tla_name_key"] == F.col("tla_name_key"),
        )
        boundaries = F.slice(F.sort_array(boundaries), 1, 1)
    name_field = "tla_name_key" if rules.match_by_key else "tla_name"
    region_names = F.transform(
        boundaries, lambda boundary: F.coalesce(boundary[name_field], F.lit(UNMATCHED))
    )
    return (
        located_df.withColumns(
            {
                "groups": parse_connector_groups("connector_list_raw"),
                "names": region_names,
            }
        )
        .withColumn(
            "powers",
            F.transform(filter_operative_groups(F.col("groups")), get_power_kw),
        )
        .select(
            "station_id",
            F.col("first_operational_month").alias("month_date"),
            F.when(F.size("names") > 0, F.col("names"))
            .otherwise(F.array(F.lit(UNMATCHED)))
            .alias("region_names"),
            F.size("groups").alias("group_count"),
            F.size("powers").alias("operative_groups"),
            (F.size("powers") - F.size(F.array_compact("powers"))).alias(
                "unrated_groups"
            ),
            array_sum(F.col("powers"), KW_TYPE).alias("operative_kw"),
        )
    )


def count_openings(facts: DataFrame) -> DataFrame:
    """Aggregate newly opened capacity by region and month. The result is additive across station ids.

    Each connector group of a station id counts once per combination of opening month and region across
    that id's documents. To avoid materialising this cross product, documents are counted per id by month
    and by region, and the counts are multiplied. This bounds the rows per id by the number of months and regions.
    ``listings`` includes documents without an id or groups, because they still determine the month range.
    """
    is_month_level = F.col("tla_name").isNull()
    counts_df = (
        facts.withColumn(
            "tla_name",
            F.explode(F.array_prepend("region_names", F.lit(None).cast("string"))),
        )
        .groupBy(
            "station_id",
            "tla_name",
            F.when(is_month_level, F.col("month_date")).alias("month_date"),
        )
        .agg(
            F.count("*").alias("documents"),
            *(F.sum(name).alias(name) for name in _GROUP_MEASURES),
        )
    )
    include_in_totals = is_month_level & F.col("station_id").isNotNull()
    stations_df = counts_df.groupBy("station_id").agg(
        F.min("month_date").alias("first_month"),
        F.collect_list(
            F.when(F.col("month_date").isNotNull(), F.struct("month_date", "documents"))
        ).alias("months"),
        F.collect_list(
            F.when(~is_month_level, F.struct("tla_name", "documents"))
        ).alias("regions"),
        *(
            F.sum(F.when(include_in_totals, F.col(name)).otherwise(0)).alias(name)
            for name in _GROUP_MEASURES
        ),
    )
    weight = F.try_multiply("month.documents", "region.documents")
    is_new_station = (F.col("month.month_date") == F.col("first_month")) & (
        F.col("group_count") > 0
    )
    return (
        stations_df.withColumn("month", F.explode("months"))
        .withColumn("region", F.explode("regions"))
        .groupBy("region.tla_name", "month.month_date")
        .agg(
            F.count("*").alias("listings"),
            F.count_if(is_new_station).alias("station_count"),
            *(
                F.try_sum(F.try_multiply(name, weight)).alias(name)
                for name in _GROUP_MEASURES
            ),
        )
    )


def monthly_capacity(openings_df: DataFrame, calendar: MonthRange) -> DataFrame:
    """Return cumulative stations, operative groups and kW, from each region's first opening to the calendar's end.

    ``operative_kw`` is null while all of the region's groups are operative but have no power rating.
    """
    increments_df = openings_df.filter(F.col("group_count") > 0)
    totals_df = running_totals(
        increments_df,
        "tla_name",
        ["station_count", *_GROUP_MEASURES],
        calendar,
        from_first_step=True,
    )
    is_power_known = F.col("total_group_count") > F.col("total_unrated_groups")
    return totals_df.select(
        "month_date",
        "tla_name",
        F.col("total_station_count").alias("station_count"),
        F.col("total_operative_groups").alias("active_connector_count"),
        F.when(is_power_known, F.col("total_operative_kw")).alias("operative_kw"),
    )


def monthly_supply(capacity_df: DataFrame, rules: SupplyRules) -> DataFrame:
    """Convert each region's capacity to its theoretical monthly output in kWh."""
    monthly_kwh = output_kwh(F.col("operative_kw"), rules.hours_per_day, "month_date")
    return capacity_df.withColumn("monthly_theoretical_output_kwh", monthly_kwh).drop(
        "operative_kw"
    )
