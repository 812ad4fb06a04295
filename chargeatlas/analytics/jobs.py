"""Reporting jobs that read the Parquet tables in the ``source`` directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chargeatlas.analytics import (
    fleet,
    market,
    planning,
    shortfalls,
    sketches,
    variants,
)
from chargeatlas.geo.rings import neighbouring_regions
from chargeatlas.models.balance import balance_from_counts
from chargeatlas.models.supply import monthly_capacity, monthly_supply
from chargeatlas.operators.lineage import run_concurrently, materialise
from chargeatlas.plans.graph import Models
from chargeatlas.quality.repairs import correct_registration_regions
from chargeatlas.settings import CORRECTED_SUPPLY, Settings, SupplyRules
from chargeatlas.sources.store import TableStore


def balance_corrected(
    spark: SparkSession,
    source: str,
    corrections: SupplyRules = CORRECTED_SUPPLY,
    settings: Settings | None = None,
) -> DataFrame:
    """Compare the balance before and after correcting some or all of the known supply distortions."""
    models = Models.over(spark, source, settings)
    balance, openings = run_concurrently(
        spark,
        lambda: models.balance,
        lambda: materialise(models.openings_under(corrections)),
    )
    corrected_supply = monthly_supply(
        monthly_capacity(openings, balance.months), corrections
    )
    return variants.compare_with_corrected_supply(balance.rows, corrected_supply)


def balance_recovered_demand(
    spark: SparkSession,
    source: str,
    max_edits: int = 3,
    settings: Settings | None = None,
) -> DataFrame:
    """Compare the balance before and after fuzzy matching misspelt vehicle districts to official regions."""
    models = Models.over(spark, source, settings)
    balance, corrected_registrations = run_concurrently(
        spark,
        lambda: models.balance,
        lambda: materialise(
            correct_registration_regions(
                models.registrations, models.regions, max_edits
            )
        ),
    )
    recovered_balance = balance_from_counts(
        models.regions, corrected_registrations, models.openings, models.settings
    )
    return variants.compare_with_recovered_demand(balance.rows, recovered_balance.rows)


def scenario_balance_sweep(
    spark: SparkSession, source: str, settings: Settings | None = None
) -> DataFrame:
    """Compute the full balance for every planning scenario in a single run."""
    models = Models.over(spark, source, settings)
    return variants.sweep_scenarios(
        models.balance,
        models.demand,
        models.capacity,
        models.sources.scenarios,
        models.settings,
    )


def balance_rollup(
    spark: SparkSession, source: str, settings: Settings | None = None
) -> DataFrame:
    """Roll up the monthly balance to yearly and national totals."""
    return shortfalls.roll_up_balance(Models.over(spark, source, settings).balance.rows)


def worst_served_regions(
    spark: SparkSession, source: str, top: int = 5, settings: Settings | None = None
) -> DataFrame:
    """Rank each month's worst-served regions, with the number of fast chargers needed to close each gap."""
    models = Models.over(spark, source, settings)
    return shortfalls.rank_worst_served_regions(
        models.balance.rows, models.settings.supply_rules, top
    )


def shortfall_spells(
    spark: SparkSession, source: str, settings: Settings | None = None
) -> DataFrame:
    """Find periods of consecutive months in which a region's supply was below demand."""
    return shortfalls.find_shortfall_periods(
        Models.over(spark, source, settings).balance
    )


def neighbour_pooled_balance(
    spark: SparkSession, source: str, settings: Settings | None = None
) -> DataFrame:
    """Report whether a region's shortfall remains after pooling supply and demand with neighbouring regions."""
    models = Models.over(spark, source, settings)
    balance, neighbours = run_concurrently(
        spark,
        lambda: models.balance,
        lambda: materialise(neighbouring_regions(models.boundaries)),
    )
    return shortfalls.pool_with_neighbours(balance.rows, neighbours)


def charger_budget_allocation(
    spark: SparkSession,
    source: str,
    budget: int = 1000,
    settings: Settings | None = None,
) -> DataFrame:
    """Allocate a budget of new fast chargers across regions to maximise the lowest supply ratio."""
    models = Models.over(spark, source, settings)
    return planning.allocate_chargers(
        models.balance, budget, models.settings.supply_rules
    )


def demand_forecast(
    spark: SparkSession,
    source: str,
    fitted_months: int = 24,
    horizon: int = 12,
    settings: Settings | None = None,
) -> DataFrame:
    """Forecast demand per region and flag the months in which it exceeds current charging capacity."""
    return planning.forecast_demand(
        Models.over(spark, source, settings).balance, fitted_months, horizon
    )


def ev_share_monthly(
    spark: SparkSession, source: str, settings: Settings | None = None
) -> DataFrame:
    """Compute the monthly and trailing 12-month plug-in share of first registrations per region."""
    models = Models.over(spark, source, settings)
    return fleet.compute_plug_in_shares(
        models.vehicles, models.regions, models.settings.calendar
    )


def top_ev_models(spark: SparkSession, source: str, top: int = 5) -> DataFrame:
    """List the most registered plug-in models per region and vehicle class."""
    return fleet.get_top_models(Models.over(spark, source).evs, top)


def fleet_mix(
    spark: SparkSession, source: str, settings: Settings | None = None
) -> DataFrame:
    """Aggregate fleet size, plug-in share and demand by region, vehicle type and usage."""
    models = Models.over(spark, source, settings)
    return fleet.compute_fleet_mix(models.vehicles, models.settings.assumptions)


def operator_market_share(spark: SparkSession, source: str) -> DataFrame:
    """Compute each operator's share of charging power and the market concentration per region."""
    return market.compute_operator_shares(
        Models.over(spark, source).located_unique_stations
    )


def connector_mix(spark: SparkSession, source: str) -> DataFrame:
    """Count physical plugs per region, plug type and power band."""
    return market.compute_plug_mix(Models.over(spark, source).located_unique_stations)


def network_growth(
    spark: SparkSession, source: str, settings: Settings | None = None
) -> DataFrame:
    """Compute new stations and added power per region and month, with running totals."""
    models = Models.over(spark, source, settings)
    return market.compute_network_growth(
        models.located_unique_stations, models.settings.calendar
    )


def approx_distinct_fleet(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Estimate all-time distinct vehicles and models per district, merging new files into the stored sketches."""
    return sketches.estimate_distinct_counts(
        sketches.update_fleet_summaries(TableStore.at(spark, target), source)
    )


def approx_power_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate station power percentiles per region and nationally."""
    return sketches.estimate_power_quantiles(
        Models.over(spark, source).located_unique_stations
    )


def approx_frequent_models(
    spark: SparkSession, source: str, min_share: float = 0.01
) -> DataFrame:
    """Find the most frequent plug-in models, to inform the battery capacity assumption."""
    return sketches.find_frequent_models(Models.over(spark, source).evs, min_share)
