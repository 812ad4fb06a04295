"""Vehicle register reports. Each report first aggregates the register to counts in a single pass."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chargeatlas.analytics.labels import ALL, UNKNOWN
from chargeatlas.functions.decimals import safe_divide
from chargeatlas.functions.energy import fleet_kwh, vehicle_rates
from chargeatlas.functions.months import MONTHS_PER_YEAR, MonthRange, shift_month
from chargeatlas.functions.text import canonical
from chargeatlas.models.vehicles import BEV, PHEV, count_ev_type, ev_type
from chargeatlas.operators.lineage import materialise
from chargeatlas.operators.monthly import explode_months
from chargeatlas.settings import Assumptions

MODEL = ["vehicle_make", "vehicle_model"]


def with_canonical_model(vehicles: DataFrame) -> DataFrame:
    """Trim and upper-case make and model, converting blank values to null."""
    return vehicles.withColumns({name: canonical(name) for name in MODEL})


def compute_plug_in_shares(
    vehicles: DataFrame, regions: DataFrame, calendar: MonthRange
) -> DataFrame:
    """Compute the monthly and trailing 12-month plug-in share of first registrations per official region."""
    lookback = MONTHS_PER_YEAR - 1
    months = MonthRange(shift_month(calendar.first, -lookback), calendar.last)
    trailing_year = (
        Window.partitionBy("tla_name")
        .orderBy("month_date")
        .rowsBetween(-lookback, Window.currentRow)
    )
    counts = (
        vehicles.withColumnsRenamed(
            {"district_name": "tla_name", "first_registration_month_date": "month_date"}
        )
        .groupBy("tla_name", "month_date")
        .agg(
            F.count("*").alias("registrations"),
            F.count(ev_type()).alias("ev_registrations"),
        )
    )
    return (
        explode_months(regions, months)
        .join(materialise(counts), ["tla_name", "month_date"], "left")
        .fillna(0)
        .withColumns(
            {
                f"{name}_12m": F.sum(name).over(trailing_year)
                for name in ("registrations", "ev_registrations")
            }
        )
        .filter(calendar.contains(F.col("month_date")))
        .withColumns(
            {
                "ev_share": safe_divide(
                    F.col("ev_registrations"), F.col("registrations")
                ),
                "ev_share_12m": safe_divide(
                    F.col("ev_registrations_12m"), F.col("registrations_12m")
                ),
            }
        )
    )


def get_top_models(evs: DataFrame, top_n: int) -> DataFrame:
    """Return the most registered models per region and vehicle class, with their fleet share."""
    fleet_keys = ["tla_name", "ev_type"]
    by_model = (
        with_canonical_model(evs)
        .groupBy(*fleet_keys, *MODEL)
        .agg(F.count("*").alias("vehicle_count"))
    )
    counts = materialise(by_model).dropna()
    # Join the totals instead of using a window, so Spark can apply the top-N limit before the shuffle.
    rank = F.row_number().over(
        Window.partitionBy(fleet_keys).orderBy(F.desc("vehicle_count"), *MODEL)
    )
    fleet_sizes = counts.groupBy(fleet_keys).agg(
        F.sum("vehicle_count").alias("fleet_size")
    )
    return (
        counts.withColumn("rank", rank)
        .filter(F.col("rank") <= top_n)
        .join(fleet_sizes, fleet_keys)
        .select(
            *fleet_keys,
            F.col("rank").cast("long").alias("model_rank"),
            *MODEL,
            "vehicle_count",
            safe_divide(F.col("vehicle_count"), F.col("fleet_size")).alias(
                "fleet_share"
            ),
        )
    )


def compute_fleet_mix(vehicles: DataFrame, assumptions: Assumptions) -> DataFrame:
    """Aggregate vehicle counts, plug-in counts and demand by region, type and usage, including all subtotals."""
    dimensions = ["district_name", "vehicle_type", "vehicle_usage"]
    counts = {
        "vehicle_count": F.count("*"),
        "bev_count": count_ev_type(BEV),
        "phev_count": count_ev_type(PHEV),
    }
    bev_count = F.col("bev_count")
    phev_count = F.col("phev_count")
    return (
        vehicles.withColumn("ev_type", ev_type())
        .groupBy(dimensions)
        .agg(*(count.alias(name) for name, count in counts.items()))
        .withColumns(
            {name: F.coalesce(canonical(name), F.lit(UNKNOWN)) for name in dimensions}
        )
        .cube(*dimensions)
        .agg(*(F.sum(name).alias(name) for name in counts))
        .fillna(ALL, dimensions)
        .withColumns(
            {
                "ev_share": safe_divide(bev_count + phev_count, F.col("vehicle_count")),
                "monthly_demand_kwh": fleet_kwh(
                    bev_count, phev_count, vehicle_rates(assumptions.columns())
                ),
            }
        )
    )
