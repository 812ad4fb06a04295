"""Audits that explain discrepancies in the source data and the supply-demand balance."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargeatlas.functions.connectors import (
    ConnectorGroup,
    parse_connector_groups,
    array_sum,
)
from chargeatlas.functions.documents import entry_key, entry_type, extract_json_entries
from chargeatlas.functions.energy import kwh_or_zero
from chargeatlas.functions.months import MonthRange
from chargeatlas.functions.parsing import Converter, to_whole_number
from chargeatlas.functions.text import clean
from chargeatlas.models.balance import DEMAND_KWH, SUPPLY_KWH
from chargeatlas.models.stations import (
    DOCUMENT_KEYS,
    TYPED_KEYS,
    UNMATCHED,
    parse_documents,
)
from chargeatlas.operators.frames import evaluate_once, union_all
from chargeatlas.operators.joins import broadcast_if_small
from chargeatlas.operators.lineage import materialise
from chargeatlas.operators.monthly import month_span
from chargeatlas.sources.tables import BOUNDARIES, STATIONS, VEHICLES


def detect_schema_drift(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count each table's documents by top-level key and JSON type, using the last value of a duplicate key."""
    entries = F.col("entries")
    keys = F.col("entries.key")

    def is_last_for_key(entry: Column, index: Column) -> Column:
        return ~F.array_contains(F.slice(keys, index + 2, F.size(keys)), entry["key"])

    has_duplicates = F.size(F.array_distinct(keys)) < F.size(entries)
    return (
        union_all(
            df.select(F.lit(name).alias("source_table"), "station_cols")
            for name, df in tables.items()
        )
        .select(
            "source_table", extract_json_entries(F.col("station_cols")).alias("entries")
        )
        .withColumn(
            "entry",
            F.explode(
                F.when(has_duplicates, F.filter(entries, is_last_for_key)).otherwise(
                    entries
                )
            ),
        )
        .withColumns(
            {
                "json_key": entry_key(F.col("entry")),
                "json_type": entry_type(F.col("entry")),
            }
        )
        .groupBy("source_table", "json_key", "json_type")
        .agg(F.count("*").alias("document_count"))
        .withColumn("is_expected", F.col("json_key").isin(*DOCUMENT_KEYS))
    )


def reconcile_connector_counts(stations: DataFrame) -> DataFrame:
    """Return station rows whose declared connector count does not reconcile with their list, with the reason."""
    counts = F.transform(
        parse_connector_groups("connector_list_raw"),
        lambda fields: ConnectorGroup(fields).plug_count,
    )
    finding = (
        F.when(F.col("group_count") == 0, "NO_LIST")
        .when(F.col("unreadable_groups") > 0, "UNREADABLE")
        .when(F.isnull("declared_count"), "NOT_DECLARED")
        .when(~F.col("declared_count").eqNullSafe(F.col("listed_count")), "DIFFERENT")
    )
    return (
        stations.filter(F.isnotnull("station_id"))
        .select(
            "station_id",
            F.col("connector_count").alias("declared_count"),
            evaluate_once(counts).alias("counts"),
        )
        .select(
            "station_id",
            "declared_count",
            array_sum(F.col("counts")).alias("listed_count"),
            F.size("counts").cast("long").alias("group_count"),
            (F.size("counts") - F.size(F.array_compact("counts")))
            .cast("long")
            .alias("unreadable_groups"),
        )
        .withColumn("finding", finding)
        .filter(F.isnotnull("finding"))
    )


def find_balance_leakage(
    demand: DataFrame, supply: DataFrame, boundaries: DataFrame, months: MonthRange
) -> DataFrame:
    """Return demand and supply rows in the balance's month range that match no official region, with the reason."""

    def label_side(name: str, df: DataFrame, kwh_column: str) -> DataFrame:
        return df.select(
            F.lit(name).alias("side"),
            "tla_name",
            "month_date",
            kwh_or_zero(F.col(kwh_column)).alias("lost_kwh"),
        )

    known_names = broadcast_if_small(
        boundaries.filter(F.isnotnull("tla_name_key"))
        .selectExpr(
            "stack(2, tla_name_key, true, upper(tla_name), false) AS (known_name, is_key)"
        )
        .groupBy("known_name")
        .agg(F.max("is_key").alias("is_key"))
    )
    reason = (
        F.when(
            (F.col("side") == "SUPPLY") & (F.col("tla_name") == UNMATCHED), UNMATCHED
        )
        .when(F.isnotnull("known_name"), "DISPLAY_NAME")
        .otherwise("UNOFFICIAL")
    )
    return (
        union_all(
            [
                label_side("DEMAND", demand, DEMAND_KWH),
                label_side("SUPPLY", supply, SUPPLY_KWH),
            ]
        )
        .filter(months.contains(F.col("month_date")))
        .join(known_names, F.upper("tla_name") == F.col("known_name"), "left")
        .filter(~F.col("is_key").eqNullSafe(True))
        .select("side", "tla_name", "month_date", "lost_kwh", reason.alias("reason"))
    )


def compute_month_coverage(series: Mapping[str, DataFrame]) -> DataFrame:
    """Return each series' ``month_date`` range, the overlap of all ranges, and counts of rows outside the overlap."""
    unioned = union_all(
        df.select(F.lit(name).alias("source_table"), "month_date")
        for name, df in series.items()
    )
    counts = materialise(unioned.groupBy("source_table", "month_date").count())
    overlap = reduce(
        MonthRange.overlap,
        (month_span(counts.filter(F.col("source_table") == name)) for name in series),
    )
    overlap = overlap or MonthRange(None, None)
    month = F.col("month_date")
    exclusions = {
        "undated_rows": month.isNull(),
        "earlier_rows": month < overlap.first_month,
        "later_rows": month > overlap.last_month,
    }
    return counts.groupBy("source_table").agg(
        F.min(month).alias("first_month"),
        F.max(month).alias("last_month"),
        overlap.first_month.alias("shared_first_month"),
        overlap.last_month.alias("shared_last_month"),
        F.sum("count").alias("row_count"),
        *(
            F.sum(F.when(condition, F.col("count")).otherwise(0)).alias(name)
            for name, condition in exclusions.items()
        ),
    )


def count_conversion_losses(
    register: DataFrame, documents: DataFrame, boundaries: DataFrame
) -> DataFrame:
    """Count staging nulls by cause for each typed source field and each connector group field.

    The counts of blank values, unparseable values and documents that are not JSON objects sum to the null count.
    """

    def count_losses(
        table: str, df: DataFrame, converters: Mapping[str, Converter], prefix: str = ""
    ) -> DataFrame:
        is_malformed = F.col("is_broken") if "is_broken" in df.columns else F.lit(False)

        def profile_field(name: str, convert: Converter) -> Column:
            return F.struct(
                F.lit(prefix + name).alias("field_name"),
                F.count("*").alias("row_count"),
                F.count_if(clean(name).isNull() & ~is_malformed).alias("blank_values"),
                F.count(F.when(convert(F.col(name)).isNull(), clean(name))).alias(
                    "unreadable_values"
                ),
                F.count_if(is_malformed).alias("broken_documents"),
            )

        stats = df.agg(
            F.array(
                *(profile_field(name, convert) for name, convert in converters.items())
            ).alias("fields")
        )
        return stats.select(F.lit(table).alias("source_table"), F.inline("fields"))

    int_fields = dict.fromkeys(
        ("objectid", "first_nz_registration_year", "first_nz_registration_month"),
        to_whole_number,
    )
    parsed = parse_documents(documents, [*TYPED_KEYS, "connectorsList"])
    stations = materialise(
        parsed.select("document.*", F.isnull("document").alias("is_broken"))
    )
    group = ConnectorGroup(F.col("fields"))
    group_fields = {
        "current_type": (group.current_type, clean),
        "power_kw": (group.power_text, to_whole_number),
        "connector_type": (group.connector_type, clean),
        "connector_status": (group.status_text, clean),
        "connector_count": (group.count_text, to_whole_number),
    }
    groups = stations.select(
        F.explode(parse_connector_groups(clean("connectorsList"))).alias("fields")
    ).select(*(text.alias(name) for name, (text, _) in group_fields.items()))
    return union_all(
        [
            count_losses(VEHICLES, register, int_fields),
            count_losses(STATIONS, stations, TYPED_KEYS),
            count_losses(
                STATIONS,
                groups,
                {name: fn for name, (_, fn) in group_fields.items()},
                "connectorsList.",
            ),
            count_losses(BOUNDARIES, boundaries, {"boundary_year": to_whole_number}),
        ]
    )
