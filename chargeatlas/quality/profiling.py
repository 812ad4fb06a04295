"""Column profiling and key-based diffs between table versions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, NumericType, StructField

from chargeatlas.operators.counting import column_frequencies
from chargeatlas.operators.frames import literal_table, union_all


def profile_columns(models: Mapping[str, DataFrame]) -> DataFrame:
    """Compute the row count, null count, exact distinct count, min, max and mode of each model column.

    Each model's values are scanned once, after a row count that determines the number of tasks.
    """
    fields = [(model, field) for model, df in models.items() for field in df.schema]
    column_metadata = literal_table(
        next(iter(models.values())).sparkSession,
        (
            {
                "number": index,
                "model_name": model,
                "column_name": field.name,
                "is_numeric": _is_numeric(field),
            }
            for index, (model, field) in enumerate(fields)
        ),
        "number int, model_name string, column_name string, is_numeric boolean",
    )
    value, count = F.col("value"), F.col("count")
    sort_key = F.struct(
        F.when(F.col("is_numeric"), value.try_cast("decimal(38,10)")), value
    )
    by_value, by_count_desc = (
        F.when(value.isNotNull(), order)
        for order in (sort_key, F.struct(-count, sort_key))
    )
    string_dfs = [
        df.select(*(_format_value(field).alias(field.name) for field in df.schema))
        for df in models.values()
    ]
    frequencies = column_frequencies(string_dfs)
    return (
        union_all(
            [frequencies, column_metadata.select("number", F.lit(0).alias("count"))]
        )
        .join(F.broadcast(column_metadata), "number")
        .groupBy("model_name", "column_name")
        .agg(
            F.sum(count).alias("row_count"),
            F.sum(F.when(value.isNull(), count)).alias("null_count"),
            F.count(value).alias("distinct_count"),
            F.min_by(value, by_value).alias("min_value"),
            F.max_by(value, by_value).alias("max_value"),
            F.min_by(value, by_count_desc).alias("top_value"),
            F.max(F.when(value.isNotNull(), count).otherwise(0)).alias("top_count"),
        )
    )


def _is_numeric(field: StructField) -> bool:
    return isinstance(field.dataType, NumericType)


def _format_value(field: StructField) -> Column:
    value = F.col(field.name)
    return (
        value.try_cast("decimal(38,6)")
        if isinstance(field.dataType, DoubleType)
        else value
    ).cast("string")


def diff_by_key(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """Return the keys whose rows differ as multisets, listing the changed columns when each side has exactly one row.

    Identical rows are counted and then aggregated by key, which avoids join fan-out on duplicate or null keys.
    """
    columns = sorted(before.columns)
    sides = {"before": before, "after": after}
    changed_cols = (
        F.when(~F.col("before")[name].eqNullSafe(F.col("after")[name]), name)
        for name in columns
    )
    kind = (
        F.when(F.col("rows_before") == 0, "ADDED")
        .when(F.col("rows_after") == 0, "REMOVED")
        .otherwise("CHANGED")
    )
    return (
        union_all(
            df.select(*columns, F.lit(side).alias("_side"))
            for side, df in sides.items()
        )
        .groupBy(columns)
        .agg(*(F.count_if(F.col("_side") == side).alias(f"_{side}") for side in sides))
        .groupBy(F.col(key).cast("string").alias("row_key"))
        .agg(
            F.bool_or(F.col("_before") != F.col("_after")).alias("differs"),
            *(F.sum(f"_{side}").alias(f"rows_{side}") for side in sides),
            *(F.max_by(F.struct(columns), f"_{side}").alias(side) for side in sides),
        )
        .filter("differs")
        .select(
            "row_key",
            kind.alias("change_kind"),
            "rows_before",
            "rows_after",
            F.when(
                F.expr("rows_before = 1 AND rows_after = 1"),
                F.concat_ws(",", *changed_cols),
            ).alias("changed_columns"),
        )
    )
