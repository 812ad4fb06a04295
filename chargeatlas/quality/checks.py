"""Column-level data quality checks. A model's checks share one scan, and all models share one aggregation."""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chargeatlas.operators.counting import count_values, partial_counts, small_splits
from chargeatlas.operators.frames import literal_table, union_all
from chargeatlas.operators.joins import broadcast_if_small
from chargeatlas.operators.lineage import materialise

NOT_NULL = "not_null"
UNIQUE = "unique"
ACCEPTED_VALUES = "accepted_values"
RELATIONSHIPS = "relationships"
CHECK_LABELS = ["model_name", "column_name", "check_name"]
_VALUE_AS_TEXT_SQL = "coalesce(value, string(id))"


@dataclass(frozen=True)
class Check:
    """A data quality rule for one column of a model. Every kind except ``not_null`` ignores nulls.

    ``expression`` is an optional SQL expression to check instead of the column. ``parent`` is
    the model and column that a relationship (foreign key) check references.
    """

    model: str
    column: str
    kind: str
    allowed: tuple[object, ...] = ()
    parent: tuple[str, str] | None = None
    expression: str | None = None

    @property
    def models(self) -> list[str]:
        """The models that the check reads."""
        return [self.model, self.parent[0]] if self.parent else [self.model]

    @property
    def needs_other_rows(self) -> bool:
        """Whether this is a cross-row check that cannot be evaluated on a single row."""
        return self.kind in (UNIQUE, RELATIONSHIPS)

    @property
    def value(self) -> str:
        return self.expression or self.column

    def is_suspect(self) -> Column:
        """Return a predicate that matches rows that may violate the check."""
        if self.kind == ACCEPTED_VALUES:
            return ~F.expr(self.value).isin(*self.allowed)
        return F.expr(
            f"{self.value} IS NULL"
            if self.kind == NOT_NULL
            else f"{self.value} IS NOT NULL"
        )


def _check_labels(spark: SparkSession, checks: Sequence[Check]) -> DataFrame:
    """Build a lookup table of labels by check index. It has one row per check, so it is always safe to broadcast."""
    records = (
        {
            "check": index,
            "model_name": check.model,
            "column_name": check.column,
            "check_name": check.kind,
        }
        for index, check in enumerate(checks)
    )
    return literal_table(
        spark,
        records,
        "check int, model_name string, column_name string, check_name string",
    )


def _candidate_violations(
    models: Mapping[str, DataFrame], checks: Sequence[Check]
) -> DataFrame:
    """Return one ``(check, value, id, row)`` record for each model row and each check that it may violate.

    Checked values are cast to string, except bigint columns in uniqueness checks, which stay numeric in ``id``.
    """

    def build_entry(index: int, check: Check) -> Column:
        is_id = (
            check.kind == UNIQUE
            and (check.value, "bigint") in models[check.model].dtypes
        )
        value_sql, id_sql = ("NULL", check.value) if is_id else (check.value, "NULL")
        struct_sql = (
            f"({index} AS check, string({value_sql}) AS value, bigint({id_sql}) AS id)"
        )
        return F.when(check.is_suspect(), F.expr(struct_sql))

    def select_candidates(model: str) -> DataFrame:
        entries = {
            check: build_entry(index, check)
            for index, check in enumerate(checks)
            if check.model == model
        }
        row_fails = (
            check.is_suspect() for check in entries if not check.needs_other_rows
        )
        cross_row = [entries[check] for check in entries if check.needs_other_rows]
        # Most rows pass every row-level check, so they only emit entries for the cross-row checks.
        emitted = F.when(
            reduce(or_, row_fails, F.lit(False)), F.array(*entries.values())
        ).otherwise(F.array(*cross_row))
        df = models[model]
        row_json = F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"})
        candidates = df.withColumn("_entry", F.explode(emitted)).filter(
            F.isnotnull("_entry")
        )
        return candidates.select("_entry.*", row_json.alias("row"))

    return union_all(
        map(select_candidates, dict.fromkeys(check.model for check in checks))
    )


def find_violations(
    models: Mapping[str, DataFrame], checks: Sequence[Check]
) -> DataFrame:
    """Return a materialised DataFrame with one row per check and offending ``value``, with its ``row_count``.

    A relationship's parent keys are unioned with the child keys, so orphans are found without a join.
    Model rows are counted first so that the task count can scale with the number of keys.
    """
    parent_keys = [
        models[check.parent[0]].selectExpr(
            f"{index} AS check",
            f"string({check.parent[1]}) AS value",
            "true AS is_parent",
        )
        for index, check in enumerate(checks)
        if check.parent
    ]
    candidates = _candidate_violations(models, checks).selectExpr(
        "check", "value", "id", "false AS is_parent"
    )
    values_per_row = Counter(
        model for check in checks if check.kind != NOT_NULL for model in check.models
    )
    max_values = (
        count_values((models[model], n) for model, n in values_per_row.items())
        if values_per_row
        else 0
    )
    keys = ["check", "value", "id"]
    violations = (
        partial_counts(union_all([candidates, *parent_keys]), keys, max_values)
        .groupBy(keys)
        .agg(F.sum("count").alias("row_count"), F.max("is_parent").alias("has_parent"))
        .join(F.broadcast(_check_labels(candidates.sparkSession, checks)), "check")
        .filter(
            ~F.col("has_parent")
            & ((F.col("check_name") != UNIQUE) | (F.col("row_count") > 1))
        )
        .selectExpr(
            "check", *CHECK_LABELS, f"{_VALUE_AS_TEXT_SQL} AS value", "row_count"
        )
    )
    with small_splits(candidates.sparkSession, max_values):
        return materialise(violations)


def summarise(violations: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Count failures for every check, including passing ones. Nulls and orphans count rows; others, distinct values."""
    weight = F.when(
        F.col("check_name").isin(NOT_NULL, RELATIONSHIPS), F.col("row_count")
    ).otherwise(1)
    return (
        union_all(
            [
                _check_labels(violations.sparkSession, checks),
                violations.withColumn("failures", weight),
            ]
        )
        .groupBy(*CHECK_LABELS)
        .agg(F.zeroifnull(F.sum("failures")).alias("failures"))
        .withColumn("passed", F.col("failures") == 0)
    )


def find_offending_rows(
    models: Mapping[str, DataFrame],
    checks: Sequence[Check],
    violations: DataFrame | None = None,
) -> DataFrame:
    """Return every model row that fails a check, serialised as JSON, with the check's labels.

    Uniqueness and relationship checks are cross-row, so they need ``violations``, which is computed if omitted.
    """
    candidates = _candidate_violations(models, checks)
    if any(check.needs_other_rows for check in checks):
        failures = find_violations(models, checks) if violations is None else violations
        keys = broadcast_if_small(
            failures.select(
                F.col("check").alias("_check"), F.col("value").alias("_value")
            )
        )
        candidates = candidates.join(
            keys,
            F.expr(f"check = _check AND {_VALUE_AS_TEXT_SQL} <=> _value"),
            "left_semi",
        )
    return candidates.join(
        F.broadcast(_check_labels(candidates.sparkSession, checks)), "check"
    ).select(*CHECK_LABELS, "row")


def count_offending_rows(
    models: Mapping[str, DataFrame], checks: Sequence[Check], failed_rows: DataFrame
) -> DataFrame:
    """Return the model row count and failed row count for each check, given the output of ``find_offending_rows``."""
    row_counts = union_all(
        df.agg(F.lit(model).alias("model_name"), F.count("*").alias("row_count"))
        for model, df in models.items()
    )
    failure_counts = failed_rows.groupBy(*CHECK_LABELS).count()
    return (
        _check_labels(failed_rows.sparkSession, checks)
        .join(row_counts, "model_name")
        .join(failure_counts, CHECK_LABELS, "left")
        .select(*CHECK_LABELS, "row_count", F.zeroifnull("count").alias("failures"))
    )
