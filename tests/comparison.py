"""Helpers for comparing job output with reference SQL results, ignoring row order."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

TESTED_JOB = "tested.job"


def run_sql(query: str, source: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(source).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(query).to_arrow_table()


def _sorted_rows(table: pa.Table) -> list[tuple]:
    """Sort by non-floating-point columns first, so that rounding errors do not reorder rows."""
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sorted_table = table.sort_by([(field.name, "ascending") for field in sort_fields])
    return list(zip(*(column.to_pylist() for column in sorted_table.columns)))


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-8, abs_tol=1e-7)
    return left == right


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert actual_row == expected_row or all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"


def assert_matches_sql(result_df: DataFrame, query: str, source: str) -> None:
    assert_same_rows(result_df.toArrow(), run_sql(query, source))


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string. Capturing ``explain`` output would interleave plans from concurrent tests."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def recorded_plans(spark: SparkSession) -> Iterator[dict[str | None, list[str]]]:
    """Record the physical plan of every checkpoint and Parquet write, keyed by the ``TESTED_JOB`` local property."""
    plans = defaultdict(list)
    dataframe_cls = type(spark.range(0))

    def with_plan_recording(method, get_df):
        def wrapper(self, *args, **kwargs):
            plans[spark.sparkContext.getLocalProperty(TESTED_JOB)].append(
                get_physical_plan(get_df(self))
            )
            return method(self, *args, **kwargs)

        return wrapper

    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setattr(
            dataframe_cls,
            "checkpoint",
            with_plan_recording(dataframe_cls.checkpoint, lambda df: df),
        )
        monkeypatch.setattr(
            DataFrameWriter,
            "parquet",
            with_plan_recording(DataFrameWriter.parquet, lambda writer: writer._df),
        )
        yield plans
