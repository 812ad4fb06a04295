"""Builders for synthetic test data."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from chargeatlas.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "long": pa.int64(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(10,2)": pa.decimal128(10, 2),
    "decimal(10,4)": pa.decimal128(10, 4),
}


def connector_group(
    kw: object = 50,
    status: str = "Operative",
    count: object = 1,
    current: str = "DC",
    plug: str = "CCS",
) -> str:
    return f"{{{current}, {kw} kW, {plug}, Status: {status}, Count:{count}}}"


def station_record(
    number: object,
    lon: object = 174.5,
    lat: object = -40.5,
    opened: object = "1/1/2020",
    groups: Sequence[str] = (connector_group(),),
    **overrides: object,
) -> dict[str, str]:
    document = {
        "OBJECTID": number,
        "GlobalID": f"g-{number}",
        "longitude": lon,
        "latitude": lat,
        "dateFirstOperational": opened,
        "connectorsList": ",".join(groups),
    }
    return {"station_cols": json.dumps(document | overrides)}


def vehicle(
    number: object,
    tla: object = "ALPHA",
    power: object = "ELECTRIC",
    year: object = 2020,
    month: object = 1,
    **columns: object,
) -> dict[str, str | None]:
    values = {
        "objectid": number,
        "tla": tla,
        "motive_power": power,
        "first_nz_registration_year": year,
        "first_nz_registration_month": month,
    }
    return {
        name: None if value is None else str(value)
        for name, value in (values | columns).items()
    }


def wkt_ring(*vertices: tuple[float, float]) -> str:
    return f"({', '.join(f'{lon} {lat}' for lon, lat in (*vertices, vertices[0]))})"


def wkt_box(west: float, south: float, east: float, north: float) -> str:
    return wkt_ring((west, south), (east, south), (east, north), (west, north))


def boundary(
    name: str | None, *rings: str, **columns: str | None
) -> dict[str, str | None]:
    wkt = f"POLYGON({', '.join(rings)})"
    name_fields = dict.fromkeys(["tla_code", "tla_name", "tla_name_ascii"], name)
    return {**name_fields, "boundary_year": "2023", "boundary_wkt": wkt, **columns}


def change_event(
    number: int,
    changed_at: str | None,
    record: Mapping[str, object],
    change_type: str = "UPSERT",
    published: str | None = None,
) -> dict[str, object]:
    return {
        "change_id": number,
        "change_type": change_type,
        "changed_at": changed_at and datetime.fromisoformat(changed_at),
        "published_at": datetime.fromisoformat(published or changed_at or "2024-01-01"),
        **record,
    }


def source_table(table: str, rows: Iterable[Mapping[str, object]]) -> pa.Table:
    schema = pa.schema(
        {name: _ARROW_TYPES[sql_type] for name, sql_type in SCHEMAS[table].items()}
    )
    return pa.Table.from_pylist(list(rows), schema)


def write_source_tables(
    source_dir: Path,
    without: str | None = None,
    **tables: Iterable[Mapping[str, object]],
) -> str:
    """Write every source table except ``without`` to ``source_dir``. Tables not provided are written empty."""
    source_dir.mkdir(exist_ok=True)
    for table in SCHEMAS.keys() - {without}:
        pq.write_table(
            source_table(table, tables.get(table, [])), source_dir / f"{table}.parquet"
        )
    return str(source_dir)


def make_dataframe(
    spark: SparkSession, rows: Iterable[Sequence[object]], schema: str
) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )
    )


def evaluate_column_function(
    spark: SparkSession, column_fn, texts: Iterable[str | None]
) -> dict[str | None, object]:
    """Apply a column function to each string and return a mapping of input to result."""
    df = make_dataframe(spark, [(text,) for text in texts], "text string").repartition(
        1
    )
    return dict(df.select("text", column_fn(F.col("text"))).collect())


def to_sorted_tuples(df: DataFrame, *columns: str | Column) -> list[tuple]:
    """Collect rows as sorted tuples, with nulls last."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(value is None, value) for value in row],
    )
