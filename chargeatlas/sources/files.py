"""Ingest raw publisher files into source tables without modifying any values."""

from __future__ import annotations

import uuid

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargeatlas.functions.documents import extract_json_fields
from chargeatlas.operators.frames import union_all
from chargeatlas.sources.store import TableStore
from chargeatlas.sources.tables import SCHEMAS, STATIONS, SourceError, declared_schema

UNREADABLE_LINES = "unreadable_station_lines"

# RFC 4180: quotes are escaped by doubling, and leading and trailing whitespace is preserved.
_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, path: str, rows_per_file: int = 1_000_000) -> None:
    """Write CSV files to a new directory, encoding nulls as empty fields and empty strings as ``""``.

    Multiline CSV files are not splittable on read, so ``rows_per_file`` limits their size.
    """
    df.write.options(**_CSV_DIALECT, lineSep="\n", maxRecordsPerFile=rows_per_file).csv(
        path
    )


def read_csv(
    spark: SparkSession, path: str, table: str, line_separator: str = "\n"
) -> DataFrame:
    """Read CSV files using a source table's declared schema. A header mismatch fails the read."""
    return spark.read.options(**_CSV_DIALECT).csv(
        path,
        schema=declared_schema(table),
        enforceSchema=False,
        mode="FAILFAST",
        multiLine=True,
        lineSep=line_separator,
        # Use a null sentinel that never occurs in the data, so only unquoted empty fields are read as null.
        nullValue=uuid.uuid4().hex,
    )


def load_csv(
    store: TableStore, path: str, table: str, line_separator: str = "\n"
) -> DataFrame:
    """Overwrite a source table from a directory of CSV files. The table is unchanged if any file is rejected."""
    try:
        return store.write(table, read_csv(store.spark, path, table, line_separator))
    except (Py4JJavaError, PySparkException) as error:
        # Match on the message: each task validates its own file's header, and Spark has no error class for a mismatch.
        if "CSV header" not in str(error):
            raise
        raise SourceError(
            f"a file in {path} lacks the header {','.join(SCHEMAS[table])}"
        ) from error


def load_station_lines(store: TableStore, path: str) -> DataFrame:
    """Overwrite the station table from a directory of JSON Lines files.

    Lines that are not JSON objects are quarantined. Returns both valid and quarantined lines, flagged by ``is_object``.
    """
    lines = store.spark.read.text(path).toDF("station_cols")
    parsed_df = lines.withColumn(
        "document", extract_json_fields(F.col("station_cols"), ["OBJECTID"])
    )
    invalid_df = store.write(
        UNREADABLE_LINES, parsed_df.filter(F.isnull("document")).drop("document")
    )
    valid_df = store.write(
        STATIONS, parsed_df.filter(F.isnotnull("document")).drop("document")
    )
    return union_all(
        [
            valid_df.withColumn("is_object", F.lit(True)),
            invalid_df.withColumn("is_object", F.lit(False)),
        ]
    )
