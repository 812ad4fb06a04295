"""Region boundaries. A region is a territorial local authority, hence ``tla`` in column names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargeatlas.functions.parsing import to_whole_number
from chargeatlas.functions.text import canonical, clean
from chargeatlas.functions.wkt import parse_rings
from chargeatlas.operators.covers import AreaIndex

BOUNDARY_LABELS = (
    "tla_code",
    "tla_name",
    "tla_name_ascii",
    "tla_name_key",
    "boundary_year",
)


def stage_boundaries(raw_df: DataFrame) -> DataFrame:
    """Clean region names, build the join key and flag invalid geometry without dropping any rows."""
    return raw_df.select(
        clean("tla_code").alias("tla_code"),
        clean("tla_name").alias("tla_name"),
        clean("tla_name_ascii").alias("tla_name_ascii"),
        canonical("tla_name_ascii").alias("tla_name_key"),
        to_whole_number(F.col("boundary_year")).alias("boundary_year"),
        clean("boundary_wkt").alias("boundary_wkt"),
        parse_rings(F.col("boundary_wkt")).isNotNull().alias("is_valid_tla_geography"),
    )


def get_official_regions(boundaries: DataFrame) -> DataFrame:
    """Return the distinct non-null region keys as ``tla_name``, including those with invalid geometry."""
    return (
        boundaries.select(F.col("tla_name_key").alias("tla_name")).dropna().distinct()
    )


def index_regions(boundaries: DataFrame) -> AreaIndex:
    """Build a spatial index of the valid boundaries for point-in-polygon lookups."""
    return AreaIndex.build(boundaries, "boundary_wkt", BOUNDARY_LABELS)
