"""Approximate aggregations using bounded-size sketches that can be merged across partitions and loads."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargeatlas.analytics.fleet import MODEL, with_canonical_model
from chargeatlas.analytics.labels import ALL
from chargeatlas.changes.feeds import is_deletion
from chargeatlas.models.stations import region_or_unmatched
from chargeatlas.models.vehicles import stage_vehicles
from chargeatlas.operators.frames import union_all
from chargeatlas.session import HASH_AGGREGATE_SETTINGS, default_settings
from chargeatlas.sources.listing import files_by_stamp, read_files
from chargeatlas.sources.store import TableStore
from chargeatlas.sources.tables import VEHICLE_CHANGES, VEHICLES

FLEET_SUMMARIES = "fleet_summaries"
PERCENTILES = (10, 50, 90, 99)
# 2^14 registers, about 8 KB per sketch, give a standard error of 0.8%.
_HLL_BITS = 14
# These limit rank error to 0.01% of the group size and frequent-item count error to about 0.02%.
_QUANTILE_ACCURACY = 10_000
_MAX_TRACKED_MODELS = 10_000


def _with_model_key(vehicles: DataFrame) -> DataFrame:
    """Add an unambiguous, length-prefixed composite key of make and model. The key is null if either is blank."""
    key = F.when(
        F.isnotnull(MODEL[0]) & F.isnotnull(MODEL[1]),
        F.concat(F.length(MODEL[0]), F.lit(":"), *MODEL),
    )
    return with_canonical_model(vehicles).withColumn("model_key", key)


def summarise_fleet(vehicles: DataFrame) -> DataFrame:
    """Compute row counts and HLL sketches of vehicle ids and models per district, including the null district."""
    return (
        _with_model_key(vehicles)
        .groupBy("district_name")
        .agg(
            F.count("*").alias("row_count"),
            F.hll_sketch_agg("vehicle_id", _HLL_BITS).alias("vehicles"),
            F.hll_sketch_agg("model_key", _HLL_BITS).alias("models"),
        )
    )


def merge_summaries(summaries: DataFrame, *keys: str) -> DataFrame:
    """Merge summaries by district and any additional grouping ``keys``."""
    return summaries.groupBy("district_name", *keys).agg(
        F.sum("row_count").alias("row_count"),
        F.hll_union_agg("vehicles").alias("vehicles"),
        F.hll_union_agg("models").alias("models"),
    )


def update_fleet_summaries(store: TableStore, source: str) -> DataFrame:
    """Merge a source's new register and change files into the stored summaries, and return all sources combined.

    Sketches do not support deletion, so they are stored per source and rebuilt if a file was rewritten or removed.
    """
    spark = store.spark
    source_location = TableStore(store.spark, source).location
    listings = {
        table: files_by_stamp(spark, source, table)
        for table in (VEHICLES, VEHICLE_CHANGES)
    }
    fingerprints = {fingerprint for files in listings.values() for fingerprint in files}
    processed_by_source = store.notes(FLEET_SUMMARIES).get("stamps", {})
    processed = set(processed_by_source.get(source_location, ()))
    if source_location not in processed_by_source or processed != fingerprints:
        is_append_only = processed <= fingerprints
        register, changes = (
            read_files(
                spark,
                (
                    path
                    for fingerprint, path in files.items()
                    if not (is_append_only and fingerprint in processed)
                ),
                table,
            )
            for table, files in listings.items()
        )
        vehicles = stage_vehicles(union_all([register, changes.filter(~is_deletion())]))
        summaries = summarise_fleet(vehicles).withColumn(
            "source", F.lit(source_location)
        )
        if processed_by_source:
            valid_summaries = store.read(FLEET_SUMMARIES).filter(
                (F.col("source") != source_location) | is_append_only
            )
            summaries = merge_summaries(
                union_all([valid_summaries, summaries]), "source"
            )
        with default_settings(spark, HASH_AGGREGATE_SETTINGS):
            store.write(
                FLEET_SUMMARIES,
                summaries,
                stamps=processed_by_source | {source_location: sorted(fingerprints)},
            )
    return merge_summaries(store.read(FLEET_SUMMARIES))


def estimate_distinct_counts(summaries: DataFrame) -> DataFrame:
    """Estimate distinct vehicles and models per non-null district, plus a national total over all rows."""
    national = summaries.agg(
        F.lit(ALL).alias("district_name"),
        F.zeroifnull(F.sum("row_count")).alias("row_count"),
        F.hll_union_agg("vehicles").alias("vehicles"),
        F.hll_union_agg("models").alias("models"),
    )
    return union_all([summaries.filter(F.isnotnull("district_name")), national]).select(
        "district_name",
        "row_count",
        F.hll_sketch_estimate("vehicles").alias("distinct_vehicles"),
        F.hll_sketch_estimate("models").alias("distinct_models"),
    )


def estimate_power_quantiles(stations: DataFrame) -> DataFrame:
    """Estimate power percentiles per region and nationally for stations with positive operative power."""
    quantiles = F.percentile_approx(
        "operative_kw", [percent / 100 for percent in PERCENTILES], _QUANTILE_ACCURACY
    )
    return (
        stations.filter(F.col("operative_kw") > 0)
        .select(region_or_unmatched(), "operative_kw")
        .rollup("tla_name_key")
        .agg(
            F.count("*").alias("station_count"),
            *(
                quantiles[index].alias(f"p{percent}_kw")
                for index, percent in enumerate(PERCENTILES)
            ),
        )
        .fillna(ALL, "tla_name_key")
    )


def find_frequent_models(evs: DataFrame, min_share: float) -> DataFrame:
    """Find models with at least ``min_share`` of their vehicle class, in a single pass with bounded memory.

    The threshold is 90% of ``min_share``, so that sketch error does not cause false negatives.
    """
    threshold = 0.9 * min_share
    top_k = math.ceil(1 / threshold)
    top_models = F.expr(
        f"approx_top_k(model_key, {top_k}, {max(_MAX_TRACKED_MODELS, 50 * top_k)})"
    )
    make_length = F.substring_index("item", ":", 1).cast("int")
    make_and_model = F.substr("item", F.instr("item", ":") + 1)
    return (
        _with_model_key(evs)
        .filter(F.isnotnull("model_key"))
        .groupBy("ev_type")
        .agg(F.count("*").alias("type_rows"), top_models.alias("leaders"))
        .select("ev_type", "type_rows", F.inline("leaders"))
        .filter(F.col("count") >= F.col("type_rows") * threshold)
        .select(
            "ev_type",
            F.left(make_and_model, make_length).alias("vehicle_make"),
            F.substr(make_and_model, make_length + 1).alias("vehicle_model"),
            F.col("count").alias("estimated_count"),
            "type_rows",
        )
    )
