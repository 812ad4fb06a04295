"""Fast-charging network analysis: nearest stations, reachability and upgrade candidates."""

from __future__ import annotations

import math
from operator import itemgetter
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargeatlas.functions.decimals import INTEGER_DECIMAL_TYPE
from chargeatlas.functions.sphere import (
    AXES,
    EARTH_RADIUS_KM,
    MILLIMETRE_KM,
    Vector,
    chord_to_km,
)
from chargeatlas.geo.sites import (
    SITE_KEYS,
    get_distinct_sites,
    limit_stations_per_site,
    with_unit_vector,
)
from chargeatlas.operators.frames import literal_table, union_all
from chargeatlas.operators.joins import broadcast_if_small
from chargeatlas.operators.lineage import (
    materialise,
    materialise_all,
    materialise_with_count,
    materialise_with_metrics,
)
from chargeatlas.operators.proximity import find_nearest, filter_within_distance

Candidate = dict[str, Any]


def find_nearest_fast_station(stations: DataFrame) -> DataFrame:
    """Find the nearest other fast station for each station with coordinates, breaking ties by smallest id.

    All stations at a site share the same result, except its first fast station, which must not match itself.
    The search therefore needs only one or two query rows per site, and each site's two smallest fast ids as targets.
    """
    located = materialise(
        stations.dropna(subset=SITE_KEYS).select(
            "station_id", *SITE_KEYS, "is_fast", "operative_kw"
        )
    )
    sites, targets = materialise_all(
        get_distinct_sites(located),
        limit_stations_per_site(located.filter("is_fast"), 2),
    )
    first_fast_stations = targets.filter("place = 1").select(
        *SITE_KEYS, *AXES, F.col("station_id").alias("own_id")
    )
    matches = find_nearest(
        union_all([sites, first_fast_stations]),
        targets.select("station_id", "operative_kw", *AXES),
        is_excluded=F.expr("own_id <=> target.station_id"),
    )
    match_expr = "(target.station_id AS nearest_station_id, distance_km, target.operative_kw AS nearest_operative_kw)"
    matches_by_site = matches.groupBy(SITE_KEYS).agg(
        F.expr(f"max({match_expr}) FILTER (WHERE own_id IS NULL) AS usual"),
        F.expr(f"max({match_expr}) FILTER (WHERE own_id IS NOT NULL) AS for_the_first"),
    )
    return (
        located.join(broadcast_if_small(matches_by_site), SITE_KEYS, "left")
        .selectExpr(
            "station_id",
            "if(usual.nearest_station_id = station_id, for_the_first, usual) AS answer",
        )
        .select("station_id", "answer.*")
    )


def compute_min_charging_legs(stations: DataFrame, range_km: float) -> DataFrame:
    """Compute the minimum number of legs from the highest-power fast station to each station.

    Recharging is allowed only at fast stations.
    """
    negated_kw = -F.col("operative_kw").cast(INTEGER_DECIMAL_TYPE)
    located, metrics = materialise_with_metrics(
        stations.select("station_id", *SITE_KEYS, "is_fast", "operative_kw"),
        origin=F.min_by(
            "station_id", F.when(F.col("is_fast"), F.struct(negated_kw, "station_id"))
        ),
    )
    origin_id = F.lit(metrics["origin"]).cast("long")
    is_origin = F.col("station_id") == origin_id
    sites = located.groupBy(SITE_KEYS).agg(
        F.max("is_fast").alias("has_fast"), F.max(is_origin).alias("has_origin")
    )
    return located.join(
        broadcast_if_small(
            _compute_min_legs_to_sites(with_unit_vector(sites), range_km)
        ),
        SITE_KEYS,
        "left",
    ).select(
        "station_id",
        "is_fast",
        origin_id.alias("origin_station_id"),
        F.when(is_origin, 0).otherwise(F.col("legs")).cast("long").alias("legs"),
    )


def _compute_min_legs_to_sites(sites: DataFrame, range_km: float) -> DataFrame:
    """Run a breadth-first search, using range queries from the frontier's fast sites to avoid building an edge list."""
    unvisited, unvisited_count = materialise_with_count(sites)
    frontier = unvisited.filter("has_origin")
    levels = []
    while True:
        reached, counts = materialise_with_metrics(
            filter_within_distance(unvisited, frontier.select(*AXES), range_km),
            sites=F.count("*"),
            fast=F.count_if("has_fast"),
        )
        levels.append(reached.select(*SITE_KEYS, F.lit(len(levels) + 1).alias("legs")))
        unvisited_count -= counts["sites"]
        if not unvisited_count or not counts["fast"]:
            return union_all(levels)
        frontier = reached.filter("has_fast")
        unvisited = materialise(unvisited.join(reached, SITE_KEYS, "left_anti"))


def rank_upgrade_candidates(
    stations: DataFrame, max_picks: int, shortlist_size: int = 256
) -> DataFrame:
    """Greedily select the station farthest from any fast station, treating earlier selections as fast.

    A gap (the distance to the nearest fast station) never increases, so selections can be batched from a
    shortlist of the largest gaps: a selection is final while its gap exceeds every gap outside the shortlist.
    Spark then updates all gaps and collects a new shortlist. The result equals that of one full pass per selection.
    """
    located = materialise(
        stations.select("station_id", "tla_name_key", *SITE_KEYS, "is_fast")
    )
    # Stations at the same site tie and the smallest id wins, so only a site's first max_picks ids can be selected.
    candidates = limit_stations_per_site(
        located.filter("NOT is_fast"), max_picks
    ).select("station_id", "tla_name_key", *AXES)
    fast_sites = get_distinct_sites(located.filter("is_fast")).select(*AXES)
    gaps = (
        find_nearest(*materialise_all(candidates, fast_sites))
        .drop("target")
        .withColumnRenamed("distance_km", "gap_km")
    )
    selected: list[Candidate] = []
    while True:
        gaps = materialise(gaps)
        batch = _select_next_candidates(gaps, max_picks - len(selected), shortlist_size)
        selected += batch
        if not batch or len(selected) == max_picks:
            break
        gaps = _update_gap_distances(gaps, batch)
    records = (
        {"pick_number": rank, **candidate} for rank, candidate in enumerate(selected, 1)
    )
    schema = "pick_number long, station_id long, tla_name_key string, gap_km double"
    return literal_table(stations.sparkSession, records, schema)


def _select_next_candidates(
    gaps: DataFrame, limit: int, shortlist_size: int
) -> list[Candidate]:
    """Select the next batch of candidates. The batch is empty only if no candidates remain."""
    shortlist = [
        row.asDict() for row in gaps.orderBy(F.desc("gap_km")).take(shortlist_size)
    ]
    if len(shortlist) < shortlist_size:
        return _select_from_shortlist(shortlist, -math.inf, limit)
    if selected := _select_from_shortlist(shortlist, shortlist[-1]["gap_km"], limit):
        return selected
    tied_candidates = gaps.filter(
        F.col("gap_km") >= shortlist[0]["gap_km"] - MILLIMETRE_KM
    )
    return [tied_candidates.orderBy("station_id").first().asDict()]


def _select_from_shortlist(
    shortlist: list[Candidate], cutoff_km: float, limit: int
) -> list[Candidate]:
    """Select candidates from the shortlist until a station outside it could have an equal or larger gap."""
    selected: list[Candidate] = []
    while shortlist and len(selected) < limit:
        tie_threshold_km = (
            max(candidate["gap_km"] for candidate in shortlist) - MILLIMETRE_KM
        )
        if tie_threshold_km <= cutoff_km:
            break
        tied_candidates = (
            candidate
            for candidate in shortlist
            if candidate["gap_km"] >= tie_threshold_km
        )
        best = min(tied_candidates, key=itemgetter("station_id"))
        selected.append(best)
        shortlist = [
            {
                **candidate,
                "gap_km": min(
                    candidate["gap_km"], _candidate_distance_km(candidate, best)
                ),
            }
            for candidate in shortlist
            if candidate is not best
        ]
    return selected


def _candidate_distance_km(a: Candidate, b: Candidate) -> float:
    chord = math.dist([a[axis] for axis in AXES], [b[axis] for axis in AXES])
    return 2 * EARTH_RADIUS_KM * math.asin(min(chord / 2, 1))


def _update_gap_distances(gaps: DataFrame, selected: list[Candidate]) -> DataFrame:
    position = Vector.named()
    distances = (
        chord_to_km(
            position.minus(Vector(*(F.lit(row[axis]) for axis in AXES))).length()
        )
        for row in selected
    )
    remaining = gaps.filter(
        ~F.col("station_id").isin([row["station_id"] for row in selected])
    )
    return remaining.withColumn("gap_km", F.least("gap_km", *distances))
