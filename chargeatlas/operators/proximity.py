"""Exact nearest-neighbour and within-distance joins between two large sets of positions.

Both sides are aggregated into a hierarchical grid. Starting from coarse cells, a (point cell, target cell)
pair is pruned once distance bounds show that it cannot affect the result, and subdivided while it is
still too dense (Gray and Moore, "N-body problems in statistical learning", NIPS 2000). Only then are the
rows themselves joined, so dense areas cost no more per point than sparse ones, without capping candidates.

Rows store their position as unit-vector columns ``x``, ``y`` and ``z``. Callers must deduplicate positions.
Both inputs are read once per grid level and should be materialised.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from chargeatlas.functions.sphere import (
    AXES,
    EARTH_RADIUS_KM,
    MILLIMETRE_KM,
    km_to_chord,
    chord_to_km,
)
from chargeatlas.operators.frames import union_all
from chargeatlas.operators.grid import (
    SMALLEST_SIDE,
    bounding_ball,
    cell_of,
    chord_between,
    fine_cell_of,
    with_cells_near,
)
from chargeatlas.operators.joins import get_shuffle_partitions
from chargeatlas.operators.lineage import materialise_with_metrics

# About 400 km. The globe has fewer than 5,000 such cells, which bounds the initial join size for any input.
_MAX_CELL_SIDE = 1 / 16
# About 1.5 mm: far below the resolution of coordinates, and close to the tolerance for ties between targets.
_MIN_CELL_SIDE = 2.0**-32
_SPLIT_PER_AXIS = 4
_DISTANCE_TOLERANCE = 2 * MILLIMETRE_KM / EARTH_RADIUS_KM


@dataclass(frozen=True)
class JoinThresholds:
    """Thresholds for joining a cell row by row instead of subdividing it.

    A cell must be within the ``points`` limit, and within either ``candidates_per_point`` or total ``comparisons``.
    The ``comparisons`` budget avoids an extra grid level for moderately dense areas. It only applies to cells
    larger than ``SMALLEST_SIDE``.
    """

    candidates_per_point: int = 256
    comparisons: int = 200_000
    points: int = 10_000


DEFAULT_JOIN_THRESHOLDS = JoinThresholds()


def find_nearest(
    points: DataFrame,
    targets: DataFrame,
    distance_km: Column | None = None,
    is_excluded: Column | None = None,
    effort: JoinThresholds = DEFAULT_JOIN_THRESHOLDS,
) -> DataFrame:
    """Return each distinct point row with its nearest ``target`` and the minimum ``distance_km``.

    Targets within a millimetre of the minimum are tied, and ties are broken by their columns in ascending order.
    Targets with a spatial extent must provide a ``radius`` column and a custom ``distance_km`` expression,
    which can reference their columns through the ``target`` struct. ``is_excluded`` may exclude at most
    one target per point, located at the point's own position.
    """
    search = _GridSearch(points, targets, (), None, effort)
    indexed_points, candidates = search.run()
    point_keys = [*search.cell_columns, *points.columns]
    chord = chord_between("", "target.")
    radius = F.col("target.radius") if "radius" in targets.columns else F.lit(0)
    is_eligible = F.lit(True) if is_excluded is None else ~is_excluded
    # Prefilter on cheap chord-length bounds so the exact distance is computed for only a few targets per point.
    return (
        indexed_points.join(candidates, search.cell_columns)
        .filter(is_eligible)
        .groupBy(point_keys)
        .agg(F.min(chord + radius).alias("_at_most"))
        .join(candidates, search.cell_columns)
        .filter(
            is_eligible & (chord - radius <= F.col("_at_most") + _DISTANCE_TOLERANCE)
        )
        .withColumn("_km", chord_to_km(chord) if distance_km is None else distance_km)
        .withColumn("distance_km", F.min("_km").over(Window.partitionBy(point_keys)))
        .filter(F.col("_km") <= F.col("distance_km") + MILLIMETRE_KM)
        .groupBy(*point_keys, "distance_km")
        .agg(F.min("target").alias("target"))
        .drop(*search.cell_columns)
    )


def filter_within_distance(
    points: DataFrame,
    targets: DataFrame,
    max_distance_km: float,
    groups: Sequence[str] = (),
    effort: JoinThresholds = DEFAULT_JOIN_THRESHOLDS,
) -> DataFrame:
    """Return the point rows within ``max_distance_km`` of a target that matches on the ``groups`` columns."""
    search = _GridSearch(
        points, targets, tuple(groups), km_to_chord(max_distance_km), effort
    )
    indexed_points, candidates = search.run()
    same_cell = F.expr(
        " AND ".join(f"point.{name} = candidate.{name}" for name in search.cell_columns)
    )
    is_in_range = F.isnull("target") | (chord_between("", "target.") <= search.reach)
    matched_points = indexed_points.alias("point").join(
        candidates.alias("candidate"), same_cell & is_in_range, "left_semi"
    )
    return matched_points.select(points.columns)


@dataclass(frozen=True, eq=False)
class _GridSearch:
    """A coarse-to-fine search of the hierarchical grid.

    ``reach`` is the search radius as a chord length. If it is None, the search finds nearest targets at any distance.
    """

    points: DataFrame
    targets: DataFrame
    groups: tuple[str, ...]
    reach: float | None
    effort: JoinThresholds

    @property
    def cell_columns(self) -> list[str]:
        return ["_level", "_number", "_part", *self.groups]

    def run(self) -> tuple[DataFrame, DataFrame]:
        """Return the points and their candidate targets, co-partitioned by ``cell_columns``.

        A null target means that every point in the cell has a target within the search radius.
        """
        side = self._first_side()
        pairs = self._first_pairs(side)
        resolved_pairs = []
        sides = []
        while True:
            flagged_pairs, counts = materialise_with_metrics(
                self._assess(pairs, side),
                crowded=F.count_if("is_crowded"),
                pairs=F.count("*"),
            )
            if counts["crowded"] < counts["pairs"] or not counts["pairs"]:
                resolved_pairs.append(flagged_pairs.filter("NOT is_crowded"))
                sides.append(side)
            if not counts["crowded"]:
                return self._rows_of(union_all(resolved_pairs), sides)
            pairs = self._split(flagged_pairs.filter("is_crowded"), side)
            side /= _SPLIT_PER_AXIS

    def _cell(self, side: float) -> Column:
        return F.struct(
            F.lit(round(-math.log2(side))).alias("_level"),
            *fine_cell_of(side),
            *self.groups,
        )

    def _summaries(self, df: DataFrame, side: float) -> DataFrame:
        radius_expr = "radius" if "radius" in df.columns else "0"
        return df.groupBy(self._cell(side).alias("cell"), *self.groups).agg(
            *bounding_ball(radius_expr)
        )

    def _first_side(self) -> float:
        """Return the initial cell side length.

        It is a power of two, so that cells nest, and small enough for a neighbouring cell to be fully in range.
        """
        if self.reach is None:
            return _MAX_CELL_SIDE
        clamped_side = min(max(self.reach / 3, SMALLEST_SIDE), _MAX_CELL_SIDE)
        return 2.0 ** math.floor(math.log2(clamped_side))

    def _first_pairs(self, side: float) -> DataFrame:
        """Pair the non-empty cells whose rows may be within the search radius of one another."""
        max_centre_distance = min(
            (2 if self.reach is None else self.reach) + math.sqrt(3) * side, 2
        )
        block_side = 2 * max_centre_distance
        point_cells = with_cells_near(
            self._summaries(self.points, side), max_centre_distance, block_side, "block"
        )
        target_cells = self._summaries(self.targets, side).withColumn(
            "block", cell_of(block_side)
        )
        join_keys = ["block", *self.groups]
        points = point_cells.select(*join_keys, _cell_summary("point"))
        targets = target_cells.select(*join_keys, _cell_summary("target"))
        if self.reach is None:
            # Without a search radius, all cells share one block. Their count is bounded, so broadcast the target cells.
            points = points.repartition(
                get_shuffle_partitions(points.sparkSession), "point.cell"
            )
            targets = F.broadcast(targets)
        return points.join(targets, join_keys)

    def _split(self, dense_pairs: DataFrame, side: float) -> DataFrame:
        """Replace each cell pair with the pairs of its non-empty child cells. A child's centre lies in its parent."""
        for name, df in (("target", self.targets), ("point", self.points)):
            parent_cell = self._cell(side).alias(f"{name}_cell")
            child_cells = self._summaries(df, side / _SPLIT_PER_AXIS).select(
                parent_cell, _cell_summary(name)
            )
            dense_pairs = dense_pairs.join(child_cells, f"{name}_cell")
        return dense_pairs

    def _assess(self, pairs: DataFrame, side: float) -> DataFrame:
        """Prune cell pairs by their distance bounds, and flag the point cells that are still too dense to join."""
        centre_distance = chord_between("point.", "target.")
        margin = F.expr("point.radius + target.radius") + _DISTANCE_TOLERANCE
        pair_bounds = pairs.withColumns(
            {"at_least": centre_distance - margin, "at_most": centre_distance + margin}
        ).selectExpr(
            "point.cell AS point_cell",
            "target.cell AS target_cell",
            "point.size AS points",
            "target.size AS targets",
            "at_least",
            "at_most",
        )
        candidate_pairs = (
            self._possibly_nearest(pair_bounds)
            if self.reach is None
            else self._possibly_in_reach(pair_bounds)
        )
        point_count = F.col("points")
        candidate_count = F.sum("targets").over(_point_cell_window())
        max_comparisons = self.effort.comparisons if side > SMALLEST_SIDE else 0
        exceeds_budget = (candidate_count > self.effort.candidates_per_point) & (
            candidate_count > max_comparisons / point_count
        )
        needs_split = F.lit(side / _SPLIT_PER_AXIS >= _MIN_CELL_SIDE) & (
            (point_count > self.effort.points) | (exceeds_budget & ~F.col("is_covered"))
        )
        return candidate_pairs.withColumn("is_crowded", needs_split).selectExpr(
            "point_cell",
            "if(is_covered AND NOT is_crowded, NULL, target_cell) AS target_cell",
            "is_crowded",
        )

    @staticmethod
    def _possibly_nearest(pair_bounds: DataFrame) -> DataFrame:
        # A single target overlapping the point cell may be the excluded one, so it cannot provide an upper bound.
        min_upper_bound = F.min(
            F.expr("if(targets > 1 OR at_least > 0, at_most, 2)")
        ).over(_point_cell_window())
        return pair_bounds.withColumns(
            {"best": min_upper_bound, "is_covered": F.lit(False)}
        ).filter("at_least <= best")

    def _possibly_in_reach(self, pair_bounds: DataFrame) -> DataFrame:
        """Keep the pairs that may be in range. If a point cell has a target cell fully in range, keep only that one."""
        covering_cell = F.min(
            F.when(F.col("at_most") <= self.reach, F.col("target_cell"))
        ).over(_point_cell_window())
        return (
            pair_bounds.filter(F.col("at_least") <= self.reach)
            .withColumn("covering", covering_cell)
            .filter("covering IS NULL OR covering = target_cell")
            .withColumn("is_covered", F.isnotnull("covering"))
        )

    def _rows_of(
        self, resolved_pairs: DataFrame, sides: Sequence[float]
    ) -> tuple[DataFrame, DataFrame]:
        """Expand the resolved cell pairs from all grid levels into point rows and candidate target rows."""
        cells = F.array(*map(self._cell, sides))
        targets = self.targets.select(
            F.explode(cells).alias("target_cell"), F.struct("*").alias("target")
        )
        candidates = union_all(
            [
                resolved_pairs.join(targets, "target_cell"),
                resolved_pairs.filter("target_cell IS NULL"),
            ]
        )
        non_group_columns = [
            name for name in self.points.columns if name not in self.groups
        ]
        num_partitions = get_shuffle_partitions(resolved_pairs.sparkSession)
        return (
            self.points.select(*non_group_columns, F.inline(cells)).repartition(
                num_partitions, *self.cell_columns
            ),
            candidates.select("point_cell.*", "target")
            .repartition(num_partitions, *self.cell_columns)
            .hint("merge"),
        )


def _point_cell_window() -> WindowSpec:
    return Window.partitionBy("point_cell")


def _cell_summary(name: str) -> Column:
    return F.struct("cell", *AXES, "radius", "size").alias(name)
