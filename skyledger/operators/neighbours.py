"""Aggregate over the stations within a radius of each other, without enumerating station pairs.

Stations are indexed on a 3D grid whose cells are small enough that all stations in a cell are within the radius
of each other. Each station searches only the cells around its own. Dense cells are subdivided into a hierarchy
of bounding boxes: a box fully inside the radius contributes its aggregate, a box fully outside is pruned, and
only boxes that cross the boundary are expanded, into smaller boxes and finally into individual sites. The result
is exact, and the work per station scales with the perimeter of the search circle rather than its area.
"""

import itertools
import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions import geometry
from skyledger.sources.scratch import materialize

POSITION_COLUMNS = ("cell", *geometry.AXES)

# A cell's three grid indices are packed into one integer, 21 bits each, which determines the minimum radius.
_AXIS_WEIGHTS = (2**42, 2**21, 1)
_MIN_RADIUS_KM = 0.1

# A cell's diagonal equals the radius, so a neighbour is at most two cells away along each axis.
_CELL_OFFSETS = list(itertools.product(range(-2, 3), repeat=3))
_SPLITS_PER_AXIS = 4


class StationGridIndex:
    """Spatial grid index of stations for a fixed search radius.

    Cells with up to ``sites_per_box`` distinct positions are searched directly. Each factor of 16 by which the
    densest cell exceeds that limit adds one level of boxes.
    """

    def __init__(self, stations: DataFrame, radius_km: float, sites_per_box: int = 64):
        if radius_km < _MIN_RADIUS_KM:
            raise ValueError(f"the radius must be at least {_MIN_RADIUS_KM} km")
        self._reach = geometry.chord_length(radius_km)
        self._side = self._reach / math.sqrt(3) * (1 - 1e-9)
        positions_df = stations.withColumns(
            geometry.position(F.col("lat"), F.col("lon"))
        )
        self._stations = positions_df.withColumn(
            "cell", _encode_cell_index(self._grid_index(0))
        ).select("city", *POSITION_COLUMNS)

        cells_df = self._stations.groupBy("cell").agg(
            F.count_distinct(*geometry.AXES).alias("sites")
        )
        offsets_sql = ", ".join(
            str(_encode_cell_index(offset)) for offset in _CELL_OFFSETS
        )
        candidate_cells_df = cells_df.withColumn(
            "near_cell",
            F.expr(f"explode(transform(array({offsets_sql}), step -> cell + step))"),
        )
        occupied_cells_df = cells_df.select(F.col("cell").alias("near_cell"))
        nearby_cells_df = materialize(
            candidate_cells_df.join(occupied_cells_df, "near_cell", "left_semi")
        )
        self.nearby_cells = nearby_cells_df.select("cell", "near_cell")

        load_factor = (
            nearby_cells_df.agg(F.max("sites")).first()[0] or 0
        ) / sites_per_box
        self._levels = (
            1 + math.ceil(math.log(load_factor, _SPLITS_PER_AXIS**2))
            if load_factor > 1
            else 0
        )

    def place(self, df: DataFrame) -> DataFrame:
        """Add the station's cell and position to daily rows. Rows for cities not in the index are dropped."""
        return df.join(self._stations, "city")

    def cover(
        self,
        centres_df: DataFrame,
        neighbours_df: DataFrame,
        totals: dict[str, Column],
        join_keys: Sequence[str] = (),
        split_by: Sequence[str] = (),
    ) -> DataFrame:
        """Return partial aggregates per centre that cover each ``neighbours_df`` row within the radius exactly once.

        Both inputs must have gone through :meth:`place`. Rows match only if they agree on ``date`` and ``join_keys``.
        The result has one row per centre and group, with the centre's columns and the group's ``near_cell``,
        ``split_by`` values and ``totals``.
        """
        aggregates = geometry.bounding_box() | totals
        box_levels = [
            {f"box_{level}": self._box(level)} for level in range(self._levels)
        ]
        site_cols = {f"site_{axis}": F.col(axis) for axis in geometry.AXES}
        min_dist_sq, max_dist_sq = geometry.squared_distances_to_box()
        intersects = min_dist_sq <= self._reach**2
        is_inside = max_dist_sq <= self._reach**2

        frontier_df = centres_df.join(self.nearby_cells, "cell")
        parent_keys = ["date", "near_cell", *join_keys]
        neighbours_df = neighbours_df.withColumnRenamed("cell", "near_cell")
        group_keys = [*parent_keys, *split_by]
        level_results = []
        for level_cols in (*box_levels, site_cols):
            neighbours_df = neighbours_df.withColumns(level_cols)
            group_keys = [*group_keys, *level_cols]
            groups_df = neighbours_df.groupBy(*group_keys).agg(
                *(agg_expr.alias(name) for name, agg_expr in aggregates.items())
            )
            joined_df = frontier_df.join(groups_df, parent_keys)
            level_results.append(
                joined_df.filter(is_inside).select(
                    *centres_df.columns, "near_cell", *split_by, *totals
                )
            )
            frontier_df = joined_df.filter(intersects & ~is_inside).drop(*aggregates)
            parent_keys = group_keys
        return reduce(DataFrame.unionByName, level_results)

    def _grid_index(self, level: int) -> list[Column]:
        return [
            F.floor(F.col(axis) / (self._side / _SPLITS_PER_AXIS**level))
            for axis in geometry.AXES
        ]

    def _box(self, level: int) -> Column:
        """Return the index of a position's box within its parent box. Level 0 is the whole cell."""
        digits = [
            F.pmod(index, F.lit(_SPLITS_PER_AXIS)) for index in self._grid_index(level)
        ]
        return sum(
            digit * _SPLITS_PER_AXIS**exponent for exponent, digit in enumerate(digits)
        )


def _encode_cell_index(index: Sequence[Column] | Sequence[int]) -> Column | int:
    return sum(axis_index * weight for axis_index, weight in zip(index, _AXIS_WEIGHTS))
