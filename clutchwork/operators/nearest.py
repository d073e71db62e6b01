"""Exact 2D nearest neighbour search that avoids a cross join of points and candidates."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    atan,
    bit_get,
    col,
    explode,
    floor,
    greatest,
    hypot,
    lit,
    pi,
    sequence,
    struct,
)

from clutchwork.operators.joins import lookup_join
from clutchwork.operators.ordered import with_window_measures, row_position
from clutchwork.session import materialize

_GRID_BITS = 31


def find_nearest_neighbours(
    points: DataFrame,
    candidates: DataFrame,
    group_col: str,
    id_col: str,
    fan_out: int = 32,
) -> DataFrame:
    """Find each point's nearest `neighbour` and its `distance` among candidates with the same `group_col` value.

    Both DataFrames must have the columns `group_col`, `id_col`, `x` and `y`. Points with no candidates are dropped.

    Candidates are sorted along a Z-order curve and packed into an R-tree with `fan_out` children per node,
    which stays balanced however the candidates cluster. The search descends one level per join and prunes
    bounding boxes that are farther away than the nearest candidate found so far.
    """
    ranked_candidates = _rank_by_z_order(candidates, group_col, id_col)
    max_group_size = ranked_candidates.agg(F.max("rank")).first()[0] or 1
    box_capacity = 1
    while box_capacity * fan_out < max_group_size:
        box_capacity *= fan_out

    frontier = points.select(
        group_col, id_col, "x", "y", lit(0).cast("long").alias("box")
    )
    while True:
        first_child = col("box") * fan_out
        children = frontier.withColumn(
            "box", explode(sequence(first_child, first_child + fan_out - 1))
        )
        point_box_pairs = lookup_join(
            children,
            _compute_bounding_boxes(ranked_candidates, group_col, box_capacity),
            [group_col, "box"],
            "inner",
            spread_by=id_col,
        )
        point_box_pairs = point_box_pairs.withColumn(
            "distance", hypot(col("x") - col("one.x"), col("y") - col("one.y"))
        )
        if box_capacity == 1:
            nearest = F.min(struct("distance", "one.neighbour")).alias("best")
            return (
                point_box_pairs.groupBy(group_col, id_col)
                .agg(nearest)
                .select(group_col, id_col, "best.neighbour", "best.distance")
            )
        frontier = materialize(
            point_box_pairs.withColumn(
                "best_so_far",
                F.min("distance").over(Window.partitionBy(group_col, id_col)),
            )
            .filter(
                hypot(_axis_distance_to_box("x"), _axis_distance_to_box("y"))
                <= col("best_so_far")
            )
            .select(*frontier.columns)
        )
        box_capacity //= fan_out


def _axis_distance_to_box(axis: str) -> Column:
    return greatest(
        col(f"low_{axis}") - col(axis), col(axis) - col(f"high_{axis}"), lit(0.0)
    )


def _rank_by_z_order(candidates: DataFrame, group_col: str, id_col: str) -> DataFrame:
    """Deduplicate candidates by location and add their Z-order `rank` within each group."""

    def to_grid_cell(axis: str) -> Column:
        return floor((atan(axis) / pi() + 0.5) * (2**_GRID_BITS - 1))

    def interleave_bits(morton_code: Column, bit: Column) -> Column:
        return morton_code * 4 + bit_get("cell_x", bit) * 2 + bit_get("cell_y", bit)

    bit_positions_desc = sequence(lit(_GRID_BITS - 1), lit(0))
    distinct_locations = materialize(
        candidates.groupBy(group_col, "x", "y")
        .agg(F.min(id_col).alias("neighbour"))
        .withColumns({"cell_x": to_grid_cell("x"), "cell_y": to_grid_cell("y")})
        .withColumn(
            "curve", aggregate(bit_positions_desc, lit(0).cast("long"), interleave_bits)
        )
    )
    return materialize(
        with_window_measures(
            distinct_locations,
            [group_col],
            ["curve", "x", "y"],
            {"rank": row_position()},
        )
    )


def _compute_bounding_boxes(
    ranked_candidates: DataFrame, group_col: str, box_capacity: int
) -> DataFrame:
    """Compute the bounding box of every `box_capacity` consecutive candidates, with a representative in `one`."""
    return ranked_candidates.groupBy(
        group_col, floor((col("rank") - 1) / box_capacity).alias("box")
    ).agg(
        *(F.min(axis).alias(f"low_{axis}") for axis in ("x", "y")),
        *(F.max(axis).alias(f"high_{axis}") for axis in ("x", "y")),
        F.min(struct("neighbour", "x", "y")).alias("one"),
    )
