"""Grid-based clustering of nearby points in two dimensions, without pairwise comparisons."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr

from tripmill.operators.graph import connected_components

# Maps the direction to a neighbouring cell (one of each opposite pair) to a point's in-cell offsets
# measured along that direction. Horizontal and vertical directions need only one offset.
_NEIGHBOUR_OFFSETS = {
    (0, 1): ("0L", "dy"),
    (1, 0): ("0L", "dx"),
    (1, 1): ("dx", "dy"),
    (1, -1): ("dx", "-dy"),
}


def cluster_nearby(
    points_df: DataFrame, keys: Sequence[str], max_distance: int, *measures: Column
) -> DataFrame:
    """Aggregate points into `measures` per grid cell, and assign each cell a `cluster` id.

    Two points are linked if their keys are equal (null-safe) and their non-negative integer
    coordinates `x` and `y` each differ by at most `max_distance`; a cluster is a connected
    component of those links. With cells of that width, all points in a cell are linked, so the
    graph has one node per cell, with at most eight edges each, regardless of point density.
    `points_df` is read twice.
    """
    gridded_df = points_df.selectExpr(
        "*",
        f"x DIV {max_distance} AS i",
        f"y DIV {max_distance} AS j",
        f"x % {max_distance} AS dx",
        f"y % {max_distance} AS dy",
    )
    components_df = connected_components(
        _find_linked_cells(gridded_df, keys, math.isqrt(max_distance))
    )
    return (
        gridded_df.groupBy("i", "j", *keys)
        .agg(*measures)
        .withColumn("node", _cell_id("i", "j", keys))
        .join(components_df, "node", "left")
        .withColumn("cluster", coalesce("component", "node"))
        .drop("i", "j", "node", "component")
    )


def _cell_id(i: str, j: str, keys: Sequence[str]) -> Column:
    return expr(f"to_csv(struct({i}, {j}, {', '.join(keys)}))")


def _find_linked_cells(
    gridded_df: DataFrame, keys: Sequence[str], slice_width: int
) -> DataFrame:
    """Find the neighbouring cells `a` and `b` that contain a linked pair of points.

    A point in `b` is linked to a point in `a` if and only if neither of its directional offsets `u`
    and `v` exceeds that of the point in `a`. A sweep along `u` with a running minimum of `v` in `b`
    detects such a pair. It runs within slices of `u` and then across them, so that no window
    partition has to hold an entire dense cell.
    """
    stack_args = ", ".join(
        f"{di}, {dj}, {in_b}, {u}, {v}"
        for (di, dj), (u, v) in _NEIGHBOUR_OFFSETS.items()
        for in_b in (0, 1)
    )
    # A pair of cells is keyed by the position of `a` and the direction to `b`.
    pair_keys = ("i", "j", "di", "dj", *keys)
    extrema_df = (
        gridded_df.selectExpr(
            "*",
            f"stack({2 * len(_NEIGHBOUR_OFFSETS)}, {stack_args}) AS (di, dj, in_b, u, v)",
        )
        .withColumns({"i": expr("i - in_b * di"), "j": expr("j - in_b * dj")})
        .groupBy(*pair_keys, "u")
        .agg(
            expr("max(v) FILTER (WHERE in_b = 0) AS highest_in_a"),
            expr("min(v) FILTER (WHERE in_b = 1) AS lowest_in_b"),
        )
        .selectExpr("*", f"u DIV {slice_width} AS slice")
    )
    slice_window = Window.partitionBy("slice", *pair_keys).orderBy("u")
    slices_df = (
        extrema_df.withColumn("lowest_so_far", F.min("lowest_in_b").over(slice_window))
        .groupBy("slice", *pair_keys)
        .agg(
            expr("bool_or(lowest_so_far <= highest_in_a) AS linked_inside"),
            expr("max(highest_in_a) AS highest_in_a"),
            expr("min(lowest_in_b) AS lowest_in_b"),
        )
    )
    preceding_window = (
        Window.partitionBy(*pair_keys)
        .orderBy("slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        slices_df.withColumn(
            "lowest_before", F.min("lowest_in_b").over(preceding_window)
        )
        .filter("linked_inside OR lowest_before <= highest_in_a")
        .dropDuplicates(list(pair_keys))
        .select(
            _cell_id("i", "j", keys).alias("a"),
            _cell_id("i + di", "j + dj", keys).alias("b"),
        )
    )
