"""Detection of near-duplicate rides whose timestamps differ because of clock drift.

Rides with the same vendor, route, distance and fare are linked if both their pickup and drop-off times are
within a tolerance; a cluster is a connected component. Ride pairs are never enumerated, as a dense cluster has
too many. Instead, pickup (x) and drop-off (y) times are bucketed into grid cells as wide as the tolerance:

- All rides in a cell are linked, so each cell is one node of the graph.
- Cells that share a side are linked if and only if their closest timestamps are within the tolerance.
- Diagonally adjacent cells need a ride-level check, done in a single sweep-line pass.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlake.functions.clock import MICROS_PER_SECOND, epoch_micros
from meterlake.functions.columns import explode_rows, floor_div
from meterlake.operators.components import connected_components
from meterlake.operators.joins import join_lookup, join_null_safe
from meterlake.schema import ROUTE_KEY
from meterlake.sources.scratch import materialize

_BLOCKING_KEY = ("vendor_id", *ROUTE_KEY, "trip_distance", "fare_amount")
_CELL_KEY = ("cell_x", "cell_y", *_BLOCKING_KEY)
# Offsets to four of a cell's eight neighbours. The other four are covered by symmetry.
_NEIGHBOUR_OFFSETS = ((1, 0), (0, 1), (1, 1), (1, -1))
# A block's grid columns, plus the last column of the previous block, must fit in a bigint bitmask.
_COLUMNS_PER_BLOCK = 30


def near_duplicate_clusters(rides: DataFrame, tolerance_seconds: int = 60) -> DataFrame:
    """Return each ride in a cluster of two or more, with the cluster's ID (its lowest `row_id`) and size."""
    cell_width = tolerance_seconds * MICROS_PER_SECOND
    coordinates = epoch_micros("pickup_ts").alias("x"), epoch_micros(
        "dropoff_ts"
    ).alias("y")
    points = _drop_isolated_rides(
        materialize(rides.select("row_id", *_BLOCKING_KEY, *coordinates), "points"),
        cell_width,
    ).withColumns(
        {
            "cell_x": floor_div(F.col("x"), cell_width),
            "cell_y": floor_div(F.col("y"), cell_width),
        }
    )

    extent = F.struct(
        F.min("x").alias("x0"),
        F.max("x").alias("x1"),
        F.min("y").alias("y0"),
        F.max("y").alias("y1"),
    )
    cells = materialize(
        points.groupBy(*_CELL_KEY).agg(
            F.min("row_id").alias("node"), extent.alias("extent")
        ),
        "cells",
    )
    members = join_lookup(points, cells.drop("extent"), _CELL_KEY).select(
        "row_id", "node", "x", "y"
    )
    members = materialize(members, "members")

    cell_pairs = materialize(_find_candidate_cell_pairs(cells, cell_width), "borders")
    orthogonal_edges = cell_pairs.where(F.col("slope") == 0).select("a", "b")
    diagonal_edges = _find_diagonal_edges(
        members, cell_pairs.where(F.col("slope") != 0), cell_width
    )
    components = connected_components(orthogonal_edges.unionByName(diagonal_edges))

    labelled = join_lookup(members, components, ["node"], "left")
    labelled = materialize(
        labelled.select("row_id", F.coalesce("component", "node").alias("component")),
        "labelled",
    )
    clusters = (
        labelled.groupBy("component")
        .agg(F.min("row_id").alias("cluster_id"), F.count("*").alias("cluster_size"))
        .where(F.col("cluster_size") > 1)
    )
    return join_lookup(labelled, materialize(clusters, "clusters"), ["component"]).drop(
        "component"
    )


def _drop_isolated_rides(points: DataFrame, cell_width: int) -> DataFrame:
    """Prune blocks in which no two rides with the same blocking key are in the same or adjacent grid columns.

    This drops nearly all rides while shuffling only a hash and an occupancy bitmask per pickup-time block. A ride in
    a block's last column is replicated to the next block, so linked rides always share a block.
    """
    cell_x = floor_div(F.col("x"), cell_width)
    blocks = F.sequence(
        floor_div(cell_x, _COLUMNS_PER_BLOCK), floor_div(cell_x + 1, _COLUMNS_PER_BLOCK)
    )
    hashed_points = points.withColumn("block", F.explode(blocks)).withColumns(
        {
            "tag": F.xxhash64(*_BLOCKING_KEY, "block"),
            "bit": (cell_x + 1 - F.col("block") * _COLUMNS_PER_BLOCK).cast("int"),
        }
    )
    candidate_blocks = (
        hashed_points.groupBy("tag")
        .agg(
            F.count("*").alias("rides"),
            F.expr("bit_or(shiftleft(1L, bit))").alias("occupied"),
        )
        .where("rides > bit_count(occupied) OR occupied & shiftright(occupied, 1) != 0")
    )
    candidates = join_lookup(
        hashed_points,
        materialize(candidate_blocks.select("tag"), "crowded-blocks"),
        ["tag"],
    )
    return materialize(candidates.select(*points.columns).distinct(), "candidates")


def _find_candidate_cell_pairs(cells: DataFrame, cell_width: int) -> DataFrame:
    """Find adjacent cells (`a`, `b`) with extents within `cell_width`. `slope` is 1 or -1 if diagonal, else 0."""

    def axis_gap(axis: str) -> Column:
        extent_a = F.col("extent")
        extent_b = F.col("other")
        return F.greatest(
            extent_b[f"{axis}0"] - extent_a[f"{axis}1"],
            extent_a[f"{axis}0"] - extent_b[f"{axis}1"],
        )

    shifted_cells = cells.select(
        "*", explode_rows(*({"dx": dx, "dy": dy} for dx, dy in _NEIGHBOUR_OFFSETS))
    ).withColumns(
        {
            "cell_x": F.col("cell_x") + F.col("dx"),
            "cell_y": F.col("cell_y") + F.col("dy"),
        }
    )
    return (
        join_null_safe(
            shifted_cells,
            cells.withColumnsRenamed({"node": "b", "extent": "other"}),
            _CELL_KEY,
        )
        .where((axis_gap("x") <= cell_width) & (axis_gap("y") <= cell_width))
        .select(
            F.col("node").alias("a"), "b", (F.col("dx") * F.col("dy")).alias("slope")
        )
    )


def _find_diagonal_edges(
    members: DataFrame, diagonal_pairs: DataFrame, cell_width: int
) -> DataFrame:
    """Return the diagonal cell pairs (`a`, `b`) connected by at least one pair of linked rides.

    Let (u, v) be a ride's offset within its cell, measured in the direction from cell a to cell b. Two rides
    are linked if and only if u_b <= u_a and v_b <= v_a.
    """
    in_cell_a = F.col("node") == F.col("a")
    u = F.pmod("x", F.lit(cell_width))
    v = F.col("slope") * F.pmod("y", F.lit(cell_width))
    events = (
        join_lookup(
            members,
            diagonal_pairs.withColumn("node", F.explode(F.array("a", "b"))),
            ["node"],
        )
        .groupBy("a", "b", u.alias("u"))
        .agg(
            F.max(F.when(in_cell_a, v)).alias("highest_a"),
            F.min(F.when(~in_cell_a, v)).alias("lowest_b"),
        )
        .withColumns(
            {
                "linked": F.col("lowest_b") <= F.col("highest_a"),
                "second": floor_div(F.col("u"), MICROS_PER_SECOND),
            }
        )
    )
    # Sweep within each second, then across seconds, to bound window partition size even for dense cells.
    pair_links = _sweep(
        _sweep(events, ["a", "b", "second"], along="u"), ["a", "b"], along="second"
    )
    return pair_links.where("linked").select("a", "b")


def _sweep(events: DataFrame, keys: Sequence[str], along: str) -> DataFrame:
    """Aggregate events per key, detecting links from a ride in cell a to one in cell b earlier in `along` order."""
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(along)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        events.withColumn(
            "linked",
            F.col("linked")
            | (F.min("lowest_b").over(preceding_window) <= F.col("highest_a")),
        )
        .groupBy(*keys)
        .agg(
            F.min("lowest_b").alias("lowest_b"),
            *(F.max(name).alias(name) for name in ("highest_a", "linked")),
        )
    )
