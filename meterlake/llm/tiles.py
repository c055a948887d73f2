"""Pairwise comparison within groups in bounded-size tasks, and connected components of the resulting edges.

An oversized group is split into blocks, and each pair of blocks forms a tile. Every pair of members is compared
in exactly one tile, so no group is truncated, and the tiles of a skewed group are spread across tasks.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.llm.arrays import run_start_mask
from meterlake.llm.copies import aggregate_duplicates, expand, salt
from meterlake.operators.components import connected_components
from meterlake.operators.joins import join_lookup
from meterlake.sources.scratch import materialize

# The `side` value in a diagonal tile, which pairs a block with itself. Other tiles use sides -1 and 1.
BOTH_SIDES = 0


def partition_into_tiles(
    members: DataFrame, group_cols: Sequence[str], member_col: str, part_rows: int
) -> DataFrame:
    """Add `tile` and `side` columns and colocate each tile's rows. `members` is read twice."""
    return colocate_tiles(
        assign_tiles(members, group_cols, member_col, part_rows), group_cols
    )


def assign_tiles(
    members: DataFrame, group_cols: Sequence[str], member_col: str, part_rows: int
) -> DataFrame:
    """Explode each member into one row per `tile` it belongs to, with its `side` in that tile."""
    block_counts = members.groupBy(*group_cols).agg(
        F.ceil(F.count("*") / part_rows).alias("parts")
    )
    skewed_groups = materialize(
        block_counts.where(F.col("parts") > 1), "crowded-groups"
    )
    own_block = F.col("own")
    other_block = F.col("other")
    block_counts = F.coalesce("parts", F.lit(1))
    return (
        join_lookup(members, skewed_groups, group_cols, "left", spread_by=[member_col])
        .withColumn("own", F.pmod(F.xxhash64(member_col), block_counts))
        .withColumn(
            "other", F.explode(F.sequence(F.lit(0).cast("long"), block_counts - 1))
        )
        .select(
            *members.columns,
            (
                F.least(own_block, other_block) * block_counts
                + F.greatest(own_block, other_block)
            ).alias("tile"),
            F.signum(own_block - other_block).cast("byte").alias("side"),
        )
    )


def colocate_tiles(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Repartition and sort so that each tile's rows are contiguous within one partition."""
    return df.repartition(*group_cols, "tile").sortWithinPartitions(*group_cols, "tile")


def rebatch_by_tile(
    batches: Iterator[pa.RecordBatch], group_cols: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Align a partition's batches to tile boundaries, yielding each batch with its tiles' row offsets."""
    pending = None
    for batch in batches:
        batch = batch if pending is None else pa.concat_batches([pending, batch])
        offsets = np.flatnonzero(
            run_start_mask(*(batch[name].to_numpy() for name in (*group_cols, "tile")))
        )
        if len(offsets) > 1:
            yield batch.slice(0, offsets[-1]), offsets
        if len(offsets):
            pending = batch.slice(offsets[-1])
    if pending is not None:
        yield pending, np.array([0, len(pending)])


def find_local_roots(n_rows: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the lowest row index in each row's connected component, given the edges (`src`, `dst`).

    This lets a task emit one edge per row, to its root, regardless of how many pairs it has verified.
    """
    roots = np.arange(n_rows)
    while (roots[src] != roots[dst]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[src], roots[dst]),
            np.minimum(roots[src], roots[dst]),
        )
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def with_component_min(
    nodes: DataFrame, edges: DataFrame, value: Column, output_col: str
) -> DataFrame:
    """Add `output_col`, the minimum `value` in the connected component of each `node`.

    `nodes` must be materialized, and `edges` has the columns `a` and `b`.
    """
    linked_nodes = materialize(
        connected_components(edges.distinct())
        .join(nodes.select("node", value.alias("value")), "node")
        .withColumn("salt", salt("node")),
        "linked-nodes",
    )
    min_values = expand(
        linked_nodes,
        aggregate_duplicates(
            linked_nodes, "component", F.min("value").alias(output_col)
        ),
        "component",
    )
    return nodes.join(min_values.select("node", output_col), "node", "left").withColumn(
        output_col, F.coalesce(output_col, value)
    )
