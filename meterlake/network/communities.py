"""Detect service districts (groups of zones that most rides stay within) with Louvain modularity optimization.

Two phases alternate until neither improves modularity: individual zones move to their best community, then whole
communities do the same on the contracted graph. Both are implemented as joins and aggregations over the edges.

All nodes are evaluated in parallel, so their moves could conflict. A move is therefore applied only if its gain
stays positive assuming every higher-gain conflicting move is also applied. The best move always passes this check,
so modularity increases monotonically.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlake.functions.columns import explode_rows, coalesce_zero
from meterlake.operators.ranking import sum_before
from meterlake.schema import ROUTE_KEY
from meterlake.sources.scratch import materialize

# Gains below this threshold are floating-point noise.
_MIN_GAIN = 1e-12


def zone_communities(rides: DataFrame) -> DataFrame:
    """Return each zone's ride endpoint count, its community id (the lowest member zone id) and overall modularity."""
    origin, destination = (F.col(name) for name in ROUTE_KEY)
    both_directions = explode_rows(
        {"a": origin, "b": destination}, {"a": destination, "b": origin}
    )
    edge_counts = materialize(
        rides.where(origin != destination)
        .select(both_directions)
        .groupBy("a", "b")
        .count(),
        "links",
    )
    total_degree = edge_counts.agg(F.sum("count")).first()[0] or 1
    edges = edge_counts.select("a", "b", (F.col("count") / total_degree).alias("share"))
    degrees = edge_counts.groupBy(F.col("a").alias("node")).agg(
        F.sum("count").alias("ride_ends")
    )

    zones = degrees.select(
        "node",
        (F.col("ride_ends") / total_degree).alias("weight"),
        F.col("node").alias("community"),
    )
    any_changed = True
    while any_changed:
        zones, any_moved = _move_nodes(edges, zones)
        zones, any_merged = _merge_communities(edges, zones)
        any_changed = any_moved or any_merged

    min_zone_id = F.min("node").over(Window.partitionBy("community"))
    return zones.join(degrees, "node").select(
        F.col("node").alias("location_id"),
        "ride_ends",
        min_zone_id.alias("community_id"),
        F.lit(_compute_modularity(_to_community_edges(edges, zones))).alias(
            "modularity"
        ),
    )


def _move_nodes(edges: DataFrame, nodes: DataFrame) -> tuple[DataFrame, bool]:
    """Run one local-moving iteration and return the updated nodes and whether any moved.

    `nodes` has columns (`node`, `weight`, `community`) and `edges` has columns (`a`, `b`, `share`).
    """
    best_moves = materialize(_find_best_moves(edges, nodes), "wishes")
    candidates = best_moves.where(F.col("gain") > _MIN_GAIN)
    if candidates.isEmpty():
        return best_moves.select(*nodes.columns), False

    # A move's gain drops when a neighbor leaves the target community or joins the source community,
    # and when any node joins the target or leaves the source.
    b_has_priority = (F.col("gain_b") > F.col("gain_a")) | (
        F.col("gain_b") == F.col("gain_a")
    ) & (F.col("b") < F.col("a"))
    conflicts = F.expr("int(community_b = target_a) + int(target_b = community_a)")
    edges_by_node = (
        _join_endpoints(edges, candidates)
        .where(b_has_priority)
        .groupBy(F.col("a").alias("node"))
    )
    edge_penalties = edges_by_node.agg(
        F.sum(F.col("share") * conflicts).alias("lost_links")
    )
    competing_weight = sum(
        sum_before("weight", [key], [F.desc("gain"), "node"])
        for key in ("target", "community")
    )
    is_safe = (
        F.col("gain") - coalesce_zero("lost_links") - F.col("weight") * competing_weight
        > _MIN_GAIN
    )
    community = (
        F.when(is_safe, F.col("target"))
        .otherwise(F.col("community"))
        .alias("community")
    )
    return (
        materialize(
            best_moves.join(edge_penalties, "node", "left").select(
                "node", "weight", community
            ),
            "nodes",
        ),
        True,
    )


def _find_best_moves(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return each node's best `target` community and its `gain`, half the modularity increase if only it moved."""
    nodes_with_size = nodes.withColumn(
        "size", F.sum("weight").over(Window.partitionBy("community"))
    )
    self_loops = nodes.select("node", "node", F.lit(0.0))
    is_same_community = F.col("community_a") == F.col("community_b")
    other_members_weight = F.col("size_b") - F.when(
        is_same_community, F.col("weight_a")
    ).otherwise(0)
    return (
        _join_endpoints(
            edges.where(F.col("a") != F.col("b")).union(self_loops), nodes_with_size
        )
        .groupBy("a", "weight_a", "community_a", "community_b")
        .agg(
            (F.sum("share") - F.col("weight_a") * F.max(other_members_weight)).alias(
                "pull"
            )
        )
        .groupBy(
            F.col("a").alias("node"),
            F.col("weight_a").alias("weight"),
            F.col("community_a").alias("community"),
        )
        .agg(
            F.max_by(
                "community_b",
                F.struct(_round_float_noise(F.col("pull")), "community_b"),
            ).alias("target"),
            _round_float_noise(
                F.max("pull") - F.max(F.when(is_same_community, F.col("pull")))
            ).alias("gain"),
        )
    )


def _merge_communities(edges: DataFrame, zones: DataFrame) -> tuple[DataFrame, bool]:
    supernodes = zones.groupBy(F.col("community").alias("node")).agg(
        F.sum("weight").alias("weight")
    )
    supernodes, any_merged = _move_nodes(
        _to_community_edges(edges, zones),
        supernodes.withColumn("community", F.col("node")),
    )
    if not any_merged:
        return zones, False
    merged = zones.join(
        supernodes.selectExpr("node AS community", "community AS merged"), "community"
    )
    return (
        materialize(
            merged.selectExpr("node", "weight", "merged AS community"), "nodes"
        ),
        True,
    )


def _round_float_noise(value: Column) -> Column:
    """Round away floating-point error caused by summation order, so that ties break deterministically."""
    return F.round(value, 14)


def _to_community_edges(edges: DataFrame, zones: DataFrame) -> DataFrame:
    """Replace each edge endpoint with its community."""
    return _join_endpoints(edges, zones).selectExpr(
        "community_a AS a", "community_b AS b", "share"
    )


def _join_endpoints(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    def alias_nodes(endpoint: str) -> DataFrame:
        return nodes.toDF(
            *(
                endpoint if name == "node" else f"{name}_{endpoint}"
                for name in nodes.columns
            )
        )

    return edges.join(alias_nodes("a"), "a").join(alias_nodes("b"), "b")


def _compute_modularity(community_edges: DataFrame) -> float:
    """Compute modularity from the inter- and intra-community edges."""
    internal_weight = F.sum(
        F.when(F.col("a") == F.col("b"), F.col("share")).otherwise(0)
    )
    terms = community_edges.groupBy("a").agg(
        (internal_weight - F.sum("share") ** 2).alias("term")
    )
    return terms.agg(F.sum("term")).first()[0] or 0.0
