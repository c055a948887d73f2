"""PageRank over the route graph, estimating where a cab taking consecutive fares spends its time.

Uses power iteration, with one join and one aggregation per iteration, until the ranks converge. Teleportation goes
through a virtual depot node that links uniformly to every zone. This limits teleport edges to two rows per zone
and avoids needing a global sum from the previous iteration.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.functions.columns import explode_rows
from meterlake.reports.routes import filter_known_routes
from meterlake.schema import ROUTE_KEY
from meterlake.sources.scratch import materialize

_ITERATIONS_PER_JOB = 8
# The depot has a self-loop. Without it, the ranks could oscillate between the depot and the zones indefinitely.
_DEPOT_EXIT_PROBABILITY = 0.75


def zone_flow_rank(
    rides: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Return each zone's departures, arrivals and PageRank `score`.

    Iteration stops when the L1 change in ranks over a batch of iterations is less than `tolerance`.
    """
    if not 0 <= damping < 1:
        raise ValueError("damping must be at least 0 and below 1")
    routes = materialize(
        filter_known_routes(rides)
        .groupBy(*ROUTE_KEY)
        .count()
        .toDF("origin", "destination", "rides"),
        "routes",
    )
    endpoints = explode_rows(
        {"location_id": F.col("origin"), "departures": F.col("rides"), "arrivals": 0},
        {
            "location_id": F.col("destination"),
            "departures": 0,
            "arrivals": F.col("rides"),
        },
    )
    totals = (F.sum(name).alias(name) for name in ("departures", "arrivals"))
    zones = materialize(
        routes.select(endpoints).groupBy("location_id").agg(*totals), "zones"
    )

    ranks = _compute_stationary_distribution(
        _build_transitions(routes, zones, damping), tolerance
    )
    zone_ranks = zones.join(
        ranks.select(F.col("place.zone").alias("location_id"), "share"), "location_id"
    )
    (total,) = zone_ranks.agg(F.sum("share")).first()
    return zone_ranks.select(
        *zones.columns, (F.col("share") / (total or 1.0)).alias("score")
    )


def _place(zone: Column) -> Column:
    """Wrap a zone id (null for the depot) in a struct, which unlike a bare null can be used as a join key."""
    return F.struct(zone.cast("long").alias("zone"))


def _build_transitions(
    routes: DataFrame, zones: DataFrame, damping: float
) -> DataFrame:
    """Build the transition matrix: the probability (`chance`) of moving from `place` to `next`."""
    zone = _place(F.col("location_id"))
    depot = _place(F.lit(None))
    route_transitions = routes.join(
        zones, F.col("origin") == F.col("location_id")
    ).select(
        zone,
        _place(F.col("destination")),
        damping * F.col("rides") / F.col("departures"),
    )
    uniform_probability = 1 / max(zones.count(), 1)
    teleports = explode_rows(
        {
            "place": zone,
            "next": depot,
            "chance": F.when(F.col("departures") > 0, 1 - damping).otherwise(1.0),
        },
        {
            "place": depot,
            "next": zone,
            "chance": _DEPOT_EXIT_PROBABILITY * uniform_probability,
        },
        {
            "place": depot,
            "next": depot,
            "chance": (1 - _DEPOT_EXIT_PROBABILITY) * uniform_probability,
        },
    )
    return materialize(zones.select(teleports).union(route_transitions), "moves")


def _compute_stationary_distribution(
    transitions: DataFrame, tolerance: float
) -> DataFrame:
    ranks = transitions.sparkSession.range(1).select(
        _place(F.lit(None)).alias("place"), F.lit(1.0).alias("share")
    )
    while True:
        new_ranks = ranks
        for _ in range(_ITERATIONS_PER_JOB):
            contributions = transitions.join(new_ranks, "place").groupBy(
                F.col("next").alias("place")
            )
            new_ranks = contributions.agg(
                F.sum(F.col("share") * F.col("chance")).alias("share")
            )
        new_ranks = materialize(new_ranks, "shares")
        signed_ranks = new_ranks.union(ranks.select("place", -F.col("share")))
        deltas = signed_ranks.groupBy("place").agg(F.sum("share").alias("by"))
        if deltas.agg(F.sum(F.abs("by"))).first()[0] < tolerance or new_ranks.isEmpty():
            return new_ranks
        ranks = new_ranks
