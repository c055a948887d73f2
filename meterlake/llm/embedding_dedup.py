"""Find near-duplicate embeddings with a forest of random-projection spill trees.

Each tree node splits its vectors by a random hyperplane, and vectors close to the plane spill into both children.
Vectors that share a leaf are compared exactly, and the verified edges are merged into connected components.
The hyperplanes depend only on the seed and a node's path, so each task routes its vectors to their leaves
independently, and the probability of finding a pair depends only on its angle. The forest has enough trees for
that probability to reach `recall`.

A larger forest assigns each vector to more leaves. To bound disk usage, the leaves are searched in passes, each of
which shuffles only a few copies of the vectors and releases its shuffle files afterwards.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.functions.columns import coalesce_zero
from meterlake.llm.arrays import lengths_to_offsets, segment_ids, mix64
from meterlake.llm.copies import aggregate_duplicates, expand, salt
from meterlake.llm.tiles import (
    BOTH_SIDES,
    assign_tiles,
    colocate_tiles,
    find_local_roots,
    rebatch_by_tile,
    with_component_min,
)
from meterlake.operators.joins import join_lookup
from meterlake.sources.scratch import materialize, release_shuffles

_LEAF_KEY = ("cohort", "leaf")
_PLANES_PER_LEVEL = 8
_PATH_BITS = 48


@dataclass(frozen=True)
class ForestConfig:
    """Configuration for the spill tree forest.

    Pairs with a cosine similarity of at least `min_cosine` are linked. Each split sends a fraction `spill` of the
    vectors to both children, until leaves hold about `leaf_rows` rows.

    Each pass processes about `leaves_per_pass` leaves per vector. Higher values use more disk and fewer scans
    without changing the result.
    """

    min_cosine: float = 0.93
    recall: float = 0.999
    min_trees: int = 8
    spill: float = 0.1
    leaf_rows: int = 256
    seed: int = 0
    leaves_per_pass: int = 3

    def __post_init__(self):
        if not (
            0 < self.min_cosine < 1 and 0 < self.recall < 1 and 0 <= self.spill < 1
        ):
            raise ValueError("min_cosine, recall and spill must lie between 0 and 1")
        if self.leaves_per_pass < 1:
            raise ValueError("leaves_per_pass must be at least 1")

    @property
    def margin(self) -> float:
        """Spill margin around a hyperplane. A unit vector's projection onto a Gaussian normal is standard normal."""
        return NormalDist().inv_cdf(0.5 + self.spill / 2)

    def shape(self, num_rows: int) -> tuple[int, int]:
        """Return the number of trees and their depth for `num_rows` vectors."""
        depth = max(
            1, math.ceil(math.log(num_rows / self.leaf_rows, 2 / (1 + self.spill)))
        )
        tree_miss_prob = max(1 - (1 - self._parted_by_split()) ** depth, 1e-12)
        return (
            max(self.min_trees, math.ceil(math.log(1 - self.recall, tree_miss_prob))),
            depth,
        )

    def leaves(
        self, unit_vectors: np.ndarray, cohort_rows: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return all (row, leaf) assignments for unit vectors from one cohort. A leaf id encodes its tree and path."""
        num_trees, depth = self.shape(cohort_rows)
        assignments = []
        for tree in range(num_trees):
            rng = np.random.default_rng([self.seed, tree])
            row = np.arange(len(unit_vectors))
            path = np.ones(len(unit_vectors), np.uint64)
            for _ in range(depth):
                projections = unit_vectors @ rng.standard_normal(
                    (unit_vectors.shape[1], _PLANES_PER_LEVEL)
                )
                split_projection = projections[row, mix64(path) % _PLANES_PER_LEVEL]
                below = split_projection <= self.margin
                above = split_projection > -self.margin
                row = np.concatenate([row[below], row[above]])
                path = np.concatenate([2 * path[below], 2 * path[above] + 1])
            assignments.append(
                np.stack([row, path.astype(np.int64) + (tree << _PATH_BITS)])
            )
        return tuple(np.hstack(assignments))

    def _parted_by_split(self) -> float:
        """Return the probability that two vectors at `min_cosine` fall on opposite sides of a split, outside the margin."""
        normal, step = NormalDist(), 0.005
        residual = NormalDist(0, math.sqrt(1 - self.min_cosine**2))
        midpoints = np.arange(self.margin + step / 2, 4, step)
        return (
            2
            * step
            * sum(
                normal.pdf(x) * residual.cdf(-self.margin - self.min_cosine * x)
                for x in midpoints
            )
        )


def cluster_embeddings(
    vectors: DataFrame, forest: ForestConfig = ForestConfig()
) -> DataFrame:
    """Cluster the near-duplicates in `vectors` (`vec_id`, `embedding`, `label`).

    Returns `vec_id`, `n_links`, `component_id` and `kept` for each input row. Vectors with the same label and
    dimension are linked by cosine similarity, computed in double precision. `n_links` counts the other rows linked
    directly, `component_id` is the smallest id in the connected component, and the vector with that id is `kept`.

    A vector is never linked if its label is null, or if it is null, empty, all zeros or contains a null or
    non-finite element. Duplicate rows are all returned and are linked to each other. A row with a null id can
    connect other rows, but never supplies the `component_id` and is not kept. Other columns are ignored.
    """
    content_hash = F.struct(
        *(
            F.xxhash64(F.lit(half), "label", "embedding").alias(half)
            for half in ("high", "low")
        )
    )
    df = vectors.select("vec_id", "embedding", "label")
    valid = df.where(_is_valid_embedding()).select(
        "*", content_hash.alias("content"), salt("vec_id")
    )
    deduplicated = aggregate_duplicates(
        valid.withColumn("cohort", F.xxhash64("label", F.size("embedding"))),
        "content",
        F.min("vec_id").alias("first_id"),
        *(F.first(name).alias(name) for name in ("embedding", "cohort")),
    )
    nodes = materialize(
        deduplicated.withColumn("node", F.monotonically_increasing_id()),
        "distinct-vectors",
    )

    matches = _search_leaves(_with_leaves(nodes, forest), forest)
    edges = matches.where(F.col("node") != F.col("root")).select(
        F.col("root").alias("a"), F.col("node").alias("b")
    )
    groups = (
        with_component_min(nodes, edges, F.col("first_id"), "component_id")
        .join(
            matches.groupBy("node").agg(F.sum("partners").alias("partners")),
            "node",
            "left",
        )
        .select(
            "content",
            "salts",
            (coalesce_zero("partners") + F.col("copies") - 1).alias("n_links"),
            "component_id",
        )
    )

    clustered = expand(
        valid.select("vec_id", "content", "salt"), groups, "content"
    ).drop("content")
    invalid = df.where(~_is_valid_embedding()).select(
        "vec_id", F.lit(0).alias("n_links"), F.col("vec_id").alias("component_id")
    )
    is_representative = F.coalesce(
        F.col("vec_id") == F.col("component_id"), F.lit(False)
    )
    return clustered.unionByName(invalid).withColumn("kept", is_representative)


def _is_valid_embedding():
    """Check for a non-null label and a finite, non-zero embedding with no null elements.

    Spark orders NaN above every number, so the minimum and maximum show whether all elements are finite.
    """
    min_value = F.array_min("embedding")
    max_value = F.array_max("embedding")
    is_finite = (
        (min_value > -math.inf)
        & (max_value < math.inf)
        & ~F.exists("embedding", F.isnull)
    )
    return F.coalesce(
        F.col("label").isNotNull() & is_finite & ((min_value != 0) | (max_value != 0)),
        F.lit(False),
    )


def _l2_normalise(embeddings: pa.Array) -> np.ndarray:
    """Convert vectors of equal dimension to a matrix of unit-norm rows, rescaling first so squaring cannot overflow."""
    matrix = (
        embeddings.flatten().to_numpy().astype(np.float64).reshape(len(embeddings), -1)
    )
    matrix /= np.abs(matrix).max(1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _with_leaves(nodes: DataFrame, forest: ForestConfig) -> DataFrame:
    """Add each vector's assigned `leaves` in ascending order and materialize the result."""
    cohorts = materialize(
        nodes.groupBy("cohort").agg(F.count("*").alias("cohort_rows")), "cohorts"
    )
    joined = join_lookup(
        nodes.select("cohort", "node", "copies", "embedding"),
        cohorts,
        ["cohort"],
        spread_by=["node"],
    )
    routed = joined.mapInArrow(
        partial(_route_to_leaves, forest=forest),
        f"{joined.schema.toDDL()}, leaves array<long>",
    )
    return materialize(routed, "routed-vectors")


def _search_leaves(routed: DataFrame, forest: ForestConfig) -> DataFrame:
    """Run `_link_tiles` over all leaves. Each pass is materialized, so executor loss does not recompute other passes."""
    members = routed.select("*", F.posexplode("leaves").alias("place", "leaf")).select(
        *_LEAF_KEY,
        "node",
        "copies",
        "embedding",
        F.slice("leaves", 1, F.col("place")).alias("earlier"),
    )
    assigned = assign_tiles(
        members, _LEAF_KEY, "node", part_rows=3 * forest.leaf_rows // 2
    )
    (mean_leaves,) = routed.agg(F.avg(F.size("leaves"))).first()
    num_passes = math.ceil((mean_leaves or 1) / forest.leaves_per_pass)

    link_tiles = partial(_link_tiles, min_cosine=forest.min_cosine)
    results = []
    for pass_idx in range(num_passes):
        release_shuffles(routed.sparkSession)
        tiles = colocate_tiles(
            assigned.where(
                F.pmod(F.xxhash64(*_LEAF_KEY), F.lit(num_passes)) == pass_idx
            ),
            _LEAF_KEY,
        )
        results.append(
            materialize(
                tiles.mapInArrow(link_tiles, "node long, root long, partners long"),
                "vector-links",
            )
        )
    return reduce(DataFrame.union, results)


def _route_to_leaves(
    batches: Iterator[pa.RecordBatch], forest: ForestConfig
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        shapes = np.stack(
            [
                batch["cohort_rows"].to_numpy(),
                batch["embedding"].value_lengths().to_numpy(),
            ],
            axis=1,
        )
        for shape in np.unique(shapes, axis=0):
            sub_batch = batch.filter((shapes == shape).all(1))
            row, leaf = forest.leaves(
                _l2_normalise(sub_batch["embedding"]), int(shape[0])
            )
            leaves = pa.ListArray.from_arrays(
                lengths_to_offsets(np.bincount(row)), leaf[np.lexsort((leaf, row))]
            )
            yield sub_batch.append_column("leaves", leaves)


def _link_tiles(
    batches: Iterator[pa.RecordBatch], min_cosine: float
) -> Iterator[pa.RecordBatch]:
    """Yield each linked node's tile-local component root and the number of rows first linked to it in that tile."""
    for batch, offsets in rebatch_by_tile(batches, _LEAF_KEY):
        for start, end in zip(offsets, offsets[1:]):
            tile = batch[start:end]
            a, b = _find_similar_pairs(tile, min_cosine)
            if not len(a):
                continue
            roots = find_local_roots(len(tile), a, b)
            linked = np.union1d(a, b)
            is_new_pair = ~_shares_earlier_leaf(tile["earlier"])[a, b]
            a = a[is_new_pair]
            b = b[is_new_pair]
            copies = tile["copies"].to_numpy()
            degrees = (
                np.bincount(a, copies[b], len(tile))
                + np.bincount(b, copies[a], len(tile))
            ).astype(np.int64)
            nodes = tile["node"].to_numpy()
            yield pa.record_batch(
                {
                    "node": nodes[linked],
                    "root": nodes[roots[linked]],
                    "partners": degrees[linked],
                }
            )


def _find_similar_pairs(
    tile: pa.RecordBatch, min_cosine: float
) -> tuple[np.ndarray, np.ndarray]:
    unit_vectors = _l2_normalise(tile["embedding"])
    sides = tile["side"].to_numpy()
    left = np.flatnonzero(sides <= BOTH_SIDES)
    right = np.flatnonzero(sides >= BOTH_SIDES)
    is_similar = unit_vectors[left] @ unit_vectors[right].T >= min_cosine
    a, b = np.nonzero(np.triu(is_similar, 1) if sides[0] == BOTH_SIDES else is_similar)
    return left[a], right[b]


def _shares_earlier_leaf(earlier_leaves: pa.Array) -> np.ndarray:
    """Return a boolean matrix marking the pairs of rows that share an earlier leaf.

    A pair is counted only in its first shared leaf, so pairs never need to be shuffled for deduplication.
    """
    leaves, leaf_idx = np.unique(
        earlier_leaves.flatten().to_numpy(), return_inverse=True
    )
    membership = np.zeros((len(earlier_leaves), len(leaves)), np.float32)
    membership[segment_ids(earlier_leaves.value_lengths().to_numpy()), leaf_idx] = 1
    return membership @ membership.T > 0
