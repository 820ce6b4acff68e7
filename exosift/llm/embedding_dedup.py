"""Near-duplicate detection for embeddings, using a forest of random-projection spill trees.

Each tree node splits its vectors by a random hyperplane, and vectors close to the hyperplane
*spill* into both children. Vectors that share a leaf in any tree are compared exactly.

The upper levels (*trunks*) are built across the cluster and end in *branches* small enough for a
single task. That task builds many subtrees from its branch locally, so a vector is shuffled once
per branch that contains it rather than once per leaf.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from exosift.llm.arrays import (
    combine_hashes,
    offsets_to_segment_ids,
    find_group_offsets,
    union_find,
)
from exosift.llm.batches import (
    Batches,
    iter_groups,
    column_to_numpy,
    list_column_to_numpy,
    rebatch_by_rows,
)
from exosift.llm.components import connected_components
from exosift.llm.frames import repartition_and_sort, is_finite_vector, stage

_NUM_PROJECTIONS = 2048
_ROUTING_BATCH_SIZE = 1024
_COMPARISON_BATCH_SIZE = 256

# Maximum number of additional levels for a node that is still oversized after the first pass.
_EXTRA_LEVELS = 5


@dataclass(frozen=True)
class SpillForest:
    """A spill forest that finds a pair at cosine similarity `threshold` with probability `recall`.

    `spill` is the half-width of the overlap region, as a fraction of the distance between such a
    pair. Hyperplanes pass through the origin, so a pair's collision probability depends only on
    its angle, and the number of trees is derived from their depth. A branch that stays oversized,
    such as a dense cluster of near-duplicates, is split into blocks, and each pair of blocks forms
    a tile. A task therefore holds about `branch_size` vectors, plus one byte per pair of vectors.
    """

    threshold: float = 0.93
    recall: float = 0.999
    spill: float = 0.25
    leaf_size: int = 256
    branch_size: int = 8192
    seed: int = 0

    def __post_init__(self):
        if not (0 < self.threshold < 1 and 0 < self.recall < 1):
            raise ValueError("threshold and recall must lie strictly between 0 and 1")

    @property
    def margin(self) -> float:
        """The absolute projection below which a unit vector spills, for Gaussian directions."""
        return self.spill * math.sqrt(2 - 2 * self.threshold)

    @property
    def shrinkage(self) -> float:
        """The average ratio of a node's size to the size of each of its children."""
        return 1 / NormalDist().cdf(self.margin)

    def trees(self, depth: int) -> int:
        """Return how many trunks or subtrees of `depth` give a miss rate of (1 - recall) / 2."""
        normal, gap = NormalDist(), 2 * self.spill
        overshoot = 2 * (normal.pdf(gap) - gap * normal.cdf(-gap))
        split_prob = (
            2 * math.tan(math.acos(self.threshold) / 2) * normal.pdf(0) * overshoot
        )
        return math.ceil(
            math.log((1 - self.recall) / 2) / math.log1p(-((1 - split_prob) ** depth))
        )

    def descend(self, batches: Batches) -> Batches:
        """Route each ``point`` down ``levels`` splits from its ``node`` and yield its new nodes."""
        directions = {}
        for batch in rebatch_by_rows(batches, _ROUTING_BATCH_SIZE):
            dims = pc.list_value_length(batch["embedding"]).to_numpy()
            for dim in np.unique(dims):
                if dim not in directions:
                    rng = np.random.default_rng(self.seed)
                    directions = {dim: rng.standard_normal((_NUM_PROJECTIONS, dim))}
                yield from self._route(batch.filter(dims == dim), directions[dim])

    def _route(self, batch: pa.RecordBatch, directions: np.ndarray) -> Batches:
        vectors = _normalize_embeddings(batch)
        points = column_to_numpy(batch, "point")
        levels = column_to_numpy(batch, "levels")
        rows = np.arange(len(points))
        nodes = column_to_numpy(batch, "node").view(np.uint64)
        for level in range(1, levels.max() + 1):
            projections = np.einsum(
                "ij,ij->i", vectors[rows], directions[nodes % _NUM_PROJECTIONS]
            )
            left = projections <= self.margin
            right = projections > -self.margin
            rows = np.concatenate([rows[left], rows[right]])
            nodes = np.concatenate(
                [combine_hashes(nodes[left], 1), combine_hashes(nodes[right], 2)]
            )
            done = levels[rows] == level
            yield pa.record_batch(
                {"point": points[rows[done]], "node": nodes[done].view(np.int64)}
            )
            rows, nodes = rows[~done], nodes[~done]

    def compare(self, batches: Batches) -> Batches:
        """Yield each matched point ``a`` of a tile, its local root ``b`` and its new ``links``.

        A pair is counted only in the lowest-id branch that contains both points, so the pairs
        never have to be materialized.
        """
        for tile in iter_groups(batches, ["family", "node", "low", "high"]):
            adjacency = self._link_within_leaves(tile)
            has_match = adjacency.any(axis=0) | adjacency.any(axis=1)
            if not has_match.any():
                continue
            tile = tile.filter(has_match)
            adjacency = adjacency[np.ix_(has_match, has_match)]
            adjacency |= adjacency.T
            for rows in _iter_cross_tile_overlaps(tile):
                adjacency[np.ix_(rows, rows)] = False
            yield _roots_and_degrees(tile, adjacency)

    def _link_within_leaves(self, tile: pa.RecordBatch) -> np.ndarray:
        """Build the adjacency matrix of rows that share a leaf and meet the similarity threshold.

        Each edge is set in at least one direction. The largest group of rows covered by another
        tile is compared only with the remaining rows, which avoids comparing a dense cluster
        again under every trunk.
        """
        vectors = _normalize_embeddings(tile)
        adjacency = np.zeros((len(tile), len(tile)), bool)
        needs_comparison = np.ones(len(tile), bool)
        needs_comparison[max(_iter_cross_tile_overlaps(tile), key=len, default=[])] = (
            False
        )
        for leaf in self._leaves(vectors, tile["node"][0].as_py()):
            candidates = vectors[leaf].T
            for rows in _split_comparison_batches(leaf[needs_comparison[leaf]]):
                matches = (vectors[rows] @ candidates >= self.threshold) & (
                    rows[:, None] != leaf
                )
                has_match = matches.any(axis=1)
                adjacency[np.ix_(rows[has_match], leaf)] = matches[has_match]
        return adjacency

    def _leaves(self, vectors: np.ndarray, branch_id: int) -> Iterator[np.ndarray]:
        """Build a branch's subtrees and yield the row indices of each leaf."""
        if len(vectors) <= self.leaf_size:
            yield np.arange(len(vectors))
            return
        rng = np.random.default_rng([self.seed, abs(branch_id)])
        depth = (
            math.ceil(math.log(len(vectors) / self.leaf_size, self.shrinkage))
            + _EXTRA_LEVELS
        )
        stack = [(np.arange(len(vectors)), depth)] * self.trees(depth)
        while stack:
            rows, remaining_levels = stack.pop()
            if len(rows) <= self.leaf_size or not remaining_levels:
                yield rows
                continue
            projections = vectors[rows] @ rng.standard_normal(vectors.shape[1])
            left = rows[projections <= self.margin]
            right = rows[projections > -self.margin]
            stack += [(left, remaining_levels - 1), (right, remaining_levels - 1)]


def cluster_embeddings(
    vectors: DataFrame, forest: SpillForest = SpillForest()
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every row.

    Rows with the same ``label`` are linked if they share a leaf in the forest and their cosine
    similarity, in double precision, meets the threshold. ``n_links`` counts a row's direct
    neighbors. Each connected component is identified by its lowest id, and that row is kept.

    A row has no links if its label is null, or its ``embedding`` is null, zero, or contains a
    null or non-finite value. Vectors of different dimensions are not compared. Identical vectors,
    including duplicate rows, are linked to each other and searched only once, and the result is
    joined back on a 128-bit digest. A row with a null id is never kept. Other columns are ignored.
    """
    is_valid = (
        is_finite_vector()
        & F.exists("embedding", lambda x: x != 0)
        & F.isnotnull("label")
    )
    digest = [
        F.xxhash64(F.lit(n), "label", "embedding").alias(f"digest_{n}")
        for n in range(2)
    ]
    join_keys = ["digest_0", "digest_1"]
    input_df = vectors.select("vec_id", "label", "embedding")
    points = stage(
        input_df.where(is_valid)
        .groupBy("label", "embedding")
        .agg(F.count("*").alias("copies"), F.min("vec_id").alias("first_id"), *digest)
        .withColumn("family", F.xxhash64("label", F.size("embedding")))
        .withColumn("point", F.monotonically_increasing_id()),
        "points",
    )
    tiles = repartition_and_sort(
        _assign_tiles(points, forest), ["family", "node", "low", "high"]
    )
    edges = stage(
        tiles.mapInArrow(forest.compare, "a long, b long, links long"), "links"
    )

    degrees = edges.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    components = connected_components(edges.select("a", "b")).join(degrees, "node")
    clustered = stage(
        points.join(components, F.col("point") == F.col("node"), "left").selectExpr(
            *join_keys,
            "first_id",
            "coalesce(links, 0) + copies - 1 AS n_links",
            "coalesce(component, point) AS component",
        ),
        "classed",
    )
    min_ids = stage(
        clustered.groupBy("component").agg(F.min("first_id").alias("lowest")), "lowest"
    )
    valid_df = (
        input_df.where(is_valid).select("vec_id", *digest).join(clustered, join_keys)
    )
    valid_df = valid_df.join(min_ids, "component")
    invalid_df = input_df.where(~is_valid).select("vec_id")
    return valid_df.unionByName(invalid_df, allowMissingColumns=True).selectExpr(
        "vec_id",
        "coalesce(n_links, 0) AS n_links",
        "bigint(coalesce(lowest, vec_id)) AS component_id",
        "coalesce(vec_id = coalesce(lowest, vec_id), false) AS kept",
    )


def _assign_tiles(points: DataFrame, forest: SpillForest) -> DataFrame:
    """Build the trunks and return one row per point for each branch and tile that contains it."""
    is_large = F.col("count") > forest.branch_size
    levels = F.ceil(F.log(forest.shrinkage, 2 * F.col("count") / forest.branch_size))
    max_depth = math.ceil(math.log(2**64, forest.shrinkage))
    trees_by_depth = F.lit(
        [forest.trees(depth + _EXTRA_LEVELS) for depth in range(max_depth)]
    )
    num_trunks = F.when(is_large, trees_by_depth[levels.cast("int")]).otherwise(1)

    def find_large_nodes(assignments: DataFrame) -> DataFrame:
        return stage(assignments.groupBy("node").count().where(is_large), "large_nodes")

    family_counts = stage(points.groupBy("family").count(), "families")
    trunk = F.explode(F.sequence(F.lit(1), num_trunks)).alias("trunk")
    assignments = points.join(family_counts, "family").select("point", "family", trunk)
    assignments = assignments.select(
        "point", F.xxhash64("family", "trunk").alias("node")
    )
    large_nodes = find_large_nodes(assignments)
    for split_levels in (levels, F.least(levels, F.lit(_EXTRA_LEVELS))):
        if large_nodes.isEmpty():
            break
        with_counts = assignments.join(large_nodes, "node", "left")
        to_route = with_counts.where("count IS NOT NULL").join(points, "point")
        to_route = to_route.select(
            "point", "node", "embedding", split_levels.alias("levels")
        )
        unchanged = with_counts.where("count IS NULL").select("point", "node")
        routed = to_route.mapInArrow(forest.descend, "point long, node long")
        assignments = stage(unchanged.union(routed), "members")
        large_nodes = find_large_nodes(assignments)

    num_blocks_sql = f"coalesce(ceil(2 * count / {forest.branch_size}), 1) AS blocks"
    point_branches = (
        assignments.join(large_nodes, "node", "left")
        .selectExpr("point", "node", num_blocks_sql)
        .groupBy("point")
        .agg(F.collect_list(F.struct("node", "blocks")).alias("homes"))
    )
    return (
        point_branches.join(
            points.select("point", "family", "embedding", "copies", "digest_0"), "point"
        )
        .selectExpr("*", "homes.node AS branches", "inline(homes)")
        .withColumn("block", F.expr("pmod(digest_0, blocks)"))
        .withColumn("other", F.expr("explode(sequence(0, blocks - 1))"))
        .selectExpr("*", "least(block, other) AS low", "greatest(block, other) AS high")
        .drop("homes", "blocks", "other", "digest_0")
    )


def _iter_cross_tile_overlaps(tile: pa.RecordBatch) -> Iterator[np.ndarray]:
    """Yield groups of rows whose pairs count in another tile: their block's or a lower branch's."""
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    if low != high:
        yield from (
            np.flatnonzero(column_to_numpy(tile, "block") == block)
            for block in (low, high)
        )
    branches, offsets = list_column_to_numpy(tile, "branches")
    lower = np.flatnonzero(branches < tile["node"][0].as_py())
    lower = lower[np.argsort(branches[lower])]
    rows = offsets_to_segment_ids(offsets)[lower]
    group_offsets = find_group_offsets(branches[lower])
    for group in np.flatnonzero(np.diff(group_offsets) > 1):
        yield rows[group_offsets[group] : group_offsets[group + 1]]


def _roots_and_degrees(tile: pa.RecordBatch, adjacency: np.ndarray) -> pa.RecordBatch:
    """Reduce a symmetric adjacency matrix to each linked point's union-find root and degree."""
    points = column_to_numpy(tile, "point")
    copies = column_to_numpy(tile, "copies")
    roots = np.arange(len(points))
    degrees = np.zeros(len(points), np.int64)
    for rows in _split_comparison_batches(np.arange(len(points))):
        degrees[rows] = adjacency[rows] @ copies
        src, dst = np.nonzero(adjacency[rows] & (roots[rows, None] != roots))
        roots = union_find(len(points), roots[rows[src]], roots[dst])[roots]
    return pa.record_batch({"a": points, "b": points[roots], "links": degrees}).filter(
        degrees > 0
    )


def _split_comparison_batches(rows: np.ndarray) -> list[np.ndarray]:
    return np.split(
        rows, range(_COMPARISON_BATCH_SIZE, len(rows), _COMPARISON_BATCH_SIZE)
    )


def _normalize_embeddings(batch: pa.RecordBatch) -> np.ndarray:
    """L2-normalize equal-length embeddings, rescaling first to avoid overflow when squaring."""
    vectors = (
        list_column_to_numpy(batch, "embedding")[0]
        .astype(float)
        .reshape(len(batch), -1)
    )
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
