"""Connected components using distributed union-find."""

import functools
import itertools
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from exosift.llm.arrays import combine_hashes, union_find
from exosift.llm.batches import Batches, column_to_numpy, rebatch_by_rows
from exosift.llm.frames import stage

EDGES_PER_BLOCK = 500_000


def connected_components(
    edges_df: DataFrame, links_per_block: int = EDGES_PER_BLOCK
) -> DataFrame:
    """Return ``node`` and ``component`` for each node of an edge list with longs ``a`` and ``b``.

    A component's ID is one of its nodes, not necessarily the smallest.

    Each iteration runs union-find on every block of edges independently. When a node gets different
    roots in different blocks, those roots are connected, and this smaller edge list is the next
    iteration's input. Roots are chosen by a new random priority in each iteration, so even a long
    chain shrinks geometrically. A node produces one row per block, regardless of its degree.
    """
    levels, fits_one_block = [], False
    for iteration in itertools.count():
        find_roots = functools.partial(
            _union_find_per_block, rows=links_per_block, seed=iteration
        )
        roots_df = stage(
            edges_df.mapInArrow(find_roots, "node long, root long, lot long"), "roots"
        )
        if fits_one_block:
            levels.append(roots_df.select("node", F.col("root").alias("component")))
            break
        parents_df = roots_df.groupBy("node").agg(
            F.min_by("root", "lot").alias("component")
        )
        levels.append(stage(parents_df, "parents"))
        conflicts_df = roots_df.join(levels[-1], "node").where("root != component")
        edges_df = stage(
            conflicts_df.selectExpr("root AS a", "component AS b").distinct(), "links"
        )
        num_blocks = math.ceil(edges_df.count() / links_per_block)
        if not num_blocks:
            break
        edges_df = edges_df.coalesce(num_blocks)
        fits_one_block = num_blocks == 1

    components_df = levels.pop()
    for level_df in reversed(levels):
        mapping_df = components_df.selectExpr("node AS component", "component AS top")
        resolved_df = level_df.join(mapping_df, "component", "left")
        components_df = stage(
            resolved_df.selectExpr("node", "coalesce(top, component) AS component"),
            "components",
        )
    return components_df


def _union_find_per_block(batches: Batches, rows: int, seed: int) -> Batches:
    for block in rebatch_by_rows(batches, rows):
        endpoints = np.concatenate(
            [column_to_numpy(block, "a"), column_to_numpy(block, "b")]
        )
        priorities = combine_hashes(endpoints.view(np.uint64), seed).view(np.int64)
        priorities, first_idx, inverse = np.unique(
            priorities, return_index=True, return_inverse=True
        )
        nodes = endpoints[first_idx]
        roots = union_find(len(priorities), *inverse.reshape(2, -1))
        yield pa.record_batch(
            {"node": nodes, "root": nodes[roots], "lot": priorities[roots]}
        )
