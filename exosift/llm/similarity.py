"""Cluster similar texts using LSH banding, exact verification and connected components.

Any two texts that share a band are either compared exactly or already known to be in the same
cluster, but candidate pairs are never materialised as rows. Texts are compared in bounded-size
groups called *tiles*, and each tile emits only a spanning forest of its similarity graph.
"""

import itertools
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from exosift.llm.arrays import (
    combine_hashes,
    intersection_sizes,
    offsets_to_segment_ids,
    find_group_offsets,
    union_find,
)
from exosift.llm.batches import (
    Batches,
    column_to_numpy,
    slice_by_text_bytes,
    rebatch_by_group,
)
from exosift.llm.collisions import find_shared_keys
from exosift.llm.components import connected_components
from exosift.llm.frames import repartition_and_sort, stage, stage_and_clean_shuffle
from exosift.llm.text import hash_windows

# A tile consists of one or two blocks. A block is full at this many texts or this many bytes.
BLOCK_TEXTS = 128
_BLOCK_BYTES = 1 << 20

# Most tiles hold only two texts, so several tiles are batched to reduce NumPy call overhead.
_TEXTS_PER_CALL = 16


class SimilarityMeasure(Protocol):
    """A Jaccard similarity between texts, with signatures that estimate it."""

    threshold: float
    bands: int
    rows_per_band: int
    slice_bytes: int

    def signatures(self, texts: pa.Array) -> np.ndarray:
        """Return a row of ``bands * rows_per_band`` unsigned integers for each text."""

    def elements(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the sets used to compute exact Jaccard similarity, as values and offsets."""


def cluster_by_similarity(
    rows: DataFrame,
    measure: SimilarityMeasure,
    row_count: int,
    block_texts: int = BLOCK_TEXTS,
) -> DataFrame:
    """Cluster rows of ``place`` and non-null ``text`` by text similarity.

    Returns ``place``, ``first`` (the cluster's minimum ``place``) and ``holders`` (its row count).
    Two rows are in the same cluster if their texts have the same 128-bit digest, or are connected
    by edges whose exact similarity meets the threshold. Identical texts are deduplicated into one
    *item* and compared only once. `row_count` may be an estimate; it only sizes the band shuffle.
    """
    if not 0 < measure.threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    keyed = rows.selectExpr(
        "place", "text", "xxhash64(text) AS item", "xxhash64(1, text) AS proof"
    )
    buckets = stage_and_clean_shuffle(
        _find_candidate_buckets(keyed, measure, row_count), "buckets"
    )

    candidates = stage(
        buckets.selectExpr("item", "true AS wanted").distinct(), "candidates"
    )
    occurrences = stage_and_clean_shuffle(
        keyed.join(candidates, "item", "left").selectExpr(
            "place", "item", "proof", "IF(wanted, text, NULL) AS text"
        ),
        "places",
    )
    block_fraction_sql = (
        f"greatest(octet_length(one.text) / {_BLOCK_BYTES}, 1 / {block_texts})"
    )
    items = stage(
        occurrences.groupBy("item")
        .agg(
            F.min(F.struct("proof", "place", "text")).alias("one"),
            F.count("*").alias("holders"),
        )
        .selectExpr(
            "item", "one.*", "holders", f"least({block_fraction_sql}, 1) AS load"
        )
        .where("holders > 1 OR text IS NOT NULL"),
        "items",
    )
    texts = items.where("text IS NOT NULL")

    members = stage(buckets.join(texts.select("item", "load"), "item"), "members")
    preclusters = _precluster_large_buckets(members, texts, measure)
    edges = _links(
        _assign_candidate_tiles(_with_cluster(members, preclusters)), texts, measure
    )
    components = connected_components(
        edges if preclusters is None else edges.union(preclusters)
    )

    clustered = stage(_with_cluster(items.drop("text"), components), "linked")
    cluster_stats = clustered.groupBy("class").agg(
        F.min("place").alias("first"), F.sum("holders").alias("n")
    )
    duplicates = clustered.join(stage(cluster_stats.where("n > 1"), "classes"), "class")
    duplicates = stage_and_clean_shuffle(
        duplicates.select("item", "proof", "first", "n"), "repeated"
    )
    return occurrences.join(duplicates, ["item", "proof"], "left").selectExpr(
        "place", "coalesce(first, place) AS first", "coalesce(n, 1) AS holders"
    )


def _find_candidate_buckets(
    keyed: DataFrame, measure: SimilarityMeasure, row_count: int
) -> DataFrame:
    """Return ``bucket`` and ``item`` for every LSH bucket with more than one member."""

    def compute_band_keys(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        bands = measure.signatures(texts).reshape(len(texts), measure.bands, -1)
        keys = combine_hashes(
            hash_windows(bands, measure.rows_per_band)[..., 0], range(measure.bands)
        )
        return keys.ravel(), np.arange(len(texts) + 1) * measure.bands

    expected_key_count = row_count * measure.bands
    shared_keys = find_shared_keys(
        keyed, compute_band_keys, expected_key_count, slice_bytes=measure.slice_bytes
    )
    return shared_keys.select("bucket", "item").distinct()


def _with_cluster(items: DataFrame, components: DataFrame | None) -> DataFrame:
    """Add the cluster id as ``class``: the item's component, or the item itself if it has none."""
    if components is None:
        return items.withColumn("class", F.col("item"))
    joined = items.join(components.toDF("item", "class"), "item", "left")
    return joined.withColumn("class", F.coalesce("class", "item"))


def _precluster_large_buckets(
    members: DataFrame, texts: DataFrame, measure: SimilarityMeasure
) -> DataFrame | None:
    """Precluster near-duplicates at linear cost, or return None if no bucket exceeds a block.

    A bucket larger than a block is split into random blocks, and each item is compared within its
    block in each of its two largest buckets. The two splits overlap, which connects the blocks.
    """
    bucket_sizes = members.groupBy("bucket").agg(F.ceil(F.sum("load")).alias("blocks"))
    large_buckets = stage(bucket_sizes.where("blocks > 1"), "crowds")
    if large_buckets.isEmpty():
        return None
    tiles = (
        members.join(large_buckets, "bucket")
        .groupBy("item")
        .agg(
            F.sort_array(F.collect_list(F.struct("blocks", "bucket")), asc=False).alias(
                "crowds"
            )
        )
        .selectExpr("item", "inline(slice(crowds, 1, 2))")
        .selectExpr(
            "item", "xxhash64(bucket, pmod(xxhash64(bucket, item), blocks)) AS tile"
        )
    )
    return connected_components(_links(stage(tiles, "tiles"), texts, measure))


def _assign_candidate_tiles(members: DataFrame) -> DataFrame:
    """Return ``tile`` and ``item`` such that each cross-cluster pair in a bucket shares a tile.

    A bucket's largest cluster is its anchor, and buckets with the same anchor are grouped. Each
    non-anchor block is paired with every block in its group; anchor-anchor pairs are not needed.
    """
    anchors = (
        members.groupBy("bucket", "class")
        .count()
        .groupBy("bucket")
        .agg(
            F.max(F.struct("count", "class"))["class"].alias("anchor"),
            F.count("*").alias("n"),
        )
        .where("n > 1")
    )
    neighbours = members.join(stage(anchors, "anchors"), "bucket")
    neighbours = neighbours.selectExpr(
        "anchor", "item", "load", "class = anchor AS inside"
    ).distinct()
    neighbours = stage(neighbours, "neighbours")
    block_counts = neighbours.groupBy("anchor").agg(
        F.expr("ceil(sum(IF(inside, 0, load))) AS outer_blocks"),
        F.expr("ceil(sum(IF(inside, load, 0))) AS inner_blocks"),
    )
    large_groups = stage(block_counts.where("outer_blocks + inner_blocks > 2"), "large")
    # Non-anchor blocks are numbered from 0 up, and anchor blocks from -1 down.
    block_sql = (
        "IF(inside, -1 - pmod(item, inner_blocks), pmod(item, outer_blocks)) AS block"
    )
    paired_block_sql = (
        "explode(sequence(IF(inside, 0, -inner_blocks), outer_blocks - 1)) AS other"
    )
    return (
        neighbours.join(large_groups, "anchor", "left")
        .fillna(1, ["outer_blocks", "inner_blocks"])
        .selectExpr("anchor", "item", block_sql, paired_block_sql)
        .selectExpr(
            "item",
            "xxhash64(anchor, least(block, other), greatest(block, other)) AS tile",
        )
    )


def _links(tiles: DataFrame, texts: DataFrame, measure: SimilarityMeasure) -> DataFrame:
    """Compute exact similarity within each tile, and return spanning forest edges ``a``, ``b``."""

    def verify_candidates(batches: Batches) -> Batches:
        for batch, tile_offsets in rebatch_by_group(
            slice_by_text_bytes(batches, measure.slice_bytes), ["tile"]
        ):
            elements, offsets = measure.elements(batch["text"])
            text_indices = offsets_to_segment_ids(offsets)
            tile_ids = offsets_to_segment_ids(tile_offsets)
            pairs = []
            chunk_offsets = tile_offsets[
                find_group_offsets(tile_offsets[:-1] // _TEXTS_PER_CALL)
            ]
            for start, end in itertools.pairwise(chunk_offsets.tolist()):
                chunk = slice(offsets[start], offsets[end])
                intersections = intersection_sizes(
                    elements[chunk], text_indices[chunk] - start, end - start
                )
                sizes = intersections.diagonal()
                is_match = (
                    intersections / (sizes[:, None] + sizes - intersections)
                    >= measure.threshold
                )
                is_match &= tile_ids[start:end, None] == tile_ids[start:end]
                pairs.append(np.array(np.nonzero(is_match)) + start)
            items = column_to_numpy(batch, "item")
            roots = items[union_find(len(items), *np.concatenate(pairs, axis=1))]
            yield pa.record_batch(
                {"a": items[items != roots], "b": roots[items != roots]}
            )

    tile_texts = tiles.join(texts, "item").select("tile", "item", "text")
    return stage(
        repartition_and_sort(tile_texts, ["tile"]).mapInArrow(
            verify_candidates, "a long, b long"
        ),
        "links",
    )
