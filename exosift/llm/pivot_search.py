"""Exact top-k search by integer inner product, with pivot-table pruning (Micó et al., 1994).

Each candidate's distances to a set of pivots are precomputed. By the triangle inequality, the
largest difference between its pivot distances and a query's is a lower bound on their distance.
Since ``2 * score = |query|^2 + |candidate|^2 - distance^2``, this gives a score upper bound.
Candidates are scored in descending order of that bound until none of the rest can reach the top k.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from exosift.llm.arrays import offsets_to_segment_ids, concat_ranges
from exosift.llm.batches import (
    Batches,
    iter_groups,
    column_to_numpy,
    list_column_to_numpy,
    rebatch_by_rows,
)
from exosift.llm.frames import (
    repartition_and_sort,
    hash_sample,
    is_finite_vector,
    stage,
)

NUM_PIVOTS = 32

# Number of candidates sampled for pivot selection. The choice affects speed, never the result.
PIVOT_SAMPLE_ROWS = 1024

# Approximate maximum number of array elements in a query or candidate block.
_ELEMENTS_PER_BLOCK = 1 << 21

_MATCH_COLUMNS = ["row_no", "query_id", "vec_id", "score"]
_INT64_INFO = np.iinfo(np.int64)


def quantise_embeddings(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """Return ``vec_id`` and ``vector``, with ``floor(scale * x)`` for each x in ``embedding``.

    Embeddings that are null or contain a null or non-finite value are dropped.
    """
    quantised = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    return embeddings.where(is_finite_vector()).select(
        "vec_id", quantised.alias("vector")
    )


@dataclass(frozen=True)
class PivotTable:
    """Candidate vectors with their norms, and one row of `distances` per pivot."""

    ids: np.ndarray
    vectors: np.ndarray
    norms: np.ndarray
    distances: np.ndarray

    def search(
        self, query: np.ndarray, query_distances: np.ndarray, query_id: int, k: int
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Return the top `k` ids and scores, and the number of candidates scored."""
        distance_bounds = np.zeros(len(self.ids))
        for candidate_distances, query_distance in zip(self.distances, query_distances):
            np.maximum(
                distance_bounds,
                np.abs(candidate_distances - query_distance),
                out=distance_bounds,
            )
        query_norm = np.linalg.norm(query.astype(float))
        tolerance = 1e-9 * (self.norms + query_norm + query_distances.max()) ** 2
        score_bounds = (
            self.norms**2 + query_norm**2 - distance_bounds**2
        ) / 2 + tolerance
        order = np.argsort(-score_bounds)
        order = order[self.ids[order] != query_id]

        ids = scores = np.zeros(0, np.int64)
        num_scored, kth_score = 0, _INT64_INFO.min
        # A candidate whose bound equals the k-th score can still win the tie-break on id.
        while (
            num_scored < len(order)
            and max(score_bounds[order[num_scored]], _INT64_INFO.min) >= kth_score
        ):
            rows = order[num_scored : 2 * num_scored + 4 * k]
            num_scored += len(rows)
            batch_scores = self._scores(rows, query, query_norm)
            meets_cutoff = batch_scores >= kth_score
            ids = np.append(ids, self.ids[rows[meets_cutoff]])
            scores = np.append(scores, batch_scores[meets_cutoff])
            top_indices = np.lexsort((ids, ~scores))[:k]
            ids = ids[top_indices]
            scores = scores[top_indices]
            if len(ids) == k:
                kth_score = scores[-1]
        return ids, scores, num_scored

    def _scores(
        self, rows: np.ndarray, query: np.ndarray, query_norm: float
    ) -> np.ndarray:
        scores = self.vectors[rows] @ query
        for i in np.flatnonzero(self.norms[rows] * query_norm >= 2.0**62):
            exact_score = self.vectors[rows[i]].astype(object) @ query.astype(object)
            scores[i] = min(max(exact_score, _INT64_INFO.min), _INT64_INFO.max)
        return scores


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    block_rows: int | None = None,
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for each query's top `k` candidates.

    Both DataFrames have ``vec_id`` and an integer ``vector``. Ties go to the lower id, and
    candidates with the same id as the query are skipped. Each pair of query and candidate blocks
    is searched in a task that returns only its local top `k`; `block_rows` overrides the block size.

    Rows with a null id, vector or component are dropped. Shorter vectors are zero-padded, and
    scores are clamped to the int64 range. Duplicate candidates are ranked separately, and
    duplicate queries each get their own results. Other columns are ignored.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    not_null_filter = "vec_id IS NOT NULL AND NOT exists(vector, x -> x IS NULL)"
    queries, candidates = (
        df.selectExpr("bigint(vec_id)", "CAST(vector AS array<long>)").where(
            not_null_filter
        )
        for df in (queries, candidates)
    )
    sample = hash_sample(candidates, "vec_id", PIVOT_SAMPLE_ROWS).collect()
    pivots = select_farthest_first_pivots(
        _to_padded_matrix(pa.array([row.vector for row in sample] + [[0]])), NUM_PIVOTS
    )
    queries, candidates = _stage_with_pivot_distances(
        queries, pivots
    ), _stage_with_pivot_distances(candidates, pivots)

    block_rows = block_rows or _ELEMENTS_PER_BLOCK // sum(pivots.shape) + 1
    num_query_blocks = math.ceil(queries.count() / block_rows) or 1
    parallelism = candidates.sparkSession.sparkContext.defaultParallelism
    num_candidate_blocks = math.ceil(
        max(candidates.count() / block_rows, parallelism / num_query_blocks)
    )
    tiles = queries.selectExpr(
        "*",
        "true AS is_query",
        f"pmod(xxhash64(row_no), {num_query_blocks}) AS query_block",
        f"explode(sequence(0L, {num_candidate_blocks - 1})) AS block",
    ).unionByName(
        candidates.selectExpr(
            "*",
            "false AS is_query",
            f"pmod(xxhash64(row_no), {num_candidate_blocks}) AS block",
            f"explode(sequence(0L, {num_query_blocks - 1})) AS query_block",
        )
    )
    matches = repartition_and_sort(tiles, ["query_block", "block"]).mapInArrow(
        lambda batches: rebatch_by_rows(_search_tiles(batches, k), 10_000),
        ", ".join(f"{name} long" for name in _MATCH_COLUMNS),
    )
    rank = F.row_number().over(
        Window.partitionBy("row_no").orderBy(F.desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        f"rank <= {k}"
    )


def select_farthest_first_pivots(vectors: np.ndarray, num_pivots: int) -> np.ndarray:
    """Greedily select pivots, each as far as possible from those already selected."""
    min_distances = np.full(len(vectors), np.inf)
    pivot_indices = []
    for _ in range(num_pivots):
        pivot_indices.append(np.argmax(min_distances))
        min_distances = np.minimum(
            min_distances, pivot_distances(vectors, vectors[pivot_indices[-1:]])[0]
        )
    return vectors[pivot_indices]


def pivot_distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Return one row of Euclidean distances per pivot, zero-padding the narrower matrix."""
    width = max(vectors.shape[1], pivots.shape[1])
    vectors, pivots = (
        np.pad(matrix.astype(float), [(0, 0), (0, width - matrix.shape[1])])
        for matrix in (vectors, pivots)
    )
    return np.array([np.linalg.norm(vectors - pivot, axis=1) for pivot in pivots])


def _stage_with_pivot_distances(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    """Stage vectors with their pivot ``distances`` and a unique ``row_no``."""

    def add_distances(batches: Batches) -> Batches:
        for batch in rebatch_by_rows(batches, 1024):
            distances = pivot_distances(_to_padded_matrix(batch["vector"]), pivots).T
            offsets = np.arange(len(batch) + 1) * len(pivots)
            yield batch.append_column(
                "distances", pa.ListArray.from_arrays(offsets, distances.ravel())
            )

    with_distances = vectors.mapInArrow(
        add_distances, "vec_id long, vector array<long>, distances array<double>"
    )
    return stage(
        with_distances.withColumn("row_no", F.monotonically_increasing_id()),
        "pivot_table",
    )


def _search_tiles(batches: Batches, k: int) -> Batches:
    for tile in iter_groups(batches, ["query_block", "block"]):
        ids, row_numbers, is_query = (
            column_to_numpy(tile, name) for name in ("vec_id", "row_no", "is_query")
        )
        vectors = _to_padded_matrix(tile["vector"])
        distances = list_column_to_numpy(tile, "distances")[0].reshape(len(tile), -1)
        norms = np.linalg.norm(vectors[~is_query].astype(float), axis=1)
        table = PivotTable(
            ids[~is_query], vectors[~is_query], norms, distances[~is_query].T.copy()
        )
        for row in np.flatnonzero(is_query):
            match_ids, scores, _ = table.search(
                vectors[row], distances[row], ids[row], k
            )
            query_rows = np.full(len(match_ids), row)
            yield pa.record_batch(
                [row_numbers[query_rows], ids[query_rows], match_ids, scores],
                _MATCH_COLUMNS,
            )


def _to_padded_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert integer lists to a zero-padded matrix with one row per list."""
    values, offsets = list_column_to_numpy(
        pa.record_batch({"vector": vectors}), "vector"
    )
    matrix = np.zeros((len(vectors), np.diff(offsets).max(initial=1)), np.int64)
    matrix[offsets_to_segment_ids(offsets), concat_ranges(0, np.diff(offsets))] = values
    return matrix
