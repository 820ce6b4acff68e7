"""Mixing sources to target weights by entropy balancing (Hainmueller, 2012).

Each document gets a sampling *rate*, its expected number of copies. Among all capped rates that
give every source its target word count, those closest to 1 in relative entropy are
``min(cap, exp(tilt * size))``, with one exponential tilt per source. The tilts minimize the
convex dual.

All documents have equal weight in the entropy, so the rates of long documents deviate most from 1:
they are the first to be repeated when upsampling a source and the first dropped when downsampling.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from exosift.llm.batches import Batches, iter_groups, column_to_numpy
from exosift.llm.frames import (
    repartition_and_sort,
    stage,
    unpack_row,
    pack_row,
    with_salt,
)
from exosift.operators.ranking import add_group_row_number

# Adds a non-negative ``weight`` to a DataFrame with one row per ``source`` and its ``source_size``.
WeightingFunction = Callable[[DataFrame], DataFrame]

_MAX_NEWTON_STEPS = 100
_TOLERANCE = "greatest(0.5, 1e-6 * target)"

# Approximate size limits for the cells (per-source hash buckets) within which rates are rounded.
_CELL_DOCUMENTS = 512
_CELL_WORDS = 1_000_000


@dataclass(frozen=True)
class MixConfig:
    """Allocates `total_share` times the corpus size across sources, using weights from `weigh`.

    Each target is capped at `max_copies` times its source's size, and the excess is redistributed.
    """

    weigh: WeightingFunction
    total_share: float
    max_copies: int
    seed: int = 0

    def __post_init__(self):
        if self.total_share < 0 or self.max_copies < 1:
            raise ValueError(
                "total_share must not be negative, and max_copies must be at least 1"
            )


def word_count() -> Column:
    """Return ``size``: the number of ASCII-whitespace-delimited words in ``text``, 0 for null."""
    num_words = F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+"))
    return F.coalesce(num_words, F.lit(0)).cast("long").alias("size")


def cycling_weights(weights: Sequence[float]) -> WeightingFunction:
    """Assign `weights` round-robin to the sources, sorted by code point with nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        ranked = add_group_row_number(
            sources, [], [F.asc_nulls_last("source")], "place"
        )
        return ranked.withColumn(
            "weight", F.lit(list(weights))[F.col("place") % len(weights)]
        )

    return assign_weights


def build_sampling_plan(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Add ``source_size``, ``target``, ``rate`` and ``copies`` to every row.

    Requires ``doc_id``, ``source`` and ``size``; row order and partitioning do not matter. The
    sampled size of each source matches its target as closely as whole documents allow.

    A null source is treated like any other. Rows with a size of null or 0 get no copies. Duplicate
    rows each count as a document, and skewed ids are salted to spread them across tasks. Other
    columns pass through, except that those with the same name as an output column are replaced.
    """
    max_copies = config.max_copies
    docs = docs.select(
        pack_row(), "source", F.expr("greatest(bigint(size), 0) AS size")
    )
    histogram = stage(docs.groupBy("source", "size").count(), "sizes")
    sources = histogram.groupBy("source").agg(
        F.expr("sum(size * count) AS source_size"),
        F.expr("sum(count) AS documents"),
        F.expr("coalesce(min(nullif(size, 0)), 1) AS shortest"),
        F.expr("greatest(max(size), 1) AS longest"),
    )
    sources = _with_targets(
        stage(config.weigh(sources), "sources"), config.total_share, max_copies
    )
    sources = _with_tilts(histogram, sources, max_copies)

    num_cells = F.expr(
        f"ceil(greatest(documents / {_CELL_DOCUMENTS}, source_size / {_CELL_WORDS}))"
    )
    sampling_hash = F.xxhash64("row.doc_id", "size", F.lit(config.seed), "salt")
    hashed = with_salt(docs, ["doc_id"]).withColumn("lot", sampling_hash)
    with_rates = _join_on_source(hashed, sources).select(
        *("row", "size", "lot", "source_size", "target"),
        _sampling_rate(max_copies).alias("rate"),
        F.xxhash64(F.isnull("source"), "source", F.pmod("lot", num_cells)).alias(
            "cell"
        ),
    )
    schema = with_rates.withColumn("copies", F.lit(0).cast("long")).schema
    rounded = repartition_and_sort(with_rates, ["cell"]).mapInArrow(
        _round_cells, schema
    )
    output_columns = ("source_size", "target", "rate", "copies")
    return unpack_row(rounded, {name: F.col(name) for name in output_columns})


def mix_documents(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Resample rows, unchanged, according to `build_sampling_plan` with word counts as sizes."""
    plan = build_sampling_plan(
        docs.select(pack_row(), "doc_id", "source", word_count()), config
    )
    return unpack_row(
        plan.selectExpr("explode(array_repeat(row, int(copies))) AS row"), {}
    )


def _with_targets(sources: DataFrame, total_share: float, max_copies: int) -> DataFrame:
    """Add ``target``, raising the words per unit of weight to redistribute the capped excess."""
    limit = F.col("source_size") * max_copies
    weight = F.col("weight").cast("double")
    scale = 0.0
    while True:
        is_capped = limit <= weight * scale
        total, capped, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, limit)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        next_scale = (
            (total_share * total - (capped or 0)) / uncapped_weight
            if uncapped_weight
            else scale
        )
        if next_scale <= scale:
            return sources.withColumn("target", F.least(limit, weight * scale))
        scale = next_scale


def _with_tilts(histogram: DataFrame, sources: DataFrame, max_copies: int) -> DataFrame:
    """Solve for ``tilt`` by Newton's method, aggregating the dual's derivatives at each step.

    The gradient is the expected word count minus the target, and the Hessian is diagonal. The cap
    makes the gradient non-smooth, so a step that leaves the known bracket falls back to bisection.
    """
    log_ratio = "ln(greatest(coalesce(try_divide(target, source_size), 1), 1e-300))"
    midpoint = "sign(low) * sqrt(low * high)"
    state = sources.selectExpr(
        *("source", "source_size", "documents", "target"),
        f"least({log_ratio} / shortest, {log_ratio} / longest) AS low",
        f"greatest({log_ratio} / shortest, {log_ratio} / longest) AS high",
    ).selectExpr(
        "*",
        f"IF(target = 0, low, IF(target = {max_copies} * source_size, high, {midpoint})) AS tilt",
    )
    rate = _sampling_rate(max_copies)
    expected_words = rate * F.col("count") * F.col("size")
    converged = f"abs(gradient) <= {_TOLERANCE}"
    newton_tilt = "tilt - try_divide(gradient, curvature)"
    for _ in range(_MAX_NEWTON_STEPS):
        derivatives = (
            _join_on_source(histogram, state)
            .groupBy(*state.columns)
            .agg(
                (F.sum(expected_words) - F.col("target")).alias("gradient"),
                F.sum(F.when(rate < max_copies, expected_words * F.col("size"))).alias(
                    "curvature"
                ),
            )
        )
        derivatives = stage(derivatives, "tilts")
        if derivatives.where(f"NOT {converged}").isEmpty():
            return derivatives
        bracket = {
            "low": "IF(gradient < 0, tilt, low)",
            "high": "IF(gradient > 0, tilt, high)",
        }
        next_tilt = f"IF({newton_tilt} > low AND {newton_tilt} < high, {newton_tilt}, {midpoint})"
        state = (
            derivatives.withColumns(
                {name: F.expr(bound) for name, bound in bracket.items()}
            )
            .withColumn("tilt", F.expr(f"IF({converged}, tilt, {next_tilt})"))
            .select(*state.columns)
        )
    raise ArithmeticError(
        f"entropy balancing did not settle in {_MAX_NEWTON_STEPS} steps"
    )


def _sampling_rate(max_copies: int) -> Column:
    """Return the rate quantized to multiples of 2**-20, so that sums do not depend on row order."""
    capped_rate = F.least(F.exp(F.col("tilt") * F.col("size")), F.lit(max_copies))
    return F.when(F.col("size") > 0, F.rint(capped_rate * 2**20) / 2**20).otherwise(0.0)


def _join_on_source(rows: DataFrame, sources: DataFrame) -> DataFrame:
    renamed = sources.withColumnRenamed("source", "name")
    return rows.join(renamed, F.col("source").eqNullSafe(F.col("name"))).drop("name")


def _round_cells(batches: Batches) -> Batches:
    for cell in iter_groups(batches, ["cell"]):
        draws = column_to_numpy(cell, "lot") / 2.0**64 + 0.5
        copies = round_rates(
            column_to_numpy(cell, "rate"), column_to_numpy(cell, "size"), draws
        )
        yield cell.append_column("copies", pa.array(copies))


def round_rates(rates: np.ndarray, sizes: np.ndarray, draws: np.ndarray) -> np.ndarray:
    """Stochastically round each rate using uniform `draws`, preserving the size-weighted sum.

    Documents are processed longest first, and each probability is adjusted for the accumulated
    rounding error. Rounding is deterministic where a random choice could make the sum unreachable.
    """
    copies = np.floor(rates).astype(np.int64)
    residuals = (rates - copies) * sizes
    order = np.lexsort((draws, -sizes))
    order = order[residuals[order] > 0]
    deficit = expected_remaining = math.fsum(residuals)
    available_remaining = sizes[order].sum()
    for i in order:
        size = sizes[i]
        expected_remaining -= residuals[i]
        available_remaining -= size
        excess = size - deficit
        shortfall = deficit - available_remaining
        if excess > 0 or shortfall > 0:
            round_up = excess < shortfall
        else:
            round_up = draws[i] * size < deficit - expected_remaining
        if round_up:
            copies[i] += 1
            deficit -= size
    return copies
