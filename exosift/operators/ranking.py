"""Row numbering for groups that are too large to sort in one task."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from exosift.functions.sql import quote
from exosift.operators.reshape import create_small_dataframe
from exosift.storage import materialize

# Callback that persists a DataFrame, optionally adding columns, and returns the stored data.
Store = Callable[[DataFrame], DataFrame]

_COPIES_PER_TASK = 100_000


def add_group_row_number(
    df: DataFrame,
    group_columns: Sequence[str],
    order_by: Sequence[Column],
    output_column: str,
    *,
    few_groups: bool = False,
) -> DataFrame:
    """Add a zero-based row number within each group. `order_by` must define a total order.

    A window would send a whole group to one task. Instead, rows are range-partitioned and sorted,
    and each partition is offset by the group's row count in preceding partitions. There is at
    most one offset per group plus one per partition, so the offsets are broadcast if the caller
    sets `few_groups`. Group columns must not be null.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*group_columns, *order_by)
        .sortWithinPartitions(*group_columns, *order_by)
        .selectExpr(
            "*",
            "spark_partition_id() AS _block",
            "monotonically_increasing_id() AS _row",
        ),
        "ranked",
    )
    partition_stats_df = partitioned_df.groupBy(*group_columns, "_block").agg(
        F.count("*").alias("size"), F.min("_row").alias("first_row")
    )
    preceding_count = F.sum("size").over(
        Window.partitionBy(*group_columns).orderBy("_block")
    ) - F.col("size")
    offsets_df = partition_stats_df.select(
        *group_columns, "_block", (preceding_count - F.col("first_row")).alias("_shift")
    )
    if few_groups:
        offsets_df = F.broadcast(
            create_small_dataframe(
                df.sparkSession, offsets_df.collect(), dict(offsets_df.dtypes)
            )
        )
    joined_df = partitioned_df.join(offsets_df, [*group_columns, "_block"])
    return joined_df.select(*df.columns, F.expr("_row + _shift").alias(output_column))


def add_duplicate_index(
    df: DataFrame,
    output_column: str,
    copies_per_task: int = _COPIES_PER_TASK,
    store: Store | None = None,
) -> DataFrame:
    """Add a zero-based index within each set of duplicate rows.

    Duplicates are aggregated into counts before a single shuffle and exploded after it. Only
    skewed rows, with more than `copies_per_task` copies, are repartitioned, in chunks of that size.

    Finding skewed rows may rescan `df`. If `store` is given, each indexed row is persisted through
    it once, and skewed rows are looked up in the stored data instead.
    """
    columns = [quote(column) for column in df.columns]
    is_skewed = f"_copies > {copies_per_task}"

    def build_overflow_chunks(skewed_df: DataFrame) -> DataFrame:
        chunk_starts_expr = f"explode(sequence({copies_per_task}, _copies - 1, {copies_per_task})) AS _first"
        chunks_df = skewed_df.selectExpr(*columns, "_copies", chunk_starts_expr)
        return chunks_df.repartition(*columns, "_copies", "_first")

    def explode_chunks(chunks_df: DataFrame) -> DataFrame:
        chunk_end_expr = f"least(_first + {copies_per_task}, _copies) - 1"
        return chunks_df.selectExpr(
            "*", f"explode(sequence(_first, {chunk_end_expr})) AS {output_column}"
        ).drop("_first")

    counts_df = df.groupBy(*columns).agg(F.count("*").alias("_copies"))
    first_chunks_df = counts_df.selectExpr("*", "0L AS _first")
    if store is None:
        return explode_chunks(
            first_chunks_df.union(build_overflow_chunks(counts_df.where(is_skewed)))
        ).drop("_copies")
    stored_df = store(explode_chunks(first_chunks_df))
    skewed_df = stored_df.where(f"{is_skewed} AND {output_column} = 0")
    if not skewed_df.isEmpty():
        stored_df = stored_df.union(
            store(explode_chunks(build_overflow_chunks(skewed_df)))
        )
    return stored_df.drop("_copies")
