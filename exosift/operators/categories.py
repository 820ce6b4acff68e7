"""Frequency-ordered encoding for string columns of any cardinality.

A category's code is its zero-based rank by descending count, with ties in code point order. Null
and unseen values get the next unused code. Strings are matched exactly, and '' is a category.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from exosift.functions.sql import array, constant, double, quote
from exosift.operators.joins import BROADCAST_BYTES, salted_join
from exosift.operators.ranking import add_group_row_number
from exosift.operators.reshape import column_name_expr, melt_as_strings
from exosift.storage import materialize_bucketed

INDEXED_SUFFIX = "_indexed"

_ENTRY_SCHEMA = "column_name string, category string, row_count bigint, code bigint"
_BYTES_PER_ENTRY = 64
_BYTES_PER_HASH = 16
_BYTES_PER_BUCKET = 128 * 1024 * 1024
_MAX_BUCKETS = 100_000


def count_categories(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Count batch or streaming rows per `by`, ``column_name`` and ``category``, including null."""
    counts_df = (
        melt_as_strings(df, columns, by).groupBy(*by, "column_no", "value").count()
    )
    return counts_df.selectExpr(
        *by,
        f"{column_name_expr(columns)} AS column_name",
        "value AS category",
        "count AS row_count",
    )


def assign_codes(counts_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add ``code`` to the output of `count_categories`, ranking null last."""
    order = [F.isnull("category"), F.desc("row_count"), F.col("category")]
    return add_group_row_number(
        counts_df, [*by, "column_name"], order, "code", few_groups=not by
    )


def get_top_categories(
    df: DataFrame, columns: Sequence[str], codes: int
) -> dict[str, list[str]]:
    """Return the `codes` most frequent non-null categories of each column, in code order.

    For up to 1,000 codes, each task emits only its local top categories, so the final sort is
    small. For much larger limits, `Vocabulary` gives the same order with a distributed sort.
    """
    frequency_window = Window.partitionBy("column_name").orderBy(
        F.desc("row_count"), "category"
    )
    top_df = (
        count_categories(df, columns)
        .where("category IS NOT NULL")
        .select(
            F.row_number().over(frequency_window).alias("place"),
            "column_name",
            "category",
        )
        .where(F.col("place") <= codes)
    )
    categories = {name: [] for name in columns}
    for _, name, category in sorted(top_df.collect()):
        categories[name].append(category)
    return categories


class VocabularySize(NamedTuple):
    """The category count and estimated memory size of a column's vocabulary."""

    texts: int
    size_bytes: int


@dataclass(frozen=True)
class Vocabulary:
    """Fitted category codes, stored as a DataFrame because name columns can be unique per row.

    With `by`, each group has its own codes. A grouped vocabulary is only meant to encode the rows
    it was fitted on. A vocabulary returned by `fit` (`is_fresh`) uses its own counts to detect
    hot keys, whereas a loaded one counts them in the rows being encoded.
    """

    entries: DataFrame
    extents: Mapping[str, VocabularySize]
    by: Sequence[str] = ()
    is_fresh: bool = False
    buckets: int | None = None

    @classmethod
    def fit(
        cls, df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
    ) -> "Vocabulary":
        """Fit category codes for all the columns in one scan."""
        entries = assign_codes(count_categories(df, columns, by), by)
        return replace(cls._measure(entries, columns, by), is_fresh=True)

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, columns: Sequence[str]
    ) -> "Vocabulary":
        """Read the codes of the given columns from a directory written by `save`."""
        entries = spark.read.schema(_ENTRY_SCHEMA).parquet(path)
        return cls._measure(
            entries.where(F.col("column_name").isin(list(columns))), columns
        )

    @classmethod
    def _measure(
        cls, entries: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
    ) -> "Vocabulary":
        size_bytes = F.expr(
            f"sum(coalesce(octet_length(category), 0) + {_BYTES_PER_ENTRY})"
        )
        size_rows = (
            entries.groupBy("column_name")
            .agg(F.count("category"), size_bytes)
            .collect()
        )
        sizes = dict.fromkeys(columns, VocabularySize(0, 0))
        sizes.update((name, VocabularySize(*stats)) for name, *stats in size_rows)
        return cls(entries, sizes, by)

    def subset(self, columns: Sequence[str]) -> "Vocabulary":
        """Return the vocabulary restricted to the given columns."""
        entries = self.entries.where(F.col("column_name").isin(list(columns)))
        sizes = {name: self.extents[name] for name in columns}
        return replace(self, entries=entries, extents=sizes)

    @property
    def size_bytes(self) -> int:
        """The estimated memory size of the vocabulary across all columns."""
        return sum(size.size_bytes for size in self.extents.values())

    def for_batches(self, broadcast_bytes: int = BROADCAST_BYTES) -> "Vocabulary":
        """Bucket the vocabulary by category if it is too large to broadcast.

        The full vocabulary is shuffled only once, however many batches then use `trimmed_to`.
        """
        if self.size_bytes <= broadcast_bytes:
            return self
        parallelism = self.entries.sparkSession.sparkContext.defaultParallelism
        num_buckets = min(
            max(self.size_bytes // _BYTES_PER_BUCKET, parallelism), _MAX_BUCKETS
        )
        entries = materialize_bucketed(
            self.entries, "vocabulary", "category", num_buckets
        )
        return replace(self, entries=entries, buckets=num_buckets)

    def trimmed_to(
        self, batch: DataFrame, broadcast_bytes: int = BROADCAST_BYTES
    ) -> "Vocabulary":
        """Prune the vocabulary to reduce shuffling, without changing how `batch` is encoded.

        A vocabulary too large to broadcast is filtered on read by broadcasting the batch's distinct
        category hashes. If those are also too large, a bucketed semi join is used where possible.
        """
        if self.size_bytes <= broadcast_bytes:
            return self
        categories_df = melt_as_strings(batch, list(self.extents)).selectExpr(
            "value AS category"
        )
        hashes_df = categories_df.select(
            F.xxhash64("category").alias("hash")
        ).distinct()
        if hashes_df.count() * _BYTES_PER_HASH <= broadcast_bytes:
            join_condition = F.xxhash64("category") == F.col("hash")
            matched_df = self.entries.join(
                F.broadcast(hashes_df), join_condition, "left_semi"
            )
        elif self.buckets and not self.by:
            distinct_df = categories_df.distinct().repartition(self.buckets, "category")
            matched_df = self.entries.join(distinct_df, "category", "left_semi")
        else:
            return self
        return Vocabulary(matched_df, self.extents, self.by)

    def save(self, path: str) -> None:
        """Write the codes as Parquet to a new directory."""
        self.entries.write.parquet(path)

    def encode(
        self, df: DataFrame, row_key: str, broadcast_bytes: int = BROADCAST_BYTES
    ) -> DataFrame:
        """Replace each string column with a ``<name>_indexed`` double column, appended last.

        The smallest vocabularies use broadcast joins, up to a combined size of `broadcast_bytes`.
        The remaining columns are melted, encoded in one salted join and joined back on `row_key`,
        which must be unique.
        """
        broadcast_columns, salted_columns = [], []
        for name in sorted(
            self.extents, key=lambda name: self.extents[name].size_bytes
        ):
            broadcast_bytes -= self.extents[name].size_bytes
            (broadcast_columns if broadcast_bytes >= 0 else salted_columns).append(name)
        encoded_df = df
        if salted_columns:
            encoded_df = encoded_df.join(
                self._codes_by_row(df, salted_columns, row_key), row_key, "left"
            )
        encoded_df = self._join_directly(encoded_df, broadcast_columns)
        passthrough_columns = [
            quote(name) for name in df.columns if name not in self.extents
        ]
        code_exprs = [
            f"coalesce({quote(name + INDEXED_SUFFIX)}, {double(size.texts)})"
            f" AS {quote(name + INDEXED_SUFFIX)}"
            for name, size in self.extents.items()
        ]
        return encoded_df.selectExpr(*passthrough_columns, *code_exprs)

    def _lookup(self, columns: Sequence[str]) -> DataFrame:
        """Return one lookup table for all columns, keyed by ``_term`` (column and category)."""
        positions = constant(
            {name: i for i, name in enumerate(columns)}, "map<string, int>"
        )
        return self.subset(columns).entries.selectExpr(
            *self.by,
            f"{_term(f'{positions}[column_name]', 'category')} AS _term",
            "CAST(code AS DOUBLE) AS _code",
            "row_count",
        )

    def _join_directly(self, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        lookup_df = F.broadcast(self._lookup(columns).drop("row_count"))
        # Every join copies its rows, so pack each row into one array that Spark won't flatten.
        join_keys = [
            _term(str(column_no), quote(name)) for column_no, name in enumerate(columns)
        ]
        packed_df = df.selectExpr(
            *self.by, "array(struct(*)) AS _row", f"{array(join_keys)} AS _terms"
        )
        for column_no, name in enumerate(columns):
            packed_df = (
                packed_df.withColumn("_term", F.col("_terms")[column_no])
                .join(lookup_df, [*self.by, "_term"], "left")
                .withColumnRenamed("_code", name + INDEXED_SUFFIX)
            )
        code_columns = (quote(name + INDEXED_SUFFIX) for name in columns)
        return packed_df.selectExpr("inline_outer(_row)", *code_columns)

    def _codes_by_row(
        self, df: DataFrame, columns: list[str], row_key: str
    ) -> DataFrame:
        melted_df = melt_as_strings(df, columns, [row_key, *self.by])
        values_df = melted_df if self.by else melted_df.where("value IS NOT NULL")
        lookup_df = self._lookup(columns)
        encoded_df = salted_join(
            values_df.withColumn("_term", F.expr(_term("column_no", "value"))),
            lookup_df.drop("row_count"),
            [*self.by, "_term"],
            row_key,
            key_counts=lookup_df if self.is_fresh else None,
        )
        code_exprs = [
            F.expr(f"max(_code) FILTER (WHERE column_no = {i})").alias(
                name + INDEXED_SUFFIX
            )
            for i, name in enumerate(columns)
        ]
        return encoded_df.groupBy(row_key).agg(*code_exprs)


def _term(column_no: str, text: str) -> str:
    """Return SQL for a join key such as '3:Transit'. An empty string gives '3:'; null gives '3'."""
    return f"concat_ws(':', CAST({column_no} AS STRING), {text})"
