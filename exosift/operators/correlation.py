"""Pairwise Pearson correlation and pruning of redundant columns."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exosift.functions.numbers import double_or_null
from exosift.functions.sql import array, double
from exosift.operators.fill import FillValues
from exosift.operators.reshape import create_small_dataframe

REDUNDANCY_THRESHOLD = 0.9

PRUNING_RESULT_FIELDS = {
    "column_name": "string",
    "dropped": "boolean",
    "caused_by": "string",
    "correlation": "double",
}


class PruningResult(NamedTuple):
    """Whether a column is redundant and, if so, the first column it is highly correlated with."""

    column_name: str
    dropped: bool = False
    caused_by: str | None = None
    correlation: float | None = None


class Correlations(NamedTuple):
    """A correlation matrix with 1 on the diagonal, and NaN elsewhere for a constant column."""

    columns: Sequence[str]
    matrix: np.ndarray

    def pairs(self, spark: SparkSession) -> DataFrame:
        """Return ``column_a``, ``column_b`` and ``correlation``, which is null if undefined."""
        rows = [
            (name, dict(zip(self.columns, row)))
            for name, row in zip(self.columns, self.matrix.tolist())
        ]
        return (
            create_small_dataframe(
                spark, rows, {"column_a": "string", "row": "map<string, double>"}
            )
            .selectExpr("column_a", "explode(row) AS (column_b, correlation)")
            .withColumn("correlation", F.expr(double_or_null("correlation")))
        )

    def find_redundant(
        self, threshold: float = REDUNDANCY_THRESHOLD
    ) -> list[PruningResult]:
        """Flag columns whose absolute correlation with an earlier column exceeds `threshold`.

        Earlier columns count even if they are themselves dropped.
        """
        results = []
        for position, (name, row) in enumerate(zip(self.columns, self.matrix)):
            matches = np.flatnonzero(np.abs(row[:position]) > threshold)
            if matches.size:
                results.append(
                    PruningResult(
                        name, True, self.columns[matches[0]], float(row[matches[0]])
                    )
                )
            else:
                results.append(PruningResult(name))
        return results


def compute_correlations(
    df: DataFrame, columns: Sequence[str], means: FillValues
) -> Correlations:
    """Compute the correlation matrix in one scan, imputing missing values from `means`.

    Columns are mean-centred first, which keeps the sums numerically stable and makes a constant
    column exactly zero. Columns absent from `means` are centred on 0, which suits category codes.
    MLlib's ``Correlation`` would need two scans, and treats a variance below 1e-12 as zero.
    """
    centred = (
        f"coalesce({double_or_null(name)} - {double(means.get(name) or 0.0)}, 0D)"
        for name in columns
    )
    gram_matrix = _sum_of_products(df, ["1D", *centred])
    row_count = gram_matrix[0, 0]
    column_sums = gram_matrix[0, 1:]
    with np.errstate(divide="ignore", invalid="ignore"):
        comoments = gram_matrix[1:, 1:] - np.outer(column_sums, column_sums) / row_count
        norms = np.sqrt(np.diag(comoments))
        norms[norms == 0] = np.nan
        matrix = np.clip(comoments / np.outer(norms, norms), -1, 1)
    np.fill_diagonal(matrix, 1)
    return Correlations(columns, matrix)


def _sum_of_products(df: DataFrame, expressions: Sequence[str]) -> np.ndarray:
    """Compute the Gram matrix of the expressions. Each task shuffles one matrix of partial sums."""
    width = len(expressions)

    # Nested so that it is pickled by value and executors don't need this package installed.
    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            block = batch.column(0).flatten().to_numpy().reshape(-1, width)
            total += block.T @ block
        yield pa.record_batch({"cell": np.arange(total.size), "product": total.ravel()})

    vectors_df = df.selectExpr(array(expressions)).toDF("row")
    cells = vectors_df.mapInArrow(
        compute_partial_sums, "cell bigint, product double"
    ).groupBy("cell")
    sums = np.zeros(width * width)
    for cell, product in cells.sum("product").collect():
        sums[cell] = product
    upper = np.triu(sums.reshape(width, width))
    return upper + np.triu(upper, 1).T
