"""Reshaping between wide format, long format, and small tables of per-column results.

Statistics over many columns are computed on melted data grouped by column. One aggregate per
column would generate a method too large for the JVM to compile, and runs several times slower.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exosift.functions.numbers import as_double, double_or_null
from exosift.functions.sql import array, to_ddl, constant, quote
from exosift.schema import Fields


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], fields: Fields
) -> DataFrame:
    """Create a DataFrame from a few driver-side rows without starting Python workers."""
    records = [dict(zip(fields, row, strict=True)) for row in rows]
    records_literal = constant(records, f"array<struct<{to_ddl(fields)}>>")
    return spark.range(0, 1, numPartitions=1).selectExpr(f"inline({records_literal})")


def melt(
    df: DataFrame, expressions: Iterable[str], id_columns: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to one row per input row and expression: `id_columns`, ``column_no`` and ``value``."""
    id_exprs = [quote(name) for name in id_columns]
    value_exprs = list(expressions)
    if not value_exprs:
        return df.selectExpr(*id_exprs, "0 AS column_no", "NULL AS value").where(
            "false"
        )
    # Building the array first keeps the generator narrow enough for whole-stage codegen. The
    # outer variant skips the empty-array check, which would build the array twice.
    packed_df = df.selectExpr(*id_exprs, f"{array(value_exprs)} AS _cells")
    return packed_df.selectExpr(
        *id_exprs, "posexplode_outer(_cells) AS (column_no, value)"
    )


def melt_as_doubles(
    df: DataFrame, columns: Sequence[str], id_columns: Sequence[str] = ()
) -> DataFrame:
    """Melt numeric columns into doubles, with null for missing values."""
    melted_df = melt(df, map(as_double, columns), id_columns)
    return melted_df.withColumn("value", F.expr(double_or_null("value")))


def melt_as_strings(
    df: DataFrame, columns: Sequence[str], id_columns: Sequence[str] = ()
) -> DataFrame:
    """Melt columns of any type into strings."""
    melted_df = melt(
        df, (f"CAST({quote(name)} AS STRING)" for name in columns), id_columns
    )
    return (
        melted_df
        if columns
        else melted_df.withColumn("value", F.lit(None).cast("string"))
    )


def column_name_expr(columns: Sequence[str]) -> str:
    """Return a SQL expression that maps a melted ``column_no`` back to its column name."""
    return f"get({constant(list(columns), 'array<string>')}, column_no)"


def reindex_by_column(
    results_df: DataFrame, columns: Sequence[str], count_columns: Sequence[str] = ()
) -> DataFrame:
    """Add column names to results grouped by ``column_no``, and rows for columns with no result.

    The added rows hold 0 in `count_columns` and null elsewhere. `results_df` has at most one row
    per column, which bounds the broadcast size.
    """
    fields = {"column_no": "int", "column_name": "string"}
    names_df = create_small_dataframe(
        results_df.sparkSession, enumerate(columns), fields
    )
    joined_df = names_df.join(F.broadcast(results_df), "column_no", "left")
    return joined_df.fillna(0, list(count_columns)) if count_columns else joined_df


def with_struct_fields(df: DataFrame, struct_expr: str) -> DataFrame:
    """Add the fields of an expensive struct expression as columns, evaluating it once per row.

    With a plain projection, predicate pushdown would copy the expression into every downstream
    filter on one of its fields. Such filters are not pushed through a generator.
    """
    packed_df = df.selectExpr("*", f"array({struct_expr}) AS _fields")
    return packed_df.selectExpr(*map(quote, df.columns), "inline_outer(_fields)")
