"""Read CSV exports of the catalog.

Every file starts with a header. Fields containing a comma or a quote are double-quoted, with
embedded quotes doubled. Fields never contain line breaks, so large files are splittable. Values
are not trimmed, empty fields are read as null, and empty or space-only lines are skipped.

Files are read as text because Spark's CSV reader would also skip a line containing only a tab.
``from_csv`` parses each line into string columns, which `text_fields` then casts strictly.
"""

import csv
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from exosift.functions.sql import array, to_ddl, constant, quote
from exosift.functions.text_fields import (
    all_castable,
    all_plain_numbers,
    converted,
    is_integer,
    narrowest_type,
)
from exosift.operators.columns import cast_columns, replace_columns
from exosift.operators.reshape import melt_as_strings, reindex_by_column
from exosift.schema import CATALOG_FIELDS, Fields, is_numeric

DIALECT = {"quote": '"', "escape": '"'}

# Spark stores the raw line in this column if it has too few or too many fields.
_CORRUPT_RECORD_COLUMN = "_uneven_line"
_LINE_OPTIONS = {**DIALECT, "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN}

# Single-digit code for each type. Null is encoded as 0.
_TYPE_CODES = {
    "int": "'1'",
    "bigint": "'2'",
    "double": "'3'",
    "date": "'4'",
    "string": "'5'",
}
_TYPE_NAMES = constant(list(_TYPE_CODES), "array<string>")

# Maps each type to the narrower types that can be widened to it.
_NARROWER_TYPES = {"bigint": ("int",), "double": ("int", "bigint")}


class CsvExport(NamedTuple):
    """A parsed CSV export and its inferred types, keyed by lowercase column name.

    The inferred type is None for an all-null column.
    """

    fields: DataFrame
    inferred: dict[str, str | None]

    def misfit_columns(self, declared: Fields = CATALOG_FIELDS) -> list[str]:
        """Return the declared columns containing a value that cannot be cast to the declared type."""
        return [
            name
            for name, inferred_type in self.inferred.items()
            if declared.get(name, "string") != "string"
            and inferred_type
            not in (None, declared[name], *_NARROWER_TYPES.get(declared[name], ()))
        ]

    def rows(self, declared: Fields = CATALOG_FIELDS) -> DataFrame:
        """Cast string columns to their declared types, falling back to the inferred types."""
        string_columns = {
            name for name, data_type in self.fields.dtypes if data_type == "string"
        }
        target_types = {
            name: declared.get(name) or self.inferred.get(name) or "string"
            for name in string_columns
        }
        # Inference scanned every value, so only columns with a type mismatch need revalidation.
        types_to_validate = {
            name: target_types.pop(name)
            for name in string_columns & set(self.misfit_columns(declared))
        }
        return cast_fields(cast_columns(self.fields, target_types), types_to_validate)


def read_fields(spark: SparkSession, path: str) -> DataFrame:
    """Read the files under `path` as string columns, taking column names from the header."""
    header = _read_non_blank_lines(spark, path).first()
    if header is None:
        raise ValueError(f"there is no header in {path}")
    [names] = csv.reader([header.line_text])
    return parse_lines(read_lines(spark, path, names), names).selectExpr(
        *map(quote, names)
    )


def read_lines(spark: SparkSession, path: str, names: Iterable[str]) -> DataFrame:
    """Return ``file_path`` and ``line_text`` for each line, skipping headers and blank lines.

    The read fails if a file's header does not match `names` (case-insensitive).
    """

    # The text source has no line numbers, but a task reads each of its splits sequentially.
    @F.arrow_udf("boolean")
    def is_first_in_split(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        previous_key = None
        for batch in batches:
            split_keys = batch.to_numpy()
            yield pa.array(
                np.append(
                    split_keys[0] != previous_key, split_keys[1:] != split_keys[:-1]
                )
            )
            previous_key = split_keys[-1]

    is_first = is_first_in_split.asNondeterministic()(
        F.xxhash64("file_path", "split_start")
    )
    lines_df = _read_non_blank_lines(spark, path).withColumn(
        "is_header", is_first & (F.col("split_start") == 0)
    )
    expected_header = ",".join(names).replace('"', "").lower()
    header_mismatch = F.lower(F.replace("line_text", F.lit('"'))) != expected_header
    header_error = F.raise_error(
        F.concat(F.lit("a different header is in "), "file_path")
    )
    is_data = F.when(F.col("is_header") & header_mismatch, header_error).otherwise(
        ~F.col("is_header")
    )
    return lines_df.where(is_data).select("file_path", "line_text")


def _read_non_blank_lines(spark: SparkSession, path: str) -> DataFrame:
    lines_df = spark.read.text(path, recursiveFileLookup=True).selectExpr(
        "_metadata.file_path",
        "_metadata.file_block_start AS split_start",
        "value AS line_text",
    )
    return lines_df.where(~is_blank("line_text"))


def infer_types(fields: DataFrame) -> DataFrame:
    """Return ``column_no``, ``column_name`` and the inferred ``data_type`` for each column.

    The type is the first of int, bigint, double, date and string that fits every value, or null
    for an all-null column. Values are not sampled, so a single mismatch rules out a type.
    """
    values_df = melt_as_strings(fields, fields.columns).where("value IS NOT NULL")
    observed_types_df = values_df.selectExpr(
        "column_no", f"{narrowest_type('value')} AS type"
    )
    return _resolve_common_types(observed_types_df, fields.columns)


def _resolve_common_types(
    observed_types_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    common_type = """
        CASE
            WHEN bool_and(type = 'int') THEN 'int'
            WHEN bool_and(type IN ('int', 'bigint')) THEN 'bigint'
            WHEN bool_and(type IN ('int', 'bigint', 'double')) THEN 'double'
            WHEN bool_and(type = 'date') THEN 'date'
            ELSE 'string'
        END AS data_type"""
    return reindex_by_column(
        observed_types_df.groupBy("column_no").agg(F.expr(common_type)), columns
    )


def read_with_inferred_types(spark: SparkSession, path: str) -> CsvExport:
    """Read the files under `path` and scan them once to infer column types."""
    fields = _read_with_lowercase_names(spark, path)
    return CsvExport(fields, _collect_types_by_name(infer_types(fields)))


def store_with_inferred_types(
    spark: SparkSession, path: str, store: Callable[[DataFrame], DataFrame]
) -> CsvExport:
    """Like `read_with_inferred_types`, but also store the rows, parsing the files only once.

    `store` receives the catalog columns cast to their declared types, any other columns as
    strings, and ``_types``, which encodes each field's narrowest type as one digit. It may add
    or drop data columns but must keep ``_types``, and returns the DataFrame it stored. The
    stored data columns become the export's fields.
    """
    fields = _read_with_lowercase_names(spark, path)
    numeric_columns = [
        name
        for name in fields.columns
        if is_numeric(CATALOG_FIELDS.get(name, "string"))
    ]
    flagged_df = fields.selectExpr(
        "*", f"{all_plain_numbers(map(quote, numeric_columns))} AS _plain"
    )
    with_type_codes_df = flagged_df.selectExpr(
        "*", f"{_type_codes_expr(fields.columns, numeric_columns)} AS _types"
    )
    cast_exprs = {}
    for position, name in enumerate(fields.columns, start=1):
        if (declared := CATALOG_FIELDS.get(name, "string")) != "string":
            compatible_codes = ", ".join(
                map(_TYPE_CODES.get, [declared, *_NARROWER_TYPES.get(declared, ())])
            )
            is_castable = f"substr(_types, {position}, 1) IN ({compatible_codes})"
            if declared == "double":
                is_castable = f"_plain OR {is_castable}"
            cast_exprs[name] = (
                f"IF({is_castable}, CAST({quote(name)} AS {declared}), NULL)"
            )
    stored_df = store(replace_columns(with_type_codes_df, cast_exprs).drop("_plain"))
    type_name = f"get({_TYPE_NAMES}, int(substr(_types, column_no + 1, 1)) - 1)"
    observed_types_df = (
        stored_df.select("_types")
        .distinct()
        .selectExpr(
            "*", f"explode(sequence(0, {len(fields.columns) - 1})) AS column_no"
        )
        .selectExpr("column_no", f"{type_name} AS type")
    )
    return CsvExport(
        stored_df.drop("_types"),
        _collect_types_by_name(
            _resolve_common_types(observed_types_df.dropna(), fields.columns)
        ),
    )


def _type_codes_expr(columns: Sequence[str], numeric_columns: Sequence[str]) -> str:
    """Build a SQL expression that concatenates one type code per column.

    When ``_plain`` is true, `numeric_columns` are already validated and skip pattern matching.
    """

    def general_type_code(field: str) -> str:
        return f"string(IF({field} IS NULL, 0, array_position({_TYPE_NAMES}, {narrowest_type(field)})))"

    def numeric_type_code(field: str) -> str:
        type_code = (
            f"IF({is_integer(field)}, {_TYPE_CODES['int']}, {_TYPE_CODES['double']})"
        )
        return f"IF({field} IS NULL, '0', {type_code})"

    fast_path = (
        (numeric_type_code if name in numeric_columns else general_type_code)(
            quote(name)
        )
        for name in columns
    )
    slow_path = f"transform({array(map(quote, columns))}, value -> {general_type_code('value')})"
    return f"array_join(IF(_plain, {array(fast_path)}, {slow_path}), '')"


def _read_with_lowercase_names(spark: SparkSession, path: str) -> DataFrame:
    fields = read_fields(spark, path)
    return fields.toDF(*(name.lower() for name in fields.columns))


def _collect_types_by_name(types_df: DataFrame) -> dict[str, str | None]:
    return {name: data_type for _, name, data_type in sorted(types_df.collect())}


def cast_fields(fields: DataFrame, types: Fields) -> DataFrame:
    """Cast string columns to the given types. Invalid values become null."""
    return replace_columns(
        fields,
        {name: converted(quote(name), data_type) for name, data_type in types.items()},
    )


def read_validated(
    spark: SparkSession, path: str, declared: Fields = CATALOG_FIELDS
) -> DataFrame:
    """Read the files under `path` and validate every line against the declared schema.

    Every row has ``file_path`` and ``fault`` (see `classify_line_error`). Valid rows populate
    the typed columns; invalid rows keep the raw ``line_text`` instead.
    """
    validated_df = (
        parse_lines(read_lines(spark, path, declared), declared)
        .withColumn("fault", classify_line_error(declared))
        .withColumn("line_text", F.when(F.isnotnull("fault"), F.col("line_text")))
    )
    cast_exprs = {
        name: f"IF(fault IS NULL, CAST({quote(name)} AS {data_type}), NULL)"
        for name, data_type in declared.items()
    }
    return replace_columns(validated_df.drop(_CORRUPT_RECORD_COLUMN), cast_exprs)


def parse_lines(
    lines_df: DataFrame, names: Iterable[str] = CATALOG_FIELDS
) -> DataFrame:
    """Parse ``line_text`` as CSV and append its fields as string columns."""
    fields = F.from_csv("line_text", _string_schema(names), _LINE_OPTIONS)
    return lines_df.withColumn("_fields", fields).select(*lines_df.columns, "_fields.*")


def is_blank(column_name: str) -> Column:
    """Return whether the column's value is empty or contains only spaces."""
    return F.trim(column_name) == ""


def classify_line_error(declared: Fields = CATALOG_FIELDS) -> Column:
    """Return the error category of a parsed line, or null if it is valid.

    Categories are 'short' (too few fields), 'long' (too many fields) and 'misfit' (type mismatch).
    """
    delimiter_count = (
        f"""length(regexp_replace({_CORRUPT_RECORD_COLUMN}, '"[^"]*+"?|[^,"]++', ''))"""
    )
    is_castable = all_castable(
        {quote(name): data_type for name, data_type in declared.items()}
    )
    return F.expr(f"""
        CASE
            WHEN {delimiter_count} + 1 < {len(declared)} THEN 'short'
            WHEN {_CORRUPT_RECORD_COLUMN} IS NOT NULL THEN 'long'
            WHEN NOT {is_castable} THEN 'misfit'
        END""")


def _string_schema(names: Iterable[str]) -> str:
    return to_ddl(dict.fromkeys([*names, _CORRUPT_RECORD_COLUMN], "string"))
