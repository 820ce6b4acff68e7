"""CSV exports archived as a table of lines: ``file_name``, ``line_no`` and ``line_text``.

Jobs read exports as files, so an archived export is restored to files first. A large file is
split into part files that each start with the header, so no single task has to write all of it.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from exosift.schema import CATALOG_FIELDS
from exosift.sources.csv_export import is_blank
from exosift.storage import Location, temporary_folder

LINES_PER_PART = 5_000

# Lookup table from hash to file name, stored in a restored export. Readers of the export skip it.
_FILE_NAMES_PATH = "_archive/file_names"

# Write each line verbatim. Lines never contain line breaks, so using line breaks as the
# separator, quote and comment characters prevents any quoting or escaping.
_VERBATIM_CSV_OPTIONS = {
    "header": "true",
    "sep": "\r",
    "comment": "\n",
    "quote": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def filter_data_lines(lines: DataFrame) -> DataFrame:
    """Filter out header and blank lines."""
    return lines.where((F.col("line_no") > 0) & ~is_blank("line_text"))


def restore_files(
    lines: DataFrame,
    output_dir: str,
    *,
    by_file: bool = False,
    lines_per_part: int = LINES_PER_PART,
) -> None:
    """Write archived lines to a new directory as CSV files with headers.

    By default, lines from different files are mixed to avoid a shuffle. With `by_file`, the output
    is partitioned by source file and `with_file_names` recovers the original file names.
    All files must have the same header.
    """
    is_header = F.col("line_no") == 0
    header_row = lines.where(is_header).select("line_text").first()
    header = header_row.line_text if header_row else ",".join(CATALOG_FIELDS).upper()
    header_error = F.raise_error(
        F.concat(F.lit("a different header is in "), "file_name")
    )
    data_lines = lines.where(
        F.when(is_header & (F.col("line_text") != header), header_error).otherwise(
            ~is_header & ~is_blank("line_text")
        )
    )
    line_text = F.col("line_text").alias(header)
    if not by_file:
        data_lines.select(line_text).write.options(**_VERBATIM_CSV_OPTIONS).csv(
            output_dir
        )
        return
    # A file name may be too long or invalid as a directory name, so partition by its hash.
    source_hash = F.sha2("file_name", 256).alias("source")
    partitioned_df = data_lines.repartition(
        "file_name", F.expr(f"line_no DIV {lines_per_part}")
    )
    writer = partitioned_df.select(line_text, source_hash).write.partitionBy("source")
    writer.options(**_VERBATIM_CSV_OPTIONS, maxRecordsPerFile=lines_per_part).csv(
        output_dir
    )
    file_names_df = lines.where(is_header).select(source_hash, "file_name").distinct()
    file_names_df.write.parquet(f"{output_dir}/{_FILE_NAMES_PATH}")


@contextmanager
def restored(lines: DataFrame, *, by_file: bool = False) -> Iterator[str]:
    """Yield a temporary directory containing the restored export, and delete it on exit."""
    with temporary_folder(lines.sparkSession, "export") as temp_dir:
        restore_files(lines, f"{temp_dir}/files", by_file=by_file)
        yield f"{temp_dir}/files"


def with_file_names(lines: DataFrame, csv_path: str) -> DataFrame:
    """Replace the ``file_path`` URL with ``file_name``, using the source name for restored parts."""
    spark = lines.sparkSession
    lookup_location = Location(spark, csv_path) / _FILE_NAMES_PATH
    if lookup_location.exists():
        source_hash = F.regexp_extract("file_path", r"/source=(\w+)/[^/]*\z", 1)
        file_names_df = spark.read.parquet(lookup_location.path)
        return (
            lines.withColumn("source", source_hash)
            .join(file_names_df, "source")
            .drop("source", "file_path")
        )
    encoded_name = F.replace(
        F.substring_index("file_path", "/", -1), F.lit("+"), F.lit("%2B")
    )
    return lines.withColumn("file_name", F.url_decode(encoded_name)).drop("file_path")
