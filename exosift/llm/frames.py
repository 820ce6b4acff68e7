"""DataFrame helpers shared by the operators."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from exosift.functions.sql import string_literal
from exosift.llm.text import WHITE_SPACE
from exosift.operators.ranking import add_duplicate_index
from exosift.storage import materialize

_MAX_LONG = 2**63 - 1
_ESTIMATED_COMPRESSION_RATIO = 2

# Keys with more rows than this are treated as skewed and salted.
_MAX_UNSALTED_ROWS = 64


def stage(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize an intermediate table to shared storage, so that it survives executor loss.

    Aggregates are staged before they are joined back to their input rows. Spark then knows their
    size and can split the join's skewed keys, which it cannot do directly on an aggregation.
    """
    return materialize(df, purpose, compression="zstd")


def stage_and_clean_shuffle(df: DataFrame, purpose: str) -> DataFrame:
    """Stage the result of a large shuffle and free the disk space used by its shuffle files.

    Spark deletes shuffle files when their plan is garbage collected, which may otherwise take
    half an hour.
    """
    staged = stage(df, purpose)
    # Spark's listeners keep a reference to the latest plan, so run a trivial query to replace it.
    staged.isEmpty()
    df.sparkSession._jvm.System.gc()
    return staged


def repartition_and_sort(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by `keys` and sort within partitions, as `batches.iter_groups` requires."""
    return df.repartition(*keys).sortWithinPartitions(*keys)


def hash_sample(df: DataFrame, key: str, rows: int) -> DataFrame:
    """Return a deterministic sample of at most `rows` rows with the lowest hashes of `key`.

    Rows are pre-filtered by a hash threshold. Otherwise each of a large number of tasks would
    send its own top rows to the final task.
    """
    fraction = min(2 * rows / max(df.count(), 1), 1)
    key_hash = F.xxhash64(key)
    return (
        df.where(key_hash <= (fraction - 0.5) * 2.0**64)
        .orderBy(key_hash, *df.columns)
        .limit(rows)
    )


def estimate_text_bytes(docs: DataFrame) -> int:
    """Estimate the total text size in bytes for sizing a shuffle. Results must not depend on it.

    Uses the size statistics of the sources, and scans the texts only if one is unavailable.
    """
    sources = docs._jdf.queryExecution().optimizedPlan().collectLeaves()
    source_bytes = sum(
        int(str(sources.apply(i).stats().sizeInBytes())) for i in range(sources.size())
    )
    if source_bytes < _MAX_LONG:
        return _ESTIMATED_COMPRESSION_RATIO * source_bytes
    return docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def sanitize_text() -> Column:
    """Return the ``text`` column with invalid UTF-8 bytes replaced by U+FFFD."""
    return F.make_valid_utf8(F.col("text").cast("string")).alias("text")


def has_words() -> Column:
    """Return whether ``text`` contains a non-whitespace character, or null if it is null."""
    return F.expr(f"trim(LEADING {string_literal(WHITE_SPACE)} FROM text) != ''")


def document_key() -> list[Column]:
    """Return ``doc_key`` and ``text_key``, the composite key that identifies and orders documents.

    Null ids sort last. Rows with the same id and text count as the same document.
    """
    return [
        F.coalesce(F.col("doc_id").cast("long"), F.lit(_MAX_LONG)).alias("doc_key"),
        F.xxhash64("text").alias("text_key"),
    ]


def pack_row() -> Column:
    """Pack all columns into the struct ``row`` to avoid name collisions with temporary columns."""
    return F.struct("*").alias("row")


def unpack_row(df: DataFrame, results: Mapping[str, Column]) -> DataFrame:
    """Select the fields of ``row``, then `results`. A result replaces a field of the same name."""
    overrides = {name.lower(): column.alias(name) for name, column in results.items()}
    fields = [
        overrides.pop(name.lower(), F.col("row")[name].alias(name))
        for name in df.schema["row"].dataType.names
    ]
    return df.select(*fields, *overrides.values())


def with_salt(rows: DataFrame, key_fields: Sequence[str]) -> DataFrame:
    """Add a ``salt`` column that distinguishes rows sharing a skewed value of `key_fields`.

    The fields belong to the ``row`` struct. The salt is derived from a row's content and duplicate
    index, so it is stable across task retries. Non-skewed keys get a null salt, which hashes skip.
    """
    keyed = rows.withColumn(
        "crowd", F.xxhash64(*(F.col("row")[name] for name in key_fields))
    )
    counts = keyed.groupBy("crowd").count()
    skewed_keys = stage(counts.where(F.col("count") > _MAX_UNSALTED_ROWS), "crowds")
    if skewed_keys.isEmpty():
        return rows.withColumn("salt", F.lit(None).cast("long"))
    salted = add_duplicate_index(keyed.join(skewed_keys, "crowd", "left_semi"), "salt")
    salted = salted.withColumn("salt", F.xxhash64(F.col("row").cast("string"), "salt"))
    unsalted = keyed.join(skewed_keys, "crowd", "left_anti")
    return unsalted.unionByName(salted, allowMissingColumns=True).drop("crowd")


def is_finite_vector() -> Column:
    """Return whether ``embedding`` is non-null and contains only finite values."""
    return F.coalesce(
        F.forall("embedding", lambda x: F.abs(x) < float("inf")), F.lit(False)
    )
