"""Deterministic random splits that do not depend on partitioning or row order.

Each row is assigned by a hash of the seed and the row's key. Unlike ``randomSplit``, this needs
no sort, and a task retried after an executor failure makes the same assignments.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from exosift.functions.sql import quote
from exosift.operators.ranking import Store, add_duplicate_index

SEED = 42
TEST_FRACTION = 0.2
NUM_FOLDS = 3

IS_TRAINING = "split = 'train'"
IS_TEST = "split = 'test'"

_HASH_RESOLUTION = 2**40


def _hash_to_uniform(key: str, seed: int, salt: str) -> Column:
    """Hash `key` to a uniform value in [0, 1). Different salts give independent values."""
    return (
        F.pmod(F.xxhash64(F.lit(f"{salt}:{seed}"), key), F.lit(_HASH_RESOLUTION))
        / _HASH_RESOLUTION
    )


def with_split(
    df: DataFrame, key: str, test_share: float = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add ``split``, which is 'test' with probability `test_share` and 'train' otherwise."""
    is_test = _hash_to_uniform(key, seed, "split") < test_share
    return df.withColumn("split", F.when(is_test, "test").otherwise("train"))


def with_folds(
    df: DataFrame, key: str, num_folds: int = NUM_FOLDS, seed: int = SEED
) -> DataFrame:
    """Add a zero-based ``fold_no`` to the training rows of a split DataFrame; test rows get null."""
    fold = (_hash_to_uniform(key, seed, "fold") * num_folds).cast("int")
    return df.withColumn("fold_no", F.when(F.expr(IS_TRAINING), fold))


def with_content_key(df: DataFrame, key: str, store: Store | None = None) -> DataFrame:
    """Add a surrogate key hashed from each row's values, for splitting rows with no identifier.

    Duplicate rows get distinct keys, so a heavily duplicated row cannot skew a split. If `store`
    is given, it persists the keyed rows, and `df` is computed only once.
    """

    def add_hash_key(indexed_df: DataFrame) -> DataFrame:
        return indexed_df.withColumn(key, F.xxhash64(*map(quote, df.columns), "_copy"))

    if store is None:
        return add_hash_key(add_duplicate_index(df, "_copy")).drop("_copy")
    return add_duplicate_index(
        df, "_copy", store=lambda indexed_df: store(add_hash_key(indexed_df))
    ).drop("_copy")


def count_classes(df: DataFrame, label: str) -> DataFrame:
    """Return ``total_rows``, ``train_rows`` and ``test_rows`` per class of a split DataFrame."""
    return df.groupBy(label).agg(
        F.count("*").alias("total_rows"),
        F.count_if(F.expr(IS_TRAINING)).alias("train_rows"),
        F.count_if(F.expr(IS_TEST)).alias("test_rows"),
    )
