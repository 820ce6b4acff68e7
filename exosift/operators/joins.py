"""Left joins to lookup tables that use salting to handle skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maximum estimated size of a lookup table that is broadcast.
BROADCAST_BYTES = 64 * 1024 * 1024

ROWS_PER_SALT = 200_000

# Hot keys are broadcast, at 16 bytes each. A key beyond this limit is joined unsalted, and
# accounts for at most 1 / _MAX_HOT_KEYS of the rows.
_MAX_HOT_KEYS = 100_000


def salted_join(
    facts_df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    row_key: str,
    rows_per_salt: int = ROWS_PER_SALT,
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Left-join a lookup table of any size, spreading each hot key over several tasks.

    A key with more than `rows_per_salt` fact rows is split into salt buckets of about that size
    by hashing `row_key`, and its lookup row is replicated per bucket. Other keys join as usual.
    If ``row_count`` per key is known, pass it as `key_counts` to avoid an extra fact table scan.
    """
    key_hash = F.xxhash64(*on)
    if key_counts is None:
        counts_df = facts_df.withColumn("row_count", F.lit(1))
    else:
        counts_df = key_counts.where(F.col("row_count") > rows_per_salt)
    hot_keys_df = F.broadcast(
        counts_df.groupBy(key_hash.alias("_digest"))
        .agg(F.ceil(F.sum("row_count") / rows_per_salt).alias("_pieces"))
        .where("_pieces > 1")
        .orderBy(F.desc("_pieces"), "_digest")
        .limit(_MAX_HOT_KEYS)
    )
    num_salts = F.coalesce("_pieces", F.lit(1))

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined_df = df.withColumn("_digest", key_hash).join(
            hot_keys_df, "_digest", "left"
        )
        return joined_df.withColumn("_salt", salt).drop("_digest", "_pieces")

    salted_facts_df = with_salt(facts_df, F.pmod(F.xxhash64(row_key), num_salts))
    replicated_lookup_df = with_salt(
        lookup_df, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_facts_df.join(replicated_lookup_df, [*on, "_salt"], "left").drop(
        "_salt"
    )
