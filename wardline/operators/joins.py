"""Many-to-one joins that handle data skew by salting hot keys."""

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    grouping,
    isnull,
    lit,
    pmod,
    sequence,
    when,
)

from wardline.functions.text import translate
from wardline.session import shuffle_partitions

# Hot keys are detected from a sample. They only affect partitioning, never the join result.
SAMPLE_FRACTION = 0.01
MIN_HOT_KEY_ROWS = 2_000
MAX_HOT_KEYS = 1_000

# Maps each hot key to its share of all rows.
HotKeys = Mapping[object, float]


def find_hot_keys(df: DataFrame, key: str) -> HotKeys:
    """Estimate row shares for the top `key` values with thousands of rows; may include None."""
    sample = df.select(key).sample(SAMPLE_FRACTION, seed=0)
    counts = sample.rollup(key).agg(
        count("*").alias("_n"), grouping(key).alias("_is_total")
    )
    hot_key_counts = counts.where(col("_n") >= MIN_HOT_KEY_ROWS * SAMPLE_FRACTION)
    top_counts = (
        hot_key_counts.orderBy(desc("_is_total"), desc("_n"))
        .limit(1 + MAX_HOT_KEYS)
        .collect()
    )
    return {value: n / top_counts[0]._n for value, n, _ in top_counts[1:]}


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    hot_keys: HotKeys,
    how: str = "inner",
    salt_by: str = "encounter_id",
) -> DataFrame:
    """Join to a lookup table with one row per key; `how` is inner, left, left_semi or left_anti.

    Each hot key is salted by the `salt_by` column into buckets about a quarter the size of an
    average partition, and its lookup row is replicated per bucket. The result matches a plain join
    regardless of `hot_keys`. Adaptive query execution (AQE) can't handle this skew itself, because
    it doesn't split a join when one side ends in an aggregate.
    """
    if not hot_keys:
        return df.join(lookup, key, how)
    n_buckets = 4 * shuffle_partitions(df.sparkSession)
    n_salts_by_key = {
        value: math.ceil(share * n_buckets) for value, share in hot_keys.items()
    }
    n_salts_by_key.pop(None, None)
    n_salts = coalesce(translate(key, n_salts_by_key), lit(1))
    # Use a hash rather than a random number so that the salt is deterministic across task retries.
    salt = pmod(F.hash(salt_by), when(isnull(key), n_buckets).otherwise(n_salts))
    salted = df.withColumn("_salt", salt)
    replicated_lookup = lookup.withColumn(
        "_salt", explode(sequence(lit(0), n_salts - 1))
    )
    return salted.join(replicated_lookup, [key, "_salt"], how).drop("_salt")
