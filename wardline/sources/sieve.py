"""Bloom filter for dropping most rows with unmatched join keys before the shuffle."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_or,
    call_function,
    col,
    get,
    lit,
    pmod,
    shiftright,
    xxhash64,
)
from pyspark.sql.types import IntegralType

# Each key sets a few bits in a single 64-bit word. The whole bitset is capped at 16 MB.
KEYS_PER_WORD = 6
HASHES_PER_KEY = 3
MAX_WORDS = 2**21


def bloom_filter_condition(rows: DataFrame, key: str) -> Column:
    """Build a Bloom filter predicate that matches every `key` value in `rows`.

    The predicate is never null and works on any table whose key has the same type or is an integer
    of another width. The false positive rate is a few percent and rises beyond about 10M keys.
    """
    (n_keys,) = rows.agg(approx_count_distinct(key)).first()
    n_words = min(1 + n_keys // KEYS_PER_WORD, MAX_WORDS)
    is_integral = isinstance(rows.select(key).schema[0].dataType, IntegralType)
    key_col = col(key).cast("long") if is_integral else col(key)
    word_index = pmod(F.hash(key_col), lit(n_words))
    bit_hash = xxhash64(key_col)
    mask = lit(0).cast("long")
    for hash_index in range(HASHES_PER_KEY):
        bit = shiftright(bit_hash, 6 * hash_index).bitwiseAND(63).cast("int")
        mask = mask.bitwiseOR(call_function("shiftleft", lit(1).cast("long"), bit))

    nonzero = (
        rows.groupBy(word_index.alias("word_no"))
        .agg(bit_or(mask).alias("word"))
        .toArrow()
    )
    bitset = np.zeros(n_words, np.int64)
    bitset[nonzero["word_no"].to_numpy()] = nonzero["word"].to_numpy()
    bitset_table = pa.table({"words": pa.ListArray.from_arrays([0, n_words], bitset)})
    word = get(rows.sparkSession.createDataFrame(bitset_table).scalar(), word_index)
    return word.bitwiseAND(mask) == mask
