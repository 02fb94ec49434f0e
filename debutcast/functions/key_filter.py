"""Pre-filter rows at scan time so a join against a large key set does not shuffle rows that cannot match.

The keys are broadcast as a Bloom filter. It has no false negatives but some false positives,
so an exact join must follow. Building the filter reads the keys again, so they should be materialized.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

# Maximum filter size in 64-bit words: 8 MB including word indices. It rejects about 97% of
# non-matching rows at four million keys, and degrades gradually beyond that.
FILTER_WORDS = 1 << 19
BITS_PER_KEY = 4


def bloom_semi_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return all rows with a null-safe match on the columns of ``keys_df``, plus some false positives."""
    return _probe_bloom_filter(df, keys_df, "left_semi")


def bloom_anti_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return exactly the rows that ``bloom_semi_join`` filters out."""
    return _probe_bloom_filter(df, keys_df, "left_anti")


def _probe_bloom_filter(df: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    key_hash = xxhash64(
        *(col(name).try_cast(df.schema[name].dataType) for name in keys_df.columns)
    )
    word_index = pmod(shiftright(key_hash, 6 * BITS_PER_KEY), FILTER_WORDS)
    mask = lit(0).cast("bigint")
    for i in range(BITS_PER_KEY):
        bit = shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        mask = mask.bitwiseOR(call_function("shiftleft", lit(1).cast("bigint"), bit))
    filter_df = keys_df.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    might_contain = (word_index == col("_word")) & (
        mask.bitwiseAND(bitwise_not("_bits")) == 0
    )
    return df.join(broadcast(filter_df), might_contain, how)
