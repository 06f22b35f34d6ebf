"""Bloom filtering that separates, without a shuffle, rows whose key is definitely not in a set.

The key set is encoded as a blocked Bloom filter: each key sets a few bits of one 64-bit word. The
filter is small enough to broadcast regardless of key width. There are no false negatives. The false
positive rate is about 1%, and rises once the set needs more than ``MAX_WORDS`` words.
"""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    pmod,
    shiftrightunsigned,
    xxhash64,
    zeroifnull,
)

KEYS_PER_WORD = 4
BITS_PER_KEY = 3
MAX_WORDS = 1 << 20


def _bloom_word_and_mask(key: Sequence[Column], words: int) -> dict[str, Column]:
    """Return the Bloom filter word index and bit mask for a key."""
    key_hash = xxhash64(*key)
    positions = [
        shiftrightunsigned(key_hash, 58 - 6 * i).bitwiseAND(63)
        for i in range(BITS_PER_KEY)
    ]
    one = lit(1).cast("bigint")
    bits = [
        call_function("shiftleft", one, position.cast("int")) for position in positions
    ]
    return {
        "_word": pmod(key_hash, lit(words)),
        "_mask": reduce(lambda a, b: a.bitwiseOR(b), bits),
    }


def split_by_bloom_filter(
    rows: DataFrame,
    *key_sets: DataFrame,
    also: Column | None = None,
    lazy: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those that may match one of the key sets and those that definitely do not.

    The columns of each set define its key, and matching is null-safe. Rows with equal keys end up
    on the same side, except that rows satisfying ``also`` always pass. Unless ``lazy`` is set, each
    key set is counted to size its filter. Each returned DataFrame scans the input separately.
    """
    joined_df = rows
    conditions = [] if also is None else [coalesce(also, lit(False))]
    for index, keys_df in enumerate(key_sets):
        num_words = (
            MAX_WORDS if lazy else min(keys_df.count() // KEYS_PER_WORD + 1, MAX_WORDS)
        )
        key = [
            col(name).try_cast(rows.schema[name].dataType) for name in keys_df.columns
        ]
        bloom_columns = _bloom_word_and_mask(key, num_words)
        bits_column = f"_bits_{index}"
        bloom_df = (
            keys_df.withColumns(bloom_columns)
            .groupBy("_word")
            .agg(bit_or("_mask").alias(bits_column))
        )
        probe_df = joined_df.withColumn("_word", bloom_columns["_word"])
        joined_df = probe_df.join(broadcast(bloom_df), "_word", "left")
        conditions.append(
            bitwise_not(zeroifnull(bits_column)).bitwiseAND(bloom_columns["_mask"]) == 0
        )
    may_match = reduce(operator.or_, conditions)
    candidates_df = joined_df.filter(may_match)
    unmatched_df = joined_df.filter(~may_match)
    return candidates_df.select(*rows.columns), unmatched_df.select(*rows.columns)
