"""Joins between a large table with potentially skewed keys and a lookup table."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    isnotnull,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from tillroll.scaling.sieve import split_by_bloom_filter
from tillroll.scaling.sizes import materialize_and_check_broadcast
from tillroll.session import get_shuffle_parallelism
from tillroll.sources.scratch import materialize
from tillroll.sources.tables import create_small_dataframe

# Keys outside the top 10,000 each hold under 0.01% of the rows and are joined unsalted.
MAX_HOT_KEYS = 10_000
# Target size of a hot key's salt buckets, as a fraction of the average rows per task.
SALT_TASK_FRACTION = 0.25
# Fraction of rows sampled to detect hot keys. The join itself uses all rows.
SAMPLE_FRACTION = 0.02


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "left",
    only: Column | None = None,
    tally: DataFrame | None = None,
    within: DataFrame | None = None,
) -> DataFrame:
    """Use a broadcast join if the lookup is small enough, otherwise a salted shuffle join.

    ``how`` is 'left', 'inner', 'left_semi' or 'left_anti'. For a left join, ``only`` is an optional
    predicate selecting the rows that need the lookup; other rows bypass the shuffle. ``tally``
    provides precomputed key counts in a ``lines`` column, avoiding a scan for hot keys. If the
    lookup only selects values from a materialized DataFrame, pass that DataFrame as ``within``.
    Its measured size is an upper bound on the lookup's, so a small lookup need not be materialized.
    """
    can_broadcast = within is not None and materialize_and_check_broadcast(within)[1]
    if not can_broadcast:
        lookup_df, can_broadcast = materialize_and_check_broadcast(lookup_df)
    if can_broadcast:
        return df.join(broadcast(lookup_df), list(on), how)
    if only is None:
        return salted_join(df, lookup_df, on, how, tally)
    needs_lookup = coalesce(only, lit(False))
    joined_df = salted_join(df.filter(needs_lookup), lookup_df, on, how, tally)
    return joined_df.unionByName(df.filter(~needs_lookup), allowMissingColumns=True)


def sparse_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "left",
    within: DataFrame | None = None,
) -> DataFrame:
    """Run a selective lookup join; a Bloom filter keeps most unmatched rows out of any shuffle."""
    can_broadcast = within is not None and materialize_and_check_broadcast(within)[1]
    if not can_broadcast:
        lookup_df, can_broadcast = materialize_and_check_broadcast(lookup_df)
    if can_broadcast:
        return df.join(broadcast(lookup_df), list(on), how)
    candidates_df, pruned_df = split_by_bloom_filter(df, lookup_df.select(*on))
    joined_df = salted_join(candidates_df, lookup_df, on, how)
    if how in ("inner", "left_semi"):
        return joined_df
    return joined_df.unionByName(pruned_df, allowMissingColumns=True)


def split_by_match(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the inner join and the unmatched rows, shuffling at most the candidate matches."""
    lookup_df, can_broadcast = materialize_and_check_broadcast(lookup_df)
    flagged_lookup_df = lookup_df.withColumn("_matched", lit(True))
    is_matched = isnotnull("_matched")
    if can_broadcast:
        joined_df = df.join(broadcast(flagged_lookup_df), list(on), "left")
        unmatched_df = joined_df.filter(~is_matched).select(*df.columns)
    else:
        candidates_df, pruned_df = split_by_bloom_filter(df, lookup_df.select(*on))
        joined_df = materialize(
            salted_join(candidates_df, flagged_lookup_df, on, "left")
        )
        unmatched_df = (
            joined_df.filter(~is_matched).select(*df.columns).union(pruned_df)
        )
    return joined_df.filter(is_matched).drop("_matched"), unmatched_df


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str,
    tally: DataFrame | None = None,
) -> DataFrame:
    """Run a shuffle join that salts hot keys and replicates only their lookup rows.

    The salt is derived from the input partition id. Unlike a random salt, it is stable across
    task retries, and unlike a row hash, it also distributes exact duplicates.
    """
    if how not in ("left", "inner", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join cannot be salted")
    dtypes = dict(df.dtypes)
    key_hash = xxhash64(*[col(key).cast(dtypes[key]) for key in on])
    tally = sample_for_key_counts(df) if tally is None else tally
    hot_keys = _hot_keys(tally.select(key_hash.alias("_key"), "lines"))
    if not hot_keys:
        return df.join(lookup_df, list(on), how)

    hot_keys_df = broadcast(
        create_small_dataframe(df.sparkSession, hot_keys, "_key bigint, _salts bigint")
    )
    num_salts = coalesce("_salts", lit(1))

    def add_salt(side_df: DataFrame, salt: Column) -> DataFrame:
        with_salt_counts_df = side_df.withColumn("_key", key_hash).join(
            hot_keys_df, "_key", "left"
        )
        return with_salt_counts_df.select(*side_df.columns, salt.alias("_salt"))

    salted_df = add_salt(df, pmod(spark_partition_id(), num_salts))
    replicated_lookup_df = add_salt(lookup_df, explode(sequence(lit(0), num_salts - 1)))
    return salted_df.join(replicated_lookup_df, [*on, "_salt"], how).drop("_salt")


def sample_for_key_counts(df: DataFrame) -> DataFrame:
    """Sample rows for use as ``tally``. Reuse it in chained joins to avoid recomputing them."""
    return df.sample(SAMPLE_FRACTION, seed=0).withColumn("lines", lit(1))


def _hot_keys(tally: DataFrame) -> list[tuple[int, int]]:
    """Return (key hash, salt count) for each key exceeding the average row count per task."""
    totals_df = tally.rollup("_key").agg(F.sum("lines").alias("lines"))
    key_counts = dict(
        map(tuple, totals_df.orderBy(desc("lines")).take(MAX_HOT_KEYS + 1))
    )
    rows_per_task = max(
        key_counts.pop(None, 0) / get_shuffle_parallelism(tally.sparkSession), 1
    )
    return [
        (key, math.ceil(row_count / (rows_per_task * SALT_TASK_FRACTION)))
        for key, row_count in key_counts.items()
        if row_count > rows_per_task
    ]
