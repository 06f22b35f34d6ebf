"""Exact quantiles for groups of any size."""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    expr,
    floor,
    log1p,
    signum,
    when,
)

# Buckets per factor of e: values in the same bucket differ by at most about 0.4%.
BUCKETS_PER_LOG_UNIT = 256


def _log_bucket(value: Column) -> Column:
    """Map a value to an order-preserving log bucket. All doubles fit in under 400,000 buckets."""
    return floor(signum(value) * log1p(F.abs(value)) * BUCKETS_PER_LOG_UNIT)


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, Fraction],
) -> DataFrame:
    """Return each key's non-null count n and, for each quantile q, the value at rank ceil(q * n).

    Spark's exact percentile holds all of a group's values in one task. This uses a histogram to
    locate the bucket containing each rank, then sorts only the distinct values in that bucket.
    """
    value_counts_df = (
        df.dropna(subset=[*keys, value_col])
        .groupBy(*keys, value_col)
        .count()
        .withColumn("band", _log_bucket(col(value_col)))
    )
    group_window = Window.partitionBy(*keys)
    ranks = {
        name: expr(f"(n * {q.numerator} + {q.denominator - 1}) div {q.denominator}")
        for name, q in quantiles.items()
    }
    rank_offset = col("below")
    bucket_size = col("size")
    rank_in_bucket_flags = array(
        *[
            rank.between(rank_offset + 1, rank_offset + bucket_size)
            for rank in ranks.values()
        ]
    )
    buckets_df = (
        value_counts_df.groupBy(*keys, "band")
        .agg(F.sum("count").alias("size"))
        .withColumns(
            {
                "n": F.sum(bucket_size).over(group_window),
                "below": F.sum(bucket_size).over(group_window.orderBy("band"))
                - bucket_size,
            }
        )
        .filter(array_contains(rank_in_bucket_flags, True))
    )
    bucket_window = Window.partitionBy(*keys, "band").orderBy(value_col)
    return (
        value_counts_df.join(buckets_df, [*keys, "band"])
        .withColumn("reached", rank_offset + F.sum("count").over(bucket_window))
        .groupBy(*keys, "n")
        .agg(
            *[
                F.min(when(col("reached") >= rank, col(value_col))).alias(name)
                for name, rank in ranks.items()
            ]
        )
    )
