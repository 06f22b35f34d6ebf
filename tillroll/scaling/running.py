"""Running aggregates that scale to groups of any size.

A plain window sends a whole group to one task. Here the input has a ``block`` column that splits
each group into contiguous ranges of its sort order. Each block is its own window partition, and the
aggregate of the preceding blocks comes from a second window over one summary row per block.

The keys must not be null, and the sort order must have no ties within a group.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, spark_partition_id

from tillroll.sources.scratch import materialize

BLOCK_COLUMN = "block"

SortOrder = Sequence[Column | str]


def with_range_blocks(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder
) -> DataFrame:
    """Assign evenly sized blocks by range partitioning, for data with no natural block such as a day.

    Range boundaries are resampled on every evaluation, so the result is materialized to pin them.
    """
    partitioned_df = df.repartitionByRange(*keys, *order_by)
    return materialize(partitioned_df.withColumn(BLOCK_COLUMN, spark_partition_id()))


def running_sum(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, **values: Column
) -> DataFrame:
    """Add a running sum, including the current row, for each named value. Values must not be null."""
    return _running_aggregate(
        df,
        keys,
        order_by,
        values,
        F.sum,
        lambda block_sum, offset: block_sum + coalesce(offset, lit(0)),
    )


def running_max(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, **values: Column
) -> DataFrame:
    """Add a running maximum, including the current row, for each named value. Nulls are ignored."""
    return _running_aggregate(df, keys, order_by, values, F.max, greatest)


def _running_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    values: Mapping[str, Column],
    aggregate: Callable[[Column | str], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    block_keys = [*keys, BLOCK_COLUMN]
    start = Window.unboundedPreceding
    preceding_blocks_window = (
        Window.partitionBy(*keys).orderBy(BLOCK_COLUMN).rowsBetween(start, -1)
    )
    block_window = (
        Window.partitionBy(*block_keys).orderBy(*order_by).rowsBetween(start, 0)
    )

    block_aggregates_df = df.groupBy(*block_keys).agg(
        *[aggregate(value).alias(name) for name, value in values.items()]
    )
    prefix_aggregates_df = block_aggregates_df.select(
        *block_keys,
        *[
            aggregate(name).over(preceding_blocks_window).alias(f"_{name}")
            for name in values
        ],
    ).dropna(how="all", subset=[f"_{name}" for name in values])
    return df.join(prefix_aggregates_df, block_keys, "left").select(
        *df.columns,
        *[
            combine(aggregate(value).over(block_window), col(f"_{name}")).alias(name)
            for name, value in values.items()
        ],
    )
