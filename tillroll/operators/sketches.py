"""Approximate aggregations using mergeable sketches of bounded size."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    pmod,
    spark_partition_id,
    struct,
    trunc,
    xxhash64,
)

from tillroll.functions.lines import is_purchase, sale_date, sale_month
from tillroll.functions.money import total_as_double, sum_line_amounts

# 2^14 registers: at most 16 kB per sketch, and a standard error of 0.8%.
HLL_PRECISION = 14
# The quantile sketch's relative rank error is 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
# Number of tasks that merge frequent-item sketches before the final single-task merge.
MERGE_FAN_IN = 256

KEY_COLUMNS = ("invoice_no", "stock_code", "description", "customer_id")


def daily_sketches(lines: DataFrame) -> DataFrame:
    """Compute daily line counts and HyperLogLog sketches of invoices and customers."""
    return (
        lines.groupBy(sale_date().alias("sale_date"), "invoice_no", "customer_id")
        .count()
        .groupBy("sale_date")
        .agg(
            F.sum("count").alias("line_count"),
            # Hash first, because the sketch would skip an empty invoice number.
            hll_sketch_agg(xxhash64("invoice_no"), HLL_PRECISION).alias("orders"),
            hll_sketch_agg("customer_id", HLL_PRECISION).alias("customers"),
        )
    )


def period_distincts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct orders and customers per day, week, month and year.

    ``sketches`` is the output of ``daily_sketches``.
    """
    period_starts = {"day": col("sale_date")}
    period_starts |= {
        grain: trunc("sale_date", grain) for grain in ("week", "month", "year")
    }
    periods = [
        struct(lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in period_starts.items()
    ]
    return (
        sketches.select("*", inline(array(*periods)))
        .groupBy("grain", "period_start")
        .agg(
            F.sum("line_count").alias("line_count"),
            hll_sketch_estimate(hll_union_agg("orders")).alias("approx_orders"),
            hll_sketch_estimate(hll_union_agg("customers")).alias("approx_customers"),
        )
    )


def invoice_quantiles(
    lines: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 95)
) -> DataFrame:
    """Compute approximate order value quantiles by country and month."""
    probabilities = [percentile / 100 for percentile in percentiles]
    quantiles = percentile_approx("value", probabilities, QUANTILE_ACCURACY)
    return (
        lines.filter(is_purchase())
        .groupBy("country", trunc("invoice_date", "month").alias("month"), "invoice_no")
        .agg(total_as_double(sum_line_amounts()).alias("value"))
        .groupBy("country", sale_month("month").alias("sale_month"))
        .agg(
            count("*").alias("orders_count"),
            *[
                quantiles[index].alias(f"p{percentile}")
                for index, percentile in enumerate(percentiles)
            ],
        )
    )


def heavy_hitters(
    df: DataFrame, columns: Sequence[str] = KEY_COLUMNS, min_support: float = 0.002
) -> DataFrame:
    """Find the most frequent values of each column in one scan, shuffling only sketches.

    ``min_support`` is a fraction of a column's non-null rows. Values at or above it are always
    reported, and values below half of it never are. Counts are accurate to within a quarter of
    ``min_support``.
    """
    # The sketch's error is at most 3.5 / map size of the row count, and its load factor is 0.75.
    max_items_tracked = lit(math.ceil(0.75 * 3.5 / (min_support / 4)))
    top_k = lit(math.ceil(2 / min_support) + 1)
    partial_sketches = df.groupBy(
        pmod(spark_partition_id(), MERGE_FAN_IN).alias("merger")
    ).agg(
        *[
            struct(
                call_function(
                    "approx_top_k_accumulate",
                    col(name).cast("string"),
                    max_items_tracked,
                ).alias("sketch"),
                count(name).alias("rows"),
            ).alias(name)
            for name in columns
        ]
    )
    merged_sketch = call_function(
        "approx_top_k_combine", col("summary.sketch"), max_items_tracked
    )
    return (
        partial_sketches.unpivot([], list(columns), "column_name", "summary")
        .groupBy("column_name")
        .agg(
            call_function("approx_top_k_estimate", merged_sketch, top_k).alias("top"),
            F.sum("summary.rows").alias("value_rows"),
        )
        .select(
            "column_name",
            inline("top").alias("key_value", "approx_count"),
            "value_rows",
        )
        .filter(isnotnull("key_value"))
        .filter(col("approx_count") >= 0.75 * min_support * col("value_rows"))
    )
