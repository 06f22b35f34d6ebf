"""FIFO allocation of returned units to their original purchases."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    struct,
    when,
)

from tillroll.functions.lines import has_valid_date
from tillroll.scaling.joins import sparse_join
from tillroll.scaling.running import (
    BLOCK_COLUMN,
    running_max,
    running_sum,
    with_range_blocks,
)
from tillroll.sources.scratch import materialize

# Block size for range-partitioning the cumulative count of units sold.
UNITS_PER_BLOCK = 65536


def unit_movements(staged: DataFrame) -> DataFrame:
    """Filter to lines where units of a product were sold, or returned on a credit note."""
    quantity = col("quantity")
    is_movement = when(col("is_correction"), quantity < 0).otherwise(quantity > 0)
    return staged.filter(isnotnull("stock_code") & is_movement)


def allocate_returns(staged: DataFrame) -> DataFrame:
    """Allocate returned units to the customer's earlier purchases of the product, in FIFO order.

    Instead of simulating a queue, units are numbered in sale order per customer and product. Each
    sale and each return covers a range of those numbers, and the allocation is the overlap of the
    ranges. Units returned with no outstanding purchase have a null ``original_invoice``.
    """
    key = ["customer_id", "stock_code"]
    events = materialize(_events_with_unit_ranges(staged, key))
    is_return = col("is_correction")
    unmatched_returns = events.filter(is_return).select(
        *key,
        col("invoice_no").alias("return_invoice"),
        lit(None).cast("string").alias("original_invoice"),
        (col("units") - (col("end") - col("start"))).alias("units"),
    )

    unit_range = struct("start", "end", "invoice_no")
    starts = (
        events.filter(col("end") > col("start"))
        .groupBy(*key, "start")
        .agg(
            F.max(when(~is_return, unit_range)).alias("new_sale"),
            F.max(when(is_return, unit_range)).alias("new_refund"),
        )
        .withColumn(BLOCK_COLUMN, floor(col("start") / UNITS_PER_BLOCK))
    )
    latest_ranges = running_max(
        starts, key, ["start"], sale=col("new_sale"), refund=col("new_refund")
    )
    overlaps = latest_ranges.select(
        *key,
        col("refund.invoice_no").alias("return_invoice"),
        col("sale.invoice_no").alias("original_invoice"),
        (least("sale.end", "refund.end") - col("start")).alias("units"),
    ).filter(isnotnull("return_invoice"))
    return (
        overlaps.unionByName(unmatched_returns)
        .filter(col("units") > 0)
        .groupBy(*key, "return_invoice", "original_invoice")
        .agg(F.sum("units").alias("units"))
    )


def _filter_allocatable(movements: DataFrame, key: list[str]) -> DataFrame:
    """Keep the returns, plus the sales made at or before the last return for their key."""
    cutoffs = (
        movements.filter("is_correction")
        .groupBy(*key)
        .agg(F.max("invoice_date").alias("reach"))
    )
    return sparse_join(movements, cutoffs, key, "inner").filter(
        col("invoice_date") <= col("reach")
    )


def _events_with_unit_ranges(staged: DataFrame, key: list[str]) -> DataFrame:
    """Compute the unit range (start, end] of each return and each allocatable sale."""
    is_return = col("is_correction")
    order_by = ["invoice_date", "is_correction", "invoice_no"]
    events = (
        _filter_allocatable(
            unit_movements(staged.filter(has_valid_date())).select(
                *key, *order_by, "quantity"
            ),
            key,
        )
        .groupBy(*key, *order_by)
        .agg(F.abs(F.sum("quantity")).alias("units"))
    )
    units = col("units")
    running_totals = running_sum(
        with_range_blocks(events, key, order_by),
        key,
        order_by,
        sold=when(is_return, 0).otherwise(units),
        returned=when(is_return, units).otherwise(0),
    )
    # The running maximum of returns minus sales is the number of permanently unmatched units.
    excess = col("returned") - col("sold")
    with_unmatched = running_max(
        running_totals,
        key,
        order_by,
        lost=greatest(excess, lit(0)),
        lost_before=greatest(excess - when(is_return, units).otherwise(-units), lit(0)),
    )
    start = when(is_return, col("returned") - col("lost_before")).otherwise(col("sold"))
    end = when(is_return, col("returned") - col("lost")).otherwise(col("sold"))
    return with_unmatched.select(
        *key,
        "invoice_no",
        "is_correction",
        "units",
        (start - units).alias("start"),
        end.alias("end"),
    )
