"""Sales net of returns, with each returned unit attributed to its original order."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, isnotnull, lit, trunc, when, zeroifnull

from tillroll.functions.lines import has_valid_date, sale_month
from tillroll.functions.money import (
    sum_line_amounts,
    cast_money_to_double,
    ratio,
    sum_or_zero,
)
from tillroll.operators.allocation import allocate_returns, unit_movements
from tillroll.scaling.sieve import split_by_bloom_filter
from tillroll.sources.scratch import materialize

_ORDER_ITEM_KEY = ["invoice_no", "customer_id", "stock_code"]


def _sold_items(staged: DataFrame) -> DataFrame:
    return (
        unit_movements(staged)
        .filter(~col("is_correction"))
        .groupBy(*_ORDER_ITEM_KEY)
        .agg(
            F.min("sales_date").alias("sale_date"),
            F.sum("quantity").alias("units_sold"),
            sum_line_amounts().alias("gross_revenue"),
        )
    )


def _allocated_returns(staged: DataFrame) -> DataFrame:
    """Select the returned units matched to a sale, keyed by that sale's ``invoice_no``."""
    allocation = allocate_returns(staged).filter(isnotnull("original_invoice"))
    return allocation.withColumnRenamed("original_invoice", "invoice_no")


def net_sales(staged: DataFrame) -> DataFrame:
    """Compute units and revenue net of all later returns, per order and product.

    Returned units, including partial returns, are valued at their sale price. Both sides of the
    join have one row per order and product, so there are no hot keys. Sales with the sentinel date
    count in full, since no return can be shown to have occurred after them.
    """
    returned = (
        _allocated_returns(staged)
        .groupBy(*_ORDER_ITEM_KEY)
        .agg(F.sum("units").alias("units_returned"))
    )
    net_share = ratio(col("units_sold") - col("units_returned"), col("units_sold"))
    return (
        cast_money_to_double(_sold_items(staged))
        .join(returned, _ORDER_ITEM_KEY, "left")
        .withColumn("units_returned", zeroifnull("units_returned"))
        .withColumn("net_revenue", col("gross_revenue") * net_share)
    )


def _multi_month_orders(sales: DataFrame) -> DataFrame:
    """Return the orders whose lines span more than one month."""
    month = trunc("sales_date", "month")
    spans_months = (F.min(month) != F.max(month)).alias("spans")
    orders = sales.groupBy("invoice_no", "customer_id").agg(spans_months)
    return materialize(orders.filter("spans").drop("spans"))


def returns_by_sale_month(
    staged: DataFrame, horizons: Sequence[int] = (7, 30, 90)
) -> DataFrame:
    """Count each month's units sold, and those returned within each horizon (in days) and overall.

    Grouping returns by booking month mixes sales from different months. Sale-month cohorts show how
    much a month's returns may still grow. Lines with the sentinel date are excluded.

    An order's units of a product are attributed to the month of their first line. Only returned
    items and multi-month orders are shuffled to find it; other lines are pre-aggregated map-side.
    """
    staged = staged.filter(has_valid_date())
    return_dates = (
        unit_movements(staged)
        .filter("is_correction")
        .groupBy(col("invoice_no").alias("return_invoice"), "customer_id", "stock_code")
        .agg(F.max("sales_date").alias("return_date"))
    )
    returns = materialize(
        _allocated_returns(staged).join(
            return_dates, ["return_invoice", "customer_id", "stock_code"]
        )
    )
    sales = unit_movements(staged).filter(~col("is_correction"))
    candidates, passthrough = split_by_bloom_filter(
        sales, returns.select(*_ORDER_ITEM_KEY), _multi_month_orders(sales)
    )
    sold_items = _sold_items(candidates).select(
        *_ORDER_ITEM_KEY, "sale_date", "units_sold"
    )
    units = col("units")
    days_to_return = datediff("return_date", "sale_date")
    return_metrics = {
        f"returned_in_{n}_days": when(days_to_return <= n, units) for n in horizons
    }
    return_metrics["units_returned"] = units
    never_returned = passthrough.select(
        col("sales_date").alias("sale_date"),
        col("quantity").alias("units_sold"),
        *[lit(0).alias(name) for name in return_metrics],
    )
    return (
        sold_items.join(returns, _ORDER_ITEM_KEY, "left")
        .groupBy(*sold_items.columns)
        .agg(
            *[sum_or_zero(value).alias(name) for name, value in return_metrics.items()]
        )
        .drop(*_ORDER_ITEM_KEY)
        .unionByName(never_returned)
        .groupBy(sale_month("sale_date").alias("sale_month"))
        .agg(*[F.sum(name).alias(name) for name in ("units_sold", *return_metrics)])
        .withColumn("return_rate", ratio(col("units_returned"), col("units_sold")))
    )
