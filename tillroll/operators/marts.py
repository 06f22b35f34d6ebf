"""The staging view and the product, customer, invoice and calendar marts.

Unlike the staging view, the marts include every line: duplicates, corrections, special codes and
sentinel values.
"""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_set,
    count_distinct,
    explode,
    isnotnull,
    lit,
    when,
    xxhash64,
    zeroifnull,
)

from tillroll.functions.lines import is_known, sale_date, sale_month
from tillroll.functions.money import (
    sum_totals,
    total_as_double,
    sum_line_amounts,
    cast_money_to_double,
)
from tillroll.schemas import HEADER_COLUMNS, LINE_COLUMNS, PLACEHOLDER_VALUES
from tillroll.sources.scratch import materialize

STAGED_COLUMNS = (
    *LINE_COLUMNS,
    "is_correction",
    "sales_date",
    "sales_time",
    "sales_amount",
    "sales_month",
    "sales_day_of_week",
)
STAGED_CONDITION = (
    f"customer_id != {PLACEHOLDER_VALUES['customer_id']} AND NOT is_special_code"
)


def staged_invoices(cleaned: DataFrame) -> DataFrame:
    """Return the cleaned lines of known customers, excluding shipping and discounts."""
    return cleaned.filter(STAGED_CONDITION).select(*STAGED_COLUMNS)


def product_revenue(lines: DataFrame) -> DataFrame:
    """Sum net ``revenue`` per stock code as a wide total; null stock codes get their own row."""
    return lines.groupBy("stock_code").agg(sum_line_amounts().alias("revenue"))


def product_sales(lines: DataFrame) -> DataFrame:
    """Return net revenue per stock code as a double, for reporting."""
    return product_revenue(lines).select(
        "stock_code", total_as_double("revenue").alias("total_product_sales")
    )


def _product_tag(seed: int) -> Column:
    return xxhash64(lit(seed), "stock_code", "description")


def _unique_product_id(products: DataFrame) -> Column:
    """Return a hash of stock code and description, trying seeds until no products collide."""
    hashes = map(_product_tag, count())
    return next(
        key
        for key in hashes
        if products.groupBy(key).count().filter("count > 1").isEmpty()
    )


def products_mart(lines: DataFrame) -> DataFrame:
    """Aggregate orders, units and revenue per stock code and description.

    A distinct count of invoices would shuffle nearly every line with its string columns. Instead,
    only each invoice's set of product hashes is shuffled.
    """
    product_key = ["stock_code", "description"]
    product_lines = lines.dropna(subset=product_key)
    metrics = F.sum("quantity").alias("total_quantity_sold"), sum_line_amounts().alias(
        "total_revenue"
    )
    totals = materialize(
        cast_money_to_double(product_lines.groupBy(*product_key).agg(*metrics))
    )
    product_id = _unique_product_id(totals)
    # The sentinel invoice number is a hot key spanning the whole history, so salt it by product.
    salt = when(~is_known("invoice_no"), product_id)
    order_counts = (
        product_lines.filter(isnotnull("invoice_no"))
        .groupBy("invoice_no", salt)
        .agg(collect_set(product_id).alias("tags"))
        .select(explode("tags").alias("tag"))
        .groupBy("tag")
        .count()
    )
    return (
        totals.withColumn("tag", product_id)
        .join(order_counts, "tag", "left")
        .withColumn("total_orders", zeroifnull("count"))
        .select(*product_key, "total_orders", "total_quantity_sold", "total_revenue")
    )


def order_totals(lines: DataFrame) -> DataFrame:
    """Count lines with a stock code and sum units and amount (a wide total) per invoice header.

    The customer, invoice and calendar marts all derive from this much smaller aggregate. Their two
    distinct counts make Spark triple its input, which would be expensive at line level.
    """
    return lines.groupBy(*HEADER_COLUMNS).agg(
        F.count("stock_code").alias("coded_lines"),
        F.sum("quantity").alias("units"),
        sum_line_amounts().alias("amount"),
    )


def customer_totals(orders: DataFrame) -> DataFrame:
    """Roll up ``order_totals`` to lifetime orders, units, exact spend and first and last date."""
    return (
        orders.dropna(subset=["customer_id"])
        .groupBy("customer_id")
        .agg(
            count_distinct("invoice_no").alias("total_orders"),
            F.sum("units").alias("total_items_purchased"),
            sum_totals("amount").alias("total_spent"),
            F.min("invoice_date").alias("first_purchase_date"),
            F.max("invoice_date").alias("last_purchase_date"),
        )
    )


def customers_mart(orders: DataFrame, segments: DataFrame) -> DataFrame:
    """Join customer totals to RFM segments and metrics. Both sides have one row per customer."""
    metrics = segments.select(
        "customer_id", "rfm_segment", "recency", "frequency", "monetary"
    )
    return cast_money_to_double(
        customer_totals(orders).join(metrics, "customer_id", "left")
    )


def invoices_mart(orders: DataFrame) -> DataFrame:
    """Format ``order_totals`` for reporting.

    ``unique_items`` counts lines with a stock code, not distinct codes.
    """
    renames = {
        "coded_lines": "unique_items",
        "units": "total_items",
        "amount": "invoice_total",
    }
    return cast_money_to_double(orders.withColumnsRenamed(renames))


def period_sales(orders: DataFrame, *by: Column | str, revenue: str) -> DataFrame:
    """Roll up ``order_totals`` to distinct orders and customers, units and revenue."""
    return orders.groupBy(*by).agg(
        count_distinct("invoice_no").alias("orders_count"),
        count_distinct("customer_id").alias("unique_customers"),
        F.sum("units").alias("items_sold"),
        total_as_double(sum_totals("amount")).alias(revenue),
    )


def daily_sales(orders: DataFrame) -> DataFrame:
    """Roll up ``order_totals`` to daily orders, customers, units and revenue, sorted by date."""
    daily_totals = period_sales(
        orders, sale_date().alias("sale_date"), revenue="daily_revenue"
    )
    return daily_totals.orderBy("sale_date")


def monthly_sales(orders: DataFrame) -> DataFrame:
    """Roll up ``order_totals`` to monthly orders, customers, units and revenue, sorted by month."""
    dated_orders = orders.dropna(subset=["invoice_date"])
    month = sale_month().alias("sale_month")
    return period_sales(dated_orders, month, revenue="monthly_revenue").orderBy(
        "sale_month"
    )
