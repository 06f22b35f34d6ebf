"""Product analysis: ABC classes, prices, return rates, sales gaps and stock code families."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    first,
    lead,
    lit,
    log,
    regr_intercept,
    regr_r2,
    regr_slope,
    row_number,
    struct,
    trim,
    when,
    year,
    zeroifnull,
)

from tillroll.functions.lines import (
    is_correction,
    is_known,
    is_product,
    is_purchase,
    sale_date,
)
from tillroll.functions.money import (
    sum_totals,
    total_as_double,
    sum_line_amounts,
    total_or_zero,
    split_total,
    ratio,
    sum_or_zero,
)
from tillroll.operators.marts import product_revenue
from tillroll.operators.periods import validity_periods
from tillroll.scaling.graphs import connected_components
from tillroll.scaling.joins import lookup_join
from tillroll.scaling.quantiles import exact_quantiles
from tillroll.scaling.running import BLOCK_COLUMN, running_sum, with_range_blocks
from tillroll.sources.scratch import materialize


def product_purchases(lines: DataFrame) -> DataFrame:
    """Filter to product purchases, excluding shipping, discounts and lines with no stock code."""
    return lines.filter(is_purchase() & is_product())


def abc_classes(
    lines: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank products by net revenue and classify each by the cumulative share ranked above it.

    Shares are compared exactly, unless an out-of-range amount forces the total to a double.
    """
    revenue_parts = {
        name: zeroifnull(part) for name, part in split_total("revenue").items()
    }
    exact, excess = map(col, revenue_parts)
    sort_order = [desc("revenue"), exact.desc(), "stock_code"]
    products_with_revenue = (
        product_revenue(lines.filter(is_product()))
        .withColumns(revenue_parts | {"revenue": total_as_double("revenue")})
        .filter(col("revenue") > 0)
    )
    blocks = with_range_blocks(products_with_revenue, [], sort_order)
    ranked = running_sum(
        blocks,
        [],
        sort_order,
        revenue_rank=lit(1),
        exact_so_far=exact,
        excess_so_far=excess,
    ).withColumn("total", blocks.agg(sum_totals(struct(exact, excess))).scalar())
    running_exact = col("exact_so_far")
    running_excess = col("excess_so_far")
    cumulative_share = ratio(running_exact + running_excess, total_as_double("total"))
    prior_share = cumulative_share - ratio(col("revenue"), total_as_double("total"))

    def is_prior_share_below(percent: int) -> Column:
        exact_check = (running_exact - exact) * 100 < col("total.exact") * percent
        return when(col("total.excess") == 0, exact_check).otherwise(
            prior_share * 100 < percent
        )

    return ranked.select(
        "stock_code",
        "revenue",
        "revenue_rank",
        cumulative_share.alias("cumulative_share"),
        when(is_prior_share_below(a_percent), "A")
        .when(is_prior_share_below(b_percent), "B")
        .otherwise("C")
        .alias("abc_class"),
    )


def price_history(lines: DataFrame) -> DataFrame:
    """Return each product's price validity periods, using its most frequent daily purchase price."""
    return validity_periods(product_purchases(lines), "stock_code", "unit_price")


def price_outliers(
    lines: DataFrame, factor: int = 8, min_purchases: int = 10
) -> DataFrame:
    """Find purchases priced over ``factor`` times above or below their product's exact median."""
    purchases = product_purchases(lines).select(
        "invoice_no",
        "stock_code",
        "invoice_date",
        "customer_id",
        "quantity",
        "unit_price",
    )
    medians = exact_quantiles(
        purchases, ["stock_code"], "unit_price", {"median_price": Fraction(1, 2)}
    ).filter(col("n") >= min_purchases)
    price = col("unit_price")
    median = col("median_price")
    direction = when(price > median * factor, "high").when(
        price < median / factor, "low"
    )
    return (
        lookup_join(purchases, medians, ["stock_code"], "inner")
        .filter(direction.isNotNull())
        .select(
            *purchases.columns,
            median,
            (price / median).alias("price_ratio"),
            direction.alias("direction"),
        )
    )


def price_elasticity(
    lines: DataFrame, min_purchases: int = 30, min_prices: int = 3
) -> DataFrame:
    """Fit an OLS regression of ln(quantity) on ln(price) per product, for known customers."""
    log_quantity = log("quantity")
    log_price = log("unit_price")
    has_sufficient_data = (
        (count("*") >= min_purchases)
        & (count_distinct("unit_price") >= min_prices)
        & (F.min("quantity") < F.max("quantity"))
    )
    return (
        product_purchases(lines)
        .filter(is_known("customer_id"))
        .groupBy("stock_code")
        .agg(
            count("*").alias("observations"),
            regr_slope(log_quantity, log_price).alias("elasticity"),
            regr_intercept(log_quantity, log_price).alias("intercept"),
            regr_r2(log_quantity, log_price).alias("r_squared"),
            has_sufficient_data.alias("can_be_fitted"),
        )
        .filter("can_be_fitted")
        .drop("can_be_fitted")
    )


def return_rates(lines: DataFrame) -> DataFrame:
    """Compute sold and returned units and amounts, and the unit return rate, per product."""
    quantity = col("quantity")
    is_sale = ~is_correction() & (quantity > 0)
    is_return = is_correction() & (quantity < 0)
    return_customer_id = when(is_return & is_known("customer_id"), col("customer_id"))
    return (
        lines.filter(is_product() & (is_sale | is_return))
        .groupBy("stock_code")
        .agg(
            sum_or_zero(when(is_sale, quantity)).alias("units_sold"),
            total_or_zero(sum_line_amounts(is_sale)).alias("gross_revenue"),
            (-sum_or_zero(when(is_return, quantity))).alias("units_returned"),
            (0 - total_or_zero(sum_line_amounts(is_return))).alias("refunded"),
            count_distinct(return_customer_id).alias("returning_customers"),
        )
        .withColumn("return_rate", ratio(col("units_returned"), col("units_sold")))
    )


def sales_gaps(
    lines: DataFrame, min_missed_days: float = 7.0, min_days_sold: int = 10
) -> DataFrame:
    """Find unusually long gaps in a product's sales, which suggest stock-outs or delistings.

    Only trading days (days with any product purchase) count. ``missed_days`` is the expected number
    of days with a sale during the gap, given the product's sales frequency to date. A value of 7
    occurs by chance about once in a thousand. ``next_sold`` is null for an ongoing gap.
    """
    day, day_no = col("day"), col("day_no")
    product_days = product_purchases(lines).select(
        "stock_code", sale_date().alias("day")
    )
    trading_days = (
        product_days.select(day).distinct().withColumn(BLOCK_COLUMN, year(day))
    )
    calendar = materialize(running_sum(trading_days, [], [day], day_no=lit(1)))
    after_last_day = calendar.agg(F.max(day_no) + 1).scalar()

    product_window = Window.partitionBy("stock_code").orderBy(day)
    gap_days = coalesce(lead(day_no).over(product_window), after_last_day) - day_no - 1
    days_on_sale = day_no - first(day_no).over(product_window) + 1
    # One row per day, so the broadcast and each window partition are bounded by the date range.
    return (
        product_days.distinct()
        .join(broadcast(calendar), "day")
        .withColumn("days_sold", row_number().over(product_window))
        .select(
            "stock_code",
            day.alias("last_sold"),
            lead(day).over(product_window).alias("next_sold"),
            gap_days.alias("silent_days"),
            (gap_days * col("days_sold") / days_on_sale).alias("missed_days"),
            "days_sold",
        )
        .filter(
            (col("days_sold") >= min_days_sold)
            & (col("missed_days") >= min_missed_days)
        )
        .drop("days_sold")
    )


def stock_code_families(lines: DataFrame) -> DataFrame:
    """Group products into connected components by shared description and sum their revenue."""
    descriptions = materialize(
        lines.filter(is_product())
        .groupBy("stock_code", "description")
        .agg(sum_line_amounts().alias("revenue"))
    )
    edges = descriptions.filter(is_known("description") & (trim("description") != ""))
    products = materialize(
        descriptions.groupBy("stock_code")
        .agg(sum_totals("revenue").alias("revenue"))
        .join(
            connected_components(edges, "stock_code", "description"),
            "stock_code",
            "left",
        )
        .withColumn("component", coalesce("component", "stock_code"))
    )
    families = products.groupBy("component").agg(
        F.min("stock_code").alias("family_code"),
        count("*").alias("family_size"),
        total_as_double(sum_totals("revenue")).alias("family_revenue"),
    )
    return lookup_join(products.drop("revenue"), families, ["component"], "inner").drop(
        "component"
    )
