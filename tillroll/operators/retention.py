"""Customer retention: cohorts, purchase intervals, rolling activity and country history.

Purchases are first reduced to one row per customer and day or month, so even the largest
customer's window partition is bounded by the date range.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    first,
    lead,
    least,
    lit,
    median,
    months_between,
    row_number,
    sequence,
    trunc,
    when,
)

from tillroll.functions.lines import (
    has_valid_date,
    is_known,
    is_purchase,
    sale_date,
    sale_month,
)
from tillroll.functions.money import (
    sum_totals,
    sum_line_amounts,
    cast_money_to_double,
    sum_or_zero,
)
from tillroll.operators.periods import validity_periods


def known_purchases(lines: DataFrame) -> DataFrame:
    """Filter to purchases with a known customer ID."""
    return lines.filter(is_purchase() & is_known("customer_id"))


def _visits(purchases: DataFrame) -> DataFrame:
    """Return each customer's distinct purchase dates, with the ``gap`` in days to the next one."""
    customer_window = Window.partitionBy("customer_id").orderBy("sale_date")
    return (
        purchases.select("customer_id", sale_date().alias("sale_date"))
        .distinct()
        .withColumn(
            "gap", datediff(lead("sale_date").over(customer_window), "sale_date")
        )
    )


def cohort_retention(lines: DataFrame) -> DataFrame:
    """Compute active customers and revenue by first-purchase month and months elapsed."""
    first_month = F.min("month").over(Window.partitionBy("customer_id"))
    cohort_window = Window.partitionBy("cohort").orderBy("month")
    active_customers = col("active_customers")
    cohort_size = first(active_customers).over(cohort_window)
    return cast_money_to_double(
        known_purchases(lines)
        .groupBy("customer_id", trunc("invoice_date", "month").alias("month"))
        .agg(sum_line_amounts().alias("amount"))
        .withColumn("cohort", first_month)
        .groupBy("cohort", "month")
        .agg(
            count("*").alias("active_customers"), sum_totals("amount").alias("revenue")
        )
        .select(
            sale_month("cohort").alias("cohort_month"),
            months_between("month", "cohort").cast("int").alias("months_since"),
            cohort_size.alias("cohort_size"),
            active_customers,
            (active_customers / cohort_size).alias("retention"),
            "revenue",
            sum_totals("revenue", cohort_window).alias("cumulative_revenue"),
        )
    )


def purchase_intervals(lines: DataFrame) -> DataFrame:
    """Summarize the intervals between purchase dates for each repeat customer.

    A customer is overdue once inactive for more than twice their median interval.
    """
    purchases = known_purchases(lines)
    as_of_date = purchases.agg(F.max("invoice_date")).scalar()
    return (
        _visits(purchases)
        .groupBy("customer_id")
        .agg(
            count("*").alias("purchase_days"),
            avg("gap").alias("mean_gap"),
            median("gap").alias("median_gap"),
            F.max("gap").alias("max_gap"),
            F.max("sale_date").alias("last_day"),
        )
        .filter(col("purchase_days") > 1)
        .withColumn("days_silent", datediff(as_of_date, "last_day"))
        .withColumn("is_overdue", col("days_silent") > 2 * col("median_gap"))
        .drop("last_day")
    )


def rolling_active_customers(
    lines: DataFrame, window_sizes: Sequence[int] = (7, 30, 90)
) -> DataFrame:
    """Compute exact daily counts of new customers and those active in each trailing N-day window.

    A purchase marks its customer active until it leaves the window or they purchase again, so no
    customer is counted twice and no distinct count is needed. Purchases with the same date and
    active duration are aggregated before being exploded into days.
    """
    purchases = known_purchases(lines)
    is_first = (
        row_number().over(Window.partitionBy("customer_id").orderBy("sale_date")) == 1
    )
    age_days = col("age")
    active_days = (
        _visits(purchases)
        .withColumns(
            {"reach": least("gap", lit(max(window_sizes))), "is_first": is_first}
        )
        .groupBy("sale_date", "reach")
        .agg(count("*").alias("customers"), count_if("is_first").alias("newcomers"))
        .withColumn("age", explode(sequence(lit(0), col("reach") - 1)))
        .withColumn("sale_date", date_add("sale_date", age_days))
    )
    all_days = sequence(F.min(sale_date()), F.max(sale_date())).alias("days")
    calendar = purchases.agg(all_days).select(explode("days").alias("sale_date"))
    daily_counts = active_days.groupBy("sale_date").agg(
        sum_or_zero(when(age_days == 0, col("newcomers"))).alias("new_customers"),
        *[
            sum_or_zero(when(age_days < size, col("customers"))).alias(f"active_{size}")
            for size in window_sizes
        ],
    )
    return calendar.join(daily_counts, "sale_date", "left").fillna(0)


def country_history(lines: DataFrame) -> DataFrame:
    """Return each known customer's country validity periods, ignoring unknown countries."""
    valid_lines = lines.filter(
        has_valid_date() & is_known("customer_id") & is_known("country")
    )
    return validity_periods(valid_lines, "customer_id", "country")
