"""Dashboard reports on sales by country and time period.

Lines are aggregated before any window function, so a window partition holds at most one row per
calendar day.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    asc_nulls_first,
    coalesce,
    col,
    count,
    count_distinct,
    date_sub,
    dayofweek,
    desc,
    first,
    floor,
    grouping_id,
    hour,
    lag,
    lead,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    trunc,
    when,
    year,
)

from tillroll.functions.lines import (
    is_correction,
    has_valid_date,
    is_known,
    is_product,
    is_purchase,
    sale_date,
    sale_month,
)
from tillroll.functions.money import (
    sum_totals,
    total_as_double,
    sum_line_amounts,
    total_or_zero,
    ratio,
    sum_or_zero,
)
from tillroll.operators.marts import order_totals
from tillroll.sources.scratch import materialize
from tillroll.sources.tables import create_small_dataframe

# 52 weeks: the same weekday a year earlier.
DAYS_TO_YEAR_AGO = 364


def _sum_amount_where(condition: Column) -> Column:
    """Sum the amounts of ``order_totals`` rows that match ``condition``; 0 if none match."""
    return total_or_zero(sum_totals(when(condition, col("amount"))))


def sales_cube(lines: DataFrame) -> DataFrame:
    """Aggregate orders, customers, sales and returns by country and month, with all subtotals.

    Orders and customers use separate cubes: with both distinct counts in one, Spark would expand
    every order into 12 rows instead of 4.
    """
    customer_id = col("customer_id")
    grains = array(*map(lit, ("country_month", "country", "month", "total")))

    def build_cube(df: DataFrame, **measures: Column) -> DataFrame:
        return df.cube("country", "sale_month").agg(
            grains[grouping_id().cast("int")].alias("grain"),
            *[measure.alias(name) for name, measure in measures.items()],
        )

    dated = lines.filter(has_valid_date())
    order_cube = build_cube(
        order_totals(dated).withColumn("sale_month", sale_month()),
        orders_count=count_distinct(when(~is_correction(), col("invoice_no"))),
        gross_revenue=_sum_amount_where(~is_correction()),
        return_amount=_sum_amount_where(is_correction()),
        net_revenue=_sum_amount_where(lit(True)),
    )
    customer_cube = build_cube(
        dated.filter(is_known("customer_id"))
        .select("country", trunc("invoice_date", "month").alias("month"), customer_id)
        .distinct()
        .withColumn("sale_month", sale_month("month")),
        unique_customers=count_distinct(customer_id),
    )
    # Spark's cube produces no grand total row for empty input.
    empty_total = create_small_dataframe(
        lines.sparkSession, [("total",)], "grain string"
    )
    measures = (
        "orders_count",
        "unique_customers",
        "gross_revenue",
        "return_amount",
        "net_revenue",
    )
    return (
        order_cube.unionByName(customer_cube, allowMissingColumns=True)
        .unionByName(empty_total, allowMissingColumns=True)
        .groupBy("grain", "country", "sale_month")
        .agg(*[sum_or_zero(name).alias(name) for name in measures])
    )


def monthly_kpis(lines: DataFrame) -> DataFrame:
    """Compute monthly KPIs, including month-over-month and year-over-year revenue growth."""
    is_sale = ~is_correction()
    gross = _sum_amount_where(is_sale)
    guest_gross = _sum_amount_where(is_sale & ~is_known("customer_id"))
    order_count = count_distinct(when(is_sale, col("invoice_no")))
    monthly_metrics = materialize(
        order_totals(lines.filter(has_valid_date()))
        .groupBy(trunc("invoice_date", "month").alias("month"))
        .agg(
            order_count.alias("orders_count"),
            _sum_amount_where(lit(True)).alias("net_revenue"),
            ratio(gross, order_count).alias("avg_order_value"),
            ratio(0 - _sum_amount_where(~is_sale), gross).alias("refund_share"),
            ratio(guest_gross, gross).alias("guest_share"),
        )
    )
    report = monthly_metrics
    prior_revenue = col("then")
    for name, lag_months in {"growth_on_month": 1, "growth_on_year": 12}.items():
        shifted_month = add_months("month", lag_months).alias("month")
        prior_period = monthly_metrics.select(
            shifted_month, col("net_revenue").alias("then")
        )
        growth = ratio(col("net_revenue") - prior_revenue, F.abs(prior_revenue))
        report = (
            report.join(prior_period, "month", "left")
            .withColumn(name, growth)
            .drop("then")
        )
    return report.withColumn("month", sale_month("month")).withColumnRenamed(
        "month", "sale_month"
    )


def daily_revenue(lines: DataFrame) -> DataFrame:
    """Compute net ``revenue`` and its underlying ``total`` struct per country and day.

    Missing dates between a country's first and last day are filled with zero revenue.
    """
    day = col("sale_date")
    revenue = col("revenue")
    next_day = lead(day).over(Window.partitionBy("country").orderBy(day))
    return (
        lines.filter(has_valid_date())
        .groupBy("country", sale_date().alias("sale_date"))
        .agg(sum_line_amounts().alias("revenue"))
        .withColumn("days", sequence(day, coalesce(date_sub(next_day, 1), day)))
        .select("country", revenue, posexplode("days").alias("offset", "sale_date"))
        .select("country", day, when(col("offset") == 0, revenue).alias("total"))
        .withColumn("revenue", total_or_zero("total"))
    )


def daily_revenue_trend(lines: DataFrame) -> DataFrame:
    """Return gap-filled daily revenue per country with 7-day average, YTD and prior-year values."""
    day = col("sale_date")
    country_window = Window.partitionBy("country").orderBy(day)
    week_window = country_window.rowsBetween(-6, 0)
    ytd_window = Window.partitionBy("country", year(day)).orderBy(day)
    return daily_revenue(lines).select(
        "country",
        day,
        "revenue",
        (
            total_or_zero(sum_totals("total", week_window))
            / count("*").over(week_window)
        ).alias("avg_7_days"),
        total_or_zero(sum_totals("total", ytd_window)).alias("year_to_date"),
        lag("revenue", DAYS_TO_YEAR_AGO).over(country_window).alias("revenue_year_ago"),
    )


def weekday_hour_sales(lines: DataFrame) -> DataFrame:
    """Aggregate purchases into orders, units and revenue for each of the 168 hours of the week."""
    hour_of_week = (dayofweek("invoice_date") - 1) * 24 + hour("invoice_date")
    hourly_sales = (
        lines.filter(is_purchase())
        .groupBy(hour_of_week.alias("id"))
        .agg(
            count_distinct("invoice_no").alias("orders_count"),
            F.sum("quantity").alias("items_sold"),
            total_as_double(sum_line_amounts()).alias("revenue"),
        )
    )
    all_hours = lines.sparkSession.range(7 * 24, numPartitions=1)
    return all_hours.join(hourly_sales, "id", "left").select(
        (floor(col("id") / 24) + 1).cast("int").alias("sales_day_of_week"),
        pmod("id", 24).cast("int").alias("sales_hour"),
        *[
            coalesce(name, lit(0)).alias(name)
            for name in hourly_sales.drop("id").columns
        ],
        ratio(col("revenue"), col("orders_count")).alias("avg_order_value"),
    )


def top_products_by_country_month(lines: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` products by revenue per country and month, with their revenue share.

    The monthly total is computed in the same pass and sorts first. Spark also applies the rank
    limit before the shuffle, so no task receives all of a country's products.
    """
    group_keys = ["country", "month"]
    rank_window = Window.partitionBy(*group_keys).orderBy(
        desc("revenue"), asc_nulls_first("stock_code")
    )
    return (
        lines.filter(is_purchase() & is_product())
        .withColumn("month", trunc("invoice_date", "month"))
        .groupingSets(
            [[*group_keys, "stock_code"], group_keys], *group_keys, "stock_code"
        )
        .agg(
            F.sum("quantity").alias("units"),
            total_as_double(sum_line_amounts()).alias("revenue"),
        )
        .withColumn("position", row_number().over(rank_window))
        .filter(col("position") <= top_n + 1)
        .select(
            "country",
            sale_month("month").alias("sale_month"),
            (col("position") - 1).alias("product_rank"),
            "stock_code",
            "units",
            "revenue",
            ratio(col("revenue"), first("revenue").over(rank_window)).alias(
                "revenue_share"
            ),
        )
        .filter(col("product_rank") > 0)
    )
