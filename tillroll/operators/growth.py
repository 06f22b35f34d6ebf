"""Revenue change analysis: customer growth accounting, price-volume bridge and daily anomalies."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    collect_list,
    count_if,
    dayofweek,
    inline,
    isnotnull,
    isnull,
    lag,
    lead,
    size,
    struct,
    transform,
    trunc,
    when,
)

from tillroll.functions.lines import sale_month
from tillroll.functions.money import (
    sum_totals,
    total_as_double,
    sum_line_amounts,
    subtract_totals,
    negate_total,
    total_or_zero,
    ratio,
    sum_money,
)
from tillroll.functions.series import array_median
from tillroll.operators.products import product_purchases
from tillroll.operators.reports import daily_revenue
from tillroll.operators.retention import known_purchases

NEW = "new"
RETAINED = "retained"
REGAINED = "regained"
LAPSED = "lapsed"


def customer_growth(lines: DataFrame) -> DataFrame:
    """Compute monthly counts and revenue of new, retained, regained and lapsed customers.

    A retained customer also bought in the previous month; a regained one last bought before that.
    A lapsed customer bought in the previous month but not this one, and is reported with the
    previous month's revenue.
    """
    purchases = known_purchases(lines)
    last_purchase = purchases.agg(F.max("invoice_date")).scalar()
    customer_window = Window.partitionBy("customer_id").orderBy("month")
    month = col("month")
    next_month = add_months("month", 1)
    previous_active_month = lag(month).over(customer_window)
    active_state = (
        when(previous_active_month.isNull(), NEW)
        .when(add_months(previous_active_month, 1) == month, RETAINED)
        .otherwise(REGAINED)
    )
    lapsed_state = when(
        ~lead(month).over(customer_window).eqNullSafe(next_month), LAPSED
    )
    transitions = array(
        struct(month, col("arrival").alias("state")),
        struct(next_month.alias("month"), col("departure").alias("state")),
    )
    in_state = {
        state: col("state") == state for state in (NEW, RETAINED, REGAINED, LAPSED)
    }
    return (
        purchases.groupBy("customer_id", trunc("invoice_date", "month").alias("month"))
        .agg(sum_line_amounts().alias("amount"))
        .withColumns({"arrival": active_state, "departure": lapsed_state})
        .select("amount", inline(transitions))
        .filter(isnotnull("state") & (month <= last_purchase))
        .groupBy(sale_month("month").alias("sale_month"))
        .agg(
            *[
                count_if(cond).alias(f"{state}_customers")
                for state, cond in in_state.items()
            ],
            *[
                total_or_zero(sum_totals(when(cond, col("amount")))).alias(
                    f"{state}_revenue"
                )
                for state, cond in in_state.items()
            ],
        )
    )


def revenue_bridge(lines: DataFrame, year: int) -> DataFrame:
    """Decompose each country's year-over-year change in product revenue into four effects.

    For a product sold in both years, the volume effect is the change in units at the prior year's
    mean price, and the price effect is the remainder. The four effects sum exactly to the change.
    """
    sale_year = F.year("invoice_date")

    def aggregate_sales(target_year: int, name: str) -> tuple[Column, Column]:
        units = F.sum(when(sale_year == target_year, col("quantity")))
        return sum_line_amounts(sale_year == target_year).alias(name), units.alias(
            f"units_{name}"
        )

    def sum_revenue(name: str, condition: Column) -> Column:
        return sum_totals(when(condition, col(name)))

    units_delta = col("units_after") - col("units_before")
    in_both = units_delta.isNotNull()
    revenue_delta = subtract_totals(
        sum_revenue("after", in_both), sum_revenue("before", in_both)
    )
    volume_effect = sum_money(
        ratio(total_as_double("before"), col("units_before")) * units_delta
    )
    metrics = {
        "revenue_before": sum_totals("before"),
        "price_effect": subtract_totals(revenue_delta, volume_effect),
        "volume_effect": volume_effect,
        "new_products": sum_revenue("after", isnull("units_before")),
        "discontinued_products": negate_total(
            sum_revenue("before", isnull("units_after"))
        ),
        "revenue_after": sum_totals("after"),
    }
    return (
        product_purchases(lines)
        .filter(sale_year.between(year - 1, year))
        .groupBy("country", "stock_code")
        .agg(*aggregate_sales(year - 1, "before"), *aggregate_sales(year, "after"))
        .groupBy("country")
        .agg(*[total_or_zero(total).alias(name) for name, total in metrics.items()])
    )


def revenue_anomalies(
    lines: DataFrame, weeks: int = 8, tolerance: float = 6.0
) -> DataFrame:
    """Find days when a country's revenue is an outlier against the same weekday of recent weeks.

    The baseline is the median of those weeks and the spread is their median absolute deviation
    (MAD), so one outlier cannot mask another. ``deviation`` is measured in MADs. Days with a zero
    MAD are never flagged.
    """
    weekday_window = Window.partitionBy("country", dayofweek("sale_date")).orderBy(
        "sale_date"
    )
    revenue = col("revenue")
    baseline = col("usual_revenue")
    mad = array_median(transform("past", lambda x: F.abs(x - baseline)), weeks)
    return (
        daily_revenue(lines)
        .drop("total")
        .withColumn(
            "past", collect_list(revenue).over(weekday_window.rowsBetween(-weeks, -1))
        )
        .filter(size("past") == weeks)
        .withColumn("usual_revenue", array_median(col("past"), weeks))
        .withColumn("deviation", ratio(revenue - baseline, mad))
        .filter(F.abs("deviation") > tolerance)
        .drop("past")
    )
