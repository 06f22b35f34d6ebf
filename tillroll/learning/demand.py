"""Weekly demand forecasting per product."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    date_add,
    datediff,
    element_at,
    floor,
    lit,
    posexplode,
    when,
)

from tillroll.functions.money import sum_or_zero
from tillroll.functions.series import array_median
from tillroll.learning.training import TrainingResult, save_report
from tillroll.operators.products import product_purchases
from tillroll.sources.tables import store


def forecast_demand(
    lines: DataFrame, cutoff: date, folder: str, weeks: int = 4, history_weeks: int = 8
) -> TrainingResult:
    """Forecast weekly units from ``cutoff`` onwards for every product sold before it.

    The forecast is the median of the product's recent weeks, including weeks with no sales. Demand
    has occasional bulk orders; the median is robust to these outliers and minimises absolute error.
    """
    week_offset = floor(datediff("invoice_date", lit(cutoff)) / 7)

    def sum_weekly_units(offsets: range) -> Column:
        quantities = [
            when(col("week") == offset, col("quantity")) for offset in offsets
        ]
        return array(*map(sum_or_zero, quantities))

    forecasts = store(
        product_purchases(lines)
        .withColumn("week", week_offset)
        .groupBy("stock_code")
        .agg(
            F.min("week").alias("first_week"),
            sum_weekly_units(range(-history_weeks, 0)).alias("past"),
            sum_weekly_units(range(weeks)).alias("coming"),
        )
        .filter(col("first_week") < 0)
        .select("*", posexplode("coming").alias("week", "actual_units"))
        .select(
            "stock_code",
            date_add(lit(cutoff), col("week") * 7).alias("week_start"),
            "actual_units",
            array_median(col("past"), history_weeks).alias("forecast_units"),
            element_at("past", -1).alias("last_week_units"),
        ),
        f"{folder}/forecasts",
    )
    actual = col("actual_units")
    report = forecasts.agg(
        avg(F.abs(actual - col("forecast_units"))).alias("absolute_error"),
        avg(F.abs(actual - col("last_week_units"))).alias(
            "absolute_error_of_last_week"
        ),
        avg(actual).alias("absolute_error_of_zero"),
    ).first()
    return save_report(forecasts.drop("last_week_units"), report.asDict(), folder)
