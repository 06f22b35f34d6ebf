"""Next-quarter churn and spend prediction per customer.

Both models train on two quarters before the cutoff: the most recent one and the same season a year
earlier. Features are computed as of the start of each quarter.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    datediff,
    explode,
    expm1,
    greatest,
    lit,
    log1p,
    sqrt,
    stddev_pop,
    var_pop,
    when,
)

from tillroll.functions.lines import sale_date
from tillroll.functions.money import (
    sum_totals,
    sum_line_amounts,
    cast_money_to_double,
    total_or_zero,
)
from tillroll.learning.training import (
    TrainingResult,
    area_under_roc,
    fit_linear,
    save_report,
)
from tillroll.operators.retention import known_purchases
from tillroll.sources.scratch import materialize
from tillroll.sources.tables import store

QUARTER_DAYS = 92
YEAR_DAYS = 365


def _features() -> dict[str, Column]:
    """Return the log-transformed feature expressions shared by both models."""
    base_cols = (
        "recency",
        "tenure",
        "visits",
        "recent_visits",
        "previous_spend",
        "recent_spend",
    )
    raw_features = {name: col(name) for name in base_cols} | {
        "spend_per_visit": col("total_spend") / col("visits"),
        "missed_visits": col("recency") * col("visits") / col("tenure"),
    }
    return {f"log_{name}": log1p(value) for name, value in raw_features.items()}


def _build_quarterly_datasets(
    lines: DataFrame, cutoff: date
) -> tuple[DataFrame, DataFrame]:
    """Build train and test sets with one row per customer and quarter, split at ``cutoff``."""
    quarter_starts = [cutoff - timedelta(days) for days in (YEAR_DAYS, QUARTER_DAYS, 0)]
    age_days = datediff("start", "day")
    amount = col("amount")

    def sum_spend(min_age: int, max_age: int) -> Column:
        return total_or_zero(
            sum_totals(when(age_days.between(min_age, max_age), amount))
        )

    summaries = (
        known_purchases(lines)
        .groupBy("customer_id", sale_date().alias("day"))
        .agg(sum_line_amounts().alias("amount"))
        .withColumn("start", explode(lit(quarter_starts)))
        .groupBy("customer_id", "start")
        .agg(
            F.min(when(age_days > 0, age_days)).alias("recency"),
            F.max(age_days).alias("tenure"),
            count_if(age_days > 0).alias("visits"),
            count_if(age_days.between(1, QUARTER_DAYS)).alias("recent_visits"),
            sum_totals(when(age_days > 0, amount)).alias("total_spend"),
            sum_spend(1, 3 * QUARTER_DAYS).alias("recent_spend"),
            sum_spend(1, QUARTER_DAYS).alias("previous_spend"),
            sum_spend(1 - QUARTER_DAYS, 0).alias("actual_spend"),
            (count_if(age_days.between(1 - QUARTER_DAYS, 0)) == 0).alias("churned"),
        )
        .filter(col("visits") > 0)
    )
    quarters = materialize(cast_money_to_double(summaries).withColumns(_features()))
    return quarters.filter(col("start") < cutoff), quarters.filter(
        col("start") == cutoff
    )


def predict_churn(lines: DataFrame, cutoff: date, folder: str) -> TrainingResult:
    """Predict each customer's probability of no purchase in the quarter starting at ``cutoff``."""
    train_df, test_df = _build_quarterly_datasets(lines, cutoff)
    label = col("churned").cast("double")
    model = fit_linear(
        train_df.withColumn("label", label), list(_features()), "binomial", folder
    )
    scores = store(
        model.transform(test_df).select(
            "customer_id",
            "recency",
            "churned",
            col("prediction").alias("churn_probability"),
        ),
        f"{folder}/scores",
    )
    errors = scores.agg(
        avg((col("churn_probability") - label) ** 2).alias("squared_error"),
        var_pop(label).alias("squared_error_of_constant"),
    ).first()
    report = errors.asDict() | {
        "area_under_roc": area_under_roc(scores, "churned", "churn_probability"),
        "area_under_roc_of_recency": area_under_roc(scores, "churned", "recency"),
    }
    return save_report(scores, report, folder)


def forecast_spend(lines: DataFrame, cutoff: date, folder: str) -> TrainingResult:
    """Forecast customer spend for the quarter starting at ``cutoff``, fitting on ln(1 + spend)."""
    train_df, test_df = _build_quarterly_datasets(lines, cutoff)
    label = log1p("actual_spend")
    model = fit_linear(
        train_df.withColumn("label", label), list(_features()), "gaussian", folder
    )
    predicted = expm1(greatest("prediction", lit(0.0)))
    forecasts = store(
        model.transform(test_df).select(
            "customer_id",
            "previous_spend",
            "actual_spend",
            predicted.alias("predicted_spend"),
        ),
        f"{folder}/forecasts",
    )

    def rmsle(column: str) -> Column:
        return sqrt(avg((log1p(column) - label) ** 2))

    report = forecasts.agg(
        rmsle("predicted_spend").alias("log_error"),
        rmsle("previous_spend").alias("log_error_of_previous_quarter"),
        stddev_pop(label).alias("log_error_of_constant"),
    ).first()
    return save_report(forecasts, report.asDict(), folder)
