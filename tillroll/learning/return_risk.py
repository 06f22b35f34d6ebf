"""Order-time prediction of whether any item in an order will be returned."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    explode,
    floor,
    log,
    log1p,
    trunc,
    unix_date,
    when,
    zeroifnull,
)

from tillroll.functions.lines import is_known
from tillroll.functions.money import sum_or_zero
from tillroll.learning.training import (
    TrainingResult,
    area_under_roc,
    fit_linear,
    save_report,
)
from tillroll.scaling.joins import lookup_join, sample_for_key_counts
from tillroll.sources.scratch import materialize
from tillroll.sources.tables import store

RETURN_WINDOW_DAYS = 30
# Return rates are smoothed with a prior of one return per this many lines.
PRIOR_LINES = 50

_ORDER = ["invoice_no", "customer_id"]


def _cumulative_return_counts(lines: DataFrame, key: str, prefix: str) -> DataFrame:
    """For each key and active month, count the lines sold and returned in all prior months."""
    is_return = col("is_correction")
    prior_months = (
        Window.partitionBy(key)
        .orderBy("month")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        lines.dropna(subset=[key])
        .groupBy(key, trunc("sales_date", "month").alias("month"))
        .agg(count_if(~is_return).alias("sold"), count_if(is_return).alias("returned"))
        .select(
            key,
            "month",
            F.sum("sold").over(prior_months).alias(f"{prefix}_sold"),
            F.sum("returned").over(prior_months).alias(f"{prefix}_returned"),
        )
    )


def _smoothed_return_rate(prefix: str) -> Column:
    return (zeroifnull(f"{prefix}_returned") + 1) / (
        zeroifnull(f"{prefix}_sold") + PRIOR_LINES
    )


def _features() -> dict[str, Column]:
    return {
        "log_lines": log("line_count"),
        "log_value": log1p("value"),
        "log_product_rate": log("product_rate"),
        "log_customer_rate": log(_smoothed_return_rate("customer")),
        "log_customer_lines": log1p(zeroifnull("customer_sold")),
        "log_customer_returns": log1p(zeroifnull("customer_returned")),
    }


def _return_period(day: Column) -> Column:
    """Bucket dates so a return window covers the rest of one period and at most part of the next."""
    return floor(unix_date(day) / (RETURN_WINDOW_DAYS + 1))


def _nearest_returns(lines: DataFrame) -> DataFrame:
    """Find each period's last return date and the next period's first, per customer and product."""
    day = col("sales_date")
    is_same_period = col("period") == _return_period(day)
    return (
        lines.filter("is_correction")
        .withColumn(
            "period", explode(array(_return_period(day), _return_period(day) - 1))
        )
        .groupBy("customer_id", "stock_code", "period")
        .agg(
            F.max(when(is_same_period, day)).alias("last_return"),
            F.min(when(~is_same_period, day)).alias("next_return"),
        )
    )


def _orders(lines: DataFrame, cutoff: date, end: date) -> DataFrame:
    """Build features and labels for orders placed before ``end``.

    Orders placed before ``cutoff`` exclude any sale lines dated on or after it.
    """
    day = col("sales_date")
    order_date = col("order_date")

    def with_date_buckets(df: DataFrame, date_col: Column) -> DataFrame:
        return df.withColumns(
            {"month": trunc(date_col, "month"), "period": _return_period(date_col)}
        )

    sales = lines.filter(
        ~col("is_correction") & (col("quantity") > 0) & (col("unit_price") > 0)
    ).select(*_ORDER, "stock_code", day, "sales_amount")
    key_sample = sample_for_key_counts(with_date_buckets(sales, day))
    dates = sales.groupBy(*_ORDER).agg(
        F.min(day).alias("order_date"), F.max(day).alias("last_day")
    )
    # Only the few orders that span multiple days need an order date lookup.
    multi_day_orders = dates.filter(order_date < col("last_day")).drop("last_day")
    order_lines = (
        lookup_join(sales, multi_day_orders, _ORDER, tally=key_sample)
        .withColumn("order_date", coalesce(order_date, day))
        .filter((order_date < end) & ((order_date >= cutoff) | (day < cutoff)))
        .transform(with_date_buckets, order_date)
    )
    is_returned = (col("last_return") >= order_date) | (
        datediff("next_return", order_date) <= RETURN_WINDOW_DAYS
    )
    product_counts = _cumulative_return_counts(lines, "stock_code", "product")
    join_keys = ["customer_id", "stock_code"]
    enriched = lookup_join(
        order_lines, product_counts, ["stock_code", "month"], tally=key_sample
    )
    orders = materialize(
        lookup_join(
            enriched, _nearest_returns(lines), [*join_keys, "period"], tally=key_sample
        )
        .groupBy(*_ORDER, order_date, "month")
        .agg(
            count("*").alias("line_count"),
            sum_or_zero("sales_amount").alias("value"),
            avg(_smoothed_return_rate("product")).alias("product_rate"),
            (count_if(is_returned) > 0).alias("returned"),
        )
    )
    customer_counts = _cumulative_return_counts(lines, "customer_id", "customer")
    return lookup_join(orders, customer_counts, ["customer_id", "month"]).withColumns(
        _features()
    )


def predict_returns(
    staged: DataFrame, cutoff: date, end: date, folder: str
) -> TrainingResult:
    """Predict the 30-day return probability of orders from ``cutoff`` to ``end`` (exclusive).

    The model trains on orders whose return window closed before the cutoff. Features come from the
    order's own lines and from customer and product history through the previous month.
    """
    orders = materialize(_orders(staged.filter(is_known("invoice_no")), cutoff, end))
    matured_orders = orders.filter(
        col("order_date") < cutoff - timedelta(RETURN_WINDOW_DAYS)
    )
    train_df = matured_orders.withColumn("label", col("returned").cast("double"))
    model = fit_linear(train_df, list(_features()), "binomial", folder)
    scores = store(
        model.transform(orders.filter(col("order_date") >= cutoff)).select(
            *_ORDER,
            "line_count",
            "returned",
            col("prediction").alias("return_probability"),
        ),
        f"{folder}/scores",
    )
    report = {
        "area_under_roc": area_under_roc(scores, "returned", "return_probability"),
        "area_under_roc_of_line_count": area_under_roc(
            scores, "returned", "line_count"
        ),
    }
    return save_report(scores, report, folder)
