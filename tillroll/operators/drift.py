"""Detect distribution drift between new lines and a baseline of booked lines.

Data quality tests catch individual bad rows. A till that sends prices in cents or timestamps in
another time zone passes those tests and shows up only as a shift in the distribution.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    greatest,
    hour,
    isnotnull,
    lit,
    log2,
    signum,
    trunc,
    when,
    zeroifnull,
)

from tillroll.functions.lines import has_valid_date


def _magnitude_bucket(value: Column) -> Column:
    """Round the magnitude down to a power of two, preserving the sign."""
    return coalesce(signum(value) * F.pow(2, floor(log2(F.abs(value)))), F.abs(value))


def _bucket_shares(lines: DataFrame, *by: str) -> DataFrame:
    """Compute each bucket's ``share`` of the non-null values, per feature and ``by`` group."""
    buckets = {
        "country": col("country"),
        "hour": hour("invoice_date"),
        "quantity": _magnitude_bucket(col("quantity").cast("double")),
        "unit_price": _magnitude_bucket(col("unit_price")),
    }
    # Aggregate first so that only the few distinct combinations are cast to string.
    combinations = lines.groupBy(
        *by, *[expr.alias(name) for name, expr in buckets.items()]
    ).count()
    return (
        combinations.withColumns({name: col(name).cast("string") for name in buckets})
        .unpivot([*by, "count"], list(buckets), "feature", "band")
        .filter(isnotnull("band"))
        .groupBy(*by, "feature", "band")
        .agg(F.sum("count").alias("count"))
        .withColumn(
            "line_count", F.sum("count").over(Window.partitionBy(*by, "feature"))
        )
        .withColumn("share", col("count") / col("line_count"))
    )


def weekly_drift(new: DataFrame, booked: DataFrame) -> DataFrame:
    """Measure the drift of new lines from the booked baseline, per week and feature.

    ``drift`` is the total variation distance: the share of lines that would have to change bucket
    for the distributions to match. ``unseen_share`` is the share of lines in buckets that are
    absent from the baseline.
    """
    baseline = _bucket_shares(booked.filter(has_valid_date())).select(
        "feature", "band", "share"
    )
    weekly = new.filter(has_valid_date()).withColumn(
        "week_start", trunc("invoice_date", "week")
    )
    share = col("share")
    baseline_share = col("usual_share")
    return (
        _bucket_shares(weekly, "week_start")
        .join(
            baseline.withColumnRenamed("share", "usual_share"),
            ["feature", "band"],
            "left",
        )
        .groupBy("week_start", "feature", "line_count")
        .agg(
            F.sum(greatest(share - zeroifnull(baseline_share), lit(0))).alias("drift"),
            F.sum(when(baseline_share.isNull(), share).otherwise(0)).alias(
                "unseen_share"
            ),
        )
    )
