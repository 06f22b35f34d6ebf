"""Reports on strict RFM segments, by country and over time."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    isnull,
    lag,
    lead,
    lit,
    min_by,
    month,
    sequence,
    struct,
    to_date,
    unix_date,
    unix_micros,
    when,
    year,
)

from tillroll.functions.lines import is_dated_before, has_valid_date, is_known
from tillroll.functions.money import (
    sum_totals,
    sum_line_amounts,
    negate_total,
    total_or_zero,
    ratio,
)
from tillroll.operators import rfm
from tillroll.operators.retention import known_purchases
from tillroll.sources.scratch import materialize

NEW_CUSTOMER = "New"


def _sum_or_zero(amounts: Column | str) -> Column:
    return total_or_zero(sum_totals(amounts))


def segment_summary(lines: DataFrame) -> DataFrame:
    """Summarize customer count, activity and revenue share by country and segment.

    Each customer is assigned the country of their latest line.
    """
    segments = rfm.rfm_segments_strict(lines)
    customer_countries = (
        lines.filter(has_valid_date() & is_known("customer_id"))
        .groupBy("customer_id", "country")
        .agg(F.max(unix_micros("invoice_date")).alias("latest"))
        .groupBy("customer_id")
        .agg(min_by("country", struct(-col("latest"), "country")).alias("country"))
    )
    total_revenue = segments.agg(_sum_or_zero("monetary")).scalar()
    return (
        segments.join(customer_countries, "customer_id")
        .groupBy("country", "rfm_segment")
        .agg(
            count("*").alias("customers"),
            avg("recency").alias("avg_recency"),
            avg("frequency").alias("avg_frequency"),
            _sum_or_zero("monetary").alias("total_monetary"),
        )
        .withColumn("revenue_share", ratio(col("total_monetary"), total_revenue))
    )


def segment_outlook(lines: DataFrame, cutoff: date, days: int = 92) -> DataFrame:
    """Backtest segments scored at ``cutoff`` against purchases in the following ``days`` days.

    Use this to check that the segments predict behavior before basing a campaign on them.
    """
    is_before_cutoff = is_dated_before(cutoff.isoformat())
    holdout_spend = (
        known_purchases(lines)
        .filter(
            ~is_before_cutoff & is_dated_before((cutoff + timedelta(days)).isoformat())
        )
        .groupBy("customer_id")
        .agg(sum_line_amounts().alias("spend"))
    )
    customer_count = count("*")
    revenue = _sum_or_zero("spend")
    return (
        rfm.rfm_segments_strict(lines.filter(is_before_cutoff))
        .join(holdout_spend, "customer_id", "left")
        .groupBy("rfm_segment")
        .agg(
            customer_count.alias("customers"),
            (count("spend") / customer_count).alias("repurchase_rate"),
            revenue.alias("later_revenue"),
            (revenue / customer_count).alias("revenue_per_customer"),
        )
    )


def _segment_snapshots(
    lines: DataFrame, period: Column, periods: Sequence[int]
) -> DataFrame:
    """Compute strict segments as of the end of each numbered period in one pass over the lines.

    Lines are aggregated into deltas per customer and period, which are then accumulated. Each
    window partition holds at most one row per period.
    """
    invoice_window = Window.partitionBy("customer_id", "invoice_no").orderBy("period")
    is_order = rfm.counts_as_order(sum_totals("net", invoice_window)).cast("int")
    deltas = (
        rfm.invoice_net_amounts(lines, period.alias("period"))
        .withColumns(
            {
                "is_order": is_order,
                "invoice_date": F.min("invoice_date").over(invoice_window),
            }
        )
        .withColumn(
            "gained", col("is_order") - lag("is_order", 1, 0).over(invoice_window)
        )
        .groupBy("customer_id", "period")
        .agg(
            F.max("invoice_date").alias("invoice_date"),
            F.sum("gained").alias("gained"),
            sum_totals("net").alias("net"),
        )
    )
    customer_window = Window.partitionBy("customer_id").orderBy("period")
    next_change = lead("period", 1, max(periods, default=0) + 1).over(customer_window)
    # Tiers rank customers within a snapshot, so any fixed reference date works for recency.
    recency = -unix_date(to_date(F.max("invoice_date").over(customer_window)))
    cumulative_metrics = materialize(
        deltas.select(
            "customer_id",
            recency.alias("recency"),
            F.sum("gained").over(customer_window).alias("frequency"),
            sum_totals("net", customer_window).alias("monetary"),
            "period",
            next_change.alias("next_change"),
        )
    )
    effective_period = explode(sequence("period", col("next_change") - 1))
    metrics = cumulative_metrics.withColumn("period", effective_period).filter(
        col("period").isin(list(periods))
    )
    cut_points = rfm.exact_cut_points(metrics, ["period"])
    cut_points = cut_points.select("period", struct(*rfm.METRICS).alias("cuts"))
    cut_point_cols = {
        name: [col(f"cuts.{name}")[index] for index in range(len(rfm.QUARTILES))]
        for name in rfm.METRICS
    }
    # The cut points have one row per period, so they are safe to broadcast.
    scored = rfm.score(metrics.join(broadcast(cut_points), "period"), cut_point_cols)
    return scored.select("customer_id", "period", "rfm_segment", "monetary")


def segment_history(lines: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of customer segments, rescored after each month with data."""
    dated_lines = lines.filter(has_valid_date())
    month_index = (year("invoice_date") - 1970) * 12 + month("invoice_date") - 1
    months = [row[0] for row in dated_lines.select(month_index).distinct().collect()]
    customer_window = Window.partitionBy("customer_id").orderBy("period")
    return (
        _segment_snapshots(dated_lines, month_index, months)
        .withColumn("previous", lag("rfm_segment").over(customer_window))
        .filter(~col("rfm_segment").eqNullSafe(col("previous")))
        .withColumn("valid_from", add_months(lit(date(1970, 1, 1)), "period"))
        .withColumn("valid_to", lead("valid_from").over(customer_window))
        .select(
            "customer_id",
            "valid_from",
            "valid_to",
            "rfm_segment",
            isnull("valid_to").alias("is_current"),
        )
    )


def segment_migration(lines: DataFrame, start: str, end: str) -> DataFrame:
    """Summarize segment transitions and changes in spend between two snapshots.

    The snapshots cover lines dated before ``start`` and before ``end``, respectively.
    """
    period = when(is_dated_before(start), 0).otherwise(1)
    snapshots = _segment_snapshots(
        lines.filter(has_valid_date() & is_dated_before(end)), period, [0, 1]
    )

    def get_period_value(period_index: int, column: str) -> Column:
        return when(col("period") == period_index, col(column))

    transitions = snapshots.groupBy("customer_id").agg(
        coalesce(F.max(get_period_value(0, "rfm_segment")), lit(NEW_CUSTOMER)).alias(
            "from_segment"
        ),
        F.max(get_period_value(1, "rfm_segment")).alias("to_segment"),
        sum_totals(
            get_period_value(1, "monetary").otherwise(negate_total("monetary"))
        ).alias("change"),
    )
    from_segment_size = F.sum("customers").over(Window.partitionBy("from_segment"))
    return (
        transitions.groupBy("from_segment", "to_segment")
        .agg(
            count("*").alias("customers"),
            _sum_or_zero("change").alias("monetary_change"),
        )
        .select(
            "from_segment",
            "to_segment",
            "customers",
            (col("customers") / from_segment_size).alias("share_of_from"),
            "monetary_change",
        )
    )
