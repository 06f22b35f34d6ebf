"""RFM (recency, frequency, monetary) metrics and customer segmentation.

``monetary`` is kept as a high-precision total so that downstream reports can sum it exactly.
"""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count_if,
    create_map,
    datediff,
    inline,
    lit,
    percentile_approx,
    struct,
    try_element_at,
    when,
)

from tillroll.functions.lines import is_correction, has_valid_date, is_known
from tillroll.functions.money import (
    sum_totals,
    total_as_double,
    sum_line_amounts,
    number,
)
from tillroll.scaling.quantiles import exact_quantiles
from tillroll.sources.scratch import materialize

METRICS = ("recency", "frequency", "monetary")
QUARTILES = {"q1": Fraction(1, 4), "q2": Fraction(2, 4), "q3": Fraction(3, 4)}
# The relative rank error is 1 / SKETCH_ACCURACY, a tenth of the 1% tolerance for tiers.
SKETCH_ACCURACY = 1000

# Maps each segment name to its RFM scores (recency, frequency and monetary tier).
SEGMENTS = {
    "Best Customers": ("444",),
    "High Spending New Customers": ("441", "442"),
    "Low-Spending Active Loyal Customer": ("443", "434", "433", "424"),
    "Churned Best Customers": ("144", "134", "124", "123"),
}
OTHER_SEGMENT = "Others"

CutPoints = Mapping[str, Sequence[Column | float | None]]


def counts_as_order(net_amount: Column) -> Column:
    """Return whether an invoice counts toward frequency: net positive and not a correction."""
    return coalesce(total_as_double(net_amount) > 0, lit(False)) & ~is_correction()


def invoice_net_amounts(
    lines: DataFrame, *group_cols: Column, amount: str | None = None
) -> DataFrame:
    """Return the invoice date, latest line date and net amount per known customer and invoice.

    If the lines are pre-aggregated by invoice header, ``amount`` names the totals column.
    """
    return (
        lines.filter(is_known("customer_id"))
        .groupBy("customer_id", "invoice_no", *group_cols)
        .agg(
            F.min("invoice_date").alias("invoice_date"),
            F.max("invoice_date").alias("latest_line"),
            (sum_totals(amount) if amount else sum_line_amounts()).alias("net"),
        )
    )


def customer_activity(invoices: DataFrame) -> DataFrame:
    """Aggregate the output of ``invoice_net_amounts`` into per-customer metrics.

    Recency is excluded because it depends on other customers.
    """
    return invoices.groupBy("customer_id").agg(
        F.min("invoice_date").alias("first_purchase"),
        F.max("invoice_date").alias("last_purchase"),
        count_if(counts_as_order(col("net"))).alias("frequency"),
        sum_totals("net").alias("monetary"),
        F.max("latest_line").alias("latest_line"),
    )


def with_recency(activity: DataFrame) -> DataFrame:
    """Add days since the last purchase to a materialized ``customer_activity`` result.

    The reference date is the latest line date across all customers.
    """
    reference_date = activity.agg(F.max("latest_line")).scalar()
    return activity.withColumn(
        "recency", datediff(reference_date, "last_purchase")
    ).drop("latest_line")


def rfm_metrics(lines: DataFrame, amount: str | None = None) -> DataFrame:
    """Compute RFM metrics for every known customer in a single scan of the lines."""
    return with_recency(
        materialize(customer_activity(invoice_net_amounts(lines, amount=amount)))
    )


def _approximate_cut_points(metrics: DataFrame) -> DataFrame:
    probabilities = [float(probability) for probability in QUARTILES.values()]
    return metrics.agg(
        *[
            percentile_approx(
                number(metrics, name), probabilities, SKETCH_ACCURACY
            ).alias(name)
            for name in METRICS
        ]
    )


def approximate_quartiles(metrics: DataFrame) -> DataFrame:
    """Estimate the three quartile cut points of each metric in one pass with mergeable sketches."""
    cut_points = [
        struct(
            lit(name).alias("metric"),
            lit(index + 1).alias("quartile"),
            col(name)[index].alias("cut_value"),
        )
        for name in METRICS
        for index in range(len(QUARTILES))
    ]
    return _approximate_cut_points(metrics).select(inline(array(*cut_points)))


def exact_cut_points(metrics: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Return an array of three exact quartiles for each metric, grouped by ``group_cols``."""
    numeric_metrics = metrics.select(
        *group_cols, *[number(metrics, name) for name in METRICS]
    )
    unpivoted = numeric_metrics.unpivot(
        list(group_cols), list(METRICS), "metric", "value"
    )
    return (
        exact_quantiles(unpivoted, [*group_cols, "metric"], "value", QUARTILES)
        .groupBy(*group_cols)
        .agg(
            *[
                F.max(when(col("metric") == name, array(*QUARTILES))).alias(name)
                for name in METRICS
            ]
        )
    )


def _quartile_bucket(
    value: Column, cut_points: Sequence[Column | float | None]
) -> Column:
    """Return 1 plus the number of cut points the value exceeds. Nulls go in the top bucket."""
    return sum(
        (when(value <= cut_point, 0).otherwise(1) for cut_point in cut_points), lit(1)
    )


def score(metrics: DataFrame, cut_points: CutPoints) -> DataFrame:
    """Add the three tiers (4 is best), the concatenated RFM score and the segment name."""
    score_to_segment = create_map(
        *[
            lit(text)
            for name in SEGMENTS
            for code in SEGMENTS[name]
            for text in (code, name)
        ]
    )
    recency, frequency, monetary = (
        _quartile_bucket(number(metrics, name), cut_points[name]) for name in METRICS
    )
    tiers = {"r_tier": 5 - recency, "f_tier": frequency, "m_tier": monetary}
    segment = coalesce(
        try_element_at(score_to_segment, "rfm_score"), lit(OTHER_SEGMENT)
    )
    return (
        metrics.withColumns(tiers)
        .withColumn("rfm_score", concat_ws("", *tiers))
        .withColumn("rfm_segment", segment)
    )


def _collect_cut_points(cut_points: DataFrame) -> CutPoints:
    row = cut_points.first()
    return {name: row[name] or [None] * len(QUARTILES) for name in METRICS}


def rfm_segments(lines: DataFrame, amount: str | None = None) -> DataFrame:
    """Score every known customer against approximate quartiles."""
    metrics = rfm_metrics(lines, amount)
    return score(metrics, _collect_cut_points(_approximate_cut_points(metrics)))


def rfm_segments_strict(lines: DataFrame) -> DataFrame:
    """Score customers deterministically against exact quartiles.

    Lines with placeholder dates are excluded because they would distort recency.
    """
    metrics = rfm_metrics(lines.filter(has_valid_date()))
    return score(metrics, _collect_cut_points(exact_cut_points(metrics)))
