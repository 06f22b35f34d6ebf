"""Customer segmentation, retention and similarity queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillroll.functions.money import cast_money_to_double
from tillroll.operators import growth, retention, rfm, segments, similarity
from tillroll.sources.scratch import generate_scratch_path
from tillroll.sources.tables import read_table, store


def rfm_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recency, frequency and monetary value (RFM) for each known customer."""
    return cast_money_to_double(
        rfm.rfm_metrics(read_table(spark, data_dir, "ledger_lines"))
    )


def rfm_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate RFM quartiles used as tier thresholds."""
    return rfm.approximate_quartiles(rfm_metrics(spark, data_dir))


def rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score customers by approximate quartiles and assign segment names."""
    return cast_money_to_double(
        rfm.rfm_segments(read_table(spark, data_dir, "ledger_lines"))
    )


def rfm_segments_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign deterministic segments using exact quartiles; recency ignores the placeholder date."""
    return cast_money_to_double(
        rfm.rfm_segments_strict(read_table(spark, data_dir, "ledger_lines"))
    )


def rfm_segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize size, activity and revenue share by segment and country."""
    return segments.segment_summary(read_table(spark, data_dir, "ledger_lines"))


def rfm_segment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return each customer's segment history as validity periods, rescored monthly."""
    history_df = segments.segment_history(read_table(spark, data_dir, "ledger_lines"))
    return store(history_df, generate_scratch_path(spark, "segment-history"))


def rfm_segment_migration(
    spark: SparkSession,
    data_dir: str,
    start: str = "2024-01-01",
    end: str = "2025-01-01",
) -> DataFrame:
    """Report how customers and their spend migrated between segments from ``start`` to ``end``."""
    return segments.segment_migration(
        read_table(spark, data_dir, "ledger_lines"), start, end
    )


def rfm_segment_outlook(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 10, 1)
) -> DataFrame:
    """Count the customers in each segment who purchased again in the quarter after scoring."""
    return segments.segment_outlook(read_table(spark, data_dir, "ledger_lines"), cutoff)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention and revenue for customer cohorts defined by first purchase month."""
    return retention.cohort_retention(read_table(spark, data_dir, "ledger_lines"))


def purchase_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute purchase intervals for repeat customers and flag those who are overdue."""
    return retention.purchase_intervals(read_table(spark, data_dir, "ledger_lines"))


def rolling_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact daily counts of new customers and 7-, 30- and 90-day active customers."""
    return retention.rolling_active_customers(
        read_table(spark, data_dir, "ledger_lines")
    )


def customer_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report new, retained, reactivated and churned customers by month, with their revenue."""
    return growth.customer_growth(read_table(spark, data_dir, "ledger_lines"))


def customer_country_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's purchase country history as validity periods."""
    return retention.country_history(read_table(spark, data_dir, "ledger_lines"))


def similar_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customer pairs with high product overlap, such as lookalikes and duplicate accounts."""
    return similarity.similar_customers(read_table(spark, data_dir, "ledger_lines"))
