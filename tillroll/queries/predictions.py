"""ML queries that train on ledger data before a cutoff and evaluate on later data.

Each saves its model, output rows and report under ``folder``, which defaults to a scratch path.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillroll.learning.clusters import cluster_customers
from tillroll.learning.customers import forecast_spend, predict_churn
from tillroll.learning.demand import forecast_demand
from tillroll.learning.recommendations import recommend
from tillroll.learning.remarks import classify_remarks
from tillroll.learning.return_risk import predict_returns
from tillroll.queries.marts import stg_invoices
from tillroll.sources.scratch import generate_scratch_path
from tillroll.sources.tables import read_table

LAST_QUARTER = date(2024, 10, 1)


def rfm_clusters(spark: SparkSession, data_dir: str, folder: str = "") -> DataFrame:
    """Group customers into five clusters by recency, frequency and spend."""
    lines_df = read_table(spark, data_dir, "ledger_lines")
    return cluster_customers(
        lines_df, folder or generate_scratch_path(spark, "clusters")
    )


def churn_scores(
    spark: SparkSession, data_dir: str, cutoff: date = LAST_QUARTER, folder: str = ""
) -> DataFrame:
    """Predict each customer's probability of no purchase in the quarter starting at the cutoff."""
    lines_df = read_table(spark, data_dir, "ledger_lines")
    return predict_churn(
        lines_df, cutoff, folder or generate_scratch_path(spark, "churn")
    ).rows


def customer_spend_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = LAST_QUARTER, folder: str = ""
) -> DataFrame:
    """Return predicted and actual spend per customer for the quarter starting at the cutoff."""
    lines_df = read_table(spark, data_dir, "ledger_lines")
    return forecast_spend(
        lines_df, cutoff, folder or generate_scratch_path(spark, "spend")
    ).rows


def product_recommendations(
    spark: SparkSession, data_dir: str, cutoff: date = LAST_QUARTER, folder: str = ""
) -> DataFrame:
    """Recommend ten products per customer, excluding those they bought before the cutoff."""
    lines_df = read_table(spark, data_dir, "ledger_lines")
    return recommend(
        lines_df, cutoff, folder or generate_scratch_path(spark, "recommendations")
    ).rows


def product_demand_forecast(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = date(2024, 11, 4),
    folder: str = "",
) -> DataFrame:
    """Return forecast and actual units per product for the four weeks starting at the cutoff."""
    lines_df = read_table(spark, data_dir, "ledger_lines")
    return forecast_demand(
        lines_df, cutoff, folder or generate_scratch_path(spark, "demand")
    ).rows


def invoice_return_risk(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = LAST_QUARTER,
    end: date = date(2024, 12, 1),
    folder: str = "",
) -> DataFrame:
    """Predict the risk of a return within 30 days for each order dated in ``[cutoff, end)``."""
    staged_df = stg_invoices(spark, data_dir)
    return predict_returns(
        staged_df, cutoff, end, folder or generate_scratch_path(spark, "return-risk")
    ).rows


def remark_classifier(
    spark: SparkSession, data_dir: str, folder: str = ""
) -> DataFrame:
    """Train on labelled descriptions and score each description as staff remark or product name."""
    labels_df = read_table(spark, data_dir, "description_labels")
    lines_df = read_table(spark, data_dir, "raw_lines")
    return classify_remarks(
        labels_df, lines_df, folder or generate_scratch_path(spark, "remarks")
    ).rows
