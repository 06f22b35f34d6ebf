"""Warehouse model queries and their stricter variants, computed directly from the ledger."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import allocation, marts, netting, pairing, returns, rfm
from tillroll.queries.cleaning import line_features
from tillroll.sources.scratch import materialize
from tillroll.sources.tables import read_table


def _orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.order_totals(read_table(spark, data_dir, "ledger_lines"))


def stg_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage lines and their features for known customers, excluding shipping and rebates."""
    return marts.staged_invoices(line_features(spark, data_dir))


def returns_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all matching sale-return pairs and all unmatched lines."""
    return returns.returns_analysis(stg_invoices(spark, data_dir))


def clean_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sales fact table, repeating each sale line per matched return on its invoice."""
    staged_df = stg_invoices(spark, data_dir)
    return returns.clean_sales(staged_df, returns.count_pairs_from_lines(staged_df))


def sales_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sales fact rows per country."""
    return returns.sales_region_from_lines(stg_invoices(spark, data_dir))


def returns_paired(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match returns to sales one-to-one, retaining valid sales and orphan returns."""
    return pairing.returns_paired(stg_invoices(spark, data_dir))


def clean_sales_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each staged sale line exactly once, flagging those that were returned."""
    return pairing.clean_sales_strict(stg_invoices(spark, data_dir))


def returns_fifo_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate returned units to the customer's earlier purchases of the product in FIFO order."""
    return allocation.allocate_returns(stg_invoices(spark, data_dir))


def net_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute units and revenue net of returns per order and product."""
    return netting.net_sales(stg_invoices(spark, data_dir))


def returns_by_sale_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count units returned within 7, 30 and 90 days and in total, by month of sale."""
    return netting.returns_by_sale_month(stg_invoices(spark, data_dir))


def products_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders, units and revenue per stock code and description."""
    return marts.products_mart(read_table(spark, data_dir, "ledger_lines"))


def product_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute net revenue per stock code."""
    return marts.product_sales(read_table(spark, data_dir, "ledger_lines"))


def customers_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's lifetime totals, RFM metrics and segment."""
    orders_df = materialize(_orders(spark, data_dir))
    return marts.customers_mart(orders_df, rfm.rfm_segments(orders_df, amount="amount"))


def invoices_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the line count, units and total amount per invoice."""
    return marts.invoices_mart(_orders(spark, data_dir))


def daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders, customers, units and revenue per day."""
    return marts.daily_sales(_orders(spark, data_dir))


def monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders, customers, units and revenue per month."""
    return marts.monthly_sales(_orders(spark, data_dir))
