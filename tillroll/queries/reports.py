"""Dashboard reports on sales by country and time period."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import growth, reports, sketches
from tillroll.sources.scratch import generate_scratch_path
from tillroll.sources.tables import read_table, store


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales and returns by country and month, with all subtotals."""
    return reports.sales_cube(read_table(spark, data_dir, "ledger_lines"))


def monthly_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly revenue, order value, refund and guest shares, and MoM and YoY growth."""
    return reports.monthly_kpis(read_table(spark, data_dir, "ledger_lines"))


def daily_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gap-filled daily revenue per country, with moving average, YTD and prior year."""
    return reports.daily_revenue_trend(read_table(spark, data_dir, "ledger_lines"))


def revenue_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect days when a country's revenue is an outlier for that weekday."""
    return growth.revenue_anomalies(read_table(spark, data_dir, "ledger_lines"))


def revenue_bridge(spark: SparkSession, data_dir: str, year: int = 2024) -> DataFrame:
    """Decompose each country's YoY revenue change into price, volume and assortment effects."""
    return growth.revenue_bridge(read_table(spark, data_dir, "ledger_lines"), year)


def weekday_hour_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders and revenue by weekday and hour."""
    return reports.weekday_hour_sales(read_table(spark, data_dir, "ledger_lines"))


def top_products_by_country_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten best-selling products per country and month."""
    return reports.top_products_by_country_month(
        read_table(spark, data_dir, "ledger_lines")
    )


def approx_period_distincts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct order and customer counts per period using only stored daily sketches."""
    daily_sketches_df = sketches.daily_sketches(
        read_table(spark, data_dir, "ledger_lines")
    )
    return sketches.period_distincts(
        store(daily_sketches_df, generate_scratch_path(spark, "daily-sketches"))
    )


def approx_invoice_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate order value quantiles per country and month."""
    return sketches.invoice_quantiles(read_table(spark, data_dir, "ledger_lines"))
