"""Product queries for revenue, pricing, returns and market basket analysis."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import baskets, products
from tillroll.sources.tables import read_table


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all products by net revenue and assign ABC classes by cumulative share."""
    return products.abc_classes(read_table(spark, data_dir, "ledger_lines"))


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each product's price periods from its invoice lines."""
    return products.price_history(read_table(spark, data_dir, "ledger_lines"))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find purchases priced above eight times or below one eighth of the product's median."""
    return products.price_outliers(read_table(spark, data_dir, "ledger_lines"))


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each product's price elasticity of demand from ordered quantities."""
    return products.price_elasticity(read_table(spark, data_dir, "ledger_lines"))


def product_return_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's return rates by units and by value."""
    return products.return_rates(read_table(spark, data_dir, "ledger_lines"))


def product_sales_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect likely stock-outs: periods with no sales of a product that had sold steadily."""
    return products.sales_gaps(read_table(spark, data_dir, "ledger_lines"))


def stock_code_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group renamed and recoded products into families so their sales can be aggregated."""
    return products.stock_code_families(read_table(spark, data_dir, "ledger_lines"))


def basket_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confidence and lift for product pairs that co-occur in at least five baskets."""
    return baskets.basket_pairs(read_table(spark, data_dir, "ledger_lines"))


def frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine all frequent itemsets from orders as candidates for product bundles."""
    return baskets.frequent_itemsets(read_table(spark, data_dir, "ledger_lines"))


def product_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score products by their centrality in the co-purchase graph."""
    return baskets.product_rank(basket_pairs(spark, data_dir))
