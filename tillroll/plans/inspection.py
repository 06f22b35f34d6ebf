"""Warehouse inspection: control totals, reconciliation and a column catalog."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from tillroll.functions.money import (
    sum_totals,
    subtract_totals,
    total_or_zero,
    sum_or_zero,
    sum_money,
)
from tillroll.glossary import COLUMN_DESCRIPTIONS
from tillroll.plans.models import CLEANED, MODELS
from tillroll.sources.warehouse import Warehouse

# Marts that aggregate disjoint groups of cleaned lines, mapped to their (units, revenue) columns.
ADDITIVE_MARTS = {
    "products_mart": ("total_quantity_sold", "total_revenue"),
    "customers_mart": ("total_items_purchased", "total_spent"),
    "invoices_mart": ("total_items", "invoice_total"),
    "daily_sales": ("items_sold", "daily_revenue"),
    "monthly_sales": ("items_sold", "monthly_revenue"),
}
# Marts store revenue as doubles, which have roughly this relative precision.
REVENUE_TOLERANCE = 1e-15


def control_totals(
    warehouse: Warehouse, control_columns: Mapping[str, str]
) -> DataFrame:
    """Return the row count and control column sum for each given table or view."""
    total_dfs = [
        warehouse.table(table_name).agg(
            lit(table_name).alias("table_name"),
            count("*").alias("num_rows"),
            sum_or_zero(control_col).alias("control_total"),
        )
        for table_name, control_col in control_columns.items()
    ]
    return reduce(DataFrame.unionByName, total_dfs)


def reconcile(warehouse: Warehouse) -> DataFrame:
    """Reconcile each additive mart's units and revenue against the cleaned table.

    Data tests check one table at a time. This catches a mart that is internally valid but stale
    (e.g. after a refresh by tag), or that dropped or duplicated lines.
    """
    has_product_key = (isnotnull("stock_code") & isnotnull("description")).alias(
        "is_named"
    )
    applicable_marts = [
        when(col("is_named") | lit(mart != "products_mart"), mart)
        for mart in ADDITIVE_MARTS
    ]

    def build_aggregations(
        prefix: str, units_col: str, revenue_col: str
    ) -> list[Column]:
        return [
            F.sum(units_col).alias(f"{prefix}_units"),
            sum_money(col(revenue_col)).alias(f"{prefix}_revenue"),
            F.sum(F.abs(revenue_col)).alias("turnover"),
        ]

    totals_df = (
        warehouse.table(CLEANED)
        .groupBy(has_product_key)
        .agg(*build_aggregations("source", "quantity", "sales_amount"))
        .withColumn("model", explode(array_compact(array(*applicable_marts))))
    )
    for mart, measures in ADDITIVE_MARTS.items():
        mart_totals_df = warehouse.table(mart).agg(
            lit(mart).alias("model"), *build_aggregations("model", *measures)
        )
        totals_df = totals_df.unionByName(mart_totals_df, allowMissingColumns=True)

    unit_sums = {name: sum_or_zero(name) for name in ("source_units", "model_units")}
    revenue_sums = {
        name: sum_totals(name) for name in ("source_revenue", "model_revenue")
    }
    totals_match = (unit_sums["source_units"] == unit_sums["model_units"]) & (
        F.abs(total_or_zero(subtract_totals(*revenue_sums.values())))
        <= sum_or_zero("turnover") * REVENUE_TOLERANCE
    )
    return totals_df.groupBy("model").agg(
        *[total.alias(name) for name, total in unit_sums.items()],
        *[total_or_zero(total).alias(name) for name, total in revenue_sums.items()],
        totals_match.alias("agrees"),
    )


def column_catalog(warehouse: Warehouse) -> DataFrame:
    """Return the data type, description and null count of every column in every model."""

    def profile_columns(model_name: str) -> DataFrame:
        model_df = warehouse.table(model_name)
        column_profiles = [
            struct(
                lit(model_name).alias("model"),
                lit(position).alias("position"),
                lit(name).alias("column_name"),
                lit(data_type).alias("data_type"),
                lit(COLUMN_DESCRIPTIONS.get(name)).cast("string").alias("meaning"),
                count("*").alias("num_rows"),
                count_if(isnull(name)).alias("null_count"),
            )
            for position, (name, data_type) in enumerate(model_df.dtypes, start=1)
        ]
        return model_df.agg(array(*column_profiles).alias("columns")).select(
            inline("columns")
        )

    return reduce(
        DataFrame.unionByName, [profile_columns(model.name) for model in MODELS]
    )
