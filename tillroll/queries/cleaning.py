"""Queries that clean raw lines, applying each rule individually or the full pipeline."""

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, count_if, lit

from tillroll.functions.lines import is_known, sale_month, timestamp
from tillroll.functions.money import total_as_double, sum_line_amounts
from tillroll.functions.parsing import parse_timestamp
from tillroll.operators import descriptions, features, fills
from tillroll.operators.cleaning import CleaningRun, fill_invoice_headers
from tillroll.operators.duplicates import changed_lines
from tillroll.operators.stages import preparation_stages
from tillroll.plans.history import run_strict_cleaning, store_cleaned
from tillroll.sources.scratch import (
    materialize,
    generate_scratch_database_name,
    generate_scratch_path,
)
from tillroll.sources.tables import read_table
from tillroll.sources.warehouse import Warehouse


def _read_typed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.coerce_types(read_table(spark, data_dir, "raw_lines"))


def coerce_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the raw numeric and date columns, setting unparseable values to null."""
    return _read_typed_lines(spark, data_dir)


def fill_customer_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast types and fill missing customer IDs from the same invoice, defaulting to -1."""
    return fills.fill(_read_typed_lines(spark, data_dir), fills.CUSTOMER_FILL)


def fill_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing customer IDs, then fill missing countries from the same customer."""
    return fills.fill(fill_customer_id(spark, data_dir), fills.COUNTRY_FILL)


def fill_invoice_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast types and fill missing dates from the same invoice, or with the placeholder date."""
    return fills.fill(_read_typed_lines(spark, data_dir), fills.DATE_FILL)


def fill_unit_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast types and fill missing prices from lines with the same description, defaulting to 0."""
    return fills.fill(_read_typed_lines(spark, data_dir), fills.PRICE_FILL)


def fill_description(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast types and fill missing descriptions by stock code, defaulting to 'Unknown'."""
    return fills.fill(_read_typed_lines(spark, data_dir), fills.DESCRIPTION_FILL)


def fill_invoice_no(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast types and fill customer, date and invoice number; multiple invoice matches fan out."""
    return fill_invoice_headers(_read_typed_lines(spark, data_dir))


def fill_price_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast types and fill missing prices from the product's latest sale as of the invoice date."""
    return fills.fill_price_as_of(_read_typed_lines(spark, data_dir))


def repair_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast types, remap remark lines to the stock code they mention, and drop other remarks."""
    return descriptions.repair_descriptions(_read_typed_lines(spark, data_dir))


def line_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add flag, amount and calendar columns to the ledger lines."""
    return features.line_features(read_table(spark, data_dir, "ledger_lines"))


def historical_clean_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the full raw history, add sales features, store it, and return the stored rows."""
    return store_cleaned(
        read_table(spark, data_dir, "raw_lines"),
        generate_scratch_path(spark, "cleaned"),
    )


def clean_lines_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and store the raw history without join fan-out or silently dropped lines."""
    output_dir = generate_scratch_path(spark, "strict")
    raw_df = read_table(spark, data_dir, "raw_lines")
    return run_strict_cleaning(
        raw_df, f"{output_dir}/cleaned", f"{output_dir}/quarantine"
    )


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the input rows, output rows, filled values and defaulted values per cleaning rule."""
    return CleaningRun(read_table(spark, data_dir, "raw_lines")).audit()


def coinciding_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the (timestamp, customer) keys that fan out during cleaning, and by how many rows."""
    return CleaningRun(read_table(spark, data_dir, "raw_lines")).coincidences()


def saved_stages_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and reload the cleaning and feature pipeline, then apply it to the feed."""
    feed_df = read_table(spark, data_dir, "feed_lines")
    deduplicated_df = materialize(feed_df.drop("sent_at").distinct())
    model_path = generate_scratch_path(spark, "stages")
    preparation_stages().fit(deduplicated_df).save(model_path)
    return PipelineModel.load(model_path).transform(deduplicated_df)


def _is_before_or_undated(cutoff: str) -> Column:
    """Match raw lines whose invoice date is before the cutoff, missing or unparseable."""
    return coalesce(parse_timestamp(col("invoice_date")) < timestamp(cutoff), lit(True))


def reload_changes(
    spark: SparkSession, data_dir: str, cutoff: str = "2025-02-01"
) -> DataFrame:
    """Diff a full reload against a load at the cutoff.

    Returns the cleaned lines that were added or removed, or whose occurrence count changed.
    """
    raw_df = read_table(spark, data_dir, "raw_lines")
    output_dir = generate_scratch_path(spark, "reload")
    previous_df = store_cleaned(
        raw_df.filter(_is_before_or_undated(cutoff)), f"{output_dir}/old"
    )
    return changed_lines(previous_df, store_cleaned(raw_df, f"{output_dir}/new"))


def live_cleaned_view(
    spark: SparkSession, data_dir: str, cutoff: str = "2025-02-01"
) -> DataFrame:
    """Return monthly metrics from a cleaning view before and after an append to its raw table."""
    raw_df = read_table(spark, data_dir, "raw_lines")
    view_name = generate_scratch_database_name()
    warehouse = Warehouse(
        spark, generate_scratch_database_name(), generate_scratch_path(spark, "raw")
    )
    warehouse.write("raw_lines", raw_df.filter(_is_before_or_undated(cutoff)))
    source_df = warehouse.table("raw_lines")
    preparation_stages(lazy=True).fit(source_df).transform(source_df).createTempView(
        view_name
    )

    def snapshot_metrics(read_number: int) -> DataFrame:
        spark.catalog.refreshTable(view_name)
        grouped_by_month = spark.table(view_name).groupBy(
            sale_month().alias("sale_month")
        )
        metrics_df = grouped_by_month.agg(
            count("*").alias("line_count"),
            count_if(~is_known("customer_id")).alias("guest_lines"),
            total_as_double(sum_line_amounts()).alias("revenue"),
        )
        return materialize(metrics_df.select(lit(read_number).alias("read_no"), "*"))

    before_df = snapshot_metrics(1)
    warehouse.append("raw_lines", raw_df.filter(~_is_before_or_undated(cutoff)), cutoff)
    return before_df.union(snapshot_metrics(2))
