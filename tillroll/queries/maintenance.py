"""Queries that update stored tables from incremental loads, exports, revisions and feed batches."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillroll.functions.lines import timestamp
from tillroll.operators import revisions
from tillroll.plans.exports import ExportLoader
from tillroll.plans.incremental import IncrementalCleaning, extract, next_watermark
from tillroll.plans.restatement import MonthlyMart, RevisedLedger
from tillroll.plans.star import StarSchema
from tillroll.plans.upserts import CustomerTotals, DailyMart, FeedUpserts, Mart
from tillroll.sources.scratch import generate_scratch_path
from tillroll.sources.tables import read_table

log = logging.getLogger(__name__)

END_OF_YEAR = "2024-12-31 23:59:59"
RUN_LIMITS = (END_OF_YEAR, "2025-01-31 23:59:59", None, None)
SECOND_BATCH_FROM = "2025-02-01"


def incremental_extract(
    spark: SparkSession, data_dir: str, watermark: str = END_OF_YEAR
) -> DataFrame:
    """Return the raw lines dated after the watermark, unchanged, and log the next watermark."""
    extracted_df = extract(read_table(spark, data_dir, "raw_lines"), after=watermark)
    log.info("next mark: %s", next_watermark(extracted_df) or watermark)
    return extracted_df


def incremental_clean_append(
    spark: SparkSession, data_dir: str, cutoffs: tuple[str | None, ...] = RUN_LIMITS
) -> DataFrame:
    """Clean and append raw lines in one incremental run per cutoff, and return the final table."""
    raw_df = read_table(spark, data_dir, "raw_lines")
    job = IncrementalCleaning(spark, generate_scratch_path(spark, "incremental"))
    job.set_aside_undated(raw_df)
    for run_number, cutoff in enumerate(cutoffs, start=1):
        job.run(raw_df, run_number, cutoff)
    return job.lines()


def ingest_export_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV exports into raw and quarantine tables, and return the records from both."""
    loader = ExportLoader(spark, generate_scratch_path(spark, "exports"))
    loader.load(read_table(spark, data_dir, "export_records"))
    return loader.records()


def revision_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the monthly impact of the revisions on lines and revenue, without merging them."""
    ledger_df = read_table(spark, data_dir, "ledger_lines")
    return revisions.revision_impact(
        ledger_df, read_table(spark, data_dir, "invoice_revisions")
    )


def _create_ledger(spark: SparkSession, data_dir: str) -> RevisedLedger:
    ledger = RevisedLedger(spark, generate_scratch_path(spark, "ledger"))
    ledger.book(read_table(spark, data_dir, "ledger_lines"))
    return ledger


def merge_invoice_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the ledger, merge the restated and voided invoices into it, and return its lines."""
    ledger = _create_ledger(spark, data_dir)
    ledger.merge(read_table(spark, data_dir, "invoice_revisions"))
    return ledger.lines.read()


def restate_changed_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly sales after applying the revisions, rewriting only the affected months."""
    ledger = _create_ledger(spark, data_dir)
    mart = MonthlyMart(ledger, generate_scratch_path(spark, "monthly"))
    mart.catch_up()
    ledger.merge(read_table(spark, data_dir, "invoice_revisions"))
    mart.catch_up()
    return mart.table.read()


def _apply_feed(spark: SparkSession, data_dir: str, mart: Mart) -> None:
    """Initialize the mart from the ledger, apply the feed in two batches, and replay the second."""
    upserts = FeedUpserts(spark, generate_scratch_path(spark, "feed"), mart)
    upserts.book(read_table(spark, data_dir, "ledger_lines"))
    feed_df = read_table(spark, data_dir, "feed_lines")
    is_first_batch = col("sent_at") < timestamp(SECOND_BATCH_FROM)
    for batch_df in (
        feed_df.filter(is_first_batch),
        feed_df.filter(~is_first_batch),
        feed_df.filter(~is_first_batch),
    ):
        upserts.apply(batch_df)


def upsert_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build daily sales from the ledger, then upsert batches of new, late and redelivered lines."""
    mart = DailyMart(spark, generate_scratch_path(spark, "daily"))
    _apply_feed(spark, data_dir, mart)
    return mart.read()


def upsert_customer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build lifetime customer totals from the ledger, then upsert the feed batches."""
    mart = CustomerTotals(spark, generate_scratch_path(spark, "customers"))
    _apply_feed(spark, data_dir, mart)
    return mart.read()


def star_schema_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ledger and feed as facts with stable customer and product surrogate keys."""
    star_schema = StarSchema(spark, generate_scratch_path(spark, "star"))
    upserts = FeedUpserts(spark, generate_scratch_path(spark, "feed"), star_schema)
    upserts.book(read_table(spark, data_dir, "ledger_lines"))
    for _ in range(2):
        upserts.apply(read_table(spark, data_dir, "feed_lines"))
    return star_schema.read()
