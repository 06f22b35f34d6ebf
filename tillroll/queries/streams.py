"""Queries that replay a stored table through a streaming job, restarting it between batches."""

import logging

from pyspark.sql import DataFrame, SparkSession

from tillroll.sources.scratch import generate_scratch_path
from tillroll.sources.tables import read_table
from tillroll.streaming.job import StreamJob, replay
from tillroll.streaming.landing import HistoryFill, LineLanding, TypedIngest
from tillroll.streaming.matching import ReturnMatching
from tillroll.streaming.sessions import OrderSessions
from tillroll.streaming.totals import (
    CustomerRfm,
    DailySales,
    InvoiceTotals,
    TrendingProducts,
)

log = logging.getLogger(__name__)


def _run_stream_job(
    job: StreamJob, data_dir: str, table: str = "feed_lines"
) -> DataFrame:
    replay(job, read_table(job.spark, data_dir, table))
    return job.result()


def stream_typed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast raw lines and derive features on ingest, flagging lines with malformed values."""
    return _run_stream_job(
        TypedIngest(spark, generate_scratch_path(spark, "ingest")),
        data_dir,
        "raw_lines",
    )


def stream_dedup_late_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each feed line exactly once, deduplicating resends and flagging late lines."""
    job = LineLanding(spark, generate_scratch_path(spark, "landing"))
    inbox = replay(job, read_table(spark, data_dir, "feed_lines"))
    log.info("copies discarded: %d", job.discarded_copies(inbox))
    return job.result()


def stream_fill_from_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute the feed's missing customers, countries, product names and prices from the ledger."""
    job = HistoryFill(spark, generate_scratch_path(spark, "fill"))
    job.book(read_table(spark, data_dir, "ledger_lines"))
    return _run_stream_job(job, data_dir)


def stream_invoice_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate lines that arrive separately into invoice headers and totals."""
    return _run_stream_job(
        InvoiceTotals(spark, generate_scratch_path(spark, "invoices")), data_dir
    )


def stream_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate daily sales per country."""
    return _run_stream_job(
        DailySales(spark, generate_scratch_path(spark, "daily")), data_dir
    )


def stream_customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap each customer's RFM metrics from the ledger, then update them from the feed."""
    job = CustomerRfm(spark, generate_scratch_path(spark, "rfm"))
    job.book(read_table(spark, data_dir, "ledger_lines"))
    return _run_stream_job(job, data_dir)


def stream_return_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match returns to sales from the previous 30 days, regardless of arrival order."""
    return _run_stream_job(
        ReturnMatching(spark, generate_scratch_path(spark, "matching")), data_dir
    )


def stream_trending_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by units sold in each one-week sliding window."""
    return _run_stream_job(
        TrendingProducts(spark, generate_scratch_path(spark, "trending")), data_dir
    )


def stream_order_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each customer's split and follow-up orders into shopping sessions."""
    return _run_stream_job(
        OrderSessions(spark, generate_scratch_path(spark, "sessions")), data_dir
    )
