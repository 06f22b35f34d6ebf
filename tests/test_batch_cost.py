"""A single-invoice batch scans a small fraction of a large history and matches a full rebuild."""

import pytest
from pyspark.sql.functions import col, lit, timestamp_seconds

from tests.builders import make_feed_lines, revisions, typed_lines
from tests.comparison import assert_same_rows
from tests.conftest import session_with
from tillroll.functions.money import cast_money_to_double
from tillroll.operators import marts, rfm
from tillroll.plans.restatement import RevisedLedger
from tillroll.plans.upserts import CustomerTotals
from tillroll.schemas import LINE_COLUMNS
from tillroll.sources.scratch import materialize
from tillroll.streaming.totals import CustomerRfm

INVOICES = 400_000
LATE_LINE = {"invoice_no": "1000007", "customer_id": 7, "invoice_date": "2024-06-01"}


@pytest.fixture(scope="module")
def history(spark):
    """Build about fifty months of single-line invoices, numbered chronologically."""
    session = session_with(spark, {"spark.sql.shuffle.partitions": "2"})
    (default_row,) = typed_lines(session, {}).drop("invoice_date").collect()
    columns = {name: lit(value) for name, value in default_row.asDict().items()} | {
        "invoice_no": (col("id") + 1_000_000).cast("string"),
        "customer_id": col("id") % (INVOICES // 2),
        "invoice_date": timestamp_seconds(col("id") * 330 + 1_577_836_800),
    }
    return materialize(
        session.range(INVOICES).withColumns(columns).select(*LINE_COLUMNS)
    )


def measure_read_fraction(spark, directory, action):
    """Return the bytes read by `action` divided by the total Parquet size under `directory`."""
    file_system = getattr(spark._jvm, "org.apache.hadoop.fs.FileSystem")

    def get_bytes_read():
        return sum(stats.getBytesRead() for stats in file_system.getAllStatistics())

    total_bytes = sum(file.stat().st_size for file in directory.rglob("*.parquet"))
    baseline = get_bytes_read()
    action()
    return (get_bytes_read() - baseline) / total_bytes


def with_late_line(history):
    return history.filter("customer_id = 7").union(
        typed_lines(history.sparkSession, LATE_LINE)
    )


def test_customer_totals_update_incrementally(history, tmp_path):
    spark = history.sparkSession
    mart = CustomerTotals(spark, str(tmp_path))
    mart.book(history)
    assert (
        0
        < measure_read_fraction(
            spark, tmp_path, lambda: mart.add("1", make_feed_lines(spark, LATE_LINE))
        )
        < 0.2
    )
    expected = cast_money_to_double(
        marts.customer_totals(marts.order_totals(with_late_line(history)))
    )
    assert_same_rows(
        mart.read().filter("row_state = 'updated'").drop("row_state"), expected
    )


def test_streaming_rfm_metrics_update_incrementally(history, tmp_path):
    spark = history.sparkSession
    job = CustomerRfm(spark, str(tmp_path))
    job.book(history)
    assert (
        0
        < measure_read_fraction(
            spark, tmp_path, lambda: job.store("1", make_feed_lines(spark, LATE_LINE))
        )
        < 0.2
    )
    expected = cast_money_to_double(rfm.rfm_metrics(with_late_line(history)))
    assert_same_rows(job.result().filter("customer_id = 7"), expected)


def test_revisions_merge_incrementally(history, tmp_path):
    spark, affected_months = history.sparkSession, []
    ledger = RevisedLedger(spark, str(tmp_path))
    ledger.book(history)
    revision = revisions(spark, LATE_LINE)
    assert (
        0
        < measure_read_fraction(
            spark, tmp_path, lambda: affected_months.extend(ledger.merge(revision))
        )
        < 0.1
    )
    assert affected_months == ["2020-01", "2024-06"]
    assert ledger.lines.read().count() == INVOICES
