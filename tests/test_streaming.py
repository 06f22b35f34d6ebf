"""Streaming jobs handle late data, duplicate messages, empty batches and mid-batch failures."""

import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import (
    parse_datetime,
    fail_once,
    make_feed_lines,
    raw_lines,
    typed_lines,
)
from tests.comparison import rows_of
from tillroll.streaming.job import drop_local_duplicates
from tillroll.streaming.landing import HistoryFill, LineLanding, TypedIngest
from tillroll.streaming.matching import ReturnMatching
from tillroll.streaming.sessions import OrderSessions
from tillroll.streaming.totals import (
    CustomerRfm,
    DailySales,
    InvoiceTotals,
    TrendingProducts,
)


@pytest.fixture
def deliver(tmp_path, monkeypatch):
    """Return a helper that writes a batch to the input directory and processes it.

    With ``replay``, the job fails after writing its output but before checkpointing, then restarts.
    """
    input_path = str(tmp_path / "inbox")

    def write_and_process(job, df, replay=False):
        df.coalesce(1).write.mode("append").parquet(input_path)
        if replay:
            original_store = job.store

            def store_then_fail(batch_label, batch_df):
                original_store(batch_label, batch_df)
                raise InterruptedError("stopped for the test")

            with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
                patch.setattr(job, "store", store_then_fail)
                job.drain(input_path)
        job.drain(input_path)
        return input_path

    return write_and_process


def test_landing_drops_duplicates_regardless_of_lateness(spark, tmp_path, deliver):
    job = LineLanding(spark, str(tmp_path))
    on_time = {"sent_at": "2024-01-03 10:00:00"}
    late = {"sent_at": "2024-01-03 10:00:01"}
    deliver(
        job,
        make_feed_lines(
            spark, on_time, on_time, {"line_id": 9, "sent_at": "2030-01-01"}
        ),
    )
    input_path = deliver(
        job, make_feed_lines(spark, on_time, late | {"line_id": 2}), replay=True
    )
    actual = sorted(rows_of(job.result().select("line_id", "timeliness")))
    assert actual == [(1, "on_time"), (2, "late"), (9, "late")]
    assert job.discarded_copies(input_path) == 2


def test_hot_key_is_deduplicated_within_each_partition(spark):
    skewed_df = spark.range(9000, numPartitions=3).selectExpr(
        "if(id % 3 = 0, 0, id) AS line_id"
    )
    deduped_df = drop_local_duplicates(
        skewed_df.selectExpr("line_id", "-line_id AS payload")
    )
    unique_rows = [(line_id, -line_id) for line_id in range(9000) if line_id % 3]
    assert sorted(rows_of(deduped_df)) == [(0, 0)] * 3 + unique_rows


def test_typed_ingest_writes_exactly_once_after_failure_between_sinks(
    spark, tmp_path, deliver, monkeypatch
):
    job = TypedIngest(spark, str(tmp_path))
    fail_once(monkeypatch, job.quarantine, "append")
    with pytest.raises(StreamingQueryException):
        deliver(job, raw_lines(spark, {}, {}, {"quantity": "six", "unit_price": ""}))
    deliver(job, raw_lines(spark, {"quantity": None}))
    assert job.typed.read().count() == 3
    quarantined_df = job.quarantine.read().select("raw.quantity", "bad_fields")
    assert rows_of(quarantined_df) == [("six", "quantity,unit_price")]


def test_imputed_description_is_used_to_impute_price(spark, tmp_path, deliver):
    job = HistoryFill(spark, str(tmp_path))
    job.book(
        typed_lines(spark, {"unit_price": 0.0}, {"customer_id": -1, "unit_price": 3.0})
    )
    null_fields = dict.fromkeys(["description", "unit_price", "customer_id", "country"])
    deliver(job, make_feed_lines(spark, null_fields), replay=True)
    assert rows_of(job.result().select(*null_fields)) == [("MUG", 3.0, -1, "Unknown")]


def test_late_line_updates_invoice_totals(spark, tmp_path, deliver):
    job = InvoiceTotals(spark, str(tmp_path))
    deliver(job, make_feed_lines(spark, {"customer_id": None}))
    assert rows_of(job.result().select("customer_id", "line_count")) == [(-1, 1)]
    deliver(job, make_feed_lines(spark, {"line_id": 2}), replay=True)
    assert rows_of(job.result().select("customer_id", "line_count")) == [(7, 2)]


def test_daily_sales_counts_order_once_across_batches(spark, tmp_path, deliver):
    job = DailySales(spark, str(tmp_path))
    deliver(job, make_feed_lines(spark, {}))
    deliver(job, make_feed_lines(spark, {"line_id": 2}), replay=True)
    deliver(job, make_feed_lines(spark, {}))
    assert rows_of(job.result().drop("sale_date")) == [("Aldermoor", 1, 1, 2, 4.0)]


def test_late_line_can_cancel_and_backdate_order(spark, tmp_path, deliver):
    job = CustomerRfm(spark, str(tmp_path))
    job.book(typed_lines(spark, {"customer_id": 8}, {"invoice_no": "0"}))
    columns = "customer_id", "frequency", "recency"
    deliver(job, make_feed_lines(spark, {"invoice_date": "2024-01-11"}))
    assert sorted(rows_of(job.result().select(*columns))) == [(7, 2, 0), (8, 1, 10)]
    backdated = {"line_id": 2, "quantity": -1, "invoice_date": "2023-12-25"}
    deliver(job, make_feed_lines(spark, backdated), replay=True)
    assert sorted(rows_of(job.result().select(*columns))) == [(7, 1, 10), (8, 1, 10)]


def test_late_line_reranks_only_affected_windows(spark, tmp_path, deliver):
    job = TrendingProducts(spark, str(tmp_path))
    deliver(job, make_feed_lines(spark, {"invoice_date": "2024-01-10"}))
    late_line = {
        "line_id": 2,
        "stock_code": "11",
        "quantity": 5,
        "invoice_date": "2024-01-08",
    }
    deliver(job, make_feed_lines(spark, late_line), replay=True)
    top_products = sorted(rows_of(job.result().filter("product_rank = 1")))
    assert [row[2] for row in top_products] == ["11"] * 7 + ["10"] * 2
    assert job.result().count() == 14


def test_matches_return_that_arrives_before_sale(spark, tmp_path, deliver):
    job = ReturnMatching(spark, str(tmp_path))
    refund = {"invoice_no": "C2", "quantity": -1}
    dates = {
        2: "2024-01-31 10:00:00",
        3: "2024-01-31 10:00:01",
        4: "2024-01-01 09:59:59",
    }
    refunds = [
        refund | {"line_id": line_id, "invoice_date": ts}
        for line_id, ts in dates.items()
    ]
    deliver(job, make_feed_lines(spark, *refunds))
    deliver(job, make_feed_lines(spark, {}, refund | {"line_id": 5}), replay=True)
    deliver(job, make_feed_lines(spark, {}))
    matches_df = job.result().select("sale_line_id", "return_line_id")
    assert sorted(rows_of(matches_df)) == [(1, 2), (1, 5)]


def test_late_line_merges_two_sessions(spark, tmp_path, deliver):
    job = OrderSessions(spark, str(tmp_path))
    times = enumerate(
        ["08:00:00", "09:40:00", "10:00:00", "11:00:00", "11:30:01", "10:30:00"]
    )
    lines = [
        {"line_id": line_id, "invoice_date": f"2024-01-01 {time}"}
        for line_id, time in times
    ]
    deliver(job, make_feed_lines(spark, *lines[:-1]))
    assert job.result().count() == 4
    deliver(job, make_feed_lines(spark, lines[-1]), replay=True)
    assert sorted(
        rows_of(job.result().select("session_start", "orders_count", "line_count"))
    ) == [
        (parse_datetime("2024-01-01 08:00:00"), 1, 1),
        (parse_datetime("2024-01-01 09:40:00"), 1, 4),
        (parse_datetime("2024-01-01 11:30:01"), 1, 1),
    ]
