"""Tests for batch job correctness, failure recovery and idempotent reruns."""

from pathlib import Path

import pytest

from tests.builders import fail_once, make_feed_lines, raw_lines, revisions, typed_lines
from tests.comparison import assert_same_rows, rows_of
from tests.conftest import session_with
from tillroll.functions.money import cast_money_to_double
from tillroll.operators import marts
from tillroll.operators.exports import HEADER
from tillroll.operators.quality import ACCEPTED_VALUES, DataTest, run_tests
from tillroll.plans import refresh
from tillroll.plans.exports import ExportLoader, read_export_files
from tillroll.plans.feed_gate import feed_tests, run_quality_gate
from tillroll.plans.incremental import (
    IncrementalCleaning,
    WatermarkOutOfRangeWarning,
    extract,
    next_watermark,
)
from tillroll.plans.models import DataTestError, build_models, check_models
from tillroll.plans.restatement import MonthlyMart, RevisedLedger
from tillroll.plans.upserts import CustomerTotals, DailyMart, FeedUpserts
from tillroll.schemas import EXPORT_RECORDS_SCHEMA, RAW_LINES_SCHEMA
from tillroll.sources.files import HadoopFileSystem
from tillroll.sources.growing import KeyedTable
from tillroll.sources.scratch import generate_scratch_database_name
from tillroll.sources.tables import (
    Source,
    read_table,
    create_small_dataframe,
    get_table_path,
)
from tillroll.sources.versioned import VersionedTable
from tillroll.sources.warehouse import Warehouse


def list_parquet_files(directory):
    return set(Path(directory).rglob("*.parquet"))


def test_refresh_resumes_in_new_catalog_and_enforces_data_tests(
    spark, small_data, tmp_path, monkeypatch
):
    def make_pipeline():
        source = Source(get_table_path(small_data, "raw_lines"))
        return refresh.RefreshPipeline(
            spark, source, str(tmp_path), generate_scratch_database_name()
        )

    fail_once(monkeypatch, Warehouse, "write", on_call=2)
    with pytest.raises(InterruptedError):
        make_pipeline().run("monday")
    cleaned_files = list_parquet_files(tmp_path / "cleaned")
    assert make_pipeline().run("monday") == ["load", "models", "tests"]
    assert make_pipeline().run("monday") == []
    assert list_parquet_files(tmp_path / "cleaned") == cleaned_files

    warehouse = make_pipeline().warehouse
    files_before = list_parquet_files(tmp_path / "warehouse")
    assert build_models(warehouse, ["analytics"]) == ["invoices_mart"]
    changed_files = files_before ^ list_parquet_files(tmp_path / "warehouse")
    assert {path.parents[2].name for path in changed_files} == {"invoices_mart"}

    countries_df = create_small_dataframe(
        spark, zip(["A", "A", "A", "a", None, None]), "country string"
    )
    warehouse.write("sales_region", countries_df)
    with pytest.raises(DataTestError) as exc_info:
        check_models(warehouse)
    assert exc_info.value.report.count() == 12
    assert set(
        rows_of(exc_info.value.report.filter("NOT passed").drop("model", "passed"))
    ) == {
        ("country", "not_null", 6, 2),
        ("country", "unique", 6, 1),
    }

    fail_once(monkeypatch, refresh, "run_setup")
    with pytest.raises(InterruptedError):
        make_pipeline().run("tuesday")


def test_build_models_rejects_unknown_tag(spark, tmp_path):
    with pytest.raises(ValueError, match="finance"):
        build_models(
            Warehouse(spark, generate_scratch_database_name(), str(tmp_path)),
            ["core", "finance"],
        )


def test_accepted_values_counts_distinct_invalid_values(spark):
    df = create_small_dataframe(spark, zip([1, 3, 3, 4, None]), "size int")
    report_df = run_tests(df, [DataTest(ACCEPTED_VALUES, "size", (1, 2))])
    assert rows_of(report_df) == [("size", "accepted_values", 5, 2, False)]


def test_quality_gate_stores_failing_rows_with_test_name(spark, tmp_path):
    feed_df = make_feed_lines(
        spark, {}, {}, {"line_id": 2}, {"line_id": 3, "country": "X", "quantity": None}
    )
    run_quality_gate(feed_df, feed_tests(typed_lines(spark, {})), str(tmp_path))
    failures_df = spark.read.parquet(str(tmp_path)).select(
        "line_id", "column_name", "test"
    )
    assert sorted(rows_of(failures_df)) == [
        (1, "line_id", "unique"),
        (1, "line_id", "unique"),
        (3, "country", "accepted_values"),
        (3, "quantity", "not_null"),
    ]


def test_watermark_filter_is_pushed_down_to_file_scan(spark, small_data, capsys):
    extract(read_table(spark, small_data, "raw_lines"), "2025-01-01 00:00:00").explain(
        "formatted"
    )
    assert "GreaterThan(invoice_date,2025-01-01 00:00:00)" in capsys.readouterr().out


def test_watermark_is_pushed_down_to_typed_source_and_keeps_fractional_seconds(
    spark, tmp_path, capsys
):
    dates = ["2024-01-01 10:00:00.250", "2024-01-01 10:00:00.500", None]
    typed_lines(spark, *[{"invoice_date": d} for d in dates]).write.parquet(
        str(tmp_path / "typed")
    )
    raw_df = Source(str(tmp_path / "typed")).read(
        spark, RAW_LINES_SCHEMA, keep_times=True
    )
    extracted_df = extract(raw_df, after=dates[0])
    extracted_df.explain("formatted")
    assert "GreaterThan(invoice_date," in capsys.readouterr().out
    assert (extracted_df.count(), next_watermark(extracted_df)) == (
        1,
        "2024-01-01 10:00:00.5",
    )
    assert extract(raw_df, after=next_watermark(extracted_df)).isEmpty()


def test_extract_starts_strictly_after_watermark(spark):
    dates = [
        "2024-01-01 10:00:00",
        "2024-01-01 10:00:01",
        "2024-02-30 10:00:00",
        "soon",
        None,
    ]
    extracted_df = extract(
        raw_lines(spark, *[{"invoice_date": d} for d in dates]), after=dates[0]
    )
    assert (extracted_df.count(), next_watermark(extracted_df)) == (1, dates[1])
    with pytest.raises(ValueError):
        extract(extracted_df, after="yesterday")


def test_incremental_run_appends_exactly_once_after_failure(
    spark, tmp_path, monkeypatch
):
    raw_df = raw_lines(spark, {}, {}, {"invoice_date": "soon"})
    job = IncrementalCleaning(spark, str(tmp_path))
    fail_once(monkeypatch, HadoopFileSystem, "rename")
    with pytest.raises(InterruptedError):
        job.run(raw_df, run_no=1)
    empty_df = job.lines()
    assert (job.mark, empty_df.count()) == (None, 0)

    resumed_job = IncrementalCleaning(spark, str(tmp_path))
    assert [resumed_job.run(raw_df, run_no=1), resumed_job.run(raw_df, run_no=1)] == [
        True,
        False,
    ]
    assert (resumed_job.mark, resumed_job.lines().count()) == ("2024-01-01 10:00:00", 2)
    assert resumed_job.lines().dtypes == empty_df.dtypes
    resumed_job.set_aside_undated(raw_df)
    assert rows_of(resumed_job.undated.read().select("invoice_date")) == [("soon",)]


def test_export_files_load_exactly_once_after_failure(spark, tmp_path, monkeypatch):
    # The truncated record is synthetic test data.
    rows = [
        ("a", 1, HEADER),
        ("a", 2, "1,2,3,4,5,6,7,8"),
        ("a", 3, "1,2,3"),
        ("b", 1, HEADER),
    ]
    loader = ExportLoader(spark, str(tmp_path))
    fail_once(monkeypatch, loader.register, "append")
    with pytest.raises(InterruptedError):
        loader.load(create_small_dataframe(spark, rows, EXPORT_RECORDS_SCHEMA))
    counts_df = loader.load(create_small_dataframe(spark, rows, EXPORT_RECORDS_SCHEMA))
    assert sorted(rows_of(counts_df)) == [("a", 1, 1), ("b", 0, 0)]
    counts_df = loader.load(
        create_small_dataframe(
            spark, [*rows, ("c", 1, ",,,,,,,")], EXPORT_RECORDS_SCHEMA
        )
    )
    assert rows_of(counts_df) == [("c", 1, 0)]
    assert loader.raw.read().count() == 2
    assert rows_of(loader.quarantine.read()) == [("a", 3, "1,2,3")]


def test_export_line_numbers_are_sequential_across_splits(spark, tmp_path):
    files = {
        "long.csv": [HEADER, "", *map(str, range(3000)), "", "0"],
        "short.csv": ["a,b"],
    }
    for name, lines in files.items():
        (tmp_path / name).write_text("\r\n".join(lines))
    session = session_with(spark, {"spark.sql.files.maxPartitionBytes": "2000"})
    actual = rows_of(read_export_files(session, str(tmp_path)))
    assert sorted((Path(path).name, *record) for path, *record in actual) == [
        (name, *record)
        for name, lines in files.items()
        for record in enumerate(lines, start=1)
    ]


@pytest.fixture
def ledger(spark, tmp_path):
    """Return a ledger with invoices 1, 2 and 3, dated January, February and March."""
    invoices = [
        {"invoice_no": month, "invoice_date": f"2024-0{month}-15"} for month in "123"
    ]
    revised_ledger = RevisedLedger(spark, str(tmp_path / "ledger"))
    revised_ledger.book(typed_lines(spark, *invoices))
    return revised_ledger


def test_rewrites_only_affected_months_and_drops_empty_partitions(
    spark, ledger, tmp_path
):
    mart = MonthlyMart(ledger, str(tmp_path / "mart"))
    mart.catch_up()
    march_files = ledger.lines.read(["2024-03"]).inputFiles()
    revisions_df = revisions(
        spark, {"invoice_date": "2024-02-01"}, {"revision_id": 2, "new_lines": []}
    )
    for rewritten_months in (["2024-01", "2024-02"], []):
        assert ledger.merge(revisions_df) == rewritten_months
        mart.catch_up()
        mart_df = mart.table.read().select("sale_month", "items_sold", "rewritten")
        assert sorted(rows_of(mart_df)) == [("2024-02", 6, True), ("2024-03", 1, False)]
    assert sorted(ledger.lines.parts()) == ["2024-02", "2024-03"]
    assert ledger.lines.read(["2024-03"]).inputFiles() == march_files
    assert rows_of(ledger.quarantine.read().select("revision_id", "reason")) == [
        (2, "no_lines")
    ]


def test_stale_revision_does_not_overwrite_interrupted_newer_revision(
    spark, ledger, monkeypatch
):
    fail_once(monkeypatch, VersionedTable, "put_partitions")
    with pytest.raises(InterruptedError):
        ledger.merge(revisions(spark, {"change_kind": "void"}))
    assert ledger.lines.read().count() == 3
    for revision_id in (2, 3):
        ledger.merge(
            revisions(spark, {"revision_id": revision_id, "revised_at": "2024-05-01"})
        )
        assert sorted(rows_of(ledger.lines.read().select("invoice_no"))) == [
            ("2",),
            ("3",),
        ]


@pytest.mark.parametrize(
    "kind, rebuild",
    [(DailyMart, marts.daily_sales), (CustomerTotals, marts.customer_totals)],
)
def test_upserts_match_full_rebuild_after_failure_and_redelivery(
    spark, tmp_path, monkeypatch, kind, rebuild
):
    initial_rows = [
        {},
        {"invoice_no": "0", "invoice_date": "2023-12-01", "customer_id": 3},
    ]
    first_batch = [{"line_id": 1}, {"line_id": 2, "invoice_no": "2", "customer_id": 8}]
    second_batch = [
        {
            "line_id": 3,
            "invoice_no": "2",
            "customer_id": 8,
            "invoice_date": "2024-01-02",
        }
    ]
    undated_row = {"line_id": 4, "invoice_date": None}
    mart = kind(spark, str(tmp_path))
    job = FeedUpserts(spark, str(tmp_path), mart)
    job.book(typed_lines(spark, *initial_rows))

    fail_once(monkeypatch, KeyedTable, "upsert")
    with pytest.raises(InterruptedError):
        job.apply(make_feed_lines(spark, *first_batch, undated_row))
    assert job.apply(
        make_feed_lines(spark, first_batch[0], *second_batch, *second_batch)
    )
    version = mart.table.version
    assert not job.apply(make_feed_lines(spark, *first_batch, undated_row))

    assert mart.table.version == version
    assert job.undated.read().count() == 1
    orders_df = marts.order_totals(
        typed_lines(spark, *initial_rows, *first_batch, *second_batch)
    )
    expected_df = cast_money_to_double(rebuild(orders_df))
    assert_same_rows(mart.read().drop("row_state"), expected_df)


def test_extreme_price_does_not_fail_refresh_or_corrupt_other_totals(spark, tmp_path):
    outlier_row = {"invoice_no": "2", "customer_id": 8, "unit_price": "1e30"}
    raw_lines(
        spark, {"unit_price": "0.1"}, {"unit_price": "0.2"}, outlier_row
    ).write.parquet(str(tmp_path / "raw"))
    pipeline = refresh.RefreshPipeline(
        spark,
        Source(str(tmp_path / "raw")),
        str(tmp_path),
        generate_scratch_database_name(),
    )
    pipeline.run("monday")
    mart_df = pipeline.warehouse.table("customers_mart")
    actual = sorted(
        rows_of(mart_df.select("customer_id", "total_spent", "monetary", "frequency"))
    )
    assert actual == [(7, 0.3, 0.3, 1), (8, 1e30, 1e30, 1)]


def test_watermark_at_sentinel_date_warns_on_every_run(spark, tmp_path):
    job = IncrementalCleaning(spark, str(tmp_path))
    raw_df = raw_lines(spark, {}, {"invoice_date": "2227-01-01 00:00:00"})
    for run_no, has_new_rows in enumerate([True, False], start=1):
        with pytest.warns(WatermarkOutOfRangeWarning):
            assert job.run(raw_df, run_no) == has_new_rows
