import json
import re
from pathlib import Path

import pytest

from tests.builders import make_feed_lines, raw_lines, typed_lines
from tests.comparison import rows_of
from tillroll.cli import main, discover_queries
from tillroll.operators.features import line_features
from tillroll.sources.scratch import generate_scratch_database_name
from tillroll.sources.tables import get_table_path


@pytest.fixture
def run(spark, capsys):
    def run_command(*args, status=0):
        assert main([str(arg) for arg in args]) == status
        return json.loads(capsys.readouterr().out)

    return run_command


def test_every_query_is_documented():
    assert all(query.__doc__ for query in discover_queries().values())
    guide = (Path(__file__).parents[1] / "QUERIES.md").read_text(encoding="utf-8")
    assert set(re.findall(r"^- `(\w+)`", guide, re.MULTILINE)) == set(
        discover_queries()
    )


def test_query_writes_to_output_directory(run, small_data, tmp_path):
    assert (
        run("query", "weekday_hour_sales", small_data, tmp_path / "out")["rows"] == 168
    )


def test_query_accepts_parameters(run, spark, small_data, tmp_path):
    args = "query", "product_demand_forecast", small_data, tmp_path / "out", "--set"
    with pytest.raises(SystemExit, match="cutoff, folder"):
        run(*args, "weeks", "2")
    run(*args, "cutoff", "2024-03-04", "--set", "folder", tmp_path / "kept")
    first_week, *_ = sorted(
        rows_of(spark.read.parquet(str(tmp_path / "out")).select("week_start"))
    )
    assert str(*first_week) == "2024-03-04"
    assert (tmp_path / "kept" / "reports").exists()


def test_setup_supports_strict_mode_and_custom_keywords(run, spark, tmp_path):
    names = "raw", "cleaned", "rfm", "dropped"
    raw_path, cleaned_path, rfm_path, dropped_path = (
        str(tmp_path / name) for name in names
    )
    tea_set_rows = [{"invoice_no": number, "description": "TEA SET"} for number in "12"]
    raw_lines(spark, *tea_set_rows, {}).write.parquet(raw_path)
    report = run(
        "setup",
        raw_path,
        cleaned_path,
        rfm_path,
        "--strict",
        dropped_path,
        "--keywords",
        "mug",
    )
    assert report["processed_rows"] == 3
    assert [
        spark.read.parquet(path).count()
        for path in (cleaned_path, dropped_path, rfm_path)
    ] == [2, 1, 1]


def test_gate_command_reports_failed_data_tests(run, spark, tmp_path):
    typed_lines(spark, {}).write.parquet(str(tmp_path / "ledger"))
    make_feed_lines(spark, {}, {}, {"line_id": 2, "country": "X"}).write.parquet(
        str(tmp_path / "batch")
    )
    report = run(
        "gate", tmp_path / "ledger", tmp_path / "batch", tmp_path / "failures", status=1
    )
    assert report == {
        "error": "failed data tests: accepted_values country, unique line_id"
    }


def test_failed_data_test_sets_exit_status(run, spark, tmp_path):
    line_features(typed_lines(spark, {"invoice_no": None})).write.parquet(
        str(tmp_path / "lines")
    )
    warehouse_args = generate_scratch_database_name(), tmp_path / "warehouse"
    assert run("load", *warehouse_args, "--table", tmp_path / "lines", "cleaned") == {
        "cleaned": 1
    }
    report = run("models", *warehouse_args, "--tags", "analytics", status=1)
    assert "invoices_mart.invoice_no" in report["error"]


def test_export_load_is_idempotent(run, odd_data, tmp_path):
    args = "exports", get_table_path(odd_data, "export_records"), tmp_path
    assert run(*args) == {"accepted": 10, "rejected": 18}
    assert run(*args) == {"accepted": 0, "rejected": 0}


def test_stream_bootstrapped_from_history_requires_ledger_option(run, tmp_path):
    with pytest.raises(SystemExit, match="--ledger"):
        run("stream", "customer-rfm", tmp_path / "inbox", tmp_path / "job")


def test_landing_stream_reports_dropped_duplicates(run, spark, tmp_path):
    make_feed_lines(spark, {}, {}, {}, {"line_id": 2}).write.parquet(
        str(tmp_path / "inbox")
    )
    assert (
        run("stream", "landing", tmp_path / "inbox", tmp_path / "job")[
            "discarded_copies"
        ]
        == 2
    )
