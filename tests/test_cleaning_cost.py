"""Cleaning shuffles only the lines it may modify, even when no lookup table can be broadcast."""

import pytest

from tests.builders import make_large_history, raw_lines
from tests.comparison import assert_same_rows, rows_of
from tillroll.operators import cleaning, features, stages

DIRTY_LINES = [
    *[
        {name: None}
        for name in ("invoice_no", "invoice_date", "customer_id", "country")
    ],
    *[{"description": text} for text in (None, "got wet", "11", "came coded as 12")],
    {"unit_price": None},
    {"invoice_no": "guest", "customer_id": None, "country": None, "invoice_date": None},
    {"invoice_no": "twin", "customer_id": 9},
]


@pytest.fixture
def assert_few_lines_move(spark, shuffling_spark, largest_shuffle):
    def check(clean_fn):
        raw = make_large_history(raw_lines, shuffling_spark, *DIRTY_LINES)
        cleaned, shuffled_rows = largest_shuffle(lambda: clean_fn(raw))
        assert 0 < shuffled_rows < 2000
        assert_same_rows(
            cleaned, clean_fn(make_large_history(raw_lines, spark, *DIRTY_LINES))
        )

    return check


def test_cleaning_does_not_shuffle_valid_lines(assert_few_lines_move):
    assert_few_lines_move(cleaning.clean_lines)


def test_filling_invoice_headers_does_not_shuffle_valid_lines(assert_few_lines_move):
    assert_few_lines_move(
        lambda raw: cleaning.fill_invoice_headers(features.coerce_types(raw))
    )


def test_lazy_cleaning_does_not_shuffle_valid_lines(assert_few_lines_move):
    assert_few_lines_move(stages.CleaningStage(lazy=True).transform)


def test_strict_cleaning_does_not_shuffle_valid_lines(assert_few_lines_move):
    assert_few_lines_move(lambda raw: cleaning.CleaningRun(raw, strict=True).lines())
    assert_few_lines_move(lambda raw: cleaning.CleaningRun(raw, strict=True).dropped())


def test_header_is_stored_twice_only_when_changed_by_a_fill(spark, monkeypatch):
    original_materialize = cleaning.materialize
    materialized_dfs = []

    def materialize_spy(df):
        materialized_dfs.append(original_materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr(cleaning, "materialize", materialize_spy)
    null_invoice_row = {"invoice_no": None, "customer_id": 8}
    cleaned = cleaning.clean_lines(
        raw_lines(spark, {}, {"customer_id": None}, null_invoice_row)
    )
    headers = next(df for df in materialized_dfs if "header" in df.columns)
    assert (headers.count(), headers.filter("header IS NOT NULL").count()) == (3, 1)
    expected = [("1", 7), ("1", 7), ("2727272727", 8)]
    assert sorted(rows_of(cleaned.select("invoice_no", "customer_id"))) == expected
