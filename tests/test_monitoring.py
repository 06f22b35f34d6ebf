"""Monitoring reports flag real issues without false positives."""

from datetime import date, timedelta

from tests.builders import raw_lines, revisions, typed_lines
from tests.comparison import rows_of
from tillroll.operators.cleaning import CleaningRun
from tillroll.operators.drift import weekly_drift
from tillroll.operators.products import sales_gaps
from tillroll.operators.revisions import revision_impact


def test_prices_in_cents_cause_only_price_drift(spark):
    new_lines = typed_lines(
        spark, *[{"unit_price": p} for p in (3.9, 200.0, 200.0, 200.0, None)]
    )
    drift_df = weekly_drift(new_lines, typed_lines(spark, {})).drop("week_start")
    assert sorted(rows_of(drift_df)) == [
        ("country", 5, 0.0, 0.0),
        ("hour", 5, 0.0, 0.0),
        ("quantity", 5, 0.0, 0.0),
        ("unit_price", 4, 0.75, 0.75),
    ]


def test_sales_gaps_count_only_trading_days(spark):
    trading_days = [
        date(2024, 12, 1) + timedelta(day) for day in [*range(25), *range(60, 85)]
    ]
    sale_dates = {
        "steady": trading_days,
        "slow": trading_days[::9],
        "sold out": trading_days[:20] + trading_days[30:],
        "delisted": trading_days[:42],
    }
    lines = [
        {"stock_code": c, "invoice_date": str(d)}
        for c, days in sale_dates.items()
        for d in days
    ]
    assert sorted(rows_of(sales_gaps(typed_lines(spark, *lines)))) == [
        ("delisted", trading_days[41], None, 8, 8.0),
        ("sold out", trading_days[19], trading_days[30], 10, 10.0),
    ]


def test_invoice_date_revision_affects_only_old_and_new_months(spark):
    ledger_df = typed_lines(
        spark, {}, {"invoice_no": "3", "invoice_date": "2024-03-01"}
    )
    impact_df = revision_impact(
        ledger_df, revisions(spark, {"invoice_date": "2024-02-01"})
    )
    assert sorted(rows_of(impact_df)) == [
        ("2024-01", 1, 0, 2.0, 0.0, -1.0),
        ("2024-02", 0, 1, 0.0, 10.0, None),
    ]


def test_coincidences_report_predicts_rows_added_by_cleaning(spark):
    raw_df = raw_lines(
        spark, *[{"invoice_no": number} for number in ("1", "1", "2", "3", None)]
    )
    cleaning_run = CleaningRun(raw_df)
    assert rows_of(cleaning_run.coincidences().select("invoices", "added_rows")) == [
        (3, 10)
    ]
    assert cleaning_run.lines().count() == 5 + 10
