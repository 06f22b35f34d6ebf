from datetime import date, timedelta

from tests.builders import typed_lines
from tests.comparison import rows_of
from tillroll.operators import growth


def test_customer_growth_classifies_new_retained_lapsed_and_reactivated(spark):
    monthly_rows = [
        {"invoice_date": f"2024-0{month}-15", "quantity": month} for month in (1, 2, 5)
    ]
    assert sorted(
        rows_of(growth.customer_growth(typed_lines(spark, *monthly_rows)))
    ) == [
        ("2024-01", 1, 0, 0, 0, 2.0, 0.0, 0.0, 0.0),
        ("2024-02", 0, 1, 0, 0, 0.0, 4.0, 0.0, 0.0),
        ("2024-03", 0, 0, 0, 1, 0.0, 0.0, 0.0, 4.0),
        ("2024-05", 0, 0, 1, 0, 0.0, 0.0, 10.0, 0.0),
    ]


def test_revenue_bridge_separates_price_volume_and_assortment_effects(spark):
    last_year = {"invoice_date": "2023-06-01"}
    lines = typed_lines(
        spark,
        last_year | {"quantity": 10},
        {"quantity": 12, "unit_price": 2.5},
        last_year | {"stock_code": "11"},
        {"stock_code": "12", "quantity": 4},
    )
    assert rows_of(growth.revenue_bridge(lines, 2024)) == [
        ("Aldermoor", 22.0, 6.0, 4.0, 8.0, -2.0, 38.0)
    ]


def test_revenue_outlier_does_not_mask_later_anomaly(spark):
    mondays = [date(2024, 1, 1) + timedelta(weeks=week) for week in range(11)]
    units = [49, 51] * 4 + [5000, 50, 1]
    lines = typed_lines(
        spark,
        *[{"invoice_date": str(day), "quantity": n} for day, n in zip(mondays, units)],
    )
    actual = sorted(
        rows_of(growth.revenue_anomalies(lines).select("sale_date", "revenue"))
    )
    assert actual == [(mondays[8], 10000.0), (mondays[10], 2.0)]


def test_extreme_price_does_not_distort_other_revenue_bridge_effects(spark):
    lines = typed_lines(
        spark,
        {"invoice_date": "2023-06-01", "quantity": 10},
        {"quantity": 12, "unit_price": 2.5},
        {"stock_code": "12", "unit_price": 1e30},
    )
    assert rows_of(growth.revenue_bridge(lines, 2024)) == [
        ("Aldermoor", 20.0, 6.0, 4.0, 1e30, 0.0, 1e30)
    ]
