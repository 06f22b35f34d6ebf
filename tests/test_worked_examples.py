"""Report tests with hand-computed expected results, covering ties, nulls and boundary values.

Unless overridden, each row is one MUG (code 10) at 2.0 for customer 7 on 1 January 2024. The
malformed values are synthetic.
"""

from datetime import date

import pytest

from tests.builders import make_feed_lines, raw_lines, typed_lines
from tests.comparison import rows_of
from tillroll.operators import (
    baskets,
    descriptions,
    feed,
    marts,
    netting,
    products,
    profiling,
    reports,
    retention,
    rfm,
    segments,
)
from tillroll.operators.cleaning import CleaningRun
from tillroll.operators.features import coerce_types, line_features

SENTINEL_DATE = "2227-01-01"
BEST = "Best Customers"
CHURNED = "Churned Best Customers"
OTHERS = "Others"


def rows(columns, *values):
    """Build row dicts for the builders from space-separated column names and one tuple per row."""
    return [dict(zip(columns.split(), row, strict=True)) for row in values]


def assert_rows(df, *expected):
    def round_row(row):
        return tuple(
            round(value, 9) + 0.0 if isinstance(value, float) else value
            for value in row
        )

    assert sorted(map(round_row, rows_of(df)), key=str) == sorted(
        map(round_row, expected), key=str
    )


def day(month, day_of_month=1, year=2024):
    return date(year, month, day_of_month)


def test_cleaning_audit(spark):
    next_day = "2024-01-02 10:00:00"
    raw_df = raw_lines(
        spark,
        {},
        {
            "customer_id": None,
            "country": None,
            "invoice_date": "soon",
            "unit_price": None,
        },
        {"invoice_no": "2", "description": "came coded as 10", "stock_code": "11"},
        {"invoice_no": None},
        {
            "invoice_no": "3",
            "description": "damaged",
            "customer_id": None,
            "country": None,
        },
        {
            "invoice_no": "4",
            "description": None,
            "invoice_date": None,
            "unit_price": None,
        },
        {"invoice_no": None, "invoice_date": next_day},
    )
    assert_rows(
        CleaningRun(raw_df).audit().drop("step"),
        (1, 7, 7, 1, 1),
        (2, 7, 7, 1, 1),
        (3, 7, 7, 1, 1),
        (4, 7, 7, 1, 1),
        (5, 7, 5, 1, 0),
        (6, 5, 5, 1, 0),
        (7, 5, 9, 2, 1),
    )


def test_raw_column_profile(spark):
    values = [
        ("6", None),
        ("6", None),
        ("  ", None),
        ("  ", None),
        ("sÉÉx", None),
        (None, None),
    ]
    profile_df = profiling.column_profile(
        raw_lines(spark, *rows("quantity country", *values))
    )
    assert_rows(
        profile_df.filter("column_name IN ('quantity', 'country')"),
        ("quantity", 6, 1, 2, 3, 3, 4, "  ", 2),
        ("country", 6, 6, 0, 0, 0, None, None, 0),
    )


def test_duplicate_lines(spark):
    values = [
        ("6", "MUG"),
        ("6.0", "MUG"),
        ("6", "MUG"),
        ("6", "mug"),
        (None, None),
        ("x", None),
    ]
    lines = coerce_types(raw_lines(spark, *rows("quantity description", *values)))
    actual = profiling.duplicate_lines(lines)
    assert_rows(
        actual.select("quantity", "copies", "excess_amount"),
        (6, 3, 24.0),
        (None, 2, None),
    )


def test_fill_conflicts(spark):
    conflicts = [("1", 7), ("1", 7), ("1", 8), ("1", None)]
    non_conflicts = [
        ("2", 7),
        ("2", None),
        ("3", 7),
        ("3", 8),
        (None, 7),
        (None, 8),
        (None, None),
    ]
    lines = typed_lines(
        spark, *rows("invoice_no customer_id", *conflicts, *non_conflicts)
    )
    assert_rows(profiling.fill_conflicts(lines), ("customer_id", "1", 2, 3, 1))


def test_country_fill_accuracy_includes_imputed_customers_and_guests(spark):
    known = [("1", 7, "A"), ("1", None, "A"), ("2", 8, "C")]
    guests = [("3", None, "A"), ("4", None, "B"), ("5", None, "B"), ("6", None, None)]
    lines = typed_lines(spark, *rows("invoice_no customer_id country", *known, *guests))
    actual = profiling.fill_accuracy(lines).filter("filled_column = 'country'")
    assert_rows(actual, ("country", "customer_id", 6, 5, 0.4, 0.8))


def test_repair_losses_counts_retained_rows_under_corrected_stock_code(spark):
    remapped_source = [
        ("20", "TEA SET", 3.0),
        ("20", "GIFT SET", 4.0),
        ("20", "10", 1.0),
    ]
    remapped_target = [("30", "PICNIC SET", 5.0), ("99", "30", 5.0)]
    retained_with_zero_price = [
        ("40", "broken", 6.0),
        ("40", "VASE", 0.0),
        ("40", None, 1.0),
    ]
    values = [("10", "MUG", 2.0), ("10", "lost", 0.0), (None, "wet", 1.0)]
    values += remapped_source + remapped_target + retained_with_zero_price
    lines = typed_lines(spark, *rows("stock_code description unit_price", *values))
    assert_rows(
        descriptions.repair_losses(lines),
        ("20", 0, 2, 7.0, "GIFT SET", True),
        ("30", 1, 1, 5.0, "PICNIC SET", False),
        ("40", 0, 2, 7.0, "broken", False),
    )


def test_net_sales_keeps_sale_with_sentinel_date(spark):
    values = [("1", 5, "2024-01-01"), ("2", 3, SENTINEL_DATE), ("C1", -7, "2024-02-01")]
    lines = typed_lines(spark, *rows("invoice_no quantity invoice_date", *values))
    assert_rows(
        netting.net_sales(marts.staged_invoices(line_features(lines))),
        ("1", 7, "10", day(1), 5, 10.0, 5, 0.0),
        ("2", 7, "10", day(1, year=2227), 3, 6.0, 0, 6.0),
    )


def test_canonical_descriptions(spark):
    names = ["red  mug", " RED\tMUG", "BLUE MUG", "blue mug", "CUP", "123", " "]
    values = [*((name, 1.0) for name in names), ("RED MUG", 0.0)]
    lines = typed_lines(spark, *rows("description unit_price", *values))
    assert_rows(
        descriptions.canonical_descriptions(lines), ("10", "BLUE MUG", 3, 5, 0.4)
    )


def test_feed_latency(spark):
    dates = [
        "2024-01-03 09:59",
        "2024-01-03 09:00",
        "2024-01-01 10:00",
        "2024-01-01 09:59:59",
    ]
    values = [
        (line_id, ts, "2024-01-03 10:00") for line_id, ts in enumerate([*dates, None])
    ]
    feed_df = make_feed_lines(
        spark, *rows("line_id invoice_date sent_at", *values, values[3], values[3])
    )
    assert_rows(
        feed.feed_latency(feed_df), (day(1, 3), 5, 2, 1, 1, 3600.0, 172801.0, 172801.0)
    )


@pytest.fixture
def four_customers(spark):
    """Customer 4 leads every RFM metric in January. Only the other three buy again in February."""
    january = [(1, "01-01", 1), (2, "01-02", 2), (3, "01-03", 3), (4, "01-04", 20)]
    january += [(4, "01-05", 10), (4, "01-05", 20)]
    february = [(1, "02-01", 1), (2, "02-02", 1), (3, "02-03", 2)]
    values = [
        (
            str(i),
            customer,
            f"2024-{month_day}",
            qty,
            "B" if i == 4 else "C" if customer == 4 else "A",
        )
        for i, (customer, month_day, qty) in enumerate(
            [*january, *february, (-1, "01-09", 99)]
        )
    ]
    values.append(("99", 1, SENTINEL_DATE, 500, "Z"))
    columns = "invoice_no customer_id invoice_date quantity country"
    return typed_lines(spark, *rows(columns, *values))


def test_segment_summary(four_customers):
    assert_rows(
        segments.segment_summary(four_customers),
        ("A", OTHERS, 3, 1.0, 2.0, 20.0, 1 / 6),
        ("B", CHURNED, 1, 29.0, 3.0, 100.0, 5 / 6),
    )


def test_segment_history(four_customers):
    assert_rows(
        segments.segment_history(four_customers),
        *[(customer, day(1), None, OTHERS, True) for customer in (1, 2, 3)],
        (4, day(1), day(2), BEST, False),
        (4, day(2), None, CHURNED, True),
    )


def test_segment_migration(four_customers):
    assert_rows(
        segments.segment_migration(four_customers, "2024-01-03", "2024-02-01"),
        (OTHERS, OTHERS, 2, 1.0, 0.0),
        ("New", OTHERS, 1, 0.5, 6.0),
        ("New", BEST, 1, 0.5, 100.0),
    )


def test_segment_outlook(four_customers):
    assert_rows(
        segments.segment_outlook(four_customers, day(2), days=2),
        (BEST, 1, 0.0, 0.0, 0.0),
        (OTHERS, 3, 2 / 3, 4.0, 4 / 3),
    )


def test_customers_mart_includes_rfm_segment(four_customers):
    orders = marts.order_totals(four_customers.filter("year(invoice_date) = 2024"))
    mart = marts.customers_mart(orders, rfm.rfm_segments(orders, amount="amount"))
    others = [(customer, OTHERS) for customer in (1, 2, 3)]
    assert_rows(
        mart.select("customer_id", "rfm_segment"), (-1, None), *others, (4, CHURNED)
    )


def visits(spark, *values):
    """Build purchases from (customer, date) pairs, plus guest and non-purchase lines to ignore."""
    ignored = [
        {"customer_id": -1},
        {"invoice_no": "C1"},
        {"quantity": 0},
        {"unit_price": 0.0},
    ]
    ignored = [{"invoice_date": "2025-06-01"} | row for row in ignored]
    ignored.append({"invoice_date": SENTINEL_DATE})
    return typed_lines(spark, *rows("customer_id invoice_date", *values), *ignored)


def test_cohort_retention(spark):
    december = [(1, "2023-12-31 23:59:59"), (2, "2023-12-01")]
    lines = visits(
        spark, *december, (1, "2024-02-01"), (1, "2024-02-01"), (3, "2024-01-01")
    )
    assert_rows(
        retention.cohort_retention(lines),
        ("2023-12", 0, 2, 2, 1.0, 4.0, 4.0),
        ("2023-12", 2, 2, 1, 0.5, 4.0, 8.0),
        ("2024-01", 0, 1, 1, 1.0, 2.0, 2.0),
    )


def test_purchase_intervals(spark):
    days = {1: [1, 1, 2, 6], 2: [2, 4, 6], 3: [11]}
    lines = visits(
        spark,
        *[(customer, str(day(1, d))) for customer in days for d in days[customer]],
    )
    assert_rows(
        retention.purchase_intervals(lines),
        (1, 3, 2.5, 2.5, 4, 5, False),
        (2, 3, 2.0, 2.0, 2, 5, True),
    )


def test_rolling_active_customers(spark):
    january = [(1, "2024-01-01"), (2, "2024-01-01"), (2, "2024-01-02")]
    lines = visits(spark, *january, (3, "2024-04-01"))
    actual = {
        row[0]: row[1:] for row in rows_of(retention.rolling_active_customers(lines))
    }
    expected = {
        day(1, 1): (2, 2, 2, 2),
        day(1, 7): (0, 2, 2, 2),
        day(1, 8): (0, 1, 2, 2),
        day(1, 30): (0, 0, 2, 2),
        day(1, 31): (0, 0, 1, 2),
        day(3, 30): (0, 0, 0, 2),
        day(3, 31): (0, 0, 0, 1),
        day(4, 1): (1, 1, 1, 1),
    }
    assert len(actual) == 92
    assert expected.items() <= actual.items()


def test_customer_country_history(spark):
    events = [
        (1, "B"),
        (1, "A"),
        (3, "A"),
        (4, "Unknown"),
        (5, "B"),
        (5, "B"),
        (5, "A"),
        (9, "A"),
    ]
    values = [(str(day(1, d)), country) for d, country in events] + [
        (SENTINEL_DATE, "Z")
    ]
    lines = typed_lines(
        spark, *rows("invoice_date country", *values), {"customer_id": -1}
    )
    assert_rows(
        retention.country_history(lines),
        (7, day(1, 1), day(1, 5), "A", 2),
        (7, day(1, 5), day(1, 9), "B", 1),
        (7, day(1, 9), None, "A", 1),
    )


def test_product_abc_classes(spark):
    values = [
        ("1", 45),
        ("1", -5),
        ("b", 2),
        ("a", 2),
        ("2", 3.5),
        ("3", 1.5),
        ("4", 1),
    ]
    values += [("5", 0), ("POST", 99), (None, 99)]
    prices = [(code, 2.0 * share) for code, share in values]
    assert_rows(
        products.abc_classes(
            typed_lines(spark, *rows("stock_code unit_price", *prices))
        ),
        ("1", 80.0, 1, 0.8, "A"),
        ("2", 7.0, 2, 0.87, "B"),
        ("a", 4.0, 3, 0.91, "B"),
        ("b", 4.0, 4, 0.95, "B"),
        ("3", 3.0, 5, 0.98, "C"),
        ("4", 2.0, 6, 1.0, "C"),
    )


def test_abc_classes_ranks_extreme_price_first_unless_refunded(spark):
    outlier = {"stock_code": "11", "unit_price": 1e30}
    sales = [{"quantity": 4}, {"stock_code": "11"}, outlier]
    assert sorted(rows_of(products.abc_classes(typed_lines(spark, *sales)))) == [
        ("10", 8.0, 2, 1.0, "C"),
        ("11", 1e30, 1, 1.0, "A"),
    ]
    refunded_df = typed_lines(spark, *sales, outlier | {"quantity": -1})
    assert sorted(rows_of(products.abc_classes(refunded_df))) == [
        ("10", 8.0, 1, 0.8, "A"),
        ("11", 2.0, 2, 1.0, "B"),
    ]


def test_product_price_history(spark):
    prices = [(1, 3.0), (1, 2.0), (4, 2.0), (5, 0.0), (6, 3.0), (6, 3.0), (6, 1.0)]
    values = [(str(day(1, d)), price) for d, price in prices]
    assert_rows(
        products.price_history(
            typed_lines(spark, *rows("invoice_date unit_price", *values))
        ),
        ("10", day(1, 1), day(1, 6), 2.0, 2),
        ("10", day(1, 6), None, 3.0, 1),
    )


def test_price_outliers(spark):
    ten_prices = [0.24, 0.25, 2.0, 2.0, 2.0, 3.0, 3.0, 16.0, 16.5, 16.5]
    nine_prices = [1.0] * 8 + [500.0]
    values = [("10", price) for price in ten_prices] + [
        ("9", price) for price in nine_prices
    ]
    actual = products.price_outliers(
        typed_lines(spark, *rows("stock_code unit_price", *values))
    )
    assert_rows(
        actual.select("unit_price", "median_price", "price_ratio", "direction"),
        (0.24, 2.0, 0.12, "low"),
        *[(16.5, 2.0, 8.25, "high")] * 2,
    )


def test_product_return_rates(spark):
    values = [
        ("1", "10", 2, 7),
        ("C1", "10", -1, 7),
        ("C2", "10", -1, 7),
        ("C3", "10", -1, -1),
    ]
    values += [
        ("C4", "11", -5, 8),
        ("2", "12", -1, 7),
        ("C5", "12", 1, 7),
        ("3", "D", 1, 7),
    ]
    lines = typed_lines(
        spark, *rows("invoice_no stock_code quantity customer_id", *values)
    )
    actual = products.return_rates(lines)
    assert_rows(
        actual, ("10", 2, 4.0, 3, 6.0, 1, 1.5), ("11", 0, 0.0, 5, 10.0, 1, None)
    )


def make_baskets(spark, basket_items):
    """Build one basket per string (one product per letter), plus two non-basket invoices."""
    invoices = [*enumerate(basket_items), ("2727272727", "abcd"), ("C1", "abcd")]
    values = [(invoice, code) for invoice, codes in invoices for code in codes]
    return typed_lines(spark, *rows("invoice_no stock_code", *values))


def test_basket_pairs(spark):
    lines = make_baskets(spark, ["abcD"] * 4 + ["baab", "a", "a", "c", "D"])
    assert_rows(baskets.basket_pairs(lines), ("a", "b", 5, 7, 5, 5 / 7, 1.0, 8 / 7))


@pytest.mark.parametrize("others, names", [(4980, ["a|c", "b|c", "a|b|c"]), (4981, [])])
def test_frequent_itemsets(spark, others, names):
    lines = make_baskets(spark, ["abc"] * 10 + ["ab"] + ["cd"] * 9 + ["e"] * others)
    counts = {"a|b": 11} | dict.fromkeys(names, 10)
    assert_rows(
        baskets.frequent_itemsets(lines),
        *[
            (name, name.count("|") + 1, n, n / (20 + others))
            for name, n in counts.items()
        ],
    )


@pytest.fixture
def three_months(spark):
    values = [
        ("1", 7, "A", "2023-02-10", 5),
        ("2", 7, "A", "2024-01-10", 10),
        ("3", -1, "A", "2024-02-10", 5),
        ("4", 7, "B", "2024-02-11", 15),
        ("4", 7, "B", "2024-02-11", None),
        ("C1", 8, "B", "2024-02-12", -5),
        ("5", 9, "B", SENTINEL_DATE, 99),
    ]
    columns = "invoice_no customer_id country invoice_date quantity"
    return typed_lines(spark, *rows(columns, *values))


def test_sales_cube(three_months):
    assert_rows(
        reports.sales_cube(three_months.filter("year(invoice_date) > 2023")),
        ("country_month", "A", "2024-01", 1, 1, 20.0, 0.0, 20.0),
        ("country_month", "A", "2024-02", 1, 0, 10.0, 0.0, 10.0),
        ("country_month", "B", "2024-02", 1, 2, 30.0, -10.0, 20.0),
        ("country", "A", None, 2, 1, 30.0, 0.0, 30.0),
        ("country", "B", None, 1, 2, 30.0, -10.0, 20.0),
        ("month", None, "2024-01", 1, 1, 20.0, 0.0, 20.0),
        ("month", None, "2024-02", 2, 2, 40.0, -10.0, 30.0),
        ("total", None, None, 3, 2, 60.0, -10.0, 50.0),
    )


def test_monthly_kpis(three_months):
    assert_rows(
        reports.monthly_kpis(three_months),
        ("2023-02", 1, 10.0, 10.0, 0.0, 0.0, None, None),
        ("2024-01", 1, 20.0, 20.0, 0.0, 0.0, None, None),
        ("2024-02", 2, 30.0, 20.0, 0.25, 0.25, 0.5, 2.0),
    )


def test_daily_revenue_trend(spark):
    values = [
        ("2023-01-02", 7),
        ("2023-12-31", 14),
        ("2024-01-01", 21),
        (SENTINEL_DATE, 9),
    ]
    trend = reports.daily_revenue_trend(
        typed_lines(spark, *rows("invoice_date quantity", *values))
    )
    actual = {row[1]: row[2:] for row in rows_of(trend)}
    expected = {
        day(1, 3, 2023): (0, 7, 14, None),
        day(1, 8, 2023): (0, 2, 14, None),
        day(1, 9, 2023): (0, 0, 14, None),
        day(12, 31, 2023): (28, 4, 42, None),
        day(1, 1): (42, 10, 42, 14),
    }
    assert len(actual) == 365
    assert expected.items() <= actual.items()


def test_top_products_by_country_month(spark):
    values = [
        ("z", 9),
        *((code, 1) for code in "abcdefghijk"),
        ("POST", 50),
        ("y", -50),
    ]
    lines = typed_lines(spark, *rows("stock_code quantity", *values))
    assert_rows(
        reports.top_products_by_country_month(lines).drop("country", "sale_month"),
        (1, "z", 9, 18.0, 0.45),
        *[(rank, code, 1, 2.0, 0.05) for rank, code in enumerate("abcdefghi", start=2)],
    )
