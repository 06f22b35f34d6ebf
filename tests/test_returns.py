from collections import Counter, defaultdict, deque

import pytest

from tests.builders import typed_lines
from tests.comparison import rows_of
from tillroll.operators import allocation, netting, pairing, returns
from tillroll.operators.features import line_features
from tillroll.operators.marts import staged_invoices
from tillroll.queries import marts


def make_staged_invoices(spark, *rows):
    return staged_invoices(line_features(typed_lines(spark, *rows)))


def allocate_with_queues(lines_df):
    """Compute a naive reference FIFO allocation, queuing sold units per customer and product."""
    columns = (
        "invoice_date",
        "is_correction",
        "invoice_no",
        "customer_id",
        "stock_code",
        "quantity",
    )
    outstanding = defaultdict(deque)
    allocated = Counter()
    sorted_rows = sorted(rows_of(lines_df.select(*columns).dropna()))
    for date, is_return, invoice, *key, quantity in sorted_rows:
        queue = outstanding[tuple(key)]
        if date.year >= 2227:
            continue
        if not is_return and quantity > 0:
            queue.append([invoice, quantity])
        remaining_units = -quantity if is_return else 0
        while remaining_units > 0:
            sale = queue[0] if queue else [None, remaining_units]
            allocated_units = min(remaining_units, sale[1])
            allocated[(*key, invoice, sale[0])] += allocated_units
            remaining_units, sale[1] = (
                remaining_units - allocated_units,
                sale[1] - allocated_units,
            )
            if queue and sale[1] == 0:
                queue.popleft()
    return Counter((*key, units) for key, units in allocated.items())


def test_allocation_matches_fifo_reference(spark, medium_data):
    actual_df = marts.returns_fifo_allocation(spark, medium_data)
    assert Counter(rows_of(actual_df)) == allocate_with_queues(
        marts.stg_invoices(spark, medium_data)
    )


def test_allocation_matches_fifo_reference_when_groups_span_blocks(
    shuffling_spark, odd_data, monkeypatch
):
    shuffling_spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    monkeypatch.setattr(allocation, "UNITS_PER_BLOCK", 3)
    lines_df = marts.stg_invoices(shuffling_spark, odd_data)
    assert Counter(
        rows_of(allocation.allocate_returns(lines_df))
    ) == allocate_with_queues(lines_df)


def test_net_sales_subtracts_fifo_allocated_returns(spark, odd_data):
    lines_df = marts.stg_invoices(spark, odd_data)
    sold, returned = Counter(), Counter()
    sales_df = lines_df.filter("NOT is_correction AND quantity > 0").dropna()
    items_df = sales_df.select("invoice_no", "customer_id", "stock_code", "quantity")
    for *key, units in rows_of(items_df):
        sold[tuple(key)] += units
    for customer, code, _, invoice, units in allocate_with_queues(lines_df):
        returned[invoice, customer, code] += units

    actual = rows_of(netting.net_sales(lines_df).drop("sale_date"))
    assert {row[:3]: (row[3], row[5]) for row in actual} == {
        key: (units, returned[key]) for key, units in sold.items()
    }
    for *_, units, gross, returned_units, net in actual:
        assert net == pytest.approx(gross / units * (units - returned_units))


def test_returns_are_attributed_to_sale_month(spark):
    transactions = [
        ("1", 10, "01-20"),
        ("2", 10, "02-01"),
        ("C3", -1, "01-27"),
        ("C4", -2, "01-28"),
        ("C5", -9, "03-02"),
        ("C6", -99, "12-01"),
        ("7", 5, "12-02"),
    ]
    lines_df = make_staged_invoices(
        spark,
        *[
            {"invoice_no": invoice, "quantity": qty, "invoice_date": f"2024-{d}"}
            for invoice, qty, d in transactions
        ],
    )
    assert sorted(rows_of(netting.returns_by_sale_month(lines_df))) == [
        ("2024-01", 10, 1, 3, 10, 10, 1.0),
        ("2024-02", 10, 0, 2, 2, 10, 1.0),
        ("2024-12", 5, 0, 0, 0, 0, 0.0),
    ]


def test_returns_are_not_allocated_to_later_sales(spark):
    transactions = [("C1", -2), ("2", 3), ("3", 1), ("C4", -5), ("5", 9), ("C6", -1)]
    lines_df = make_staged_invoices(
        spark,
        *[
            {
                "invoice_no": invoice,
                "quantity": quantity,
                "invoice_date": f"2024-01-0{day}",
            }
            for day, (invoice, quantity) in enumerate(transactions, start=1)
        ],
    )
    actual = {row[2:] for row in rows_of(allocation.allocate_returns(lines_df))}
    assert actual == {
        ("C1", None, 2),
        ("C4", "2", 3),
        ("C4", "3", 1),
        ("C4", None, 1),
        ("C6", "5", 1),
    }


@pytest.fixture
def copies(spark):
    """Build three identical sales, two identical matching returns and another customer's return."""
    return_row = {"invoice_no": "C2", "quantity": -1}
    return make_staged_invoices(
        spark, {}, {}, {}, return_row, return_row, return_row | {"customer_id": 8}
    )


def test_warehouse_model_counts_every_sale_return_pair(copies):
    analysis_df = returns.returns_analysis(copies)
    status_counts = Counter(rows_of(analysis_df.select("transaction_status")))
    assert status_counts == {("matched_return",): 6, ("unmatched_return",): 1}
    facts_df = returns.clean_sales(
        copies, returns.count_pairs_from_analysis(analysis_df)
    )
    assert rows_of(returns.sales_region(facts_df)) == [("Aldermoor", 18)]
    assert rows_of(returns.sales_region_from_lines(copies)) == [("Aldermoor", 18)]


def test_pairing_uses_each_duplicate_once(copies):
    match_counts = Counter(
        rows_of(pairing.clean_sales_strict(copies).select("match_type"))
    )
    assert match_counts == {("exact_match",): 2, ("item_match",): 1}


def test_pairing_continues_across_days_until_returns_are_exhausted(shuffling_spark):
    day_by_invoice = {"1": 1, "2": 2, "3": 2, "4": 2, "5": 3, "C6": 1, "C7": 9, "C8": 9}
    lines = [
        {"invoice_no": invoice, "invoice_date": f"2024-01-0{day}"}
        for invoice, day in day_by_invoice.items()
    ]
    paired_df = pairing.returns_paired(make_staged_invoices(shuffling_spark, *lines))
    assert sorted(rows_of(paired_df.select("original_invoice", "return_invoice"))) == [
        ("1", "C6"),
        ("2", "C7"),
        ("3", "C8"),
        ("4", None),
        ("5", None),
    ]
