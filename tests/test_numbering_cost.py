"""Filling missing invoice numbers avoids redundant shuffles, even without broadcast joins."""

from tests.builders import typed_lines
from tests.comparison import rows_of
from tillroll.operators import fills
from tillroll.sources.scratch import materialize

INVOICES = 1000


def one_line_invoices(spark):
    """Build invoices numbered by customer ID, plus a line with null invoice_no for customer 7."""
    valid_rows = [
        {"invoice_no": number, "customer_id": number} for number in range(INVOICES)
    ]
    return materialize(
        typed_lines(spark, *valid_rows, {"invoice_no": None, "customer_id": 7})
    )


def assert_numbered(lines):
    expected = [(number, str(number)) for number in [*range(INVOICES), 7]]
    assert sorted(rows_of(lines.select("customer_id", "invoice_no"))) == sorted(
        expected
    )


def test_fill_invoice_no_shuffles_invoices_exactly_twice(shuffling_spark, shuffles):
    lines = one_line_invoices(shuffling_spark)
    numbered_df, shuffle_sizes = shuffles(lambda: fills.fill_invoice_no(lines))
    assert_numbered(numbered_df)
    assert sum(row_count >= INVOICES for row_count in shuffle_sizes) == 2


def test_strict_numbering_shuffles_only_timestamps_with_null_invoice_no(
    shuffling_spark, largest_shuffle
):
    lines = one_line_invoices(shuffling_spark)
    numbered_df, shuffled_rows = largest_shuffle(
        lambda: fills.StrictInvoiceNumbering(lines).traced
    )
    assert_numbered(numbered_df)
    assert 0 < shuffled_rows < INVOICES / 10
