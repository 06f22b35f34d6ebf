"""Tests that a table diff shuffles only the lines of changed invoices."""

from tests.builders import make_large_history, typed_lines
from tests.comparison import rows_of
from tillroll.operators.duplicates import changed_lines


def test_unchanged_invoices_are_not_shuffled(spark, largest_shuffle):
    null_fields = {
        "invoice_no": None,
        "invoice_date": None,
        "stock_code": None,
        "description": None,
    }
    old_df = make_large_history(
        typed_lines, spark, {"customer_id": 1}, null_fields | {"stock_code": "X"}
    )
    new_df = make_large_history(typed_lines, spark, null_fields | {"description": "X"})
    changes_df, max_shuffle_rows = largest_shuffle(
        lambda: changed_lines(old_df, new_df)
    )
    actual = sorted(
        rows_of(changes_df.select("change", "stock_code", "old_copies", "new_copies"))
    )
    assert actual == [
        ("added", None, 0, 1),
        ("recounted", "10", 2, 1),
        ("removed", "X", 1, 0),
    ]
    assert 0 < max_shuffle_rows < 2000
