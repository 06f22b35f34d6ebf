"""Monthly return metrics shuffle only the sold items that require it."""

from tests.builders import make_large_history, typed_lines
from tests.comparison import rows_of
from tillroll.operators.features import line_features
from tillroll.operators.marts import staged_invoices
from tillroll.operators.netting import returns_by_sale_month


def test_items_without_returns_are_aggregated_before_shuffle(
    shuffling_spark, largest_shuffle
):
    later_sale = {"customer_id": 1, "invoice_date": "2024-02-01"}
    credit = {"invoice_no": "C1", "quantity": -1, "invoice_date": "2024-01-20"}
    lines = make_large_history(
        typed_lines,
        shuffling_spark,
        later_sale,
        later_sale | {"stock_code": "X"},
        credit,
    )
    staged_df = staged_invoices(line_features(lines))
    monthly_df, shuffled_rows = largest_shuffle(
        lambda: returns_by_sale_month(staged_df)
    )
    expected = [("2024-01", 8001, 0, 1, 1, 1), ("2024-02", 1, 0, 0, 0, 0)]
    assert sorted(rows_of(monthly_df.drop("return_rate"))) == expected
    assert 0 < shuffled_rows < 2000
