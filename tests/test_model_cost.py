"""The models shuffle only a small fraction of the lines, even without broadcast joins."""

from tests.builders import make_large_history, typed_lines
from tests.comparison import rows_of
from tillroll.operators import marts, returns
from tillroll.operators.features import line_features
from tillroll.sources.tables import create_small_dataframe


def staged_history(spark, *rows):
    return marts.staged_invoices(
        line_features(make_large_history(typed_lines, spark, *rows))
    )


def test_sales_fact_does_not_shuffle_invoices_without_returns(
    shuffling_spark, largest_shuffle
):
    staged_df = staged_history(shuffling_spark)
    counts = [("1", 2), ("2", 32), ("3", 33)]
    pairs = create_small_dataframe(
        shuffling_spark, [*counts, ("4", 0)], "invoice_no string, pairs bigint"
    )
    facts, shuffled_rows = largest_shuffle(
        lambda: returns.clean_sales(staged_df, pairs)
    )
    assert sorted(rows_of(facts.groupBy("invoice_no").count())) == [
        (n, 80 * k) for n, k in counts
    ]
    assert 0 < shuffled_rows < 2000


def test_product_orders_are_counted_without_shuffling_lines(
    shuffling_spark, largest_shuffle
):
    null_invoice = {"invoice_no": None, "stock_code": "X"}
    sentinel = {"invoice_no": "2727272727"}
    lines = make_large_history(
        typed_lines, shuffling_spark, {}, null_invoice, sentinel, sentinel
    )
    mart, shuffled_rows = largest_shuffle(lambda: marts.products_mart(lines))
    expected = {str(code): 100 for code in range(80)} | {"10": 101, "X": 0}
    assert dict(rows_of(mart.select("stock_code", "total_orders"))) == expected
    assert 0 < shuffled_rows < 2000


def test_product_tags_are_regenerated_on_collision(spark, monkeypatch):
    original_tag = marts._product_tag
    monkeypatch.setattr(
        marts, "_product_tag", lambda seed: original_tag(seed) * min(seed, 1)
    )
    mart = marts.products_mart(
        typed_lines(spark, {}, {"invoice_no": "2", "stock_code": "11"})
    )
    assert sorted(rows_of(mart.select("stock_code", "total_orders"))) == [
        ("10", 1),
        ("11", 1),
    ]


def test_sales_without_a_return_are_not_shuffled(shuffling_spark, largest_shuffle):
    credit = {"invoice_no": "C1", "quantity": -1}
    staged_df = staged_history(
        shuffling_spark, credit, credit, credit | {"unit_price": 9.0}
    )
    analysis, shuffled_rows = largest_shuffle(
        lambda: returns.returns_analysis(staged_df)
    )
    match_type_counts = analysis.groupBy("match_type").count()
    assert dict(rows_of(match_type_counts)) == {"exact_match": 2, "no_match": 8000}
    assert 0 < shuffled_rows < 2000


def test_only_sales_with_high_return_fanout_are_shuffled(spark, largest_shuffle):
    credit = {"invoice_no": "C1", "quantity": -1}
    sales = [*[{"invoice_no": number} for number in range(500)], {"stock_code": "11"}]
    lines = typed_lines(
        spark, *sales, *[credit] * 32, *[credit | {"stock_code": "11"}] * 33
    )
    staged_df = marts.staged_invoices(line_features(lines))
    analysis, shuffled_rows = largest_shuffle(
        lambda: returns.returns_analysis(staged_df)
    )
    assert dict(rows_of(analysis.groupBy("stock_code").count())) == {
        "10": 500 * 32,
        "11": 33,
    }
    assert 0 < shuffled_rows < 100
