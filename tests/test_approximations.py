"""Approximate queries stay within their documented error bounds."""

import math
from itertools import combinations

import pytest

from tests.builders import typed_lines
from tests.comparison import assert_same_rows, connect_duckdb, rows_of
from tillroll.operators import rfm, similarity
from tillroll.operators.similarity import similar_customers
from tillroll.queries import customers, marts, profiling, reports, sql, warehouse
from tillroll.sources.tables import create_small_dataframe


@pytest.fixture(params=["large_data", "odd_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def duck(data_dir):
    with connect_duckdb(data_dir) as connection:
        yield connection


def values_near_quantile(values, quantile):
    """Return the non-null values whose rank is within 1% of the quantile."""
    ordered = sorted(value for value in values if value is not None)
    min_rank = max(math.floor((quantile - 0.01) * len(ordered)), 1)
    return ordered[min_rank - 1 : math.ceil((quantile + 0.01) * len(ordered))]


def assert_tiers_within_tolerance(segments):
    tier_exprs = {"recency": "5 - r_tier", "frequency": "f_tier", "monetary": "m_tier"}
    for metric, tier_expr in tier_exprs.items():
        rows = rows_of(segments.selectExpr(metric, tier_expr))
        assert all(tier == 4 for value, tier in rows if value is None)
        non_null_rows = [(value, tier) for value, tier in rows if value is not None]
        for quartile in (1, 2, 3):
            cutoff = max(value for value, tier in non_null_rows if tier <= quartile)
            assert cutoff in values_near_quantile(
                [value for value, _ in non_null_rows], quartile / 4
            )
            assert all(
                (value <= cutoff) == (tier <= quartile) for value, tier in non_null_rows
            )


def test_quartiles(spark, data_dir, duck):
    metrics = duck.sql(sql.render_statement("rfm_metrics"))
    actual = rows_of(customers.rfm_quartiles(spark, data_dir))
    assert len({row[:2] for row in actual}) == len(actual) == 9
    for metric, quartile, cutoff in actual:
        assert cutoff in values_near_quantile(
            [v for (v,) in metrics[metric].fetchall()], quartile / 4
        )


def test_segments(spark, data_dir, duck):
    metrics = duck.sql(sql.render_statement("rfm_metrics"))
    segments = customers.rfm_segments(spark, data_dir)
    assert_same_rows(segments.select(*metrics.columns), metrics)
    assert_tiers_within_tolerance(segments)


def test_customers_mart(spark, data_dir, duck):
    expected = duck.sql(f"""SELECT totals.*, recency, frequency, monetary
            FROM ({sql.render_statement("totals_by_customer", "ledger_lines")}) totals
            LEFT JOIN ({sql.render_statement("rfm_metrics")}) USING (customer_id)""")
    mart = marts.customers_mart(spark, data_dir)
    assert_same_rows(mart.drop("rfm_segment"), expected)
    assert rows_of(mart.filter("rfm_segment IS NULL").select("customer_id")) == [(-1,)]


def test_setup_computes_segments_from_cleaned_lines(spark, odd_data):
    segments = warehouse.historical_setup_run(spark, odd_data)
    with connect_duckdb(odd_data) as connection:
        connection.sql(sql.render_statement("historical_clean_load")).create_view(
            "ledger_lines"
        )
        expected = connection.sql(
            f"""SELECT *, (SELECT count(*) FROM raw_lines) AS processed_rows
                FROM ({sql.render_statement("rfm_metrics")})"""
        )
        assert_same_rows(segments.select(*expected.columns), expected)
    assert_tiers_within_tolerance(segments)


def test_cutoff_value_falls_in_lower_quartile_and_null_in_highest(spark):
    rows = [(10, 9, None), (11, 1, 5.0), (31, 3, 99.0)]
    metrics = create_small_dataframe(
        spark, rows, "recency int, frequency bigint, monetary double"
    )
    cutoffs = {"recency": [10, 20, 30], "frequency": [1, 2, 3], "monetary": [5, 5, 50]}
    assert rows_of(rfm.score(metrics, cutoffs).select("rfm_score", "rfm_segment")) == [
        ("444", "Best Customers"),
        ("311", "Others"),
        ("134", "Churned Best Customers"),
    ]


@pytest.mark.parametrize("segment", [rfm.rfm_segments, rfm.rfm_segments_strict])
def test_guest_only_input_produces_no_segments(spark, segment):
    assert segment(typed_lines(spark, {"customer_id": -1})).isEmpty()


def test_period_distinct_counts(spark, data_dir, duck):
    expected = duck.sql(
        """SELECT grain, date_trunc(grain, invoice_date)::DATE, count(*),
                  count(DISTINCT invoice_no), count(DISTINCT customer_id)
           FROM (SELECT *, unnest(['day', 'week', 'month', 'year']) AS grain FROM ledger_lines)
           GROUP BY ALL ORDER BY ALL"""
    ).fetchall()
    actual = sorted(rows_of(reports.approx_period_distincts(spark, data_dir)))
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    for approx_row, exact_row in zip(actual, expected):
        assert approx_row[3:] == pytest.approx(exact_row[3:], rel=0.05, abs=2)


def test_invoice_quantiles(spark, data_dir, duck):
    expected = duck.sql(f"""SELECT country, month, list(value)
            FROM (SELECT country, strftime(invoice_date, '%Y-%m') AS month, invoice_no,
                         sum(amount)::DOUBLE AS value
                  FROM ({sql.render_statement("purchases")}) GROUP BY ALL)
            GROUP BY ALL""").fetchall()
    actual = sorted(rows_of(reports.approx_invoice_quantiles(spark, data_dir)))
    for row, (country, month, values) in zip(actual, sorted(expected), strict=True):
        assert row[:3] == (country, month, len(values))
        for value, quantile in zip(row[3:], (0.25, 0.5, 0.75, 0.95), strict=True):
            assert value in values_near_quantile(values, quantile)


def test_heavy_hitters(spark, data_dir, duck):
    actual = rows_of(profiling.heavy_hitter_keys(spark, data_dir))
    for column in ("invoice_no", "stock_code", "description", "customer_id"):
        counts = duck.sql(f"SELECT {column}, count({column}) FROM raw_lines GROUP BY 1")
        exact_counts = dict(counts.fetchall())
        total = sum(exact_counts.values())
        reported = {
            value: (count, num_rows)
            for name, value, count, num_rows in actual
            if name == column
        }
        heavy_hitters = {
            value for value, count in exact_counts.items() if count >= 0.002 * total
        }
        assert heavy_hitters <= reported.keys()
        for value, (count, num_rows) in reported.items():
            assert num_rows == total
            assert exact_counts[value] >= 0.001 * total
            assert abs(count - exact_counts[value]) <= 0.001 * total


def test_similar_customers(spark, data_dir, duck):
    expected = duck.sql(sql.render_statement("similar_customers")).fetchall()
    assert expected
    assert sorted(rows_of(customers.similar_customers(spark, data_dir))) == sorted(
        expected
    )


def test_pairs_customers_with_identical_and_similar_product_sets(spark):
    ranges = (
        [range(12)] * 30
        + [range(1, 13)] * 3
        + [range(11), range(50, 60), range(50, 60)]
    )
    products = dict(enumerate(map(set, ranges)))
    lines = [
        {"customer_id": customer, "stock_code": code}
        for customer in products
        for code in products[customer]
    ]
    expected = [
        (
            a,
            b,
            len(products[a] & products[b]),
            len(products[a] & products[b]) / len(products[a] | products[b]),
        )
        for a, b in combinations(products, 2)
        if products[a] & products[b]
    ]
    assert sorted(rows_of(similar_customers(typed_lines(spark, *lines)))) == expected


def test_candidate_pairs_scale_linearly_despite_popular_products(spark, monkeypatch):
    original_co_occurrences = similarity.co_occurrences
    pair_counts = []

    def co_occurrences_spy(*args):
        pairs = original_co_occurrences(*args)
        pair_counts.append(pairs.count())
        return pairs

    monkeypatch.setattr(similarity, "co_occurrences", co_occurrences_spy)
    for num_customers in (2000, 8000):
        product_expr = f"if(id % 10 < 3, -1 - id % 10, pmod(hash(id), {num_customers}) * 10 + id % 10)"
        purchases = spark.range(10 * num_customers).selectExpr(
            "id div 10 AS customer_id", f"{product_expr} AS stock_code", "10 AS size"
        )
        assert similarity._candidates(purchases, 0.4).count() < num_customers
    assert pair_counts[1] < 4.2 * pair_counts[0]
