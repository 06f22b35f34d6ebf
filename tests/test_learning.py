"""Models outperform their baselines on held-out data, with no leakage into training."""

from collections import Counter, defaultdict
from datetime import date

import numpy
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql.functions import col

from tests.builders import typed_lines
from tests.comparison import assert_same_rows, connect_duckdb, rows_of
from tillroll.functions.lines import is_dated_before
from tillroll.learning.clusters import cluster_customers
from tillroll.learning.customers import forecast_spend, predict_churn
from tillroll.learning.demand import forecast_demand
from tillroll.learning.recommendations import (
    OPENING_CONFIDENCE,
    POPULARITY_WEIGHT,
    recommend,
)
from tillroll.learning.remarks import classify_remarks
from tillroll.learning.return_risk import predict_returns
from tillroll.operators.baskets import basket_pairs
from tillroll.operators.products import product_purchases
from tillroll.queries import sql
from tillroll.queries.marts import stg_invoices
from tillroll.sources.tables import read_table

CUTOFF = date(2024, 10, 1)


@pytest.fixture(params=["large_data", "odd_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def is_learnable(data_dir, large_data):
    """Whether to check model quality. `odd_data` is noise, so only its output rows are checked."""
    return data_dir == large_data


@pytest.fixture
def ledger(spark, data_dir):
    return read_table(spark, data_dir, "ledger_lines")


@pytest.fixture
def duck(data_dir):
    with connect_duckdb(data_dir) as connection:
        for name in ("purchases", "stg_invoices"):
            connection.sql(sql.render_statement(name)).create_view(name)
        yield connection


def area_under_roc(labels, scores):
    positives = labels.sum()
    u_statistic = scores.rank()[labels].sum() - positives * (positives + 1) / 2
    return u_statistic / (positives * (len(labels) - positives))


def compare_and_collect(actual_df, expected):
    """Assert that the deterministic columns match, then return the rows as a pandas DataFrame."""
    assert_same_rows(actual_df.select(*expected.columns), expected)
    return actual_df.toArrow().to_pandas()


def test_churn(ledger, duck, is_learnable, tmp_path):
    result = predict_churn(ledger, CUTOFF, str(tmp_path))
    expected_sql = """
        SELECT customer_id,
               (DATE '2024-10-01' - max(day) FILTER (day < '2024-10-01'))::INTEGER AS recency,
               NOT bool_or(day BETWEEN '2024-10-01' AND '2024-12-31') AS churned
        FROM (SELECT *, invoice_date::DATE AS day FROM purchases WHERE customer_id <> -1)
        GROUP BY 1 HAVING recency IS NOT NULL"""
    rows = compare_and_collect(result.rows, duck.sql(expected_sql))
    assert rows.churn_probability.between(0, 1).all()
    if is_learnable:
        auc = area_under_roc(rows.churned, rows.churn_probability)
        assert auc >= area_under_roc(rows.churned, rows.recency) - 0.05
        assert ((rows.churn_probability - rows.churned) ** 2).mean() < rows.churned.var(
            ddof=0
        )
        assert result.report["area_under_roc"] == pytest.approx(auc, abs=0.005)


def test_spend(ledger, duck, is_learnable, tmp_path):
    expected_sql = """
        SELECT customer_id,
               sum(if(quarter = '2024-07-01', amount, 0))::DOUBLE AS previous_spend,
               sum(if(quarter = '2024-10-01', amount, 0))::DOUBLE AS actual_spend
        FROM (SELECT *, date_trunc('quarter', invoice_date) AS quarter FROM purchases)
        WHERE customer_id <> -1 GROUP BY 1 HAVING min(invoice_date) < '2024-10-01'"""
    rows = compare_and_collect(
        forecast_spend(ledger, CUTOFF, str(tmp_path)).rows, duck.sql(expected_sql)
    )
    assert rows.predicted_spend.between(0, numpy.inf, inclusive="left").all()
    if is_learnable:
        log_spend = numpy.log1p(rows.drop(columns="customer_id"))
        msle = (log_spend.sub(log_spend.actual_spend, axis=0) ** 2).mean()
        assert msle.predicted_spend < min(
            msle.previous_spend, log_spend.actual_spend.var(ddof=0)
        )


def test_clusters(ledger, duck, is_learnable, tmp_path):
    actual_df = cluster_customers(ledger, str(tmp_path))
    expected_sql = """
        SELECT customer_id,
               ((max(max(invoice_date)) OVER ())::DATE - max(invoice_date)::DATE)::INTEGER
                   AS recency,
               count(DISTINCT invoice_no) AS frequency, sum(amount)::DOUBLE AS monetary
        FROM purchases WHERE customer_id <> -1 GROUP BY 1"""
    rows = compare_and_collect(actual_df, duck.sql(expected_sql))
    rescored_df = PipelineModel.load(str(tmp_path / "model")).transform(
        actual_df.drop("cluster")
    )
    assert_same_rows(rescored_df.select(*actual_df.columns), actual_df)
    if is_learnable:
        log_rfm = numpy.log1p(rows[["recency", "frequency", "monetary"]])
        scaled_rfm = (log_rfm - log_rfm.mean()) / log_rfm.std(ddof=0)
        residuals = scaled_rfm - scaled_rfm.groupby(rows.cluster).transform("mean")
        assert set(rows.cluster) == set(range(5))
        assert (residuals**2).values.sum() <= 0.4 * (scaled_rfm**2).values.sum()


def test_demand(ledger, duck, is_learnable, tmp_path):
    result = forecast_demand(ledger, date(2024, 11, 4), str(tmp_path))
    expected = duck.sql("""
        SELECT stock_code, week_start,
               sum(if(day - week_start BETWEEN 0 AND 6, quantity, 0))::BIGINT AS actual_units,
               sum(if(day BETWEEN '2024-10-28' AND '2024-11-03', quantity, 0)) AS last_week
        FROM (SELECT *, invoice_date::DATE AS day,
                     DATE '2024-11-04' + unnest([0, 7, 14, 21]) AS week_start FROM purchases)
        WHERE is_product GROUP BY ALL HAVING min(day) < '2024-11-04'""")
    rows = compare_and_collect(
        result.rows, expected.select("stock_code, week_start, actual_units")
    )
    assert (rows.forecast_units >= 0).all()
    if is_learnable:
        baseline_maes = expected.aggregate(
            "avg(abs(actual_units - last_week)), avg(actual_units)"
        )
        assert (rows.forecast_units - rows.actual_units).abs().mean() < min(
            *rows_of(baseline_maes)
        )


def test_recommendations(ledger, duck, is_learnable, tmp_path):
    past_purchases = defaultdict(set)
    future_purchases = defaultdict(set)
    for customer, code, is_past in duck.sql(
        """SELECT DISTINCT customer_id, stock_code, invoice_date < '2024-10-01'
           FROM purchases WHERE is_product AND customer_id <> -1"""
    ).fetchall():
        (past_purchases if is_past else future_purchases)[customer].add(code)
    buyer_counts = Counter(code for codes in past_purchases.values() for code in codes)
    bestsellers = sorted(buyer_counts, key=lambda code: (-buyer_counts[code], code))

    result = recommend(ledger, CUTOFF, str(tmp_path))
    recs = defaultdict(dict)
    for customer, rank, code, score in sorted(rows_of(result.rows)):
        recs[customer][code] = score
        assert rank == len(recs[customer])
    assert recs.keys() <= past_purchases.keys()
    hits = Counter()
    for customer, codes in past_purchases.items():
        baseline = [
            code for code in bestsellers[: len(codes) + 10] if code not in codes
        ][:10]
        recommended = set(recs[customer])
        scores = list(recs[customer].values())
        assert len(recommended) == len(baseline)
        assert recommended <= buyer_counts.keys() and not recommended & codes
        assert scores == sorted(scores, reverse=True)
        hits["hits"] += len(recommended & future_purchases[customer])
        hits["hits_of_most_bought"] += len(
            future_purchases[customer].intersection(baseline)
        )
    assert result.report == dict(hits)
    if is_learnable:
        assert hits["hits"] > hits["hits_of_most_bought"]


def test_return_risk(spark, data_dir, duck, is_learnable, tmp_path):
    staged_df = stg_invoices(spark, data_dir)
    result = predict_returns(staged_df, CUTOFF, date(2024, 12, 1), str(tmp_path))
    expected_sql = """
        SELECT invoice_no, customer_id, line_count, EXISTS (
            FROM stg_invoices r
            WHERE r.is_correction AND r.customer_id = o.customer_id
              AND list_contains(o.codes, r.stock_code) AND r.sales_date - o.day BETWEEN 0 AND 30
        ) AS returned
        FROM (SELECT invoice_no, customer_id, count(*) AS line_count, list(stock_code) AS codes,
                     min(sales_date) AS day
              FROM stg_invoices
              WHERE NOT is_correction AND quantity > 0 AND unit_price > 0 GROUP BY ALL) o
        WHERE invoice_no <> '2727272727' AND day BETWEEN '2024-10-01' AND '2024-11-30'"""
    rows = compare_and_collect(result.rows, duck.sql(expected_sql))
    assert rows.return_probability.between(0, 1).all()
    if is_learnable:
        baseline_auc = area_under_roc(rows.returned, rows.line_count)
        assert area_under_roc(rows.returned, rows.return_probability) > baseline_auc


def test_remarks(spark, data_dir, duck, is_learnable, tmp_path):
    tables = [
        read_table(spark, data_dir, name)
        for name in ("description_labels", "raw_lines")
    ]
    result = classify_remarks(*tables, str(tmp_path))
    expected_sql = """
        SELECT description, coalesce(lines, 0) AS line_count, nullif(share, 0.5) > 0.5 AS label
        FROM (SELECT description, count(*) AS lines FROM raw_lines GROUP BY 1)
        FULL JOIN (SELECT description, avg(is_remark::INTEGER) AS share
                   FROM description_labels GROUP BY 1) USING (description)
        WHERE description IS NOT NULL"""
    rows = compare_and_collect(result.rows, duck.sql(expected_sql))
    held_out = rows[rows.held_out]
    assert held_out.label.notna().all()
    assert (rows.is_remark == (rows.remark_probability >= 0.5)).all()
    if is_learnable:
        assert 0.15 <= len(held_out) / rows.label.count() <= 0.25
        assert (held_out.is_remark == held_out.label).mean() >= 0.9
        assert result.report["accuracy"] > result.report["accuracy_of_keywords"]


@pytest.mark.parametrize(
    "predict", [predict_churn, forecast_spend, forecast_demand, recommend]
)
def test_predictions_have_no_future_data_leakage(spark, small_data, tmp_path, predict):
    lines = read_table(spark, small_data, "ledger_lines")
    label_cols = ("churned", "actual_spend", "actual_units")
    full_df = predict(lines, CUTOFF, str(tmp_path / "all")).rows
    past_df = predict(
        lines.where(is_dated_before(str(CUTOFF))), CUTOFF, str(tmp_path / "past")
    ).rows
    actual, expected = (
        sorted(rows_of(df.drop(*label_cols))) for df in (full_df, past_df)
    )
    assert actual == [pytest.approx(row) for row in expected]


def test_return_model_has_no_future_data_leakage(spark, odd_data, tmp_path):
    def fit_coefficients(lines, name):
        predict_returns(lines, CUTOFF, date(2024, 12, 1), str(tmp_path / name))
        return list(
            PipelineModel.load(str(tmp_path / name / "model")).stages[-1].coefficients
        )

    staged_df = stg_invoices(spark, odd_data)
    past_df = staged_df.where(is_dated_before(str(CUTOFF)))
    assert fit_coefficients(staged_df, "all") == pytest.approx(
        fit_coefficients(past_df, "past")
    )


def test_churn_probability_is_half_without_prior_quarter(spark, tmp_path):
    lines = typed_lines(spark, {"invoice_date": "2024-09-30"})
    scores = predict_churn(lines, CUTOFF, str(tmp_path)).rows
    assert rows_of(scores.select(col("churn_probability"))) == [(pytest.approx(0.5),)]


def test_spend_forecast_handles_extreme_price(spark, tmp_path):
    pre_cutoff = {"invoice_date": "2024-09-30"}
    outlier = {"customer_id": 8, "unit_price": 1e30}
    lines = typed_lines(spark, pre_cutoff, pre_cutoff | outlier)
    actual_df = forecast_spend(lines, CUTOFF, str(tmp_path)).rows
    assert sorted(rows_of(actual_df.select("customer_id", "previous_spend"))) == [
        (7, 2.0),
        (8, 1e30),
    ]


def test_recommendations_match_brute_force_scoring(spark, medium_data, tmp_path):
    lines = read_table(spark, medium_data, "ledger_lines")
    history = product_purchases(lines).where(
        is_dated_before(str(CUTOFF)) & (lines.customer_id != -1)
    )
    past_purchases = defaultdict(set)
    confidence = defaultdict(float)
    for customer, code in rows_of(history.select("customer_id", "stock_code")):
        past_purchases[customer].add(code)
    for a, b, *_, a_to_b, b_to_a, _ in rows_of(basket_pairs(history)):
        confidence[a, b], confidence[b, a] = a_to_b, b_to_a
    assert min(confidence.values()) < OPENING_CONFIDENCE / 4
    buyer_counts = Counter(code for codes in past_purchases.values() for code in codes)
    ranked_products = list(
        enumerate(
            sorted(buyer_counts, key=lambda code: (-buyer_counts[code], code)), start=1
        )
    )

    expected = []
    for customer, codes in sorted(past_purchases.items()):
        scores = {
            code: sum(confidence[antecedent, code] for antecedent in codes)
            + POPULARITY_WEIGHT / popularity_rank
            for popularity_rank, code in ranked_products
            if code not in codes
        }
        top_k = enumerate(sorted(scores, key=scores.get, reverse=True)[:10], start=1)
        expected += [
            (customer, rank, code, pytest.approx(scores[code])) for rank, code in top_k
        ]
    assert sorted(rows_of(recommend(lines, CUTOFF, str(tmp_path)).rows)) == expected
