"""Physical plan tests for the core jobs: column pruning, predicate pushdown and shuffles."""

import re

import pytest

from tests.conftest import session_with
from tillroll.operators.cleaning import clean_lines
from tillroll.queries import marts, products
from tillroll.scaling.joins import lookup_join
from tillroll.session import PREFERRED_SETTINGS, configure_session
from tillroll.sources.tables import read_table


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_cleaning_avoids_shuffle_when_changes_can_be_broadcast(
    spark, small_data, plan_of
):
    plan = plan_of(clean_lines(read_table(spark, small_data, "raw_lines")))
    assert plan.count("raw_lines.parquet") == 1
    assert not re.search(r"\bExchange|Python|Arrow", plan)


def test_product_sales_scans_three_columns_once(spark, small_data, plan_of):
    scans = re.findall(
        r"ReadSchema: (.*)", plan_of(marts.product_sales(spark, small_data))
    )
    assert scans == ["struct<stock_code:string,quantity:int,unit_price:double>"]


def test_purchase_filters_are_pushed_down(spark, small_data, plan_of):
    plan = plan_of(products.price_elasticity(spark, small_data))
    (pushed_filters,) = re.findall(r"PushedFilters: (.*)", plan)
    for predicate in (
        "LessThan(invoice_date,",
        "GreaterThan(quantity,0)",
        "EqualTo(customer_id,-1)",
    ):
        assert predicate in pushed_filters


def test_lookup_join_falls_back_to_shuffled_hash_join(shuffling_spark, plan_of):
    joined_df = lookup_join(
        shuffling_spark.range(5000), shuffling_spark.range(50), ["id"], "inner"
    )
    assert len(joined_df.collect()) == 50
    assert "ShuffledHashJoin" in plan_of(joined_df)


def test_configure_session_preserves_overrides_of_preferred_settings(spark):
    session = configure_session(
        session_with(spark, dict.fromkeys(PREFERRED_SETTINGS, "1"))
    )
    assert {session.conf.get(name) for name in PREFERRED_SETTINGS} == {"1"}
