"""Reconciliation and the column catalog reflect the actual warehouse contents."""

import pytest

from tests.builders import typed_lines
from tests.comparison import rows_of
from tillroll.functions.money import cast_money_to_double
from tillroll.glossary import COLUMN_DESCRIPTIONS
from tillroll.operators.features import line_features
from tillroll.operators.rfm import rfm_segments
from tillroll.plans.inspection import ADDITIVE_MARTS, column_catalog, reconcile
from tillroll.plans.models import CLEANED, MODELS, RFM, build_models
from tillroll.sources.scratch import generate_scratch_database_name
from tillroll.sources.tables import create_small_dataframe
from tillroll.sources.warehouse import Warehouse

LINES = [{}, {"stock_code": None, "quantity": 3}, {"customer_id": -1, "quantity": None}]


@pytest.fixture(scope="module")
def warehouse(spark, tmp_path_factory):
    """Build a warehouse with a stale invoice mart that is missing the last added line."""
    wh = Warehouse(
        spark,
        generate_scratch_database_name(),
        str(tmp_path_factory.mktemp("inspected")),
    )
    wh.write(CLEANED, line_features(typed_lines(spark, *LINES)))
    build_models(wh, ["analytics"])
    wh.write(CLEANED, line_features(typed_lines(spark, *LINES, {"unit_price": 0.0001})))
    wh.write(RFM, cast_money_to_double(rfm_segments(wh.table(CLEANED))))
    build_models(wh, ["core"])
    return wh


def test_reconciliation_detects_stale_mart(warehouse):
    assert sorted(rows_of(reconcile(warehouse))) == [
        ("customers_mart", 5, 5, 8.0001, 8.0001, True),
        ("daily_sales", 5, 5, 8.0001, 8.0001, True),
        ("invoices_mart", 5, 4, 8.0001, 8.0, False),
        ("monthly_sales", 5, 5, 8.0001, 8.0001, True),
        ("products_mart", 2, 2, 2.0001, 2.0001, True),
    ]


def test_reconciliation_handles_extreme_price(spark, tmp_path):
    wh = Warehouse(spark, generate_scratch_database_name(), str(tmp_path))
    wh.write(CLEANED, line_features(typed_lines(spark, {}, {"unit_price": 1e30})))
    for mart, (units_col, revenue_col) in ADDITIVE_MARTS.items():
        total = 4.0 if mart == "daily_sales" else 1e30
        wh.write(
            mart,
            create_small_dataframe(
                spark, [(2, total)], f"{units_col} bigint, {revenue_col} double"
            ),
        )
    actual = dict(rows_of(reconcile(wh).select("model", "agrees")))
    assert actual == {mart: mart != "daily_sales" for mart in ADDITIVE_MARTS}


def test_catalog_lists_every_column_with_null_counts(warehouse):
    expected = []
    for model in MODELS:
        table = warehouse.table(model.name)
        rows = rows_of(table)
        for index, (name, dtype) in enumerate(table.dtypes):
            null_count = sum(row[index] is None for row in rows)
            expected.append(
                (
                    model.name,
                    index + 1,
                    name,
                    dtype,
                    COLUMN_DESCRIPTIONS[name],
                    len(rows),
                    null_count,
                )
            )
    assert sorted(rows_of(column_catalog(warehouse))) == sorted(expected)
    assert {entry[2] for entry in expected} == COLUMN_DESCRIPTIONS.keys()


def test_descriptions_are_stored_as_column_comments(spark, warehouse):
    reopened = Warehouse(spark, generate_scratch_database_name(), warehouse.location)
    columns = spark.catalog.listColumns(reopened.qualified("sales_region"))
    assert [column.description for column in columns] == [
        COLUMN_DESCRIPTIONS["country"],
        COLUMN_DESCRIPTIONS["total_invoices"],
    ]
