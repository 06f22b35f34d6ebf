from collections import Counter

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, spark_partition_id

from tests.builders import parse_datetime, raw_lines, typed_lines
from tests.comparison import assert_same_rows, rows_of
from tillroll.operators import fills
from tillroll.operators.cleaning import CleaningRun
from tillroll.operators.descriptions import repair_descriptions
from tillroll.operators.features import coerce_types
from tillroll.operators.stages import preparation_stages
from tillroll.plans.history import run_strict_cleaning
from tillroll.schemas import LINE_COLUMNS
from tillroll.sources.scratch import materialize
from tillroll.sources.tables import read_table


def values(df, *columns):
    return Counter(rows_of(df.select(*columns)))


def test_fill_keeps_existing_values_uses_group_minimum_and_never_matches_null_keys(
    spark,
):
    lines = typed_lines(
        spark,
        {"customer_id": 9},
        {"customer_id": 8},
        {"customer_id": None},
        {"invoice_no": None, "customer_id": 5},
        {"invoice_no": None, "customer_id": None},
    )
    filled = fills.fill(lines, fills.CUSTOMER_FILL)
    expected = {("1", 9): 1, ("1", 8): 2, (None, 5): 1, (None, -1): 1}
    assert values(filled, "invoice_no", "customer_id") == expected


def test_fill_invoice_no_fans_out_lines_when_multiple_invoices_match(spark):
    lines = typed_lines(
        spark,
        {},
        {"invoice_no": "2"},
        {"invoice_no": None},
        {"invoice_no": None, "customer_id": 8},
    )
    expected = {("1",): 3, ("2",): 3, ("2727272727",): 1}
    assert values(fills.fill_invoice_no(lines), "invoice_no") == expected


def test_as_of_price_fill_looks_back_across_days_but_never_ahead(spark):
    prices = [
        ("2024-01-01 09:00", None),
        ("2024-01-01 10:00", 3.0),
        ("2024-01-01 10:00", 2.0),
        ("2024-01-01 10:00", None),
        ("2024-01-02 10:00", 0.0),
        ("2024-01-05 09:00", None),
        ("2024-01-05 10:00", 4.0),
        (None, None),
    ]
    lines = typed_lines(
        spark, *[{"invoice_date": d, "unit_price": p} for d, p in prices]
    )
    filled = fills.fill_price_as_of(lines).filter("price_source != 'own'")
    assert values(filled, "invoice_date", "unit_price", "price_source") == {
        (parse_datetime("2024-01-01 09:00"), 0.0, "default"): 1,
        (parse_datetime("2024-01-01 10:00"), 2.0, "as_of"): 1,
        (parse_datetime("2024-01-05 09:00"), 2.0, "as_of"): 1,
        (None, 0.0, "default"): 1,
    }


def test_remark_lines_are_recoded_or_dropped(spark):
    remarks = [
        "10",
        "wrongly marked 1-0",
        "came coded as 10",
        "came coded as 99",
        "TEA SET",
        None,
    ]
    lines = typed_lines(
        spark, {}, *[{"stock_code": "11", "description": r} for r in remarks]
    )
    repaired = repair_descriptions(lines)
    assert values(repaired, "stock_code", "description") == {
        ("10", "MUG"): 3,
        ("10", None): 1,
    }


def test_aggregate_based_cleaning_matches_applying_rules_sequentially(spark, odd_data):
    raw = read_table(spark, odd_data, "raw_lines")
    lines = coerce_types(raw)
    for rule in (
        fills.CUSTOMER_FILL,
        fills.COUNTRY_FILL,
        fills.DATE_FILL,
        fills.PRICE_FILL,
    ):
        lines = materialize(fills.fill(lines, rule))
    lines = fills.fill(materialize(repair_descriptions(lines)), fills.DESCRIPTION_FILL)
    assert_same_rows(
        CleaningRun(raw).lines().select(*LINE_COLUMNS), fills.fill_invoice_no(lines)
    )


@pytest.mark.parametrize(
    "others, name",
    [
        ([{"description": "A SET"}], "Unknown"),
        ([{"description": "A SET"}, {}], "MUG"),
        (
            [{"description": "A SET"}, {}, {"stock_code": "12", "description": "10"}],
            "A SET",
        ),
    ],
)
def test_recoded_line_takes_description_from_lines_retained_after_repair(
    spark, others, name
):
    recoded = {"stock_code": "11", "description": "came coded as 10", "quantity": 9}
    cleaned = (
        CleaningRun(raw_lines(spark, recoded, *others)).lines().filter("quantity = 9")
    )
    assert rows_of(cleaned.select("stock_code", "description")) == [("10", name)]


def test_strict_cleaning_quarantines_raw_values_with_a_reason(spark, tmp_path):
    raw = raw_lines(
        spark,
        {},
        {"invoice_no": "2", "stock_code": "POST", "description": "10"},
        {"description": None, "quantity": "n/a"},
        *[
            {"stock_code": None, "description": "got wet", "unit_price": p}
            for p in ("1", None)
        ],
    )
    cleaned = run_strict_cleaning(
        raw, str(tmp_path / "cleaned"), str(tmp_path / "quarantine")
    )
    assert values(cleaned, "stock_code", "is_special_code") == {("10", False): 2}
    assert values(
        spark.read.parquet(str(tmp_path / "quarantine")), "quantity", "reason"
    ) == {
        ("n/a", "no_description"): 1,
        ("1", "unresolved_remark"): 2,
    }


def test_saved_pipeline_preserves_params_and_passes_through_extra_columns(
    spark, tmp_path
):
    raw = raw_lines(spark, {"description": "TEA SET"}, {}).withColumn("till", lit(4))
    model = preparation_stages(keywords=["mug"]).fit(raw)
    model.save(str(tmp_path / "stages"))
    actual = PipelineModel.load(str(tmp_path / "stages")).transform(raw)
    assert values(actual, "description", "till", "sales_amount") == {
        ("TEA SET", 4, 2.0): 1
    }
    assert_same_rows(actual, model.transform(raw))


@pytest.mark.parametrize("session", ["spark", "shuffling_spark"])
def test_undated_guest_invoice_fan_out_is_balanced_across_partitions(request, session):
    spark = request.getfixturevalue(session)
    num_guests = 600
    undated_guest = {"customer_id": None, "invoice_date": None}
    customer_rows = [
        {"invoice_no": f"A{number}", "customer_id": number} for number in range(5000)
    ]
    guest_rows = [
        undated_guest | {"invoice_no": number}
        for number in [*range(num_guests), None, None]
    ]
    cleaning_run = CleaningRun(raw_lines(spark, *customer_rows, *guest_rows))

    lines = cleaning_run.lines()
    partition_sizes = [
        count for _, count in rows_of(lines.groupBy(spark_partition_id()).count())
    ]
    assert (
        len(partition_sizes) >= 8
        and max(partition_sizes) < 3 * sum(partition_sizes) / 8
    )
    line_count_histogram = (
        lines.groupBy("invoice_no").count().groupBy("count").agg(F.count("*"))
    )
    assert sorted(rows_of(line_count_histogram)) == [
        (1, 5000),
        (num_guests + 2, num_guests),
    ]
    assert rows_of(cleaning_run.audit())[-1][2:] == (
        5602,
        sum(partition_sizes),
        2 * num_guests,
        0,
    )
