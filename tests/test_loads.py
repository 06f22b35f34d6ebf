"""Deliveries, erasures, failure recovery, the star schema and the view lose or duplicate no rows."""

import pytest
from pyspark.sql.functions import col, raise_error

from tests.builders import fail_once, make_feed_lines, raw_lines, typed_lines
from tests.comparison import assert_same_rows, connect_duckdb, rows_of
from tillroll.operators.exports import HEADER
from tillroll.operators.features import line_features
from tillroll.operators.stages import preparation_stages
from tillroll.plans import erasure
from tillroll.plans.deliveries import ingest_delivery
from tillroll.plans.star import ReferentialIntegrityError, StarSchema
from tillroll.plans.upserts import FeedUpserts
from tillroll.queries import maintenance, sql, warehouse
from tillroll.schemas import EXPORT_RECORDS_SCHEMA, LINE_COLUMNS
from tillroll.sources.scratch import generate_scratch_database_name
from tillroll.sources.tables import create_small_dataframe
from tillroll.sources.warehouse import Warehouse


def test_delivery_is_appended_exactly_once_despite_interruption(
    spark, tmp_path, monkeypatch
):
    def open_warehouse():
        return Warehouse(
            spark, generate_scratch_database_name(), str(tmp_path / "warehouse")
        )

    def ingest(wh, name, record):
        rows = [(name, 1, HEADER), (name, 2, record), (name, 3, "Page 1 of 1")]
        return ingest_delivery(
            create_small_dataframe(spark, rows, EXPORT_RECORDS_SCHEMA),
            wh,
            str(tmp_path),
        )

    initial_wh = open_warehouse()
    initial_wh.write("cleaned", line_features(typed_lines(spark, {})))
    initial_files = set(initial_wh.table("cleaned").inputFiles())
    fail_once(monkeypatch, initial_wh, "_register")
    with pytest.raises(InterruptedError):
        ingest(initial_wh, "monday", "C1,10,MUG,-1,2024-01-02 10:00:00,2.0,7,Aldermoor")
    sale = "2,10,MUG,5,2024-01-11 10:00:00,2.0,8,Aldermoor"
    assert ingest(open_warehouse(), "tuesday", sale)
    assert not ingest(final_wh := open_warehouse(), "tuesday", sale)

    assert initial_files < set(final_wh.table("cleaned").inputFiles())
    assert sorted(rows_of(final_wh.table("cleaned").select("quantity"))) == [
        (-1,),
        (1,),
        (5,),
    ]
    assert sorted(rows_of(final_wh.table("rfm").select("customer_id", "recency"))) == [
        (7, 9),
        (8, 0),
    ]
    assert rows_of(final_wh.table("sales_region")) == [("Aldermoor", 1)]


def test_retry_completes_interrupted_erasure(spark, tmp_path, monkeypatch):
    dates = {1: "2023-12-31 23:59:59", 2: "2024-01-01", 3: "2227-01-01"}
    rows = [
        {"customer_id": customer, "invoice_date": date}
        for customer, date in dates.items()
    ]
    lines = line_features(typed_lines(spark, *rows, rows[2] | {"customer_id": 1}))
    Warehouse(spark, generate_scratch_database_name(), str(tmp_path)).write(
        "cleaned", lines
    )
    (previous_run_dir,) = (tmp_path / "cleaned" / "data").iterdir()

    wh = Warehouse(spark, generate_scratch_database_name(), str(tmp_path))
    wh.write("rfm", lines)
    fail_once(monkeypatch, erasure, "rescore")
    with pytest.raises(InterruptedError):
        erasure.erase_lapsed(wh, "2024-01-01")
    report = erasure.erase_lapsed(wh, "2024-01-01")
    assert (
        report.folders_to_expire == [f"file:{previous_run_dir}"]
        and previous_run_dir.exists()
    )
    for table, ids in {"cleaned": [-1, -1, 2, 3], "customers_mart": [-1, 2, 3]}.items():
        assert sorted(row.customer_id for row in wh.table(table).collect()) == ids


def test_atomic_refresh_keeps_old_tables_until_retry_succeeds(spark, small_data):
    actual_df = warehouse.atomic_warehouse_refresh(spark, small_data)
    models = actual_df.filter("table_name NOT IN ('cleaned', 'rfm')")
    with connect_duckdb(small_data) as connection:
        connection.sql("CREATE TABLE booked AS FROM ledger_lines")
        for phase, cutoff in {"failed": "2024-12-01", "retried": "9999-01-01"}.items():
            connection.sql(f"FROM booked WHERE invoice_date < '{cutoff}'").create_view(
                "ledger_lines"
            )
            phase_df = models.filter(col("phase") == phase).drop("phase", "description")
            expected = connection.sql(sql.render_statement("model_totals"))
            assert_same_rows(
                phase_df.withColumnRenamed("table_name", "model"), expected
            )
    description_counts = (
        models.filter("description <> ''").groupBy("table_name", "description").count()
    )
    assert (
        len(
            {text for _, text, n_phases in rows_of(description_counts) if n_phases == 2}
        )
        == 8
    )


def test_retry_preserves_surrogate_keys_and_does_not_duplicate_facts(
    spark, tmp_path, monkeypatch
):
    star = StarSchema(spark, str(tmp_path))
    upserts = FeedUpserts(spark, str(tmp_path), star)
    upserts.book(typed_lines(spark, {}, {"stock_code": None}))
    new_customer = {"customer_id": 3, "stock_code": None}
    feed = make_feed_lines(spark, new_customer, {"line_id": 2, "description": ""})
    fail_once(monkeypatch, star.table, "append")
    with pytest.raises(InterruptedError):
        upserts.apply(feed)
    assert upserts.apply(feed) and not upserts.apply(feed)
    assert sorted(rows_of(star.read().drop(*LINE_COLUMNS))) == [
        (1, 1, 1, 1),
        (1, 2, 1, 1),
        (1, 3, 1, 2),
        (2, 1, 2, 1),
    ]
    with pytest.raises(ReferentialIntegrityError):
        star.dimensions[0].check(spark.range(1, 4).toDF("customer_key"))


def test_star_schema_contains_all_ledger_and_valid_feed_lines(spark, odd_data):
    columns = ", ".join(LINE_COLUMNS)
    feed_sql = f"SELECT {columns} FROM ({sql.render_statement('bookable_feed')})"
    with connect_duckdb(odd_data) as connection:
        expected = connection.sql(
            f"SELECT {columns} FROM ledger_lines UNION ALL {feed_sql}"
        )
        actual_df = maintenance.star_schema_load(spark, odd_data)
        assert_same_rows(actual_df.select(*LINE_COLUMNS), expected)


def test_lazy_stages_do_not_evaluate_input_on_fit_or_transform(spark):
    failing_df = raw_lines(spark, {}).filter(
        raise_error("read too early").cast("boolean")
    )
    cleaned_df = preparation_stages(lazy=True).fit(failing_df).transform(failing_df)
    assert cleaned_df.dtypes == line_features(typed_lines(spark)).dtypes
