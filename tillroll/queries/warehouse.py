"""The three workflows that populate the warehouse: setup, load and model builds."""

import logging

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, lit, raise_error

from tillroll.functions.lines import is_dated_before
from tillroll.functions.money import total_as_double, sum_money
from tillroll.operators.features import line_features
from tillroll.plans.deliveries import ingest_delivery
from tillroll.plans.erasure import erase_lapsed
from tillroll.plans.history import run_setup, store_segments
from tillroll.plans.inspection import column_catalog, control_totals, reconcile
from tillroll.plans.models import (
    CLEANED,
    MODELS,
    RFM,
    build_models,
    check_models,
    rescore,
    restore_missing_views,
)
from tillroll.plans.refresh import RefreshPipeline
from tillroll.session import configure_session
from tillroll.sources.scratch import (
    materialize,
    generate_scratch_database_name,
    generate_scratch_path,
)
from tillroll.sources.tables import (
    Source,
    read_table,
    create_small_dataframe,
    store,
    get_table_path,
)
from tillroll.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_INJECTED_FAULT_MESSAGE = "a fault put in by the failure drill"
_DRILL_SCHEMA = "phase string, table_name string, num_rows bigint, control_total bigint, description string"
_MODEL_CONTROLS = {model.name: model.control for model in MODELS}
_TABLE_CONTROLS = {CLEANED: "quantity", RFM: "frequency"} | _MODEL_CONTROLS


def _create_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(
        spark,
        generate_scratch_database_name(),
        generate_scratch_path(spark, "warehouse"),
    )


def _register_sources(warehouse: Warehouse, lines_df: DataFrame) -> None:
    warehouse.write(CLEANED, line_features(lines_df))
    rescore(warehouse)


def _build_warehouse(lines_df: DataFrame) -> Warehouse:
    """Create a warehouse and build all models from the given lines."""
    warehouse = _create_warehouse(lines_df.sparkSession)
    _register_sources(warehouse, lines_df)
    build_models(warehouse)
    return warehouse


def _with_control_totals(models_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    totals_df = control_totals(warehouse, _MODEL_CONTROLS)
    return models_df.join(totals_df.withColumnRenamed("table_name", "model"), "model")


def historical_setup_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the setup workflow and return the stored segments with the count of raw rows read."""
    output_dir = generate_scratch_path(spark, "setup")
    source = Source(get_table_path(data_dir, "raw_lines"))
    report = run_setup(spark, source, f"{output_dir}/{CLEANED}", f"{output_dir}/{RFM}")
    log.info("%s", report)
    processed_rows = lit(report.processed_rows).cast("bigint")
    return spark.read.parquet(report.rfm_path).withColumn(
        "processed_rows", processed_rows
    )


def warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the cleaned lines and segments into tables twice and return metrics for each table."""
    output_dir = generate_scratch_path(spark, "outputs")
    lines_df = read_table(spark, data_dir, "ledger_lines")
    cleaned_df = store(line_features(lines_df), f"{output_dir}/{CLEANED}")
    store_segments(cleaned_df, f"{output_dir}/{RFM}")

    warehouse = _create_warehouse(spark)
    for _ in range(2):
        row_counts = warehouse.load(
            [(f"{output_dir}/{table}", table) for table in (CLEANED, RFM)]
        )
        log.info("rows loaded: %s", row_counts)

    def compute_metrics(table: str, amount_col: str) -> DataFrame:
        return warehouse.table(table).agg(
            lit(table).alias("table_name"),
            count("*").alias("num_rows"),
            count_distinct("customer_id").alias("customers"),
            total_as_double(sum_money(col(amount_col))).alias("total_amount"),
        )

    return compute_metrics(CLEANED, "sales_amount").union(
        compute_metrics(RFM, "monetary")
    )


def build_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and test all nine models and return each model's row count and control total."""
    warehouse = _build_warehouse(read_table(spark, data_dir, "ledger_lines"))
    check_models(warehouse)
    model_rows = [(model.name, model.materialized, model.tag) for model in MODELS]
    schema = "model string, materialized string, tag string"
    return _with_control_totals(
        create_small_dataframe(spark, model_rows, schema), warehouse
    )


def build_marts_by_tag(
    spark: SparkSession,
    data_dir: str,
    tags: tuple[str, ...] = ("core",),
    first_build_before: str = "2024-12-01",
) -> DataFrame:
    """Build all models from the older lines, then refresh only the tagged models from all lines."""
    lines_df = read_table(spark, data_dir, "ledger_lines")
    warehouse = _build_warehouse(lines_df.filter(is_dated_before(first_build_before)))
    check_models(warehouse)
    _register_sources(warehouse, lines_df)
    rebuilt_models = build_models(warehouse, tags)
    model_rows = [(model.name, model.name in rebuilt_models) for model in MODELS]
    return _with_control_totals(
        create_small_dataframe(spark, model_rows, "model string, rebuilt boolean"),
        warehouse,
    )


def mart_quality_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the models and return the results of their twelve data tests. Raise if any fails."""
    return check_models(_build_warehouse(read_table(spark, data_dir, "ledger_lines")))


def mart_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the models and reconcile each mart's units and revenue against its source."""
    return reconcile(_build_warehouse(read_table(spark, data_dir, "ledger_lines")))


def model_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the models and report each column's type, description and missing values."""
    return column_catalog(_build_warehouse(read_table(spark, data_dir, "ledger_lines")))


def end_to_end_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline, stopping and resuming after the load, and return control totals."""
    source = Source(get_table_path(data_dir, "raw_lines"))
    output_dir = generate_scratch_path(spark, "refresh")
    database = generate_scratch_database_name()
    RefreshPipeline(spark, source, output_dir, database).run("first", through="load")
    resumed_pipeline = RefreshPipeline(spark, source, output_dir, database)
    resumed_pipeline.run("first")
    return control_totals(resumed_pipeline.warehouse, _TABLE_CONTROLS)


def recurring_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a warehouse, ingest the CSV exports twice and return table metrics before and after."""
    warehouse = _build_warehouse(read_table(spark, data_dir, "ledger_lines"))
    totals_df = control_totals(warehouse, _TABLE_CONTROLS)
    before_df = materialize(
        totals_df.select("table_name", col("num_rows").alias("rows_before"))
    )
    records_df = read_table(spark, data_dir, "export_records")
    export_dir = generate_scratch_path(spark, "exports")
    for _ in range(2):
        ingest_delivery(records_df, warehouse, export_dir)
    return before_df.join(control_totals(warehouse, _TABLE_CONTROLS), "table_name")


def erase_lapsed_customers(
    spark: SparkSession, data_dir: str, cutoff: str = "2024-01-01"
) -> DataFrame:
    """Anonymize customers inactive since the cutoff as guests and return the customers mart."""
    warehouse = _build_warehouse(read_table(spark, data_dir, "ledger_lines"))
    log.info("%s", erase_lapsed(warehouse, cutoff))
    return warehouse.table("customers_mart").drop("rfm_segment")


def _inspect_in_new_session(warehouse: Warehouse, phase: str) -> list[tuple]:
    """Read each table's control totals and description using a new session and catalog."""
    reopened = Warehouse(
        configure_session(warehouse.spark.newSession()),
        generate_scratch_database_name(),
        warehouse.location,
    )
    totals = control_totals(restore_missing_views(reopened), _TABLE_CONTROLS).collect()
    return [(phase, *row, reopened.description(row.table_name)) for row in totals]


def atomic_warehouse_refresh(
    spark: SparkSession, data_dir: str, first_build_before: str = "2024-12-01"
) -> DataFrame:
    """Inject a fault into each table overwrite, retry, and return metrics after both phases."""
    lines_df = read_table(spark, data_dir, "ledger_lines")
    warehouse = _build_warehouse(lines_df.filter(is_dated_before(first_build_before)))
    expected_warehouse = _build_warehouse(lines_df)
    for table in [
        CLEANED,
        RFM,
        *(model.name for model in MODELS if model.materialized == "table"),
    ]:
        replacement_df = expected_warehouse.table(table)
        fault_cols = [
            raise_error(_INJECTED_FAULT_MESSAGE).cast(field.dataType)
            for field in replacement_df.schema
        ]
        try:
            warehouse.write(
                table, replacement_df.union(spark.range(1).select(*fault_cols))
            )
        except PySparkException as error:
            if _INJECTED_FAULT_MESSAGE not in str(error):
                raise
            log.warning("the write of %s failed, as the drill intends", table)
    failure_metrics = _inspect_in_new_session(warehouse, "failed")
    _register_sources(warehouse, lines_df)
    build_models(warehouse)
    return create_small_dataframe(
        spark,
        failure_metrics + _inspect_in_new_session(warehouse, "retried"),
        _DRILL_SCHEMA,
    )
