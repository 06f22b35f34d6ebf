"""The nine warehouse models, with their dependencies, build logic and data tests."""

from collections.abc import Callable, Collection, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tillroll.functions.money import cast_money_to_double
from tillroll.glossary import with_column_comments
from tillroll.operators import marts, returns
from tillroll.operators.quality import (
    ACCEPTED_VALUES,
    NOT_NULL,
    UNIQUE,
    DataTest,
    run_tests,
)
from tillroll.operators.rfm import rfm_segments
from tillroll.sources.scratch import discarding_steps, materialize
from tillroll.sources.tables import create_small_dataframe
from tillroll.sources.warehouse import Warehouse

# The source tables that the models read.
CLEANED, RFM = "cleaned", "rfm"
# Order totals from the cleaned table. Not a model, but an intermediate computed once per build.
ORDERS = "orders"

REPORT_SCHEMA = (
    "model string, column_name string, test string, "
    "rows_tested bigint, failures bigint, passed boolean"
)


@dataclass(frozen=True)
class Model:
    """A table or SQL view built from the inputs named in ``reads``.

    The sum of the ``control`` column is reported after a build, for reconciliation across builds.
    """

    name: str
    description: str
    tag: str
    reads: tuple[str, ...]
    definition: Callable[..., DataFrame] | str
    control: str
    tests: tuple[DataTest, ...] = ()

    @property
    def materialized(self) -> str:
        return "view" if isinstance(self.definition, str) else "table"

    def build(self, warehouse: Warehouse, orders_df: DataFrame | None = None) -> None:
        if self.materialized == "view":
            query = self.definition.format(*map(warehouse.qualified, self.reads))
            warehouse.create_view(self.name, query)
            return
        input_dfs = [
            orders_df if name == ORDERS else warehouse.table(name)
            for name in self.reads
        ]
        with discarding_steps(warehouse.spark):
            warehouse.write(
                self.name,
                with_column_comments(self.definition(*input_dfs)),
                self.description,
            )


def _key(column: str) -> tuple[DataTest, ...]:
    return DataTest(NOT_NULL, column), DataTest(UNIQUE, column)


def _clean_sales(staged: DataFrame, analysis: DataFrame) -> DataFrame:
    return returns.clean_sales(staged, returns.count_pairs_from_analysis(analysis))


# Topological order: each model is listed after its dependencies.
MODELS = (
    Model(
        "stg_invoices",
        "The cleaned lines of known customers, without carriage and rebates.",
        tag="clean",
        reads=(CLEANED,),
        definition=(
            f"SELECT {', '.join(marts.STAGED_COLUMNS)} FROM {{}} WHERE {marts.STAGED_CONDITION}"
        ),
        control="quantity",
    ),
    Model(
        "returns_analysis",
        "Sales and returns side by side, paired where goods, value and customer agree.",
        tag="core",
        reads=("stg_invoices",),
        definition=returns.returns_analysis,
        control="returned_quantity",
        tests=(DataTest(NOT_NULL, "transaction_id"),),
    ),
    Model(
        "products_mart",
        "Orders, units and revenue of each stock code under each of its names.",
        tag="core",
        reads=(CLEANED,),
        definition=marts.products_mart,
        control="total_orders",
        tests=(DataTest(NOT_NULL, "stock_code"),),
    ),
    Model(
        "customers_mart",
        "What each customer has ordered and spent so far, with their segment.",
        tag="core",
        reads=(ORDERS, RFM),
        definition=marts.customers_mart,
        control="total_orders",
        tests=_key("customer_id"),
    ),
    Model(
        "invoices_mart",
        "Lines, units and total of each invoice.",
        tag="analytics",
        reads=(ORDERS,),
        definition=marts.invoices_mart,
        control="unique_items",
        tests=(DataTest(NOT_NULL, "invoice_no"),),
    ),
    Model(
        "daily_sales",
        "Orders, customers, units and revenue of each day.",
        tag="core",
        reads=(ORDERS,),
        definition=marts.daily_sales,
        control="unique_customers",
        tests=_key("sale_date"),
    ),
    Model(
        "monthly_sales",
        "Orders, customers, units and revenue of each month.",
        tag="core",
        reads=(ORDERS,),
        definition=marts.monthly_sales,
        control="unique_customers",
        tests=_key("sale_month"),
    ),
    Model(
        "clean_sales",
        "The sale lines of invoices with a matched return, once for each match.",
        tag="core",
        reads=("stg_invoices", "returns_analysis"),
        definition=_clean_sales,
        control="quantity",
        tests=(DataTest(ACCEPTED_VALUES, "is_return_processed", (True, False)),),
    ),
    Model(
        "sales_region",
        "How many rows of clean_sales each country has.",
        tag="core",
        reads=("clean_sales",),
        definition=returns.sales_region,
        control="total_invoices",
        tests=_key("country"),
    ),
)
TAGS = frozenset(model.tag for model in MODELS)


class DataTestError(RuntimeError):
    """Raised when data tests fail. ``report`` holds all test results, including passes."""

    def __init__(self, failed: Sequence[str], report_df: DataFrame):
        super().__init__(f"failed data tests: {', '.join(failed)}")
        self.report = report_df


def restore_missing_views(warehouse: Warehouse) -> Warehouse:
    """Recreate views missing from the catalog. Unlike tables, they have no files to recover."""
    for model in MODELS:
        if model.materialized == "view" and not warehouse.has(model.name):
            model.build(warehouse)
    return warehouse


def build_models(
    warehouse: Warehouse, tags: Collection[str] = TAGS, threads: int = 4
) -> list[str]:
    """Rebuild the models matching any of the tags, running independent builds in parallel.

    Returns the names of the rebuilt models. Also restores any views missing from the catalog.
    """
    if unknown_tags := set(tags) - TAGS:
        raise ValueError(
            f"unknown tags {sorted(unknown_tags)}; choose from {sorted(TAGS)}"
        )
    restore_missing_views(warehouse)

    def build_model(
        model: Model, dependencies: list[Future], orders_df: DataFrame | None
    ) -> None:
        for dependency in dependencies:
            dependency.result()
        model.build(warehouse, orders_df)

    futures: dict[str, Future] = {}
    orders_df = None
    with discarding_steps(warehouse.spark), ThreadPoolExecutor(threads) as pool:
        for model in [model for model in MODELS if model.tag in tags]:
            if ORDERS in model.reads and orders_df is None:
                orders_df = materialize(marts.order_totals(warehouse.table(CLEANED)))
            dependencies = [futures[name] for name in model.reads if name in futures]
            task = inheritable_thread_target(warehouse.spark)(build_model)
            futures[model.name] = pool.submit(task, model, dependencies, orders_df)
    for future in futures.values():
        future.result()
    return list(futures)


def rescore(warehouse: Warehouse) -> None:
    """Overwrite the RFM table with segments recomputed from the current cleaned table."""
    with discarding_steps(warehouse.spark):
        warehouse.write(
            RFM, cast_money_to_double(rfm_segments(warehouse.table(CLEANED)))
        )


def check_models(
    warehouse: Warehouse, model_names: Collection[str] | None = None
) -> DataFrame:
    """Run the data tests for the given models (all by default) and return the report.

    Raises ``DataTestError`` after all tests have run if any of them failed.
    """
    result_dfs = [
        run_tests(warehouse.table(model.name), model.tests).select(
            lit(model.name).alias("model"), "*"
        )
        for model in MODELS
        if model.tests and (model_names is None or model.name in model_names)
    ]
    rows = reduce(DataFrame.union, result_dfs).collect() if result_dfs else []
    report_df = create_small_dataframe(warehouse.spark, rows, REPORT_SCHEMA)
    if failed := [
        f"{row.test} {row.model}.{row.column_name}" for row in rows if not row.passed
    ]:
        raise DataTestError(failed, report_df)
    return report_df
