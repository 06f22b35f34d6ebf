"""Data retention job that anonymizes inactive customers as guests while preserving their sales."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, nvl2, when

from tillroll.functions.lines import has_valid_date, is_known, sentinel_for, timestamp
from tillroll.plans.models import CLEANED, MODELS, RFM, build_models, rescore
from tillroll.scaling.joins import sparse_join
from tillroll.sources.scratch import discarding_steps, materialize
from tillroll.sources.warehouse import Warehouse


class IncompleteErasureError(RuntimeError):
    """Raised when a table still contains a customer ID that should have been erased."""


@dataclass(frozen=True)
class ErasureReport:
    """Anonymized customer and line counts, and older folders that may still contain erased IDs."""

    customers: int
    lines: int
    folders_to_expire: list[str]


def lapsed_customers(lines: DataFrame, cutoff: str) -> DataFrame:
    """Return total line counts for known customers whose latest valid date precedes ``cutoff``."""
    latest_date = F.max(when(has_valid_date(), col("invoice_date")))
    return (
        lines.filter(is_known("customer_id"))
        .groupBy("customer_id")
        .agg(count("*").alias("lines"), latest_date.alias("latest"))
        .filter(col("latest") < timestamp(cutoff))
        .drop("latest")
    )


def erase_lapsed(warehouse: Warehouse, cutoff: str) -> ErasureReport:
    """Anonymize lapsed customers as guests in the cleaned table and rebuild downstream tables.

    The rebuild is unconditional, so a rerun completes an interrupted run. Superseded folders are
    deleted if they were written through this ``warehouse`` instance. Older ones are only reported,
    and the erasure is not final until they have been expired.
    """
    with discarding_steps(warehouse.spark):
        cleaned = warehouse.table(CLEANED)
        lapsed = materialize(lapsed_customers(cleaned, cutoff))
        customer_count, line_count = lapsed.agg(count("*"), F.sum("lines")).first()
        if customer_count:
            masked_id = nvl2("lines", sentinel_for("customer_id"), "customer_id")
            anonymized = sparse_join(cleaned, lapsed, ["customer_id"]).withColumn(
                "customer_id", masked_id
            )
            warehouse.write(CLEANED, anonymized.select(*cleaned.columns))
    rescore(warehouse)
    build_models(warehouse)
    _verify_erasure(warehouse, cutoff)
    warehouse.remove_own_unused_folders()
    return ErasureReport(customer_count, line_count or 0, warehouse.unused_folders())


def _verify_erasure(warehouse: Warehouse, cutoff: str) -> None:
    cleaned = warehouse.table(CLEANED)
    violations = lapsed_customers(cleaned, cutoff).select(lit(CLEANED))
    retained_ids = cleaned.select("customer_id").distinct()
    for name in (
        RFM,
        *(model.name for model in MODELS if model.materialized == "table"),
    ):
        if "customer_id" in (table := warehouse.table(name)).columns:
            ids = table.select("customer_id").dropna().distinct()
            violations = violations.union(
                ids.join(retained_ids, "customer_id", "left_anti").select(lit(name))
            )
    if failed_tables := sorted(row[0] for row in violations.distinct().collect()):
        raise IncompleteErasureError(f"erased ids remain in {', '.join(failed_tables)}")
