"""Back-office revisions, which restate or void whole invoices."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    isnotnull,
    isnull,
    lit,
    row_number,
    when,
)

from tillroll.functions.lines import sale_month
from tillroll.functions.money import sum_line_amounts, total_or_zero, ratio
from tillroll.scaling.joins import lookup_join
from tillroll.schemas import HEADER_COLUMNS, LINE_COLUMNS

REPLACE, VOID = "replace", "void"


def rejection_reason() -> Column:
    """Return the reason a revision fails validation, or null if it is valid."""
    change_kind = col("change_kind")
    is_header_incomplete = (
        isnull("invoice_date") | isnull("customer_id") | isnull("country")
    )
    return (
        when(change_kind == VOID, lit(None))
        .when(~change_kind.eqNullSafe(REPLACE), "unknown_change_kind")
        .when(is_header_incomplete, "incomplete_header")
        .when(coalesce(array_size("new_lines"), lit(0)) == 0, "no_lines")
    )


def latest_revisions(valid_revisions: DataFrame) -> DataFrame:
    """Return the latest revision per invoice, breaking ties by highest ``revision_id``."""
    invoice_window = Window.partitionBy("invoice_no").orderBy(
        desc("revised_at"), desc("revision_id")
    )
    ranked = valid_revisions.withColumn("position", row_number().over(invoice_window))
    return ranked.filter(col("position") == 1).drop("position")


def restated_lines(latest: DataFrame) -> DataFrame:
    """Explode the latest 'replace' revisions into invoice lines, each with its ``revision_id``."""
    return (
        latest.filter(col("change_kind") == REPLACE)
        .select(*HEADER_COLUMNS, "revision_id", explode("new_lines").alias("line"))
        .select("*", "line.*")
        .select(*LINE_COLUMNS, "revision_id")
    )


def revision_impact(booked: DataFrame, revisions: DataFrame) -> DataFrame:
    """Dry-run the revisions and report line and revenue changes for each affected month."""
    latest = latest_revisions(revisions.filter(rejection_reason().isNull()))
    existing_lines = lookup_join(
        booked, latest.select("invoice_no", "revision_id"), ["invoice_no"]
    )
    added_lines = restated_lines(latest).withColumn("is_added", lit(True))
    is_added = col("is_added")
    is_revised = isnotnull("revision_id")
    is_removed = is_revised & ~is_added
    before = col("revenue_before")
    after = col("revenue_after")
    return (
        existing_lines.withColumn("is_added", lit(False))
        .unionByName(added_lines)
        .groupBy(sale_month().alias("sale_month"))
        .agg(
            count_if(is_removed).alias("lines_removed"),
            count_if(is_added).alias("lines_added"),
            total_or_zero(sum_line_amounts(~is_added)).alias("revenue_before"),
            total_or_zero(sum_line_amounts(~is_removed)).alias("revenue_after"),
        )
        .filter(col("lines_removed") + col("lines_added") > 0)
        .withColumn("relative_change", ratio(after - before, F.abs(before)))
    )
