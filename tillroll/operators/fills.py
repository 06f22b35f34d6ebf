"""Impute missing values from other lines with the same key (donors).

When donors conflict, the minimum value is used, so results do not depend on row order. Every
``trace_`` function adds a ``<column>_source`` column that records where the value came from.
"""

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    isnull,
    lit,
    monotonically_increasing_id,
    struct,
    trunc,
    when,
)

from tillroll.functions.lines import is_known, sentinel_for
from tillroll.scaling.joins import lookup_join, sparse_join
from tillroll.scaling.pairs import pair_join
from tillroll.scaling.running import BLOCK_COLUMN, running_max
from tillroll.scaling.sieve import split_by_bloom_filter
from tillroll.scaling.sizes import materialize_and_check_broadcast
from tillroll.sources.scratch import materialize

OWN, DONOR, DEFAULT = "own", "donor", "default"

INVOICE_MATCH_KEY = ("invoice_date", "customer_id")
# If at most this many invoices share a match key, a line fans out within its own task.
MAX_LOCAL_COPIES = 8


@dataclass(frozen=True)
class FillRule:
    """Rule for filling nulls in ``column`` from lines with the same non-null ``key``."""

    column: str
    key: str


CUSTOMER_FILL = FillRule("customer_id", key="invoice_no")
COUNTRY_FILL = FillRule("country", key="customer_id")
DATE_FILL = FillRule("invoice_date", key="invoice_no")
PRICE_FILL = FillRule("unit_price", key="description")
DESCRIPTION_FILL = FillRule("description", key="stock_code")
FILLS = (CUSTOMER_FILL, COUNTRY_FILL, DATE_FILL, PRICE_FILL, DESCRIPTION_FILL)


def fill_from_donor(column: str, donor: str, label: str = DONOR) -> dict[str, Column]:
    """Build expressions to fill ``column`` from ``donor`` or its sentinel and record the source."""
    source = (
        when(col(column).isNotNull(), OWN)
        .when(col(donor).isNotNull(), label)
        .otherwise(DEFAULT)
    )
    return {
        column: coalesce(column, donor, sentinel_for(column)),
        f"{column}_source": source,
    }


def _has_null(rules: Sequence[FillRule]) -> Column:
    return reduce(operator.or_, [isnull(rule.column) for rule in rules])


def min_donor_values(
    lines: DataFrame, key: str, rules: Sequence[FillRule]
) -> DataFrame:
    """Return minimum values as ``donor_<column>`` for keys with both null and non-null values."""
    columns = [rule.column for rule in rules]
    values = lines.select(key, *columns)
    if "string" in dict(values.drop(key).dtypes).values():
        # min() on strings requires a sort aggregate, so deduplicate the values first.
        values = values.groupBy(key, *columns).count()
        is_needed = F.sum(when(_has_null(rules), col("count"))) > 0
    else:
        is_needed = bool_or(_has_null(rules))
    min_exprs = {f"donor_{column}": F.min(column) for column in columns}
    return (
        values.groupBy(key)
        .agg(
            is_needed.alias("is_needed"),
            *[expr.alias(name) for name, expr in min_exprs.items()],
        )
        .filter("is_needed")
        .dropna(how="all", subset=list(min_exprs))
        .drop("is_needed")
    )


def trace_fill(
    lines: DataFrame, *rules: FillRule, within: DataFrame | None = None
) -> DataFrame:
    """Apply fill rules that share a key in one lookup join. Lines without nulls are never shuffled.

    ``within`` is an optional materialized DataFrame that the lines' keys and values come from.
    """
    (key,) = {rule.key for rule in rules}
    donors = min_donor_values(lines, key, rules)
    filled = lookup_join(lines, donors, [key], only=_has_null(rules), within=within)
    for rule in rules:
        donor_column = f"donor_{rule.column}"
        filled = filled.withColumns(fill_from_donor(rule.column, donor_column)).drop(
            donor_column
        )
    return filled


def fill(lines: DataFrame, *rules: FillRule) -> DataFrame:
    """Replace nulls with the minimum donor value, or with the sentinel if there is no donor."""
    return trace_fill(lines, *rules).select(*lines.columns)


def invoice_match_keys(lines: DataFrame) -> DataFrame:
    """Return each invoice's match key: the minimum (invoice_date, customer_id) of its lines."""
    return (
        lines.filter(col("invoice_no").isNotNull())
        .groupBy("invoice_no")
        .agg(F.min(struct(*INVOICE_MATCH_KEY)).alias("anchor"))
        .select("anchor.*", "invoice_no")
    )


class InvoiceNumbering:
    """Two-step ``fill_invoice_no``, so that aggregated lines can be numbered cheaply.

    A match key shared by many invoices is a hot key, whose output grows quadratically. In
    ``traced``, each hot-key row appears once with its fan-out in ``copies``; for all other rows
    ``copies`` is 1. ``is_multiplied`` is true whenever invoices share a match key, hot or not. See
    ``trace_fill`` for ``within``.
    """

    def __init__(self, lines: DataFrame, within: DataFrame | None = None):
        match_keys = invoice_match_keys(lines).withColumnRenamed(
            "invoice_no", "donor_invoice_no"
        )
        if within is None or not materialize_and_check_broadcast(within)[1]:
            # Without a broadcast, the keys are read three times, shuffling all invoices each time.
            match_keys = materialize(match_keys)
        unnumbered = lines.filter(isnull("invoice_no")).select(*INVOICE_MATCH_KEY)
        donor = col("donor_invoice_no")
        invoice_count = count("donor_invoice_no")
        copies = when(invoice_count > MAX_LOCAL_COPIES, invoice_count).otherwise(1)
        # Nearly all keys have a single invoice and no unnumbered lines, so they can be skipped.
        shared_keys = (
            match_keys.unionByName(unnumbered, allowMissingColumns=True)
            .groupBy(*INVOICE_MATCH_KEY)
            .agg(
                count("*").alias("rows"),
                copies.alias("copies"),
                (invoice_count > 1).alias("is_multiplied"),
                F.min(donor).alias("first"),
            )
            .filter(col("rows") > 1)
        )
        donors = sparse_join(
            match_keys, shared_keys, INVOICE_MATCH_KEY, "inner", within=within
        )
        donors = materialize(
            donors.withColumn("first", donor == col("first")).drop("rows")
        )
        self._crowds = donors.filter(col("copies") > 1).select(
            *INVOICE_MATCH_KEY, donor
        )
        lookup = donors.filter((col("copies") == 1) | col("first")).drop("first")
        self.traced = sparse_join(
            lines, lookup, INVOICE_MATCH_KEY, within=donors
        ).withColumns(
            fill_from_donor("invoice_no", "donor_invoice_no")
            | {"copies": coalesce("copies", lit(1))}
        )

    def expand(self, df: DataFrame) -> DataFrame:
        """Fan out hot-key rows, distributing the work evenly across tasks.

        The input must have ``copies`` and ``invoice_no_source`` from ``traced``; both are dropped.
        """
        columns = df.drop("copies", "invoice_no_source").columns
        if self._crowds.isEmpty():
            return df.select(*columns)
        is_hot_key = col("copies") > 1
        hot_key_rows = df.filter(is_hot_key).withColumn(
            "_line", monotonically_increasing_id()
        )
        own_invoice_no = when(col("invoice_no_source") == OWN, col("invoice_no"))
        expanded = pair_join(
            materialize(hot_key_rows), self._crowds, INVOICE_MATCH_KEY
        ).withColumn("invoice_no", coalesce(own_invoice_no, "donor_invoice_no"))
        return df.filter(~is_hot_key).select(*columns).union(expanded.select(*columns))


def fill_invoice_no(lines: DataFrame) -> DataFrame:
    """Fill missing invoice numbers from invoices that match on timestamp and customer.

    A line yields one row per matching invoice, even if it already has a number, so lines fan out
    when invoices share a match key. Dates and customers must already be filled.
    """
    numbering = InvoiceNumbering(lines)
    return numbering.expand(
        numbering.traced.select(*lines.columns, "copies", "invoice_no_source")
    )


class StrictInvoiceNumbering:
    """Fill invoice numbers with the minimum per known timestamp and customer, without fan-out."""

    def __init__(self, lines: DataFrame):
        dated = lines.filter(is_known("invoice_date"))
        candidates, _ = split_by_bloom_filter(
            dated, dated.filter(isnull("invoice_no")).select(*INVOICE_MATCH_KEY)
        )
        donors = (
            candidates.groupBy(*INVOICE_MATCH_KEY)
            .agg(
                F.min("invoice_no").alias("donor_invoice_no"),
                bool_or(isnull("invoice_no")).alias("has_gap"),
            )
            .filter("has_gap")
            .drop("has_gap")
        )
        self.traced = lookup_join(
            lines, donors, INVOICE_MATCH_KEY, only=isnull("invoice_no")
        ).withColumns(
            fill_from_donor("invoice_no", "donor_invoice_no")
            | {"copies": lit(1), "is_multiplied": lit(False)}
        )

    def expand(self, df: DataFrame) -> DataFrame:
        return df.drop("copies", "invoice_no_source")


Numbering = InvoiceNumbering | StrictInvoiceNumbering


def fill_price_as_of(lines: DataFrame) -> DataFrame:
    """Fill a missing price with the product's latest positive price at the time of sale.

    Lines are aggregated to one row per product and second, and prices are forward-filled in monthly
    blocks. This bounds the window partition size even for the busiest product.
    """
    keys = ["stock_code", "invoice_date"]
    price = col("unit_price")
    price_history = materialize(
        lines.dropna(subset=keys)
        .groupBy(*keys)
        .agg(
            F.min(when(price > 0, price)).alias("price"),
            bool_or(price.isNull()).alias("has_gap"),
        )
    ).withColumn(BLOCK_COLUMN, trunc("invoice_date", "month"))
    dated_price = when(col("price").isNotNull(), struct("invoice_date", "price"))
    donors = (
        running_max(price_history, ["stock_code"], ["invoice_date"], latest=dated_price)
        .filter("has_gap")
        .select(*keys, col("latest.price").alias("donor_price"))
    )
    return (
        lookup_join(lines, donors, keys, only=price.isNull())
        .withColumns(fill_from_donor("unit_price", "donor_price", label="as_of"))
        .select(*lines.columns, col("unit_price_source").alias("price_source"))
    )
