"""Detect duplicate orders and diff tables by comparing them as multisets of lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    count_if,
    greatest,
    isnull,
    lit,
    make_dt_interval,
    shiftright,
    struct,
    when,
    xxhash64,
)

from tillroll.functions.lines import is_correction, has_valid_date, is_known
from tillroll.functions.money import total_as_double, sum_line_amounts
from tillroll.scaling.joins import lookup_join
from tillroll.scaling.running import running_max, running_sum, with_range_blocks
from tillroll.scaling.sieve import split_by_bloom_filter
from tillroll.schemas import LINE_COLUMNS
from tillroll.sources.scratch import materialize

_ITEM_COLUMNS = ("stock_code", "quantity", "unit_price")
_DUPLICATE_KEY = ["customer_id", "line_count", "digest"]
_ENTRY_ORDER = ["invoice_date", "invoice_no"]


def _items_digest() -> Column:
    """Hash an order's items to a 128-bit digest that ignores row order but counts duplicates."""
    fields = [part for name in _ITEM_COLUMNS for part in (F.col(name), isnull(name))]
    hashes = [xxhash64(lit(seed), *fields).cast("decimal(20, 0)") for seed in range(2)]
    return struct(*map(F.sum, hashes))


def duplicate_invoices(lines: DataFrame, hours: int = 24) -> DataFrame:
    """Find orders with the same lines as one the customer placed at most ``hours`` earlier.

    ``duplicate_of`` is the previous matching order and ``original_invoice`` is the first in the
    chain. Matches are numbered in range blocks, so a long run from a stuck terminal is distributed
    across tasks. Guests, credit notes and lines without a valid invoice number or date are excluded.
    """
    is_order = (
        has_valid_date()
        & is_known("customer_id")
        & is_known("invoice_no")
        & ~is_correction()
    )
    orders = materialize(
        lines.filter(is_order)
        .groupBy("invoice_no", "customer_id")
        .agg(
            F.min("invoice_date").alias("invoice_date"),
            count("*").alias("line_count"),
            total_as_double(sum_line_amounts()).alias("invoice_total"),
            _items_digest().alias("digest"),
        )
    )
    duplicate_keys = orders.groupBy(*_DUPLICATE_KEY).count().filter(F.col("count") > 1)
    candidates = materialize(
        lookup_join(orders, duplicate_keys, _DUPLICATE_KEY, "left_semi")
    )
    candidates = with_range_blocks(candidates, _DUPLICATE_KEY, _ENTRY_ORDER)
    numbered = materialize(
        running_sum(candidates, _DUPLICATE_KEY, _ENTRY_ORDER, place=lit(1))
    )

    entry = struct(*_ENTRY_ORDER)
    previous = numbered.select(
        *_DUPLICATE_KEY, (F.col("place") + 1).alias("place"), entry.alias("before")
    )
    cutoff = F.col("before.invoice_date") + make_dt_interval(hours=lit(hours))
    is_duplicate = coalesce(F.col("invoice_date") <= cutoff, lit(False))
    joined = materialize(numbered.join(previous, [*_DUPLICATE_KEY, "place"], "left"))
    return (
        running_max(
            joined, _DUPLICATE_KEY, _ENTRY_ORDER, original=when(~is_duplicate, entry)
        )
        .filter(is_duplicate)
        .select(
            "invoice_no",
            "customer_id",
            "invoice_date",
            F.col("before.invoice_no").alias("duplicate_of"),
            F.col("original.invoice_no").alias("original_invoice"),
            "line_count",
            "invoice_total",
        )
    )


def _changed_invoices(combined: DataFrame) -> DataFrame:
    """Return invoice numbers and timestamps whose line count or 128-bit digest has changed."""
    fields = [part for name in LINE_COLUMNS for part in (F.col(name), isnull(name))]
    hashes = {f"half_{seed}": xxhash64(lit(seed), *fields) for seed in range(2)}
    # Sums of 32-bit chunks fit in a long, which is much faster than a decimal.
    chunks = [
        shiftright(col, bits).bitwiseAND(0xFFFFFFFF)
        for col in hashes
        for bits in (0, 32)
    ]
    sign = when(F.col("is_new"), 1).otherwise(-1)
    differences = [F.sum(sign * value) != 0 for value in (lit(1), *chunks)]
    return (
        combined.withColumns(hashes)
        .groupBy(*_ENTRY_ORDER)
        .agg(greatest(*differences).alias("differs"))
        .filter("differs")
        .select(*_ENTRY_ORDER)
    )


def changed_lines(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the distinct lines whose occurrence counts differ between two tables.

    Invoices are compared by digest first to avoid shuffling the lines of unchanged invoices.
    """
    is_new = F.col("is_new")
    n_old = F.col("old_copies")
    n_new = F.col("new_copies")
    change_type = (
        when(n_old == 0, "added").when(n_new == 0, "removed").otherwise("recounted")
    )
    old_lines = old.select(*LINE_COLUMNS, lit(False).alias("is_new"))
    combined = old_lines.union(new.select(*LINE_COLUMNS, lit(True)))
    candidates, _ = split_by_bloom_filter(
        combined, materialize(_changed_invoices(combined))
    )
    return (
        candidates.groupBy(*LINE_COLUMNS)
        .agg(
            count_if(~is_new).alias("old_copies"), count_if(is_new).alias("new_copies")
        )
        .filter(n_old != n_new)
        .withColumn("change", change_type)
    )
