"""The cleaning pipeline as a single, lazily evaluated query plan.

This makes it suitable for a view. However, nothing can be measured or materialized up front, so
join strategies and skew handling are left to Spark, and every read recomputes the whole pipeline.
To persist a cleaned table, use ``cleaning``.

Only lines with nulls, a problematic description or a shared invoice match key go through the joins.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, greatest, isnull

from tillroll.functions.lines import is_correction, is_special_code, sentinel_for
from tillroll.functions.text import REMARK_KEYWORDS
from tillroll.operators import fills
from tillroll.operators.descriptions import (
    apply_repairs,
    problem_descriptions,
    valid_descriptions,
)
from tillroll.operators.features import coerce_types
from tillroll.scaling.sieve import split_by_bloom_filter
from tillroll.schemas import HEADER_COLUMNS, PLACEHOLDER_VALUES


def _apply_fills(
    lines: DataFrame, donor_lines: DataFrame, *rules: fills.FillRule
) -> DataFrame:
    """Apply fill rules that share a key. A separate donor DataFrame keeps the query plan flat."""
    (key,) = {rule.key for rule in rules}
    joined = lines.join(fills.min_donor_values(donor_lines, key, rules), key, "left")
    columns = [rule.column for rule in rules]
    values = {
        name: coalesce(name, f"donor_{name}", sentinel_for(name)) for name in columns
    }
    return joined.withColumns(values).select(*lines.columns)


def clean_lines_lazily(
    raw: DataFrame, keywords: Sequence[str] = REMARK_KEYWORDS
) -> DataFrame:
    """Return the same rows as ``Cleaning(raw, keywords).lines()``, evaluated lazily."""
    typed = coerce_types(raw).withColumn("is_special_code", is_special_code())
    problems = problem_descriptions(typed, keywords).drop("line_count")
    repair_lookup = problems.join(valid_descriptions(typed), "extracted_code", "left")

    def repair(lines: DataFrame) -> DataFrame:
        repaired = apply_repairs(lines.join(repair_lookup, "description", "left"))
        return repaired.filter(isnull("drop_reason")).select(*lines.columns)

    def fill_match_key(lines: DataFrame) -> DataFrame:
        return _apply_fills(lines, typed, fills.CUSTOMER_FILL, fills.DATE_FILL)

    remarks = problems.select("description")
    to_repair, valid_lines = split_by_bloom_filter(
        typed, remarks, also=isnull("description"), lazy=True
    )
    valid_headers = (
        repair(to_repair)
        .union(valid_lines)
        .select("invoice_no", *fills.INVOICE_MATCH_KEY)
        .distinct()
    )
    match_keys = fills.invoice_match_keys(fill_match_key(valid_headers)).toDF(
        *fills.INVOICE_MATCH_KEY, "donor"
    )
    shared_keys = (
        match_keys.groupBy(*fills.INVOICE_MATCH_KEY)
        .count()
        .filter(col("count") > 1)
        .drop("count")
    )

    has_null = greatest(*map(isnull, PLACEHOLDER_VALUES))
    to_clean, passthrough = split_by_bloom_filter(
        typed, remarks, shared_keys, also=has_null, lazy=True
    )
    headers = fill_match_key(typed.select(*HEADER_COLUMNS).distinct())
    items = typed.select("stock_code", "description").distinct()
    lines = _apply_fills(fill_match_key(to_clean), headers, fills.COUNTRY_FILL)
    lines = _apply_fills(lines, typed, fills.PRICE_FILL)
    lines = _apply_fills(repair(lines), repair(items), fills.DESCRIPTION_FILL)
    return (
        lines.join(match_keys, list(fills.INVOICE_MATCH_KEY), "left")
        .withColumn(
            "invoice_no", coalesce("invoice_no", "donor", sentinel_for("invoice_no"))
        )
        .select(*typed.columns)
        .union(passthrough)
        .select("*", is_correction().alias("is_correction"))
    )
