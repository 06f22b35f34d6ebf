"""Detect and repair descriptions that are staff remarks or bare stock codes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    col,
    count_if,
    isnotnull,
    min_by,
    posexplode,
    struct,
    when,
)

from tillroll.functions.money import (
    sum_totals,
    sum_line_amounts,
    total_or_zero,
    sum_or_zero,
)
from tillroll.functions.text import (
    REMARK_KEYWORDS,
    extract_digits,
    is_coded_as,
    is_digits_only,
    is_problematic,
    normalize_text,
)
from tillroll.scaling.joins import lookup_join
from tillroll.sources.scratch import materialize

NO_DESCRIPTION = "no_description"
UNRESOLVED_REMARK = "unresolved_remark"


def problem_descriptions(
    lines: DataFrame, keywords: Sequence[str] = REMARK_KEYWORDS
) -> DataFrame:
    """Return each problematic description with its line count and candidate stock code."""
    description = col("description")
    counts = lines.groupBy(description).agg(F.count("*").alias("line_count"))
    # Referencing the count prevents predicate pushdown, so the expensive check runs once per
    # distinct description instead of once per line.
    is_problem = when(col("line_count") > 0, is_problematic(description, keywords))
    return counts.filter(is_problem).withColumns(
        {
            "extracted_code": extract_digits(description),
            "is_coded_as": is_coded_as(description),
        }
    )


def _description_counts(lines: DataFrame) -> DataFrame:
    product_lines = lines.dropna(subset=["stock_code", "description"])
    return product_lines.groupBy("stock_code", "description").agg(
        F.count("*").alias("lines")
    )


def valid_descriptions(lines: DataFrame) -> DataFrame:
    """Return the minimum description per stock code, ignoring digits-only descriptions."""
    is_valid = when(col("lines") > 0, ~is_digits_only(col("description")))
    return (
        _description_counts(lines)
        .filter(is_valid)
        .groupBy(col("stock_code").alias("extracted_code"))
        .agg(F.min("description").alias("valid_description"))
    )


def repair_targets(
    lines: DataFrame, keywords: Sequence[str] = REMARK_KEYWORDS
) -> DataFrame:
    """Like ``valid_descriptions``, but also return each code's minimum description after repair.

    ``donor_description`` is the valid description if a reassigned line receives it, and otherwise
    the minimum non-problematic description. It can therefore be computed without repairing lines.
    """
    description = col("description")
    is_problem = col("is_problem")
    is_own = col("role") == 0
    referenced_code = when(
        is_problem & ~is_coded_as(description), extract_digits(description)
    )
    codes = array("stock_code", referenced_code)
    valid = F.min(when(is_own & ~is_digits_only(description), description))
    donor = when(bool_or(~is_own), valid).otherwise(
        F.min(when(~is_problem, description))
    )
    return (
        lines.withColumn("is_problem", is_problematic(description, keywords))
        .select("*", posexplode(codes).alias("role", "extracted_code"))
        .filter(isnotnull("extracted_code"))
        .groupBy("extracted_code")
        .agg(valid.alias("valid_description"), donor.alias("donor_description"))
    )


def trace_repair(
    lines: DataFrame, keywords: Sequence[str] = REMARK_KEYWORDS
) -> DataFrame:
    """Like ``repair_descriptions``, but keep all lines and add ``is_repaired`` and ``drop_reason``.

    Lines with a ``drop_reason`` get a null description, so later imputation cannot use it.
    """
    problems = problem_descriptions(lines, keywords).drop("line_count")
    repair_lookup = lookup_join(problems, valid_descriptions(lines), ["extracted_code"])
    repaired = apply_repairs(lookup_join(lines, repair_lookup, ["description"]))
    return repaired.select(*lines.columns, "is_repaired", "drop_reason")


def apply_repairs(joined_lines: DataFrame) -> DataFrame:
    """Repair lines that were joined to ``problem_descriptions`` and ``valid_descriptions``."""
    description = col("description")
    is_problem = col("extracted_code").isNotNull()
    is_repaired = col("valid_description").isNotNull()
    return joined_lines.withColumns(
        {
            "stock_code": when(is_repaired, col("extracted_code")).otherwise(
                col("stock_code")
            ),
            "description": when(~is_problem, description).when(
                ~col("is_coded_as"), col("valid_description")
            ),
            "is_repaired": is_repaired,
            "drop_reason": when(description.isNull(), NO_DESCRIPTION).when(
                is_problem & ~is_repaired, UNRESOLVED_REMARK
            ),
        }
    )


def repair_descriptions(
    lines: DataFrame, keywords: Sequence[str] = REMARK_KEYWORDS
) -> DataFrame:
    """Reassign problematic lines to the stock code extracted from their description.

    A reassigned line gets that code's valid description, or null for a 'came coded as' remark.
    Lines that cannot be resolved or have no description are dropped.
    """
    traced = trace_repair(lines, keywords)
    return traced.filter(col("drop_reason").isNull()).select(*lines.columns)


def repair_losses(
    lines: DataFrame, keywords: Sequence[str] = REMARK_KEYWORDS
) -> DataFrame:
    """Summarize the priced lines and revenue that the repair drops, per stock code.

    Keywords also match real names such as 'PICNIC SET', which can remove a product from all
    reports. Retained lines are counted under their stock code after repair.
    """
    is_priced = col("unit_price") > 0
    description_totals = materialize(
        lines.groupBy("stock_code", "description").agg(
            count_if(is_priced).alias("priced"),
            sum_line_amounts(is_priced).alias("amount"),
        )
    ).withColumn("keyed_as", col("description"))
    n_priced = col("priced")
    name = col("keyed_as")
    is_dropped = isnotnull("drop_reason")
    sort_key = when(
        is_dropped & name.isNotNull() & (n_priced > 0), struct(-n_priced, name)
    )
    return (
        trace_repair(description_totals, keywords)
        .filter(isnotnull("stock_code"))
        .groupBy("stock_code")
        .agg(
            sum_or_zero(when(~is_dropped, n_priced)).alias("kept_lines"),
            sum_or_zero(when(is_dropped, n_priced)).alias("dropped_lines"),
            total_or_zero(sum_totals(when(is_dropped, col("amount")))).alias(
                "dropped_revenue"
            ),
            min_by(name, sort_key).alias("commonest_dropped"),
            bool_and(is_dropped).alias("is_wiped_out"),
        )
        .filter(col("dropped_lines") > 0)
    )


def canonical_descriptions(lines: DataFrame) -> DataFrame:
    """Return the most frequent normalized description among each stock code's priced lines."""
    name, count = col("name"), col("lines")
    is_valid_name = (name != "") & ~is_digits_only(name)
    return (
        _description_counts(lines.filter(col("unit_price") > 0))
        .groupBy("stock_code", normalize_text(col("description")).alias("name"))
        .agg(F.sum(count).alias("lines"))
        .groupBy("stock_code")
        .agg(
            F.min(when(is_valid_name, struct(-count, name, count))).alias("best"),
            count_if(is_valid_name).alias("variants"),
            F.sum(when(is_valid_name, count)).alias("line_count"),
        )
        .filter(col("variants") > 0)
        .select(
            "stock_code",
            col("best.name").alias("canonical_description"),
            "variants",
            "line_count",
            (col("best.lines") / col("line_count")).alias("agreement"),
        )
    )
