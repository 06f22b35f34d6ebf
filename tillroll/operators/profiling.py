"""Data quality profiling of raw invoice lines before cleaning."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    isnotnull,
    isnull,
    length,
    lit,
    min_by,
    struct,
    trim,
    when,
)

from tillroll.functions.money import ratio, sum_or_zero
from tillroll.functions.parsing import PARSERS
from tillroll.operators.fills import (
    COUNTRY_FILL,
    CUSTOMER_FILL,
    FILLS,
    FillRule,
    trace_fill,
)
from tillroll.schemas import LINE_COLUMNS
from tillroll.sources.tables import create_small_dataframe


def column_profile(raw: DataFrame) -> DataFrame:
    """Profile each raw column for missing and malformed values, cardinality and mode.

    Values are counted first, so each distinct string is parsed and measured only once.
    """
    column_name = col("column_name")
    value = col("value")
    count = col("count")
    unpivoted = raw.unpivot([], list(LINE_COLUMNS), "column_name", "value")
    value_counts = unpivoted.groupBy(column_name, value).count()
    # A placeholder row keeps each column in the report even if the input is empty.
    placeholders = [(column, None, 0) for column in LINE_COLUMNS]
    value_counts = value_counts.unionByName(
        create_small_dataframe(
            raw.sparkSession,
            placeholders,
            "column_name string, value string, count bigint",
        )
    )
    is_unparsable = value.isNotNull() & coalesce(
        *[
            when(column_name == column, parse(value).isNull())
            for column, parse in PARSERS.items()
        ]
    )
    most_frequent = F.min(when(value.isNotNull(), struct(-count, value, count)))
    return value_counts.groupBy(column_name).agg(
        F.sum(count).alias("row_count"),
        sum_or_zero(when(value.isNull(), count)).alias("null_count"),
        sum_or_zero(when(trim(value) == "", count)).alias("blank_count"),
        sum_or_zero(when(is_unparsable, count)).alias("unparsable_count"),
        F.count(value).alias("distinct_count"),
        F.max(length(value)).alias("max_length"),
        most_frequent["value"].alias("top_value"),
        coalesce(most_frequent["count"], lit(0)).alias("top_count"),
    )


def duplicate_lines(lines: DataFrame) -> DataFrame:
    """Find duplicate typed lines and the excess revenue they add."""
    duplicate_count = (col("copies") - 1).cast("double")
    return (
        lines.groupBy(*LINE_COLUMNS)
        .agg(F.count("*").alias("copies"))
        .filter(col("copies") > 1)
        .withColumn(
            "excess_amount", duplicate_count * col("quantity") * col("unit_price")
        )
    )


def _find_conflicts(lines: DataFrame, rule: FillRule) -> DataFrame:
    is_missing = isnull(rule.column)
    return (
        lines.groupBy(rule.key, rule.column)
        .count()
        .groupBy(rule.key)
        .agg(
            count_if(~is_missing & isnotnull(rule.key)).alias("candidates"),
            F.sum(when(~is_missing, col("count"))).alias("donor_lines"),
            F.sum(when(is_missing, col("count"))).alias("lines_to_fill"),
        )
        .filter((col("candidates") > 1) & (col("lines_to_fill") > 0))
        .select(
            lit(rule.column).alias("filled_column"),
            col(rule.key).cast("string").alias("key_value"),
            "candidates",
            "donor_lines",
            "lines_to_fill",
        )
    )


def fill_conflicts(lines: DataFrame) -> DataFrame:
    """Find keys that have nulls to fill and multiple conflicting candidate values."""
    return reduce(
        DataFrame.unionByName, [_find_conflicts(lines, rule) for rule in FILLS]
    )


def _evaluate_fill(lines: DataFrame, rule: FillRule) -> DataFrame:
    group_size = col("size")
    min_value_count = col("smallest")
    mode_count = col("commonest")

    def sum_if_repeated(count: Column) -> Column:
        return sum_or_zero(when(count > 1, count))

    # A held-out value is recovered only if it is the key's minimum and another line also has it.
    return (
        lines.groupBy(rule.key, rule.column)
        .count()
        .dropna()
        .groupBy(rule.key)
        .agg(
            F.sum("count").alias("size"),
            min_by("count", rule.column).alias("smallest"),
            F.max("count").alias("commonest"),
        )
        .agg(
            lit(rule.column).alias("filled_column"),
            lit(rule.key).alias("key_column"),
            sum_or_zero(group_size).alias("known_lines"),
            sum_if_repeated(group_size).alias("with_donor"),
            ratio(sum_if_repeated(min_value_count), sum_if_repeated(group_size)).alias(
                "accuracy"
            ),
            ratio(sum_if_repeated(mode_count), sum_if_repeated(group_size)).alias(
                "best_possible"
            ),
        )
    )


def fill_accuracy(lines: DataFrame) -> DataFrame:
    """Compute the leave-one-out accuracy of each fill rule on known values.

    ``best_possible`` is the share of evaluated lines that have their key's most frequent value. It
    is an upper bound for any choice of one value per key, so it distinguishes a poor rule from a
    poor key. Countries are evaluated the way they are filled: after the customer fill, with all
    guests treated as one customer.
    """
    inputs = {COUNTRY_FILL: trace_fill(lines, CUSTOMER_FILL)}
    return reduce(
        DataFrame.unionByName,
        [_evaluate_fill(inputs.get(rule, lines), rule) for rule in FILLS],
    )
