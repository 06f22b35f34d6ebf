"""Declarative data quality tests: not null, unique and accepted values."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from tillroll.functions.money import sum_or_zero
from tillroll.scaling.joins import lookup_join

NOT_NULL = "not_null"
UNIQUE = "unique"
ACCEPTED_VALUES = "accepted_values"


@dataclass(frozen=True, eq=False)
class DataTest:
    """A single-column test. ``accepted`` is a list of values or a DataFrame with that column."""

    kind: str
    column: str
    accepted: Sequence | DataFrame | None = None

    def __post_init__(self):
        if self.kind not in (NOT_NULL, UNIQUE, ACCEPTED_VALUES):
            raise ValueError(f"unknown kind of test: {self.kind}")
        if (self.kind == ACCEPTED_VALUES) != (self.accepted is not None):
            raise ValueError(
                f"accepted values go with a test of kind {ACCEPTED_VALUES} only"
            )

    def labels(self) -> list[Column]:
        return [lit(self.column).alias("column_name"), lit(self.kind).alias("test")]


def _offending_values(df: DataFrame, test: DataTest, by: Sequence[str]) -> DataFrame:
    """Return the distinct non-null values that fail a unique or accepted-values test."""
    value_counts = df.dropna(subset=[test.column]).groupBy(*by, test.column).count()
    if test.kind == UNIQUE:
        violations = value_counts.filter(col("count") > 1)
    elif isinstance(test.accepted, DataFrame):
        violations = value_counts.join(test.accepted, test.column, "left_anti")
    else:
        violations = value_counts.filter(~col(test.column).isin(list(test.accepted)))
    return violations.select(*by, test.column)


def run_tests(
    df: DataFrame, tests: Sequence[DataTest], by: Sequence[str] = ()
) -> DataFrame:
    """Run the tests and return row and failure counts for each test and ``by`` group.

    Not-null tests count failing rows; the others count distinct failing values. All not-null tests
    share one scan.
    """
    tests_by_alias = {f"failures_{index}": test for index, test in enumerate(tests)}
    counts = df.groupBy(*by).agg(
        count("*").alias("rows_tested"),
        *[
            count_if(isnull(test.column)).alias(alias)
            for alias, test in tests_by_alias.items()
            if test.kind == NOT_NULL
        ],
    )
    for alias, test in tests_by_alias.items():
        if test.kind != NOT_NULL:
            violations = _offending_values(df, test, by).select(
                *by, lit(1).alias(alias)
            )
            counts = counts.unionByName(violations, allowMissingColumns=True)

    results = [
        struct(*test.labels(), "rows_tested", col(alias).alias("failures"))
        for alias, test in tests_by_alias.items()
    ]
    return (
        counts.groupBy(*by)
        .agg(
            *[
                sum_or_zero(name).alias(name)
                for name in ("rows_tested", *tests_by_alias)
            ]
        )
        .select(*by, inline(array(*results)))
        .withColumn("passed", col("failures") == 0)
    )


def failing_rows(
    df: DataFrame, tests: Sequence[DataTest], by: Sequence[str] = ()
) -> DataFrame:
    """Return each row once per test it fails, labelled with that test's column and kind."""

    def find_failing_rows(test: DataTest) -> DataFrame:
        values = _offending_values(df, test, by)
        join_keys = [*by, test.column]
        return lookup_join(df, values, join_keys, "left_semi").select(
            *df.columns, *test.labels()
        )

    failures = [find_failing_rows(test) for test in tests if test.kind != NOT_NULL]
    null_checks = [
        when(isnull(test.column), struct(*test.labels()))
        for test in tests
        if test.kind == NOT_NULL
    ]
    if null_checks:
        failures.append(
            df.select("*", inline(array(*null_checks))).filter(isnotnull("test"))
        )
    return reduce(DataFrame.unionByName, failures)
