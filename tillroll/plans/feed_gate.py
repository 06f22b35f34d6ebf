"""Data quality checks that run on incoming lines before they are loaded."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import to_date

from tillroll.operators.quality import (
    ACCEPTED_VALUES,
    NOT_NULL,
    UNIQUE,
    DataTest,
    failing_rows,
    run_tests,
)
from tillroll.schemas import LINE_COLUMNS
from tillroll.sources.scratch import materialize
from tillroll.sources.tables import store


def feed_tests(reference_lines: DataFrame) -> list[DataTest]:
    """Build the standard not-null, uniqueness and accepted-values tests.

    The accepted countries and stock codes are those present in ``reference_lines``.
    """
    return [
        *[DataTest(NOT_NULL, column) for column in LINE_COLUMNS],
        DataTest(UNIQUE, "line_id"),
        *[
            DataTest(
                ACCEPTED_VALUES,
                column,
                materialize(reference_lines.select(column).distinct()),
            )
            for column in ("country", "stock_code")
        ],
    ]


def run_quality_gate(
    feed: DataFrame, tests: Sequence[DataTest], failures_path: str
) -> DataFrame:
    """Validate each day's messages, write the failing rows and return results per day and test."""
    dated_feed = feed.withColumn("sent_date", to_date("sent_at"))
    store(failing_rows(dated_feed, tests, by=["sent_date"]), failures_path)
    return run_tests(dated_feed, tests, by=["sent_date"])
