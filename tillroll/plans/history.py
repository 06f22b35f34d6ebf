"""Full-refresh jobs that clean the entire raw history and write the results."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillroll.functions.money import cast_money_to_double
from tillroll.functions.text import REMARK_KEYWORDS
from tillroll.operators.cleaning import CleaningRun, clean_lines
from tillroll.operators.features import add_sales_features
from tillroll.operators.rfm import rfm_segments
from tillroll.schemas import RAW_LINES_SCHEMA
from tillroll.sources.scratch import discarding_steps
from tillroll.sources.tables import Source, store


@dataclass(frozen=True)
class SetupReport:
    """The input row count and output paths of a setup run."""

    processed_rows: int
    cleaned_path: str
    rfm_path: str


class RowCountMismatchError(RuntimeError):
    """Raised when the cleaned and quarantined row counts do not sum to the input row count."""


def store_cleaned(
    raw: DataFrame, path: str, keywords: Sequence[str] = REMARK_KEYWORDS
) -> DataFrame:
    """Overwrite ``path`` with the cleaned lines and their features, and return the stored data."""
    with discarding_steps(raw.sparkSession):
        return store(clean_lines(raw, keywords), path)


def store_segments(cleaned: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with the RFM segments of the cleaned lines, and return the stored data."""
    with discarding_steps(cleaned.sparkSession):
        return store(cast_money_to_double(rfm_segments(cleaned)), path)


def run_setup(
    spark: SparkSession,
    source: Source,
    cleaned_path: str,
    rfm_path: str,
    keywords: Sequence[str] = REMARK_KEYWORDS,
    quarantine_path: str | None = None,
) -> SetupReport:
    """Clean the raw lines and segment customers, overwriting both output paths.

    Segments are computed from the stored lines, so cleaning runs once and the outputs are
    consistent. Passing ``quarantine_path`` enables strict cleaning.
    """
    raw = source.read(spark, RAW_LINES_SCHEMA)
    if quarantine_path:
        cleaned = run_strict_cleaning(raw, cleaned_path, quarantine_path, keywords)
    else:
        cleaned = store_cleaned(raw, cleaned_path, keywords)
    store_segments(cleaned, rfm_path)
    return SetupReport(raw.count(), cleaned_path, rfm_path)


def run_strict_cleaning(
    raw: DataFrame,
    cleaned_path: str,
    quarantine_path: str,
    keywords: Sequence[str] = REMARK_KEYWORDS,
) -> DataFrame:
    """Clean lines without join fan-out, quarantine dropped rows and reconcile row counts."""
    with discarding_steps(raw.sparkSession):
        cleaning_run = CleaningRun(raw, keywords, strict=True)
        cleaned = store(add_sales_features(cleaning_run.lines()), cleaned_path)
        quarantined = store(cleaning_run.dropped(), quarantine_path)
    input_count = raw.count()
    cleaned_count = cleaned.count()
    quarantined_count = quarantined.count()
    if cleaned_count + quarantined_count != input_count:
        raise RowCountMismatchError(
            f"read {input_count} lines, but kept {cleaned_count} and quarantined {quarantined_count}"
        )
    return cleaned
