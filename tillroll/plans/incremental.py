"""Incremental extraction and cleaning of raw lines newer than a watermark.

Watermarks are UTC timestamps formatted as 'yyyy-MM-dd HH:mm:ss', with fractional seconds if a typed
source has them.
"""

import warnings
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tillroll.functions.parsing import parse_timestamp
from tillroll.operators.cleaning import clean_lines
from tillroll.operators.features import coerce_types, line_features
from tillroll.schemas import RAW_LINES_SCHEMA, PLACEHOLDER_VALUES
from tillroll.sources.scratch import discarding_steps
from tillroll.sources.tables import create_small_dataframe
from tillroll.sources.versioned import VersionedTable


class WatermarkOutOfRangeWarning(UserWarning):
    """The watermark is at or after the placeholder date, so no valid line will ever be newer."""


def _normalize_watermark(watermark: str) -> str:
    pattern = "%Y-%m-%d %H:%M:%S.%f" if "." in watermark else "%Y-%m-%d %H:%M:%S"
    return datetime.strptime(watermark, pattern).isoformat(sep=" ")


def _has_date(raw: DataFrame) -> Column:
    invoice_date = col("invoice_date")
    is_string = dict(raw.dtypes)["invoice_date"] == "string"
    return (parse_timestamp(invoice_date) if is_string else invoice_date).isNotNull()


def extract(raw: DataFrame, after: str | None, through: str | None = None) -> DataFrame:
    """Return raw rows with a well-formed date in ``(after, through]``; None means unbounded.

    Well-formed dates sort the same way as strings and as timestamps, so the filters can be pushed
    down to the scan for either column type.
    """
    invoice_date = col("invoice_date")
    if after is not None:
        raw = raw.filter(invoice_date > _normalize_watermark(after))
    if through is not None:
        raw = raw.filter(invoice_date <= _normalize_watermark(through))
    return raw.filter(_has_date(raw))


def next_watermark(batch: DataFrame) -> str | None:
    """Return the latest invoice date in an extracted batch, or None if it is empty."""
    return _warn_if_out_of_range(
        batch.agg(F.max("invoice_date").cast("string")).first()[0]
    )


def _warn_if_out_of_range(watermark: str | None) -> str | None:
    if watermark is not None and watermark >= PLACEHOLDER_VALUES["invoice_date"]:
        hint = "later runs will find nothing; give runs a limit to keep such dates out"
        warnings.warn(
            f"the mark is {watermark}: {hint}", WatermarkOutOfRangeWarning, stacklevel=3
        )
    return watermark


class IncrementalCleaning:
    """Incremental job that appends one batch to a cleaned table per run.

    Each batch is committed atomically with its watermark, so a retry after an interruption either
    finds the batch already committed or reprocesses it in full.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._cleaned = VersionedTable(spark, f"{folder}/cleaned")
        self.undated = VersionedTable(spark, f"{folder}/undated")

    @property
    def mark(self) -> str | None:
        return self._cleaned.notes.get("mark")

    def run(self, raw: DataFrame, run_no: int, limit: str | None = None) -> bool:
        """Clean and append the rows dated after the watermark, up to and including ``limit``.

        Imputation uses only rows from the same batch. Return False if there are no new rows.
        """
        new_watermark = next_watermark(
            extract(raw, _warn_if_out_of_range(self.mark), limit)
        )
        if new_watermark is None:
            return False
        with discarding_steps(raw.sparkSession):
            cleaned = clean_lines(extract(raw, self.mark, new_watermark)).withColumn(
                "run_no", lit(run_no)
            )
            self._cleaned.put(f"through {new_watermark}", cleaned, mark=new_watermark)
        return True

    def set_aside_undated(self, raw: DataFrame) -> None:
        """Quarantine rows with a missing or malformed date, which no batch includes.

        Unlike ``run``, this requires a full scan of ``raw``.
        """
        self.undated.put("all", raw.filter(~_has_date(raw)))

    def lines(self) -> DataFrame:
        """Return all cleaned lines, each with the ``run_no`` that added it."""
        if self._cleaned.version:
            return self._cleaned.read()
        empty_df = create_small_dataframe(self._cleaned.spark, [], RAW_LINES_SCHEMA)
        return line_features(coerce_types(empty_df)).withColumn("run_no", lit(0))
