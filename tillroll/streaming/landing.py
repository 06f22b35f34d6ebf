"""Streaming ingestion jobs that cast, deduplicate or impute incoming lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from tillroll.functions.lines import is_known, fill_with_sentinel, sentinel_for
from tillroll.functions.parsing import PARSERS
from tillroll.operators.features import coerce_types, line_features
from tillroll.operators.feed import timeliness
from tillroll.operators.fills import COUNTRY_FILL, DESCRIPTION_FILL, PRICE_FILL
from tillroll.scaling.joins import lookup_join
from tillroll.schemas import LINE_COLUMNS, RAW_LINES_SCHEMA
from tillroll.sources.growing import BatchTable
from tillroll.sources.scratch import materialize
from tillroll.sources.versioned import VersionedTable
from tillroll.streaming.job import StreamJob


class TypedIngest(StreamJob):
    """Casts raw lines, adds features and quarantines lines with unparsable values."""

    schema = RAW_LINES_SCHEMA

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.typed = BatchTable(spark, f"{folder}/typed")
        self.quarantine = BatchTable(spark, f"{folder}/quarantine")

    def plan(self, stream_df: DataFrame) -> DataFrame:
        typed_df = coerce_types(stream_df.withColumn("raw", struct(*LINE_COLUMNS)))
        bad_fields = [
            when(isnotnull(f"raw.{name}") & isnull(name), name) for name in PARSERS
        ]
        return line_features(typed_df).withColumn(
            "bad_fields", concat_ws(",", *bad_fields)
        )

    def store(self, batch_label: str, batch_df: DataFrame) -> None:
        is_valid = col("bad_fields") == ""
        self.typed.append(
            batch_label, batch_df.filter(is_valid).drop("raw", "bad_fields")
        )
        self.quarantine.append(batch_label, batch_df.filter(~is_valid))

    def result(self) -> DataFrame:
        """Return the union of valid and quarantined lines, with an ``is_quarantined`` flag."""
        valid_df = self.typed.read().withColumn("bad_fields", lit(""))
        combined_df = valid_df.unionByName(self.quarantine.read().drop("raw"))
        return combined_df.withColumn("is_quarantined", col("bad_fields") != "")


class LineLanding(StreamJob):
    """Ingests deduplicated messages and classifies each as on time, late or undated."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._lines = BatchTable(spark, f"{folder}/lines")

    def plan(self, stream_df: DataFrame) -> DataFrame:
        return super().plan(stream_df).withColumn("timeliness", timeliness())

    def store(self, batch_label: str, batch_df: DataFrame) -> None:
        self._lines.append(batch_label, batch_df)

    def result(self) -> DataFrame:
        return self._lines.read()

    def discarded_copies(self, input_dir: str) -> int:
        """Count the duplicates dropped across all runs. ``input_dir`` must be fully processed."""
        input_df = self.spark.read.schema(self.schema).parquet(
            input_dir, recursiveFileLookup=True
        )
        return input_df.count() - self.result().count() if self._lines.version else 0


class HistoryFill(StreamJob):
    """Imputes missing values in incoming lines using lookup tables built from historical data."""

    _FILLS = (COUNTRY_FILL, DESCRIPTION_FILL, PRICE_FILL)

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._lines = BatchTable(spark, f"{folder}/lines")
        self._donors = {
            rule: VersionedTable(spark, f"{folder}/donors/{rule.column}")
            for rule in self._FILLS
        }

    def book(self, history_df: DataFrame) -> None:
        """Build the lookup tables once, excluding sentinels, so batches never scan the history."""
        donor_filters = {
            COUNTRY_FILL: is_known("customer_id") & is_known("country"),
            DESCRIPTION_FILL: is_known("description"),
            PRICE_FILL: is_known("description") & (col("unit_price") > 0),
        }
        for rule, table in self._donors.items():
            if not table.version:
                donors_by_key = history_df.filter(donor_filters[rule]).groupBy(rule.key)
                table.put(
                    "booked", donors_by_key.agg(F.min(rule.column).alias("donor"))
                )

    def store(self, batch_label: str, batch_df: DataFrame) -> None:
        lines_df = materialize(batch_df).withColumn(
            "customer_id", fill_with_sentinel("customer_id")
        )
        for rule, table in self._donors.items():
            column = rule.column
            lines_df = lookup_join(
                lines_df, table.read(), [rule.key], only=isnull(column)
            )
            imputed_value = coalesce(column, "donor", sentinel_for(column))
            lines_df = lines_df.withColumn(column, imputed_value).drop("donor")
        self._lines.append(batch_label, lines_df.select("line_id", *LINE_COLUMNS))

    def result(self) -> DataFrame:
        return self._lines.read()
