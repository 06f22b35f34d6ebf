"""Exactly-once ingestion of CSV export files into a raw table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit, monotonically_increasing_id

from tillroll.operators.exports import (
    POSITION_COLUMNS,
    malformed_records,
    well_formed_records,
)
from tillroll.scaling.joins import lookup_join
from tillroll.scaling.running import BLOCK_COLUMN, running_sum
from tillroll.schemas import LINE_COLUMNS
from tillroll.sources.growing import BatchTable


def read_export_files(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as one numbered record per line. Large files are processed by input split."""
    lines = spark.read.text(path).select(
        col("_metadata.file_path").alias("file_name"),
        col("_metadata.file_block_start").alias(BLOCK_COLUMN),
        monotonically_increasing_id().alias("place"),
        col("value").alias("record_text"),
    )
    numbered = running_sum(lines, ["file_name"], ["place"], record_no=lit(1))
    return numbered.select(*POSITION_COLUMNS, "record_text")


class ExportLoader:
    """Loader that maintains a raw table, a quarantine table and a file registry with row counts.

    The registry (``register``) is written last. A load interrupted before then is retried under
    the same batch label, overwriting any partial output.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.raw = BatchTable(spark, f"{folder}/raw")
        self.quarantine = BatchTable(spark, f"{folder}/quarantine")
        self.register = BatchTable(spark, f"{folder}/register")

    @property
    def latest_load(self) -> str | None:
        """The batch label of the last completed load in ``raw``, or None if there is none."""
        return f"load-{self.register.version}" if self.register.version else None

    def load(self, records: DataFrame) -> DataFrame:
        """Load new files and return the ``accepted`` and ``rejected`` record counts per file."""
        if self.register.version:
            loaded_files = self.register.read().select("file_name")
            records = lookup_join(records, loaded_files, ["file_name"], "left_anti")
        batch_label = f"load-{self.register.version + 1}"
        accepted = self.raw.append(batch_label, well_formed_records(records))
        rejected = self.quarantine.append(batch_label, malformed_records(records))
        counts = (
            _union_records(accepted, rejected)
            .unionByName(records.select("file_name"), allowMissingColumns=True)
            .groupBy("file_name")
            .agg(
                count_if(~col("is_malformed")).alias("accepted"),
                count_if("is_malformed").alias("rejected"),
            )
        )
        return self.register.append(batch_label, counts)

    def records(self) -> DataFrame:
        """Return all loaded records. Malformed records are flagged and have null line columns."""
        return _union_records(self.raw.read(), self.quarantine.read())


def _union_records(accepted: DataFrame, rejected: DataFrame) -> DataFrame:
    well_formed = accepted.select(
        *POSITION_COLUMNS, lit(False).alias("is_malformed"), *LINE_COLUMNS
    )
    malformed = rejected.select(*POSITION_COLUMNS, lit(True).alias("is_malformed"))
    return well_formed.unionByName(malformed, allowMissingColumns=True)
