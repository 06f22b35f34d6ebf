"""Sessionize each customer's orders by inactivity gap."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    floor,
    lag,
    lit,
    make_dt_interval,
    unix_seconds,
    when,
)

from tillroll.functions.lines import is_correction, is_known
from tillroll.functions.money import sum_totals, total_as_double, sum_line_amounts
from tillroll.scaling.joins import lookup_join
from tillroll.sources.growing import BatchTable, KeyedTable
from tillroll.sources.scratch import materialize
from tillroll.streaming.job import StreamJob

SESSION_GAP_SECONDS = 30 * 60


def _build_session_gap_interval() -> Column:
    return make_dt_interval(secs=lit(SESSION_GAP_SECONDS))


def visits(lines_df: DataFrame) -> DataFrame:
    """Aggregate lines by customer, invoice and time slot.

    Each slot is one session gap long, so it never spans two sessions.
    """
    slot = floor(unix_seconds("invoice_date") / SESSION_GAP_SECONDS)
    return lines_df.groupBy("customer_id", slot.alias("slot"), "invoice_no").agg(
        F.min("invoice_date").alias("first_line"),
        F.max("invoice_date").alias("last_line"),
        count("*").alias("lines"),
        sum_line_amounts().alias("amount"),
    )


def sessions(visits_df: DataFrame) -> DataFrame:
    """Merge the output of ``visits`` into sessions.

    The only window runs over time slots, so it sees at most 48 rows per customer per day.
    """
    slot_keys = ["customer_id", "slot"]
    customer_window = Window.partitionBy("customer_id").orderBy("slot")
    is_same_session = (
        col("first_line")
        <= lag("last_line").over(customer_window) + _build_session_gap_interval()
    )
    session_starts_df = (
        visits_df.groupBy(*slot_keys)
        .agg(
            F.min("first_line").alias("first_line"),
            F.max("last_line").alias("last_line"),
        )
        .withColumn(
            "opening", when(is_same_session, lit(None)).otherwise(col("first_line"))
        )
        .select(
            *slot_keys, F.max("opening").over(customer_window).alias("session_start")
        )
    )
    return (
        lookup_join(visits_df, session_starts_df, slot_keys, "inner")
        .groupBy("customer_id", "session_start")
        .agg(
            F.max("last_line").alias("session_end"),
            count_distinct("invoice_no").alias("orders_count"),
            F.sum("lines").alias("line_count"),
            total_as_double(sum_totals("amount")).alias("revenue"),
        )
    )


class OrderSessions(StreamJob):
    """Maintains sessions per known customer, recomputing those that late lines extend or merge.

    Spark's session windows require a watermark to emit results and would drop lines older than it.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._visits = BatchTable(spark, f"{folder}/visits")
        self._sessions = KeyedTable(
            spark, f"{folder}/sessions", ["customer_id", "session_start"]
        )

    def plan(self, stream_df: DataFrame) -> DataFrame:
        valid_df = stream_df.dropna(subset=["invoice_no", "invoice_date"])
        return super().plan(valid_df.filter(is_known("customer_id") & ~is_correction()))

    def store(self, batch_label: str, batch_df: DataFrame) -> None:
        new_visits_df = self._visits.append(batch_label, visits(batch_df))
        if not self._sessions.version:
            self._sessions.upsert(sessions(new_visits_df))
            return
        # Sessions ending more than one gap before a customer's earliest new line are unaffected.
        earliest_df = new_visits_df.groupBy("customer_id").agg(
            F.min("first_line").alias("since")
        )
        existing_df = self._sessions.read().join(
            earliest_df, "customer_id", "left_semi"
        )
        stale_keys_df = materialize(
            existing_df.join(earliest_df, "customer_id")
            .filter(col("session_end") + _build_session_gap_interval() >= col("since"))
            .select("customer_id", "session_start")
        )
        starts_df = earliest_df.union(stale_keys_df)
        first_line = col("first_line")
        cutoffs_df = starts_df.groupBy("customer_id").agg(F.min("since").alias("since"))
        # The global minimum cutoff is pushed down to the scan to skip older history.
        recent_visits_df = self._visits.read().filter(
            first_line >= starts_df.agg(F.min("since")).scalar()
        )
        affected_visits_df = lookup_join(
            recent_visits_df, cutoffs_df, ["customer_id"], "inner"
        ).filter(first_line >= col("since"))
        self._sessions.upsert(
            sessions(materialize(affected_visits_df)), delete=stale_keys_df
        )

    def result(self) -> DataFrame:
        return self._sessions.read()
