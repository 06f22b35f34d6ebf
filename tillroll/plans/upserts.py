"""Marts updated incrementally from batches of new lines, without a full rebuild."""

from collections.abc import Sequence
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnull, lit, when

from tillroll.functions.lines import sale_date
from tillroll.functions.money import sum_totals, cast_money_to_double
from tillroll.operators.feed import prepare_feed_lines
from tillroll.operators.marts import customer_totals, order_totals, period_sales
from tillroll.sources.growing import (
    BatchTable,
    MessageJournal,
    KeyedTable,
    build_key_pruning_filter,
)

BOOKED = "booked"
UNCHANGED = "unchanged"
UPDATED = "updated"
INSERTED = "inserted"


class Mart(Protocol):
    """A stored aggregate, initialized from historical lines and updated in batches."""

    table: KeyedTable | BatchTable

    def book(self, lines_df: DataFrame) -> None:
        """Run the initial load by aggregating and storing the historical lines."""

    def add(self, batch_id: str, lines_df: DataFrame, **notes) -> None:
        """Apply a batch. Safe to retry with the same ``batch_id`` after a partial failure."""


class DailyMart:
    """Daily sales, optionally grouped by additional columns.

    Distinct counts are not additive, so order totals are stored alongside the mart and used to
    recompute the dates affected by each batch.
    """

    def __init__(self, spark: SparkSession, folder: str, by: Sequence[str] = ()):
        self._by = by
        self._orders = BatchTable(spark, f"{folder}/orders", order=["sale_date"])
        self.table = KeyedTable(spark, f"{folder}/mart", key=["sale_date", *by])

    def book(self, lines_df: DataFrame) -> None:
        self._count(self._orders.put(BOOKED, self._orders_by_day(lines_df)))

    def add(self, batch_id: str, lines_df: DataFrame, **notes) -> None:
        new_orders_df = self._orders.append(batch_id, self._orders_by_day(lines_df))
        affected_dates = [
            row.sale_date
            for row in new_orders_df.select("sale_date").distinct().collect()
        ]
        self._count(
            self._orders.read().filter(col("sale_date").isin(affected_dates)), **notes
        )

    def read(self) -> DataFrame:
        return self.table.read()

    @staticmethod
    def _orders_by_day(lines_df: DataFrame) -> DataFrame:
        return order_totals(lines_df).withColumn("sale_date", sale_date())

    def _count(self, orders_df: DataFrame, **notes) -> None:
        daily_sales_df = period_sales(
            orders_df, "sale_date", *self._by, revenue="daily_revenue"
        )
        self.table.upsert(daily_sales_df, **notes)


class CustomerTotals:
    """Lifetime totals per customer, with ``row_state`` tracking inserts and updates from the feed.

    Batch totals are added to the stored totals. Only the batch's invoice numbers are looked up in
    the order history, so that an invoice spanning several batches counts as one order.
    """

    _ORDER = ["customer_id", "invoice_no"]

    def __init__(self, spark: SparkSession, folder: str):
        self._orders = BatchTable(spark, f"{folder}/orders", order=["invoice_no"])
        self.table = KeyedTable(spark, f"{folder}/totals", key=["customer_id"])

    def book(self, lines_df: DataFrame) -> None:
        totals_df = customer_totals(self._orders.put(BOOKED, order_totals(lines_df)))
        self.table.upsert(totals_df.withColumn("row_state", lit(UNCHANGED)))

    def add(self, batch_id: str, lines_df: DataFrame, **notes) -> None:
        orders_df = self._orders.append(batch_id, order_totals(lines_df))
        order_count_adjustments_df = (
            self._orders.read(without=batch_id)
            .filter(build_key_pruning_filter(orders_df, "invoice_no"))
            .select(*self._ORDER)
            .join(orders_df.select(*self._ORDER).distinct(), self._ORDER, "left_semi")
            .distinct()
            .select("customer_id", lit(-1).alias("total_orders"))
        )
        existing_df = self.table.rows_of(orders_df)
        in_initial_load = count_if(col("row_state") != INSERTED) > 0
        merged_df = (
            existing_df.unionByName(
                customer_totals(orders_df), allowMissingColumns=True
            )
            .unionByName(order_count_adjustments_df, allowMissingColumns=True)
            .groupBy("customer_id")
            .agg(
                F.sum("total_orders").alias("total_orders"),
                F.sum("total_items_purchased").alias("total_items_purchased"),
                sum_totals("total_spent").alias("total_spent"),
                F.min("first_purchase_date").alias("first_purchase_date"),
                F.max("last_purchase_date").alias("last_purchase_date"),
                when(in_initial_load, UPDATED).otherwise(INSERTED).alias("row_state"),
            )
        )
        self.table.upsert(merged_df, **notes)

    def read(self) -> DataFrame:
        return cast_money_to_double(self.table.read())


class FeedUpserts:
    """Applies message batches to a mart, counting each ``line_id`` exactly once.

    New messages are written to a journal first. The mart commits the processed journal version
    atomically with each upsert, so messages left pending by a failure are applied with the next
    batch.
    """

    def __init__(self, spark: SparkSession, folder: str, mart: Mart):
        self._mart = mart
        self._journal = MessageJournal(spark, f"{folder}/journal", "line_id")
        self.undated = BatchTable(spark, f"{folder}/undated")

    def book(self, lines_df: DataFrame) -> None:
        """Initialize the mart from historical lines. No-op if already initialized."""
        if not self._mart.table.version:
            self._mart.book(lines_df)

    def apply(self, batch_df: DataFrame) -> bool:
        """Apply a batch. Return False if there were no new messages to process."""
        if not self._mart.table.version:
            raise RuntimeError("book the history before the first batch")
        self._journal.add(batch_df)
        processed_version = self._mart.table.notes.get("journal_version", 0)
        batch_id = f"after-{processed_version}"
        pending_df = self._journal.read(after=processed_version)
        if pending_df.isEmpty():
            return False
        self.undated.append(batch_id, pending_df.filter(isnull("invoice_date")))
        self._mart.add(
            batch_id,
            prepare_feed_lines(pending_df),
            journal_version=self._journal.version,
        )
        return True
