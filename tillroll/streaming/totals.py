"""Streaming jobs that maintain running totals by invoice, day, customer and sliding week."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_sub,
    desc,
    explode,
    isnotnull,
    isnull,
    lit,
    row_number,
    sequence,
    when,
)

from tillroll.functions.lines import (
    is_correction,
    has_valid_date,
    is_product,
    sale_date,
    sentinel_for,
)
from tillroll.functions.money import sum_totals, sum_line_amounts, cast_money_to_double
from tillroll.operators import rfm
from tillroll.operators.feed import prepare_feed_lines
from tillroll.plans.upserts import BOOKED, DailyMart
from tillroll.scaling.joins import lookup_join
from tillroll.sources.growing import BatchTable, KeyedTable, build_key_pruning_filter
from tillroll.sources.scratch import materialize
from tillroll.streaming.job import StreamJob


class InvoiceTotals(StreamJob):
    """Aggregates invoice lines across batches, taking each header value from any line that has it.

    Batch totals are added to the stored totals and committed atomically with the batch label, so
    a retried batch is not counted twice.
    """

    _HEADER = ("invoice_date", "customer_id", "country")

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._invoices = KeyedTable(spark, f"{folder}/invoices", key=["invoice_no"])

    def plan(self, stream_df: DataFrame) -> DataFrame:
        return super().plan(stream_df.filter(isnotnull("invoice_no")))

    def store(self, batch_label: str, batch_df: DataFrame) -> None:
        header_aggs = [F.min(name).alias(name) for name in self._HEADER]
        totals_df = materialize(
            batch_df.groupBy("invoice_no").agg(
                *header_aggs,
                count("*").alias("line_count"),
                F.sum("quantity").alias("total_items"),
                sum_line_amounts().alias("invoice_total"),
            )
        )
        if self._invoices.notes.get("batch") == batch_label:
            return
        if self._invoices.version:
            sum_aggs = [
                F.sum(name).alias(name) for name in ("line_count", "total_items")
            ]
            by_invoice = totals_df.unionByName(
                self._invoices.rows_of(totals_df)
            ).groupBy("invoice_no")
            totals_df = by_invoice.agg(
                *header_aggs,
                *sum_aggs,
                sum_totals("invoice_total").alias("invoice_total"),
            )
        self._invoices.upsert(totals_df, batch=batch_label)

    def result(self) -> DataFrame:
        filled_cols = {
            name: coalesce(name, sentinel_for(name)) for name in self._HEADER
        }
        return cast_money_to_double(self._invoices.read().withColumns(filled_cols))


class DailySales(StreamJob):
    """Daily sales per country with exact distinct counts. Late lines count on their event date."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._mart = DailyMart(spark, folder, by=["country"])

    def store(self, batch_label: str, batch_df: DataFrame) -> None:
        self._mart.add(batch_label, prepare_feed_lines(batch_df))

    def result(self) -> DataFrame:
        return self._mart.read()


class CustomerRfm(StreamJob):
    """Maintains recency, frequency and monetary value (RFM) for every known customer.

    Invoice summaries are retained because a late line can reduce an invoice's net amount or
    backdate it. Each batch looks up its own invoices and applies their deltas to the stored rows.
    A customer's other invoices are read only if their last purchase is backdated. Recency changes
    for all customers with every batch, so it is computed on read to avoid rewriting inactive ones.
    """

    _INVOICE = ("customer_id", "invoice_no")

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._invoices = BatchTable(spark, f"{folder}/invoices", order=["invoice_no"])
        self._customers = KeyedTable(spark, f"{folder}/customers", key=["customer_id"])

    def book(self, history_df: DataFrame) -> None:
        """Bootstrap from historical lines with a valid date, unless already initialized."""
        if not self._customers.version:
            invoices_df = self._invoices.put(
                BOOKED, rfm.invoice_net_amounts(history_df.filter(has_valid_date()))
            )
            self._customers.upsert(rfm.customer_activity(invoices_df))

    def store(self, batch_label: str, batch_df: DataFrame) -> None:
        new_df = self._invoices.append(
            batch_label, rfm.invoice_net_amounts(prepare_feed_lines(batch_df))
        )
        if self._customers.notes.get("batch") == batch_label:
            return
        changes_df = self._changes(new_df, self._invoices.read(without=batch_label))
        if self._customers.version:
            existing_df = self._customers.rows_of(new_df)
            changes_df = changes_df.unionByName(existing_df, allowMissingColumns=True)
        last_purchase = F.max("last_purchase")
        affects_last_purchase = F.max("earlier_date").eqNullSafe(last_purchase)
        merged_df = materialize(
            changes_df.groupBy("customer_id").agg(
                F.min("first_purchase").alias("first_purchase"),
                when(
                    ~affects_last_purchase | (F.max("new_date") == last_purchase),
                    last_purchase,
                ).alias("last_purchase"),
                F.sum("frequency").alias("frequency"),
                sum_totals("monetary").alias("monetary"),
                F.max("latest_line").alias("latest_line"),
            )
        )
        self._customers.upsert(self._with_last_purchases(merged_df), batch=batch_label)

    def _changes(self, new_df: DataFrame, existing_df: DataFrame) -> DataFrame:
        """Compute the RFM deltas for each invoice in a batch, with its previous and new dates."""
        pruned_df = existing_df.filter(build_key_pruning_filter(new_df, "invoice_no"))
        previous_df = pruned_df.join(new_df, list(self._INVOICE), "left_semi")
        is_new = col("is_new")
        net = col("net")
        date = col("invoice_date")
        was_order, is_order = (
            rfm.counts_as_order(sum_totals(amount)).cast("bigint")
            for amount in (when(~is_new, net), net)
        )
        date_aggs = map(
            F.min(date).alias, ("first_purchase", "last_purchase", "new_date")
        )
        return (
            new_df.withColumn("is_new", lit(True))
            .unionByName(previous_df.withColumn("is_new", lit(False)))
            .groupBy(*self._INVOICE)
            .agg(
                *date_aggs,
                F.min(when(~is_new, date)).alias("earlier_date"),
                (is_order - was_order).alias("frequency"),
                sum_totals(when(is_new, net)).alias("monetary"),
                F.max("latest_line").alias("latest_line"),
            )
        )

    def _with_last_purchases(self, customers_df: DataFrame) -> DataFrame:
        """Recompute ``last_purchase`` from all invoices where backdating has left it null."""
        backdated_df = customers_df.filter(isnull("last_purchase")).select(
            "customer_id"
        )
        if backdated_df.isEmpty():
            return customers_df
        last_purchases_df = (
            lookup_join(
                self._invoices.read(), backdated_df, ["customer_id"], "left_semi"
            )
            .groupBy(*self._INVOICE)
            .agg(F.min("invoice_date").alias("invoice_date"))
            .groupBy("customer_id")
            .agg(F.max("invoice_date").alias("found"))
        )
        joined_df = customers_df.join(last_purchases_df, "customer_id", "left")
        last_purchase = coalesce("last_purchase", "found")
        return joined_df.withColumn("last_purchase", last_purchase).drop("found")

    def result(self) -> DataFrame:
        return cast_money_to_double(rfm.with_recency(self._customers.read()))


class TrendingProducts(StreamJob):
    """Ranks the top products by units sold in seven-day windows that slide by one day.

    Units are stored per day and product rather than per window. Each batch re-ranks only the
    windows that contain one of its days. Units never decrease, so ranking rows can be overwritten
    but never need to be deleted.
    """

    WINDOW_DAYS = 7
    TOP = 10

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._days = BatchTable(spark, f"{folder}/days", order=["day"])
        self._ranking = KeyedTable(
            spark, f"{folder}/ranking", ["window_start", "product_rank"]
        )

    def plan(self, stream_df: DataFrame) -> DataFrame:
        is_sale = isnotnull("invoice_date") & (col("quantity") > 0) & ~is_correction()
        return super().plan(stream_df.filter(is_sale & is_product()))

    def store(self, batch_label: str, batch_df: DataFrame) -> None:
        daily_totals_df = batch_df.groupBy(sale_date().alias("day"), "stock_code").agg(
            F.sum("quantity").alias("units"), count("*").alias("line_count")
        )
        new_df = self._days.append(batch_label, daily_totals_df)
        offsets = [timedelta(days) for days in range(self.WINDOW_DAYS)]
        affected_days = [row.day for row in new_df.select("day").distinct().collect()]
        window_starts = {day - offset for day in affected_days for offset in offsets}
        required_days = {
            start + offset for start in window_starts for offset in offsets
        }

        day = col("day")
        window_start_col = explode(sequence(date_sub(day, self.WINDOW_DAYS - 1), day))
        rank_window = Window.partitionBy("window_start").orderBy(
            desc("units"), "stock_code"
        )
        self._ranking.upsert(
            self._days.read()
            .filter(day.isin(sorted(required_days)))
            .withColumn("window_start", window_start_col)
            .filter(col("window_start").isin(sorted(window_starts)))
            .groupBy("window_start", "stock_code")
            .agg(F.sum("units").alias("units"), F.sum("line_count").alias("line_count"))
            .withColumn("product_rank", row_number().over(rank_window))
            .filter(col("product_rank") <= self.TOP)
            .select("window_start", "product_rank", "stock_code", "units", "line_count")
        )

    def result(self) -> DataFrame:
        return self._ranking.read()
