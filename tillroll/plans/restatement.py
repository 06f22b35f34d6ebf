"""Apply invoice revisions to a stored line table and its monthly mart."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, isnull, lit, trunc

from tillroll.functions.lines import sale_month
from tillroll.operators.marts import monthly_sales, order_totals
from tillroll.operators.revisions import (
    rejection_reason,
    restated_lines,
    latest_revisions,
)
from tillroll.scaling.joins import lookup_join
from tillroll.schemas import LINE_COLUMNS
from tillroll.sources.growing import (
    BatchTable,
    MessageJournal,
    KeyedTable,
    build_key_pruning_filter,
)
from tillroll.sources.scratch import discarding_steps, materialize
from tillroll.sources.tables import create_small_dataframe
from tillroll.sources.versioned import VersionedTable


class RevisedLedger:
    """Invoice lines partitioned by month, with a journal of received revisions.

    The latest revision per invoice is selected from the full journal, so a late-arriving older
    revision cannot overwrite a newer one. Affected partitions are replaced atomically, together
    with the journal version they reflect. An index of every month each invoice has ever appeared
    in lets a merge prune the other partitions.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.lines = VersionedTable(spark, f"{folder}/lines")
        self.quarantine = MessageJournal(spark, f"{folder}/quarantine", "revision_id")
        self._journal = MessageJournal(
            spark, f"{folder}/journal", "revision_id", "invoice_no"
        )
        self._index = BatchTable(
            spark, f"{folder}/index", DataFrame.distinct, order=["invoice_no"]
        )

    def book(self, lines_df: DataFrame) -> None:
        """Load the initial lines that revisions will apply to. No-op if already loaded."""
        if not self.lines.version:
            initial_df = lines_df.select(
                *LINE_COLUMNS, lit(None).cast("bigint").alias("revision_id")
            )
            self._index.put("booked", _months_of_invoices(lines_df))
            self.lines.put_partitions(
                sale_month(), _repartition_by_month(initial_df), [], journal_version=0
            )

    def merge(self, revisions_df: DataFrame) -> list[str]:
        """Apply valid revisions, quarantine invalid ones, and return the rewritten months."""
        validated_df = revisions_df.withColumn("reason", rejection_reason())
        self.quarantine.add(validated_df.filter(isnotnull("reason")))
        self._journal.add(validated_df.filter(isnull("reason")).drop("reason"))

        pending_df = self._journal.read(after=self.lines.notes["journal_version"])
        if pending_df.isEmpty():
            return []
        invoice_keys_df = pending_df.select("invoice_no").distinct()
        with discarding_steps(self.lines.spark):
            pruning_filter = build_key_pruning_filter(pending_df, "invoice_no")
            pruned_df = self._journal.read().filter(pruning_filter)
            candidates_df = lookup_join(
                pruned_df, invoice_keys_df, ["invoice_no"], "left_semi"
            )
            latest_df = latest_revisions(candidates_df).join(
                pending_df, "revision_id", "left_semi"
            )
            return self._apply(
                materialize(latest_df), self._index.read().filter(pruning_filter)
            )

    def _apply(self, latest_df: DataFrame, index_df: DataFrame) -> list[str]:
        invoice_keys_df = latest_df.select("invoice_no")
        restated_df = restated_lines(latest_df)

        def get_affected_months(entries_df: DataFrame) -> list[str]:
            matched_df = lookup_join(
                entries_df, invoice_keys_df, ["invoice_no"], "left_semi"
            ).select("month")
            return sorted(
                row[0]
                for row in matched_df.distinct().select(sale_month("month")).collect()
            )

        existing_entries_df = self.lines.read(get_affected_months(index_df)).select(
            "invoice_no", _month()
        )
        # Write the index first: extra entries are harmless if the job fails here.
        new_entries_df = self._index.append(
            f"after-{self.lines.version}", _months_of_invoices(restated_df)
        )
        months = get_affected_months(existing_entries_df.union(new_entries_df))

        # Unchanged lines are already partitioned by month, so only restated lines are shuffled.
        unchanged_df = lookup_join(
            self.lines.read(months), invoice_keys_df, ["invoice_no"], "left_anti"
        )
        self.lines.put_partitions(
            sale_month(),
            unchanged_df.unionByName(_repartition_by_month(restated_df)),
            replacing=months,
            journal_version=self._journal.version,
        )
        return months


def _month() -> Column:
    return trunc("invoice_date", "month").alias("month")


def _months_of_invoices(lines_df: DataFrame) -> DataFrame:
    return lines_df.select("invoice_no", _month()).distinct()


def _repartition_by_month(lines_df: DataFrame) -> DataFrame:
    """Rebalance by month for well-sized output files, splitting skewed months across tasks."""
    return (
        lines_df.withColumn("month", _month()).hint("rebalance", "month").drop("month")
    )


class MonthlyMart:
    """Monthly sales derived from a ``RevisedLedger``, recomputing only the changed months."""

    def __init__(self, ledger: RevisedLedger, folder: str):
        self._lines = ledger.lines
        self.table = KeyedTable(ledger.lines.spark, folder, key=["sale_month"])

    def catch_up(self) -> None:
        """Refresh the mart incrementally, flagging recomputed rows as ``rewritten``."""
        processed_version = self.table.notes.get("lines_version", 0)
        current_version = self._lines.version
        if processed_version == current_version:
            return
        months = self._lines.changed_since(processed_version)
        orders_df = order_totals(self._lines.read(months))
        updates_df = monthly_sales(orders_df).withColumn(
            "rewritten", lit(processed_version > 0)
        )
        stale_keys_df = create_small_dataframe(
            self._lines.spark, zip(months), "sale_month string"
        )
        self.table.upsert(
            updates_df, delete=stale_keys_df, lines_version=current_version
        )
