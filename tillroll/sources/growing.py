"""Versioned tables for incremental writes: appends, deduplicated messages and upserts."""

import operator
from collections import Counter
from collections.abc import Callable, Collection, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, row_number

from tillroll.sources.versioned import VersionedTable

# Number of parts in one generation that are compacted into a single part of the next.
PARTS_PER_MERGE = 16
# Maximum number of keys that a filter lists individually.
MAX_IN_LIST_KEYS = 100


def build_key_pruning_filter(batch: DataFrame, key: str) -> Column:
    """Build a filter that matches all keys of a materialized batch and prunes pages of sorted parts.

    It lists the keys or, if there are too many, uses their range, such as recent invoice numbers.
    """
    key_column = col(key)
    key_values = [
        row[0] for row in batch.select(key_column).distinct().take(MAX_IN_LIST_KEYS + 1)
    ]
    if len(key_values) <= MAX_IN_LIST_KEYS:
        return reduce(operator.or_, map(key_column.eqNullSafe, key_values), lit(False))
    return (
        key_column.between(*batch.agg(F.min(key_column), F.max(key_column)).first())
        | key_column.isNull()
    )


class BatchTable(VersionedTable):
    """A table that appends one part per batch and compacts older parts to limit their number.

    A year of one-minute batches leaves fewer than 100 parts and rewrites each row at most four
    times. ``condense`` may drop obsolete rows during compaction. Parts written with ``put``, such
    as a historical load, are never compacted. Files are sorted by ``order``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        condense: Callable[[DataFrame], DataFrame] = lambda rows: rows,
        order: Sequence[str] = (),
    ):
        super().__init__(spark, folder)
        self._condense = condense
        self._order = order

    def replace(
        self,
        dropped_labels: Collection[str],
        new_parts: Mapping[str, DataFrame],
        **notes,
    ) -> None:
        if self._order:
            new_parts = {
                name: df.sortWithinPartitions(*self._order)
                for name, df in new_parts.items()
            }
        super().replace(dropped_labels, new_parts, **notes)

    def append(self, label: str, rows: DataFrame, **notes) -> DataFrame:
        """Append a batch and read it back. Reusing the latest label overwrites that batch."""
        generations = self.notes.get("generations", {})
        generations.pop(label, None)
        compacted_labels, new_parts = [], {label: rows}
        for generation, num_parts in Counter(generations.values()).most_common(1):
            if num_parts >= PARTS_PER_MERGE:
                compacted_labels = [
                    name for name, gen in generations.items() if gen == generation
                ]
                name = f"merged-{self.version}"
                new_parts = {
                    name: self._condense(self.read(compacted_labels))
                } | new_parts
                generations[name] = generation + 1
        retained_generations = {
            name: gen
            for name, gen in generations.items()
            if name not in compacted_labels
        }
        self.replace(
            compacted_labels,
            new_parts,
            generations=retained_generations | {label: 0},
            **notes,
        )
        return self.read([label])


def _with_version(rows: DataFrame, table: VersionedTable) -> DataFrame:
    return rows.withColumn("_version", lit(table.version + 1).cast("bigint"))


class MessageJournal:
    """A log of messages, deduplicated by ``identifier`` and tagged with their ingestion version."""

    def __init__(self, spark: SparkSession, folder: str, identifier: str, *order: str):
        self._entries = BatchTable(spark, folder, order=order)
        self._identifier = identifier

    @property
    def version(self) -> int:
        return self._entries.version

    def add(self, messages_df: DataFrame) -> None:
        """Deduplicate the messages and append those not already in the journal."""
        new_df = messages_df.dropDuplicates([self._identifier])
        if self.version:
            id_column = col(self._identifier)
            # IDs are mostly increasing, so this lower bound lets the scan skip nearly all older files.
            is_recent = id_column >= messages_df.agg(F.min(id_column)).scalar()
            recent_ids_df = self.read().filter(is_recent).select(id_column)
            new_df = new_df.join(recent_ids_df, self._identifier, "left_anti").select(
                *messages_df.columns
            )
        self._entries.append(
            f"batch-{self.version + 1}", _with_version(new_df, self._entries)
        )

    def read(self, after: int = 0) -> DataFrame:
        """Return the messages ingested after the given version, or all messages by default."""
        entries_df = self._entries.read(self._entries.changed_since(after))
        return entries_df.filter(col("_version") > after).drop("_version")


class KeyedTable:
    """A merge-on-read table with one row per key. An upsert writes only the changed rows.

    Reads select the latest row per key from a small number of parts, each with at most two rows per
    key. Filters and semi-joins on key columns are pushed down below this deduplication.
    """

    def __init__(self, spark: SparkSession, folder: str, key: Sequence[str]):
        self._changes = BatchTable(spark, folder, condense=self._latest, order=key)
        self._key = list(key)

    @property
    def version(self) -> int:
        return self._changes.version

    @property
    def notes(self) -> dict:
        return self._changes.notes

    def read(self) -> DataFrame:
        changes_df = self._changes.read()
        latest_df = (
            self._latest(changes_df) if len(self._changes.parts()) > 1 else changes_df
        )
        return latest_df.filter(~col("_deleted")).drop("_version", "_deleted")

    def rows_of(self, batch: DataFrame) -> DataFrame:
        """Return the rows matching the keys of a materialized batch, pruning the scan by key."""
        pruned_df = self.read().filter(build_key_pruning_filter(batch, self._key[0]))
        return pruned_df.join(
            batch.select(*self._key).distinct(), self._key, "left_semi"
        )

    def upsert(self, rows: DataFrame, delete: DataFrame | None = None, **notes) -> None:
        """Delete the keys in ``delete``, then upsert ``rows``, in a single commit."""
        changes_df = rows.withColumn("_deleted", lit(False))
        if delete is not None:
            tombstones_df = delete.select(*self._key, lit(True).alias("_deleted"))
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        label = f"change-{self.version + 1}"
        self._changes.append(label, _with_version(changes_df, self._changes), **notes)

    def _latest(self, changes_df: DataFrame) -> DataFrame:
        latest_first = Window.partitionBy(*self._key).orderBy(
            desc("_version"), "_deleted"
        )
        ranked_df = changes_df.withColumn("_age", row_number().over(latest_first))
        return ranked_df.filter(col("_age") == 1).drop("_age")
