"""Star schema linking facts to customer and product dimensions by stable surrogate keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from tillroll.plans.upserts import BOOKED
from tillroll.scaling.joins import lookup_join
from tillroll.scaling.running import running_sum, with_range_blocks
from tillroll.schemas import LINE_COLUMNS
from tillroll.sources.growing import BatchTable
from tillroll.sources.scratch import discarding_steps


class ReferentialIntegrityError(RuntimeError):
    """Raised when a fact's foreign key does not match exactly one dimension member."""


class Dimension:
    """An append-only dimension with one member per natural key.

    Each member has a surrogate key (``<name>_key``) and a load number (``<name>_load``). New
    surrogate keys continue from the current maximum. Natural key matching is null-safe.
    """

    def __init__(
        self, spark: SparkSession, folder: str, name: str, columns: Sequence[str]
    ):
        self.members = BatchTable(spark, f"{folder}/{name}")
        self.key = f"{name}_key"
        self.load = f"{name}_load"
        self.columns = list(columns)

    def _value(self) -> Column:
        return struct(*self.columns).alias("value")

    def admit(self, lines_df: DataFrame, load_number: int) -> None:
        """Insert a member for each new natural key in the lines."""
        natural_keys_df = (
            lines_df.select(*self.columns).distinct().select(self._value())
        )
        max_key = 0
        if self.members.version:
            existing_df = self.members.read()
            natural_keys_df = natural_keys_df.join(
                existing_df.select(self._value()), "value", "left_anti"
            )
            max_key = existing_df.agg(F.max(self.key)).first()[0] or 0
        numbered_df = running_sum(
            with_range_blocks(natural_keys_df, [], ["value"]), [], ["value"], n=lit(1)
        )
        key_col = (col("n") + max_key).alias(self.key)
        load_col = lit(load_number).alias(self.load)
        self.members.append(
            f"after-{self.members.version}",
            numbered_df.select("value.*", key_col, load_col),
        )

    def with_keys(self, lines_df: DataFrame) -> DataFrame:
        """Replace the natural key columns with the dimension's surrogate key."""
        key_lookup_df = self.members.read().select(self._value(), self.key)
        joined_df = lookup_join(
            lines_df.select("*", self._value()), key_lookup_df, ["value"]
        )
        return joined_df.drop("value", *self.columns)

    def check(self, facts_df: DataFrame) -> None:
        unique_keys_df = (
            self.members.read().groupBy(self.key).count().filter(col("count") == 1)
        )
        if (
            violations := facts_df.select(self.key)
            .distinct()
            .join(unique_keys_df, self.key, "left_anti")
            .take(1)
        ):
            raise ReferentialIntegrityError(
                f"{self.key} {violations[0][0]} has no single member"
            )


class StarSchema:
    """A fact table and its two dimensions, implementing ``Mart`` for use with ``FeedUpserts``.

    Dimensions are written before facts, so retrying an interrupted load reuses the same members.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.table = BatchTable(spark, f"{folder}/facts")
        self.dimensions = (
            Dimension(spark, folder, "customer", ["customer_id"]),
            Dimension(spark, folder, "product", ["stock_code", "description"]),
        )

    def book(self, lines_df: DataFrame) -> None:
        self.add(BOOKED, lines_df)

    def add(self, batch_id: str, lines_df: DataFrame, **notes) -> None:
        facts_df = lines_df.select(*LINE_COLUMNS)
        load_number = self.table.version + 1
        with discarding_steps(lines_df.sparkSession):
            for dimension in self.dimensions:
                dimension.admit(lines_df, load_number)
                facts_df = dimension.with_keys(facts_df)
            write_batch = self.table.put if batch_id == BOOKED else self.table.append
            facts_df = write_batch(batch_id, facts_df, **notes)
        for dimension in self.dimensions:
            dimension.check(facts_df)

    def read(self) -> DataFrame:
        """Return the denormalized lines with each dimension's surrogate key and load number."""
        lines_df = self.table.read()
        for dimension in self.dimensions:
            lines_df = lookup_join(
                lines_df, dimension.members.read(), [dimension.key], "inner"
            )
        key_cols, load_cols = zip(*[(dim.key, dim.load) for dim in self.dimensions])
        return lines_df.select(*LINE_COLUMNS, *key_cols, *load_cols)
