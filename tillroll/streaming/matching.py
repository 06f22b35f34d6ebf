"""Match returns to recent sales, regardless of arrival order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    lit,
    struct,
    unix_micros,
    when,
)

from tillroll.functions.lines import is_correction, is_known, is_product
from tillroll.functions.money import round_money
from tillroll.scaling.pairs import pair_join
from tillroll.sources.growing import BatchTable
from tillroll.streaming.job import StreamJob

RETURN_PERIOD_HOURS = 720

_PERIOD_MICROS = RETURN_PERIOD_HOURS * 3600 * 1_000_000
_JOIN_KEYS = ("customer_id", "stock_code", "country", "amount")


def _match_new_sale_return_pairs(
    existing_df: DataFrame, new_df: DataFrame
) -> DataFrame:
    """Find the sale-return pairs in which at least one line is new.

    Timestamps are bucketed by return period, so a return only joins sales in the same or previous
    bucket. New returns are joined to all sales; existing returns are joined to new sales only.
    """
    period = expr(f"(micros - pmod(micros, {_PERIOD_MICROS})) div {_PERIOD_MICROS}")

    def flag_and_union(
        for_new_returns_df: DataFrame, for_old_returns_df: DataFrame
    ) -> DataFrame:
        flagged_df = for_new_returns_df.withColumn("is_new_return", lit(True))
        return flagged_df.union(
            for_old_returns_df.withColumn("is_new_return", lit(False))
        )

    sales_df = (
        flag_and_union(existing_df.union(new_df), new_df)
        .filter(~col("is_return"))
        .withColumn("period", period)
    )
    returns_df = (
        flag_and_union(new_df, existing_df)
        .filter("is_return")
        .select(
            *_JOIN_KEYS,
            "is_new_return",
            explode(array(period, period - 1)).alias("period"),
            struct("line_id", "invoice_no", "micros").alias("refund"),
        )
    )
    return (
        pair_join(sales_df, returns_df, [*_JOIN_KEYS, "period", "is_new_return"])
        .filter((col("refund.micros") - col("micros")).between(0, _PERIOD_MICROS))
        .select(
            col("line_id").alias("sale_line_id"),
            col("refund.line_id").alias("return_line_id"),
            col("invoice_no").alias("original_invoice"),
            col("refund.invoice_no").alias("return_invoice"),
            "customer_id",
            "stock_code",
            "amount",
        )
    )


class ReturnMatching(StreamJob):
    """Stores every pair of a sale and a later return by customer, product, country and amount.

    A stream-stream join without a watermark would keep every line in state and send a hot key to a
    single task. Instead, lines are stored in a table and each batch reads only those within one
    return period of its own time range.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._lines = BatchTable(spark, f"{folder}/lines", order=["micros"])
        self._pairs = BatchTable(spark, f"{folder}/pairs")

    def plan(self, stream_df: DataFrame) -> DataFrame:
        required_cols = [
            "invoice_no",
            "invoice_date",
            "country",
            "quantity",
            "unit_price",
        ]
        matchable_df = stream_df.dropna(subset=required_cols).filter(
            is_known("customer_id") & is_product()
        )
        signed_amount = round_money(col("quantity") * col("unit_price"))
        # Adding zero normalizes -0.0 to 0.0.
        amount = when(is_correction(), F.abs(signed_amount)).otherwise(
            signed_amount + 0.0
        )
        return super().plan(
            matchable_df.withColumn("amount", amount).select(
                "line_id",
                "invoice_no",
                *_JOIN_KEYS,
                is_correction().alias("is_return"),
                unix_micros("invoice_date").alias("micros"),
            )
        )

    def store(self, batch_label: str, batch_df: DataFrame) -> None:
        new_df = self._lines.append(batch_label, batch_df)
        min_micros, max_micros = new_df.agg(
            F.min("micros") - _PERIOD_MICROS, F.max("micros") + _PERIOD_MICROS
        ).first()
        existing_df = self._lines.read(without=batch_label).filter(
            col("micros").between(min_micros, max_micros)
        )
        # Each pair is written by the batch in which its second line arrives.
        self._pairs.append(
            batch_label, _match_new_sale_return_pairs(existing_df, new_df)
        )

    def result(self) -> DataFrame:
        return self._pairs.read()
