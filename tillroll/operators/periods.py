"""Validity periods (SCD Type 2) of product or customer attributes, derived from invoice lines."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lag,
    lead,
    min_by,
    row_number,
    struct,
)

from tillroll.functions.lines import sale_date


def validity_periods(lines: DataFrame, key_column: str, value_column: str) -> DataFrame:
    """Return the periods per key in which the daily mode of ``value_column`` is unchanged.

    Ties resolve to the smallest value. A period is valid until the next one starts, and
    ``trading_days`` counts its days with lines. Window partitions hold one row per day, regardless
    of how many lines a key has.
    """
    history_window = Window.partitionBy(key_column).orderBy("valid_from")
    value = col(value_column)
    day_no = col("day_no")
    daily_modes = (
        lines.groupBy(key_column, sale_date().alias("valid_from"), value)
        .count()
        .groupBy(key_column, "valid_from")
        .agg(min_by(value, struct(-col("count"), value)).alias(value_column))
        .withColumns(
            {
                "previous": lag(value).over(history_window),
                "day_no": row_number().over(history_window),
                "days": count("*").over(Window.partitionBy(key_column)),
            }
        )
    )
    next_day_no = coalesce(lead(day_no).over(history_window), col("days") + 1)
    return daily_modes.filter(~value.eqNullSafe(col("previous"))).select(
        key_column,
        "valid_from",
        lead("valid_from").over(history_window).alias("valid_to"),
        value,
        (next_day_no - day_no).alias("trading_days"),
    )
