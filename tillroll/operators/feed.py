"""Live feed transformations shared by the batch and streaming jobs."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    make_dt_interval,
    to_date,
    unix_seconds,
    when,
)

from tillroll.functions.lines import fill_with_sentinel
from tillroll.scaling.quantiles import exact_quantiles
from tillroll.sources.scratch import materialize

LATE_AFTER_HOURS = 48
ON_TIME = "on_time"
LATE = "late"
UNDATED = "undated"

DELAY_QUANTILES = {
    "median_delay": Fraction(1, 2),
    "p99_delay": Fraction(99, 100),
    "max_delay": Fraction(1),
}


def prepare_feed_lines(feed: DataFrame) -> DataFrame:
    """Drop undated lines and fill a null invoice, customer, price or country with its sentinel."""
    columns = ("invoice_no", "customer_id", "unit_price", "country")
    dated_lines = feed.filter(isnotnull("invoice_date"))
    return dated_lines.withColumns({name: fill_with_sentinel(name) for name in columns})


def timeliness() -> Column:
    """Classify a message as on time, late or undated, based on its send time and invoice date."""
    deadline = col("invoice_date") + make_dt_interval(hours=lit(LATE_AFTER_HOURS))
    return (
        when(isnull("invoice_date"), UNDATED)
        .when(col("sent_at") > deadline, LATE)
        .otherwise(ON_TIME)
    )


def feed_latency(feed: DataFrame) -> DataFrame:
    """Compute line, resend, late and undated counts and exact delay quantiles per send date.

    Delays are in seconds. They show how fresh the live marts are and how long a day's metrics keep
    changing.
    """
    delay = unix_seconds("sent_at") - unix_seconds("invoice_date")
    delays = materialize(
        feed.groupBy("line_id", "sent_at", "invoice_date")
        .count()
        .select(
            to_date("sent_at").alias("sent_date"),
            delay.alias("delay"),
            timeliness().alias("timeliness"),
            (col("count") - 1).alias("resends"),
        )
    )
    counts = delays.groupBy("sent_date").agg(
        count("*").alias("line_count"),
        F.sum("resends").alias("resends"),
        count_if(col("timeliness") == LATE).alias("late_lines"),
        count_if(col("timeliness") == UNDATED).alias("undated_lines"),
    )
    quantiles = exact_quantiles(delays, ["sent_date"], "delay", DELAY_QUANTILES).drop(
        "n"
    )
    return counts.join(quantiles, "sent_date", "left")
