"""The warehouse's returns model and its two downstream sales models.

Sales and returns are matched many-to-many on customer, product, country and amount. See
``tillroll.operators.pairing`` for the one-to-one alternative.

Pairs are kept as counts until a model needs them as rows: identical returns are aggregated into
one row with a count, which is expanded in the last step, evenly across the cluster.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, sequence

from tillroll.operators.marts import STAGED_COLUMNS
from tillroll.scaling.expansion import repeat_rows
from tillroll.scaling.joins import lookup_join, sparse_join, split_by_match
from tillroll.sources.scratch import materialize

EXACT_MATCH, NO_MATCH = "exact_match", "no_match"
MATCHED_RETURN = "matched_return"
UNMATCHED_RETURN = "unmatched_return"

MATCH_KEY = ("customer_id", "country", "stock_code", "value")
SALE_COLUMNS = tuple(name for name in STAGED_COLUMNS if name != "is_correction")
# Lines with at most this many pairs are exploded within their partition, without a shuffle.
MAX_LOCAL_PAIRS = 32

_ID_COLUMNS = ("transaction_id", "customer_id", "country", "stock_code", "description")
_MEASURE_COLUMNS = (
    "original_quantity",
    "returned_quantity",
    "original_amount",
    "return_amount",
)


def _side(
    lines: DataFrame, quantity_alias: str, amount_alias: str, match_value: Column
) -> DataFrame:
    return lines.withColumnRenamed("invoice_no", "transaction_id").select(
        *_ID_COLUMNS,
        col("quantity").alias(quantity_alias),
        col("sales_amount").alias(amount_alias),
        match_value.alias("value"),
    )


def _sales(staged: DataFrame) -> DataFrame:
    lines = staged.filter(~col("is_correction"))
    return _side(lines, "original_quantity", "original_amount", col("sales_amount"))


def _returns(staged: DataFrame) -> DataFrame:
    lines = staged.filter(col("is_correction"))
    return _side(lines, "returned_quantity", "return_amount", F.abs("sales_amount"))


def _expand_rows(
    low_fanout: DataFrame, high_fanout: DataFrame, count_column: str
) -> DataFrame:
    """Repeat each row by its ``count_column`` value, shuffling only the ``high_fanout`` rows."""
    exploded = low_fanout.withColumn("copy_no", explode(sequence(lit(1), count_column)))
    return exploded.unionByName(repeat_rows(high_fanout, count_column))


def returns_analysis(staged: DataFrame) -> DataFrame:
    """Build one row per matched sale-return pair and one per unmatched line.

    Every unmatched line is labelled 'unmatched_return', even if it is a sale.
    """
    returns = materialize(_returns(staged))
    return_counts = returns.groupBy(
        *MATCH_KEY, "returned_quantity", "return_amount"
    ).count()
    matched, unmatched_sales = split_by_match(_sales(staged), return_counts, MATCH_KEY)
    matched = materialize(matched)
    matched_keys = matched.select(*MATCH_KEY).distinct()
    unmatched_returns = lookup_join(returns, matched_keys, MATCH_KEY, "left_anti")

    def add_match_labels(df: DataFrame, match_type: str, status: str) -> DataFrame:
        return df.select(*_ID_COLUMNS, *_MEASURE_COLUMNS).withColumns(
            {"match_type": lit(match_type), "transaction_status": lit(status)}
        )

    is_low_fanout = col("count") <= MAX_LOCAL_PAIRS
    expanded = _expand_rows(
        matched.filter(is_low_fanout), matched.filter(~is_low_fanout), "count"
    )
    pairs = add_match_labels(expanded, EXACT_MATCH, MATCHED_RETURN)
    unmatched = unmatched_sales.unionByName(unmatched_returns, allowMissingColumns=True)
    return pairs.unionByName(add_match_labels(unmatched, NO_MATCH, UNMATCHED_RETURN))


def count_pairs_from_analysis(analysis: DataFrame) -> DataFrame:
    """Count matched ``pairs`` per sale invoice from a stored ``returns_analysis``."""
    return (
        analysis.filter(col("transaction_status") == MATCHED_RETURN)
        .groupBy(col("transaction_id").alias("invoice_no"))
        .agg(count("*").alias("pairs"))
    )


def count_pairs_from_lines(staged: DataFrame) -> DataFrame:
    """Compute the same counts as ``count_pairs_from_analysis`` without generating the pairs."""
    sales = _sales(staged).select(col("transaction_id").alias("invoice_no"), *MATCH_KEY)
    matched = lookup_join(
        sales, _returns(staged).groupBy(*MATCH_KEY).count(), MATCH_KEY, "inner"
    )
    return matched.groupBy("invoice_no").agg(F.sum("count").alias("pairs"))


def clean_sales(staged: DataFrame, pair_counts: DataFrame) -> DataFrame:
    """Repeat each sale line once per matched pair in its invoice, dropping invoices with none."""
    sales = staged.filter(~col("is_correction")).select(*SALE_COLUMNS)
    pair_counts, fanout = materialize(pair_counts), col("pairs")
    low_fanout, high_fanout = (
        sparse_join(
            sales,
            pair_counts.filter(condition),
            ["invoice_no"],
            "inner",
            within=pair_counts,
        )
        for condition in (fanout.between(1, MAX_LOCAL_PAIRS), fanout > MAX_LOCAL_PAIRS)
    )
    return _expand_rows(low_fanout, high_fanout, "pairs").select(
        *SALE_COLUMNS,
        lit(True).alias("is_return_processed"),
        lit(MATCHED_RETURN).alias("transaction_status"),
    )


def sales_region(sales_facts: DataFrame) -> DataFrame:
    """Count ``clean_sales`` rows per country. ``total_invoices`` is not a distinct count."""
    return sales_facts.groupBy("country").agg(
        count("invoice_no").alias("total_invoices")
    )


def sales_region_from_lines(staged: DataFrame) -> DataFrame:
    """Compute the same totals as ``sales_region`` by multiplying counts, without expanding rows."""
    line_counts = (
        staged.filter(~col("is_correction")).groupBy("invoice_no", "country").count()
    )
    return (
        line_counts.join(count_pairs_from_lines(staged), "invoice_no")
        .groupBy("country")
        .agg(F.sum(col("count") * col("pairs")).alias("total_invoices"))
    )
