"""One-to-one matching of return lines to sale lines, using each line at most once."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, first, isnotnull, lit, struct, when

from tillroll.functions.lines import sale_date
from tillroll.functions.money import round_money
from tillroll.operators.returns import EXACT_MATCH, MATCHED_RETURN, NO_MATCH
from tillroll.scaling.expansion import repeat_rows
from tillroll.scaling.joins import lookup_join, split_by_match
from tillroll.schemas import LINE_COLUMNS
from tillroll.sources.scratch import materialize

ITEM_MATCH = "item_match"
VALID_SALE = "valid_sale"
ORPHAN_RETURN = "orphan_return"

# Match keys for each pass. The second pass only sees lines left unmatched by the first.
MATCH_PASSES = {
    EXACT_MATCH: ("customer_id", "country", "stock_code", "value"),
    ITEM_MATCH: ("stock_code", "value"),
}
LINE_ORDER = (
    "invoice_date",
    "invoice_no",
    "customer_id",
    "country",
    "quantity",
    "unit_price",
    "description",
)

_LINE_FIELDS = (*LINE_COLUMNS, "sales_amount", "is_correction", "value")


def _matchable_days(lines: DataFrame, match_keys: Sequence[str]) -> DataFrame:
    """Return the days that can still produce a match, per key and side (sale or return).

    ``earlier`` is the number of lines with the same key and side on preceding days.
    """
    count = col("count")
    is_return = col("is_correction")
    return_keys = lines.filter(is_return).select(*match_keys).distinct()
    key_window = Window.partitionBy(*match_keys)
    side_window = Window.partitionBy(*match_keys, is_return)
    return (
        lookup_join(
            lines.select(*match_keys, is_return, "day"),
            return_keys,
            match_keys,
            "left_semi",
        )
        .groupBy(*match_keys, is_return, "day")
        .count()
        .withColumn("lines_of_key", F.sum(count).over(key_window))
        .withColumn("partners", col("lines_of_key") - F.sum(count).over(side_window))
        .withColumn("earlier", F.sum(count).over(side_window.orderBy("day")) - count)
        .filter(col("earlier") < col("partners"))
        .select(*match_keys, is_return, "day", "earlier")
    )


def _pair_by_rank(
    lines: DataFrame, match_keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Match the nth sale to the nth return per key, returning the pairs and the unmatched lines.

    Daily counts show when a key's returns are exhausted, so its later sales skip ranking. The rest
    are ranked per day with duplicates collapsed into counts, so no window partition holds all of a
    key's lines. Ranks are unique per key and side, so the final match has no hot key either.
    """
    dated = lines.withColumn("day", sale_date())
    day_keys = [*match_keys, "is_correction", "day"]
    candidates, skipped = split_by_match(
        dated, materialize(_matchable_days(dated, match_keys)), day_keys
    )

    count = col("count")
    offset_in_day = (
        F.sum(count).over(Window.partitionBy(*day_keys).orderBy(*LINE_ORDER)) - count
    )
    ranked = (
        candidates.groupBy(*candidates.columns)
        .count()
        .withColumn("earlier", col("earlier") + offset_in_day)
    )
    line = struct(*_LINE_FIELDS)
    is_return = col("is_correction")
    aligned = materialize(
        repeat_rows(ranked, "count")
        .groupBy(*match_keys, (col("earlier") + col("copy_no")).alias("turn"))
        .agg(
            first(when(~is_return, line), ignorenulls=True).alias("sale"),
            first(when(is_return, line), ignorenulls=True).alias("refund"),
        )
        .select("sale", "refund")
    )
    is_pair = isnotnull("sale") & isnotnull("refund")
    unpaired = aligned.filter(~is_pair).select(coalesce("sale", "refund").alias("line"))
    return aligned.filter(is_pair), skipped.drop("day").unionByName(
        unpaired.select("line.*")
    )


def _pair_lines(staged: DataFrame) -> DataFrame:
    """Return every line exactly once as a ``sale`` or ``refund`` struct, paired or unmatched."""
    amount = col("sales_amount")
    is_return = col("is_correction")
    sales = staged.filter(~is_return).withColumn("value", round_money(amount))
    returns = staged.filter(is_return).withColumn("value", round_money(F.abs(amount)))
    lines = sales.select(*_LINE_FIELDS).union(
        materialize(returns.select(*_LINE_FIELDS))
    )

    pass_results = []
    for match_type, match_keys in MATCH_PASSES.items():
        pairs, lines = _pair_by_rank(lines, match_keys)
        pass_results.append(
            pairs.withColumns(
                {
                    "match_type": lit(match_type),
                    "transaction_status": lit(MATCHED_RETURN),
                }
            )
        )
    result = lines.select(
        when(~is_return, struct(*_LINE_FIELDS)).alias("sale"),
        when(is_return, struct(*_LINE_FIELDS)).alias("refund"),
        lit(NO_MATCH).alias("match_type"),
        when(is_return, ORPHAN_RETURN)
        .otherwise(VALID_SALE)
        .alias("transaction_status"),
    )
    for pairs in pass_results:
        result = result.unionByName(pairs)
    return result


def returns_paired(staged: DataFrame) -> DataFrame:
    """Match returns to sales one to one, labelling the rest as valid sales or orphan returns."""
    sides = {"original": "sale", "return": "refund"}
    fields = {
        "invoice": "invoice_no",
        "customer_id": "customer_id",
        "quantity": "quantity",
        "amount": "sales_amount",
    }
    return _pair_lines(staged).select(
        coalesce("sale.stock_code", "refund.stock_code").alias("stock_code"),
        *[
            col(f"{side}.{field}").alias(f"{prefix}_{name}")
            for prefix, side in sides.items()
            for name, field in fields.items()
        ],
        "match_type",
        "transaction_status",
    )


def clean_sales_strict(staged: DataFrame) -> DataFrame:
    """Return each sale line once, flagged if it was matched to a return."""
    return (
        _pair_lines(staged)
        .filter(isnotnull("sale"))
        .select(
            *[f"sale.{name}" for name in (*LINE_COLUMNS, "sales_amount")],
            "match_type",
            "transaction_status",
            (col("transaction_status") == MATCHED_RETURN).alias("is_return_processed"),
        )
    )
