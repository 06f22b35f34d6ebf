"""Per-customer product recommendations based on basket co-occurrence.

Matrix factorisation must score every customer-product pair to find a top ten, whereas association
rules generate candidates from a customer's own purchases. A bestseller has a low-confidence rule
for nearly every product, so those rules are looked up only for candidates that can still reach the
top N.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    inline,
    least,
    lit,
    row_number,
    struct,
)

from tillroll.functions.lines import is_dated_before, is_known
from tillroll.learning.rule_scores import top_n_by_rules
from tillroll.learning.training import TrainingResult, save_report
from tillroll.operators.baskets import basket_pairs
from tillroll.operators.products import product_purchases
from tillroll.scaling.expansion import repeat_rows
from tillroll.scaling.joins import lookup_join, sample_for_key_counts
from tillroll.scaling.running import running_sum, with_range_blocks
from tillroll.sources.scratch import materialize
from tillroll.sources.tables import store

# Rules with at least this confidence are all read in the first pass, to set the score threshold.
OPENING_CONFIDENCE = 0.125
# Far below any rule confidence, so popularity only breaks ties and pads short lists.
POPULARITY_WEIGHT = 0.001

_PURCHASE_KEYS = ["customer_id", "stock_code"]


def _rank_by_popularity(purchases: DataFrame) -> DataFrame:
    """Rank products by distinct buyers, returning the 1-based rank as ``place``."""
    order_by = [desc("count"), "stock_code"]
    blocks = with_range_blocks(purchases.groupBy("stock_code").count(), [], order_by)
    ranked = running_sum(blocks, [], order_by, place=lit(1))
    return materialize(ranked.select("stock_code", col("place").cast("int")))


def _mine_association_rules(history: DataFrame, ranks: DataFrame) -> DataFrame:
    """Mine rules from antecedent rank ``owned`` to consequent rank ``place``, with confidence."""
    confidence_cols = "confidence_a_to_b", "confidence_b_to_a"
    pairs = materialize(
        basket_pairs(history).select("product_a", "product_b", *confidence_cols)
    )
    key_sample = sample_for_key_counts(pairs)
    for side in "ab":
        side_ranks = ranks.toDF(f"product_{side}", side)
        pairs = lookup_join(
            pairs, side_ranks, [f"product_{side}"], "inner", tally=key_sample
        )
    directions = [
        struct(
            col(antecedent).alias("owned"),
            col(consequent).alias("place"),
            col(f"confidence_{antecedent}_to_{consequent}").alias("confidence"),
        )
        for antecedent, consequent in ("ab", "ba")
    ]
    return materialize(pairs.select(inline(array(*directions))))


def _keep_top_n(scored: DataFrame, top: int) -> DataFrame:
    score_window = Window.partitionBy("customer_id").orderBy(
        desc("score"), "stock_code"
    )
    ranked = scored.withColumn("recommendation_rank", row_number().over(score_window))
    return ranked.filter(col("recommendation_rank") <= top)


def _recommend_popular(owned: DataFrame, num_products: int, top: int) -> DataFrame:
    """Return the ``place`` of the ``top`` most popular products each customer has not bought."""
    # For a customer who bought n products, only the n + top most popular need checking.
    depth = least(count("*") + top, lit(num_products)).alias("depth")
    candidates = repeat_rows(
        owned.groupBy("customer_id").agg(depth), "depth", "place"
    ).drop("depth")
    popularity_window = Window.partitionBy("customer_id").orderBy("place")
    return materialize(
        candidates.join(owned, ["customer_id", "place"], "left_anti")
        .withColumn("rank", row_number().over(popularity_window))
        .filter(col("rank") <= top)
        .drop("rank")
    )


def _recommend_top_products(
    history: DataFrame, top: int
) -> tuple[DataFrame, DataFrame]:
    """Return each customer's exact top unpurchased products and a popularity-only baseline."""
    purchases = materialize(history.select(*_PURCHASE_KEYS).distinct())
    ranks = _rank_by_popularity(purchases)
    owned = materialize(
        lookup_join(purchases, ranks, ["stock_code"], "inner").drop("stock_code")
    )
    popular = _recommend_popular(owned, ranks.count(), top)
    rules = _mine_association_rules(history, ranks)
    # A popular product with matching rules either gets its full score or ranks below ``top`` others.
    scored = materialize(
        top_n_by_rules(owned, rules, top, OPENING_CONFIDENCE, POPULARITY_WEIGHT)
        .unionByName(popular.withColumn("score", POPULARITY_WEIGHT / col("place")))
        .groupBy("customer_id", "place")
        .agg(F.max("score").alias("score"))
    )
    top_products = _keep_top_n(lookup_join(scored, ranks, ["place"], "inner"), top)
    return top_products, lookup_join(popular, ranks, ["place"], "inner")


def recommend(
    lines: DataFrame, cutoff: date, folder: str, top: int = 10
) -> TrainingResult:
    """Recommend ``top`` unpurchased products per customer, based on purchases before ``cutoff``.

    A product's score is the summed confidence of all rules from the customer's purchases to that
    product, plus a small popularity term. The ranking is exact without scoring the whole catalogue.
    """
    purchases = product_purchases(lines).filter(is_known("customer_id"))
    is_before_cutoff = is_dated_before(cutoff.isoformat())
    top_products, baseline = _recommend_top_products(
        purchases.filter(is_before_cutoff), top
    )
    columns = "customer_id", "recommendation_rank", "stock_code", "score"
    recommendations = store(top_products.select(*columns), f"{folder}/recommendations")

    test_df = purchases.filter(~is_before_cutoff).select(*_PURCHASE_KEYS).distinct()
    predictions = {"hits": recommendations, "hits_of_most_bought": baseline}
    report = {
        name: df.join(test_df, _PURCHASE_KEYS, "left_semi").count()
        for name, df in predictions.items()
    }
    return save_report(recommendations, report, folder)
