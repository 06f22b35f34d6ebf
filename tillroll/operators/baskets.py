"""Market basket analysis: product pairs, frequent itemsets and the co-purchase graph."""

import math
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_intersect,
    array_join,
    bit_count,
    bit_or,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    shiftleft,
    size,
    sort_array,
    struct,
    when,
)

from tillroll.functions.lines import is_known
from tillroll.operators.products import product_purchases
from tillroll.scaling.expansion import repartition_evenly
from tillroll.scaling.graphs import page_rank
from tillroll.scaling.joins import lookup_join, sample_for_key_counts
from tillroll.scaling.pairs import co_occurrences
from tillroll.sources.scratch import materialize

# Maximum number of large baskets excluded from pair generation. Each uses one bit of a product tag.
MASK_BITS = 8


def _basket_items(lines: DataFrame) -> DataFrame:
    """Return the distinct products purchased on each invoice with a known invoice number."""
    purchases = product_purchases(lines).filter(is_known("invoice_no"))
    return materialize(purchases.select("invoice_no", "stock_code").distinct())


def basket_pairs(lines: DataFrame, min_baskets: int = 5) -> DataFrame:
    """Find all product pairs in at least ``min_baskets`` baskets, with confidence and lift.

    Two pruning steps reduce the work without affecting the result. First, infrequent products are
    dropped, since they cannot be in a frequent pair. Second, the ``min_baskets - 1`` largest
    baskets cannot make a pair frequent on their own, so they are excluded from pair generation. A
    bitmask per product records which of them contain it, and is used to correct the counts of
    pairs generated from other baskets. Pairs are aggregated on integer product tags, and stock
    codes are joined back only for the frequent pairs.
    """
    items = _basket_items(lines)
    sizes = materialize(items.groupBy("invoice_no").count())
    total_baskets = sizes.count()
    largest = sizes.orderBy(desc("count"), "invoice_no").take(
        min(min_baskets - 1, MASK_BITS)
    )
    basket_bit = lit(0)
    for i, basket in enumerate(largest):
        basket_bit = when(col("invoice_no") == basket.invoice_no, 1 << i).otherwise(
            basket_bit
        )

    tag = shiftleft(monotonically_increasing_id(), MASK_BITS) + col("mask")
    products = materialize(
        items.groupBy("stock_code")
        .agg(count("*").alias("baskets"), bit_or(basket_bit).alias("mask"))
        .filter(col("baskets") >= min_baskets)
        .select(tag.alias("tag"), "stock_code", "baskets")
    )
    tagged_items = lookup_join(
        items.filter(basket_bit == 0), products, ["stock_code"], "inner"
    )
    excluded_count = bit_count(
        col("a").bitwiseAND(col("b")).bitwiseAND((1 << MASK_BITS) - 1)
    )
    pair_count = col("pair_baskets")
    pairs = materialize(
        co_occurrences(tagged_items, "invoice_no", "tag", sizes)
        .groupBy("a", "b")
        .agg((count("*") + excluded_count).alias("pair_baskets"))
        .filter(pair_count >= min_baskets)
    )
    key_sample = sample_for_key_counts(pairs)
    for side in "ab":
        lookup = products.select("tag", struct("stock_code", "baskets")).toDF(
            side, f"{side}_side"
        )
        pairs = lookup_join(pairs, lookup, [side], "inner", tally=key_sample)

    product_a = least("a_side", "b_side")
    product_b = greatest("a_side", "b_side")
    count_a = product_a["baskets"]
    count_b = product_b["baskets"]
    return pairs.select(
        product_a["stock_code"].alias("product_a"),
        product_b["stock_code"].alias("product_b"),
        pair_count,
        count_a.alias("baskets_a"),
        count_b.alias("baskets_b"),
        (pair_count / count_a).alias("confidence_a_to_b"),
        (pair_count / count_b).alias("confidence_b_to_a"),
        (pair_count * float(total_baskets) / (count_a.cast("double") * count_b)).alias(
            "lift"
        ),
    )


def product_rank(
    pairs: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each product's PageRank in the co-purchase graph defined by ``basket_pairs``."""
    edges = pairs.select("product_a", "product_b", "pair_baskets").toDF(
        "a", "b", "weight"
    )
    return page_rank(edges, iterations, damping).withColumnRenamed("node", "stock_code")


def frequent_itemsets(
    lines: DataFrame, min_baskets: int = 10, min_support: Fraction = Fraction(2, 1000)
) -> DataFrame:
    """Find all itemsets of two or more products that meet ``min_baskets`` and ``min_support``.

    Each pass extends itemsets by one product, using only products that formed a frequent itemset
    with the same prefix. Unlike FP-growth, no task holds all baskets of a popular product: every
    pass is a scan with partial aggregation. Arrays contain only frequent products, whose number is
    bounded by the mean basket size divided by ``min_support``.
    """
    items = _basket_items(lines)
    total_baskets = items.select("invoice_no").distinct().count()
    is_frequent = col("baskets") >= max(
        min_baskets, math.ceil(total_baskets * min_support)
    )
    products = (
        items.groupBy("stock_code").agg(count("*").alias("baskets")).filter(is_frequent)
    )
    baskets = materialize(
        repartition_evenly(
            lookup_join(items, products, ["stock_code"], "left_semi"), "invoice_no"
        )
        .groupBy("invoice_no")
        .agg(sort_array(collect_list("stock_code")).alias("rest"))
        .filter(size("rest") > 1)
        .select("rest")
    )

    # One row per basket and frequent itemset, with the remaining products that may extend it.
    candidates = baskets.withColumn("prefix", array().cast("array<string>"))
    levels = []
    while True:
        candidates = candidates.select(
            "*", posexplode("rest").alias("position", "product")
        ).select(
            array_append("prefix", col("product")).alias("prefix"),
            F.slice("rest", col("position") + 2, size("rest")).alias("rest"),
        )
        level = materialize(
            candidates.select("prefix", explode("rest").alias("product"))
            .groupBy("prefix", "product")
            .agg(count("*").alias("baskets"))
            .filter(is_frequent)
        )
        levels.append(level)
        extensions = (
            level.groupBy("prefix")
            .agg(collect_list("product").alias("products"))
            .filter(size("products") > 1)
        )
        if extensions.isEmpty():
            break
        extendable = candidates.filter(size("rest") > 1)
        candidates = materialize(
            lookup_join(extendable, extensions, ["prefix"], "inner")
            .select("prefix", array_intersect("rest", "products").alias("rest"))
            .filter(size("rest") > 1)
        )

    itemset = array_append("prefix", col("product"))
    return reduce(DataFrame.unionByName, levels).select(
        array_join(itemset, "|").alias("itemset"),
        size(itemset).alias("set_size"),
        "baskets",
        (col("baskets") / max(total_baskets, 1)).alias("support"),
    )
