"""Set similarity self-join to find customers who buy mostly the same products.

Comparing all customers who share a product is quadratic in the number of buyers of each bestseller.
Prefix filtering (Xiao et al., 2008) avoids this: with products globally ordered by ascending
frequency, two similar customers must share a product in the prefixes of their lists. Only these
prefixes, which rarely contain bestsellers, are joined, and no matching pair is lost. Customers with
identical product sets are deduplicated before comparison.

Most customers with overlapping prefixes share few other products. A bitmap filter (Sandes et al.,
2020) prunes those pairs as they are generated, so they are never shuffled.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    bit_xor,
    call_function,
    ceil,
    coalesce,
    col,
    floor,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)

from tillroll.functions.lines import is_known
from tillroll.operators.products import product_purchases
from tillroll.scaling.expansion import repartition_evenly
from tillroll.scaling.joins import lookup_join
from tillroll.scaling.pairs import co_occurrences
from tillroll.sources.scratch import materialize

# 512 bits distinguish sets of up to about 300 products; larger sets rely on exact overlap counts.
BITMAP_WORDS = 8


def _ceil_with_tolerance(count: Column) -> Column:
    """Round a count up, ignoring floating-point error that puts it just above an integer."""
    return ceil(count - 1e-6)


def _product_set_digests(customer_products: DataFrame, min_products: int) -> DataFrame:
    """Return the product set size and 128-bit digest for each customer with enough products."""
    hashes = [bit_xor(xxhash64(lit(seed), "stock_code")) for seed in range(2)]
    return (
        customer_products.groupBy("customer_id")
        .agg(F.count("*").alias("size"), struct(*hashes).alias("digest"))
        .filter(col("size") >= min_products)
    )


def _product_bitmap() -> Column:
    """Build a bitmap of each customer's products, hashing each product to one bit."""
    position = pmod(F.hash("stock_code"), lit(64 * BITMAP_WORDS))
    bit = call_function("shiftleft", lit(1).cast("bigint"), position % 64)
    words = [
        when(floor(position / 64) == n, bit).otherwise(0) for n in range(BITMAP_WORDS)
    ]
    return array(
        *[bit_or(word).over(Window.partitionBy("customer_id")) for word in words]
    )


def _candidates(customer_products: DataFrame, threshold: float) -> DataFrame:
    """Return pairs that pass the prefix and overlap filters; ``one`` has the smaller set."""

    def suffix_length(size_col: str) -> Column:
        return _ceil_with_tolerance(threshold * col(size_col)) - 1

    def min_overlap(total_size: Column) -> Column:
        return _ceil_with_tolerance(threshold / (1 + threshold) * total_size)

    def passes_bitmap_filter(left: Column, right: Column) -> Column:
        """Check the overlap bound: each differing bit implies a product in only one of the sets."""
        words = [
            left["bitmap"][n].bitwiseXOR(right["bitmap"][n])
            for n in range(BITMAP_WORDS)
        ]
        total_size = left["size"] + right["size"]
        return total_size - sum(map(bit_count, words)) >= 2 * min_overlap(total_size)

    buyer_counts = customer_products.groupBy("stock_code").agg(
        F.count("*").alias("buyers")
    )
    frequency_window = Window.partitionBy("customer_id").orderBy("buyers", "stock_code")
    prefixes = materialize(
        lookup_join(customer_products, buyer_counts, ["stock_code"], "inner")
        .withColumn("later", col("size") - row_number().over(frequency_window))
        .withColumn(
            "customer",
            struct("size", "customer_id", "later", _product_bitmap().alias("bitmap")),
        )
        .filter((col("later") >= suffix_length("size")) & (col("buyers") > 1))
        .select("stock_code", "customer")
    )
    group_sizes = prefixes.groupBy("stock_code").count()
    pair_cols = {
        "one": "a.customer_id",
        "other": "b.customer_id",
        "fewer": "a.size",
        "more": "b.size",
    }
    # Any remaining shared products sort after the last match and fall outside one of the prefixes.
    max_remaining_overlap = least(
        F.min("a.later"), F.min("b.later"), suffix_length("more")
    )
    return (
        co_occurrences(prefixes, "stock_code", "customer", group_sizes)
        .filter(passes_bitmap_filter(col("a"), col("b")))
        .withColumns({name: col(field) for name, field in pair_cols.items()})
        .filter(col("fewer") / col("more") >= threshold)
        .groupBy(*pair_cols)
        .agg((F.count("*") + max_remaining_overlap).alias("possible"))
        .filter(col("possible") >= min_overlap(col("fewer") + col("more")))
        .select(*pair_cols)
    )


def _score_candidates(candidates: DataFrame, customer_products: DataFrame) -> DataFrame:
    """Compute exact overlap and Jaccard similarity by probing the larger set with the smaller."""
    overlap = F.count("*")
    return (
        lookup_join(
            customer_products.toDF("one", "stock_code"), candidates, ["one"], "inner"
        )
        .join(
            customer_products.toDF("other", "stock_code"),
            ["other", "stock_code"],
            "left_semi",
        )
        .groupBy("one", "other")
        .agg(
            overlap.alias("shared_products"),
            (overlap / (F.max(col("fewer") + col("more")) - overlap)).alias(
                "similarity"
            ),
        )
    )


def _expand_duplicate_sets(
    pairs: DataFrame, digests: DataFrame, duplicate_sets: DataFrame
) -> DataFrame:
    """Expand each representative's pairs to its duplicates, and add pairs among the duplicates."""
    representatives = duplicate_sets.select(
        "digest", col("customer_id").alias("leader"), "count"
    )
    duplicates = materialize(lookup_join(digests, representatives, ["digest"], "inner"))
    for side in ("one", "other"):
        member_lookup = duplicates.select(col("leader").alias(side), "customer_id")
        pairs = (
            lookup_join(repartition_evenly(materialize(pairs)), member_lookup, [side])
            .withColumn(side, coalesce("customer_id", side))
            .drop("customer_id")
        )
    members = duplicates.withColumn("customer", struct("size", "customer_id"))
    exact_matches = co_occurrences(
        members, "leader", "customer", representatives
    ).select("a.customer_id", "b.customer_id", "a.size", lit(1.0))
    return pairs.unionByName(
        exact_matches.toDF("one", "other", "shared_products", "similarity")
    )


def similar_customers(
    lines: DataFrame, threshold: float = 0.4, min_products: int = 10
) -> DataFrame:
    """Return all customer pairs whose product sets have Jaccard similarity >= ``threshold``."""
    purchases = product_purchases(lines).filter(is_known("customer_id"))
    customer_products = materialize(
        purchases.select("customer_id", "stock_code").distinct()
    )
    digests = _product_set_digests(customer_products, min_products)
    distinct_sets = materialize(
        digests.groupBy("size", "digest").agg(
            F.min("customer_id").alias("customer_id"), F.count("*").alias("count")
        )
    )
    representative_products = lookup_join(
        customer_products,
        distinct_sets.select("customer_id", "size"),
        ["customer_id"],
        "inner",
    )
    candidates = _candidates(materialize(representative_products), threshold)
    pairs = _score_candidates(candidates, customer_products).filter(
        col("similarity") >= threshold
    )
    duplicate_sets = distinct_sets.filter(col("count") > 1)
    if not duplicate_sets.isEmpty():
        pairs = _expand_duplicate_sets(pairs, digests, duplicate_sets)
    return pairs.select(
        least("one", "other").alias("customer_a"),
        greatest("one", "other").alias("customer_b"),
        "shared_products",
        "similarity",
    )
