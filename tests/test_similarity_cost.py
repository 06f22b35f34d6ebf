"""Tests that dissimilar customer pairs sharing a rare product are pruned before being shuffled."""

import random

from tests.builders import typed_lines
from tests.comparison import rows_of
from tillroll.operators.similarity import similar_customers


def test_prunes_dissimilar_pairs_before_shuffle_and_keeps_pair_at_threshold(
    spark, largest_shuffle
):
    rng = random.Random(0)
    product_sets = [
        range(14),
        range(6, 20),
        *[rng.sample(range(200), 20) for _ in range(400)],
    ]
    # Query plans report row counts to three significant digits, so pad the purchases to 8,030.
    product_sets.append(range(2))
    purchases = [
        {"customer_id": customer, "stock_code": code}
        for customer, codes in enumerate(product_sets)
        for code in codes
    ]
    pairs_df, max_shuffle_rows = largest_shuffle(
        lambda: similar_customers(typed_lines(spark, *purchases))
    )
    assert rows_of(pairs_df) == [(0, 1, 8, 0.4)]
    assert 0 < max_shuffle_rows <= len(purchases)
