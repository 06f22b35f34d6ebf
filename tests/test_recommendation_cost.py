"""Tests that recommendation scoring avoids shuffling rule matches and is exact under sharding."""

import random
from datetime import date

import pytest

from tests.builders import typed_lines
from tests.comparison import rows_of
from tillroll.learning import rule_scores
from tillroll.learning.recommendations import recommend
from tillroll.sources.tables import create_small_dataframe


def test_rule_matches_are_not_shuffled(shuffling_spark, largest_shuffle, tmp_path):
    rng = random.Random(0)
    purchases = [
        {"invoice_no": customer, "customer_id": customer, "stock_code": code}
        for customer in range(600)
        for code in rng.sample(range(40), 12)
    ]
    lines_df = typed_lines(shuffling_spark, *purchases)
    cutoff = date(2024, 10, 1)
    recommendations_df, max_shuffle_rows = largest_shuffle(
        lambda: recommend(lines_df, cutoff, str(tmp_path)).rows
    )
    assert recommendations_df.count() == 6000
    assert 0 < max_shuffle_rows < 3 * len(purchases)


def test_top_n_is_exact_with_small_shards_and_low_initial_depth(spark, monkeypatch):
    overrides = {"RULES_PER_SHARD": 5000, "PURCHASES_PER_BLOCK": 400, "FIRST_DEPTH": 2}
    for name, value in overrides.items():
        monkeypatch.setattr(rule_scores, name, value)
    rng, item_ranks = random.Random(0), range(1, 201)
    rules = {
        (a, b): rng.random() ** 30
        for a in item_ranks[:150]
        for b in rng.sample(item_ranks, 90)
    }
    customer_items = {
        customer: rng.sample(item_ranks, rng.choice([2, 5, 30, 199]))
        for customer in range(40)
    }
    purchases = [
        (customer, rank)
        for customer in customer_items
        for rank in customer_items[customer]
    ]
    rule_rows = [(*pair, confidence) for pair, confidence in rules.items()]
    actual = rule_scores.top_n_by_rules(
        create_small_dataframe(spark, purchases, "customer_id bigint, place int"),
        create_small_dataframe(
            spark, rule_rows, "owned int, place int, confidence double"
        ),
        top=3,
        opening=0.125,
        popularity_weight=0.001,
    )
    actual = sorted(rows_of(actual), key=lambda row: -row[2])
    for customer, purchased in customer_items.items():
        confidences = {
            rank: [
                rules[antecedent, rank]
                for antecedent in purchased
                if (antecedent, rank) in rules
            ]
            for rank in item_ranks
        }
        scores = {
            rank: sum(confidences[rank]) + 0.001 / rank
            for rank in item_ranks
            if confidences[rank] and rank not in purchased
        }
        top_items = sorted(scores, key=scores.get, reverse=True)[:3]
        expected = [(customer, rank, pytest.approx(scores[rank])) for rank in top_items]
        assert [row for row in actual if row[0] == customer][:3] == expected
