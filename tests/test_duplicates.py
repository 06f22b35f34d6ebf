"""Tests for duplicate invoice detection, fuzzy name matching and diffs between two loads."""

import random
from collections import Counter

from tests.builders import typed_lines
from tests.comparison import rows_of
from tillroll.operators.descriptions import canonical_descriptions
from tillroll.operators.duplicates import changed_lines, duplicate_invoices
from tillroll.operators.spelling import match_product_names


def test_duplicate_chain_breaks_when_gap_exceeds_one_day_or_lines_differ(
    shuffling_spark,
):
    shuffling_spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    items = [{}, {"stock_code": None, "quantity": None}]

    def make_invoice(invoice_no, timestamp, lines=items, **header):
        return [
            {"invoice_no": invoice_no, "invoice_date": timestamp} | header | line
            for line in lines
        ]

    duplicate_lines = [
        line
        for number in range(100, 300)
        for line in make_invoice(number, "2024-01-01")
    ]
    lines = typed_lines(
        shuffling_spark,
        *duplicate_lines,
        *make_invoice(1, "2024-01-02", items[::-1], country="Unknown"),
        *make_invoice(2, "2024-01-03 00:00:01"),
        *make_invoice(3, "2024-01-03 00:00:01"),
        *make_invoice(4, "2024-01-01", [*items, {}]),
        *make_invoice(5, "2024-01-01", customer_id=8),
        *make_invoice("C6", "2024-01-01"),
    )
    actual = duplicate_invoices(lines).select(
        "invoice_no", "duplicate_of", "original_invoice"
    )
    chain = [(str(number), str(number - 1), "100") for number in range(101, 300)]
    assert sorted(rows_of(actual)) == [("1", "299", "100"), *chain, ("3", "2", "2")]


def test_changed_lines_reports_additions_removals_and_count_changes(spark):
    old, new = (
        [{"quantity": n} for n in quantities]
        for quantities in ([1, 1, 2, None], [1, 3, None])
    )
    changes = changed_lines(typed_lines(spark, *old), typed_lines(spark, *new))
    assert sorted(
        rows_of(changes.select("quantity", "old_copies", "new_copies", "change"))
    ) == [
        (1, 2, 1, "recounted"),
        (2, 1, 0, "removed"),
        (3, 0, 1, "added"),
    ]


def edit_distance(left, right):
    costs = range(len(right) + 1)
    for i, left_char in enumerate(left, start=1):
        prev_costs, costs = costs, [i]
        for j, right_char in enumerate(right):
            costs.append(
                min(
                    prev_costs[j] + (left_char != right_char),
                    prev_costs[j + 1] + 1,
                    costs[j] + 1,
                )
            )
    return costs[-1]


def test_fuzzy_name_matching_agrees_with_brute_force(spark):
    rng = random.Random(0)

    def random_name():
        """Generate a short name from a small alphabet, so many are within two edits of several others."""
        return "".join(rng.choices("AÉ😀", k=rng.randint(1, 11)))

    product_rows = [
        {"stock_code": code, "description": random_name()} for code in range(40)
    ]
    zero_price_rows = [
        {"stock_code": None, "description": random_name().lower(), "unit_price": 0.0}
    ]
    zero_price_rows += [
        {"stock_code": "0", "description": random_name(), "unit_price": 0.0}
        for _ in range(600)
    ]
    rows = [
        *product_rows,
        *product_rows[::3],
        *zero_price_rows,
        {"description": "12"},
        {"description": " "},
    ]
    lines = typed_lines(spark, *rows)

    canonical_names = rows_of(canonical_descriptions(lines))
    expected = []
    for description, count in Counter(row["description"] for row in rows).items():
        codes = [
            row.get("stock_code", "10")
            for row in rows
            if row["description"] == description
        ]
        distance, _, code, name = min(
            (edit_distance(description.upper(), name), -line_count, code, name)
            for code, name, _, line_count, _ in canonical_names
        )
        if distance > 2 or description in ("12", " "):
            expected.append(
                (description, None, None, None, count, codes.count(None), 0)
            )
        else:
            mismatch_count = sum(
                line_code is not None and str(line_code) != code for line_code in codes
            )
            expected.append(
                (
                    description,
                    code,
                    name,
                    distance,
                    count,
                    codes.count(None),
                    mismatch_count,
                )
            )
    assert sorted(rows_of(match_product_names(lines))) == sorted(expected)
