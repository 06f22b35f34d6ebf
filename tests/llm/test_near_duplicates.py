"""Test that near-duplicate groups match those from brute-force pairwise comparison."""

import random
import re
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.comparison import rows_of
from tests.llm.builders import (
    documents,
    random_text,
    read_table_rows,
    with_extra_columns,
)
from tillroll.llm import near_duplicates as module
from tillroll.llm import queries, shingles
from tillroll.llm.arrays import mix
from tillroll.llm.components import connected_components
from tillroll.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from tillroll.llm.shingles import Bitmap, Shingling
from tillroll.sources.tables import create_small_dataframe


def shingle_set(text, size):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    return {
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, 1))
        if words
    }


def brute_force(rows, size):
    shingle_sets = {doc_id: shingle_set(text, size) for doc_id, text in rows}
    neighbours = defaultdict(list)
    for left_id, left in shingle_sets.items():
        for right_id, right in shingle_sets.items():
            if left and 0.8 <= len(right) / len(left) <= 1.25:
                if 100 * len(left & right) >= 80 * len(left | right):
                    neighbours[left_id].append(right_id)
    labels = {}
    for root_id in sorted(shingle_sets):
        stack = [root_id]
        while stack:
            if (doc_id := stack.pop()) not in labels:
                labels[doc_id] = root_id
                stack += neighbours[doc_id]
    return [
        (n, len(shingle_sets[n]), labels[n], labels[n] == n)
        for n in sorted(shingle_sets)
    ]


def edited_copies(count, seed):
    """Generate copies of one text, each with up to 20% of its words replaced."""
    rng, copies = random.Random(seed), []
    for _ in range(count):
        words = random_text(seed, 80).split()
        for _ in range(rng.randint(0, 16)):
            words[rng.randrange(0, 80, 4)] = rng.choice("xyz")
        copies.append(" ".join(words))
    return copies


def test_minhash_estimates_jaccard_similarity_when_most_bins_are_empty():
    estimates = []
    for start in range(0, 30_000, 100):
        left, right = (
            np.sort(mix(np.arange(offset, offset + 9))) for offset in (start, start + 1)
        )
        assert set(shingles.minhash_signature(left)) <= set(left)
        estimates.append(
            np.mean(
                shingles.minhash_signature(left) == shingles.minhash_signature(right)
            )
        )
    assert np.mean(estimates) == pytest.approx(0.8, abs=0.01)
    assert np.std(estimates) < 0.04


@given(*[st.sets(st.integers(0, 300), max_size=200)] * 2)
def test_bitmap_difference_is_lower_bound_on_symmetric_difference(left, right):
    a, b = (
        Bitmap(len(values), Bitmap.data_of(mix(np.array([*values]))))
        for values in (left, right)
    )
    assert a.least_difference(b) <= len(left ^ right)


def test_connected_components_on_permuted_chain_and_star_graphs(shuffling_spark):
    shuffling_spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    chain = random.Random(0).sample(range(-20, 20), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((2000, leaf) for leaf in range(1000, 2000)),
        (77, 77),
    ]
    result_df = connected_components(
        create_small_dataframe(shuffling_spark, edges, "a bigint, b bigint")
    )
    expected = [(n, -20) for n in range(-19, 20)] + [
        (n, 1000) for n in range(1001, 2001)
    ]
    assert sorted(rows_of(result_df)) == expected


def test_groups_near_similarity_threshold_match_brute_force(
    shuffling_spark, monkeypatch
):
    monkeypatch.setattr(module, "TILE", 16)
    rows = list(enumerate(edited_copies(250, seed=1) + edited_copies(40, seed=2)))
    result_df = find_near_duplicates(documents(shuffling_spark, rows), words=2)
    assert sorted(rows_of(result_df)) == brute_force(rows, 2)


def test_finds_duplicates_when_bucket_centre_and_best_candidate_do_not_match(
    spark, monkeypatch
):
    class UnprunedSingleBucketShingling(Shingling):
        def buckets(self, shingle_sets):
            return np.zeros((len(shingle_sets), 1), np.int64)

        def may_be_alike(self, left, right):
            return 1.0

    monkeypatch.setattr(module, "Shingling", UnprunedSingleBucketShingling)
    monkeypatch.setattr(module, "TILE", 8)
    rows = [
        (n, " ".join(map(str, range(n * 5, n * 5 + 50)))) for n in [*range(20), 22, 23]
    ]
    result_df = find_near_duplicates(documents(spark, rows), words=1)
    assert sorted(rows_of(result_df)) == brute_force(rows, 1)


def test_handles_edge_case_rows(spark):
    long_text = random_text(3, 100_000)
    texts = [
        None,
        "",
        " \n",
        None,
        "One",
        "one\x0b",
        "one two",
        "ONE\ttwo",
        "É",
        "é",
        "a\xa0b",
    ]
    texts += [
        "1 2 3 4 5 6 7 8",
        "1 2 3 4 5 6 7 8 9",
        "2 3 4 5 6 7 8",
        long_text,
        f"{long_text} more",
    ]
    rows = list(enumerate(texts))
    docs = documents(spark, [*rows, rows[6], (7, "LESSER"), (None, "one")])
    docs = with_extra_columns(docs, "kept", "row", "digest", "count")
    expected = brute_force(rows, 5)
    assert [row[2] for row in expected] == [
        0,
        1,
        2,
        3,
        4,
        4,
        6,
        6,
        8,
        9,
        10,
        11,
        11,
        13,
        14,
        14,
    ]
    assert sorted(rows_of(find_near_duplicates(docs))) == expected
    deduplicated_rows = [
        (*rows[doc_id], *["extra"] * 4) for doc_id, _, _, is_kept in expected if is_kept
    ]
    assert sorted(rows_of(drop_near_duplicates(docs))) == deduplicated_rows


def test_handles_empty_input(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []


def test_query_matches_brute_force(spark, small_data):
    expected = brute_force(
        read_table_rows(small_data, "documents", "doc_id", "text"), 2
    )
    assert sorted(rows_of(queries.near_duplicate_groups(spark, small_data))) == expected
