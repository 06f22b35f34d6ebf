"""Test that q-gram filtering with banded alignment matches brute-force alignment."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from tests.comparison import rows_of
from tests.llm.builders import (
    documents,
    random_text,
    read_table_rows,
    with_extra_columns,
)
from tillroll.llm import decontamination, queries
from tillroll.llm.decontamination import drop_contaminated, find_leaks
from tillroll.sources.tables import create_small_dataframe


def plain(text):
    return re.sub(r"[\W_]+", " ", f" {text or ''} ".lower())


def fewest_edits(passage, text):
    """Return the minimum edit distance between ``passage`` and any substring of ``text``."""
    text_chars = np.array(list(text))
    offsets = np.arange(len(text) + 1)
    costs = np.zeros(len(text) + 1, int)
    for char in passage:
        costs[1:] = np.minimum(costs[:-1] + (text_chars != char), costs[1:] + 1)
        costs[0] += 1
        costs = np.minimum.accumulate(costs - offsets) + offsets
    return costs.min()


def brute_force(text, items, size, max_edits):
    matches, q = {}, size // (max_edits + 2)
    for item_id, item in enumerate(plain(item).strip() for item in items):
        last_start = max(len(item) - size, 0)
        starts = [*range(0, last_start, size // 4), last_start]
        distance = min(
            fewest_edits(item[start : start + size], plain(text)) for start in starts
        )
        if distance <= min(min(len(item), size) // q - 2, max_edits):
            matches[item_id] = distance
    return matches


def corrupt_text(text, num_edits, rng):
    """Apply ``num_edits`` random character deletions, substitutions or insertions to ``text``."""
    for _ in range(num_edits):
        pos = rng.randrange(len(text))
        text = text[:pos] + rng.choice(["", "q", f"q{text[pos]}"]) + text[pos + 1 :]
    return text


def benchmark(spark, rows):
    return create_small_dataframe(spark, rows, "item_id bigint, text string")


@pytest.mark.parametrize("size, max_edits", [(64, 6), (30, 4), (20, 0)])
def test_qgram_filter_has_no_false_negatives(monkeypatch, size, max_edits):
    monkeypatch.setattr(decontamination, "MAX_HITS", 300)
    rng = random.Random(size)
    items = [
        random_text(seed, num_words) for seed, num_words in enumerate([2, 5, 8, 12, 25])
    ] + ["ab" * 50]
    texts = [
        random_text(seed, rng.randint(0, 2))
        + corrupt_text(
            rng.choice(items[1:])[rng.randint(0, 4) :], rng.randint(0, 16), rng
        )
        for seed in range(100, 250)
    ]

    def to_binary_array(strings):
        return pa.array([string.encode() for string in strings])

    index = decontamination._PassageIndex(
        range(len(items)), to_binary_array(items), size, max_edits
    )
    actual = [
        {leak[0]: leak[1] for leak in row}
        for row in index.leaks(to_binary_array(texts))
    ]
    assert actual == [brute_force(text, items, size, max_edits) for text in texts]
    assert 30 < sum(map(bool, actual)) < 140


def test_handles_edge_case_rows_across_multiple_blocks(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 100)
    first_item = random_text(1, 20)[:64]
    second_item = random_text(2, 20)
    long_text = random_text(3, 100_000)
    items = [
        (1, first_item),
        (1, first_item),
        (2, second_item),
        (3, None),
        (4, ""),
        (5, "ba ke"),
    ]
    rows = [
        (0, None),
        (1, ""),
        (2, f"{second_item.upper()}!! {first_item}"),
        (3, first_item[:32]),
        (4, first_item[32:]),
        (5, f"{long_text} {first_item} ba ke"),
        (None, first_item.replace(" ", ", ")),
        (1, ""),
    ]
    docs = with_extra_columns(documents(spark, rows, partitions=1), "leaks", "row")
    actual = rows_of(
        find_leaks(docs, benchmark(spark, items)).select("doc_id", "leaks")
    )
    leaks = [
        (doc_id, *leak.values()) for doc_id, doc_leaks in actual for leak in doc_leaks
    ]
    assert len(actual) == len(rows)
    assert leaks == [
        (2, 2, 0, 0, pytest.approx(len(second_item), abs=6)),
        (2, 1, 0, pytest.approx(len(second_item) + 3, abs=12), len(rows[2][1])),
        (
            5,
            1,
            0,
            pytest.approx(len(long_text), abs=12),
            pytest.approx(len(long_text) + 65, abs=6),
        ),
        (None, 1, 0, 0, len(rows[6][1])),
    ]
    clean_rows = [(*rows[i], "extra", "extra") for i in (0, 1, 3, 4, 7)]
    assert rows_of(drop_contaminated(docs, benchmark(spark, items))) == clean_rows


@pytest.mark.parametrize("items", [[], [(1, "tiny")]])
def test_handles_empty_input_and_benchmark_without_passages(spark, items):
    assert (
        drop_contaminated(
            documents(spark, ["tiny text"]), benchmark(spark, items)
        ).count()
        == 1
    )
    assert find_leaks(documents(spark, []), benchmark(spark, items)).collect() == []


def test_query_flags_documents_containing_benchmark_items(spark, medium_data):
    items = [
        plain(text) for (text,) in read_table_rows(medium_data, "benchmark", "text")
    ]
    expected = [
        (doc_id, any(map(plain(text).__contains__, items)))
        for doc_id, text in read_table_rows(medium_data, "documents", "doc_id", "text")
    ]
    result_df = queries.benchmark_leaks(spark, medium_data).select(
        "doc_id", "contaminated"
    )
    assert sorted(rows_of(result_df)) == expected
    assert any(is_contaminated for _, is_contaminated in expected)
