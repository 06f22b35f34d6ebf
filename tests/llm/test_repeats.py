"""Repeat removal matches a brute-force window scan, and merging sorted runs matches a full sort."""

import hashlib
import random
import re
import tracemalloc
from os.path import commonprefix

import pyarrow as pa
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
from tillroll.llm import queries, repeats, suffix_runs
from tillroll.llm.anchors import AnchorSampler
from tillroll.llm.repeats import remove_repeats
from tillroll.llm.tables import select_texts


def brute_force(rows, length):
    """Map each document ID to its size in bytes, removed spans and remaining bytes."""
    seen, results = set(), {}
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            window = data[start : start + length]
            if window in seen:
                mask[start : start + length] = b"\1" * length
            seen.add(window)
        spans = [match.span() for match in re.finditer(b"\1+", mask)]
        results[doc_id] = (
            len(data),
            spans,
            bytes(b for b, removed in zip(data, mask) if not removed),
        )
    return results


def collect_results(df):
    return {
        doc_id: (size, [(span["start"], span["end"]) for span in spans], kept_bytes)
        for doc_id, size, spans, kept_bytes in rows_of(df)
    }


def make_sorted_run(strings):
    prefix_lengths, suffixes = suffix_runs.front_encode(sorted(strings))
    return zip(
        prefix_lengths,
        suffix_runs.front_decode(prefix_lengths, suffixes),
        sorted(strings),
    )


@given(
    st.lists(
        st.lists(st.text("ab\0", max_size=6).map(str.encode), max_size=8), max_size=9
    )
)
def test_merge_runs_returns_sorted_strings_with_common_prefix_lengths(runs):
    merged = list(suffix_runs.merge_runs([make_sorted_run(run) for run in runs]))
    ordered = sorted(string for run in runs for string in run)
    prefix_lengths = [len(commonprefix(pair)) for pair in zip([b"", *ordered], ordered)]
    assert merged == list(zip(prefix_lengths, ordered, ordered))


def test_merge_runs_does_not_recompare_known_prefixes(monkeypatch):
    prefix = b"x" * 90
    runs = [
        make_sorted_run([prefix + bytes([row, run]) for row in range(100)])
        for run in range(8)
    ]
    original_common_prefix = suffix_runs.common_prefix
    start_offsets = []

    def common_prefix_spy(left, right, known_length):
        start_offsets.append(known_length)
        return original_common_prefix(left, right, known_length)

    monkeypatch.setattr(suffix_runs, "common_prefix", common_prefix_spy)
    assert len(list(suffix_runs.merge_runs(runs))) == 800
    assert sum(offset < len(prefix) for offset in start_offsets) == len(runs) - 1


def make_span_batch(*rows):
    """Build a record batch of texts, each with the (start, end) spans to remove."""
    texts, spans = zip(*rows)
    spans_type = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
    columns = {
        "doc_id": range(len(rows)),
        "text": texts,
        "spans": pa.array(spans, spans_type),
    }
    return pa.record_batch(columns)


def test_remove_spans_copies_long_text_only_once():
    text = b"ab" * 2_000_000
    batch = make_span_batch((text, [(10, 210)]))
    tracemalloc.start()
    try:
        (result,) = repeats._remove_spans([batch])
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert result["kept"].to_pylist() == [text[:10] + text[210:]]
    assert peak < 2 * len(text)


def test_spans_merge_within_a_text_but_not_across_texts():
    overlapping = b"0123456789", [(8, 10), (1, 5), (2, 3), (5, 6), (1, 2)]
    (result,) = repeats._remove_spans(
        [make_span_batch(overlapping, (b"abc", [(0, 3)]), (b"", None), (b"xy", []))]
    )
    removed = [
        [tuple(span.values()) for span in row] for row in result["removed"].to_pylist()
    ]
    assert removed == [[(1, 6), (8, 10)], [(0, 3)], [], []]
    assert result["kept"].to_pylist() == [b"067", b"", b"", b"xy"]


def test_repeat_must_reach_min_length_within_one_document(spark):
    passage = random_text(1, 60).encode("ascii", "ignore").decode()[:100]
    texts = [
        f"A{passage}A",
        f"B{passage}B",
        f"C{passage[:99]}C",
        passage[:50],
        passage[50:],
    ]
    actual = collect_results(remove_repeats(documents(spark, texts, partitions=1)))
    assert [actual[doc_id][1] for doc_id in range(5)] == [[], [(1, 101)], [], [], []]
    assert actual[1][2] == b"BB"


@pytest.mark.parametrize("length", [1, 7, 30, 100])
def test_remove_repeats_matches_brute_force_on_random_fragments(
    spark, monkeypatch, length
):
    monkeypatch.setattr(repeats, "RUN_SIZE", 50)
    rng = random.Random(length)
    sources = [
        random_text(0, 200),
        "".join(rng.choices("ab", k=600)),
        "abc" * 200,
        "\0" * 300,
    ]

    def random_fragment():
        source = rng.choice(sources)
        start = rng.randrange(len(source))
        return source[start : start + rng.randint(1, 260)]

    ids = rng.sample(range(-(2**62), 2**62, 2**50), 120)
    rows = [
        (doc_id, "".join(random_fragment() for _ in range(rng.randint(0, 5))))
        for doc_id in ids
    ]
    assert collect_results(
        remove_repeats(documents(spark, rows), length)
    ) == brute_force(rows, length)


def test_phrase_with_many_contexts_is_split_across_groups_with_exact_results(
    spark, monkeypatch
):
    monkeypatch.setattr(repeats, "SAMPLED_ONE_IN", 1)
    phrase = random_text(-1, 30)
    sampler = AnchorSampler(100)
    texts = [
        f"{random_text(n % 150 + 2, 12)}{n % 150} {phrase} {n}{random_text(n, 12)}"
        for n in range(300)
    ]
    rows = list(enumerate(texts))
    docs = documents(spark, rows)
    _, hot_keys = repeats._plan_buckets(select_texts(docs), sampler)

    def max_group_size(known_hot_keys):
        batches = select_texts(docs).toArrow().to_batches()
        core_contexts = {
            (row["core"], row["context"])
            for reach in (64, 16, 4, 1)
            for batch in repeats._extract_cores(sampler, known_hot_keys, reach, batches)
            for row in batch.to_pylist()
        }
        cores = [core for core, _ in core_contexts]
        return max(map(cores.count, set(cores)))

    assert max_group_size(frozenset()) > 100
    assert max_group_size(hot_keys) < repeats.HOT_CONTEXTS
    assert collect_results(remove_repeats(docs)) == brute_force(rows, 100)


def test_edge_case_rows(spark):
    long_text = random_text(2, 60_000)
    text = random_text(3, 50)
    rows = [
        (0, None),
        (1, ""),
        (2, long_text + long_text[:5000]),
        (3, "a" * 300_000),
        (4, text),
        (5, text),
    ]
    docs = documents(spark, [*rows, (4, text), (5, " lesser"), (None, text)])
    actual = remove_repeats(
        with_extra_columns(docs, "spans", "unique", "kept", "count")
    )
    assert actual.count() == len(rows)
    assert collect_results(actual) == brute_force(rows, 100)


def test_empty_input(spark):
    assert remove_repeats(documents(spark, [])).collect() == []


def test_query_matches_brute_force(spark, medium_data):
    expected = brute_force(
        read_table_rows(medium_data, "documents", "doc_id", "text"), 100
    )
    assert sorted(rows_of(queries.repeated_bytes(spark, medium_data))) == [
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, (size, spans, kept_bytes) in expected.items()
    ]
