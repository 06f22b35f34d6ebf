"""Test PII detection with regexes and a skip-chain CRF. All names, numbers and keys are fake."""

import hashlib
import itertools
import re
from dataclasses import replace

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
from tillroll.llm import pii, queries, skip_chain
from tillroll.llm.pii_examples import generate_examples
from tillroll.llm.pii_patterns import find_pattern_spans


def is_card(digits):
    luhn_digits = "".join(
        str(int(digit) << i % 2) for i, digit in enumerate(digits[::-1])
    )
    return 14 <= len(digits) <= 19 and sum(map(int, luhn_digits)) % 10 == 0


REFERENCE_PATTERNS = {
    "email": (
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        lambda match, digits: True,
    ),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match, digits: max(map(int, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", lambda match, digits: is_card(digits)),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match, digits: 10 <= len(digits) <= 15,
    ),
}


def reference_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]


@pytest.fixture(scope="module")
def examples():
    return list(generate_examples([random_text(seed, 40) for seed in range(100)], 1800))


@pytest.fixture(scope="module")
def tagger(examples):
    return pii.train_tagger(examples[:1500])


def detect_pii(crf, text):
    return [
        (kind, text[start:end])
        for kind, start, end in pii._predict_spans(crf, [text])[0]
    ]


TEXT_FRAGMENTS = [
    *"@.-+_ (é",
    "a",
    "a@b.c",
    "1",
    "0255",
    "256",
    "1.2.",
    "+12345",
    "4111 1111",
    "11111111",
]


@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join))
def test_pattern_spans_match_reference_regexes(text):
    assert find_pattern_spans(text) == reference_spans(text)


def test_match_failing_validation_is_not_rescanned():
    assert (
        find_pattern_spans("999.1.2.3.4 and 0 1 4111 1111 1111 1111 and +1 234 567")
        == []
    )
    assert find_pattern_spans("😀 1.2.3.0255.5") == [("ip", 2, 12)]


@pytest.mark.parametrize(
    "skips, error", [([-1, -1, 4, -1, -1], 0.01), ([3, 4, -1, -1, -1], 0.03)]
)
def test_belief_propagation_matches_tree_marginals_and_approximates_loopy_marginals(
    skips, error
):
    rng = np.random.default_rng(0)
    unary, pairwise = (
        rng.normal(size=shape).astype("f") for shape in ((6, 3), (2, 3, 3))
    )
    features = np.arange(5, dtype=np.uint64)
    successors = np.array([[1, 2, -1, 4, -1], skips])
    graph = skip_chain.Graph(
        features[None], np.ones((1, 5)), np.ones((5, 3), bool), successors
    )
    exact = np.zeros((5, 3))
    for labels in map(np.array, itertools.product(range(3), repeat=5)):
        edge_scores = [
            pairwise[kind][tuple(labels[nodes] for nodes in graph.edges(kind))]
            for kind in (0, 1)
        ]
        exact[range(5), labels] += np.exp(
            unary[range(5), labels].sum() + sum(map(sum, edge_scores))
        )
    actual = skip_chain.SkipChainCrf(features, unary, pairwise).marginals(graph)
    assert actual == pytest.approx(exact / exact.sum(axis=1, keepdims=True), abs=error)


def test_held_out_precision_and_recall(tagger, examples):
    def get_covered_positions(rows):
        """Expand spans to character positions, since adjacent mentions merge into one span."""
        spans = [(i, *span) for i, row in enumerate(rows) for span in row]
        learned_spans = [span for span in spans if span[1] in pii.LEARNED_KINDS]
        return {
            (i, kind, pos)
            for i, kind, *bounds in learned_spans
            for pos in range(*bounds)
        }

    texts, annotations = zip(*examples[1500:])
    expected = get_covered_positions(annotations)
    predicted = get_covered_positions(pii._predict_spans(tagger.field, texts))
    assert len(expected & predicted) > 0.9 * len(predicted)
    assert len(expected & predicted) > 0.9 * len(expected)


def test_skip_edges_propagate_labels_to_mentions_without_context(tagger):
    filler = random_text(500, 300)
    text = f"we met Dr. Vega, {filler} asked Vega {filler} in Lisbon and VEGA too"
    assert detect_pii(tagger.field, text) == [
        ("name", "Vega"),
        ("name", "Vega"),
        ("name", "VEGA"),
    ]
    assert detect_pii(tagger.field, text.replace("Dr. ", "")) == []
    linear_chain_crf = replace(
        tagger.field, pairwise=tagger.field.pairwise * np.float32([[[1]], [[0]]])
    )
    assert detect_pii(linear_chain_crf, text) == [("name", "Vega")]

    text = f"on +1 212 555-0147 {filler} try 555-0147 again"
    assert detect_pii(tagger.field, text) == [
        ("phone", "+1 212 555-0147"),
        ("number", "555-0147"),
    ]


def test_handles_edge_case_rows(spark, tagger):
    long_text = f"{random_text(1, 50_000)} {'a' * 300_000} {'1' * 300_000}.1.1.1 "
    rows = [
        (0, None),
        (1, ""),
        (2, "met Dr."),
        (3, "Vega came"),
        (4, f"{long_text}a@b.example"),
    ]
    rows += [(None, "é😀 10.0.0.1")] * 2
    docs = with_extra_columns(documents(spark, rows, partitions=1), "spans", "kind")
    actual = rows_of(tagger.tag(docs))
    assert [row[:2] + row[3:] for row in actual] == [(*row, "extra") for row in rows]
    assert [[tuple(span.values()) for span in row[2]] for row in actual] == [
        *[[]] * 4,
        [("email", len(long_text), len(long_text) + 11)],
        *[[("ip", 3, 11)]] * 2,
    ]
    assert pii._predict_spans(tagger.field, ["", "..."]) == [[], []]


def test_handles_empty_input(spark):
    docs = documents(spark, [])
    assert pii.bootstrap_tagger(docs, examples=20).tag(docs).collect() == []


def test_query_reports_all_pattern_matches_with_few_false_positives(spark, medium_data):
    texts = dict(read_table_rows(medium_data, "documents", "doc_id", "text"))
    actual = rows_of(queries.personal_data(spark, medium_data))
    false_positives = 0
    assert sorted(row[0] for row in actual) == sorted(texts)
    for doc_id, *counts, digest, spans_csv in actual:
        spans = sorted(reference_spans(texts[doc_id]), key=lambda span: span[1])
        expected = [":".join(map(str, span)) for span in spans]
        assert counts == [
            [span[0] for span in spans].count(kind) for kind in REFERENCE_PATTERNS
        ]
        assert digest == hashlib.sha256(",".join(expected).encode()).hexdigest()
        assert [
            entry
            for entry in spans_csv.split(",")
            if entry.split(":")[0] in REFERENCE_PATTERNS
        ] == expected
        false_positives += bool(spans_csv) and not re.search("[0-9@]", texts[doc_id])
    assert false_positives <= 2
