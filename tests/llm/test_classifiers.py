"""Test held-out accuracy and row-independent scoring of the toxicity and quality classifiers."""

import zlib

import numpy as np
import pytest
from pyspark.sql.functions import xxhash64

from tests.comparison import rows_of
from tests.llm.builders import (
    documents,
    random_text,
    read_table_rows,
    with_extra_columns,
)
from tillroll.llm import queries, toxicity
from tillroll.llm.labelled import sample_labelled_texts, sigmoid
from tillroll.llm.quality import train_quality
from tillroll.llm.tables import draw
from tillroll.llm.toxicity import train_toxicity
from tillroll.sources.tables import create_small_dataframe

TRAINERS = {
    "toxicity": lambda docs, labels: train_toxicity(docs, labels, "mark"),
    "quality": lambda docs, labels: train_quality(docs, labels, "mark", steps=3000),
}


def make_labels(spark, rows):
    return create_small_dataframe(spark, rows, "doc_id bigint, mark int")


@pytest.mark.parametrize(
    "query, column, fold, folds, threshold",
    [
        (queries.toxicity_scores, "toxic", 0, 5, 0.5),
        (queries.quality_scores, "quality", 2, 4, 0.7),
    ],
)
def test_held_out_accuracy(spark, large_data, query, column, fold, folds, threshold):
    labels = dict(read_table_rows(large_data, "labels", "doc_id", column))
    correct_by_class = {0: [], 1: []}
    predictions = rows_of(query(spark, large_data))
    assert sorted(row[:1] for row in predictions) == read_table_rows(
        large_data, "documents", "doc_id"
    )
    for doc_id, held_out, score, predicted in predictions:
        assert held_out == (zlib.crc32(str(doc_id).encode()) % folds == fold)
        assert 0 <= score <= 1 and predicted == (score >= threshold)
        if held_out and doc_id in labels:
            correct_by_class[labels[doc_id]].append(predicted == labels[doc_id])
    assert np.mean(correct_by_class[0] + correct_by_class[1]) > 0.98
    assert min(np.mean(correct_by_class[0]), np.mean(correct_by_class[1])) > 0.85


@pytest.mark.parametrize("name", TRAINERS)
def test_handles_edge_case_rows(spark, name):
    # 'zorp' is a synthetic insult. The last text uses inflections absent from the training data.
    rows = [
        (n, f"{random_text(n, 6)} {'zorping zorped ' * (n % 2)}") for n in range(200)
    ]
    docs = with_extra_columns(
        documents(spark, [*rows, *rows[:5], (200, None), (None, "x")]), "label"
    )
    labels = [(n, n % 2) for n in range(201)] + [
        (1, 0),
        (2, None),
        (4, 7),
        (None, 1),
        (999, 1),
    ]
    model = TRAINERS[name](docs, with_extra_columns(make_labels(spark, labels), "text"))

    texts = [
        None,
        "",
        random_text(-1, 100_000),
        "ba ke li mo nura",
        "ba zorpings ke zorpedly",
    ]
    single_partition_rows, multi_partition_rows = (
        sorted(
            rows_of(
                documents(spark, texts, num_partitions).select("doc_id", model.score())
            )
        )
        for num_partitions in (1, 5)
    )
    null_score, empty_score, long_score, clean_score, positive_score = (
        score for _, score in single_partition_rows
    )
    assert single_partition_rows == multi_partition_rows
    assert 0 <= null_score == empty_score <= 1 and 0 <= long_score <= 1
    assert clean_score < 0.5 < positive_score


@pytest.mark.parametrize("name", TRAINERS)
def test_handles_empty_input_and_single_class_labels(spark, name):
    docs = documents(spark, ["one", "two"])
    empty_docs = documents(spark, [])
    untrained_score = TRAINERS[name](empty_docs, make_labels(spark, [])).score()
    assert rows_of(docs.select(untrained_score)) == [(0.5,), (0.5,)]
    assert empty_docs.select(untrained_score).collect() == []
    single_class_score = TRAINERS[name](docs, make_labels(spark, [(0, 1)])).score()
    assert all(score > 0.5 for (score,) in rows_of(docs.select(single_class_score)))


def test_draw_samples_distinct_rows_with_lowest_hashes(spark):
    df = spark.range(30_000, numPartitions=6).selectExpr("if(id % 3 = 0, 0, id) AS id")
    expected_df = df.distinct().orderBy(xxhash64("id")).limit(200)
    assert rows_of(draw(df, 200)) == rows_of(expected_df)


def test_sample_respects_row_and_byte_limits(spark):
    docs = documents(spark, [f"{n:010}" for n in range(100)])
    labels = make_labels(spark, [(n, n % 2) for n in range(1000)])
    assert (
        sample_labelled_texts(docs, labels, "mark", max_rows=30, max_bytes=1000).count()
        == 30
    )
    assert (
        sample_labelled_texts(docs, labels, "mark", max_rows=30, max_bytes=205).count()
        == 20
    )


def test_logistic_regression_converges():
    rng = np.random.default_rng(0)
    feature_mask = rng.random((300, 20)) < 0.3
    scales = rng.normal(size=20) * 3
    labels = (feature_mask[:, 0] ^ (rng.random(300) < 0.1)).astype(int)
    weights = toxicity._fit_logistic_regression(
        *np.nonzero(feature_mask), scales, labels, penalty=2.0
    )
    features = np.column_stack([feature_mask * scales, np.ones(300)])
    assert (
        np.abs(features.T @ (sigmoid(features @ weights) - labels) + 2 * weights).max()
        < 0.05
    )
