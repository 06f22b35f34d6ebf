"""Test that each stage consumes the previous stage's output. All text and insults are synthetic."""

import hashlib

import pytest

import corpus_pipeline
from tests.comparison import rows_of
from tests.llm.builders import random_text, with_extra_columns
from tillroll.llm.tables import SCHEMAS
from tillroll.sources.scratch import materialize
from tillroll.sources.tables import create_small_dataframe, get_table_path

BENCHMARK_QUESTION = random_text(-1, 30)[::-1]
TEXTS = [f"{random_text(n, 60)}{' zorping zorped' * (n % 4 == 0)}" for n in range(200)]
TEXTS += [
    f"{TEXTS[1]} again",
    f"{random_text(201, 30)} {BENCHMARK_QUESTION.upper()}",
    "",
]
EDGE_CASE_ROWS = [
    (0, None),
    (1, ""),
    (2, "li " * 200_000),
    (3, "ba"),
    (3, "ba"),
    (None, "ke"),
]


def corpus(spark, rows):
    doc_rows = [
        (doc_id, text, "en", "site", text and len(text) or 0) for doc_id, text in rows
    ]
    return create_small_dataframe(spark, doc_rows, SCHEMAS["documents"])


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    corpus_dir = str(tmp_path_factory.mktemp("corpus"))
    labels = [(n, 1, int(n % 4 == 0)) for n in range(150)]
    tables = {
        "documents": corpus(
            spark, [(n, f"Home | About\n{text}") for n, text in enumerate(TEXTS)]
        ),
        "labels": create_small_dataframe(spark, labels, SCHEMAS["labels"]),
        "benchmark": create_small_dataframe(
            spark, [(0, BENCHMARK_QUESTION)], SCHEMAS["benchmark"]
        ),
    }
    for table_name, df in tables.items():
        df.write.parquet(get_table_path(corpus_dir, table_name))
    return corpus_dir


def test_tokenizes_only_clean_deduplicated_documents_without_boilerplate(
    spark, data_dir
):
    result_df = corpus_pipeline.run(spark, data_dir).select("doc_id", "decoded_sha256")
    expected = [
        (n, hashlib.sha256(TEXTS[n].encode()).hexdigest()) for n in range(200) if n % 4
    ]
    assert sorted(rows_of(result_df)) == expected


@pytest.mark.parametrize(
    "rows, kept", [([], []), (EDGE_CASE_ROWS, [0, 1, 2, 3])], ids=["none", "odd"]
)
def test_filter_stages_preserve_all_columns(spark, data_dir, rows, kept):
    docs = input_docs = with_extra_columns(
        corpus(spark, rows), "row", "n_dropped", "kept", "leaks", "ids"
    )
    *filter_stages, (_, tokenize) = corpus_pipeline.STAGES
    for _, stage in filter_stages:
        docs = materialize(stage(spark, docs, data_dir))
        assert docs.dtypes == input_docs.dtypes
        assert set(rows_of(docs)) <= set(rows_of(input_docs))
    assert sorted(row[0] for row in rows_of(tokenize(spark, docs, data_dir))) == kept
