"""Builders for small corpus tables. All text is synthetic test data."""

import random

import pyarrow.parquet

from tillroll.sources.tables import create_small_dataframe, get_table_path

SYLLABLES = "ba ke li mo nu ra se ti vo wu ña ré öl st ch an er in".split()


def random_text(seed: int, num_words: int) -> str:
    """Generate text from synthetic words. Texts from different seeds share no long passages."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def documents(spark, texts, partitions=3):
    """Build a documents DataFrame from (doc_id, text) pairs or plain texts numbered from 0."""
    rows = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(texts)
    ]
    return create_small_dataframe(
        spark, rows, "doc_id bigint, text string"
    ).repartition(partitions)


def with_extra_columns(df, *column_names):
    """Add dummy columns to test name collisions with an operator's internal or output columns."""
    return df.selectExpr("*", *[f"'extra' AS `{name}`" for name in column_names])


def read_table_rows(data_dir, table_name, *columns):
    table = pyarrow.parquet.read_table(
        get_table_path(data_dir, table_name), columns=list(columns)
    )
    return list(zip(*table.to_pydict().values()))
