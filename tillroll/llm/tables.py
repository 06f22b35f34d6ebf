"""Corpus table schemas and DataFrame helpers shared by several operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lit, xxhash64
from pyspark.sql.types import StructType

from tillroll.sources.tables import Source, get_table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<double>",
}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table from a data directory."""
    return Source(get_table_path(data_dir, table_name)).read(
        spark, StructType.fromDDL(SCHEMAS[table_name])
    )


def to_utf8(column: str = "text") -> Column:
    """Cast a text column to UTF-8 bytes, keeping its name. Nulls are treated as empty."""
    return coalesce(column, lit("")).cast("binary").alias(column)


def select_texts(docs_df: DataFrame) -> DataFrame:
    """Select ``doc_id`` and the UTF-8 bytes of ``text`` for every row."""
    return docs_df.select(col("doc_id").cast("bigint"), to_utf8())


def deduplicate_texts_by_id(docs_df: DataFrame) -> DataFrame:
    """Apply ``select_texts`` and deduplicate by ``doc_id``, for operators that need unique IDs.

    Rows with a null ID are dropped, and duplicate IDs keep the lexicographically greatest text.
    """
    return max_per_id(select_texts(docs_df), "text")


def max_per_id(df: DataFrame, column: str) -> DataFrame:
    """Return the maximum value of a wide column for each non-null ``doc_id``.

    Checks the IDs for duplicates first, to avoid shuffling the wide column when they are unique.
    """
    df = df.select("doc_id", column).filter(isnotnull("doc_id"))
    if df.groupBy("doc_id").count().filter(col("count") > 1).count() == 0:
        return df
    return df.groupBy("doc_id").agg(F.max(column).alias(column))


def draw(df: DataFrame, sample_size: int) -> DataFrame:
    """Sample the ``sample_size`` distinct rows with the lowest hashes, independent of row order.

    A limit alone would send that many rows from every task to a single one. To avoid this, the
    rows are counted and prefiltered by hash to about twice the sample size.
    """
    row_hash = xxhash64(*df.columns)
    fraction = min((2 * sample_size + 100) / max(df.count(), 1), 1)
    return (
        df.filter(row_hash / 2.0**64 + 0.5 <= fraction)
        .distinct()
        .orderBy(row_hash)
        .limit(sample_size)
    )


def join_by_id(
    wide_df: DataFrame, narrow_df: DataFrame, on: str | list[str], how: str
) -> DataFrame:
    """Join with a shuffle hash hint to avoid sorting wide rows such as texts.

    The narrow side grows with the corpus, so it is never broadcast.
    """
    return wide_df.join(narrow_df.hint("shuffle_hash"), on, how)
