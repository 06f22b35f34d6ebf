"""Five-stage pipeline that turns a raw corpus into tokens for language model training.

Each stage takes a SparkSession, the documents output by the previous stage, and the data directory
containing the labels and benchmark tables. Each stage's output is materialized as Parquet before
the next stage starts, so losing an executor only requires rerunning its in-flight tasks.

    spark-submit corpus_pipeline.py <data directory> <new output directory>
"""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, length, sha2, struct, when

from tillroll.llm import byte_bpe
from tillroll.llm.boilerplate import drop_site_boilerplate
from tillroll.llm.decontamination import drop_contaminated
from tillroll.llm.near_duplicates import drop_near_duplicates
from tillroll.llm.queries import TOXICITY_THRESHOLD, standard_vocabulary, toxicity_model
from tillroll.llm.tables import read_table
from tillroll.session import build_session
from tillroll.sources.scratch import materialize, materialize_job


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic. Null and empty texts are scored on the bias term only."""
    return docs.filter(toxicity_model(spark, sf_dir).score() < TOXICITY_THRESHOLD)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines per source and drop documents that become blank as a result."""
    has_dropped_lines = col("n_dropped") > 0
    n_chars = when(has_dropped_lines, length("text")).otherwise(col("row.n_chars"))
    updated_row = (
        col("row").withField("text", col("text")).withField("n_chars", n_chars)
    )
    return (
        drop_site_boilerplate(
            docs.select("doc_id", "source", "text", struct("*").alias("row"))
        )
        .filter(~has_dropped_lines | col("text").rlike(r"\S"))
        .select(updated_row.alias("row"))
        .select("row.*")
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each near-duplicate group, plus all documents with no words."""
    return drop_near_duplicates(docs, words=5, percent=80)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token IDs and decoded-text SHA-256. Null text yields no tokens."""
    vocabulary = standard_vocabulary()
    return byte_bpe.encode(docs, vocabulary).select(
        "doc_id",
        array_size("ids").cast("bigint").alias("n_tokens"),
        "ids",
        sha2(byte_bpe.decode("ids", vocabulary), 256).alias("decoded_sha256"),
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_boilerplate),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Only the final stage's files are retained."""

    def run_stages() -> DataFrame:
        docs = read_table(spark, sf_dir, "documents")
        for stage_index, (_, stage) in enumerate(STAGES):
            docs = stage(spark, materialize(docs) if stage_index else docs, sf_dir)
        return docs

    return materialize_job(spark, run_stages)


if __name__ == "__main__":
    data_dir, output = sys.argv[1:]
    run(build_session("corpus pipeline"), data_dir).write.parquet(output)
