"""Predefined corpus queries. Each takes a session and a data directory and returns a DataFrame."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_min,
    array_size,
    col,
    concat_ws,
    length,
    sha2,
    size,
    transform,
)

from tillroll.llm import byte_bpe
from tillroll.llm.boilerplate import drop_site_boilerplate
from tillroll.llm.decontamination import find_leaks
from tillroll.llm.inner_products import top_inner_products
from tillroll.llm.labelled import in_fold
from tillroll.llm.near_duplicates import find_near_duplicates
from tillroll.llm.pii import bootstrap_tagger
from tillroll.llm.pii_patterns import PATTERN_KINDS
from tillroll.llm.quality import train_quality
from tillroll.llm.repeats import remove_repeats
from tillroll.llm.tables import read_table
from tillroll.llm.toxicity import ToxicityModel, train_toxicity
from tillroll.llm.url_rules import ALLOW, BLOCK, apply_url_rules
from tillroll.sources.tables import create_small_dataframe

URL_RULES = (
    ("org", "/", ALLOW),
    ("example.org", "/es/", BLOCK),
    ("example.org", "/en/1", BLOCK),
    ("com", "/fr/", ALLOW),
    ("com", "/de/", BLOCK),
)
RANK_FILE = "byte_bpe_50k.tiktoken"
TOXICITY_THRESHOLD = 0.5
QUALITY_THRESHOLD = 0.7
# The fold held out from each classifier's training data, as (fold index, number of folds).
TOXICITY_HOLDOUT_FOLD = (0, 5)
QUALITY_HOLDOUT_FOLD = (2, 4)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII match counts, a digest of pattern spans, and all spans as text."""

    def format_spans(spans: Column | str) -> Column:
        parts = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(parts, ",")

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    docs = read_table(spark, data_dir, "documents")
    counts = [
        size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
        for kind in PATTERN_KINDS
    ]
    digest = sha2(format_spans(filter_spans(*PATTERN_KINDS)), 256).alias("base_sha256")
    tagged = bootstrap_tagger(docs).tag(docs)
    return tagged.select(
        "doc_id", *counts, digest, format_spans("spans").alias("spans")
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity classifier on the labels in ``data_dir``, excluding the holdout fold."""
    labels = read_table(spark, data_dir, "labels").filter(
        ~in_fold(*TOXICITY_HOLDOUT_FOLD)
    )
    return train_toxicity(read_table(spark, data_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, predicted label and holdout flag."""
    docs = read_table(spark, data_dir, "documents")
    score = toxicity_model(spark, data_dir).score()
    return _verdicts(docs, score, TOXICITY_THRESHOLD, TOXICITY_HOLDOUT_FOLD)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality, predicted label and holdout flag."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    model = train_quality(docs, labels.filter(~in_fold(*QUALITY_HOLDOUT_FOLD)))
    return _verdicts(docs, model.score(), QUALITY_THRESHOLD, QUALITY_HOLDOUT_FOLD)


def _verdicts(
    docs: DataFrame, score: Column, threshold: float, fold: tuple[int, int]
) -> DataFrame:
    scored = docs.select(
        "doc_id", in_fold(*fold).alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path, longest matching rule and verdict ('allow' by default)."""
    rules = create_small_dataframe(
        spark, URL_RULES, "host string, path string, verdict string"
    )
    return apply_url_rules(read_table(spark, data_dir, "pages"), rules)


def site_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with its source's boilerplate lines removed."""
    cleaned = drop_site_boilerplate(
        read_table(spark, data_dir, "documents"), site="source"
    )
    return cleaned.select("doc_id", "source", "n_lines", "n_dropped", "text")


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 100-byte repeats and return per-document removal counts and a digest of the rest."""
    digests = remove_repeats(
        read_table(spark, data_dir, "documents"), length=100
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        array_size("removed").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )
    # Rebalance to avoid small files, since the partitions were sized for full texts, not digests.
    return digests.hint("rebalance")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, benchmark item count and minimum edit distance."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_leaks(docs, benchmark).select(
        "doc_id",
        (array_size("leaks") > 0).alias("contaminated"),
        array_size("leaks").cast("bigint").alias("n_items"),
        array_min("leaks.edits").alias("fewest_edits"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, based on word-bigram overlap of at least 80%."""
    return find_near_duplicates(
        read_table(spark, data_dir, "documents"), words=2, percent=80
    )


def standard_vocabulary(tokenizer_dir: str | None = None) -> byte_bpe.Vocabulary:
    """Load the 50,256 byte-level BPE ranks from ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    return byte_bpe.Vocabulary.load(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded bytes."""
    vocabulary = standard_vocabulary(tokenizer_dir)
    return byte_bpe.encode(read_table(spark, data_dir, "documents"), vocabulary).select(
        "doc_id",
        array_size("ids").cast("bigint").alias("n_tokens"),
        sha2("packed", 256).alias("ids_sha256"),
        sha2(byte_bpe.decode("ids", vocabulary), 256).alias("decoded_sha256"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 vectors by inner product for each vector whose id is divisible by 100."""
    vectors = read_table(spark, data_dir, "embeddings")
    return top_inner_products(
        vectors, vectors.filter(col("vec_id") % 100 == 0), k=10, scale=1024
    )
