"""Profiling and quality checks for incoming data, before it is cleaned or loaded."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.functions.text import REMARK_KEYWORDS
from tillroll.operators import (
    descriptions,
    drift,
    duplicates,
    feed,
    profiling,
    remarks,
    sketches,
    spelling,
)
from tillroll.plans.feed_gate import feed_tests, run_quality_gate
from tillroll.queries.cleaning import coerce_types
from tillroll.sources.scratch import generate_scratch_path
from tillroll.sources.tables import read_table


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw column's missing values, malformed values, cardinality and mode."""
    return profiling.column_profile(read_table(spark, data_dir, "raw_lines"))


def duplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate lines and the amount by which they overstate revenue."""
    return profiling.duplicate_lines(coerce_types(spark, data_dir))


def fill_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys where imputation is ambiguous because the source rows have conflicting values."""
    return profiling.fill_conflicts(coerce_types(spark, data_dir))


def fill_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the accuracy of each imputation rule against held-out known values."""
    return profiling.fill_accuracy(coerce_types(spark, data_dir))


def cleaning_losses(
    spark: SparkSession, data_dir: str, keywords: tuple[str, ...] = REMARK_KEYWORDS
) -> DataFrame:
    """Report the priced lines and revenue lost to remark keyword filtering, per product."""
    return descriptions.repair_losses(coerce_types(spark, data_dir), keywords)


def heavy_hitter_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invoices, products, descriptions and customers present in at least 0.2% of raw lines."""
    return sketches.heavy_hitters(read_table(spark, data_dir, "raw_lines"))


def problem_descriptions(
    spark: SparkSession, data_dir: str, keywords: tuple[str, ...] = REMARK_KEYWORDS
) -> DataFrame:
    """Find descriptions that are staff remarks or bare codes, with their candidate stock codes."""
    return descriptions.problem_descriptions(
        read_table(spark, data_dir, "raw_lines"), keywords
    )


def canonical_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive one canonical name per stock code from its manually entered descriptions."""
    return descriptions.canonical_descriptions(coerce_types(spark, data_dir))


def remark_term_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw lines matching each remark term, as a substring and as a whole word."""
    terms_df = read_table(spark, data_dir, "remark_terms")
    return remarks.term_impact(read_table(spark, data_dir, "raw_lines"), terms_df)


def stock_write_offs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum stock losses and gains in remark lines dropped by cleaning, per product and reason."""
    terms_df = read_table(spark, data_dir, "remark_terms")
    return remarks.stock_write_offs(coerce_types(spark, data_dir), terms_df)


def feed_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each day's feed for missing data, resends and unknown values, storing failing rows."""
    tests = feed_tests(read_table(spark, data_dir, "ledger_lines"))
    messages_df = read_table(spark, data_dir, "feed_lines")
    return run_quality_gate(
        messages_df, tests, generate_scratch_path(spark, "failing-rows")
    )


def feed_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily feed latency and counts of late and resent lines."""
    return feed.feed_latency(read_table(spark, data_dir, "feed_lines"))


def feed_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the feed's weekly drift from the ledger in country, hour, quantity and price."""
    lines_df = read_table(spark, data_dir, "feed_lines").distinct()
    return drift.weekly_drift(lines_df, read_table(spark, data_dir, "ledger_lines"))


def duplicate_invoices(
    spark: SparkSession, data_dir: str, hours: int = 24
) -> DataFrame:
    """Find ledger and order desk orders duplicated under a different invoice number."""
    ledger_df, desk_df = (
        read_table(spark, data_dir, name) for name in ("ledger_lines", "desk_lines")
    )
    return duplicates.duplicate_invoices(ledger_df.union(desk_df), hours)


def match_product_names(
    spark: SparkSession, data_dir: str, max_edits: int = 2
) -> DataFrame:
    """Fuzzy-match descriptions to canonical names; report lines with missing or differing codes."""
    return spelling.match_product_names(coerce_types(spark, data_dir), max_edits)
