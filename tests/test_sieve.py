"""Tests that Bloom filtering excludes most non-matching rows with no false negatives."""

import pytest
from pyspark.sql.functions import col, lit, nullif

from tests.comparison import assert_same_rows
from tillroll.scaling import sieve
from tillroll.scaling.joins import sparse_join
from tillroll.sources.tables import create_small_dataframe


@pytest.mark.parametrize("lazy", [False, True])
def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark, lazy):
    df = spark.range(20_000)
    keys_df = spark.range(1000).select(col("id").cast("int"))
    candidates_df, excluded_df = sieve.split_by_bloom_filter(
        df, keys_df, also=nullif("id", lit(5000)) >= 19_000, lazy=lazy
    )
    assert_same_rows(candidates_df.union(excluded_df), df)
    assert excluded_df.filter("id < 1000 OR id >= 19000").isEmpty()
    assert candidates_df.count() < 2400


def test_bloom_filter_matches_nulls_signed_zeros_and_nans(spark):
    df = create_small_dataframe(
        spark, [(0.0,), (-0.0,), (None,), (float("nan"),)], "x double"
    )
    keys_df = create_small_dataframe(
        spark, [(0.0,), (None,), (-float("nan"),)], "x double"
    )
    assert sieve.split_by_bloom_filter(df, keys_df)[0].count() == 4


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_sparse_join_is_exact_with_undersized_bloom_filter(
    shuffling_spark, monkeypatch, how
):
    monkeypatch.setattr(sieve, "MAX_WORDS", 8)
    df = shuffling_spark.range(3000).selectExpr("nullif(id % 1000, 3) AS key", "id")
    lookup_df = shuffling_spark.range(400).selectExpr(
        "CAST(id div 2 AS INT) AS key", "id AS value"
    )
    assert_same_rows(
        sparse_join(df, lookup_df, ["key"], how), df.join(lookup_df, "key", how)
    )
