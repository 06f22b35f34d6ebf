"""Tests that partitioning is deterministic when lost shuffle output is recomputed."""

import pytest
from pyspark.sql.functions import lit

from tests.comparison import rows_of
from tillroll.scaling.expansion import repeat_rows
from tillroll.scaling.joins import lookup_join


def collect_with_shuffle_loss(df):
    """Collect rows one partition at a time, invalidating all shuffle output before each read."""
    sc, rdd = df.sparkSession.sparkContext, df.rdd
    spark_env, rows = sc._jsc.sc().env(), []
    for partition_id in range(rdd.getNumPartitions()):
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        rows += map(tuple, sc.runJob(rdd, list, [partition_id]))
    return rows


@pytest.fixture
def hot_rows(shuffling_spark):
    """Return a skewed DataFrame with an upstream shuffle; a third of its rows have key 0."""
    shuffling_spark.conf.set("spark.sql.adaptive.enabled", "false")
    df = shuffling_spark.range(3000).selectExpr(
        "if(id % 3 = 0, 0, id % 50) AS key", "id"
    )
    return df.repartition("id")


def test_salted_join_does_not_drop_or_duplicate_rows_after_shuffle_loss(hot_rows):
    lookup_df = hot_rows.sparkSession.range(40).selectExpr("id AS key", "-id AS value")
    actual = collect_with_shuffle_loss(
        lookup_join(hot_rows, lookup_df, ["key"], "inner")
    )
    assert sorted(actual) == sorted(rows_of(hot_rows.join(lookup_df, "key")))


def test_repeat_rows_does_not_drop_or_duplicate_rows_after_shuffle_loss(hot_rows):
    repeated_df = repeat_rows(hot_rows.withColumn("times", lit(2)), "times")
    actual = collect_with_shuffle_loss(repeated_df.select("id", "copy_no"))
    assert sorted(actual) == [
        (row_id, copy_no) for row_id in range(3000) for copy_no in (1, 2)
    ]
