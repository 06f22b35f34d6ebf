"""Tests that the scaling utilities match reference results while mitigating data skew."""

import math
import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    desc,
    lit,
    pmod,
    spark_partition_id,
    when,
    xxhash64,
)

from tests.comparison import assert_same_rows, rows_of
from tillroll.scaling import expansion, graphs, pairs, running, sizes
from tillroll.scaling.joins import lookup_join, salted_join, split_by_match
from tillroll.scaling.quantiles import exact_quantiles
from tillroll.sources.scratch import materialize
from tillroll.sources.tables import create_small_dataframe


def make_skewed_df(spark, num_rows=6000):
    """Build a DataFrame where a third of the rows have key 0 and a tenth of the rest a null key."""
    key_expr = (
        "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 10 = 1 THEN NULL ELSE id % 500 END"
    )
    return spark.range(num_rows, numPartitions=32).selectExpr(
        f"{key_expr} AS key", "id"
    )


def make_lookup_df(spark):
    """Build a partial lookup with two rows per key and a narrower key type than the skewed data."""
    return spark.range(400).selectExpr("CAST(id div 2 AS INT) AS key", "id AS value")


def max_partition_share(df):
    row_counts = [
        count for _, count in rows_of(df.groupBy(spark_partition_id()).count())
    ]
    return max(row_counts) / sum(row_counts)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(shuffling_spark, how):
    df = make_skewed_df(shuffling_spark)
    lookup_df = make_lookup_df(shuffling_spark)
    assert_same_rows(
        lookup_join(df, lookup_df, ["key"], how), df.join(lookup_df, "key", how)
    )


def test_salting_reduces_partition_skew(shuffling_spark):
    shuffling_spark.conf.set("spark.sql.adaptive.enabled", "false")
    df = make_skewed_df(shuffling_spark)
    lookup_df = make_lookup_df(shuffling_spark).dropDuplicates(["key"])
    assert max_partition_share(df.join(lookup_df, "key", "left")) > 1 / 3
    assert max_partition_share(lookup_join(df, lookup_df, ["key"])) < 1 / 4


def test_duplicate_rows_are_distributed_across_partitions(shuffling_spark):
    shuffling_spark.conf.set("spark.sql.adaptive.enabled", "false")
    duplicates_df = make_skewed_df(shuffling_spark).select("key", lit(2).alias("times"))
    lookup_df = make_lookup_df(shuffling_spark).dropDuplicates(["key"])
    assert max_partition_share(lookup_join(duplicates_df, lookup_df, ["key"])) < 1 / 4
    assert max_partition_share(expansion.repeat_rows(duplicates_df, "times")) < 1 / 4


def test_lookup_join_detects_hot_keys_from_precomputed_counts(shuffling_spark):
    shuffling_spark.conf.set("spark.sql.adaptive.enabled", "false")
    df = make_skewed_df(shuffling_spark)
    lookup_df = make_lookup_df(shuffling_spark).dropDuplicates(["key"])
    key_counts_df = df.groupBy("key").agg(F.count("*").alias("lines"))
    joined_df = lookup_join(df, lookup_df, ["key"], tally=key_counts_df)
    assert_same_rows(joined_df, df.join(lookup_df, "key", "left"))
    assert max_partition_share(joined_df) < 1 / 4


@pytest.mark.parametrize("is_filtered", [False, True])
@pytest.mark.parametrize("rows, width", [(100_000, 5000), (1000, 500_000)])
def test_lookup_with_large_uncompressed_size_is_not_broadcast(
    spark, capsys, rows, width, is_filtered
):
    keys_df = spark.range(rows, numPartitions=2).select(xxhash64("id").alias("key"))
    narrow_df, wide_df = (
        materialize(keys_df.withColumn("text", lit("x" * n))) for n in (1, width)
    )
    assert sizes.estimated_size(wide_df) < sizes.estimated_size(narrow_df) + 200_000
    for lookup_df, join_strategy in [
        (narrow_df, "BroadcastHashJoin"),
        (wide_df, "SortMergeJoin"),
    ]:
        lookup_join(
            keys_df, lookup_df.filter("key <> 0") if is_filtered else lookup_df, ["key"]
        ).explain()
        assert join_strategy in capsys.readouterr().out


def test_salted_join_rejects_full_outer_join(spark):
    with pytest.raises(ValueError):
        salted_join(make_skewed_df(spark), make_lookup_df(spark), ["key"], "full")


def test_rows_not_matching_predicate_bypass_lookup_join(shuffling_spark):
    df = make_skewed_df(shuffling_spark)
    lookup_df = make_lookup_df(shuffling_spark).dropDuplicates(["key"])
    joined_df = lookup_join(df, lookup_df, ["key"], only=col("key") == 5)
    assert joined_df.count() == df.count()
    assert set(rows_of(joined_df.dropna().select("key"))) == {(5,)}


def test_split_by_match_returns_inner_and_anti_join(shuffling_spark):
    df = make_skewed_df(shuffling_spark)
    lookup_df = make_lookup_df(shuffling_spark)
    matched_df, unmatched_df = split_by_match(df, lookup_df, ["key"])
    assert_same_rows(matched_df, df.join(lookup_df, "key"))
    assert_same_rows(unmatched_df, df.join(lookup_df, "key", "left_anti"))


def test_repeat_rows_distributes_copies_across_partitions(spark):
    repeat_counts = {
        "none": 0,
        "null": None,
        "once": 1,
        "edge": expansion.CHUNK_SIZE + 1,
        "hot": 500_000,
    }
    df = create_small_dataframe(
        spark, repeat_counts.items(), "name string, times bigint"
    )
    repeated_df = expansion.repeat_rows(df, "times")
    agg_exprs = F.count("*"), count_distinct("copy_no"), F.max("copy_no")
    actual_df = repeated_df.groupBy("name").agg(*agg_exprs)
    assert set(rows_of(actual_df)) == {
        (name, n, n, n) for name, n in repeat_counts.items() if n
    }
    assert max_partition_share(repeated_df) < 1 / 4


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_aggregates_match_window_functions_across_blocks(shuffling_spark, keys):
    shuffling_spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = make_skewed_df(shuffling_spark).dropna()
    value_col = F.hash("id").cast("bigint")
    sparse_col = when(pmod("id", 97) == 5, F.hash("id"))
    blocks_df = running.with_range_blocks(df, keys, [desc("id")])
    assert (
        blocks_df.filter("key = 0").select(running.BLOCK_COLUMN).distinct().count() > 2
    )

    actual_df = running.running_sum(blocks_df, keys, [desc("id")], total=value_col)
    actual_df = running.running_max(actual_df, keys, [desc("id")], peak=sparse_col)
    window = Window.partitionBy(*keys).orderBy(desc("id"))
    expected_cols = {
        "total": F.sum(value_col).over(window),
        "peak": F.max(sparse_col).over(window),
    }
    assert_same_rows(
        actual_df.select("key", "id", *expected_cols), df.withColumns(expected_cols)
    )


def test_exact_quantiles_use_nearest_rank(spark):
    rng = random.Random(0)
    groups = {
        "wide": [rng.uniform(-1, 1) * 10 ** rng.randint(-5, 200) for _ in range(501)],
        "narrow": [100 + rng.random() / 1e6 for _ in range(400)],
        "tied": [1.0] * 7 + [2.0],
        "single": [-3.0],
    }
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    probabilities = {
        "low": Fraction(1, 4),
        "middle": Fraction(1, 2),
        "top": Fraction(1),
    }
    df = create_small_dataframe(spark, rows, "name string, x double")
    actual_df = exact_quantiles(df, ["name"], "x", probabilities)
    assert set(rows_of(actual_df)) == {
        (
            name,
            len(xs),
            *[sorted(xs)[math.ceil(q * len(xs)) - 1] for q in probabilities.values()],
        )
        for name, xs in groups.items()
    }


def test_tiled_groups_emit_each_co_occurrence_once(spark, monkeypatch):
    monkeypatch.setattr(pairs, "TILE", 8)
    groups = {1: range(100), 2: range(5), 3: range(3, 12), 4: [0]}
    rows = [(group, item) for group, items in groups.items() for item in items]
    members_df = create_small_dataframe(spark, rows, "g int, item int")
    actual_df = pairs.co_occurrences(
        members_df, "g", "item", members_df.groupBy("g").count()
    )
    expected = Counter(
        pair for items in groups.values() for pair in combinations(items, 2)
    )
    assert Counter(rows_of(actual_df)) == expected
    assert max_partition_share(actual_df) < 1 / 3


def test_pair_join_distributes_high_fanout_key_across_partitions(spark):
    df = spark.range(20_000).selectExpr("if(id < 600, 0, nullif(id, 700)) AS key", "id")
    left_df = df.toDF("key", "a")
    right_df = df.filter("id < 5000").toDF("key", "b")
    joined_df = pairs.pair_join(left_df, right_df, ["key"])
    assert_same_rows(joined_df, left_df.join(right_df, "key"))
    assert max_partition_share(joined_df) < 3 / 8


def test_connected_components_handles_long_chains_and_large_groups(spark):
    chain = [(node + offset, node) for node in range(60) for offset in (0, 1)]
    large_group = [(node, -1) for node in range(1000, 3000)]
    members_df = create_small_dataframe(
        spark, [*chain, *large_group, *chain, (500, 500)], "node int, g int"
    )
    components_df = graphs.connected_components(members_df, "node", "g")
    stats_df = components_df.groupBy("component").agg(
        F.min("node"), F.max("node"), F.count("*")
    )
    assert set(rows_of(stats_df.drop("component"))) == {(0, 60, 61), (1000, 2999, 2000)}


@pytest.mark.parametrize("session", ["spark", "shuffling_spark"])
def test_page_rank_with_split_hub_matches_power_iteration(
    request, session, monkeypatch
):
    monkeypatch.setattr(graphs, "LINKS_PER_PIECE", 4)
    edges = [(0, leaf, leaf) for leaf in range(1, 30)] + [(1, 2, 7)]
    weights = numpy.zeros((30, 30))
    for a, b, weight in edges:
        weights[a, b] = weights[b, a] = weight
    scores = numpy.full(30, 1 / 30)
    for _ in range(7):
        scores = 0.15 / 30 + 0.85 * weights @ (scores / weights.sum(axis=0))
    edges_df = create_small_dataframe(
        request.getfixturevalue(session), edges, "a int, b int, weight bigint"
    )
    actual = sorted(rows_of(graphs.page_rank(edges_df, 7, 0.85)))
    assert [score for _, score, _ in actual] == pytest.approx(scores)
    assert actual[0][2] == 29
