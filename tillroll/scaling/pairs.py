"""Pair generation within groups of highly skewed sizes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    when,
    xxhash64,
)

from tillroll.scaling.expansion import repartition_evenly
from tillroll.scaling.joins import lookup_join
from tillroll.sources.scratch import materialize

# Items per tile. Each unit of work is one tile pair, regardless of group size.
TILE = 512
# Rows per join tile. Smaller than TILE because the resulting pairs are written out.
JOIN_TILE_SIZE = 128


def co_occurrences(
    members: DataFrame, group: str, item: str, sizes: DataFrame
) -> DataFrame:
    """Return one row (``a``, ``b``) with a < b for every pair of items in each group.

    Filter or aggregate the result in the same stage to avoid shuffling the pairs. Groups with more
    than ``TILE`` items are hashed into tiles, and the tile pairs are distributed across tasks. This
    bounds array sizes and keeps any one task from processing an entire large group. ``members``
    must be distinct, and ``sizes`` must hold the member ``count`` per group.
    """
    tile = col("tile")
    num_tiles = coalesce("tiles", lit(1))
    group_size = col("count")
    large_groups_df = materialize(
        sizes.filter(group_size > TILE).select(
            group, ceil(group_size / TILE).alias("tiles")
        )
    )
    tiled_df = lookup_join(members, large_groups_df, [group]).select(
        group,
        item,
        num_tiles.alias("tiles"),
        pmod(xxhash64(item), num_tiles).alias("tile"),
    )
    # Replicate each member to every tile pair in its group that includes its own tile.
    other_tile = col("other")
    replicated_df = tiled_df.withColumn(
        "other", explode(sequence(lit(0), num_tiles - 1))
    ).withColumns({"low": least(tile, other_tile), "high": greatest(tile, other_tile)})
    tile_pair_keys = [group, "low", "high"]
    tile_pairs_df = (
        repartition_evenly(replicated_df, *tile_pair_keys)
        .groupBy(*tile_pair_keys)
        .agg(
            collect_list(when(tile == col("low"), col(item))).alias("hosts"),
            collect_list(when(tile != col("low"), col(item))).alias("guests"),
        )
    )
    subsequent_items = F.slice("hosts", col("position") + 2, size("hosts"))
    paired_items = when(col("low") == col("high"), subsequent_items).otherwise(
        col("guests")
    )
    return (
        tile_pairs_df.select("*", posexplode("hosts").alias("position", "host"))
        .select("host", explode(paired_items).alias("partner"))
        .select(
            least("host", "partner").alias("a"), greatest("host", "partner").alias("b")
        )
    )


def pair_join(left_df: DataFrame, right_df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Run a many-to-many inner join, balancing tasks by output size.

    A key with a thousand rows on each side is not a hot key, but produces a million output rows.
    Each side is therefore hashed into tiles per key, and the tile pairs are distributed across
    tasks. Both inputs must have distinct rows and be cheap to read twice.
    """
    keys_df = left_df.select(*on, lit(True).alias("is_left")).union(
        right_df.select(*on, lit(False))
    )
    tile_count_exprs = [
        ceil(count_if(side_filter) / JOIN_TILE_SIZE).alias(name)
        for name, side_filter in (
            ("_left_tiles", col("is_left")),
            ("_right_tiles", ~col("is_left")),
        )
    ]
    tile_counts_df = materialize(
        keys_df.groupBy(*on)
        .agg(*tile_count_exprs)
        .filter("_left_tiles > 0 AND _right_tiles > 0")
    )
    join_keys = [*on, "_left", "_right"]

    def partition_by_tile_pair(
        df: DataFrame, tile_col: str, other_tile_col: str
    ) -> DataFrame:
        replicated_df = lookup_join(df, tile_counts_df, on, "inner").select(
            *df.columns,
            pmod(xxhash64(*df.columns), col(f"{tile_col}_tiles")).alias(tile_col),
            explode(sequence(lit(0), col(f"{other_tile_col}_tiles") - 1)).alias(
                other_tile_col
            ),
        )
        return repartition_evenly(replicated_df, *join_keys).hint("merge")

    pairs_df = partition_by_tile_pair(left_df, "_left", "_right").join(
        partition_by_tile_pair(right_df, "_right", "_left"), join_keys
    )
    return pairs_df.drop("_left", "_right")
