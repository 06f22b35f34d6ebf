"""Top-N products per customer by summed rule confidence, without shuffling a row per rule match.

A bestseller has a rule for nearly every product, so matches grow as customers times products.
Instead, customers are hash-partitioned into blocks and rules are sharded by consequent. Each
(block, shard) tile runs in one task, which sums confidences locally and emits only the top N.
Products are identified by their popularity rank, ``place``.
"""

import math
import sys

import numpy
import pyarrow
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from tillroll.scaling.expansion import repartition_evenly

# Rows held in memory per task, at about 40 bytes each.
RULES_PER_SHARD = 8_000_000
PURCHASES_PER_BLOCK = 4_000_000
# Initial scan depth beyond each list's high-confidence rules, and its growth factor per pass.
FIRST_DEPTH, DEEPENING = 32, 4
# Floating-point tolerance for comparing sums of confidences.
ROUNDING_TOLERANCE = 1e-9


class _RuleShard:
    """One task's rules, stored as a list per antecedent in descending order of confidence."""

    def __init__(
        self, rule_lists: pyarrow.Table, opening: float, popularity_weight: float
    ):
        rule_lists = rule_lists.sort_by("owned")
        consequents = rule_lists["place"].combine_chunks()
        self.owned = rule_lists["owned"].to_numpy()
        self.lengths = consequents.value_lengths().to_numpy().astype("int64")
        self.starts = numpy.cumsum(self.lengths) - self.lengths
        self.places = consequents.flatten().to_numpy().astype("int64")
        self.confidences = (
            rule_lists["confidence"].combine_chunks().flatten().to_numpy()
        )
        self.openings = numpy.add.reduceat(
            self.confidences >= opening, self.starts, dtype="int64"
        )
        keys = self.places << 32 | numpy.repeat(self.owned, self.lengths)
        order = numpy.argsort(keys)
        self.keys, self.confidences_by_key = keys[order], self.confidences[order]
        self.popularity_weight = popularity_weight

    def scores(self, owned: numpy.ndarray, candidates: numpy.ndarray) -> numpy.ndarray:
        """Compute exact scores for the candidate products."""
        keys = candidates[:, None] << 32 | owned
        indices = numpy.minimum(self.keys.searchsorted(keys), len(self.keys) - 1)
        confidences = self.confidences_by_key[indices] * (self.keys[indices] == keys)
        return confidences.sum(axis=1) + self.popularity_weight / candidates

    def contenders(
        self, list_ids: numpy.ndarray, owned: numpy.ndarray, top: int
    ) -> tuple:
        """Return unpurchased candidates, including the best ``top``, and their exact scores.

        Uses the threshold algorithm (Fagin et al., 2001). The first unread confidence in each list
        is an upper bound on the rest, so the scan can stop once their sum is below ``threshold``.
        """
        starts = self.starts[list_ids]
        lengths = self.lengths[list_ids]
        depth = FIRST_DEPTH
        while True:
            num_read = numpy.minimum(lengths, self.openings[list_ids] + depth)
            rule_ids = numpy.arange(num_read.sum()) + (
                starts - num_read.cumsum() + num_read
            ).repeat(num_read)
            candidates, inverse = numpy.unique(
                self.places[rule_ids], return_inverse=True
            )
            is_new = (
                owned.take(owned.searchsorted(candidates), mode="clip") != candidates
            )
            sums = (
                numpy.bincount(inverse, self.confidences[rule_ids])
                + self.popularity_weight / candidates
            )
            candidates = candidates[is_new]
            sums = sums[is_new]
            has_unread = num_read < lengths
            if not has_unread.any():
                return candidates, sums
            if len(candidates) >= top:
                max_unread = (
                    self.confidences.take(starts + num_read, mode="clip") * has_unread
                )
                upper_bounds = (
                    sums
                    + max_unread.sum()
                    - numpy.bincount(inverse, max_unread.repeat(num_read))[is_new]
                )
                top_candidates = candidates[sums.argpartition(-top)[-top:]]
                threshold = (
                    self.scores(self.owned[list_ids], top_candidates).min()
                    - ROUNDING_TOLERANCE
                )
                candidates = candidates[upper_bounds >= threshold]
                is_cheap = len(candidates) * len(list_ids) <= DEEPENING * len(rule_ids)
                if is_cheap and max_unread.sum() + self.popularity_weight < threshold:
                    return candidates, self.scores(self.owned[list_ids], candidates)
            depth *= DEEPENING


def _top_n_in_tile(
    purchases: pyarrow.Table, shard: _RuleShard, top: int
) -> list[numpy.ndarray]:
    """Return customer, ``place`` and score arrays for each customer's top N, including ties."""
    purchases = purchases.sort_by(
        [("customer_id", "ascending"), ("place", "ascending")]
    )
    customers, offsets = numpy.unique(
        purchases["customer_id"].to_numpy(), return_index=True
    )
    results = [(customers[:0], shard.places[:0], shard.confidences[:0])]
    for customer, owned in zip(
        customers, numpy.split(purchases["place"].to_numpy(), offsets[1:])
    ):
        list_ids = shard.owned.searchsorted(owned)
        list_ids = list_ids[shard.owned.take(list_ids, mode="clip") == owned]
        candidates, scores = shard.contenders(list_ids, owned, top)
        is_top_n = scores >= (
            numpy.partition(scores, -top)[-top] if len(scores) > top else 0
        )
        results.append(
            (
                numpy.full(is_top_n.sum(), customer),
                candidates[is_top_n],
                scores[is_top_n],
            )
        )
    return [numpy.concatenate(column) for column in zip(*results)]


def top_n_by_rules(
    purchases: DataFrame,
    rules: DataFrame,
    top: int,
    opening: float,
    popularity_weight: float,
) -> DataFrame:
    """Return the ``score`` of each customer's best ``top`` unpurchased products per rule shard.

    ``purchases`` holds distinct (customer_id, place) rows and ``rules`` holds (owned, place,
    confidence); both should be materialized. A product is scored only if a rule leads to it from one
    of the customer's purchases. Rules with a confidence of at least ``opening`` are always read;
    this setting does not affect the result.
    """
    parallelism = purchases.sparkSession.sparkContext.defaultParallelism
    num_shards = max(math.ceil(rules.count() / RULES_PER_SHARD), 1)
    num_blocks = math.ceil(
        max(purchases.count() / PURCHASES_PER_BLOCK, parallelism / num_shards)
    )
    replicated_rules = (
        repartition_evenly(
            rules.withColumn("shard", pmod("place", lit(num_shards))), "shard", "owned"
        )
        .groupBy("shard", "owned")
        .agg(
            sort_array(collect_list(struct("confidence", "place")), False).alias(
                "rules"
            )
        )
        .select("shard", "owned", "rules.place", "rules.confidence")
        .withColumn("block", explode(sequence(lit(0), lit(num_blocks - 1))))
    )
    replicated_purchases = purchases.select(
        "*",
        pmod(xxhash64("customer_id"), lit(num_blocks)).alias("block"),
        explode(sequence(lit(0), lit(num_shards - 1))).alias("shard"),
    )

    def group_by_tile(df: DataFrame):
        tile_id = (col("block") * num_shards + col("shard")).cast("int")
        tiled = df.withColumn("tile", tile_id).drop("block", "shard")
        return tiled.repartitionById(num_blocks * num_shards, "tile").groupBy("tile")

    def score_tile(
        tile_purchases: pyarrow.Table, rule_lists: pyarrow.Table
    ) -> pyarrow.Table:
        schema = pyarrow.schema(
            {"customer_id": "int64", "place": "int64", "score": "float64"}
        )
        if not (tile_purchases.num_rows and rule_lists.num_rows):
            return schema.empty_table()
        columns = _top_n_in_tile(
            tile_purchases, _RuleShard(rule_lists, opening, popularity_weight), top
        )
        return pyarrow.table(columns, schema=schema)

    # Pickle this module by value so executors don't need the library installed.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    tiles = group_by_tile(replicated_purchases).cogroup(group_by_tile(replicated_rules))
    return tiles.applyInArrow(
        score_tile, "customer_id bigint, place bigint, score double"
    )
