"""Connected components and PageRank on DataFrames."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from tillroll.scaling.joins import lookup_join, sample_for_key_counts
from tillroll.scaling.sizes import materialize_and_check_broadcast
from tillroll.sources.scratch import materialize

# Target edges per salt bucket, so that high-degree nodes are distributed across tasks.
LINKS_PER_PIECE = 1000
ITERATIONS_PER_CHECKPOINT = 5


def connected_components(
    members_df: DataFrame, node_col: str, group_col: str
) -> DataFrame:
    """Assign the same ``component`` label to nodes transitively connected by shared groups.

    Isolated nodes are excluded. The label is one of the component's nodes.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node merges into its
    neighbour with the lowest hash, which shrinks even a long chain by a constant factor per pass.
    Groups are never expanded into edges, so a group of any size costs one row per member.
    """
    members_df = members_df.select(node_col, group_col).distinct()
    mappings = []
    for seed in count():
        priority = struct(xxhash64(node_col, lit(seed)), node_col)
        leaders_df = (
            members_df.groupBy(group_col)
            .agg(F.min(priority).alias("leader"), F.count("*").alias("size"))
            .filter(col("size") > 1)
            .drop("size")
        )
        connected_df = materialize(
            lookup_join(members_df, leaders_df, [group_col], "inner")
        )
        mapping_df = connected_df.groupBy(node_col).agg(
            F.min("leader")[node_col].alias("component")
        )
        if connected_df.isEmpty():
            break
        mappings.append(mapping_df)
        contracted_df = lookup_join(connected_df, mapping_df, [node_col], "inner")
        members_df = contracted_df.select(
            col("component").alias(node_col), group_col
        ).distinct()

    components_df = mappings.pop() if mappings else mapping_df
    for previous_mapping_df in reversed(mappings):
        labels_df = components_df.select(
            col(node_col).alias("component"), col("component").alias("final")
        )
        components_df = lookup_join(
            previous_mapping_df, labels_df, ["component"]
        ).select(node_col, coalesce("final", "component").alias("component"))
    return components_df


def _directed_edges(edges_df: DataFrame, nodes_df: DataFrame) -> DataFrame:
    """Return both directions of each edge by node id, with the normalized weight as ``share``."""
    key_counts_df = sample_for_key_counts(edges_df)
    for endpoint in "ab":
        lookup_df = nodes_df.select("node", struct("id", "pieces", "strength")).toDF(
            endpoint, f"at_{endpoint}"
        )
        edges_df = lookup_join(
            edges_df, lookup_df, [endpoint], "inner", tally=key_counts_df
        )
    endpoints = col("at_a"), col("at_b")
    directions = [
        struct(
            source["id"].alias("id"),
            pmod(xxhash64(target["id"]), source["pieces"]).alias("piece"),
            target["id"].alias("target"),
            target["pieces"].alias("target_pieces"),
            (col("weight") / source["strength"]).alias("share"),
        )
        for source, target in (endpoints, endpoints[::-1])
    ]
    return edges_df.select(inline(array(*directions)))


def page_rank(edges_df: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Compute weighted PageRank over undirected edges (``a``, ``b``, ``weight``).

    Returns each ``node`` with its degree (``neighbours``) and its ``score`` after exactly
    ``iterations`` iterations. There is one score per node, so edges are never shuffled if the
    nodes are small enough to broadcast.
    """
    edges_df = materialize(edges_df)
    degrees_df = (
        edges_df.select(explode(array("a", "b")).alias("node"), "weight")
        .groupBy("node")
        .agg(F.count("*").alias("neighbours"), F.sum("weight").alias("strength"))
        .withColumn("pieces", ceil(col("neighbours") / LINKS_PER_PIECE))
    )
    nodes_df, can_broadcast = materialize_and_check_broadcast(
        materialize(degrees_df.withColumn("id", monotonically_increasing_id()))
    )
    directed_edges_df = materialize(_directed_edges(edges_df, nodes_df))
    uniform_score = 1 / max(nodes_df.count(), 1)
    new_score = (1 - damping) * uniform_score + damping * F.sum(
        col("score") * col("share")
    )

    scores_df = nodes_df.withColumn("score", lit(uniform_score))
    for iteration in range(iterations):
        if iteration and iteration % ITERATIONS_PER_CHECKPOINT == 0:
            scores_df = materialize(scores_df)
        if can_broadcast:
            contributions_df = directed_edges_df.join(
                broadcast(scores_df.select("id", "score")), "id"
            )
        else:
            salt = explode(sequence(lit(0), col("pieces") - 1)).alias("piece")
            contributions_df = directed_edges_df.join(
                scores_df.select("id", salt, "score"), ["id", "piece"]
            )
        scores_df = contributions_df.groupBy(col("target").alias("id")).agg(
            new_score.alias("score"), F.max("target_pieces").alias("pieces")
        )
    return nodes_df.join(scores_df.select("id", "score"), "id").select(
        "node", "score", "neighbours"
    )
