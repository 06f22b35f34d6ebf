"""Connected components of a document graph, each labelled with its minimum document id."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, posexplode

from tillroll.scaling.joins import lookup_join
from tillroll.sources.scratch import materialize

_POINTERS_SCHEMA = "doc_id bigint, component_id bigint"


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``doc_id`` in an edge list to its component's minimum id, omitting the root itself.

    In each iteration, every task contracts its local edges into stars, then pointer jumping halves
    the length of every path. Edges are partitioned by source node, so a star's root receives at
    most one edge from each task, regardless of the star's size.
    """
    pointers = edges.toDF("doc_id", "component_id")
    while True:
        pointers = materialize(
            pointers.repartition("doc_id").mapInArrow(_contract_edges, _POINTERS_SCHEMA)
        )
        if _is_star_forest(pointers):
            return pointers
        parents = (
            pointers.groupBy("doc_id")
            .agg(F.min("component_id"))
            .toDF("component_id", "next")
        )
        pointers = lookup_join(pointers, parents, ["component_id"]).select(
            "doc_id", coalesce("next", "component_id").alias("component_id")
        )


def _is_star_forest(pointers: DataFrame) -> bool:
    """Return whether every source node appears in exactly one edge."""
    nodes = pointers.select(
        posexplode(array("doc_id", "component_id")).alias("end", "id")
    )
    node_stats = nodes.groupBy("id").agg(
        F.min("end").alias("end"), count("*").alias("links")
    )
    return node_stats.filter((col("end") == 0) & (col("links") > 1)).count() == 0


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parents: dict[int, int] = {}

    def find(node: int) -> int:
        while node in parents:
            parents[node] = parents.get(parents[node], parents[node])
            node = parents[node]
        return node

    for batch in batches:
        for edge in zip(*batch.to_pydict().values()):
            min_root, max_root = sorted(map(find, edge))
            if min_root != max_root:
                parents[max_root] = min_root
    if parents:
        yield pa.record_batch(
            {"doc_id": list(parents), "component_id": list(map(find, parents))}
        )
