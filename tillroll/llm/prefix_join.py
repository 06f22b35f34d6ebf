"""A sort-merge range join that matches keys to their prefixes.

In byte order, the keys that start with a prefix form an interval, and any two such intervals are
either nested or disjoint. Both sides are range-partitioned on the same boundaries and sorted
together. A single pass over each partition tracks the open intervals on a stack, so a task holds at
most one chain of nested prefixes and neither side is broadcast.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    explode,
    isnotnull,
    lit,
    substring,
    xxhash64,
)

from tillroll.llm.tables import draw
from tillroll.session import get_shuffle_parallelism

# Number of keys sampled per range. The sample is only used to choose range boundaries.
SAMPLES_PER_RANGE = 20
BOUNDARY_BYTES = 200
# This byte never occurs in UTF-8, so appending it to a prefix gives an exclusive upper bound.
_UPPER_BOUND_BYTE = b"\xff"


def prefix_join(rows: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Return each row with ``matches``: the ``value`` of every prefix of its ``key``.

    Matches are ordered by prefix length, shortest first. ``rows`` has a string column ``key`` and a
    pass-through column ``row`` of any type. ``prefixes`` has the string columns ``key`` and
    ``value``. Keys must not be null.
    """
    key = col("key").cast("binary")
    probes = rows.select(key, "row", xxhash64("row").alias("salt"))
    num_partitions = get_shuffle_parallelism(rows.sparkSession)
    boundaries = rows.sparkSession.sparkContext.broadcast(
        _compute_range_boundaries(probes, num_partitions)
    )

    @arrow_udf("array<int>")
    def get_range_ids(keys: pa.Array, salts: pa.Array) -> pa.Array:
        pairs = zip(keys.to_pylist(), salts.to_pylist())
        return pa.array(
            [_assign_ranges(boundaries.value, *pair) for pair in pairs],
            pa.list_(pa.int32()),
        )

    schema = rows.select("row", lit(None).cast("array<string>").alias("matches")).schema
    return (
        probes.unionByName(prefixes.select(key, "value"), allowMissingColumns=True)
        .withColumn("range", explode(get_range_ids("key", "salt")))
        .select("range", "key", isnotnull("salt").alias("is_row"), "row", "value")
        .repartitionById(num_partitions, "range")
        .sortWithinPartitions("key", "is_row")
        .mapInArrow(_match_prefixes, schema)
    )


def _compute_range_boundaries(probes: DataFrame, num_ranges: int) -> list[bytes]:
    """Return boundaries for ``num_ranges`` balanced ranges. A hot key appears multiple times."""
    truncated_keys = probes.select(
        substring("key", 1, BOUNDARY_BYTES).alias("head"), "salt"
    )
    keys = sorted(
        bytes(row.head)
        for row in draw(truncated_keys, num_ranges * SAMPLES_PER_RANGE).collect()
    )
    return [keys[len(keys) * i // num_ranges] for i in range(1, num_ranges) if keys]


def _assign_ranges(boundaries: list[bytes], key: bytes, salt: int | None) -> list[int]:
    """Return all ranges a prefix overlaps or, for a row, one of its key's ranges chosen by salt."""
    truncated_key = key[:BOUNDARY_BYTES]
    first_range = bisect_left(boundaries, truncated_key)
    if salt is None:
        return list(
            range(
                first_range,
                bisect_right(boundaries, truncated_key + _UPPER_BOUND_BYTE) + 1,
            )
        )
    return [
        first_range + salt % (bisect_right(boundaries, truncated_key) - first_range + 1)
    ]


def _match_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    prefix_stack: list[tuple[bytes, str]] = []
    for batch in batches:
        matches = []
        columns = (batch[name].to_pylist() for name in ("key", "is_row", "value"))
        for key, is_row, value in zip(*columns):
            while prefix_stack and not key.startswith(prefix_stack[-1][0]):
                prefix_stack.pop()
            if is_row:
                matches.append([value for _, value in prefix_stack])
            else:
                prefix_stack.append((key, value))
        yield pa.record_batch(
            {
                "row": batch["row"].filter(batch["is_row"]),
                "matches": pa.array(matches, pa.list_(pa.string())),
            }
        )
