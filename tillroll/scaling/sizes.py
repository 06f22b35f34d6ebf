"""DataFrame size estimation and broadcast eligibility checks."""

from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, struct, zeroifnull
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from tillroll.sources.scratch import materialize

# Maximum in-memory size of a broadcast, as a multiple of the on-disk threshold.
MAX_EXPANSION = 16

_decoded_sizes: WeakKeyDictionary[DataFrame, int] = WeakKeyDictionary()


def estimated_size(df: DataFrame) -> int:
    """Return the optimizer's estimate in bytes: on-disk size for stored data, else an overestimate."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def _is_file_scan(df: DataFrame) -> bool:
    """Return whether the plan is a file scan with at most a projection on top."""
    plan = df._jdf.queryExecution().optimizedPlan()
    source = plan.child() if plan.nodeName() == "Project" else plan
    return source.children().isEmpty() and bool(df.inputFiles())


def _size_in_bytes(column: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StructType):
        return sum(
            (_size_in_bytes(column[field.name], field.dataType) for field in data_type),
            lit(16),
        )
    if isinstance(data_type, (StringType, BinaryType, ArrayType, MapType)):
        return zeroifnull(octet_length(column.cast("string"))) + 16
    return lit(8)


def decoded_size(df: DataFrame) -> int:
    """Return the in-memory size in bytes of a small file scan, computed in one task and cached."""
    if df not in _decoded_sizes:
        size_df = df.coalesce(1).agg(F.sum(_size_in_bytes(struct("*"), df.schema)))
        _decoded_sizes[df] = size_df.collect()[0][0] or 0
    return _decoded_sizes[df]


def materialize_and_check_broadcast(df: DataFrame) -> tuple[DataFrame, bool]:
    """Return the DataFrame, materialized if needed, and whether it is small enough to broadcast.

    Its files must fit within the session's ``autoBroadcastJoinThreshold``. Parquet compresses
    repeated strings heavily, so the in-memory size is checked too. Both are measured, not estimated.
    """
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    if not _is_file_scan(df):
        df = materialize(df)
    if estimated_size(df) > threshold:
        return df, False
    if decoded_size(df) > threshold * MAX_EXPANSION:
        # Without the hint, Spark would still broadcast it based on its on-disk size.
        return df.hint("merge"), False
    return df, True
