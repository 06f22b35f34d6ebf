"""Row expansion that avoids large arrays and task skew."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, least, lit, sequence

from tillroll.session import get_shuffle_parallelism

# Maximum number of copies of a row generated per chunk.
CHUNK_SIZE = 4096


def repartition_evenly(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition across all tasks by key hash, or round-robin if no keys are given.

    The partition count is explicit because adaptive query execution sizes partitions by bytes
    and would coalesce ones that are small but expensive to process.
    """
    return df.repartition(get_shuffle_parallelism(df.sparkSession), *keys)


def repeat_rows(df: DataFrame, count_col: str, index_col: str = "copy_no") -> DataFrame:
    """Repeat each row ``count_col`` times, numbering the copies from 1 in ``index_col``."""
    count = col(count_col).cast("bigint")
    chunk_starts = explode(sequence(lit(1), count, lit(CHUNK_SIZE)))
    chunks_df = df.filter(count > 0).withColumn("_start", chunk_starts)
    indices = sequence(col("_start"), least(col("_start") + (CHUNK_SIZE - 1), count))
    return (
        repartition_evenly(chunks_df)
        .withColumn(index_col, explode(indices))
        .drop("_start")
    )
