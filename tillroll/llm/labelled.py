"""Utilities for preparing labelled training data for text classifiers."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, length, xxhash64

from tillroll.llm.tables import draw, select_texts
from tillroll.sources.scratch import materialize


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether a row belongs to ``fold``, based on the CRC-32 of ``doc_id`` as a string."""
    return crc32(col("doc_id").cast("string").cast("binary")) % num_folds == fold


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int, max_bytes: int
) -> DataFrame:
    """Sample distinct full texts with their ``label``, up to ``max_rows`` and ``max_bytes`` total.

    Sampling is hash-based and deterministic, and the ``draw`` column is a pseudorandom sort key.
    Only the sampled labels are broadcast, and only the sampled texts are shuffled. Labels other
    than 0 and 1 are ignored. Conflicting labels for the same id or text resolve to 1.
    """
    valid_labels = materialize(
        labels.filter(col(label_col).cast("int").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max(col(label_col).cast("int")).alias("label"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    sample = materialize(
        select_texts(docs)
        .join(broadcast(draw(valid_labels, max_rows)), "doc_id")
        .filter(length("text") <= max_bytes)
        .groupBy("text")
        .agg(F.max("label").alias("label"))
        .withColumns({"draw": xxhash64("text"), "size": length("text")})
    )
    sizes = sample.select("draw", "size").toArrow().sort_by("draw")
    over_limit = sizes["draw"].to_numpy()[
        np.cumsum(sizes["size"].to_numpy()) > max_bytes
    ]
    return (
        sample.filter(col("draw") < int(over_limit[0])) if len(over_limit) else sample
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log-odds to the probability of label 1, avoiding overflow."""
    return np.exp(-np.logaddexp(0, -logits))
