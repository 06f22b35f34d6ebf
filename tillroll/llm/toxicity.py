"""Toxicity scoring with naive Bayes features in a linear classifier (Wang and Manning, 2012).

Each feature indicates the presence of a hashed character n-gram, scaled by its log-count ratio
between toxic and non-toxic texts. Character n-grams need no tokenizer and generalize from a word
to its inflections and compounds. Using presence rather than frequency keeps a few insults from
being diluted in a long text.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, desc, lit, log, when

from tillroll.llm.arrays import (
    Texts,
    iter_chunks,
    decoded,
    distinct,
    hash_ngrams,
    slice_by_bytes,
)
from tillroll.llm.labelled import sample_labelled_texts, sigmoid
from tillroll.llm.tables import to_utf8
from tillroll.sources.scratch import discarding_steps

NGRAM_SIZES = (4, 6, 8)
HASH_BITS = 23
# Minimum G statistic for an n-gram's association with the label to count as significant.
MIN_EVIDENCE = 6.0
# Training stops once the gradient norm falls to this fraction of its initial value.
TOLERANCE = 1e-4

_COUNTS_PER_BATCH = 2**18


@dataclass(frozen=True)
class ToxicityModel:
    """A linear classifier over hashed ``grams``, scaled by their log-count ``ratios``."""

    grams: np.ndarray
    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, column: str = "text") -> Column:
        """Return the probability that each text is toxic. Null and empty texts use only the bias."""

        @arrow_udf("double")
        def toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            feature_lookup = _numbering(self.grams)
            scaled_weights = self.ratios * self.weights
            for texts in batches:
                logits = np.full(len(texts), self.bias)
                for chunk in slice_by_bytes(texts):
                    rows, features = _features(texts[chunk], feature_lookup)
                    logits[chunk] += np.bincount(
                        rows, scaled_weights[features], len(logits[chunk])
                    )
                yield pa.array(sigmoid(logits))

        return toxicity(to_utf8(column))


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    column: str = "toxic",
    max_rows: int = 20_000,
    max_bytes: int = 2**27,
    max_features: int = 4096,
    penalty: float = 1.0,
) -> ToxicityModel:
    """Train on the ``text`` of documents whose ``doc_id`` has a 0 or 1 in ``labels[column]``.

    The sample is capped at ``max_rows`` texts and ``max_bytes`` in total (see
    ``sample_labelled_texts``). The ``max_features`` most informative n-grams are selected.
    ``penalty`` is the L2 regularization strength relative to the summed log loss. With no labels,
    every text scores 0.5; with a single class, all scores are biased toward that class.
    """
    with discarding_steps(docs.sparkSession):
        sample = sample_labelled_texts(docs, labels, column, max_rows, max_bytes)
        grams, ratios = _select_top_ngrams(sample, max_features)
        examples = sample.mapInArrow(
            partial(_build_examples, grams),
            "draw bigint, label int, features array<int>",
        )
        examples = examples.toArrow().sort_by("draw")
    feature_lists = examples["features"].combine_chunks()
    rows = feature_lists.value_parent_indices().to_numpy()
    features = feature_lists.flatten().to_numpy()
    weights = _fit_logistic_regression(
        rows, features, ratios, examples["label"].to_numpy(), penalty
    )
    return ToxicityModel(grams, ratios, weights[:-1], float(weights[-1]))


def _grams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (text indices, hashes) per n-gram size. N-grams that span texts get hash 0."""
    flat = Texts.of_characters([f" {text.lower()} " for text in decoded(texts)])
    text_indices = np.repeat(
        np.arange(len(texts), dtype=np.int32), np.diff(flat.offsets)
    )
    for size, hashes in zip(NGRAM_SIZES, hash_ngrams(flat.values, NGRAM_SIZES)):
        rows = text_indices[: len(hashes)]
        yield rows, (hashes >> 32 - HASH_BITS) * (rows == text_indices[size - 1 :])


def _deduplicate_per_text(
    occurrences: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    pairs = distinct(
        np.concatenate([rows.astype(np.int64) << 32 | ids for rows, ids in occurrences])
    )
    return pairs >> 32, pairs.astype(np.int32)


def _numbering(grams: np.ndarray) -> np.ndarray:
    """Build a lookup table from hash to feature index, with -1 for unselected hashes."""
    feature_lookup = np.full(2**HASH_BITS, -1, np.min_scalar_type(-len(grams) - 1))
    feature_lookup[grams] = np.arange(len(grams))
    return feature_lookup


def _features(
    texts: pa.Array, feature_lookup: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (text index, feature index) pairs, sorted by text and then feature."""
    occurrences = ((rows, feature_lookup.take(grams)) for rows, grams in _grams(texts))
    return _deduplicate_per_text(
        [(rows[ids >= 0], ids[ids >= 0]) for rows, ids in occurrences]
    )


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((2**HASH_BITS, 2), np.int32)
    for chunk in iter_chunks(batches):
        rows, grams = _deduplicate_per_text(list(_grams(chunk["text"])))
        np.add.at(
            counts.ravel(), 2 * grams + chunk["label"].to_numpy()[rows], np.int32(1)
        )
    for start in range(1, len(counts), _COUNTS_PER_BATCH):
        seen = start + np.flatnonzero(
            np.bitwise_or(*counts[start : start + _COUNTS_PER_BATCH].T)
        )
        yield pa.record_batch(
            {"gram": seen, "clean": counts[seen, 0], "toxic": counts[seen, 1]}
        )


def _select_top_ngrams(sample: DataFrame, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-grams with the highest G statistic and their smoothed log-count ratios."""
    class_counts = dict(map(tuple, sample.groupBy("label").count().collect()))
    total_clean = class_counts.get(0, 0)
    total_toxic = class_counts.get(1, 0)
    clean, toxic = F.sum("clean"), F.sum("toxic")

    def deviance(*counts: Column) -> Column:
        terms = [when(n > 0, n * log(sum(counts) / n)).otherwise(0) for n in counts]
        return 2 * sum(terms)

    g_statistic = (
        deviance(lit(total_clean), lit(total_toxic))
        - deviance(clean, toxic)
        - deviance(total_clean - clean, total_toxic - toxic)
    )
    log_ratio = log((toxic + 1) / (total_toxic + 1)) - log(
        (clean + 1) / (total_clean + 1)
    )
    top_ngrams = (
        sample.mapInArrow(_count_ngrams, "gram bigint, clean int, toxic int")
        .groupBy("gram")
        .agg(g_statistic.alias("evidence"), log_ratio.alias("ratio"))
        .filter(col("evidence") >= MIN_EVIDENCE)
        .orderBy(desc("evidence"), "gram")
        .limit(limit)
        .toArrow()
    )
    return top_ngrams["gram"].to_numpy(), top_ngrams["ratio"].to_numpy()


def _build_examples(
    grams: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    feature_lookup = _numbering(grams)
    for chunk in iter_chunks(batches):
        rows, features = _features(chunk["text"], feature_lookup)
        offsets = np.searchsorted(rows, np.arange(len(chunk) + 1)).astype(np.int32)
        feature_lists = pa.ListArray.from_arrays(offsets, features)
        yield chunk.select(["draw", "label"]).append_column("features", feature_lists)


def _fit_logistic_regression(
    rows: np.ndarray,
    features: np.ndarray,
    scales: np.ndarray,
    labels: np.ndarray,
    penalty: float,
) -> np.ndarray:
    """Fit a logistic regression with Newton-CG and return the weights, with the bias last."""

    def logits(weights: np.ndarray) -> np.ndarray:
        return (
            np.bincount(rows, (weights[:-1] * scales)[features], len(labels))
            + weights[-1]
        )

    def transpose_dot(vector: np.ndarray) -> np.ndarray:
        return np.append(
            np.bincount(features, vector[rows], len(scales)) * scales, vector.sum()
        )

    def loss(weights: np.ndarray) -> float:
        log_losses = np.logaddexp(0, logits(weights) * (1 - 2 * labels))
        return log_losses.sum() + penalty / 2 * weights @ weights

    weights = np.zeros(len(scales) + 1)
    gradient_tolerance = TOLERANCE * np.linalg.norm(transpose_dot(0.5 - labels))
    while True:
        probs = sigmoid(logits(weights))
        gradient = transpose_dot(probs - labels) + penalty * weights
        if np.linalg.norm(gradient) <= gradient_tolerance:
            return weights
        step = np.zeros_like(weights)
        residual = -gradient
        direction = -gradient
        while (residual_sq_norm := residual @ residual) > 0.01 * gradient @ gradient:
            hessian_product = (
                transpose_dot(probs * (1 - probs) * logits(direction))
                + penalty * direction
            )
            step_size = residual_sq_norm / (direction @ hessian_product)
            step = step + step_size * direction
            residual = residual - step_size * hessian_product
            direction = residual + residual @ residual / residual_sq_norm * direction
        while loss(weights + step) > loss(weights):
            step /= 2
        weights = weights + step
