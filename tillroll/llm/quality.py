"""Text quality scoring with supervised subword embeddings (Joulin et al., 2017).

Words, word bigrams and character n-grams are hashed to rows of a learned embedding table. A text is
represented by the mean of its embeddings, which a softmax layer maps to the probabilities of the
two labels. Case and punctuation are preserved because all-caps text and runs of symbols indicate
low quality. So do repeated words, so all bigrams of two identical words share one embedding.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from tillroll.llm.arrays import (
    Texts,
    decoded,
    hash_ngrams,
    is_first,
    mix,
    slice_by_bytes,
    hash_words,
)
from tillroll.llm.labelled import sample_labelled_texts, sigmoid
from tillroll.llm.tables import to_utf8
from tillroll.sources.scratch import discarding_steps

NGRAM_SIZES = (2, 3)
HASH_BITS = 19
EMBEDDING_DIM = 8


@dataclass(frozen=True)
class QualityModel:
    """A hashed embedding table (``vectors``) with softmax ``output`` weights and ``bias``."""

    vectors: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def score(self, column: str = "text") -> Column:
        """Return the probability of label 1 for the full text. Null is treated as empty.

        The output layer is linear, so it is applied to the embedding table once up front, and tasks
        average the resulting per-feature weights.
        """
        feature_weights = self.vectors @ (self.output[:, 1] - self.output[:, 0])
        bias = float(self.bias[1] - self.bias[0])

        @arrow_udf("double")
        def quality(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                margins = np.full(len(texts), bias)
                for chunk in slice_by_bytes(texts):
                    rows, features = _features(texts[chunk])
                    margins[chunk] += np.bincount(
                        rows, feature_weights[features]
                    ) / np.bincount(rows)
                yield pa.array(sigmoid(margins))

        return quality(to_utf8(column))


def train_quality(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "quality",
    max_rows: int = 8000,
    max_bytes: int = 2**25,
    steps: int = 32_000,
    learning_rate: float = 1.0,
) -> QualityModel:
    """Train on the ``text`` of documents whose ``doc_id`` has a 0 or 1 in ``labels[label_column]``.

    Collects at most ``max_rows`` texts and ``max_bytes`` in total (see ``sample_labelled_texts``).
    Stochastic gradient descent uses one text per step and runs full shuffled epochs until it
    reaches ``steps``, while ``learning_rate`` decays linearly to zero. With no labels, every text
    scores 0.5. With only one class, all scores are biased towards that class.
    """
    with discarding_steps(docs.sparkSession):
        sample = sample_labelled_texts(
            docs, labels, label_column, max_rows, max_bytes
        ).toArrow()
    sample = sample.sort_by("draw")
    texts = sample["text"].combine_chunks()
    bags = [
        bag
        for chunk in slice_by_bytes(texts)
        for bag in _extract_feature_bags(texts[chunk])
    ]
    return _fit_gradient_descent(bags, sample["label"].to_numpy(), steps, learning_rate)


def _features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each feature's row index and hash. Padding gives even an empty text one feature."""
    chars = Texts.of_characters([f" {text} " for text in decoded(texts)])
    rows, word_hashes = hash_words(chars)
    is_same_text = rows[1:] == rows[:-1]
    bigram_hashes = mix((word_hashes[1:] - word_hashes[:-1])[is_same_text])
    features = [
        (rows, word_hashes >> 64 - HASH_BITS),
        (rows[1:][is_same_text], bigram_hashes >> 64 - HASH_BITS),
    ]
    char_rows = np.repeat(np.arange(len(texts), dtype=np.int32), np.diff(chars.offsets))
    for size, hashes in zip(NGRAM_SIZES, hash_ngrams(chars.values, NGRAM_SIZES)):
        is_same_text = char_rows[: len(hashes)] == char_rows[size - 1 :]
        features.append(
            (
                char_rows[size - 1 :][is_same_text],
                hashes[is_same_text] >> 32 - HASH_BITS,
            )
        )
    return tuple(
        np.concatenate(parts, dtype=np.int64, casting="unsafe")
        for parts in zip(*features)
    )


def _extract_feature_bags(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Return each text's distinct features and their relative frequencies."""
    rows, features = _features(texts)
    sorted_keys = np.sort(rows << 32 | features)
    run_starts = np.flatnonzero(is_first(sorted_keys))
    counts = np.diff(run_starts, append=len(sorted_keys))
    feature_rows = sorted_keys[run_starts] >> 32
    frequencies = (counts / np.bincount(rows)[feature_rows]).astype(np.float32)
    split_points = np.searchsorted(feature_rows, np.arange(1, len(texts)))
    return zip(
        np.split(sorted_keys[run_starts].astype(np.int32), split_points),
        np.split(frequencies, split_points),
    )


def _fit_gradient_descent(
    bags: list[tuple[np.ndarray, np.ndarray]],
    labels: np.ndarray,
    steps: int,
    learning_rate: float,
) -> QualityModel:
    rng = np.random.default_rng(0)
    vectors = (
        rng.uniform(-1, 1, (2**HASH_BITS, EMBEDDING_DIM)).astype(np.float32)
        / EMBEDDING_DIM
    )
    output = np.zeros((EMBEDDING_DIM, 2), np.float32)
    bias = np.zeros(2, np.float32)
    epochs = math.ceil(steps / len(bags)) if bags else 0
    order = [example for _ in range(epochs) for example in rng.permutation(len(bags))]
    for step, example in enumerate(order):
        features, frequencies = bags[example]
        feature_vectors = vectors.take(features, axis=0)
        mean = frequencies @ feature_vectors
        logits = mean @ output + bias
        error = np.exp(logits - np.logaddexp(*logits))
        error[labels[example]] -= 1
        error *= learning_rate * (1 - step / len(order))
        vectors[features] = feature_vectors - np.outer(frequencies, output @ error)
        output -= np.outer(mean, error)
        bias -= error
    return QualityModel(vectors, output, bias)
