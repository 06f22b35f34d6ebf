"""Vectorized text utilities that store a batch of texts as flat NumPy arrays."""

import unicodedata
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Bytes of text a task processes at a time. Intermediate arrays can take up to 100x as much memory.
# A text longer than this gets its own chunk.
CHUNK_BYTES = 2**18

SPACE = ord(" ")

_CASE_FOLD_TABLE = np.array(
    [
        ord(char.lower()[0]) if unicodedata.category(char)[0] in "LMN" else SPACE
        for char in map(chr, range(2**16))
    ],
    np.uint16,
)
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_GOLDEN_RATIO_32 = np.uint32(0x9E3779B1)


def iter_chunks(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int | None = None
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks by applying ``slice_by_bytes`` to a non-null binary column."""
    for batch in batches:
        for row_slice in slice_by_bytes(batch[column], size):
            yield batch[row_slice]


def slice_by_bytes(texts: pa.Array, size: int | None = None) -> Iterator[slice]:
    """Return consecutive slices of ``texts`` of about ``size`` bytes (default ``CHUNK_BYTES``)."""
    return slice_by_weight(np.diff(Texts.of_bytes(texts).offsets), size or CHUNK_BYTES)


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Return consecutive slices whose total weight, excluding the last item, is below ``limit``."""
    slice_ids = (np.cumsum(weights) - weights) // limit
    boundaries = [*np.flatnonzero(is_first(slice_ids)).tolist(), len(weights)]
    return map(slice, boundaries, boundaries[1:])


class Texts(NamedTuple):
    """Concatenated texts, where text ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_bytes(cls, texts: pa.Array) -> "Texts":
        """Create a zero-copy view of the bytes in a non-null binary Arrow array."""
        texts = texts.cast(pa.large_binary())
        _, offset_buf, data_buf = texts.buffers()
        offsets = np.frombuffer(offset_buf, np.int64)[
            texts.offset : texts.offset + len(texts) + 1
        ]
        values = np.frombuffer(data_buf or b"", np.uint8)
        return cls(values[offsets[0] : offsets[-1]], offsets - offsets[0])

    @classmethod
    def of_characters(cls, texts: Sequence[str]) -> "Texts":
        """Create an instance from the code points of Python strings."""
        values = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")
        return cls(values, lengths_to_offsets([len(text) for text in texts]))

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each position."""
        return np.searchsorted(self.offsets, positions, "right") - 1


def decoded(texts: pa.Array) -> list[str]:
    """Decode binary texts as UTF-8, using the replacement character for invalid bytes."""
    return [text.decode(errors="replace") for text in texts.to_pylist()]


def normalize_code_points(code_points: np.ndarray) -> np.ndarray:
    """Lowercase letters and map non-alphanumerics to spaces. Non-BMP code points are unchanged."""
    return np.where(
        code_points < len(_CASE_FOLD_TABLE),
        _CASE_FOLD_TABLE.take(code_points, mode="clip"),
        code_points,
    )


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def is_first(sorted_values: np.ndarray) -> np.ndarray:
    """Return a mask of the first element in each run of equal values."""
    mask = np.ones(len(sorted_values), bool)
    mask[1:] = sorted_values[1:] != sorted_values[:-1]
    return mask


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. Several times faster than ``np.unique`` for integers."""
    sorted_values = np.sort(values)
    return sorted_values[is_first(sorted_values)]


def find_true_runs(
    mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and ends of maximal runs of true values, split at text boundaries."""
    continues = np.zeros(len(mask) + 1, bool)
    continues[1:-1] = mask[1:] & mask[:-1]
    continues[offsets] = False
    return (
        np.flatnonzero(mask & ~continues[:-1]),
        np.flatnonzero(mask & ~continues[1:]) + 1,
    )


def hash_words(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Split on ASCII whitespace and return the text index and hash of each word, in order."""
    values = texts.values
    starts, ends = find_true_runs(
        (values != SPACE) & ((values < 9) | (values > 13)), texts.offsets
    )
    word_counts = np.diff(np.searchsorted(starts, texts.offsets))
    return np.repeat(np.arange(len(word_counts)), word_counts), hash_spans(
        values, starts, ends
    )


def mix(values: np.ndarray) -> np.ndarray:
    """Hash integers to 64 bits with the SplitMix64 finalizer."""
    bits = values.astype(np.uint64) + _GOLDEN_RATIO_64
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        bits ^= bits >> np.uint64(shift)
        bits *= np.uint64(multiplier)
    return bits ^ (bits >> np.uint64(31))


def hash_spans(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each non-empty span of bytes or code points, such as a word."""
    lengths = ends - starts
    span_positions = concat_ranges(np.zeros_like(starts), lengths)
    terms = mix(
        span_positions << 21 | values[span_positions + np.repeat(starts, lengths)]
    )
    return np.add.reduceat(terms, lengths_to_offsets(lengths)[:-1])


def hash_ngrams(values: np.ndarray, sizes: Sequence[int]) -> Iterator[np.ndarray]:
    """Yield the 32-bit hashes of all n-grams for each n in ``sizes``, in ascending order of n.

    Only the high bits are well mixed.
    """
    hashes = np.ones(len(values) + 1, np.uint32)
    for size in range(1, max(sizes) + 1):
        hashes = hashes[:-1] + values[size - 1 :]
        hashes *= _GOLDEN_RATIO_32
        if size in sizes:
            yield hashes
