"""Word shingle sets: exact Jaccard comparison, MinHash LSH banding and bitmap filtering."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tillroll.llm.arrays import Texts, distinct, is_first, mix, hash_words

NUM_BINS = 256
# Maximum false negative rate for a pair at the threshold. The longest bands that meet it are used.
MISS_RATE = 1e-5
# Minimum bitmap bits per shingle. With more bits, fewer differences cancel out in collisions.
BITS_PER_SHINGLE = 6


def _build_probe_orders() -> np.ndarray:
    """Build a [donor, bin] table packing the donor's random probe rank with its index."""
    random_keys = mix(np.arange(NUM_BINS * NUM_BINS)).reshape(NUM_BINS, NUM_BINS)
    np.fill_diagonal(random_keys, 0)
    probe_ranks = random_keys.argsort(axis=0).argsort(axis=0)
    return (probe_ranks * NUM_BINS + np.arange(NUM_BINS)[:, None]).astype(np.uint16)


_PROBE_ORDERS = _build_probe_orders()


def minhash_signature(hashes: np.ndarray) -> np.ndarray:
    """Compute the MinHash signature of a sorted set of hashes.

    Uses one-permutation hashing with optimal densification (Shrivastava, 2017). The hash range is
    split into bins, and each keeps its minimum value. An empty bin probes the others in its own
    order, which is the same for all sets, and copies the value of the first non-empty one.
    """
    bins = (hashes // np.uint64(2**64 // NUM_BINS)).astype(np.intp)
    is_bin_start = is_first(bins)
    bin_minima = np.zeros(NUM_BINS, np.uint64)
    bin_minima[bins[is_bin_start]] = hashes[is_bin_start]
    return bin_minima[
        _PROBE_ORDERS[bins[is_bin_start]].min(axis=0, initial=NUM_BINS * NUM_BINS - 1)
        % NUM_BINS
    ]


@dataclass(frozen=True)
class Shingling:
    """Near-duplicate matching with shingle size ``words`` and Jaccard threshold ``percent``.

    Text is split on ASCII whitespace, and only A-Z are lowercased. A text shorter than the shingle
    size forms a single shingle.
    """

    words: int
    percent: int

    def __post_init__(self):
        if self.words < 1 or not 10 <= self.percent <= 100:
            raise ValueError(
                "shingles need a word or more, and a threshold from 10 to 100 percent"
            )

    def exact_set(self, text: bytes) -> set[tuple[bytes, ...]]:
        words = text.lower().split()
        return set(
            zip(*(words[offset:] for offset in range(min(self.words, len(words)))))
        )

    def are_alike(self, left: set, right: set) -> bool:
        intersection_size = len(left & right)
        return 100 * intersection_size >= self.percent * (
            len(left) + len(right) - intersection_size
        )

    def hashed_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's shingle set as sorted 64-bit hashes."""
        lowercased = pa.array(
            [text.lower() for text in texts.to_pylist()], pa.large_binary()
        )
        row_idx, word_hashes = hash_words(Texts.of_bytes(lowercased))
        hashes = word_hashes.copy()
        for offset in range(1, self.words):
            hashes = mix(hashes)
            hashes[:-offset] += word_hashes[offset:] * (
                row_idx[offset:] == row_idx[:-offset]
            )
        hashes_by_text = np.split(
            mix(hashes), np.searchsorted(row_idx, np.arange(1, len(texts)))
        )
        return [
            distinct(shingles[: max(len(shingles) - self.words + 1, 1)])
            for shingles in hashes_by_text
        ]

    @property
    def band_length(self) -> int:
        def false_negative_rate(length: int) -> float:
            return (1 - (self.percent / 100) ** length) ** (NUM_BINS // length)

        return max(
            length
            for length in range(1, NUM_BINS + 1)
            if false_negative_rate(length) <= MISS_RATE
        )

    def buckets(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Return each set's LSH bucket keys, one per band of its MinHash signature."""
        num_bands = NUM_BINS // self.band_length
        signatures = np.stack(
            [minhash_signature(hashes) for hashes in shingle_sets]
        ) + mix(np.arange(NUM_BINS))
        signatures = mix(signatures[:, : num_bands * self.band_length]).reshape(
            len(shingle_sets), num_bands, -1
        )
        return signatures.sum(axis=2).view(np.int64)

    def may_be_alike(self, left: "Bitmap", right: "Bitmap") -> float | None:
        """Return an upper bound on Jaccard similarity, or None if it is below the threshold."""
        total_size = left.size + right.size
        min_difference = left.least_difference(right)
        if 100 * (total_size - min_difference) < self.percent * (
            total_size + min_difference
        ):
            return None
        return (total_size - min_difference) / (total_size + min_difference)


class Bitmap:
    """An XOR sketch of a set, where each element flips one bit (Sandes, Teodoro and Melo, 2020).

    Common elements cancel out between two bitmaps, so each differing bit implies at least one
    element in the symmetric difference.
    """

    def __init__(self, size: int, data: bytes):
        self.size = size
        self.width = 8 * len(data)
        self.bits = int.from_bytes(data, "little")

    @staticmethod
    def data_of(hashes: np.ndarray) -> bytes:
        width = max(1 << (BITS_PER_SHINGLE * len(hashes)).bit_length(), 256)
        flip_counts = np.bincount(
            (hashes % np.uint64(width)).astype(np.intp), minlength=width
        )
        return np.packbits(flip_counts & 1, bitorder="little").tobytes()

    def least_difference(self, other: "Bitmap") -> int:
        """Return a lower bound on the size of the two sets' symmetric difference."""
        if self.width < other.width:
            return other.least_difference(self)
        bits, width = self.bits, self.width
        while width > other.width:
            width //= 2
            bits = bits >> width ^ bits & (1 << width) - 1
        return max((bits ^ other.bits).bit_count(), abs(self.size - other.size))
