"""Minimizer-based suffix sampling for finding all repeated substrings of a fixed length.

Each window of ``length`` bytes uses one of its first ``reach`` positions as its anchor (minimizer):
the one whose core, the next ``length - reach + 1`` bytes, has the lowest hash. This depends only on
the window's content, so identical windows have anchors at the same offset and their suffixes sort
together. Adjacent windows usually share an anchor, giving about two anchors per ``reach`` bytes.
"""

from collections.abc import Container, Iterator
from dataclasses import dataclass
from typing import NamedTuple
from zlib import crc32

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tillroll.llm.arrays import Texts, is_first, mix, concat_ranges

# Each split of a hot core divides the reach by this factor, which lengthens the core.
SPLIT_FACTOR = 4
# Fingerprints are only a prefilter for anchors, so collisions add work but don't affect correctness.
FINGERPRINT_BITS = 48


class Anchors(NamedTuple):
    """Per-anchor arrays: text index, index within the text, position, first/last window start."""

    owner: np.ndarray
    number: np.ndarray
    position: np.ndarray
    first: np.ndarray
    last: np.ndarray


@dataclass(frozen=True)
class AnchorSampler:
    """Select anchors for sliding windows of ``length`` bytes.

    An anchor's context is a ``(suffix, before, reach)`` tuple. ``suffix`` runs from the anchor to
    the end of its last window, ``before`` runs backwards to the start of its first window, and
    ``reach`` determines the core length. A window starting n bytes before the anchor consists of n
    bytes from ``before`` and the rest from ``suffix``.
    """

    length: int

    @property
    def reach(self) -> int:
        """Candidate positions per window: a power of two that keeps the core above length / 3."""
        return 1 << max(self.length * 2 // 3, 1).bit_length() - 1

    @property
    def core_size(self) -> int:
        return self.length - self.reach + 1

    def splittable_reaches(self) -> Iterator[int]:
        reach = self.reach
        while reach > 1:
            yield reach
            reach //= SPLIT_FACTOR

    def core_hash(self, suffix: bytes, reach: int) -> int:
        return crc32(suffix[: self.length - reach + 1])

    def anchors(self, texts: Texts) -> Anchors:
        hashes = _rolling_hashes(texts.values, self.core_size)
        rolling_min = hashes.astype(np.int64) << 31 | np.arange(len(hashes))
        for power in range(self.reach.bit_length() - 1):
            rolling_min = np.minimum(
                rolling_min[: -(1 << power)], rolling_min[1 << power :]
            )
        window_counts = np.maximum(np.diff(texts.offsets) - self.length + 1, 0)
        starts = concat_ranges(texts.offsets[:-1], window_counts)
        minimizers = rolling_min[starts]
        is_run_start = is_first(minimizers)
        first = starts[is_run_start]
        last = starts[np.roll(is_run_start, -1)]
        text_index = texts.owners(first)
        anchor_index = np.arange(len(text_index)) - np.searchsorted(
            text_index, text_index
        )
        return Anchors(
            text_index,
            anchor_index,
            minimizers[is_run_start] & (2**31 - 1),
            first,
            last,
        )

    def fingerprints(self, texts: Texts, positions: np.ndarray) -> np.ndarray:
        """Hash the core at each position."""
        size = self.core_size
        cores = np.zeros((len(positions), size + -size % 8), np.uint8)
        if len(positions):
            cores[:, :size] = sliding_window_view(texts.values, size)[positions]
        hashes = np.zeros(len(positions), np.uint64)
        for word in cores.view("<u8").T:
            hashes = mix(hashes ^ word)
        return (hashes >> np.uint64(64 - FINGERPRINT_BITS)).astype(np.int64)

    def contexts(
        self, texts: Texts, anchors: Anchors
    ) -> Iterator[tuple[bytes, bytes, int]]:
        data = texts.values.tobytes()
        length = self.length
        reach = self.reach
        offsets = (
            array.tolist() for array in (anchors.position, anchors.first, anchors.last)
        )
        for position, first, last in zip(*offsets):
            yield data[position : last + length], data[first:position][::-1], reach

    def split(
        self, context: tuple[bytes, bytes, int], hot_hashes: Container[int]
    ) -> list[tuple[int, tuple[bytes, bytes, int]]]:
        """Recursively split a hot core's windows across anchors with longer cores until none is hot.

        Returns (shift, context) pairs, where shift is the distance before the original anchor. A
        window's new anchor still depends only on its content. In the worst case the core is the
        whole window, and all its copies are deduplicated.
        """
        suffix, before, reach = context
        if reach == 1 or self.core_hash(suffix, reach) not in hot_hashes:
            return [(0, context)]
        reach = max(reach // SPLIT_FACTOR, 1)
        min_shift, parts = self.length - len(suffix), []
        for shift in range(min_shift // reach * reach, len(before) + 1, reach):
            new_suffix = (before[:shift][::-1] + suffix)[: self.length]
            new_context = new_suffix, before[shift : shift + reach - 1], reach
            parts += [
                (shift + delta, part)
                for delta, part in self.split(new_context, hot_hashes)
            ]
        return parts


def _rolling_hashes(values: np.ndarray, size: int) -> np.ndarray:
    """Compute a 32-bit hash of the ``size`` bytes at every position using prefix doubling."""
    hashes, prefix_len = values.astype(np.uint32), 1
    while prefix_len < size:
        step = min(prefix_len, size - prefix_len)
        hashes = (
            hashes[:-step] * np.uint32(0x9E3779B1 + 0x1234 * prefix_len) + hashes[step:]
        )
        hashes ^= hashes >> np.uint32(15)
        prefix_len += step
    return hashes
