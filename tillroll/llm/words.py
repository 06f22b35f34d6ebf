"""Pre-tokenize texts into words and dictionary-encode the distinct words seen by a task."""

from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from tillroll.llm.arrays import SPACE, Texts, decoded, lengths_to_offsets, concat_ranges

# Pre-tokenization pattern used by the byte-level tokenizers of the GPT-2 family.
WORD_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Lookup table of the bytes that can start a UTF-8 whitespace character.
_IS_WHITESPACE_LEAD_BYTE = np.isin(
    np.arange(256), [*range(SPACE + 1), 0xC2, 0xE1, 0xE2, 0xE3]
)


class EncodedWords(NamedTuple):
    """Text ``i`` consists of the ``distinct`` words at ``places[offsets[i]:offsets[i + 1]]``."""

    distinct: pa.Array
    places: np.ndarray
    offsets: np.ndarray


def split_words(texts: pa.Array, pattern: str = WORD_PATTERN) -> EncodedWords:
    """Return the dictionary-encoded matches of ``pattern`` in non-null binary texts.

    Invalid UTF-8 is decoded as the replacement character. Regex matching is slow, so for
    ``WORD_PATTERN`` the texts are first split at guaranteed word boundaries, and only the distinct
    segments are matched.
    """
    if pattern != WORD_PATTERN:
        return _find_matches(texts, pattern)
    flat = Texts.of_bytes(pa.array(decoded(texts), pa.large_binary()))
    is_boundary = _safe_split_mask(flat)
    is_boundary[flat.offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    segments = _split_at_offsets(boundaries, flat.values).dictionary_encode()

    # Segments that start at a safe boundary can be concatenated, so one regex call covers thousands.
    unique = Texts.of_bytes(segments.dictionary)
    batch_offsets = unique.offsets[
        (unique.offsets == 0) | ~_safe_split_mask(unique)[unique.offsets]
    ]
    words, word_ids, _ = _find_matches(
        _split_at_offsets(batch_offsets, unique.values), pattern
    )
    segment_starts = np.searchsorted(
        lengths_to_offsets(pc.binary_length(words).to_numpy()[word_ids]), unique.offsets
    )

    segment_ids = segments.indices.to_numpy()
    word_counts = np.diff(segment_starts)[segment_ids]
    offsets = lengths_to_offsets(word_counts)[np.searchsorted(boundaries, flat.offsets)]
    return EncodedWords(
        words,
        word_ids[concat_ranges(segment_starts[segment_ids], word_counts)],
        offsets,
    )


def _find_matches(texts: pa.Array, pattern: str) -> EncodedWords:
    find_all = regex.compile(pattern).findall
    matches = [find_all(text, concurrent=False) for text in decoded(texts)]
    words = pa.array(
        list(chain.from_iterable(matches)), pa.binary()
    ).dictionary_encode()
    return EncodedWords(
        words.dictionary,
        words.indices.to_numpy(),
        lengths_to_offsets(list(map(len, matches))),
    )


def _safe_split_mask(texts: Texts) -> np.ndarray:
    """Mark each space that is followed, in the same text, by a byte that cannot start whitespace."""
    mask = np.zeros(len(texts.values) + 1, bool)
    spaces = np.flatnonzero(texts.values[:-1] == SPACE)
    mask[spaces] = ~_IS_WHITESPACE_LEAD_BYTE[texts.values[spaces + 1]]
    mask[texts.offsets - 1] = False
    return mask


def _split_at_offsets(offsets: np.ndarray, values: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


class WordDictionary:
    """Assigns IDs to words in first-seen order, with four bytes of overhead per word."""

    def __init__(self):
        self.words = pa.array([], pa.binary())

    def number(self, distinct_words: pa.Array) -> np.ndarray:
        """Return the IDs of ``distinct_words``, appending unseen words to ``words``."""
        # Look up the known words in the input, not the reverse, to keep the hash table small.
        positions = pc.index_in(self.words, distinct_words).fill_null(-1).to_numpy()
        matched_ids = np.flatnonzero(positions >= 0)
        word_ids = np.full(len(distinct_words), -1, np.int32)
        word_ids[positions[matched_ids]] = matched_ids
        new_positions = np.flatnonzero(word_ids < 0)
        word_ids[new_positions] = len(self.words) + np.arange(len(new_positions))
        self.words = pa.concat_arrays([self.words, distinct_words.take(new_positions)])
        return word_ids
