"""Build the nodes, edges and features of the PII tagger's conditional random field from text."""

from collections.abc import Mapping, Sequence
from functools import reduce

import numpy as np

from tillroll.llm import arrays
from tillroll.llm.arrays import SPACE, Texts, mix
from tillroll.llm.pii_patterns import PATTERN_KINDS, Span
from tillroll.llm.skip_chain import Graph

# Minimum token length for skip edges, since shorter tokens recur by chance.
MIN_MENTION_CHARS = 3
# A feature's value is divided by the number of a word's mentions that share it, up to this cap.
SHARING_MENTIONS = 12
# Maximum gap for a chain edge, in characters. Chain edges never cross a line break.
MAX_GAP = 2

_LOWER, _CAPITAL, _DIGIT = np.uint8([1, 2, 4])
_LENGTH_CLASSES = (3, 5, 10, 20, 32)
_LINE_FEED = ord("\n")


class TokenGraph:
    """Token graph for a batch of texts. Tokens are runs of letters, digits and underscores.

    A token is a node if it contains an uppercase letter or a digit, or overlaps one of the pattern
    ``matches``. ``rows``, ``starts``, ``ends`` and ``is_matched`` have one entry per node, with
    offsets relative to the node's text.
    """

    def __init__(self, strings: Sequence[str], matches: Sequence[Sequence[Span]]):
        self._texts = texts = Texts.of_characters([f"{text}\n" for text in strings])
        normalized = arrays.normalize_code_points(texts.values)
        in_token = (normalized != SPACE) | (texts.values == ord("_"))
        self._starts, self._ends = starts, ends = arrays.find_true_runs(
            in_token, texts.offsets
        )
        self._rows = texts.owners(starts)
        self._words = arrays.hash_spans(normalized, starts, ends)

        is_digit = (texts.values >= ord("0")) & (texts.values <= ord("9"))
        char_classes = np.where(normalized == texts.values, _LOWER, _CAPITAL) * in_token
        char_classes[is_digit] = _DIGIT
        first_class, char_classes[starts] = char_classes[starts], 0
        tail_classes = np.bitwise_or.reduceat(char_classes, starts)
        self._shapes = first_class << 3 | tail_classes

        in_match = self._painted(matches, dict.fromkeys(PATTERN_KINDS, 1)) & in_token
        is_matched = np.bitwise_or.reduceat(in_match, starts) > 0
        self._nodes = nodes = np.flatnonzero(
            ((first_class | tail_classes) > _LOWER) | is_matched
        )
        self.rows = self._rows[nodes]
        self.is_matched = is_matched[nodes]
        self.starts, self.ends = (
            bounds[nodes] - texts.offsets[self.rows] for bounds in (starts, ends)
        )

    def codes_of(
        self, spans: Sequence[Sequence[Span]], codes: Mapping[str, int]
    ) -> np.ndarray:
        """Return the label code of the span that each node starts in, or 0 if there is none."""
        return self._painted(spans, codes)[self._starts[self._nodes]]

    def graph(self, allowed: np.ndarray) -> Graph:
        """Build the graph: chain edges link adjacent nodes, and skip edges successive mentions."""
        is_long = self.ends - self.starts >= MIN_MENTION_CHARS
        mention_keys = np.where(
            is_long, self._word_in_text()[self._nodes], mix(self._nodes)
        )
        order = np.argsort(mention_keys, kind="stable")
        has_next_mention = mention_keys[order[1:]] == mention_keys[order[:-1]]
        chain_edges, skip_edges = successors = np.full((2, len(mention_keys)), -1)
        skip_edges[order[:-1][has_next_mention]] = order[1:][has_next_mention]

        first_char, last_char, gap_width = self._gap(1)
        is_close = (
            (first_char != _LINE_FEED)
            & (last_char != _LINE_FEED)
            & (gap_width <= MAX_GAP)
        )
        chain_sources = np.flatnonzero(is_close[:-1] & (np.diff(self._nodes) == 1))
        chain_edges[chain_sources] = chain_sources + 1
        skip_edges[skip_edges == chain_edges] = -1

        # Downweight features repeated across a word's mentions to avoid double-counting evidence.
        features = self._features()
        feature_keys = features + mix(mention_keys)
        _, inverse, counts = np.unique(
            feature_keys, return_inverse=True, return_counts=True
        )
        weights = (1 / np.minimum(counts, SHARING_MENTIONS)).astype(np.float32)
        return Graph(
            features, weights[inverse].reshape(features.shape), allowed, successors
        )

    def _features(self) -> np.ndarray:
        """Return the hashed node features, one row per feature template."""
        words = {offset: self._nearby(self._words, offset) for offset in range(-2, 3)}
        previous_shape, shape = (
            self._nearby(self._shapes, offset) for offset in (-1, 0)
        )
        previous_gap = reduce(_combine_hashes, self._gap(-1))
        word_keys = self._word_in_text()
        non_node_keys = np.sort(
            np.append(np.delete(word_keys, self._nodes), np.uint64(2**64 - 1))
        )
        node_keys = word_keys[self._nodes]
        occurs_as_non_node = (
            non_node_keys[np.searchsorted(non_node_keys, node_keys)] == node_keys
        )
        templates = (
            *(words[offset] for offset in range(-1, 3)),
            previous_shape,
            _combine_hashes(words[-2], previous_shape),
            previous_gap,
            _combine_hashes(words[-1], previous_gap),
            _combine_hashes(words[-1], words[-2]),
            shape,
            _combine_hashes(
                shape, np.digitize(self.ends - self.starts, _LENGTH_CLASSES)
            ),
            _combine_hashes(shape, occurs_as_non_node),
        )
        return np.stack(templates) + mix(np.arange(len(templates)))[:, None]

    def _word_in_text(self) -> np.ndarray:
        return self._words + self._rows.astype(np.uint64)

    def _neighbours(self, offset: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the token index at ``offset`` from each node, and whether it is in that text."""
        token_idx = np.clip(self._nodes + offset, 0, len(self._words) - 1)
        return token_idx, (token_idx == self._nodes + offset) & (
            self._rows[token_idx] == self.rows
        )

    def _nearby(self, token_values: np.ndarray, offset: int) -> np.ndarray:
        token_idx, exists = self._neighbours(offset)
        return token_values[token_idx].astype(np.uint64) * exists

    def _gap(self, direction: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return (first char, last char, width) of the gap to the prior (-1) or next (1) token."""
        token_idx, exists = self._neighbours(direction)
        start = self._ends[np.minimum(token_idx, self._nodes)]
        end = self._starts[np.maximum(token_idx, self._nodes)]
        first_char, last_char = np.where(
            exists, self._texts.values[np.stack([start, end - 1])], _LINE_FEED
        )
        return first_char, last_char, np.where(exists, np.minimum(end - start, 4), 1)

    def _painted(
        self, spans: Sequence[Sequence[Span]], codes: Mapping[str, int]
    ) -> np.ndarray:
        char_labels = np.zeros(len(self._texts.values), np.uint8)
        for text_offset, text_spans in zip(self._texts.offsets.tolist(), spans):
            for kind, start, end in text_spans:
                char_labels[text_offset + start : text_offset + end] = codes.get(
                    kind, 0
                )
        return char_labels


def _combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return mix(left) + right.astype(np.uint64)
