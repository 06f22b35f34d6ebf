"""Detect benchmark contamination in documents using approximate string matching.

By the q-gram lemma, a passage of m characters shares at least m + 1 - q(k + 1) q-grams with any
text within edit distance k, and those lie on k + 1 adjacent diagonals of the alignment matrix.
Shared q-grams are therefore counted in overlapping diagonal bands (Rasmussen, Stoye and Myers,
2006), and only bands that reach the threshold are aligned. The filter has no false negatives.

The benchmark is indexed and broadcast in blocks of bounded size. Documents are never shuffled.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    array_sort,
    arrow_udf,
    col,
    concat,
    length,
    pmod,
    signum,
    struct,
    xxhash64,
)

from tillroll.llm import arrays
from tillroll.llm.arrays import SPACE, Texts
from tillroll.llm.shipping import broadcast
from tillroll.llm.tables import to_utf8
from tillroll.sources.scratch import materialize

# Bytes of benchmark text per block. A block's index takes about 30x as much memory.
BLOCK_BYTES = 2**21
# Batch sizes for counting q-gram hits and for aligning candidate bands.
MAX_HITS = 2**19
MAX_ALIGNMENTS = 2**13

_LEAKS_SCHEMA = "array<struct<item_id bigint, edits bigint, start bigint, end bigint>>"
_LEAK_ARROW_TYPE = pa.struct(
    {name: pa.int64() for name in ("item_id", "edits", "start", "end")}
)


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, passage_chars: int = 64, max_edits: int = 6
) -> DataFrame:
    """Add a ``leaks`` column of ``benchmark`` items (item_id, text) with a passage in ``text``.

    Texts are lowercased for comparison, and runs of non-alphanumeric characters are collapsed to
    one space. Each item is split into passages of ``passage_chars`` characters with a stride of a
    quarter of that; the last passage is aligned to the end of the item. A passage matches if it is
    within ``max_edits`` insertions, deletions and substitutions of a substring of the document. A
    shorter item forms a single passage, with one fewer edit allowed per q characters of shortfall,
    where q is ``passage_chars // (max_edits + 2)``. Null items are ignored, as are items under 2q
    characters, which are too short for even an exact match to be meaningful.

    Each leak contains the item_id, the minimum ``edits`` across its passages, and ``start`` and
    ``end`` character offsets spanning all its matches. Leaks are sorted by start. All input rows
    and columns are preserved, except that an existing ``leaks`` column is overwritten. Null and
    empty texts have no leaks. Items with the same id are treated as one item.
    """
    if not 0 <= max_edits <= passage_chars - 2:
        raise ValueError("max_edits must lie between 0 and passage_chars - 2")
    items = benchmark.select(col("item_id").cast("bigint"), to_utf8()).distinct()
    total_bytes = items.agg(F.sum(length("text"))).first()[0] or 0
    block_count = math.ceil(total_bytes / BLOCK_BYTES)
    result = docs.withColumn("leaks", array().cast(_LEAKS_SCHEMA))
    for block_id in range(block_count):
        block = items.filter(
            pmod(xxhash64("item_id"), block_count) == block_id
        ).toArrow()
        index = _PassageIndex(
            block["item_id"].to_pylist(), block["text"], passage_chars, max_edits
        )
        new_leaks = _leaks_column(broadcast(docs.sparkSession, index))
        # Materialize between blocks so that a task never holds two indexes in memory.
        result = materialize(result) if block_id else result
        result = result.withColumn(
            "leaks", array_sort(concat("leaks", new_leaks), _compare_by_start)
        )
    return result


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Drop rows in which ``find_leaks`` detects a leak, leaving the columns unchanged."""
    annotated = find_leaks(
        docs.select("text", struct("*").alias("row")), benchmark, **options
    )
    return annotated.filter(array_size("leaks") == 0).select("row.*")


def _compare_by_start(left: Column, right: Column) -> Column:
    return signum(left["start"] - right["start"]).cast("int")


def _leaks_column(index: Broadcast) -> Column:
    @arrow_udf(_LEAKS_SCHEMA)
    def detect_leaks(texts: pa.Array) -> pa.Array:
        chunks = (
            index.value.leaks(texts[row_slice])
            for row_slice in arrays.slice_by_bytes(texts)
        )
        return pa.array(
            [row for chunk in chunks for row in chunk], pa.list_(_LEAK_ARROW_TYPE)
        )

    return detect_leaks(to_utf8())


def _normalize_texts(texts: pa.Array) -> tuple[Texts, np.ndarray]:
    """Return the normalized, space-padded texts and the original position of each character."""
    padded = Texts.of_characters([f" {text} " for text in arrays.decoded(texts)])
    values = arrays.normalize_code_points(padded.values)
    keep_mask = values != SPACE
    keep_mask[1:] |= values[:-1] != SPACE
    keep_mask[padded.offsets[:-1]] = True
    keep_positions = np.flatnonzero(keep_mask)
    offsets = np.searchsorted(keep_positions, padded.offsets)
    orig_pos = keep_positions - np.repeat(padded.offsets[:-1] + 1, np.diff(offsets))
    return Texts(values[keep_mask], offsets), orig_pos


class _PassageIndex:
    """Passages of a benchmark block, with an inverted index from q-gram hash to positions."""

    def __init__(
        self, ids: Sequence[int], texts: pa.Array, passage_chars: int, max_edits: int
    ):
        self.ids, self.passage_chars = ids, passage_chars
        self.q = q = passage_chars // (max_edits + 2)
        # Bands overlap by half, so any max_edits + 1 adjacent diagonals fit within a single band.
        self.width = 2 * max(max_edits, 1)
        self.items, _ = _normalize_texts(texts)

        stride, passages = max(passage_chars // 4, 1), []
        for first, end in zip(self.items.offsets[:-1] + 1, self.items.offsets[1:] - 1):
            last = max(end - passage_chars, first)
            starts = [*range(first, last, stride), last] if end - first >= 2 * q else []
            passages += [(start, min(start + passage_chars, end)) for start in starts]
        self.starts, self.ends = np.array(passages, np.int64).reshape(-1, 2).T.copy()
        lengths = self.ends - self.starts
        self.budgets = np.minimum(lengths // q - 2, max_edits)
        self.min_hits = int(
            (lengths + 1 - q * (self.budgets + 1)).min(initial=passage_chars)
        )

        self.bits = min(len(self.items.values).bit_length() + 4, 23)
        hashes = self._grams(self.items.values)
        self.places = np.argsort(hashes, kind="stable").astype(np.int32)
        counts = np.bincount(hashes, minlength=2**self.bits)
        self.first_place = arrays.lengths_to_offsets(counts).astype(np.int32)
        self.is_known = counts > 0

    def _grams(self, values: np.ndarray) -> np.ndarray:
        return next(arrays.hash_ngrams(values, [self.q])) >> 32 - self.bits

    def leaks(self, texts: pa.Array) -> list[list[tuple]]:
        docs, orig_pos = _normalize_texts(texts)
        leaks_by_doc = [{} for _ in texts]
        for passage, diagonal, doc in self._candidates(docs):
            edits, end = self._align(docs, passage, diagonal, doc)
            start = end - (self.ends - self.starts)[passage] - edits
            start, end = np.clip(
                [start, end], docs.offsets[doc], docs.offsets[doc + 1] - 1
            )
            item = self.items.owners(self.starts[passage])
            matches = np.stack(
                [doc, item, edits, orig_pos[start].clip(0), orig_pos[end]], axis=1
            )
            for row, item, edits, start, end in matches[
                edits <= self.budgets[passage]
            ].tolist():
                existing = leaks_by_doc[row].get(self.ids[item], (edits, start, end))
                merged = (
                    min(existing[0], edits),
                    min(existing[1], start),
                    max(existing[2], end),
                )
                leaks_by_doc[row][self.ids[item]] = merged
        return [
            [(item_id, *leak) for item_id, leak in row.items()] for row in leaks_by_doc
        ]

    def _candidates(self, docs: Texts) -> Iterator[np.ndarray]:
        """Yield batches of (passage, band's lowest diagonal, document) that pass the filter."""
        for doc_pos, item_pos in self._hits(docs.values):
            for band_shift in (0, self.width // 2):
                passage, diagonal, first_hit = self._dense_bands(
                    doc_pos, item_pos, band_shift
                )
                bands = np.unique(
                    np.stack([passage, diagonal, docs.owners(first_hit)]), axis=1
                )
                for start in range(0, bands.shape[1], MAX_ALIGNMENTS):
                    yield bands[:, start : start + MAX_ALIGNMENTS]

    def _hits(self, values: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield document and item positions of shared q-grams. Batches overlap by over a match."""
        hashes = self._grams(values)
        doc_pos = np.flatnonzero(self.is_known.take(hashes))
        posting_starts = self.first_place[hashes[doc_pos]]
        counts = self.first_place[hashes[doc_pos] + 1] - posting_starts
        for batch in arrays.slice_by_weight(counts, MAX_HITS):
            overlap_end = doc_pos[batch.stop - 1] + self.passage_chars + self.width
            batch = slice(batch.start, np.searchsorted(doc_pos, overlap_end))
            item_pos = self.places[
                arrays.concat_ranges(posting_starts[batch], counts[batch])
            ]
            yield np.repeat(doc_pos[batch], counts[batch]), item_pos

    def _dense_bands(
        self, doc_pos: np.ndarray, place: np.ndarray, band_shift: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return (passage, diagonal, first hit position) for bands that reach ``min_hits``."""
        width = self.width
        band_stride = len(self.items.values) + self.passage_chars
        band, offset_in_band = np.divmod(doc_pos - place + band_shift, width)
        hits = np.sort((band * band_stride + place) * width + offset_in_band)
        cells = hits // width
        lookahead = self.min_hits - 1
        spans = cells[lookahead:] - cells[:-lookahead]
        dense_idx = np.flatnonzero(spans <= self.passage_chars - self.q)

        band, place = np.divmod(cells[dense_idx], band_stride)
        first = np.searchsorted(self.ends, place + spans[dense_idx] + self.q)
        counts = np.maximum(np.searchsorted(self.starts, place, "right") - first, 0)
        diagonal = band * width - band_shift
        doc_pos = diagonal + hits[dense_idx] % width + place
        return (
            arrays.concat_ranges(first, counts),
            diagonal.repeat(counts),
            doc_pos.repeat(counts),
        )

    def _align(
        self, docs: Texts, passage: np.ndarray, diagonal: np.ndarray, doc: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each passage's banded edit distance and the end position of its best match."""
        starts = self.starts[passage]
        lengths = (self.ends - self.starts)[passage]
        doc_pos = (
            diagonal + starts + np.arange(self.passage_chars + self.width)[:, None]
        )
        in_doc = (docs.offsets[doc] <= doc_pos) & (doc_pos < docs.offsets[doc + 1])
        window = docs.values.take(doc_pos, mode="clip") * in_doc
        steps = np.arange(self.width, dtype=np.int32)[:, None]

        costs = np.zeros((self.width, len(passage)), np.int32)
        for row in range(lengths.max()):
            expected_chars = self.items.values.take(starts + row, mode="clip")
            new_costs = costs + (window[row : row + self.width] != expected_chars)
            np.minimum(new_costs[:-1], costs[1:] + 1, out=new_costs[:-1])
            costs = np.where(
                row < lengths, np.minimum.accumulate(new_costs - steps) + steps, costs
            )
        return costs.min(axis=0), diagonal + starts + lengths + costs.argmin(axis=0)
