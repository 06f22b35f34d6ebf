"""Byte-level BPE encoding and decoding with Spark's higher-order functions.

The ranks are embedded in the query plan as a literal, and ``aggregate`` applies the merges to each
word's bytes. Merging is expensive, so words are deduplicated per task: one step splits texts into
words and emits only unseen ones, and a final step expands their token ids to every occurrence.
This needs no shuffle, whereas joining encoded words back would shuffle every corpus word twice.
"""

import heapq
import json
from base64 import b64decode, b64encode
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_min,
    array_remove,
    coalesce,
    col,
    from_json,
    get,
    lit,
    shiftleft,
    shiftright,
    transform,
    when,
)

from tillroll.llm.arrays import Texts, iter_chunks, lengths_to_offsets, concat_ranges
from tillroll.llm.tables import select_texts
from tillroll.llm.words import WORD_PATTERN, WordDictionary, split_words

# ``aggregate`` copies a word on every merge, so longer words use an equivalent heap-based merge.
MAX_FOLDED_BYTES = 256
# A task resets its word dictionary at this size. The token ids take about twice as much memory.
DICTIONARY_BYTES = 2**24
# Bytes of text to split at a time. Each chunk costs one pass over the task's word dictionary.
SPLIT_BYTES = 2**20

# Each pair of adjacent tokens is packed into one integer. From high to low bits: rank, position in
# the word, left id, right id. The minimum is therefore the next pair to merge. The highest id is a
# sentinel for a missing token or rank.
_ID_BITS = 18
_RANK_SHIFT = 8 + 2 * _ID_BITS
_NULL_ID = 2**_ID_BITS - 1
_NUM_BUCKETS = 30_011
_INDEXED_WORDS_SCHEMA = (
    "doc_ids array<bigint>, word_ends binary, numbers binary, known bigint, "
    "new_words array<array<smallint>>, long_words array<binary>"
)


@dataclass(frozen=True)
class Vocabulary:
    """Mapping of tokens to ranks, which also serve as token ids. Must cover all 256 bytes."""

    ranks: Mapping[bytes, int]
    pattern: str = WORD_PATTERN

    def __post_init__(self):
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        if self.size > _NULL_ID:
            raise ValueError(f"ranks must stay below {_NULL_ID}")

    @classmethod
    def load(cls, path: str, pattern: str = WORD_PATTERN) -> "Vocabulary":
        """Load a local rank file with one base64-encoded token and its rank per line."""
        with open(path, "rb") as rank_file:
            entries = [line.split() for line in rank_file if line.strip()]
        return cls({b64decode(token): int(rank) for token, rank in entries}, pattern)

    @property
    def size(self) -> int:
        return max(self.ranks.values()) + 1


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize the full ``text`` of each row, returning ``doc_id`` and the token ``ids``.

    ``packed`` holds the same ids as little-endian 32-bit integers, the format trainers read.
    Within a word, the lowest-ranked pair is merged first, with ties going to the leftmost. No
    special tokens are added. Null or empty text yields no tokens. Duplicate rows and rows with a
    null ``doc_id`` are preserved.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(dict(vocabulary.ranks))
    return (
        select_texts(docs)
        .mapInArrow(
            partial(_index_words, vocabulary.pattern, DICTIONARY_BYTES),
            _INDEXED_WORDS_SCHEMA,
        )
        .withColumn("new_words", encode_words(col("new_words"), vocabulary))
        .mapInArrow(
            partial(_assemble_token_ids, ranks),
            "doc_id bigint, ids array<int>, packed binary",
        )
    )


def decode(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode token ids to bytes, skipping null and unknown ids. A null array returns null."""
    tokens_by_id = [""] * vocabulary.size
    for token, rank in vocabulary.ranks.items():
        tokens_by_id[rank] = b64encode(token).decode()
    tokens = transform(
        ids, lambda x: get(_json_literal(tokens_by_id, "array<binary>"), x)
    )
    # array_join only accepts strings; casting between binary and string preserves the bytes.
    return array_join(tokens.cast("array<string>"), "").cast("binary")


def encode_words(words: Column, vocabulary: Vocabulary) -> Column:
    """Encode an array of words, each an array of byte values, into arrays of token ids."""
    ranks = vocabulary.ranks
    # Spark map lookups are linear scans, so split the rank map into many small hash buckets.
    buckets = [{} for _ in range(_NUM_BUCKETS)]
    for token, rank in ranks.items():
        for left, right in ((token[:i], token[i:]) for i in range(1, len(token))):
            if left in ranks and right in ranks:
                key = ranks[left] << _ID_BITS | ranks[right]
                buckets[key % _NUM_BUCKETS][key] = rank << _RANK_SHIFT
    rank_map = _json_literal(buckets, "array<map<string,bigint>>").cast(
        "array<map<bigint,bigint>>"
    )
    byte_ids = _json_literal(
        [ranks[bytes([byte])] for byte in range(256)], "array<bigint>"
    )

    def encode_with_ranks(table: Column) -> Column:
        def add_rank(pair: Column) -> Column:
            key = pair.bitwiseAND(2 ** (2 * _ID_BITS) - 1)
            return pair + coalesce(
                table[key % _NUM_BUCKETS][key], lit(_NULL_ID << _RANK_SHIFT)
            )

        unmerged = transform(
            words, lambda word: transform(word, lambda byte: byte_ids[byte])
        )
        return transform(unmerged, lambda word: _apply_merges(word, add_rank))

    return _let(rank_map, encode_with_ranks)


def _apply_merges(word: Column, add_rank: Callable[[Column], Column]) -> Column:
    """Apply BPE merges to a word's ids. The accumulator holds the pair ending at each token."""

    def init_pair(right_id: Column, i: Column) -> Column:
        left_id = coalesce(get(word, i - 1), lit(_NULL_ID))
        return _let(
            shiftleft(shiftleft(i, _ID_BITS) + left_id, _ID_BITS) + right_id, add_rank
        )

    def merge_pair(pairs: Column, best_pair: Column) -> Column:
        def replace_token(pair: Column, shift: int) -> Column:
            token = shiftleft(shiftright(best_pair, _RANK_SHIFT), shift)
            return _let(
                pair.bitwiseAND(2**_RANK_SHIFT - 1 - (_NULL_ID << shift)) + token,
                add_rank,
            )

        def update_pair(pair: Column, i: Column) -> Column:
            return (
                when(get(pairs, i + 1) == best_pair, replace_token(pair, 0))
                .when(get(pairs, i - 1) == best_pair, replace_token(pair, _ID_BITS))
                .otherwise(pair)
            )

        merged_pairs = array_remove(transform(pairs, update_pair), best_pair)
        return when(best_pair < _NULL_ID << _RANK_SHIFT, merged_pairs).otherwise(pairs)

    return aggregate(
        word,
        transform(word, init_pair),
        lambda pairs, _: _let(array_min(pairs), partial(merge_pair, pairs)),
        lambda pairs: transform(
            pairs, lambda pair: pair.bitwiseAND(_NULL_ID).cast("int")
        ),
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for reuse in ``body``, by aggregating over an empty array."""
    return aggregate(array(), value, lambda acc, _: acc, lambda acc: body(acc))


def _json_literal(value: Sequence, kind: str) -> Column:
    """Build a large literal from JSON, so it reaches the JVM in one call and is constant-folded."""
    return from_json(lit(json.dumps(value, separators=(",", ":"))), kind)


def _to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def _index_words(
    pattern: str, memory: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Dictionary-encode words, yielding one row per chunk with its indices and unseen words."""
    dictionary = WordDictionary()
    for chunk in iter_chunks(batches, size=min(SPLIT_BYTES, memory)):
        if dictionary.words.nbytes >= memory:
            dictionary = WordDictionary()
        num_known = len(dictionary.words)
        words = split_words(chunk["text"], pattern)
        word_indices = dictionary.number(words.distinct)[words.places]
        new_words = dictionary.words[num_known:]
        values, offsets = Texts.of_bytes(new_words)
        lengths = np.diff(offsets)
        is_short = lengths <= MAX_FOLDED_BYTES
        values = values[is_short.repeat(lengths)].astype(np.int16)
        byte_arrays = _to_list_array(values, lengths_to_offsets(lengths * is_short))
        long_words = new_words.filter(~is_short).to_pylist()
        yield pa.record_batch(
            {
                "doc_ids": _to_list_array(
                    chunk["doc_id"], lengths_to_offsets([len(chunk)])
                ),
                "word_ends": [words.offsets.tobytes()],
                "numbers": [word_indices.tobytes()],
                "known": [num_known],
                "new_words": _to_list_array(
                    byte_arrays, lengths_to_offsets([len(new_words)])
                ),
                "long_words": pa.array([long_words], pa.list_(pa.binary())),
            }
        )
    # The Python worker outlives the task and would otherwise retain the freed hash tables' memory.
    pa.default_memory_pool().release_unused()


def _assemble_token_ids(
    ranks: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Expand word indices to token ids. Chunks arrive in order as there is no upstream shuffle."""
    cached_ids = np.empty(0, np.int32)
    offsets = lengths_to_offsets([])
    for batch in batches:
        for row in batch.to_struct_array():
            num_known = row["known"].as_py()
            if num_known not in (0, len(offsets) - 1):
                raise RuntimeError("the chunks of a task arrived out of order")
            new_ids, lengths = _new_word_token_ids(row, ranks)
            cached_ids = np.concatenate([cached_ids[: offsets[num_known]], new_ids])
            offsets = np.concatenate(
                [offsets[:num_known], offsets[num_known] + lengths_to_offsets(lengths)]
            )

            word_indices = np.frombuffer(row["numbers"].as_buffer(), np.int32)
            starts = offsets[word_indices]
            counts = offsets[word_indices + 1] - starts
            ends = lengths_to_offsets(counts)[
                np.frombuffer(row["word_ends"].as_buffer(), np.int64)
            ]
            token_ids = cached_ids[concat_ranges(starts, counts)].astype("<i4")
            packed = [
                doc_tokens.tobytes() for doc_tokens in np.split(token_ids, ends[1:-1])
            ]
            yield pa.record_batch(
                {
                    "doc_id": row["doc_ids"].values,
                    "ids": _to_list_array(token_ids, ends),
                    "packed": packed,
                }
            )


def _new_word_token_ids(
    row: pa.StructScalar, ranks: Broadcast
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened token ids of a chunk's new words and the token count of each word."""
    words = row["new_words"].values
    if long_words := row["long_words"].as_py():
        long_word_ids = (_merge_by_heap(word, ranks.value) for word in long_words)
        words = pa.array(
            [ids or next(long_word_ids) for ids in words.to_pylist()], words.type
        )
    return words.flatten().to_numpy(), words.value_lengths().to_numpy()


def _merge_by_heap(word: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Apply BPE merges in O(n log n). Tokens are keyed by start offset and pairs by byte span."""
    end_by_start = {start: start + 1 for start in range(len(word))}
    start_by_end = {end: start for start, end in end_by_start.items()}
    heap: list[tuple[int, int, int]] = []

    def push_pair(start: int | None, end: int | None) -> None:
        if start is not None and end is not None and word[start:end] in ranks:
            heapq.heappush(heap, (ranks[word[start:end]], start, end))

    for start in range(len(word) - 1):
        push_pair(start, start + 2)
    while heap:
        _, start, end = heapq.heappop(heap)
        if end_by_start.get(middle := end_by_start.get(start)) == end:
            del end_by_start[middle]
            end_by_start[start], start_by_end[end] = end, start
            push_pair(start_by_end.get(start), end)
            push_pair(start, end_by_start.get(end))
    return [ranks[word[start:end]] for start, end in end_by_start.items()]
