"""Exact substring deduplication using a distributed suffix sort.

1. Only suffixes at anchor positions are sorted, which still finds every repeat (see ``anchors``).
   As in the string sorter of Bingmann, Sanders and Schimek (2020), fingerprints are exchanged
   first, so a suffix whose prefix is unique in the corpus is never shuffled.
2. Each task sorts its suffixes and emits one front-coded run per bucket. Suffixes with the same
   core go to the same bucket.
3. A loser tree merges each bucket's runs into its part of the suffix array, along with the longest
   common prefix (LCP) lengths of adjacent suffixes. These identify duplicate windows, and all but
   the earliest occurrence are removed.

Two measures keep frequent passages from skewing the buckets: identical copies are deduplicated
map-side, and a phrase that occurs in many distinct contexts is partitioned by context.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from io import BytesIO

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    expr,
    pmod,
    shiftright,
    struct,
    xxhash64,
)

from tillroll.llm.anchors import Anchors, AnchorSampler
from tillroll.llm.arrays import Texts, iter_chunks, lengths_to_offsets
from tillroll.llm.suffix_runs import (
    Entry,
    front_encode,
    front_decode,
    merge_runs,
    prefix_classes,
)
from tillroll.llm.tables import join_by_id, deduplicate_texts_by_id
from tillroll.scaling.expansion import repartition_evenly
from tillroll.session import get_shuffle_parallelism
from tillroll.sources.scratch import discarding_steps, materialize

# Input bytes per bucket. If all of it is shuffled, a bucket needs about 20x this much memory.
BUCKET_TEXT_BYTES = 2**22
# Number of suffixes a task buffers before sorting and flushing them.
RUN_SIZE = 200_000
# Sample one in N documents to size the buckets and detect hot cores. Does not affect the result.
SAMPLED_ONE_IN = 50
# Minimum distinct contexts in the sample for a core to be hot. The hottest cores are split.
HOT_CONTEXTS = 20
MAX_HOT_CORES = 100_000

_RUNS_SCHEMA = "bucket int, run binary, settled binary"
_SPAN_SCHEMA = "start bigint, end bigint"
# Per-suffix header: LCP length, tail length, left context length, document ID and position.
_HEADER = np.dtype("<i2, <i2, <i2, <i8, <i4")


def remove_repeats(docs_df: DataFrame, length: int = 100) -> DataFrame:
    """Remove from ``text`` every substring of ``length`` bytes that has an earlier occurrence.

    Occurrences are ordered by ``doc_id``, then by offset. They may overlap, never cross documents,
    and are matched against the original input. The result is exact.

    Returns one row per document with ``doc_id``, ``n_bytes``, the ``removed`` byte spans as
    half-open (start, end) ranges, and the ``kept`` bytes, which may contain partial UTF-8
    characters. Null text is treated as empty. Rows with a null ID are dropped, and duplicate IDs
    keep the lexicographically greatest text.
    """
    if not 1 <= length < 2**15:
        raise ValueError("length must lie between 1 and 32767")
    sampling = AnchorSampler(length)
    texts_df = deduplicate_texts_by_id(docs_df)
    buckets, hot = _plan_buckets(texts_df, sampling)
    hot = docs_df.sparkSession.sparkContext.broadcast(hot)

    annotated_df = join_by_id(
        texts_df,
        materialize(_find_unique_anchors(texts_df, sampling)),
        "doc_id",
        "left",
    )
    # Map-side deduplication and bucket assignment depend on row order. Sort so that a retried task
    # produces identical output, since some buckets may already have fetched the first attempt's.
    sorted_df = annotated_df.sortWithinPartitions("doc_id")
    runs_df = sorted_df.mapInArrow(
        partial(_build_sorted_runs, sampling, buckets, hot, RUN_SIZE), _RUNS_SCHEMA
    )
    repeats_df = (
        repartition_evenly(runs_df, "bucket")
        .groupBy("bucket")
        .applyInArrow(
            lambda table: _find_bucket_repeats(table, length),
            f"doc_id bigint, {_SPAN_SCHEMA}",
        )
        .groupBy("doc_id")
        .agg(collect_list(struct("start", "end")).alias("spans"))
    )
    output_schema = f"doc_id bigint, n_bytes bigint, removed array<struct<{_SPAN_SCHEMA}>>, kept binary"
    return join_by_id(texts_df, repeats_df, "doc_id", "left").mapInArrow(
        _remove_spans, output_schema
    )


def _plan_buckets(
    texts_df: DataFrame, sampling: AnchorSampler
) -> tuple[int, frozenset[int]]:
    """Return the bucket count and the hashes of hot cores that would overflow a bucket."""
    spark = texts_df.sparkSession
    hot: frozenset[int] = frozenset()
    with discarding_steps(spark):
        sample_df = materialize(
            texts_df.filter(pmod(xxhash64("doc_id"), SAMPLED_ONE_IN) == 0)
        )
        estimated_bytes = SAMPLED_ONE_IN * (
            sample_df.agg(F.sum(F.length("text"))).first()[0] or 0
        )
        for reach in sampling.splittable_reaches():
            extract_cores = partial(_extract_cores, sampling, hot, reach)
            hottest_cores = (
                sample_df.mapInArrow(extract_cores, "core bigint, context binary")
                .groupBy("core")
                .agg(count_distinct(xxhash64("context")).alias("contexts"))
                .filter(col("contexts") >= HOT_CONTEXTS)
                .orderBy(desc("contexts"), "core")
                .take(MAX_HOT_CORES)
            )
            if not hottest_cores:
                break
            hot |= {row.core for row in hottest_cores}
    return (
        max(
            math.ceil(estimated_bytes / BUCKET_TEXT_BYTES),
            8 * get_shuffle_parallelism(spark),
        ),
        hot,
    )


def _extract_cores(
    sampling: AnchorSampler,
    hot: frozenset[int],
    reach: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the core hash and context of anchors with this ``reach`` after splitting hot cores."""
    schema = pa.schema({"core": pa.int64(), "context": pa.binary()})
    for chunk in iter_chunks(batches):
        texts = Texts.of_bytes(chunk["text"])
        records = [
            {
                "core": sampling.core_hash(suffix, reach),
                "context": suffix + left_context,
            }
            for context in sampling.contexts(texts, sampling.anchors(texts))
            for _, (suffix, left_context, anchor_reach) in sampling.split(context, hot)
            if anchor_reach == reach
        ]
        yield pa.RecordBatch.from_pylist(records, schema)


def _find_unique_anchors(texts_df: DataFrame, sampling: AnchorSampler) -> DataFrame:
    """Return a bitset per document, as 64-bit words, of the anchors whose core is globally unique.

    Finding unique anchors instead of shared ones avoids a join: the aggregates of a single-row
    group identify that row.
    """

    def compute_fingerprints(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            texts = Texts.of_bytes(chunk["text"])
            anchors = sampling.anchors(texts)
            yield pa.record_batch(
                {
                    "fingerprint": sampling.fingerprints(texts, anchors.position),
                    "doc_id": chunk["doc_id"].to_numpy()[anchors.owner],
                    "number": anchors.number.astype(np.int32),
                }
            )

    return (
        texts_df.mapInArrow(
            compute_fingerprints, "fingerprint bigint, doc_id bigint, number int"
        )
        .groupBy("fingerprint")
        .agg(
            count("*").alias("count"),
            *[F.min(c).alias(c) for c in ("doc_id", "number")],
        )
        .filter(col("count") == 1)
        .groupBy("doc_id", shiftright("number", 6).alias("word"))
        .agg(expr("bit_or(shiftleft(1L, number % 64))").alias("bits"))
        .groupBy("doc_id")
        .agg(collect_list(struct("word", "bits")).alias("unique"))
    )


def _flatten_struct_lists(lists: pa.ListArray) -> tuple[np.ndarray, ...]:
    """Flatten lists of structs into row indices and one array per field. Nulls count as empty."""
    lengths = lists.value_lengths().fill_null(0).to_numpy()
    fields = (field.to_numpy() for field in lists.flatten().flatten())
    return np.repeat(np.arange(len(lists)), lengths), *fields


def _find_shared_anchors(
    sampling: AnchorSampler, texts: Texts, unique_bitsets: pa.ListArray
) -> Anchors:
    anchors = sampling.anchors(texts)
    row_idx, word_idx, bits = _flatten_struct_lists(unique_bitsets)
    entry_idx, bit_idx = np.nonzero(bits[:, None] >> np.arange(64) & 1)
    is_shared = np.ones(len(anchors.owner), bool)
    is_shared[
        (np.searchsorted(anchors.owner, row_idx) + 64 * word_idx)[entry_idx] + bit_idx
    ] = False
    return Anchors(*(column[is_shared] for column in anchors))


def _build_sorted_runs(
    sampling: AnchorSampler,
    buckets: int,
    hot: Broadcast,
    run_size: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield sorted runs of each context's earliest occurrence, with duplicates in ``settled``."""
    earliest_by_context = {}
    settled = []
    hot_cores = hot.value
    for chunk in iter_chunks(batches):
        texts = Texts.of_bytes(chunk["text"])
        anchors = _find_shared_anchors(sampling, texts, chunk["unique"])
        doc_ids = chunk["doc_id"].to_numpy()[anchors.owner].tolist()
        positions = (anchors.position - texts.offsets[anchors.owner]).tolist()
        for full_context, doc_id, position in zip(
            sampling.contexts(texts, anchors), doc_ids, positions
        ):
            for shift, context in sampling.split(full_context, hot_cores):
                location = doc_id, position - shift
                existing = earliest_by_context.setdefault(context, location)
                if existing is not location:
                    earliest_by_context[context], (later_id, later_pos) = sorted(
                        (existing, location)
                    )
                    _add_span(
                        settled,
                        later_id,
                        later_pos - len(context[1]),
                        later_pos + len(context[0]),
                    )
        if len(earliest_by_context) + len(settled) >= run_size:
            yield _build_run_batch(sampling, buckets, earliest_by_context, settled)
            earliest_by_context, settled = {}, []
    if earliest_by_context:
        yield _build_run_batch(sampling, buckets, earliest_by_context, settled)


def _add_span(spans: list[list[int]], doc_id: int, start: int, end: int) -> None:
    """Append a span or extend the last one, so a duplicate passage of any length is one span."""
    if spans and spans[-1][0] == doc_id and spans[-1][1] <= start <= spans[-1][2]:
        spans[-1][2] = max(spans[-1][2], end)
    else:
        spans.append([doc_id, start, end])


def _build_run_batch(
    sampling: AnchorSampler, buckets: int, earliest_by_context: dict, settled: list
) -> pa.RecordBatch:
    """Build one sorted run per bucket and distribute the ``settled`` spans evenly across them."""
    entries_by_bucket = defaultdict(list)
    for (suffix, left_context, reach), location in earliest_by_context.items():
        entries_by_bucket[sampling.core_hash(suffix, reach) % buckets].append(
            (suffix, left_context, *location)
        )
    settled_chunks = np.array_split(np.array(settled, np.int64), len(entries_by_bucket))
    return pa.record_batch(
        {
            "bucket": pa.array(list(entries_by_bucket), pa.int32()),
            "run": [_serialize_run(sorted(run)) for run in entries_by_bucket.values()],
            "settled": [chunk.tobytes() for chunk in settled_chunks],
        }
    )


def _serialize_run(entries: list[tuple[bytes, bytes, int, int]]) -> bytes:
    """Serialize and compress a run: entry count, per-suffix headers, tails, then left contexts."""
    suffixes, left_contexts, doc_ids, positions = zip(*entries)
    lcps, tails = front_encode(suffixes)
    headers = zip(lcps, map(len, tails), map(len, left_contexts), doc_ids, positions)
    parts = [
        len(entries).to_bytes(4, "little"),
        np.fromiter(headers, _HEADER),
        *tails,
        *left_contexts,
    ]
    return zstandard.compress(b"".join(parts), level=1)


def _deserialize_run(run: bytes) -> Iterator[Entry]:
    stream = BytesIO(zstandard.decompress(run))
    headers = stream.read(int.from_bytes(stream.read(4), "little") * _HEADER.itemsize)
    lcps, tail_sizes, left_sizes, *location_columns = zip(
        *np.frombuffer(headers, _HEADER).tolist()
    )
    tails = list(map(stream.read, tail_sizes))
    left_contexts = list(map(stream.read, left_sizes))
    return zip(lcps, front_decode(lcps, tails), zip(left_contexts, *location_columns))


def _find_bucket_repeats(bucket: pa.Table, length: int) -> pa.Table:
    """Return a bucket's duplicate spans, merging each anchor's overlapping windows into one."""
    merged = merge_runs([_deserialize_run(run) for run in bucket["run"].to_pylist()])
    lcps, min_shifts, left_contexts, doc_ids, positions = zip(
        *((lcp, length - len(suffix), *payload) for lcp, suffix, payload in merged)
    )
    lcps, min_shifts, doc_ids, positions = map(
        np.array, (lcps, min_shifts, doc_ids, positions)
    )
    max_shifts = np.array([len(left_context) for left_context in left_contexts])
    left_order = sorted(range(len(left_contexts)), key=left_contexts.__getitem__)
    left_lcps = np.array(front_encode([left_contexts[i] for i in left_order])[0])
    left_rank = np.argsort(left_order)
    corpus_order = np.lexsort((positions, doc_ids))

    starts = np.zeros_like(positions)
    ends = np.zeros_like(positions)
    for shift in range(max_shifts.max() + 1):
        candidates = corpus_order[
            ((min_shifts <= shift) & (shift <= max_shifts))[corpus_order]
        ]
        window_keys = prefix_classes(lcps, length - shift)[candidates] * (
            len(doc_ids) + 1
        )
        window_keys += prefix_classes(left_lcps, shift)[left_rank[candidates]]
        duplicates = np.delete(candidates, np.unique(window_keys, return_index=True)[1])
        starts[duplicates] = positions[duplicates] - shift
        ends[duplicates] = np.maximum(ends[duplicates], starts[duplicates] + length)

    settled = np.frombuffer(b"".join(bucket["settled"].to_pylist()), np.int64).reshape(
        -1, 3
    )
    spans = np.hstack([np.stack([doc_ids, starts, ends])[:, ends > 0], settled.T])
    return pa.table(list(spans), ["doc_id", "start", "end"])


def _merge_spans(
    offsets: np.ndarray, row_idx: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort the spans and merge overlapping or adjacent ones within each text."""
    order = np.lexsort((starts, row_idx))
    row_idx = row_idx[order]
    starts = starts[order]
    ends = ends[order]
    # Pad each text by one position so its last span cannot merge with the next text's first.
    base_offsets = offsets[row_idx] + row_idx
    running_max_end = np.maximum.accumulate(base_offsets + ends)
    is_new_span = np.ones(len(row_idx), bool)
    is_new_span[1:] = (base_offsets + starts)[1:] > running_max_end[:-1]
    return (
        row_idx[is_new_span],
        starts[is_new_span],
        (running_max_end - base_offsets)[np.roll(is_new_span, -1)],
    )


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Remove the spans from each text, allocating only one copy of the retained bytes."""
    for chunk in iter_chunks(batches):
        values, offsets = Texts.of_bytes(chunk["text"])
        row_idx, starts, ends = _merge_spans(
            offsets, *_flatten_struct_lists(chunk["spans"])
        )
        spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
        span_offsets = np.searchsorted(row_idx, np.arange(len(offsets))).astype(
            np.int32
        )

        kept_ranges = zip(
            [0, *(offsets[row_idx] + ends)], [*(offsets[row_idx] + starts), len(values)]
        )
        kept_bytes = np.concatenate([values[start:end] for start, end in kept_ranges])
        kept_offsets = (
            offsets - lengths_to_offsets(ends - starts)[span_offsets]
        ).astype(np.int32)
        buffers = [None, pa.py_buffer(kept_offsets), pa.py_buffer(kept_bytes)]
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_bytes": np.diff(offsets),
                "removed": pa.ListArray.from_arrays(span_offsets, spans),
                "kept": pa.Array.from_buffers(pa.binary(), len(chunk), buffers),
            }
        )
