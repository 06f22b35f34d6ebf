"""PII detection using regex patterns and a skip-chain conditional random field (CRF).

The patterns detect fixed-format PII. The CRF adds names, street addresses, local-format phone or
account numbers, and secrets, which can only be identified from context. Once 'Dr. Vega' or '+1 212
555-0147' is detected, skip edges also find a bare 'VEGA' or '555-0147' anywhere in the document.

The CRF's nodes are the tokens that contain an uppercase letter or a digit, or fall within a pattern
match. All other tokens are fixed as non-PII and serve only as context. Documents are tagged
independently, so no shuffle is needed.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    greatest,
    length,
    lit,
    pmod,
    substring,
    xxhash64,
)

from tillroll.llm import arrays, skip_chain
from tillroll.llm.pii_examples import Example, generate_examples
from tillroll.llm.pii_patterns import PATTERN_KINDS, Span, find_pattern_spans
from tillroll.llm.shipping import broadcast
from tillroll.llm.tables import draw, to_utf8
from tillroll.llm.token_graph import TokenGraph

LEARNED_KINDS = ("name", "address", "number", "secret")
KINDS = (*PATTERN_KINDS, *LEARNED_KINDS)
# A token is treated as non-PII unless another label reaches this marginal probability.
MIN_PROBABILITY = 0.7

# A token has the last label if and only if it falls within a pattern match.
_LABELS = ("harmless", *LEARNED_KINDS, "matched")
_HARMLESS, _MATCHED = 0, len(_LABELS) - 1
_SPANS_SCHEMA = "array<struct<kind string, start bigint, end bigint>>"
_SPAN_ARROW_TYPE = pa.struct(
    {"kind": pa.string(), "start": pa.int64(), "end": pa.int64()}
)


@dataclass(frozen=True)
class PersonalDataTagger:
    """PII tagger that combines the regex patterns with a trained CRF."""

    field: skip_chain.SkipChainCrf

    def tag(self, docs: DataFrame) -> DataFrame:
        """Add a ``spans`` column with the (kind, start, end) of all PII found in the full ``text``.

        Offsets are in code points, with an exclusive end. Spans are sorted by start, then in
        ``KINDS`` order. Spans from different patterns may overlap, but the CRF never modifies or
        overlaps them. All rows and columns are preserved, except that an existing ``spans`` column
        is replaced. Null and empty texts have no spans.
        """
        broadcast_crf = broadcast(docs.sparkSession, self.field)

        @arrow_udf(_SPANS_SCHEMA)
        def detect_spans(texts: pa.Array) -> pa.Array:
            chunks = (
                arrays.decoded(texts[chunk]) for chunk in arrays.slice_by_bytes(texts)
            )
            rows = [
                row
                for chunk in chunks
                for row in _predict_spans(broadcast_crf.value, chunk)
            ]
            return pa.array(rows, pa.list_(_SPAN_ARROW_TYPE))

        return docs.withColumn("spans", detect_spans(to_utf8()))


def train_tagger(
    examples: Iterable[Example],
    epochs: int = 90,
    learning_rate: float = 0.6,
    penalty: float = 0.7,
) -> PersonalDataTagger:
    """Train on annotated texts, which must fit in memory. Only ``LEARNED_KINDS`` spans are used."""
    texts, annotations = zip(*examples)
    tokens = TokenGraph(texts, [find_pattern_spans(text) for text in texts])
    labels = tokens.codes_of(
        annotations, {kind: _LABELS.index(kind) for kind in LEARNED_KINDS}
    )
    labels[tokens.is_matched] = _MATCHED
    return PersonalDataTagger(
        skip_chain.fit(_build_graph(tokens), labels, epochs, learning_rate, penalty)
    )


def bootstrap_tagger(
    docs: DataFrame, examples: int = 1500, passage_chars: int = 400
) -> PersonalDataTagger:
    """Train without annotations by inserting synthetic PII into passages of ``text``.

    Samples one passage of ``passage_chars`` characters from each of up to ``examples`` documents.
    """
    max_start = greatest(length("text") - passage_chars, lit(1))
    start = (pmod(xxhash64("text"), max_start) + 1).cast("int")
    passage = substring("text", start, lit(passage_chars)).alias("text")
    sample = draw(docs.select("text"), examples).select(passage).select(to_utf8())
    passages = sorted(arrays.decoded(sample.toArrow()["text"]))
    return train_tagger(generate_examples(passages, examples))


def _build_graph(tokens: TokenGraph) -> skip_chain.Graph:
    return tokens.graph(
        allowed=(np.arange(len(_LABELS)) == _MATCHED) == tokens.is_matched[:, None]
    )


def _predict_spans(
    crf: skip_chain.SkipChainCrf, texts: Sequence[str]
) -> list[list[Span]]:
    """Return each text's pattern spans, plus one span per run of nodes sharing a learned label."""
    spans_by_text = [find_pattern_spans(text) for text in texts]
    tokens = TokenGraph(texts, spans_by_text)
    graph = _build_graph(tokens)
    marginals = crf.marginals(graph)
    labels = np.where(
        marginals.max(axis=1) >= MIN_PROBABILITY, marginals.argmax(axis=1), _HARMLESS
    )
    is_run_start = arrays.is_first(labels) | (np.roll(graph.successors[0], 1) < 0)
    is_learned = (labels != _HARMLESS) & (labels != _MATCHED)
    is_start = is_learned & is_run_start
    is_end = is_learned & np.roll(is_run_start, -1)
    runs = np.stack(
        [
            tokens.rows[is_start],
            labels[is_start],
            tokens.starts[is_start],
            tokens.ends[is_end],
        ]
    )
    for row, label, start, end in runs.T.tolist():
        spans_by_text[row].append(Span(_LABELS[label], start, end))
    return [
        sorted(row, key=lambda span: (span.start, KINDS.index(span.kind)))
        for row in spans_by_text
    ]
