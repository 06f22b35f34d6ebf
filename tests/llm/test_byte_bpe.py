"""Test that byte-level BPE encoding matches tiktoken and decoding restores the original bytes."""

import hashlib
import random
import struct

import pytest
import tiktoken
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests.comparison import rows_of
from tests.llm.builders import (
    documents,
    random_text,
    read_table_rows,
    with_extra_columns,
)
from tillroll.llm import byte_bpe, queries
from tillroll.sources.tables import create_small_dataframe

VOCABULARY = queries.standard_vocabulary()
REFERENCE_ENCODING = tiktoken.Encoding(
    "own",
    pat_str=VOCABULARY.pattern,
    mergeable_ranks=VOCABULARY.ranks,
    special_tokens={},
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "x",
    "It's they're WE'LL 12345678 3.14  \n\n\t end  ",
    "<|endoftext|> naïve 日本語のテキスト 😀👍🏽 e\u0301 \u00a0\u2003\u0085\x1c\x00 ٣٤",
    "aaaaaaa bbbbbb ........ ======= 0000000",
    "=" * byte_bpe.MAX_FOLDED_BYTES,
    "=" * (byte_bpe.MAX_FOLDED_BYTES + 1),
    f"short {'a' * 20_000} between {random_text(0, 3000).replace(' ', '')}{' ' * 5000}last",
    random_text(1, 50_000),
]


def round_trip(docs):
    decoded = byte_bpe.decode("ids", VOCABULARY)
    return rows_of(
        byte_bpe.encode(docs, VOCABULARY).select("doc_id", "ids", decoded.alias("text"))
    )


def expected_round_trip(rows):
    return [
        (doc_id, REFERENCE_ENCODING.encode_ordinary(text or ""), (text or "").encode())
        for doc_id, text in rows
    ]


def test_handles_edge_case_rows(spark):
    rows = [*enumerate(EDGE_CASE_TEXTS), (4, EDGE_CASE_TEXTS[4]), (None, "no id")]
    docs = with_extra_columns(documents(spark, rows), "ids", "known", "new_words")
    assert sorted(round_trip(docs), key=repr) == sorted(
        expected_round_trip(rows), key=repr
    )


def test_handles_empty_input(spark):
    assert round_trip(documents(spark, [])) == []


@pytest.mark.parametrize("memory", [1, 20_000, 250_000])
def test_word_cache_eviction_does_not_change_results(spark, monkeypatch, memory):
    monkeypatch.setattr(byte_bpe, "DICTIONARY_BYTES", memory)
    rows = [(doc_id, random_text(doc_id, 400) * 20) for doc_id in range(20)]
    assert sorted(
        round_trip(documents(spark, rows, partitions=1))
    ) == expected_round_trip(rows)


def test_fold_merge_matches_heap_merge_on_concatenated_tokens(spark):
    rng = random.Random(0)
    tokens = list(VOCABULARY.ranks)
    words = [b"".join(rng.choices(tokens, k=rng.randint(1, 4))) for _ in range(3000)]
    df = create_small_dataframe(
        spark, [[[list(word) for word in words]]], "words array<array<smallint>>"
    )
    encoded = byte_bpe.encode_words(col("words"), VOCABULARY)
    ((actual,),) = rows_of(df.select(encoded.alias("ids")))
    assert actual == [byte_bpe._merge_by_heap(word, VOCABULARY.ranks) for word in words]


@given(st.text("abeinrst", min_size=1, max_size=300))
def test_heap_merge_matches_tiktoken(word):
    assert byte_bpe._merge_by_heap(
        word.encode(), VOCABULARY.ranks
    ) == REFERENCE_ENCODING.encode_ordinary(word)


def test_decode_preserves_partial_utf8_and_skips_unknown_ids(spark):
    lead_byte_id = VOCABULARY.ranks[b"\xc3"]
    df = create_small_dataframe(
        spark, [[[lead_byte_id, None, -1, 10**6]], [[]], [None]], "ids array<int>"
    )
    decoded_df = df.select(byte_bpe.decode("ids", VOCABULARY).alias("decoded"))
    assert rows_of(decoded_df) == [(b"\xc3",), (b"",), (None,)]


def test_vocabulary_must_cover_all_bytes():
    with pytest.raises(ValueError):
        byte_bpe.Vocabulary({b"a": 0})


def test_query_matches_tiktoken_without_shuffling(spark, small_data, capsys):
    def sha256_hex(data):
        return hashlib.sha256(data).hexdigest()

    result_df = queries.token_round_trip(spark, small_data)
    assert sorted(rows_of(result_df)) == [
        (
            doc_id,
            len(ids),
            sha256_hex(struct.pack(f"<{len(ids)}I", *ids)),
            sha256_hex(data),
        )
        for doc_id, ids, data in expected_round_trip(
            read_table_rows(small_data, "documents", "doc_id", "text")
        )
    ]
    result_df.explain()
    assert "Exchange" not in capsys.readouterr().out.replace(" Exchange,", "")
