"""Tokenizing deduplicated text segments gives the same words as running the regex on full texts."""

import sys

import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from tillroll.llm.words import WORD_PATTERN, WordDictionary, split_words

WHITESPACE_CHARS = regex.findall(r"\s", "".join(map(chr, range(sys.maxunicode + 1))))
# The last two fragments are deliberately invalid UTF-8.
BYTE_FRAGMENTS = [text.encode() for text in [*"   \n\xa0as'1.é日\x1c", "'ll"]] + [
    b"\xc3",
    b"\xa0",
]


def words_by_text(texts, pattern=WORD_PATTERN):
    vocabulary, indices, offsets = split_words(
        pa.array([b"before", *texts])[1:], pattern
    )
    words = [word.decode() for word in vocabulary.take(indices).to_pylist()]
    return [words[start:end] for start, end in zip(offsets, offsets[1:])]


@pytest.mark.parametrize("pattern", [WORD_PATTERN, r"\S+ *|\s"])
@settings(max_examples=500, deadline=None)
@given(st.lists(st.lists(st.sampled_from(BYTE_FRAGMENTS)).map(b"".join), max_size=4))
def test_split_words_matches_regex_on_full_text(pattern, texts):
    expected = [regex.findall(pattern, text.decode(errors="replace")) for text in texts]
    assert words_by_text(texts, pattern) == expected


def test_whitespace_runs_are_not_split_early():
    texts = [f"a  {char} b" for char in WHITESPACE_CHARS]
    expected = [["a", f"  {char}", " b"] for char in WHITESPACE_CHARS]
    assert words_by_text([text.encode() for text in texts]) == expected


def test_word_ids_are_stable_across_chunks():
    dictionary = WordDictionary()
    chunks = [[b"x", b"y"], [], [b"z", b"x"], [b"y"]]
    word_ids = [
        dictionary.number(pa.array(words, pa.binary())).tolist() for words in chunks
    ]
    assert word_ids == [[0, 1], [], [2, 0], [1]]
    assert dictionary.words.to_pylist() == [b"x", b"y", b"z"]
