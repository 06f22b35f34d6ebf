"""String predicates and helpers for descriptions, which staff also use for inventory remarks."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    exists,
    lit,
    lower,
    regexp_like,
    regexp_replace,
    trim,
    upper,
)

# Keywords that flag a description as a staff remark. Matched as substrings, even inside a word.
REMARK_KEYWORDS = (
    "?",
    "add",
    "adjust",
    "amazon",
    "away",
    "breakage",
    "broken",
    "can't",
    "cant",
    "cargo order",
    "check",
    "coded",
    "counted",
    "crack",
    "crush",
    "dagamed",
    "damage",
    "did",
    "display",
    "dotcom",
    "ebay",
    "error",
    "fault",
    "fix",
    "for online",
    "found",
    "historic",
    "imported",
    "incorr",
    "lost",
    "mailout",
    "manual",
    "marked",
    "michel oops",
    "missing",
    "mix up",
    "mixed",
    "mouldy",
    "not",
    "problem",
    "put aside",
    "rusty",
    "sample",
    "set",
    "showroom",
    "smashed",
    "smell",
    "sold as",
    "test",
    "throw",
    "to push",
    "unsaleable",
    "wet",
    "wrong",
)
# Remark indicating that goods arrived under another product's stock code.
CODED_AS_PHRASE = "came coded as"

_WORD_CHARACTER = r"[\p{L}\p{Nd}]"


def is_digits_only(text: Column) -> Column:
    """Check whether the text is non-empty and contains only ASCII digits."""
    return text.rlike(r"^[0-9]++\z")


def is_problematic(text: Column, keywords: Sequence[str] = REMARK_KEYWORDS) -> Column:
    """Check whether the text is all digits or contains a literal keyword (case-insensitive)."""
    keyword_array = lit([keyword.lower() for keyword in keywords]).cast("array<string>")
    # Bind the text to a lambda variable so it is lowercased once instead of once per keyword.
    has_keyword = exists(
        array(lower(text)),
        lambda lowered: exists(keyword_array, lambda kw: lowered.contains(kw)),
    )
    return is_digits_only(text) | has_keyword


def is_coded_as(text: Column) -> Column:
    """Check whether the text contains ``CODED_AS_PHRASE`` (case-insensitive)."""
    return lower(text).contains(CODED_AS_PHRASE)


def extract_digits(text: Column) -> Column:
    """Return the text's ASCII digits in order, or an empty string if there are none."""
    return regexp_replace(text, "[^0-9]+", "")


def normalize_text(text: Column) -> Column:
    """Collapse whitespace to single spaces, trim and convert to uppercase."""
    return upper(trim(regexp_replace(text, r"[ \t\n\r ]+", " ")))


def has_whole_word(text: Column, term: Column) -> Column:
    """Check whether the text contains the literal term with no adjacent letter or digit."""
    escaped = regexp_replace(term, r"\p{Punct}", r"\\$0")
    pattern = concat(
        lit(f"(?<!{_WORD_CHARACTER})"), escaped, lit(f"(?!{_WORD_CHARACTER})")
    )
    return regexp_like(text, pattern)
