from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, pmod, xxhash64

from tests.builders import parse_datetime, typed_lines
from tests.comparison import rows_of
from tests.conftest import session_with
from tillroll.functions import parsing, text
from tillroll.functions.money import MONEY, to_money, round_money
from tillroll.sources.tables import create_small_dataframe

# The malformed values are synthetic test data.
PARSER_CASES = {
    parsing.parse_int: {
        "17.0": 17,
        "-6.5": -6,
        " +3\t": 3,
        "007": 7,
        "-2147483648": -(2**31),
        "2147483648": None,
        "1e2": None,
        "1,000": None,
        "+-8": None,
        "-": None,
        "７": None,
        "\x017": None,
        "": None,
        "5.": 5,
        ".5": 0,
        " -.5": 0,
        ".": 0,
        "..": None,
    },
    parsing.parse_long: {
        "3000000000.9": 3_000_000_000,
        "9" * 20: None,
        "NaN": None,
        None: None,
    },
    parsing.parse_double: {
        " 1.25 ": 1.25,
        "-.5": -0.5,
        "5.": 5.0,
        "1.5E2": 150.0,
        "1e999": None,
        "NaN": None,
        "Infinity": None,
        "1d": None,
        "0x1p3": None,
        "1,25": None,
        ".": None,
    },
    parsing.parse_timestamp: {
        "2024-02-29 23:59:59": parse_datetime("2024-02-29 23:59:59"),
        "2023-02-29 10:00:00": None,
        "2024-01-01 24:00:00": None,
        "2024-01-01 10:00:60": None,
        "2024-01-01": None,
        "2024-01-01T10:00:00": None,
        "2024-01-01 10:00:00\n": None,
        "0000-01-01 00:00:00": None,
    },
}


def evaluate(spark, column_fn, values):
    df = create_small_dataframe(spark, zip(values), "text string")
    return dict(rows_of(df.select("text", column_fn(col("text")))))


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("parse", PARSER_CASES)
def test_parsers_accept_only_well_formed_text(spark, parse, ansi):
    session = session_with(spark, {"spark.sql.ansi.enabled": ansi})
    assert evaluate(session, parse, PARSER_CASES[parse]) == PARSER_CASES[parse]


def test_is_problematic_matches_keyword_substrings_and_digit_only_text(spark):
    expected = {
        "PICNIC SET": True,
        "why?": True,
        "CAN'T": True,
        "x" * 9000 + "lost": True,
        "20417": True,
        "20417\n": False,
        "２０": False,
        "": False,
        "MUG": False,
        None: None,
    }
    assert evaluate(spark, text.is_problematic, expected) == expected


def test_custom_keywords_are_matched_literally(spark):
    keywords = ["A.C", "it's", "\\d", "${x}"]
    expected = {
        "a.c": True,
        "abc": False,
        "IT'S": True,
        "a\\d": True,
        "a1": False,
        "${x}": True,
    }
    assert (
        evaluate(spark, lambda c: text.is_problematic(c, keywords), expected)
        == expected
    )


def test_is_problematic_handles_long_keyword_list(spark):
    keywords = [f"word{i}." for i in range(1500)]
    expected = {"a word1499.": True, "word1500.": False}
    assert (
        evaluate(spark, lambda c: text.is_problematic(c, keywords), expected)
        == expected
    )


def test_whole_word_match_requires_non_alphanumeric_boundaries(spark):
    expected = {
        "n.b.": True,
        "xn.b. (n.b.)": True,
        "én.b.": False,
        "n.b.２": False,
        "nxbx": False,
    }
    assert (
        evaluate(spark, lambda c: text.has_whole_word(c, lit("n.b.")), expected)
        == expected
    )


def test_to_money_rounds_half_away_from_zero_and_handles_large_values(spark):
    lines = typed_lines(
        spark,
        {"unit_price": 0.00005},
        {"quantity": -1, "unit_price": 0.00125},
        {"quantity": 2**31 - 1, "unit_price": 1e6},
        {"quantity": None},
    )
    line_amount = to_money(lines["quantity"] * lines["unit_price"])
    amounts = [amount for (amount,) in rows_of(lines.select(line_amount))]
    assert amounts == [Decimal("0.0001"), Decimal("-0.0013"), (2**31 - 1) * 10**6, None]


def test_money_functions_match_builtin_cast_and_round_across_magnitudes(spark):
    mantissa = F.hash("id") % 1_000_000
    exponent = pmod("id", 25) - 9
    values_df = spark.range(200_000).select(
        explode(
            array(
                mantissa * F.pow(10, exponent),
                xxhash64("id") * F.pow(10, exponent - 15),
            )
        )
    )
    assert values_df.select(to_money(col("col"))).schema[0].dataType == MONEY
    assert values_df.filter(to_money(col("col")) != col("col").cast(MONEY)).isEmpty()
    assert values_df.filter(round_money(col("col")) != F.round("col", 4)).isEmpty()
