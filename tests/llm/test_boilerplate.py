"""Test removal of boilerplate lines that appear on too many pages of the same site."""

import re

from tests.comparison import rows_of
from tests.llm.builders import with_extra_columns
from tillroll.llm.boilerplate import drop_site_boilerplate
from tillroll.llm.url_rules import extract_host
from tillroll.sources.tables import create_small_dataframe


def pages(spark, rows):
    return create_small_dataframe(
        spark, rows, "doc_id bigint, source string, text string"
    )


def collect_results(df):
    return sorted(
        rows_of(df.select("doc_id", "text", "n_lines", "n_dropped")), key=repr
    )


def test_max_share_is_applied_per_site(shuffling_spark):
    rows = [
        (0, "small", "menu\nfirst\n menu \r"),
        (1, "small", "menu\n\nsecond"),
        (2, "small", "third\nthird\nthird\n"),
        (3, "large", "menu\nhalf"),
        (4, "large", "menu\nhalf"),
        (5, "large", "Menu"),
        (6, "large", "fourth"),
        (7, "single", "menu"),
    ]
    result_df = drop_site_boilerplate(
        pages(shuffling_spark, rows), max_share=0.5, min_pages=2
    )
    unchanged = [
        (doc_id, text, text.count("\n") + 1, 0) for doc_id, _, text in rows[2:]
    ]
    assert collect_results(result_df) == [
        (0, "first", 3, 2),
        (1, "\nsecond", 3, 1),
        *unchanged,
    ]


def test_supports_url_host_as_site_key(spark):
    urls = ["https://A.example/1", "http://a.example/2", "https://b.example/1"]
    docs = pages(spark, [(n, url, f"footer\npage {n}") for n, url in enumerate(urls)])
    result_df = drop_site_boilerplate(docs, extract_host("source"), min_pages=2)
    assert [text for _, text, _, _ in collect_results(result_df)] == [
        "page 0",
        "page 1",
        "footer\npage 2",
    ]


def test_handles_edge_case_rows(spark):
    long_text = "\n".join(f"line {line_no}" for line_no in range(100_000))
    rows = [
        (0, None, None),
        (1, None, ""),
        (2, None, "same"),
        (2, None, "same"),
        (2, None, "own\nsame"),
        (None, None, "same\nunnumbered"),
        (3, "long", f"{long_text}\nthree"),
        (4, "long", f"four\n{long_text}"),
    ]
    extra_columns = ["page", "row", "places", "shortened", "site", "a.b"]
    docs = with_extra_columns(pages(spark, rows), "n_lines", *extra_columns)
    result_df = drop_site_boilerplate(docs, min_pages=2)
    assert result_df.columns == [
        "doc_id",
        "source",
        "text",
        "n_lines",
        *extra_columns,
        "n_dropped",
    ]
    assert {row[4:-1] for row in rows_of(result_df)} == {
        ("extra",) * len(extra_columns)
    }
    assert collect_results(result_df) == [
        (0, None, 0, 0),
        (1, "", 1, 0),
        (2, "", 1, 1),
        (2, "", 1, 1),
        (2, "own", 2, 1),
        (3, "three", 100_001, 100_000),
        (4, "four", 100_001, 100_000),
        (None, "unnumbered", 2, 1),
    ]


def test_handles_empty_input(spark):
    assert collect_results(drop_site_boilerplate(pages(spark, []))) == []


def test_plan_has_no_python_udfs(spark, capsys):
    drop_site_boilerplate(pages(spark, [(0, "a", "b")])).explain()
    assert not re.search("Python|Pandas|Arrow", capsys.readouterr().out)
