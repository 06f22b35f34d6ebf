"""Remove boilerplate lines repeated across a site's pages, using only DataFrame functions.

Menus, footers and notices are frequent within a site even when they are rare in the corpus, so
lines are classified by the fraction of the site's pages that contain them.

Only line hashes are counted, grouped by (site, line). This spreads large sites across all tasks
and lets frequent lines be partially aggregated before the shuffle. Texts are shuffled once, by id.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    isnotnull,
    lit,
    posexplode,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from tillroll.llm.tables import join_by_id
from tillroll.scaling.joins import lookup_join
from tillroll.sources.scratch import materialize

_WHITESPACE_CHARS = " \t\r\x0b\x0c"


def _lines(text: Column) -> Column:
    return split(text, "\n")


def _line_hash(line: Column) -> Column:
    """Return the hash of the trimmed line, or null if the line is blank."""
    trimmed = btrim(line, lit(_WHITESPACE_CHARS))
    return when(trimmed != "", xxhash64(trimmed))


def _find_boilerplate(pages: DataFrame, max_share: float, min_pages: int) -> DataFrame:
    """Return (site, line) hashes to drop, at most (mean lines per page) / max_share per site."""
    page_counts = pages.groupBy("site").agg(count("*").alias("site_pages"))
    frequent_lines = materialize(
        pages.select("site", explode(array_distinct("lines")).alias("line"))
        .filter(isnotnull("line"))
        .groupBy("site", "line")
        .count()
        .filter(col("count") >= min_pages)
    )
    return (
        lookup_join(frequent_lines, page_counts, ["site"], "inner")
        .filter(col("count") / col("site_pages") > max_share)
        .select("site", "line")
    )


def drop_site_boilerplate(
    docs: DataFrame,
    site: Column | str = "source",
    max_share: float = 0.02,
    min_pages: int = 5,
) -> DataFrame:
    """Remove lines from ``text`` that appear on more than ``max_share`` of their site's pages.

    ``site`` is a column or an expression such as ``url_rules.extract_host("url")``. A line must
    also appear on at least ``min_pages`` pages, so that very small sites keep their content. Lines
    are split on line feeds and trimmed before comparison. A line is counted once per page, but all
    its occurrences are removed. Lines with a share of exactly ``max_share`` are kept.

    Returns all input rows and columns with the cleaned ``text``, plus ``n_lines`` and
    ``n_dropped``, which overwrite existing columns of those names. Blank lines are always kept.
    Null text stays null and has zero lines; empty text has one. A null site is treated as its own
    site. Every row counts as a page, including duplicates and rows with a null ``doc_id``.
    """
    site = col(site) if isinstance(site, str) else site
    site_hash = xxhash64(site, site.isNull())
    # The content hash distinguishes rows that have the same id but different lines.
    page_key = struct("doc_id", xxhash64(site_hash, "text").alias("content")).alias(
        "page"
    )
    line_hashes = transform(_lines(col("text")), _line_hash)
    pages = materialize(
        docs.select(page_key, site_hash.alias("site"), line_hashes.alias("lines"))
    )

    lines = pages.select("page", "site", posexplode("lines").alias("place", "line"))
    boilerplate = _find_boilerplate(pages, max_share, min_pages)
    to_drop = (
        lookup_join(
            lines.filter(isnotnull("line")), boilerplate, ["site", "line"], "left_semi"
        )
        .groupBy("page")
        .agg(collect_set("place").alias("places"))
    )

    joined = join_by_id(
        docs.select(page_key, struct("*").alias("row")), to_drop, "page", "left"
    )
    cleaned = transform(array(_lines(col("row.text"))), _drop_lines_at_positions)[0]
    updated_row = col("row")
    for field in ("text", "n_lines", "n_dropped"):
        updated_row = updated_row.withField(field, col(f"shortened.{field}"))
    return (
        joined.select("row", cleaned.alias("shortened"))
        .select(updated_row.alias("row"))
        .select("row.*")
    )


def _drop_lines_at_positions(lines: Column) -> Column:
    """Drop the lines indexed by ``places``; return the text with total and dropped line counts."""
    drop_positions = coalesce("places", array().cast("array<int>"))
    keep_positions = array_except(transform(lines, lambda _, i: i), drop_positions)
    return struct(
        array_join(transform(keep_positions, lambda i: lines[i]), "\n").alias("text"),
        zeroifnull(array_size(lines)).cast("bigint").alias("n_lines"),
        array_size(drop_positions).cast("bigint").alias("n_dropped"),
    )
