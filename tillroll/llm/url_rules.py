"""Allow or block URLs using an arbitrarily large set of host and path rules.

Host labels are reversed ('blog.example.org' becomes 'org.example.blog.') so that a host's key is a
prefix of its subdomains' keys. Rules constrain both host and path, so matching takes two prefix
joins. The first finds the rule hosts that equal the URL's host or are parent domains of it. The
second finds, for each of those hosts, the rule paths that are prefixes of the URL's path.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    coalesce,
    col,
    concat,
    concat_ws,
    count_if,
    isnotnull,
    length,
    lit,
    posexplode_outer,
    regexp_extract,
    reverse,
    split,
    struct,
    translate,
    try_element_at,
    when,
    zeroifnull,
)

from tillroll.llm.prefix_join import prefix_join
from tillroll.scaling.expansion import repeat_rows
from tillroll.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


def _extract_url_part(url: Column | str, group: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH_PATTERN, group)


def _lower_ascii(text: Column | str) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)


def extract_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host after the first '://' up to '/', '?' or '#'; else ''."""
    return _lower_ascii(_extract_url_part(url, 1))


def extract_path(url: Column | str) -> Column:
    """Extract the path, from the end of the host up to '?' or '#'."""
    return _extract_url_part(url, 2)


def _reversed_host_key(host: str) -> Column:
    return concat(array_join(reverse(split(host, r"\.")), "."), lit("."))


def _path_key(host_key: str, path: str) -> Column:
    """Build a 'host#path' join key. Hosts never contain '#', so only equal hosts prefix-match."""
    return concat_ws("#", coalesce(host_key, lit("")), path).alias("key")


def _normalize_rules(rules: DataFrame) -> DataFrame:
    """Deduplicate valid rules by host and path, and add ``host_key``."""
    return (
        rules.filter(isnotnull("host") & col("verdict").isin(ALLOW, BLOCK))
        .groupBy(
            _lower_ascii("host").alias("host"), coalesce("path", lit("")).alias("path")
        )
        .agg(
            when(bool_or(col("verdict") == BLOCK), BLOCK)
            .otherwise(ALLOW)
            .alias("verdict")
        )
        .withColumn("host_key", _reversed_host_key("host"))
    )


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Apply the longest matching rule in ``rules`` to each row of ``pages`` (page_id, url).

    A rule (host, path, verdict) matches its host and all subdomains if its path is a prefix of the
    URL's path. Rule length is the combined length of host and path. Ties go to 'block', then to
    the rule that sorts last. Rules with a null host or a verdict other than 'allow' or 'block' are
    ignored, and a null path matches every path.

    Returns page_id, host, path, rule and verdict for every row, including duplicates and null IDs.
    If no rule matches, rule is null and the verdict is ``default``. A null URL or one without '://'
    has an empty host and path. Ports and usernames are treated as part of the host.
    """
    rules = _normalize_rules(rules)
    urls = pages.select(
        "page_id", extract_host("url").alias("host"), extract_path("url").alias("path")
    )
    host_matches = prefix_join(
        urls.select(_reversed_host_key("host").alias("key"), struct("*").alias("row")),
        rules.select(
            col("host_key").alias("key"), col("host_key").alias("value")
        ).distinct(),
    )
    candidates = materialize(host_matches).select(
        "row.*", posexplode_outer("matches").alias("depth", "host_key")
    )
    candidate_row = struct(*urls.columns, (zeroifnull("depth") == 0).alias("is_first"))
    encoded_rule = concat("verdict", lit(" "), "host", "path")
    path_matches = prefix_join(
        candidates.select(_path_key("host_key", "path"), candidate_row.alias("row")),
        rules.select(_path_key("host_key", "path"), encoded_rule.alias("value")),
    )

    longest_match = split(try_element_at("matches", lit(-1)), " ", 2)
    verdict = longest_match[0].alias("verdict")
    rule = longest_match[1].alias("rule")
    best_matches = (
        path_matches.select("row.*", struct(length(rule), verdict, rule).alias("fit"))
        .groupBy(*urls.columns)
        .agg(F.max("fit").alias("fit"), count_if("is_first").alias("copies"))
    )
    return repeat_rows(best_matches, "copies").select(
        *urls.columns,
        "fit.rule",
        coalesce("fit.verdict", lit(default)).alias("verdict")
    )
