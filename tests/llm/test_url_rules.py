"""The range join selects the same rule as a brute-force scan. All URLs are synthetic."""

import random

from pyspark.sql import functions as F
from pyspark.sql.functions import count, size, spark_partition_id

from tests.comparison import rows_of
from tests.llm.builders import with_extra_columns
from tillroll.llm.prefix_join import prefix_join
from tillroll.llm.queries import URL_RULES
from tillroll.llm.url_rules import apply_url_rules
from tillroll.sources.tables import create_small_dataframe


def collect_verdicts(spark, pages, rules, **options):
    pages = create_small_dataframe(spark, pages, "page_id bigint, url string")
    rules = create_small_dataframe(
        spark, rules, "host string, path string, verdict string"
    )
    pages = with_extra_columns(pages, "host", "rule", "row")
    rules = with_extra_columns(rules, "key", "value")
    return sorted(rows_of(apply_url_rules(pages, rules, **options)), key=repr)


def test_host_and_path_matching_edge_cases(spark):
    long_path = "/es/" + "é" * 200_000
    cases = [
        (
            "https://M.Example.ORG/es/a?b=/c#d",
            "m.example.org",
            "/es/a",
            "example.org/es/",
            "block",
        ),
        (
            "http://example.org/en/19",
            "example.org",
            "/en/19",
            "example.org/en/1",
            "block",
        ),
        ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
        ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        ("http://example.org?x=/es/", "example.org", "", None, "allow"),
        ("http://example.org:80/es/", "example.org:80", "/es/", None, "allow"),
        ("://com/de/://org/", "com", "/de/://org/", "com/de/", "block"),
        ("http://É.com/fr/\n", "É.com", "/fr/\n", "com/fr/", "allow"),
        (
            f"http://example.org{long_path}",
            "example.org",
            long_path,
            "example.org/es/",
            "block",
        ),
        ("example.org/es/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    cases_with_ids = [*enumerate(cases), (0, cases[0]), (0, cases[1]), (None, cases[2])]
    actual = collect_verdicts(
        spark, [(page_id, case[0]) for page_id, case in cases_with_ids], URL_RULES
    )
    assert actual == sorted(
        ((page_id, *case[1:]) for page_id, case in cases_with_ids), key=repr
    )


def test_tie_breaking_and_null_rule_fields(spark):
    rules = [
        ("a.test", "/", "allow"),
        ("TEST", "/xy", "block"),
        ("b.test", None, "allow"),
        ("c.test", "/", "allow"),
        ("c.test", "/", "block"),
        (None, "/", "allow"),
        ("d.test", "/", None),
    ]
    urls = ["x://a.test/xy", "x://b.test", "x://c.test/", "x://d.test/"]
    assert [
        row[3:]
        for row in collect_verdicts(spark, enumerate(urls), rules, default="block")
    ] == [
        ("test/xy", "block"),
        ("b.test", "allow"),
        ("c.test/", "block"),
        (None, "block"),
    ]


def test_empty_rules_or_pages(spark):
    assert collect_verdicts(spark, [(1, "x://a/b")], []) == [
        (1, "a", "/b", None, "allow")
    ]
    assert collect_verdicts(spark, [], URL_RULES) == []


def test_many_nested_rules_match_brute_force(spark):
    rng = random.Random(0)

    def random_host_and_path(max_depth):
        host = ".".join(
            rng.choices(["a", "ab", "a-b", "b", "é", ""], k=rng.randint(1, max_depth))
        )
        return host, "/" + "".join(rng.choices("ab/!", k=rng.randint(0, max_depth)))

    rules = [
        (*random_host_and_path(3), rng.choice(["allow", "block"])) for _ in range(300)
    ]
    url_parts = [random_host_and_path(5) for _ in range(1000)] + [("b.a", "/ab")] * 500
    expected = []
    for page_id, (host, path) in enumerate(url_parts):
        matching_rules = [
            (len(host_suffix + path_prefix), verdict, host_suffix + path_prefix)
            for host_suffix, path_prefix, verdict in rules
            if f".{host}".endswith(f".{host_suffix}") and path.startswith(path_prefix)
        ]
        _, verdict, rule = max(matching_rules, default=(0, "allow", None))
        expected.append((page_id, host, path, rule, verdict))
    pages = [
        (page_id, f"x://{host}{path}") for page_id, (host, path) in enumerate(url_parts)
    ]
    assert collect_verdicts(spark, pages, rules) == sorted(expected, key=repr)


def test_hot_key_is_spread_across_partitions(spark):
    skewed_df = spark.range(6000).selectExpr(
        "if(id % 2 = 0, 'hot', string(id)) AS key", "id AS row"
    )
    joined_df = prefix_join(
        skewed_df,
        create_small_dataframe(spark, [("h", "x")], "key string, value string"),
    )
    partition_stats = joined_df.groupBy(spark_partition_id()).agg(
        count("*"), F.sum(size("matches"))
    )
    _, partition_sizes, match_counts = zip(*rows_of(partition_stats))
    assert max(partition_sizes) < 1500
    assert sum(match_counts) == 3000
