import random
import re

import pytest

from tests.compare import assert_matches_sql, collect_sorted_rows
from tests.llm.corpus import collect_by_id
from tillstream.llm import queries
from tillstream.llm.url_filter import apply_url_rules

pytestmark = pytest.mark.side_by_side

RULE_SCHEMA = "host string, path string, verdict string"


def collect_url_verdicts(spark, urls, rules, **options):
    pages_df = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rows = collect_by_id(
        apply_url_rules(pages_df, spark.createDataFrame(rules, RULE_SCHEMA), **options),
        "page_id",
    )
    return [
        tuple(rows[page_id][column] for column in ("host", "path", "rule", "verdict"))
        for page_id in range(len(urls))
    ]


def test_longest_matching_rule_takes_precedence(spark):
    expected = {
        "https://WWW.Example.org/es/5?x#y": (
            "www.example.org",
            "/es/5",
            "example.org/es/",
            "block",
        ),
        "https://example.org/en/17": (
            "example.org",
            "/en/17",
            "example.org/en/1",
            "block",
        ),
        "https://example.org/en/27": ("example.org", "/en/27", "org/", "allow"),
        "https://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "https://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "https://example.org?/es/": ("example.org", "", None, "block"),
        "x://a.com/de/?u=http://b.org/": ("a.com", "/de/", "com/de/", "block"),
        "https://É.com/fr/\n": ("É.com", "/fr/\n", "com/fr/", "allow"),
        "https://a.com:80/fr/": ("a.com:80", "/fr/", None, "block"),
        "https://"
        + "a." * 20_000
        + "org/": ("a." * 20_000 + "org", "/", "org/", "allow"),
        "example.org/es/": ("", "", None, "block"),
        "": ("", "", None, "block"),
        None: ("", "", None, "block"),
    }
    assert collect_url_verdicts(
        spark, list(expected), queries.URL_RULES, default="block"
    ) == list(expected.values())


def test_nested_rules_across_many_blocks_match_brute_force(spark):
    rng = random.Random(1)

    def generate_host():
        return ".".join(rng.choices(["a", "ab", "a-b", "b"], k=rng.randint(1, 4)))

    def generate_path(max_length):
        return "/" + "".join(
            rng.choices("ab/.\U0010ffff", k=rng.randint(0, max_length))
        )

    rules = [
        (generate_host(), generate_path(3), rng.choice(["allow", "block"]))
        for _ in range(400)
    ]
    urls = [f"http://{generate_host()}{generate_path(6)}" for _ in range(2000)] + [
        "http://a.ab/a"
    ] * 1000

    def brute_force_match(url):
        url_host, url_path = re.match("http://([^/]*)(.*)", url).groups()
        matching_rules = [
            (len(host + path), verdict, host + path)
            for host, path, verdict in rules
            if f".{url_host}".endswith(f".{host}") and url_path.startswith(path)
        ]
        _, verdict, rule = max(matching_rules, default=(0, "allow", None))
        return url_host, url_path, rule, verdict

    assert collect_url_verdicts(spark, urls, rules) == [
        brute_force_match(url) for url in urls
    ]


def test_skips_invalid_rules_and_resolves_ties_to_block(spark):
    rules = [
        (None, "/", "block"),
        ("", "/", "block"),
        ("a/b", "", "block"),
        ("net", "/", None),
        ("net", "/", "maybe"),
    ]
    rules += [("ORG", None, "allow"), ("org", None, "block")]
    assert collect_url_verdicts(spark, ["http://a.net/", "http://a.org"], rules) == [
        ("a.net", "/", None, "allow"),
        ("a.org", "", "org", "block"),
    ]


def test_handles_empty_inputs_duplicate_rows_and_column_collisions(spark):
    assert collect_url_verdicts(spark, [], queries.URL_RULES) == []
    assert collect_url_verdicts(spark, ["http://a.org/"], []) == [
        ("a.org", "/", None, "allow")
    ]
    pages_df = spark.createDataFrame(
        [(None, "http://a.com/de/", 1, 2, 3)] * 2,
        "page_id long, url string, Host int, rule int, stem int",
    )
    result_df = apply_url_rules(
        pages_df, spark.createDataFrame(queries.URL_RULES, RULE_SCHEMA)
    )
    assert (
        collect_sorted_rows(result_df, "page_id", "host", "rule", "stem")
        == [(None, "a.com", "com/de/", 3)] * 2
    )


def test_rejects_invalid_default_verdict(spark):
    with pytest.raises(ValueError):
        collect_url_verdicts(spark, [], [], default="skip")


def test_sample_pages_match_reference_sql(spark, sample_dir):
    expected = assert_matches_sql(
        queries.url_verdicts(spark, sample_dir), queries.url_verdicts, sample_dir
    )
    assert set(expected["verdict"].to_pylist()) == {"allow", "block"}
