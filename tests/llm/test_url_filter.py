"""Tests for the Bloom filter, URL canonicalization, and allow/block verdicts on synthetic pages."""

from collections import Counter

import pytest
from pyspark.sql.functions import array, col, concat, lit

from methweave.llm.bloom import build_bloom_filter, make_bloom_probe
from methweave.llm.url_filter import RULE_SCHEMA, canonical_url, screen_urls
from tests.llm.made_up import collect_row_counts

PAGES_SCHEMA = "page_id long, url string"
RULES = [
    ("block", "net", "/"),
    ("allow", "Example.net", "/en/"),
    ("allow", "tie.org", "/a"),
    ("block", "tie.org", "/a"),
    ("block", "org", "/a/long/path"),
    ("block", None, "/"),
]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys = spark.range(20_000).selectExpr("string(id) AS key")
    might_contain = make_bloom_probe(keys, bits_per_key=16, max_bytes=1 << 20)(
        array("key", concat(lit("other"), "key"))
    )
    true_positives, false_positives = (
        keys.select(might_contain.alias("p"))
        .selectExpr("count_if(p[0])", "count_if(p[1])")
        .first()
    )
    assert true_positives == 20_000 and false_positives < 100
    assert build_bloom_filter(keys, bits_per_key=16, max_bytes=640).nbytes == 640


def test_equivalent_urls_share_canonical_form(table):
    equivalent_urls = [
        "http://a.example/x/y?p=1&q=2",
        "HTTPS://me:pw@WWW.A.example.:443//x//y/?q=2&utm_source=z&&p=1&ref=r#top",
    ]
    distinct_urls = [
        "http://a.example/X/y?p=1&q=2",
        "http://a.example:81/x/y?p=1&q=2",
        "http://a.example/x/y?p=1&refer=2",
    ]
    canonical_urls = dict(
        table(enumerate(equivalent_urls + distinct_urls), PAGES_SCHEMA)
        .select("page_id", canonical_url(col("url")))
        .collect()
    )
    assert canonical_urls[0] == canonical_urls[1] == "a.example/x/y?p=1&q=2"
    assert len(set(canonical_urls.values())) == 4


def test_verdicts_for_rules_blocklist_and_edge_case_rows(table):
    long_path = "/en/" + "x" * 200_000
    expected_by_url = {
        "HTTP://WWW.Example.NET/en/a?b=/c#d": (
            "www.example.net",
            "/en/a",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "http://net/": ("net", "/", "net/", "block"),
        "http://a.net?x=/": ("a.net", "", None, "allow"),
        "http://É.planet/\n": ("É.planet", "/\n", None, "allow"),
        "http://tie.org/ab": ("tie.org", "/ab", "tie.org/a", "block"),
        "http://tie.org/a/long/path": (
            "tie.org",
            "/a/long/path",
            "org/a/long/path",
            "block",
        ),
        "x://one.com/?to=http://two.net/": ("one.com", "/", None, "allow"),
        "https://www.listed.com/page/#top": ("www.listed.com", "/page/", None, "block"),
        "https://listed.com/page/2": ("listed.com", "/page/2", None, "allow"),
        "http://example.net/en/listed": (
            "example.net",
            "/en/listed",
            "example.net/en/",
            "allow",
        ),
        f"http://example.net{long_path}": (
            "example.net",
            long_path,
            "example.net/en/",
            "allow",
        ),
        "example.net/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = [(page_id, url) for url in expected_by_url for page_id in (1, 1, None)]
    blocklist = table(
        zip(
            ["http://listed.com/page"] * 2 + ["http://example.net/en/listed", "", None]
        ),
        "url string",
    )
    result = screen_urls(
        table(rows, PAGES_SCHEMA), table(RULES, RULE_SCHEMA), blocklist
    )
    assert collect_row_counts(result.drop("listed")) == Counter(
        (page_id, url, *expected_by_url[url]) for page_id, url in rows
    )


@pytest.mark.parametrize("max_filter_bytes", [64, 1 << 20])
def test_bloom_filter_false_positives_never_block_a_page(table, max_filter_bytes):
    pages = table(
        [(page_id, f"http://site.com/{page_id}") for page_id in range(3000)],
        PAGES_SCHEMA,
    )
    result = screen_urls(
        pages,
        table([], RULE_SCHEMA),
        pages.filter("page_id < 900"),
        16,
        max_filter_bytes,
    )
    expected = Counter(
        (page_id, "block" if page_id < 900 else "allow", page_id < 900)
        for page_id in range(3000)
    )
    assert collect_row_counts(result, "page_id", "verdict", "listed") == expected


def test_empty_input(table):
    assert (
        screen_urls(
            table([], PAGES_SCHEMA), table([], RULE_SCHEMA), table([], "url string")
        ).collect()
        == []
    )
