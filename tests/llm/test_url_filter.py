"""Tests for URL classification against known cases and a brute-force reference. All URLs are synthetic."""

import random

from pyspark.sql.functions import col

from quayside.llm.url_filter import canonical_url, classify_urls
from tests.llm.corpus import assert_native_plan, make_documents_df
from tests.support import assert_same_rows, collect_rows

PAGES_SCHEMA = "page_id long, url string"
RULES_SCHEMA = "host string, path string, verdict string"


def run_url_filter(spark, pages, rules, blocklist=(), **options):
    lookup_dfs = spark.createDataFrame(rules, RULES_SCHEMA), spark.createDataFrame(
        [(url,) for url in blocklist], "url string"
    )
    return classify_urls(
        make_documents_df(spark, pages, PAGES_SCHEMA), *lookup_dfs, **options
    )


def test_classifies_known_cases(spark):
    rules = [
        ("com", "/", "allow"),
        ("Example.com", "/en/", "block"),
        ("www.example.com", "/en/", "allow"),
        ("both.test", None, "allow"),
        ("both.test", "", "block"),
        ("org", "no-slash", "block"),
        (None, "/", "block"),
        ("", "", "block"),
        ("org", "/", None),
    ]
    long_path = "/en/" + "a/" * 200_000
    cases = [
        (
            1,
            "HTTP://M.Example.COM/en/1?x=/#y",
            "m.example.com",
            "/en/1",
            "example.com/en/",
            "block",
            False,
        ),
        (
            2,
            "https://a.www.example.com/en/",
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
            False,
        ),
        (3, "https://example.com/EN/", "example.com", "/EN/", "com/", "allow", False),
        (
            4,
            "https://badexample.com/en/",
            "badexample.com",
            "/en/",
            "com/",
            "allow",
            True,
        ),
        (5, "https://example.com?/en/", "example.com", "", None, "allow", False),
        (
            6,
            "https://example.com:80/en/",
            "example.com:80",
            "/en/",
            None,
            "allow",
            False,
        ),
        (
            7,
            "x://É.org/to?u=http://example.com/en/",
            "É.org",
            "/to",
            None,
            "allow",
            False,
        ),
        (
            8,
            "https://www.spam.org/a/?utm_source=x#top",
            "www.spam.org",
            "/a/",
            None,
            "block",
            True,
        ),
        (8, "https://spam.org/a/b", "spam.org", "/a/b", None, "allow", False),
        (
            9,
            f"https://example.com{long_path}",
            "example.com",
            long_path,
            "example.com/en/",
            "block",
            False,
        ),
        (None, "ftp://both.test", "both.test", "", "both.test", "block", False),
        (None, "ftp://both.test", "both.test", "", "both.test", "block", False),
        (10, "example.com/en/", "", "", None, "allow", False),
        (11, "", "", "", None, "allow", False),
        (12, None, "", "", None, "allow", False),
    ]
    blocklist = [
        "http://spam.org/a",
        "http://spam.org/a/",
        "http://badexample.com/en",
        "",
        None,
    ]
    verdicts = run_url_filter(
        spark, [case[:2] for case in cases], rules + rules, blocklist
    )
    assert_same_rows(collect_rows(verdicts), [(case[0], *case[2:]) for case in cases])
    assert_native_plan(verdicts)


def test_results_are_exact_with_saturated_bloom_filter_and_shuffle_joins(
    spark, as_if_huge
):
    rng = random.Random(0)

    def random_host_and_path(max_length):
        host = ".".join(rng.choices("abc", k=rng.randint(2, max_length)))
        return host, "/" + "".join(rng.choices("xy/", k=rng.randint(1, max_length)))

    rules = [
        (*random_host_and_path(4), rng.choice(["allow", "block"])) for _ in range(150)
    ]
    url_parts = [random_host_and_path(5) for _ in range(400)]
    urls = [f"http://{host}{path}?n={n}" for n, (host, path) in enumerate(url_parts)]
    expected = []
    for n, (host, path) in enumerate(url_parts):
        matching_rules = [
            (h, p, v)
            for h, p, v in rules
            if f".{host}".endswith(f".{h}") and path.startswith(p)
        ]
        best = max(
            matching_rules,
            key=lambda rule: (len(rule[0] + rule[1]), rule[2], len(rule[0])),
            default=None,
        )
        fallback_verdict = "allow" if n % 2 else "block"
        expected.append(
            (
                n,
                host,
                path,
                best and best[0] + best[1],
                best[2] if best else fallback_verdict,
                n % 2 == 0,
            )
        )
    assert_same_rows(
        collect_rows(
            run_url_filter(spark, list(enumerate(urls)), rules, urls[::2], max_blocks=1)
        ),
        expected,
    )


def test_canonicalizes_urls(spark):
    expected = {
        "HTTPS://me@WWW.Site.test.:443/A//?b=2&gclid=9&a=1&#x": "site.test/A?a=1&b=2",
        "http://site.test:8080/?utm_medium=x": "site.test:8080",
        "http:///path": None,
    }
    urls = spark.createDataFrame([(url,) for url in expected], "url string")
    assert dict(collect_rows(urls.select("url", canonical_url(col("url"))))) == expected


def test_empty_tables(spark):
    assert collect_rows(run_url_filter(spark, [], [("com", "/", "block")])) == []
    assert collect_rows(run_url_filter(spark, [(1, "http://a.com/")], [])) == [
        (1, "a.com", "/", None, "allow", False)
    ]
