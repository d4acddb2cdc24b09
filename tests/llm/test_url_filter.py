"""Tests for URL filtering, checked against brute-force rule matching. The URLs are synthetic."""

import random

import duckdb

from candlewick.llm import queries
from candlewick.llm.queries_sql import URL_VERDICTS_SQL
from candlewick.llm.url_filter import apply_url_rules
from candlewick.settings import overridden
from candlewick.sources.tables import table_path
from tests.llm.corpus import make_df, with_conflicting_columns
from tests.support import LARGE_TABLE_STRATEGIES, assert_same_rows

PAGES = "page_id long, url string"
RULES = "action string, host string, path string"


def test_host_and_path_matching_and_rule_precedence(spark):
    cases = [
        (
            "HTTP://A.Example.ORG/en/16?x#y",
            "a.example.org",
            "/en/16",
            "example.org/en/1",
            "block",
        ),
        ("http://example.org/EN/1", "example.org", "/EN/1", "org/", "allow"),
        ("http://badexample.org/es/", "badexample.org", "/es/", "org/", "allow"),
        ("http://example.org?/es/", "example.org", "", None, "block"),
        ("http://É.com/fr/://x\ny", "É.com", "/fr/://x\ny", "com/fr/", "allow"),
        ("http://a.com:80/fr/", "a.com:80", "/fr/", None, "block"),
        ("://..com/de/", "..com", "/de/", "com/de/", "block"),
        ("http://a.net/b/", "a.net", "/b/", "net/b/", "block"),
        ("http://both.io", "both.io", "", "both.io", "block"),
        ("x://org/" + "a/" * 50_000, "org", "/" + "a/" * 50_000, "org/", "allow"),
        *((url, "", "", None, "block") for url in ("example.org/es/", "", None)),
    ]
    tied_rules = [("allow", "a.net", "/"), ("block", "NET", "/b/")]
    edge_case_rules = [
        ("allow", "both.io", None),
        ("block", "both.io", ""),
        ("allow", None, ""),
        (None,) * 3,
    ]
    rules = make_df(
        spark, [*queries.URL_RULES * 2, *tied_rules, *edge_case_rules], RULES
    )
    indexed_cases = [*enumerate(cases), (0, cases[0]), (None, cases[1])]
    pages = make_df(spark, [(n, url) for n, (url, *_) in indexed_cases], PAGES)
    actual = apply_url_rules(
        with_conflicting_columns(pages, "host", "rule", "digest"),
        rules,
        default="block",
    )
    assert_same_rows(actual, [(n, *expected) for n, (_, *expected) in indexed_cases])


def test_canonicalization_blocks_variants_of_blocked_urls(spark):
    cases = [
        ("http://me:x@Example.org.:8080/es/a", "example.org", "/es/a", "block"),
        ("http://example.org/x/../%65s//./a+b/", "example.org", "/es/a+b/", "block"),
        ("http://example.org/../../es/a/..", "example.org", "/es/", "block"),
        ("http://example.org/es/%2e%2e/fr", "example.org", "/fr", "allow"),
        ("http://example.org/es/100%", "example.org", "/es/100%", "block"),
        ("http://example.org@[::1]:80/es/", "[::1]", "/es/", "allow"),
        ("http://example.org", "example.org", "/", "allow"),
        (None, "", "", "allow"),
    ]
    pages = make_df(spark, [(n, url) for n, (url, *_) in enumerate(cases)], PAGES)
    actual = apply_url_rules(
        pages, make_df(spark, queries.URL_RULES, RULES), canonical=True
    )
    assert_same_rows(
        actual.drop("rule"), [(n, *expected) for n, (_, *expected) in enumerate(cases)]
    )


def test_prefix_collisions_and_skewed_host_without_broadcast(spark):
    rng = random.Random(2)

    def random_address():
        host = ".".join(rng.choices("abc", k=rng.randint(1, 4)))
        return host, "/" + "".join(rng.choices("xy/", k=rng.randint(1, 4)))

    rules = [(rng.choice(["allow", "block"]), *random_address()) for _ in range(300)]
    addresses = [random_address() for _ in range(200)] + [
        ("a.b", f"/xy{n}") for n in range(100)
    ]

    def match_rule(host, path):
        matches = [
            (len(h + p), action == "block", h.count("."), h + p, action)
            for action, h, p in rules
            if f".{host}".endswith(f".{h}") and path.startswith(p)
        ]
        return max(matches)[-2:] if matches else (None, "allow")

    pages = make_df(
        spark, [(n, f"http://{h}{p}") for n, (h, p) in enumerate(addresses)], PAGES
    )
    with overridden(spark, LARGE_TABLE_STRATEGIES):
        actual = apply_url_rules(pages, make_df(spark, rules, RULES), prefix_bytes=1)
        assert_same_rows(
            actual, [(n, *addr, *match_rule(*addr)) for n, addr in enumerate(addresses)]
        )


def test_sample_page_verdicts_match_sql(spark, sample_corpus):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW pages AS FROM '{table_path(sample_corpus, 'pages')}'"
        )
        expected = connection.sql(URL_VERDICTS_SQL).fetchall()
    assert_same_rows(queries.url_verdicts(spark, sample_corpus), expected)


def test_empty_tables(spark):
    pages = make_df(spark, [(1, "http://a/b")], PAGES)
    rules = make_df(spark, queries.URL_RULES, RULES)
    assert apply_url_rules(pages, rules.limit(0)).collect() == [
        (1, "a", "/b", None, "allow")
    ]
    assert apply_url_rules(pages.limit(0), rules).collect() == []
