"""Tests for URL rule matching and template-based label propagation to unlabelled pages.

All URLs in this file are synthetic test data.
"""

import re

import pytest
from pyspark.sql.functions import col

from tests.comparing import get_physical_plan
from tests.llm.corpus import VOCABULARY, collect_sorted_by_id, table
from tillmark.llm.jobs import URL_RULES
from tillmark.llm.url_filter import contains_any_word, classify_urls


def run_url_filter(spark, labelled_urls: list[tuple], rules=()) -> list:
    rows = [(page_id, *row) for page_id, row in enumerate(labelled_urls)]
    pages_df = table(spark, rows, "page_id bigint, url string, host boolean")
    result_df = classify_urls(pages_df, rules, col("host"))
    assert not re.search("Python|Pandas|InArrow", get_physical_plan(result_df))
    return collect_sorted_by_id(result_df)


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "HTTP://WWW.Example.NET/en/A?b#c": (
            "www.example.net",
            "/en/A",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "x://net/": ("net", "/", "net/", "block"),
        "http://example.net?/en/": ("example.net", "", None, "allow"),
        "http://example.net:80/": ("example.net:80", "/", None, "allow"),
        "http://example.com/de": ("example.com", "/de", None, "allow"),
        "http://example.com/de/\n": (
            "example.com",
            "/de/\n",
            "example.com/de/",
            "block",
        ),
        "?u=://É.org/fr/://x": ("É.org", "/fr/://x", "org/fr/", "allow"),
        "http://deep.org" + "/a" * 5_000: ("deep.org", "/a" * 5_000, None, "allow"),
        "example.net/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = run_url_filter(spark, [(url, None) for url in cases], URL_RULES)
    assert [row[1:5] for row in rows] == list(cases.values())


@pytest.mark.usefixtures("at_scale")
def test_templates_generalize_merge_and_require_enough_labels(spark):
    def make_labelled_urls(url_format: str, num_bad: int, num_good: int) -> list[tuple]:
        labels = [True] * num_bad + [False] * num_good
        urls = (url_format.format(n=n, name=VOCABULARY[n]) for n in range(len(labels)))
        return [(f"https://{url}", label) for url, label in zip(urls, labels)]

    expected = {
        "a.test/user/newcomer/offers": ("/user/*/offers", "block"),
        "a.test/user/newcomer/posts": ("/user/*/posts", "allow"),
        "b.test/lotto/777": ("/{bingo,...}/{n}", "block"),
        "b.test/news/777": ("/news/{n}", "allow"),
        "b.test/forum/777": ("/forum/{n}", "allow"),
        "c.test/once/777": ("/*/*", "allow"),
        "d.test/0123456789abcdef0123": ("/*", "allow"),
    }
    labelled = make_labelled_urls(
        "a.test/user/{name}/offers", 40, 0
    ) + make_labelled_urls("a.test/user/{name}/posts", 1, 60)
    labelled += make_labelled_urls("b.test/bingo/{n}", 200, 2) + make_labelled_urls(
        "b.test/lotto/{n}", 4, 0
    )
    labelled += make_labelled_urls("b.test/news/{n}", 3, 700) + make_labelled_urls(
        "b.test/forum/{n}", 6, 5
    )
    labelled += make_labelled_urls("c.test/once/{n}", 1, 0)

    rows = run_url_filter(
        spark, [(f"https://{url}", None) for url in expected] + labelled
    )

    assert len(rows) == len(expected) + len(labelled)
    assert [(row.template, row.verdict) for row in rows[: len(expected)]] == list(
        expected.values()
    )


def test_empty_input_returns_no_rows(spark):
    assert run_url_filter(spark, [], URL_RULES) == []


def test_contains_any_word_matches_whole_words_only(spark):
    urls_df = table(
        spark, [("a://Free-BETS.test",), ("a://alphabets.test",), (None,)], "url string"
    )
    flags = urls_df.select(contains_any_word(col("url"), ["bets"])).collect()
    assert [row[0] for row in flags] == [True, False, None]
