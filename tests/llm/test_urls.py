"""Tests for URL filter rules and learned path templates. All URLs are synthetic."""

import pytest
from pyspark.sql import functions as F

from holdfast.llm.queries import URL_RULES
from holdfast.llm.urls import Rule, TreeSettings, filter_urls
from holdfast.operators.frames import create_small_dataframe
from tests.llm.corpora import with_conflicting_columns

# Each case is a URL followed by its expected host, path, matched rule and verdict.
CASES = [
    (
        "https://WWW.Example.ORG/es/1?x=/#y",
        "www.example.org",
        "/es/1",
        "example.org/es/",
        "block",
    ),
    ("http://example.org/en/17", "example.org", "/en/17", "example.org/en/1", "block"),
    ("http://example.org/en/27", "example.org", "/en/27", "org/", "allow"),
    ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
    ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
    ("http://example.org?q=/es/", "example.org", "", None, "allow"),
    ("http://a.com/de/x#top", "a.com", "/de/x", "com/de/", "block"),
    ("http://a.com:80/de/", "a.com:80", "/de/", None, "allow"),
    ("://com/fr/?to=http://a.org/", "com", "/fr/", "com/fr/", "allow"),
    ("x://É.NET/a\nb", "É.net", "/a\nb", None, "allow"),
    ("example.org/es/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
    ("http://deep.net" + "/a" * 5_000, "deep.net", "/a" * 5_000, None, "allow"),
]


def test_applies_longest_matching_rule_and_handles_edge_case_urls(spark):
    rows = [(page_id, case[0]) for case in CASES for page_id in (None, 1)]
    pages_df = with_conflicting_columns(
        create_small_dataframe(spark, rows, "page_id long, url string")
    )
    actual = filter_urls(
        pages_df, URL_RULES, settings=TreeSettings(max_depth=2)
    ).collect()
    expected = [(page_id, *case[1:]) for case in CASES for page_id in (None, 1)]
    assert sorted((row[:5] for row in actual), key=str) == sorted(expected, key=str)
    assert {row.template for row in actual if row.host == "deep.net"} == {
        "deep.net/*/*/*"
    }
    assert filter_urls(pages_df.limit(0), URL_RULES).isEmpty()


def test_similar_branches_merge_and_junk_templates_block_unlabelled_pages(spark):
    rows = []
    for i in range(120):
        user_url = f"http://forum.test/user{'abcdefghijkl'[i % 12]}"
        rows.append((f"{user_url}/print/{i}.html", i != 0))
        rows.append((f"{user_url}/posts/{i}", i == 0))
        rows.append((f"http://other.test/usera/print/{i}.html", False))
    rows.append(("http://small.test/once", True))
    unlabelled_cases = {
        "http://forum.test/newcomer/print/5000.html": ("forum.test/*/print/*", "block"),
        "http://forum.test/newcomer/posts/5000": ("forum.test/*/posts/*", "allow"),
        "http://forum.test/newcomer/about": ("forum.test/*/*", "allow"),
        "http://forum.test/admin/print/1.html": ("forum.test/*/print/*", "allow"),
        "http://other.test/userb/print/5000.html": ("other.test/*/*/*", "allow"),
        "http://small.test/twice": ("small.test/*", "allow"),
    }
    rows += [(url, None) for url in unlabelled_cases]
    pages_df = create_small_dataframe(
        spark, rows, "url string, junk boolean"
    ).withColumn("page_id", F.col("url"))
    verdicts_df = filter_urls(
        pages_df, [Rule("allow", "forum.test", "/admin/")], F.col("junk")
    )
    rows_by_url = {row.page_id: row for row in verdicts_df.collect()}
    assert {
        url: (rows_by_url[url].template, rows_by_url[url].verdict)
        for url in unlabelled_cases
    } == unlabelled_cases
    assert rows_by_url[next(iter(unlabelled_cases))].purity == pytest.approx(
        119 / (121 + 2)
    )
