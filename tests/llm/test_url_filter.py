"""All URLs in this module are synthetic test data."""

import pytest

from tests.llm.corpus import preserves_conflicting_columns, with_conflicting_columns
from tripcarbon.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlModel,
    UrlRule,
    fit_url_model,
    classify_urls,
)
from tripcarbon.sources.literals import create_literal_df


def make_pages_df(spark, urls):
    return create_literal_df(spark, [(url,) for url in urls], "url string")


def test_applies_longest_matching_rule_and_falls_back_to_model(spark):
    rules = [
        UrlRule(ALLOW, "org", "/"),
        UrlRule(ALLOW, "example.org", "/es/"),
        UrlRule(BLOCK, "example.org", "/es/"),
    ]
    long_path = "/" + "é😀" * 50_000
    expected = {
        "https://WWW.Example.org/es/1?x=/": (
            "www.example.org",
            "/es/1",
            "example.org/es/",
            BLOCK,
        ),
        "https://example.org/ES/#top": ("example.org", "/ES/", "org/", ALLOW),
        "https://badexample.org/es/": ("badexample.org", "/es/", "org/", ALLOW),
        "http://example.org?to=http://a.org/": ("example.org", "", None, BLOCK),
        "x://É.test:80/a\nb://c": ("É.test:80", "/a\nb://c", None, BLOCK),
        f"://org{long_path}": ("org", long_path, "org/", ALLOW),
        "example.org/es/": ("", "", None, BLOCK),
        "": ("", "", None, BLOCK),
        None: ("", "", None, BLOCK),
    }
    block_all_model = UrlModel((0.0, 0.0, 1.0))
    rows = classify_urls(
        with_conflicting_columns(make_pages_df(spark, [*expected, None])),
        block_all_model,
        rules,
    ).collect()
    assert [(row.host, row.path, row.rule, row.verdict) for row in rows] == [
        *expected.values(),
        expected[None],
    ]
    assert preserves_conflicting_columns(rows)


def test_model_generalises_to_unseen_hosts_and_paths(spark):
    names = ["north", "river", "maple", "stone", "cloud", "amber"]
    labelled_urls = [(None, True), ("http://unsure.test/", None)]
    for name in names:
        labelled_urls += [
            (f"http://{name}-casino.test/home", True),
            (f"http://{name}.test/buy-pills/{name}", True),
        ]
        labelled_urls += [
            (f"http://{name}-library.test/home", False),
            (f"http://{name}.test/articles/{name}", False),
        ]
    model = fit_url_model(
        create_literal_df(spark, labelled_urls, "url string, blocked boolean"),
        buckets=2**10,
        steps=12,
    )
    unseen_urls = [
        "http://casino7.test/",
        "http://x.test/PILLS",
        "http://citylibrary.test/",
        "http://x.test/article",
    ]
    assert [
        row.verdict
        for row in classify_urls(make_pages_df(spark, unseen_urls), model).collect()
    ] == [BLOCK, BLOCK, ALLOW, ALLOW]


def test_untrained_model_allows_all_urls(spark):
    model = fit_url_model(
        create_literal_df(spark, [], "url string, blocked boolean"), buckets=8, steps=2
    )
    assert (
        classify_urls(make_pages_df(spark, ["http://casino.test/"]), model)
        .first()
        .verdict
        == ALLOW
    )
    assert classify_urls(make_pages_df(spark, []), model).collect() == []


def test_url_rule_rejects_unknown_verdict():
    with pytest.raises(ValueError, match="'deny'"):
        UrlRule("deny", "org")
