"""Test URL parsing, allow/block rules and the URL classifier. All URLs are synthetic."""

from __future__ import annotations

import pytest

from scoutlake.llm.url_filter import UrlRule, classify_urls, train_url_model
from scoutlake.session import create_local_df
from tests.llm.corpus import collect_by_doc_id, generate_text, with_conflicting_columns

LABELLED_URL_SCHEMA = "url string, blocked boolean"


def labelled_url(number):
    site_name = max(generate_text(number, 5).split(), key=len)
    page = generate_text(-number, 1)
    return [
        (f"https://{site_name}-casino.invalid/{page}", True),
        (f"https://{site_name}.invalid/buy-pills/{page}", True),
        (f"https://www.{site_name}.invalid/news/{page}", False),
        (f"http://{site_name}.invalid/{page}/casino-history", False),
    ][number % 4]


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        *map(labelled_url, range(400)),
        (None, True),
        ("https://unlabelled.invalid/", None),
    ]
    return train_url_model(
        create_local_df(spark, rows, LABELLED_URL_SCHEMA), max_rows=300
    )


def pages(spark, urls):
    return with_conflicting_columns(
        create_local_df(spark, enumerate(urls), "doc_id bigint, url string"),
        "host",
        "url_check",
    )


def test_classifies_unseen_urls_by_host_and_path(spark, model):
    urls, blocked = zip(*map(labelled_url, range(1000, 1200)))
    assert [
        v == "block"
        for v in collect_by_doc_id(
            classify_urls(pages(spark, urls), model), "url_check.verdict"
        )
    ] == list(blocked)


def test_longest_matching_rule_overrides_model(spark, model):
    rules = [
        UrlRule("block", "net"),
        UrlRule("allow", "example.net", "/en/"),
        UrlRule("allow", "net"),
    ]
    cases = {
        "https://A-casino.Example.NET/en/X?y#z": (
            "a-casino.example.net",
            "/en/X",
            "example.net/en/",
            "allow",
        ),
        "https://example.net/en": ("example.net", "/en", "net/", "block"),
        "https://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
        "ftp://net/": ("net", "/", "net/", "block"),
        "https://example.net?to=http://x/en/": ("example.net", "", None),
        "x://É.planet:80/a\nb#c": ("É.planet:80", "/a\nb", None),
        "https://a.invalid/" + "z" * 300_000: ("a.invalid", "/" + "z" * 300_000, None),
        "example.net/en/": ("", "", None),
        "": ("", "", None),
        None: ("", "", None),
    }
    input_df = pages(spark, [*cases, *cases])
    classified_df = classify_urls(input_df, model, rules)
    assert classified_df.columns == input_df.columns
    for actual, expected in zip(
        collect_by_doc_id(classified_df, "url_check"),
        [*cases.values()] * 2,
        strict=True,
    ):
        assert actual[: len(expected)] == expected and actual.verdict in (
            "allow",
            "block",
        )


def test_untrained_model_allows_urls_and_empty_input_returns_no_rows(spark):
    untrained_model = train_url_model(create_local_df(spark, [], LABELLED_URL_SCHEMA))
    assert collect_by_doc_id(
        classify_urls(pages(spark, ["https://casino.invalid/"]), untrained_model),
        "url_check",
    )[0][3:] == ("allow", 0.5)
    assert classify_urls(pages(spark, []), untrained_model).collect() == []
