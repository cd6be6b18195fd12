"""All hosts and URLs are synthetic test data."""

import random

import pytest

from hearthline.llm.queries import URL_RULES
from hearthline.llm.url_filter import (
    LEXICAL_FEATURES,
    BoostingParams,
    UrlRule,
    apply_rules,
    filter_urls,
    train_url_model,
)
from tests.llm.corpora import sort_rows
from tests.support import make_df, rows

PAGE_SCHEMA = "page_id long, url string, host string, verdict string, features string"
LABELLED_URL_SCHEMA = "url string, blocked boolean"


def make_pages_df(spark, urls):
    return make_df(
        spark,
        PAGE_SCHEMA,
        [(page_id, url, "extra", "extra", "extra") for page_id, url in enumerate(urls)],
    )


def generate_labelled_urls(seed, count):
    """Yield (url, blocked) pairs. Blocked URLs either look machine-generated or are ordinary URLs under ``.net``."""
    rng = random.Random(seed)
    for _ in range(count):
        name = "".join(rng.choices("aeiostnr", k=rng.randint(4, 9)))
        kind = rng.randrange(4)
        if kind == 0:
            yield f"http://{name}.example.com/{rng.getrandbits(48):x}?a={rng.getrandbits(20)}&b=1&c=2", True
        else:
            yield f"https://{name}.example.{('net', 'com', 'org')[kind - 1]}/news/{name}", kind == 1


def test_longest_matching_rule_takes_precedence(spark):
    cases = [
        (
            "https://WWW.Example.ORG/es/1?x=/en/1",
            "www.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        (
            "http://example.org/en/123#top",
            "example.org",
            "/en/123",
            "example.org/en/1",
            "block",
        ),
        ("http://example.org/EN/1", "example.org", "/EN/1", "org/", "allow"),
        ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
        ("http://example.org?to=http://a.com/de/", "example.org", "", None, None),
        ("x://É.com/de/\nmore", "É.com", "/de/\nmore", "com/de/", "block"),
        ("http://example.com:80/fr/", "example.com:80", "/fr/", None, None),
        ("example.org/es/", "", "", None, None),
        (None, "", "", None, None),
    ]
    result_df = apply_rules(
        make_pages_df(spark, [case[0] for case in cases]), URL_RULES
    ).orderBy("page_id")
    assert rows(result_df, "host", "path", "rule", "verdict") == [
        case[1:] for case in cases
    ]


def test_lexical_features(spark):
    df = make_df(
        spark,
        "url string, host string, path string",
        [("aa1?b&b&", "a-1.b", "/x//y"), ("", "", "")],
    )
    actual = rows(df.selectExpr(*LEXICAL_FEATURES.values()))
    assert actual == [pytest.approx((8, 5, 2, 1, 2, 1 / 8, 1 / 5, 2.25, 2)), (0,) * 9]


def test_model_classifies_held_out_urls_and_rules_override_predictions(spark):
    train_df = make_df(
        spark,
        LABELLED_URL_SCHEMA,
        [
            *generate_labelled_urls(1, 1500),
            (None, True),
            ("http://unlabelled.example", None),
        ],
    )
    model = train_url_model(train_df, BoostingParams(trees=4, max_examples=600))
    urls, labels = zip(*generate_labelled_urls(2, 400))
    allowlisted_url = "http://friend.example.com/5f3a9c0e77b1?a=90210&b=1&c=2"
    rule = UrlRule("allow", "friend.example.com", "/")
    classified_df = filter_urls(
        make_pages_df(
            spark, [*urls, allowlisted_url, None, "http://a/" + "9" * 200_000]
        ),
        [rule],
        model,
    )
    actual = classified_df.orderBy("page_id").collect()
    assert sum(
        (row.verdict == "block") == label for row, label in zip(actual, labels)
    ) >= 0.98 * len(urls)
    assert actual[400].verdict == "allow" and actual[400].block_probability > 0.8
    assert len(actual) == 403 and {row.verdict for row in actual} == {"allow", "block"}


def test_empty_training_set_allows_urls_unless_blocked_by_rule(spark):
    model = train_url_model(make_df(spark, LABELLED_URL_SCHEMA, []))
    pages_df = make_df(
        spark,
        "page_id long, url string",
        [(1, ""), (1, ""), (None, "http://a.com/de/")],
    )
    actual = rows(filter_urls(pages_df, URL_RULES, model), "page_id", "verdict")
    assert sort_rows(actual) == [(1, "allow"), (1, "allow"), (None, "block")]
    assert filter_urls(make_pages_df(spark, []), [], model).collect() == []
