"""Test URL rules, lexical features and the URL classifier. All URLs are synthetic."""

from __future__ import annotations

import random

import pytest

from haunts.llm import urls
from haunts.llm.jobs import URL_RULES, judge_page_urls
from tests.llm.support import table, words
from tests.support import assert_rows, get_sample_dir

URL_RULE_CASES = [
    ("http://a.com/x", "a.com", "/x", "com/", "allow"),
    ("http://a.com", "a.com", "", None, None),
    ("http://a.com?to=/en/", "a.com", "", None, None),
    (
        "HTTP://É.Example.COM/en/A?b#c",
        "É.example.com",
        "/en/A",
        "example.com/en/",
        "block",
    ),
    ("https://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
    ("https://example.com/en", "example.com", "/en", "com/", "allow"),
    ("https://myexample.com/en/", "myexample.com", "/en/", "com/", "allow"),
    (
        "x://m.www.example.com/en/#1",
        "m.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    ("://net/fr/\nhttp://a.com/", "net", "/fr/\nhttp://a.com/", "net/fr/", "block"),
    ("http://a.net:80/es/", "a.net:80", "/es/", None, None),
    ("a.net/es/", "", "", None, None),
    ("", "", "", None, None),
    (None, "", "", None, None),
]


def test_longest_matching_rule_takes_precedence(spark):
    pages = table(spark, "url string", [row[:1] for row in URL_RULE_CASES])
    assert_rows(urls.apply_rules(pages, URL_RULES), URL_RULE_CASES)


def test_lexical_features(spark):
    pages = urls.split_urls(
        table(spark, "url string", [("http://aa-1.1-./b/22/?c=3&d=e#f",)])
    )
    features = pages.withColumns(urls.lexical_features()).first()
    assert (features.length, features.path_depth, features.host_depth) == (31, 2, 2)
    assert (features.parameters, features.numeric_parameters) == (2, 1)
    assert (features.digit_ratio, features.host_entropy) == pytest.approx((5 / 31, 2))


def test_classifier_learns_lexical_and_suffix_features_and_rules_override_it(spark):
    rng = random.Random(1)

    def make_example(category: int) -> tuple[str, bool]:
        host, page = words(rng, 2)
        query = f"?id={rng.getrandbits(60)}&ref=7" if category == 1 else ""
        return (
            f"https://{host}.{'bad' if category == 2 else 'org'}/{page}{query}",
            category in (1, 2),
        )

    ddl = "url string, blocked boolean"
    train_rows = [make_example(i % 4) for i in range(600)] + [
        (None, True),
        ("https://a.org/", None),
    ]
    classifier = urls.train_url_classifier(
        table(spark, ddl, train_rows), max_examples=400, trees=4
    )
    test_rows = [make_example(i % 4) for i in range(200)]
    test_rows += [
        ("https://ta.net/es/ko", True),
        ("https://ta.com/ko?id=12345678901234&ref=7", False),
    ]
    edge_cases = [
        (None, None),
        (None, None),
        ("", None),
        (f"https://a.org/{'x' * 200_000}", None),
    ]
    rows = [(*row, 1, 2, 3, 4) for row in test_rows + edge_cases]
    pages = table(spark, f"{ddl}, features int, row int, half int, verdict int", rows)
    predictions = urls.filter_urls(pages, URL_RULES, classifier).collect()
    assert len(predictions) == len(rows)
    for page in predictions:
        assert (page.features, page.row, page.half) == (
            1,
            2,
            3,
        ) and 0 <= page.block_score <= 1
        assert page.blocked in (None, page.verdict == "block")


def test_only_rules_block_when_training_set_is_empty(spark):
    empty_df = table(spark, "url string, blocked boolean", [])
    classifier = urls.train_url_classifier(empty_df)
    pages = table(spark, "url string", [("http://a.org/",), ("http://a.net/fr/",)])
    assert_rows(
        urls.filter_urls(pages, URL_RULES, classifier)[["verdict"]],
        [("allow",), ("block",)],
    )
    assert urls.filter_urls(empty_df, URL_RULES, classifier).isEmpty()


def test_classifier_detects_spam_hosts_in_sample_data(spark):
    predictions = judge_page_urls(spark, get_sample_dir("sf0.01")).toPandas()
    assert predictions.page_id.is_unique and set(predictions.verdict) == {
        "allow",
        "block",
    }
    is_spam = predictions.host.str.contains("casino|bets|pills|ads-")
    assert is_spam.any() and (is_spam == (predictions.block_score >= 0.5)).all()


def test_classifier_generalizes_to_unseen_hosts(spark):
    rng = random.Random(2)

    def make_host(is_spam: bool) -> str:
        name = "-".join(words(rng, rng.randint(2, 4) if is_spam else rng.randint(1, 2)))
        digits = str(rng.randrange(1000)) * (rng.random() < (0.8 if is_spam else 0.05))
        return f"{name}{digits}.{rng.choices(['biz', 'org'], [3 if is_spam else 0.3, 1])[0]}"

    pages = list(
        {f"http://{make_host(i % 3 == 0)}/a": i % 3 == 0 for i in range(900)}.items()
    )
    ddl = "url string, blocked boolean"
    train_df = table(spark, ddl, pages[:500])
    test_df = table(spark, ddl, pages[500:])
    classifier = urls.train_url_classifier(train_df, trees=4)
    predictions = urls.filter_urls(test_df, URL_RULES, classifier).toPandas()
    assert ((predictions.verdict == "block") == predictions.blocked).mean() > 0.9
