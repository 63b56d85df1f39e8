"""Tests for URL parsing, rule matching and the fallback classifier. All URLs are synthetic."""

import duckdb
import numpy as np
import pytest

from orderlens.llm import queries, urls
from orderlens.llm.queries_sql import URL_RULE_VERDICTS
from orderlens.llm.url_examples import labelled_urls
from tests.llm.corpora import table
from tests.support import assert_same_rows, executed_plan, collect_sorted_rows

LONG_PATH = "/es/" + "story-" * 30_000
URL_PARSE_CASES = [
    (None, "", "", None),
    ("example.com/en/1", "", "", None),
    ("http://Example.COM", "example.com", "", None),
    ("http://example.com?x=/en/", "example.com", "", None),
    ("http://example.com/en/A#b://c", "example.com", "/en/A", "example.com/en/"),
    (
        "http://a.www.example.com/en/?q",
        "a.www.example.com",
        "/en/",
        "www.example.com/en/",
    ),
    ("http://notexample.com/en/", "notexample.com", "/en/", "com/"),
    ("http://example.com/EN/", "example.com", "/EN/", "com/"),
    ("http://example.com:80/en/", "example.com:80", "/en/", None),
    ("x\n://É.example.net/fr/a\nb", "É.example.net", "/fr/a\nb", "net/fr/"),
    (f"://net{LONG_PATH}", "net", LONG_PATH, "net/es/"),
]


@pytest.fixture(scope="module")
def model(spark):
    return urls.fit_url_model(labelled_urls(spark))


def judged(spark, model, input_urls, rules=queries.URL_RULES):
    return urls.classify_urls(
        table(spark, enumerate(input_urls), "n int, url string"), model, rules
    )


def test_parses_host_and_path_and_applies_longest_matching_rule(spark, model):
    actual = (
        judged(spark, model, [url for url, *_ in URL_PARSE_CASES * 2])
        .orderBy("n")
        .collect()
    )
    assert [
        (row.url, row.host, row.path, row.rule) for row in actual
    ] == URL_PARSE_CASES * 2
    verdicts = {rule.name: rule.verdict for rule in queries.URL_RULES}
    assert [row.verdict for row in actual] == [
        verdicts.get(row.rule, "allow") for row in actual
    ]


def test_classifies_unseen_urls_without_python_udfs(spark, model):
    expected = {
        "https://mega-casino.example.org/jackpot": "block",
        "https://cheap-pills-online.example.org/buy": "block",
        "https://click-ads.example.org/track/1": "block",
        "https://town-museum.example.org/history/12": "allow",
        "https://willowbrook.example.org/notes": "allow",
        "https://science-news.example.org/articles/7.html": "allow",
    }
    classified_df = judged(spark, model, expected, rules=[])
    assert dict(collect_sorted_rows(classified_df, "url", "verdict")) == expected
    assert "Python" not in executed_plan(classified_df)


def test_weights_minimize_regularized_log_loss(spark, model):
    features = model.features(urls.extract_host("url"), urls.extract_path("url"))
    gradient = 0.05 * model.weights
    for feature_indices, blocked in (
        labelled_urls(spark).select(features, "blocked").collect()
    ):
        feature_vector = np.zeros_like(gradient)
        feature_vector[feature_indices], feature_vector[-1] = (
            len(feature_indices) ** -0.5,
            1,
        )
        gradient += (
            1 / (1 + np.exp(-feature_vector @ model.weights)) - blocked
        ) * feature_vector
    assert np.linalg.norm(gradient) < 0.15


def test_empty_and_unlabelled_tables(spark):
    unlabelled_df = table(
        spark, [("http://example.org/", None)], "url string, blocked boolean"
    )
    model = urls.fit_url_model(unlabelled_df)
    assert not model.weights.any() and judged(spark, model, []).collect() == []


def test_sample_page_rule_verdicts_match_reference_sql(spark, sample_dir):
    conn = duckdb.connect()
    conn.sql(f"CREATE VIEW pages AS FROM '{sample_dir}/pages.parquet'")
    verdicts_df = queries.url_verdicts(spark, sample_dir)
    rule_verdicts_df = verdicts_df.selectExpr(
        *verdicts_df.columns[:4], "if(rule IS NULL, NULL, verdict) AS verdict"
    )
    assert_same_rows(rule_verdicts_df.toArrow(), conn.sql(URL_RULE_VERDICTS))
