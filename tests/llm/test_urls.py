"""Tests for URL filtering. All URLs are synthetic."""

from collections import Counter, defaultdict
from math import log
from random import Random

import numpy as np
import pyarrow.parquet as pq
import pytest

from playtrace.llm import queries, urls
from playtrace.llm.regression import fit_sigmoid
from playtrace.schemas import LONG, TEXT, columns
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_text,
    collect_records,
    with_clashing_columns,
)
from tests.rows import to_multiset, create_df

PAGES = columns(page_id=LONG, url=TEXT)
VOCAB_SIZE = len(urls.ALPHABET) + 2


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "https://WWW.Example.ORG/es/A?x=/en/1": (
            "www.example.org",
            "/es/A",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/12#top": (
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://example.org?u=http://a.com/de/": ("example.org", "", None, None),
        "x://com/de/\nmore": ("com", "/de/\nmore", "com/de/", "block"),
        "http://É.com:80/fr/": ("É.com:80", "/fr/", None, None),
        "example.org/es/": ("", "", None, None),
        None: ("", "", None, None),
    }
    result_df = urls.apply_rules(
        with_clashing_columns(create_df(spark, PAGES, enumerate(cases))),
        queries.URL_RULES,
    )
    assert {
        url: tuple(rest)
        for url, *rest in to_multiset(
            result_df.select("url", "host", "path", "rule", "verdict")
        )
    } == cases


def test_rule_length_ties_break_by_list_order(spark):
    rules = [urls.UrlRule("block", "a.org", "/"), urls.UrlRule("allow", "org", "/x/")]
    page_df = create_df(spark, PAGES, [(1, "http://a.org/x/")])
    assert [
        urls.apply_rules(page_df, ordered_rules).first().verdict
        for ordered_rules in (rules, rules[::-1])
    ] == ["block", "allow"]


def fit_reference_model(train_urls):
    """Fit a character n-gram model with Witten-Bell interpolation.

    Return a function that computes the log-probability of each character in a URL and of its end marker.
    """

    def extract_ngrams(url):
        padded = "^^^{}^".format(
            "".join(
                symbol if symbol in urls.ALPHABET else "~" for symbol in url.lower()
            )
        )
        return [(padded[i - 3 : i], padded[i]) for i in range(3, len(padded))]

    counts_by_context = defaultdict(Counter)
    for context, symbol in (
        ngram for url in train_urls for ngram in extract_ngrams(url)
    ):
        for start in range(4):
            counts_by_context[context[start:]][symbol] += 1

    def estimate_probability(context, symbol):
        lower_order_prob = (
            estimate_probability(context[1:], symbol) if context else 1 / VOCAB_SIZE
        )
        counts = counts_by_context[context]
        if counts.total() < 2:
            return lower_order_prob
        return (counts[symbol] + len(counts) * lower_order_prob) / (
            counts.total() + len(counts)
        )

    return lambda url: [
        log(estimate_probability(*ngram)) for ngram in extract_ngrams(url)
    ]


def test_log_probabilities_match_reference_witten_bell_model():
    train_urls = ["abab", "abc", "", "bca.b", "abab"]
    held_out_url = "abcaz"
    model = urls.log_probabilities(
        np.bincount(urls.extract_url_ngrams(train_urls)[0], minlength=VOCAB_SIZE**4), 2
    )
    expected = fit_reference_model(train_urls)(held_out_url)
    assert model[urls.extract_url_ngrams([held_out_url.upper()])[0]] == pytest.approx(
        expected, abs=1e-5
    )
    assert np.allclose(np.exp(model).reshape(-1, VOCAB_SIZE).sum(axis=1), 1, atol=1e-5)


def test_calibration_recovers_known_sigmoid_parameters():
    scores = np.linspace(-2, 2, 41)
    positives = 10_000 / (1 + np.exp(-(3 * scores - 1)))
    assert fit_sigmoid(scores, 10_000 - positives, positives) == pytest.approx(
        (3, -1), abs=0.01
    )


def test_unmatched_urls_are_classified_by_ngram_models(spark):
    rng = Random(1)

    def generate_url(lang, domain):
        return f"http://{generate_text(rng, 1, lang)}.{domain}/{generate_text(rng, rng.randint(4, 9), lang).replace(' ', '-')}"

    rows = [
        (0, generate_url(lang, domain))
        for lang, domain in [("aa", "org")] * 900 + [("bb", "biz")] * 200
    ]
    rows += [(1, generate_url("aa", "net")) for _ in range(200)] + [
        (2, generate_url("bb", "net")) for _ in range(200)
    ]
    rows += [
        (None, text) for text in [*EDGE_CASE_TEXTS, "http://a.net/" + "ab" * 200_000]
    ] * 2
    rules = [urls.UrlRule("allow", "org", "/"), urls.UrlRule("block", "biz", "/")]
    classified_rows = collect_records(
        urls.classify_urls(with_clashing_columns(create_df(spark, PAGES, rows)), rules)
    )
    verdict_counts = Counter(
        (row["page_id"], row["verdict"]) for row in classified_rows
    )
    assert (
        verdict_counts[0, "allow"],
        verdict_counts[0, "block"],
        len(classified_rows),
    ) == (900, 200, len(rows))
    assert min(verdict_counts[1, "allow"], verdict_counts[2, "block"]) >= 196
    assert all(0 <= row["block_probability"] <= 1 for row in classified_rows)


@pytest.mark.parametrize(
    "verdicts",
    [
        {},
        {"http://a.net/": "allow"},
        {"http://a.com/de/": "block", "http://a.net/": "allow"},
    ],
    ids=["no rows", "no rule fits", "one verdict"],
)
def test_only_rules_block_when_training_data_lacks_a_class(spark, verdicts):
    result_df = urls.classify_urls(
        create_df(spark, PAGES, enumerate(verdicts)), queries.URL_RULES
    )
    assert dict(result_df.select("url", "verdict").collect()) == verdicts


def test_url_filter_query_predictions_agree_with_rules(spark, sample_logs):
    matched_rows = collect_records(
        queries.url_filter(spark, str(sample_logs / "sf0.1")).filter("rule IS NOT NULL")
    )
    assert (
        np.mean(
            [
                (row["block_probability"] > 0.5) == (row["verdict"] == "block")
                for row in matched_rows
            ]
        )
        >= 0.98
    )


def test_url_filter_query_scores_match_reference_on_unseen_urls(spark, sample_logs):
    url_by_page_id = dict(
        list(
            to_multiset(
                pq.read_table(
                    sample_logs / "sf0.01/pages.parquet", columns=["page_id", "url"]
                )
            )
        )
    )
    classified_rows = collect_records(
        queries.url_filter(spark, str(sample_logs / "sf0.01"))
    )
    block_model, allow_model = (
        fit_reference_model(
            url_by_page_id[row["page_id"]]
            for row in classified_rows
            if row["rule"] and row["verdict"] == verdict
        )
        for verdict in ("block", "allow")
    )
    actual = {
        url_by_page_id[row["page_id"]]: row["log_ratio"]
        for row in classified_rows
        if not row["rule"]
    }
    expected = {
        url: np.mean(block_model(url)) - np.mean(allow_model(url)) for url in actual
    }
    assert actual and actual == pytest.approx(expected, abs=1e-4)
