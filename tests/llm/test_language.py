from collections import Counter
from itertools import product
from math import copysign, log, sqrt
from random import Random
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from playtrace.llm import language, queries
from playtrace.llm.regression import Example, FtrlProximal, fit_temperature, softmax
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    corpus,
    generate_text,
    collect_records,
    with_clashing_columns,
)
from tests.rows import to_multiset


def generate_labelled_texts(seed, count):
    random = Random(seed)
    languages = random.choices(list(SYLLABLES), [20, 4, 1], k=count)
    return [
        (doc_id, generate_text(random, random.randint(6, 80), lang), lang)
        for doc_id, lang in enumerate(languages)
    ]


@pytest.fixture(scope="module")
def model(spark):
    edge_case_rows = [(None, text, "aa") for text in EDGE_CASE_TEXTS] + [
        (1, "no label", None)
    ]
    return language.train_language_model(
        with_clashing_columns(
            corpus(spark, generate_labelled_texts(1, 900) * 2 + edge_case_rows)
        ),
        300,
    )


def test_identifies_common_and_rare_languages_in_unseen_texts(spark, model):
    unseen = [
        *generate_labelled_texts(2, 300),
        (300, generate_text(Random(3), 100_000, "cc"), "cc"),
    ]
    predictions = collect_records(
        language.identify_languages(corpus(spark, unseen), model)
    )
    assert np.mean([row["lang_pred"] == row["lang"] for row in predictions]) >= 0.99
    assert predictions[-1]["lang_pred"] == "cc"
    assert all(1 / 3 <= row["score"] <= 1 for row in predictions)


def test_texts_without_letters_are_undetermined_and_filtered_out(spark, model):
    valid_row = (7, generate_text(Random(4), 30), None)
    documents = with_clashing_columns(
        corpus(
            spark,
            [*((None, text) for text in EDGE_CASE_TEXTS[:4]), valid_row, valid_row],
        )
    )
    predictions = collect_records(language.identify_languages(documents, model))
    assert [(row["lang_pred"], round(row["score"])) for row in predictions] == [
        ("und", 0)
    ] * 4 + [("aa", 1)] * 2
    assert to_multiset(
        language.filter_by_language_score(documents, model)
    ) == to_multiset(documents.filter("doc_id = 7"))
    assert language.filter_by_language_score(documents, model, min_score=1.01).isEmpty()


@pytest.mark.parametrize(
    ("rows", "expected"),
    [
        ([], []),
        ([(1, "word", None)], [("und", 0.0)]),
        ([(1, "word", "aa")], [("aa", 1.0)]),
    ],
    ids=["no rows", "no labels", "one language"],
)
def test_handles_empty_unlabelled_and_single_language_training_data(
    spark, rows, expected
):
    documents = corpus(spark, rows)
    model = language.train_language_model(documents)
    assert to_multiset(
        language.identify_languages(documents, model).select("lang_pred", "score")
    ) == to_multiset(expected)
    assert language.filter_by_language_score(documents, model).count() == len(rows)


def to_dense_weights(weights):
    return np.array(
        [
            weights.logits(np.array([feature]), np.ones(1))
            for feature in range(len(weights.starts) - 1)
        ]
    )


def test_small_model_learns_300_languages(spark):
    random = Random(5)
    alphabets = {
        f"l{i}": [chr(0x4E00 + random.randrange(3000)) for _ in range(12)]
        for i in range(300)
    }

    def generate_rows(rows_per_language):
        return [
            (1, "".join(random.choices(letters, k=80)), lang)
            for lang, letters in [*alphabets.items()] * rows_per_language
        ]

    model = language.train_language_model(
        corpus(spark, [*generate_rows(6), (2, "a single text", "rare")])
    )
    unseen = corpus(spark, [*generate_rows(1), (3, "a single text", "rare")])
    assert len(model.weights.values) < 300_000
    assert (
        language.identify_languages(unseen, model)
        .filter("lang = lang_pred AND score > 0.5")
        .count()
        == 301
    )
    with pytest.raises(ValueError, match="over 299 languages"):
        language.train_language_model(unseen, sample_size=299)


def test_prediction_ties_are_broken_by_language_name(spark):
    documents = corpus(spark, [(1, "word", "bb"), (2, "word", "aa")])
    model = language.train_language_model(documents, learner=FtrlProximal(l1=99))
    assert model.predict("word") == ("aa", 0.5)


def test_features_match_reference_tf_idf_over_all_documents(spark):
    def count_ngrams(text):
        padded = f" {text.lower()} "
        return Counter(
            padded[i : i + size]
            for size in (1, 2, 3)
            for i in range(len(padded) - size + 1)
        )

    texts = ["Abba", "abc abc", "é𝔘b", "Abba"]
    model = language.train_language_model(
        corpus(spark, [(1, text, "aa") for text in texts]), sample_size=1
    )
    doc_frequencies = Counter(ngram for text in texts for ngram in count_ngrams(text))
    raw_tf_idf = [
        (1 + log(count)) * (1 + log(5 / (1 + doc_frequencies[ngram])))
        for ngram, count in count_ngrams("abc bab").items()
    ]
    assert np.allclose(
        sorted(language.tf_idf("abc bab", model.idf)[1]),
        sorted(raw_tf_idf) / np.linalg.norm(raw_tf_idf),
    )


def test_ftrl_weights_match_published_update_rule():
    random = np.random.default_rng(6)
    learner = FtrlProximal()
    examples = [
        Example(random.permutation(30)[:4], random.random(4), random.integers(3))
        for _ in range(40)
    ]
    observed_pairs = {
        (feature, example.label) for example in examples for feature in example.features
    }
    z, n = Counter(), Counter()

    def compute_weight(pair):
        denominator = (learner.beta + sqrt(n[pair])) / learner.alpha + learner.l2
        return (
            0
            if abs(z[pair]) <= learner.l1
            else -(z[pair] - copysign(learner.l1, z[pair])) / denominator
        )

    for features, values, label in examples * learner.epochs:
        probabilities = softmax(
            np.array(
                [
                    values @ [compute_weight((feature, k)) for feature in features]
                    for k in range(3)
                ]
            )
        )
        for (feature, value), k in product(zip(features, values), range(3)):
            if (pair := (feature, k)) in observed_pairs:
                gradient = (probabilities[k] - (k == label)) * value
                z[pair] += gradient - (
                    sqrt(n[pair] + gradient**2) - sqrt(n[pair])
                ) / learner.alpha * compute_weight(pair)
                n[pair] += gradient**2
    expected = [
        [compute_weight((feature, k)) for k in range(3)] for feature in range(30)
    ]
    assert np.allclose(
        to_dense_weights(learner.fit(examples, 30, 3)), expected, atol=1e-6
    )


def test_l1_penalty_zeroes_uninformative_features():
    examples = [
        Example(np.array([n % 2, 2 + n]), np.array([1, 0.01]), n % 2)
        for n in range(200)
    ]
    weights = to_dense_weights(FtrlProximal().fit(examples, 202, 2))
    assert weights[0, 0] > 0 == weights[0, 1] and weights[1, 1] > 0 == weights[1, 0]
    assert not weights[2:].any()
    assert (
        to_dense_weights(FtrlProximal(l1=0).fit(examples, 202, 2))[2:].any(axis=1).all()
    )


def test_temperature_scaling_corrects_overconfidence():
    random = np.random.default_rng(1)
    logits = random.normal(size=(20_000, 3))
    labels = (softmax(logits).cumsum(axis=1) < random.random((20_000, 1))).sum(axis=1)
    assert fit_temperature(logits * 4, labels) == pytest.approx(4, rel=0.06)


def test_language_id_query_is_accurate_without_held_out_labels(
    spark, sample_logs, tmp_path
):
    rows = pq.read_table(sample_logs / "sf0.01/documents.parquet").to_pylist()
    true_labels = {
        row["doc_id"]: row["lang"]
        for row in rows
        if crc32(str(row["doc_id"]).encode()) % 4 == 2
    }
    corrupted_rows = [
        row | {"lang": "wrong"} if row["doc_id"] in true_labels else row for row in rows
    ]
    pq.write_table(pa.Table.from_pylist(corrupted_rows), tmp_path / "documents.parquet")
    held_out = collect_records(
        queries.language_id(spark, str(tmp_path)).filter("held_out")
    )
    assert {row["doc_id"] for row in held_out} == true_labels.keys()
    assert (
        np.mean([row["lang_pred"] == true_labels[row["doc_id"]] for row in held_out])
        >= 0.99
    )
