import re
from collections import Counter
from math import floor, log, log2, sqrt
from random import Random
from statistics import median
from unicodedata import category

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from playtrace.llm import quality, queries
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    corpus,
    generate_text,
    collect_records,
    with_clashing_columns,
)
from tests.rows import to_multiset, get_physical_plan

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_counts(text):
    text = text or ""
    word_pattern = re.compile(r"[^\x20\x09-\x0D]+")
    words = word_pattern.findall(text)
    lines = list(filter(word_pattern.search, text.split("\n")))
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    base_failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
    n_symbols = len(re.findall("[#*$%&|<>]", text))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


@pytest.fixture(scope="module")
def profiles(spark):
    rng = Random(1)
    rows = [
        (doc_id, generate_text(rng, 200, lang), lang)
        for doc_id, lang in enumerate(["aa", "bb"] * 20)
    ]
    rows += [(None, text, "aa") for text in [*EDGE_CASE_TEXTS, "$#" * 50_000]] + [
        (1, "too little", "cc"),
        (2, "none", None),
    ]
    return quality.fit_profiles(with_clashing_columns(corpus(spark, rows)))


def test_counts_match_reference(spark, profiles):
    rng = Random(2)
    fragments = [
        "a ",
        "a ",
        "a ",
        "b\n",
        "\n",
        "\r\n",
        "#< ",
        "𝔘\x0b",
        "\xa0",
        "\x1c",
        " ",
    ]
    texts = [
        "".join(rng.choices(fragments[: rng.randint(2, 11)], k=rng.randint(0, 120)))
        for _ in range(300)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        generate_text(rng, 60_000) + " end" * 60_000,
        "a " * 8,
        "a " * 9,
    ]
    result_df = quality.evaluate_quality(
        with_clashing_columns(corpus(spark, enumerate(texts))), profiles
    )
    assert to_multiset(result_df.select("doc_id", *COUNT_COLUMNS)) == to_multiset(
        (doc_id, *reference_counts(text)) for doc_id, text in enumerate(texts)
    )


def test_language_profiles_reject_low_quality_text_and_keep_prose(spark, profiles):
    rng = Random(3)
    text = generate_text(rng, 300)
    cases = [
        (text, "aa", True, "aa"),
        (generate_text(rng, 300, "bb"), None, True, "bb"),
        (text, "cc", True, "cc"),
        (text, "bb", False, "bb"),
        (text.upper(), "aa", False, "aa"),
        (text + " " + "$" * 3000, "aa", False, "aa"),
        (" ".join(word for word in text.split() if len(word) > 4), "aa", False, "aa"),
        (
            " ".join([word for word in text.split() if len(word) > 4][:49]),
            "aa",
            True,
            "aa",
        ),
        (generate_text(rng, 19), "aa", False, "aa"),
        (None, "aa", False, None),
    ]
    result_df = quality.evaluate_quality(
        corpus(spark, [(1, *case[:2]) for case in cases]), profiles
    )
    assert [(row["kept"], row["profile"]) for row in collect_records(result_df)] == [
        case[2:] for case in cases
    ]


def test_each_language_uses_own_profile_with_small_samples_and_many_languages(spark):
    rng = Random(5)
    rows = [(0, generate_text(rng, 400), "aa") for _ in range(20)] + [
        (1, generate_text(rng, 115, "bb"), "bb") for _ in range(6)
    ]
    rows += [(2, generate_text(rng, 60, "cc"), f"l{i}") for i in range(300)]
    profiles = quality.fit_profiles(corpus(spark, rows))
    held_out_rows = [(3, generate_text(rng, 300, "bb"), "bb") for _ in range(6)]
    result_df = quality.evaluate_quality(corpus(spark, rows + held_out_rows), profiles)
    assert result_df.filter("kept AND profile = lang").count() == 332


def test_word_and_language_ties_break_alphabetically(spark):
    profiles = quality.fit_profiles(
        corpus(spark, [(1, "c b a", "yy"), (2, "c b a", "xx")]), common_words=2
    )
    assert [profile.words for profile in profiles] == [["a", "b"]] * 2
    assert (
        quality.evaluate_quality(corpus(spark, [(3, "a b")]), profiles).first().profile
        == "xx"
    )


def reference_class_counts(text):
    def get_class_index(char):
        char_category = category(char)
        matches = [
            char == " ",
            char_category in ("Ll", "Lo", "Lm") or char_category[0] == "M",
            "\t" <= char <= "\r",
        ]
        matches += [
            char_category in ("Lu", "Lt"),
            char in "#*$%&|<>",
            char in "!?",
            char_category[0] == "P",
            char_category[0] == "N",
        ]
        return [*matches, True].index(True)

    counts = [0] * 9
    for char, count in Counter(text).items():
        counts[get_class_index(char)] += count
    return counts


def reference_js_distance(p_counts, q_counts):
    pairs = [(p / sum(p_counts), q / sum(q_counts)) for p, q in zip(p_counts, q_counts)]
    return sqrt(
        sum(
            prob * log2(2 * prob / sum(pair)) for pair in pairs for prob in pair if prob
        )
        / 2
    )


def test_quality_rules_query_matches_reference(spark, sample_logs):
    rows = pq.read_table(sample_logs / "sf0.01/documents.parquet").to_pylist()
    actual = {
        row["doc_id"]: row
        for row in collect_records(
            queries.quality_rules(spark, str(sample_logs / "sf0.01"))
        )
    }
    for lang in {row["lang"] for row in rows}:
        texts = {row["doc_id"]: row["text"] for row in rows if row["lang"] == lang}
        class_counts = {
            doc_id: reference_class_counts(text) for doc_id, text in texts.items()
        }
        class_profile = [
            median(
                floor(counts[i] / sum(counts) * 1000 + 0.5)
                for counts in class_counts.values()
            )
            + 0.5
            for i in range(9)
        ]
        lang_word_counts = Counter(
            word for text in texts.values() for word in text.encode().split()
        )
        top_words = sorted(
            lang_word_counts, key=lambda word: (-lang_word_counts[word], word)
        )[:20]

        def build_histogram(word_counts, top_words=top_words):
            return [
                *(word_counts[word] for word in top_words),
                word_counts.total() - sum(word_counts[word] for word in top_words),
            ]

        for doc_id, text in texts.items():
            word_counts = Counter(text.encode().split())
            distances = reference_js_distance(
                class_counts[doc_id], class_profile
            ), reference_js_distance(
                build_histogram(word_counts), build_histogram(lang_word_counts)
            )
            exceeds_threshold = any(
                size >= min_size
                and distance**2
                > threshold**2
                + bins / (8 * log(2)) * (1 / size + 1 / lang_word_counts.total())
                for distance, (size, min_size, threshold, bins) in zip(
                    distances,
                    [(len(text), 100, 0.35, 8), (word_counts.total(), 50, 0.25, 20)],
                )
            )
            assert (
                actual[doc_id]["char_distance"],
                actual[doc_id]["word_distance"],
            ) == pytest.approx(distances)
            assert actual[doc_id]["kept"] == (
                not exceeds_threshold and not reference_counts(text)[-1]
            )


def test_jensen_shannon_distance_matches_known_values(spark):
    half_overlap_distance = sqrt((log2(4 / 3) + 0.5 * log2(2 / 3) + 0.5) / 2)
    cases = [
        ([3, 1], [0.75, 0.25], 0),
        ([5, 0], [0.0, 1.0], 1),
        ([9, 0], [0.5, 0.5], half_overlap_distance),
    ]
    result_df = spark.range(1).select(
        *(quality.jensen_shannon_distance(F.lit(p), F.lit(q)) for p, q, _ in cases)
    )
    assert list(result_df.first()) == pytest.approx(
        [distance for *_, distance in cases]
    )


def test_only_count_rules_apply_without_profiles(spark):
    empty_profiles = quality.fit_profiles(corpus(spark, []))
    assert (
        empty_profiles == []
        and quality.evaluate_quality(corpus(spark, []), empty_profiles).isEmpty()
    )
    result_df = quality.evaluate_quality(
        corpus(spark, [(1, generate_text(Random(4), 99).upper()), (2, "short")]),
        empty_profiles,
    )
    assert to_multiset(result_df.select("kept", "char_distance")) == to_multiset(
        [(True, None), (False, None)]
    )


def test_quality_rules_query_agrees_with_held_out_labels(spark, sample_logs):
    labels = {
        row["doc_id"]: row["quality"]
        for row in pq.read_table(sample_logs / "sf0.01/labels.parquet").to_pylist()
    }
    result_df = queries.quality_rules(spark, str(sample_logs / "sf0.01"))
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(result_df))
    eval_rows = [
        row
        for row in collect_records(result_df)
        if row["doc_id"] in labels and not row["base_failed"]
    ]
    assert sum(row["kept"] == labels[row["doc_id"]] for row in eval_rows) >= 0.99 * len(
        eval_rows
    )
