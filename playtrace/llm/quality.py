"""Document quality rules based on repetition counts and histogram distances from a language profile.

Lists, markup, all-caps text and keyword spam differ from prose in their character class distribution
or their use of the language's most frequent words. All rules use built-in Spark expressions.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from math import log
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playtrace.llm.columns import WORD_PATTERN, let, or_empty, total
from playtrace.llm.rows import expand_struct

# Each character is counted in the first matching class, or in a final catch-all class. Frequent
# classes come first because each is removed from the text before the next is counted.
CHARACTER_CLASSES = {
    "space": " ",
    "small_letter": r"[a-z\p{Ll}\p{Lo}\p{Lm}\p{M}]",
    "tab_or_break": r"[\x09-\x0D]",
    "capital": r"[\p{Lu}\p{Lt}]",
    "symbol": r"[#*$%&|<>]",
    "exclamation": r"[!?]",
    "punctuation": r"\p{P}",
    "digit": r"\p{N}",
}
REPETITION_NGRAM_SIZE = 8
# Cardinality check: a column with more distinct values than there are languages holds something else.
MAX_LANGUAGES = 10_000

_SMOOTHING = 0.5
_CLASS_INDEX = {name: index for index, name in enumerate(CHARACTER_CLASSES)}
_PROFILE_SCHEMA = "struct<lang:string,size:long,class_shares:array<double>,words:array<string>,word_shares:array<double>>"


class LanguageProfile(NamedTuple):
    """A language's word count (``size``) and its character class and top-word distributions, with "other" buckets."""

    lang: str
    size: int
    class_shares: list[float]
    words: list[str]
    word_shares: list[float]


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for the quality rules. Distances are base-2 Jensen-Shannon, from 0 (identical) to 1 (disjoint).

    ``char_guard`` and ``word_guard`` are minimum sample sizes, below which the corresponding distance
    check is skipped. Both checks are skipped if the profile has fewer than ``word_guard`` words.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    max_char_distance: float = 0.35
    max_word_distance: float = 0.25
    char_guard: int = 100
    word_guard: int = 50


def fit_profiles(documents: DataFrame, common_words: int = 20) -> list[LanguageProfile]:
    """Fit a profile for each ``lang`` with at least one word, using all of its documents.

    Word counts are exact, with ties broken by code point order. Each character class uses its
    median share across documents, so low-quality outliers do not distort the profile.
    Raises ``ValueError`` if there are more than ``MAX_LANGUAGES`` languages.
    """
    labelled = documents.select("lang", "text").dropna()
    # A null sentinel word holds the language's total word count, so it always ranks first.
    word_counts = (
        labelled.select("lang", _extract_words(F.col("text")).alias("words"))
        .select("lang", F.size("words").alias("size"), "words")
        .select(
            "lang",
            "size",
            F.explode(F.array_append("words", F.lit(None).cast("string"))).alias(
                "word"
            ),
        )
        .groupBy("lang", "word")
        .agg(F.sum(F.when(F.isnull("word"), F.col("size")).otherwise(1)).alias("count"))
    )
    rank = F.row_number().over(
        Window.partitionBy("lang").orderBy(F.desc("count"), "word")
    )
    ranked_words = F.sort_array(F.collect_list(F.struct("place", "word", "count")))
    top_words = (
        word_counts.withColumn("place", rank)
        .filter(F.col("place") <= common_words + 1)
        .groupBy("lang")
        .agg(F.max("count").alias("size"), ranked_words.alias("top"))
    )
    # Round to thousandths so the median's aggregation buffer holds at most 1,001 counters at any corpus size.
    shares_per_mille = [
        F.round(F.col("classes")[index] / F.col("length") * 1000)
        for index in range(len(_CLASS_INDEX) + 1)
    ]
    class_medians = (
        labelled.filter(F.col("text") != "")
        .select(
            "lang",
            _count_character_classes(F.col("text")).alias("classes"),
            F.length("text").alias("length"),
        )
        .groupBy("lang")
        .agg(
            F.array(
                *(F.median(share) + _SMOOTHING for share in shares_per_mille)
            ).alias("classes")
        )
    )
    language_stats = top_words.join(class_medians, "lang").select(
        "lang", "classes", "top.word", "top.count"
    )
    rows = language_stats.orderBy("lang").take(MAX_LANGUAGES + 1)
    if len(rows) > MAX_LANGUAGES:
        raise ValueError(
            f"lang has over {MAX_LANGUAGES} values, so it cannot be a column of languages"
        )
    return [
        LanguageProfile(
            lang,
            size,
            _normalize_counts(medians),
            words,
            _normalize_counts([*counts, size - sum(counts)]),
        )
        for lang, medians, (_, *words), (size, *counts) in rows
    ]


def evaluate_quality(
    documents: DataFrame,
    profiles: Sequence[LanguageProfile],
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Add quality metrics and pass/fail flags to each document, without a shuffle.

    - ``n_words``, ``word_chars``, ``n_symbols``: basic counts; words are split on ASCII whitespace.
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: words covered by any 8-gram that occurs more than once.
    - ``base_failed``: the text has too few words (including null text) or too many repeated words.
    - ``profile``, ``char_distance``, ``word_distance``: the reference language and the distances
      from it. If ``lang`` is null or has no profile, the nearest profile is used, with ties broken
      by name. All three are null, and do not affect ``kept``, if the document has no words or
      there are no profiles.
    - ``kept``: not ``base_failed``, and both distances are within their thresholds. Each threshold
      is widened by the expected sampling noise, given the document and profile sizes.
    """
    all_profiles = F.from_json(
        F.lit(json.dumps([profile._asdict() for profile in profiles])),
        f"array<{_PROFILE_SCHEMA}>",
    )
    matching_profiles = F.filter(
        all_profiles, lambda profile: profile["lang"] == F.col("lang")
    )
    candidates = F.when(F.size(matching_profiles) > 0, matching_profiles).otherwise(
        all_profiles
    )
    text = or_empty("text")

    def compute_metrics(words: Column, class_counts: Column) -> Column:
        whitespace_count = (
            class_counts[_CLASS_INDEX["space"]]
            + class_counts[_CLASS_INDEX["tab_or_break"]]
        )
        comparisons = F.transform(
            candidates,
            lambda profile: _compare_to_profile(
                words, class_counts, profile, thresholds
            ),
        )
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            (total(class_counts) - whitespace_count).alias("word_chars"),
            class_counts[_CLASS_INDEX["symbol"]].cast("long").alias("n_symbols"),
            _count_duplicate_lines(text).cast("long").alias("n_dup_lines"),
            _count_repeated_words(words).alias("n_repeat_words"),
            F.when(F.size(words) > 0, F.array_min(comparisons)).alias("fit"),
        )

    def apply_thresholds(metrics: Column) -> Column:
        count_fields = (
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        )
        is_repetitive = (
            100 * metrics["n_repeat_words"]
            > thresholds.max_repeat_percent * metrics["n_words"]
        )
        base_failed = (metrics["n_words"] < thresholds.min_words) | is_repetitive
        return F.struct(
            *(metrics[name].alias(name) for name in count_fields),
            base_failed.alias("base_failed"),
            (~base_failed & ~F.coalesce(metrics["fit"]["too_far"], F.lit(False))).alias(
                "kept"
            ),
            *(
                metrics["fit"][name].alias(name)
                for name in ("profile", "char_distance", "word_distance")
            ),
        )

    document_metrics = let(
        _extract_words(text),
        lambda words: let(
            _count_character_classes(text),
            lambda class_counts: compute_metrics(words, class_counts),
        ),
    )
    return expand_struct(documents, let(document_metrics, apply_thresholds))


def jensen_shannon_distance(counts: Column, shares: Column) -> Column:
    """Return the base-2 Jensen-Shannon distance between a non-empty histogram and a distribution."""

    def compute_kl_term(p: Column, q: Column) -> Column:
        return F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)

    def compute_divergence(histogram: Column, total_count: Column) -> Column:
        observed_shares = F.transform(histogram, lambda count: count / total_count)
        return (
            total(
                F.zip_with(
                    observed_shares,
                    shares,
                    lambda p, q: compute_kl_term(p, q) + compute_kl_term(q, p),
                ),
                "double",
            )
            / 2
        )

    divergence = let(
        counts,
        lambda histogram: let(
            total(histogram),
            lambda total_count: compute_divergence(histogram, total_count),
        ),
    )
    return F.sqrt(F.greatest(divergence, F.lit(0.0)))


def _compare_to_profile(
    words: Column, class_counts: Column, profile: Column, thresholds: QualityThresholds
) -> Column:
    """Compare a document with one profile, returning a struct that sorts the best fit first."""
    word_shares = profile["word_shares"]
    class_shares = profile["class_shares"]

    def exceeds_threshold(
        distance: Column, threshold: float, size: Column, min_size: int, shares: Column
    ) -> Column:
        sampling_noise = (
            (F.size(shares) - 1) / (8 * log(2)) * (1 / size + 1 / profile["size"])
        )
        return (
            (size >= min_size)
            & (profile["size"] >= thresholds.word_guard)
            & (distance * distance > threshold**2 + sampling_noise)
        )

    def evaluate_distances(distances: Column) -> Column:
        word_distance = distances[0]
        char_distance = distances[1]
        is_word_outlier = exceeds_threshold(
            word_distance,
            thresholds.max_word_distance,
            F.size(words),
            thresholds.word_guard,
            word_shares,
        )
        is_char_outlier = exceeds_threshold(
            char_distance,
            thresholds.max_char_distance,
            total(class_counts),
            thresholds.char_guard,
            class_shares,
        )
        return F.struct(
            (is_word_outlier | is_char_outlier).alias("too_far"),
            word_distance.alias("word_distance"),
            char_distance.alias("char_distance"),
            profile["lang"].alias("profile"),
        )

    top_word_counts = F.transform(
        profile["words"],
        lambda word: F.size(words) - F.size(F.array_remove(words, word)),
    )
    word_counts = let(
        top_word_counts,
        lambda counts: F.concat(counts, F.array(F.size(words) - total(counts, "int"))),
    )
    distances = jensen_shannon_distance(
        word_counts, word_shares
    ), jensen_shannon_distance(class_counts, class_shares)
    return let(F.array(*distances), evaluate_distances)


def _normalize_counts(counts: Sequence[float]) -> list[float]:
    return [count / sum(counts) for count in counts]


def _extract_words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def _count_character_classes(
    text: Column, patterns: Sequence[str] = tuple(CHARACTER_CLASSES.values())
) -> Column:
    if not patterns:
        return F.array(F.length(text))
    return let(
        (
            F.replace(text, F.lit(patterns[0]))
            if len(patterns[0]) == 1
            else F.regexp_replace(text, f"{patterns[0]}+", "")
        ),
        lambda remaining: F.concat(
            F.array(F.length(text) - F.length(remaining)),
            _count_character_classes(remaining, patterns[1:]),
        ),
    )


def _count_duplicate_lines(text: Column) -> Column:
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return let(
        lines,
        lambda bound_lines: F.size(bound_lines) - F.size(F.array_distinct(bound_lines)),
    )


def _ngram_hashes(words: Column, n: int) -> Column:
    """Hash each word n-gram by recursively combining the hashes of its halves. ``n`` must be a power of two."""
    if n == 1:
        return words

    def combine_halves(half_hashes: Column) -> Column:
        count = F.greatest(F.size(half_hashes) - n // 2, F.lit(0))
        left_hashes = F.slice(half_hashes, 1, count)
        right_hashes = F.slice(half_hashes, 1 + n // 2, count)
        return F.zip_with(
            left_hashes, right_hashes, lambda left, right: F.xxhash64(left, right)
        )

    return let(_ngram_hashes(words, n // 2), combine_halves)


def _count_repeated_words(words: Column) -> Column:
    """Count words covered by duplicate n-grams, compared by 64-bit hash. Texts without duplicates skip the sort."""

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            return ngram["hash"].isin(
                F.get(sorted_ngrams, index - 1)["hash"],
                F.get(sorted_ngrams, index + 1)["hash"],
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        ngram_size = F.lit(REPETITION_NGRAM_SIZE)
        return total(
            F.transform(
                starts,
                lambda start, index: F.least(
                    ngram_size, F.get(starts, index + 1) - start
                ),
            )
        )

    def count_from_hashes(hashes: Column) -> Column:
        ngrams = F.transform(
            hashes,
            lambda ngram_hash, index: F.struct(
                ngram_hash.alias("hash"), index.alias("start")
            ),
        )
        has_duplicates = F.size(F.array_distinct(hashes)) < F.size(hashes)
        return F.when(
            has_duplicates,
            let(let(F.sort_array(ngrams), find_duplicate_starts), count_covered_words),
        ).otherwise(0)

    return let(_ngram_hashes(words, REPETITION_NGRAM_SIZE), count_from_hashes)
