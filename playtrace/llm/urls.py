"""URL filtering with explicit rules, falling back to two character-level language models."""

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import Literal, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playtrace.llm.columns import or_empty
from playtrace.llm.regression import fit_sigmoid
from playtrace.llm.workers import share
from playtrace.workers import prepare_workers

# The models' case-insensitive character vocabulary. Two extra symbols represent out-of-vocabulary
# characters and the start or end of a URL.
ALPHABET = string.ascii_lowercase + string.digits + "./-_?=&%:#"
MAX_CONTEXT_LENGTH = 3

_OTHER, _EDGE, _SYMBOLS = range(len(ALPHABET), len(ALPHABET) + 3)
_NUM_NGRAMS = _SYMBOLS ** (MAX_CONTEXT_LENGTH + 1)
_ALPHABET_INDEX = {character: index for index, character in enumerate(ALPHABET)}
_ASCII_SYMBOLS = np.array(
    [_ALPHABET_INDEX.get(chr(code_point).lower(), _OTHER) for code_point in range(128)]
)
_CALIBRATION_FOLDS = 5
_CALIBRATION_DECIMALS = 3


class UrlRule(NamedTuple):
    """A rule matching URLs on ``host`` or any of its subdomains whose path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str


@dataclass(frozen=True)
class UrlModel:
    """Log-likelihood ratios (blocked versus allowed) for each character given its context.

    The table has a fixed size of 21 MB. ``slope`` and ``intercept`` map a URL's mean log-likelihood
    ratio to the log-odds that it should be blocked.
    """

    log_ratios: np.ndarray
    slope: float = 1.0
    intercept: float = 0.0


def apply_rules(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Add the ``host`` and ``path`` of each ``url``, and the longest matching ``rule`` with its ``verdict``.

    The host follows the first ``://`` and has its ASCII letters lowercased. A null URL, or one without
    ``://``, has an empty host and path. If no rule matches, ``rule`` and ``verdict`` are null. Ties
    between rules of equal length go to the first one listed.
    """
    host, path = (
        F.regexp_extract(or_empty("url"), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    host = F.translate(host, string.ascii_uppercase, string.ascii_lowercase)
    dotted_host = F.concat(F.lit("."), F.col("host"))
    cases = [
        F.when(
            dotted_host.endswith(f".{rule.host.lower()}")
            & F.col("path").startswith(rule.path),
            F.lit([rule.host + rule.path, rule.verdict]),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    longest_match = F.coalesce(*cases, F.lit(None).cast("array<string>"))
    return pages.withColumns({"host": host, "path": path}).withColumns(
        {"rule": longest_match[0], "verdict": longest_match[1]}
    )


def train_url_model(pages: DataFrame, min_context_count: int = 2) -> UrlModel:
    """Train a model on every ``url`` whose ``verdict`` is ``allow`` or ``block``.

    One fifth of the URLs is held out to calibrate the scores of models trained on the rest; the final
    models use all URLs. If either class is missing there is nothing to compare, and every URL gets
    probability 0.5.
    """
    spark = pages.sparkSession
    prepare_workers(spark)
    labelled = pages.filter(F.col("verdict").isin("allow", "block")).select(
        "url",
        (F.pmod(F.xxhash64("url"), F.lit(_CALIBRATION_FOLDS)) == 0)
        .cast("long")
        .alias("held_back"),
        (F.col("verdict") == "block").cast("long").alias("blocked"),
    )
    counts = _count_ngrams(labelled)
    if counts["blocked"].all() or not counts["blocked"].any():
        return UrlModel(np.zeros(_NUM_NGRAMS, np.float32))

    def fit_log_ratios(ngram_counts: np.ndarray) -> np.ndarray:
        blocked_log_probs, allowed_log_probs = (
            log_probabilities(
                np.bincount(counts["gram"], ngram_counts * class_mask, _NUM_NGRAMS),
                min_context_count,
            )
            for class_mask in (counts["blocked"], 1 - counts["blocked"])
        )
        return blocked_log_probs - allowed_log_probs

    final_log_ratios = fit_log_ratios(counts["count"])
    if len(np.unique(counts["held_back"] * 2 + counts["blocked"])) < 4:
        return UrlModel(final_log_ratios)
    score = _mean_log_ratio(
        spark, fit_log_ratios(counts["count"] * (1 - counts["held_back"]))
    )
    holdout_by_score = labelled.filter("held_back = 1").groupBy(
        F.round(score, _CALIBRATION_DECIMALS)
    )
    class_counts = holdout_by_score.agg(
        F.sum(1 - F.col("blocked")), F.sum("blocked")
    ).collect()
    return UrlModel(
        final_log_ratios, *fit_sigmoid(*np.array(sorted(class_counts), float).T)
    )


def score_urls(pages: DataFrame, model: UrlModel) -> DataFrame:
    """Add each URL's mean per-character ``log_ratio`` and its calibrated ``block_probability``.

    A null URL is scored as an empty string. No shuffle is required.
    """
    scored = pages.withColumn(
        "log_ratio", _mean_log_ratio(pages.sparkSession, model.log_ratios)
    )
    log_odds = F.col("log_ratio") * model.slope + model.intercept
    return scored.withColumn("block_probability", 1 / (1 + F.exp(-log_odds)))


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    model: UrlModel | None = None,
    block_threshold: float = 0.5,
) -> DataFrame:
    """Run ``apply_rules`` and ``score_urls``, using the model's ``verdict`` where no rule matches.

    If no ``model`` is given, one is trained on the pages labelled by the rules.
    """
    with_rules = apply_rules(pages, rules)
    scored = score_urls(with_rules, model or train_url_model(with_rules))
    predicted = F.when(F.col("block_probability") > block_threshold, "block").otherwise(
        "allow"
    )
    return scored.withColumn("verdict", F.coalesce("verdict", predicted))


def log_probabilities(counts: np.ndarray, min_context_count: int) -> np.ndarray:
    """Estimate a variable-order Markov model's log-probabilities from the highest-order n-gram counts.

    Witten-Bell smoothing interpolates each context with the next shorter one, down to the uniform
    distribution. Contexts seen fewer than ``min_context_count`` times back off to the shorter one.
    """
    probs = np.full((1, _SYMBOLS), 1 / _SYMBOLS, np.float32)
    for order in range(MAX_CONTEXT_LENGTH + 1):
        transition_counts = counts.reshape(-1, _SYMBOLS**order, _SYMBOLS).sum(axis=0)
        probs = np.tile(probs, (len(transition_counts) // len(probs), 1))
        is_frequent = transition_counts.sum(axis=1) >= max(min_context_count, 1)
        observed = transition_counts[is_frequent]
        n_distinct = np.count_nonzero(observed, axis=1, keepdims=True)
        probs[is_frequent] = (observed + n_distinct * probs[is_frequent]) / (
            observed.sum(axis=1, keepdims=True) + n_distinct
        )
    return np.log(probs).ravel()


def extract_url_ngrams(urls: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram id and source URL index for every character and end-of-URL marker."""
    lengths = np.array([len(url or "") for url in urls], np.int64)
    code_points = np.frombuffer(
        "".join(filter(None, urls)).encode("utf-32-le"), np.uint32
    )
    symbols = np.insert(
        _ASCII_SYMBOLS[np.minimum(code_points, 127)], np.cumsum(lengths), _EDGE
    )
    url_indices = np.repeat(np.arange(len(urls)), lengths + 1)
    positions = (
        np.arange(len(symbols)) - (np.cumsum(lengths + 1) - lengths - 1)[url_indices]
    )
    lagged_symbols = (
        np.where(positions >= lag, np.roll(symbols, lag), _EDGE)
        for lag in range(MAX_CONTEXT_LENGTH + 1)
    )
    return (
        sum(symbol * _SYMBOLS**lag for lag, symbol in enumerate(lagged_symbols)),
        url_indices,
    )


def _count_ngrams(labelled: DataFrame) -> dict[str, np.ndarray]:
    """Collect exact counts by holdout flag, verdict and n-gram. The alphabet bounds the result size."""

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ngrams, url_indices = extract_url_ngrams(batch["url"].to_pylist())
            flags = (
                batch[name].to_numpy()[url_indices] for name in ("held_back", "blocked")
            )
            cells, counts = np.unique(
                np.ravel_multi_index((*flags, ngrams), (2, 2, _NUM_NGRAMS)),
                return_counts=True,
            )
            yield pa.record_batch({"cell": cells, "count": counts})

    partial_counts = labelled.mapInArrow(count_batches, "cell long, count long")
    totals = partial_counts.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    holdout, blocked, ngram = np.unravel_index(
        totals["cell"].to_numpy(), (2, 2, _NUM_NGRAMS)
    )
    return {
        "held_back": holdout,
        "blocked": blocked,
        "gram": ngram,
        "count": totals["count"].to_numpy(),
    }


def _mean_log_ratio(spark: SparkSession, log_ratios: np.ndarray) -> Column:
    broadcast_log_ratios = share(spark, log_ratios)

    @F.arrow_udf("double")
    def mean_log_ratio(urls: pa.Array) -> pa.Array:
        ngrams, url_indices = extract_url_ngrams(urls.to_pylist())
        return pa.array(
            np.bincount(url_indices, broadcast_log_ratios.value[ngrams])
            / np.bincount(url_indices)
        )

    return mean_log_ratio("url")
