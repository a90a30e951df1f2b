"""Language identification by logistic regression on TF-IDF weighted character n-grams."""

import pickle
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playtrace.llm.regression import (
    Example,
    FtrlProximal,
    SparseWeights,
    fit_temperature,
    softmax,
)
from playtrace.llm.rows import expand_struct
from playtrace.llm.workers import share
from playtrace.workers import prepare_workers

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 3
FEATURE_BITS = 18

_CALIBRATION_STRIDE = 5
# 2**32 divided by the golden ratio, the standard multiplier for Fibonacci hashing.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


def ngram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct hashed n-grams of the lowercased, space-padded text, and their counts."""
    code_points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32)
    hashes = [code_points * _HASH_MULTIPLIER]
    for offset in range(1, MAX_NGRAM_LENGTH):
        prefix_hashes = hashes[-1][:-1]
        hashes.append(
            ((prefix_hashes ^ (prefix_hashes >> 15)) + code_points[offset:])
            * _HASH_MULTIPLIER
        )
    return np.unique(np.concatenate(hashes) >> (32 - FEATURE_BITS), return_counts=True)


def tf_idf(text: str, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a text's feature indices and L2-normalized TF-IDF values, using log-scaled term frequency."""
    features, counts = ngram_counts(text)
    values = (1 + np.log(counts, dtype=np.float32)) * idf[features]
    return features, values / np.linalg.norm(values)


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier whose size is bounded by the hashed feature count and the training sample size."""

    languages: tuple[str, ...]
    idf: np.ndarray
    weights: SparseWeights
    temperature: float = 1.0

    def predict(self, text: str | None) -> tuple[str, float]:
        """Return the most likely language and its calibrated probability, breaking ties alphabetically."""
        if text is None or not self.languages:
            return UNDETERMINED, 0.0
        probabilities = softmax(
            self.weights.logits(*tf_idf(text, self.idf)) / self.temperature
        )
        return self.languages[probabilities.argmax()], float(probabilities.max())


def train_language_model(
    documents: DataFrame,
    sample_size: int = 8000,
    learner: FtrlProximal = FtrlProximal(),
) -> LanguageModel:
    """Train a classifier on the documents that have a ``lang`` and at least one letter in ``text``.

    Document frequencies are computed over all such documents. The weights are fitted on a hash-based
    stratified sample of at most ``sample_size`` distinct, untruncated texts, with an equal quota per
    language. Every fifth text of each language is held out for temperature calibration. Raises
    ``ValueError`` if the number of languages exceeds ``sample_size``.
    """
    prepare_workers(documents.sparkSession)
    labelled_df = documents.select("lang", _text_if_has_letter().alias("text")).dropna()
    counts_df = labelled_df.groupBy("lang").agg(
        F.approx_count_distinct("text").alias("texts")
    )
    counts_by_language = dict(sorted(counts_df.orderBy("lang").take(sample_size + 1)))
    if len(counts_by_language) > sample_size:
        raise ValueError(
            f"there are over {sample_size} languages; raise sample_size, so that each has an example"
        )
    languages = tuple(counts_by_language)
    idf = _inverse_document_frequencies(labelled_df)
    if not languages:
        return _fit([], languages, idf, learner)

    # The sample is much larger than the model, so fit on an executor and collect only the model.
    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _fit(
            (row for batch in batches for row in batch.to_pylist()),
            languages,
            idf,
            learner,
        )
        yield pa.record_batch({"model": [pickle.dumps(model)]})

    interleaved_df = (
        _sample_by_language(labelled_df, counts_by_language, sample_size)
        .repartition(1)
        .sortWithinPartitions("place", "label")
    )
    (model_row,) = interleaved_df.mapInArrow(fit_partition, "model binary").collect()
    return pickle.loads(model_row.model)


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its probability ``score``, predicted from the text alone without a shuffle.

    Null texts and texts without letters get ``und`` with score 0, as do all texts if the model had
    no training data.
    """
    return expand_struct(documents, _predict_language(documents, model))


def filter_by_language_score(
    documents: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Keep the documents whose language is identified with a probability of at least ``min_score``.

    A model with no training data cannot score texts, so only those without letters are dropped.
    """
    if not model.languages:
        return documents.filter(_text_if_has_letter().isNotNull())
    prediction = _predict_language(documents, model)
    return documents.filter(
        (prediction["lang_pred"] != UNDETERMINED) & (prediction["score"] >= min_score)
    )


def _text_if_has_letter() -> Column:
    return F.when(F.col("text").rlike(r"\p{L}"), F.col("text"))


def _predict_language(documents: DataFrame, model: LanguageModel) -> Column:
    broadcast_model = share(documents.sparkSession, model)

    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        predictions = [broadcast_model.value.predict(text.as_py()) for text in texts]
        return pa.array(
            predictions, pa.struct({"lang_pred": pa.string(), "score": pa.float64()})
        )

    return predict(_text_if_has_letter())


def _inverse_document_frequencies(labelled_df: DataFrame) -> np.ndarray:
    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros(1 << FEATURE_BITS, np.int64)
        for batch in batches:
            for text in batch["text"]:
                doc_freqs[ngram_counts(text.as_py())[0]] += 1
        yield pa.record_batch(
            {"feature": np.flatnonzero(doc_freqs), "holders": doc_freqs[doc_freqs > 0]}
        )

    partial_counts_df = labelled_df.select("text").mapInArrow(
        count_doc_freqs, "feature long, holders long"
    )
    totals = (
        partial_counts_df.groupBy("feature")
        .agg(F.sum("holders").alias("holders"))
        .toArrow()
    )
    doc_freqs = np.zeros(1 << FEATURE_BITS)
    doc_freqs[totals["feature"].to_numpy()] = totals["holders"].to_numpy()
    # Every text is padded with spaces, so the maximum document frequency equals the document count.
    return (1 + np.log((1 + doc_freqs.max()) / (1 + doc_freqs))).astype(np.float32)


def _sample_by_language(
    labelled_df: DataFrame, counts_by_language: dict[str, int], sample_size: int
) -> DataFrame:
    """Return each sampled ``text`` with its language index (``label``) and 1-based per-language rank (``place``)."""
    languages = list(counts_by_language)
    quota = sample_size // len(counts_by_language)
    # Downsample to just over the quota first, so that each task does not shuffle a full quota of its own.
    fractions = F.lit(
        [(1.1 * quota + 30) / count for count in counts_by_language.values()]
    )
    return (
        labelled_df.select(
            "text",
            (F.array_position(F.lit(languages), F.col("lang")) - 1)
            .cast("int")
            .alias("label"),
            (F.xxhash64("text") / 2.0**64 + 0.5).alias("lot"),
        )
        .filter(F.col("lot") <= F.get(fractions, F.col("label")))
        .distinct()
        .withColumn(
            "place",
            F.row_number().over(Window.partitionBy("label").orderBy("lot", "text")),
        )
        .filter(F.col("place") <= quota)
    )


def _fit(
    sample: Iterable[dict],
    languages: tuple[str, ...],
    idf: np.ndarray,
    learner: FtrlProximal,
) -> LanguageModel:
    training_set, calibration_set = [], []
    for row in sample:
        example = Example(*tf_idf(row["text"], idf), row["label"])
        (
            training_set if row["place"] % _CALIBRATION_STRIDE else calibration_set
        ).append(example)
    weights = learner.fit(training_set, len(idf), len(languages))
    logits = np.array(
        [
            weights.logits(example.features, example.values)
            for example in calibration_set
        ]
    )
    temperature = fit_temperature(
        logits, np.array([example.label for example in calibration_set])
    )
    return LanguageModel(languages, idf, weights, temperature)
