"""Encode vectors as permutations of their nearest pivots, and compare those permutations.

Similar vectors rank the pivots in nearly the same order. The inverted index is based on Amato,
Gennaro and Savino, "MI-File: using inverted files for scalable approximate
similarity search" (2014).
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa

PIVOT_ID_DTYPE = np.dtype("<u2")


def as_matrix(vectors: pa.ListArray, dimension: int) -> np.ndarray:
    """Return a float64 matrix with one row per vector, truncated or zero-padded to ``dimension``."""
    lengths = vectors.value_lengths().to_numpy()
    width = max(dimension, lengths.max(initial=0))
    matrix = np.zeros((len(vectors), width))
    matrix[np.arange(width) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix[:, :dimension]


def serialize_vectors(vectors: np.ndarray) -> list[bytes]:
    """Serialize each float64 row to bytes, downcasting to float32 when that is lossless."""
    with np.errstate(over="ignore"):
        as_f32 = vectors.astype("<f4")
        as_f64 = vectors.astype("<f8")
    return [
        (as_f32 if lossless else as_f64)[i].tobytes()
        for i, lossless in enumerate((as_f32 == as_f64).all(axis=1))
    ]


def inner_products(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Compute inner products, summing left to right so that equal vectors get equal scores in every shard."""
    return np.cumsum(vectors * query, axis=1)[:, -1]


def top_k_indices(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the ``k`` highest scores, highest first; ties go to the smaller id."""
    cutoff = np.partition(scores, -k)[-k] if k < len(scores) else -np.inf
    candidates = np.flatnonzero(scores >= cutoff)
    return candidates[np.lexsort((ids[candidates], -scores[candidates]))[:k]]


def rerank(
    vectors: np.ndarray, ids: np.ndarray, query: np.ndarray, k: int, max_abs: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids and ``inner_products`` of the top ``k`` vectors, ordered as in ``top_k_indices``.

    ``max_abs`` must bound the absolute value of every component of ``vectors``. A matrix product is
    much faster but has no fixed summation order, so it is only used to prune vectors that miss the
    cutoff by more than the rounding error.
    """
    if k < len(ids):
        approx_scores = vectors @ query
        float_info = np.finfo(np.float64)
        error_bound = len(query) * (
            float_info.eps * (max_abs * np.abs(query).sum()) + float_info.tiny
        )
        is_pruned = (
            approx_scores < np.partition(approx_scores, -k)[-k] - 4 * error_bound
        )
        vectors = vectors[~is_pruned]
        ids = ids[~is_pruned]
    scores = inner_products(vectors, query)
    nearest = top_k_indices(scores, ids, k)
    return ids[nearest], scores[nearest]


def footrule(permutations: np.ndarray, query_ranks: np.ndarray) -> np.ndarray:
    """Compute ``InvertedIndex.footrule`` directly for a few rows, given the query's rank for every pivot."""
    length = permutations.shape[1]
    max_ranks = np.clip(query_ranks[permutations], np.arange(length), length)
    return length * (length + 1) - 2 * (length - max_ranks).sum(axis=1)


@dataclass(frozen=True)
class Pivots:
    """Unit vectors, one per row. A vector's *permutation* lists its ``length`` nearest pivot ids, nearest first."""

    directions: np.ndarray
    length: int

    @classmethod
    def along(cls, vectors: np.ndarray, length: int) -> "Pivots":
        scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
        return cls(
            scaled / np.linalg.norm(scaled, axis=1, keepdims=True),
            min(length, len(vectors)),
        )

    def __len__(self) -> int:
        return len(self.directions)

    @property
    def dimension(self) -> int:
        return self.directions.shape[1]

    def nearest(self, vectors: np.ndarray, k: int) -> np.ndarray:
        """Return the ids of each vector's ``k`` nearest pivots by inner product, nearest first."""
        negated_scores = -(vectors @ self.directions.T)
        pivot_ids = np.argpartition(negated_scores, k - 1, axis=1)[:, :k]
        order = np.argsort(
            np.take_along_axis(negated_scores, pivot_ids, axis=1), axis=1
        )
        return np.take_along_axis(pivot_ids, order, axis=1).astype(PIVOT_ID_DTYPE)

    def read_vectors(self, buffers: Sequence[bytes]) -> np.ndarray:
        return np.array(
            [
                np.frombuffer(buffer, f"<f{len(buffer) // self.dimension}")
                for buffer in buffers
            ],
            np.float64,
        )

    def read_permutations(self, buffers: Sequence[bytes]) -> np.ndarray:
        return np.frombuffer(b"".join(buffers), PIVOT_ID_DTYPE).reshape(
            len(buffers), self.length
        )


class InvertedIndex:
    """A posting list per pivot: the rows whose permutations contain it, and its rank in each."""

    def __init__(self, permutations: np.ndarray, num_pivots: int):
        self._count, self._length = permutations.shape
        rows, ranks = np.divmod(
            np.argsort(permutations, axis=None, kind="stable"), self._length
        )
        self._sizes = np.bincount(permutations.ravel(), minlength=num_pivots)
        self._rows, self._places = self._per_pivot(
            rows.astype(np.int32)
        ), self._per_pivot(ranks.astype(PIVOT_ID_DTYPE))

    def _per_pivot(self, postings: np.ndarray) -> np.ndarray:
        """Split the postings by pivot into byte strings, which concatenate much faster than small arrays."""
        bounds = pairwise(accumulate(self._sizes.tolist(), initial=0))
        return np.array(
            [postings[start:end].tobytes() for start, end in bounds], object
        )

    def footrule(self, permutation: np.ndarray) -> np.ndarray:
        """Compute each row's Spearman footrule distance to ``permutation``, reading only its pivots' posting lists.

        The distance is the sum of absolute rank differences over all pivots; a missing pivot is ranked
        just after the last. Disjoint permutations have the maximum distance, and each shared pivot
        reduces it by twice the difference between the permutation length and the larger of its two ranks.
        """
        rows = np.frombuffer(b"".join(self._rows[permutation]), np.int32)
        ranks = np.frombuffer(b"".join(self._places[permutation]), PIVOT_ID_DTYPE)
        query_ranks = np.repeat(
            np.arange(self._length, dtype=PIVOT_ID_DTYPE), self._sizes[permutation]
        )
        overlap_scores = np.zeros(self._count, np.int32)
        np.add.at(
            overlap_scores,
            rows,
            (self._length - np.maximum(ranks, query_ranks)).astype(np.int32),
        )
        return self._length * (self._length + 1) - 2 * overlap_scores.astype(np.int64)
