"""A MinHash LSH forest, based on Bawa, Condie and Ganesan, "LSH Forest" (2005).

Each tree assigns a text a label of ``DIGITS`` one-byte MinHash digits. The sorted labels represent
that tree's prefix trie: the texts under any node are contiguous. Two texts with Jaccard similarity
``s`` share a node at depth ``d`` with probability at least ``s ** d``, so a shorter prefix finds
more near-duplicates but also more false positives.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh32_intdigest

DIGITS = 8

_SHINGLE_BATCH_SIZE = 1024
# 2**64 divided by the golden ratio, the standard multiplier for Fibonacci hashing.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class LshForest:
    """LSH forest for near-duplicates: texts whose word shingles have Jaccard similarity >= ``threshold``."""

    shingle_words: int = 5
    threshold: float = 0.8
    trees: int = 32
    target_recall: float = 0.9999

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError("threshold must be above 0 and at most 1")
        if self.expected_recall(1) < self.target_recall:
            raise ValueError(
                f"{self.trees} trees cannot reach the target recall at this threshold"
            )

    def shingles(self, text: str | None) -> np.ndarray:
        """Return the sorted, distinct 64-bit hashes of a text's shingles.

        The text is lowercased and split on ASCII whitespace. A text with too few words becomes a
        single shingle, so it only matches texts with the same words.
        """
        words = (text or "").lower().encode().split()
        word_hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
        width = min(len(words), self.shingle_words)
        hashes = np.zeros(len(words) - width + 1, np.uint64)
        for offset in range(width):
            hashes = ((hashes ^ (hashes >> 32)) * _HASH_MULTIPLIER) + word_hashes[
                offset : offset + len(hashes)
            ]
        sorted_hashes = np.sort(hashes.view(np.int64))
        return sorted_hashes[
            np.concatenate([[True], sorted_hashes[1:] != sorted_hashes[:-1]])
        ]

    def labels(self, shingles: np.ndarray) -> np.ndarray:
        """Compute the MinHash label for each tree, with the first digit in the most significant byte."""
        values = shingles.astype(np.uint32)
        batches = (
            values[start : start + _SHINGLE_BATCH_SIZE]
            for start in range(0, len(values), _SHINGLE_BATCH_SIZE)
        )
        minhashes = np.min(
            [
                np.multiply.outer(batch, self._permutations).min(axis=0)
                for batch in batches
            ],
            axis=0,
        )
        digits = (minhashes * _HASH_MULTIPLIER >> 56).astype(np.uint8)
        return digits.view("<i8")

    def expected_recall(self, depth: int) -> float:
        """Return the probability that a pair at the threshold shares a ``depth``-digit prefix in any tree."""
        return 1 - (1 - self.threshold**depth) ** self.trees

    def search_depth(self, pair_counts_by_depth: Mapping[int, int]) -> int:
        """Return the longest prefix length whose expected and measured recall both meet the target, or 1.

        ``pair_counts_by_depth`` counts the near-duplicate pairs found by brute force, keyed by the
        length of their longest common prefix.
        """
        total_pairs = sum(pair_counts_by_depth.values())
        for depth in range(DIGITS, 1, -1):
            recalled_pairs = sum(
                count
                for match_depth, count in pair_counts_by_depth.items()
                if match_depth >= depth
            )
            if (
                self.expected_recall(depth) >= self.target_recall
                and recalled_pairs >= self.target_recall * total_pairs
            ):
                return depth
        return 1

    @cached_property
    def _permutations(self) -> np.ndarray:
        """MinHash multipliers. Each is odd, so multiplying by it permutes the 32-bit integers."""
        return np.array(
            [xxh32_intdigest(b"", seed) | 1 for seed in range(self.trees * DIGITS)],
            np.uint32,
        )


class RecallProbes:
    """A small sample of texts, compared against all others by brute force to measure a forest's recall."""

    def __init__(self, forest: LshForest, texts: Sequence[str]):
        shingle_sets = [forest.shingles(text) for text in texts or [""]]
        self._threshold = forest.threshold
        self._sizes = np.array([len(shingles) for shingles in shingle_sets])
        self._labels = np.array([forest.labels(shingles) for shingles in shingle_sets])
        self._shingles = np.unique(np.concatenate(shingle_sets))
        self._holders = np.zeros(
            (len(self._shingles), len(shingle_sets) // 8 + 1), np.uint8
        )
        for probe_id, shingles in enumerate(shingle_sets):
            self._holders[self._shingles.searchsorted(shingles), probe_id // 8] |= (
                0x80 >> probe_id % 8
            )

    def matched_depths(self, shingles: np.ndarray, labels: np.ndarray) -> list[int]:
        """Return the longest common prefix length for each near-duplicate probe, excluding identical shingle sets."""
        indices = self._shingles[:-1].searchsorted(shingles)
        indices = indices[self._shingles[indices] == shingles]
        if len(indices) / len(shingles) < self._threshold:
            return []
        overlaps = np.unpackbits(
            self._holders[indices], axis=1, count=len(self._sizes)
        ).sum(axis=0, dtype=int)
        similarity = overlaps / (self._sizes + len(shingles) - overlaps)
        matched_labels = self._labels[
            (similarity >= self._threshold) & (similarity < 1)
        ]
        differences = (matched_labels ^ labels).view(np.uint64).min(axis=1)
        return [
            (64 - difference.bit_length()) // 8 for difference in differences.tolist()
        ]


def find_shared_nodes(labelled_df: DataFrame, depth: int) -> DataFrame:
    """Return ``tree``, ``prefix`` and ``vertex`` for each vertex that shares a trie node at ``depth``.

    ``labelled_df`` must have ``vertex`` and ``labels`` columns. Trie entries are sorted into range
    partitions of equal size, so a skewed node is spread over many tasks. The first and last vertex
    of each batch are always kept, because their node may continue in an adjacent batch.
    """
    suffix_bits = 8 * (DIGITS - depth)

    def filter_shared_prefixes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            trees = batch["tree"].to_numpy()
            prefixes = batch["label"].to_numpy() >> suffix_bits
            same_node = np.ones(len(trees) + 1, bool)
            same_node[1:-1] = (trees[1:] == trees[:-1]) & (
                prefixes[1:] == prefixes[:-1]
            )
            entries = pa.record_batch(
                {"tree": trees, "prefix": prefixes, "vertex": batch["vertex"]}
            )
            yield entries.filter(same_node[:-1] | same_node[1:])

    sort_columns = ["tree", "label", "vertex"]
    entries_df = labelled_df.select(
        F.posexplode("labels").alias("tree", "label"), "vertex"
    )
    sorted_df = entries_df.repartitionByRange(*sort_columns).sortWithinPartitions(
        *sort_columns
    )
    return sorted_df.mapInArrow(
        filter_shared_prefixes, "tree int, prefix long, vertex long"
    )
