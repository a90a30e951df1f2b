"""Approximate nearest neighbour search by inner product, using a permutation index.

Each vector is encoded as an ordered list of its nearest pivots and assigned to the *cell* of the first.
The cells are concatenated and split into equal-sized shards, each with its own inverted index. A query
is routed to the shards that hold its nearest cells. Each shard ranks its rows by footrule distance and
reranks all those within a radius by their exact scores.

The required cell count and radius depend on the data, so neither is fixed. Both are increased until
a sample of the queries meets the target recall against a brute-force search of all rows.

A permutation captures only a vector's direction, but a high-norm vector can score well even at a wide
angle, which forces a wider search. Rows are therefore searched in *tiers* of descending norm. A score is
bounded by the product of the two norms, so a query terminates early once no later tier can change its result.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType

from playtrace.llm.permutations import (
    PIVOT_ID_DTYPE,
    InvertedIndex,
    Pivots,
    as_matrix,
    top_k_indices,
    footrule,
    serialize_vectors,
    rerank,
)
from playtrace.llm.workers import flat_map_sorted_groups, share
from playtrace.operators.keys import aggregate_by_key
from playtrace.schemas import DOUBLE, LONG, columns
from playtrace.session import intermediate_tables, materialize

SHARD_SIZE = 4096

# Maximum number of rows in a score matrix.
_BATCH_SIZE = 1024
# Each tier grows the cumulative row count by at least this factor, so a trillion rows need at most 15 tiers.
_TIER_GROWTH_FACTOR = 4
# Upper bounds on a score's floating-point error: relative for rounding, absolute for underflow.
_ROUNDING, _UNDERFLOW = 1e-9, 1e-300
_NEIGHBOURS_SCHEMA = columns(
    digest=BinaryType(), vec_id=ArrayType(LONG), score=ArrayType(DOUBLE)
)


class SearchParams(NamedTuple):
    """The number of nearest ``cells`` to search and the footrule ``radius`` within which rows are reranked.

    ``recall`` is the fraction of the sampled queries' true neighbours that fall within both limits.
    """

    cells: int
    radius: float
    recall: float


class _NormTier(NamedTuple):
    """An inclusive range of vector norms."""

    shortest: float
    longest: float


@dataclass(frozen=True)
class PermutationIndex:
    """Broadcast pivots and the vectors encoded against them.

    ``rows`` is a materialized table of ``vec_id``, ``vector``, ``norm``, ``permutation`` and ``cell``.
    """

    pivots: Broadcast[Pivots]
    rows: DataFrame

    @property
    def everything(self) -> SearchParams:
        """Parameters for an exact, exhaustive search."""
        return SearchParams(len(self.pivots.value), float("inf"), 1.0)


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int, target_recall: float = 0.97
) -> DataFrame:
    """Build, calibrate and search an index. Return the columns of ``search`` plus ``measured_recall``."""
    with intermediate_tables() as materialize_temp:
        pivots = sample_pivots(vectors)
        index = PermutationIndex(
            pivots, materialize_temp(_encode_vectors(vectors, pivots))
        )
        search_params = calibrate(index, queries, k, target_recall)
        return search(index, queries, k, search_params).withColumn(
            "measured_recall", F.lit(search_params.recall)
        )


def sample_pivots(
    vectors: DataFrame, sample_size: int = 1024, length: int = 64
) -> Broadcast[Pivots]:
    """Broadcast up to ``sample_size`` distinct, hash-sampled vectors as pivots for permutations of ``length``."""
    if not 0 < sample_size <= np.iinfo(PIVOT_ID_DTYPE).max:
        raise ValueError(
            f"sample_size must be from 1 to {np.iinfo(PIVOT_ID_DTYPE).max}"
        )
    valid_df = _filter_valid_vectors(vectors)
    dimension = valid_df.agg(F.max(F.size("embedding"))).first()[0]
    if dimension is None:
        return share(vectors.sparkSession, Pivots.along(np.ones((1, 1)), length))
    sample = (
        _sample(valid_df, sample_size)
        .select("embedding")
        .toArrow()["embedding"]
        .combine_chunks()
    )
    return share(
        vectors.sparkSession,
        Pivots.along(np.unique(as_matrix(sample, dimension), axis=0), length),
    )


def build_index(vectors: DataFrame, pivots: Broadcast[Pivots]) -> PermutationIndex:
    """Index every row with a ``vec_id`` and an ``embedding``, materializing to shared storage for reuse."""
    return PermutationIndex(pivots, materialize(_encode_vectors(vectors, pivots)))


def calibrate(
    index: PermutationIndex,
    queries: DataFrame,
    k: int,
    target_recall: float = 0.97,
    max_probes: int = 512,
) -> SearchParams:
    """Find a small cell count and radius that meet ``target_recall`` at ``k`` on up to ``max_probes`` queries.

    The parameters are estimated on half of the sampled queries and increased until the held-out half,
    whose recall is reported, also meets the target. Falls back to an exact search.
    """
    ground_truth = _find_exact_neighbours(index, queries, k, max_probes)
    cells = ground_truth["cells"].to_numpy()
    distances = ground_truth["distance"].to_numpy()
    held_out = ground_truth["probe"].to_numpy() % 2 == 1
    if held_out.any() and not held_out.all():
        for miss_rate in (1 - target_recall) * np.array(
            [1 / 2, 1 / 3, 1 / 5, 1 / 10, 0]
        ):
            num_cells, radius = np.quantile(
                [cells[~held_out], distances[~held_out]],
                1 - miss_rate,
                1,
                method="higher",
            )
            recall = np.mean(
                (cells[held_out] <= num_cells) & (distances[held_out] <= radius)
            )
            if recall >= target_recall:
                return SearchParams(int(num_cells), float(radius), float(recall))
    return index.everything


def search(
    index: PermutationIndex,
    queries: DataFrame,
    k: int,
    reach: SearchParams,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Return the top ``k`` neighbours found per query: ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    The score is the double-precision inner product, and ties go to the smaller id. A query with too
    few results within ``reach`` falls back to an exact search, so only a small index returns fewer
    than ``k``. The nearest row with the query's own id is excluded, but duplicates of that row count
    as ordinary neighbours. Duplicate queries produce duplicate results.

    Indexed rows and queries are ignored if the id is null or the vector is null, zero, or has a null
    or non-finite component. Vectors with too few components are zero-padded. Other columns are ignored.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    with intermediate_tables() as materialize_temp:
        queries_df = materialize_temp(
            _encode_vectors(queries, index.pivots).withColumn(
                "digest", F.unhex(F.sha1("vector"))
            )
        )
        distinct_df = queries_df.groupBy("digest").agg(
            *(F.min(name).alias(name) for name in ("vector", "norm", "permutation"))
        )
        hash_counts_df = aggregate_by_key(
            index.rows, [_vector_hash()], copies=F.count("*")
        )
        rows = _drop_excess_duplicates(
            index.rows,
            materialize_temp(
                hash_counts_df.filter(F.col("copies") > k + 1).select("hash")
            ),
            k + 1,
        )
        tiers = _tiers(index, shard_size)

        def run_search(reach: SearchParams, pending_df: DataFrame) -> DataFrame:
            search_tier = partial(_visit_shards, index, rows, shard_size, k + 1, reach)
            return _search_tiers_by_norm(
                search_tier, tiers, pending_df, k + 1, materialize_temp
            )

        results_df = run_search(reach, distinct_df).filter(F.size("nearest") > k)
        incomplete_df = materialize_temp(
            distinct_df.join(results_df, "digest", "left_anti")
        )
        if not incomplete_df.isEmpty():
            results_df = results_df.unionByName(
                run_search(index.everything, incomplete_df)
            )

        non_self_matches = F.filter("nearest", lambda _, i: i + 1 != F.col("own_place"))
        return materialize(
            queries_df.select(F.col("vec_id").alias("query_id"), "digest")
            .join(results_df, "digest")
            .withColumn(
                "own_place", F.array_position("nearest.vec_id", F.col("query_id"))
            )
            .select(
                "query_id",
                F.posexplode(F.slice(non_self_matches, 1, k)).alias(
                    "place", "neighbour"
                ),
            )
            .select(
                "query_id",
                (F.col("place") + 1).alias("rank"),
                "neighbour.vec_id",
                "neighbour.score",
            )
        )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Keep the rows with a non-null id and a finite, non-zero embedding.

    Avoids higher-order functions, which Spark runs in interpreted mode. The NaN check returns null
    if a component is null, so those rows are dropped too.
    """
    typed_df = vectors.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")
    )
    has_only_numbers = ~F.array_contains("embedding", float("nan"))
    max_abs = F.greatest(F.array_max("embedding"), -F.array_min("embedding"))
    return typed_df.filter(
        F.isnotnull("vec_id")
        & has_only_numbers
        & (max_abs > 0)
        & (max_abs < float("inf"))
    )


def _sample(valid_df: DataFrame, size: int) -> DataFrame:
    """Sample up to ``size`` rows by hash.

    The hash is stored in a column because Spark re-evaluates a sort expression on every comparison.
    """
    return (
        valid_df.withColumn("lot", F.xxhash64("vec_id", "embedding", F.lit(size)))
        .orderBy("lot")
        .limit(size)
    )


def _slice_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch.slice(start, _BATCH_SIZE)
        for batch in batches
        for start in range(0, len(batch), _BATCH_SIZE)
    )


def _encode_vectors(
    vectors: DataFrame, broadcast_pivots: Broadcast[Pivots]
) -> DataFrame:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pivots = broadcast_pivots.value
        for batch in _slice_batches(batches):
            matrix = as_matrix(batch["embedding"], pivots.dimension)
            permutations = pivots.nearest(matrix, pivots.length)
            yield pa.record_batch(
                {
                    "vec_id": batch["vec_id"],
                    "vector": serialize_vectors(matrix),
                    "norm": np.hypot.reduce(matrix, axis=1, initial=_UNDERFLOW),
                    "permutation": [
                        permutation.tobytes() for permutation in permutations
                    ],
                    "cell": permutations[:, 0].astype(np.int32),
                }
            )

    return _filter_valid_vectors(vectors).mapInArrow(
        encode, "vec_id long, vector binary, norm double, permutation binary, cell int"
    )


def _top_k_per_key(rows: DataFrame, key: str, count: int) -> DataFrame:
    """Keep the ``count`` highest-scoring rows per key. Each task shuffles only its local top rows."""
    rank = F.row_number().over(
        Window.partitionBy(key).orderBy(F.desc("score"), "vec_id")
    )
    return rows.withColumn("place", rank).filter(F.col("place") <= count)


def _find_exact_neighbours(
    index: PermutationIndex, queries: DataFrame, k: int, max_probes: int
) -> pa.Table:
    """Return sampled queries' true neighbours, with the ``cells`` and footrule ``distance`` needed to find each."""
    sample = _sample(_filter_valid_vectors(queries), max_probes).toArrow()
    broadcast_pivots = index.pivots
    matrix = as_matrix(
        sample["embedding"].combine_chunks(), broadcast_pivots.value.dimension
    )
    pivot_ranks = np.argsort(
        broadcast_pivots.value.nearest(matrix, len(broadcast_pivots.value))
    ).astype(PIVOT_ID_DTYPE)
    broadcast_probes = share(
        queries.sparkSession, (sample["vec_id"].to_numpy(), matrix, pivot_ranks)
    )

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pivots = broadcast_pivots.value
        for batch in batches:
            ids = batch["vec_id"].to_numpy()
            cells = batch["cell"].to_numpy()
            vectors = pivots.read_vectors(batch["vector"].to_pylist())
            permutations = pivots.read_permutations(batch["permutation"].to_pylist())
            for probe_id, (query_id, query_vector, ranks) in enumerate(
                zip(*broadcast_probes.value)
            ):
                scores = vectors @ query_vector
                nearest = top_k_indices(scores, ids, k + 1)
                nearest = nearest[ids[nearest] != query_id]
                yield pa.record_batch(
                    {
                        "probe": np.full(len(nearest), probe_id),
                        "vec_id": ids[nearest],
                        "score": scores[nearest],
                        "cells": ranks[cells[nearest]].astype(np.int64) + 1,
                        "distance": footrule(permutations[nearest], ranks),
                    }
                )

    scored_df = index.rows.mapInArrow(
        score_batches,
        "probe long, vec_id long, score double, cells long, distance long",
    )
    return _top_k_per_key(scored_df, "probe", k).toArrow()


def _vector_hash() -> Column:
    return F.xxhash64("vector").alias("hash")


def _drop_excess_duplicates(
    rows: DataFrame, hot_keys_df: DataFrame, count: int
) -> DataFrame:
    """Keep at most ``count`` duplicates of each vector whose hash is in ``hot_keys_df``.

    Duplicates tie on score, so only those with the smallest ids can be in any query's top ``count``.
    """
    hashed_df = rows.select("*", _vector_hash())
    capped_df = _top_k_per_key(
        hashed_df.join(hot_keys_df, "hash", "left_semi").withColumn("score", F.lit(0)),
        "vector",
        count,
    )
    return hashed_df.join(hot_keys_df, "hash", "left_anti").unionByName(
        capped_df.drop("score", "place")
    )


def _tiers(index: PermutationIndex, shard_size: int) -> list[_NormTier]:
    """Merge log-scale norm buckets into tiers, in descending order of norm.

    Each bucket spans a factor of sqrt(2), so doubles yield fewer than 4,200 buckets to collect.
    """
    buckets_df = index.rows.groupBy(F.rint(2 * F.log2("norm"))).agg(
        F.min("norm"), F.max("norm"), F.count("*")
    )
    tiers, cumulative_rows, target_rows = [], 0, 0
    for _, min_norm, max_norm, size in sorted(buckets_df.collect(), reverse=True):
        if cumulative_rows < target_rows:
            max_norm = tiers.pop().longest
        else:
            target_rows = max(shard_size, _TIER_GROWTH_FACTOR * cumulative_rows)
        tiers.append(_NormTier(min_norm, max_norm))
        cumulative_rows += size
    return tiers or [_NormTier(0.0, 0.0)]


def _search_tiers_by_norm(
    search_tier: Callable[[_NormTier, DataFrame], DataFrame],
    tiers: Sequence[_NormTier],
    queries: DataFrame,
    count: int,
    materialize_temp: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return the ``count`` ``nearest`` rows per query ``digest``, skipping tiers that cannot change the result."""

    def aggregate_top_k(scored_df: DataFrame) -> DataFrame:
        ranked = F.sort_array(F.collect_list(F.struct("place", "vec_id", "score")))
        return materialize_temp(
            _top_k_per_key(scored_df, "digest", count)
            .groupBy("digest")
            .agg(ranked.alias("nearest"))
        )

    results_df = aggregate_top_k(search_tier(tiers[0], queries))
    for tier in tiers[1:]:
        upper_bound = F.col("norm") * tier.longest * (1 + _ROUNDING) + _UNDERFLOW
        is_complete = F.coalesce(
            F.get("nearest", count - 1)["score"] > upper_bound, F.lit(False)
        )
        queries = materialize_temp(
            queries.join(results_df, "digest", "left")
            .filter(~is_complete)
            .drop("nearest")
        )
        if queries.isEmpty():
            break
        results_df = aggregate_top_k(
            search_tier(tier, queries).unionByName(
                results_df.select("digest", F.inline("nearest")).drop("place")
            )
        )
    return results_df


def _cell_bounds(index: PermutationIndex, predicate: Column) -> np.ndarray:
    """Return each cell's start offset and the final end offset, from the matching rows' distinct vector counts."""
    sizes = np.zeros(len(index.pivots.value) + 1, np.int64)
    for cell, size in (
        index.rows.filter(predicate)
        .groupBy("cell")
        .agg(F.approx_count_distinct("vector"))
        .collect()
    ):
        sizes[cell + 1] = size
    return np.cumsum(sizes)


def _visit_shards(
    index: PermutationIndex,
    rows: DataFrame,
    shard_size: int,
    count: int,
    reach: SearchParams,
    tier: _NormTier,
    queries: DataFrame,
) -> DataFrame:
    """Return ``vec_id`` and ``score`` for each shard's top ``count`` rows within ``reach``, per query ``digest``."""
    in_tier = F.col("norm").between(*tier)
    broadcast_pivots = index.pivots
    bounds = _cell_bounds(index, in_tier)

    @F.arrow_udf("array<long>")
    def route_to_shards(vectors: pa.Array) -> pa.Array:
        pivots = broadcast_pivots.value
        shards_by_query = []
        shards_by_cell = [
            range(start // shard_size, -(-end // shard_size))
            for start, end in zip(bounds, bounds[1:])
        ]
        for vector in vectors.to_pylist():
            (cells,) = pivots.nearest(
                pivots.read_vectors([vector]), reach.cells
            ).tolist()
            shards_by_query.append(
                list({shard for cell in cells for shard in shards_by_cell[cell]})
            )
        return pa.array(shards_by_query, pa.list_(pa.int64()))

    def search_shard(records: Iterator[tuple]) -> Iterator[tuple]:
        pivots, index_rows = broadcast_pivots.value, []
        for is_query, group in groupby(records, attrgetter("is_query")):
            if not is_query:
                index_rows = list(group)
            elif index_rows:
                ids = np.array([row.vec_id for row in index_rows])
                vectors = pivots.read_vectors([row.vector for row in index_rows])
                inverted_index = InvertedIndex(
                    pivots.read_permutations([row.permutation for row in index_rows]),
                    len(pivots),
                )
                max_abs = np.abs(vectors).max()
                for query in group:
                    distances = inverted_index.footrule(
                        *pivots.read_permutations([query.permutation])
                    )
                    candidates = np.flatnonzero(distances <= reach.radius)
                    (query_vector,) = pivots.read_vectors([query.vector])
                    yield query.digest, *rerank(
                        vectors[candidates],
                        ids[candidates],
                        query_vector,
                        count,
                        max_abs,
                    )

    cell_offsets = F.expr(f"array({','.join(f'{bound}L' for bound in bounds)})")
    start = F.get(cell_offsets, F.col("cell"))
    end = F.get(cell_offsets, F.col("cell") + 1)
    shard_id = F.call_function(
        "div", start + F.pmod("hash", end - start), F.lit(shard_size)
    )
    sharded_rows_df = rows.filter(in_tier).select(
        shard_id.alias("shard"), "vec_id", "vector", "permutation"
    )
    routed_queries_df = queries.drop("norm").withColumn(
        "shard", F.explode(route_to_shards("vector"))
    )
    combined_df = sharded_rows_df.unionByName(
        routed_queries_df, allowMissingColumns=True
    ).withColumn("is_query", F.isnull("vec_id"))
    results_df = flat_map_sorted_groups(
        combined_df, ["shard"], ["is_query"], search_shard, _NEIGHBOURS_SCHEMA
    )
    return results_df.select("digest", F.inline(F.arrays_zip("vec_id", "score")))
