from collections import defaultdict
from functools import reduce
from math import inf, isfinite, nan
from operator import add

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import ArrayType

from playtrace.llm import neighbours, queries
from playtrace.llm.neighbours import (
    SearchParams,
    build_index,
    calibrate,
    sample_pivots,
    nearest_neighbours,
    search,
)
from playtrace.llm.permutations import InvertedIndex, footrule, rerank
from playtrace.schemas import DOUBLE, LONG, columns
from tests.llm.corpus import with_clashing_columns
from tests.rows import to_multiset, create_df

VECTORS = columns(vec_id=LONG, embedding=ArrayType(DOUBLE))


def brute_force_knn(rows, query_rows, k):
    def is_valid(vec_id, vector):
        return (
            vec_id is not None
            and vector
            and None not in vector
            and all(map(isfinite, vector))
            and any(vector)
        )

    results = []
    for query_id, query in (row for row in query_rows if is_valid(*row)):
        candidates = [row for row in rows if is_valid(*row)]
        candidates.remove((query_id, query))
        scored = sorted(
            (-reduce(add, (a * b for a, b in zip(query, vector))), vec_id)
            for vec_id, vector in candidates
        )
        results += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(scored[:k], start=1)
        ]
    return results


def compute_recall(actual, expected):
    """Return recall, requiring exact scores for hits. Also assert each query's result count and order."""
    results_by_query = defaultdict(list)
    for query_id, _, vec_id, score in sorted(actual):
        results_by_query[query_id].append((-score, vec_id))
    assert all(results == sorted(results) for results in results_by_query.values())
    assert to_multiset(row[:2] for row in actual) == to_multiset(
        row[:2] for row in expected
    )
    hits = {(query_id, *rest) for query_id, _, *rest in actual} & {
        (query_id, *rest) for query_id, _, *rest in expected
    }
    return len(hits) / len(expected)


def test_inverted_index_computes_footrule_distance():
    random = np.random.default_rng(1)
    query, *rows = (random.permutation(12)[:5].astype(np.uint16) for _ in range(60))

    def get_pivot_ranks(permutation):
        return np.array(
            [
                permutation.tolist().index(pivot) if pivot in permutation else 5
                for pivot in range(12)
            ]
        )

    distances = InvertedIndex(np.array([query, *rows]), 12).footrule(query)
    assert distances.tolist() == [
        0,
        *(np.abs(get_pivot_ranks(row) - get_pivot_ranks(query)).sum() for row in rows),
    ]
    assert (
        footrule(np.array([query, *rows]), get_pivot_ranks(query)).tolist()
        == distances.tolist()
    )


@pytest.mark.parametrize("scale", [1e-160, 1.0, 1e150])
def test_reranking_is_exact_when_scores_differ_only_by_summation_order(scale):
    random = np.random.default_rng(4)
    components = random.normal(size=64) * scale
    query = np.full(64, scale)
    vectors = np.array(
        [random.permutation(components) * factor for factor in [1, 1, 0.5] * 100]
    )
    ids, scores = rerank(vectors, np.arange(300), query, 10, np.abs(vectors).max())
    query_row = (-1, query.tolist())
    expected = brute_force_knn(
        [query_row, *enumerate(vectors.tolist())], [query_row], 10
    )
    assert list(zip(ids, scores)) == [row[2:] for row in expected]


def test_nearest_neighbours_query_meets_recall_target_on_sample_data(
    spark, sample_logs
):
    folder = sample_logs / "sf0.1"
    rows = [
        (row["vec_id"], row["embedding"])
        for row in pq.read_table(folder / "embeddings.parquet").to_pylist()
    ]
    result = queries.nearest_neighbours(spark, str(folder))
    assert [dtype for _, dtype in result.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "double",
        "double",
    ]
    actual = result.collect()
    recall = compute_recall(
        [row[:4] for row in actual],
        brute_force_knn(rows, [row for row in rows if row[0] % 20 == 0], 20),
    )
    assert recall >= 0.95 and actual[0].measured_recall >= 0.97


@pytest.fixture(scope="module")
def clustered(spark):
    """Return vectors with varying norms drawn from 40 clusters, along with their index."""
    random = np.random.default_rng(2)
    points = random.normal(size=(40, 24))[
        random.integers(40, size=3000)
    ] + random.normal(0, 0.3, (3000, 24))
    rows = list(enumerate((points * random.uniform(0.8, 1.25, (3000, 1))).tolist()))
    vectors = create_df(spark, VECTORS, rows)
    return rows, build_index(vectors, sample_pivots(vectors, 256, 16))


def test_calibration_on_clustered_vectors_probes_few_cells_and_generalises_to_unseen_queries(
    spark, clustered
):
    rows, index = clustered
    search_params = calibrate(index, create_df(spark, VECTORS, rows[:200]), 10, 0.95)
    assert (
        index.rows.count() == len(rows)
        and search_params.cells < 64
        and search_params.recall >= 0.95
    )
    actual = search(
        index, create_df(spark, VECTORS, rows[-100:]), 10, search_params, shard_size=100
    ).collect()
    assert compute_recall(actual, brute_force_knn(rows, rows[-100:], 10)) >= 0.9


def test_falls_back_to_exact_search_with_too_few_candidates(spark, clustered):
    rows, index = clustered
    actual = search(
        index,
        create_df(spark, VECTORS, rows[:20]),
        10,
        SearchParams(1, 0, 0.0),
        shard_size=100,
    )
    assert to_multiset(actual) == to_multiset(brute_force_knn(rows, rows[:20], 10))


def test_prunes_low_norm_tiers_without_changing_results(spark, monkeypatch):
    random = np.random.default_rng(6)
    points = random.normal(size=(3000, 16)) * random.lognormal(0, 1, (3000, 1))
    rows = list(enumerate(points.tolist()))
    norms = np.hypot.reduce(points, axis=1)
    query_counts_by_tier = {}
    vectors = create_df(spark, VECTORS, rows)
    query_vectors = create_df(spark, VECTORS, rows[:100])
    index = build_index(vectors, sample_pivots(vectors, 64, 8))
    original_visit_shards = neighbours._visit_shards

    def spy_visit_shards(*args):
        *_, tier, tier_queries = args
        query_counts_by_tier[tier] = tier_queries.count()
        return original_visit_shards(*args)

    def count_unpruned_queries(tier):
        scores = np.where(norms > tier.longest, points[:100] @ points.T, -inf)
        return np.sum(np.sort(scores)[:, -11] <= norms[:100] * tier.longest)

    monkeypatch.setattr(neighbours, "_visit_shards", spy_visit_shards)
    assert to_multiset(
        search(index, query_vectors, 10, index.everything, shard_size=40)
    ) == to_multiset(brute_force_knn(rows, rows[:100], 10))
    assert len(query_counts_by_tier) > 1 and min(
        query_counts_by_tier
    ).shortest > np.median(norms)
    assert query_counts_by_tier == {
        tier: count_unpruned_queries(tier)
        for tier in neighbours._tiers(index, 40)
        if count_unpruned_queries(tier)
    }

    tiered_results = to_multiset(
        search(index, query_vectors, 10, SearchParams(64, 66, 0.0), shard_size=40)
    )
    monkeypatch.setattr(
        neighbours, "_tiers", lambda *_: [neighbours._NormTier(0.0, inf)]
    )
    single_tier_results = to_multiset(
        search(index, query_vectors, 10, SearchParams(64, 66, 0.0), shard_size=40)
    )
    assert tiered_results == single_tier_results


def test_ties_between_low_and_high_norm_vectors_are_broken_by_id(spark):
    rows = [
        (0, [1.0, 0.0]),
        (1, [3.0, 0.0]),
        *((vec_id, [3.0, 50.0 * vec_id]) for vec_id in range(2, 6)),
    ]
    vectors = create_df(spark, VECTORS, rows)
    index = build_index(vectors, sample_pivots(vectors))
    actual = search(
        index, create_df(spark, VECTORS, rows[:1]), 2, index.everything, shard_size=4
    )
    assert to_multiset(actual) == to_multiset([(0, 1, 1, 3.0), (0, 2, 2, 3.0)])


def test_search_handles_skew_from_duplicate_vectors(spark):
    points = np.random.default_rng(3).normal(size=(900, 8))
    points[::3] = points[0] * 3
    rows = list(enumerate(points.tolist()))
    vectors = create_df(spark, VECTORS, rows)
    index = build_index(vectors, sample_pivots(vectors, 32, 8))
    actual = search(
        index, create_df(spark, VECTORS, rows[::10]), 5, index.everything, shard_size=50
    )
    assert to_multiset(actual) == to_multiset(brute_force_knn(rows, rows[::10], 5))


def test_handles_invalid_rows_ties_and_duplicates(spark):
    rows = [
        (1, [1.0, 0.0]),
        (2, [0.0, 1.0]),
        (3, [0.0, 1.0]),
        (4, [-2.0]),
        (5, [0.1, 1e-300, 1e100]),
        (2, [0.0, 1.0]),
    ]
    rows += [
        (6, None),
        (7, []),
        (8, [0.0, -0.0]),
        (9, [1.0, None]),
        (10, [nan, 1.0]),
        (11, [-inf]),
        (None, [1.0]),
    ]
    vectors = with_clashing_columns(create_df(spark, VECTORS, rows))
    assert to_multiset(
        nearest_neighbours(vectors, vectors, 20).drop("measured_recall")
    ) == to_multiset(brute_force_knn(rows, rows, 20))


@pytest.mark.parametrize(
    ("rows", "asked"), [([], []), ([], [(1, [1.0, 2.0])]), ([(1, [1.0])], [(1, [1.0])])]
)
def test_returns_no_neighbours_without_other_rows(spark, rows, asked):
    assert nearest_neighbours(
        create_df(spark, VECTORS, rows), create_df(spark, VECTORS, asked), 3
    ).isEmpty()
