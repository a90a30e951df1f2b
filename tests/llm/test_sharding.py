from collections import Counter, defaultdict
from math import log2
from random import Random
from zlib import crc32

import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from playtrace.llm import balanced_tree, queries, sharding
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    corpus,
    collect_records,
    with_clashing_columns,
)
from tests.rows import to_multiset


def get_shard_sizes(manifest):
    """Return the total size of each shard, asserting that its slots are contiguous from zero."""
    shards = defaultdict(list)
    for row in manifest:
        shards[row["shard"]].append(row)
    assert all(
        sorted(row["slot"] for row in rows) == list(range(len(rows)))
        for rows in shards.values()
    )
    return [sum(row["size"] for row in shards[shard]) for shard in range(len(shards))]


def test_tree_stays_ordered_and_balanced():
    rng, tree, keys = Random(1), None, set()
    for key in [*range(500), *(rng.randrange(900) for _ in range(4000))]:
        tree = (balanced_tree.remove if key in keys else balanced_tree.insert)(
            tree, key
        )
        keys ^= {key}
        lower_bound = rng.randrange(950)
        assert balanced_tree.ceiling(tree, lower_bound) == min(
            (key for key in keys if key >= lower_bound), default=None
        )
        assert tree.height <= 1.45 * log2(len(keys) + 2)


def reference_bin_packing(sizes, capacity):
    """Pack sizes using best-fit decreasing and return (size, shard) pairs, largest first."""
    free_space, assignments = [], []
    for size in sorted(sizes, reverse=True):
        _, shard = min(
            ((free, i) for i, free in enumerate(free_space) if free >= size),
            default=(0, len(free_space)),
        )
        free_space += [capacity] * (shard == len(free_space))
        free_space[shard] -= size
        assignments.append((size, shard))
    return assignments


@settings(deadline=None, derandomize=True, database=None)
@given(st.lists(st.integers(1, 12), max_size=60), st.integers(1, 30))
def test_histogram_bin_packing_matches_reference(sizes, capacity):
    expected = reference_bin_packing(sizes, capacity)
    runs = sharding.best_fit_decreasing(
        sorted(Counter(sizes).items(), reverse=True), capacity
    )
    assert [
        (run.group_size, run.shard)
        for run in runs
        for _ in range(run.first, run.last + 1)
    ] == expected


def test_skewed_group_is_not_split_and_other_shards_are_balanced(spark, monkeypatch):
    monkeypatch.setattr(sharding, "_LOOKUP_BITS", 3)
    rng = Random(2)
    rows = [
        (doc_id, f"{doc_id:04}" * rng.choice([5, 5, rng.randint(1, 600)]))
        for doc_id in range(2000)
    ]
    rows += [(None, text) for text in EDGE_CASE_TEXTS * 2] + [
        (doc_id, "copy " * 80) for doc_id in range(2000, 3000)
    ]
    manifest = collect_records(
        sharding.shard_evenly(with_clashing_columns(corpus(spark, rows)), 10)
    )
    encoded_rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    actual = to_multiset(
        (row["doc_id"], row["size"], row["text_crc32"]) for row in manifest
    )
    assert actual == to_multiset(
        (doc_id, len(data) + 16, crc32(data)) for doc_id, data in encoded_rows
    )
    assert len({(row["text_crc32"], row["shard"]) for row in manifest}) == len(
        {data for _, data in encoded_rows}
    )
    skewed_size, *other_sizes = get_shard_sizes(manifest)
    assert (skewed_size, len(other_sizes)) == (416_000, 9) and max(
        other_sizes
    ) < 1.01 * min(other_sizes)


def test_shard_by_capacity_uses_fewest_shards_on_small_example(spark):
    sizes_by_source = {
        "a": [30, 30],
        "b": [50],
        "c": [50],
        None: [20, 20],
        "large": [2_000_000],
    }
    docs_df = corpus(
        spark,
        [
            (1, "x" * (size - 16), None, source)
            for source, sizes in sizes_by_source.items()
            for size in sizes
        ],
    )
    assert get_shard_sizes(
        collect_records(sharding.shard_by_capacity(docs_df, 100, F.col("source")))
    ) == [2_000_000, 100, 100]


def test_too_few_groups_leave_shards_empty(spark):
    assert sharding.shard_evenly(corpus(spark, []), 40).isEmpty()
    docs_df = corpus(spark, [(1, "a"), (2, "bb"), (3, "c")])
    assert get_shard_sizes(collect_records(sharding.shard_evenly(docs_df, 40))) == [
        18,
        17,
        17,
    ]


def test_write_shards_writes_all_rows_in_slot_order(spark, tmp_path):
    rows = [
        *((doc_id, "x" * doc_id) for doc_id in range(200)),
        (None, None),
        (7, "x" * 7),
    ]
    docs_df = with_clashing_columns(corpus(spark, rows))
    sharding.write_shards(
        docs_df, sharding.shard_evenly(docs_df, 3), str(tmp_path / "shards")
    )
    shards = [
        pq.read_table(shard_dir).to_pylist()
        for shard_dir in (tmp_path / "shards").glob("shard=*")
    ]
    assert len(shards) == 3 and all(
        [row["slot"] for row in shard] == list(range(len(shard))) for shard in shards
    )
    assert to_multiset(
        (row["doc_id"], row["text"]) for shard in shards for row in shard
    ) == to_multiset(rows)


def test_shard_manifest_query_produces_forty_balanced_shards(spark, sample_logs):
    sizes = get_shard_sizes(
        collect_records(queries.shard_manifest(spark, str(sample_logs / "sf0.1")))
    )
    assert len(sizes) == 40 and max(sizes) < 1.01 * min(sizes)


def test_shard_manifest_query_matches_reference(spark, sample_logs):
    manifest = {
        row["doc_id"]: row
        for row in collect_records(
            queries.shard_manifest(spark, str(sample_logs / "sf0.01"))
        )
    }
    group_sizes = Counter()
    for row in pq.read_table(sample_logs / "sf0.01/documents.parquet").to_pylist():
        group_sizes[row["text"], manifest[row["doc_id"]]["shard"]] += (
            len(row["text"].encode()) + 16
        )
    actual = [
        (size + -size % 2 ** max(size.bit_length() - 10, 0), shard)
        for (_, shard), size in group_sizes.items()
    ]
    size_counts = Counter(size for size, _ in actual)
    capacity = sharding.find_min_capacity(sorted(size_counts.items(), reverse=True), 40)
    assert to_multiset(actual) == to_multiset(
        reference_bin_packing(size_counts.elements(), capacity)
    )
