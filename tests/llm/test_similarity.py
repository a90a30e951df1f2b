from collections import Counter, defaultdict
from itertools import combinations
from random import Random

import numpy as np
import pyarrow.parquet as pq
import pytest

from playtrace.llm import queries, verification
from playtrace.llm.forest import LshForest, RecallProbes
from playtrace.llm.similarity import drop_near_duplicates, jaccard_join
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    corpus,
    generate_text,
    with_clashing_columns,
)
from tests.rows import to_multiset

CLASS_COLUMNS = ("doc_id", "class_id", "n_links")


def reference_similarity_join(rows):
    """Return (doc_id, class_id, n_links) per row, using exact pairwise Jaccard similarity of shingles."""
    tokenized_docs = [(text or "").lower().encode().split() for _, text in rows]
    shingle_sets = [
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        for words in tokenized_docs
    ]
    inverted_index = defaultdict(list)
    for i, shingles in enumerate(shingle_sets):
        for shingle in shingles:
            inverted_index[shingle].append(i)
    link_counts = Counter()
    components = [{i} for i in range(len(rows))]
    for (a, b), overlap in Counter(
        pair
        for postings in inverted_index.values()
        for pair in combinations(postings, 2)
    ).items():
        if 5 * overlap >= 4 * (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap):
            link_counts.update((a, b))
            if components[a] is not components[b]:
                merged = components[a] | components[b]
                for member in merged:
                    components[member] = merged
    member_ids = [
        [rows[member][0] for member in members if rows[member][0] is not None]
        for members in components
    ]
    return [
        (doc_id, min(member_ids[i], default=None), link_counts[i])
        for i, (doc_id, _) in enumerate(rows)
    ]


def apply_random_edits(rng, text, n_edits):
    words = text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = generate_text(rng, 1, "cc")
    return " ".join(words)


@pytest.fixture(scope="module")
def rows():
    rng = Random(1)
    base_text, shared_prefix, chain_text = (
        generate_text(rng, size) for size in (120, 60, 400)
    )
    texts = [apply_random_edits(rng, base_text, rng.randint(0, 3)) for _ in range(90)]
    texts += [
        f"{shared_prefix} {generate_text(rng, rng.randint(1, 30), 'bb')}"
        for _ in range(60)
    ]
    texts += [
        " ".join(chain_text.split()[start : start + 100]) for start in range(0, 300, 8)
    ]
    texts += [
        apply_random_edits(rng, text, n_edits)
        for text in (generate_text(rng, 50 + n) for n in range(40))
        for n_edits in (0, 1)
    ]
    texts += [
        "a b c d e f g h",
        "A  b c d e f g h i",
        *EDGE_CASE_TEXTS,
        *(apply_random_edits(rng, chain_text * 99, 9) for _ in "ab"),
    ]
    rng.shuffle(texts)
    return [
        *enumerate(texts),
        (None, base_text),
        (None, "alone"),
        (5, texts[5]),
        (6, "another text"),
    ]


@pytest.mark.parametrize("block_size", [7, 512])
def test_classes_and_links_match_brute_force(spark, rows, block_size):
    result_df = jaccard_join(
        with_clashing_columns(corpus(spark, rows)), block_size=block_size
    )
    assert to_multiset(result_df.select(*CLASS_COLUMNS)) == to_multiset(
        reference_similarity_join(rows)
    )
    assert result_df.first().probe_links > 1000 and result_df.first().probe_recall == 1


def test_drop_near_duplicates_keeps_one_row_per_class(spark):
    rng = Random(2)
    long_text = generate_text(rng, 60_000)
    short_text = generate_text(rng, 99)
    expected_rows = [(1, long_text), (2, short_text), (None, "alone"), (4, None)]
    duplicate_rows = [
        (3, apply_random_edits(rng, long_text, 500)),
        (None, long_text),
        (2, short_text),
        (5, " "),
    ]
    deduplicated_df = drop_near_duplicates(
        with_clashing_columns(corpus(spark, duplicate_rows + expected_rows))
    )
    assert to_multiset(deduplicated_df) == to_multiset(
        with_clashing_columns(corpus(spark, expected_rows))
    )
    assert drop_near_duplicates(corpus(spark, [])).isEmpty()


def test_counts_all_links_in_large_cluster_of_templated_pages(spark):
    template = generate_text(Random(3), 60)
    pages = [(doc_id, f"{template} page{doc_id % 20_000}") for doc_id in range(30_000)]
    assert to_multiset(
        jaccard_join(corpus(spark, pages)).groupBy("class_id", "n_links").count()
    ) == to_multiset([(0, 29_999, 30_000)])


@pytest.fixture
def tiled(monkeypatch):
    """Record the total tile row count for each join run during the test."""
    row_counts = []
    original_tiles = verification._tiles

    def spy_on_tiles(*args):
        tiles_df = original_tiles(*args)
        row_counts.append(tiles_df.count())
        return tiles_df

    monkeypatch.setattr(verification, "_tiles", spy_on_tiles)
    return row_counts


def test_verification_work_scales_linearly_with_chain_length(spark, tiled):
    for length in (500, 2000):
        chain = [
            (doc_id, " ".join(map(str, range(8 * doc_id, 8 * doc_id + 100))))
            for doc_id in range(length)
        ]
        result_df = (
            jaccard_join(corpus(spark, chain), block_size=16)
            .groupBy("class_id", "n_links")
            .count()
        )
        assert to_multiset(result_df) == to_multiset([(0, 1, 2), (0, 2, length - 2)])
    assert tiled[1] < 4.6 * tiled[0]


def test_dense_near_duplicate_cluster_skips_pairwise_comparison(spark, tiled):
    rng = Random(5)
    base_text = generate_text(rng, 400)
    pages = enumerate(
        [base_text] * 9 + [apply_random_edits(rng, base_text, 3) for _ in range(2991)]
    )
    assert to_multiset(
        jaccard_join(corpus(spark, pages)).groupBy("class_id", "n_links").count()
    ) == to_multiset([(0, 2999, 3000)])
    assert tiled == [0]


def test_recall_at_threshold_meets_expected_recall_at_every_depth():
    forest, rng, depths = LshForest(), Random(4), []
    for _ in range(1500):
        words = [str(rng.random()) for _ in range(rng.choice([9, 54]))]
        prefix_shingles = forest.shingles(
            " ".join(words[: 4 + (len(words) - 4) * 4 // 5])
        )
        depths += RecallProbes(forest, [" ".join(words)]).matched_depths(
            prefix_shingles, forest.labels(prefix_shingles)
        )
    assert len(depths) == 1500
    for depth in range(1, 9):
        assert (
            np.mean(np.array(depths) >= depth) >= forest.expected_recall(depth) - 0.004
        )


def test_search_depth_decreases_until_expected_and_measured_recall_meet_target():
    assert LshForest(target_recall=0.9).search_depth({8: 95, 3: 5}) == 8
    assert LshForest(target_recall=0.9).search_depth({8: 80, 5: 15, 3: 5}) == 5
    assert (LshForest().search_depth({}), LshForest().search_depth({8: 99, 4: 1})) == (
        6,
        4,
    )
    with pytest.raises(ValueError, match="cannot reach"):
        LshForest(trees=2)


def test_jaccard_join_query_matches_brute_force(spark, sample_logs):
    table = pq.read_table(
        sample_logs / "sf0.01/documents.parquet", columns=["doc_id", "text"]
    )
    result_df = queries.jaccard_join(spark, str(sample_logs / "sf0.01"))
    assert to_multiset(result_df.select(*CLASS_COLUMNS)) == to_multiset(
        reference_similarity_join(list(to_multiset(table)))
    )
