import re
from random import Random

import pyarrow.parquet as pq
import pytest

from playtrace.llm import queries
from playtrace.llm.decontamination import (
    ContainmentSearch,
    find_leaks,
    flag_contaminated,
    remove_contaminated,
)
from playtrace.schemas import LONG, TEXT, columns
from playtrace.session import get_shared_folder
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    corpus,
    generate_text,
    with_clashing_columns,
)
from tests.rows import to_multiset, create_df

BENCHMARK = columns(item_id=LONG, text=TEXT)


def reference_contamination(documents, items, threshold=0.8):
    def extract_shingles(text, get_widths):
        words = re.findall(r"[^\W_]+", (text or "").lower())
        return {
            tuple(words[i : i + width])
            for width in get_widths(words)
            for i in range(len(words) - width + 1)
        } - {()}

    item_shingles = [
        (item_id, extract_shingles(text, lambda words: [min(5, len(words))]))
        for item_id, text in set(items)
    ]
    for doc_id, text in set(documents):
        doc_shingles = extract_shingles(text, lambda words: range(1, 6))
        scores = (
            (item_id, len(shingles & doc_shingles) / len(shingles))
            for item_id, shingles in item_shingles
            if shingles
        )
        yield from (
            (doc_id, item_id, containment)
            for item_id, containment in scores
            if containment >= threshold
        )


@pytest.mark.parametrize(
    "search",
    [ContainmentSearch(), ContainmentSearch(threshold=0.5, broadcast_shingles=0)],
    ids=["broadcast", "shuffle"],
)
def test_leaks_match_brute_force_across_item_sizes(spark, search):
    random = Random(1)
    items = [
        (size, generate_text(random, size, "bb"))
        for size in (3, 5, 6, 9, 14, 19, 20, 35, 36, 70, 300, 1200)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        f"{generate_text(random, 50_000)} {items[4][1].upper().replace(' ', ',\n')}",
    ]
    for _, item_text in items * 12:
        leaked_words = item_text.split()[
            : round(
                len(item_text.split()) * random.choice([0.4, 0.6, 0.8, 0.85, 0.9, 1])
            )
        ]
        texts.append(
            " ".join(
                [
                    generate_text(random, random.choice([0, 200])),
                    *leaked_words,
                    generate_text(random, random.choice([0, 9])),
                ]
            )
        )
    documents = [
        *enumerate(texts),
        (None, items[3][1]),
        (8, items[5][1]),
        (8, items[5][1]),
    ]
    items += [items[2], (None, items[3][1]), (98, None), (99, " ?! ")]
    actual = find_leaks(
        *map(
            with_clashing_columns,
            (corpus(spark, documents), create_df(spark, BENCHMARK, items)),
        ),
        search,
    )
    expected = to_multiset(reference_contamination(documents, items, search.threshold))
    assert to_multiset(actual) == expected
    assert (7, 14, 1.0) in expected and any(
        containment == 0.8 for *_, containment in expected
    )


def test_returns_flag_per_row_and_removes_only_contaminated_rows(spark):
    item_text = generate_text(Random(2), 30)
    clean = [(1, "same id, other text"), (None, None), (2, ""), (2, "")]
    contaminated = [(1, item_text), (1, item_text), (None, item_text)]
    documents = with_clashing_columns(corpus(spark, clean + contaminated))
    benchmark = create_df(spark, BENCHMARK, [(1, item_text)])
    assert to_multiset(flag_contaminated(documents, benchmark)) == to_multiset(
        [(doc_id, False, 0, 0.0) for doc_id, _ in clean]
        + [(doc_id, True, 1, 1.0) for doc_id, _ in contaminated]
    )
    assert to_multiset(remove_contaminated(documents, benchmark)) == to_multiset(
        with_clashing_columns(corpus(spark, clean))
    )


def test_short_item_matches_are_reported_but_removal_is_opt_in(spark):
    documents = corpus(spark, [(1, "The end."), (2, "An end.")])
    benchmark = create_df(spark, BENCHMARK, [(1, "The")])
    assert to_multiset(flag_contaminated(documents, benchmark)) == to_multiset(
        [(1, False, 1, 1.0), (2, False, 0, 0.0)]
    )
    assert remove_contaminated(documents, benchmark).count() == 2
    assert (
        remove_contaminated(
            documents, benchmark, ContainmentSearch(short_items_count=True)
        )
        .first()
        .doc_id
        == 2
    )


def test_document_containing_entire_benchmark_is_scanned_once_and_materializes_one_table(
    spark,
):
    """Scanning the document once per item would take over a billion comparisons."""
    random = Random(3)
    tables_before = get_shared_folder(spark).names()
    items = [(item_id, generate_text(random, 30)) for item_id in range(8000)]
    documents = corpus(spark, [(1, " ".join(text for _, text in items))])
    assert flag_contaminated(documents, create_df(spark, BENCHMARK, items)).first() == (
        1,
        True,
        8000,
        1.0,
    )
    assert len(set(get_shared_folder(spark).names()) - set(tables_before)) == 1


def test_empty_tables(spark):
    assert flag_contaminated(
        corpus(spark, []), create_df(spark, BENCHMARK, [(1, "a b c d e")])
    ).isEmpty()
    assert (
        remove_contaminated(
            corpus(spark, [(1, "a b c d e")]), create_df(spark, BENCHMARK, [])
        ).count()
        == 1
    )


def test_sketch_size_grows_with_partition_until_false_negatives_are_unlikely():
    assert list(
        map(ContainmentSearch().sketch_size, (1, 7, 15, 31, 63, 127, 10**9))
    ) == [2, 3, 5, 8, 14, 16, 16]


def test_decontamination_query_matches_brute_force(spark, sample_logs):
    folder = sample_logs / "sf0.01"
    tables = (
        to_multiset(pq.read_table(folder / f"{name}.parquet").select([0, 1]))
        for name in ("documents", "benchmark")
    )
    expected = {(doc_id,) for doc_id, *_ in reference_contamination(*tables)}
    flagged = queries.benchmark_decontamination(spark, str(folder))
    assert expected and to_multiset(
        flagged.filter("contaminated").select("doc_id")
    ) == to_multiset(expected)
