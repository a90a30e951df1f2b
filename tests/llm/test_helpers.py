from itertools import accumulate
from random import Random

import pytest
from pyspark.sql import functions as F

from playtrace.llm import columns
from playtrace.llm.rows import (
    drop_rows,
    keep_rows,
    add_group_row_number,
    select_rows_by_key,
    row_key,
)
from playtrace.session import materialize
from tests.llm.corpus import corpus, with_clashing_columns
from tests.rows import to_multiset, get_physical_plan


def test_offsets_are_exclusive_prefix_sums(spark):
    length_arrays = [
        Random(size).choices(range(9), k=size)
        for size in (0, 1, 3, 4, 5, 99, 100, 5000)
    ]
    df = spark.createDataFrame(
        [(lengths,) for lengths in length_arrays], "lengths array<int>"
    )
    assert [
        row[0] for row in df.select(columns.offsets(F.col("lengths"))).collect()
    ] == [[0, *accumulate(lengths)][:-1] for lengths in length_arrays]


def test_substrings_use_code_point_offsets_and_preserve_byte_order_mark(spark):
    text = "\ufeffa𝔘\ufeffé"
    spans = [(0, 2), (2, 3), (3, 5), (5, 5)]
    substrings = columns.with_substrings(
        F.col("text"),
        lambda substring: F.array(*(substring(*map(F.lit, span)) for span in spans)),
    )
    assert corpus(spark, [(1, text)]).select(substrings).first()[0] == [
        text[start:end] for start, end in spans
    ]


@pytest.mark.parametrize(
    "filter_words", [1, 1 << 20], ids=["saturated filter", "sparse filter"]
)
def test_select_keep_and_drop_rows_are_exact_regardless_of_bloom_filter_size(
    spark, monkeypatch, filter_words
):
    monkeypatch.setattr("playtrace.operators.keys._FILTER_WORDS", filter_words)
    matched = [(None, "a"), (1, None), *((doc_id, "a") for doc_id in range(300))]
    unmatched = [(None, "b"), (1, "b"), *((doc_id, "a") for doc_id in range(300, 600))]
    documents = with_clashing_columns(corpus(spark, (matched + unmatched) * 2))
    keys = corpus(spark, matched).select(row_key().alias("row_key"))
    mostly_unique = with_clashing_columns(
        corpus(spark, matched + unmatched + matched[:9] + unmatched[:9])
    )
    for actual, expected in [
        (select_rows_by_key(documents, keys), matched),
        (
            keep_rows(
                mostly_unique, keys, mostly_unique.select(row_key().alias("row_key"))
            ),
            matched,
        ),
        (drop_rows(documents, keys), unmatched * 2),
    ]:
        assert actual.columns == documents.columns
        assert to_multiset(actual.select("doc_id", "text")) == to_multiset(expected)


def test_select_rows_by_key_shuffles_texts_once(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    documents = materialize(corpus(session, [(1, "a")]))
    selected = select_rows_by_key(
        documents, materialize(documents.select(row_key().alias("row_key")))
    )
    # One exchange shuffles the texts; the other two are for the keys and their Bloom filter.
    assert get_physical_plan(selected).count("Exchange hashpartitioning") == 3


def test_group_row_numbers_are_contiguous_and_independent_of_partitioning(spark):
    def compute_row_numbers(num_partitions):
        session = spark.newSession()
        session.conf.set("spark.sql.shuffle.partitions", num_partitions)
        skewed = session.range(3000, numPartitions=num_partitions).selectExpr(
            "least(id % 10, 2) AS key", "id"
        )
        return to_multiset(add_group_row_number(skewed, "key", ["id"], "number"))

    actual = compute_row_numbers(3)
    assert actual == compute_row_numbers(40)
    assert sorted((key, row_number) for key, _, row_number in actual) == [
        (key, row_number)
        for key, size in enumerate([300, 300, 2400])
        for row_number in range(size)
    ]
