"""Tests for key lookups against large history tables."""

import pytest
from pyspark.sql import functions as F

from playtrace.operators.keys import lookup_by_keys, bloom_filter_join, with_keys
from playtrace.schemas import INT, LONG, TEXT, columns
from playtrace.session import materialize
from playtrace.sources.tables import TableSpec
from playtrace.sources.warehouse import Warehouse
from tests.rows import to_multiset, create_df


def count_shuffled_rows(df):
    """Execute the query and return the total number of shuffle records written."""

    def sum_shuffle_records(node):
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_shuffle_records(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_shuffle_records(node.plan())
        records_written = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if node.nodeName() == "Exchange"
            else 0
        )
        return records_written + sum(
            sum_shuffle_records(node.children().apply(i))
            for i in range(node.children().size())
        )

    df.collect()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan())


@pytest.mark.parametrize("nulls_match", [True, False])
def test_lookup_matches_plain_join_with_nulls_duplicates_and_mismatched_types(
    spark, nulls_match
):
    pairs = [(word, number) for word in ("a", "A", "", None) for number in (1, 2, None)]
    history_df = create_df(spark, columns(word=TEXT, filled=INT), pairs * 2)
    keys_df = create_df(
        spark, columns(word=TEXT, filled=LONG), [*pairs[::2], *pairs[-3:], ("a", 2**40)]
    )
    matches = to_multiset(lookup_by_keys(history_df, keys_df, nulls_match=nulls_match))
    assert matches and matches == to_multiset(
        with_keys(history_df, keys_df, nulls_match=nulls_match)
    )
    assert lookup_by_keys(
        history_df, keys_df.limit(0), nulls_match=nulls_match
    ).isEmpty()


def test_saturated_bloom_filter_has_no_false_negatives(spark, monkeypatch):
    monkeypatch.setattr("playtrace.operators.keys._FILTER_WORDS", 1)
    assert (
        bloom_filter_join(
            spark.range(2000), F.col("id"), spark.range(1000), F.col("id")
        ).count()
        == 2000
    )


def test_batch_too_large_to_broadcast_does_not_shuffle_stored_keys(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spec = TableSpec(
        "test", "log", columns(id=LONG), primary_key="id", append_only=True
    )
    table = Warehouse(session, str(tmp_path)).table(spec)
    table.replace(session.range(200_000))
    batch_df = materialize(session.range(199_990, 200_990))
    for matched_df in (table.taken_keys(batch_df), table.lookup(batch_df)):
        # The batch is shuffled to build the Bloom filter, deduplicate its keys and perform the join.
        assert 1000 < count_shuffled_rows(matched_df) < 3 * 1000 + 100
        assert to_multiset(matched_df) == to_multiset(zip(range(199_990, 200_000)))
