"""Tests that shuffles co-locate consecutive ticks so repeated IDs compress, while tasks stay small."""

from pathlib import Path
from random import Random
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from playtrace import schemas
from playtrace.functions.times import time_literal
from playtrace.operators import encounters, heartbeats, hotspots, keys, runs
from playtrace.queries import refresh
from playtrace.sources import documents
from playtrace.sources.logs import Logs
from playtrace.sources.tables import MutableTable, TableSpec
from playtrace.sources.warehouse import Warehouse
from playtrace.streaming import stays
from tests.rows import (
    timestamp_at,
    to_multiset,
    beat,
    append_log_file,
    create_df,
    get_physical_plan,
)

MATCH_HEARTBEATS = [
    beat(team, second, x, player=team)
    for second in range(0, 600, 30)
    for team, x in (("a", 0), ("b", 10))
]


@pytest.fixture
def unmerged(spark):
    """Return a session with AQE shuffle partition coalescing disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


def create_heartbeats_df(spark, rows=MATCH_HEARTBEATS):
    return create_df(spark, schemas.HEARTBEAT_FEED, rows)


def count_nonempty_partitions(df):
    return len(
        {row.task for row in df.withColumn("task", F.spark_partition_id()).collect()}
    )


def find_exact_timestamp_shuffles(df):
    shuffles = (
        line
        for line in get_physical_plan(df).splitlines()
        if "Exchange hashpartitioning" in line
    )
    return [
        line for line in shuffles if "event_datetime" in line and "FLOOR" not in line
    ]


def test_tick_backlog_is_not_buffered_in_state_store(spark, warehouse, tmp_path):
    append_log_file(tmp_path, "player_heartbeats", MATCH_HEARTBEATS)
    query = stays.stream_player_stays(
        warehouse, Logs(spark, str(tmp_path)).stream("player_heartbeats")
    )
    query.awaitTermination()
    assert (
        sum(
            state.numRowsUpdated
            for batch in query.recentProgress
            for state in batch.stateOperators
        )
        == 1
    )
    assert to_multiset(
        stays.current_stays(warehouse).select("player_id", "heartbeat_count")
    ) == to_multiset([("a", 20), ("b", 20)])


def test_opponent_search_uses_one_partition_for_short_match(unmerged):
    flagged = hotspots.flag_contested(
        create_heartbeats_df(unmerged, MATCH_HEARTBEATS + MATCH_HEARTBEATS)
    )
    assert count_nonempty_partitions(flagged) == 1
    assert to_multiset(flagged.select("is_contested")) == to_multiset(
        [(True,)] * len(MATCH_HEARTBEATS)
    )


def test_team_centroids_are_colocated_but_long_sessions_span_partitions(unmerged):
    assert (
        count_nonempty_partitions(
            heartbeats.team_centroids(
                create_heartbeats_df(unmerged).filter("team_id = 'a'")
            )
        )
        == 1
    )
    long_session_df = create_heartbeats_df(
        unmerged, [beat("a", second) for second in range(0, 86_400, 300)]
    )
    assert count_nonempty_partitions(heartbeats.team_centroids(long_session_df)) > 4


@pytest.mark.parametrize("nulls_match", [True, False])
def test_tick_filters_match_semi_and_anti_joins_for_large_key_sets(spark, nulls_match):
    rng = Random(1)
    rows = [
        beat(rng.choice(["a", "b", None]), rng.choice([None, 0, 1e-6, 899, 900]))
        for _ in range(60)
    ]
    df = create_heartbeats_df(spark, rows)
    keys_df = create_heartbeats_df(spark, rows[:12]).select(*heartbeats.TEAM_TICK_KEY)
    for tick_filter, reference_join in [
        (runs.with_ticks, keys.with_keys),
        (runs.without_ticks, keys.without_keys),
    ]:
        filtered_df = tick_filter(df, keys_df, nulls_match=nulls_match, few=0)
        assert not find_exact_timestamp_shuffles(filtered_df)
        assert to_multiset(filtered_df) == to_multiset(
            reference_join(df, keys_df, nulls_match=nulls_match)
        )


def test_large_upsert_avoids_exact_timestamp_shuffle(spark, warehouse):
    table = warehouse.table(
        TableSpec(
            "stage",
            "ticks",
            schemas.columns(id=schemas.LONG, event_datetime=schemas.TIME),
        )
    )
    ticks = spark.range(runs.SMALL_KEY_SET_LIMIT + 10).withColumn(
        "event_datetime", time_literal(timestamp_at(0))
    )
    table.replace(ticks.filter("id < 20"))
    with patch.object(
        MutableTable, "_update", autospec=True, side_effect=MutableTable._update
    ) as update_spy:
        table.upsert(ticks.filter("id >= 5"), ["id", "event_datetime"])
    assert not find_exact_timestamp_shuffles(update_spy.call_args.args[2])
    assert (
        table.read().count()
        == table.read().distinct().count()
        == runs.SMALL_KEY_SET_LIMIT + 10
    )


def test_team_centroid_sums_are_colocated(unmerged):
    assert (
        count_nonempty_partitions(
            heartbeats.centroid_sums(
                create_heartbeats_df(unmerged).filter("team_id = 'a'")
            )
        )
        == 1
    )


def test_centroid_comparison_across_batches_avoids_exact_timestamp_shuffle(
    spark, tmp_path
):
    append_log_file(tmp_path, "player_heartbeats", MATCH_HEARTBEATS)
    comparison_df = refresh.refresh_centroids(spark, str(tmp_path), timestamp_at(300))
    assert not find_exact_timestamp_shuffles(comparison_df)
    assert to_multiset(comparison_df.select("in_first_run")) == to_multiset(
        [(True,), (False,)] * 20
    )


def test_exposure_is_counted_by_time_bucket_and_carries_across_boundaries(spark):
    position_fns = {
        "a": lambda second: 0,
        "b": lambda second: 10 if second % 330 == 0 else 99,
    }
    rows = [
        beat(team, second, get_x(second), player=team)
        for second in range(0, 33_000, 30)
        for team, get_x in position_fns.items()
    ]
    exposure = encounters.player_encounter_exposure(
        create_heartbeats_df(spark, rows), create_df(spark, schemas.FACTS, [])
    )
    assert not find_exact_timestamp_shuffles(exposure)
    assert to_multiset(exposure.select("ticks", "exposed_ticks")) == to_multiset(
        [(1100, 600)] * 2
    )


def test_short_match_team_pairs_are_colocated(unmerged):
    pairs = encounters.team_pair_distances(
        heartbeats.team_centroids(create_heartbeats_df(unmerged))
    )
    assert count_nonempty_partitions(pairs) == 1
    assert to_multiset(pairs.select("distance")) == to_multiset([(10.0,)] * 20)


def test_export_task_count_scales_with_heartbeat_count(spark, tmp_path):
    rows = [
        beat("a", second, session=f"s{i:02}") for i in range(80) for second in range(5)
    ]
    export_path = documents.write_session_documents(
        create_heartbeats_df(spark, rows), str(tmp_path), task_rows=10
    )
    documents_per_file = [
        path.read_text().count("\n") for path in Path(export_path).rglob("*.json")
    ]
    assert sum(documents_per_file) == 80 and max(documents_per_file) <= 4


def test_live_centroid_aggregation_avoids_exact_timestamp_shuffle(unmerged, tmp_path):
    totals = Warehouse(unmerged, str(tmp_path / "warehouse"))["live_centroids"]
    for change_id in ("first", "second"):
        totals.add(heartbeats.centroid_sums(create_heartbeats_df(unmerged)), change_id)
    assert not find_exact_timestamp_shuffles(totals.read())
    assert to_multiset(totals.read().select("heartbeat_count")) == to_multiset(
        [(2,)] * len(MATCH_HEARTBEATS)
    )
