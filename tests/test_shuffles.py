"""Tests that ticks are shuffled as little as possible and task size stays bounded as the input grows."""

from contextlib import contextmanager
from itertools import combinations
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from playtrace import schemas
from playtrace.operators import encounters, heartbeats, marts, pairing, runs
from playtrace.plans import build, high_water, refresh
from playtrace.queries import positions as queries
from playtrace.session import materialize
from playtrace.sources import tables
from playtrace.sources.logs import Logs
from playtrace.streaming import positions
from tests.rows import to_multiset, beat, append_log_file, create_df, get_physical_plan

POSITIONS = {"a": 0, "b": 10}
MATCH_HEARTBEATS = [
    beat(team, second, x, player=team)
    for second in range(0, 1800, 30)
    for team, x in POSITIONS.items()
]


def create_heartbeats_df(spark, rows=MATCH_HEARTBEATS):
    return create_df(spark, schemas.HEARTBEAT_FEED, rows)


def materialize_centroids(spark, rows=MATCH_HEARTBEATS):
    return materialize(heartbeats.team_centroids(create_heartbeats_df(spark, rows)))


def find_shuffles(df):
    return [
        line for line in get_physical_plan(df).splitlines() if "- Exchange " in line
    ]


@contextmanager
def shuffles_of_writes(table):
    """Yield a list that records the shuffle count of each write to the table."""
    shuffle_counts = []
    original_overwrite = tables._overwrite

    def count_and_overwrite(df, folder, *args):
        if folder.path.startswith(table.folder.path):
            shuffle_counts.append(len(find_shuffles(df)))
        original_overwrite(df, folder, *args)

    with patch.object(tables, "_overwrite", count_and_overwrite):
        yield shuffle_counts


def test_settled_centroids_are_aggregated_and_partitioned_in_one_shuffle(
    spark, warehouse, tmp_path
):
    append_log_file(tmp_path, "player_heartbeats", MATCH_HEARTBEATS)
    table = warehouse["settled_centroids"]
    stream_df = Logs(spark, str(tmp_path)).stream("player_heartbeats")
    with shuffles_of_writes(table) as shuffle_counts:
        positions.stream_settled_centroids(warehouse, stream_df).awaitTermination()
    assert max(shuffle_counts) == 1
    assert len(table.read().inputFiles()) == 1
    centroids_df = (
        table.read()
        .unionByName(positions.open_centroids(warehouse))
        .select(*schemas.CENTROIDS.names)
    )
    assert to_multiset(centroids_df) == to_multiset(
        heartbeats.team_centroids(Logs(spark, str(tmp_path)).heartbeats())
    )


@pytest.mark.parametrize(
    ("select", "expected"), [(runs.with_ticks, 10), (runs.without_ticks, 990)]
)
def test_only_runs_affected_by_incoming_ticks_are_shuffled(spark, select, expected):
    existing_rows = [
        beat("a", second, session=f"s{i}") for i in range(100) for second in range(10)
    ]
    incoming_keys_df = create_heartbeats_df(spark, existing_rows[:10]).select(
        *heartbeats.TEAM_TICK_KEY
    )
    with patch.object(runs, "in_runs", side_effect=runs.in_runs) as in_runs_spy:
        assert (
            select(
                create_heartbeats_df(spark, existing_rows), incoming_keys_df, few=0
            ).count()
            == expected
        )
    assert in_runs_spy.call_args.args[0].count() == 20


def test_both_window_definitions_reuse_pairing_partitioning(spark):
    rows = [
        beat(team, second, x)
        for second in range(0, 7200, 30)
        for team, x in POSITIONS.items()
    ]
    gap_df = encounters.encounter_definition_gap(materialize_centroids(spark, rows))
    assert not [line for line in find_shuffles(gap_df) if "slice" in line]
    assert to_multiset(gap_df.drop("calendar_day")) == to_multiset(
        [(1, 1, 7350, 7350, 0)]
    )


def test_pair_tile_key_is_stable_when_group_size_changes(spark):
    ids_by_tick = {0: range(3), 1: range(40), 2: range(1, 5)}
    rows = [
        (7, tick, member_id)
        for tick, member_ids in ids_by_tick.items()
        for member_id in member_ids
    ]
    members_df = create_df(
        spark,
        schemas.columns(room=schemas.LONG, tick=schemas.LONG, id=schemas.LONG),
        rows,
    )
    pairs_df = pairing.pairs_within(
        members_df, ["room", "tick"], "id", block_size=8, run=["room"]
    )
    expected = [
        (tick, *pair)
        for tick, member_ids in ids_by_tick.items()
        for pair in combinations(member_ids, 2)
    ]
    assert to_multiset(pairs_df.select("tick", "a.id", "b.id")) == to_multiset(expected)
    assert pairs_df.select(*pairing.TILE_KEY).distinct().count() == 15
    assert (
        pairs_df.groupBy("a", "b")
        .agg(F.count_distinct(*pairing.TILE_KEY).alias("tiles"))
        .filter("tiles > 1")
        .isEmpty()
    )


def test_centroid_rebuild_uses_one_shuffle_and_bounds_file_count(spark, warehouse):
    rows = [
        beat(team, second, x)
        for second in range(0, 3 * 86_400, 300)
        for team, x in POSITIONS.items()
    ]
    table = warehouse["stage_centroids"]
    heartbeats_df = create_heartbeats_df(spark, rows)
    with shuffles_of_writes(table) as shuffle_counts, patch.object(
        runs, "TASK_ROWS", len(rows) // 6
    ):
        build.replace_centroids(warehouse, heartbeats_df)
    assert shuffle_counts == [1]
    assert 6 <= len(table.read().inputFiles()) < 6 + len(table.periods())
    assert to_multiset(table.read().drop("created_at")) == to_multiset(
        heartbeats.team_centroids(heartbeats_df)
    )


def test_team_pair_windows_within_an_hour_are_colocated(spark):
    no_coalesce_spark = spark.newSession()
    no_coalesce_spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = [
        beat(team, second, x * (second % 60))
        for second in range(0, 1800, 30)
        for team, x in POSITIONS.items()
    ]
    windows_df = encounters.encounter_windows(
        materialize_centroids(no_coalesce_spark, rows)
    )
    assert (
        len(
            {
                row.task
                for row in windows_df.withColumn(
                    "task", F.spark_partition_id()
                ).collect()
            }
        )
        <= 2
    )
    assert to_multiset(
        marts.encounter_summary_daily(windows_df).select("daily_encounter_count")
    ) == to_multiset([(30,)])


def test_match_centroids_are_stored_in_one_file_and_windowed_in_two_shuffles(
    spark, tmp_path
):
    append_log_file(tmp_path, "player_heartbeats", MATCH_HEARTBEATS)
    with patch.object(runs, "TASK_ROWS", len(MATCH_HEARTBEATS) // 8):
        windows_df = queries.encounter_windows(spark, str(tmp_path))
    assert len(find_shuffles(windows_df)) == 2
    assert (
        spark.read.parquet(*windows_df.inputFiles())
        .select(F.input_file_name())
        .distinct()
        .count()
        == 1
    )
    assert to_multiset(windows_df.select(encounters.window_seconds())) == to_multiset(
        [(1950,)]
    )


def test_initial_high_water_run_uses_one_shuffle(spark, warehouse):
    with shuffles_of_writes(warehouse["stage_centroids"]) as shuffle_counts:
        high_water.refresh_centroids(warehouse, create_heartbeats_df(spark))
    assert shuffle_counts == [1]
    assert warehouse.read("stage_centroids").count() == len(MATCH_HEARTBEATS)


def test_initial_refresh_uses_one_shuffle(spark, warehouse):
    with shuffles_of_writes(warehouse["stage_centroids"]) as shuffle_counts:
        refresh.refresh_centroids(
            warehouse,
            create_heartbeats_df(spark),
            create_heartbeats_df(spark),
            change="first",
        )
    assert shuffle_counts == [1]
    assert warehouse["stage_centroids"].changes() == ["first"]


def test_pairing_partition_count_scales_with_centroid_count(spark):
    with patch.object(runs, "TASK_ROWS", len(MATCH_HEARTBEATS) // 20):
        distances_df = encounters.team_pair_distances(materialize_centroids(spark))
    assert distances_df.rdd.getNumPartitions() == 20
    assert to_multiset(distances_df.select("distance")) == to_multiset([(10.0,)] * 60)
