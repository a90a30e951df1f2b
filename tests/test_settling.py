"""Tests that streams with expiring state write each result exactly once and account for every input row."""

from random import Random

import pytest
from pyspark.sql import functions as F

from playtrace.queries import streams_sql
from playtrace.sources.logs import Logs
from playtrace.streaming import positions, stays
from tests.rows import timestamp_at, to_multiset, beat, append_log_file, recording_reads
from tests.streams import (
    assert_matches,
    append_log_in_batches,
    run_with_failure_and_restart,
    fail_second_batch,
    generate_three_team_feed,
)

YEAR = 365 * 86_400


@pytest.fixture
def logs(spark, tmp_path):
    for feed_name in ("player_heartbeats", "festival_heartbeats"):
        (tmp_path / f"{feed_name}.parquet").mkdir()
    return Logs(spark, str(tmp_path))


def total(df):
    return df.agg(F.zeroifnull(F.sum("heartbeat_count"))).first()[0]


@pytest.mark.parametrize(
    ("direction", "failing_table"),
    [(1, "closed_encounters"), (-1, "settled_centroids")],
    ids=["in order", "reversed"],
)
def test_encounters_match_sql_regardless_of_batching_and_arrival_order(
    warehouse, logs, tmp_path, direction, failing_table
):
    future_dated_rows = [beat(team, 9 * YEAR, delay=-9 * YEAR) for team in "ab"]
    feed = future_dated_rows + generate_three_team_feed()
    append_log_in_batches(tmp_path, "player_heartbeats", feed[::direction], parts=4)
    stream = logs.stream("player_heartbeats", files_per_batch=1)
    with recording_reads() as read_paths:
        run_with_failure_and_restart(
            lambda: positions.stream_encounters(warehouse, stream), failing_table
        )
    assert read_paths and not [
        path
        for path in read_paths
        if "_centroids/" in path or "closed_encounters/" in path
    ]
    assert_matches(
        positions.current_encounters(warehouse), tmp_path, streams_sql.STREAM_ENCOUNTERS
    )

    finalized_df = warehouse.read("settled_centroids")
    pending_df = positions.open_centroids(warehouse)
    rejected_df = warehouse.read("unsettled_heartbeats")
    assert total(finalized_df) + total(pending_df) + rejected_df.count() == len(feed)
    assert (
        max(
            to_multiset(
                finalized_df.union(pending_df).select("team_id", "event_datetime")
            ).values()
        )
        == 1
    )
    assert rejected_df.filter("reason = 'overtaken'").isEmpty() == (direction == 1)
    if direction == 1:
        assert_matches(
            finalized_df.union(pending_df), tmp_path, streams_sql.STREAM_CENTROIDS
        )
        assert (
            pending_df.count() < 15 and warehouse.read("open_encounters").count() <= 6
        )


def test_stay_is_emitted_only_after_arrival_time_watermark_passes(
    warehouse, logs, tmp_path
):
    def append_and_process(feed_name, *rows):
        append_log_file(tmp_path, feed_name, rows)
        stays.stream_player_stays(warehouse, logs.live_stream()).awaitTermination()
        return (
            to_multiset(stays.current_stays(warehouse).drop("session_id")),
            warehouse["closed_stays"].read().count(),
        )

    assert stays.current_stays(warehouse).isEmpty()
    clock_skewed_rows = [
        beat("t", 700, player="q", delay=-600),
        beat("t", YEAR, player="q", delay=-YEAR),
    ]
    other_player_stay = ("q", timestamp_at(700), timestamp_at(700), 1, 30, False)
    # A row with a null player ID arrives at the last moment the stay can still be extended.
    assert append_and_process(
        "player_heartbeats",
        *clock_skewed_rows,
        *[beat("t", 0)] * 2,
        beat("t", 0, player=None, delay=780),
    ) == (
        to_multiset(
            [("p", timestamp_at(0), timestamp_at(0), 2, 30, False), other_player_stay]
        ),
        0,
    )
    expected_stays = to_multiset(
        [("p", timestamp_at(0), timestamp_at(180), 3, 60, True), other_player_stay]
    )
    assert (
        append_and_process(
            "festival_heartbeats",
            beat("t", 180, delay=600),
            beat("t", 0, delay=960.000001),
        )[0]
        == expected_stays
    )
    assert append_and_process("player_heartbeats", beat("t", None, delay=961)) == (
        expected_stays,
        1,
    )
    reasons = warehouse.read("stayless_heartbeats").select("reason")
    assert to_multiset(reasons) == to_multiset(
        zip(["future_dated", "missing_key", "too_late", "missing_key"])
    )


def test_stays_are_not_split_duplicated_or_lost_across_batches_and_restarts(
    warehouse, logs, tmp_path
):
    rng, feed = Random(4), []
    for session, player in [("s", "p"), ("s", "q"), ("S", "p"), (None, "p")]:
        second = 0
        for _ in range(80):
            second += rng.choice([0, 0.001, 30, 30, 30, 180, 180.000001, 900])
            delay = rng.choice([0, 0, 1, 300, 600, 600.000001, -600, -600.000001])
            feed.append(beat("t", second, session=session, player=player, delay=delay))
    feed.sort(key=lambda row: row["received_at"])
    append_log_in_batches(tmp_path, "festival_heartbeats", feed, parts=4)

    def start_query():
        return stays.stream_player_stays(warehouse, logs.live_stream(files_per_batch=1))

    fail_second_batch(start_query, "closed_stays")
    first_batch_rejects = warehouse["stayless_heartbeats"].read_batch("stays-00000000")
    assert (
        total(stays.current_stays(warehouse)) + first_batch_rejects.count()
        == len(feed) / 4
    )
    start_query().awaitTermination()
    append_log_file(tmp_path, "player_heartbeats", [])
    stays_df = stays.current_stays(warehouse)
    assert_matches(stays_df, tmp_path, streams_sql.STREAM_PLAYER_STAYS)
    assert to_multiset(stays_df.filter("closed").drop("closed")) == to_multiset(
        warehouse.read("closed_stays")
    )
    assert total(stays_df) + warehouse.read("stayless_heartbeats").count() == len(feed)


def test_uses_rocksdb_state_store_without_modifying_caller_session(
    spark, warehouse, logs, tmp_path
):
    append_log_file(tmp_path, "player_heartbeats", [beat("t", 0)])
    query = positions.stream_settled_centroids(warehouse, logs.live_stream())
    query.awaitTermination()
    assert any(
        name.startswith("rocksdb")
        for name in query.lastProgress.stateOperators[0].customMetrics
    )
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )
