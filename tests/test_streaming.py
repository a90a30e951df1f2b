"""Tests that streaming results match the batch SQL across micro-batches, failures and restarts."""

from itertools import batched
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from playtrace.plans.build import build_staging
from playtrace.queries import streams_sql
from playtrace.queries.common_sql import UPLOADED_HEARTBEATS, mart_windows
from playtrace.sources import totals
from playtrace.sources.logs import Logs
from playtrace.sources.tables import BatchLog
from playtrace.sources.warehouse import Warehouse
from playtrace.streaming import documents, marts, positions
from tests.awkward_logs import MALFORMED_DOCUMENTS, add_edge_case_rows
from tests.rows import START, to_multiset, beat, append_log_file, purchase, stopping_at
from tests.streams import (
    assert_matches,
    append_log_in_batches,
    run_with_failure_and_restart,
    generate_three_team_feed,
)


@pytest.fixture(scope="module")
def awkward_rows(tmp_path_factory):
    log_dir = tmp_path_factory.mktemp("awkward")
    add_edge_case_rows(log_dir)
    return lambda log_name: pq.read_table(log_dir / f"{log_name}.parquet").to_pylist()


@pytest.fixture
def logs(spark, tmp_path):
    return Logs(spark, str(tmp_path))


@pytest.fixture
def feed():
    return generate_three_team_feed()


def test_document_stream_matches_batch_and_quarantines_malformed_documents(
    warehouse, logs, tmp_path, awkward_rows
):
    append_log_in_batches(
        tmp_path, "event_session", awkward_rows("event_session"), parts=4
    )
    uploads_df = logs.stream("event_session", files_per_batch=1)
    run_with_failure_and_restart(
        lambda: documents.stream_heartbeats(warehouse, uploads_df), "live_heartbeats"
    )
    assert_matches(
        warehouse.read("live_heartbeats"), tmp_path, streams_sql.STREAM_HEARTBEATS
    )
    assert warehouse.read("malformed_documents").count() == len(MALFORMED_DOCUMENTS)


def test_staging_stream_continues_from_batch_build(spark, logs, tmp_path, awkward_rows):
    warehouse = Warehouse.scratch(spark)
    uploads = awkward_rows("event_session")
    append_log_file(tmp_path, "event_session", uploads[:3])
    build_staging(warehouse, logs.documents())
    append_log_file(tmp_path, "event_session", uploads[3:])
    documents.stream_staging(warehouse, logs.stream("event_session")).awaitTermination()
    assert_matches(
        warehouse.read("event_heartbeat"), tmp_path, streams_sql.STREAM_HEARTBEATS
    )
    windows_sql = (
        f"SELECT * EXCLUDE (any_close) FROM {mart_windows(UPLOADED_HEARTBEATS)}"
    )
    assert_matches(warehouse.read("stage_encounters"), tmp_path, windows_sql)


@pytest.mark.parametrize("direction", [1, -1], ids=["in order", "reversed"])
def test_live_centroids_match_batch(
    spark, logs, tmp_path, monkeypatch, feed, direction
):
    monkeypatch.setattr(totals, "BATCHES_PER_MERGE", 1)
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"), "hour")
    append_log_in_batches(tmp_path, "player_heartbeats", feed[::direction])
    stream_df = logs.stream("player_heartbeats", files_per_batch=1)
    run_with_failure_and_restart(
        lambda: positions.stream_centroids(warehouse, stream_df), "live_centroids"
    )
    centroids_df = warehouse.read("live_centroids")
    assert_matches(centroids_df, tmp_path, streams_sql.STREAM_CENTROIDS)
    aggregated_count = centroids_df.groupBy().sum("heartbeat_count").first()[0]
    assert aggregated_count + warehouse.read("late_heartbeats").count() == len(feed)


def test_single_row_batch_writes_one_row_and_compaction_recovers_from_failure(
    warehouse, logs, tmp_path, feed
):
    table = warehouse["live_centroids"]

    def run_stream_and_list_files():
        positions.stream_centroids(
            warehouse, logs.stream("player_heartbeats")
        ).awaitTermination()
        return set(Path(table.folder.path).rglob("*.parquet"))

    append_log_file(tmp_path, "player_heartbeats", feed)
    files_before = run_stream_and_list_files()
    append_log_file(tmp_path, "player_heartbeats", [beat("a", 60, 7)])
    files_after = run_stream_and_list_files()
    assert (
        files_before < files_after
        and sum(pq.read_metadata(file).num_rows for file in files_after - files_before)
        == 1
    )

    with stopping_at(BatchLog, "replace"):
        table.compact()
    assert_matches(table.read(), tmp_path, streams_sql.STREAM_CENTROIDS)
    warehouse.compact_live_tables()
    assert_matches(table.read(), tmp_path, streams_sql.STREAM_CENTROIDS)
    assert not any("batch=" in file for file in table.read().inputFiles())


def test_resent_purchases_are_deduplicated_without_reading_ledger(
    warehouse, logs, tmp_path, monkeypatch
):
    event_time = START.isoformat()
    batch_date = START.date()
    append_log_file(tmp_path, "dim_players", [("p", "US")])
    append_log_file(
        tmp_path, "event_transaction", [purchase("a", "p", event_time, 5.0)]
    )
    with monkeypatch.context() as patched:
        patched.setattr(BatchLog, "read", None)
        for inbox_rows in (
            [],
            [
                purchase(key, "p", event_time, 1.0, batch_date=batch_date)
                for key in "abb"
            ],
        ):
            append_log_file(tmp_path, "transaction_inbox", inbox_rows)
            marts.stream_weekly_revenue(
                warehouse, logs.purchase_stream(), logs.players
            ).awaitTermination()
    assert to_multiset(
        warehouse.read("live_weekly_revenue").drop("year_week")
    ) == to_multiset([("US", 2, 6.0)])


def test_player_activity_stream_matches_batch(warehouse, logs, tmp_path, awkward_rows):
    append_log_in_batches(tmp_path, "fact_session", awkward_rows("fact_session"))
    facts_df = logs.stream("fact_session", files_per_batch=1)
    run_with_failure_and_restart(
        lambda: marts.stream_player_activity(warehouse, facts_df),
        "live_player_activity",
    )
    assert_matches(
        warehouse.read("live_player_activity"),
        tmp_path,
        streams_sql.STREAM_PLAYER_ACTIVITY,
    )


def test_revenue_matches_batch_when_resent_purchases_arrive_before_originals(
    warehouse, logs, tmp_path, awkward_rows
):
    original_rows = awkward_rows("event_transaction")
    inbox_rows = awkward_rows("transaction_inbox")
    resent_rows = [
        other
        | {
            "transaction_id": original["transaction_id"],
            "batch_date": inbox_rows[0]["batch_date"],
        }
        for original, other in zip(reversed(original_rows), original_rows)
    ]
    append_log_file(tmp_path, "dim_players", awkward_rows("dim_players"))
    append_log_in_batches(tmp_path, "event_transaction", original_rows)
    append_log_in_batches(tmp_path, "transaction_inbox", resent_rows + inbox_rows)
    purchases_df = logs.purchase_stream(files_per_batch=1)
    run_with_failure_and_restart(
        lambda: marts.stream_weekly_revenue(warehouse, purchases_df, logs.players),
        "live_weekly_revenue",
    )
    assert_matches(
        warehouse.read("live_weekly_revenue"),
        tmp_path,
        streams_sql.STREAM_WEEKLY_REVENUE,
    )
    assert not warehouse.read("purchase_ledger").filter("weight < 0").isEmpty()


def test_running_stream_picks_up_new_files(warehouse, logs, tmp_path, awkward_rows):
    first_batch, second_batch = batched(awkward_rows("fact_session")[:20], 10)
    append_log_file(tmp_path, "fact_session", first_batch)
    query = marts.stream_player_activity(
        warehouse, logs.stream("fact_session"), every="1 second"
    )
    try:
        query.processAllAvailable()
        append_log_file(tmp_path, "fact_session", second_batch)
        query.processAllAvailable()
    finally:
        query.stop()
    assert_matches(
        warehouse.read("live_player_activity"),
        tmp_path,
        streams_sql.STREAM_PLAYER_ACTIVITY,
    )
