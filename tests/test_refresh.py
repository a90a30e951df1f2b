import re
import shutil
from pathlib import Path

import pytest

from playtrace import schemas
from playtrace.cli import main
from playtrace.plans import build, high_water
from playtrace.plans.compaction import compact_logs
from playtrace.plans.ingest import load_sources, ingest_new_files
from playtrace.plans.refresh import run_incremental
from playtrace.plans.scheduled import run_scheduled
from playtrace.queries.common_sql import BUILT_TABLES
from playtrace.sources.logs import Logs
from playtrace.sources.tables import MutableTable
from playtrace.sources.warehouse import Warehouse
from tests.rows import (
    timestamp_at,
    to_multiset,
    beat,
    append_log_file,
    make_document_json,
    make_fact,
    failing_inside_write,
    get_file_mtimes,
    create_df,
    purchase,
    recording_reads,
    count_rows_written,
    connect_duckdb,
    stopping_at,
    upload,
)

INCREMENTAL_TABLES = (*build.STAGE_TABLES, "player_activity_daily")
ALL_TABLES = (*build.STAGE_TABLES, *build.MARTS)
DAY = 86_400


def make_two_team_heartbeats(session, x_by_second):
    """Return heartbeats for each given second, with team a at the origin and team b at the given x."""
    return [
        row
        for second, x in x_by_second.items()
        for row in (
            beat("a", second, session=session),
            beat("b", second, x, session=session),
        )
    ]


def assert_equals_full_build(warehouse, logs, table_names=INCREMENTAL_TABLES):
    """Assert that the stored tables match the reference SQL run over all delivered logs."""
    for name in table_names:
        actual = warehouse.read(name).drop("created_at", "document_id", "document_date")
        expected = connect_duckdb(Path(logs.folder)).sql(
            f"WITH {BUILT_TABLES} SELECT {','.join(actual.columns)} FROM {name}"
        )
        assert to_multiset(actual) == to_multiset(expected), name


def deliver_initial_batch(log_dir):
    heartbeats = make_two_team_heartbeats(
        "long", {0: 10, 2 * DAY: 60, 4 * DAY: 10}
    ) + make_two_team_heartbeats("other", {0: 10})
    append_log_file(
        log_dir,
        "event_session",
        [upload("1", make_document_json("long", heartbeats), 5 * DAY)],
    )
    append_log_file(
        log_dir,
        "fact_session",
        [
            make_fact("p", timestamp_at(day * DAY).isoformat(), 1, 2, loaded=5 * DAY)
            for day in (0, 2)
        ],
    )
    append_log_file(
        log_dir,
        "event_transaction",
        [purchase("t1", "p", timestamp_at(4 * DAY).isoformat(), 0.1)],
    )
    append_log_file(log_dir, "dim_players", [("p", "US")])


def deliver_late_rows(log_dir):
    """Append late-arriving rows with timestamps no newer than the initial batch.

    The rows remove an encounter window, merge two streaks and change one week's revenue.
    """
    late_document = make_document_json(
        "long", [beat("b", 2 * DAY, 0, session="long", player="q")]
    )
    append_log_file(
        log_dir,
        "event_session",
        [upload("2", late_document, 5 * DAY), upload("3", "made-up garbage", 0)],
    )
    append_log_file(
        log_dir,
        "fact_session",
        [make_fact("p", timestamp_at(DAY).isoformat(), 3, None), make_fact("q", "n/a")],
    )
    append_log_file(
        log_dir,
        "event_transaction",
        [
            purchase("t2", "p", timestamp_at(DAY).isoformat(), 0.2),
            purchase("t3", "q", None),
        ],
    )


@pytest.fixture(scope="module")
def first_run(spark, tmp_path_factory):
    """Build a warehouse from the initial batch, then append late-arriving rows to its source logs."""
    base_dir = tmp_path_factory.mktemp("first-run")
    deliver_initial_batch(base_dir / "logs")
    logs = Logs(spark, str(base_dir / "logs"))
    run_scheduled(Warehouse(spark, str(base_dir / "warehouse"), "hour"), logs)
    deliver_late_rows(base_dir / "logs")
    return base_dir / "warehouse", logs


@pytest.fixture
def behind(spark, tmp_path, first_run):
    return (
        Warehouse(spark, str(shutil.copytree(first_run[0], tmp_path / "behind"))),
        first_run[1],
    )


def test_single_run_refreshes_all_tables_regardless_of_timestamps(
    spark, warehouse, tmp_path
):
    logs = Logs(spark, str(tmp_path))
    deliver_initial_batch(tmp_path)
    assert run_scheduled(warehouse, logs, timestamp_at(5 * DAY)) == (
        timestamp_at(4 * DAY),
        DAY,
        "pass",
        0,
    )
    deliver_late_rows(tmp_path)
    assert run_scheduled(warehouse, logs, timestamp_at(6 * DAY)).status == "warn"
    assert_equals_full_build(warehouse, logs, ALL_TABLES)
    assert warehouse.read("stage_encounters").count() == 2
    assert (
        warehouse.read("player_consecutive_days_monthly")
        .filter("player_id = 'p'")
        .first()[-1]
        == 3
    )

    mtimes_before = get_file_mtimes(warehouse)
    assert run_scheduled(warehouse, logs).status == "error"
    assert get_file_mtimes(warehouse) == mtimes_before

    append_log_file(tmp_path, "dim_players", [("q", "FR")])
    run_scheduled(warehouse, logs)
    assert_equals_full_build(
        warehouse, logs, ["country_monthly_playtime", "country_weekly_revenue"]
    )


def test_scheduled_run_recovers_from_successive_write_failures(behind):
    warehouse, logs = behind
    for name in (
        "event_session",
        "malformed_documents",
        *build.STAGE_TABLES,
        *build.ENCOUNTER_MARTS,
    ):
        with failing_inside_write(name):
            run_scheduled(warehouse, logs)
    run_scheduled(warehouse, logs)
    assert_equals_full_build(warehouse, logs, ALL_TABLES)
    assert warehouse.read("malformed_documents").count() == 1


@pytest.mark.parametrize("failing", INCREMENTAL_TABLES)
def test_write_failure_during_build_preserves_history(behind, failing):
    warehouse, logs = behind
    with failing_inside_write(failing):
        build.build_warehouse(
            warehouse, "stage" if failing in build.STAGE_TABLES else "mart"
        )
    ingest_new_files(warehouse, logs)
    run_incremental(warehouse)
    assert_equals_full_build(warehouse, logs)


def test_file_modified_after_ingestion_is_rejected(spark, warehouse, tmp_path):
    deliver_initial_batch(tmp_path)
    ingest_new_files(warehouse, Logs(spark, str(tmp_path)))
    (tmp_path / "fact_session.parquet/0000.parquet").touch()
    assert ingest_new_files(warehouse, Logs(spark, str(tmp_path))) == 1
    assert (
        warehouse["fact_session"].files().filter("status = 'changed'").first().file_name
        == "0000.parquet"
    )
    assert warehouse.read("fact_session").count() == 2


def test_duplicate_purchase_and_invalid_snapshot_are_reported_without_failing_run(
    spark, warehouse, tmp_path
):
    deliver_initial_batch(tmp_path / "sound")
    logs = Logs(spark, str(shutil.copytree(tmp_path / "sound", tmp_path / "faulty")))
    ingest_new_files(warehouse, logs)
    append_log_file(
        tmp_path / "faulty",
        "event_transaction",
        [purchase(key, "p", timestamp_at(0).isoformat()) for key in ("t1", "t9")],
    )
    append_log_file(tmp_path / "faulty", "dim_players", [("p", "FR")])
    for dir_name in ("sound", "faulty"):
        deliver_late_rows(tmp_path / dir_name)
    assert [run_scheduled(warehouse, logs).refused for _ in range(2)] == [2, 2]
    assert_equals_full_build(
        warehouse, Logs(spark, str(tmp_path / "sound")), ALL_TABLES
    )


def test_log_compaction_preserves_ingestion_state_and_triggers_no_rebuild(
    spark, warehouse, tmp_path
):
    logs = Logs(spark, str(tmp_path))
    deliver_initial_batch(tmp_path)
    run_scheduled(warehouse, logs)
    for key in "xy":
        append_log_file(
            tmp_path,
            "event_session",
            [
                upload(
                    key,
                    make_document_json(key, make_two_team_heartbeats(key, {DAY: 10})),
                )
            ],
        )
        append_log_file(
            tmp_path,
            "fact_session",
            [make_fact("p", timestamp_at(9 * DAY).isoformat(), 4, 1)],
        )
        append_log_file(
            tmp_path,
            "event_transaction",
            [purchase(key, "p", timestamp_at(9 * DAY).isoformat(), 5.0)],
        )
        ingest_new_files(warehouse, logs)
    run_scheduled(warehouse)

    assert main(["compact", warehouse.root.path, "--raw"]) == 0
    compacted_tables = (
        "event_session",
        "event_heartbeat",
        "fact_session",
        "event_transaction",
    )
    assert [
        len(warehouse[name].location.names("batch=*")) for name in compacted_tables
    ] == [2] * 4
    mtimes_before = get_file_mtimes(warehouse)
    run_scheduled(warehouse, logs)
    compact_logs(warehouse)
    assert get_file_mtimes(warehouse) == mtimes_before

    versions = {
        name: warehouse[name].version()
        for name in ALL_TABLES
        if not name.startswith("country")
    }
    deliver_late_rows(tmp_path)
    run_scheduled(warehouse, logs)
    assert {name: warehouse[name].version() for name in versions} == versions
    assert_equals_full_build(warehouse, logs, ALL_TABLES)


def test_compaction_loses_no_data_when_interrupted_or_tables_are_stale(
    spark, warehouse
):
    def append_three_fact_batches():
        for _ in range(3):
            warehouse["fact_session"].append(
                create_df(spark, schemas.FACTS, [make_fact("p", timestamp_at(0), 1)])
            )

    def refresh_and_get_kill_totals():
        run_scheduled(warehouse)
        return [
            warehouse.read(name).first().total_kills
            for name in ("player_activity_daily", "player_stats_lifetime")
        ]

    append_three_fact_batches()
    assert refresh_and_get_kill_totals() == [3, 3]
    with stopping_at(
        MutableTable,
        "_add",
        lambda table, *_: table.spec.name == "player_stats_lifetime",
    ):
        compact_logs(warehouse)
    append_three_fact_batches()
    assert refresh_and_get_kill_totals() == [6, 6]
    append_three_fact_batches()
    compact_logs(warehouse)
    assert refresh_and_get_kill_totals() == [9, 9]


def test_session_refresh_reads_only_affected_month_partitions(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"), "month")
    logs = Logs(spark, str(tmp_path))
    other_heartbeats = [
        row
        for month in range(6)
        for row in make_two_team_heartbeats(f"other-{month}", {month * 31 * DAY: 10})
    ]
    append_log_file(
        tmp_path,
        "event_session",
        [
            upload(
                "1",
                make_document_json(
                    "s",
                    make_two_team_heartbeats("s", {0: 90, 93 * DAY: 90})
                    + other_heartbeats,
                ),
            )
        ],
    )
    append_log_file(tmp_path, "fact_session", [])
    load_sources(warehouse, logs, "sessions")
    build.build_staging(warehouse)

    # The session has ticks in June and September. A late-arriving July tick adds a third window.
    late_uploads = [
        upload(
            "2", make_document_json("s", make_two_team_heartbeats("s", {31 * DAY: 90}))
        )
    ]
    append_log_file(tmp_path, "event_session", late_uploads)
    warehouse["event_session"].append(create_df(spark, schemas.DOCUMENTS, late_uploads))
    with recording_reads() as read_paths:
        run_incremental(warehouse)
    for table in ("stage_encounters", "stage_centroids"):
        partitions_read = " ".join(
            path.rpartition("=")[2] for path in read_paths if f"/{table}/" in path
        )
        assert set(re.findall(r"[\d*]+", partitions_read)) == {
            "202506",
            "202507",
            "202509",
        }
    assert_equals_full_build(warehouse, logs)


def test_new_fact_rewrites_only_affected_bucket_of_lifetime_mart(spark, warehouse):
    def append_facts_and_refresh(players):
        warehouse["fact_session"].append(
            create_df(
                spark,
                schemas.FACTS,
                [make_fact(player, timestamp_at(0), 2) for player in players],
            )
        )
        run_scheduled(warehouse)

    append_facts_and_refresh(map(str, range(640)))
    mtimes_before = get_file_mtimes(warehouse)
    append_facts_and_refresh(["7"])
    (rows_written,) = count_rows_written(
        warehouse, mtimes_before, "player_stats_lifetime"
    )
    assert rows_written < 2 * 640 / warehouse.buckets
    assert to_multiset(
        warehouse.read("player_stats_lifetime").select("total_kills")
    ) == to_multiset([(2,)] * 639 + [(4,)])


def test_interrupted_incremental_run_after_build_matches_full_build_on_retry(
    spark, warehouse, tmp_path
):
    logs = Logs(spark, str(tmp_path))
    heartbeats = make_two_team_heartbeats(
        "long", {0: 10, 2 * DAY: 60, 4 * DAY: 10}
    ) + make_two_team_heartbeats("other", {0: 10})
    append_log_file(
        tmp_path, "event_session", [upload("1", make_document_json("long", heartbeats))]
    )
    append_log_file(
        tmp_path, "fact_session", [make_fact("p", timestamp_at(0).isoformat(), 1, 1)]
    )
    load_sources(warehouse, logs, "sessions")
    build.build_warehouse(warehouse, now=timestamp_at(1))
    assert warehouse.read("stage_encounters").count() == 3

    # The late heartbeat moves team b's centroid into range on the middle day, merging two windows.
    late_document = make_document_json(
        "long", [beat("b", 2 * DAY, 0, session="long", player="q")]
    )
    append_log_file(
        tmp_path,
        "event_session",
        [upload("2", late_document, 9 * DAY), upload("3", "made-up garbage", 9 * DAY)],
    )
    append_log_file(
        tmp_path,
        "fact_session",
        [make_fact("p", timestamp_at(0).isoformat(), 2, 1, loaded=9 * DAY)] * 2,
    )
    for log in ("dim_players", "event_transaction"):
        append_log_file(tmp_path, log, [])
    ingest_new_files(warehouse, logs)
    with stopping_at(
        MutableTable, "upsert", lambda table, *_: table.spec.name == "stage_encounters"
    ):
        run_incremental(warehouse, now=timestamp_at(2))
    run_incremental(warehouse, now=timestamp_at(3))
    run_incremental(warehouse, now=timestamp_at(4))

    assert_equals_full_build(warehouse, logs)
    assert warehouse.read("stage_encounters").count() == 2
    assert to_multiset(
        warehouse.read("malformed_documents").select("session_id")
    ) == to_multiset([("3",)])
    counts_by_load_time = (
        warehouse.read("stage_centroids").groupBy("created_at").count()
    )
    # Only the affected centroid was rewritten, and the restart did not repeat that write.
    assert to_multiset(counts_by_load_time) == to_multiset(
        [(timestamp_at(1), 7), (timestamp_at(2), 1)]
    )


def test_initial_run_interrupted_after_heartbeat_load_can_be_retried(
    spark, warehouse, tmp_path
):
    logs = Logs(spark, str(tmp_path))
    append_log_file(
        tmp_path,
        "event_session",
        [
            upload(
                "1",
                make_document_json("s", make_two_team_heartbeats("s", {0: 90, 30: 10})),
            )
        ],
    )
    append_log_file(tmp_path, "fact_session", [make_fact("p", "n/a")])
    load_sources(warehouse, logs, "sessions")
    with stopping_at(MutableTable, "replace"):
        run_incremental(warehouse)
    run_incremental(warehouse)
    assert_equals_full_build(warehouse, logs)


def test_unknown_layer_or_mart_raises_without_modifying_warehouse(warehouse):
    entries_before = warehouse.root.names()
    with pytest.raises(ValueError, match="unknown layer"):
        build.build_warehouse(warehouse, "raw")
    with pytest.raises(ValueError, match="unknown mart"):
        build.rebuild_mart(warehouse, "dim_players")
    assert warehouse.root.names() == entries_before


@pytest.mark.parametrize(
    "first_delivery", [{"A": 0}, {}], ids=["after A", "from empty"]
)
def test_high_water_refresh_loses_late_and_overlapping_sessions(
    spark, warehouse, tmp_path, first_delivery
):
    logs = Logs(spark, str(tmp_path))
    for session_starts in (first_delivery, {"overlapping": 900, "late": -3 * 3600}):
        uploads, facts = [], []
        for name, start in session_starts.items():
            heartbeats = [
                beat("t", start + 30 * tick, session=name) for tick in range(60)
            ]
            uploads.append(
                upload(name, make_document_json(name, heartbeats, start + 1800))
            )
            facts.append(make_fact(name, timestamp_at(start).isoformat()))
        append_log_file(tmp_path, "event_session", uploads)
        append_log_file(tmp_path, "fact_session", facts)
        high_water.refresh_heartbeats(warehouse, logs.documents())
        high_water.refresh_centroids(
            warehouse, warehouse.read("event_heartbeat_high_water")
        )
        high_water.refresh_player_activity(warehouse, logs.facts())

    def count_by_key(table, key="session_id"):
        return dict(warehouse.read(table).groupBy(key).count().collect())

    if first_delivery:
        assert count_by_key("event_heartbeat_high_water") == {
            "A": 60,
            "overlapping": 60,
        }
        assert count_by_key("stage_centroids") == {"A": 60, "overlapping": 30}
        assert count_by_key("player_activity_daily", "player_id") == {"A": 1}
    else:
        assert count_by_key("stage_centroids") == {"overlapping": 60, "late": 60}
        assert count_by_key("player_activity_daily", "player_id") == {
            "overlapping": 1,
            "late": 1,
        }
