import pytest

from playtrace.cli import main
from playtrace.queries import marts_sql, quality_sql
from playtrace.sources.warehouse import Warehouse
from tests.rows import (
    START,
    to_multiset,
    beat,
    append_log_file,
    purchase,
    connect_duckdb,
    upload,
)


def test_pipeline_runs_end_to_end(spark, sample_logs, tmp_path, capsys):
    root = str(tmp_path / "warehouse")
    logs_dir = sample_logs / "sf0.001"
    output_dir = str(tmp_path / "saved")
    assert main(["load", root, str(logs_dir), "--period", "month"]) == 0
    assert main(["build", root]) == 0
    assert main(["refresh", root]) == 0
    assert main(["rebuild", root, "country_weekly_revenue"]) == 0
    # The files are already loaded, so these runs do not ingest them again.
    assert main(["run", root, str(logs_dir), "--now", "2025-08-01T00:00:00"]) == 0
    assert main(["run", root, str(logs_dir)]) == 1

    assert (
        main(
            ["sql", root, "SELECT * FROM country_weekly_revenue", "--save", output_dir]
        )
        == 0
    )
    assert to_multiset(spark.read.parquet(output_dir)) == to_multiset(
        connect_duckdb(logs_dir).sql(marts_sql.COUNTRY_WEEKLY_REVENUE)
    )

    assert main(["report", root, "2025-07-07", "2025-06-15"]) == 0
    assert "top_country_playtime" in capsys.readouterr().out

    # The sample logs contain deliberate data quality issues.
    assert main(["audit", root, str(logs_dir), "--save", f"{output_dir}-audit"]) == 1
    assert to_multiset(spark.read.parquet(f"{output_dir}-audit")) == to_multiset(
        connect_duckdb(logs_dir).sql(quality_sql.QUALITY_REPORT)
    )


def test_freshness_exit_code_depends_on_current_time(spark, sample_logs):
    logs_dir = str(sample_logs / "sf0.001")
    assert main(["freshness", logs_dir, "--now", "2025-07-01T00:00:00"]) == 0
    assert main(["freshness", logs_dir]) == 1


def test_exported_documents_can_be_reingested(spark, sample_logs, tmp_path):
    root = str(tmp_path / "warehouse")
    logs_dir = sample_logs / "sf0.001"
    assert main(["export", root, str(logs_dir), str(tmp_path)]) == 0
    assert (
        main(["land", root, str(tmp_path / "session_documents"), "--json-lines"]) == 0
    )
    one_day_sessions = connect_duckdb(logs_dir).sql("""
        SELECT session_id FROM player_heartbeats WHERE session_id IS NOT NULL
        GROUP BY 1 HAVING count(DISTINCT CAST(event_datetime AS DATE)) = 1""")
    assert to_multiset(
        Warehouse(spark, root).read("event_session").select("session_id")
    ) == to_multiset(one_day_sessions)


def test_predefined_queries_run_by_name(spark, sample_logs, capsys):
    assert (
        main(["query", "positions.session_durations", str(sample_logs / "sf0.001")])
        == 0
    )
    assert "duration_seconds" in capsys.readouterr().out
    with pytest.raises(SystemExit):
        main(["query", "positions.nothing", str(sample_logs)])


def test_feed_and_purchase_commands_populate_tables(spark, tmp_path):
    root = str(tmp_path / "warehouse")
    logs_dir = tmp_path / "logs"
    event_time = START.isoformat()
    append_log_file(logs_dir, "player_heartbeats", [beat("t", -86_400), beat("t", 0)])
    append_log_file(logs_dir, "dim_players", [("p", "FR")])
    append_log_file(logs_dir, "event_transaction", [purchase("old", "p", event_time)])
    append_log_file(
        logs_dir,
        "transaction_inbox",
        [purchase("new", "p", event_time, batch_date=START.date())],
    )
    for command, table, expected_count in [
        (["append"], "event_transaction", 1),
        (["archive", "2025-06-01"], "archived_heartbeats", 1),
        (["stream", "centroids"], "live_centroids", 2),
        (["stream", "stays"], "closed_stays", 1),
        (["stream", "revenue"], "purchase_ledger", 2),
    ]:
        assert main([command[0], root, str(logs_dir), *command[1:]]) == 0
        assert Warehouse(spark, root).read(table).count() == expected_count
    assert (
        main(["compact", root])
        == main(["current", root, "stays", "--save", str(tmp_path / "stays")])
        == 0
    )
    assert to_multiset(
        spark.read.parquet(str(tmp_path / "stays")).select("closed")
    ) == to_multiset([(True,), (False,)])


def test_file_commands_report_errors_via_exit_code(spark, tmp_path):
    root = str(tmp_path / "warehouse")
    restored_root = str(tmp_path / "restored")
    logs_dir = tmp_path / "logs"
    uploads_dir = logs_dir / "event_session.parquet"
    backup_dir = str(tmp_path / "backup")
    append_log_file(logs_dir, "event_session", [upload("a", "{}")])
    append_log_file(logs_dir, "dim_players", [("p", "FR")])
    assert (
        main(["intake", root, "event_session", str(uploads_dir), "--buckets", "2"]) == 0
    )
    (uploads_dir / "empty.parquet").touch()
    assert main(["intake", root, "event_session", str(uploads_dir)]) == 1
    assert (
        main(["backup", root, backup_dir])
        == main(["restore", restored_root, backup_dir])
        == 0
    )
    assert main(["players", restored_root, str(logs_dir)]) == 0
    assert [
        Warehouse(spark, restored_root).read(name).count()
        for name in ("event_session", "player_changes")
    ] == [1, 1]
