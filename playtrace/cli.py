"""Command-line interface: ``python -m playtrace <command>`` or ``spark-submit playtrace/__main__.py``."""

import argparse
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from playtrace.operators.analysis import analysis_report
from playtrace.plans import ingest
from playtrace.plans.archive import archive_heartbeats, ingest_heartbeat_feed
from playtrace.plans.audit import audit_warehouse
from playtrace.plans.backup import restore_session_files, save_session_files
from playtrace.plans.build import LAYERS, MARTS, build_warehouse, rebuild_mart
from playtrace.plans.compaction import compact_logs
from playtrace.plans.countries import apply_player_snapshot
from playtrace.plans.intake import APPENDABLE_LOGS, ingest_files
from playtrace.plans.refresh import run_incremental
from playtrace.plans.scheduled import run_scheduled
from playtrace.quality.rules import summarize_by_table
from playtrace.queries.quality import check_freshness
from playtrace.session import inline_if_small, start_session
from playtrace.sources.documents import MAX_DOCUMENT_BYTES, write_session_documents
from playtrace.sources.logs import Logs
from playtrace.sources.tables import PERIOD_DIGITS
from playtrace.sources.warehouse import Warehouse
from playtrace.streaming.documents import stream_heartbeats, stream_staging
from playtrace.streaming.marts import stream_player_activity, stream_weekly_revenue
from playtrace.streaming.positions import (
    current_encounters,
    open_centroids,
    stream_centroids,
    stream_encounters,
    stream_settled_centroids,
)
from playtrace.streaming.stays import current_stays, stream_player_stays

# Single-source streams: name -> (start function, source log).
_STREAMS = {
    "heartbeats": (stream_heartbeats, "event_session"),
    "staging": (stream_staging, "event_session"),
    "centroids": (stream_centroids, "player_heartbeats"),
    "settled-centroids": (stream_settled_centroids, "player_heartbeats"),
    "encounters": (stream_encounters, "player_heartbeats"),
    "activity": (stream_player_activity, "fact_session"),
}
_CURRENT = {
    "encounters": current_encounters,
    "open-centroids": open_centroids,
    "stays": current_stays,
}
_REPORT_MARTS = (
    "player_activity_daily",
    "player_consecutive_days_monthly",
    "country_monthly_playtime",
    "country_weekly_revenue",
)


def _resolve_query(name: str) -> Callable[[SparkSession, str], DataFrame]:
    module, _, function = name.partition(".")
    try:
        return getattr(import_module(f"playtrace.queries.{module}"), function)
    except (ModuleNotFoundError, AttributeError):
        raise argparse.ArgumentTypeError(f"playtrace.queries has no {name}") from None


def _add_output_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--show", type=int, default=50, metavar="ROWS", help="result rows to print"
    )
    parser.add_argument(
        "--save",
        metavar="FOLDER",
        help="write the whole result to a new Parquet folder",
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "playtrace", description="Game telemetry analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, description: str, *, reads_logs: bool = False
    ) -> argparse.ArgumentParser:
        sub = subparsers.add_parser(name, help=description, description=description)
        sub.add_argument("warehouse", help="root folder of the warehouse")
        if reads_logs:
            sub.add_argument("logs", help="folder with one <name>.parquet per log")
        sub.add_argument(
            "--period", choices=PERIOD_DIGITS, help="partition size of a new warehouse"
        )
        sub.add_argument(
            "--buckets",
            type=int,
            help="buckets per partition of a new warehouse's keyed tables",
        )
        return sub

    load = add_command(
        "load", "replace raw and dimension tables with the logs", reads_logs=True
    )
    load.add_argument("--step", choices=["all", *ingest.LOAD_STEPS], default="all")

    wire_import = add_command(
        "import",
        "replace one source table with files that have the game servers' column names",
    )
    wire_import.add_argument("table", choices=ingest.WIRE_TABLES)
    wire_import.add_argument("folder")

    intake = add_command(
        "intake",
        "append a folder's new and sound files to a log; status 1 if any stands refused",
    )
    intake.add_argument("table", choices=APPENDABLE_LOGS)
    intake.add_argument("folder")

    players = add_command(
        "players",
        "apply a snapshot of the players and correct the country marts",
        reads_logs=True,
    )
    backup = add_command(
        "backup", "save the raw session table as one JSON file per session"
    )
    restore = add_command(
        "restore", "add the sessions in a backup folder to the raw session table"
    )
    for subparser in (backup, restore):
        subparser.add_argument("folder")

    land = add_command(
        "land", "add a folder of session documents to the raw session table"
    )
    land.add_argument("folder")
    land.add_argument(
        "--json-lines", action="store_true", help="one document per line, not per file"
    )
    land.add_argument(
        "--largest",
        type=int,
        default=MAX_DOCUMENT_BYTES,
        metavar="BYTES",
        help="cut larger documents",
    )

    add_command("catalog", "load the product catalogue from CSV").add_argument("csv")
    append = add_command(
        "append",
        "append the inbox's purchase batches, rejecting bad ones",
        reads_logs=True,
    )

    build = add_command("build", "rebuild a layer and all that depends on it")
    build.add_argument("--layer", choices=LAYERS, default="all")
    add_command("rebuild", "replace one mart, all at once or not at all").add_argument(
        "mart", choices=MARTS
    )
    add_command(
        "refresh",
        "fold new stored documents and facts into the staging tables and daily activity",
    )
    run = add_command(
        "run",
        "take in new files and update all tables; status 1 if stale or refused",
        reads_logs=True,
    )
    audit = add_command(
        "audit",
        "run every quality rule; the exit status is 1 if any fails",
        reads_logs=True,
    )

    report = add_command(
        "report", "answer the standing business questions from the marts"
    )
    report.add_argument("day", type=date.fromisoformat)
    report.add_argument("month", type=date.fromisoformat, help="any day of the month")
    report.add_argument("--player")

    sql = add_command("sql", "run SQL on the warehouse's tables by name")
    sql.add_argument("query")

    export = add_command(
        "export", "write the live feed as JSON session documents", reads_logs=True
    )
    export.add_argument("folder")

    archive = add_command(
        "archive", "store the live feed and archive its old months", reads_logs=True
    )
    archive.add_argument("first_kept_month", type=date.fromisoformat)

    stream = add_command("stream", "keep a table current from a log", reads_logs=True)
    stream.add_argument("name", choices=[*_STREAMS, "revenue", "stays"])
    stream.add_argument(
        "--every", help="run for good at this interval, such as '1 minute'"
    )
    stream.add_argument("--files-per-batch", type=int)

    current = add_command(
        "current", "show a stream's result together with what it still holds open"
    )
    current.add_argument("name", choices=_CURRENT)
    compact = add_command("compact", "merge the folders that the streams have appended")
    compact.add_argument(
        "--raw", action="store_true", help="also rewrite the raw logs and their ledgers"
    )

    freshness = subparsers.add_parser(
        "freshness", help="say how old each log is; status 1 if any is over two days"
    )
    freshness.add_argument("logs")
    for subparser in (run, freshness):
        subparser.add_argument(
            "--now",
            type=datetime.fromisoformat,
            default=datetime.now(UTC),
            help="by default the clock",
        )

    query = subparsers.add_parser(
        "query", help="run a ready-made query on a folder of logs"
    )
    query.add_argument(
        "name", type=_resolve_query, help="such as engagement.retention_cohorts"
    )
    query.add_argument("logs")

    for subparser in (
        append,
        audit,
        report,
        sql,
        query,
        freshness,
        players,
        backup,
        restore,
        current,
    ):
        _add_output_options(subparser)
    return parser


def _start_stream(
    warehouse: Warehouse, logs: Logs, args: argparse.Namespace
) -> StreamingQuery:
    if args.name == "revenue":
        purchases = logs.purchase_stream(args.files_per_batch)
        return stream_weekly_revenue(warehouse, purchases, logs.players, args.every)
    if args.name == "stays":
        return stream_player_stays(
            warehouse, logs.live_stream(args.files_per_batch), every=args.every
        )
    start_query, log_name = _STREAMS[args.name]
    return start_query(
        warehouse, logs.stream(log_name, args.files_per_batch), every=args.every
    )


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return the process exit code."""
    args = _build_parser().parse_args(argv)
    spark = start_session(f"playtrace {args.command}")

    def show_or_save(result: DataFrame) -> None:
        if args.save:
            result.write.parquet(args.save)
        else:
            result.show(args.show, truncate=False)

    def report_errors(errors: DataFrame) -> int:
        show_or_save(errors)
        return 0 if errors.isEmpty() else 1

    if args.command == "query":
        show_or_save(args.name(spark, args.logs))
        return 0
    if args.command == "freshness":
        freshness = inline_if_small(check_freshness(spark, args.logs, args.now))
        show_or_save(freshness)
        return 0 if freshness.filter("status = 'error'").isEmpty() else 1

    warehouse = Warehouse(spark, args.warehouse, args.period, args.buckets)
    logs = Logs(spark, args.logs) if "logs" in args else None
    match args.command:
        case "load":
            ingest.load_sources(warehouse, logs, args.step)
        case "import":
            ingest.import_wire_files(warehouse, args.table, args.folder)
        case "intake":
            file_counts = ingest_files(warehouse, args.table, args.folder)
            print(
                f"{file_counts.accepted} files accepted; {file_counts.refused} stand refused"
            )
            return 1 if file_counts.refused else 0
        case "players":
            show_or_save(apply_player_snapshot(warehouse, logs.players()))
        case "backup":
            return report_errors(
                save_session_files(warehouse.read("event_session"), args.folder)
            )
        case "restore":
            return report_errors(restore_session_files(warehouse, args.folder))
        case "land":
            ingest.land_session_documents(
                warehouse, args.folder, json_lines=args.json_lines, largest=args.largest
            )
        case "catalog":
            ingest.load_product_catalog(warehouse, args.csv)
        case "append":
            show_or_save(ingest.append_transaction_batches(warehouse, logs.inbox()))
        case "build":
            build_warehouse(warehouse, args.layer)
        case "rebuild":
            rebuild_mart(warehouse, args.mart)
        case "run":
            run = run_scheduled(warehouse, logs, args.now)
            print(
                f"purchase freshness: {run.status} (newest at {run.newest_time}); {run.refused} files stand refused"
            )
            return 1 if run.status == "error" or run.refused else 0
        case "refresh":
            run_incremental(warehouse)
        case "audit":
            passed = audit_warehouse(warehouse, logs)
            show_or_save(
                summarize_by_table(warehouse.read("rule_results")).orderBy("table_name")
            )
            return 0 if passed else 1
        case "report":
            show_or_save(
                analysis_report(
                    *map(warehouse.read, _REPORT_MARTS),
                    args.day,
                    args.month,
                    args.player,
                )
            )
        case "sql":
            show_or_save(warehouse.sql(args.query))
        case "export":
            write_session_documents(logs.heartbeats(), args.folder)
        case "archive":
            file_counts = ingest_heartbeat_feed(warehouse, logs)
            archive_heartbeats(warehouse, args.first_kept_month)
            return 1 if file_counts.refused else 0
        case "stream":
            _start_stream(warehouse, logs, args).awaitTermination()
        case "current":
            show_or_save(_CURRENT[args.name](warehouse))
        case "compact":
            warehouse.compact_live_tables()
            if args.raw:
                compact_logs(warehouse)
    return 0
