import json
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from playtrace import schemas
from playtrace.operators.heartbeats import describe_documents, flatten_heartbeats
from playtrace.plans import ingest
from playtrace.plans.archive import archive_heartbeats, ingest_heartbeat_feed
from playtrace.schemas import SchemaDriftError
from playtrace.sources import documents
from playtrace.sources.catalog import CSV_HEADER, write_product_catalog
from playtrace.sources.deliveries import find_new_or_changed_files
from playtrace.sources.folders import list_files
from playtrace.sources.logs import Logs
from playtrace.sources.tables import BatchLog, KeyViolationError, MutableTable
from tests.rows import (
    START,
    timestamp_at,
    to_multiset,
    beat,
    append_log_file,
    make_document_json,
    create_df,
    purchase,
    stopping_at,
)

DAY = 86_400
HEADER = ",".join(CSV_HEADER.values())


def test_load_replaces_table_only_when_source_is_valid(spark, warehouse, tmp_path):
    def load_players(name, players_df):
        players_df.write.parquet(str(tmp_path / name / "dim_players.parquet"))
        ingest.load_sources(warehouse, Logs(spark, str(tmp_path / name)), "players")

    latest_df = create_df(spark, schemas.PLAYERS, [("b", "FR")])
    load_players("first", create_df(spark, schemas.PLAYERS, [("a", "US")]))
    load_players("second", latest_df)
    with pytest.raises(KeyViolationError):
        load_players("repeated", latest_df.union(latest_df))
    with pytest.raises(SchemaDriftError):
        load_players("narrower", latest_df.drop("country"))
    with pytest.raises(ValueError, match="unknown step"):
        ingest.load_sources(warehouse, Logs(spark, str(tmp_path)), "everything")
    assert to_multiset(warehouse.read("dim_players")) == to_multiset(latest_df)


def test_wire_import_matches_columns_by_name_and_rejects_invalid_files(
    spark, warehouse, tmp_path
):
    def write_source(name, **values):
        path = str(tmp_path / name / "event_signons.parquet")
        create_df(
            spark, schemas.columns(**dict.fromkeys(values, schemas.TEXT)), [values] * 2
        ).write.parquet(path, "append")
        return path

    ingest.import_wire_files(
        warehouse,
        "event_signons",
        write_source("sound", date="2025-06-01", playerId=" 007"),
    )
    write_source("mixed", date="2025-06-02", playerId="a")
    for path, error_pattern in [
        (write_source("narrow", playerId="a"), "date is missing"),
        (write_source("mixed", day="2025-06-02", playerId="a"), "day is extra"),
    ]:
        with pytest.raises(SchemaDriftError, match=error_pattern):
            ingest.import_wire_files(warehouse, "event_signons", path)
    with pytest.raises(KeyViolationError):
        ingest.import_wire_files(
            warehouse,
            "dim_players",
            write_source("repeated", country="US", playerId="a"),
        )
    with pytest.raises(SchemaDriftError, match="lacks date"):
        Logs(spark, str(tmp_path / "narrow")).signons()
    for df in (
        warehouse.read("event_signons"),
        Logs(spark, str(tmp_path / "sound")).signons(),
    ):
        assert to_multiset(df) == to_multiset([(" 007", date(2025, 6, 1))] * 2)


def test_table_loads_only_when_all_files_match_schema(spark, warehouse, tmp_path):
    players = create_df(spark, schemas.PLAYERS, [("a", "US")]).toArrow()
    second_file_by_table = {
        "fits": players.select(["country", "player_id"]),
        "wider": players.append_column("age", [[1]]),
        "narrow": players.drop("country"),
        "empty": players,
    }
    for name, arrow_table in second_file_by_table.items():
        (tmp_path / f"{name}.parquet").mkdir()
        pq.write_table(players, tmp_path / f"{name}.parquet/1")
        pq.write_table(arrow_table, tmp_path / f"{name}.parquet/2")
    (tmp_path / "empty.parquet/2").write_bytes(b"")
    report_df = ingest.load_with_schema_check(
        warehouse,
        Logs(spark, str(tmp_path)),
        dict.fromkeys(second_file_by_table, schemas.PLAYERS),
    )
    expected_errors = [("wider", "age", "extra"), ("narrow", "country", "missing")]
    expected_errors += [
        ("empty", column, "missing") for column in schemas.PLAYERS.names
    ]
    assert to_multiset(report_df.filter("status != 'ok'")) == to_multiset(
        (*row, f"file:{tmp_path}/{row[0]}.parquet/2") for row in expected_errors
    )
    assert (warehouse.root / "admitted").names() == ["fits"]


def test_product_catalog_round_trips_through_csv(spark, warehouse, tmp_path):
    names = [
        "a,b",
        'say "hi"',
        '"',
        "back\\slash\\",
        "two\nlines",
        "two\r\nlines",
        "cr\r",
    ]
    names += [" pad ", "é𝔘", "#", None]
    products = [
        (
            i,
            "SKU-1",
            name,
            "null",
            0.07,
            "Skin",
            [True, False, None][i % 3],
            None,
            timestamp_at(1e-6),
            None,
        )
        for i, name in enumerate(names)
    ]
    for exported in (products[:1], products):
        path = write_product_catalog(
            create_df(spark, schemas.PRODUCTS, exported).coalesce(2), str(tmp_path)
        )
    ingest.load_product_catalog(warehouse, path)
    assert to_multiset(warehouse.read("dim_products")) == to_multiset(products)
    first_lines = min(Path(path).glob("*.csv")).read_text().splitlines()[:2]
    assert first_lines == [
        HEADER,
        '0,SKU-1,"a,b",null,0.07,Skin,True,,2025-06-01T12:00:00.000001,',
    ]


def test_invalid_catalog_file_leaves_dimension_unchanged(warehouse, tmp_path):
    def load_catalog(header, record):
        (tmp_path / "catalog.csv").write_text(f"{header}\r\n{record}\r\n")
        ingest.load_product_catalog(warehouse, str(tmp_path / "catalog.csv"))

    valid_record = "1,SKU-1000,Cape,Premium,9.99,Skin,False,,2025-06-01T14:00:00+02:00,2025-06-01T12:00:00"
    load_catalog(HEADER, valid_record)
    for header, record, error_pattern in [
        (HEADER, valid_record.replace("9.99", "cheap"), "MALFORMED_RECORD"),
        (HEADER, valid_record + ",more", "MALFORMED_RECORD"),
        (
            HEADER,
            valid_record.replace("T12:00:00", " noon"),
            "unreadable lastModifiedAt",
        ),
        (HEADER.replace("tier", "rank"), valid_record, "header does not conform"),
    ]:
        with pytest.raises(Exception, match=error_pattern):
            load_catalog(header, record)
    expected = (
        1,
        "SKU-1000",
        "Cape",
        "Premium",
        9.99,
        "Skin",
        False,
        None,
        START,
        START,
    )
    assert to_multiset(warehouse.read("dim_products")) == to_multiset([expected])


def test_landing_deduplicates_sessions_and_records_rejection_reasons(
    warehouse, tmp_path
):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()

    def land_documents(**texts):
        for name, text in texts.items():
            (landing_dir / f"{name}.json").write_text(text)
        ingest.land_session_documents(warehouse, str(landing_dir), now=START)

    valid_json = make_document_json("a", [beat("t", 0)] * 2)
    legacy_json = '{"session_id": "old", "end_time": "n/a"}'
    land_documents(
        a=valid_json,
        copy_of_a=valid_json,
        old=legacy_json,
        # Deliberately truncated to simulate a failed upload.
        cut=valid_json[:-9],
        empty="",
        nameless=make_document_json(None, []),
        b=make_document_json("b", []),
        other_b=make_document_json("b", [beat("t", 0)]),
    )
    assert find_new_or_changed_files(
        list_files(warehouse.spark, str(landing_dir)),
        warehouse["event_session"].files(),
    ).isEmpty()
    land_documents(
        other_a=make_document_json("a", []), **{"copy [2] of {a}*": valid_json}
    )

    landed_df = warehouse.read("event_session")
    rejected_df = warehouse.read("rejected_documents")
    assert to_multiset(landed_df) == to_multiset(
        [("a", valid_json, START), ("old", legacy_json, START)]
    )
    assert to_multiset(describe_documents(landed_df)) == to_multiset(
        [("a", START, timestamp_at(1800), 2), ("old", None, None, 0)]
    )
    assert to_multiset(
        (Path(row.file_path).stem, row.reason) for row in rejected_df.collect()
    ) == to_multiset(
        [("cut", "malformed"), ("empty", "malformed"), ("nameless", "missing_id")]
        + [(name, "conflicting_id") for name in ("b", "other_b", "other_a")]
    )


def test_partial_upload_is_ingested_once_complete(warehouse, tmp_path):
    (tmp_path / "landing").mkdir()
    for text in ("", '{"sessionId": "a"', '{"sessionId": "a"}'):
        (tmp_path / "landing/a.json").write_text(text)
        ingest.land_session_documents(warehouse, str(tmp_path / "landing"), now=START)
    assert to_multiset(warehouse.read("event_session")) == to_multiset(
        [("a", text, START)]
    )


def test_colon_in_file_name_is_accepted_by_landing_but_rejected_by_wire_import(
    warehouse, tmp_path
):
    (tmp_path / "landing").mkdir()
    (tmp_path / "landing/session_12:00:00.json").write_text('{"sessionId": "a"}')
    ingest.land_session_documents(warehouse, str(tmp_path / "landing"))
    assert warehouse.read("event_session").first().session_id == "a"
    with pytest.raises(ValueError, match="has a colon"):
        ingest.import_wire_files(warehouse, "dim_players", str(tmp_path / "landing"))


def test_large_session_day_exports_as_one_document_and_can_be_reingested(
    spark, warehouse, tmp_path
):
    heartbeat_df = create_df(spark, schemas.HEARTBEAT_FEED, [beat("t", 0)])
    feed_df = heartbeat_df.withColumn(
        "player_id",
        F.explode(F.sequence(F.lit(1), F.lit(300_000)).cast("array<string>")),
    )
    path = documents.write_session_documents(feed_df, str(tmp_path))
    (file,) = Path(path).glob("*/*.json")
    assert len(json.loads(file.read_text())["heartbeats"]) == 300_000
    ingest.land_session_documents(warehouse, path, json_lines=True)
    assert to_multiset(
        warehouse.read("event_session").select("session_id")
    ) == to_multiset([("s",)])


def test_large_document_is_written_and_read_in_parallel_as_single_file(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1m")
    session.conf.set("spark.sql.files.openCostInBytes", "0")
    timestamp_col = F.explode(
        F.expr(
            "transform(sequence(0, 59999), n -> event_datetime + n * interval 1 second)"
        )
    )
    feed_df = create_df(
        session, schemas.HEARTBEAT_FEED, [beat("t", -DAY / 2)]
    ).withColumn("event_datetime", timestamp_col)
    path = documents.write_session_documents(feed_df, str(tmp_path), fragment_rows=4000)

    (file,) = (
        file
        for file in Path(path).rglob("*")
        if file.is_file() and "_SUCCESS" not in file.name
    )
    timestamps = [
        heartbeat["timestamp"]
        for heartbeat in json.loads(file.read_text())["heartbeats"]
    ]
    assert file.suffix == ".json" and timestamps == [
        timestamp_at(second - DAY / 2).isoformat() for second in range(60_000)
    ]
    assert (
        max(
            to_multiset(
                documents.read_document_pieces(session, path).select(
                    F.spark_partition_id()
                )
            ).values()
        )
        < 10_000
    )
    expected_summary = (
        "s",
        START.date(),
        timestamp_at(-DAY / 2),
        timestamp_at(59_999 - DAY / 2),
        60_000,
        1,
    )
    assert to_multiset(documents.describe_export(session, path)) == to_multiset(
        [expected_summary]
    )

    # Deliberately truncate the file between two heartbeats.
    file.write_text(file.read_text().rsplit("\t", 2)[0])
    with pytest.raises(Exception, match="not whole"):
        documents.describe_export(session, path).collect()


@pytest.mark.parametrize("fragment_rows", [documents.FRAGMENT_ROWS, 3])
def test_exported_documents_flatten_to_original_rows(spark, tmp_path, fragment_rows):
    rows = [
        beat("t", -second * 30.000001, second / 7, player=f"p{second % 3}")
        for second in range(40)
    ]
    rows += [beat(None, DAY, None, 1e-30, player=None)] * 200 + [
        beat("t", None),
        beat("t", 0, session=None),
    ]
    rows += [beat("t", 0, session=session) for session in ("", 'a "b"}\n', "\t]}")]
    feed_df = create_df(spark, schemas.HEARTBEAT_FEED, rows)
    documents.write_session_documents(
        feed_df.withColumn("session_id", F.lit("x")), str(tmp_path)
    )
    path = documents.write_session_documents(feed_df, str(tmp_path), fragment_rows)

    flattened_df = flatten_heartbeats(
        documents.read_document_files(list_files(spark, path), json_lines=True)
    )
    assert to_multiset(flattened_df) == to_multiset(
        feed_df.dropna(subset=["session_id", "event_datetime"]).drop("received_at")
    )
    exported_documents = documents.read_session_documents(spark, path).collect()
    assert len(exported_documents) == 5
    for document in exported_documents:
        timestamps = [
            datetime.fromisoformat(heartbeat.timestamp)
            for heartbeat in document.heartbeats
        ]
        assert timestamps == sorted(timestamps)


@pytest.fixture
def purchase_logs(spark, tmp_path):
    batches = {1: ["a"], 2: ["b", "b", "a"], 3: ["b", "c"], 4: [None, "old"]}
    inbox = [
        purchase(key, "p", START.isoformat(), float(day), batch_date=date(2025, 8, day))
        for day, keys in batches.items()
        for key in keys
    ]
    append_log_file(
        tmp_path,
        "event_transaction",
        [purchase(key, "p", "n/a", 0.0) for key in ("old", "kept")],
    )
    append_log_file(tmp_path, "transaction_inbox", inbox)
    return Logs(spark, str(tmp_path))


def test_batch_append_retry_after_failure_writes_no_duplicates(
    warehouse, purchase_logs
):
    ingest.load_sources(warehouse, purchase_logs, "transactions")
    with stopping_at(BatchLog, "append", lambda log, _: len(log.changes()) == 2):
        ingest.append_transaction_batches(warehouse, purchase_logs.inbox())
    report_df = ingest.append_transaction_batches(warehouse, purchase_logs.inbox())
    assert [row.accepted for row in report_df.collect()] == [False, False, True, False]
    stored_df = warehouse.read("event_transaction").select(
        "transaction_id", "purchase_price"
    )
    assert to_multiset(stored_df) == to_multiset(
        [("old", 0.0), ("kept", 0.0), ("a", 1.0), ("b", 3.0), ("c", 3.0)]
    )


def test_upsert_resumes_after_failure_without_reapplying_batches(
    warehouse, purchase_logs
):
    inputs = [
        purchase_logs.as_delivered(log)
        for log in ("event_transaction", "transaction_inbox")
    ]
    with stopping_at(
        MutableTable, "has_applied", lambda _, change: change.endswith("03")
    ):
        ingest.upsert_transactions(warehouse, *inputs)
    for _ in range(2):
        ingest.upsert_transactions(warehouse, *inputs)
    stored_df = warehouse.read("corrected_transactions").select(
        "transaction_id", "purchase_price"
    )
    assert to_multiset(stored_df) == to_multiset(
        [("kept", 0.0), ("a", 2.0), ("b", 3.0), ("c", 3.0), ("old", 4.0), (None, 4.0)]
    )


def test_archiving_recovers_from_failure_and_handles_late_arriving_rows(
    spark, warehouse, tmp_path
):
    def ingest_rows(*rows):
        append_log_file(tmp_path, "player_heartbeats", rows)
        ingest_heartbeat_feed(warehouse, Logs(spark, str(tmp_path)))

    old_rows = [beat("t", -DAY), beat("t", -DAY), beat("t", -40 * DAY)]
    recent_rows = [beat("t", 0), beat("t", None)]
    late_row = old_rows[0]
    cutoff_date = date(2025, 6, 1)
    ingest_rows(*old_rows, *recent_rows)
    with stopping_at(MutableTable, "rewrite"):
        archive_heartbeats(warehouse, cutoff_date)
    for new_rows in ([late_row], []):
        ingest_rows(*new_rows)
        archive_heartbeats(warehouse, cutoff_date)
    for table, rows in {
        "player_heartbeats": recent_rows,
        "archived_heartbeats": [*old_rows, late_row],
    }.items():
        assert to_multiset(warehouse.read(table)) == to_multiset(
            tuple(row.values()) for row in rows
        )
