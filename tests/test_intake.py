"""Tests for per-file validation during ingestion. Invalid test files are corrupted deliberately."""

from datetime import UTC
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.classic.dataframe import DataFrame

from playtrace import schemas
from playtrace.plans import ingest
from playtrace.plans.intake import ingest_files
from playtrace.schemas import SchemaDriftError, wire_name
from playtrace.sources import folders
from playtrace.sources.deliveries import get_latest_entries
from playtrace.sources.files import Location
from playtrace.sources.folders import list_files
from playtrace.sources.inspection import UnreadableFileError, inspect_files
from playtrace.sources.logs import Logs
from tests.rows import (
    START,
    create_arrow_table,
    timestamp_at,
    to_multiset,
    make_fact,
    failing_inside_write,
    get_file_mtimes,
    get_physical_plan,
    purchase,
    stopping_at,
)


def create_facts_table(*players):
    return create_arrow_table(
        schemas.FACT_LOG,
        [make_fact(player, START.isoformat(), 3) for player in players],
    )


def create_purchases_table(*keys):
    return create_arrow_table(
        schemas.TRANSACTION_LOG, [purchase(key, "p", None) for key in keys]
    )


def rename_to_wire_names(table):
    return table.rename_columns([wire_name(name) for name in table.column_names])


def retyped(table, column_name, data_type):
    return table.set_column(
        table.column_names.index(column_name),
        column_name,
        table[column_name].cast(data_type),
    )


def write_files(folder, files):
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        if isinstance(content, bytes):
            (folder / name).write_bytes(content)
        else:
            pq.write_table(content, folder / name)
    return str(folder)


def serialize_table(table):
    pq.write_table(table, sink := pa.BufferOutputStream())
    return sink.getvalue().to_pybytes()


def verdicts(table):
    return {
        entry.file_name: (entry.status, entry.column_name)
        for entry in get_latest_entries(table.files()).collect()
    }


def test_list_files_recurses_and_skips_hidden_files(spark, tmp_path):
    file_sizes = {
        "a/x/1": 1,
        "a/x/y/z/2": 2,
        "b/3 %41+é:*": 3,
        "empty": 0,
        "_SUCCESS": 1,
        "a/.crc": 1,
        "_temporary/4": 4,
    }
    folder = write_files(
        tmp_path / "in box", {name: b"x" * size for name, size in file_sizes.items()}
    )
    (tmp_path / "in box/hollow").mkdir()
    expected = {
        (f"file:{folder}/{name}", size) for name, size in list(file_sizes.items())[:4]
    }
    assert to_multiset(
        list_files(spark, folder).select("file_path", "size")
    ) == to_multiset(expected)
    assert to_multiset(
        list_files(spark, f"{folder}/a/x/1").select("file_name")
    ) == to_multiset([("1",)])
    with pytest.raises(FileNotFoundError):
        list_files(spark, f"{folder}/absent")


@pytest.mark.parametrize(
    "pattern",
    ["{0}:00.json", "{1}/{0}.json"],
    ids=["flat", "folders beside stray files"],
)
def test_large_folder_is_listed_in_parallel_regardless_of_layout(
    spark, tmp_path, pattern
):
    file_sizes = {pattern.format(i, i % 40): i % 7 for i in range(600)}
    file_sizes |= {f"note-{i}": 1 for i in range(120)}
    folder = write_files(
        tmp_path, {name: b"x" * size for name, size in file_sizes.items()}
    )
    listed_files = (
        list_files(spark, folder)
        .select("file_path", "size", F.spark_partition_id().alias("task"))
        .collect()
    )
    assert to_multiset(row[:2] for row in listed_files) == to_multiset(
        (f"file:{folder}/{name}", size) for name, size in file_sizes.items()
    )
    assert len({row.task for row in listed_files}) >= min(
        spark.sparkContext.defaultParallelism, 4
    )


def test_listing_skips_deleted_file_but_raises_on_missing_mount(tmp_path):
    def expand_entry(path, name):
        return list(
            folders._expand_entry(
                (), True, {"file_path": f"file:{path}", "file_name": name, "size": None}
            )
        )

    assert expand_entry(tmp_path / "gone", "gone") == []
    for path, name in [
        (tmp_path / "unmounted/file", "file"),
        (tmp_path / "unmounted", None),
    ]:
        with pytest.raises(FileNotFoundError):
            expand_entry(path, name)


def test_viewfs_path_resolves_to_underlying_storage(spark, warehouse, tmp_path):
    write_files(
        tmp_path / "mounted/fact_session.parquet",
        {
            "1": create_facts_table("a"),
            "2": rename_to_wire_names(create_facts_table("b")),
        },
    )
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.games.link./logs", f"file://{tmp_path}/mounted"
    )
    logs = Logs(spark, "viewfs://games/logs")
    assert ingest_files(warehouse, "fact_session", logs.path("fact_session")) == (2, 0)
    assert to_multiset(warehouse.read("fact_session")) == to_multiset(logs.facts())


def test_each_file_is_validated_using_its_spark_schema(spark, tmp_path):
    valid_table = create_facts_table("a", None)
    cases = {
        "reversed": (
            rename_to_wire_names(valid_table).select(range(7, -1, -1)),
            "accepted",
            None,
        ),
        "no rows": (valid_table[:0], "accepted", None),
        "dictionary": (
            valid_table.set_column(
                0, "player_id", valid_table["player_id"].dictionary_encode()
            ),
            "accepted",
            None,
        ),
        "zoned": (
            retyped(valid_table, "loaded_at", pa.timestamp("ms", UTC)),
            "accepted",
            None,
        ),
        "narrow": (
            rename_to_wire_names(valid_table).drop("playerId"),
            "missing",
            "playerId",
        ),
        "two spellings": (
            valid_table.rename_columns({"player_id": "playerId"}),
            "missing",
            "player_id",
        ),
        "wide": (
            valid_table.append_column("ping", valid_table["kills"]),
            "extra",
            "ping",
        ),
        "twice": (
            valid_table.append_column("kills", valid_table["kills"]),
            "extra",
            "kills",
        ),
        "listed": (
            valid_table.set_column(
                5, "kills", pa.array([[1], []], pa.list_(pa.int32()))
            ),
            "retyped",
            "kills",
        ),
        "widened": (retyped(valid_table, "kills", pa.int64()), "retyped", "kills"),
        "unsigned": (retyped(valid_table, "kills", pa.uint32()), "retyped", "kills"),
        "nanoseconds": (
            retyped(valid_table, "loaded_at", pa.timestamp("ns")),
            "retyped",
            "loaded_at",
        ),
        "empty": (b"", "unreadable", None),
        "cut off": (serialize_table(valid_table)[:-20], "unreadable", None),
    }
    folder = write_files(tmp_path, {name: case[0] for name, case in cases.items()})
    report_df = inspect_files(list_files(spark, folder), schemas.FACT_LOG).select(
        "file_name", "status", "column_name"
    )
    assert to_multiset(report_df) == to_multiset(
        (name, *case[1:]) for name, case in cases.items()
    )


@pytest.mark.parametrize(
    ("second", "error", "complaint"),
    [
        (create_facts_table("b").drop("kills"), SchemaDriftError, "part-2.*kills"),
        (b"", UnreadableFileError, "part-2.*0 bytes"),
    ],
    ids=["narrow", "empty"],
)
def test_one_invalid_file_fails_entire_log_and_is_named_in_error(
    spark, warehouse, tmp_path, second, error, complaint
):
    ingest.import_wire_files(
        warehouse,
        "fact_session",
        write_files(tmp_path / "before", {"part-1": create_facts_table("old")}),
    )
    mtimes_before = get_file_mtimes(warehouse)
    folder = write_files(
        tmp_path / "fact_session.parquet",
        {"part-1": create_facts_table("a"), "part-2": second},
    )
    with pytest.raises(error, match=complaint):
        ingest.import_wire_files(warehouse, "fact_session", folder)
    for read in (Logs.read, Logs.stream):
        with pytest.raises(error, match=complaint):
            read(Logs(spark, str(tmp_path)), "fact_session")
    assert get_file_mtimes(warehouse) == mtimes_before


def test_files_with_camel_case_and_snake_case_columns_are_read_together(
    spark, warehouse, tmp_path
):
    logs = Logs(spark, str(tmp_path))
    folder = write_files(
        tmp_path / "fact_session.parquet",
        {"part-1": rename_to_wire_names(create_facts_table("a"))},
    )
    assert "EqualTo(playerId,a)" in get_physical_plan(
        logs.facts().where("player_id = 'a'")
    )
    write_files(Path(folder), {"part-2": create_facts_table("b", None)})
    ingest.import_wire_files(warehouse, "fact_session", folder)
    for df in (warehouse.read("fact_session"), logs.facts()):
        assert to_multiset(df) == to_multiset(
            tuple(make_fact(player, START, 3).values()) for player in ("a", "b", None)
        )


def test_partition_column_is_read_from_folder_names(spark, tmp_path):
    write_files(
        tmp_path / "transaction_inbox.parquet",
        {"batch_date=2025-06-01/part-1": create_purchases_table("a")},
    )
    assert Logs(spark, str(tmp_path)).inbox().first().batch_date == START.date()


def test_invalid_files_do_not_block_others_and_are_ingested_once_fixed(
    warehouse, tmp_path
):
    table = warehouse["fact_session"]
    parquet_bytes = serialize_table(create_facts_table(*"abcdefgh"))
    files = {
        "own": create_facts_table("a", "a"),
        "day 2/wire": rename_to_wire_names(create_facts_table("b")),
        "narrow": create_facts_table("c").drop("kills"),
    }
    folder = write_files(
        tmp_path / "landing",
        files
        | {
            "upload": b"",
            "bad pages": parquet_bytes[:4] + bytes(60) + parquet_bytes[64:],
        },
    )
    assert ingest_files(
        warehouse, "fact_session", folder, timestamp_at(1), files_per_batch=2
    ) == (2, 3)
    expected_rejections = {
        "narrow": ("missing", "kills"),
        "bad pages": ("unreadable", None),
        "upload": ("unreadable", None),
    }
    assert (
        verdicts(table)
        == dict.fromkeys(["own", "wire"], ("accepted", None)) | expected_rejections
    )

    mtimes_before = get_file_mtimes(warehouse)
    assert ingest_files(warehouse, "fact_session", folder, timestamp_at(2)) == (0, 3)
    assert get_file_mtimes(warehouse) == mtimes_before

    table.compact()
    write_files(
        tmp_path / "landing",
        {
            "upload": create_facts_table("d"),
            "own": create_facts_table("a", "a", "again"),
        },
    )
    assert ingest_files(warehouse, "fact_session", folder, timestamp_at(3)) == (1, 3)
    assert [verdicts(table)[name][0] for name in ("upload", "own", "wire")] == [
        "accepted",
        "changed",
        "accepted",
    ]
    assert to_multiset(table.read().select("player_id")) == to_multiset(zip("aabd"))
    assert (
        warehouse.sql(
            "SELECT * FROM delivered_files WHERE table_name = 'fact_session'"
        ).count()
        == 7
    )


def test_files_violating_primary_key_are_rejected_as_if_loaded_sequentially(
    warehouse, tmp_path
):
    table = warehouse["event_transaction"]
    ingest_files(
        warehouse,
        "event_transaction",
        write_files(tmp_path / "earlier", {"0": create_purchases_table("old")}),
    )
    cases = {
        "1 [a+b] 100%": (["a", None], "null_key"),
        "2": (["b", "b"], "repeated_key"),
        "3": (["c", "old"], "stored_key"),
        "4": (["a", "b", "c", "d"], "accepted"),
        "5": (["d", "e"], "stored_key"),
        "6": (["e", "f"], "accepted"),
        "7 é": (["f"], "stored_key"),
    }
    folder = write_files(
        tmp_path / "landing",
        {name: create_purchases_table(*keys) for name, (keys, _) in cases.items()},
    )
    assert ingest_files(warehouse, "event_transaction", folder) == (2, 5)
    assert [verdicts(table)[name][0] for name in cases] == [
        status for _, status in cases.values()
    ]
    assert to_multiset(table.read().select("transaction_id")) == to_multiset(
        zip(["old", *"abcdef"])
    )


def test_interrupted_ingestion_resumes_without_data_loss_or_duplicates(
    warehouse, tmp_path
):
    folder = write_files(
        tmp_path / "landing", {name: create_facts_table(name) for name in "abc"}
    )
    with failing_inside_write("fact_session"):
        ingest_files(warehouse, "fact_session", folder)
    with stopping_at(
        Location, "move_to", lambda _, target: "/_applied/00000001" in target.path
    ):
        ingest_files(warehouse, "fact_session", folder, files_per_batch=1)
    # Another writer reuses the uncommitted batch's number. That batch's ledger entries must not count as committed.
    warehouse["fact_session"].append(warehouse["fact_session"].read([]))
    assert ingest_files(warehouse, "fact_session", folder) == (2, 0)
    assert to_multiset(
        warehouse.read("fact_session").select("player_id")
    ) == to_multiset(zip("abc"))
    assert warehouse["fact_session"].files().count() == 3


def test_landing_does_not_collect_file_names_to_driver(
    warehouse, tmp_path, monkeypatch
):
    def write_documents(session_ids):
        return write_files(
            tmp_path / "landing",
            {
                f"{n % 40}/upload-{n}.json": b'{"sessionId": "%d"}' % n
                for n in session_ids
            },
        )

    driver_results = []
    for cls, method in [
        (DataFrame, "collect"),
        (DataFrame, "inputFiles"),
        (Location, "paths"),
    ]:
        original = getattr(cls, method)
        monkeypatch.setattr(
            cls,
            method,
            lambda *args, original=original: driver_results.append(original(*args))
            or driver_results[-1],
        )
    for method in ("toLocalIterator", "toArrow", "toPandas"):
        monkeypatch.setattr(DataFrame, method, None)

    for session_ids in (range(3000), [], range(3000, 3005)):
        ingest.land_session_documents(warehouse, write_documents(session_ids))
    assert driver_results and "upload-" not in repr(driver_results)
    table = warehouse["event_session"]
    assert (table.read().count(), table.files().count(), len(table.changes())) == (
        3005,
        3005,
        2,
    )
