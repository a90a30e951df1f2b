import re
from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from playtrace import schemas
from playtrace.schemas import INT, TEXT, TIME, SchemaDriftError
from playtrace.session import (
    inline_if_small,
    materialize,
    materialized,
    run_concurrently,
    scratch_scope,
    get_shared_folder,
)
from playtrace.sources.files import Location, validate_export_path
from playtrace.sources.tables import KeyViolationError, TableSpec
from playtrace.sources.warehouse import InterruptedWriteError, Warehouse
from tests.rows import (
    to_multiset,
    failing_inside_write,
    get_file_mtimes,
    create_df,
    get_physical_plan,
    recording_reads,
    count_rows_written,
    stopping_at,
)

SCHEMA = schemas.columns(key=TEXT, time=TIME, value=INT)
MUTABLE_SPEC = TableSpec("test", "changing", SCHEMA, "time")
BUCKETED_SPEC = TableSpec("test", "bucketed", SCHEMA, "time", bucket_key=("key",))
APPEND_ONLY_SPEC = TableSpec(
    "test", "growing", SCHEMA, "time", primary_key="key", append_only=True
)
MONDAY, TUESDAY, FRIDAY = (datetime(2025, 6, day, 9) for day in (2, 3, 6))


@pytest.fixture
def rows(spark):
    return lambda *values: create_df(spark, SCHEMA, values)


def list_partition_files(table, period):
    return sorted(Path(table.location.path).glob(f"*/*/period={period}/*.parquet"))


def is_marking(_, target):
    return "/_applied/" in target.path


@pytest.mark.parametrize(
    "spec", [MUTABLE_SPEC, APPEND_ONLY_SPEC], ids=lambda spec: spec.name
)
def test_missing_and_truncated_tables_read_as_empty_with_schema(warehouse, rows, spec):
    table = warehouse.table(spec)
    assert (table.read().schema, table.read().count()) == (SCHEMA, 0)
    table.replace(rows(("a", MONDAY, 1)))
    table.replace(rows())
    assert (table.read().schema, table.read().count()) == (SCHEMA, 0)


def test_schema_drift_in_data_or_spec_blocks_write(warehouse, rows):
    table = warehouse.table(MUTABLE_SPEC)
    valid_df = rows(("a", MONDAY, 1))
    table.replace(valid_df.select("value", "time", "key"))
    widened_df = valid_df.withColumn("value", F.col("value").cast("long"))
    with pytest.raises(
        SchemaDriftError, match="key is missing, value is retyped, id is extra"
    ):
        table.replace(widened_df.withColumnRenamed("key", "id"))
    with pytest.raises(SchemaDriftError, match="stored changing"):
        warehouse.table(
            TableSpec("test", "changing", widened_df.schema, "time")
        ).upsert(widened_df, ["key"])
    assert to_multiset(table.read()) == to_multiset(valid_df)


def test_upsert_replaces_groups_and_rewrites_only_affected_partitions(warehouse, rows):
    table = warehouse.table(MUTABLE_SPEC)
    table.replace(
        rows(("a", MONDAY, 1), ("a", MONDAY, 2), ("b", FRIDAY, 3), (None, None, 4))
    )
    unaffected_files = list_partition_files(table, 20250606)
    batch = [("a", TUESDAY, 5), ("a", TUESDAY, 5), (None, None, 6)]
    for _ in range(2):
        table.upsert(rows(*batch), ["key"], nulls_match=False, change="once")
    assert to_multiset(table.read()) == to_multiset(
        [*batch, ("b", FRIDAY, 3), (None, None, 4)]
    )
    assert list_partition_files(table, 20250606) == unaffected_files != []
    assert table.periods() == [0, 20250603, 20250606]


def test_single_key_upsert_reads_one_bucket_and_rewrites_it_once(warehouse, rows):
    table = warehouse.table(BUCKETED_SPEC)
    existing_rows = [(f"k{i}", (MONDAY, FRIDAY)[i % 2], 0) for i in range(2000)]
    table.replace(rows(*existing_rows))
    mtimes_before = get_file_mtimes(warehouse)
    with recording_reads() as read_paths:
        table.upsert(rows(("k0", MONDAY, 1)), ["key"])
    assert (
        len({path.split("/")[-2] for path in read_paths if "/bucketed/" in path}) == 1
    )
    (rows_written,) = count_rows_written(warehouse, mtimes_before, "bucketed")
    assert rows_written < 2 * 1000 / warehouse.buckets
    assert to_multiset(table.read()) == to_multiset(
        [("k0", MONDAY, 1), *existing_rows[1:]]
    )


def test_stale_rows_in_inactive_partition_copies_never_reappear(warehouse, rows):
    table = warehouse.table(BUCKETED_SPEC)
    for value, event_time in enumerate([MONDAY, MONDAY, FRIDAY, MONDAY, FRIDAY]):
        snapshot_df = table.read()
        old_rows = to_multiset(table.read())
        table.upsert(rows(("a", event_time, value)), ["key"])
        assert (to_multiset(snapshot_df), to_multiset(table.read())) == (
            old_rows,
            to_multiset([("a", event_time, value)]),
        )
    with pytest.raises(Exception, match="outside the partitions"):
        table.rewrite([20250602], rows(("b", FRIDAY, 0)))


def test_upsert_works_without_time_partitions_and_enforces_primary_key(
    spark, warehouse
):
    table = warehouse["dim_players"]
    table.replace(create_df(spark, schemas.PLAYERS, [("a", "US"), ("b", "FR")]))
    table.upsert(
        create_df(spark, schemas.PLAYERS, [("b", "DE"), ("c", "ES")]), ["player_id"]
    )
    for batch, merge_key in [
        ([("d", "US"), ("d", "BR")], "player_id"),
        ([("a", "MX")], "country"),
    ]:
        with pytest.raises(KeyViolationError):
            table.upsert(create_df(spark, schemas.PLAYERS, batch), [merge_key])
    assert to_multiset(table.read()) == to_multiset(
        [("a", "US"), ("b", "DE"), ("c", "ES")]
    )


@pytest.mark.parametrize(
    "spec", [MUTABLE_SPEC, APPEND_ONLY_SPEC], ids=lambda spec: spec.name
)
def test_readers_see_previous_snapshot_until_replace_commits(warehouse, rows, spec):
    old_rows, uncommitted_rows, new_rows = (
        [(key, MONDAY, 1)] for key in ("old", "lost", "new")
    )
    warehouse.table(spec).replace(rows(*old_rows))
    snapshot_df = warehouse.table(spec).read()
    with failing_inside_write(spec.name):
        warehouse.table(spec).replace(rows(*uncommitted_rows))
    with stopping_at(
        Location, "move_to", lambda _, target: "/_version-" in target.path
    ):
        warehouse.table(spec).replace(rows(*uncommitted_rows))
    assert to_multiset(warehouse.table(spec).read()) == to_multiset(old_rows)
    warehouse.table(spec).replace(rows(*new_rows))
    assert (to_multiset(snapshot_df), to_multiset(warehouse.table(spec).read())) == (
        to_multiset(old_rows),
        to_multiset(new_rows),
    )


def test_reading_partially_written_table_raises(spark, warehouse):
    players_df = create_df(spark, schemas.PLAYERS, [("a", "US")])
    assert warehouse.read("dim_players").isEmpty()
    with failing_inside_write("dim_players"):
        warehouse["dim_players"].replace(players_df)
    with pytest.raises(InterruptedWriteError, match="dim_players"):
        warehouse.read("dim_players")
    warehouse["dim_players"].replace(players_df)
    assert to_multiset(warehouse.read("dim_players")) == to_multiset(players_df)


def test_sql_date_filters_prune_partitions(spark, warehouse):
    days = [date(2025, 6, 2), date(2025, 12, 31), date(1, 1, 1), None]
    activity = [("p", day, 1, 1, 0, 0, None) for day in days]
    warehouse["player_activity_daily"].replace(
        create_df(spark, schemas.PLAYER_ACTIVITY, activity)
    )
    windows = [
        ("s", "a", "b", event_time, event_time) for event_time in (MONDAY, FRIDAY)
    ]
    warehouse["stage_encounters"].replace(create_df(spark, schemas.ENCOUNTERS, windows))
    assert to_multiset(
        warehouse.sql("SELECT * FROM player_activity_daily")
    ) == to_multiset(activity)
    for table, column in [
        ("player_activity_daily", "calendar_date"),
        ("stage_encounters", "partition_date"),
    ]:
        filtered_df = warehouse.sql(
            f"SELECT * FROM {table} WHERE {column} > :day", day=date(2025, 6, 2)
        )
        assert filtered_df.count() == 1
        assert re.search(
            r"PartitionFilters: \[[^]]*period", get_physical_plan(filtered_df)
        )


def test_upsert_interrupted_during_commit_loses_no_data(warehouse, rows):
    table = warehouse.table(MUTABLE_SPEC)
    table.replace(rows(("a", MONDAY, 1), ("b", MONDAY, 2)))
    with stopping_at(Location, "move_to", is_marking):
        table.upsert(rows(("a", MONDAY, 3)), ["key"], change="first")
    # Worst-case failure: all new data files are in place but the commit marker is missing.
    assert to_multiset(table.read()) == to_multiset(
        [("a", MONDAY, 1), ("b", MONDAY, 2)]
    )
    table.upsert(rows(("c", FRIDAY, 4)), ["key"])
    table.upsert(rows(("a", MONDAY, 3)), ["key"], change="first")
    assert to_multiset(table.read()) == to_multiset(
        [("a", MONDAY, 3), ("b", MONDAY, 2), ("c", FRIDAY, 4)]
    )
    assert table.has_applied("first")


def test_uncommitted_batch_is_ignored_and_overwritten(warehouse, rows):
    batch_log = warehouse.table(APPEND_ONLY_SPEC)
    batch_log.append(rows(("a", MONDAY, 1)))
    with stopping_at(Location, "move_to", is_marking):
        batch_log.append(rows(("b", TUESDAY, 2)))
    assert batch_log.read().count() == 1
    batch_log.append(rows(("b", FRIDAY, 3)))
    assert to_multiset(batch_log.read()) == to_multiset(
        [("a", MONDAY, 1), ("b", FRIDAY, 3)]
    )
    assert to_multiset(batch_log.read_since(FRIDAY)) == to_multiset([("b", FRIDAY, 3)])


def test_compaction_merges_all_but_latest_batch_per_stream(warehouse, rows):
    batch_log = warehouse.table(APPEND_ONLY_SPEC)
    for change_id in ("x-0", "x-1", "y-0", "y-1", "x-2"):
        batch_log.append(rows((change_id, MONDAY, 1)), change_id)
    rows_before = to_multiset(batch_log.read())
    batch_log.compact()
    batch_log.append(rows(("replayed", MONDAY, 1)), "x-2")
    assert (
        to_multiset(batch_log.read()),
        len(batch_log.location.names("batch=*")),
    ) == (rows_before, 3)
    assert to_multiset(batch_log.read_batch("x-2")) == to_multiset([("x-2", MONDAY, 1)])
    batch_log.append(rows(("new", FRIDAY, 1)), "x-3")
    assert (batch_log.read().count(), batch_log.changes()) == (
        6,
        ["full", "y-1", "x-2", "x-3"],
    )


@pytest.mark.parametrize("keys", [["new", None], ["new", "new"], ["new", "a"]])
def test_primary_key_violation_rejects_entire_batch(warehouse, rows, keys):
    batch_log = warehouse.table(APPEND_ONLY_SPEC)
    batch_log.replace(rows(("a", MONDAY, 1)))
    with pytest.raises(KeyViolationError):
        batch_log.append(rows(*((key, MONDAY, 2) for key in keys)))
    assert batch_log.read().count() == 1


@pytest.mark.parametrize(
    ("period", "name"), [("month", 202506), ("day", 20250602), ("hour", 2025060209)]
)
def test_warehouse_persists_partition_granularity(spark, tmp_path, rows, period, name):
    Warehouse(spark, str(tmp_path), period).table(MUTABLE_SPEC).replace(
        rows(("a", MONDAY, 1), ("b", None, 2))
    )
    table = Warehouse(spark, str(tmp_path)).table(MUTABLE_SPEC)
    assert (table.periods(), table.period_of(MONDAY), table.newest()) == (
        [0, name],
        name,
        MONDAY,
    )
    with pytest.raises(ValueError, match=f"partitioned by {period}"):
        Warehouse(spark, str(tmp_path), "day" if period == "month" else "month")


def test_unmanaged_files_are_never_overwritten(spark, tmp_path):
    (tmp_path / "export").mkdir()
    (tmp_path / "export" / "notes.txt").write_text("keep")
    with pytest.raises(FileExistsError):
        Warehouse(spark, str(tmp_path))
    with pytest.raises(FileExistsError, match="notes.txt"):
        validate_export_path(spark, str(tmp_path), "export", "part-")


def test_scratch_files_use_checkpoint_dir_and_are_cleaned_up(spark, rows):
    with materialized(rows(("a", MONDAY, 1))) as materialized_df:
        materialized_file = materialized_df.inputFiles()[0]
        assert spark.conf.get("spark.checkpoint.dir") in materialized_file
    with scratch_scope(spark):
        scoped_file = materialize(rows(("a", MONDAY, 1))).inputFiles()[0]
    assert (
        not Location(spark, materialized_file).exists()
        and not Location(spark, scoped_file).exists()
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    spark_context = SimpleNamespace(getCheckpointDir=lambda: None, master=master)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_only_dataframes_within_row_limit_are_inlined(spark):
    df = spark.range(5)
    assert inline_if_small(df, limit=4) is df
    assert to_multiset(inline_if_small(df, limit=5)) == to_multiset(df)
    assert "LocalTableScan" in get_physical_plan(inline_if_small(df, limit=5))


def test_failing_job_does_not_cancel_concurrent_jobs(spark):
    finished = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1 / 0, lambda: finished.append(True))
    assert finished
