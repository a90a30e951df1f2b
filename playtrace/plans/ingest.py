"""Ingest source data into the warehouse's raw and dimension tables."""

import logging
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import astuple
from datetime import date, datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from playtrace import schemas
from playtrace.functions.documents import envelope_id, raw_envelope
from playtrace.functions.times import load_time, parse_time
from playtrace.operators.keys import aggregate_by_key
from playtrace.plans.intake import in_batches, ingest_files, read_log_files
from playtrace.plans.players import store_snapshot
from playtrace.schemas import DATE, FLAG, LONG, TEXT, SchemaDriftError
from playtrace.session import (
    intermediate_tables,
    create_literal_df,
    materialized,
    run_concurrently,
    union_all,
)
from playtrace.sources.catalog import read_product_catalog
from playtrace.sources.deliveries import (
    has_same_files,
    build_ledger_entries,
    find_new_or_changed_files,
)
from playtrace.sources.documents import MAX_DOCUMENT_BYTES, read_document_files
from playtrace.sources.folders import list_files
from playtrace.sources.inspection import (
    UnreadableFileError,
    inspect_columns,
    inspect_files,
    require_valid_files,
)
from playtrace.sources.logs import LOG_SCHEMAS, Logs
from playtrace.sources.tables import BatchLog, KeyViolationError, TableSpec
from playtrace.sources.warehouse import Warehouse

LOAD_STEPS = {
    "players": ("dim_players",),
    "products": ("dim_products",),
    "signons": ("event_signons",),
    "sessions": ("event_session", "fact_session"),
    "transactions": ("event_transaction",),
}
SOURCE_TABLES = tuple(name for names in LOAD_STEPS.values() for name in names)
WIRE_TABLES = ("dim_players", "event_signons", "fact_session", "event_transaction")
INCREMENTAL_LOGS = ("event_session", "fact_session", "event_transaction")

_LOG = logging.getLogger(__name__)
_DUPLICATE_REASON = "seen_before"
_COLUMN_REPORT_SCHEMA = schemas.columns(
    table_name=TEXT, column_name=TEXT, status=TEXT, file_path=TEXT
)
_BATCH_REPORT_SCHEMA = schemas.columns(
    batch_date=DATE,
    batch_rows=LONG,
    null_keys=LONG,
    repeated_keys=LONG,
    stored_keys=LONG,
    accepted=FLAG,
    table_rows=LONG,
)


def load_sources(warehouse: Warehouse, logs: Logs, step: str = "all") -> None:
    """Overwrite the tables of one load step, or of all steps, from the logs of the same names.

    Timestamps are parsed and all other values are loaded as is. A log is rejected, leaving its table
    unchanged, if any file is unreadable or does not match the declared schema, or if a primary key is
    null or duplicated. Steps are independent, so an interrupted load can resume from any step.
    """
    if step != "all" and step not in LOAD_STEPS:
        raise ValueError(
            f"unknown step {step!r}; choose from all, {', '.join(LOAD_STEPS)}"
        )
    names = LOAD_STEPS.get(step, SOURCE_TABLES)
    run_concurrently(
        warehouse.spark,
        *(
            partial(_replace_with_files, warehouse, name, logs.path(name))
            for name in names
        ),
    )


def import_wire_files(warehouse: Warehouse, name: str, folder: str) -> None:
    """Overwrite a source table from a folder of Parquet files that use the game servers' column names.

    Columns are matched by name, timestamps are parsed, and no rows are dropped. The import fails without
    writing if there are no files, a key is null or duplicated, or any file is unreadable or has a
    missing column, an extra column or a type mismatch. The error identifies the file and column.
    """
    if name not in WIRE_TABLES:
        raise ValueError(
            f"unknown table {name!r}; choose from {', '.join(WIRE_TABLES)}"
        )
    _replace_with_files(warehouse, name, folder)


def _replace_with_files(warehouse: Warehouse, name: str, folder: str) -> None:
    spark = warehouse.spark
    with materialized(
        inspect_files(list_files(spark, folder), LOG_SCHEMAS[name])
    ) as files:
        require_valid_files(files)
        batches = in_batches(files.select("file_path"))
        batch_dfs = [
            read_log_files(spark, name, [file.file_path for file in batch])
            for batch in batches
        ]
        if not batch_dfs:
            raise FileNotFoundError(f"no file was delivered for {name}")
        if name == "dim_players":
            store_snapshot(warehouse, union_all(batch_dfs), build_ledger_entries(files))
        else:
            warehouse[name].replace(
                union_all(batch_dfs), files=build_ledger_entries(files)
            )


def ingest_new_files(warehouse: Warehouse, logs: Logs) -> int:
    """Ingest the session document, fact and transaction files that have not been loaded yet.

    Players arrive as a full snapshot, which overwrites their table if any of its files has changed.
    Returns the number of currently rejected files, counting an invalid snapshot as one.
    """

    def append_new_files(name: str) -> int:
        return ingest_files(warehouse, name, logs.path(name)).refused

    def reload_players() -> int:
        folder = logs.path("dim_players")
        try:
            if not has_same_files(
                list_files(warehouse.spark, folder), warehouse["dim_players"].files()
            ):
                _replace_with_files(warehouse, "dim_players", folder)
        except (KeyViolationError, SchemaDriftError, UnreadableFileError) as error:
            _LOG.warning(
                "the stored players are kept, because the delivered ones are faulty: %s",
                error,
            )
            return 1
        return 0

    return sum(
        run_concurrently(
            warehouse.spark,
            reload_players,
            *(partial(append_new_files, name) for name in INCREMENTAL_LOGS),
        )
    )


def append_delivery(
    warehouse: Warehouse, delivery_id: str, batches_by_table: Mapping[str, DataFrame]
) -> None:
    """Append each batch of parsed rows to its raw table. Idempotent per ``delivery_id``."""
    run_concurrently(
        warehouse.spark,
        *(
            partial(warehouse[name].append, batch, delivery_id)
            for name, batch in batches_by_table.items()
        ),
    )


def load_with_schema_check(
    warehouse: Warehouse, logs: Logs, expected_schemas: Mapping[str, StructType]
) -> DataFrame:
    """Write each log to the ``admitted`` layer if all of its files exactly match the expected schema.

    Columns are never dropped, added or cast to make a file conform. Returns the ``status`` of every
    expected or actual column: ``ok``, or the mismatch in the first affected file, given in ``file_path``.
    """

    def validate_and_load(name: str) -> list[tuple]:
        column_statuses = inspect_columns(
            list_files(warehouse.spark, logs.path(name)), expected_schemas[name]
        )
        first_mismatch = F.min(
            F.when(F.col("status") != "ok", F.struct("file_path", "status"))
        )
        mismatches = dict(
            column_statuses.groupBy("column_name").agg(first_mismatch).collect()
        )
        mismatches = mismatches or dict.fromkeys(
            expected_schemas[name].names, (None, "missing")
        )
        if not any(mismatches.values()):
            df = logs.as_found(name)
            warehouse.table(TableSpec("admitted", name, df.schema)).replace(df)
        return [
            (name, column, *reversed(mismatch or (None, "ok")))
            for column, mismatch in mismatches.items()
        ]

    reports = run_concurrently(
        warehouse.spark,
        *(partial(validate_and_load, name) for name in expected_schemas),
    )
    return create_literal_df(
        warehouse.spark,
        [row for report in reports for row in report],
        _COLUMN_REPORT_SCHEMA,
    )


def load_product_catalog(warehouse: Warehouse, csv_path: str) -> None:
    """Overwrite the product dimension from a catalog CSV. An invalid file leaves the table unchanged."""
    with materialized(read_product_catalog(warehouse.spark, csv_path)) as products:
        warehouse["dim_products"].replace(products)


def land_session_documents(
    warehouse: Warehouse,
    folder: str,
    *,
    json_lines: bool = False,
    now: datetime | None = None,
    largest: int = MAX_DOCUMENT_BYTES,
) -> None:
    """Append the documents in a landing folder to ``event_session``, one per session id.

    Identical documents are deduplicated, including across runs. Invalid documents go to
    ``rejected_documents`` with a reason: ``malformed``, ``missing_id``, or ``conflicting_id`` when a
    different document has the same id. An ingested document is kept even if a conflicting one arrives
    later. Only new or changed files are read, and documents are compared by digest. Listing the folder,
    comparing it with the table's ledger and reading all run on the executors, so file names are never
    collected to the driver and may contain any character, including a colon.

    A document over ``largest`` bytes is split into parts that are ingested atomically and together
    contain each heartbeat exactly once. The last part is keyed by the session id and the others add a
    suffix, like continuation uploads. A document that cannot be split to fit is rejected as
    ``too_large``. Duplicates of a split document are detected only under the same size limit.
    """
    session_table = warehouse["event_session"]
    rejected_table = warehouse["rejected_documents"]
    envelope = F.col("envelope")
    with intermediate_tables() as materialize:
        files = materialize(
            find_new_or_changed_files(
                list_files(warehouse.spark, folder), session_table.files()
            )
        )
        if not files.count():
            return
        raw_parts = materialize(
            read_document_files(files, json_lines=json_lines, largest=largest)
            .withColumn("envelope", raw_envelope(F.col("raw_response")))
            .withColumns(
                {"session_id": envelope_id(envelope), "is_malformed": envelope.isNull()}
            )
            .withColumns({"digest": _digest(), "created_at": load_time(now)})
            .drop("envelope")
        )
        parts = _propagate_document_status(
            raw_parts, materialize(_summarize_split_documents(raw_parts))
        )
        new_documents = parts.filter("is_last")
        rejections = materialize(
            _find_rejections(new_documents, session_table, rejected_table.read())
        )
        rejected_documents = new_documents.join(
            rejections.filter(F.col("reason") != _DUPLICATE_REASON), "arrival"
        )
        rejected_table.append(
            rejected_documents.select(*rejected_table.spec.schema.names)
        )
        accepted_parts = parts.join(rejections, "arrival", "left_anti").select(
            *session_table.spec.schema.names
        )
        ledger_entries = build_ledger_entries(
            files.withColumn("status", F.lit("read")), now
        )
        session_table.append(
            accepted_parts, taken=session_table.read([]), files=ledger_entries
        )


def _summarize_split_documents(parts: DataFrame) -> DataFrame:
    """Return whether each split document has a malformed part (``is_spoilt``), and its key prefix (``stem``)."""
    key_prefix = F.when(
        F.col("is_last"), F.concat_ws("#", "session_id", F.left("digest", F.lit(16)))
    )
    split_parts = parts.filter("part > 0 OR NOT is_last")
    return aggregate_by_key(
        split_parts,
        ["arrival"],
        is_spoilt=F.bool_or("is_malformed"),
        stem=F.max(key_prefix),
    )


def _propagate_document_status(parts: DataFrame, split_summary: DataFrame) -> DataFrame:
    """Assign each part its key. If any part is malformed, mark the whole document malformed and null its id."""
    is_malformed = F.coalesce("is_spoilt", "is_malformed")
    key = F.when(F.col("is_last"), F.col("session_id")).otherwise(
        F.format_string("%s-%06d", "stem", "part")
    )
    updated_columns = {
        "is_malformed": is_malformed,
        "session_id": F.when(~is_malformed, key),
    }
    return parts.join(split_summary, "arrival", "left").withColumns(updated_columns)


def _digest() -> Column:
    return F.sha2("raw_response", 256)


def _find_rejections(
    new_documents: DataFrame, session_table: BatchLog, previously_rejected: DataFrame
) -> DataFrame:
    """Return the ``arrival`` number and ``reason`` of each document to exclude, including any whose id already exists."""
    existing_documents = session_table.lookup(
        new_documents.select("session_id"), nulls_match=False
    ).withColumn("digest", _digest())
    version_columns = ["session_id", "digest"]
    known_versions = existing_documents.select(*version_columns).unionByName(
        previously_rejected.select(*version_columns)
    )
    all_versions = known_versions.unionByName(new_documents.select(*version_columns))
    conflict_flags = aggregate_by_key(
        all_versions, ["session_id"], is_contested=F.min("digest") != F.max("digest")
    )
    # Number previously seen documents -1 so they sort before every new one.
    occurrences = new_documents.select("digest", "arrival").union(
        known_versions.select("digest", F.lit(-1))
    )
    reason = (
        F.when(F.col("arrival") > F.col("first_sighting"), _DUPLICATE_REASON)
        .when(F.col("is_too_large"), "too_large")
        .when(F.col("is_malformed"), "malformed")
        .when(F.col("session_id").isNull(), "missing_id")
        .when(F.col("is_contested"), "conflicting_id")
    )
    return (
        new_documents.join(
            aggregate_by_key(occurrences, ["digest"], first_sighting=F.min("arrival")),
            "digest",
        )
        .join(conflict_flags, "session_id", "left")
        .select("arrival", reason.alias("reason"))
        .dropna()
    )


def _daily_batches(inbox: DataFrame) -> Iterator[tuple[date, DataFrame]]:
    for (batch_date,) in sorted(inbox.select("batch_date").distinct().collect()):
        yield batch_date, inbox.filter(F.col("batch_date") == batch_date)


def append_transaction_batches(warehouse: Warehouse, inbox: DataFrame) -> DataFrame:
    """Append the inbox to ``event_transaction`` one ``batch_date`` at a time, oldest first.

    A whole batch is rejected if any id is null, duplicated or already in the table; later batches
    are still attempted. Returns one audit row per batch with its outcome and violation counts. On a
    rerun, previously loaded batches are rejected because their ids already exist.
    """
    table = warehouse["event_transaction"]
    table_row_count = table.read().count()
    report, accepted_dates = [], []
    # Scan the existing ids once for the whole inbox instead of once per batch.
    with materialized(table.taken_keys(inbox)) as existing_keys:
        for batch_date, batch in _daily_batches(inbox):
            appended_keys = inbox.filter(
                F.col("batch_date").isin(accepted_dates)
            ).select("transaction_id")
            try:
                audit = table.append(
                    batch.drop("batch_date"), taken=existing_keys.union(appended_keys)
                )
            except KeyViolationError as error:
                audit = error.audit
            else:
                accepted_dates.append(batch_date)
                table_row_count += audit.batch_rows
            report.append((batch_date, *astuple(audit), audit.passed, table_row_count))
    return create_literal_df(warehouse.spark, report, _BATCH_REPORT_SCHEMA)


def upsert_transactions(
    warehouse: Warehouse,
    transactions: DataFrame,
    inbox: DataFrame,
    key_columns: Sequence[str] = ("transaction_id",),
) -> None:
    """Upsert the inbox into ``corrected_transactions``, with later batches taking precedence.

    Both inputs are raw, with timestamps as strings. The table is initialized from ``transactions``.
    Each ``batch_date`` of the inbox, oldest first, then replaces the rows with matching keys; null
    keys never match. Batches applied by an earlier run are skipped. The table is bucketed by
    transaction id within each period. Existing keys are looked up once for the whole inbox, and a
    batch rewrites only the buckets in which rows are inserted or deleted.
    """
    table = warehouse["corrected_transactions"]
    purchase_date = parse_time(F.col("event_datetime")).cast("date")
    if not table.exists():
        null_batch_date = F.lit(None).cast("date")
        table.replace(
            transactions.withColumns(
                {"batch_date": null_batch_date, "purchase_date": purchase_date}
            )
        )
    location_columns = [
        *dict.fromkeys([*key_columns, "transaction_id", "purchase_date"])
    ]
    with intermediate_tables() as materialize:
        inbox = materialize(inbox.withColumn("purchase_date", purchase_date))
        initial_locations = materialize(
            table.lookup(inbox.select(*key_columns), nulls_match=False).select(
                *location_columns
            )
        )
        for batch_date, batch in _daily_batches(inbox):
            locations = initial_locations.unionByName(
                inbox.filter(F.col("batch_date") < batch_date).select(*location_columns)
            )
            table.upsert(
                batch,
                key_columns,
                nulls_match=False,
                change=f"inbox-{batch_date}",
                among=locations,
            )
