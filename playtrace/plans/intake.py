"""Incremental ingestion from a landing folder: append valid files once and record rejected ones by path.

Listing, ledger comparison and validation all run on the executors. The driver receives only the
paths of new files, one batch at a time, because Spark's Parquet reader requires them.
"""

import logging
import re
from collections.abc import Iterator, Mapping, Sequence
from datetime import datetime
from itertools import batched
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from playtrace.operators.keys import aggregate_by_key
from playtrace.session import create_empty_df, intermediate_tables, materialized
from playtrace.sources.deliveries import (
    FILE_VERSION_COLUMNS,
    get_latest_entries,
    build_ledger_entries,
    find_new_or_changed_files,
)
from playtrace.sources.folders import list_files, uri_to_file_path
from playtrace.sources.inspection import ACCEPTED, UNREADABLE, inspect_files
from playtrace.sources.logs import (
    LOG_SCHEMAS,
    build_combined_schema,
    normalize_column_names,
    with_parsed_times,
)
from playtrace.sources.tables import StoredTable
from playtrace.sources.warehouse import Warehouse

APPENDABLE_LOGS = (
    "event_session",
    "event_signons",
    "event_transaction",
    "fact_session",
    "player_heartbeats",
)
FILES_PER_BATCH = 10_000

_LOG = logging.getLogger(__name__)
_FILE_CHANGED_MESSAGE = (
    "it has changed since it was taken in; deliver new rows in new files"
)
_KEY_VIOLATION_MESSAGES = {
    "null_key": "is null in a row",
    "repeated_key": "is repeated",
    "stored_key": "is already stored",
}


class IntakeResult(NamedTuple):
    """Counts of files accepted by this run and of currently rejected files in the folder, from any run."""

    accepted: int
    refused: int


def ingest_files(
    warehouse: Warehouse,
    name: str,
    folder: str,
    now: datetime | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> IntakeResult:
    """Append a folder's unprocessed Parquet files to a raw table, in path order.

    A whole file is rejected, without blocking the others, if it is ``unreadable``, has a ``missing``,
    ``extra`` or ``retyped`` column, has ``changed`` since it was accepted, or violates the primary key
    (``null_key``, ``repeated_key`` or ``stored_key``). Each file's status is recorded in the table's
    ledger, ``files()``. A rejected file is revalidated once it is replaced. Unreadable files are retried
    on every run, since the cause may be a transient storage error. A run with no new results writes
    nothing, and an interrupted run is safe to retry.
    """
    if name not in APPENDABLE_LOGS:
        raise ValueError(
            f"unknown log {name!r}; choose from {', '.join(APPENDABLE_LOGS)}"
        )
    table, accepted_count = warehouse[name], 0
    with intermediate_tables() as materialize:
        listing = materialize(list_files(warehouse.spark, folder))
        new_files = materialize(_validate_new_files(table, listing))
        for batch in in_batches(
            new_files.select("file_path", "status"), files_per_batch
        ):
            batch_files = new_files.filter(
                F.col("file_path").between(batch[0].file_path, batch[-1].file_path)
            )
            accepted_count += _commit_batch(
                table,
                batch_files,
                [file.file_path for file in batch if file.status == ACCEPTED],
                now,
            )
        rejected_files = get_latest_entries(
            table.files().join(listing, FILE_VERSION_COLUMNS, "left_semi")
        ).filter(F.col("status") != ACCEPTED)
        rejected_count, example = rejected_files.agg(
            F.count("*"), F.min(F.concat_ws(": ", "file_path", "reason"))
        ).first()
    if rejected_count:
        _LOG.warning(
            "%s refuses %d of its files, such as %s", name, rejected_count, example
        )
    return IntakeResult(accepted_count, rejected_count)


def in_batches(
    files: DataFrame, batch_size: int = FILES_PER_BATCH
) -> Iterator[tuple[Row, ...]]:
    """Iterate over the rows in ``file_path`` order, in batches of up to ``batch_size``."""
    return batched(files.orderBy("file_path").toLocalIterator(), batch_size)


def read_log_files(
    spark: SparkSession, name: str, paths: Sequence[str], *extra_columns: Column
) -> DataFrame:
    """Read validated log files, normalizing column names and parsing timestamps."""
    escaped_paths = [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path) for path in paths]
    df = spark.read.schema(build_combined_schema(name)).parquet(*escaped_paths)
    return with_parsed_times(df.select(*normalize_column_names(name), *extra_columns))


def _validate_new_files(table: StoredTable, listing: DataFrame) -> DataFrame:
    ledger, status = table.files(), F.col("status")
    pending_files = find_new_or_changed_files(
        listing, ledger.filter(status != UNREADABLE)
    )
    ingested_files = ledger.filter(status == ACCEPTED).select(
        "file_path", F.lit(True).alias("has_changed")
    )
    changed_overrides = {
        "status": "changed",
        "column_name": None,
        "reason": _FILE_CHANGED_MESSAGE,
    }
    return (
        inspect_files(pending_files, LOG_SCHEMAS[table.spec.name], decode=True)
        .join(ingested_files, "file_path", "left")
        .withColumns(
            {
                column: F.nvl2("has_changed", F.lit(value), column)
                for column, value in changed_overrides.items()
            }
        )
        .join(ledger, [*FILE_VERSION_COLUMNS, "status"], "left_anti")
    )


def _commit_batch(
    table: StoredTable,
    files: DataFrame,
    valid_paths: Sequence[str],
    now: datetime | None,
) -> int:
    """Commit a batch's rows and ledger entries in one write, and return the number of accepted files."""
    spark = table.spark
    name = table.spec.name
    primary_key = table.spec.primary_key
    violations = (
        _find_key_violations(table, valid_paths) if primary_key and valid_paths else {}
    )
    if violations:
        violation = F.col("fault")
        reason = F.create_map(
            *(F.lit(text) for pair in _KEY_VIOLATION_MESSAGES.items() for text in pair)
        )[violation]
        files = files.join(
            _violations_to_df(spark, violations), "file_path", "left"
        ).withColumns(
            {
                "status": F.coalesce(violation, "status"),
                "column_name": F.nvl2(violation, F.lit(primary_key), "column_name"),
                "reason": F.coalesce(
                    F.concat(F.lit(f"a {primary_key} "), reason), "reason"
                ),
            }
        )
    accepted_paths = [path for path in valid_paths if path not in violations]
    empty_df = create_empty_df(spark, table.spec.schema)
    batch_df = (
        read_log_files(spark, name, accepted_paths) if accepted_paths else empty_df
    )
    table.append(batch_df, taken=empty_df, files=build_ledger_entries(files, now))
    return len(accepted_paths)


def _violations_to_df(spark: SparkSession, violations: Mapping[str, str]) -> DataFrame:
    columns = {"file_path": list(violations), "fault": list(violations.values())}
    return spark.createDataFrame(
        pa.table(
            {name: pa.array(values, pa.string()) for name, values in columns.items()}
        )
    )


def _find_key_violations(table: StoredTable, paths: Sequence[str]) -> dict[str, str]:
    """Return the violation type of each file that would violate the primary key if appended in path order."""
    primary_key = table.spec.primary_key
    df = read_log_files(
        table.spark,
        table.spec.name,
        paths,
        uri_to_file_path("_metadata.file_path").alias("file_path"),
    )
    with materialized(
        aggregate_by_key(df, ["file_path", primary_key], copies=F.count("*"))
    ) as file_keys:
        existing_keys = table.taken_keys(file_keys).withColumn("is_stored", F.lit(True))
        violation = F.when(F.isnull(primary_key), "null_key").when(
            F.col("copies") > 1, "repeated_key"
        )
        checked_keys = file_keys.join(existing_keys, primary_key, "left").withColumn(
            "fault", violation.when(F.col("is_stored"), "stored_key")
        )
        violations = dict(
            checked_keys.dropna(subset="fault")
            .groupBy("file_path")
            .agg(F.min("fault"))
            .collect()
        )
        while len(paths) - len(violations) > 1:
            conflicting_paths = _find_conflicts_with_accepted_files(
                file_keys.join(
                    _violations_to_df(table.spark, violations), "file_path", "left_anti"
                ),
                primary_key,
            )
            if not conflicting_paths:
                break
            violations |= dict.fromkeys(conflicting_paths, "stored_key")
    return violations


def _find_conflicts_with_accepted_files(
    file_keys: DataFrame, primary_key: str
) -> list[str]:
    """Return the paths of files that share a key with an earlier file that is certain to be accepted.

    A file with the first occurrence of each of its keys is accepted regardless of the other files.
    """
    shared_keys = aggregate_by_key(
        file_keys, [primary_key], first=F.min("file_path"), holders=F.count("*")
    ).filter("holders > 1")
    conflicts = (
        file_keys.join(shared_keys, primary_key)
        .filter("file_path != first")
        .select("file_path", "first")
        .distinct()
    )
    confirmed_conflicts = conflicts.join(
        conflicts.select(F.col("file_path").alias("first")), "first", "left_anti"
    )
    return [
        row.file_path
        for row in confirmed_conflicts.select("file_path").distinct().collect()
    ]
