"""Backup and restore of the raw session table, using one verbatim JSON file per session.

Files are named ``<session id>_<timestamp>.json``. Bytes of the ID other than ASCII letters, digits
and hyphens are percent-encoded as ``%XX``. The timestamp is the document's ``endTime`` if parseable,
otherwise its ingestion time truncated to the second. Colons are replaced with hyphens, although
legacy file names still contain them.
"""

from collections.abc import Iterator
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtrace.functions.documents import raw_envelope
from playtrace.functions.times import day_of, format_time, load_time, parse_time
from playtrace.operators.keys import aggregate_by_key
from playtrace.schemas import TEXT, columns
from playtrace.session import intermediate_tables, materialize, materialized
from playtrace.sources.deliveries import (
    FILE_VERSION_COLUMNS,
    get_latest_entries,
    build_ledger_entries,
    find_new_or_changed_files,
)
from playtrace.sources.files import Location
from playtrace.sources.folders import (
    flat_map_files,
    list_files,
    read_blocks,
    read_texts,
    write_file,
)
from playtrace.sources.inspection import ACCEPTED
from playtrace.sources.warehouse import Warehouse

MAX_FILE_NAME_LENGTH = 240

# An empty session ID produces a file name with a leading underscore, so only dotfiles count as hidden.
_HIDDEN_PREFIXES = (".",)
_DUPLICATE_REASON = "seen_before"
_REASON_MESSAGES = {
    "unreadable_name": "its name is not <session id>_<stamp>.json",
    "conflicting_id": "its session has another text in the table, or in a file with a later stamp",
}


def save_session_files(documents: DataFrame, backup_dir: str) -> DataFrame:
    """Write each ``raw_response`` verbatim, even if malformed, to a subdirectory for its ingestion date.

    Return the ``session_id``, ``file_name`` and ``reason`` of rejected rows. The reason is ``null_value``,
    ``name_too_long``, or ``conflicting_file`` if a file with that name has different content. Files that
    exist anywhere under ``backup_dir``, including legacy names with colons, are never overwritten or duplicated.
    """
    spark = documents.sparkSession
    root = Location(spark, backup_dir).created().resolved().path
    file_name = F.col("file_name")
    content = F.col("raw_response")
    reject_reason = F.when(file_name.isNull() | content.isNull(), "null_value").when(
        F.length(file_name) > MAX_FILE_NAME_LENGTH, "name_too_long"
    )
    output_path = F.concat_ws("/", F.lit(root), day_of("created_at"), file_name)

    def write_or_reject(row: dict) -> Iterator[dict]:
        if row["reason"]:
            yield row
        elif row["saved_path"] is None:
            write_file(row["file_path"], [row["content"]])
        elif b"".join(read_blocks(row["saved_path"])) != row["content"]:
            yield row | {"reason": "conflicting_file"}

    listing = list_files(spark, root, _HIDDEN_PREFIXES).withColumn(
        "file_name", _replace_colons(file_name)
    )
    with materialized(
        aggregate_by_key(listing, ["file_name"], saved_path=F.min("file_path"))
    ) as existing_files:
        write_requests = (
            documents.withColumn("file_name", _file_name())
            .withColumns(
                {
                    "reason": reject_reason,
                    "file_path": output_path,
                    "content": content.cast("binary"),
                }
            )
            .select("session_id", "file_name", "reason", "file_path", "content")
            .join(existing_files, "file_name", "left")
        )
        return materialize(
            flat_map_files(
                write_requests,
                write_or_reject,
                columns(session_id=TEXT, file_name=TEXT, reason=TEXT),
            )
        )


def restore_session_files(
    warehouse: Warehouse, backup_dir: str, now: datetime | None = None
) -> DataFrame:
    """Restore sessions missing from ``event_session`` using the ``.json`` files under ``backup_dir``.

    The directory is not modified, and files already in the table's ledger are skipped. Return the
    ledger entries of currently rejected files, with status ``unreadable_name`` or ``conflicting_id``.
    A file conflicts if its content differs from the stored row or, if there is no such row, from the
    session's latest file.
    """
    table = warehouse["event_session"]
    session_id = F.col("session_id")
    with intermediate_tables() as persist:
        listing = persist(
            list_files(warehouse.spark, backup_dir, _HIDDEN_PREFIXES).filter(
                F.col("file_name").endswith(".json")
            )
        )
        pending_files = find_new_or_changed_files(listing, table.files()).withColumn(
            "session_id", parse_session_id(F.col("file_name"))
        )
        files = persist(
            read_texts(pending_files).withColumn("digest", F.sha2("text", 256))
        )
        if not files.isEmpty():
            sort_key = F.struct(
                _replace_colons(F.col("file_name")), "file_path", "digest"
            )
            existing_sessions = table.lookup(
                files.select(session_id), nulls_match=False
            )
            stored_digests = existing_sessions.select(
                session_id, F.sha2("raw_response", 256).alias("stored_digest")
            )
            status = (
                F.when(session_id.isNull(), "unreadable_name")
                .when(
                    F.col("digest") != F.coalesce("stored_digest", "latest.digest"),
                    "conflicting_id",
                )
                .when(
                    F.isnull("stored_digest")
                    & (F.col("file_path") == F.col("latest.file_path")),
                    ACCEPTED,
                )
                .otherwise(_DUPLICATE_REASON)
            )
            reason_map = F.create_map(
                *(F.lit(text) for pair in _REASON_MESSAGES.items() for text in pair)
            )
            file_statuses = persist(
                files.drop("text")
                .join(
                    aggregate_by_key(files, [session_id], latest=F.max(sort_key)),
                    "session_id",
                    "left",
                )
                .join(stored_digests, "session_id", "left")
                .withColumns({"status": status, "reason": reason_map[status]})
                .drop("latest")
            )
            skipped_files = persist(
                file_statuses.filter(F.col("status") != ACCEPTED).select("file_path")
            )
            new_sessions = files.join(skipped_files, "file_path", "left_anti").select(
                session_id, "text", load_time(now)
            )
            table.append(
                new_sessions.toDF(*table.spec.schema.names),
                taken=table.read([]),
                files=build_ledger_entries(file_statuses, now),
            )
        latest_entries = get_latest_entries(
            table.files().join(listing, FILE_VERSION_COLUMNS, "left_semi")
        )
        return materialize(
            latest_entries.filter(F.col("status").isin(*_REASON_MESSAGES))
        )


def parse_session_id(file_name: Column) -> Column:
    """Extract and decode the session ID from a file name, returning null if the name is invalid."""
    encoded_id = F.get(
        F.regexp_extract_all(file_name, F.lit(r"(?s)\A(.*)_[^_]*\.json\z")), 0
    )
    return F.try_url_decode(F.replace(encoded_id, F.lit("+"), F.lit("%2B")))


def _file_name() -> Column:
    # url_encode leaves "*", "." and "_" unescaped and encodes a space as "+", so percent-encode those here.
    encoded_id = F.replace(F.url_encode("session_id"), F.lit("+"), F.lit(" "))
    for char in " *._":
        encoded_id = F.replace(encoded_id, F.lit(char), F.lit(f"%{ord(char):02X}"))
    # Validate the timestamp inside an array so that each document is parsed only once.
    valid_end_times = F.filter(
        F.array(raw_envelope(F.col("raw_response"))["endTime"]),
        lambda ts: parse_time(ts).isNotNull(),
    )
    timestamp = F.coalesce(
        F.get(valid_end_times, 0),
        F.substring_index(format_time(F.col("created_at")), ".", 1),
    )
    return F.concat(encoded_id, F.lit("_"), _replace_colons(timestamp), F.lit(".json"))


def _replace_colons(text: Column) -> Column:
    return F.translate(text, ":", "-")
