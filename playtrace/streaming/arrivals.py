"""Validate a micro-batch's input files before writing any of its rows.

The file source fills missing columns with nulls and marks empty files as processed, so an upload
that completes later would be lost. Neither problem can be detected from the batch's rows, so the
file list is read from the source metadata log in the stream's checkpoint.
"""

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtrace.session import union_all
from playtrace.sources.files import Location
from playtrace.sources.folders import is_supported_filesystem, uri_to_file_path
from playtrace.sources.inspection import FILE_DELETED_REASON, inspect_files
from playtrace.sources.logs import LOG_SCHEMAS, require_complete_files

_FILE_OFFSET_PATTERN = re.compile(r'\{"logOffset":(\d+)\}')
_LOG_PATH_PATTERN = rf"(?s)\A(.*/(?:{'|'.join(LOG_SCHEMAS)})\.parquet)(/.*)"


def validate_batch_files(checkpoint: Location, batch_id: int) -> None:
    """Raise an error naming the file if one of the micro-batch's log files is unreadable or missing a column.

    Only this batch's Parquet footers are read, on the executors. A restart replays the same files,
    so the stream can resume once the invalid file is replaced or deleted.
    """
    start_offsets = _read_source_offsets(checkpoint, batch_id - 1)
    end_offsets = _read_source_offsets(checkpoint, batch_id)
    offset_ranges = {
        source_id: range(start_offsets.get(source_id, -1) + 1, end + 1)
        for source_id, end in end_offsets.items()
    }
    listings = [
        _read_source_file_log(checkpoint / f"sources/{source_id}", offsets)
        for source_id, offsets in offset_ranges.items()
        if offsets
    ]
    if not listings:
        return
    files = union_all(listings).filter("folder != ''")
    for (folder,) in files.select("folder").distinct().collect():
        log_dir = Location(checkpoint.spark, folder)
        if log_dir.exists() and is_supported_filesystem(log_dir):
            expected_schema = LOG_SCHEMAS[
                folder.rpartition("/")[2].removesuffix(".parquet")
            ]
            path = F.concat(F.lit(log_dir.resolved().path), "within").alias("file_path")
            inspected_files = inspect_files(
                files.filter(F.col("folder") == folder).select(path), expected_schema
            )
            require_complete_files(
                inspected_files.filter(~F.col("reason").eqNullSafe(FILE_DELETED_REASON))
            )


def _read_source_offsets(checkpoint: Location, batch_id: int) -> dict[int, int]:
    """Return each file source's end offset for the given micro-batch."""
    lines = (
        (checkpoint / f"offsets/{batch_id}").read_text().splitlines()[2:]
        if batch_id >= 0
        else []
    )
    return {
        source_id: int(match[1])
        for source_id, line in enumerate(lines)
        if (match := _FILE_OFFSET_PATTERN.fullmatch(line))
    }


def _read_source_file_log(source_dir: Location, offsets: range) -> DataFrame:
    """Return the log ``folder`` and relative path (``within``) of each file in the offset range.

    Compacted metadata files also contain all earlier entries, so entries are filtered by offset.
    """
    paths = [
        path
        for offset in offsets
        for path in source_dir.paths(f"{{{offset},{offset}.compact}}")
    ]
    entries = source_dir.spark.read.schema("path string, batchId long").json(paths)
    folder, relative_path = (
        F.regexp_extract(uri_to_file_path("path"), _LOG_PATH_PATTERN, group)
        for group in (1, 2)
    )
    return entries.filter(F.col("batchId") >= offsets.start).select(
        folder.alias("folder"), relative_path.alias("within")
    )
