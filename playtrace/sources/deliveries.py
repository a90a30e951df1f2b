"""Detect source files that a table has not ingested yet.

Each table keeps a ledger of the files it has seen, and every write commits the ledger entries with
the data. A file therefore counts as ingested exactly when its rows do, regardless of their timestamps.
The ledger and the listing are both DataFrames, so new files are found with an anti join.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtrace.functions.times import load_time
from playtrace.schemas import FILE_LEDGER

# A change in any of these columns marks a new version of the file.
FILE_VERSION_COLUMNS = ["file_path", "size", "modified"]


def find_new_or_changed_files(listing_df: DataFrame, ledger_df: DataFrame) -> DataFrame:
    """Return listed files that are not in the ledger or have changed since they were recorded."""
    return listing_df.join(ledger_df, FILE_VERSION_COLUMNS, "left_anti")


def has_same_files(listing_df: DataFrame, ledger_df: DataFrame) -> bool:
    """Return True if no file was added, changed or deleted."""
    return (
        listing_df.select(FILE_VERSION_COLUMNS)
        .union(ledger_df.select(FILE_VERSION_COLUMNS))
        .groupBy(FILE_VERSION_COLUMNS)
        .count()
        .filter("count = 1")
        .isEmpty()
    )


def build_ledger_entries(files_df: DataFrame, now: datetime | None = None) -> DataFrame:
    """Build ledger rows from a listing with a ``status`` and optional ``column_name`` and ``reason``."""
    missing_columns = {
        field.name: F.lit(None).cast(field.dataType)
        for field in FILE_LEDGER
        if field.name not in files_df.columns
    }
    return files_df.withColumns(
        missing_columns | {"checked_at": load_time(now)}
    ).select(*FILE_LEDGER.names)


def get_latest_entries(ledger_df: DataFrame) -> DataFrame:
    """Return the latest ledger entry for each file."""
    latest_entry = F.max_by(
        F.struct(*ledger_df.columns), F.struct("checked_at", "modified")
    )
    return (
        ledger_df.groupBy("file_path")
        .agg(latest_entry.alias("entry"))
        .select("entry.*")
    )
