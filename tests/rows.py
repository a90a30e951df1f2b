"""Test data builders and helpers for comparing results."""

import json
import os
from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from playtrace.sources.logs import LOG_SCHEMAS
from playtrace.sources.tables import StoredTable
from playtrace.sources.warehouse import Warehouse

START = datetime(2025, 6, 1, 12)


def timestamp_at(seconds: float | None) -> datetime | None:
    """Return ``START`` offset by ``seconds``, or None if ``seconds`` is None."""
    return None if seconds is None else START + timedelta(seconds=seconds)


def beat(
    team, offset_seconds, x=0.0, y=0.0, z=0.0, *, session="s", player="p", delay=1.0
) -> dict:
    """Build a heartbeat feed row, received ``delay`` seconds after its event time."""
    return {
        "session_id": session,
        "player_id": player,
        "team_id": team,
        "event_datetime": timestamp_at(offset_seconds),
        "position_x": x,
        "position_y": y,
        "position_z": z,
        "received_at": timestamp_at((offset_seconds or 0) + delay),
    }


def make_document_json(
    session: str | None, feed_rows: Iterable[dict], end: float = 1800, **extra
) -> str:
    """Build a multi-line JSON session document from heartbeat feed rows."""
    heartbeats = [
        {
            "timestamp": row["event_datetime"] and row["event_datetime"].isoformat(),
            "playerId": row["player_id"],
            "sessionId": row["session_id"],
            "teamId": row["team_id"],
            **{f"position{axis.upper()}": row[f"position_{axis}"] for axis in "xyz"},
        }
        for row in feed_rows
    ]
    envelope = {
        "sessionId": session,
        "startTime": timestamp_at(end - 1800).isoformat(),
        "endTime": timestamp_at(end).isoformat(),
    }
    return json.dumps(envelope | {"heartbeats": heartbeats} | extra, indent=2)


def upload(session_id: str, raw_response: str, offset_seconds: float = 0) -> dict:
    """Build a row for the session document log."""
    return {
        "session_id": session_id,
        "raw_response": raw_response,
        "created_at": timestamp_at(offset_seconds),
    }


def make_fact(
    player,
    event_time,
    kills=0,
    deaths=0,
    *,
    country="US",
    length=600,
    session="s",
    loaded=0,
) -> dict:
    """Build a session fact row. Pass ``event_time`` as a string for logs or a datetime for operators."""
    return {
        "player_id": player,
        "session_id": session,
        "event_datetime": event_time,
        "country": country,
        "event_length_seconds": length,
        "kills": kills,
        "deaths": deaths,
        "loaded_at": timestamp_at(loaded),
    }


def purchase(txn_id, player, event_time, price=5.0, **overrides) -> dict:
    """Build a valid non-recurring purchase row, then apply any field overrides."""
    return {
        "transaction_id": txn_id,
        "player_id": player,
        "event_datetime": event_time,
        "purchase_item": "SKU-1000",
        "purchase_price": price,
        "currency": "USD",
        "is_recurring": False,
        "billing_cycle": "",
        "transaction_type": "Skin",
    } | overrides


def create_arrow_table(schema: StructType, rows: Iterable[dict | tuple]) -> pa.Table:
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_df(
    spark: SparkSession, schema: StructType, rows: Iterable[dict | tuple]
) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(schema, rows), schema)


def append_log_file(
    logs_dir: Path, log_name: str, rows: Iterable[dict | tuple]
) -> None:
    """Append a Parquet file to a log, with an increasing mtime so that streams read the files in order."""
    directory = logs_dir / f"{log_name}.parquet"
    directory.mkdir(parents=True, exist_ok=True)
    file_index = len(list(directory.iterdir()))
    temp_file = directory / ".draft"
    pq.write_table(create_arrow_table(LOG_SCHEMAS[log_name], rows), temp_file)
    os.utime(temp_file, (temp_file.stat().st_mtime + file_index,) * 2)
    temp_file.rename(directory / f"{file_index:04}.parquet")


def connect_duckdb(logs_dir: Path) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each log in ``logs_dir``."""
    connection = duckdb.connect()
    for log_name in LOG_SCHEMAS:
        path = logs_dir / f"{log_name}.parquet"
        if path.is_file() or any(path.glob("*.parquet")):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(log_name)
    return connection


def to_multiset(
    rows: DataFrame | pa.Table | duckdb.DuckDBPyRelation | Iterable[tuple],
) -> Counter:
    """Convert rows to a multiset for comparisons that ignore order but count duplicates."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*(column.to_pylist() for column in rows.columns))
    elif isinstance(rows, duckdb.DuckDBPyRelation):
        rows = rows.fetchall()
    return Counter(rows)


@contextmanager
def stopping_at(owner: type, method: str, when=lambda *args: True) -> Iterator[None]:
    """Inject a failure before the first call to ``method`` that matches ``when``, and expect the block to raise."""
    original = getattr(owner, method)

    def fail_on_match(*args, **kwargs):
        if when(*args):
            raise RuntimeError("stopped on purpose")
        return original(*args, **kwargs)

    with patch.object(owner, method, fail_on_match), pytest.raises(
        Exception, match="stopped on purpose"
    ):
        yield


@contextmanager
def failing_inside_write(name: str) -> Iterator[None]:
    """Inject a task failure while the named table's files are being written, and expect the block to raise."""
    original = StoredTable._laid_out

    def inject_failure(table: StoredTable, df: DataFrame) -> DataFrame:
        df = original(table, df)
        if table.spec.name != name:
            return df
        first_field = df.schema[0]
        error_expr = F.when(F.rand() >= 0, F.raise_error("failed on purpose")).cast(
            first_field.dataType
        )
        return df.withColumn(first_field.name, error_expr)

    with patch.object(StoredTable, "_laid_out", inject_failure), pytest.raises(
        Exception, match="failed on purpose"
    ):
        yield


@contextmanager
def recording_reads() -> Iterator[list[str]]:
    """Record the paths and glob patterns passed to Spark's Parquet reader within the block."""
    read_paths, original = [], DataFrameReader.parquet

    def record_read(reader, *paths, **options):
        read_paths.extend(paths)
        return original(reader, *paths, **options)

    with patch.object(DataFrameReader, "parquet", record_read):
        yield read_paths


def get_file_mtimes(warehouse: Warehouse) -> dict[Path, int]:
    """Return the modification time of each warehouse file, in nanoseconds."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(warehouse.root.path).rglob("*")
        if path.is_file()
    }


def count_rows_written(
    warehouse: Warehouse, snapshot: dict[Path, int], table: str
) -> list[int]:
    """Return the row count of each Parquet file added to the table since a ``get_file_mtimes`` snapshot."""
    new_files = [
        path
        for path in get_file_mtimes(warehouse).keys() - snapshot.keys()
        if table in path.parts
    ]
    return [
        pq.read_metadata(path).num_rows
        for path in new_files
        if path.suffix == ".parquet"
    ]


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
