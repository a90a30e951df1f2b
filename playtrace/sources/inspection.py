"""Validate each Parquet file of a log against the declared schema, on the executors.

Spark applies one schema to a whole directory and fills a file's missing or misnamed columns with
nulls. Only the file's own footer can distinguish those from real nulls.
"""

import json
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, NullType, StructField, StructType

from playtrace import schemas
from playtrace.schemas import (
    DATE,
    DOUBLE,
    FLAG,
    FLOAT,
    INT,
    LONG,
    TEXT,
    TIME,
    SchemaDriftError,
)
from playtrace.sources.folders import flat_map_files, open_file

ACCEPTED, UNREADABLE = "accepted", "unreadable"
FILE_DELETED_REASON = "it was taken away after it was listed"

# Maps Parquet (physical, logical) type pairs to the types that Spark reads them as.
_PARQUET_TO_SPARK_TYPES = {
    ("BOOLEAN", "NONE"): FLAG,
    ("INT32", "NONE"): INT,
    ("INT32", "INT"): INT,
    ("INT32", "DATE"): DATE,
    ("INT64", "NONE"): LONG,
    ("INT64", "INT"): LONG,
    ("INT64", "TIMESTAMP"): TIME,
    ("INT96", "NONE"): TIME,
    ("FLOAT", "NONE"): FLOAT,
    ("DOUBLE", "NONE"): DOUBLE,
    ("BYTE_ARRAY", "STRING"): TEXT,
}
_INSPECTION_FIELDS = {
    "status": TEXT,
    "column_name": TEXT,
    "reason": TEXT,
    "on_wire": FLAG,
    "lacks": ArrayType(TEXT),
}
_MAX_REPORTED_ERRORS = 5


class UnreadableFileError(ValueError):
    """Raised when a source file is empty, truncated or not valid Parquet."""


def inspect_files(
    files_df: DataFrame, expected_schema: StructType, *, decode: bool = False
) -> DataFrame:
    """Validate the file at each row's ``file_path`` and add the results as columns.

    ``status`` is ``accepted``, ``unreadable``, or the status of the first mismatched column:
    ``missing``, ``retyped`` or ``extra``. ``column_name`` is that column, ``reason`` describes every
    mismatch, and ``lacks`` lists the missing columns. Files may use internal or wire-format column
    names; ``on_wire`` flags the latter. Only footers are read, unless ``decode`` is set to decode
    every page as well.
    """

    def inspect(file: dict) -> Iterator[dict]:
        yield file | _inspect_file(file["file_path"], expected_schema, decode)

    return flat_map_files(
        files_df, inspect, schemas.columns(files_df.schema, **_INSPECTION_FIELDS)
    )


def require_valid_files(inspected_df: DataFrame) -> None:
    """Raise ``SchemaDriftError`` or ``UnreadableFileError``, naming the invalid files, unless all are accepted."""
    invalid_files = (
        inspected_df.filter(F.col("status") != ACCEPTED)
        .orderBy("file_path")
        .take(_MAX_REPORTED_ERRORS)
    )
    if invalid_files:
        error_class = (
            UnreadableFileError
            if invalid_files[0].status == UNREADABLE
            else SchemaDriftError
        )
        raise error_class(
            "; ".join(f"{file.file_path}: {file.reason}" for file in invalid_files)
        )


def inspect_columns(files_df: DataFrame, expected_schema: StructType) -> DataFrame:
    """Return the ``status`` of each expected or actual ``column_name`` per ``file_path``, matching names exactly.

    An unreadable file is treated as having no columns.
    """

    def inspect(file: dict) -> Iterator[dict]:
        try:
            actual_schema = _read_parquet_schema(file["file_path"], decode=False)
        except UnreadableFileError:
            actual_schema = StructType()
        yield from (
            file | {"column_name": name, "status": status}
            for name, status in _get_column_statuses(
                actual_schema, expected_schema
            ).items()
        )

    return flat_map_files(
        files_df,
        inspect,
        schemas.columns(file_path=TEXT, column_name=TEXT, status=TEXT),
    )


def _read_parquet_schema(path: str, decode: bool) -> StructType:
    if ":" in path.rpartition("/")[2]:
        raise UnreadableFileError(
            "it has a colon in its name, which Hadoop cannot open; rename it"
        )
    with open_file(path) as source:
        try:
            parquet_file = pq.ParquetFile(source, buffer_size=1 << 20)
            for _ in (
                parquet_file.iter_batches(1024, use_threads=False) if decode else ()
            ):
                pass
        except (pa.ArrowInvalid, OSError) as error:
            raise UnreadableFileError(str(error).strip()) from error
        return StructType(
            [
                StructField(column.path.partition(".")[0], _to_spark_type(column))
                for column in parquet_file.schema
            ]
        )


def _get_column_statuses(
    actual_schema: StructType, expected_schema: StructType
) -> dict[str, str]:
    duplicates = {
        name: "extra"
        for name in actual_schema.names
        if actual_schema.names.count(name) > 1
    }
    return schemas.compare_schemas(actual_schema, expected_schema) | duplicates


def _inspect_file(path: str, expected_schema: StructType, decode: bool) -> dict:
    try:
        actual_schema = _read_parquet_schema(path, decode)
    except UnreadableFileError as error:
        return {"status": UNREADABLE, "reason": str(error)}
    except FileNotFoundError:
        return {"status": UNREADABLE, "reason": FILE_DELETED_REASON}
    matched_schema = schemas.match_column_naming(expected_schema, actual_schema)
    mismatches = {
        name: status
        for name, status in _get_column_statuses(actual_schema, matched_schema).items()
        if status != "ok"
    }
    column_name, status = next(iter(mismatches.items()), (None, ACCEPTED))
    return {
        "status": status,
        "column_name": column_name,
        "reason": ", ".join(
            f"{name} is {mismatch}" for name, mismatch in mismatches.items()
        )
        or None,
        "on_wire": matched_schema != expected_schema,
        "lacks": [
            name for name, mismatch in mismatches.items() if mismatch == "missing"
        ],
    }


def _to_spark_type(column: pq.ColumnSchema) -> DataType:
    """Map a Parquet column to its Spark type.

    Returns ``NullType`` for types that no log declares: lists, structs, narrow or unsigned
    integers, and nanosecond timestamps.
    """
    type_info = json.loads(column.logical_type.to_json())
    is_flat = column.path == column.name and not column.max_repetition_level
    has_supported_sign_and_width = (
        type_info.get("isSigned", True) and type_info.get("bitWidth", 32) >= 32
    )
    if (
        is_flat
        and has_supported_sign_and_width
        and type_info.get("timeUnit") != "nanoseconds"
    ):
        return _PARQUET_TO_SPARK_TYPES.get(
            (column.physical_type, column.logical_type.type), NullType()
        )
    return NullType()
