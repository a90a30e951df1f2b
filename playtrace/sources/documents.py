"""Read and write JSON exports of session documents without loading a whole document into memory.

Exports are JSON Lines partitioned by date, because one file per session would mean millions of files
a year. A tab follows every heartbeat. JSON parsers treat it as whitespace, and since JSON strings
cannot contain unescaped tabs, the reader can split on it and spread even one document across tasks.
"""

from collections.abc import Iterator
from itertools import chain
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from playtrace import schemas
from playtrace.functions.geometry import POSITION
from playtrace.functions.times import day_of, format_time, parse_time, time_bucket
from playtrace.session import create_empty_df, materialized
from playtrace.sources.files import Location, ScratchFolder, validate_export_path
from playtrace.sources.folders import (
    flat_map_files,
    list_files,
    move_file,
    read_blocks,
    iter_text_blocks,
    write_file,
)
from playtrace.sources.splitting import split_document

FRAGMENT_ROWS = 1_000_000
TASK_ROWS = 250_000
MAX_DOCUMENT_BYTES = 64 << 20

# Parquet I/O is batched by row count rather than bytes, so keep parts about the size of a typical document.
_PART_BYTES = 16 << 10
_MIN_PARTS = 16
_PART_SCHEMA = schemas.columns(
    file_path=schemas.TEXT,
    part=schemas.LONG,
    text=BinaryType(),
    is_last=schemas.FLAG,
    is_too_large=schemas.FLAG,
)
_DOCUMENT_KEY = ["session_date", "session_id"]
_SLICE_SECONDS = 60
_SEPARATOR, _CLOSING = "\t", "]}\n"


def read_document_files(
    files_df: DataFrame, *, json_lines: bool = False, largest: int = MAX_DOCUMENT_BYTES
) -> DataFrame:
    """Read each document in the listed files as ``file_path``, verbatim ``raw_response`` and an ``arrival`` ID.

    Each file is one document; with ``json_lines``, each non-blank line is. An empty file indicates
    a failed upload and yields an empty string. A document over ``largest`` bytes is never loaded
    whole: it yields one row per ``part`` from ``split_document``, all with the same arrival ID.
    The IDs are non-deterministic, so materialize the result before reading it more than once.
    """
    block_bytes = max(min(largest // _MIN_PARTS, _PART_BYTES), 1)

    def read_parts(file: dict) -> Iterator[dict]:
        by_line = json_lines and file["size"] > 0
        for blocks in (
            iter_text_blocks(file["file_path"], block_bytes, by_line=by_line)
            if file["size"]
            else [()]
        ):
            for part in split_document(blocks, largest):
                if not by_line:
                    yield file | part._asdict()
                elif not part.text.isspace():
                    yield file | part._asdict() | {"text": part.text.rstrip(b"\r\n")}

    # A document's parts are consecutive rows in one partition, so they get the same ID.
    arrival_id = F.monotonically_increasing_id() - F.col("part")
    parts_df = flat_map_files(
        files_df.select("file_path", "size"), read_parts, _PART_SCHEMA
    )
    return parts_df.withColumns(
        {"raw_response": F.col("text").cast(schemas.TEXT), "arrival": arrival_id}
    ).drop("text")


def write_session_documents(
    heartbeats_df: DataFrame,
    output_dir: str,
    fragment_rows: int = FRAGMENT_ROWS,
    task_rows: int = TASK_ROWS,
) -> str:
    """Export one document per session and day to ``<output_dir>/session_documents``, overwriting any previous export.

    Rows with a null session ID or timestamp are dropped. A document with more than ``fragment_rows``
    heartbeats is split on minute boundaries into fragments of about that size, which are sorted and
    written in parallel, then concatenated block by block into a dedicated file. A file gets its
    final ``.json`` name only once it is complete. Regardless of input size, each task sorts about
    ``task_rows`` heartbeats, or one larger document or fragment. Returns the export path.
    """
    spark = heartbeats_df.sparkSession
    path = validate_export_path(
        spark, output_dir, "session_documents", ("session_date=", "draft=")
    )
    export_dir = Location(spark, path).created().resolved()
    valid_df = heartbeats_df.dropna(
        subset=["session_id", "event_datetime"]
    ).withColumns(
        {
            "session_date": day_of("event_datetime"),
            "slice": time_bucket(F.col("event_datetime"), _SLICE_SECONDS),
        }
    )
    # The staging directory is the only top-level partition of the write that overwrites the previous export.
    staging_dir = ScratchFolder(export_dir, "draft=files")
    with materialized(_assign_fragments(valid_df, fragment_rows)) as fragments_df:
        # A heartbeat's JSON is many times its shuffle size, so size partitions by row count.
        # Range partitioning keeps the file count low.
        num_partitions = max(
            ceil(valid_df.count() / task_rows), spark.sparkContext.defaultParallelism
        )
        partitioned_df = valid_df.join(
            fragments_df, [*_DOCUMENT_KEY, "slice"], "left"
        ).repartitionByRange(num_partitions, *_DOCUMENT_KEY, "fragment")
        serialized_df = _serialize_heartbeats(
            partitioned_df, staging_dir.name.partition("=")[2]
        )
        writer = serialized_df.write.mode("overwrite").partitionBy(
            *serialized_df.columns[1:]
        )
        writer.options(partitionOverwriteMode="static", maxRecordsPerFile=0).text(
            path, lineSep=_SEPARATOR
        )
    _publish_export(staging_dir.created(), export_dir)
    staging_dir.remove()
    return path


def read_session_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read an export as one row per document, with its ``session_date``. Each document must fit in task memory."""
    schema = schemas.columns(schemas.DOCUMENT, session_date=schemas.DATE)
    return spark.read.schema(schema).json(path, mode="FAILFAST")


def read_document_pieces(spark: SparkSession, path: str) -> DataFrame:
    """Read an export as one row per heartbeat, using the document schema. Supports documents of any size.

    Each row has its ``session_date`` and a single-element heartbeat array. Envelope fields are
    populated only on a document's first row, and ``is_last`` marks its last row.
    """
    schema = schemas.columns(value=schemas.TEXT, session_date=schemas.DATE)
    text = F.col("value")
    is_first = text.startswith('{"sessionId"')
    is_last = text.endswith(_CLOSING)
    prefix = F.when(is_first, "").otherwise('{"heartbeats":[')
    body = F.when(is_last, text).otherwise(F.regexp_replace(text, r",\z", "]}"))
    parsed = F.from_json(F.concat(prefix, body), schemas.DOCUMENT, {"mode": "FAILFAST"})
    has_files = Location(spark, path).resolved().names("session_date=*")
    raw_df = (
        spark.read.schema(schema).text(path, lineSep=_SEPARATOR)
        if has_files
        else create_empty_df(spark, schema)
    )
    return raw_df.select(
        F.inline(F.array(parsed)), "session_date", is_last.alias("is_last")
    )


def describe_export(spark: SparkSession, path: str) -> DataFrame:
    """Return each document's envelope, heartbeat count and player count. An incomplete document fails the job."""
    heartbeats_df = read_document_pieces(spark, path).withColumn(
        "heartbeat", F.col("heartbeats")[0]
    )
    documents_df = heartbeats_df.groupBy(
        F.col("heartbeat.sessionId").alias("session_id"), "session_date"
    ).agg(
        parse_time(F.min("startTime")).alias("start_time"),
        parse_time(F.min("endTime")).alias("end_time"),
        F.count("*").alias("heartbeat_count"),
        F.count_distinct("heartbeat.playerId").alias("player_count"),
        ((F.count("sessionId") == 1) & (F.count_if("is_last") == 1)).alias("is_whole"),
    )
    error_message = F.concat_ws(
        " ", F.lit("this document is not whole:"), "session_id", "session_date"
    )
    return documents_df.filter(F.assert_true("is_whole", error_message).isNull()).drop(
        "is_whole"
    )


def _assign_fragments(heartbeats_df: DataFrame, fragment_rows: int) -> DataFrame:
    """Assign each ``slice`` of a large document to a ``fragment``, and add the document's ``start`` and ``end``."""
    document_window = Window.partitionBy(*_DOCUMENT_KEY)
    row_count = F.col("size")
    slices_df = heartbeats_df.groupBy(*_DOCUMENT_KEY, "slice").agg(
        F.count("*").alias("size"),
        F.min("event_datetime").alias("start"),
        F.max("event_datetime").alias("end"),
    )
    return (
        slices_df.withColumns(
            {
                "fragment": F.floor(
                    (
                        F.sum(row_count).over(document_window.orderBy("slice"))
                        - row_count
                    )
                    / fragment_rows
                ),
                "size": F.sum(row_count).over(document_window),
                "start": F.min("start").over(document_window),
                "end": F.max("end").over(document_window),
            }
        )
        .filter(row_count > fragment_rows)
        .drop("size")
    )


def _serialize_heartbeats(heartbeats_df: DataFrame, staging_id: str) -> DataFrame:
    """Return each heartbeat's JSON text, followed by its partition columns.

    A document's first heartbeat opens the envelope and its last heartbeat closes it.
    """
    event_time = F.col("event_datetime")
    ordered_window = Window.partitionBy(*_DOCUMENT_KEY, "fragment").orderBy(
        event_time, "player_id", "team_id", *POSITION
    )
    unbounded_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    numbered_df = heartbeats_df.withColumns(
        {
            "place": F.row_number().over(ordered_window),
            "size": F.count("*").over(unbounded_window),
            "start": F.coalesce("start", F.min(event_time).over(unbounded_window)),
            "end": F.coalesce("end", F.max(event_time).over(unbounded_window)),
        }
    )
    envelope = _to_json_object(
        sessionId=F.col("session_id"),
        startTime=format_time(event_time),
        endTime=format_time(F.col("end")),
    )
    is_first = (F.col("place") == 1) & (event_time == F.col("start"))
    is_last = (F.col("place") == F.col("size")) & (event_time == F.col("end"))
    values = format_time(event_time), *map(
        F.col, ["player_id", "session_id", "team_id", *POSITION]
    )
    text = F.concat(
        F.when(
            is_first, F.regexp_replace(envelope, r"\}\z", ',"heartbeats":[')
        ).otherwise(""),
        _to_json_object(**dict(zip(schemas.DOCUMENT_HEARTBEAT.names, values))),
        F.when(is_last, _CLOSING).otherwise(","),
    )
    partition_columns = {
        # Avoid a literal: the optimizer would drop it from the sort, and the writer would then
        # re-sort by the partition columns alone.
        "draft": F.when(F.col("place") > 0, staging_id),
        "session_date": F.col("session_date"),
        "document": F.nvl2("fragment", F.sha2("session_id", 256), F.lit("small")),
        "fragment": F.zeroifnull("fragment"),
    }
    return (
        numbered_df.withColumns(partition_columns)
        .sortWithinPartitions(*partition_columns, "session_id", "place")
        .select(text, *partition_columns)
    )


def _publish_export(staging_dir: Location, export_dir: Location) -> None:
    """Move staged files of small documents into place and concatenate each large document's fragments."""

    def extract_partition_value(name: str) -> Column:
        return F.regexp_extract("file_path", f".*/{name}=([^/]*)/", 1)

    def publish(file: dict) -> Iterator[dict]:
        if len(file["fragments"]) > 1:
            write_file(
                file["file_path"],
                chain.from_iterable(map(read_blocks, file["fragments"])),
            )
        else:
            move_file(*file["fragments"], file["file_path"])
        yield file

    stem = F.nvl(
        F.nullif(extract_partition_value("document"), F.lit("small")),
        F.regexp_extract("file_name", "part-([^.]*)", 1),
    )
    target_path = F.format_string(
        "%s/session_date=%s/part-%s.json",
        F.lit(export_dir.path),
        extract_partition_value("session_date"),
        stem,
    )
    fragment = F.struct(extract_partition_value("fragment").cast("long"), "file_path")
    files_df = (
        list_files(staging_dir.spark, staging_dir.path)
        .select(target_path.alias("file_path"), fragment.alias("fragment"))
        .groupBy("file_path")
        .agg(F.sort_array(F.collect_list("fragment"))["file_path"].alias("fragments"))
    )
    flat_map_files(files_df, publish, schemas.columns(file_path=schemas.TEXT)).count()


def _to_json_object(**fields: Column) -> Column:
    return F.to_json(
        F.struct(*(value.alias(name) for name, value in fields.items())),
        {"ignoreNullFields": "false"},
    )
