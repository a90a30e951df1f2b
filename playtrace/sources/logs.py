"""Read game logs from a directory containing one ``<name>.parquet`` dataset per log."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from playtrace import schemas
from playtrace.functions.times import day_of, parse_date, parse_time, time_literal
from playtrace.operators.heartbeats import flatten_heartbeats
from playtrace.sources.files import Location
from playtrace.sources.folders import is_supported_filesystem, list_files
from playtrace.sources.inspection import UNREADABLE, UnreadableFileError, inspect_files

LOG_SCHEMAS = {
    "dim_countries": schemas.COUNTRIES,
    "dim_players": schemas.PLAYERS,
    "dim_products": schemas.PRODUCTS,
    "event_session": schemas.DOCUMENTS,
    "event_signons": schemas.SIGNON_LOG,
    "event_transaction": schemas.TRANSACTION_LOG,
    "fact_session": schemas.FACT_LOG,
    "festival_heartbeats": schemas.HEARTBEAT_FEED,
    "player_heartbeats": schemas.HEARTBEAT_FEED,
    "transaction_inbox": schemas.TRANSACTION_INBOX,
}

# Arrival timestamp column for each log that records one.
ARRIVAL_COLUMNS = {
    "event_session": "created_at",
    "fact_session": "loaded_at",
    "festival_heartbeats": "received_at",
    "player_heartbeats": "received_at",
}
LIVE_FEEDS = ("player_heartbeats", "festival_heartbeats")

# File streams ignore files older than this, relative to the latest file. Spark's default is one week.
_MAX_FILE_AGE = "36500d"


def with_parsed_times(df: DataFrame) -> DataFrame:
    """Parse a log's time and date strings into UTC timestamps and dates. Invalid values become null."""
    parsers = {"event_datetime": parse_time, "signon_date": parse_date}
    string_columns = {name for name, data_type in df.dtypes if data_type == "string"}
    return df.withColumns(
        {
            name: parse(F.col(name))
            for name, parse in parsers.items()
            if name in string_columns
        }
    )


def build_combined_schema(name: str) -> StructType:
    """Build a read schema with both the declared and the wire (game server) column names of a log."""
    declared = LOG_SCHEMAS[name]
    return schemas.columns(
        declared,
        **{field.name: field.dataType for field in schemas.to_wire_schema(declared)},
    )


def normalize_column_names(name: str) -> list[Column]:
    """Return expressions that coalesce the ``build_combined_schema`` columns into the declared columns."""
    return [
        F.coalesce(column, schemas.wire_name(column)).alias(column)
        for column in LOG_SCHEMAS[name].names
    ]


def require_complete_files(inspection_df: DataFrame) -> set[bool]:
    """Raise if an inspected file is unreadable or missing a column. Return the distinct ``on_wire`` values."""
    # Partition columns encoded in the file path do not count as missing.
    missing_columns = F.filter(
        "lacks",
        lambda column: ~F.contains("file_path", F.format_string("/%s=", column)),
    )
    summary_df = inspection_df.agg(
        F.min(
            F.when(
                F.col("status") == UNREADABLE, F.concat_ws(": ", "file_path", "reason")
            )
        ),
        F.min(
            F.when(
                F.size(missing_columns) > 0,
                F.concat_ws(
                    " lacks ", "file_path", F.array_join(missing_columns, ", ")
                ),
            )
        ),
        F.collect_set("on_wire"),
    )
    read_error, schema_error, wire_flags = summary_df.first()
    if read_error:
        raise UnreadableFileError(read_error)
    if schema_error:
        raise schemas.SchemaDriftError(schema_error)
    return set(wire_flags)


def _check_each_file(log: Location, declared: StructType) -> set[bool]:
    return require_complete_files(
        inspect_files(list_files(log.spark, log.path), declared)
    )


def _check_merged_schema(log: Location, declared: StructType) -> set[bool]:
    """Validate the merged schema: sufficient for one file, and the only option on storage only Spark can read."""
    merged_schema = log.spark.read.parquet(log.path, mergeSchema=True).schema
    if missing_columns := [
        column
        for column in schemas.match_column_naming(declared, merged_schema).names
        if column not in merged_schema.names
    ]:
        raise schemas.SchemaDriftError(f"{log.path} lacks {', '.join(missing_columns)}")
    schema_variants = {False: declared, True: schemas.to_wire_schema(declared)}
    return {
        on_wire
        for on_wire, schema in schema_variants.items()
        if set(schema.names) <= set(merged_schema.names)
    }


class Logs:
    """Reader for a directory of logs, each stored as a Parquet file or a directory of Parquet files.

    Set ``arrived_before`` to replay a past run: batch reads then return the logs as of that
    timestamp.
    """

    def __init__(
        self, spark: SparkSession, folder: str, arrived_before: datetime | None = None
    ):
        self.spark = spark
        self.folder = folder
        self.arrived_before = arrived_before

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def as_found(self, name: str) -> DataFrame:
        """Read a log with the schema inferred from its files."""
        return self.spark.read.parquet(self.path(name), recursiveFileLookup=True)

    def as_delivered(self, name: str) -> DataFrame:
        """Read a log with its declared schema, leaving time strings unparsed.

        Each file may use either declared or wire column names. Raises if a file is missing a
        column or is unreadable.
        """
        declared = LOG_SCHEMAS[name]
        wire_flags = self._checked_spellings(name)
        if len(wire_flags) > 1:
            df = (
                self.spark.read.schema(build_combined_schema(name))
                .parquet(self.path(name))
                .select(*normalize_column_names(name))
            )
        else:
            # Avoid coalesce here, since predicate pushdown only works on plain columns.
            read_schema = (
                schemas.to_wire_schema(declared) if any(wire_flags) else declared
            )
            df = (
                self.spark.read.schema(read_schema)
                .parquet(self.path(name))
                .toDF(*declared.names)
            )
        if self.arrived_before is None or name not in ARRIVAL_COLUMNS:
            return df
        return df.filter(
            F.col(ARRIVAL_COLUMNS[name]) < time_literal(self.arrived_before)
        )

    def read(self, name: str) -> DataFrame:
        """Read a log with parsed time columns, as the operators expect."""
        return with_parsed_times(self.as_delivered(name))

    def arrived_since(self, name: str, start_time: datetime) -> DataFrame:
        """Return the log rows that arrived at or after ``start_time``."""
        return self.read(name).filter(
            F.col(ARRIVAL_COLUMNS[name]) >= time_literal(start_time)
        )

    def read_around(self, name: str, df: DataFrame) -> DataFrame:
        """Return the log rows for the event dates in ``df``, plus those with a null event time."""
        day = day_of("event_datetime")
        days = df.agg(F.collect_set(day)).first()[0]
        return self.read(name).filter(
            F.coalesce(day.isin(days), F.lit(True)) if days else day.isNull()
        )

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Stream a log with parsed time columns, oldest file first."""
        return self._stream([name], files_per_batch)

    def live_stream(self, files_per_batch: int | None = None) -> DataFrame:
        """Read both live position feeds as a single stream, oldest file first."""
        return self._stream(LIVE_FEEDS, files_per_batch)

    def purchase_stream(self, files_per_batch: int | None = None) -> DataFrame:
        """Stream the union of the stored purchases (with a null ``batch_date``) and the inbox."""
        stored_df = self.stream("event_transaction", files_per_batch)
        inbox_df = self.stream("transaction_inbox", files_per_batch)
        return stored_df.unionByName(inbox_df, allowMissingColumns=True)

    def _stream(self, names: Sequence[str], files_per_batch: int | None) -> DataFrame:
        for name in names:
            if Location(self.spark, self.path(name)).exists():
                self._checked_spellings(name)
        reader = self.spark.readStream.schema(build_combined_schema(names[0])).option(
            "maxFileAge", _MAX_FILE_AGE
        )
        if files_per_batch is not None:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # A file stream only accepts a single file if the path is a glob pattern.
        df = reader.parquet(f"{self.folder}/{{{','.join(names)}}}.parquet")
        return with_parsed_times(df.select(*normalize_column_names(names[0])))

    def _checked_spellings(self, name: str) -> set[bool]:
        """Validate the log's files and return whether they use wire column names: True, False or both."""
        log = Location(self.spark, self.path(name))
        validate = (
            _check_each_file
            if log.is_folder() and is_supported_filesystem(log)
            else _check_merged_schema
        )
        return validate(log, LOG_SCHEMAS[name])

    def documents(self) -> DataFrame:
        return self.read("event_session")

    def heartbeats(self) -> DataFrame:
        return self.read("player_heartbeats")

    def all_heartbeats(self) -> DataFrame:
        """Union streamed and uploaded heartbeats, since each server uses only one delivery method."""
        return (
            self.heartbeats()
            .drop("received_at")
            .unionByName(flatten_heartbeats(self.documents()))
        )

    def every_position(self) -> DataFrame:
        """Union ``all_heartbeats`` with the festival server heartbeats."""
        return self.all_heartbeats().unionByName(
            self.read("festival_heartbeats").drop("received_at")
        )

    def facts(self) -> DataFrame:
        return self.read("fact_session")

    def signons(self) -> DataFrame:
        return self.read("event_signons")

    def transactions(self) -> DataFrame:
        return self.read("event_transaction")

    def inbox(self) -> DataFrame:
        return self.read("transaction_inbox")

    def players(self) -> DataFrame:
        return self.read("dim_players")

    def products(self) -> DataFrame:
        return self.read("dim_products")

    def countries(self) -> DataFrame:
        return self.read("dim_countries")
