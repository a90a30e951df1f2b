"""Declared schemas for all logs, documents and tables, plus schema validation."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

TEXT = StringType()
FLAG = BooleanType()
INT = IntegerType()
LONG = LongType()
FLOAT = FloatType()
DOUBLE = DoubleType()
DATE = DateType()
TIME = TimestampNTZType()


def columns(base: StructType | None = None, /, **types: DataType) -> StructType:
    """Build a schema from the given columns, extending or overriding those in ``base``."""
    merged = {field.name: field.dataType for field in base or ()} | types
    return StructType(
        [StructField(name, data_type) for name, data_type in merged.items()]
    )


# Raw game logs. Timestamps in facts, purchases and sign-ons arrive as strings.
COUNTRIES = columns(country_code=TEXT)
PLAYERS = columns(player_id=TEXT, country=TEXT)
PRODUCTS = columns(
    product_id=LONG,
    product_sku=TEXT,
    product_name=TEXT,
    tier=TEXT,
    purchase_price=DOUBLE,
    transaction_type=TEXT,
    is_recurring=FLAG,
    billing_cycle=TEXT,
    created_at=TIME,
    last_modified_at=TIME,
)
DOCUMENTS = columns(session_id=TEXT, raw_response=TEXT, created_at=TIME)
SIGNON_LOG = columns(player_id=TEXT, signon_date=TEXT)
FACT_LOG = columns(
    player_id=TEXT,
    session_id=TEXT,
    event_datetime=TEXT,
    country=TEXT,
    event_length_seconds=INT,
    kills=INT,
    deaths=INT,
    loaded_at=TIME,
)
TRANSACTION_LOG = columns(
    transaction_id=TEXT,
    player_id=TEXT,
    event_datetime=TEXT,
    purchase_item=TEXT,
    purchase_price=DOUBLE,
    currency=TEXT,
    is_recurring=FLAG,
    billing_cycle=TEXT,
    transaction_type=TEXT,
)
TRANSACTION_INBOX = columns(TRANSACTION_LOG, batch_date=DATE)
HEARTBEATS = columns(
    session_id=TEXT,
    player_id=TEXT,
    team_id=TEXT,
    event_datetime=TIME,
    position_x=FLOAT,
    position_y=FLOAT,
    position_z=FLOAT,
)
HEARTBEAT_FEED = columns(HEARTBEATS, received_at=TIME)

# The same logs after date and timestamp parsing.
SIGNONS = columns(SIGNON_LOG, signon_date=DATE)
FACTS = columns(FACT_LOG, event_datetime=TIME)
TRANSACTIONS = columns(TRANSACTION_LOG, event_datetime=TIME)

# Session documents. Values are read as strings because servers sometimes quote numbers.
DOCUMENT_ENVELOPE = columns(
    sessionId=TEXT,
    startTime=TEXT,
    endTime=TEXT,
    session_id=TEXT,
    start_time=TEXT,
    end_time=TEXT,
)
DOCUMENT_HEARTBEAT = columns(
    timestamp=TEXT,
    playerId=TEXT,
    sessionId=TEXT,
    teamId=TEXT,
    positionX=TEXT,
    positionY=TEXT,
    positionZ=TEXT,
)
DOCUMENT = columns(
    sessionId=TEXT,
    startTime=TEXT,
    endTime=TEXT,
    heartbeats=ArrayType(DOCUMENT_HEARTBEAT),
)

# File listings, and the ledger that tracks each file's ingestion status for a table.
FILE_LISTING = columns(file_path=TEXT, file_name=TEXT, size=LONG, modified=TIME)
FILE_LEDGER = columns(
    FILE_LISTING, status=TEXT, column_name=TEXT, reason=TEXT, checked_at=TIME
)

# Staging.
CENTROIDS = columns(
    session_id=TEXT,
    team_id=TEXT,
    event_datetime=TIME,
    centroid_x=FLOAT,
    centroid_y=FLOAT,
    centroid_z=FLOAT,
)
CENTROID_SUMS = columns(
    heartbeat_count=LONG,
    sum_x=DOUBLE,
    sum_y=DOUBLE,
    sum_z=DOUBLE,
    count_x=LONG,
    count_y=LONG,
    count_z=LONG,
)
SUMMED_CENTROIDS = StructType([*CENTROIDS, *CENTROID_SUMS])
PLAYER_STAYS = columns(
    session_id=TEXT,
    player_id=TEXT,
    first_tick=TIME,
    last_tick=TIME,
    heartbeat_count=LONG,
    event_length_seconds=LONG,
)
PLAYER_CHANGES = columns(
    snapshot=LONG, player_id=TEXT, change=TEXT, old_country=TEXT, new_country=TEXT
)
_TEAM_PAIR = columns(session_id=TEXT, team_1_id=TEXT, team_2_id=TEXT)
ENCOUNTERS = columns(_TEAM_PAIR, encounter_start=TIME, encounter_end=TIME)

# Marts.
PLAYER_ACTIVITY = columns(
    player_id=TEXT,
    calendar_date=DATE,
    total_play_time_seconds=LONG,
    sessions_count=LONG,
    total_kills=LONG,
    total_deaths=LONG,
    kill_death_ratio=DOUBLE,
)
PLAYER_STATS = columns(
    country=TEXT,
    player_id=TEXT,
    total_kills=LONG,
    total_deaths=LONG,
    kill_death_ratio=DOUBLE,
    first_played=TIME,
    last_played=TIME,
)
PLAYER_STREAKS = columns(
    player_id=TEXT, year_month=DATE, country=TEXT, max_consecutive_days_played=LONG
)
COUNTRY_PLAYTIME = columns(country=TEXT, year_month=DATE, total_play_time_seconds=LONG)
COUNTRY_REVENUE = columns(country=TEXT, year_week=DATE, total_revenue=DOUBLE)
ENCOUNTER_SUMMARY = columns(
    _TEAM_PAIR,
    calendar_day=DATE,
    daily_encounter_count=LONG,
    total_encounter_seconds=LONG,
)
SESSION_ENCOUNTERS = columns(
    session_id=TEXT,
    calendar_day=DATE,
    close_encounter_count=LONG,
    total_encounter_seconds=LONG,
)


# Wire-format column names that are not just the camelCase form of the internal name.
_IRREGULAR_WIRE_NAMES = {
    "event_datetime": "eventDateTime",
    "billing_cycle": "cycle",
    "signon_date": "date",
}


def wire_name(column: str) -> str:
    """Return the wire-format name that game servers use for a column."""
    first, *rest = column.split("_")
    return _IRREGULAR_WIRE_NAMES.get(
        column, first + "".join(word.capitalize() for word in rest)
    )


def to_wire_schema(schema: StructType) -> StructType:
    """Return the schema with wire-format column names."""
    return columns(**{wire_name(field.name): field.dataType for field in schema})


def match_column_naming(expected: StructType, actual: StructType) -> StructType:
    """Return ``expected`` with internal or wire-format column names, whichever best matches ``actual``."""
    return max(
        expected,
        to_wire_schema(expected),
        key=lambda schema: len(set(schema.names).intersection(actual.names)),
    )


class SchemaDriftError(ValueError):
    """Raised when a table's columns differ from its declared schema."""


def compare_schemas(
    actual: StructType, expected: StructType, *, any_zone: bool = False
) -> dict[str, str]:
    """Classify each column in either schema as ``ok``, ``missing``, ``extra`` or ``retyped``.

    Column order and nullability are ignored. With ``any_zone``, TIMESTAMP matches TIMESTAMP_NTZ.
    """

    def get_column_types(schema: StructType) -> dict[str, DataType]:
        return {
            field.name: (
                TIME
                if any_zone and field.dataType == TimestampType()
                else field.dataType
            )
            for field in schema
        }

    actual_types = get_column_types(actual)
    expected_types = get_column_types(expected)

    def get_status(name: str) -> str:
        if name not in actual_types:
            return "missing"
        if name not in expected_types:
            return "extra"
        return "ok" if actual_types[name] == expected_types[name] else "retyped"

    return {name: get_status(name) for name in expected_types | actual_types}


def validate_schema(
    table: str, actual: StructType, expected: StructType, *, any_zone: bool = False
) -> None:
    """Raise ``SchemaDriftError`` unless the column names and types match the expected schema."""
    statuses = compare_schemas(actual, expected, any_zone=any_zone)
    mismatches = [
        f"{name} is {status}" for name, status in statuses.items() if status != "ok"
    ]
    if mismatches:
        raise SchemaDriftError(
            f"{table} differs from its declared schema: {', '.join(mismatches)}"
        )
