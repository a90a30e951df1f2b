"""Column expressions for parsing the JSON session documents uploaded by game servers."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructType

from playtrace.functions.times import parse_time
from playtrace.schemas import DOCUMENT_ENVELOPE, DOCUMENT_HEARTBEAT, columns

_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unparsed",
}


def parse_json_object(text: Column, schema: StructType) -> Column:
    """Parse text into a struct, returning null unless it is exactly one JSON object matching the schema.

    ``from_json`` alone returns partial results for truncated input and ignores trailing content. To
    detect both, the text is parsed in a three-element array, between two sentinels containing its
    hash. Text that is truncated or has trailing content would have to contain its own hash to pass.
    """
    wrapper_schema = columns(
        parts=ArrayType(columns(schema, _seal=StringType())), unparsed=StringType()
    )
    checksum = F.xxhash64(text).cast("string")
    sentinel = F.concat(F.lit('{"_seal":"'), checksum, F.lit('"}'))
    wrapped = F.concat(
        F.lit('{"parts":['),
        sentinel,
        F.lit(","),
        text,
        F.lit(","),
        sentinel,
        F.lit("]}"),
    )

    def is_valid(parsed: Column) -> Column:
        first, last = (F.get(parsed["parts"], index)["_seal"] for index in (0, 2))
        return (
            parsed["unparsed"].isNull()
            & (F.size(parsed["parts"]) == 3)
            & (first == checksum)
            & (last == first)
        )

    # Validate inside an array so the optimizer does not repeat the parse for each reference.
    validated = F.filter(
        F.array(F.from_json(wrapped, wrapper_schema, _STRICT_JSON)), is_valid
    )
    return F.get(validated, 0)["parts"][1]


def raw_envelope(text: Column) -> Column:
    """Extract the top-level id and time fields as strings, or null if the document is malformed."""
    return parse_json_object(text, DOCUMENT_ENVELOPE)


def envelope_id(envelope: Column) -> Column:
    """Return the session id from the envelope's current or legacy field."""
    return F.coalesce(envelope["sessionId"], envelope["session_id"])


def envelope_start(envelope: Column) -> Column:
    """Parse the start time from the envelope's current or legacy field."""
    return parse_time(F.coalesce(envelope["startTime"], envelope["start_time"]))


def envelope_end(envelope: Column) -> Column:
    """Parse the end time from the envelope's current or legacy field."""
    return parse_time(F.coalesce(envelope["endTime"], envelope["end_time"]))


def heartbeat_array(text: Column) -> Column:
    """Extract heartbeats with string-typed fields; empty if there are none, null if the document is malformed.

    A valid document is parsed once. A single non-object element fails the whole array, and
    only those documents fall back to slower per-element parsing.
    """
    parsed_array = parse_json_object(
        text, columns(heartbeats=ArrayType(DOCUMENT_HEARTBEAT))
    )["heartbeats"]
    elements = parse_json_object(text, columns(heartbeats=ArrayType(StringType())))[
        "heartbeats"
    ]
    parsed_elements = F.transform(
        elements, lambda element: F.from_json(element, DOCUMENT_HEARTBEAT)
    )
    empty_if_valid = F.when(
        raw_envelope(text).isNotNull(), F.array().cast(ArrayType(DOCUMENT_HEARTBEAT))
    )
    return F.coalesce(parsed_array, parsed_elements, empty_if_valid)
