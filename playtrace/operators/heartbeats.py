"""Transform session documents into heartbeats, team centroids and session facts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtrace.functions.documents import (
    envelope_end,
    envelope_start,
    heartbeat_array,
    raw_envelope,
)
from playtrace.functions.geometry import (
    AXES,
    CENTROID,
    GRID_MAX,
    GRID_MIN,
    POSITION,
    off_grid,
    snap_to_grid,
)
from playtrace.functions.numbers import parse_float, ratio
from playtrace.functions.times import parse_time, time_bucket
from playtrace.operators.keys import aggregate_by_key
from playtrace.operators.players import enrich_country, session_scores
from playtrace.operators.runs import aggregate_for_storage, aggregate_in_time_buckets
from playtrace.session import checkpoint

HEARTBEAT_INTERVAL_SECONDS = 30
TEAM_TICK_KEY = ("session_id", "team_id", "event_datetime")

_STORED_RUN_SECONDS = 3600


def flatten_heartbeats(documents: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Explode each document's ``raw_response`` into one typed row per heartbeat, keeping duplicates.

    IDs come from the heartbeat, not the envelope. Missing or unparseable values become null, and
    malformed documents produce no rows. ``extra_cols`` are evaluated once per document and
    copied to each of its rows.
    """
    per_document = documents.select("raw_response", *extra_cols)
    extra_col_names = per_document.columns[1:]
    exploded = per_document.select(
        F.inline(heartbeat_array(F.col("raw_response"))), *extra_col_names
    )
    return exploded.select(*_heartbeat_columns(), *extra_col_names)


def parse_documents(documents: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Parse like ``flatten_heartbeats``, also emitting one row per malformed JSON document in the same pass.

    These rows have ``is_malformed`` set and hold the raw document in ``malformed_text``.
    """
    raw_json = F.col("raw_response")
    is_malformed = F.isnull("elements")
    parsed = documents.select(
        heartbeat_array(raw_json).alias("elements"), raw_json, *extra_cols
    )
    extra_col_names = ["is_malformed", "malformed_text", *parsed.columns[2:]]
    flagged = parsed.withColumns(
        {"is_malformed": is_malformed, "malformed_text": F.when(is_malformed, raw_json)}
    )
    exploded = flagged.select(
        F.inline(F.coalesce("elements", F.array(F.lit(None)))), *extra_col_names
    )
    return exploded.select(*_heartbeat_columns(), *extra_col_names)


def _heartbeat_columns() -> list[Column]:
    return [
        F.col("sessionId").alias("session_id"),
        F.col("playerId").alias("player_id"),
        F.col("teamId").alias("team_id"),
        parse_time(F.col("timestamp")).alias("event_datetime"),
        parse_float(F.col("positionX")).alias("position_x"),
        parse_float(F.col("positionY")).alias("position_y"),
        parse_float(F.col("positionZ")).alias("position_z"),
    ]


def describe_documents(documents: DataFrame) -> DataFrame:
    """Return each stored document's row key, start time, end time and heartbeat count."""
    raw_json = F.col("raw_response")
    envelope = F.col("envelope")
    return documents.withColumn("envelope", raw_envelope(raw_json)).select(
        "session_id",
        envelope_start(envelope).alias("start_time"),
        envelope_end(envelope).alias("end_time"),
        F.coalesce(F.array_size(heartbeat_array(raw_json)), F.lit(0))
        .cast("long")
        .alias("heartbeat_count"),
    )


def team_centroids(
    heartbeats: DataFrame, stored_by: Sequence[Column] | None = None
) -> DataFrame:
    """Compute each team's mean position per timestamp, over the players who reported at that time.

    Rows are not deduplicated, and nulls are ignored per axis. Means are cast to 32-bit floats to match
    the input positions. Passing output partition columns as ``stored_by``, even an empty sequence,
    lays out the result for writing; the heartbeats are then scanned more than once.
    """
    means = [
        F.avg(axis).cast("float").alias(centroid_col)
        for axis, centroid_col in zip(POSITION, CENTROID)
    ]
    return _aggregate_per_tick(heartbeats, TEAM_TICK_KEY, stored_by, *means)


def centroid_sums(
    heartbeats: DataFrame, *extra_keys: str, stored_by: Sequence[Column] | None = None
) -> DataFrame:
    """Compute the partial aggregates of ``team_centroids``: counts and sums that are additive across batches."""
    return _aggregate_per_tick(
        heartbeats,
        [*TEAM_TICK_KEY, *extra_keys],
        stored_by,
        F.count("*").alias("heartbeat_count"),
        *(
            F.sum(position).alias(f"sum_{axis}")
            for axis, position in zip(AXES, POSITION)
        ),
        *(
            F.count(position).alias(f"count_{axis}")
            for axis, position in zip(AXES, POSITION)
        ),
    )


def _aggregate_per_tick(
    heartbeats: DataFrame,
    key_cols: Sequence[str],
    stored_by: Sequence[Column] | None,
    *aggregates: Column,
) -> DataFrame:
    """Aggregate per tick. Unless ``stored_by`` is None, co-locate a session's teams, as they share timestamps."""
    if stored_by is None:
        return aggregate_in_time_buckets(heartbeats, key_cols, *aggregates)
    tick = F.col("event_datetime")
    cluster_cols = [
        time_bucket(tick, _STORED_RUN_SECONDS),
        "session_id",
        F.when(tick.isNull(), F.col("team_id")),
    ]
    return aggregate_for_storage(
        heartbeats, key_cols, cluster_cols, stored_by, *aggregates
    )


def with_centroid_means(sums: DataFrame) -> DataFrame:
    """Add the centroid columns to the output of ``centroid_sums``."""
    return sums.withColumns(
        {
            name: ratio(f"sum_{axis}", f"count_{axis}").cast("float")
            for axis, name in zip(AXES, CENTROID)
        }
    )


def clamp_positions(
    heartbeats: DataFrame, low: float = GRID_MIN, high: float = GRID_MAX
) -> DataFrame:
    """Clamp positions to the grid bounds, round to three decimals, and flag rows that were out of bounds."""
    clamped_cols = {axis: snap_to_grid(axis, low, high) for axis in POSITION}
    return heartbeats.withColumns(clamped_cols | {"was_clipped": off_grid(low, high)})


def session_facts(
    documents: DataFrame,
    scores: DataFrame,
    players: DataFrame,
    interval_seconds: int = HEARTBEAT_INTERVAL_SECONDS,
) -> DataFrame:
    """Build one fact row per player and session found in the documents.

    All players in a session get the latest end time among its documents. A player's session length
    is one interval per distinct heartbeat timestamp. Kills and deaths are summed from ``scores``.
    """
    key_cols = ["session_id", "player_id"]
    document_end = envelope_end(raw_envelope(F.col("raw_response"))).alias("end_time")
    ticks = (
        flatten_heartbeats(documents, document_end)
        .dropna(subset=key_cols)
        .groupBy(*key_cols, "event_datetime")
        .agg(F.max("end_time").alias("end_time"))
    )
    player_sessions = checkpoint(
        ticks.groupBy(*key_cols).agg(
            (F.count("event_datetime") * interval_seconds).alias(
                "event_length_seconds"
            ),
            F.max("end_time").alias("end_time"),
        )
    )
    session_ends = aggregate_by_key(
        player_sessions, ["session_id"], event_datetime=F.max("end_time")
    )
    facts = player_sessions.join(session_ends, "session_id").join(
        session_scores(scores), key_cols, "left"
    )
    return enrich_country(facts, players).select(
        *key_cols,
        "event_datetime",
        "country",
        "event_length_seconds",
        "kills",
        "deaths",
    )
