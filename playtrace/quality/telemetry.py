"""Plausibility checks for heartbeat telemetry. Each returns its violations, so an empty result passes."""

from collections.abc import Mapping
from datetime import datetime
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playtrace import schemas
from playtrace.functions.geometry import POSITION, alias_axes, off_grid
from playtrace.functions.times import seconds_between, time_literal, time_bucket
from playtrace.operators.keys import aggregate_by_key
from playtrace.operators.pairing import pairs_near
from playtrace.quality.suites import LAUNCH_TIME
from playtrace.session import checkpoint, materialize, union_all

MIN_SPAWN_DISTANCE = 1.0
# Match rules: the maximum absolute value allowed for each session metric.
MATCH_LIMITS = {
    "score_balance": 0,
    "team_count": 5,
    "team_size": 2,
    "team_imbalance": 0,
    "team_switchers": 0,
    "duration": 1800,
}

_PLAYER_SESSION_KEY = ["session_id", "player_id"]
_SLICE_SECONDS = 3600


def check_heartbeat_rows(
    heartbeats: DataFrame, min_time: datetime = LAUNCH_TIME
) -> DataFrame:
    """Return heartbeats with a null value, a timestamp before ``min_time`` or an out-of-bounds position."""
    columns = schemas.HEARTBEATS.names
    flags = {
        "has_null": reduce(or_, map(F.isnull, columns)),
        "too_early": F.coalesce(
            F.col("event_datetime") < time_literal(min_time), F.lit(False)
        ),
        "off_grid": off_grid(),
    }
    return (
        heartbeats.select(*columns)
        .withColumns(flags)
        .filter(reduce(or_, map(F.col, flags)))
    )


def check_repeated_heartbeats(heartbeats: DataFrame) -> DataFrame:
    """Return duplicate (session, player, timestamp) keys. A ``version_count`` of 1 means exact duplicates.

    Duplicates are rare, so the first pass shuffles only a hash of each key. Rows that share a hash
    are then compared on their actual values.
    """
    key_columns = [*_PLAYER_SESSION_KEY, "event_datetime"]
    hashed = heartbeats.withColumn("key_hash", F.xxhash64(*key_columns))
    duplicate_hashes = materialize(
        hashed.groupBy("key_hash").count().filter(F.col("count") > 1)
    )
    return (
        hashed.join(duplicate_hashes, "key_hash", "left_semi")
        .groupBy(*key_columns, "team_id", *POSITION)
        .count()
        .groupBy(*key_columns)
        .agg(F.sum("count").alias("row_count"), F.count("*").alias("version_count"))
        .filter(F.col("row_count") > 1)
    )


def check_spawn_separation(
    heartbeats: DataFrame, min_distance: float = MIN_SPAWN_DISTANCE
) -> DataFrame:
    """Return player pairs less than ``min_distance`` apart on their session's first tick."""
    first_ticks = heartbeats.groupBy("session_id").agg(
        F.min("event_datetime").alias("event_datetime")
    )
    spawns = checkpoint(
        heartbeats.filter(F.col("player_id").isNotNull())
        .join(materialize(first_ticks), ["event_datetime", "session_id"], "left_semi")
        .select(*_PLAYER_SESSION_KEY, *alias_axes(POSITION, "double"))
        .distinct()
    )
    return (
        pairs_near(spawns, ["session_id"], "player_id", min_distance)
        .filter(F.col("distance") < min_distance)
        .groupBy(
            "session_id",
            F.col("a.player_id").alias("player_1_id"),
            F.col("b.player_id").alias("player_2_id"),
        )
        .agg(F.min("distance").alias("distance"))
    )


def check_match_rules(
    heartbeats: DataFrame, facts: DataFrame, limits: Mapping[str, int] = MATCH_LIMITS
) -> DataFrame:
    """Return one row per session and violated match ``rule``, with the ``observed`` value.

    Total kills must equal total deaths. The other metrics come from heartbeats: team count, largest
    team size, size difference between the largest and smallest non-empty teams, number of players
    seen on multiple teams, and duration in seconds. Null IDs do not count as a session, team or
    player, and a rule with no data to evaluate passes.
    """
    player_intervals = checkpoint(
        heartbeats.groupBy(*_PLAYER_SESSION_KEY, "team_id").agg(
            F.min("event_datetime").alias("first"),
            F.max("event_datetime").alias("last"),
        )
    )
    memberships = player_intervals.filter(F.isnotnull("team_id"))
    team_sizes = memberships.groupBy("session_id", "team_id").agg(
        F.nullifzero(F.count("player_id")).alias("size")
    )
    teams_per_player = (
        memberships.filter(F.isnotnull("player_id"))
        .groupBy(*_PLAYER_SESSION_KEY)
        .count()
    )
    score_balance = F.zeroifnull(F.sum("kills")) - F.zeroifnull(F.sum("deaths"))
    max_size, min_size = F.max("size"), F.min("size")
    metric_specs = [
        (facts, {"score_balance": score_balance}),
        (
            team_sizes,
            {
                "team_count": F.count("*"),
                "team_size": max_size,
                "team_imbalance": max_size - min_size,
            },
        ),
        (teams_per_player, {"team_switchers": F.count_if(F.col("count") > 1)}),
        (
            player_intervals,
            {"duration": seconds_between(F.min("first"), F.max("last"))},
        ),
    ]
    session_metrics = (
        aggregate_by_key(df, ["session_id"], **aggregations)
        for df, aggregations in metric_specs
    )
    observed = union_all(
        df.unpivot("session_id", None, "rule", "observed") for df in session_metrics
    )
    violated = reduce(
        or_,
        (
            (F.col("rule") == rule) & (F.abs("observed") > limit)
            for rule, limit in limits.items()
        ),
    )
    return observed.filter(F.isnotnull("session_id") & violated)


def check_movement(heartbeats: DataFrame) -> DataFrame:
    """Return players who never move in a session or whose path duplicates another player's in that session.

    A path is a player's distinct (timestamp, position) points in time order, compared by position
    only. Paths are never collected. Identical paths have identical bounding boxes, so a single
    aggregation prunes nearly all players; only the remaining candidates are sorted and fingerprinted.
    """
    points = heartbeats.select(
        *_PLAYER_SESSION_KEY, "event_datetime", *POSITION
    ).dropna()
    bboxes = checkpoint(
        points.groupBy(*_PLAYER_SESSION_KEY).agg(
            F.array(*map(F.min, POSITION)).alias("low"),
            F.array(*map(F.max, POSITION)).alias("high"),
        )
    )
    never_moves = F.col("low") == F.col("high")
    is_flagged = F.col("never_moves") | (F.col("twin_count") > 0)
    bboxes = _with_duplicate_count(bboxes, ["session_id", "low", "high"]).withColumn(
        "never_moves", never_moves
    )
    candidates = materialize(
        bboxes.filter(is_flagged).select(*_PLAYER_SESSION_KEY, "never_moves")
    )

    # Rebalance so that downstream steps do not inherit the join's partitioning of one task per path.
    candidate_points = checkpoint(
        points.join(candidates, _PLAYER_SESSION_KEY, "left_semi")
        .hint("rebalance")
        .distinct()
    )
    return (
        _with_duplicate_count(
            _path_fingerprints(candidate_points),
            ["session_id", "point_count", "fingerprint"],
        )
        .join(candidates, _PLAYER_SESSION_KEY)
        .filter(is_flagged)
        .select(*_PLAYER_SESSION_KEY, "point_count", "never_moves", "twin_count")
    )


def _with_duplicate_count(df: DataFrame, key_columns: list[str]) -> DataFrame:
    """Add the count of other rows with the same key. Avoids a window, which would send them all to one task."""
    key_counts = aggregate_by_key(df, key_columns, twin_count=F.count("*") - 1)
    return df.join(
        key_counts.filter(F.col("twin_count") > 0), key_columns, "left"
    ).fillna({"twin_count": 0})


def _path_fingerprints(points: DataFrame) -> DataFrame:
    """Return each path's point count and a 192-bit hash of its positions and their sequence numbers.

    Points are numbered within time buckets and offset by the row count of the preceding buckets,
    so even a very long session's path is not sorted in a single task.
    """
    bucket_key = [*_PLAYER_SESSION_KEY, "slice"]
    bucketed = points.withColumn(
        "slice", time_bucket(F.col("event_datetime"), _SLICE_SECONDS)
    )
    running_count = F.sum("count").over(
        Window.partitionBy(*_PLAYER_SESSION_KEY).orderBy("slice")
    )
    offsets = (
        bucketed.groupBy(*bucket_key)
        .count()
        .select(*bucket_key, (running_count - F.col("count")).alias("offset"))
    )
    bucket_window = Window.partitionBy(*bucket_key).orderBy("event_datetime", *POSITION)
    numbered = bucketed.withColumn("number", F.row_number().over(bucket_window)).join(
        offsets, bucket_key
    )
    sequence_number = F.col("offset") + F.col("number")
    hash_parts = [
        F.bit_xor(F.xxhash64(F.lit(seed), sequence_number, *POSITION))
        for seed in range(3)
    ]
    return numbered.groupBy(*_PLAYER_SESSION_KEY).agg(
        F.count("*").alias("point_count"), F.array(*hash_parts).alias("fingerprint")
    )
