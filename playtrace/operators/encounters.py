"""Close encounters between teams.

Two teams in a session share a *tick* when both have a centroid at the same timestamp. The tick is
*close* if the centroids are within the threshold, otherwise *far*. There are two ways to group a
pair's ticks into windows. Both produce the same schema, and the marts accept either:

* ``encounter_windows`` is the definition used by the published marts. It also counts far ticks.
* ``strict_encounter_windows`` counts only the periods in which the teams were close.

The data can be skewed: one session, such as a persistent arena, may hold a large share of all
heartbeats. No step here requires a whole session, or even all ticks of one pair, in a single task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from playtrace.functions.geometry import CENTROID, alias_axes, distance
from playtrace.functions.times import day_of, seconds, seconds_between, time_bucket
from playtrace.operators.heartbeats import TEAM_TICK_KEY, team_centroids
from playtrace.operators.keys import aggregate_by_key
from playtrace.operators.pairing import TILE_KEY, pairs_near, pairs_within
from playtrace.operators.players import session_scores
from playtrace.operators.runs import aggregate_in_time_buckets
from playtrace.session import materialize

CLOSE_DISTANCE = 50.0
COOLDOWN_SECONDS = 180

TEAM_PAIR_KEY = ("session_id", "team_1_id", "team_2_id")
# The timestamp comes first because it is the cheaper sort key.
TICK_KEY = ("event_datetime", "session_id")

_TIME_BUCKET_SECONDS = 3600
_TIME_BUCKETS_PER_RUN = 16
# Groups a pair's ticks in one time bucket, which are already co-located after pairing.
_TILE_PAIR_KEY = (*TILE_KEY, "tile_slice", *TEAM_PAIR_KEY)


def _team_points(centroids: DataFrame) -> DataFrame:
    return centroids.dropna(subset=TEAM_TICK_KEY).select(
        *TICK_KEY, "team_id", *alias_axes(CENTROID)
    )


def _as_team_pairs(pairs: DataFrame, *extra_cols: str) -> DataFrame:
    return pairs.select(
        "session_id",
        F.col("a.team_id").alias("team_1_id"),
        F.col("b.team_id").alias("team_2_id"),
        "event_datetime",
        "distance",
        *extra_cols,
    )


def _is_close(threshold: float) -> Column:
    return F.coalesce(F.col("distance") <= threshold, F.lit(False))


def team_pair_distances(centroids: DataFrame, *, with_tiles: bool = False) -> DataFrame:
    """Compute the distance for each team pair at each shared tick, or null if any coordinate is null.

    ``with_tiles`` adds the columns needed to group a pair's ticks by time bucket without a shuffle.
    """
    bucket = time_bucket(F.col("event_datetime"), _TIME_BUCKET_SECONDS)
    pairs = pairs_within(
        _team_points(centroids), TICK_KEY, "team_id", run=[bucket, "session_id"]
    )
    distances = pairs.withColumns(
        {"distance": distance(F.col("a"), F.col("b")), "tile_slice": bucket}
    )
    return (
        _as_team_pairs(distances, *TILE_KEY, "tile_slice")
        if with_tiles
        else _as_team_pairs(distances)
    )


def close_team_pairs(
    centroids: DataFrame, threshold: float = CLOSE_DISTANCE
) -> DataFrame:
    """Return the close rows of ``team_pair_distances``, without pairing distant teams in large ticks."""
    return _as_team_pairs(
        pairs_near(_team_points(centroids), TICK_KEY, "team_id", threshold)
    )


def proximity_flags(
    distances: DataFrame, threshold: float = CLOSE_DISTANCE
) -> DataFrame:
    """Flag close ticks and add the flag and timestamp of the pair's previous tick.

    Ticks are sorted within time buckets. The first tick of a bucket looks up its predecessor in a
    summary that has one row per pair and bucket.
    """
    partition_cols = ["slice", *TEAM_PAIR_KEY]
    ticks = distances.withColumn(
        "slice", time_bucket(F.col("event_datetime"), _TIME_BUCKET_SECONDS)
    )
    ticks = ticks.repartition(*partition_cols)

    pair_window = Window.partitionBy(*TEAM_PAIR_KEY).orderBy("slice")
    bucket_boundaries = (
        ticks.groupBy(*partition_cols)
        .agg(
            F.max("event_datetime").alias("last_tick"),
            F.max_by(_is_close(threshold), "event_datetime").alias("last_is_close"),
        )
        .select(
            *partition_cols,
            F.lag("last_tick").over(pair_window).alias("tick_before"),
            F.lag("last_is_close").over(pair_window).alias("is_close_before"),
        )
    )

    bucket_window = Window.partitionBy(*partition_cols).orderBy("event_datetime")
    flagged = ticks.withColumn("is_close", _is_close(threshold)).withColumns(
        {
            "prev_is_close": F.lag("is_close").over(bucket_window),
            "prev_event_datetime": F.lag("event_datetime").over(bucket_window),
        }
    )
    return flagged.join(bucket_boundaries.dropna(), partition_cols, "left").select(
        *distances.columns,
        "is_close",
        F.coalesce("prev_is_close", "is_close_before").alias("prev_is_close"),
        F.coalesce("prev_event_datetime", "tick_before").alias("prev_event_datetime"),
    )


def encounter_windows(
    centroids: DataFrame,
    threshold: float = CLOSE_DISTANCE,
    cooldown_seconds: int = COOLDOWN_SECONDS,
) -> DataFrame:
    """Group each pair's ticks into the encounter windows used by the marts.

    A window starts at a pair's first tick, and at any tick that follows a far tick and is either
    close or more than the cooldown later. It ends one cooldown after its last tick, close or not.
    Teams that are never close therefore still have a window, and a pair's windows can overlap.
    """
    distances = team_pair_distances(centroids, with_tiles=True)
    return _build_mart_windows(distances, threshold, cooldown_seconds).drop("any_close")


def _build_mart_windows(
    distances: DataFrame, threshold: float, cooldown_seconds: int
) -> DataFrame:
    """Merge ticks into intervals within each time bucket, where they are co-located, then across buckets."""
    if cooldown_seconds < 0:
        raise ValueError("the cooldown must not be negative")
    tick = F.col("event_datetime")
    is_close = _is_close(threshold)
    single_ticks = distances.select(
        *_TILE_PAIR_KEY,
        tick.alias("first_tick"),
        tick.alias("last_tick"),
        is_close.alias("any_close"),
        is_close.alias("all_close"),
    )
    intervals = _merge_tick_intervals(single_ticks, _TILE_PAIR_KEY, cooldown_seconds)

    # Only a bucket's first and last intervals can merge across buckets. Interior intervals get a
    # per-bucket partition key, so a pair's cross-bucket sort has at most two rows per bucket.
    interval_count = F.max("number").over(Window.partitionBy(*_TILE_PAIR_KEY))
    interior_bucket = F.when(
        F.col("number").between(2, interval_count - 1), F.col("tile_slice")
    )
    windows = _merge_tick_intervals(
        intervals.withColumn("own_scope", interior_bucket),
        [*TEAM_PAIR_KEY, "own_scope"],
        cooldown_seconds,
    )
    return _to_encounter_windows(windows, cooldown_seconds, "any_close").filter(
        F.col("encounter_end") > F.col("encounter_start")
    )


def _merge_tick_intervals(
    intervals: DataFrame, partition_cols: Sequence[str], cooldown_seconds: int
) -> DataFrame:
    """Merge each tick interval into the previous one unless it starts a new encounter window.

    Within a window, a close tick never follows a far tick. An interval therefore starts with a
    close tick if ``any_close`` is true, and ends with one if ``all_close`` is true.
    """
    window_spec = Window.partitionBy(*partition_cols).orderBy("first_tick")
    after_far_tick = ~F.lag("all_close").over(window_spec)
    after_gap = F.col("first_tick") > F.lag("last_tick").over(window_spec) + seconds(
        cooldown_seconds
    )
    is_start = F.coalesce(
        after_far_tick & (F.col("any_close") | after_gap), F.lit(True)
    )
    return (
        _assign_run_ids(intervals, window_spec, is_start)
        .groupBy(*partition_cols, "number")
        .agg(
            F.min("first_tick").alias("first_tick"),
            F.max("last_tick").alias("last_tick"),
            F.bool_or("any_close").alias("any_close"),
            F.bool_and("all_close").alias("all_close"),
        )
    )


def _assign_run_ids(
    df: DataFrame, window_spec: WindowSpec, is_start: Column
) -> DataFrame:
    running_window = window_spec.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return df.withColumn("starts", is_start).withColumn(
        "number", F.count_if("starts").over(running_window)
    )


def _to_encounter_windows(
    intervals: DataFrame, cooldown_seconds: int, *extra_cols: str
) -> DataFrame:
    return intervals.select(
        *TEAM_PAIR_KEY,
        F.col("first_tick").alias("encounter_start"),
        (F.col("last_tick") + seconds(cooldown_seconds)).alias("encounter_end"),
        *extra_cols,
    )


def strict_encounter_windows(
    centroids: DataFrame,
    threshold: float = CLOSE_DISTANCE,
    cooldown_seconds: int = COOLDOWN_SECONDS,
) -> DataFrame:
    """Return the periods in which two teams were close, merging across gaps of up to the cooldown.

    A window runs from its first close tick to one cooldown after its last. A pair's windows never
    overlap, and a pair that is never close has no windows.
    """
    spans = aggregate_close_spans(
        close_team_pairs(centroids, threshold), cooldown_seconds
    )
    return merge_spans(spans, cooldown_seconds)


def aggregate_close_spans(
    close_ticks: DataFrame,
    cooldown_seconds: int,
    key_cols: Sequence[str] = TEAM_PAIR_KEY,
) -> DataFrame:
    """Return the first and last close tick per key and cooldown-sized time bucket (``slice``).

    Gaps within a bucket cannot exceed the cooldown, so intermediate ticks can be dropped. The row
    count per key is therefore bounded by the time range, regardless of the number of ticks.
    """
    if cooldown_seconds <= 0:
        raise ValueError("the cooldown must be positive")
    tick = F.col("event_datetime")
    return close_ticks.groupBy(
        *key_cols, time_bucket(tick, cooldown_seconds).alias("slice")
    ).agg(F.min(tick).alias("first_tick"), F.max(tick).alias("last_tick"))


def merge_spans(spans: DataFrame, cooldown_seconds: int) -> DataFrame:
    """Merge a pair's disjoint spans into one window when they are at most the cooldown apart."""
    return _to_encounter_windows(
        _merge_spans_by_key(spans, TEAM_PAIR_KEY, cooldown_seconds), cooldown_seconds
    )


def _merge_spans_by_key(
    spans: DataFrame, partition_cols: Sequence[str], cooldown_seconds: int
) -> DataFrame:
    window_spec = Window.partitionBy(*partition_cols).orderBy("first_tick")
    after_gap = F.col("first_tick") > F.lag("last_tick").over(window_spec) + seconds(
        cooldown_seconds
    )
    return (
        _assign_run_ids(spans, window_spec, after_gap)
        .groupBy(*partition_cols, "number")
        .agg(
            F.min("first_tick").alias("first_tick"),
            F.max("last_tick").alias("last_tick"),
        )
    )


def window_seconds() -> Column:
    """Return the duration of an encounter window in seconds."""
    return seconds_between(F.col("encounter_start"), F.col("encounter_end"))


def encounter_definition_gap(
    centroids: DataFrame,
    threshold: float = CLOSE_DISTANCE,
    cooldown_seconds: int = COOLDOWN_SECONDS,
) -> DataFrame:
    """Compare mart and strict windows per day, showing how much the marts overstate count and duration."""
    distances = team_pair_distances(centroids, with_tiles=True)
    mart_windows = _build_mart_windows(distances, threshold, cooldown_seconds)
    spans = aggregate_close_spans(
        distances.filter(_is_close(threshold)), cooldown_seconds, _TILE_PAIR_KEY
    )
    spans = _merge_spans_by_key(spans, _TILE_PAIR_KEY, cooldown_seconds)
    strict_windows = merge_spans(spans, cooldown_seconds).withColumn(
        "any_close", F.lit(True)
    )
    windows = mart_windows.withColumn("in_mart", F.lit(True)).unionByName(
        strict_windows.withColumn("in_mart", F.lit(False))
    )
    in_mart = F.col("in_mart")
    return windows.groupBy(day_of("encounter_start").alias("calendar_day")).agg(
        F.count_if(in_mart).alias("mart_windows"),
        F.count_if(~in_mart).alias("strict_windows"),
        F.sum(F.when(in_mart, window_seconds()).otherwise(0)).alias("mart_seconds"),
        F.sum(F.when(~in_mart, window_seconds()).otherwise(0)).alias("strict_seconds"),
        F.count_if(~F.col("any_close")).alias("never_close_windows"),
    )


def player_encounter_exposure(
    heartbeats: DataFrame,
    facts: DataFrame,
    threshold: float = CLOSE_DISTANCE,
    cooldown_seconds: int = COOLDOWN_SECONDS,
) -> DataFrame:
    """Count the ticks inside the team's strict windows per session and player, and join the scores.

    A timestamp is in a strict window if and only if the team had a close tick less than one cooldown
    earlier. That tick is in the same cooldown-sized time bucket or the previous one, so an equi-join
    to one row per team and run of consecutive buckets replaces a range join.
    """
    team_close_ticks = close_team_pairs(
        materialize(team_centroids(heartbeats)), threshold
    ).withColumn("team_id", F.explode(F.array("team_1_id", "team_2_id")))
    team_key = ["session_id", "team_id"]
    bucket = F.col("slice")
    tick = F.col("event_datetime")
    run_ids = F.array_distinct(
        F.array(
            *(F.floor((bucket + offset) / _TIME_BUCKETS_PER_RUN) for offset in (0, 1))
        )
    )
    exposure_spans = aggregate_by_key(
        aggregate_close_spans(team_close_ticks, cooldown_seconds, team_key).withColumn(
            "run", F.explode(run_ids)
        ),
        ["run", *team_key],
        spans=F.collect_list(
            F.struct(
                "first_tick",
                (F.col("last_tick") + seconds(cooldown_seconds)).alias("until"),
            )
        ),
    )

    player_key = ["session_id", "player_id"]
    is_exposed = F.exists(
        "spans", lambda span: (tick >= span["first_tick"]) & (tick < span["until"])
    )
    flagged = (
        heartbeats.dropna(subset=[*player_key, "event_datetime"])
        .withColumn(
            "run", F.floor(time_bucket(tick, cooldown_seconds) / _TIME_BUCKETS_PER_RUN)
        )
        .join(exposure_spans, ["run", *team_key], "left")
        .select(*player_key, tick, is_exposed.alias("is_exposed"))
    )
    exposure = (
        aggregate_in_time_buckets(
            flagged,
            [*player_key, "event_datetime"],
            F.bool_or("is_exposed").alias("is_exposed"),
        )
        .groupBy(*player_key)
        .agg(
            F.count("*").alias("ticks"), F.count_if("is_exposed").alias("exposed_ticks")
        )
    )
    return exposure.join(session_scores(facts), player_key, "left")
