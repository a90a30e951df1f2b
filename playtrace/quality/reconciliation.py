"""Cross-table reconciliation, freshness and distribution checks."""

from collections.abc import Mapping
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtrace.functions.numbers import from_cents, to_cents
from playtrace.functions.times import day_of, seconds_between, time_literal, week_of
from playtrace.operators.heartbeats import HEARTBEAT_INTERVAL_SECONDS
from playtrace.operators.keys import without_keys

WARN_AFTER = timedelta(hours=25)
ERROR_AFTER = timedelta(days=2)

# Expected share of signed-on player-days in each spend tier. Both bounds are exclusive.
SPEND_TIER_BANDS = {
    "no_purchase": (0.6, 0.7),
    "minnow": (0.2, 0.3),
    "whale": (0.03, 0.07),
}


def check_freshness(
    df: DataFrame,
    time_column: str,
    now: datetime,
    warn_after: timedelta = WARN_AFTER,
    error_after: timedelta = ERROR_AFTER,
) -> DataFrame:
    """Return one row with the latest timestamp, its age and a status of ``pass``, ``warn`` or ``error``.

    Dates are treated as midnight. The status is ``error`` if there is no non-null timestamp.
    """
    age = F.col("age_seconds")
    status = (
        F.when(age <= warn_after.total_seconds(), "pass")
        .when(age <= error_after.total_seconds(), "warn")
        .otherwise("error")
    )
    return (
        df.agg(F.max(time_column).cast("timestamp_ntz").alias("newest_time"))
        .withColumn(
            "age_seconds", seconds_between(F.col("newest_time"), time_literal(now))
        )
        .withColumn("status", status)
    )


def check_references(
    child: DataFrame, foreign_key: str, parent: DataFrame, parent_key: str
) -> DataFrame:
    """Return orphaned child rows, whose foreign key is null or has no match in the parent."""
    return without_keys(
        child, parent.select(F.col(parent_key).alias(foreign_key)), nulls_match=False
    )


def check_revenue(
    mart: DataFrame,
    transactions: DataFrame,
    players: DataFrame,
    tolerance_cents: int = 1,
) -> DataFrame:
    """Return the country-weeks where the revenue mart does not reconcile with the raw transactions.

    The raw totals include unregistered buyers under a null country, so revenue omitted from the mart
    is also reported. A country-week present on only one side is always reported.
    """
    key_columns = ["country", "year_week"]
    raw_revenue = (
        transactions.groupBy("player_id", week_of("event_datetime").alias("year_week"))
        .agg(F.zeroifnull(F.sum(to_cents("purchase_price"))).alias("raw"))
        .join(players, "player_id", "left")
        .select(*key_columns, "raw")
    )
    totals = (
        mart.select(*key_columns, F.zeroifnull(to_cents("total_revenue")).alias("mart"))
        .unionByName(raw_revenue, allowMissingColumns=True)
        .groupBy(*key_columns)
        .agg(F.sum("mart").alias("mart"), F.sum("raw").alias("raw"))
    )
    difference_cents = F.abs(F.col("mart") - F.col("raw"))
    mismatch_type = F.when(difference_cents.isNull(), "one_sided").when(
        difference_cents > tolerance_cents, "differs"
    )
    return totals.select(
        *key_columns,
        from_cents(F.col("mart")).alias("mart_revenue"),
        from_cents(F.col("raw")).alias("raw_revenue"),
        mismatch_type.alias("problem"),
    ).filter(F.col("problem").isNotNull())


def check_activity_has_heartbeats(
    activity: DataFrame, heartbeats: DataFrame
) -> DataFrame:
    """Return the player-days in the activity mart that have no heartbeats."""
    heartbeat_days = heartbeats.select(
        "player_id", day_of("event_datetime").alias("calendar_date")
    )
    return without_keys(
        activity.select(*heartbeat_days.columns, "sessions_count"),
        heartbeat_days,
        nulls_match=False,
    )


def check_heartbeat_cadence(
    facts: DataFrame,
    heartbeats: DataFrame,
    interval_seconds: int = HEARTBEAT_INTERVAL_SECONDS,
) -> DataFrame:
    """Return the player-sessions whose heartbeat count differs from the number of full intervals played."""
    key_columns = ["session_id", "player_id"]
    intervals = F.floor(F.greatest("event_length_seconds", F.lit(0)) / interval_seconds)
    expected = (
        facts.dropna(subset=key_columns)
        .groupBy(*key_columns)
        .agg(F.sum(intervals).alias("expected_beats"))
    )
    actual = heartbeats.groupBy(*key_columns).agg(F.count("*").alias("actual_beats"))
    return (
        expected.join(actual, key_columns, "left")
        .fillna(0)
        .filter(F.col("expected_beats") != F.col("actual_beats"))
    )


def check_category_shares(
    df: DataFrame, column: str, bands: Mapping[str, tuple[float, float]]
) -> DataFrame:
    """Return one row per category in ``bands`` with its row count, share and whether the share is within bounds."""
    results = []
    for category, (low, high) in bands.items():
        row_count = F.count_if(F.col(column) == category)
        share = F.try_divide(row_count, F.count("*"))
        in_band = F.coalesce((share > low) & (share < high), F.lit(False))
        results.append(
            F.struct(
                F.lit(category).alias(column),
                row_count.alias("row_count"),
                share.alias("share"),
                in_band.alias("in_band"),
            )
        )
    return df.agg(F.array(*results).alias("results")).select(F.inline("results"))
