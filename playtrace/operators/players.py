"""Player-level lookups and aggregations shared by several jobs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtrace.functions.numbers import to_cents
from playtrace.functions.times import day_of

UNKNOWN_COUNTRY = "Unknown"


def enrich_country(rows: DataFrame, players: DataFrame) -> DataFrame:
    """Add the player's home ``country`` to each row, defaulting to ``Unknown``.

    The player table grows with the player base, so there is no broadcast hint. In a shuffle
    join, adaptive query execution splits the skewed partition containing the guest account.
    """
    joined = rows.join(players.select("player_id", "country"), "player_id", "left")
    country = F.coalesce("country", F.lit(UNKNOWN_COUNTRY))
    return joined.select(*rows.columns, country.alias("country"))


def session_scores(facts: DataFrame) -> DataFrame:
    """Sum kills and deaths per session and player."""
    return facts.groupBy("session_id", "player_id").agg(
        F.sum("kills").alias("kills"), F.sum("deaths").alias("deaths")
    )


def valid_signons(signons: DataFrame) -> DataFrame:
    """Return sign-ons with a non-null player id and date, keeping duplicates."""
    return signons.select("player_id", "signon_date").dropna()


def daily_rosters(signons: DataFrame, suffix_length: int = 1) -> DataFrame:
    """Return the distinct players who signed on each day, as sorted comma-separated lists.

    Each day is bucketed by player id suffix. Each additional suffix character makes the lists
    at least ten times shorter, so increase ``suffix_length`` as the player base grows.
    """
    bucket = F.right("player_id", F.lit(suffix_length)).alias("bucket")
    return (
        valid_signons(signons)
        .distinct()
        .groupBy("signon_date", bucket)
        .agg(
            F.count("*").alias("player_count"),
            F.array_join(F.sort_array(F.collect_list("player_id")), ",").alias(
                "player_ids"
            ),
        )
    )


def player_events(
    signons: DataFrame, facts: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Union sign-ons, session facts and transactions, adding each event's ``kind`` and ``day``.

    Aggregating the union takes one shuffle, with a highly active player's rows combined map-side.
    Joining the sources would take several shuffles and fan out those rows.
    """
    common_columns = [
        "player_id",
        day_of("event_datetime").alias("day"),
        "event_datetime",
    ]
    signon_events = signons.select("player_id", F.col("signon_date").alias("day"))
    session_events = facts.select(
        *common_columns, "event_length_seconds", "kills", "deaths"
    )
    purchase_events = transactions.select(
        *common_columns, to_cents("purchase_price").alias("cents")
    )
    return (
        signon_events.withColumn("kind", F.lit("signon"))
        .unionByName(
            session_events.withColumn("kind", F.lit("session")),
            allowMissingColumns=True,
        )
        .unionByName(
            purchase_events.withColumn("kind", F.lit("purchase")),
            allowMissingColumns=True,
        )
        .filter(F.col("player_id").isNotNull())
    )


def player_days(events: DataFrame) -> DataFrame:
    """Aggregate events per player and day. Events without a valid timestamp are grouped under a null day."""
    is_session = F.col("kind") == "session"
    is_purchase = F.col("kind") == "purchase"
    event_time = F.col("event_datetime")
    return events.groupBy("player_id", "day").agg(
        F.bool_or(F.col("kind") == "signon").alias("signed_on"),
        F.count_if(is_session).alias("sessions"),
        F.min(F.when(is_session, event_time)).alias("first_session_end"),
        F.sum("kills").alias("kills"),
        F.sum("deaths").alias("deaths"),
        F.count_if(is_purchase).alias("purchases"),
        F.max(F.when(is_purchase, event_time)).alias("last_purchase"),
        F.sum("cents").alias("cents"),
    )


def player_changes(old_snapshot: DataFrame, new_snapshot: DataFrame) -> DataFrame:
    """Diff two snapshots into ``added``, ``removed`` and ``moved`` players, with their old and new countries.

    Countries are compared using exact, null-safe equality.
    """
    old = old_snapshot.select(
        "player_id",
        F.col("country").alias("old_country"),
        F.lit(True).alias("was_there"),
    )
    new = new_snapshot.select(
        "player_id",
        F.col("country").alias("new_country"),
        F.lit(True).alias("is_there"),
    )
    change_type = (
        F.when(F.isnull("was_there"), "added")
        .when(F.isnull("is_there"), "removed")
        .when(~F.equal_null("old_country", "new_country"), "moved")
    )
    joined = old.join(new, "player_id", "full")
    return joined.select(
        "player_id", change_type.alias("change"), "old_country", "new_country"
    ).dropna(subset="change")


def apply_player_changes(players: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply the upserts and deletes from a single run of ``player_changes`` to a snapshot."""
    upserts = changes.filter("change != 'removed'").select(
        "player_id", F.col("new_country").alias("country")
    )
    return players.join(changes, "player_id", "left_anti").unionByName(upserts)


def country_change_deltas(changes: DataFrame) -> DataFrame:
    """Return a ``weight`` of -1 for each player's old country and 1 for their new country.

    The changes may span several consecutive snapshots; intermediate countries cancel out.
    """
    decrements = changes.filter("change != 'added'").select(
        "player_id", "old_country", F.lit(-1)
    )
    increments = changes.filter("change != 'removed'").select(
        "player_id", "new_country", F.lit(1)
    )
    deltas = decrements.union(increments).toDF("player_id", "country", "weight")
    return (
        deltas.groupBy("player_id", "country")
        .agg(F.sum("weight").alias("weight"))
        .filter("weight != 0")
    )
