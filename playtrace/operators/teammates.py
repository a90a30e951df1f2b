"""Detection of player groups that repeatedly play on the same team."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtrace.operators.components import connected_components
from playtrace.operators.keys import aggregate_by_key
from playtrace.operators.pairing import pairs_within
from playtrace.session import checkpoint

_TEAM_KEY = ["session_id", "team_id"]
_MEMBERSHIP_KEY = [*_TEAM_KEY, "player_id"]


def regular_teammates(heartbeats: DataFrame) -> DataFrame:
    """Return the player pairs (``low``, ``high``) that shared a team in at least two sessions.

    Sessions are ranked by their largest team. If a pair shares two sessions, the lower-ranked one
    cannot be either player's top session. Each player's top session can therefore be excluded from
    candidate generation and checked afterwards without missing any pair. This avoids a quadratic
    blowup on a session whose teams contain a large fraction of all players.
    """
    memberships = checkpoint(heartbeats.select(*_MEMBERSHIP_KEY).dropna().distinct())
    session_stats = aggregate_by_key(
        memberships.groupBy(*_TEAM_KEY).count(),
        ["session_id"],
        largest_team=F.max("count"),
    )
    player_stats = aggregate_by_key(
        memberships.join(session_stats, "session_id"),
        ["player_id"],
        top_session=F.max(F.struct("largest_team", "session_id"))["session_id"],
        teams=F.count("*"),
    )
    pruned_memberships = checkpoint(
        memberships.join(player_stats, "player_id").filter(
            F.col("session_id") != F.col("top_session")
        )
    )
    candidates = checkpoint(
        pairs_within(pruned_memberships, _TEAM_KEY, "player_id")
        .groupBy("a", "b")
        .agg((F.min("session_id") != F.max("session_id")).alias("met_twice"))
    )

    # Join on the player with fewer team memberships first to avoid skew from the guest account.
    low_id = F.col("a.player_id")
    high_id = F.col("b.player_id")
    pair_cols = [low_id.alias("low"), high_id.alias("high")]
    low_has_more_teams = F.col("a.teams") > F.col("b.teams")
    top_session_pairs = (
        candidates.filter(~F.col("met_twice"))
        .select(
            *pair_cols,
            F.when(low_has_more_teams, high_id).otherwise(low_id).alias("player_id"),
            F.when(low_has_more_teams, low_id)
            .otherwise(high_id)
            .alias("busier_player"),
            F.explode(
                F.array_distinct(F.array("a.top_session", "b.top_session"))
            ).alias("session_id"),
        )
        .join(memberships, ["session_id", "player_id"])
        .withColumn("player_id", F.col("busier_player"))
        .join(memberships, _MEMBERSHIP_KEY, "left_semi")
    )
    return (
        candidates.filter("met_twice")
        .select(*pair_cols)
        .unionByName(top_session_pairs.select("low", "high").distinct())
    )


def teammate_groups(heartbeats: DataFrame) -> DataFrame:
    """Assign each player with a regular teammate to a connected component of the teammate graph.

    The group ID is the smallest player ID in the component.
    """
    edges = checkpoint(regular_teammates(heartbeats))
    teammate_counts = (
        edges.select(F.explode(F.array("low", "high")).alias("player_id"))
        .groupBy("player_id")
        .agg(F.count("*").alias("regular_count"))
    )
    groups = connected_components(edges).toDF("player_id", "group_id")
    group_sizes = aggregate_by_key(groups, ["group_id"], group_size=F.count("*"))
    return (
        teammate_counts.join(groups, "player_id")
        .join(group_sizes, "group_id")
        .select("player_id", "regular_count", "group_id", "group_size")
    )
