"""Battle detection. A battle is a connected component in the graph of close team pairs at one tick."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtrace.operators.components import connected_components
from playtrace.operators.encounters import CLOSE_DISTANCE, TICK_KEY, close_team_pairs
from playtrace.operators.keys import aggregate_by_key
from playtrace.session import checkpoint

MIN_BATTLE_TEAMS = 3
PAIRS_PER_ROW = 256


def multi_team_battles(
    centroids: DataFrame,
    threshold: float = CLOSE_DISTANCE,
    pairs_per_row: int = PAIRS_PER_ROW,
) -> DataFrame:
    """Return one row per tick and battle of three or more teams, identified by its smallest team ID.

    Nearly all ticks have at most ``pairs_per_row`` close pairs and are processed in a single row with
    array functions. Larger ticks use distributed connected components, which gives the same result.
    """
    edges = checkpoint(
        close_team_pairs(centroids, threshold).select(
            *TICK_KEY, F.col("team_1_id").alias("low"), F.col("team_2_id").alias("high")
        )
    )
    hot_ticks = aggregate_by_key(edges, TICK_KEY, pairs=F.count("*")).filter(
        F.col("pairs") > pairs_per_row
    )
    regular_edges, hot_edges = (
        edges.join(hot_ticks, list(TICK_KEY), how) for how in ("left_anti", "left_semi")
    )
    battles = _find_battles_in_arrays(regular_edges).unionByName(
        _find_battles_distributed(checkpoint(hot_edges))
    )
    return battles.filter(F.col("team_count") >= MIN_BATTLE_TEAMS).select(
        "session_id", "event_datetime", "lead_team_id", "team_count", "close_pair_count"
    )


def _find_battles_in_arrays(edges: DataFrame) -> DataFrame:
    """Reduce each tick's edges to connected components, each an array of both endpoints of all its edges."""

    def merge_edge(components: Column, edge: Column) -> Column:
        overlapping = F.filter(
            components, lambda endpoints: F.arrays_overlap(endpoints, edge)
        )
        disjoint = F.filter(
            components, lambda endpoints: ~F.arrays_overlap(endpoints, edge)
        )
        return F.array_append(disjoint, F.concat(F.flatten(overlapping), edge))

    edges_by_tick = (
        edges.groupBy(*TICK_KEY)
        .agg(F.collect_list(F.array("low", "high")).alias("links"))
        .filter(F.size("links") >= MIN_BATTLE_TEAMS - 1)
    )
    battles = F.aggregate("links", F.array().cast("array<array<string>>"), merge_edge)
    return edges_by_tick.select(*TICK_KEY, F.explode(battles).alias("ends")).select(
        *TICK_KEY,
        F.array_min("ends").alias("lead_team_id"),
        F.size(F.array_distinct("ends")).cast("long").alias("team_count"),
        (F.size("ends") / 2).cast("long").alias("close_pair_count"),
    )


def _find_battles_distributed(edges: DataFrame) -> DataFrame:
    edge_counts = edges.groupBy(*TICK_KEY, F.col("high").alias("node")).count()
    return (
        connected_components(edges, TICK_KEY)
        .join(edge_counts, [*TICK_KEY, "node"], "left")
        .groupBy(*TICK_KEY, F.col("component").alias("lead_team_id"))
        .agg(F.count("*").alias("team_count"), F.sum("count").alias("close_pair_count"))
    )
