"""Grid heatmaps of player activity and of heartbeats with an opponent in range.

An *opponent* is a heartbeat from a different player on a different team, in the same session at
the same time. Only an existence check is needed, so pairs are never materialized: each search stops
at the first match, and most points in a large group need no search at all.
"""

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playtrace.functions.geometry import (
    AXES,
    GRID_MAX,
    GRID_MIN,
    POSITION,
    alias_axes,
    distance,
)
from playtrace.operators.encounters import CLOSE_DISTANCE, TICK_KEY
from playtrace.operators.keys import aggregate_by_key
from playtrace.operators.pairing import BLOCK_SIZE, find_large_groups, with_block_counts
from playtrace.operators.runs import in_runs, time_bucket_columns
from playtrace.session import intermediate_tables, materialize

CUBE_SIDE = 10

_CELL_COLUMNS = [f"cell_{axis}" for axis in AXES]
_MAX_CELL_INDEX = 2.0**30
_REGION_CELLS = 4


def map_hotspots(
    heartbeats: DataFrame, radius: float = CLOSE_DISTANCE, cube_side: int = CUBE_SIDE
) -> DataFrame:
    """Count heartbeats, distinct players and contested heartbeats per grid cube, keyed by its lower bounds.

    Out-of-bounds positions are clamped to the outermost cubes, but distances use the original positions.
    """
    coords = (
        _clamped_floor(F.col("point")[axis], GRID_MIN, GRID_MAX - 1) for axis in AXES
    )
    lower_bounds = [
        (coord - (coord - GRID_MIN) % cube_side).cast("int").alias(name)
        for name, coord in zip(_CELL_COLUMNS, coords)
    ]
    return (
        flag_contested(heartbeats, radius)
        .groupBy(*lower_bounds)
        .agg(
            F.count("*").alias("heartbeat_count"),
            F.count_distinct("point.player_id").alias("player_count"),
            F.count_if("is_contested").alias("contested_count"),
        )
    )


def flag_contested(
    heartbeats: DataFrame, radius: float = CLOSE_DISTANCE, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return the tick key, ``point`` and ``is_contested`` flag of each distinct heartbeat without nulls.

    A heartbeat is contested if an opponent is at most ``radius`` away, in double precision. Ticks with
    up to ``block_size`` points are scanned directly; larger ticks use a spatial grid.
    """
    if radius <= 0:
        raise ValueError("the radius must be positive")
    valid_heartbeats = materialize(
        heartbeats.select(*TICK_KEY, "team_id", "player_id", *POSITION).dropna()
    )
    large_groups = find_large_groups(valid_heartbeats, TICK_KEY, block_size)
    point = F.struct("team_id", "player_id", *alias_axes(POSITION, "double"))
    points = with_block_counts(valid_heartbeats, TICK_KEY, large_groups).select(
        *TICK_KEY, point.alias("point"), "blocks"
    )
    small_group_flags = _flag_small_groups(
        points.filter(F.isnull("blocks")).drop("blocks"), radius
    )
    if large_groups.isEmpty():
        return small_group_flags
    return small_group_flags.unionByName(
        _flag_large_groups(
            points.filter(F.isnotnull("blocks")).drop("blocks"), radius, block_size
        )
    )


def _flag_small_groups(points: DataFrame, radius: float) -> DataFrame:
    """Deduplicate each tick's points and flag the contested ones, using a single shuffle and sort."""
    point = F.col("point")
    tick_window = Window.partitionBy(
        *time_bucket_columns(points, TICK_KEY), *TICK_KEY
    ).orderBy(point)
    unbounded_window = tick_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        in_runs(points, TICK_KEY)
        .withColumns(
            {
                "previous": F.lag(point).over(tick_window),
                "others": F.collect_list(point).over(unbounded_window),
            }
        )
        .filter(~point.eqNullSafe(F.col("previous")))
        .select(
            *TICK_KEY,
            point,
            F.exists(
                "others", lambda other: _is_opponent_in_range(point, other, radius)
            ).alias("is_contested"),
        )
    )


def _is_opponent_in_range(point: Column, other: Column, radius: float) -> Column:
    is_opponent = (point["team_id"] != other["team_id"]) & (
        point["player_id"] != other["player_id"]
    )
    return is_opponent & (distance(point, other) <= radius)


def _clamped_floor(value: Column, low: float, high: float) -> Column:
    return F.floor(F.greatest(F.least(value, F.lit(high)), F.lit(low)))


def _assign_grid_cells(points: DataFrame, cell_width: float) -> DataFrame:
    cell_indices = (
        _clamped_floor(
            F.col("point")[axis] / cell_width, -_MAX_CELL_INDEX, _MAX_CELL_INDEX
        )
        for axis in AXES
    )
    return points.withColumns(dict(zip(_CELL_COLUMNS, cell_indices)))


def _flag_large_groups(points: DataFrame, radius: float, block_size: int) -> DataFrame:
    """Flag contested points in large ticks using a spatial grid.

    All points in a cell half a radius wide are in range of each other, so comparing against the
    cell's points with the lowest and highest team ids resolves most of them without a neighbour search.
    """
    cell_key = [*TICK_KEY, *_CELL_COLUMNS]
    point = F.col("point")
    with intermediate_tables() as materialize_temp:
        fine_grid = _assign_grid_cells(materialize_temp(points.distinct()), radius / 2)
        with_extremes = fine_grid.join(
            aggregate_by_key(
                fine_grid, cell_key, first=F.min(point), last=F.max(point)
            ),
            cell_key,
        )
        is_contested = _is_opponent_in_range(
            point, F.col("first"), radius
        ) | _is_opponent_in_range(point, F.col("last"), radius)
        flagged = materialize_temp(
            with_extremes.select(*TICK_KEY, point, is_contested.alias("is_contested"))
        )

        # Pad the cell width so rounding cannot place points one radius apart in non-adjacent cells.
        coarse_grid = _assign_grid_cells(flagged, radius * (1 + 1e-6))
        candidates = materialize_temp(_assign_team_buckets(coarse_grid, block_size))
        matched = _find_points_near_opponents(
            coarse_grid.filter("NOT is_contested"), candidates, radius, block_size
        )
        all_flags = flagged.unionByName(matched.withColumn("is_contested", F.lit(True)))
        return materialize(
            all_flags.groupBy(*TICK_KEY, point).agg(
                F.bool_or("is_contested").alias("is_contested")
            )
        )


def _assign_team_buckets(grid_points: DataFrame, block_size: int) -> DataFrame:
    """Assign each point to a team bucket (``camp``) within its cell.

    A team with at least ``block_size`` points in a cell gets a dedicated bucket, which its own members
    skip when searching. All other teams share one bucket.
    """
    team_key = [*TICK_KEY, *_CELL_COLUMNS, "team_id"]
    members = grid_points.withColumn("team_id", F.col("point.team_id"))
    with_team_size = members.join(
        aggregate_by_key(members, team_key, size=F.count("*")), team_key
    )
    team_bucket = F.when(F.col("size") >= block_size, F.array("team_id")).otherwise(
        F.array()
    )
    return with_team_size.select(
        *TICK_KEY,
        *_CELL_COLUMNS,
        team_bucket.alias("camp"),
        F.col("point").alias("other"),
    )


def _find_points_near_opponents(
    query_points: DataFrame, candidates: DataFrame, radius: float, block_size: int
) -> DataFrame:
    """Return the query points with an opponent in range. The result may contain duplicates.

    Each point probes the team buckets in and around its cell whose bounding boxes are in range. Large
    buckets are hashed into blocks that are searched in parallel across the cluster. Buckets are joined
    on multi-cell regions, so a point is replicated three or four times rather than once per neighbouring cell.
    """
    cell_key = [*TICK_KEY, *_CELL_COLUMNS]
    point = F.col("point")
    other = F.col("other")
    bounds = {
        f"{bound}_{axis}": agg_func(other[axis])
        for axis in AXES
        for bound, agg_func in (("low", F.min), ("high", F.max))
    }
    buckets = aggregate_by_key(
        candidates,
        [*cell_key, "camp"],
        blocks=F.ceil(F.count("*") / block_size),
        **bounds,
    )
    candidate_blocks = candidates.join(buckets, [*cell_key, "camp"]).withColumn(
        "block", F.pmod(F.xxhash64(other), "blocks")
    )

    def get_region_index(cell_column: str, offset: int = 0) -> Column:
        return F.floor((F.col(cell_column) + offset) / _REGION_CELLS)

    region_columns = {f"region_{name}": name for name in _CELL_COLUMNS}
    for name, cell_column in region_columns.items():
        query_points = query_points.withColumn(
            name,
            F.explode(
                F.sequence(
                    get_region_index(cell_column, -1), get_region_index(cell_column, 1)
                )
            ),
        )
    gaps = [
        F.greatest(
            F.col(f"low_{axis}") - point[axis],
            point[axis] - F.col(f"high_{axis}"),
            F.lit(0),
        )
        for axis in AXES
    ]
    probes = (
        query_points.drop(*_CELL_COLUMNS)
        .join(
            buckets.withColumns(
                {
                    name: get_region_index(cell_column)
                    for name, cell_column in region_columns.items()
                }
            ),
            [*TICK_KEY, *region_columns],
        )
        .filter(
            ~F.array_contains("camp", point["team_id"])
            & (F.sqrt(reduce(add, (gap * gap for gap in gaps))) <= radius)
        )
        .select(
            *cell_key,
            "camp",
            point,
            F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"),
        )
    )
    join_key = [*cell_key, "camp", "block"]
    targets = candidate_blocks.select(
        *(F.col(name).alias(f"own_{name}") for name in join_key), other
    )
    same_block = [F.col(name) == F.col(f"own_{name}") for name in join_key]
    return probes.join(
        targets, [*same_block, _is_opponent_in_range(point, other, radius)], "left_semi"
    ).select(*TICK_KEY, point)
