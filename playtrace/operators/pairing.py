"""Generate pairs within groups, splitting large groups across tasks to avoid skew.

Both operators eagerly count group sizes to detect large groups, so they read their input more than
once; materialize it first if it is expensive to compute. Group keys must not be null.
"""

from collections.abc import Sequence
from functools import reduce
from itertools import product
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playtrace.functions.geometry import AXES, distance
from playtrace.operators.keys import aggregate_by_key
from playtrace.operators.runs import time_bucket_key, estimate_task_count
from playtrace.session import inline_if_small, get_shuffle_partitions

BLOCK_SIZE = 128
TILE_KEY = ("run", "low_block", "high_block")

_MAX_CELL_INDEX = 2.0**30
# The zero offset plus one of each pair of opposite offsets, so adjacent cells are compared only once.
_NEIGHBOUR_OFFSETS = [
    offset for offset in product((-1, 0, 1), repeat=3) if offset >= (0, 0, 0)
]


def pairs_within(
    members: DataFrame,
    group_key: Sequence[str],
    id_column: str,
    block_size: int = BLOCK_SIZE,
    run: Sequence[Column | str] | None = None,
) -> DataFrame:
    """Return all pairs of members in each group as structs ``a`` and ``b``, with the smaller id in ``a``.

    Use this when every pair is needed; ``pairs_near`` prunes most of them. A group of up to
    ``block_size`` members is a single tile. Larger groups are hashed into blocks of that size,
    and each pair of blocks forms a tile that can be processed independently on any executor.

    ``run`` is an optional coarser key that must be determined by the group key. Groups with the same
    ``run`` share block assignments, so a pair of ids maps to the same tile across all of them. The
    result then includes the ``TILE_KEY`` columns, and grouping by them needs no additional shuffle.
    """
    packed = _pack_home_members(members, group_key)
    if run is None:
        return _tiled_pairs(
            packed,
            group_key,
            find_large_groups(members, group_key, block_size),
            id_column,
        )
    distinct_ids = members.select(
        F.xxhash64(*run).alias("run"), F.xxhash64(id_column)
    ).distinct()
    with_blocks = with_block_counts(
        packed.withColumn("run", F.xxhash64(*run)),
        ["run"],
        find_large_groups(distinct_ids, ["run"], block_size),
    )
    num_partitions = max(
        get_shuffle_partitions(members.sparkSession), estimate_task_count(members)
    )
    return _pair_within_tiles(
        with_blocks, group_key, F.col("member")[id_column], id_column, num_partitions
    )


def pairs_near(
    points: DataFrame,
    group_key: Sequence[str],
    id_column: str,
    radius: float,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return the pairs ``a`` and ``b`` in each group whose ``distance`` is at most ``radius``.

    Points must have columns ``x``, ``y`` and ``z``. Points with a null coordinate are excluded.
    """
    pairs = find_candidate_pairs(points, group_key, id_column, radius, block_size)
    return pairs.withColumn("distance", distance(F.col("a"), F.col("b"))).filter(
        F.col("distance") <= radius
    )


def find_candidate_pairs(
    points: DataFrame,
    group_key: Sequence[str],
    id_column: str,
    radius: float,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Generate each candidate pair for the ``pairs_near`` distance check exactly once.

    Large groups are partitioned into grid cells one radius wide. Each point is paired within its own
    cell and replicated (``is_visitor``) to adjacent cells in range to be paired with their points. A small
    group is treated as one cell, because replicating its points would cost more than comparing them.
    """
    if radius <= 0:
        raise ValueError("the radius must be positive")
    # Pad the cell width to cover differences that 32-bit subtraction rounds down to exactly the radius.
    cell_width = radius * (1 + 1e-6)
    points = points.dropna(subset=list(AXES))
    large_groups = find_large_groups(points, group_key, block_size)
    if large_groups.isEmpty():
        return _tiled_pairs(
            _pack_home_members(points, group_key), group_key, large_groups, id_column
        )
    in_large_group = F.isnotnull("blocks")
    offset_index = F.col("step")
    replicated = with_block_counts(
        _pack_members(points, group_key), group_key, large_groups
    ).withColumn(
        "step",
        F.explode(
            F.sequence(
                F.lit(0),
                F.when(in_large_group, len(_NEIGHBOUR_OFFSETS) - 1).otherwise(0),
            )
        ),
    )
    cell_columns, squared_gaps = {}, []
    for axis, offsets in zip(AXES, zip(*_NEIGHBOUR_OFFSETS)):
        grid_coord = F.greatest(
            F.least(F.col("member")[axis] / cell_width, F.lit(_MAX_CELL_INDEX)),
            F.lit(-_MAX_CELL_INDEX),
        )
        cell_index = F.floor(grid_coord)
        offset = F.expr(f"array{offsets}")[offset_index]
        gap = (
            F.when(offset > 0, cell_index + 1 - grid_coord)
            .when(offset < 0, grid_coord - cell_index)
            .otherwise(0.0)
        )
        cell_columns[f"cell_{axis}"] = F.when(
            in_large_group, cell_index + offset
        ).otherwise(0)
        squared_gaps.append(gap * gap)
    grid_points = replicated.filter(
        (offset_index == 0) | (reduce(add, squared_gaps) <= 1)
    ).withColumns(cell_columns)

    cell_key = [*group_key, *cell_columns]
    dense_cells = find_large_groups(
        grid_points.filter(in_large_group), cell_key, block_size
    )
    packed = grid_points.select(
        *cell_key, "member", (offset_index > 0).alias("is_visitor")
    )
    return _tiled_pairs(packed, cell_key, dense_cells, id_column).drop(*cell_columns)


def find_large_groups(
    members: DataFrame, group_key: Sequence[str], block_size: int
) -> DataFrame:
    """Return the number of ``blocks`` for each group with more than ``block_size`` members.

    Counts are aggregated map-side, so no task collects a whole group, and only a hash of the group key
    is shuffled. A hash collision just gives the affected groups more blocks than they need.
    """
    block_counts = aggregate_by_key(
        members,
        [F.xxhash64(*group_key).alias("group_hash")],
        blocks=F.ceil(F.count("*") / block_size),
    )
    return inline_if_small(block_counts.filter("blocks > 1"))


def with_block_counts(
    members: DataFrame, group_key: Sequence[str], large_groups: DataFrame
) -> DataFrame:
    """Add the ``blocks`` column from ``find_large_groups``, which is null for small groups."""
    return members.join(
        large_groups, F.xxhash64(*group_key) == F.col("group_hash"), "left"
    ).drop("group_hash")


def _pack_members(members: DataFrame, group_key: Sequence[str]) -> DataFrame:
    return members.select(
        *group_key,
        F.struct(*(name for name in members.columns if name not in group_key)).alias(
            "member"
        ),
    )


def _pack_home_members(members: DataFrame, group_key: Sequence[str]) -> DataFrame:
    return _pack_members(members, group_key).withColumn("is_visitor", F.lit(False))


def _tiled_pairs(
    packed: DataFrame, group_key: Sequence[str], large_groups: DataFrame, id_column: str
) -> DataFrame:
    """Pair each group's ``member`` structs with different ids, unless both are replicas (``is_visitor``)."""
    # Batch small groups by time bucket. Each tile of a large group is expensive enough for its own shuffle key.
    partition_hash = F.when(F.col("blocks") > 1, F.xxhash64(*group_key)).otherwise(
        F.xxhash64(*time_bucket_key(packed, group_key))
    )
    with_blocks = with_block_counts(packed, group_key, large_groups).withColumn(
        "run", partition_hash
    )
    num_partitions = get_shuffle_partitions(packed.sparkSession)
    return _pair_within_tiles(
        with_blocks, group_key, F.col("member"), id_column, num_partitions
    ).drop(*TILE_KEY)


def _pair_within_tiles(
    members: DataFrame,
    group_key: Sequence[str],
    hash_key: Column,
    id_column: str,
    num_partitions: int,
) -> DataFrame:
    """Return member pairs with their ``TILE_KEY``. The input must have ``run`` and ``blocks`` columns.

    A tile joins its lower block (``side`` -1) with its higher block (``side`` 1), or self-joins one block.
    """
    num_blocks = F.coalesce("blocks", F.lit(1))
    block = F.col("block")
    other_block = F.col("other")
    replicated = members.select(
        *group_key,
        "run",
        F.col("member").withField("is_visitor", F.col("is_visitor")).alias("member"),
        F.when(num_blocks > 1, F.pmod(F.xxhash64(hash_key), num_blocks))
        .otherwise(0)
        .alias("block"),
        F.explode(F.sequence(F.lit(0), num_blocks - 1)).alias("other"),
    )
    tiles = replicated.select(
        "run",
        *group_key,
        F.least(block, other_block).alias("low_block"),
        F.greatest(block, other_block).alias("high_block"),
        F.col("member")
        .withField("side", F.signum(block - other_block).cast("int"))
        .alias("member"),
    )
    # Tiles are small but produce many pairs. An explicit partition count stops AQE from coalescing them.
    tiles = tiles.repartition(num_partitions, *TILE_KEY)
    tile_window = Window.partitionBy("run", *group_key, "low_block", "high_block")

    left, right = F.col("host"), F.col("guest")
    left_first = left[id_column] < right[id_column]
    right_first = right[id_column] < left[id_column]
    return (
        tiles.withColumn("guests", F.collect_list("member").over(tile_window))
        .filter(~F.col("member.is_visitor"))
        .select(
            *TILE_KEY,
            *group_key,
            F.col("member").alias("host"),
            F.explode("guests").alias("guest"),
        )
        .filter((left["side"] + right["side"]).eqNullSafe(0))
        .filter(left_first | (right["is_visitor"] & right_first))
        .select(
            *TILE_KEY,
            *group_key,
            F.when(left_first, left)
            .otherwise(right)
            .dropFields("is_visitor", "side")
            .alias("a"),
            F.when(left_first, right)
            .otherwise(left)
            .dropFields("is_visitor", "side")
            .alias("b"),
        )
    )
