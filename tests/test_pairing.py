from itertools import combinations
from math import dist
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from playtrace import schemas
from playtrace.operators.pairing import find_candidate_pairs, pairs_near, pairs_within
from playtrace.queries import positions, positions_sql, quality, quality_sql
from playtrace.schemas import DOUBLE, FLOAT, INT, TEXT
from tests.rows import (
    to_multiset,
    append_log_file,
    create_df,
    get_physical_plan,
    connect_duckdb,
)


def points_schema(axis_type):
    return schemas.columns(crowd=TEXT, id=INT, x=axis_type, y=axis_type, z=axis_type)


@pytest.mark.parametrize("block_size", [3, 128])
def test_pairs_within_returns_each_pair_once_for_any_block_size(spark, block_size):
    group_sizes = {"alone": 1, "two": 2, "many": 40}
    members = [
        (group, member_id)
        for group, size in group_sizes.items()
        for member_id in range(size)
    ]
    members_df = create_df(spark, schemas.columns(crowd=TEXT, id=INT), members)
    pairs = pairs_within(members_df, ["crowd"], "id", block_size)
    expected = [
        (group, *pair)
        for group, size in group_sizes.items()
        for pair in combinations(range(size), 2)
    ]
    assert to_multiset(pairs.select("crowd", "a.id", "b.id")) == to_multiset(expected)


@pytest.mark.parametrize("radius", [1, 2.5])
def test_pairs_near_matches_brute_force_across_cell_boundaries(spark, radius):
    rng = Random(3)
    points = [
        ("c", point_id, *(rng.randrange(-12, 13) / 2 for _ in "xyz"))
        for point_id in range(500)
    ]
    outliers = [
        ("c", 500, None, 0.0, 0.0),
        ("c", 501, 3e38, 0.0, 0.0),
        ("c", 502, 3e38, 0.5, 0.0),
    ]
    pairs = pairs_near(
        create_df(spark, points_schema(DOUBLE), points + outliers),
        ["crowd"],
        "id",
        radius,
        16,
    )
    expected = [
        (a[1], b[1]) for a, b in combinations(points, 2) if dist(a[2:], b[2:]) <= radius
    ]
    assert to_multiset(pairs.select("a.id", "b.id")) == to_multiset(
        [*expected, (501, 502)]
    )


@pytest.mark.parametrize("block_size", [1, 128])
def test_radius_boundary_uses_float_precision_differences(spark, block_size):
    points = create_df(
        spark,
        points_schema(FLOAT),
        [("c", 1, -1e-7, 0.0, 0.0), ("c", 2, 50.0, 0.0, 0.0)],
    )
    assert to_multiset(
        pairs_near(points, ["crowd"], "id", 50, block_size).select("distance")
    ) == to_multiset([(50.0,)])


def test_radius_must_be_positive(spark):
    with pytest.raises(ValueError, match="positive"):
        pairs_near(create_df(spark, points_schema(FLOAT), []), ["crowd"], "id", 0)


@pytest.fixture(scope="module")
def crowd():
    rng = Random(5)
    return [
        ("c", point_id, *(rng.uniform(-100, 100) for _ in "xyz"))
        for point_id in range(6000)
    ]


@pytest.mark.parametrize("partitions", [8, 200])
def test_large_group_pairs_are_distributed_across_partitions(spark, crowd, partitions):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", partitions)
    pairs = pairs_within(
        create_df(session, points_schema(FLOAT), crowd).select("crowd", "id"),
        ["crowd"],
        "id",
    )
    partition_sizes = [
        row["count"] for row in pairs.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 6000 * 5999 // 2
    assert max(partition_sizes) < sum(partition_sizes) / 4
    assert all(
        "low_block" in line
        for line in get_physical_plan(pairs).splitlines()
        if "Exchange hashpartitioning" in line
    )


def test_candidate_search_prunes_most_pairs_of_scattered_points(spark, crowd):
    candidate_count = find_candidate_pairs(
        create_df(spark, points_schema(FLOAT), crowd), ["crowd"], "id", 50
    ).count()
    assert candidate_count < 6000 * 5999 / 2 / 4


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (positions.encounter_definition_gap, positions_sql.ENCOUNTER_DEFINITION_GAP),
        (positions.strict_encounter_windows, positions_sql.STRICT_ENCOUNTER_WINDOWS),
        (quality.check_spawn_separation, quality_sql.CHECK_SPAWN_SEPARATION),
    ],
    ids=["all pairs", "close teams", "spawns"],
)
def test_pair_queries_match_sql_self_joins_on_festival_data(
    spark, sample_logs, tmp_path, query, statement
):
    festival_heartbeats = pq.read_table(
        sample_logs / "sf0.01" / "festival_heartbeats.parquet"
    )
    append_log_file(tmp_path, "player_heartbeats", festival_heartbeats.to_pylist())
    assert to_multiset(query(spark, str(tmp_path))) == to_multiset(
        connect_duckdb(tmp_path).sql(statement)
    )
