from math import dist
from random import Random

import pytest
from pyspark.sql import functions as F

from playtrace import schemas
from playtrace.operators.hotspots import flag_contested, map_hotspots
from playtrace.operators.movement import player_movement_profiles
from tests.rows import to_multiset, beat, create_df, get_physical_plan


def create_heartbeats_df(spark, rows):
    return create_df(spark, schemas.HEARTBEAT_FEED, rows)


def test_hotspots_match_hand_computed_values(spark):
    rows = [beat("a", 0, 0, player="p"), beat("b", 0, 30, 40, player="q")] * 2
    rows += [
        beat("a", 30, -1e-30, player="p"),
        beat("b", 30, -10, player="p"),
        beat("b", 30, 99, None, player="q"),
    ]
    rows += [
        beat("a", 60, 100, player="p"),
        beat("b", 60, 151, player="q"),
        beat("b", 60, -1e30, player="r"),
    ]
    assert to_multiset(map_hotspots(create_heartbeats_df(spark, rows))) == to_multiset(
        [
            (0, 0, 0, 1, 1, 1),
            (30, 40, 0, 1, 1, 1),
            (-10, 0, 0, 2, 1, 0),
            (90, 0, 0, 2, 2, 0),
            (-100, 0, 0, 1, 1, 0),
        ]
    )


@pytest.mark.parametrize("block_size", [3, 1000])
def test_contested_points_match_brute_force_search(spark, block_size):
    rng, rows = Random(8), []
    for second, teams, player_count in [
        (0, "a" * 60 + "bc", 300),
        (30, "abcdefgh", 300),
        (60, "ab", 2),
        (90, "a", 300),
    ]:
        for _ in range(300):
            position = [
                rng.choice([*range(-160, 161, 10), 1e20]) + rng.choice([0, 0, 0.25])
                for _ in range(3)
            ]
            rows.append(
                beat(
                    rng.choice(teams),
                    second,
                    *position,
                    player=str(rng.randrange(player_count)),
                )
            )
    rows += [
        beat(team, 120, x + n / 8, player=f"{team}{n}")
        for team, x in (("a", 0), ("b", 52))
        for n in range(40)
    ]
    flagged_rows = flag_contested(
        create_heartbeats_df(spark, rows), block_size=block_size
    ).collect()

    def is_contested_by(row, other):
        is_opponent = (
            row.point.team_id != other.point.team_id
            and row.point.player_id != other.point.player_id
        )
        return (
            row.event_datetime == other.event_datetime
            and is_opponent
            and dist(row.point[2:], other.point[2:]) <= 50
        )

    assert len(flagged_rows) == len({tuple(row.values()) for row in rows})
    assert [row.is_contested for row in flagged_rows] == [
        any(is_contested_by(row, other) for other in flagged_rows)
        for row in flagged_rows
    ]
    assert 0.1 < sum(row.is_contested for row in flagged_rows) / len(flagged_rows) < 0.9


def test_skips_pairwise_comparison_of_large_out_of_range_teams(spark):
    """A brute-force search would compare 4e10 pairs."""
    index_col = F.col("number")
    base_df = create_heartbeats_df(spark, [beat("a", 0)]).withColumn(
        "number", F.explode(F.sequence(F.lit(1), F.lit(200_000)))
    )
    column_exprs = {
        "position_x": (index_col % 2 * 90 + index_col % 10).cast("float"),
        "team_id": (index_col % 2).cast("string"),
    }
    teams_df = base_df.withColumns(
        column_exprs | {"player_id": index_col.cast("string")}
    ).drop("number")
    hotspots_df = map_hotspots(
        teams_df.union(create_heartbeats_df(spark, [beat("scout", 0, -48)]))
    )
    assert to_multiset(
        hotspots_df.select("cell_x", "heartbeat_count", "contested_count")
    ) == to_multiset([(-50, 1, 1), (0, 100_000, 40_000), (90, 100_000, 0)])


def test_movement_profiles_match_hand_computed_values(spark):
    rows = [
        beat("a", 0),
        beat(None, 10, 3, 4),
        beat("a", 10, 3, 9),
        beat("a", 100, None),
        beat("a", 190, 3, 4, 90),
    ]
    rows += [
        beat("a", 370.000001, 99),
        beat("a", 0, session="other"),
        beat("a", 0, player="idle"),
    ]
    assert to_multiset(
        player_movement_profiles(create_heartbeats_df(spark, rows * 2))
    ) == to_multiset(
        [("p", 2, 2, 95.0, 190.0, 0.5, 0.5), ("idle", 1, 0, 0.0, 0.0, None, None)]
    )


def test_movement_steps_are_preserved_across_time_slices(spark):
    profiles_df = player_movement_profiles(
        create_heartbeats_df(
            spark, [beat("a", 180 * step, step) for step in range(500)]
        )
    )
    assert profiles_df.first()[2:5] == (499, 499.0, 499 * 180.0)
    assert "hashpartitioning(slice" in get_physical_plan(profiles_df)
