from datetime import date
from random import Random

import pytest

from playtrace import schemas
from playtrace.operators import encounters, marts
from playtrace.operators.heartbeats import team_centroids
from tests.rows import timestamp_at, to_multiset, beat, create_df

# Position of the second team, with the first at the origin: close, far, boundary (at the threshold), null.
POSITIONS = {"C": (10, 0), "F": (90, 0), "B": (30, 40), "N": (None, 0)}

# Each case holds the input ticks (position code and second), expected mart windows and expected strict windows.
CASES = {
    "never close": ("F0 F30 F60", "0-240", ""),
    "always close": ("C0 C30 C60", "0-240", "0-240"),
    "approach, then leave": ("F0 C30 C60 F90 F120", "0-180 30-300", "30-240"),
    "brief separation": ("C0 F30 C60", "0-210 60-240", "0-240"),
    "long gap between close ticks": ("C0 C300", "0-480", "0-180 300-480"),
    "long gap, close to far": ("C0 F300", "0-480", "0-180"),
    "long gap between far ticks": ("C0 F30 F240", "0-210 240-420", "0-180"),
    "far gap equal to the cooldown": ("F0 F180", "0-360", ""),
    "close gap equal to the cooldown": ("C0 C180", "0-360", "0-360"),
    "distance equal to the threshold": ("F0 B30", "0-180 30-210", "30-210"),
    "null distance": ("N0 C30", "0-180 30-210", "30-210"),
    "close for days": (
        "C0 C90000 C200000 F300000",
        "0-300180",
        "0-180 90000-90180 200000-200180",
    ),
}


def build_centroids(spark, timelines):
    rows = []
    for session, ticks in timelines.items():
        for position, second in ticks:
            rows += [
                beat("t9", second, session=session),
                beat("t10", second, *POSITIONS[position], session=session),
            ]
    return team_centroids(create_df(spark, schemas.HEARTBEAT_FEED, rows))


def parse_ticks(text):
    return [(tick[0], int(tick[1:])) for tick in text.split()]


@pytest.mark.parametrize(
    ("operator", "column"),
    [(encounters.encounter_windows, 1), (encounters.strict_encounter_windows, 2)],
)
def test_encounter_windows_match_hand_computed_cases(spark, operator, column):
    centroids_df = build_centroids(
        spark, {name: parse_ticks(case[0]) for name, case in CASES.items()}
    )
    expected = [
        (name, "t10", "t9", *(timestamp_at(int(bound)) for bound in window.split("-")))
        for name, case in CASES.items()
        for window in case[column].split()
    ]
    assert to_multiset(operator(centroids_df)) == to_multiset(expected)


@pytest.fixture(scope="module")
def long_timeline():
    """Generate ticks spanning many hours, so that windows must be merged across time buckets."""
    rng, second, ticks = Random(5), 0, []
    for _ in range(1500):
        second += rng.choice([30] * 20 + [0.25, 45, 46, 4000])
        ticks.append((rng.choice("CCBFF"), second))
    return ticks


def test_long_timeline_matches_sequential_reference(spark, long_timeline):
    cooldown = 45
    mart_spans = []
    strict_spans = []
    was_close = None
    for position, second in long_timeline:
        is_close = position == "C"
        if was_close or (
            mart_spans and not is_close and second - mart_spans[-1][1] <= cooldown
        ):
            mart_spans[-1][1] = second
        else:
            mart_spans.append([second, second])
        if is_close and strict_spans and second - strict_spans[-1][1] <= cooldown:
            strict_spans[-1][1] = second
        elif is_close:
            strict_spans.append([second, second])
        was_close = is_close

    centroids_df = build_centroids(spark, {"s": long_timeline})
    spans_by_operator = {
        encounters.encounter_windows: mart_spans,
        encounters.strict_encounter_windows: strict_spans,
    }
    for operator, spans in spans_by_operator.items():
        expected = [
            ("s", "t10", "t9", timestamp_at(first), timestamp_at(last + cooldown))
            for first, last in spans
        ]
        assert to_multiset(
            operator(centroids_df, threshold=49, cooldown_seconds=cooldown)
        ) == to_multiset(expected)


def test_previous_tick_is_found_across_time_buckets(spark, long_timeline):
    distances_df = encounters.team_pair_distances(
        build_centroids(spark, {"s": long_timeline})
    )
    flags_df = encounters.proximity_flags(distances_df)
    states = [
        (position != "F", timestamp_at(second)) for position, second in long_timeline
    ]
    expected = [(*curr, *prev) for curr, prev in zip(states, [(None, None), *states])]
    actual_df = flags_df.select(
        "is_close", "event_datetime", "prev_is_close", "prev_event_datetime"
    )
    assert to_multiset(actual_df) == to_multiset(expected)


def test_unmatched_teams_and_null_join_keys_produce_no_pairs(spark):
    rows = [
        *(beat(team, 0, session="lone") for team in ("a", None)),
        *(beat(team, 0, session=None) for team in "ab"),
        *(beat(team, None, session="untimed") for team in "ab"),
        beat("a", 0, session="off by a microsecond"),
        beat("b", 1e-6, session="off by a microsecond"),
    ]
    centroids_df = team_centroids(create_df(spark, schemas.HEARTBEAT_FEED, rows))
    assert encounters.team_pair_distances(centroids_df).isEmpty()


def test_zero_cooldown_drops_single_tick_windows(spark):
    windows_df = encounters.encounter_windows(
        build_centroids(spark, {"s": parse_ticks("F0 C30 C60")}), 50, 0
    )
    assert to_multiset(windows_df) == to_multiset(
        [("s", "t10", "t9", timestamp_at(30), timestamp_at(60))]
    )


def test_marts_count_overlaps_twice_and_do_not_split_at_midnight(spark):
    last_minute = 12 * 3600 - 60
    windows = [
        ("s", "a", "b", timestamp_at(last_minute), timestamp_at(last_minute + 180)),
        (
            "s",
            "a",
            "b",
            timestamp_at(last_minute + 30),
            timestamp_at(last_minute + 300),
        ),
        ("s", "a", "c", timestamp_at(0.9), timestamp_at(1.1)),
    ]
    summary_df = marts.encounter_summary_daily(
        create_df(spark, schemas.ENCOUNTERS, windows)
    )
    day = date(2025, 6, 1)
    assert to_multiset(summary_df) == to_multiset(
        [("s", "a", "b", day, 2, 450), ("s", "a", "c", day, 1, 1)]
    )
    assert to_multiset(marts.session_close_encounters_daily(summary_df)) == to_multiset(
        [("s", day, 3, 451)]
    )
