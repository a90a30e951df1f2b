"""Tests that each data quality rule and check reports exactly the injected violations."""

from datetime import date, datetime, timedelta

import pytest

from playtrace import schemas
from playtrace.quality import reconciliation, rules, suites, telemetry
from playtrace.schemas import FLAG, INT, TEXT, TIME
from tests.rows import (
    START,
    timestamp_at,
    to_multiset,
    beat,
    make_fact,
    create_df,
    purchase,
)


def test_rule_counts_match_violations_and_value_rules_ignore_nulls(spark):
    df = create_df(
        spark,
        schemas.columns(code=TEXT, size=INT),
        [("A1", 0), ("A1", 10), ("a1", -1), ("A1\n", 11), (None, None), (None, None)],
    )
    expected = [
        (*rules.not_null("code"), 2),
        (rules.unique("code"), 1),
        (rules.unique_combination("code", "size"), 1),
        (rules.accepted_values("code", ["A1", None]), 2),
        (rules.pattern("code", r"A\d|B"), 2),
        (rules.in_range("size", 0, 10), 2),
        (rules.SizeRule("code", 7), 1),
        (rules.SizeRule("size", 1, 6), 0),
    ]
    results = rules.rule_results(df, [rule for rule, _ in expected])
    assert to_multiset(results) == to_multiset(
        (rule.column, rule.name, count, count == 0) for rule, count in expected
    )
    assert [rule.violations(df).count() for rule, _ in expected] == [
        count for _, count in expected
    ]


def test_billing_rule(spark):
    rows = [
        (recurring, cycle)
        for recurring in (True, False, None)
        for cycle in ("M", "m", "", None)
    ]
    df = create_df(spark, schemas.columns(is_recurring=FLAG, billing_cycle=TEXT), rows)
    expected = [(True, "m"), (True, ""), (True, None), (False, "M"), (False, "m")]
    assert to_multiset(rules.billing().violations(df)) == to_multiset(expected)


def test_suites_detect_build_invariant_violations(spark):
    february = date(2024, 2, 1)
    tables = {
        "stage_encounters": create_df(
            spark,
            schemas.ENCOUNTERS,
            [
                ("s", "a", "b", timestamp_at(0.1), timestamp_at(0.9)),
                ("s", "a", "b", timestamp_at(0.9), timestamp_at(1.1)),
            ],
        ),
        "player_consecutive_days_monthly": create_df(
            spark,
            schemas.PLAYER_STREAKS,
            [("a", february, "US", days) for days in (0, 29, 30)],
        ),
        "country_monthly_playtime": create_df(
            spark, schemas.COUNTRY_PLAYTIME, [("US", february, -1)]
        ),
        "country_weekly_revenue": create_df(
            spark, schemas.COUNTRY_REVENUE, [("US", february, 0.0)]
        ),
    }
    results = suites.suite_results(tables)
    assert to_multiset(
        results.filter("not passed").select("table_name", "rule", "failures")
    ) == to_multiset(
        [
            ("stage_encounters", "positive_duration", 1),
            ("player_consecutive_days_monthly", "in_range", 1),
            ("player_consecutive_days_monthly", "within_month", 1),
            ("player_consecutive_days_monthly", "unique_combination", 1),
            ("country_monthly_playtime", "in_range", 1),
        ]
    )
    passing_tables = rules.summarize_by_table(results).filter("passed")
    assert to_multiset(passing_tables) == to_multiset(
        [("country_weekly_revenue", 4, 0, 0, True)]
    )


def test_suites_define_125_rules_for_15_tables(spark):
    assert len(suites.SUITES) == 15
    assert sum(len(suite()) for suite in suites.SUITES.values()) == 125


@pytest.mark.parametrize(
    ("age", "status"),
    [
        (-5, "pass"),
        (90_000, "pass"),
        (90_001, "warn"),
        (172_800, "warn"),
        (172_801, "error"),
    ],
)
def test_freshness_thresholds(spark, age, status):
    df = create_df(
        spark,
        schemas.columns(seen=TIME),
        [(timestamp_at(0.9),), (timestamp_at(-60),), (None,)],
    )
    result = reconciliation.check_freshness(df, "seen", START + timedelta(seconds=age))
    assert to_multiset(result) == to_multiset([(timestamp_at(0.9), age, status)])


def test_revenue_check_has_one_cent_tolerance_and_reports_unmatched_rows(spark):
    week = date(2025, 6, 2)
    paid_at = datetime(2025, 6, 3)
    mart = create_df(
        spark,
        schemas.COUNTRY_REVENUE,
        [("US", week, 5.01), ("FR", week, 5.02), ("DE", week, None)],
    )
    players = create_df(spark, schemas.PLAYERS, [("us", "US"), ("fr", "FR")])
    transactions = create_df(
        spark,
        schemas.TRANSACTIONS,
        [purchase(player, player, paid_at) for player in ("us", "fr", "new")],
    )
    assert to_multiset(
        reconciliation.check_revenue(mart, transactions, players).drop("year_week")
    ) == to_multiset(
        [
            ("FR", 5.02, 5.0, "differs"),
            ("DE", 0.0, None, "one_sided"),
            (None, None, 5.0, "one_sided"),
        ]
    )


def test_cadence_expects_one_heartbeat_per_complete_interval(spark):
    durations = {"fits": 89, "short": 90, "silent": 30}
    facts = [
        make_fact(player, START, length=duration)
        for player, duration in durations.items()
    ]
    heartbeats = [
        beat("t", second, player=player)
        for player in ("fits", "short", "no fact")
        for second in (0, 30)
    ]
    result = reconciliation.check_heartbeat_cadence(
        create_df(spark, schemas.FACTS, facts),
        create_df(spark, schemas.HEARTBEAT_FEED, heartbeats),
    )
    assert to_multiset(result) == to_multiset(
        [("s", "short", 3, 2), ("s", "silent", 1, 0)]
    )


def test_category_share_bounds_are_exclusive(spark):
    df = create_df(
        spark, schemas.columns(tier=TEXT), [("a",), ("a",), ("b",), ("unlisted",)]
    )
    share_bounds = {"a": (0.4, 0.5), "b": (0.2, 0.3), "c": (0, 1)}
    shares = reconciliation.check_category_shares(df, "tier", share_bounds)
    assert to_multiset(shares) == to_multiset(
        [("a", 2, 0.5, False), ("b", 1, 0.25, True), ("c", 0, 0.0, False)]
    )


def test_spawn_check_uses_first_tick_and_minimum_distance(spark):
    positions = [
        ("a", 0, 2.25),
        ("a", 0, 2.5),
        ("b", 0, 2.75),
        ("c", 0, 3.75),
        ("late", 30, 2.5),
        (None, 0, 2.5),
    ]
    rows = [beat("t", second, x, player=player) for player, second, x in positions]
    feed = create_df(spark, schemas.HEARTBEAT_FEED, rows)
    assert to_multiset(telemetry.check_spawn_separation(feed)) == to_multiset(
        [("s", "a", "b", 0.25)]
    )


def test_duplicate_paths_match_on_order_and_length_but_not_timing(spark):
    paths = {
        "quick": (30, [1, 2, 3, 2]),
        "slow": (2500, [1, 2, 3, 2]),
        "reordered": (30, [1, 3, 2, 2]),
        "longer": (30, [1, 2, 3, 2, 2]),
        "idle": (30, [0.0, -0.0]),
    }
    rows = [
        beat("t", tick * interval, x, player=player)
        for player, (interval, path) in paths.items()
        for tick, x in enumerate(path)
    ]
    result = telemetry.check_movement(
        create_df(spark, schemas.HEARTBEAT_FEED, rows + rows[:2])
    )
    expected = [("quick", 4, False, 1), ("slow", 4, False, 1), ("idle", 2, True, 0)]
    assert to_multiset(result.drop("session_id")) == to_multiset(expected)
