from datetime import date, datetime, timedelta

from playtrace import schemas
from playtrace.operators import engagement, players, purchases
from tests.rows import to_multiset, create_df, purchase

MONDAY = date(2025, 6, 2)


def day(offset):
    return MONDAY + timedelta(days=offset)


def create_signons_df(spark, **days_by_player):
    rows = [
        (player, day(offset))
        for player, offsets in days_by_player.items()
        for offset in offsets
    ]
    return create_df(
        spark, schemas.SIGNONS, [*rows, *rows, (None, MONDAY), ("undated", None)]
    )


def test_rolling_windows_include_current_day_and_expire_players_at_boundary(spark):
    rolling_df = engagement.rolling_active_players(
        create_signons_df(spark, a=[0], b=[0, 6, 7, 29, 30])
    )
    assert to_multiset(rolling_df) == to_multiset(
        [
            (day(0), 2, 2, 2, 1.0),
            (day(6), 1, 2, 2, 0.5),
            (day(7), 1, 1, 2, 0.5),
            (day(29), 1, 1, 2, 0.5),
            (day(30), 1, 1, 1, 1.0),
        ]
    )


def test_growth_and_retention_across_an_empty_week(spark):
    signons_df = create_signons_df(spark, a=[0, 7, 21], b=[6], c=[27])
    assert to_multiset(engagement.player_growth_weekly(signons_df)) == to_multiset(
        [
            (day(0), 2, 2, 0, 0, 0),
            (day(7), 1, 0, 1, 0, 1),
            (day(14), 0, 0, 0, 0, 1),
            (day(21), 2, 1, 0, 1, 0),
        ]
    )
    assert to_multiset(engagement.retention_cohorts(signons_df)) == to_multiset(
        [
            (day(0), 0, 2, 2, 1.0),
            (day(0), 1, 2, 1, 0.5),
            (day(0), 3, 2, 1, 0.5),
            (day(21), 0, 1, 1, 1.0),
        ]
    )


def test_longer_suffix_produces_smaller_rosters(spark):
    rosters_df = players.daily_rosters(
        create_signons_df(spark, b11=[0], a11=[0], a21=[0]), suffix_length=2
    )
    assert to_multiset(rosters_df) == to_multiset(
        [(MONDAY, "11", 2, "a11,b11"), (MONDAY, "21", 1, "a21")]
    )


def test_overlapping_subscriptions_count_subscriber_once_and_clamp_expiry_to_month_end(
    spark,
):
    subscriptions = [
        purchase(
            f"t{start_day}",
            "a",
            datetime(2025, 1, start_day),
            is_recurring=True,
            billing_cycle="M",
        )
        for start_day in (20, 31)
    ]
    transactions_df = create_df(
        spark,
        schemas.TRANSACTIONS,
        [*subscriptions, purchase("last", "b", datetime(2025, 4, 1))],
    )
    active_dates = [date(2025, 1, 20) + timedelta(days=offset) for offset in range(39)]
    assert active_dates[-1] == date(2025, 2, 27)
    expected = [
        (dt, "M", 2 if date(2025, 1, 31) <= dt < date(2025, 2, 20) else 1, 1)
        for dt in active_dates
    ]
    assert to_multiset(
        purchases.active_subscriptions_daily(transactions_df)
    ) == to_multiset(expected)
