from datetime import date, datetime

from playtrace import schemas
from playtrace.operators import analysis, marts
from playtrace.operators.players import enrich_country
from tests.rows import to_multiset, make_fact, create_df, purchase

JUNE = date(2025, 6, 1)


def create_facts_df(spark, *rows):
    return create_df(spark, schemas.FACTS, rows)


def test_streaks_reset_each_month_and_span_countries(spark):
    month_boundary_days = [(1, 29), (1, 30), (1, 30), (1, 31), (2, 1), (2, 2), (2, 4)]
    facts_df = create_facts_df(
        spark,
        *(make_fact("a", datetime(2025, *day)) for day in month_boundary_days),
        *(
            make_fact("b", datetime(2025, 3, day), country=code)
            for day, code in enumerate(["US", "FR", "US"], 1)
        ),
        *(make_fact("c", datetime(2024, 2, day)) for day in range(1, 30)),
        *[make_fact("d", None)] * 2,
    )
    assert to_multiset(marts.player_consecutive_days_monthly(facts_df)) == to_multiset(
        [
            ("a", date(2025, 1, 1), "US", 3),
            ("a", date(2025, 2, 1), "US", 2),
            ("b", date(2025, 3, 1), "US", 2),
            ("b", date(2025, 3, 1), "FR", 1),
            ("c", date(2024, 2, 1), "US", 29),
            ("d", None, "US", 1),
        ]
    )


def test_daily_lifetime_and_latest_kill_death_ratios_differ(spark):
    first_day = datetime(2025, 6, 1)
    second_day = datetime(2025, 6, 2)
    facts_df = create_facts_df(
        spark,
        make_fact("a", first_day, 7, 5),
        make_fact("a", first_day, 1, 1),
        make_fact("a", second_day, 4, 0),
    )
    daily_df = marts.player_activity_daily(facts_df)
    assert to_multiset(daily_df) == to_multiset(
        [("a", JUNE, 1200, 2, 8, 6, 1.33), ("a", second_day.date(), 600, 1, 4, 0, None)]
    )
    assert to_multiset(marts.player_stats_lifetime(facts_df)) == to_multiset(
        [("US", "a", 12, 6, 2.0, first_day, second_day)]
    )
    assert to_multiset(analysis.latest_kill_death_ratio(daily_df)) == to_multiset(
        [("a", second_day.date(), None)]
    )


def test_country_marts_use_home_country_and_drop_unmatched_players(spark):
    facts_df = create_facts_df(
        spark,
        *(
            make_fact(player_id, datetime(2025, 6, 9), country="US")
            for player_id in ("a", "stranger")
        ),
    )
    players_df = create_df(spark, schemas.PLAYERS, [("a", "FR")])
    assert to_multiset(
        marts.country_monthly_playtime(facts_df, players_df)
    ) == to_multiset([("FR", JUNE, 600)])
    enriched_df = enrich_country(facts_df.select("player_id"), players_df)
    assert to_multiset(enriched_df) == to_multiset(
        [("a", "FR"), ("stranger", "Unknown")]
    )


def test_revenue_weeks_start_on_monday(spark):
    price_by_day = {1: 0.1, 5: 0.2, 6: 5.0}
    purchases = [
        purchase(f"t{day}", "a", datetime(2025, 1, day), price)
        for day, price in price_by_day.items()
    ]
    revenue_df = marts.country_weekly_revenue(
        create_df(spark, schemas.TRANSACTIONS, purchases),
        create_df(spark, schemas.PLAYERS, [("a", "FR")]),
    )
    assert to_multiset(revenue_df) == to_multiset(
        [("FR", date(2024, 12, 30), 0.3), ("FR", date(2025, 1, 6), 5.0)]
    )


def test_report_breaks_ties_ignores_nulls_and_filters_by_player(spark):
    monday = date(2025, 6, 2)
    next_monday = date(2025, 6, 9)
    july = date(2025, 7, 1)
    activity = [
        ("a", monday, 60, 1, 1, 2, 0.5),
        ("b", next_monday, 90, 1, 3, 1, 3.0),
        (None, next_monday),
    ]
    streaks = [("b", JUNE, None, 9), ("b", JUNE, "US", 2), ("b", july, "US", 2)]
    playtime = [
        ("US", JUNE, 5),
        ("FR", JUNE, 5),
        ("BR", JUNE, None),
        (None, JUNE, 99),
        ("US", july, 99),
    ]
    revenue = [("US", next_monday, 7.0), ("US", monday, 7.0), ("US", None, 99.0)]
    report_df = analysis.analysis_report(
        create_df(spark, schemas.PLAYER_ACTIVITY, activity),
        create_df(spark, schemas.PLAYER_STREAKS, streaks),
        create_df(spark, schemas.COUNTRY_PLAYTIME, playtime),
        create_df(spark, schemas.COUNTRY_REVENUE, revenue),
        day=monday,
        month=JUNE,
        player_id="b",
    )
    assert to_multiset(report_df) == to_multiset(
        [
            ("peak_week", None, monday, 1.0),
            ("top_country_playtime", "FR", JUNE, 5.0),
            ("top_revenue_week", "US", monday, 7.0),
            ("latest_ratio", "b", next_monday, 3.0),
            ("best_streak", "b", JUNE, 2.0),
        ]
    )
