"""Tests for the built-in queries using small inputs and hand-computed expected results."""

from datetime import date

import numpy as np
import pytest

from playtrace.operators.rfm import buyer_personas
from playtrace.queries import engagement, marts, positions, purchases, quality
from playtrace.schemas import DOUBLE, LONG, TEXT, columns
from playtrace.sources.logs import LOG_SCHEMAS
from tests.rows import (
    timestamp_at,
    to_multiset,
    beat,
    append_log_file,
    make_document_json,
    make_fact,
    create_df,
    purchase,
    upload,
)

DAY, MIDNIGHT = 86_400, 12 * 3600
SUNDAY = date(2025, 6, 1)
MONDAY = date(2025, 6, 2)
WEEK_BEFORE = date(2025, 5, 26)


@pytest.fixture
def answer(spark, tmp_path):
    """Return a function that runs a query and collects its rows in order. Unspecified logs are empty."""

    def run_query(query, **rows_by_log):
        for log_name in LOG_SCHEMAS:
            append_log_file(tmp_path, log_name, rows_by_log.get(log_name, []))
        return [
            tuple(row.values())
            for row in query(spark, str(tmp_path)).toArrow().to_pylist()
        ]

    return run_query


def when(seconds):
    return timestamp_at(seconds).isoformat()


def product(product_id, sku, product_type, is_recurring=True, billing_cycle="M"):
    return (
        product_id,
        sku,
        "name",
        "Premium",
        99.0,
        product_type,
        is_recurring,
        billing_cycle,
        None,
        None,
    )


def test_spend_tiers(answer):
    prices = {
        "ten": [10.0, None],
        "dear": [10.01],
        "often": [0.1, 0.2, -0.3],
        "absent": [1.0],
    }
    transactions = [
        purchase(f"{player}{i}", player, when(0), price)
        for player in prices
        for i, price in enumerate(prices[player])
    ]
    transactions += [
        purchase("x", "idle", "2025-06-01T23:00:00-02:00"),
        purchase("y", "idle", "n/a"),
    ]
    signons = [
        (player, "2025-06-01")
        for player in ("ten", "ten", "dear", "often", "idle", None)
    ] + [("absent", "n/a")]
    assert to_multiset(
        answer(
            purchases.spend_tiers, event_signons=signons, event_transaction=transactions
        )
    ) == to_multiset(
        [
            ("ten", SUNDAY, 2, 10.0, "minnow"),
            ("dear", SUNDAY, 1, 10.01, "whale"),
            ("often", SUNDAY, 3, 0.0, "whale"),
            ("idle", SUNDAY, 0, 0.0, "no_purchase"),
        ]
    )


def test_normalize_billing(answer):
    products = [
        product(1, "A", "Skin"),
        product(2, "A", "BATTLEPASS", None, "Y"),
        product(3, "B", "Emote"),
    ]
    transactions = [
        purchase(str(sku), "p", None, 5.0, purchase_item=sku, currency="EUR")
        for sku in ("A", "B", "a", None)
    ]
    products.append(product(4, None, "Skin"))
    actual = answer(
        purchases.normalize_billing,
        dim_products=products,
        event_transaction=transactions,
    )
    assert to_multiset(actual) == to_multiset(
        [
            ("A", "p", "A", 2, 5.0, "USD", None, "Y", "BATTLEPASS"),
            ("B", "p", "B", 3, 5.0, "USD", False, "", "Emote"),
            ("a", "p", "a", None, 5.0, "USD", False, "", None),
            ("None", "p", None, None, 5.0, "USD", False, "", None),
        ]
    )


def test_product_revenue_ties_share_a_rank(answer):
    sales = [("A", "p", 1.0), ("A", "p", 2.0), ("B", None, 3.0), ("?", "q", None)]
    transactions = [
        purchase(str(i), player, when(0), price, purchase_item=sku)
        for i, (sku, player, price) in enumerate(sales)
    ]
    products = [product(1, "A", "Skin"), product(2, "B", "Emote")]
    assert to_multiset(
        answer(
            purchases.product_revenue_monthly,
            dim_products=products,
            event_transaction=transactions,
        )
    ) == to_multiset(
        [
            (SUNDAY, 1, "Skin", "Premium", 2, 1, 3.0, 1),
            (SUNDAY, 2, "Emote", "Premium", 1, 0, 3.0, 1),
            (SUNDAY, None, None, None, 1, 1, 0.0, 3),
        ]
    )


def test_buyer_is_assigned_first_matching_persona(spark):
    rfm_segments = [
        "High High High",
        "Low Low High",
        "High Low Low",
        "Medium High Low",
        "Low Low Low",
        "High Medium High",
    ]
    schema = columns(
        r_segment=TEXT, f_segment=TEXT, m_segment=TEXT, frequency=LONG, monetary=DOUBLE
    )
    personas_df = buyer_personas(
        create_df(
            spark, schema, [(*segments.split(), 2, 0.1) for segments in rfm_segments]
        )
    )
    single_buyer_personas = [
        (name, 1, 2, 0.1) for name in ("loyal", "at_risk", "new", "regular")
    ]
    assert to_multiset(personas_df) == to_multiset(
        [*single_buyer_personas, ("low_value", 2, 4, 0.2)]
    )


def test_session_facts(answer):
    first_document = make_document_json(
        "s",
        [beat("t", 0), beat("t", 0), beat("t", 30), beat("t", None, player="q")],
        end=60,
    )
    second_document = make_document_json(
        "other", [beat("t", 60), beat("t", 60, player=None)], end=90
    )
    actual = answer(
        marts.session_facts,
        event_session=[upload("1", first_document), upload("2", second_document)],
        fact_session=[make_fact("p", None, 2, None)] * 2,
        dim_players=[("p", "FR"), ("q", None)],
    )
    assert to_multiset(actual) == to_multiset(
        [
            ("s", "p", timestamp_at(90), "FR", 90, 4, None),
            ("s", "q", timestamp_at(90), "Unknown", 0, None, None),
        ]
    )


PLAY_FACTS = [make_fact("p", when(0), length=100)] * 2 + [
    make_fact("q", when(0), length=400),
    make_fact("p", when(DAY), length=None),
]


@pytest.mark.parametrize(
    ("query", "expected"),
    [
        (
            marts.average_playtime,
            [(SUNDAY, 2, 3, 600, 300.0, 200.0), (MONDAY, 1, 1, None, None, None)],
        ),
        (
            lambda spark, log_dir: marts.player_day_playtime(spark, log_dir, SUNDAY),
            [("p", SUNDAY, 200)],
        ),
        (
            marts.active_players,
            [("day", SUNDAY, 2), ("day", MONDAY, 1)]
            + [("week", WEEK_BEFORE, 2), ("week", MONDAY, 1), ("month", SUNDAY, 2)],
        ),
    ],
    ids=["average", "one player", "active"],
)
def test_play_time_and_active_players(answer, query, expected):
    assert to_multiset(
        answer(
            query,
            fact_session=[*PLAY_FACTS, make_fact(None, when(0)), make_fact("r", "n/a")],
        )
    ) == to_multiset(expected)


@pytest.mark.parametrize(
    ("query", "expected"),
    [
        (marts.top_country_per_week, [(WEEK_BEFORE, "US", 5.0)]),
        (
            quality.check_references,
            [("us", WEEK_BEFORE, 5.0), (None, WEEK_BEFORE, 9.0)],
        ),
    ],
    ids=["top country", "not on sale"],
)
def test_country_comparison_is_case_sensitive(answer, query, expected):
    transactions = [
        purchase(player, player, when(0), price)
        for player, price in {"p": 5.0, "q": 5.0, "r": 9.0}.items()
    ]
    players = [("p", "us"), ("q", "US"), ("r", None)]
    assert to_multiset(
        answer(
            query,
            event_transaction=transactions,
            dim_players=players,
            dim_countries=[("US",)],
        )
    ) == to_multiset(expected)


def test_exposure_includes_window_start_and_excludes_window_end(answer):
    heartbeats = [beat("a", second) for second in (99.999, 100, 100, 279.999, 280)] + [
        beat("b", 100, 50, player="q")
    ]
    actual = answer(
        positions.player_encounter_exposure,
        player_heartbeats=[*heartbeats, beat("c", 100, -50.5, player="r")],
        fact_session=[make_fact("p", None, 3, 1)],
    )
    assert to_multiset(actual) == to_multiset(
        [
            ("s", "p", 4, 2, 3, 1),
            ("s", "q", 1, 1, None, None),
            ("s", "r", 1, 0, None, None),
        ]
    )


def make_two_team_heartbeats(session_id, distance_by_second):
    return [
        beat(team, second, x * (team == "b"), session=session_id)
        for second, x in distance_by_second.items()
        for team in "ab"
    ]


def test_encounter_definition_gap(answer):
    heartbeats = make_two_team_heartbeats("s", {0: 90, 30: 10, 60: 90, 90: 10})
    assert answer(positions.encounter_definition_gap, player_heartbeats=heartbeats) == [
        (SUNDAY, 3, 1, 570, 240, 1)
    ]


def test_encounters_in_date_range_are_sorted_by_day_then_session(answer):
    heartbeats = make_two_team_heartbeats(
        "begun in May", {-DAY: 10, 0: 10}
    ) + make_two_team_heartbeats("July", {30 * DAY: 10})
    heartbeats += (
        make_two_team_heartbeats("z", {0: 90, 30: 10})
        + make_two_team_heartbeats("a", {DAY: 10})
        + make_two_team_heartbeats("m", {0: 10})
    )
    expected = [("m", SUNDAY, 1), ("z", SUNDAY, 2), ("a", MONDAY, 1)]
    assert (
        answer(positions.session_encounters_between, player_heartbeats=heartbeats)
        == expected
    )


MOVEMENT_HEARTBEATS = [
    beat("t", 90, 1, session="d"),
    beat("t", 0, 2, session="d"),
    beat(None, 0.9, 3, session="b", player=None),
    beat("t", 1.1, 4, session="b"),
    beat("t", None, 5, session="b"),
    beat("t", 5, 6, session="c"),
    beat("t", 5, 8, session="a", player="q"),
    beat("t", 5, 7, session="a"),
    beat("t", None, session=None),
]


def test_session_durations(answer):
    assert to_multiset(
        answer(positions.session_durations, player_heartbeats=MOVEMENT_HEARTBEATS)
    ) == to_multiset(
        [
            ("a", timestamp_at(5), timestamp_at(5), 0),
            ("b", timestamp_at(0.9), timestamp_at(1.1), 1),
            ("c", timestamp_at(5), timestamp_at(5), 0),
            ("d", timestamp_at(0), timestamp_at(90), 90),
        ]
        + [(None, None, None, None)]
    )


@pytest.mark.parametrize(
    ("query", "xs"),
    [
        (positions.longest_session_paths, [7, 8, 4, 5, 3, 2, 1]),
        (positions.team_paths, [7.5, 4, 5, 3, 6]),
    ],
)
def test_paths_are_sorted_in_plotting_order_with_nulls_last(answer, query, xs):
    assert [
        row[3] for row in answer(query, player_heartbeats=MOVEMENT_HEARTBEATS)
    ] == xs


def test_path_endpoints(answer):
    heartbeats = [
        beat("t", 0, 4),
        beat("t", 0, 2),
        beat("t", 30, 9, player=None),
        beat("t", 60, None),
    ]
    assert to_multiset(
        answer(positions.path_endpoints, player_heartbeats=heartbeats)
    ) == to_multiset(
        [
            ("s", "player", "p", timestamp_at(0), 2, 0, 0, timestamp_at(0), 4, 0, 0),
            ("s", "team", "t", timestamp_at(0), 3, 0, 0, timestamp_at(30), 9, 0, 0),
        ]
    )


def test_only_out_of_bounds_positions_are_flagged_as_clipped(answer):
    heartbeats = [
        beat("t", 0, 100, 0.0625),
        beat("t", 0, None, -100.5),
        beat("t", 0, None),
    ]
    assert to_multiset(
        row[4:]
        for row in answer(positions.clamp_positions, player_heartbeats=heartbeats)
    ) == to_multiset(
        [
            (100, float(np.float32(0.062)), 0, False),
            (None, -100, 0, True),
            (None, 0, 0, False),
        ]
    )


def test_flags_invalid_heartbeats(answer):
    heartbeats = [
        beat("t", 0, 100, -100),
        beat("t", 0, None),
        beat("t", -200 * DAY, 100.5),
        beat("t", None),
    ]
    assert to_multiset(
        row[7:]
        for row in answer(quality.check_heartbeat_rows, player_heartbeats=heartbeats)
    ) == to_multiset([(True, False, False), (False, True, True), (True, False, False)])


def test_flags_duplicate_heartbeats(answer):
    heartbeats = [
        beat("t", 0),
        beat("t", 0, delay=9),
        beat("t", 1e-6),
        beat("t", None),
        beat("u", None),
        beat("u", None),
    ]
    expected = [("s", "p", timestamp_at(0), 2, 1), ("s", "p", None, 3, 2)]
    assert to_multiset(
        answer(quality.check_unique_combination, player_heartbeats=heartbeats)
    ) == to_multiset(expected)


def test_flags_activity_without_heartbeats(answer):
    actual = answer(
        quality.check_activity_has_heartbeats,
        fact_session=[*PLAY_FACTS, make_fact(None, when(0))],
        player_heartbeats=[beat("t", MIDNIGHT - 1), beat("t", 0, player=None)],
        event_session=[
            upload("1", make_document_json("x", [beat("t", 0, player="q")]))
        ],
    )
    assert to_multiset(actual) == to_multiset([("p", MONDAY, 1), (None, SUNDAY, 1)])


def test_flags_match_rule_violations(answer):
    valid_heartbeats = [
        beat(team, second, session="fair", player=team)
        for team in "abcde"
        for second in (0, 1800.9)
    ]
    unbalanced_heartbeats = [beat("a", 0.9, player=player) for player in "ppqr"] + [
        beat(team, None, player=None) for team in "cdef"
    ]
    actual = answer(
        quality.check_match_rules,
        player_heartbeats=[
            *valid_heartbeats,
            *unbalanced_heartbeats,
            beat(None, 0, player="q"),
            beat("a", 0, session=None),
        ],
        event_session=[upload("1", make_document_json("x", [beat("b", 1801)]))],
        fact_session=[
            make_fact("p", None, 1, 2),
            make_fact("p", None, None, 2),
            make_fact("p", None, 7, session=None),
        ],
    )
    expected_violations = {
        "score_balance": -3,
        "team_count": 6,
        "team_size": 3,
        "team_imbalance": 2,
        "team_switchers": 1,
    }
    assert to_multiset(actual) == to_multiset(
        ("s", *entry) for entry in (expected_violations | {"duration": 1801}).items()
    )


def test_peak_concurrency(answer):
    ticks_by_player = {
        "p": [10, 10, 25, MIDNIGHT - 10],
        "leaves as q joins": [0.5],
        "q": [30.5, MIDNIGHT + 20],
        "gone by midnight": [MIDNIGHT - 30],
        None: [15],
    }
    heartbeats = [
        beat("t", second, player=player)
        for player in ticks_by_player
        for second in ticks_by_player[player]
    ]
    expected = [
        (SUNDAY, 4, 2, timestamp_at(10)),
        (MONDAY, 2, 1, timestamp_at(MIDNIGHT)),
    ]
    assert to_multiset(
        answer(positions.peak_concurrency_daily, player_heartbeats=heartbeats)
    ) == to_multiset(expected)


@pytest.mark.parametrize(
    ("query", "expected"),
    [
        (positions.feed_lateness_daily, (SUNDAY, 4, 1, 2, 3, 4)),
        (positions.feed_volume_monthly, (SUNDAY, 4, 1, 3, 1_333_334)),
    ],
)
def test_feed_lateness_and_volume_metrics(answer, query, expected):
    heartbeats = [
        beat("t", 0, player=player, delay=delay)
        for player, delay in zip("ppqr", (60, 60.5, 601, 3601))
    ]
    assert answer(query, player_heartbeats=heartbeats) == [expected]


@pytest.mark.parametrize(
    ("query", "expected"),
    [
        (engagement.signon_funnel_daily, [(SUNDAY, 3, 2, 2, 1)]),
        (
            engagement.player_lifecycle,
            [
                ("p", "US", SUNDAY, SUNDAY, 1, 3, 3, 2, 1.5, 2, 2, 0.3),
                ("idle", None, None, None, 0, 0, 0, 0, None, 0, 0, 0),
            ],
        ),
        (
            engagement.country_engagement_monthly,
            [
                ("US", date(2025, 5, 1), 1, 1, 0, 600, 0.0, 0.0),
                ("US", SUNDAY, 1, 1, 1, 600, 0.1, 0.1),
                ("Unknown", SUNDAY, 2, 1, 1, 600, 5.0, 2.5),
            ],
        ),
    ],
    ids=["funnel", "lifecycle", "countries"],
)
def test_engagement_queries_combine_signons_sessions_and_transactions(
    answer, query, expected
):
    transactions = [
        purchase("1", "p", when(1), 0.1),
        purchase("2", "p", None, 0.2),
        purchase("3", "q", when(0)),
    ]
    actual = answer(
        query,
        dim_players=[("p", "US"), ("idle", None)],
        event_signons=[(player, "2025-06-01") for player in "ppqr"],
        fact_session=[
            make_fact("p", when(-DAY), 1, 2),
            make_fact("p", when(0), 1),
            make_fact("p", "n/a", 1),
            make_fact("q", when(0)),
        ],
        event_transaction=transactions,
    )
    assert to_multiset(actual) == to_multiset(expected)
