"""Edge-case log data with many nulls, duplicates, ties and boundary values.

All data is synthetic, including the malformed documents and invalid timestamps.
"""

import json
from datetime import date, datetime, timedelta
from pathlib import Path
from random import Random

from tests.rows import (
    START,
    timestamp_at,
    beat,
    append_log_file,
    make_document_json,
    make_fact,
    purchase,
    upload,
)

SECONDS_PER_DAY = 86_400
CUTOFF_SECONDS = (datetime(2025, 7, 7, 18) - START).total_seconds()

PLAYER_COUNTRIES = {
    "00": None,
    "0042": "US",
    "42": "us",
    "": "BR ",
    "é𝔘": "",
    "p1": "Unknown",
    "p2": "US",
    "p3": "FR",
}
PLAYER_IDS = [*PLAYER_COUNTRIES, "stranger", None]
INVALID_TIMESTAMPS = [
    None,
    "",
    "n/a",
    "2025-02-30T10:00:00",
    "2025-06-01 10:00:00",
    "2025-06-01T24:00:00",
]
SKUS = [
    "SKU-1000",
    "SKU-1001",
    "SKU-1002",
    "sku-1000",
    "SKU-1000\n",
    "SKU-12",
    "SKU-١٢٣٤",
    None,
]
TRANSACTION_TYPES = ["BattlePass", "BATTLEPASS", "Emote", "Skin", "Bundle", "", None]

MALFORMED_DOCUMENTS = [
    "",
    "upload failed",
    "null",
    '[{"sessionId": "in-array", "heartbeats": [{"playerId": "p1"}]}]',
    '{"sessionId": "cut", "heartbeats": [{"playerId": "p1"}, {"playerId": "p',
    '{"sessionId": "unclosed", "heartbeats": [{"playerId": "p1"}]',
    '{"sessionId": "trailing", "heartbeats": [{"playerId": "p1"}]} and more',
    '{"sessionId": "closed-early", "heartbeats": [{"playerId": "p1"}]},"endTime":"2025-06-01T12:00:00"',
    '{"sessionId": "first", "heartbeats": [{"playerId": "p1"}]},{"sessionId": "second"}',
    '{"sessionId": "forged", "heartbeats": [{"playerId": "p1"}]},{"_seal":"0"}],"rest":[0',
    "{'sessionId': 'single-quoted', 'heartbeats': [{'playerId': 'p1'}]}",
    '{"sessionId": "open-string", "heartbeats": [{"playerId": "p1\n}]}',
]


def _generate_session(
    random: Random, session_id: str | None, start_seconds: float
) -> list[dict]:
    """Generate heartbeats for teams 0, exactly 50 and over 50 units apart, with time gaps around the cooldown."""
    rosters = {
        team: random.sample(PLAYER_IDS, 2) for team in ["t9", "t10", "T", "", "é", None]
    }
    rows, offset_seconds = [], start_seconds
    for _ in range(14):
        for team, roster in rosters.items():
            x, y = random.choice(
                [(0, 0), (30, 40), (60, 80), (-0.0, 0.5), (100, -100), (130.25, 0.0625)]
            )
            for player in random.sample(roster, random.choice([0, 1, 2, 2])):
                z = random.choice([0.0] * 12 + [0.0005, None])
                delay = random.choice(
                    [0, 1, 1, 1, 1, -5000, 600, 600.001, 20 * SECONDS_PER_DAY]
                )
                event_seconds = random.choice(
                    [offset_seconds] * 20 + [offset_seconds + 0.001, None]
                )
                row = beat(
                    team,
                    event_seconds,
                    x,
                    y,
                    z,
                    session=session_id,
                    player=player,
                    delay=delay,
                )
                rows += [row] * random.choice([1] * 8 + [2])
        offset_seconds += random.choice(
            [30, 30, 30, 0.5, 180, 180.5, 3600, SECONDS_PER_DAY]
        )
    return rows


def _generate_feed(random: Random) -> list[dict]:
    session_starts = {
        "arena": -3 * SECONDS_PER_DAY,
        "Arena": CUTOFF_SECONDS - 200,
        "": 12 * 3600 - 60,
        None: 0,
        "reset": -9200 * SECONDS_PER_DAY,
    }
    rows = [
        row
        for session_id, start in session_starts.items()
        for row in _generate_session(random, session_id, start)
    ]
    paths = {
        "p1": [1, 2, 3],
        "p2": [1, 2, 3],
        "p3": [3, 2, 1],
        "00": [7, 7],
        "42": [7, 7],
        "": [7],
    }
    for player_index, (player, path) in enumerate(paths.items()):
        interval_seconds = 2000 * player_index + 1
        rows += [
            beat("t9", i * interval_seconds, x, session="paths", player=player)
            for i, x in enumerate(path)
        ]
    return rows


def _generate_documents(random: Random) -> list[dict]:
    early_rows = _generate_session(random, "early", -5 * SECONDS_PER_DAY)
    spanning_rows = _generate_session(
        random, "spanning", CUTOFF_SECONDS - 9 * SECONDS_PER_DAY
    )
    timestamp_with_offset = "2025-06-01T01:00:00.5+02:00"
    edge_case_heartbeats = [
        {
            "sessionId": "odd",
            "playerId": "0042",
            "timestamp": timestamp_with_offset,
            "positionX": "1.5",
        },
        {
            "sessionId": "odd",
            "playerId": 42,
            "timestamp": "n/a",
            "positionX": "n/a",
            "positionY": 1e1,
        },
        {"positionX": True, "positionY": [1], "pingMs": 3},
        None,
        5,
    ]
    legacy_document = {
        "session_id": "old",
        "end_time": "2025-09-01T00:00:00Z",
        "heartbeats": edge_case_heartbeats,
    }
    payloads = [
        (make_document_json("early", early_rows), -2 * SECONDS_PER_DAY),
        (make_document_json("early", early_rows), CUTOFF_SECONDS),
        (
            make_document_json(
                "spanning", spanning_rows[::2], CUTOFF_SECONDS + 30 * SECONDS_PER_DAY
            ),
            CUTOFF_SECONDS - 1,
        ),
        (
            make_document_json(
                "spanning", spanning_rows[1::4], CUTOFF_SECONDS + 31 * SECONDS_PER_DAY
            ),
            CUTOFF_SECONDS + 1,
        ),
        (
            make_document_json(
                None,
                _generate_session(random, "late", 0),
                server={"sessionId": "inner"},
            ),
            CUTOFF_SECONDS + SECONDS_PER_DAY,
        ),
        (json.dumps(legacy_document), CUTOFF_SECONDS),
        (json.dumps({"sessionId": "empty", "startTime": "n/a", "heartbeats": []}), 0),
        (json.dumps({"sessionId": "no-array", "heartbeats": {"playerId": "p1"}}), 0),
        ("{}", 0),
        *((text, random.choice([0, CUTOFF_SECONDS])) for text in MALFORMED_DOCUMENTS),
    ]
    return [
        upload(f"upload-{i}", text, upload_seconds)
        for i, (text, upload_seconds) in enumerate(payloads)
    ]


def _generate_timestamp_string(random: Random) -> str | None:
    if random.random() < 0.1:
        return random.choice(INVALID_TIMESTAMPS)
    day_offset = random.choice([-84, -1, 0, 1, 28, 29, 30, 31, 35, 36, 36, 37, 38])
    timestamp = timestamp_at(
        day_offset * SECONDS_PER_DAY
        + random.choice([-12 * 3600, -9.5 * 3600, 0, 12 * 3600 - 0.5])
    )
    return timestamp.isoformat() + random.choice(["", "", "Z", "+05:30", "-00:30"])


def _generate_purchase(random: Random, transaction_id: str | None) -> dict:
    return purchase(
        transaction_id,
        random.choice(PLAYER_IDS),
        random.choice(
            [_generate_timestamp_string(random)] * 9 + ["2025-01-31T10:00:00"]
        ),
        random.choice([0.1, 0.2, 0.01, 0.0, 10.0, 10.01, -7.35, None]),
        purchase_item=random.choice(SKUS),
        currency=random.choice(["USD", "USD", "usd", None]),
        is_recurring=random.choice([True, False, None]),
        billing_cycle=random.choice(["M", "Y", "m", "", None]),
        transaction_type=random.choice(TRANSACTION_TYPES),
    )


def add_edge_case_rows(folder: Path) -> None:
    """Append one file of edge-case rows to each log in the folder."""
    random = Random(11)
    int_values = [0, 0, 1, 23, 40, -3, None, -(2**31), 2**31 - 1]
    facts = [
        make_fact(
            random.choice(PLAYER_IDS),
            _generate_timestamp_string(random),
            random.choice(int_values),
            random.choice(int_values),
            country=random.choice(["US", "US", "FR", "us", None, None]),
            length=random.choice([*int_values, 59, 60]),
            session=random.choice(["arena", "early", "paths", None]),
            loaded=random.choice(
                [-SECONDS_PER_DAY, CUTOFF_SECONDS - 1, CUTOFF_SECONDS]
            ),
        )
        for _ in range(200)
    ]
    edge_case_dates = [None, "", "2025-02-30", "2025-6-1", "2025-06-01 ", "2024-11-30"]
    signons = [
        (
            random.choice(PLAYER_IDS),
            random.choice(
                [(_generate_timestamp_string(random) or "")[:10]] * 9 + edge_case_dates
            ),
        )
        for _ in range(150)
    ]
    inbox_ids_by_day = {
        1: ["n1", "n2"],
        2: ["n3", "n3", "n3", "n1"],
        3: ["n3", "n4"],
        4: [None, None, "t1", "n4"],
    }
    inbox_rows = [
        _generate_purchase(random, transaction_id)
        | {"batch_date": date(2025, 7, 31) + timedelta(days=day)}
        for day, transaction_ids in inbox_ids_by_day.items()
        for transaction_id in transaction_ids
    ]
    products = [
        (
            1,
            "SKU-1000",
            'A "quoted", \\ name\n',
            "Premium",
            0.0,
            "Skin",
            False,
            "",
            START,
            None,
        ),
        (
            2,
            "SKU-1000",
            "  padded é ",
            "premium",
            9.99,
            "BATTLEPASS",
            None,
            None,
            timestamp_at(0.000001),
            START,
        ),
        (3, "SKU-1001", "", None, None, "BattlePass", True, "Y", None, START),
        (4, None, None, "Standard", -1.0, None, True, "Q", START, START),
    ]
    append_log_file(folder, "player_heartbeats", _generate_feed(random))
    append_log_file(folder, "event_session", _generate_documents(random))
    append_log_file(folder, "fact_session", facts + facts[:10])
    append_log_file(folder, "event_signons", signons)
    append_log_file(
        folder,
        "event_transaction",
        [_generate_purchase(random, f"t{i}") for i in range(150)],
    )
    append_log_file(folder, "transaction_inbox", inbox_rows)
    append_log_file(folder, "dim_players", PLAYER_COUNTRIES.items())
    append_log_file(folder, "dim_products", products)
    append_log_file(folder, "dim_countries", [("ZZ",)])
    append_log_file(
        folder,
        "festival_heartbeats",
        _generate_session(random, "festival", CUTOFF_SECONDS)
        + _generate_session(random, "arena", -3 * SECONDS_PER_DAY),
    )
