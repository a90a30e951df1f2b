from datetime import datetime
from random import Random

import numpy as np
import pytest

from playtrace import schemas
from playtrace.operators import rfm
from playtrace.operators.quantiles import exact_quantiles
from playtrace.schemas import LONG
from tests.rows import timestamp_at, to_multiset, create_df, purchase


def test_rfm_segments_match_hand_computed_values(spark):
    buyers = {
        "a": (datetime(2025, 3, 10, 12), 10, 20.0),
        "b": (datetime(2025, 3, 8, 21, 36), 3, 10.0),
        "c": (datetime(2025, 3, 5, 2, 24), 2, 20.0),
        "d": (datetime(2025, 2, 8, 12), 1, 5.0),
    }
    purchases = [
        purchase(f"{player}{i}", player, purchased_at, price)
        for player, (purchased_at, count, price) in buyers.items()
        for i in range(count)
    ]
    segments = rfm.rfm_segments(
        rfm.rfm_metrics(create_df(spark, schemas.TRANSACTIONS, purchases))
    )
    assert to_multiset(rfm.with_segment_color(segments)) == to_multiset(
        [
            ("a", 0, 10, 200.0, "High", "High", "High", "red"),
            ("b", 2, 3, 30.0, "Medium", "High", "Medium", "blue"),
            ("c", 5, 2, 40.0, "Low", "Medium", "High", "blue"),
            ("d", 30, 1, 5.0, "Low", "Low", "Low", "gray"),
        ]
    )


def test_recency_is_relative_to_latest_overall_purchase_and_rounds_half_to_even(spark):
    days_ago = {None: 0, "a": 0.5, "b": 1.5, "c": 2.5, "d": 2.5 + 1e-6 / 86_400}
    purchases = [
        purchase(f"t{player}", player, timestamp_at(-days * 86_400))
        for player, days in days_ago.items()
    ]
    purchases.append(purchase("t", "e", None, None))
    metrics = rfm.rfm_metrics(create_df(spark, schemas.TRANSACTIONS, purchases))
    recency = {row.player_id: row.recency_days for row in metrics.collect()}
    assert recency == {"a": 0, "b": 2, "c": 2, "d": 3, "e": None}


def test_exact_quantiles_match_numpy(spark):
    rng = Random(6)
    columns = {
        "wide": [int(rng.gauss(0, 1) * 10 ** rng.randint(0, 12)) for _ in range(999)],
        "one_band": [10**9 + rng.randrange(500) for _ in range(999)],
        "mostly_equal": [rng.choice([1] * 9 + [2, None]) for _ in range(999)],
        "single": [7] + [None] * 998,
        "empty": [None] * 999,
    }
    df = create_df(
        spark, schemas.columns(**dict.fromkeys(columns, LONG)), zip(*columns.values())
    )
    probabilities = [0, 0.33, 0.5, 0.66, 1]
    quantiles_by_column = exact_quantiles(df, list(columns), probabilities)
    assert quantiles_by_column.pop("empty") == []
    for name, quantiles in quantiles_by_column.items():
        expected = np.quantile(
            [value for value in columns[name] if value is not None], probabilities
        )
        assert list(map(float, quantiles)) == pytest.approx(expected, rel=1e-12)
