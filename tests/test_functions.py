import json
from datetime import date, datetime, timedelta, timezone

import numpy as np
from pyspark.sql import functions as F

from playtrace import schemas
from playtrace.functions import numbers, times
from playtrace.functions.documents import heartbeat_array, raw_envelope
from playtrace.functions.geometry import snap_to_grid
from playtrace.schemas import DOUBLE, FLOAT, LONG, TEXT, TIME
from tests.awkward_logs import MALFORMED_DOCUMENTS
from tests.rows import create_df


def evaluate(spark, data_type, inputs, expression):
    """Evaluate a column expression and return a mapping from each input to its result."""
    df = create_df(
        spark, schemas.columns(value=data_type), [(value,) for value in inputs]
    )
    return dict(zip(inputs, df.select(expression).toArrow().column(0).to_pylist()))


def test_parse_time_normalizes_to_utc(spark):
    expected = {
        "2025-06-01T12:00:00": datetime(2025, 6, 1, 12),
        "2025-06-01T12:00:00.5Z": datetime(2025, 6, 1, 12, 0, 0, 500_000),
        "2025-06-01T01:00:00.000001+02:00": datetime(2025, 5, 31, 23, 0, 0, 1),
        "2025-06-01T23:45:00-00:30": datetime(2025, 6, 2, 0, 15),
        "2025-03-09T02:30:00": datetime(2025, 3, 9, 2, 30),
    }
    assert evaluate(spark, TEXT, expected, times.parse_time(F.col("value"))) == expected


def test_parse_time_returns_null_for_invalid_input(spark):
    invalid_inputs = [
        None,
        "",
        "2025-06-01",
        "2025-06-01 12:00:00",
        "2025-06-01T12:00",
        "2025-06-01T12:00:00\n",
        "2025-06-01T12:00:00.1234567",
        "2025-06-01T12:00:00+0200",
        "2025-06-01T12:00:00+02:60",
        "2025-06-01T12:00:00+25:00",
        "2025-06-01T12:00:60",
        "2025-02-29T12:00:00",
        "0000-01-01T00:00:00",
    ]
    assert evaluate(
        spark, TEXT, invalid_inputs, times.parse_time(F.col("value"))
    ) == dict.fromkeys(invalid_inputs)


def test_parse_date_requires_exact_format_and_valid_date(spark):
    expected = {"2024-02-29": date(2024, 2, 29)}
    expected |= dict.fromkeys(
        ["2025-02-29", "2025-6-1", "2025-06", " 2025-06-01", "2025-06-01T00:00:00"]
    )
    assert evaluate(spark, TEXT, expected, times.parse_date(F.col("value"))) == expected


def test_timestamps_round_trip_across_dst_transitions(spark):
    dst_gap = datetime(2025, 3, 9, 2, 30, 0, 1)
    dst_overlap = datetime(2025, 11, 2, 1, 30)
    timestamps = [dst_gap, dst_overlap, datetime(1969, 1, 1, 0, 0, 0, 5)]
    round_trip = times.parse_time(times.format_time(F.col("value")))
    assert evaluate(spark, TIME, timestamps, round_trip) == dict(
        zip(timestamps, timestamps)
    )


def test_seconds_between_counts_boundaries(spark):
    start = datetime(2025, 6, 1, 14, 0, 0, 900_000, timezone(timedelta(hours=2)))
    expected = {
        datetime(2025, 6, 1, 12, 0, 1, 100_000): 1,
        datetime(2025, 6, 1, 12, 0, 0, 999_999): 0,
    }
    diff_seconds = times.seconds_between(times.time_literal(start), F.col("value"))
    assert evaluate(spark, TIME, expected, diff_seconds) == expected


def test_ratio_rounds_half_away_from_zero(spark):
    expected = {40: 0.58, -40: -0.58, 200: 0.12, 0: None, None: None}
    df = create_df(
        spark,
        schemas.columns(kills=LONG, deaths=LONG),
        [(23, deaths) for deaths in expected],
    )
    assert (
        dict(df.select("deaths", numbers.rounded_ratio("kills", "deaths")).collect())
        == expected
    )


def test_money_sums_are_exact(spark):
    prices_df = create_df(
        spark,
        schemas.columns(price=DOUBLE),
        [(0.1,), (0.2,), (None,)] + [(0.07,)] * 1000,
    )
    assert prices_df.agg(numbers.sum_money("price")).first()[0] == 70.3


def test_parse_float_accepts_only_finite_numbers(spark):
    expected = {"1.5": 1.5, "-2": -2.0, "1e1": 10.0}
    expected |= dict.fromkeys(
        ["", "n/a", "NaN", "Infinity", "1e99", "1f", "true", None]
    )
    assert (
        evaluate(spark, TEXT, expected, numbers.parse_float(F.col("value"))) == expected
    )


def test_snap_to_grid_clamps_and_rounds_half_to_even(spark):
    snapped = {
        150.0: 100.0,
        -100.5: -100.0,
        0.0625: 0.062,
        0.1875: 0.188,
        1.23449: 1.234,
        -0.0001: 0.0,
    }
    expected = {
        value: float(np.float32(result)) for value, result in snapped.items()
    } | {None: None}
    assert evaluate(spark, FLOAT, expected, snap_to_grid("value")) == expected
    resnapped = evaluate(spark, FLOAT, list(expected.values()), snap_to_grid("value"))
    assert all(before == after for before, after in resnapped.items())


def test_document_parsers_require_single_complete_json_object(spark):
    valid_docs = [
        "{}",
        ' {"a": [1, {"b": null}]}\n',
        json.dumps({"heartbeats": 7, "sessionId": {"x": 1}}),
    ]
    expected = dict.fromkeys(valid_docs, True) | dict.fromkeys(
        [*MALFORMED_DOCUMENTS, "{}{}", '{"a": NaN}'], False
    )
    for parse in (raw_envelope, heartbeat_array):
        assert (
            evaluate(spark, TEXT, expected, parse(F.col("value")).isNotNull())
            == expected
        )
