"""Tests that approximate aggregations stay within their documented error bounds."""

from collections import defaultdict
from datetime import date, datetime, timedelta
from random import Random

import numpy as np
from pyspark.sql import functions as F

from playtrace import schemas
from playtrace.operators import engagement
from playtrace.queries import engagement as engagement_queries
from playtrace.queries.common_sql import PURCHASES, SIGNON_DAYS
from playtrace.queries.purchases import approx_rfm_segments
from tests.rows import to_multiset, make_fact, create_df, connect_duckdb


def test_approx_active_players_are_within_five_percent(spark, sample_logs):
    logs_dir = sample_logs / "sf0.01"
    signons = connect_duckdb(logs_dir).sql(
        f"FROM {SIGNON_DAYS} LEFT JOIN dim_players USING (player_id)"
    )
    exact = defaultdict(set)
    for player, day, country in signons.fetchall():
        period_starts = {
            "day": day,
            "week": day - timedelta(day.weekday()),
            "month": day.replace(day=1),
        }
        for period in period_starts.items():
            exact[*period, "Unknown" if country is None else country].add(player)
    rows = engagement_queries.approx_active_players(spark, str(logs_dir)).collect()
    estimates = {row[:3]: row.approx_players for row in rows}
    assert estimates.keys() == exact.keys()
    assert all(
        abs(estimates[key] - len(ids)) <= max(2, 0.05 * len(ids))
        for key, ids in exact.items()
    )


def test_sketches_are_accurate_at_high_cardinality_and_count_empty_id(spark):
    high_cardinality_df = spark.range(400_000).select(
        (F.col("id") % 200_000).cast("string").alias("player_id"),
        F.date_add(F.lit(date(2025, 6, 2)), (F.col("id") % 3).cast("int")).alias(
            "signon_date"
        ),
    )
    edge_cases_df = create_df(
        spark,
        schemas.SIGNONS,
        [("", date(2025, 7, 7)), (None, date(2025, 8, 4)), ("a", None)],
    )
    estimates_df = engagement.approx_active_players(
        high_cardinality_df.union(edge_cases_df), create_df(spark, schemas.PLAYERS, [])
    )
    weekly_counts = dict(
        estimates_df.where("grain = 'week'")
        .select("period_start", "approx_players")
        .collect()
    )
    assert abs(weekly_counts.pop(date(2025, 6, 2)) - 200_000) < 5_000
    assert weekly_counts == {date(2025, 7, 7): 1}


def test_playtime_quantile_rank_error_is_within_half_a_percent(spark):
    rng = Random(8)
    lengths = {
        "US": [int(rng.expovariate(1 / 600)) for _ in range(30_000)],
        None: [5, 5, 9],
        "FR": [0],
    }
    rows = [
        make_fact("a", datetime(2025, 6, 9), country=country, length=length)
        for country, values in lengths.items()
        for length in [*values, -1, None]
    ]
    facts_df = create_df(spark, schemas.FACTS, [*rows, make_fact("a", None)])
    actual = engagement.approx_playtime_quantiles(facts_df).collect()
    assert {row.country: row.sessions_count for row in actual} == {
        "US": 30_000,
        None: 3,
        "FR": 1,
    }
    for row in actual:
        values = np.array(lengths[row.country])
        for name, probability in engagement.PLAYTIME_QUANTILES.items():
            assert row[name] in values
            assert np.mean(values < row[name]) <= probability + 0.005
            assert np.mean(values <= row[name]) >= probability - 0.005


def test_approx_rfm_cutoff_rank_error_is_within_one_percent(spark, sample_logs):
    logs_dir = sample_logs / "sf0.01"
    segments_df = approx_rfm_segments(spark, str(logs_dir))
    not_null_filter = "player_id IS NOT NULL AND purchase_price IS NOT NULL AND event_datetime IS NOT NULL"
    frequency_sql = f"SELECT player_id, count(*) FROM {PURCHASES} WHERE {not_null_filter} GROUP BY 1"
    assert to_multiset(segments_df.select("player_id", "frequency")) == to_multiset(
        connect_duckdb(logs_dir).sql(frequency_sql)
    )

    buyers_pdf = segments_df.toPandas()
    labels_asc = ["Low", "Medium", "High"]
    for metric, labels in [
        ("recency_days", labels_asc[::-1]),
        ("frequency", labels_asc),
        ("monetary", labels_asc),
    ]:
        values = buyers_pdf[metric]
        segments = buyers_pdf[f"{metric[0]}_segment"]
        for count, probability in [(1, 0.33), (2, 0.66)]:
            in_lower_segments = segments.isin(labels[:count])
            cutoff = values[in_lower_segments].max()
            assert (in_lower_segments == (values <= cutoff)).all()
            assert (values < cutoff).mean() <= probability + 0.01
            assert (values <= cutoff).mean() >= probability - 0.01
