"""Tests that evaluate models on a held-out month or against a baseline segmentation."""

from datetime import date, datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from playtrace import schemas
from playtrace.models import clustering, next_month
from playtrace.operators.players import player_events
from playtrace.queries import predictions
from playtrace.queries.common_sql import PURCHASES, SIGNON_DAYS
from playtrace.queries.engagement import read_player_events
from playtrace.queries.predictions import PREDICTION_MONTH
from playtrace.schemas import DOUBLE, LONG, TEXT
from tests.rows import to_multiset, make_fact, create_df, purchase, connect_duckdb

METRICS_SCHEMA = schemas.columns(
    player_id=TEXT, recency_days=LONG, frequency=LONG, monetary=DOUBLE
)


@pytest.fixture(scope="module")
def folder(sample_logs):
    return sample_logs / "sf0.1"


@pytest.fixture(scope="module")
def propensity(spark, folder):
    return predictions.purchase_propensity(spark, str(folder))


def area_under_curve(scores, labels):
    positive_count = labels.sum()
    u_statistic = (
        scores.rank()[labels].sum() - positive_count * (positive_count + 1) / 2
    )
    return u_statistic / (positive_count * (len(labels) - positive_count))


def assert_beats_baselines(scores, labels, baseline_scores):
    assert min(labels.sum(), (~labels).sum()) >= 50
    assert scores.between(0, 1).all()
    assert (
        area_under_curve(scores, labels)
        >= area_under_curve(baseline_scores, labels) - 0.02
    )
    assert ((scores - labels) ** 2).mean() < labels.var(ddof=0)


def test_purchase_propensity_on_held_out_month(propensity, folder):
    expected = connect_duckdb(folder).sql(f"""
        SELECT player_id, count(*) FILTER (WHERE strftime(event_datetime, '%Y-%m') = '2025-06'),
               count(*) FILTER (WHERE strftime(event_datetime, '%Y-%m') = '2025-07') > 0
        FROM (SELECT DISTINCT player_id FROM {SIGNON_DAYS} WHERE signon_date < DATE '2025-07-01')
        LEFT JOIN {PURCHASES} USING (player_id) GROUP BY 1""")
    assert to_multiset(propensity.drop("score")) == to_multiset(expected)
    players_pdf = propensity.toPandas()
    assert_beats_baselines(
        players_pdf.score, players_pdf.bought, players_pdf.june_purchases
    )


def test_churn_prediction_on_held_out_month(spark, folder):
    churn_df = predictions.churn_prediction(spark, str(folder))
    expected = connect_duckdb(folder).sql(f"""
        SELECT player_id, count(*) FILTER (WHERE strftime(signon_date, '%Y-%m') = '2025-06') AS june,
               count(*) FILTER (WHERE strftime(signon_date, '%Y-%m') = '2025-07') = 0
        FROM {SIGNON_DAYS} GROUP BY 1 HAVING june > 0""")
    assert to_multiset(churn_df.drop("score")) == to_multiset(expected)
    players_pdf = churn_df.toPandas()
    assert_beats_baselines(
        players_pdf.score, players_pdf.churned, -players_pdf.june_days
    )


def test_scores_are_independent_of_prediction_month_data_and_partitioning(
    spark, folder, propensity
):
    history_df = (
        read_player_events(spark, str(folder))
        .where(F.col("day") < PREDICTION_MONTH)
        .repartition(5)
    )
    history_scores_df = next_month.purchase_propensity(history_df, PREDICTION_MONTH)
    assert to_multiset(history_scores_df.select("player_id", "score")) == to_multiset(
        propensity.select("player_id", "score")
    )


def test_score_defaults_to_one_half_without_training_data(spark):
    signons = [("a", date(2025, 6, 30))] * 2 + [
        ("late", PREDICTION_MONTH),
        (None, PREDICTION_MONTH),
        ("b", None),
    ]
    events_df = player_events(
        create_df(spark, schemas.SIGNONS, signons),
        create_df(spark, schemas.FACTS, [make_fact("a", None)]),
        create_df(
            spark,
            schemas.TRANSACTIONS,
            [purchase("t", "a", datetime(2025, 6, 1), -5.0)],
        ),
    )
    assert to_multiset(
        next_month.churn_prediction(events_df, PREDICTION_MONTH)
    ) == to_multiset([("a", 1, True, 0.5)])


def test_clusters_are_converged_ordered_compact_and_deterministic(spark, folder):
    clustered_df = predictions.rfm_kmeans(spark, str(folder))
    buyers_pdf = clustered_df.toPandas().sort_values("monetary")
    features = np.c_[
        buyers_pdf.recency_days,
        np.log1p(buyers_pdf.frequency),
        np.log1p(buyers_pdf.monetary.clip(lower=0)),
    ]
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    segments = buyers_pdf.segment.to_numpy() - 1
    centroids = np.array(
        [features[segments == segment].mean(axis=0) for segment in range(4)]
    )
    distances = np.linalg.norm(features[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(features)), segments]

    assert (np.diff(centroids[:, 2]) > 0).all()
    assert (assigned_distances - distances.min(axis=1)).max() <= 0.05
    spend_quartiles = np.array_split(features, 4)
    assert (assigned_distances**2).sum() <= sum(
        ((quartile - quartile.mean(axis=0)) ** 2).sum() for quartile in spend_quartiles
    )
    assert to_multiset(predictions.rfm_kmeans(spark, str(folder))) == to_multiset(
        clustered_df
    )


@pytest.mark.parametrize("spends", [[5.0], [-3.0, 20.0], [0.0, 1.0, 2.0, 900.0]])
def test_up_to_k_distinct_points_each_get_their_own_segment(spark, spends):
    rows = [(f"p{i}", 3, 1, spend) for i, spend in enumerate(spends + spends[:1] * 50)]
    clustered_df = (
        clustering.rfm_kmeans(create_df(spark, METRICS_SCHEMA, rows))
        .select("monetary", "segment")
        .distinct()
    )
    assert to_multiset(clustered_df) == to_multiset(
        (spend, segment) for segment, spend in enumerate(spends, start=1)
    )
