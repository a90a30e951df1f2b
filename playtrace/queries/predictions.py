"""ML segmentation and scoring queries. These have no SQL equivalent, so tests check metrics instead."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from playtrace.models import clustering, next_month
from playtrace.operators.rfm import complete_purchases, rfm_metrics
from playtrace.queries.engagement import read_player_events
from playtrace.sources.logs import Logs

PREDICTION_MONTH = date(2025, 7, 1)


def rfm_kmeans(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster buyers into four k-means segments using RFM metrics from complete purchase records."""
    return clustering.rfm_kmeans(
        rfm_metrics(complete_purchases(Logs(spark, folder).transactions()))
    )


def purchase_propensity(spark: SparkSession, folder: str) -> DataFrame:
    """Return each player's July 2025 purchase probability, predicted as of June, and the actual outcome."""
    scores_df = next_month.purchase_propensity(
        read_player_events(spark, folder), PREDICTION_MONTH
    )
    return scores_df.withColumnRenamed("last_month_purchases", "june_purchases")


def churn_prediction(spark: SparkSession, folder: str) -> DataFrame:
    """Return the July 2025 churn probability and actual outcome for each player active in June."""
    scores_df = next_month.churn_prediction(
        read_player_events(spark, folder), PREDICTION_MONTH
    )
    return scores_df.withColumnRenamed("last_month_days", "june_days")
