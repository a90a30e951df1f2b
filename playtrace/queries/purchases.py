"""Purchase, revenue and buyer segmentation queries."""

from pyspark.sql import DataFrame, SparkSession

from playtrace.operators import players, purchases, rfm
from playtrace.sources.logs import Logs


def enrich_country(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich each purchase with the buyer's home country."""
    logs = Logs(spark, folder)
    transactions_df = logs.transactions().select("transaction_id", "player_id")
    return players.enrich_country(transactions_df, logs.players())


def normalize_billing(spark: SparkSession, folder: str) -> DataFrame:
    """Add the product type to each purchase and restrict recurring billing to battle passes."""
    logs = Logs(spark, folder)
    return purchases.normalize_billing(logs.transactions(), logs.products())


def spend_tiers(spark: SparkSession, folder: str) -> DataFrame:
    """Assign a spend tier to each player-day with a sign-on."""
    logs = Logs(spark, folder)
    return purchases.spend_tiers(logs.signons(), logs.transactions())


def product_revenue_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Rank products by revenue within each month."""
    logs = Logs(spark, folder)
    return purchases.product_revenue_monthly(logs.transactions(), logs.products())


def active_subscriptions_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Count active monthly and yearly passes and their subscribers per day."""
    return purchases.active_subscriptions_daily(Logs(spark, folder).transactions())


def rfm_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute recency, frequency and monetary value (RFM) per buyer."""
    return rfm.rfm_metrics(Logs(spark, folder).transactions())


def rfm_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Assign buyers to RFM segments using exact quantiles."""
    return rfm.with_segment_color(rfm.rfm_segments(rfm_metrics(spark, folder)))


def approx_rfm_segments(
    spark: SparkSession, folder: str, relative_error: float = 0.001
) -> DataFrame:
    """Assign buyers to RFM segments using complete purchase records and approximate quantiles."""
    metrics_df = rfm.rfm_metrics(
        rfm.complete_purchases(Logs(spark, folder).transactions())
    )
    return rfm.rfm_segments(metrics_df, relative_error=relative_error)


def buyer_personas(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate buyer count and spend by persona: loyal, at risk, new, low value or regular."""
    return rfm.buyer_personas(rfm.rfm_segments(rfm_metrics(spark, folder)))
