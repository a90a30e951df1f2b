"""Buyer segmentation by recency, frequency and monetary value (RFM)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtrace.functions.numbers import sum_money, to_cents
from playtrace.functions.times import time_literal
from playtrace.operators.quantiles import exact_quantiles
from playtrace.session import checkpoint

SEGMENT_CUTS = (0.33, 0.66)
_ASCENDING_GRADES = ("Low", "Medium", "High")
_SECONDS_PER_DAY = 86_400


def complete_purchases(transactions: DataFrame) -> DataFrame:
    """Drop transactions with a null player ID, price or timestamp."""
    return transactions.dropna(subset=["player_id", "purchase_price", "event_datetime"])


def rfm_metrics(transactions: DataFrame) -> DataFrame:
    """Compute ``recency_days``, ``frequency`` and ``monetary`` for each buyer.

    Recency is measured from the latest purchase in the table rather than from today, so results
    are reproducible. It is expressed in 24-hour days, rounded half to even.
    """
    buyers = checkpoint(
        transactions.groupBy("player_id").agg(
            F.max("event_datetime").alias("last_purchase"),
            F.count("*").alias("frequency"),
            sum_money("purchase_price").alias("monetary"),
        )
    )
    latest_purchase = buyers.agg(F.max("last_purchase")).first()[0]
    reference_time = (
        F.col("last_purchase")
        if latest_purchase is None
        else time_literal(latest_purchase)
    )
    recency_seconds = (reference_time - F.col("last_purchase")).cast("decimal(20,6)")
    recency_days = F.bround(recency_seconds / _SECONDS_PER_DAY).cast("long")
    return buyers.filter(F.col("player_id").isNotNull()).select(
        "player_id", recency_days.alias("recency_days"), "frequency", "monetary"
    )


def rfm_segments(
    metrics: DataFrame,
    quantiles: tuple[float, float] = SEGMENT_CUTS,
    relative_error: float | None = None,
) -> DataFrame:
    """Grade each metric ``Low``, ``Medium`` or ``High`` using two quantile thresholds.

    Recency is reversed, so recent buyers are ``High``. Quantiles are exact by default. Set
    ``relative_error`` (the allowed rank error) to approximate them in one pass with a small sketch.
    """
    scored = metrics.withColumns(
        {"r": F.col("recency_days"), "f": F.col("frequency"), "m": to_cents("monetary")}
    )
    grades = {
        "r": _ASCENDING_GRADES[::-1],
        "f": _ASCENDING_GRADES,
        "m": _ASCENDING_GRADES,
    }
    if relative_error is None:
        thresholds = exact_quantiles(scored, list(grades), quantiles)
    else:
        thresholds = dict(
            zip(grades, scored.approxQuantile(list(grades), quantiles, relative_error))
        )
    segment_cols = [
        _grade(F.col(metric), thresholds[metric], labels).alias(f"{metric}_segment")
        for metric, labels in grades.items()
    ]
    return scored.select(*metrics.columns, *segment_cols)


def _grade(value: Column, thresholds: Sequence, labels: Sequence[str]) -> Column:
    if not thresholds:
        return F.lit(None).cast("string")
    low, high = thresholds
    return (
        F.when(value <= low, labels[0])
        .when(value <= high, labels[1])
        .when(value > high, labels[2])
    )


def with_segment_color(segments: DataFrame) -> DataFrame:
    """Add ``color`` for the buyer plot: red if all grades are High, gray if all are Low, otherwise blue."""
    grades = F.array("r_segment", "f_segment", "m_segment")
    color = (
        F.when(F.forall(grades, lambda grade: grade == "High"), "red")
        .when(F.forall(grades, lambda grade: grade == "Low"), "gray")
        .otherwise("blue")
    )
    return segments.withColumn("color", color)


def buyer_personas(segments: DataFrame) -> DataFrame:
    """Aggregate buyer count, purchase count and revenue by marketing persona.

    ``loyal`` buyers grade High on all three metrics. ``at_risk`` buyers have high spend but no recent
    purchases, ``new`` buyers are recent but infrequent, and ``low_value`` buyers have low frequency
    or low spend. Each buyer is assigned the first matching persona, defaulting to ``regular``.
    """
    recency, frequency, monetary = (F.col(f"{metric}_segment") for metric in "rfm")
    persona = (
        F.when(
            (recency == "High") & (frequency == "High") & (monetary == "High"), "loyal"
        )
        .when((recency == "Low") & (monetary == "High"), "at_risk")
        .when((recency == "High") & (frequency == "Low"), "new")
        .when((frequency == "Low") | (monetary == "Low"), "low_value")
        .otherwise("regular")
    )
    return segments.groupBy(persona.alias("persona")).agg(
        F.count("*").alias("buyers"),
        F.sum("frequency").alias("purchases"),
        sum_money("monetary").alias("total_revenue"),
    )
