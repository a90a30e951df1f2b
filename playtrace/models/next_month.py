"""Purchase propensity and churn prediction for a target month.

A *snapshot* holds each player's features as of the start of a month and their outcomes during it.
Models are trained on earlier months' snapshots and score the target month's, so no data dated in or
after that month can leak into a score.
"""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtrace.models.training import repartition_deterministically
from playtrace.operators.players import player_days
from playtrace.session import checkpoint

TRAINING_MONTHS = 3


def player_snapshots(events: DataFrame, month: date, training_months: int) -> DataFrame:
    """Return one row per known player and ``as_of`` date: the start of ``month`` and of each training month.

    ``features`` uses only days before ``as_of``. ``signed_on`` and ``bought`` are that month's outcomes.
    """
    month_starts = [
        F.add_months(F.lit(month.replace(day=1)), -lag)
        for lag in range(training_months + 1)
    ]
    daily_activity = (
        player_days(events)
        .withColumn("as_of", F.explode(F.array(*month_starts)))
        .filter(F.col("day") < F.add_months("as_of", 1))
    )
    days_ago = F.datediff("as_of", "day")
    signed_on = F.col("signed_on")
    bought = F.col("purchases") > 0

    def sum_history(measure: Column, lookback_days: int | None = None) -> Column:
        in_window = (
            days_ago > 0
            if lookback_days is None
            else days_ago.between(1, lookback_days)
        )
        return F.zeroifnull(F.sum(F.when(in_window, measure.cast("long"))))

    tenure = F.max(F.when(signed_on & (days_ago > 0), days_ago))

    def days_since(condition: Column) -> Column:
        return F.coalesce(F.min(F.when(condition & (days_ago > 0), days_ago)), tenure)

    raw_features = [
        *(sum_history(signed_on, lookback_days) for lookback_days in (7, 14, 30, None)),
        sum_history(F.col("sessions"), 30),
        *(
            sum_history(F.col("purchases"), lookback_days)
            for lookback_days in (7, 30, None)
        ),
        F.greatest(sum_history(F.col("cents")), F.lit(0)),
        days_since(signed_on),
        days_since(bought),
        tenure,
    ]
    in_last_month = F.col("day") >= F.add_months("as_of", -1)
    return (
        daily_activity.groupBy("player_id", "as_of")
        .agg(
            F.array(*map(F.log1p, raw_features)).alias("features"),
            tenure.alias("tenure"),
            sum_history(signed_on & in_last_month).alias("last_month_days"),
            sum_history(F.when(in_last_month, F.col("purchases"))).alias(
                "last_month_purchases"
            ),
            F.bool_or(signed_on & (days_ago <= 0)).alias("signed_on"),
            F.bool_or(bought & (days_ago <= 0)).alias("bought"),
        )
        .filter(F.col("tenure").isNotNull())
    )


def _score_month(snapshots: DataFrame, month: date, label_col: str) -> DataFrame:
    """Train on earlier snapshots and return the month's snapshot with ``score``, the probability of ``label_col``."""
    snapshots = checkpoint(snapshots).withColumn(
        "features", array_to_vector(F.col("features"))
    )
    is_past = F.col("as_of") < month.replace(day=1)
    label = F.col(label_col).cast("double").alias("label")
    training_df = snapshots.filter(is_past).select(
        "player_id", "as_of", "features", label
    )
    scoring_df = snapshots.filter(~is_past)

    n_examples, n_positives = training_df.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    if n_positives in (0, n_examples):
        # A classifier needs both classes, so fall back to the Laplace-smoothed base rate.
        return scoring_df.withColumn(
            "score", F.lit((n_positives + 1) / (n_examples + 2))
        )

    # The L2 penalty acts as a fixed prior: it stabilises small samples and is negligible for large ones.
    estimator = LogisticRegression(regParam=5 / n_examples, maxIter=50, tol=1e-5)
    model = estimator.fit(
        repartition_deterministically(training_df, n_examples, "player_id", "as_of")
    )
    probability = vector_to_array(F.col("probability"))[1]
    return model.transform(scoring_df).withColumn("score", F.round(probability, 6))


def purchase_propensity(
    events: DataFrame, month: date, training_months: int = TRAINING_MONTHS
) -> DataFrame:
    """Predict the probability of a purchase in ``month`` for each player who signed on before it.

    ``bought`` is the outcome observed in the month so far, included for evaluating the scores.
    """
    scored = _score_month(
        player_snapshots(events, month, training_months), month, "bought"
    )
    return scored.select("player_id", "last_month_purchases", "bought", "score")


def churn_prediction(
    events: DataFrame, month: date, training_months: int = TRAINING_MONTHS
) -> DataFrame:
    """Predict the probability of no sign-on in ``month`` for each player who signed on in the previous month.

    ``churned`` is the outcome observed in the month so far, included for evaluating the scores.
    """
    active = (
        player_snapshots(events, month, training_months)
        .filter(F.col("last_month_days") > 0)
        .withColumn("churned", ~F.col("signed_on"))
    )
    scored = _score_month(active, month, "churned")
    return scored.select("player_id", "last_month_days", "churned", "score")
