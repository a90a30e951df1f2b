"""Clustering buyers by recency, frequency and spend."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playtrace.models.training import repartition_deterministically


def rfm_kmeans(metrics: DataFrame, n_segments: int = 4, seed: int = 7) -> DataFrame:
    """Add a k-means ``segment`` to the output of ``rfm_metrics``, numbered from 1 by ascending spend.

    Frequency and spend are long-tailed, so they are log-transformed; negative net spend from refunds
    is clipped to zero. Each feature is standardised so that none dominates the others.
    """
    features = {
        "recency": F.col("recency_days").cast("double"),
        "frequency": F.log1p("frequency"),
        "spend": F.log1p(F.greatest("monetary", F.lit(0.0))),
    }
    stats = metrics.agg(
        F.count("*").alias("buyers"),
        *(
            F.array(F.avg(value), F.stddev_pop(value)).alias(name)
            for name, value in features.items()
        ),
    ).first()
    if stats.buyers == 0:
        return metrics.withColumn("segment", F.lit(None).cast("int"))

    def standardise(name: str) -> Column:
        # Round for reproducibility: the last digits of a distributed mean depend on task completion order.
        mean, stddev = (round(stat, 9) for stat in stats[name])
        return (features[name] - mean) / stddev if stddev else F.lit(0.0)

    vector = array_to_vector(F.array(*map(standardise, features)))
    training_df = repartition_deterministically(
        metrics.withColumn("features", vector), stats.buyers, "player_id"
    )
    model = KMeans(k=n_segments, seed=seed, initSteps=5, maxIter=300, tol=1e-3).fit(
        training_df
    )

    clustered = model.transform(training_df)
    cluster_spend = clustered.groupBy("prediction").agg(
        F.avg(features["spend"]).alias("mean")
    )
    clusters_by_spend = [
        row.prediction
        for row in cluster_spend.orderBy("mean", "prediction").take(n_segments)
    ]
    segment = F.array_position(F.lit(clusters_by_spend), F.col("prediction")).cast(
        "int"
    )
    return clustered.select(*metrics.columns, segment.alias("segment"))
