"""Exact quantiles of large tables."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Each band (histogram bin) has a relative width of about 0.1%; all 64-bit integers fit in under 90,000 bands.
_BANDS_PER_LOG_UNIT = 1024


def exact_quantiles(
    rows: DataFrame, columns: Sequence[str], probabilities: Sequence[float]
) -> dict[str, list[Decimal]]:
    """Compute linearly interpolated quantiles of integer columns. A column with no values gets an empty list.

    Spark's ``percentile`` holds every distinct value in one task. This instead builds a histogram
    with logarithmic bands, then sorts only the few bands that contain a target rank.
    """
    value, count = F.col("value"), F.col("count")
    band = F.floor(
        F.signum(value) * F.log1p(F.abs(value.cast("double"))) * _BANDS_PER_LOG_UNIT
    )
    values = (
        rows.unpivot([], list(columns), "metric", "value")
        .dropna()
        .withColumn("band", band)
    )

    metric_window = Window.partitionBy("metric")
    probability_array = F.array(
        *(F.lit(Decimal(str(p))).cast("decimal(10,9)") for p in probabilities)
    )
    histogram = (
        values.groupBy("metric", "band")
        .count()
        .withColumn("before", F.sum(count).over(metric_window.orderBy("band")) - count)
        .withColumn("total", F.sum(count).over(metric_window))
        .select("*", F.posexplode(probability_array).alias("index", "probability"))
        .withColumn("rank", F.col("probability") * (F.col("total") - 1))
    )
    lower_rank = F.floor("rank")
    upper_rank = F.ceil("rank")

    def contains_rank(rank: Column) -> Column:
        return rank.between(F.col("before"), F.col("before") + count - 1)

    target_bands = histogram.filter(
        contains_rank(lower_rank) | contains_rank(upper_rank)
    ).select("metric", "band", "index", "rank", F.col("before").alias("before_band"))
    band_window = Window.partitionBy("metric", "index", "band").orderBy(value)
    ranked = (
        values.groupBy("metric", "band", value)
        .count()
        .join(target_bands, ["metric", "band"])
        .withColumn(
            "before", F.col("before_band") + F.sum(count).over(band_window) - count
        )
    )
    lower_value = F.max(F.when(contains_rank(lower_rank), value))
    upper_value = F.max(F.when(contains_rank(upper_rank), value))
    fraction = (F.col("rank") - lower_rank).cast("decimal(10,9)")
    quantiles = ranked.groupBy("metric", "index", "rank").agg(
        (lower_value + (upper_value - lower_value) * fraction).alias("cut")
    )

    quantile_rows = sorted(quantiles.select("metric", "index", "cut").collect())
    return {
        name: [row.cut for row in quantile_rows if row.metric == name]
        for name in columns
    }
