"""Forecast message volume per topic and interval.

`volumes` holds `messages` by `topic` and `interval_no`; missing intervals count as zero messages.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    greatest,
    lit,
    sequence,
    try_divide,
    zeroifnull,
)

from logtally.functions.clock import interval_no, interval_start
from logtally.keys import MESSAGE_KEY
from logtally.operators.offset_sets import count_messages
from logtally.session import materialize

# Candidate exponential decay factors, applied per interval of age; 1 weights all history equally.
DECAYS = (1.0, 0.9, 0.8, 0.7)
# Slopes are shrunk towards zero and ignored unless they exceed two standard errors. The result is
# then damped to 80%, because trends tend to flatten.
_SIGNIFICANCE = 2.0
_DAMPING = 0.8
_INTERVAL_KEY = ["topic", "interval_no"]


def forecast_volumes(
    volumes: DataFrame, first_interval: int, horizon: int, decays: Sequence[float]
) -> DataFrame:
    """Return a `forecast` for `horizon` intervals from `first_interval` for each topic with history.

    Fits a weighted least-squares line to all earlier intervals, once per `decay` factor. The slope
    is shrunk and damped, so a steady topic is forecast at its mean and a single spike doesn't
    create a trend.
    """
    age = col("age")
    decay = col("decay")
    n = col("messages").cast("double")
    weight = F.pow(decay, age - 1)
    exploded_decays = explode(lit(list(decays)))
    history = volumes.withColumn("age", first_interval - col("interval_no")).filter(
        age > 0
    )
    ages = volumes.sparkSession.range(
        1, (history.agg(F.max(age)).first()[0] or 0) + 1
    ).toDF("age")
    total_weight = F.sum(weight)
    mean_age = F.sum(weight * age) / F.sum(weight)
    weight_stats = (
        ages.withColumn("decay", exploded_decays)
        .groupBy(decay)
        .agg(
            total_weight.alias("total"),
            mean_age.alias("centre"),
            (F.sum(weight * age * age) / total_weight - mean_age * mean_age).alias(
                "spread"
            ),
            (total_weight * total_weight / F.sum(weight * weight)).alias("samples"),
        )
    )
    norm_weight = weight / col("total")
    age_variance = col("spread")
    sample_size = col("samples")
    fits = (
        history.withColumn("decay", exploded_decays)
        .join(broadcast(weight_stats), "decay")
        .groupBy("topic", decay, "centre", age_variance, sample_size)
        .agg(
            F.sum(norm_weight * n).alias("mean"),
            try_divide(
                F.sum(norm_weight * n * (col("centre") - age)), age_variance
            ).alias("slope"),
            F.sum(norm_weight * n * n).alias("square"),
        )
    )
    mean = col("mean")
    slope = zeroifnull("slope")
    step = col("ahead")
    explained_ss = slope * slope * age_variance * sample_size
    residual_variance = try_divide(
        sample_size * (col("square") - mean * mean) - explained_ss, sample_size - 2
    )
    # Poisson lower bound: the variance of independent arrival counts is at least their mean.
    noise_variance = greatest(residual_variance, mean)
    shrinkage = greatest(
        1 - try_divide(_SIGNIFICANCE**2 * noise_variance, explained_ss), lit(0.0)
    )
    forecast = greatest(
        mean + _DAMPING * shrinkage * slope * (col("centre") + step), lit(0.0)
    )
    future = fits.withColumn("ahead", explode(sequence(lit(0), lit(horizon - 1))))
    target_interval = step.cast("bigint") + first_interval
    return future.select(
        "topic", target_interval.alias("interval_no"), decay, forecast.alias("forecast")
    )


def select_best_decay(volumes: DataFrame, first_interval: int, horizon: int) -> float:
    """Select the decay with the lowest MAE over the `horizon` intervals before `first_interval`."""
    forecasts = forecast_volumes(volumes, first_interval - horizon, horizon, DECAYS)
    mae = F.round(avg(F.abs(col("forecast") - zeroifnull("messages"))), 6)
    errors = (
        forecasts.join(volumes, _INTERVAL_KEY, "left")
        .groupBy("decay")
        .agg(mae.alias("error"))
    )
    best = errors.orderBy("error", desc("decay")).first()
    return best.decay if best else DECAYS[0]


def backtest_volumes(log: DataFrame, interval_seconds: int, horizon: int) -> DataFrame:
    """Forecast the log's last `horizon` intervals from earlier ones, alongside `actual` counts."""
    bucketed = log.select(
        *MESSAGE_KEY,
        interval_no(col("appended_at"), interval_seconds).alias("interval_no")
    )
    volumes = materialize(count_messages(bucketed, _INTERVAL_KEY))
    test_start = (volumes.agg(F.max("interval_no")).first()[0] or 0) - horizon + 1
    forecasts = forecast_volumes(
        volumes, test_start, horizon, [select_best_decay(volumes, test_start, horizon)]
    )
    return forecasts.join(volumes, _INTERVAL_KEY, "left").select(
        "topic",
        interval_start(col("interval_no"), interval_seconds).alias("interval_start"),
        coalesce("messages", lit(0)).alias("actual"),
        "forecast",
    )
