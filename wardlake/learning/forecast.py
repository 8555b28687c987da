"""Forecast a day's attack counts by hour and attack type.

Per-type hourly means are noisy, while the hourly seasonality pooled across all types is stable but
may not fit a given type. The forecast blends the two using James-Stein shrinkage: the more of a
type's deviation from the pooled seasonality is explained by day-to-day variance, the further its
estimate is shrunk towards that seasonality.
"""

from datetime import UTC, date, datetime, time

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    create_map,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    timestamp_seconds,
    try_divide,
)

from wardlake.functions.times import DAY, HOUR, period_index
from wardlake.runtime.scratch import materialize

_HOURS_PER_DAY = DAY // HOUR
# Smooth the pooled seasonality over each hour and its two adjacent hours.
_SMOOTHING_KERNEL = {-1: 0.25, 0: 0.5, 1: 0.25}


def _compute_hourly_seasonality(history: DataFrame, total_attacks: int) -> DataFrame:
    """Return the smoothed fraction of all attacks that falls in each hour of the day."""
    weights = create_map(
        *(lit(value) for entry in _SMOOTHING_KERNEL.items() for value in entry)
    )
    return (
        history.select("hour", "count", explode(weights).alias("step", "weight"))
        .groupBy(pmod(col("hour") + col("step"), _HOURS_PER_DAY).alias("hour"))
        .agg((F.sum(col("count") * col("weight")) / total_attacks).alias("rhythm"))
    )


def _predict_hourly_counts(history: DataFrame) -> DataFrame:
    """Predict 24 hourly counts per attack type from counts per (attack_type, day, hour)."""
    num_days, total_attacks = history.agg(count_distinct("day"), F.sum("count")).first()
    count = col("count")
    mean = col("mean")
    prior = col("prior")
    moments = history.groupBy("attack_type", "hour").agg(
        (F.sum(count) / num_days).alias("mean"),
        (F.sum(count**2) / num_days).alias("mean_square"),
    )
    type_window = Window.partitionBy("attack_type")
    # Use the Poisson variance as a lower bound, since a few observed days may agree by chance.
    variance = greatest(
        (col("mean_square") - mean**2) / max(num_days - 1, 1), mean / num_days
    )
    noise_ratio = try_divide(
        F.sum(variance).over(type_window), F.sum((mean - prior) ** 2).over(type_window)
    )
    shrinkage = least(noise_ratio, lit(1.0))
    return (
        history.select("attack_type")
        .distinct()
        .withColumn("hour", explode(sequence(lit(0), lit(_HOURS_PER_DAY - 1))))
        .join(moments, ["attack_type", "hour"], "left")
        .join(_compute_hourly_seasonality(history, total_attacks), "hour", "left")
        .fillna(0)
        .withColumn("prior", F.sum(mean).over(type_window) * col("rhythm"))
        .withColumn("predicted_attacks", shrinkage * prior + (1 - shrinkage) * mean)
    )


def forecast_day(attacks: DataFrame, day: date) -> DataFrame:
    """Return predicted and actual hourly counts on a UTC day for each previously seen attack type.

    Only attacks before that day affect the prediction.
    """
    start_epoch = int(datetime.combine(day, time(), UTC).timestamp())
    counts = materialize(
        attacks.dropna(subset=["attack_type", "event_time"])
        .groupBy(
            "attack_type",
            period_index("event_time", DAY).alias("day"),
            pmod(period_index("event_time", HOUR), _HOURS_PER_DAY).alias("hour"),
        )
        .count()
    )
    history = counts.filter(col("day") < start_epoch // DAY)
    actual = counts.filter(col("day") == start_epoch // DAY)
    return (
        _predict_hourly_counts(history)
        .join(actual, ["attack_type", "hour"], "left")
        .select(
            "attack_type",
            timestamp_seconds(col("hour").cast("bigint") * HOUR + start_epoch).alias(
                "hour_start"
            ),
            coalesce("count", lit(0)).alias("actual_attacks"),
            "predicted_attacks",
        )
    )
