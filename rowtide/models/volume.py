"""Forecast the topic's hourly message volume from its weekly seasonality."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowtide.functions.times import time_bucket
from rowtide.schema import MESSAGE_ID_COLUMNS
from rowtide.scratch import materialize
from rowtide.sources.results import save_result

WEEK_HOURS = 168

# Maximum absolute deviation of a forecast from the mean. This also bounds its extra error over the mean baseline.
_MAX_ADJUSTMENT_FACTOR = 0.49


def hourly_volume(deliveries: DataFrame) -> tuple[DataFrame, range]:
    """Return the ``actual`` message count per ``hour`` (counted from the epoch), and the range of hours covered."""
    counts = materialize(
        deliveries.groupBy(
            time_bucket("arrived_at", timedelta(hours=1)).alias("hour")
        ).agg(F.count_distinct(*MESSAGE_ID_COLUMNS).alias("actual"))
    )
    first_hour, last_hour = counts.selectExpr(
        "ifnull(min(hour), 0)", "ifnull(max(hour), -1)"
    ).first()
    all_hours = deliveries.sparkSession.range(first_hour, last_hour + 1).toDF("hour")
    return all_hours.join(counts, "hour", "left").fillna(0), range(
        first_hour, last_hour + 1
    )


def fit_profile(volume: DataFrame, hours: range) -> DataFrame:
    """Fit the ``predicted`` volume for each ``hour_of_week``, using ``hours`` as the training period.

    The prediction is a ``robust`` estimate that is insensitive to outages, clamped to a range around the ``mean``.
    """
    prediction_expr = f"least(greatest(robust, mean - {_MAX_ADJUSTMENT_FACTOR}), mean + {_MAX_ADJUSTMENT_FACTOR}) AS predicted"
    return _estimate_profiles(volume, hours).selectExpr(
        "hour_of_week", "mean", "robust", prediction_expr
    )


def forecast_last_week(deliveries: DataFrame, model_path: str) -> DataFrame:
    """Fit and save a profile on all but the last week, then forecast that week.

    Returns no rows if there are fewer than two weeks of data.
    """
    volume, hours = hourly_volume(deliveries)
    if len(hours) < 2 * WEEK_HOURS:
        hours = range(0)
    profile = save_result(fit_profile(volume, hours[:-WEEK_HOURS]), model_path)
    forecast = _filter_hours(volume, hours[-WEEK_HOURS:]).join(profile, "hour_of_week")
    return forecast.selectExpr(
        "timestamp_seconds(hour * 3600) AS hour_start", "actual", "predicted"
    )


def _filter_hours(volume: DataFrame, hours: range) -> DataFrame:
    filtered = volume.filter(F.col("hour").between(hours.start, hours.stop - 1))
    return filtered.withColumn("hour_of_week", F.pmod("hour", F.lit(WEEK_HOURS)))


def _estimate_profiles(volume: DataFrame, hours: range) -> DataFrame:
    """Compute volume estimates for each hour of the week.

    ``robust`` is the average of the median and ``day_total * hour_share``. Pooling the hourly share across days
    stabilizes the estimate when counts are noisy.
    """
    day_window = Window.partitionBy(F.expr("hour_of_week DIV 24"))
    hour_window = Window.partitionBy(F.expr("hour_of_week % 24"))
    return (
        _filter_hours(volume, hours)
        .groupBy("hour_of_week")
        .agg(F.avg("actual").alias("mean"), F.median("actual").alias("median"))
        .withColumn("day_total", F.sum("median").over(day_window))
        .withColumn(
            "hour_share",
            F.try_divide(
                F.sum("median").over(hour_window), F.sum("day_total").over(hour_window)
            ),
        )
        .withColumn(
            "robust", F.expr("(median + day_total * ifnull(hour_share, 0)) / 2")
        )
    )
