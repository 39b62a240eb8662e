"""Forecasting each station's mean temperature for the coming day.

The change from a station's last value is explained by how far that value lies from the
station's mean over its last week and over all earlier days.  The weights of
these two pulls come from all stations' earlier days.  They need only a few sums for each
day, so every day is forecast by a model that has seen nothing of that day or later.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nubila.operators.climate import present

WEEK = 7
RIDGE = 1.0  # keeps the weights near zero, and forecasts near the last value, until there is enough to learn from


def daily_temperatures(stored: DataFrame) -> DataFrame:
    """``City, Day, actual``: the mean temperature of every date with a value."""
    days = stored.groupBy("City", F.to_date("Schedule").alias("Day")).agg(F.avg(present("Temperature")).alias("actual"))
    return days.where("actual is not null")


def station_forecast(stored: DataFrame, test_from: str) -> DataFrame:
    """``City, Day, actual, last_value, forecast`` from ``test_from`` on, and for the day after the latest one."""
    days = daily_temperatures(stored)
    coming = F.date_add(F.max("Day").over(Window.partitionBy()), 1)  # of a row for each station
    last_days = days.groupBy("City").agg(F.max("Day").alias("Day")).select("City", coming.alias("Day"), F.lit(None).cast("double").alias("actual"))
    rows = days.unionByName(last_days)
    before = Window.partitionBy("City").orderBy("Day")  # a row for each day of a station
    earlier = before.rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.select(
        "City",
        "Day",
        "actual",
        F.last("actual").over(earlier).alias("last_value"),
        F.avg("actual").over(before.rowsBetween(-WEEK, -1)).alias("week"),
        F.avg("actual").over(earlier).alias("always"),
    ).where("last_value is not null")
    a, b, change = F.col("week") - F.col("last_value"), F.col("always") - F.col("last_value"), F.col("actual") - F.col("last_value")
    products = {"aa": a * a, "ab": a * b, "bb": b * b, "ac": a * change, "bc": b * change}
    sums = rows.groupBy("Day").agg(*[F.sum(F.when(F.col("actual").isNotNull(), p)).alias(n) for n, p in products.items()])
    seen = Window.orderBy("Day").rowsBetween(Window.unboundedPreceding, -1)  # a row for each day
    sums = sums.select("Day", *[F.coalesce(F.sum(n).over(seen), F.lit(0.0)).alias(n) for n in products])
    aa, bb = F.col("aa") + RIDGE, F.col("bb") + RIDGE
    size = aa * bb - F.col("ab") ** 2
    weights = sums.select(
        "Day", ((bb * F.col("ac") - F.col("ab") * F.col("bc")) / size).alias("to_week"), ((aa * F.col("bc") - F.col("ab") * F.col("ac")) / size).alias("to_always")
    )
    forecast = F.col("last_value") + F.col("to_week") * a + F.col("to_always") * b
    wanted = F.col("actual").isNull() | (F.col("Day") >= F.lit(test_from).cast("date"))
    return rows.where(wanted).join(weights, "Day").select("City", "Day", "actual", "last_value", forecast.alias("forecast"))
