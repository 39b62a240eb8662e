"""Climate reports: dew points, monthly extremes and the normals of each day of the year."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nubila.operators.observations import MEASURES, SENTINEL

# Magnus formula over water: dimensionless factor and temperature in degrees Celsius.
MAGNUS_FACTOR = 17.62
MAGNUS_TEMPERATURE = 243.12

NORMAL_SHARES = (0.1, 0.5, 0.9)
SKETCH_SIZE = 4000  # values a sketch holds exactly; beyond them its rank error is under 0.1 %


def present(measure: str) -> Column:
    """A measure, null where it is the sentinel."""
    return F.nullif(F.col(measure), F.lit(SENTINEL))


def dew_point(temperature: Column, humidity: Column) -> Column:
    """Dew point in degrees Celsius, null without a temperature or a humidity of 1 to 100 %."""
    g = F.log(humidity / 100.0) + MAGNUS_FACTOR * temperature / (MAGNUS_TEMPERATURE + temperature)
    return F.when(humidity.between(1, 100), MAGNUS_TEMPERATURE * g / (MAGNUS_FACTOR - g))


def dew_point_series(stored: DataFrame) -> DataFrame:
    """``City, Schedule, Temperature, Humidity, dew_point`` of every stored observation."""
    rows = stored.select("City", "Schedule", present("Temperature").alias("Temperature"), present("Humidity").alias("Humidity"))
    return rows.withColumn("dew_point", dew_point(F.col("Temperature"), F.col("Humidity")))


def monthly_climate_report(summaries: DataFrame) -> DataFrame:
    """Per station and month of daily summaries: mean and extreme temperatures with their first days, wind and frost.

    Where the lowest temperature is the sentinel, it also entered that day's mean, which is left out.
    """
    low, high = present("TempMin"), present("TempMax")
    coldest = F.min(F.when(low.isNotNull(), F.struct(low.alias("value"), "Day")))
    hottest = F.min(F.when(high.isNotNull(), F.struct((-high).alias("value"), "Day")))
    return (
        summaries.groupBy("City", F.trunc("Day", "month").alias("Month"))
        .agg(
            F.count(F.lit(1)).alias("days"),
            F.avg(F.when(F.coalesce(F.col("TempMin") != SENTINEL, F.lit(True)), present("TempAvg"))).alias("TempAvg"),
            coldest.alias("coldest"),
            hottest.alias("hottest"),
            F.max(present("WindMax")).alias("WindMax"),
            F.count(F.when(low < 0, 1)).alias("frost_days"),
        )
        .select(
            "City",
            "Month",
            "days",
            "TempAvg",
            F.col("coldest.value").alias("TempMin"),
            F.col("coldest.Day").alias("coldest_day"),
            (-F.col("hottest.value")).alias("TempMax"),
            F.col("hottest.Day").alias("hottest_day"),
            "WindMax",
            "frost_days",
        )
    )


def normal_sketches(readings: DataFrame) -> DataFrame:
    """A mergeable quantile sketch per station, day of the year and measure, all years together."""
    values = F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), present(m).cast("long").alias("value")) for m in MEASURES]))
    rows = readings.select("City", F.month("Schedule").alias("month"), F.dayofmonth("Schedule").alias("day"), values.alias("v"))
    return (
        rows.where("v.value is not null")
        .groupBy("City", "month", "day", "v.measure")
        .agg(F.kll_sketch_agg_bigint("v.value", SKETCH_SIZE).alias("sketch"))
    )


def merged_sketches(*tables: DataFrame) -> DataFrame:
    """Sketches of several periods as one table, without the readings they were made from."""
    rows = tables[0]
    for table in tables[1:]:
        rows = rows.unionByName(table)
    return rows.groupBy("City", "month", "day", "measure").agg(F.kll_merge_agg_bigint("sketch", SKETCH_SIZE).alias("sketch"))


def normals(sketches: DataFrame) -> DataFrame:
    """``readings`` and the usual ``low``, ``median`` and ``high`` value of each sketch."""
    found = F.kll_sketch_get_quantile_bigint("sketch", F.array(*map(F.lit, NORMAL_SHARES)))
    return sketches.select(
        "City", "month", "day", "measure", F.kll_sketch_get_n_bigint("sketch").alias("readings"), found.alias("q")
    ).select(
        "City", "month", "day", "measure", "readings", *[F.col("q")[i].cast("int").alias(n) for i, n in enumerate(("low", "median", "high"))]
    )
