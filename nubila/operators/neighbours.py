"""Comparing stations with their nearest neighbours, to spot faulty sensors."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nubila.operators.climate import present
from nubila.shipping import ship_package

LAPSE_RATE = 0.0065  # degrees that a metre of height takes
BLOCK = 256  # stations compared with all others at once


def station_day_values(stations: DataFrame, stored: DataFrame) -> DataFrame:
    """The mean temperature of each station and day, with the station's place."""
    days = stored.groupBy("City", F.to_date("Schedule").alias("Day")).agg(F.avg(present("Temperature")).alias("temperature"))
    places = stations.select("station_id", "City", "latitude", "longitude", "elevation_m")
    return days.where("temperature is not null").join(places, "City")


def _compared(nearest: int):
    def compare(day: pd.DataFrame) -> pd.DataFrame:
        day = day.sort_values("station_id", ignore_index=True)
        latitude, longitude = np.radians(day["latitude"].to_numpy()), np.radians(day["longitude"].to_numpy())
        height, value = day["elevation_m"].to_numpy(float), day["temperature"].to_numpy()
        expected = np.full(len(day), np.nan)
        count = min(nearest, len(day) - 1)
        for start in range(0, len(day) if count else 0, BLOCK):
            own = np.arange(start, min(start + BLOCK, len(day)))
            across = np.sin((latitude - latitude[own, None]) / 2) ** 2
            along = np.cos(latitude) * np.cos(latitude[own, None]) * np.sin((longitude - longitude[own, None]) / 2) ** 2
            distance = across + along  # ascends with the great-circle distance
            distance[np.arange(len(own)), own] = np.inf
            near = np.argsort(distance, axis=1, kind="stable")[:, :count]  # of equal ones, the lower station_id first
            expected[own] = (value[near] + LAPSE_RATE * (height[near] - height[own, None])).mean(axis=1)
        day["neighbours"], day["expected"] = count, expected
        return day[["station_id", "City", "Day", "temperature", "neighbours", "expected"]]

    return compare


def station_neighbour_check(stations: DataFrame, stored: DataFrame, nearest: int = 5) -> DataFrame:
    """Each station's temperature of a day against its nearest stations that reported on that day.

    Their values are corrected for the difference in height.  A task compares the
    stations of one day, which has a row for each station at most.
    """
    ship_package(stored.sparkSession)
    found = station_day_values(stations, stored).groupBy("Day").applyInPandas(
        _compared(nearest), "station_id long, City string, Day date, temperature double, neighbours int, expected double"
    )
    expected = F.when(F.col("neighbours") > 0, F.col("expected"))
    return found.withColumn("expected", expected).withColumn("difference", F.col("temperature") - F.col("expected"))
