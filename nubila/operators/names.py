"""Bringing readings filed under variants of a station's name back to their station."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nubila.operators.observations import MEASURES, OBSERVATION_COLUMNS, latest_per_key
from nubila.operators.store import ObservationStore, with_day
from nubila.shipping import ship_package


def name_key(name: str) -> str:
    """Equal for names that differ in case, outer white space or the composition of accents only."""
    return unicodedata.normalize("NFD", unicodedata.normalize("NFD", name.strip()).casefold())


def _keyed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield batch.assign(name_key=[name_key(name) for name in batch["City"]])


def station_spellings(names: DataFrame, stations: DataFrame) -> DataFrame:
    """``City, station_id, official`` for every name in the column ``City`` of ``names``.

    A name that is exactly a station's belongs to it; another one to the only station
    whose name has the same key.  The rest have no station.
    """
    ship_package(names.sparkSession)
    exact = stations.select("City", F.col("station_id").alias("own_id"))
    keyed = stations.select("City", "station_id").mapInPandas(_keyed, "City string, station_id long, name_key string")
    only = keyed.groupBy("name_key").agg(F.first("station_id").alias("key_id"), F.first("City").alias("key_city"), F.count(F.lit(1)).alias("n"))
    own = names.select("City").distinct().mapInPandas(_keyed, "City string, name_key string")
    found = own.join(exact, "City", "left").join(only.where("n = 1"), "name_key", "left")
    official = F.when(F.col("own_id").isNotNull(), F.col("City")).otherwise(F.col("key_city"))
    return found.select("City", F.coalesce("own_id", "key_id").alias("station_id"), official.alias("official"))


def repaired_readings(valid: DataFrame, spellings: DataFrame) -> DataFrame:
    """One row per station and time, the highest ``seq`` winning whatever its spelling, with the name it was ``sent_as``."""
    rows = valid.join(spellings.where("station_id is not null"), "City").select(
        "station_id", F.col("official").alias("City"), "Schedule", "seq", F.col("City").alias("sent_as"), *MEASURES, "Condition"
    )
    latest = latest_per_key(rows, ["station_id", "Schedule"])
    return latest.select("station_id", "City", "Schedule", "seq", "sent_as", *MEASURES, "Condition")


def repair_store(table: ObservationStore, stations: DataFrame, staging: str) -> list:
    """File the stored readings under their official names; returns the days that changed.

    Only days with another spelling are rewritten.  Where both names have a reading for
    the same time, the higher ``seq`` stays.  Readings without a station stay as they are.
    """
    stored = table.read()
    spellings = station_spellings(stored, stations).persist()
    try:
        other = spellings.where("station_id is not null and City != official").select("City")
        days = table.touched_days(stored.join(other, "City", "left_semi"))
        if days:
            rows = table.read_days(days).join(spellings, "City").withColumn("City", F.coalesce("official", "City"))
            table.rewrite(with_day(latest_per_key(rows.select(*OBSERVATION_COLUMNS), ["City", "Schedule"])), staging)
    finally:
        spellings.unpersist()
    return days
