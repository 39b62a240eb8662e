"""Queries behind the dashboard: series, latest rows and top-k tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nubila.operators.observations import OBSERVATION_COLUMNS, latest_per_key, stored_observations
from nubila.operators.summary import daily_summary


def day_prefilter(value: Column, day: dt.date | str) -> Column:
    """Cheap test that a raw message *may* carry a time on ``day``.

    A JSON string naming that day contains the text ``yyyy-MM-dd`` unless its
    digits are written as ``\\u`` escapes, so messages with neither are
    skipped before the JSON parse.  Exact: it never drops a message the full
    check would keep.
    """
    return value.contains(str(day)) | value.contains("\\u")


def filter_day(valid: DataFrame, day: dt.date | str) -> DataFrame:
    """Stored observations of one wall-clock calendar day, across stations."""
    day_col = F.lit(str(day)).cast("date")
    rows = valid.where(F.to_date("Schedule") == day_col)
    return stored_observations(rows).select(*OBSERVATION_COLUMNS)


def intraday_series(valid: DataFrame, day: dt.date | str) -> DataFrame:
    """One day's stored readings with their 1-based position per station."""
    rows = filter_day(valid, day)
    position = F.row_number().over(Window.partitionBy("City").orderBy("Schedule"))
    return rows.withColumn("position", position.cast("int")).orderBy("City", "Schedule")


def history_series(stored: DataFrame, start: dt.date | str, end: dt.date | str) -> DataFrame:
    """Daily summaries of every station between two days inclusive."""
    in_range = stored.where(
        F.to_date("Schedule").between(F.lit(str(start)).cast("date"), F.lit(str(end)).cast("date"))
    )
    return daily_summary(in_range).orderBy("City", "Day")


def latest_observations(valid: DataFrame) -> DataFrame:
    """Each station's stored observation with the latest wall-clock time.

    The winner of a station's latest key is its valid row with the greatest
    ``(Schedule, seq)``, so one partially aggregated ``max_by`` suffices.
    """
    return latest_per_key(
        valid.select(*OBSERVATION_COLUMNS), ["City"], F.struct("Schedule", "seq")
    ).select(*OBSERVATION_COLUMNS)


def latest_per_group(
    rows: DataFrame, group: str, order: list[Column], k: int, rank_name: str = "rank"
) -> DataFrame:
    """The top ``k`` rows of each group by ``order`` (rank 1 first).

    ``row_number() <= k`` is planned with a map-side group limit, so every
    task ships at most ``k`` rows per group to the shuffle however large a
    group is.
    """
    rank = F.row_number().over(Window.partitionBy(group).orderBy(*order))
    return rows.withColumn(rank_name, rank.cast("int")).where(F.col(rank_name) <= k)



def daily_extremes_rank(summaries: DataFrame) -> DataFrame:
    """Stations ranked per day by temperature range (max minus min), widest first.

    Works on daily summaries, one row per station-day, so each day's window
    holds at most one row per station.  Ties share a rank; days or
    stations without both temperatures are left out.
    """
    spread = summaries.where(F.col("TempMin").isNotNull() & F.col("TempMax").isNotNull()).select(
        "Day", "City", "TempMin", "TempMax", (F.col("TempMax") - F.col("TempMin")).alias("TempRange")
    )
    rank = F.rank().over(Window.partitionBy("Day").orderBy(F.col("TempRange").desc()))
    return spread.withColumn("rank", rank.cast("int"))
