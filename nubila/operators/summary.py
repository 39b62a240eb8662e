"""Daily summaries of stored observations.

Eight measures per station and calendar day: the means of temperature,
humidity, visibility, wind and pressure rounded half to even, the minimum
and maximum temperature and the maximum wind.  By default the scraper's
-999 sentinel and null count as missing; ``missing="keep"`` reproduces the
archived text form, where a null counts as -999 and the sentinel is
averaged like any other value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nubila.functions.numbers import format_paren_int
from nubila.operators.observations import MISSING_EXCLUDE, MISSING_KEEP, SENTINEL

SUMMARY_MEASURES = (
    "TempAvg",
    "TempMin",
    "TempMax",
    "Humidity",
    "Visibility",
    "WindAvg",
    "WindMax",
    "Pressure",
)
SUMMARY_COLUMNS = ("City", "Day", *SUMMARY_MEASURES)


def _value(name: str, missing: str) -> Column:
    col = F.col(name)
    if missing == MISSING_KEEP:
        return F.coalesce(col, F.lit(SENTINEL))
    return F.nullif(col, F.lit(SENTINEL))


def summary_aggregates(missing: str = MISSING_EXCLUDE) -> list[Column]:
    """The eight unrounded aggregates, in summary column order."""
    t, h, v = _value("Temperature", missing), _value("Humidity", missing), _value("Visibility", missing)
    w, p = _value("Wind", missing), _value("Pressure", missing)
    return [
        F.avg(t).alias("TempAvg"),
        F.min(t).alias("TempMin"),
        F.max(t).alias("TempMax"),
        F.avg(h).alias("Humidity"),
        F.avg(v).alias("Visibility"),
        F.avg(w).alias("WindAvg"),
        F.max(w).alias("WindMax"),
        F.avg(p).alias("Pressure"),
    ]


def daily_summary(stored: DataFrame, missing: str = MISSING_EXCLUDE, having: Column | None = None) -> DataFrame:
    """One integer summary row per ``(City, Day)`` of the stored observations.

    With ``having``, only station-days with a row for which it is true.

    A single hash aggregate with map-side partial aggregation, so a busy
    station-day never gathers its raw rows in one task.
    """
    if "Day" not in stored.columns:
        stored = stored.withColumn("Day", F.to_date("Schedule"))
    wanted = F.bool_or(F.lit(True) if having is None else having).alias("_wanted")
    raw = stored.groupBy("City", "Day").agg(*summary_aggregates(missing), wanted).where("_wanted")
    return raw.select(
        "City",
        "Day",
        *[F.bround(F.col(m), 0).cast("int").alias(m) for m in SUMMARY_MEASURES],
    )


def daily_summary_text(stored: DataFrame) -> DataFrame:
    """The archived text form: sentinels kept, negatives in parentheses."""
    if "Day" not in stored.columns:
        stored = stored.withColumn("Day", F.to_date("Schedule"))
    raw = stored.groupBy("City", "Day").agg(*summary_aggregates(MISSING_KEEP))
    return raw.select("City", "Day", *[format_paren_int(F.col(m)).alias(m) for m in SUMMARY_MEASURES])


def touched_days(valid: DataFrame) -> DataFrame:
    """Every station-day with a valid message: message count and highest ``seq``.

    ``valid`` may still hold copies under one ``seq``; they count once.
    Copies are dropped first (a partial aggregation by ``seq``), so the
    per-day counts are plain partial aggregates and a busy station-day
    never needs all its messages in one task.
    """
    return (
        valid.dropDuplicates(["seq"])
        .withColumn("Day", F.to_date("Schedule"))
        .groupBy("City", "Day")
        .agg(F.count(F.lit(1)).alias("messages"), F.max("seq").alias("max_seq"))
    )
