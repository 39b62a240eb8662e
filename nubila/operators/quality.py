"""Data-quality reports over reading messages and stored observations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nubila.functions.condition import is_rain
from nubila.functions.timefmt import STATION_TIME_ZONE, wall_clock
from nubila.operators.asof import asof_backward
from nubila.operators.observations import MEASURES, SENTINEL


def reading_quality_by_day(valid: DataFrame) -> DataFrame:
    """Per station-day counts over all valid messages, corrections included.

    Copies are dropped first with a partial aggregation by ``seq``; the
    per-day counts are then partial aggregates too, and the distinct count
    of times needs at most one row per distinct time of a day.
    """
    distinct = valid.dropDuplicates(["seq"]).withColumn("Day", F.to_date("Schedule"))
    sentinel_count: Column = F.lit(0)
    null_count: Column = F.lit(0)
    failed: Column = F.lit(True)
    for m in MEASURES:
        sentinel_count = sentinel_count + F.when(F.col(m) == SENTINEL, 1).otherwise(0)
        null_count = null_count + F.when(F.col(m).isNull(), 1).otherwise(0)
        failed = failed & F.coalesce(F.col(m) == SENTINEL, F.lit(False))
    return distinct.groupBy("City", "Day").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_distinct("Schedule").alias("times"),
        F.sum(sentinel_count).cast("bigint").alias("sentinels"),
        F.sum(null_count).cast("bigint").alias("nulls"),
        F.count(F.when(F.col("Condition").isNull(), 1)).alias("null_conditions"),
        F.count(F.when(failed, 1)).alias("failed"),
    )


def arrival_wall_clock(instant: Column, zone: str = STATION_TIME_ZONE) -> Column:
    """Broker time as wall clock in ``zone``, full precision."""
    return wall_clock(instant, zone)


def late_reading_days(valid_with_arrival: DataFrame) -> DataFrame:
    """Station-days that received at least one message on a later day.

    Input: valid messages with ``kafka_ts``.  ``late`` counts messages whose
    Rome arrival day is after the day they describe; ``max_delay_hours`` is
    the largest arrival-minus-reading time among them.
    """
    rows = (
        valid_with_arrival.dropDuplicates(["seq"])
        .withColumn("Day", F.to_date("Schedule"))
        .withColumn("_arrival", arrival_wall_clock(F.col("kafka_ts")))
    )
    is_late = F.to_date("_arrival") > F.col("Day")
    delay_hours = F.expr("timestampdiff(MICROSECOND, Schedule, _arrival)") / F.lit(3.6e9)
    report = rows.groupBy("City", "Day").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(is_late, 1)).alias("late"),
        F.max(F.when(is_late, delay_hours)).alias("max_delay_hours"),
    )
    return report.where(F.col("late") > 0)


# Seconds between two readings of a healthy station.
READING_INTERVAL_SECONDS = 30
SECONDS_PER_DAY = 86_400


def station_daily_coverage(stored: DataFrame, interval_seconds: int = READING_INTERVAL_SECONDS) -> DataFrame:
    """How much of each station-day the stored readings cover.

    ``readings`` distinct times, ``first`` and ``last`` of them, and
    ``coverage``: the share of the day's slots of one nominal interval that
    hold a reading.  A low value marks a scraper outage, however many
    readings the rest of the day has.
    """
    second = F.hour("Schedule") * 3600 + F.minute("Schedule") * 60 + F.second("Schedule")
    slots = F.count_distinct(F.floor(second / interval_seconds))
    rows = stored.withColumn("Day", F.to_date("Schedule"))
    return rows.groupBy("City", "Day").agg(
        F.count(F.lit(1)).alias("readings"),
        F.min("Schedule").alias("first"),
        F.max("Schedule").alias("last"),
        (slots * F.lit(float(interval_seconds)) / F.lit(float(SECONDS_PER_DAY))).alias("coverage"),
    )


def reading_gaps(stored: DataFrame, threshold_seconds: int = 600) -> DataFrame:
    """Consecutive stored readings of a station more than a threshold apart.

    Consecutive pairs within a day come from a window over ``(City, Day)``,
    whose size a station's day bounds.  Pairs that cross midnight (the last
    reading of one day and the first of the next) come from a small per-day
    table of first and last times, so no window ever holds a whole station's
    history.
    """
    rows = stored.select("City", "Schedule").withColumn("Day", F.to_date("Schedule"))
    by_day = Window.partitionBy("City", "Day").orderBy("Schedule")
    within = rows.select(
        "City",
        F.lag("Schedule").over(by_day).alias("gap_start"),
        F.col("Schedule").alias("gap_end"),
    ).where(F.col("gap_start").isNotNull())
    days = rows.groupBy("City", "Day").agg(
        F.min("Schedule").alias("first"), F.max("Schedule").alias("last")
    )
    across = days.select(
        "City",
        F.lag("last").over(Window.partitionBy("City").orderBy("Day")).alias("gap_start"),
        F.col("first").alias("gap_end"),
    ).where(F.col("gap_start").isNotNull())
    pairs = within.unionByName(across)
    seconds = F.expr("timestampdiff(SECOND, gap_start, gap_end)")
    return pairs.select("City", "gap_start", "gap_end", seconds.cast("bigint").alias("gap_seconds")).where(
        F.col("gap_seconds") > threshold_seconds
    )


TREND_LAG_SECONDS = 3 * 3600
TREND_TOLERANCE_SECONDS = 3600


def station_pressure_trend(
    stored: DataFrame, lag_seconds: int = TREND_LAG_SECONDS, tolerance_seconds: int = TREND_TOLERANCE_SECONDS
) -> DataFrame:
    """Pressure change over the last three hours at every stored reading.

    For a reading at time t the reference is the station's latest reading
    with a pressure at or before t - 3 h, if it is no older than t - 4 h.
    Output: ``City, Schedule, Pressure, ref_schedule, ref_pressure,
    change_3h`` (reference columns null when there is none).  The lookup is
    an as-of search (:func:`nubila.operators.asof.asof_backward`), bounded
    per station-day.
    """
    valid = stored.where(F.col("Pressure").isNotNull() & (F.col("Pressure") != SENTINEL)).select(
        "City", "Schedule", "Pressure"
    )
    probes = valid.withColumn("_at", F.col("Schedule") - F.expr(f"INTERVAL {lag_seconds} SECONDS"))
    matched = asof_backward(probes, valid, "City", "_at", "Schedule", ["Pressure"], tolerance_seconds)
    return matched.select(
        "City",
        "Schedule",
        "Pressure",
        F.col("ref_Schedule").alias("ref_schedule"),
        F.col("ref_Pressure").alias("ref_pressure"),
        (F.col("Pressure") - F.col("ref_Pressure")).alias("change_3h"),
    )


CONDITION_HOURS_CAP_SECONDS = 3600


def station_condition_hours(stored: DataFrame, cap_seconds: int = CONDITION_HOURS_CAP_SECONDS) -> DataFrame:
    """Hours per station-day spent under each weather condition.

    Each reading stands for the time until the station's next reading,
    capped at ``cap_seconds`` so an outage does not count as weather; the
    last reading of a station has no successor and counts nothing.  The
    successor comes from a window per station-day plus, for a day's last
    reading, the first reading of the station's next day with readings.
    Output: ``City, Day, Condition, hours`` (null conditions form their own
    group).
    """
    rows = stored.select("City", "Schedule", "Condition").withColumn("Day", F.to_date("Schedule"))
    by_day = Window.partitionBy("City", "Day").orderBy("Schedule")
    rows = rows.withColumn("_next", F.lead("Schedule").over(by_day))
    firsts = rows.groupBy("City", "Day").agg(F.min("Schedule").alias("_first"))
    firsts = firsts.withColumn(
        "_next_day_first", F.lead("_first").over(Window.partitionBy("City").orderBy("Day"))
    )
    joined = rows.join(firsts.select("City", "Day", "_next_day_first"), ["City", "Day"], "left")
    successor = F.coalesce(F.col("_next"), F.col("_next_day_first"))
    seconds = F.least(
        F.expr("timestampdiff(SECOND, Schedule, _successor)"), F.lit(cap_seconds).cast("bigint")
    )
    return (
        joined.withColumn("_successor", successor)
        .where(F.col("_successor").isNotNull())
        .groupBy("City", "Day", "Condition")
        .agg((F.sum(seconds) / F.lit(3600.0)).alias("hours"))
    )


def station_rain_spells(stored: DataFrame) -> DataFrame:
    """Spells of consecutive rain readings per station: start, end and duration.

    A spell is a maximal run of a station's stored readings, in time order,
    whose condition names rain.  A reading starts a spell when its
    predecessor is not rain (or it has none) and ends one when its
    successor is not rain; predecessors and successors come from windows per
    station-day plus a per-day table of first and last readings.  Each end
    is paired with the latest start at or before it by an as-of lookup, so
    spells across midnight need no per-station window.
    Output: ``City, spell_start, spell_end, duration_seconds``.
    """
    rows = stored.select(
        "City", "Schedule", is_rain(F.col("Condition")).alias("_rain")
    ).withColumn("Day", F.to_date("Schedule"))
    by_day = Window.partitionBy("City", "Day").orderBy("Schedule")
    rows = rows.withColumn("_prev", F.lag("_rain").over(by_day)).withColumn("_next", F.lead("_rain").over(by_day))
    days = rows.groupBy("City", "Day").agg(
        F.min_by("_rain", "Schedule").alias("_first_rain"), F.max_by("_rain", "Schedule").alias("_last_rain")
    )
    by_station = Window.partitionBy("City").orderBy("Day")
    days = days.select(
        "City",
        "Day",
        F.lag("_last_rain").over(by_station).alias("_prev_day_last"),
        F.lead("_first_rain").over(by_station).alias("_next_day_first"),
    )
    rows = rows.join(days, ["City", "Day"], "left").where(F.col("_rain"))
    prev_rain = F.coalesce(F.col("_prev"), F.col("_prev_day_last"), F.lit(False))
    next_rain = F.coalesce(F.col("_next"), F.col("_next_day_first"), F.lit(False))
    starts = rows.where(~prev_rain).select("City", F.col("Schedule").alias("start"))
    ends = rows.where(~next_rain).select("City", F.col("Schedule").alias("end"))
    spells = asof_backward(ends, starts, "City", "end", "start", [], tolerance_seconds=2**62, prefix="spell_")
    return spells.select(
        "City",
        "spell_start",
        F.col("end").alias("spell_end"),
        F.expr("timestampdiff(SECOND, spell_start, end)").cast("bigint").alias("duration_seconds"),
    )
