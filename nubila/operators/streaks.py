"""Cloudy streaks per camera, alerts, restart flags and the alert outbox.

``run_length`` of a frame is the number of consecutive ``nuvoloso`` labels
ending at it in its camera's ``seq`` order; any other label (null, ``nd``,
other case or padding) resets it to 0.  An alert fires when the run length
is exactly 2, so once per streak of two or more.

The run length is a prefix scan.  A per-camera window would put a busy
camera's whole history in one task, so the scan is done in three bounded
steps instead:

1. rows are cut into chunks of ``chunk`` consecutive ``seq`` values per
   camera, and a window inside each chunk gives the local run length and
   whether a reset has been seen;
2. a small table with one row per ``(camera, chunk)`` (row count and run
   length at the chunk's end) is scanned per camera to give the run length
   carried into each chunk;
3. the carry is added to rows of a chunk that precede its first reset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nubila.functions.condition import is_rain

CLOUDY = "nuvoloso"
UNUSABLE = "nd"
ALERT_RUN_LENGTH = 2
DEFAULT_CHUNK = 1_000_000

# Text of an outbox alert; %s is the station's name.
ALERT_MESSAGE = "Bad weather alert for %s: the webcam has seen cloudy sky in two consecutive frames"


def distinct_labels(labels: DataFrame) -> DataFrame:
    """Frame labels with copies under one ``seq`` dropped."""
    return labels.dropDuplicates(["seq"])


def runs_in_chunks(rows: DataFrame, key: str, cloudy: Column) -> DataFrame:
    """Adds, within each ``(key, _chunk)``, the position, that of the last reset and the run length."""
    in_chunk = Window.partitionBy(key, "_chunk").orderBy("seq")
    upto = in_chunk.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumn("_pos", F.row_number().over(in_chunk))
    rows = rows.withColumn("_last_reset", F.max(F.when(~cloudy, F.col("_pos"))).over(upto))
    return rows.withColumn("_local", F.col("_pos") - F.coalesce(F.col("_last_reset"), F.lit(0)))


def chunk_ends(rows: DataFrame, key: str) -> DataFrame:
    """One row per ``(key, _chunk)`` of :func:`runs_in_chunks`: its rows and where its last reset is."""
    return rows.groupBy(key, "_chunk").agg(F.count(F.lit(1)).alias("_n"), F.max("_last_reset").alias("_chunk_reset"))


def carried_runs(ends: DataFrame, key: str) -> DataFrame:
    """``key, _chunk, _carry``: the run length that reaches each chunk from those before it."""
    by_chunk = Window.partitionBy(key).orderBy("_chunk")
    before = by_chunk.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ends = ends.withColumn("_total", F.sum("_n").over(before))
    ends = ends.withColumn(
        "_anchor",
        F.last(
            F.when(
                F.col("_chunk_reset").isNotNull(),
                F.struct(
                    (F.col("_n") - F.col("_chunk_reset")).alias("tail"),
                    F.col("_total").alias("total"),
                ),
            ),
            ignorenulls=True,
        ).over(before),
    )
    end_run = F.when(
        F.col("_anchor").isNull(), F.col("_total")
    ).otherwise(F.col("_anchor.tail") + F.col("_total") - F.col("_anchor.total"))
    ends = ends.withColumn("_end_run", end_run)
    return ends.select(key, "_chunk", F.coalesce(F.lag("_end_run").over(by_chunk), F.lit(0)).alias("_carry"))


def run_lengths(
    labels: DataFrame,
    key: str = "Camera",
    label: str = "Evaluate",
    chunk: int = DEFAULT_CHUNK,
    cloudy: str = CLOUDY,
) -> DataFrame:
    """Adds ``run_length`` (bigint) to every distinct frame label.

    ``labels`` may hold copies under one ``seq``; they count once.  Work
    per task is bounded by ``chunk`` rows, whatever the size of a camera.
    """
    is_cloudy: Column = F.coalesce(F.col(label) == F.lit(cloudy), F.lit(False))
    # Copies collapse map-side first, so a label replayed many times never
    # gathers in one task; chunk windows then see distinct labels only.
    rows = labels.dropDuplicates(["seq"]).withColumn("_chunk", F.floor(F.col("seq") / F.lit(chunk)))
    rows = runs_in_chunks(rows, key, is_cloudy)
    joined = rows.join(carried_runs(chunk_ends(rows, key), key), [key, "_chunk"], "left")
    run = F.when(
        F.col("_last_reset").isNull(), F.col("_local") + F.coalesce(F.col("_carry"), F.lit(0))
    ).otherwise(F.col("_local"))
    return joined.withColumn("run_length", run.cast("bigint")).drop("_chunk", "_pos", "_last_reset", "_local", "_carry")


def cloudy_alerts(labels: DataFrame, chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """``Camera, seq, Schedule`` of every frame whose run length is exactly 2."""
    runs = run_lengths(labels, chunk=chunk)
    return runs.where(F.col("run_length") == ALERT_RUN_LENGTH).select("Camera", "seq", "Schedule")


def restart_flag(label: Column) -> Column:
    """Text ``True`` for an unusable frame (label exactly ``nd``), else ``False``."""
    return F.when(F.coalesce(label == F.lit(UNUSABLE), F.lit(False)), F.lit("True")).otherwise(F.lit("False"))


def flag_restart(labels: DataFrame) -> DataFrame:
    """``seq, Camera, restart_request`` for every distinct frame."""
    return distinct_labels(labels).select("seq", "Camera", restart_flag(F.col("Evaluate")).alias("restart_request"))


def restart_messages(labels: DataFrame) -> DataFrame:
    """One restart-request message per distinct frame: ``seq, key, value``."""
    value = F.to_json(F.struct(restart_flag(F.col("Evaluate")).alias("restart_request")))
    return distinct_labels(labels).select("seq", F.col("Camera").alias("key"), value.alias("value"))


def alert_outbox(alerts: DataFrame, stations: DataFrame) -> DataFrame:
    """Alerts joined to their camera's station, with the outbox message text.

    The station list is small and bounded (one row per station), so the
    join broadcasts it.
    """
    cams = stations.where(F.col("Camera").isNotNull()).select("Camera", "City").dropDuplicates(["Camera"])
    joined = alerts.join(F.broadcast(cams), "Camera", "left")
    message = F.format_string(ALERT_MESSAGE, F.coalesce(F.col("City"), F.lit("")))
    return joined.select("Camera", "seq", "Schedule", "City", message.alias("message"))


def camera_daily_label_counts(labels: DataFrame, chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """Per camera and day: frames, label counts and alerts raised."""
    runs = run_lengths(labels, chunk=chunk).withColumn("Day", F.to_date("Schedule"))
    ev = F.col("Evaluate")
    return runs.groupBy("Camera", "Day").agg(
        F.count(F.lit(1)).alias("frames"),
        F.count(F.when(ev == F.lit(UNUSABLE), 1)).alias("nd"),
        F.count(F.when(ev == F.lit(CLOUDY), 1)).alias("cloudy"),
        F.count(F.when(~F.coalesce(ev.isin(UNUSABLE, CLOUDY), F.lit(False)), 1)).alias("other"),
        F.count(F.when(F.col("run_length") == ALERT_RUN_LENGTH, 1)).alias("alerts"),
    )


def restart_recovery(labels: DataFrame, chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """For every restart request, the camera's next usable frame.

    A frame labelled exactly ``nd`` requests a restart; the camera has
    recovered at its next frame (in ``seq`` order) with any other label.
    Output: ``Camera, seq, Schedule, recovered_seq, recovered_at,
    frames_to_recovery, seconds_to_recovery``; the ``recovered`` columns are
    null while the camera has not recovered.

    Like the streak scan, the "next usable frame" search runs inside
    bounded ``seq`` chunks per camera; a small per-chunk table supplies the
    first usable frame of later chunks and each chunk's frame offset.
    """
    usable = ~F.coalesce(F.col("Evaluate") == F.lit(UNUSABLE), F.lit(False))
    rows = (
        labels.dropDuplicates(["seq"])
        .withColumn("_chunk", F.floor(F.col("seq") / F.lit(chunk)))
        .withColumn("_usable", usable)
    )
    in_chunk = Window.partitionBy("Camera", "_chunk").orderBy("seq")
    rows = rows.withColumn("_pos", F.row_number().over(in_chunk))
    usable_row = F.when(F.col("_usable"), F.struct("seq", "Schedule", "_pos"))
    # Read backwards, the next usable frame is the last one seen, which takes one pass.
    backwards = Window.partitionBy("Camera", "_chunk").orderBy(F.desc("seq"))
    rows = rows.withColumn(
        "_next_here",
        F.last(usable_row, ignorenulls=True).over(backwards.rowsBetween(Window.unboundedPreceding, -1)),
    )

    chunks = rows.groupBy("Camera", "_chunk").agg(
        F.count(F.lit(1)).alias("_n"), F.min(usable_row).alias("_first_usable")
    )
    by_chunk = Window.partitionBy("Camera").orderBy("_chunk")
    chunks = chunks.withColumn(
        "_offset",
        F.coalesce(F.sum("_n").over(by_chunk.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    )
    first_global = F.when(
        F.col("_first_usable").isNotNull(),
        F.struct(
            F.col("_first_usable.seq").alias("seq"),
            F.col("_first_usable.Schedule").alias("Schedule"),
            (F.col("_offset") + F.col("_first_usable._pos")).alias("gpos"),
        ),
    )
    chunks = chunks.withColumn("_first_g", first_global).withColumn(
        "_next_later",
        F.last("_first_g", ignorenulls=True).over(
            Window.partitionBy("Camera").orderBy(F.desc("_chunk")).rowsBetween(Window.unboundedPreceding, -1)
        ),
    )
    joined = rows.where(~F.col("_usable")).join(
        chunks.select("Camera", "_chunk", "_offset", "_next_later"), ["Camera", "_chunk"], "left"
    )
    here = F.when(
        F.col("_next_here").isNotNull(),
        F.struct(
            F.col("_next_here.seq").alias("seq"),
            F.col("_next_here.Schedule").alias("Schedule"),
            (F.col("_offset") + F.col("_next_here._pos")).alias("gpos"),
        ),
    )
    with_target = joined.withColumn("_target", F.coalesce(here, F.col("_next_later")))
    return with_target.select(
        "Camera",
        "seq",
        "Schedule",
        F.col("_target.seq").alias("recovered_seq"),
        F.col("_target.Schedule").alias("recovered_at"),
        (F.col("_target.gpos") - (F.col("_offset") + F.col("_pos"))).cast("bigint").alias("frames_to_recovery"),
        F.expr("timestampdiff(SECOND, Schedule, _target.Schedule)").cast("bigint").alias("seconds_to_recovery"),
    )


def frame_label_drift(labels: DataFrame) -> DataFrame:
    """Weekly label shares per camera against the previous calendar week.

    Output: ``Camera, Week`` (the Monday), ``frames``, ``nd_share``,
    ``cloudy_share`` and their changes from the week before (null when that
    week has no frames).  A jump in unusable frames points at a failing
    camera or model.  The weekly table is small, so the comparison is a
    join of it with itself shifted by seven days.
    """
    weekly = (
        labels.dropDuplicates(["seq"])
        .withColumn("Week", F.to_date(F.date_trunc("week", F.col("Schedule"))))
        .groupBy("Camera", "Week")
        .agg(
            F.count(F.lit(1)).alias("frames"),
            (F.count(F.when(F.col("Evaluate") == F.lit(UNUSABLE), 1)) / F.count(F.lit(1))).alias("nd_share"),
            (F.count(F.when(F.col("Evaluate") == F.lit(CLOUDY), 1)) / F.count(F.lit(1))).alias("cloudy_share"),
        )
    )
    previous = weekly.select(
        "Camera",
        F.date_add("Week", 7).alias("Week"),
        F.col("nd_share").alias("_prev_nd"),
        F.col("cloudy_share").alias("_prev_cloudy"),
    )
    joined = weekly.join(previous, ["Camera", "Week"], "left")
    return joined.select(
        "Camera",
        "Week",
        "frames",
        "nd_share",
        "cloudy_share",
        (F.col("nd_share") - F.col("_prev_nd")).alias("nd_change"),
        (F.col("cloudy_share") - F.col("_prev_cloudy")).alias("cloudy_change"),
    )


# Station conditions counted as cloudy when compared with a camera's labels.
# (with any kind of rain, whose conditions contain the word for it).
CLOUDY_STATION_CONDITIONS = ("POCO NUVOLOSO", "NUVOLOSO")
AGREEMENT_TOLERANCE_SECONDS = 1800


def camera_station_weather_agreement(
    labels: DataFrame, stations: DataFrame, stored: DataFrame, tolerance_seconds: int = AGREEMENT_TOLERANCE_SECONDS
) -> DataFrame:
    """Per camera and day, how often the camera agrees with its station about clouds.

    Each frame is paired with its station's latest stored reading at or
    before the frame (at most ``tolerance_seconds`` earlier) by an as-of
    lookup; the frame says cloudy when labelled exactly ``nuvoloso``, the
    station when its condition is a cloudy one.  Frames without a weather
    label (unusable or unlabelled), without a reading in time, or whose
    camera has no station, are left out.  Output:
    ``Camera, Day, frames, agree, agreement``.
    """
    from nubila.operators.asof import asof_backward

    cams = stations.where(F.col("Camera").isNotNull()).select("Camera", "City").dropDuplicates(["Camera"])
    says_weather = ~F.lower(F.trim("Evaluate")).isin("", UNUSABLE)  # null for a missing label
    frames = distinct_labels(labels).where(says_weather).select("seq", "Camera", "Schedule", "Evaluate")
    probes = frames.join(cams, "Camera", "inner")
    refs = stored.select("City", "Schedule", "Condition")
    matched = asof_backward(probes, refs, "City", "Schedule", "Schedule", ["Condition"], tolerance_seconds)
    frame_cloudy = F.coalesce(F.col("Evaluate") == F.lit(CLOUDY), F.lit(False))
    station_cloudy = F.coalesce(
        F.col("ref_Condition").isin(*CLOUDY_STATION_CONDITIONS) | is_rain(F.col("ref_Condition")), F.lit(False)
    )
    return (
        matched.where(F.col("ref_Schedule").isNotNull())
        .withColumn("Day", F.to_date("Schedule"))
        .groupBy("Camera", "Day")
        .agg(
            F.count(F.lit(1)).alias("frames"),
            F.count(F.when(frame_cloudy == station_cloudy, 1)).alias("agree"),
        )
        .withColumn("agreement", F.col("agree") / F.col("frames"))
    )


def station_alert_coincidence(labels: DataFrame, stations: DataFrame, stored: DataFrame) -> DataFrame:
    """Per station with a camera and day: cloudy-streak alerts, rain spells, and alerts raised while it rained.

    A day counts if the station has a stored reading or a frame on it.  A spell counts on
    every day it has a reading; within a day, spells are the runs of rain readings.  An
    alert was in rain if the station's latest reading up to then was.
    Output: ``station_id, City, Day, alerts, rain_spells, alerts_in_rain``.
    """
    from nubila.operators.asof import asof_backward

    cams = F.broadcast(stations.where(F.col("Camera").isNotNull()).select("station_id", "City", "Camera"))  # the station list
    keys = ["station_id", "City", "Day"]
    readings = stored.join(cams, "City").select("station_id", "City", F.to_date("Schedule").alias("Day"), "Schedule", is_rain(F.col("Condition")).alias("rain"))
    dry_before = ~F.coalesce(F.lag("rain").over(Window.partitionBy("station_id", "Day").orderBy("Schedule")), F.lit(False))
    spells = readings.withColumn("starts", F.col("rain") & dry_before).select(
        *keys, F.lit(0).alias("alerts"), F.col("starts").cast("int").alias("rain_spells"), F.lit(0).alias("alerts_in_rain")
    )
    frames = labels.select("Camera", F.to_date("Schedule").alias("Day")).distinct().join(cams, "Camera")
    frames = frames.select(*keys, *[F.lit(0).alias(c) for c in ("alerts", "rain_spells", "alerts_in_rain")])
    alerts = cloudy_alerts(labels).join(cams, "Camera").select("station_id", "City", "Schedule")
    refs = stored.select("City", "Schedule", "Condition")
    matched = asof_backward(alerts, refs, "City", "Schedule", "Schedule", ["Condition"], tolerance_seconds=2**62)
    alerts = matched.select(
        "station_id", "City", F.to_date("Schedule").alias("Day"), F.lit(1).alias("alerts"), F.lit(0).alias("rain_spells"),
        is_rain(F.col("ref_Condition")).cast("int").alias("alerts_in_rain"),
    )
    counts = [F.sum(c).cast("bigint").alias(c) for c in ("alerts", "rain_spells", "alerts_in_rain")]
    return spells.unionByName(frames).unionByName(alerts).groupBy(*keys).agg(*counts)
