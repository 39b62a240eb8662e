"""One function per named job: ``(spark, base_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nubila.operators import observations as obs
from nubila.operators import (
    archive,
    charts,
    classifier,
    climate,
    forecast,
    frozen,
    ingest,
    moments,
    names,
    neighbours,
    quality,
    quarantine,
    regression,
    store,
    streaks,
    summary,
    views,
)
from nubila.sources import archives as sources_archives
from nubila.sources import pages as sources_pages
from nubila.sources.tables import read_table, run_dir


def _messages(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "station_messages")


def _stored(spark: SparkSession, base_dir: str) -> DataFrame:
    return obs.stored_observations(obs.valid_readings(_messages(spark, base_dir)))


# --- decoding and quarantine ---------------------------------------------


def decode_observations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed observations, one per valid distinct message; rejects are written aside."""
    root = run_dir(spark, "decode_observations")
    parsed = obs.parse_readings(_messages(spark, base_dir))
    return quarantine.split(parsed, obs.OBSERVATION_COLUMNS, f"{root}/observations", f"{root}/rejects")


def observation_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reading messages that cannot become observations, with the first reason.

    Writes the rejects table and returns it.
    """
    root = run_dir(spark, "observation_rejects")
    obs.observation_rejects(_messages(spark, base_dir)).write.mode("overwrite").parquet(f"{root}/rejects")
    return spark.read.parquet(f"{root}/rejects").select("seq", "reason", "value")


def conform_to_schema(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reading messages under the store's lenient typing; rejects are written aside."""
    root = run_dir(spark, "conform_to_schema")
    parsed = obs.conform_readings(_messages(spark, base_dir))
    return quarantine.split(parsed, obs.OBSERVATION_COLUMNS, f"{root}/observations", f"{root}/rejects")


# --- daily summaries -------------------------------------------------------


def daily_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Eight integer measures per station and day of the stored observations."""
    return summary.daily_summary(_stored(spark, base_dir))


def daily_summary_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """The daily summary in the archived text form."""
    return summary.daily_summary_text(_stored(spark, base_dir))


def touched_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every station-day with at least one valid reading."""
    return summary.touched_days(obs.valid_readings(_messages(spark, base_dir)))


# --- dashboard views -------------------------------------------------------

# Default parameters of the dashboard jobs.
FILTER_DAY = "2025-10-26"
INTRADAY_DAY = "2025-11-15"
HISTORY_FROM = "2025-10-01"
HISTORY_TO = "2025-12-31"
LATEST_K = 10
GAP_THRESHOLD_SECONDS = 600


def filter_day(spark: SparkSession, base_dir: str, day: str = FILTER_DAY) -> DataFrame:
    """Stored observations of one day across stations."""
    raw = read_table(spark, base_dir, "station_messages")
    raw = raw.where(views.day_prefilter(F.col("value"), day))
    return views.filter_day(obs.valid_readings(raw), day)


def intraday_series(spark: SparkSession, base_dir: str, day: str = INTRADAY_DAY) -> DataFrame:
    """One day's readings per station in time order, with position."""
    raw = read_table(spark, base_dir, "station_messages")
    raw = raw.where(views.day_prefilter(F.col("value"), day))
    return views.intraday_series(obs.valid_readings(raw), day)


def history_series(
    spark: SparkSession, base_dir: str, start: str = HISTORY_FROM, end: str = HISTORY_TO
) -> DataFrame:
    """Daily summaries of every station over a date range, for charts."""
    return views.history_series(_stored(spark, base_dir), start, end)


def latest_observations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each station's most recent stored observation."""
    return views.latest_observations(obs.valid_readings(_messages(spark, base_dir)))


def latest_predictions(
    spark: SparkSession, base_dir: str, k: int = LATEST_K, model: regression.LinearModel | None = None
) -> DataFrame:
    """The k most recent predictions of each station."""
    model = model or STAND_IN_MODEL
    recent = views.latest_per_group(_stored(spark, base_dir), "City", [F.col("Schedule").desc()], k)
    return regression.score(recent, model, ["City", "Schedule", "rank"]).select(
        "City", "Schedule", "Prediction", "rank"
    )


def latest_frame_labels(spark: SparkSession, base_dir: str, k: int = LATEST_K) -> DataFrame:
    """The k most recent labels of each camera."""
    labels = streaks.distinct_labels(read_table(spark, base_dir, "frame_labels"))
    top = views.latest_per_group(labels, "Camera", [F.col("Schedule").desc(), F.col("seq").desc()], k)
    return top.select("Camera", "seq", "Schedule", "Evaluate", "rank")


# --- data quality ------------------------------------------------------------


def reading_quality_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per station-day message, correction, sentinel and null counts."""
    return quality.reading_quality_by_day(obs.valid_readings(_messages(spark, base_dir)))


def late_reading_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """Station-days that received readings on a later day."""
    valid = obs.valid_readings(_messages(spark, base_dir), keep=["kafka_ts"])
    return quality.late_reading_days(valid)


def station_daily_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per station-day: stored readings, first and last time, and the share of the day covered."""
    return quality.station_daily_coverage(_stored(spark, base_dir))


def reading_gaps(
    spark: SparkSession, base_dir: str, threshold_seconds: int = GAP_THRESHOLD_SECONDS
) -> DataFrame:
    """Gaps longer than a threshold between a station's consecutive readings."""
    return quality.reading_gaps(_stored(spark, base_dir), threshold_seconds)


# --- regression ----------------------------------------------------------------

# Test values of the stand-in scoring model: intercept 12 and per feature
# (Temperature, Humidity, Wind, Visibility, Pressure, condition code) a mean,
# a scale and a weight.
STAND_IN_MODEL = regression.LinearModel(
    means=(15.0, 60.0, 8.0, 8.0, 1010.0, 1.0),
    stds=(8.0, 20.0, 5.0, 4.0, 10.0, 1.0),
    weights=(1.0, -0.5, 0.3, 0.2, -0.1, 0.7),
    intercept=12.0,
)


def encode_condition(spark: SparkSession, base_dir: str) -> DataFrame:
    """The three-level condition code of every valid reading."""
    return regression.encode_condition(obs.decode_observations(_messages(spark, base_dir)))


def project_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """The six model inputs of each stored observation as floats."""
    return regression.project_features(_stored(spark, base_dir))


def assemble_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """The six model inputs of each stored observation as one vector."""
    return regression.assemble_features(_stored(spark, base_dir))


def score_regression(
    spark: SparkSession, base_dir: str, model: regression.LinearModel | None = None
) -> DataFrame:
    """Prediction for every stored observation."""
    return regression.score(_stored(spark, base_dir), model or STAND_IN_MODEL, ["City", "Schedule"])


def prediction_records(
    spark: SparkSession, base_dir: str, model: regression.LinearModel | None = None
) -> DataFrame:
    """Each valid reading's prediction with its own station, time and inputs."""
    decoded = obs.decode_observations(_messages(spark, base_dir))
    inputs = [regression.measure_value(m).cast("float").alias(m) for m in obs.MEASURES]
    scored = decoded.select(
        "seq",
        "City",
        "Schedule",
        *inputs,
        (model or STAND_IN_MODEL).score(regression.feature_columns()).alias("Prediction"),
    )
    return scored


def standardize_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Training features centred and scaled by mean and sample deviation."""
    return regression.standardize_features(read_table(spark, base_dir, "training_rows"))


def train_regression(spark: SparkSession, base_dir: str, model_path: str | None = None) -> DataFrame:
    """Fit and save the three-stage model; one row per fitted term."""
    fitted = regression.fit_pipeline(read_table(spark, base_dir, "training_rows"))
    fitted.write().overwrite().save(model_path or run_dir(spark, "regression_model"))
    return regression.term_table(spark, regression.model_from_pipeline(fitted))


def score_saved_model(spark: SparkSession, base_dir: str, model_path: str | None = None) -> DataFrame:
    """Score every stored observation with a saved model (trained first if no path is given)."""
    if model_path is None:
        model_path = run_dir(spark, "regression_model")
        regression.fit_pipeline(read_table(spark, base_dir, "training_rows")).write().save(model_path)
    model = regression.load_model(model_path)
    return regression.score(_stored(spark, base_dir), model, ["City", "Schedule"])


# --- frame labels, streaks and restarts -----------------------------------------------


def _labels(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "frame_labels")


def cloudy_run_length(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running length of each camera's cloudy streak at every frame."""
    runs = streaks.run_lengths(_labels(spark, base_dir))
    return runs.select("seq", "Camera", "Evaluate", "run_length")


def cloudy_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """One alert per cloudy streak, on its second frame."""
    return streaks.cloudy_alerts(_labels(spark, base_dir))


def alert_outbox(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cloudy-streak alerts as outbox messages naming the station.

    The outbox table is rewritten whole, one row per ``(Camera, seq)``, so
    running the job again leaves it unchanged.
    """
    root = run_dir(spark, "alert_outbox")
    alerts = streaks.cloudy_alerts(_labels(spark, base_dir))
    outbox = streaks.alert_outbox(alerts, read_table(spark, base_dir, "stations"))
    outbox.write.mode("overwrite").parquet(f"{root}/outbox")
    return spark.read.parquet(f"{root}/outbox").select("Camera", "seq", "Schedule", "City", "message")


def camera_daily_label_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per camera and day: frames by label and alerts raised."""
    return streaks.camera_daily_label_counts(_labels(spark, base_dir))


def flag_restart(spark: SparkSession, base_dir: str) -> DataFrame:
    """Restart flag of every classified frame."""
    return streaks.flag_restart(_labels(spark, base_dir))


# --- bulk archives ----------------------------------------------------------------


def _archive_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "archive_lines")


def bulk_archive_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """The daily-summary archive as a typed table."""
    return archive.bulk_archive_load(_archive_lines(spark, base_dir))


def reading_archive_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """The readings archive as a typed observation table."""
    return archive.reading_archive_load(_archive_lines(spark, base_dir))


def merge_history_and_live(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archived and live readings merged, live replacing archived per key."""
    archived = archive.reading_documents(_archive_lines(spark, base_dir))
    live = obs.valid_readings(_messages(spark, base_dir))
    return archive.merge_history_and_live(archived, live)


def split_new_and_existing_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each touched station-day already has a stored summary."""
    summaries = archive.summary_documents(_archive_lines(spark, base_dir))
    live = obs.valid_readings(_messages(spark, base_dir))
    return archive.split_new_and_existing_days(live, summaries)


def _recomputed_live_days(spark: SparkSession, base_dir: str) -> DataFrame:
    return summary.daily_summary(_stored(spark, base_dir))


def archive_summary_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archived summaries that disagree with a recomputation from live readings."""
    archived = archive.bulk_archive_load(_archive_lines(spark, base_dir))
    return archive.archive_summary_drift(archived, _recomputed_live_days(spark, base_dir))


def bulk_archive_update(spark: SparkSession, base_dir: str) -> DataFrame:
    """The summary archive with recomputed station-days rewritten."""
    return archive.bulk_archive_update(_archive_lines(spark, base_dir), _recomputed_live_days(spark, base_dir))


def replace_daily_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored summaries with every station-day touched by live readings recomputed.

    The stored summaries are loaded from the archive into a day-partitioned
    table; the recomputed station-days then replace only their own rows.
    """
    lines = _archive_lines(spark, base_dir)
    live = obs.valid_readings(_messages(spark, base_dir))
    readings = archive.merge_history_and_live(archive.reading_documents(lines), live)
    # Live messages beat the archive, so every station-day they touch has a live reading.
    fresh = summary.daily_summary(readings, having=F.col("source") == archive.LIVE)
    root = run_dir(spark, "replace_daily_summary")
    table = store.SummaryStore(spark, f"{root}/daily_summary")
    table.overwrite(archive.bulk_archive_load(lines))
    table.replace(fresh, staging=f"{root}/_staging")
    return table.read().select(*summary.SUMMARY_COLUMNS)


# --- keyed tables ---------------------------------------------------------------------


def upsert_observations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The day-partitioned observations table after merging every message."""
    root = run_dir(spark, "upsert_observations")
    parsed = obs.parse_readings(_messages(spark, base_dir))
    valid = quarantine.split(parsed, obs.OBSERVATION_COLUMNS, f"{root}/_staging/valid", f"{root}/rejects")
    table = store.ObservationStore(spark, f"{root}/observations")
    table.merge(store.with_day(valid), f"{root}/_staging")
    return table.read().select(*obs.OBSERVATION_COLUMNS, "Day")


def upsert_predictions(
    spark: SparkSession, base_dir: str, model: regression.LinearModel | None = None
) -> DataFrame:
    """The predictions table, scored from the winning observation of each key."""
    from nubila.streaming.readings import prediction_rows

    root = run_dir(spark, "upsert_predictions")
    valid = obs.valid_readings(_messages(spark, base_dir))
    observations = store.ObservationStore(spark, f"{root}/observations")
    rows = store.with_day(valid).persist()  # parsed once
    days = observations.touched_days(rows)
    merged = observations.merge(rows, f"{root}/_staging/observations", days)
    rows.unpersist()
    predictions = store.PredictionStore(spark, f"{root}/predictions")
    predictions.replace_days(prediction_rows(merged, model or STAND_IN_MODEL), days)
    return predictions.read().select(
        "City", "Schedule", *obs.MEASURES, "Prediction"
    )


def archive_bootstrap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load both archives into typed tables; one row count per table.

    Archived readings carry ``seq`` -1, so any live message replaces them.
    Unreadable lines are quarantined.
    """
    root = run_dir(spark, "archive_bootstrap")
    lines = _archive_lines(spark, base_dir)
    sources_archives.unreadable_lines(lines).write.mode("overwrite").parquet(f"{root}/quarantine")
    readings = archive.reading_archive_load(lines).select(
        "City", "Schedule", F.lit(-1).cast("bigint").alias("seq"), *obs.MEASURES, "Condition"
    )
    observations = store.ObservationStore(spark, f"{root}/observations")
    observations.overwrite(store.with_day(readings))
    summaries = store.SummaryStore(spark, f"{root}/daily_summary")
    summaries.overwrite(archive.bulk_archive_load(lines))
    counts = [
        observations.read().select("City", "Schedule").distinct().agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit("observations").alias("table"), "rows"),
        summaries.read().select("City", "Day").distinct().agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit("daily_summary").alias("table"), "rows"),
    ]
    return counts[0].unionByName(counts[1])


def bulk_archive_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Export stored observations as archive records and size-bounded NDJSON files."""
    root = run_dir(spark, "bulk_archive_export")
    archive.export_records(_stored(spark, base_dir)).write.mode("overwrite").parquet(f"{root}/records")
    records = spark.read.parquet(f"{root}/records")
    sources_archives.write_archive(records, f"{root}/archive", mode="overwrite")
    return records


# --- frames ---------------------------------------------------------------------------


def _frames(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "frame_messages")


def publish_restart_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """One restart-request message per classified frame, written keyed by camera."""
    root = run_dir(spark, "publish_restart_requests")
    # Messages carry the camera as key; the topic (or a Kafka producer)
    # assigns partitions by key, so the write needs no shuffle of its own.
    messages = streaks.restart_messages(_labels(spark, base_dir))
    messages.write.mode("overwrite").parquet(f"{root}/restart_request")
    return spark.read.parquet(f"{root}/restart_request").select("seq", "key", "value")


# --- station pages and routing -------------------------------------------------------------


def _pages(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "station_pages")


def extract_station_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Paragraph texts of each fetched page's observation block."""
    return sources_pages.extract_station_pages(_pages(spark, base_dir))


def clean_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Six readings per fetched page, -999 for values that fail to parse."""
    return ingest.clean_readings(_pages(spark, base_dir))


def build_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each page's cleaned reading wrapped as a tagged ingest event."""
    return ingest.build_events(_pages(spark, base_dir))


def station_page_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reading messages from fetched pages, written to the readings topic folder."""
    root = run_dir(spark, "station_page_ingest")
    ingest.station_page_ingest(_pages(spark, base_dir)).write.mode("overwrite").parquet(f"{root}/web_data")
    return spark.read.parquet(f"{root}/web_data").select("page_id", "key", "value")


def route_by_tag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tagged ingest events routed to their topic folders."""
    root = run_dir(spark, "route_by_tag")
    routed = ingest.route_by_tag(read_table(spark, base_dir, "ingest_events"))
    routed.write.mode("overwrite").partitionBy("topic").parquet(f"{root}/topics")
    return spark.read.parquet(f"{root}/topics").select("event_id", "topic", "value")


def filter_restarts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Control messages that ask for a camera restart."""
    return ingest.filter_restarts(read_table(spark, base_dir, "control_messages"))


def restart_recovery(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every restart request, the camera's next usable frame and the time it took."""
    return streaks.restart_recovery(_labels(spark, base_dir))


def frame_label_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekly nd and cloudy label shares per camera against the previous week."""
    return streaks.frame_label_drift(_labels(spark, base_dir))


def station_pressure_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Three-hour pressure change at every stored reading of each station."""
    return quality.station_pressure_trend(_stored(spark, base_dir))


def station_daily_extremes_rank(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stations ranked per day by their temperature range, for the extremes table."""
    return views.daily_extremes_rank(summary.daily_summary(_stored(spark, base_dir)))


def station_condition_hours(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hours per station-day under each weather condition."""
    return quality.station_condition_hours(_stored(spark, base_dir))


def camera_station_weather_agreement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per camera and day, how often its cloudy labels agree with its station's readings."""
    return streaks.camera_station_weather_agreement(
        _labels(spark, base_dir), read_table(spark, base_dir, "stations"), _stored(spark, base_dir)
    )


def station_rain_spells(spark: SparkSession, base_dir: str) -> DataFrame:
    """Spells of consecutive rain readings per station."""
    return quality.station_rain_spells(_stored(spark, base_dir))


# --- climate, charts and sensor checks ---------------------------------------------------------


def dew_point_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dew point of every stored reading, for the intraday charts."""
    return climate.dew_point_series(_stored(spark, base_dir))


def monthly_climate_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly temperatures, wind and frost days per station, over archived and live days."""
    return climate.monthly_climate_report(replace_daily_summary(spark, base_dir))


def station_climate_normals(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is usual, low and high for each station on each day of the year.

    The normals are kept as mergeable sketches in a table, to which a new year's can be added.
    """
    root = run_dir(spark, "climate_normals")
    climate.normal_sketches(merge_history_and_live(spark, base_dir)).write.parquet(f"{root}/sketches")
    return climate.normals(spark.read.parquet(f"{root}/sketches"))


def chart_series(spark: SparkSession, base_dir: str, points: int = 200) -> DataFrame:
    """Each station's long series thinned for the dashboard charts."""
    return charts.chart_series(_stored(spark, base_dir), points)


def station_neighbour_check(spark: SparkSession, base_dir: str, nearest: int = 5) -> DataFrame:
    """Each station's daily temperature against that of its nearest neighbours."""
    return neighbours.station_neighbour_check(read_table(spark, base_dir, "stations"), _stored(spark, base_dir), nearest)


def station_alert_coincidence(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cloudy-streak alerts next to rain spells, to see whether alerts mean rain."""
    return streaks.station_alert_coincidence(_labels(spark, base_dir), read_table(spark, base_dir, "stations"), _stored(spark, base_dir))


BACKTEST_CUTOFF = "2025-12-01 00:00:00"


def regression_backtest(spark: SparkSession, base_dir: str, cutoff: str = BACKTEST_CUTOFF) -> DataFrame:
    """Error per station of a model fitted on earlier labelled readings."""
    return moments.regression_backtest(read_table(spark, base_dir, "training_rows"), cutoff)


def incremental_regression(spark: SparkSession, base_dir: str, model_path: str | None = None) -> DataFrame:
    """The model after every day of labelled readings, from sums kept by day; the latest one is saved."""
    root = run_dir(spark, "incremental_regression")
    sums = moments.MomentStore(spark, f"{root}/days")
    sums.overwrite(moments.daily_moments(read_table(spark, base_dir, "training_rows")))
    moments.models_by_day(sums.days()).write.parquet(f"{root}/models")
    models = spark.read.parquet(f"{root}/models")
    latest = moments.latest_model(models)
    if latest is not None:
        regression.save_model(spark, latest, model_path or f"{root}/latest")
    return models


def frozen_camera_spells(spark: SparkSession, base_dir: str) -> DataFrame:
    """Spells in which a camera kept sending the same picture."""
    root = run_dir(spark, "frozen_cameras")
    frozen.frame_signatures(_frames(spark, base_dir)).write.parquet(f"{root}/signatures")
    frozen.repeated_frames(_frames(spark, base_dir), spark.read.parquet(f"{root}/signatures")).write.parquet(f"{root}/frames")
    return frozen.frozen_spells(spark.read.parquet(f"{root}/frames"))


def station_name_repair(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings under the official name of their station, whatever spelling they were sent with.

    The observations and daily summaries kept under other spellings are put right as well,
    and messages that fit no station are quarantined.
    """
    root = run_dir(spark, "station_name_repair")
    stations = read_table(spark, base_dir, "stations")
    obs.decode_observations(_messages(spark, base_dir)).write.parquet(f"{root}/messages")
    valid = spark.read.parquet(f"{root}/messages")
    observations = store.ObservationStore(spark, f"{root}/observations")
    observations.overwrite(obs.stored_observations(valid))  # as sent
    days = names.repair_store(observations, stations, f"{root}/_staging/observations")
    summaries = store.SummaryStore(spark, f"{root}/daily_summary")
    if days:
        summaries.replace_days(summary.daily_summary(observations.read_days(days)), days)
    names.station_spellings(valid, stations).write.parquet(f"{root}/spellings")
    spellings = spark.read.parquet(f"{root}/spellings")
    unresolved = valid.join(spellings.where("station_id is null"), "City").select("seq", "City")
    unresolved.write.parquet(f"{root}/unresolved")
    return names.repaired_readings(valid, spellings)


FORECAST_FROM = "2025-12-01"


def station_forecast(spark: SparkSession, base_dir: str, test_from: str = FORECAST_FROM) -> DataFrame:
    """Each station's mean temperature of the coming day, and how past days were forecast."""
    return forecast.station_forecast(_stored(spark, base_dir), test_from)
