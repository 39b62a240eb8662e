"""Named streaming jobs over the service's tables.

Each job streams a raw table's files through its query, in batches of bounded size, with
an ``availableNow`` trigger and a checkpoint below the shared folder, and
returns the table the query maintains.  In production :mod:`nubila.streaming.service` runs the same queries over Kafka
topics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nubila.operators import regression
from nubila.operators.observations import OBSERVATION_COLUMNS
from nubila.operators.summary import SUMMARY_COLUMNS
from nubila.plans.queries import STAND_IN_MODEL
from nubila.sources.tables import read_table, run_dir
from nubila.operators import ingest
from nubila.sources.replays import SeenMessages
from nubila.sources.topics import table_topic
from nubila.streaming.alerts import AlertTables, current_alerts, start_alert_stream
from nubila.streaming.feed import FeedTables, ledger, run_feed
from nubila.streaming.frames import FrameTables, start_frame_stream
from nubila.streaming.labels import start_label_stream
from nubila.streaming.readings import ReadingTables, start_reading_stream
from nubila.streaming.service import run_service

def run_reading_stream(
    spark: SparkSession,
    base_dir: str,
    model: regression.LinearModel | None = None,
) -> ReadingTables:
    """Replay ``station_messages`` through the readings stream; returns its tables."""
    root = run_dir(spark, "readings_stream")
    source = table_topic(spark, base_dir, "station_messages")
    tables = ReadingTables(f"{root}/tables")
    query = start_reading_stream(
        source, tables, f"{root}/checkpoint", model or STAND_IN_MODEL, trigger={"availableNow": True}
    )
    query.awaitTermination()
    return tables


def stream_observations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The observations table kept by the readings stream."""
    tables = run_reading_stream(spark, base_dir)
    return spark.read.parquet(tables.observations).select(*OBSERVATION_COLUMNS, "Day")


def stream_daily_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """The daily-summary table kept by the readings stream."""
    tables = run_reading_stream(spark, base_dir)
    return spark.read.parquet(tables.daily_summary).select(*SUMMARY_COLUMNS)


def stream_predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The predictions table kept by the readings stream."""
    tables = run_reading_stream(spark, base_dir)
    return spark.read.parquet(tables.predictions).select("City", "Schedule", "Prediction")


def stream_observation_archive(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive records appended by the readings stream, one per valid message."""
    tables = run_reading_stream(spark, base_dir)
    return spark.read.parquet(tables.archive_records).select("seq", "id", "action", "document")


# --- topic scans ----------------------------------------------------------------------


def _file_sink(frame: DataFrame, path: str, checkpoint: str, partition_by: list[str] | None = None):
    writer = frame.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return writer.outputMode("append").trigger(availableNow=True).start()


def _scanned(spark: SparkSession, base_dir: str, table: str, job: str) -> DataFrame:
    """A topic's messages as landed, each once."""
    root = run_dir(spark, job)
    seen = SeenMessages(spark, f"{root}/seen")

    def append(batch: DataFrame, batch_id: int) -> None:
        fresh = seen.fresh(batch, batch_id).select("seq", "kafka_ts", "key", "value")
        fresh.write.mode("overwrite").parquet(f"{root}/scan/batch_id={batch_id}")

    source = table_topic(spark, base_dir, table)
    writer = source.writeStream.foreachBatch(append).option("checkpointLocation", f"{root}/checkpoint")
    writer.trigger(availableNow=True).start().awaitTermination()
    return spark.read.parquet(f"{root}/scan").select("seq", "kafka_ts", "key", "value")


def observation_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """The readings topic read from its earliest message, replays dropped."""
    return _scanned(spark, base_dir, "station_messages", "observation_scan")


def frame_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """The frames topic read from its earliest message, in batches of bounded size."""
    return _scanned(spark, base_dir, "frame_messages", "frame_scan")


def control_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Restart-request messages decoded; all rows of the table count as new ones."""
    root = run_dir(spark, "control_scan")
    source = table_topic(spark, base_dir, "control_messages")
    decoded = ingest.control_requests(source).select("seq", "kafka_partition", "Camera", "restart_request")
    _file_sink(decoded, f"{root}/scan", f"{root}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{root}/scan").select("seq", "kafka_partition", "Camera", "restart_request")


def stream_camera_restarts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per camera: restarts requested on the control topic and the latest one."""
    root = run_dir(spark, "stream_camera_restarts")
    source = table_topic(spark, base_dir, "control_messages")
    tally = ingest.camera_restarts(ingest.filter_restarts(source))
    table = f"{root}/restarts"

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(table)

    (
        tally.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
    return spark.read.parquet(table).select("Camera", "restarts", "last_request")


def stream_route_by_tag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tagged ingest events routed continuously to their topic folders."""
    root = run_dir(spark, "stream_route_by_tag")
    stream = table_topic(spark, base_dir, "ingest_events")
    _file_sink(ingest.route_by_tag(stream), f"{root}/topics", f"{root}/checkpoint", ["topic"]).awaitTermination()
    return spark.read.parquet(f"{root}/topics").select("event_id", "topic", "value")


# --- frames and labels ------------------------------------------------------------------


def run_frame_stream(spark: SparkSession, base_dir: str, model=None) -> FrameTables:
    """Replay ``frame_messages`` through the frames stream; returns its tables."""
    root = run_dir(spark, "frames_stream")
    source = table_topic(spark, base_dir, "frame_messages")
    tables = FrameTables(f"{root}/tables")
    start_frame_stream(source, tables, f"{root}/checkpoint", model, trigger={"availableNow": True}).awaitTermination()
    return tables


def stream_frames(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labels written by the frames stream, with each frame's restart request."""
    tables = run_frame_stream(spark, base_dir)
    labels = spark.read.parquet(tables.labels)
    requests = spark.read.parquet(tables.restart_requests).select(
        "seq", F.get_json_object("value", "$.restart_request").alias("restart_request")
    )
    return labels.join(requests, "seq", "left").select(
        "seq", "Camera", "Schedule", "Evaluate", "confidence", "restart_request"
    )


def append_frame_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """The label store after appending a stream of label batches once each."""
    root = run_dir(spark, "append_frame_labels")
    source = table_topic(spark, base_dir, "frame_labels")
    store_path = f"{root}/labels"
    start_label_stream(source, store_path, f"{root}/checkpoint", trigger={"availableNow": True}).awaitTermination()
    return spark.read.parquet(store_path).select("seq", "Camera", "Schedule", "ScheduleText", "Evaluate")


def stream_cloudy_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Alerts kept current over the stream of labels, whatever order its files are read in."""
    root = run_dir(spark, "stream_cloudy_alerts")
    tables = AlertTables(root)
    start_alert_stream(
        table_topic(spark, base_dir, "frame_labels"),
        tables,
        f"{root}/checkpoint",
        trigger={"availableNow": True},
        stations=read_table(spark, base_dir, "stations"),
    ).awaitTermination()
    return current_alerts(spark, tables).select("Camera", "seq", "Schedule")


def run_all_streams(spark: SparkSession, base_dir: str) -> DataFrame:
    """Start the readings and frames streams together; stop when either fails.

    Returns one row per stream with the rows of the table it maintains.
    """
    root = run_dir(spark, "all_streams")
    readings = ReadingTables(f"{root}/readings")
    frame_tables = FrameTables(f"{root}/frames")
    run_service(
        table_topic(spark, base_dir, "station_messages"),
        table_topic(spark, base_dir, "frame_messages"),
        readings,
        frame_tables,
        f"{root}/checkpoints",
        STAND_IN_MODEL,
        trigger={"availableNow": True},
    )
    observations = spark.read.parquet(readings.observations).agg(F.count(F.lit(1)).alias("rows"))
    labels = spark.read.parquet(frame_tables.labels).agg(F.count(F.lit(1)).alias("rows"))
    return observations.select(F.lit("readings").alias("stream"), "rows").unionByName(
        labels.select(F.lit("frames").alias("stream"), "rows")
    )


def live_feed_service(spark: SparkSession, base_dir: str, model=None, frame_model=None) -> DataFrame:
    """Run the live service over the tagged feed; returns what became of every event."""
    root = run_dir(spark, "live_feed")
    tables = FeedTables(f"{root}/tables")
    run_feed(
        table_topic(spark, base_dir, "ingest_events"),
        tables,
        f"{root}/checkpoints",
        model or STAND_IN_MODEL,
        trigger={"availableNow": True},
        frame_model=frame_model,
        stations=read_table(spark, base_dir, "stations"),
    )
    return ledger(spark, tables)
