"""The live service on one feed of tagged events, with a ledger of what became of each.

Events are routed by their tag: readings to the readings stream, frames to the frames
stream, all others are dropped.  Of the readings for one station and time the one
emitted last is stored, then the one with the larger event id, in whatever order they
arrive.  The ledger is read from the tables that the streams keep, so it is as
exact after a restart, and with any split into batches, as they are.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nubila.operators.ingest import FRAMES_TAG, READINGS_TAG, topic_of
from nubila.operators.store import table_exists
from nubila.operators.streaks import restart_flag
from nubila.streaming.frames import FrameTables
from nubila.streaming.readings import ReadingTables
from nubila.streaming.service import run_service

DROPPED, REJECTED, STORED, REPLACED = "dropped", "rejected", "stored", "replaced"


@dataclass(frozen=True)
class FeedTables:
    """Where the service keeps its tables, all below one root."""

    root: str

    @property
    def routed(self) -> str:
        return f"{self.root}/routed"

    @property
    def readings(self) -> ReadingTables:
        return ReadingTables(f"{self.root}/readings")

    @property
    def frames(self) -> FrameTables:
        return FrameTables(f"{self.root}/frames")


def feed_sources(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The feed's readings and frames in the shape of their topics.

    ``seq`` orders the readings by their time of emission, then their event id.
    """
    offset, value = F.col("event_id").alias("offset"), F.col("record").alias("value")
    emitted = F.struct("emitted_at", "event_id").alias("seq")
    readings = events.where(F.col("tag") == READINGS_TAG).select(emitted, offset, value)
    key = F.lit(None).cast("string").alias("key")
    return readings, events.where(F.col("tag") == FRAMES_TAG).select(F.col("event_id").alias("seq"), offset, key, value)


def run_feed(events: DataFrame, tables: FeedTables, checkpoints: str, model, trigger: dict | None = None, **options) -> None:
    """Run the service over a streaming DataFrame of events (``event_id, tag, emitted_at, record``).

    ``options`` are those of :func:`~nubila.streaming.service.run_service`: the frame
    classifier, the stations, and where restart requests and alerts are published.
    """

    def route():
        writer = events.select("event_id", topic_of(F.col("tag")).alias("topic")).writeStream.format("parquet")
        writer = writer.option("path", tables.routed).option("checkpointLocation", f"{checkpoints}/routed")
        return writer.trigger(**(trigger or {"processingTime": "60 seconds"})).start()

    run_service(*feed_sources(events), tables.readings, tables.frames, checkpoints, model, trigger=trigger, others=[route], **options)


def ledger(spark: SparkSession, tables: FeedTables) -> DataFrame:
    """``event_id, topic, outcome, restart_request`` of every event so far.

    The outcome is ``dropped``, ``rejected``, for readings ``stored`` or ``replaced``, for frames their label.
    """
    nothing = F.lit(None).cast("string")
    parts = [
        (tables.readings.rejects, F.col("seq.event_id"), F.lit(REJECTED), nothing),
        (tables.readings.observations, F.col("seq.event_id"), F.lit(STORED), nothing),
        (tables.frames.rejects, F.col("seq"), F.lit(REJECTED), nothing),
        (tables.frames.labels, F.col("seq"), F.col("Evaluate"), restart_flag(F.col("Evaluate"))),
    ]
    results = spark.createDataFrame([], "event_id long, outcome string, restart_request string")
    for path, event_id, outcome, request in parts:
        if table_exists(spark, path):
            rows = spark.read.parquet(path).select(event_id.alias("event_id"), outcome.alias("outcome"), request.alias("restart_request"))
            results = results.unionByName(rows)
    routed = spark.read.schema("event_id long, topic string").parquet(tables.routed).distinct()  # a replayed event counts once
    outcome = F.when(F.col("topic").isNull(), DROPPED).otherwise(F.coalesce("outcome", F.lit(REPLACED)))
    return routed.join(results, "event_id", "left").select("event_id", "topic", outcome.alias("outcome"), "restart_request")
