"""The frames stream: classify, store labels, publish restart requests.

Each micro-batch of frame messages is parsed once; frames that fail a
check go to the rejects table, the rest are classified on the executors,
their labels appended to the label table, one restart request per
frame written to the control topic (``True`` for an unusable frame) and
cloudy-streak alerts to the outbox.
Every output is a folder named by the batch id, so a replayed batch
rewrites the same rows.  The requests can also be published, for example to
Kafka; a batch replayed after a failure publishes them again, which does no
harm, as a request only repeats the state of its frame.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from nubila.functions.timefmt import schedule_text
from nubila.operators import frames, streaks
from nubila.sources.replays import SeenMessages
from nubila.streaming.alerts import AlertTables, record_labels


@dataclass(frozen=True)
class FrameTables:
    """Where the frames stream keeps its tables, all below one root."""

    root: str

    @property
    def labels(self) -> str:
        return f"{self.root}/labels"

    @property
    def rejects(self) -> str:
        return f"{self.root}/rejects"

    @property
    def restart_requests(self) -> str:
        return f"{self.root}/restart_requests"

    @property
    def alerts(self) -> AlertTables:
        return AlertTables(f"{self.root}/alerts")


def process_frame_batch(
    batch: DataFrame,
    batch_id: int,
    tables: FrameTables,
    model,
    publish: Callable[[DataFrame], None] | None = None,
    stations: DataFrame | None = None,
    publish_alerts: Callable[[DataFrame], None] | None = None,
) -> None:
    """Apply one micro-batch of frame messages.

    ``publish`` gets its restart requests (``key, value``) and ``publish_alerts`` its new
    cloudy-streak alerts, which name their station if ``stations`` are given.
    """
    parsed = frames.parse_frames(batch).persist()
    try:
        if parsed.isEmpty():
            return
        labels = frames.classify(parsed, model).persist()
        labels.select(
            "seq",
            "Camera",
            "Schedule",
            schedule_text(F.col("Schedule")).alias("ScheduleText"),
            "Evaluate",
            "confidence",
        ).write.mode("overwrite").parquet(f"{tables.labels}/batch_id={batch_id}")
        undecodable = (
            parsed.where(F.col("reason").isNull())
            .select("seq", "value")
            .join(labels.select("seq"), "seq", "left_anti")
            .select("seq", F.lit(frames.BAD_PNG).alias("reason"), "value")
        )
        parsed.where(F.col("reason").isNotNull()).select("seq", "reason", "value").unionByName(
            undecodable
        ).write.mode("overwrite").parquet(f"{tables.rejects}/batch_id={batch_id}")
        requests = f"{tables.restart_requests}/batch_id={batch_id}"
        streaks.restart_messages(labels).write.mode("overwrite").parquet(requests)
        if publish is not None:
            publish(batch.sparkSession.read.parquet(requests).select("key", "value"))
        record_labels(labels, batch_id, tables.alerts, stations, publish_alerts)
        labels.unpersist()
    finally:
        parsed.unpersist()


def start_frame_stream(
    source: DataFrame,
    tables: FrameTables,
    checkpoint: str,
    model=None,
    trigger: dict | None = None,
    publish: Callable[[DataFrame], None] | None = None,
    stations: DataFrame | None = None,
    publish_alerts: Callable[[DataFrame], None] | None = None,
) -> StreamingQuery:
    """Start the frames stream over a topic-shaped streaming DataFrame."""
    model = model or frames.MeanBrightnessModel()

    def process(batch: DataFrame, batch_id: int) -> None:
        fresh = SeenMessages(batch.sparkSession, f"{checkpoint}-seen").fresh(batch, batch_id).select("seq", "key", "value")
        process_frame_batch(fresh, batch_id, tables, model, publish, stations, publish_alerts)

    writer = source.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"processingTime": "0 seconds"})).start()
