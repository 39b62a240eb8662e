"""Cloudy-streak alerts from frame labels that arrive in any order.

Labels are kept by blocks of consecutive ``seq``.  A batch summarises only the blocks
it touches: for each camera the number of frames, the place of the last frame that
was not cloudy, and the frames where an alert can fall.  Inside a block an alert is
certain once a frame that is not cloudy came before it; the first streak of a block
also depends on the streak that reaches it.  The summaries, one row per camera and
block, carry streaks from block to block, so a late or corrected label moves
the alerts it concerns wherever they lie, no camera needs one task, and any split
into batches gives the alerts of all labels together.

The outbox gets every alert once, when it first holds; an alert that a late label
takes back leaves the table of current alerts, not the messages already written.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from nubila.operators.store import table_exists
from nubila.operators.streaks import ALERT_RUN_LENGTH, CLOUDY, alert_outbox, carried_runs, chunk_ends, runs_in_chunks
from nubila.streaming.labels import BUCKET, BUCKET_WIDTH, append_labels

CANDIDATES = "Camera string, seq long, Schedule timestamp_ntz, reached long, seq_bucket long"
RUNS = "Camera string, _n long, _chunk_reset int, seq_bucket long"
OUTBOX = "Camera string, seq long, Schedule timestamp_ntz, City string, message string, batch_id long, seq_bucket long"


@dataclass(frozen=True)
class AlertTables:
    """Where the alerts keep their tables, all below one root."""

    root: str

    @property
    def labels(self) -> str:
        return f"{self.root}/labels"

    @property
    def candidates(self) -> str:
        return f"{self.root}/candidates"

    @property
    def runs(self) -> str:
        return f"{self.root}/runs"

    @property
    def outbox(self) -> str:
        return f"{self.root}/outbox"


def _write_blocks(rows: DataFrame, path: str) -> None:
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(BUCKET).parquet(path)


def current_alerts(spark: SparkSession, tables: AlertTables, from_block: int | None = None) -> DataFrame:
    """``Camera, seq, Schedule`` of all alerts that hold by the labels so far, from a block on."""
    runs = spark.read.schema(RUNS).parquet(tables.runs).withColumnRenamed(BUCKET, "_chunk")
    found = spark.read.schema(CANDIDATES).parquet(tables.candidates)
    if from_block is not None:
        found = found.where(F.col(BUCKET) >= from_block)
    found = found.withColumnRenamed(BUCKET, "_chunk").join(carried_runs(runs, "Camera"), ["Camera", "_chunk"])
    # ``reached`` is the run length within the block, null where a reset came before.
    holds = F.col("reached").isNull() | (F.col("reached") + F.col("_carry") == ALERT_RUN_LENGTH)
    return found.where(holds).select("Camera", "seq", "Schedule", F.col("_chunk").alias(BUCKET))


def record_labels(
    batch: DataFrame,
    batch_id: int,
    tables: AlertTables,
    stations: DataFrame | None = None,
    publish: Callable[[DataFrame], None] | None = None,
) -> None:
    """Take in a batch of labels and write the alerts that are new to the outbox.

    ``publish`` also gets the new outbox rows; a batch repeated after a failure publishes them again.
    """
    spark = batch.sparkSession
    blocks = append_labels(batch, tables.labels)
    if not blocks:
        return
    stored = spark.read.parquet(tables.labels).where(F.col(BUCKET).isin(blocks)).withColumnRenamed(BUCKET, "_chunk")
    rows = runs_in_chunks(stored, "Camera", F.coalesce(F.col("Evaluate") == CLOUDY, F.lit(False))).persist()
    try:
        first = F.col("_last_reset").isNull()
        can_alert = (first & (F.col("_local") <= ALERT_RUN_LENGTH)) | (~first & (F.col("_local") == ALERT_RUN_LENGTH))
        reached = F.when(first, F.col("_local").cast("long")).alias("reached")
        _write_blocks(rows.where(can_alert).select("Camera", "seq", "Schedule", reached, F.col("_chunk").alias(BUCKET)), tables.candidates)
        _write_blocks(chunk_ends(rows, "Camera").withColumnRenamed("_chunk", BUCKET), tables.runs)
    finally:
        rows.unpersist()
    alerts = current_alerts(spark, tables, min(blocks))
    if table_exists(spark, tables.outbox):
        sent = spark.read.schema(OUTBOX).parquet(tables.outbox).where((F.col("batch_id") < batch_id) & (F.col(BUCKET) >= min(blocks)))
        alerts = alerts.join(sent.select("Camera", "seq"), ["Camera", "seq"], "left_anti")
    if stations is None:
        stations = spark.createDataFrame([], "Camera string, City string")
    messages = alert_outbox(alerts, stations).withColumn(BUCKET, F.floor(F.col("seq") / F.lit(BUCKET_WIDTH)))
    folder = f"{tables.outbox}/batch_id={batch_id}"
    messages.write.mode("overwrite").parquet(folder)
    if publish is not None:
        publish(spark.read.schema(OUTBOX).parquet(folder).drop("batch_id", BUCKET))


def start_alert_stream(
    labels: DataFrame,
    tables: AlertTables,
    checkpoint: str,
    trigger: dict | None = None,
    stations: DataFrame | None = None,
    publish: Callable[[DataFrame], None] | None = None,
) -> StreamingQuery:
    """Keep the alert tables current with a stream of frame labels."""
    writer = labels.writeStream.foreachBatch(
        lambda batch, batch_id: record_labels(batch, batch_id, tables, stations, publish)
    ).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"processingTime": "0 seconds"})).start()
