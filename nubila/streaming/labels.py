"""Appending classified frames to the label store, once each.

The store is partitioned by a ``seq`` bucket.  A batch reads only the
buckets its own ``seq`` values fall in, drops labels already stored and
appends the rest, so copies, replays and a batch written again after a
restart add nothing, and the lookup stays bounded however large the store
grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from nubila.functions.timefmt import schedule_text
from nubila.operators.store import table_exists

BUCKET = "seq_bucket"
BUCKET_WIDTH = 1_000_000


def append_labels(batch: DataFrame, store_path: str) -> list[int]:
    """Append the batch's labels that the store does not hold yet; returns the buckets they belong to."""
    spark = batch.sparkSession
    rows = batch.dropDuplicates(["seq"]).select(
        "seq",
        "Camera",
        "Schedule",
        schedule_text(F.col("Schedule")).alias("ScheduleText"),
        "Evaluate",
        F.floor(F.col("seq") / F.lit(BUCKET_WIDTH)).cast("bigint").alias(BUCKET),
    ).persist()
    try:
        buckets = [r[0] for r in rows.select(BUCKET).distinct().collect()]
        if not buckets:
            return []
        fresh = rows
        if table_exists(spark, store_path):
            stored = spark.read.parquet(store_path).where(F.col(BUCKET).isin(buckets)).select("seq")
            fresh = rows.join(stored, "seq", "left_anti")
        fresh.write.mode("append").partitionBy(BUCKET).parquet(store_path)
        return buckets
    finally:
        rows.unpersist()


def start_label_stream(
    labels: DataFrame, store_path: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Append a stream of frame labels to the store."""
    writer = labels.writeStream.foreachBatch(lambda df, bid: append_labels(df, store_path)).option(
        "checkpointLocation", checkpoint
    )
    return writer.trigger(**(trigger or {"processingTime": "0 seconds"})).start()
