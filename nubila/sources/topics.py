"""Message topics: Kafka in production, Parquet folders offline.

Every topic row has the broker's shape: ``seq`` (its number), ``kafka_ts``,
``key`` and ``value`` (plus ``kafka_partition`` where the topic has
several).  A folder-backed topic stores consecutive ``seq`` ranges as
separate files appended in order, so a file stream source with
``maxFilesPerTrigger`` replays it in bounded, ordered batches, like a Kafka
source with ``maxOffsetsPerTrigger``.  A stored table is replayed in batches of
a bounded size instead: every batch has fixed costs, so their number should follow
the amount of data, not the number of files that it lies in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nubila.sources.tables import table_path

# Partitions of one Kafka topic that ``seq`` can tell apart.
MAX_PARTITIONS = 4096

# What a batch over a stored table reads; a larger file is a batch of its own.
BATCH_BYTES = 1 << 30


def kafka_topic(
    spark: SparkSession,
    brokers: str,
    topic: str,
    starting: str = "earliest",
    max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """A Kafka topic as a streaming DataFrame with the topic-row shape.

    Offsets repeat in every partition, so ``seq`` holds the offset and the
    partition: it is unique in the topic and ascends within a partition.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", brokers)
        .option("subscribe", topic)
        .option("startingOffsets", starting)
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    raw = reader.load()
    return raw.select(
        (F.col("offset") * MAX_PARTITIONS + F.col("partition")).alias("seq"),
        F.col("partition").alias("kafka_partition"),
        "offset",
        F.col("timestamp").alias("kafka_ts"),
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
    )


def write_kafka(messages: DataFrame, brokers: str, topic: str) -> None:
    """Publish ``key, value`` rows to a Kafka topic (one write per batch)."""
    (
        messages.select(F.col("key").cast("string"), F.col("value").cast("string"))
        .write.format("kafka")
        .option("kafka.bootstrap.servers", brokers)
        .option("topic", topic)
        .save()
    )


def land_topic(
    messages: DataFrame,
    path: str,
    rows_per_file: int | None = None,
    files: int | None = None,
    order_col: str = "seq",
) -> int:
    """Write a table of messages as a folder topic, oldest range first.

    Rows are cut into consecutive ``order_col`` value ranges, either of
    about ``rows_per_file`` rows or into ``files`` ranges; each range is
    appended as its own file, in order, so file age follows message order.
    Returns the number of files written.
    """
    bounds = messages.agg(
        F.min(order_col).alias("lo"), F.max(order_col).alias("hi"), F.count(F.lit(1)).alias("n")
    ).first()
    if not bounds["n"]:
        messages.limit(0).write.mode("append").parquet(path)
        return 0
    lo, hi, n = bounds["lo"], bounds["hi"], bounds["n"]
    if files is None:
        files = max(1, -(-n // max(1, rows_per_file or n)))
    width = max(1, -(-(hi - lo + 1) // files))
    written = 0
    for start in range(lo, hi + 1, width):
        part = messages.where((F.col(order_col) >= start) & (F.col(order_col) < start + width))
        part.coalesce(1).write.mode("append").parquet(path)
        written += 1
    return written


def table_topic(spark: SparkSession, base_dir: str, name: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """A stored table as a streaming DataFrame, up to ``batch_bytes`` of its files a batch.

    The table's files are read where they are, in no promised order.
    """
    path = table_path(base_dir, name)
    reader = spark.readStream.schema(spark.read.parquet(path).schema).option("maxBytesPerTrigger", batch_bytes)
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    if location.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(location).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", location.getName()).parquet(base_dir)


def folder_topic(spark: SparkSession, path: str, schema, max_files_per_trigger: int = 1) -> DataFrame:
    """A folder topic as a streaming DataFrame, ``max_files_per_trigger`` files a batch.

    Files are taken oldest first; a query reads files present at its start
    and every file landed later.
    """
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger).parquet(path)
