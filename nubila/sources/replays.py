"""Dropping replayed messages of a stream with a small record of those seen.

A message is known by its partition and offset.  The record has one bit for each
offset, in blocks of ``BLOCK`` offsets; neighbouring blocks that are complete
shrink to one range.  A topic read in order therefore needs a range and one open
block for each partition, however many messages it had, and no message is ever too
late: it is known exactly whether it was seen.

Batch ``n`` reads the record that batch ``n - 1`` wrote and writes its own beside it,
so a batch repeated after a failure finds what it found before.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BLOCK = 32768  # offsets in one of Spark's bitmaps


def _has_bit(bitmap: Column, position: Column) -> Column:
    byte = F.conv(F.hex(F.substring(bitmap, (F.floor(position / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    return F.getbit(byte, (position % 8).cast("int")) == 1


class SeenMessages:
    """The record of one stream, kept below ``path`` (two small tables in turn)."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def _record(self, batch_id: int) -> str:
        return f"{self.path}/{'even' if batch_id % 2 == 0 else 'odd'}"

    def read(self, batch_id: int) -> DataFrame | None:
        """``part, first, last, bitmap`` after batch ``batch_id``; complete ranges of blocks have no bitmap."""
        if batch_id < 0:
            return None
        return self.spark.read.schema("part int, first long, last long, bitmap binary").parquet(self._record(batch_id))

    def fresh(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """The messages of ``batch`` that no earlier batch had, each once; records them."""
        offset = F.col("offset" if "offset" in batch.columns else "seq") + 1  # the functions number from 1
        part = F.col("kafka_partition") if "kafka_partition" in batch.columns else F.lit(0)
        places = {"_part": part, "_block": F.bitmap_bucket_number(offset), "_bit": F.bitmap_bit_position(offset)}
        before = self.read(batch_id - 1)
        self._write(batch.withColumns(places), before, batch_id)  # a bit may be set twice, so copies need no shuffle here
        # Offsets come first, as they tell rows apart when these are sorted; partitions hardly do.
        rows = batch.withColumns({"_offset": offset, "_part": part}).dropDuplicates(["_offset", "_part"]).withColumns(places)
        if before is not None:
            opened = before.where("bitmap is not null").select(F.col("part").alias("_part"), F.col("first").alias("_block"), "bitmap")
            ranges = before.where("bitmap is null").groupBy(F.col("part").alias("_part")).agg(F.collect_list(F.struct("first", "last")).alias("_ranges"))
            complete = F.exists("_ranges", lambda r: (r["first"] <= F.col("_block")) & (F.col("_block") <= r["last"]))
            seen = F.coalesce(_has_bit(F.col("bitmap"), F.col("_bit")), F.lit(False)) | F.coalesce(complete, F.lit(False))
            rows = rows.join(opened, ["_part", "_block"], "left").join(ranges, "_part", "left").where(~seen)
        return rows.select(*batch.columns)

    def _write(self, rows: DataFrame, before: DataFrame | None, batch_id: int) -> None:
        own = rows.groupBy(F.col("_part").alias("part"), F.col("_block").alias("first")).agg(F.bitmap_construct_agg("_bit").alias("bitmap"))
        complete = None
        if before is not None:
            own = own.unionByName(before.where("bitmap is not null").select("part", "first", "bitmap"))
            complete = before.where("bitmap is null")
        blocks = own.groupBy("part", "first").agg(F.bitmap_or_agg("bitmap").alias("bitmap"))
        full = F.bitmap_count("bitmap") == BLOCK
        blocks = blocks.select("part", "first", F.col("first").alias("last"), F.when(~full, F.col("bitmap")).alias("bitmap"))
        if complete is not None:  # a block whose bits arrive again is inside a range already
            blocks = blocks.unionByName(complete)
        in_order = Window.partitionBy("part", F.col("bitmap").isNull()).orderBy("first")
        reached = F.max("last").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
        apart = F.when(F.col("bitmap").isNull() & (F.col("first") <= reached + 1), 0).otherwise(1)
        runs = blocks.withColumn("_apart", apart).withColumn("_run", F.sum("_apart").over(in_order))
        record = runs.groupBy("part", F.col("bitmap").isNull().alias("_full"), "_run").agg(
            F.min("first").alias("first"), F.max("last").alias("last"), F.first("bitmap").alias("bitmap")
        )
        record.select("part", "first", "last", "bitmap").coalesce(1).write.mode("overwrite").parquet(self._record(batch_id))
