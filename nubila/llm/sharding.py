"""Cutting a corpus into contiguous shards of nearly equal size.

The documents' sizes are added up in the order of their ids: every partition of
the sorted sizes gives its total, and these say how many bytes lie before each
document.  The sum is cut at equal targets, and a document belongs to the target
range that holds its middle, so no shard misses its target by more than half a
document at either end.

As shards are contiguous, the first id of each shard tells where every document
goes.  The texts are therefore shuffled once, straight to the tasks that write
their shard; adaptive execution gives a large shard several tasks and files.

Defined cases: a null text has the size of its overhead; rows that repeat an id
stay together, so they can make a shard larger; null ids come first; with fewer
documents than shards some shards are empty; extra columns are written as well.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nubila.llm.common import running_totals, saved, unused
from nubila.sources.tables import read_table, run_dir

SHARDS = 40
OVERHEAD = 16  # bytes that a document takes besides its text


def stored_size(text: Column) -> Column:
    """Bytes of a text in UTF-8 and its overhead."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + OVERHEAD


def first_ids(sizes: DataFrame, shards: int = SHARDS) -> list[tuple]:
    """``(first id, shard)`` of every shard that gets documents, in order, from a table ``id, size``."""
    total = sizes.agg(F.sum("size")).first()[0] or 1
    placed = running_totals(sizes, ["id"], {"before": F.col("size")})
    # Decimals, as the product of bytes and shards can exceed 64 bits.
    middle = (2 * F.col("before") + F.col("size")).cast("decimal(28,0)") * F.lit(shards).cast("decimal(10,0)")
    shard = F.call_function("div", middle, F.lit(2 * total).cast("decimal(38,0)")).cast("int")
    firsts = placed.where("id is not null").groupBy(shard.alias("shard")).agg(F.min("id").alias("id"))
    return sorted((r["id"], r["shard"]) for r in firsts.collect())  # a row for each shard


def write_shards(df: DataFrame, path: str, shards: int = SHARDS, id_col: str = "doc_id", text_col: str = "text") -> tuple[DataFrame, str]:
    """Writes ``df`` to ``path`` in a folder for each shard, every file sorted by id.

    Returns the written table and its column with the shard's number: ``shard``, lengthened if ``df`` has one.
    """
    sizes = saved(df.select(F.col(id_col).alias("id"), stored_size(F.col(text_col)).alias("size")), "text-sizes")
    firsts = first_ids(sizes, shards)
    number = F.lit(firsts[0][1] if firsts else 0)
    for first, later in firsts[1:]:
        number = F.when(F.col(id_col) >= first, later).otherwise(number)
    shard = unused(df, "shard")
    rows = df.withColumn(shard, number.cast("int"))
    rows.hint("rebalance", F.col(shard)).sortWithinPartitions(shard, id_col).write.partitionBy(shard).parquet(path)
    return df.sparkSession.read.schema(rows.schema).parquet(path), shard


def shard_slots(written: DataFrame, id_col: str = "doc_id", text_col: str = "text", shard_col: str = "shard") -> DataFrame:
    """Each document's id, ``size``, ``text_crc32``, ``shard`` and ``slot``, its place in the shard, from written shards."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = written.select(F.col(shard_col).alias("shard"), F.col(id_col).alias("id"), stored_size(F.col(text_col)).alias("size"), F.crc32(text).alias("text_crc32"))
    placed = running_totals(saved(rows, "shard-index"), ["shard", "id", "text_crc32"], {"place": F.lit(1)})
    starts = placed.groupBy("shard").agg(F.min("place").alias("start"))  # a row for each shard
    return placed.join(F.broadcast(starts), "shard").select(
        F.col("id").alias(id_col), "size", "text_crc32", "shard", (F.col("place") - F.col("start")).alias("slot")
    )


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Writes all documents in shards of equal size and tells where each one lies."""
    written, shard = write_shards(read_table(spark, base_dir, "documents"), f"{run_dir(spark, 'shards')}/documents")
    return shard_slots(written, shard_col=shard).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
