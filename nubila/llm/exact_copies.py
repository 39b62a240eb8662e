"""Exact copies of texts, found with a Bloom filter in two passes.

The first pass counts how many rows hit each bit of a Bloom filter and keeps
the bits hit more than once.  The second pass tests every row against that
filter: a row of which one bit was hit once only has a text of its own and
passes straight through.  The other rows, the true copies and a few false
alarms, are shuffled by their digest and compared exactly.

The filter has sixteen bits for each row, at most ``max_filter_bits`` in all,
which bounds what is broadcast.  A corpus too large for that gets more false
alarms, so more rows are shuffled; the result is the same.

Defined cases: a null text counts as empty; texts that differ only in the case
of A-Z are equal; of equal texts the row with the largest id stays, a null id
being below all others; rows that repeat both id and text count as one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nubila.llm.common import lower_ascii, saved, text_or_empty, unused
from nubila.sources.tables import read_table

MAX_FILTER_BITS = 1 << 30  # 128 MB


def text_digest(text: Column) -> Column:
    """SHA-256 of the text in UTF-8, A-Z in lower case."""
    return F.sha2(lower_ascii(text_or_empty(text)).cast("binary"), 256)


def filter_bits(rows: int, max_filter_bits: int = MAX_FILTER_BITS) -> int:
    """Size of the filter for so many rows: a power of two."""
    return min(max_filter_bits, 1 << max(15, (16 * rows).bit_length()))


def _bits(digest: Column, size: int) -> list[Column]:
    """The two filter bits of a digest."""
    return [F.pmod(F.xxhash64(digest, F.lit(seed)), F.lit(size)) for seed in (1, 2)]


def repeated_bits(digests: DataFrame, digest: str, size: int, least: int = 2) -> DataFrame:
    """First pass: bitmaps of the filter bits that ``least`` or more rows hit."""
    return (
        digests.select(F.explode(F.array_distinct(F.array(*_bits(F.col(digest), size)))).alias("bit"))
        .groupBy("bit")
        .count()
        .where(F.col("count") >= least)
        .groupBy(F.bitmap_bucket_number("bit").alias("bucket"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bitmap"))
    )


def with_possible_copies(df: DataFrame, digest: str, flag: str, bitmaps: DataFrame, size: int) -> DataFrame:
    """Second pass: ``flag`` tells the rows whose every filter bit is repeated.

    The bitmaps are broadcast: they hold ``size`` bits at most.
    """
    columns = [F.col(f"`{c}`") for c in df.columns]
    hit = F.lit(True)
    for i, bit in enumerate(_bits(F.col(digest), size)):
        bucket, bitmap = unused(df, f"bucket{i}"), unused(df, f"bitmap{i}")
        side = F.broadcast(bitmaps.select(F.col("bucket").alias(bucket), F.col("bitmap").alias(bitmap)))
        df = df.join(side, F.bitmap_bucket_number(bit) == F.col(bucket), "left")
        at = F.bitmap_bit_position(bit)
        byte = F.substring(F.col(bitmap), (F.floor(at / 8) + 1).cast("int"), F.lit(1))
        byte = F.conv(F.hex(byte), 16, 10).cast("int")
        hit = hit & F.coalesce(F.getbit(byte, (at % 8).cast("int")) == 1, F.lit(False))
    return df.select(*columns, hit.alias(flag))


def without_ids(df: DataFrame, id_col: str, ids: DataFrame, max_filter_bits: int = MAX_FILTER_BITS) -> DataFrame:
    """The rows of ``df`` whose id is not in the one column of ``ids``, a stored table.

    A Bloom filter of the ids lets nearly all other rows pass without a shuffle.
    """
    (name,), flag = ids.columns, unused(df, "possible")
    size = filter_bits(ids.count(), max_filter_bits)
    marked = with_possible_copies(df, id_col, flag, repeated_bits(ids, name, size, least=1), size)
    other = unused(df, "other_id")
    left = marked.where(F.col(flag)).join(ids.select(F.col(name).alias(other)), F.col(id_col) == F.col(other), "left_anti")
    return marked.where(~F.col(flag)).unionByName(left).drop(flag)


def exact_copies(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", max_filter_bits: int = MAX_FILTER_BITS) -> DataFrame:
    """One row per document: its id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``."""
    rows = saved(df.select(F.col(id_col).alias("id"), text_digest(F.col(text_col)).alias("digest")), "text-digests")
    size = filter_bits(rows.count(), max_filter_bits)
    marked = with_possible_copies(rows, "digest", "possible", repeated_bits(rows, "digest", size), size)
    alone = marked.where(~F.col("possible")).select(
        "id", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), "digest"
    )
    possible = marked.where("possible").select("id", "digest").distinct()
    groups = possible.groupBy("digest").agg(F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    together = possible.join(groups, "digest").select("id", "keep_id", "group_size", "digest")
    return alone.unionByName(together).select(
        F.col("id").alias(id_col),
        "keep_id",
        "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )


def without_exact_copies(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", max_filter_bits: int = MAX_FILTER_BITS) -> DataFrame:
    """The rows of ``df`` that stay, with all their columns."""
    digest, flag = unused(df, "digest"), unused(df, "possible")
    rows = df.withColumn(digest, text_digest(F.col(text_col)))
    digests = saved(rows.select(digest), "text-digests")
    size = filter_bits(digests.count(), max_filter_bits)
    marked = with_possible_copies(rows, digest, flag, repeated_bits(digests, digest, size), size)
    possible = marked.where(F.col(flag))
    group, winner = unused(df, "group"), unused(df, "winner")
    winners = possible.groupBy(F.col(digest).alias(group)).agg(F.max(id_col).alias(winner))
    stay = possible.join(
        winners, (F.col(digest) == F.col(group)) & F.col(id_col).eqNullSafe(F.col(winner)), "left_semi"
    )
    columns = [F.col(f"`{c}`") for c in df.columns]
    alone = marked.where(~F.col(flag)).select(*columns)
    return alone.unionByName(stay.dropDuplicates([digest, id_col]).select(*columns))


def document_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which documents are exact copies, and which one of each group stays."""
    return exact_copies(read_table(spark, base_dir, "documents"))
