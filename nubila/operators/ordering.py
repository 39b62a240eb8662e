"""Numbering the rows of each key in order without giving a whole key to one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_positions(rows: DataFrame, keys: Sequence[str], order: str, chunk: Column, position: str = "position", total: str = "total") -> DataFrame:
    """Adds each row's 0-based place among those of its key, and the number of those.

    ``chunk`` must not descend with ``order``.  Rows are numbered within their chunk; a
    small table, one row per key and chunk, says how many rows come before it.  It is merged
    in rather than broadcast, as it grows with the number of keys.
    """
    rows = rows.withColumn("_chunk", chunk)
    sizes = rows.groupBy(*keys, "_chunk").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(*keys, "_chunk", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_start"), F.sum("_size").over(Window.partitionBy(*keys)).alias(total))
    here = F.row_number().over(Window.partitionBy(*keys, "_chunk").orderBy(order)) - 1
    joined = rows.withColumn("_here", here).join(starts.hint("merge"), [*keys, "_chunk"])
    return joined.withColumn(position, F.col("_start") + F.col("_here")).drop("_chunk", "_start", "_here")
