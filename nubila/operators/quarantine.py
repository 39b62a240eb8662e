"""Splitting parsed messages into a typed table and a rejects table.

The parse runs once (its result is persisted for the two writes); rejects
keep ``seq``, the reason and the raw value, and the valid rows are written
as their own table, which the caller reads back, cutting the lineage of
the parse.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def split(
    parsed: DataFrame,
    valid_columns: Sequence[str],
    valid_path: str,
    rejects_path: str,
    reason: str = "reason",
) -> DataFrame:
    """Write rejects and valid rows of ``parsed``; return the valid table.

    Copies under one ``seq`` are written once in each table.
    """
    parsed = parsed.persist()
    try:
        (
            parsed.where(F.col(reason).isNotNull())
            .select("seq", F.col(reason).alias("reason"), "value")
            .dropDuplicates(["seq"])
            .write.mode("overwrite")
            .parquet(rejects_path)
        )
        (
            parsed.where(F.col(reason).isNull())
            .select(*valid_columns)
            .dropDuplicates(["seq"])
            .write.mode("overwrite")
            .parquet(valid_path)
        )
    finally:
        parsed.unpersist()
    return parsed.sparkSession.read.parquet(valid_path).select(*valid_columns)
