"""Keyed tables on plain Parquet, partitioned by day.

There is no MERGE on plain Parquet, and a job must not overwrite files it
is reading.  A merge therefore reads only the day partitions a batch
touches, combines them with the batch, stages the result, and overwrites
just those partitions (dynamic partition overwrite).  Every other day, and
every other station's rows within a touched day, stay as they are.
Replaying a batch gives the same table, because the winner of a key is
decided by an order (the message ``seq``), never by arrival.  If a job dies
while partitions are being overwritten, the next merge first puts the staged
copy in place, which still holds the older rows of those days.

The design assumes one writer per table, as a streaming query provides.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nubila.operators.observations import latest_per_key

PARTITION = "Day"


# Tables this process has written; others are looked up once.
_WRITTEN: set[str] = set()
# Staged copies that this process has put in place completely.
_PUBLISHED: set[str] = set()


def table_exists(spark: SparkSession, path: str) -> bool:
    if path in _WRITTEN:
        return True
    try:
        spark.read.parquet(path).schema
    except AnalysisException as error:  # any other failure must not look like a new table
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return False
    _WRITTEN.add(path)
    return True


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a job finished writing the folder ``path``."""
    marker = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    return marker.getFileSystem(spark._jsc.hadoopConfiguration()).exists(marker)


def balanced(rows: DataFrame) -> DataFrame:
    """Rows grouped for a day-partitioned write.

    The ``rebalance`` hint clusters each day's rows into few tasks (few
    files per day) and lets adaptive execution split a day that is too
    large for one task and merge days that are small.
    """
    return rows.hint("rebalance", PARTITION)


class DayPartitionedTable:
    """A Parquet table partitioned by ``Day`` with a key and a winner order.

    The table owns its folder: merges and replacements rewrite the day
    partitions they touch below it, and stage rows in a folder the caller
    names for that purpose.
    """

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str], order: str | None = "seq"):
        self.spark = spark
        self.path = path
        self.keys = list(keys)
        self.order = order

    def exists(self) -> bool:
        return table_exists(self.spark, self.path)

    def read(self) -> DataFrame:
        return self.spark.read.parquet(self.path)

    def read_days(self, days: list) -> DataFrame:
        """Only the given day partitions (pruned at the scan)."""
        return self.read().where(F.col(PARTITION).isin(days))

    def overwrite(self, rows: DataFrame) -> None:
        """Replace the whole table."""
        balanced(rows).write.mode("overwrite").partitionBy(PARTITION).parquet(self.path)
        _WRITTEN.add(self.path)

    def _write_days(self, rows: DataFrame, staging: str) -> None:
        """Stage ``rows`` and overwrite exactly the day partitions they hold."""
        _PUBLISHED.discard(staging)
        balanced(rows).write.mode("overwrite").partitionBy(PARTITION).parquet(staging)
        self._publish(staging)

    def _publish(self, staging: str) -> None:
        """Overwrite the days of a staged copy; doing so again changes nothing."""
        (
            self.spark.read.parquet(staging)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(PARTITION)
            .parquet(self.path)
        )
        _WRITTEN.add(self.path)
        _PUBLISHED.add(staging)

    def _recover(self, staging: str) -> None:
        """Put a staged copy in place that an earlier run may have left half done."""
        if staging not in _PUBLISHED and is_complete(self.spark, staging):
            self._publish(staging)

    @staticmethod
    def touched_days(batch: DataFrame) -> list:
        """The distinct days of a batch (a short list: one entry per day)."""
        return [r[0] for r in batch.select(PARTITION).distinct().collect()]

    def merge(self, batch: DataFrame, staging: str, days: list | None = None) -> DataFrame | None:
        """Upsert ``batch``: per key, the row with the highest order wins.

        Returns the merged rows of the touched days, or None when the batch
        is empty.  ``days`` may pass the batch's days when already known.
        """
        # Rows held by the caller stay so; with known days they are read only once.
        held = batch.is_cached or days is not None
        batch = batch if held else batch.persist()
        try:
            self._recover(staging)
            days = self.touched_days(batch) if days is None else days
            if not days:
                return None
            rows = batch
            if self.exists():
                rows = self.read_days(days).select(*batch.columns).unionByName(batch)
            merged = latest_per_key(rows, self.keys, self.order).select(*batch.columns)
            self._write_days(merged, staging)
        finally:
            if not held:
                batch.unpersist()
        return self.read_days(days)

    def replace(self, rows: DataFrame, staging: str, days: list | None = None) -> DataFrame | None:
        """Replace the rows with ``rows``' keys, keeping other keys of those days.

        ``days`` may pass the days ``rows`` fall on when already known.
        """
        self._recover(staging)
        # For known days of a new table the rows are read only once.
        held = rows.is_cached or (days is not None and not self.exists())
        rows = rows if held else rows.persist()
        try:
            days = self.touched_days(rows) if days is None else days
            if not days:
                return None
            combined = rows
            if self.exists():
                kept = self.read_days(days).select(*rows.columns).join(
                    rows.select(*self.keys), self.keys, "left_anti"
                )
                combined = kept.unionByName(rows)
            self._write_days(combined, staging)
        finally:
            if not held:
                rows.unpersist()
        return self.read_days(days)

    def rewrite(self, rows: DataFrame, staging: str) -> None:
        """Put ``rows``, which may be read from this table, in place of all rows of their days."""
        self._write_days(rows, staging)

    def replace_days(self, rows: DataFrame, days: list) -> None:
        """Overwrite the given day partitions with exactly ``rows``.

        ``rows`` must not be read from this table (it is written directly).
        """
        if days:
            (
                balanced(rows.where(F.col(PARTITION).isin(days)))
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy(PARTITION)
                .parquet(self.path)
            )
            _WRITTEN.add(self.path)


class ObservationStore(DayPartitionedTable):
    """Stored observations: key ``(City, Schedule)``, the highest ``seq`` wins."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, ["City", "Schedule"], "seq")


class SummaryStore(DayPartitionedTable):
    """Daily summaries: key ``(City, Day)``; new rows replace stored ones."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, ["City", "Day"], None)


class PredictionStore(DayPartitionedTable):
    """Predictions: key ``(City, Schedule)``, rescored from the stored winner."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, ["City", "Schedule"], "seq")


def with_day(rows: DataFrame, time_col: str = "Schedule") -> DataFrame:
    """Adds the partition column when it is missing."""
    if PARTITION in rows.columns:
        return rows
    return rows.withColumn(PARTITION, F.to_date(F.col(time_col)))

