"""The readings stream: decode, store, score, summarise and archive.

Each micro-batch of reading messages is processed by
:func:`process_reading_batch`:

1. messages are parsed once; invalid ones go to the rejects table;
2. valid observations are merged into the day-partitioned observations
   table (the highest ``seq`` wins per station and time);
3. the touched days are rescored into the predictions table;
4. every touched station-day is summarised again from all its stored
   observations, so late rows and corrections count, and replaces its row
   in the daily-summary table;
5. an action line and a document line are archived per valid message.

A batch without valid messages only writes its (possibly empty) rejects.

Every write is keyed or overwrites a folder named by the batch id, so a
batch replayed after a failure changes nothing.  Only the short list of
touched days reaches the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from nubila.operators import archive, regression, store, summary
from nubila.operators.observations import MEASURES, OBSERVATION_COLUMNS, parse_readings
from nubila.sources.archives import write_archive
from nubila.sources.replays import SeenMessages


@dataclass(frozen=True)
class ReadingTables:
    """Where the readings stream keeps its tables, all below one root."""

    root: str

    @property
    def observations(self) -> str:
        return f"{self.root}/observations"

    @property
    def predictions(self) -> str:
        return f"{self.root}/predictions"

    @property
    def daily_summary(self) -> str:
        return f"{self.root}/daily_summary"

    @property
    def rejects(self) -> str:
        return f"{self.root}/rejects"

    @property
    def archive_records(self) -> str:
        return f"{self.root}/archive_records"

    @property
    def archive_text(self) -> str:
        return f"{self.root}/archive"

    def staging(self, name: str) -> str:
        return f"{self.root}/_staging/{name}"


def prediction_rows(observations: DataFrame, model: regression.LinearModel) -> DataFrame:
    """Stored observations scored: key, inputs as floats, prediction and day."""
    return observations.select(
        "City",
        "Schedule",
        "seq",
        *[regression.measure_value(m).cast("float").alias(m) for m in MEASURES],
        model.score(regression.feature_columns()).alias("Prediction"),
        "Day",
    )


def process_reading_batch(
    batch: DataFrame, batch_id: int, tables: ReadingTables, model: regression.LinearModel
) -> None:
    """Apply one micro-batch of reading messages, each of them once, to every table.

    The parsed batch is staged as a small table: every step reads only its columns,
    in as few tasks as they need.  Only rejects keep their text there.
    """
    spark = batch.sparkSession
    invalid = F.col("reason").isNotNull()
    parsed = store.with_day(parse_readings(batch).withColumn("value", F.when(invalid, F.col("value"))))
    staged = tables.staging("parsed")
    parsed.write.mode("overwrite").parquet(staged)
    parsed = spark.read.schema(parsed.schema).parquet(staged)
    parsed.where(invalid).select("seq", "reason", "value").write.mode("overwrite").parquet(
        f"{tables.rejects}/batch_id={batch_id}"
    )
    rows = parsed.where(~invalid).select(*OBSERVATION_COLUMNS, "Day")
    _apply_valid(spark, rows, batch_id, tables, model)


def _apply_valid(spark, rows: DataFrame, batch_id: int, tables: ReadingTables, model) -> None:
    """Upsert, rescore, resummarise and archive a batch's valid observations."""
    observations = store.ObservationStore(spark, tables.observations)
    days = observations.touched_days(rows)
    if not days:
        return
    merged = observations.merge(rows, tables.staging("observations"), days)

    predictions = store.PredictionStore(spark, tables.predictions)
    predictions.replace_days(prediction_rows(merged, model), days)

    touched = rows.select("City", "Day").distinct()
    fresh = summary.daily_summary(merged).join(touched, ["City", "Day"], "left_semi")
    store.SummaryStore(spark, tables.daily_summary).replace(fresh, tables.staging("daily_summary"), days)

    # Archives are read by file name and line, and the last document of a key wins.
    folder = f"batch_id={batch_id:010d}"
    records_path = f"{tables.archive_records}/{folder}"
    archive.export_records(rows, keep=("seq",)).write.mode("overwrite").parquet(records_path)
    records = spark.read.parquet(records_path).orderBy("seq")
    write_archive(records, f"{tables.archive_text}/{folder}", mode="overwrite")


def start_reading_stream(
    source: DataFrame,
    tables: ReadingTables,
    checkpoint: str,
    model: regression.LinearModel,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Start the readings stream over a topic-shaped streaming DataFrame."""

    def process(batch: DataFrame, batch_id: int) -> None:
        fresh = SeenMessages(batch.sparkSession, f"{checkpoint}-seen").fresh(batch, batch_id).select("seq", "value")
        process_reading_batch(fresh, batch_id, tables, model)

    writer = source.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or {"processingTime": "120 seconds"}))
    return writer.start()
