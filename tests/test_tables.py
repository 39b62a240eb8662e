"""Keyed tables and the readings stream: replays and batch splits change nothing."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from nubila.operators import archive, store
from nubila.operators import observations as obs
from nubila.plans import queries, stream_jobs
from nubila.plans import reference_sql as ref
from nubila.sources import archives as sources_archives
from nubila.sources.tables import read_table, run_dir
from tests.compare import assert_same_rows, duckdb_rows, normalised


def test_merge_in_batches_equals_single_merge(spark, small_dir):
    valid = store.with_day(obs.valid_readings(read_table(spark, small_dir, "station_messages")))
    bounds = valid.agg(F.min("seq"), F.max("seq")).first()
    lo, hi = bounds[0], bounds[1]
    cuts = [lo, lo + (hi - lo) // 3, lo + 2 * (hi - lo) // 3, hi + 1]
    root = run_dir(spark, "test_merge")
    table = store.ObservationStore(spark, f"{root}/obs")
    for a, b in zip(cuts, cuts[1:]):
        part = valid.where((F.col("seq") >= a) & (F.col("seq") < b))
        table.merge(part, f"{root}/staging")
        if a == cuts[1]:
            # a replayed batch changes nothing
            table.merge(part, f"{root}/staging")
    expected = duckdb_rows(small_dir, ref.UPSERT_OBSERVATIONS_SQL)
    assert_same_rows(table.read().select(*obs.OBSERVATION_COLUMNS, "Day"), expected)


@pytest.mark.parametrize(
    "name, sql",
    [
        ("upsert_observations", ref.UPSERT_OBSERVATIONS_SQL),
        ("upsert_predictions", ref.UPSERT_PREDICTIONS_SQL),
        ("archive_bootstrap", ref.ARCHIVE_BOOTSTRAP_SQL),
    ],
)
def test_table_jobs(spark, odd_dir, name, sql):
    assert_same_rows(getattr(queries, name)(spark, odd_dir), duckdb_rows(odd_dir, sql))


def test_reading_stream_equals_batch(spark, odd_dir):
    tables = stream_jobs.run_reading_stream(spark, odd_dir)
    assert_same_rows(
        spark.read.parquet(tables.observations).select(*obs.OBSERVATION_COLUMNS, "Day"),
        duckdb_rows(odd_dir, ref.UPSERT_OBSERVATIONS_SQL),
    )
    assert_same_rows(
        spark.read.parquet(tables.daily_summary).select(
            "City", "Day", "TempAvg", "TempMin", "TempMax", "Humidity", "Visibility", "WindAvg", "WindMax", "Pressure"
        ),
        duckdb_rows(odd_dir, ref.DAILY_SUMMARY_SQL),
    )
    assert_same_rows(
        spark.read.parquet(tables.predictions).select("City", "Schedule", "Prediction"),
        duckdb_rows(odd_dir, ref.SCORE_REGRESSION_SQL),
    )
    records = spark.read.parquet(tables.archive_records)
    decoded = duckdb_rows(odd_dir, ref.DECODE_OBSERVATIONS_SQL)
    assert records.count() == len(decoded) == records.select("seq").distinct().count()


def test_export_then_load_round_trips(spark, small_dir):
    root = run_dir(spark, "test_export")
    stored = obs.stored_observations(obs.valid_readings(read_table(spark, small_dir, "station_messages")))
    records = archive.export_records(stored)
    sources_archives.write_archive(records, f"{root}/archive", records_per_file=100, mode="overwrite")
    lines = sources_archives.read_archive_files(spark, f"{root}/archive", sources_archives.DAILY_ROWS)
    lines = lines.withColumn("line_id", F.monotonically_increasing_id())
    loaded = archive.reading_archive_load(lines).drop("line_id")
    expected = stored.select("City", "Schedule", *obs.MEASURES, "Condition").toPandas()
    got = loaded.select("City", "Schedule", *obs.MEASURES, "Condition").toPandas()
    cols = list(expected.columns)
    assert normalised(got, cols) == normalised(expected, cols)
    doc = json.loads(records.first()["document"])
    assert list(doc) == ["City", "Schedule", "Temperature", "Humidity", "Visibility", "Wind", "Pressure", "Condition"]


def test_reading_stream_resumes_from_checkpoint(spark, odd_dir):
    from nubila.plans.queries import STAND_IN_MODEL
    from nubila.sources.topics import folder_topic, land_topic
    from nubila.streaming.readings import ReadingTables, start_reading_stream

    messages = read_table(spark, odd_dir, "station_messages")
    middle = messages.approxQuantile("seq", [0.5], 0.0)[0]
    root = run_dir(spark, "test_resume")
    tables = ReadingTables(f"{root}/tables")
    for part in (messages.where(F.col("seq") < middle), messages.where(F.col("seq") >= middle)):
        land_topic(part, f"{root}/topic", files=2)
        source = folder_topic(spark, f"{root}/topic", messages.schema)
        start_reading_stream(
            source, tables, f"{root}/checkpoint", STAND_IN_MODEL, trigger={"availableNow": True}
        ).awaitTermination()
    assert_same_rows(
        spark.read.parquet(tables.observations).select(*obs.OBSERVATION_COLUMNS, "Day"),
        duckdb_rows(odd_dir, ref.UPSERT_OBSERVATIONS_SQL),
    )
    records = spark.read.parquet(tables.archive_records)
    assert records.count() == records.select("seq").distinct().count()


def reading(seq, when, temperature):
    body = {"City": "Roma", "Schedule": when, "Temperature": temperature}
    return seq, json.dumps(body)


def test_merge_survives_a_crash_while_days_are_overwritten(spark, monkeypatch):
    root = run_dir(spark, "test_crash")
    table = store.ObservationStore(spark, f"{root}/table")
    columns = "City string, Schedule string, seq long, Day date"
    day = dt.date(2025, 10, 1)
    table.merge(spark.createDataFrame([("A", "1", 1, day), ("B", "1", 2, day)], columns), f"{root}/staging")
    batch = spark.createDataFrame([("A", "2", 3, day)], columns)

    def crash(self, staging):
        """Leaves the day as a job does that dies after clearing it."""
        self.read().limit(0).drop("Day").write.mode("overwrite").parquet(f"{self.path}/Day={day}")
        raise RuntimeError("lost")

    with monkeypatch.context() as patch:
        patch.setattr(store.DayPartitionedTable, "_publish", crash)
        with pytest.raises(RuntimeError):
            table.merge(batch, f"{root}/staging")
    table.merge(batch, f"{root}/staging")
    assert sorted(r["seq"] for r in table.read().collect()) == [1, 2, 3]


def test_streamed_archive_keeps_the_later_document(spark):
    from nubila.plans.queries import STAND_IN_MODEL
    from nubila.streaming.readings import ReadingTables, process_reading_batch

    tables = ReadingTables(run_dir(spark, "test_archive_order"))
    when = "2025-10-01 10:00:00"
    for batch_id, rows in ((2, [reading(1, when, 10)]), (10, [reading(3, when, 12), reading(2, when, 11)])):
        process_reading_batch(spark.createDataFrame(rows, "seq long, value string"), batch_id, tables, STAND_IN_MODEL)
    lines = sources_archives.read_archive_files(spark, f"{tables.archive_text}/*", sources_archives.DAILY_ROWS)
    loaded = archive.reading_archive_load(lines.withColumn("line_id", F.monotonically_increasing_id()))
    assert [r["Temperature"] for r in loaded.collect()] == [12]


def test_a_batch_of_readings_is_held_without_the_text_of_valid_ones(spark):
    from nubila.plans.queries import STAND_IN_MODEL
    from nubila.streaming.readings import ReadingTables, process_reading_batch

    tables = ReadingTables(run_dir(spark, "test_held_batch"))
    rows = [reading(1, "2025-10-01 10:00:00", 10), (2, "made-up text that is no reading")]
    process_reading_batch(spark.createDataFrame(rows, "seq long, value string"), 0, tables, STAND_IN_MODEL)
    held = {r["seq"]: r["value"] for r in spark.read.parquet(tables.staging("parsed")).collect()}
    assert held == {1: None, 2: rows[1][1]}
    assert [tuple(r) for r in spark.read.parquet(tables.rejects).select("seq", "reason", "value").collect()] == [(2, "not_json", rows[1][1])]
    assert [r["seq"] for r in spark.read.parquet(tables.observations).collect()] == [1]
