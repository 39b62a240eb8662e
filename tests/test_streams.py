"""Streaming jobs give the same rows as their batch twins."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from nubila.operators import ingest, streaks
from nubila.plans import queries, stream_jobs
from nubila.plans import reference_sql as ref
from nubila.sources.tables import read_table, run_dir
from nubila.sources.topics import folder_topic, land_topic, table_topic
from nubila.streaming.alerts import AlertTables, current_alerts, record_labels, start_alert_stream
from nubila.streaming.labels import start_label_stream
from tests.compare import assert_same_rows, duckdb_rows


def test_cloudy_alert_stream_equals_batch(spark, odd_dir):
    assert_same_rows(stream_jobs.stream_cloudy_alerts(spark, odd_dir), duckdb_rows(odd_dir, ref.CLOUDY_ALERTS_SQL))


def test_alert_stream_survives_restart_and_splits_inside_streaks(spark):
    # Batches split after frames 1 and 8, so both alerts need carried state.
    labels = ["nuvoloso", "nuvoloso", "nuvoloso", "nd", "nuvoloso", "nd", "nd", "nuvoloso", "nuvoloso"]
    t0 = dt.datetime(2025, 10, 1)
    rows = [(i + 1, "C0", t0 + dt.timedelta(minutes=i), ev) for i, ev in enumerate(labels)]
    df = spark.createDataFrame(rows, "seq bigint, Camera string, Schedule timestamp_ntz, Evaluate string")
    root = run_dir(spark, "test_alert_restart")
    topic, tables = f"{root}/topic", AlertTables(f"{root}/alerts")
    for lo, hi in [(1, 2), (2, 9), (9, 10)]:
        df.where((F.col("seq") >= lo) & (F.col("seq") < hi)).coalesce(1).write.mode("append").parquet(topic)
        # a fresh query each time resumes from the checkpoint
        source = folder_topic(spark, topic, df.schema)
        start_alert_stream(source, tables, f"{root}/checkpoint", trigger={"availableNow": True}).awaitTermination()
    assert sorted(r["seq"] for r in current_alerts(spark, tables).collect()) == [2, 9]
    assert sorted(r["seq"] for r in spark.read.parquet(tables.outbox).collect()) == [2, 9]


def test_shuffled_labels_give_the_alerts_of_the_whole(spark):
    draw, t0 = random.Random(8), dt.datetime(2025, 10, 1)
    # Frames of two cameras over several blocks of numbers.
    rows = [(i * 90_000, f"C{draw.randrange(2)}", t0, draw.choice(["nuvoloso", "nuvoloso", "nd", None])) for i in range(120)]
    schema = "seq bigint, Camera string, Schedule timestamp_ntz, Evaluate string"
    tables = AlertTables(run_dir(spark, "test_alert_order"))
    shuffled = draw.sample(rows, len(rows))
    for batch_id in range(4):
        batch = spark.createDataFrame(shuffled[batch_id * 30 : batch_id * 30 + 30], schema)
        record_labels(batch, batch_id, tables)
        record_labels(batch, batch_id, tables)  # repeated after a failure
    got = sorted((r["Camera"], r["seq"]) for r in current_alerts(spark, tables).collect())
    expected, run = [], {}
    for seq, camera, _, label in rows:
        run[camera] = run.get(camera, 0) + 1 if label == "nuvoloso" else 0
        if run[camera] == 2:
            expected.append((camera, seq))
    assert got == sorted(expected)
    assert {(r["Camera"], r["seq"]) for r in spark.read.parquet(tables.outbox).collect()} >= set(expected)


def test_label_store_appends_once(spark, odd_dir):
    labels = read_table(spark, odd_dir, "frame_labels")
    root = run_dir(spark, "test_labels")
    land_topic(labels, f"{root}/topic", files=3)
    source = folder_topic(spark, f"{root}/topic", labels.schema)
    store_path = f"{root}/labels"
    start_label_stream(source, store_path, f"{root}/cp", trigger={"availableNow": True}).awaitTermination()
    # a second query over the same topic with a new checkpoint replays every batch
    source = folder_topic(spark, f"{root}/topic", labels.schema)
    start_label_stream(source, store_path, f"{root}/cp2", trigger={"availableNow": True}).awaitTermination()
    stored = spark.read.parquet(store_path)
    assert stored.count() == stored.select("seq").distinct().count() == labels.select("seq").distinct().count()


def test_route_and_control_streams(spark, odd_dir):
    routed = stream_jobs.stream_route_by_tag(spark, odd_dir)
    batch = ingest.route_by_tag(read_table(spark, odd_dir, "ingest_events"))
    assert sorted(routed.collect()) == sorted(batch.collect())
    scanned = stream_jobs.control_scan(spark, odd_dir)
    decoded = ingest.control_requests(read_table(spark, odd_dir, "control_messages")).select(
        "seq", "kafka_partition", "Camera", "restart_request"
    )
    assert sorted(scanned.collect()) == sorted(decoded.collect())
    tally = {r["Camera"]: r["restarts"] for r in stream_jobs.stream_camera_restarts(spark, odd_dir).collect()}
    expected = {
        r["Camera"]: r["restarts"]
        for r in ingest.camera_restarts(ingest.filter_restarts(read_table(spark, odd_dir, "control_messages"))).collect()
    }
    assert tally == expected


def test_scans_drop_only_replays(spark, odd_dir):
    scan = stream_jobs.observation_scan(spark, odd_dir)
    raw = read_table(spark, odd_dir, "station_messages")
    assert scan.count() == raw.select("seq").distinct().count()
    frames_scan = stream_jobs.frame_scan(spark, odd_dir)
    assert frames_scan.count() == read_table(spark, odd_dir, "frame_messages").select("seq").distinct().count()


def test_restart_flags_match_labels(spark, odd_dir):
    published = {r["seq"]: r["value"] for r in queries.publish_restart_requests(spark, odd_dir).collect()}
    flags = {r["seq"]: r["restart_request"] for r in streaks.flag_restart(read_table(spark, odd_dir, "frame_labels")).collect()}
    assert {k: f'{{"restart_request":"{v}"}}' for k, v in flags.items()} == published


def test_small_files_of_a_table_share_a_batch(spark):
    root = run_dir(spark, "test_batches")
    spark.range(60).repartition(6).write.parquet(f"{root}/numbers.parquet")
    for name, limit, expected in (("whole", {}, 1), ("single", {"batch_bytes": 1}, 6)):
        sizes = []
        source = table_topic(spark, root, "numbers", **limit)
        writer = source.writeStream.foreachBatch(lambda batch, _: sizes.append(batch.count()))
        writer.option("checkpointLocation", f"{root}/{name}").trigger(availableNow=True).start().awaitTermination()
        assert len(sizes) == expected and sum(sizes) == 60
