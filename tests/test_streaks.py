"""Cloudy streaks: the chunked scan equals a plain per-camera loop."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from nubila.operators import streaks

SCHEMA = "seq bigint, Camera string, Schedule timestamp_ntz, Evaluate string"


def brute_force(rows):
    runs, state = {}, {}
    for seq, cam, _, ev in sorted(set(rows)):
        state[cam] = state.get(cam, 0) + 1 if ev == "nuvoloso" else 0
        runs[seq] = state[cam]
    return runs


def test_golden_sequence(spark):
    labels = ["nuvoloso", "nuvoloso", "nuvoloso", "nd", "nuvoloso", "nd", "nd", "nuvoloso", "nuvoloso"]
    t0 = dt.datetime(2025, 10, 1)
    rows = [(i + 1, "C0", t0 + dt.timedelta(minutes=i), ev) for i, ev in enumerate(labels)]
    df = spark.createDataFrame(rows, SCHEMA)
    got = {r["seq"]: r["run_length"] for r in streaks.run_lengths(df, chunk=4).collect()}
    assert [got[i] for i in range(1, 10)] == [1, 2, 3, 0, 1, 0, 0, 1, 2]
    alerts = sorted(r["seq"] for r in streaks.cloudy_alerts(df, chunk=4).collect())
    assert alerts == [2, 9]
    flags = {r["seq"]: r["restart_request"] for r in streaks.flag_restart(df).collect()}
    assert [flags[i] for i in range(1, 10)] == ["False"] * 3 + ["True", "False", "True", "True", "False", "False"]


@pytest.mark.parametrize("chunk", [1, 2, 3, 7, 1000])
def test_chunked_scan_equals_loop(spark, chunk):
    rng = random.Random(chunk)
    choices = ["nuvoloso", "nuvoloso", "nuvoloso", "nd", None, "Nuvoloso", " nuvoloso"]
    t0 = dt.datetime(2025, 10, 1)
    rows = []
    for seq in range(1, 400):
        cam = rng.choice(["C0", "C0", "C0", "C1", "C2"])
        # Schedule runs backwards sometimes: order is by seq, not by time.
        when = t0 + dt.timedelta(minutes=rng.randint(0, 5000))
        rows.append((seq, cam, when, rng.choice(choices)))
        if rng.random() < 0.1:
            rows.append((seq, cam, when, rows[-1][3]))
    df = spark.createDataFrame(rows, SCHEMA)
    got = {r["seq"]: r["run_length"] for r in streaks.run_lengths(df, chunk=chunk).collect()}
    assert got == brute_force(rows)


@pytest.mark.parametrize("chunk", [1, 3, 1000])
def test_restart_recovery_chunks(spark, odd_dir, chunk):
    from nubila.plans import reference_sql as ref
    from nubila.sources.tables import read_table
    from tests.compare import assert_same_rows, duckdb_rows

    labels = read_table(spark, odd_dir, "frame_labels")
    lo = labels.agg(F.min("seq")).first()[0]
    # small chunks relative to the first seq so several chunks are exercised
    shifted = labels.withColumn("seq", F.col("seq") - F.lit(lo))
    got = streaks.restart_recovery(shifted, chunk=chunk).withColumn("seq", F.col("seq") + F.lit(lo)).withColumn(
        "recovered_seq", F.col("recovered_seq") + F.lit(lo)
    )
    assert_same_rows(got, duckdb_rows(odd_dir, ref.RESTART_RECOVERY_SQL))
