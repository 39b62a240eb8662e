"""Jobs without a SQL statement, checked against independent plain-Python versions."""

from __future__ import annotations

import base64
import json
import math
import re

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from nubila.operators import regression
from nubila.plans import queries
from nubila.plans import reference_sql as ref
from nubila.sources.tables import read_table, run_dir
from tests.compare import duckdb_rows

MEASURES = ("TempAvg", "TempMin", "TempMax", "Humidity", "Visibility", "WindAvg", "WindMax", "Pressure")


def _paren(v):
    if v is None or pd.isna(v):
        return None
    v = int(v)
    return f"({-v})" if v < 0 else str(v)


def _parse(line):
    try:
        return json.loads(line)
    except ValueError:
        return None


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_bulk_archive_update(spark, request, which):
    base = request.getfixturevalue(which)
    recomputed = duckdb_rows(base, ref.DAILY_SUMMARY_SQL)
    fresh = {
        (r.City, r.Day.strftime("%Y-%m-%d")): {m: _paren(getattr(r, m)) for m in MEASURES}
        for r in recomputed.itertuples()
    }
    lines = read_table(spark, base, "archive_lines").where(F.col("archive") == "historical").toPandas()
    expected = {}
    for r in lines.itertuples():
        doc = _parse(r.line)
        if isinstance(doc, dict) and "index" not in doc and isinstance(doc.get("City"), str) and isinstance(doc.get("Day"), str):
            key = (doc["City"], doc["Day"])
            if re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", doc["Day"]) and key in fresh:
                doc = {**doc, **{m: fresh[key][m] for m in MEASURES}}
                expected[r.line_id] = doc
                continue
        expected[r.line_id] = doc if isinstance(doc, dict) else r.line
    got = {r["line_id"]: r["line"] for r in queries.bulk_archive_update(spark, base).collect()}
    assert set(got) == set(expected)
    for line_id, want in expected.items():
        have = _parse(got[line_id]) if isinstance(want, dict) else got[line_id]
        assert have == want, line_id


def _bilinear_gather(img, height, width):
    """Half-pixel bilinear resize by explicit index gathering (independent of the library)."""
    h, w, _ = img.shape
    ys = np.clip((np.arange(height) + 0.5) * h / height - 0.5, 0, h - 1)
    xs = np.clip((np.arange(width) + 0.5) * w / width - 0.5, 0, w - 1)
    y0, x0 = np.floor(ys).astype(int), np.floor(xs).astype(int)
    y1, x1 = np.minimum(y0 + 1, h - 1), np.minimum(x0 + 1, w - 1)
    fy, fx = (ys - y0)[:, None, None], (xs - x0)[None, :, None]
    a, b = img[y0][:, x0], img[y0][:, x1]
    c, d = img[y1][:, x0], img[y1][:, x1]
    return (a * (1 - fx) + b * fx) * (1 - fy) + (c * (1 - fx) + d * fx) * fy


def test_saved_model_scores_like_mllib(spark, small_dir):
    path = run_dir(spark, "test_mllib")
    fitted = regression.fit_pipeline(read_table(spark, small_dir, "training_rows"))
    fitted.write().overwrite().save(path)
    ours = queries.score_saved_model(spark, small_dir, model_path=path)
    features = queries.project_features(spark, small_dir).na.drop()
    inputs = features.select(
        "City", "Schedule", *[F.col(c).cast("double").alias(f"_x{i}") for i, c in enumerate(regression.FEATURES)]
    )
    theirs = fitted.transform(inputs).select("City", "Schedule", F.col("prediction").alias("mllib"))
    joined = ours.join(theirs, ["City", "Schedule"]).collect()
    assert joined and len(joined) == features.count()
    for r in joined:
        assert r["Prediction"] == pytest.approx(r["mllib"], rel=1e-9, abs=1e-9)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_pressure_trend_matches_merge_asof(spark, request, which):
    base = request.getfixturevalue(which)
    stored = duckdb_rows(base, ref.UPSERT_OBSERVATIONS_SQL)
    stored = stored[stored["Pressure"].notna() & (stored["Pressure"] != -999)][["City", "Schedule", "Pressure"]]
    stored["Schedule"] = pd.to_datetime(stored["Schedule"]).astype("datetime64[ns]")
    probes = stored.assign(_t=(stored["Schedule"] - pd.Timedelta(hours=3)).astype("datetime64[ns]")).sort_values("_t")
    refs = stored.rename(columns={"Schedule": "ref_schedule", "Pressure": "ref_pressure"}).sort_values("ref_schedule")
    merged = pd.merge_asof(
        probes, refs, left_on="_t", right_on="ref_schedule", by="City",
        direction="backward", tolerance=pd.Timedelta(hours=1), allow_exact_matches=True,
    )
    expected = {
        (r.City, r.Schedule): (None if pd.isna(r.ref_pressure) else int(r.ref_pressure))
        for r in merged.itertuples()
    }
    got = {
        (r["City"], pd.Timestamp(r["Schedule"])): r["ref_pressure"]
        for r in queries.station_pressure_trend(spark, base).collect()
    }
    assert got == expected


def test_pressure_trend_carries_over_days_without_readings(spark):
    from nubila.operators import quality

    rows = [
        ("A", "2025-10-01 23:30:00", 1000),
        ("A", "2025-10-04 12:00:00", 990),
    ]
    stored = spark.createDataFrame(rows, "City string, Schedule string, Pressure int").withColumn(
        "Schedule", F.col("Schedule").cast("timestamp_ntz")
    )
    # a six-hour lag with a three-day tolerance crosses two empty days
    got = {
        str(r["Schedule"]): r["ref_pressure"]
        for r in quality.station_pressure_trend(stored, lag_seconds=6 * 3600, tolerance_seconds=3 * 86400).collect()
    }
    assert got == {"2025-10-01 23:30:00": None, "2025-10-04 12:00:00": 1000}


def test_station_page_ingest_matches_events(spark, odd_dir):
    events = {r["page_id"]: json.loads(r["record"]) for r in queries.build_events(spark, odd_dir).collect()}
    messages = queries.station_page_ingest(spark, odd_dir).collect()
    assert {r["page_id"] for r in messages} == set(events)
    for r in messages:
        assert json.loads(r["value"]) == events[r["page_id"]]
        assert r["key"] == events[r["page_id"]]["City"]
