"""Repair of station names, the daily forecast and the trained frame classifier; all messages are made up."""

from __future__ import annotations

import base64
import datetime as dt
import json
import random
import unicodedata

import numpy as np
import pytest
from pyspark.sql import functions as F
from nubila.operators import classifier, forecast, names, store
from nubila.operators.observations import decode_observations, stored_observations, valid_readings
from nubila.plans import queries
from nubila.sources.tables import read_table, run_dir


def test_name_repair_equals_a_loop(spark, odd_dir):
    stations = {r["City"]: r["station_id"] for r in read_table(spark, odd_dir, "stations").collect()}

    def same(a, b):
        a, b = (unicodedata.normalize("NFC", x.strip()) for x in (a, b))
        return a.upper() == b.upper() or a.lower() == b.lower()

    latest = {}
    for r in decode_observations(read_table(spark, odd_dir, "station_messages")).collect():
        fits = [r["City"]] if r["City"] in stations else [c for c in stations if same(c, r["City"])]
        if len(fits) == 1:
            key = stations[fits[0]], r["Schedule"]
            if key not in latest or latest[key]["seq"] < r["seq"]:
                latest[key] = {**r.asDict(), "sent_as": r["City"], "City": fits[0], "station_id": key[0]}
    got = {(r["station_id"], r["Schedule"]): r.asDict() for r in queries.station_name_repair(spark, odd_dir).collect()}
    assert got == latest and any(r["sent_as"] != r["City"] for r in got.values())


def test_stored_readings_move_to_the_official_name(spark):
    stations = spark.createDataFrame([(1, "San Però"), (2, "Alta"), (3, "ALTA")], "station_id long, City string")
    when = [dt.datetime(2025, 10, d, 9) for d in (1, 2, 3)]
    rows = [("San Però", when[0], 1), ("SAN PERÒ ", when[0], 5), ("san però ", when[1], 2), ("alta", when[1], 3), ("Alta", when[2], 4)]
    readings = spark.createDataFrame(rows, "City string, Schedule timestamp_ntz, seq long")
    for m in ("Temperature", "Humidity", "Wind", "Visibility", "Pressure"):
        readings = readings.withColumn(m, F.lit(1))
    root = run_dir(spark, "test_names")
    table = store.ObservationStore(spark, f"{root}/observations")
    table.overwrite(store.with_day(readings.withColumn("Condition", F.lit("SERENO"))))
    assert sorted(names.repair_store(table, stations, f"{root}/staging")) == [when[0].date(), when[1].date()]
    kept = sorted((r["City"], r["Schedule"], r["seq"]) for r in table.read().collect())
    assert kept == [("Alta", when[2], 4), ("San Però", when[0], 5), ("San Però", when[1], 2), ("alta", when[1], 3)]
    assert names.repair_store(table, stations, f"{root}/staging") == []


def test_forecast_beats_the_last_value_and_knows_no_future(spark, mid_dir):
    stored = stored_observations(valid_readings(read_table(spark, mid_dir, "station_messages"))).persist()
    rows = forecast.station_forecast(stored, "2025-12-01").collect()
    known = [r for r in rows if r["actual"] is not None]
    assert len(known) >= 100 and all(r["forecast"] is not None for r in rows)
    error, plain = (np.mean([abs(r[c] - r["actual"]) for r in known]) for c in ("forecast", "last_value"))
    assert error <= plain
    cut = dt.date(2025, 12, 10)
    warmer = F.when(F.col("Day") >= F.lit(cut), F.col("Temperature") + 30).otherwise(F.col("Temperature"))
    changed = forecast.station_forecast(stored.withColumn("Temperature", warmer), "2025-12-01").collect()
    before = {(r["City"], r["Day"]): r["forecast"] for r in rows if r["Day"] <= cut}
    after = {(r["City"], r["Day"]): r["forecast"] for r in changed if r["Day"] <= cut}
    assert before.keys() == after.keys() and np.allclose(list(before.values()), [after[k] for k in before])
    coming = [r for r in rows if r["actual"] is None]
    assert len(coming) == stored.where("Temperature != -999").select("City").distinct().count()
    assert {r["Day"] for r in coming} == {max(r["Day"] for r in known) + dt.timedelta(days=1)}
