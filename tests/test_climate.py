"""Climate reports, charts, sensor checks and the regression from sums against plain-Python versions."""

from __future__ import annotations

import base64
import datetime as dt
import json
import math
import random
from collections import defaultdict
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql import functions as F
from nubila.operators import climate, moments, regression
from nubila.operators.observations import MEASURES, stored_observations, valid_readings
from nubila.plans import queries
from nubila.sources.tables import read_table, run_dir


@pytest.fixture(scope="module")
def stored(spark, odd_dir):
    return [r.asDict() for r in stored_observations(valid_readings(read_table(spark, odd_dir, "station_messages"))).collect()]


def _value(x):
    return None if x in (None, -999) else x


def _close(a, b):
    return a is b or (a is not None and b is not None and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9))


def test_dew_points(spark, odd_dir, stored):
    got = {(r["City"], r["Schedule"]): r for r in queries.dew_point_series(spark, odd_dir).collect()}
    assert len(got) == len(stored)
    for r in stored:
        t, h = _value(r["Temperature"]), _value(r["Humidity"])
        want = None
        if t is not None and h is not None and 1 <= h <= 100:
            g = math.log(h / 100) + 17.62 * t / (243.12 + t)
            want = 243.12 * g / (17.62 - g)
        found = got[r["City"], r["Schedule"]]
        assert (found["Temperature"], found["Humidity"]) == (t, h) and _close(found["dew_point"], want)
    known = spark.createDataFrame([(20, 50), (20, 100), (20, 0), (20, 101)], "t int, h int")
    assert [r[0] and round(r[0], 2) for r in known.select(climate.dew_point(F.col("t"), F.col("h"))).collect()] == [9.26, 20.0, None, None]


def test_monthly_report(spark, odd_dir):
    months = defaultdict(list)
    for r in queries.replace_daily_summary(spark, odd_dir).collect():
        months[r["City"], r["Day"].replace(day=1)].append(r)
    got = {(r["City"], r["Month"]): tuple(r)[2:] for r in queries.monthly_climate_report(spark, odd_dir).collect()}
    assert set(got) == set(months)
    for key, days in months.items():
        means = [r["TempAvg"] for r in days if r["TempMin"] != -999 and _value(r["TempAvg"]) is not None]
        low = min(((r["TempMin"], r["Day"]) for r in days if _value(r["TempMin"]) is not None), default=(None, None))
        high = min(((-r["TempMax"], r["Day"]) for r in days if _value(r["TempMax"]) is not None), default=None)
        wind = max((r["WindMax"] for r in days if _value(r["WindMax"]) is not None), default=None)
        frost = sum(_value(r["TempMin"]) is not None and r["TempMin"] < 0 for r in days)
        n, mean, *rest = got[key]
        assert n == len(days) and _close(mean, sum(means) / len(means) if means else None)
        assert rest == [*low, *((-high[0], high[1]) if high else (None, None)), wind, frost]


def test_normals_and_merged_years(spark):
    draw = random.Random(2)
    rows = [("A", dt.datetime(2024 + i % 2, 2, 29 - i % 2), *[draw.choice([None, -999, int(draw.gauss(10, 30))]) for _ in MEASURES]) for i in range(30_000)]
    rows = [r for r in rows if r[1].year == 2024 or r[1].day == 28]
    readings = spark.createDataFrame(rows, "City string, Schedule timestamp_ntz, " + ", ".join(f"{m} int" for m in MEASURES))
    early = climate.normal_sketches(readings.where("year(Schedule) = 2024"))
    late = climate.normal_sketches(readings.where("year(Schedule) = 2025"))
    groups = defaultdict(list)
    for _, when, *values in rows:
        for m, v in zip(MEASURES, values):
            if _value(v) is not None:
                groups[when.month, when.day, m].append(v)
    for table in (climate.normals(climate.merged_sketches(early, late, early)), climate.normals(climate.normal_sketches(readings))):
        for r in table.collect():
            own = groups[r["month"], r["day"], r["measure"]]
            assert r["readings"] in (len(own), 2 * len(own))
            for share, v in ((0.1, r["low"]), (0.5, r["median"]), (0.9, r["high"])):
                assert v in own and sum(x < v for x in own) <= (share + 0.01) * len(own) and sum(x <= v for x in own) >= (share - 0.01) * len(own)


def _thinned(points, n_max):
    """Largest triangles, one group after the other."""
    n = len(points)
    if n <= n_max:
        return set(points)
    groups = [points[1 + k * (n - 2) // (n_max - 2) : (k + 1) * (n - 2) // (n_max - 2) + 1] for k in range(n_max - 2)] + [[points[-1]]]
    kept = [points[0]]
    for group, later in zip(groups, groups[1:]):
        m, (ax, ay) = len(later), kept[-1]
        cx, cy = sum(p[0] for p in later), sum(p[1] for p in later)  # times m
        areas = [abs((ax * m - cx) * (y - ay) - (ax - x) * (cy - ay * m)) for x, y in group]
        kept.append(group[areas.index(max(areas))])
    values = [y for _, y in points]
    return {*kept, points[-1], points[values.index(min(values))], points[values.index(max(values))]}


@pytest.mark.parametrize("n_max", [7, 30])
def test_chart_series(spark, odd_dir, stored, n_max):
    series = defaultdict(list)
    for r in sorted(stored, key=lambda r: r["Schedule"]):
        for m in MEASURES:
            if _value(r[m]) is not None:
                series[r["City"], m].append((int((r["Schedule"] - dt.datetime(1970, 1, 1)).total_seconds()), r[m]))
    got = defaultdict(set)
    for r in queries.chart_series(spark, odd_dir, n_max).collect():
        got[r["City"], r["measure"]].add((int((r["Schedule"] - dt.datetime(1970, 1, 1)).total_seconds()), r["value"]))
    assert got == {k: _thinned(points, n_max) for k, points in series.items()}


@pytest.mark.parametrize("nearest", [2, 5])
def test_neighbours(spark, odd_dir, stored, nearest):
    stations = {r["City"]: r for r in read_table(spark, odd_dir, "stations").collect()}
    days = defaultdict(lambda: defaultdict(list))
    for r in stored:
        if r["City"] in stations and _value(r["Temperature"]) is not None:
            days[r["Schedule"].date()][r["City"]].append(r["Temperature"])

    def distance(a, b):
        f, g, d = math.radians(a["latitude"]), math.radians(b["latitude"]), math.radians(a["longitude"] - b["longitude"])
        return math.asin(math.sqrt(math.sin((f - g) / 2) ** 2 + math.cos(f) * math.cos(g) * math.sin(d / 2) ** 2))

    got = {(r["City"], r["Day"]): r for r in queries.station_neighbour_check(spark, odd_dir, nearest).collect()}
    assert len(got) == sum(map(len, days.values()))
    for day, cities in days.items():
        means = {c: sum(v) / len(v) for c, v in cities.items()}
        for city, own in means.items():
            s = stations[city]
            near = sorted((distance(s, stations[c]), stations[c]["station_id"], c) for c in means if c != city)[:nearest]
            values = [means[c] + 0.0065 * (stations[c]["elevation_m"] - s["elevation_m"]) for *_, c in near]
            expected = sum(values) / len(values) if values else None
            r = got[city, day]
            assert r["neighbours"] == len(near) and _close(r["temperature"], own) and _close(r["expected"], expected)
            assert _close(r["difference"], own - expected if values else None)


def test_alerts_and_rain(spark, odd_dir, stored):
    stations = [r for r in read_table(spark, odd_dir, "stations").collect() if r["Camera"]]
    labels = {r["seq"]: r for r in read_table(spark, odd_dir, "frame_labels").collect()}
    expected = defaultdict(lambda: [0, 0, 0])
    for s in stations:
        readings = sorted((r["Schedule"], "PIOGGIA" in (r["Condition"] or "")) for r in stored if r["City"] == s["City"])
        for rain, spell in groupby(readings, key=lambda r: r[1]):
            for day in {when.date() for when, _ in spell}:
                expected[s["station_id"], day][1] += rain
        run = 0
        for _, r in sorted(labels.items()):
            if r["Camera"] == s["Camera"]:
                run = run + 1 if r["Evaluate"] == "nuvoloso" else 0
                before = [rain for when, rain in readings if when <= r["Schedule"]]
                count = expected[s["station_id"], r["Schedule"].date()]
                count[0] += run == 2
                count[2] += run == 2 and bool(before) and before[-1]
    got = {(r["station_id"], r["Day"]): [r["alerts"], r["rain_spells"], r["alerts_in_rain"]] for r in queries.station_alert_coincidence(spark, odd_dir).collect()}
    assert got == expected


def _fit(x, y):
    """The ridge fit as a system of equations over all rows."""
    n, std = len(x), x.std(axis=0, ddof=1) if len(x) > 1 else np.zeros(x.shape[1])
    z = np.divide(x - x.mean(axis=0), std, out=np.zeros_like(x), where=std > 0)
    penalty = np.diag(z.var(axis=0)) * 0.1 / y.std() if y.std() > 1e-9 else np.zeros((x.shape[1],) * 2)
    return x.mean(axis=0), std, np.linalg.pinv(z.T @ z / n + penalty) @ (z.T @ (y - y.mean())) / n, y.mean()


@pytest.fixture(scope="module")
def training(spark, small_dir, mid_dir):
    rows = read_table(spark, mid_dir, "training_rows")
    usable = regression.training_set(rows).orderBy("Schedule").collect()
    x = np.array([[r[f"_x{i}"] for i in range(6)] for r in usable])
    return rows, usable, x, np.array([r["Output"] for r in usable])


def test_backtest(spark, mid_dir, training):
    _, usable, x, y = training
    early = np.array([r["Schedule"] < dt.datetime(2025, 12, 1) for r in usable])
    mean, std, weights, level = _fit(x[early], y[early])
    errors = defaultdict(list)
    for r, row, late in zip(usable, x, ~early):
        if late:
            errors[r["City"]].append((level + ((row - mean) / std) @ weights - r["Output"], level - r["Output"]))
    got = {r["City"]: tuple(r)[1:] for r in queries.regression_backtest(spark, mid_dir).collect()}
    assert set(got) == set(errors)
    for city, pairs in errors.items():
        e, plain = np.array(pairs).T
        assert np.allclose(got[city], (len(e), e.mean(), np.abs(e).mean(), np.sqrt((e**2).mean()), np.sqrt((plain**2).mean())))


def test_incremental_models(spark, mid_dir, training):
    rows, usable, x, y = training
    found = queries.incremental_regression(spark, mid_dir, f"{run_dir(spark, 'test_incremental')}/model").collect()
    got = {(r["Day"], r["term"]): r for r in found}
    days = np.array([r["Schedule"].date() for r in usable])
    assert len(found) == 7 * len(set(days))
    for day in sorted(set(days))[::9]:
        mean, std, weights, level = _fit(x[days <= day], y[days <= day])
        for i, term in enumerate(regression.FEATURES):
            r = got[day, term]
            assert r["rows"] == (days <= day).sum() and np.allclose([r["mean"], r["std"], r["coefficient"]], [mean[i], std[i], weights[i]], atol=1e-6)
        assert math.isclose(got[day, "intercept"]["coefficient"], level)
    for r in queries.train_regression(spark, mid_dir).collect():  # the last model is that of all rows
        assert math.isclose(got[max(days), r["term"]]["coefficient"], r["coefficient"], rel_tol=1e-5, abs_tol=1e-6)


def test_corrected_day_and_saved_model(spark, training):
    rows, usable, *_ = training
    root = run_dir(spark, "test_moments")
    store = moments.MomentStore(spark, f"{root}/days")
    store.overwrite(moments.daily_moments(rows))
    changed, emptied = usable[40]["Schedule"].date(), usable[90]["Schedule"].date()
    other = F.to_date("Schedule")
    correction = rows.where(other == F.lit(changed)).withColumn("Output", F.col("Output") + 5)
    store.replace_rows(correction, [changed, emptied])
    whole = moments.fit(rows.where(~other.isin(changed, emptied)).unionByName(correction))
    latest = moments.latest_model(moments.models_by_day(store.days()))
    regression.save_model(spark, latest, f"{root}/model")
    loaded = regression.load_model(f"{root}/model")
    assert np.allclose([*loaded.weights, *loaded.means, *loaded.stds, loaded.intercept], [*whole.weights, *whole.means, *whole.stds, whole.intercept])
