"""Decoding reading messages and summarising stored observations."""

from __future__ import annotations

import datetime as dt

from nubila.operators import observations as obs
from nubila.operators import summary

GOOD = '{"City": "Catania", "Schedule": "2022-06-19 10:00:00", "Temperature": 20, "Humidity": 60, "Wind": 5, "Visibility": 10, "Pressure": 1012, "Condition": "SERENO"}'


def messages(spark, rows):
    return spark.createDataFrame(rows, "seq bigint, value string")


def test_measure_typing(spark):
    rows = [
        (1, GOOD),
        (2, GOOD.replace('"Temperature": 20', '"Temperature": "12"')),
        (3, GOOD.replace('"Temperature": 20', '"Temperature": 1.5')),
        (4, GOOD.replace('"Temperature": 20', '"temperature": 20')),
        (5, GOOD.replace('"Temperature": 20', '"Temperature": 3000000000')),
        (6, GOOD.replace('"Condition": "SERENO"', '"Condition": 5')),
        (7, GOOD.replace('"Catania"', '"Caf\\u00e8"')),
        (8, GOOD.replace('"Temperature": 20', '"Temperature": -999, "note": "' + "x" * 3000 + '"')),
    ]
    got = {r["seq"]: r for r in obs.decode_observations(messages(spark, rows)).collect()}
    assert got[1]["Temperature"] == 20 and got[1]["Humidity"] == 60
    assert got[2]["Temperature"] is None and got[2]["Humidity"] == 60
    assert got[3]["Temperature"] is None
    assert got[4]["Temperature"] is None
    assert got[5]["Temperature"] is None
    assert got[6]["Condition"] is None
    assert got[7]["City"] == "Cafè"
    assert got[8]["Temperature"] == -999
    assert got[1]["Schedule"] == dt.datetime(2022, 6, 19, 10, 0, 0)


def test_reject_reasons(spark):
    # Broken bodies made up for the test: empty, truncated, markup, a byte-order mark.
    rows = [
        (1, ""),
        (2, '{"City": "Catania", "Sched'),
        (3, "<html>502 Bad Gateway</html>"),
        (4, "﻿" + GOOD),
        (5, "null"),
        (6, "[1, 2]"),
        (7, '{"city": "Catania", "Schedule": "2022-06-19 10:00:00"}'),
        (8, '{"City": 5, "Schedule": "2022-06-19 10:00:00"}'),
        (9, '{"City": "Catania", "Schedule": "2022-02-30 10:00:00"}'),
        (10, '{"City": "Catania", "Schedule": "2022-06-19T10:00:00"}'),
        (11, '{"City": "Catania"}'),
        (12, GOOD),
        (12, GOOD),
    ]
    got = {r["seq"]: r["reason"] for r in obs.observation_rejects(messages(spark, rows)).collect()}
    assert got == {
        1: "not_json",
        2: "not_json",
        3: "not_json",
        4: "not_json",
        5: "not_object",
        6: "not_object",
        7: "no_city",
        8: "no_city",
        9: "bad_schedule",
        10: "bad_schedule",
        11: "bad_schedule",
    }
    decoded = obs.decode_observations(messages(spark, rows)).collect()
    assert [r["seq"] for r in decoded] == [12]


def test_conform_to_schema(spark):
    rows = [
        (1, GOOD.replace('"Temperature": 20', '"Temperature": " 12 "')),
        (2, GOOD.replace('"Temperature": 20', '"Temperature": -7.9')),
        (3, GOOD.replace('"Temperature": 20', '"Temperature": "abc"').replace('"Condition": "SERENO"', '"Condition": null')),
    ]
    got = {r["seq"]: r for r in obs.conform_to_schema(messages(spark, rows)).collect()}
    assert got[1]["Temperature"] == 12
    assert got[2]["Temperature"] == -7
    assert got[3]["Temperature"] is None and got[3]["Condition"] is None
    kept = {r["seq"]: r for r in obs.conform_to_schema(messages(spark, rows), missing="keep").collect()}
    assert kept[3]["Temperature"] == -999 and kept[3]["Condition"] == "null"


# A day with an overwritten reading, day edges, negatives and sentinels.
SUMMARY_ROWS = [
    (1, "2022-06-19 00:00:00", 20, 60, 5, 10, 1012, "SERENO"),
    (2, "2022-06-19 23:59:59", 40, 99, 30, 1, 999, "NUVOLOSO"),
    (3, "2022-06-19 23:59:59", 25, 63, 10, 9, 1015, "POCO NUVOLOSO"),
    (4, "2022-06-20 00:00:00", -2, 80, 3, 4, 1000, "PIOGGIA"),
    (5, "2022-06-20 06:00:00", -3, 81, 4, 5, 1001, None),
    (6, "2022-06-21 10:00:00", -999, 50, 6, -999, 1010, "SERENO O NUBI NON SIGNIFICATIVE"),
    (7, "2022-06-21 11:00:00", 21, 52, 8, -999, 1012, "NUVOLOSO"),
]


def summary_messages(spark):
    import json

    rows = []
    for seq, when, t, h, w, v, p, c in SUMMARY_ROWS:
        body = {"City": "Catania", "Schedule": when, "Temperature": t, "Humidity": h, "Wind": w,
                "Visibility": v, "Pressure": p, "Condition": c}
        rows.append((seq, json.dumps(body)))
    return messages(spark, rows)


def test_daily_summary_golden(spark):
    stored = obs.stored_observations(obs.valid_readings(summary_messages(spark)))
    got = [tuple(r) for r in summary.daily_summary(stored).orderBy("Day").collect()]
    assert [g[2:] for g in got] == [
        (22, 20, 25, 62, 10, 8, 10, 1014),
        (-2, -3, -2, 80, 4, 4, 4, 1000),
        (21, 21, 21, 51, None, 7, 8, 1011),
    ]


def test_daily_summary_text_golden(spark):
    stored = obs.stored_observations(obs.valid_readings(summary_messages(spark)))
    got = [tuple(r)[2:] for r in summary.daily_summary_text(stored).orderBy("Day").collect()]
    assert got == [
        ("22", "20", "25", "62", "10", "8", "10", "1014"),
        ("(2)", "(3)", "(2)", "80", "4", "4", "4", "1000"),
        ("(489)", "(999)", "21", "51", "(999)", "7", "8", "1011"),
    ]


def test_conform_truncates_without_rounding(spark):
    rows = [
        (1, GOOD.replace('"Temperature": 20', '"Temperature": 12.9999999')),
        (2, GOOD.replace('"Temperature": 20', '"Temperature": "-3.99"')),
        (3, GOOD.replace('"Temperature": 20', '"Temperature": 1e400')),
        (4, GOOD.replace('"Temperature": 20', '"Temperature": 2147483648')),
    ]
    got = {r["seq"]: r["Temperature"] for r in obs.conform_to_schema(messages(spark, rows)).collect()}
    assert got == {1: 12, 2: -3, 3: None, 4: None}
