"""What counts as a message body, a reading time and a new message."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from nubila.functions.jsonfields import is_one_value
from nubila.functions.timefmt import parse_schedule_text, to_rome_wall_clock
from nubila.operators.ingest import control_requests
from nubila.operators.observations import parse_readings
from nubila.sources.pages import block_paragraphs
from nubila.sources.replays import SeenMessages

GOOD = '{"City": "Roma", "Schedule": "2025-11-02 10:00:00"}'

# Bodies made up for the test, with the first reason that applies.
BODIES = [
    (GOOD, None),
    (f" {GOOD}\n", None),
    ("{'City': 'Roma', 'Schedule': '2025-11-02 10:00:00'}", "not_json"),
    ("NaN", "not_json"),
    (GOOD + " and more", "not_json"),
    (GOOD + GOOD, "not_json"),
    (GOOD + "," + GOOD, "not_json"),
    (GOOD + "}", "not_json"),
    ("", "not_json"),
    ("[1]", "not_object"),
    ('{"City": "Roma", "Schedule": "2025-11-02 10:00:00\\n"}', "bad_schedule"),
]


def test_only_whole_json_objects_are_readings(spark):
    rows = spark.createDataFrame([(i, body) for i, (body, _) in enumerate(BODIES)], "seq long, value string")
    got = {r["seq"]: r["reason"] for r in parse_readings(rows).collect()}
    assert [got[i] for i in range(len(BODIES))] == [reason for _, reason in BODIES]


@pytest.mark.parametrize(
    "body, request_text",
    [
        ('{"restart_request": "True"}', "True"),
        ('{"restart_request": "True"} x', None),
        ('{"restart_request": "False", "restart_request": "True"}', "True"),
        ("[]", None),
    ],
)
def test_control_messages(spark, body, request_text):
    row = (1, 0, dt.datetime(2025, 11, 2), "cam", body)
    rows = spark.createDataFrame([row], "seq long, kafka_partition int, kafka_ts timestamp, key string, value string")
    assert control_requests(rows).first()["restart_request"] == request_text


def test_rome_time_does_not_depend_on_the_session(spark):
    instant = spark.range(1).select(F.timestamp_micros(F.lit(1_762_065_000_000_000)).alias("t"))  # 06:30 UTC
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/New_York", "Europe/Rome"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            assert instant.select(to_rome_wall_clock(F.col("t"))).first()[0] == dt.datetime(2025, 11, 2, 7, 30)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_times_end_with_the_seconds(spark):
    rows = spark.createDataFrame([("2025-11-02 10:00:00",), ("2025-11-02 10:00:00\n",)], "t string")
    assert [r[0] is None for r in rows.select(parse_schedule_text(F.col("t"))).collect()] == [False, True]


def test_late_messages_and_equal_offsets_are_kept(spark, tmp_path):
    new, old = dt.datetime(2025, 11, 20), dt.datetime(2025, 11, 1)
    batches = [[(0, 5, new, "a"), (1, 5, new, "b")], [(0, 4, old, "late"), (0, 5, new, "a")]]
    schema = "kafka_partition int, seq long, kafka_ts timestamp, value string"
    seen, got = SeenMessages(spark, str(tmp_path / "seen")), []
    for batch_id, rows in enumerate(batches):
        for _ in range(2):  # a batch repeated after a failure gives the same messages
            fresh = sorted(r["value"] for r in seen.fresh(spark.createDataFrame(rows, schema), batch_id).collect())
        got += fresh
    assert got == ["a", "b", "late"]


def test_record_of_a_million_messages_stays_small(spark, tmp_path):
    seen = SeenMessages(spark, str(tmp_path / "seen"))
    million = spark.range(1_000_000).select(F.lit(0).alias("kafka_partition"), F.col("id").alias("seq"))
    parts = [million.where("seq >= 600000"), million.where("seq < 300000"), million.where("seq between 299990 and 700000 and seq != 400000")]
    assert [seen.fresh(part, i).count() for i, part in enumerate(parts)] == [400_000, 300_000, 299_999]
    assert [r["seq"] for r in seen.fresh(million, 3).collect()] == [400_000]
    record = seen.read(3).collect()
    assert len(record) == 2 and sum(len(r["bitmap"] or b"") for r in record) <= 4096


def test_paragraphs_stop_with_their_block():
    block = '<div id="tempoinatto-dati">'
    assert block_paragraphs(block + "<p>1<p>2<li>x</span></div><p>after") == (True, ["1", "2x"])
    assert block_paragraphs(block + "<p>1</span></p><p>2</p></div><p>after") == (True, ["1", "2"])


def test_text_after_a_value_is_noticed(spark):
    """Made-up bodies, some of which close an array that surrounds them."""
    good = ['{"a": 1}', ' {"a": [1, 2]} ', '{"a": "],0]"}', "[1]", "3"]
    bad = ['{"a": 1},0]', '{"a": 1},0],[1', '{"a": 1},0],[{}', '{"a": 1} {}', '{"a": 1}, 2', '{"a": 1', ""]
    rows = spark.createDataFrame([(t,) for t in good + bad], "t string")
    assert [r[0] for r in rows.select(is_one_value(F.col("t"))).collect()] == [True] * len(good) + [False] * len(bad)
