"""Station pages, tag routing and camera control messages."""

from __future__ import annotations

import datetime as dt
import json

from nubila.operators import ingest
from nubila.sources.pages import block_paragraphs

# An invented station page: readings sit in the block's paragraphs by position.
PAGE = """<p>outside</p>
<div id="tempoinatto-dati">
  <div><p>21</p><p>unused</p></div>
  <p><b>60</b></p><p>unused</p><p>5</p><p>1012</p><p>&gt;10 km</p><p>Poco nuvoloso</p>
</div><p>after</p>"""


def test_block_paragraphs():
    found, texts = block_paragraphs(PAGE)
    assert found
    assert texts == ["21", "unused", "60", "unused", "5", "1012", ">10 km", "Poco nuvoloso"]
    assert block_paragraphs("<html><p>1</p></html>") == (False, [])


def pages(spark, variants):
    t = dt.datetime(2025, 10, 26, 1, 30, 0, 500000, tzinfo=dt.timezone.utc)
    rows = [(i, "Catania", t, 200, html) for i, html in enumerate(variants)]
    rows.append((99, "Catania", t, 503, PAGE))
    return spark.createDataFrame(rows, "page_id bigint, City string, fetched_at timestamp, http_status int, html string")


def test_clean_readings(spark):
    variants = [
        PAGE,
        PAGE.replace("<p>21</p>", "<p>21.5</p>"),
        PAGE.replace("&gt;10 km", "10 km"),
        "<html>error</html>",
        PAGE.replace("<p>21</p>", "<p> −3 </p>"),
        PAGE.replace("<p>21</p>", "<p> -3 </p>"),
    ]
    got = {r["page_id"]: tuple(r)[3:] for r in ingest.clean_readings(pages(spark, variants)).collect()}
    assert got[0] == (21, 60, 5, 10, 1012, "POCO NUVOLOSO")
    assert got[1] == (-999, 60, 5, 10, 1012, "POCO NUVOLOSO")
    assert got[2] == (21, 60, 5, 0, 1012, "POCO NUVOLOSO")
    assert got[3] == (-999, -999, -999, -999, -999, None)
    assert got[4][0] == -999
    assert got[5][0] == -3
    assert 99 not in got
    schedule = ingest.clean_readings(pages(spark, [PAGE])).first()["Schedule"]
    # 01:30:00.5 UTC on the day clocks go back is 02:30:00 in Rome (winter time).
    assert schedule == dt.datetime(2025, 10, 26, 2, 30, 0)


def test_build_events(spark):
    row = ingest.build_events(pages(spark, [PAGE])).first()
    assert row["tag"] == "feed.data"
    assert json.loads(row["record"]) == {
        "City": "Catania", "Schedule": "2025-10-26 02:30:00", "Temperature": 21, "Humidity": 60,
        "Visibility": 10, "Wind": 5, "Pressure": 1012, "Condition": "POCO NUVOLOSO",
    }


def test_route_and_control(spark):
    # Events and control messages made up for the test, odd spellings included.
    events = spark.createDataFrame(
        [(1, "feed.data", '{"a": 1}'), (2, "feed.image", '{"b": 2}'), (3, "Feed.data", "{}"), (4, "feed.data.x", "{}")],
        "event_id bigint, tag string, record string",
    )
    routed = {r["event_id"]: r["topic"] for r in ingest.route_by_tag(events).collect()}
    assert routed == {1: "web_data", 2: "web_image"}
    t = dt.datetime(2025, 10, 1, tzinfo=dt.timezone.utc)
    control = spark.createDataFrame(
        [
            (1, 0, t, "C1", '{"restart_request": "True"}'),
            (2, 1, t, "C1", '{"restart_request": "true"}'),
            (3, 0, t, None, '{"restart_request": true}'),
            (4, 1, t, "C2", '{"restart_request": "True", "x": 1}'),
            (5, 0, t, "C2", "True"),
        ],
        "seq bigint, kafka_partition int, kafka_ts timestamp, key string, value string",
    )
    requests = {r["seq"]: r["restart_request"] for r in ingest.control_requests(control).collect()}
    assert requests == {1: "True", 2: "true", 3: None, 4: "True", 5: None}
    assert sorted(r["seq"] for r in ingest.filter_restarts(control).collect()) == [1, 4]


def test_visibility_pattern(spark):
    variants = [PAGE, PAGE.replace("&gt;10 km", "10 km")]
    got = {
        r["page_id"]: r["Visibility"]
        for r in ingest.clean_readings(pages(spark, variants), visibility_pattern=r"([0-9]+)\s*km").collect()
    }
    assert got[0] == 10 and got[1] == 10
