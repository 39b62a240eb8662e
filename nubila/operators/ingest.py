"""Ingest: station pages to readings, tag routing and camera control messages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nubila.functions.jsonfields import STRICT_JSON, is_one_value, json_string
from nubila.functions.numbers import parse_int_text
from nubila.functions.timefmt import schedule_text, to_rome_wall_clock
from nubila.sources.pages import extract_station_pages

# Tags that reach a topic, and the topic each one goes to.  Matching is exact.
READINGS_TAG = "feed.data"
FRAMES_TAG = "feed.image"
READINGS_TOPIC = "web_data"
FRAMES_TOPIC = "web_image"
RESTART_TOPIC = "restart_request"

RESTART = "True"

# Positions of the readings among the block's paragraph texts.
TEMPERATURE_AT, HUMIDITY_AT, WIND_AT, PRESSURE_AT, VISIBILITY_AT, CONDITION_AT = 0, 2, 4, 5, 6, 7


def _text(at: int) -> Column:
    return F.get(F.col("texts"), at)


def visibility_core(text: Column) -> Column:
    """Visibility text such as ``>10 km`` without its first and last three characters."""
    return F.when(F.length(text) > 4, F.substr(text, F.lit(2), F.length(text) - 4)).otherwise(F.lit(""))


def clean_readings(pages: DataFrame, visibility_pattern: str | None = None) -> DataFrame:
    """Six readings per page from its positional texts, -999 when a value fails.

    Visibility drops the text's first character and last three (``>10 km``
    gives 10, ``10 km`` gives 0); with ``visibility_pattern`` the first
    capture group of that regular expression is used instead, e.g.
    ``r"([0-9]+)\\s*km"``.
    """
    extracted = extract_station_pages(pages)
    vis = _text(VISIBILITY_AT)
    vis_text = (
        visibility_core(vis)
        if visibility_pattern is None
        else F.regexp_extract(vis, visibility_pattern, 1)
    )
    return extracted.select(
        "page_id",
        "City",
        to_rome_wall_clock(F.col("fetched_at")).alias("Schedule"),
        parse_int_text(_text(TEMPERATURE_AT)).alias("Temperature"),
        parse_int_text(_text(HUMIDITY_AT)).alias("Humidity"),
        parse_int_text(_text(WIND_AT)).alias("Wind"),
        parse_int_text(F.when(vis.isNotNull(), vis_text)).alias("Visibility"),
        parse_int_text(_text(PRESSURE_AT)).alias("Pressure"),
        F.upper(_text(CONDITION_AT)).alias("Condition"),
    )


def reading_body(readings: DataFrame) -> Column:
    """The reading message body as JSON text, nulls written as null."""
    return F.to_json(
        F.struct(
            "City",
            schedule_text(F.col("Schedule")).alias("Schedule"),
            "Temperature",
            "Humidity",
            "Visibility",
            "Wind",
            "Pressure",
            "Condition",
        ),
        {"ignoreNullFields": "false"},
    )


def build_events(pages: DataFrame) -> DataFrame:
    """``page_id, tag, record``: each page's cleaned reading as an ingest event."""
    readings = clean_readings(pages)
    return readings.select("page_id", F.lit(READINGS_TAG).alias("tag"), reading_body(readings).alias("record"))


def station_page_ingest(pages: DataFrame) -> DataFrame:
    """``page_id, key, value``: reading messages keyed by station."""
    readings = clean_readings(pages)
    return readings.select("page_id", F.col("City").alias("key"), reading_body(readings).alias("value"))


def topic_of(tag: Column) -> Column:
    """The topic that a tag names exactly, else null."""
    return F.when(tag == READINGS_TAG, F.lit(READINGS_TOPIC)).when(tag == FRAMES_TAG, F.lit(FRAMES_TOPIC))


def route_by_tag(events: DataFrame) -> DataFrame:
    """``event_id, topic, value`` of events whose tag names a topic exactly."""
    return (
        events.select("event_id", topic_of(F.col("tag")).alias("topic"), F.col("record").alias("value"))
        .where(F.col("topic").isNotNull())
    )


def control_requests(messages: DataFrame) -> DataFrame:
    """``seq, kafka_partition, kafka_ts, Camera, restart_request`` of control messages.

    ``restart_request`` is the field's JSON string exactly as sent, or null.
    """
    value = F.col("value")
    # Fields are read by name, so that a repeated name does not spoil the message.
    doc = F.from_json(value, "restart_request variant", STRICT_JSON)
    request = F.when(is_one_value(value), json_string(doc["restart_request"]))
    return messages.select(
        "seq", "kafka_partition", "kafka_ts", F.col("key").alias("Camera"), request.alias("restart_request")
    )


def filter_restarts(messages: DataFrame) -> DataFrame:
    """``seq, Camera, kafka_ts`` of messages that ask for a restart (``"True"`` exactly)."""
    requests = control_requests(messages)
    return requests.where(F.col("restart_request") == F.lit(RESTART)).select("seq", "Camera", "kafka_ts")


def camera_restarts(restarts: DataFrame) -> DataFrame:
    """Per camera (null its own group): restarts requested and the latest request time."""
    return restarts.groupBy("Camera").agg(
        F.count(F.lit(1)).alias("restarts"), F.max("kafka_ts").alias("last_request")
    )
