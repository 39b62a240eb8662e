"""Reading messages: strict decoding, quarantine and the keyed observation set.

A reading message is valid when its body is a JSON object whose ``City`` is
a JSON string and whose ``Schedule`` is a JSON string of the exact form
``yyyy-MM-dd HH:mm:ss`` naming a real date and time.  Field names match
exactly.  Measures are JSON integers, anything else becomes null; the
condition is its JSON string or null.  A message replayed under the same
``seq`` is an exact copy and counts once.

The stored observation of a ``(City, Schedule)`` key is the valid message
with the highest ``seq``: a later correction replaces the whole row,
nulls included.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nubila.functions.jsonfields import STRICT_JSON, is_one_value, json_int, json_string, parse_json
from nubila.functions.timefmt import parse_schedule_text

MEASURES = ("Temperature", "Humidity", "Wind", "Visibility", "Pressure")
OBSERVATION_COLUMNS = ("City", "Schedule", "seq", *MEASURES, "Condition")

NOT_JSON = "not_json"
NOT_OBJECT = "not_object"
NO_CITY = "no_city"
BAD_SCHEDULE = "bad_schedule"


# The fixed reading schema for ``from_json``.  Every field is a variant so
# that its JSON type can be checked (a measure must be a JSON integer, a
# name or condition a JSON string); text that is not a JSON object lands in
# the corrupt-record column instead.
READING_SCHEMA = (
    "City variant, Schedule variant, Temperature variant, Humidity variant, Wind variant, "
    "Visibility variant, Pressure variant, Condition variant, _corrupt string"
)
_PARSE_OPTIONS = {"columnNameOfCorruptRecord": "_corrupt", "mode": "PERMISSIVE", **STRICT_JSON}

# JSON white space, then the opening brace of an object.
_OBJECT_START = r"^[ \t\r\n]*\{"


def reject_reason(parsed: Column, value: Column, city: Column, schedule: Column) -> Column:
    """First failing check of a reading message, null when it is valid.

    ``parsed`` is the ``from_json`` struct.  Text that is not a JSON object
    is told apart from JSON that is not an object by a strict parse, which
    only those rare rows pay for.
    """
    not_object = parsed.isNull() | parsed["_corrupt"].isNotNull() | ~is_one_value(value)
    starts_as_object = F.coalesce(value.rlike(_OBJECT_START), F.lit(False))
    is_json = F.coalesce(parse_json(value).isNotNull(), F.lit(False))
    return (
        F.when(not_object & (starts_as_object | ~is_json), F.lit(NOT_JSON))
        .when(not_object, F.lit(NOT_OBJECT))
        .when(city.isNull(), F.lit(NO_CITY))
        .when(schedule.isNull(), F.lit(BAD_SCHEDULE))
    )


def parse_once(messages: DataFrame, parsed: dict[str, Column], keep: Sequence[str] = ()) -> DataFrame:
    """Evaluate expensive parse expressions exactly once per row.

    The expressions are produced by a one-element generator, so the
    optimizer cannot copy them into filters pushed below the projection
    (which would parse every message several times).
    """
    envelope = F.struct(*[expr.alias(name) for name, expr in parsed.items()])
    return messages.select("seq", "value", *keep, F.inline(F.array(envelope)))


def parse_readings(messages: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Parse every message once; adds typed fields and ``reason`` (null if valid).

    Output: ``seq, value, *keep, City, Schedule, measures..., Condition, reason``.
    One streaming ``from_json`` pass reads every field as a variant and flags
    text that is not a JSON object (empty, truncated, markup, a byte-order
    mark, arrays) in its corrupt-record column.
    """
    value = F.col("value")
    once = parse_once(messages, {"_r": F.from_json(value, READING_SCHEMA, _PARSE_OPTIONS)}, keep)
    r = F.col("_r")
    city = json_string(r["City"])
    schedule = parse_schedule_text(json_string(r["Schedule"]))
    return once.select(
        "seq",
        "value",
        *keep,
        city.alias("City"),
        schedule.alias("Schedule"),
        *[json_int(r[m]).alias(m) for m in MEASURES],
        json_string(r["Condition"]).alias("Condition"),
        reject_reason(r, value, city, schedule).alias("reason"),
    )


def valid_readings(messages: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Valid messages as typed rows, copies under one ``seq`` still present.

    Output: ``City, Schedule, seq, measures..., Condition, *keep``.
    """
    return (
        parse_readings(messages, keep)
        .where(F.col("reason").isNull())
        .select(*OBSERVATION_COLUMNS, *keep)
    )


def decode_observations(messages: DataFrame) -> DataFrame:
    """One typed observation per valid distinct ``seq``."""
    return valid_readings(messages).dropDuplicates(["seq"])


def observation_rejects(messages: DataFrame) -> DataFrame:
    """One row per invalid distinct ``seq``: ``seq, reason, value`` as stored."""
    return (
        parse_readings(messages)
        .where(F.col("reason").isNotNull())
        .select("seq", "reason", "value")
        .dropDuplicates(["seq"])
    )


def latest_per_key(rows: DataFrame, keys: Sequence[str], order: Column | str = "seq") -> DataFrame:
    """Keep, per key, the whole row with the highest ``order``.

    A ``max_by`` aggregate: each map task pre-aggregates its rows, so a hot
    key costs one partial row per task in the shuffle, not all its rows.
    """
    order_col = F.col(order) if isinstance(order, str) else order
    others = [c for c in rows.columns if c not in keys]
    winner = F.max_by(F.struct(*others), order_col).alias("_w")
    return rows.groupBy(*keys).agg(winner).select(*keys, *[F.col("_w")[c].alias(c) for c in others])


def stored_observations(valid: DataFrame) -> DataFrame:
    """The keyed observation set: one row per ``(City, Schedule)``, latest ``seq``.

    Adds ``Day``, the calendar date of ``Schedule``.
    """
    latest = latest_per_key(valid.select(*OBSERVATION_COLUMNS), ["City", "Schedule"])
    return latest.select(*OBSERVATION_COLUMNS, F.to_date("Schedule").alias("Day"))


# Parameter values of the lenient store typing.
MISSING_EXCLUDE = "exclude"
MISSING_KEEP = "keep"
SENTINEL = -999

_NUMERIC_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
_NUMBER_TYPES = r"^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL.*)$"


def _lenient_measure(field: Column) -> Column:
    """A JSON number, or a string holding one, truncated toward zero to an int.

    Values are read as doubles (exact for every 32-bit integer) and then
    truncated; infinities and values outside the 32-bit range become null.
    """
    kind = F.schema_of_variant(field)
    as_number = F.when(kind.rlike(_NUMBER_TYPES), F.try_variant_get(field, "$", "double"))
    text = F.trim(F.when(kind == "STRING", F.variant_get(field, "$", "string")))
    as_text = F.when(text.rlike(_NUMERIC_TEXT), text.try_cast("double"))
    return F.coalesce(as_number, as_text).try_cast("bigint").try_cast("int")


def conform_readings(messages: DataFrame, missing: str = MISSING_EXCLUDE) -> DataFrame:
    """Every message under the store's lenient typing, with ``reason`` (null if valid).

    Validity is the same as for :func:`parse_readings`; numeric text is
    coerced, fractions truncate toward zero, anything else becomes null and
    the row is kept.  With ``missing="keep"`` null measures are written as
    -999 and a null condition as the text ``null``.
    """
    if missing not in (MISSING_EXCLUDE, MISSING_KEEP):
        raise ValueError(f"missing must be {MISSING_EXCLUDE!r} or {MISSING_KEEP!r}")
    value = F.col("value")
    once = parse_once(messages, {"_r": F.from_json(value, READING_SCHEMA, _PARSE_OPTIONS)})
    r = F.col("_r")
    city = json_string(r["City"])
    schedule = parse_schedule_text(json_string(r["Schedule"]))
    measures = [_lenient_measure(r[m]) for m in MEASURES]
    condition = json_string(r["Condition"])
    if missing == MISSING_KEEP:
        measures = [F.coalesce(m, F.lit(SENTINEL)) for m in measures]
        condition = F.coalesce(condition, F.lit("null"))
    return once.select(
        city.alias("City"),
        schedule.alias("Schedule"),
        "seq",
        *[m.alias(name) for m, name in zip(measures, MEASURES)],
        condition.alias("Condition"),
        "value",
        reject_reason(r, value, city, schedule).alias("reason"),
    )


def conform_to_schema(messages: DataFrame, missing: str = MISSING_EXCLUDE) -> DataFrame:
    """The store's lenient typing of valid reading messages, one row per ``seq``."""
    return (
        conform_readings(messages, missing)
        .where(F.col("reason").isNull())
        .select(*OBSERVATION_COLUMNS)
        .dropDuplicates(["seq"])
    )
