"""Bulk archives: typed loads, merges with live data, exports and rewrites.

Two archives exist.  ``daily_rows`` holds readings keyed by station and
time, with the reading message's body as document.  ``historical`` holds
daily summaries keyed by station and day, whose eight measures are written
as text with negatives in parentheses (``"(3)"`` is -3).  Within an archive
the later line (by file name, then line number) wins for a repeated key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nubila.functions.jsonfields import field, json_int, json_string
from nubila.functions.numbers import parse_paren_int
from nubila.functions.timefmt import parse_day_text, parse_schedule_text, schedule_text
from nubila.operators.observations import MEASURES, OBSERVATION_COLUMNS, latest_per_key
from nubila.operators.summary import SUMMARY_COLUMNS, SUMMARY_MEASURES, daily_summary
from nubila.sources.archives import DAILY_ROWS, HISTORICAL, archive_documents, line_order

LIVE = "live"
ARCHIVE = "archive"


def _summary_measure(value: Column) -> Column:
    """Archived measure: digit text, ``(n)`` text for -n, or a JSON integer."""
    return F.coalesce(parse_paren_int(json_string(value)), json_int(value))


def summary_documents(lines: DataFrame) -> DataFrame:
    """Valid ``historical`` documents with their line position.

    Output: ``City, Day, line_id, file, line_no`` and the eight measures.
    """
    docs = archive_documents(lines, HISTORICAL)
    doc = F.col("doc")
    typed = docs.select(
        json_string(field(doc, "City")).alias("City"),
        parse_day_text(json_string(field(doc, "Day"))).alias("Day"),
        "line_id",
        "file",
        "line_no",
        *[_summary_measure(field(doc, m)).alias(m) for m in SUMMARY_MEASURES],
    )
    return typed.where(F.col("City").isNotNull() & F.col("Day").isNotNull())


def reading_documents(lines: DataFrame) -> DataFrame:
    """Valid ``daily_rows`` documents with their line position.

    Output: ``City, Schedule, line_id, file, line_no``, the five measures
    (JSON integers, else null) and ``Condition``.
    """
    docs = archive_documents(lines, DAILY_ROWS)
    doc = F.col("doc")
    typed = docs.select(
        json_string(field(doc, "City")).alias("City"),
        parse_schedule_text(json_string(field(doc, "Schedule"))).alias("Schedule"),
        "line_id",
        "file",
        "line_no",
        *[json_int(field(doc, m)).alias(m) for m in MEASURES],
        json_string(field(doc, "Condition")).alias("Condition"),
    )
    return typed.where(F.col("City").isNotNull() & F.col("Schedule").isNotNull())


def bulk_archive_load(lines: DataFrame) -> DataFrame:
    """The daily-summary archive as a typed table, the last line winning per key."""
    docs = summary_documents(lines)
    latest = latest_per_key(docs, ["City", "Day"], line_order())
    return latest.select(*SUMMARY_COLUMNS)


def reading_archive_load(lines: DataFrame) -> DataFrame:
    """The readings archive as a typed table, the last line winning per key."""
    docs = reading_documents(lines)
    latest = latest_per_key(docs, ["City", "Schedule"], line_order())
    return latest.select("City", "Schedule", "line_id", *MEASURES, "Condition")


def merge_history_and_live(archived: DataFrame, live_valid: DataFrame) -> DataFrame:
    """One reading per ``(City, Schedule)``: any live message beats the archive.

    Among live messages the highest ``seq`` wins; among archive lines the
    last in archive order.  ``source`` tells which side won.
    """
    order_cols = ["_rank", "_seq", "_file", "_line"]
    live = live_valid.select(
        *OBSERVATION_COLUMNS,
        F.lit(1).alias("_rank"),
        F.col("seq").alias("_seq"),
        F.lit("").alias("_file"),
        F.lit(0).cast("bigint").alias("_line"),
    ).drop("seq")
    old = archived.select(
        "City",
        "Schedule",
        *MEASURES,
        "Condition",
        F.lit(0).alias("_rank"),
        F.lit(0).cast("bigint").alias("_seq"),
        F.col("file").alias("_file"),
        F.col("line_no").alias("_line"),
    )
    both = live.unionByName(old)
    latest = latest_per_key(both, ["City", "Schedule"], F.struct(*order_cols))
    source = F.when(F.col("_rank") == 1, F.lit(LIVE)).otherwise(F.lit(ARCHIVE))
    return latest.select("City", "Schedule", source.alias("source"), *MEASURES, "Condition")


def live_days(live_valid: DataFrame) -> DataFrame:
    """Distinct ``(City, Day)`` touched by valid live messages."""
    return live_valid.select("City", F.to_date("Schedule").alias("Day")).distinct()


def split_new_and_existing_days(live_valid: DataFrame, summaries: DataFrame) -> DataFrame:
    """``update`` for touched station-days already summarised, else ``insert``."""
    existing = summaries.select("City", "Day").distinct().withColumn("_exists", F.lit(True))
    joined = live_days(live_valid).join(existing, ["City", "Day"], "left")
    status = F.when(F.col("_exists"), F.lit("update")).otherwise(F.lit("insert"))
    return joined.select("City", "Day", status.alias("status"))


def archive_summary_drift(archived: DataFrame, recomputed: DataFrame) -> DataFrame:
    """One row per station-day and measure where archive and recomputation differ.

    A null differs from any number; two nulls agree.
    """
    a = archived.select("City", "Day", *[F.col(m).alias(f"a_{m}") for m in SUMMARY_MEASURES])
    r = recomputed.select("City", "Day", *[F.col(m).alias(f"r_{m}") for m in SUMMARY_MEASURES])
    pairs = a.join(r, ["City", "Day"], "inner")
    cells = F.array(
        *[
            F.struct(
                F.lit(m).alias("measure"),
                F.col(f"a_{m}").alias("archived"),
                F.col(f"r_{m}").alias("recomputed"),
            )
            for m in SUMMARY_MEASURES
        ]
    )
    long = pairs.select("City", "Day", F.inline(cells))
    return long.where(~F.col("archived").eqNullSafe(F.col("recomputed")))


def _paren_text(value: Column) -> Column:
    """An integer as archive text: ``12``, ``(3)`` for -3, JSON null when null."""
    text = F.when(value < 0, F.concat(F.lit("("), (-value).cast("string"), F.lit(")"))).otherwise(
        value.cast("string")
    )
    return F.when(value.isNull(), F.parse_json(F.lit("null"))).otherwise(
        F.parse_json(F.concat(F.lit('"'), text, F.lit('"')))
    )


def bulk_archive_update(lines: DataFrame, recomputed: DataFrame) -> DataFrame:
    """Every ``historical`` line, with the measures of recomputed days replaced.

    A document line whose station-day was recomputed gets its eight
    measures rewritten as text; its other fields stay.  Every other line,
    blank and broken ones included, is returned unchanged.
    """
    hist = lines.where(F.col("archive") == HISTORICAL)
    docs = summary_documents(hist).select("line_id", "City", "Day")
    updates = docs.join(recomputed, ["City", "Day"], "inner").select(
        "line_id", F.lit(True).alias("_update"), *[F.col(m).alias(f"_new_{m}") for m in SUMMARY_MEASURES]
    )
    joined = hist.join(updates, "line_id", "left")
    as_map = F.try_variant_get(F.try_parse_json(F.col("line")), "$", "map<string,variant>")
    others = F.map_filter(as_map, lambda name, _: ~name.isin(*SUMMARY_MEASURES))
    measures = F.create_map(*[c for m in SUMMARY_MEASURES for c in (F.lit(m), _paren_text(F.col(f"_new_{m}")))])
    rewritten = F.to_json(F.map_concat(others, measures))
    is_update = F.coalesce(F.col("_update"), F.lit(False))
    return joined.select(
        "line_id",
        "file",
        "line_no",
        F.when(is_update, rewritten).otherwise(F.col("line")).alias("line"),
    )


def export_records(stored: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Stored readings as archive records: ``*keep, City, id, action, document``.

    ``id`` is the reading time as text; the document holds exactly the
    reading fields, nulls written as null and -999 as sent.
    """
    sid = schedule_text(F.col("Schedule"))
    action = F.to_json(F.struct(F.struct(sid.alias("_id")).alias("index")))
    document = F.to_json(
        F.struct(
            F.col("City"),
            sid.alias("Schedule"),
            *[F.col(m) for m in ("Temperature", "Humidity", "Visibility", "Wind", "Pressure")],
            F.col("Condition"),
        ),
        {"ignoreNullFields": "false"},
    )
    return stored.select(*keep, "City", sid.alias("id"), action.alias("action"), document.alias("document"))
