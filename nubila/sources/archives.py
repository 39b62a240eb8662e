"""Bulk NDJSON archives: one action line, then one document line, per record.

An archive is a set of files; within a file, line order matters because a
key written again later replaces the earlier document.  Archive lines are
handled as rows ``(file, line_no, line)``; :func:`read_archive_files` turns
raw files into that shape and :func:`write_archive` writes records back as
size-bounded text files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nubila.functions.jsonfields import field, is_object, parse_json

HISTORICAL = "historical"
DAILY_ROWS = "daily_rows"

# Lines per output file when writing an archive (two lines per record).
DEFAULT_RECORDS_PER_FILE = 50_000


def read_archive_files(spark: SparkSession, path: str, archive: str) -> DataFrame:
    """Raw NDJSON files as ``archive, file, line_no, line`` rows (1-based lines).

    Each file is read whole and split into numbered lines, so the work is
    parallel across files; writers keep files bounded in size.
    """
    files = spark.read.text(path, wholetext=True).select(
        F.input_file_name().alias("file"), F.col("value")
    )
    lines = files.select(
        "file", F.posexplode(F.split(F.col("value"), "\r?\n")).alias("pos", "line")
    )
    return lines.select(
        F.lit(archive).alias("archive"),
        "file",
        (F.col("pos") + 1).cast("bigint").alias("line_no"),
        "line",
    )


def _with_body(lines: DataFrame) -> DataFrame:
    """Adds each line's parsed body ``doc``; the generator keeps it from being parsed again for filters."""
    return lines.select("*", F.inline(F.array(F.struct(parse_json(F.col("line")).alias("doc")))))


def archive_documents(lines: DataFrame, archive: str) -> DataFrame:
    """Document lines of one archive with their parsed body ``doc`` (variant).

    Blank lines, lines that are not JSON objects and action lines (objects
    with a top-level ``index`` field) carry no record and are left out.
    """
    parsed = _with_body(lines.where(F.col("archive") == archive))
    return parsed.where(is_object(F.col("doc")) & field(F.col("doc"), "index").isNull())


def unreadable_lines(lines: DataFrame) -> DataFrame:
    """Lines that are neither blank, nor an action, nor a JSON object."""
    filled = _with_body(lines.where(F.trim(F.col("line")) != ""))
    return filled.where(~is_object(F.col("doc"))).select("archive", "file", "line_no", "line")


def line_order() -> Column:
    """Position of a line within its archive: file name (bytes), then line number."""
    return F.struct(F.col("file"), F.col("line_no"))


def record_lines(records: DataFrame) -> DataFrame:
    """One text row per record holding its action line and document line."""
    return records.select(F.concat_ws("\n", F.col("action"), F.col("document")).alias("value"))


def write_archive(
    records: DataFrame, path: str, records_per_file: int = DEFAULT_RECORDS_PER_FILE, mode: str = "append"
) -> None:
    """Write ``action, document`` records as NDJSON text files of bounded size."""
    (
        record_lines(records)
        .write.mode(mode)
        .option("maxRecordsPerFile", records_per_file)
        .text(path)
    )
