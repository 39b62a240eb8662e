"""Wall-clock times of the station network.

Message times are Rome wall-clock text without an offset; they are kept as
``TIMESTAMP_NTZ`` so the session time zone never shifts them.  Broker and
fetch times are instants (``TIMESTAMP``) and are converted to Rome wall
clock where a job needs the local day or time.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

STATION_TIME_ZONE = "Europe/Rome"

# The only accepted spelling of a reading or frame time.
TIMESTAMP_TEXT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
DAY_TEXT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"


def parse_schedule_text(text: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text naming a real date and time, else null."""
    return F.when(text.rlike(TIMESTAMP_TEXT_PATTERN), text.try_cast("timestamp_ntz"))


def parse_day_text(text: Column) -> Column:
    """``yyyy-MM-dd`` text naming a real date, else null."""
    return F.when(text.rlike(DAY_TEXT_PATTERN), text.try_cast("date"))


def schedule_text(ts: Column) -> Column:
    """A wall-clock timestamp as ``yyyy-MM-dd HH:mm:ss`` text."""
    return F.date_format(ts, TIMESTAMP_FORMAT)


def wall_clock(instant: Column, zone: str = STATION_TIME_ZONE) -> Column:
    """Wall-clock time in ``zone`` of an instant, in full precision.

    The UTC wall clock is built from the instant's number; rendering it in the
    session's zone first would lose an hour where that zone's clocks change.
    """
    seconds = F.unix_micros(instant).cast("decimal(18,0)") / 1_000_000
    since = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), seconds.cast("decimal(18,6)"))
    utc = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + since
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc)


def to_rome_wall_clock(instant: Column, zone: str = STATION_TIME_ZONE) -> Column:
    """Wall-clock time in ``zone`` of an instant, truncated to whole seconds.

    The result does not depend on the session's time zone.
    """
    return F.date_trunc("second", wall_clock(instant, zone)).cast("timestamp_ntz")
