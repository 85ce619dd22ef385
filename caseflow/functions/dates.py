"""Date arithmetic that does not depend on the session time zone.

Feed timestamps are UTC wall-clock values. The helpers below work on whole
days since the epoch so that a session set to another zone gives the same
answer.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The value of an HTTP date after the optional weekday, e.g. "03 Mar 2020 07:12:00".
_HTTP_DATE_VALUE = r"^\s*(?:[A-Za-z]+,\s*)?(\d{1,2} [A-Za-z]{3} \d{4} \d{2}:\d{2}:\d{2})\s*(?:GMT|UTC)?\s*$"
# A header line "Last-Modified: <date>", the name in any case.
_LAST_MODIFIED_LINE = r"(?i)^\s*last-modified\s*:\s*(.*?)\s*$"


def utc_day(ts: Column | str) -> Column:
    """The calendar date of a UTC timestamp (plain or without time zone)."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.to_date(c.cast("timestamp_ntz"))


def day_start(day: Column | str) -> Column:
    """00:00 UTC of a date, as a timestamp without time zone."""
    c = F.col(day) if isinstance(day, str) else day
    return c.cast("timestamp_ntz")


def http_date_epoch(header_line: Column | str) -> Column:
    """Whole seconds since the epoch of a 'Last-Modified:' header line.

    The header name is matched in any case and the spaces around the value
    are ignored. Returns NULL when the line is NULL, is another header or
    does not hold a valid date.
    """
    line = F.col(header_line) if isinstance(header_line, str) else header_line
    value = F.regexp_extract(line, _LAST_MODIFIED_LINE, 1)
    stamp = F.regexp_extract(value, _HTTP_DATE_VALUE, 1)
    parsed = F.try_to_timestamp(F.concat(stamp, F.lit(" +0000")), F.lit("dd MMM yyyy HH:mm:ss Z"))
    return F.when(line.rlike(_LAST_MODIFIED_LINE) & (stamp != ""), F.unix_seconds(parsed))
