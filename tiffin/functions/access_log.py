"""Combined-format web-server access-log lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One combined-format line, matched whole: optional IPv4, client, user,
# [date time], "request", status, bytes, "referer", "agent". Lazy groups take
# the shortest text that lets the whole line match; `.` takes line separators too.
ACCESS_LOG_PATTERN = (
    r'(?s)^(\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3})? (\S+) (\S+) (\[.+?\]) "(.*?)" (\d{3}) (\S+) "(.*?)" "(.*?)"\z'
)
ACCESS_LOG_FIELDS = ("ip", "client", "user", "date_time", "request", "status", "bytes", "referer", "agent")
# Time inside the brackets, e.g. `01/Jan/2026:10:00:00 +0530` (English month names).
ACCESS_LOG_TIME_FORMAT = "dd/MMM/yyyy:HH:mm:ss Z"


# Joins the nine groups of a matched line into one text, split again in one pass.
FIELD_SEPARATOR = "\u0001"
PACKED_FIELDS = FIELD_SEPARATOR.join(f"${i}" for i in range(1, len(ACCESS_LOG_FIELDS) + 1))


def packed_access_log_fields(line: Column) -> Column:
    """All nine fields of a valid line as an array, from a single regex pass.

    NULL for invalid lines and for lines holding the separator character,
    which need ``access_log_field`` instead.
    """
    usable = is_access_log_line(line) & ~line.contains(FIELD_SEPARATOR)
    return F.when(usable, F.split(F.regexp_replace(line, ACCESS_LOG_PATTERN, PACKED_FIELDS), FIELD_SEPARATOR, -1))


def is_access_log_line(line: Column) -> Column:
    """True when the whole line is a combined-format access-log line."""
    return F.coalesce(line.rlike(ACCESS_LOG_PATTERN), F.lit(False))


def access_log_field(line: Column, name: str) -> Column:
    """One named field of a valid line (quotes removed, brackets kept); NULL otherwise."""
    group = ACCESS_LOG_FIELDS.index(name) + 1
    return F.when(is_access_log_line(line), F.regexp_extract(line, ACCESS_LOG_PATTERN, group))


def access_log_time(date_time: Column) -> Column:
    """The bracketed time as a UTC timestamp; NULL when it does not parse."""
    inner = F.regexp_replace(date_time, r"^\[|\]\z", "")
    return F.try_to_timestamp(inner, F.lit(ACCESS_LOG_TIME_FORMAT))
