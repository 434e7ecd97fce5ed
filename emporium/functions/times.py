"""Time parsing and calendar expressions.

Storefront APIs send times as free text: ``2025-01-21T01:45:20``,
``2025-01-21 01:45:20``, ``2025-11-04T20:36:31.000Z`` and plenty of junk.
These helpers turn such text into ``timestamp_ntz`` / ``date`` values with
pure column expressions (no Python UDF), giving NULL for anything that is not
a real calendar time instead of raising under ANSI mode.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# 'YYYY-MM-DD HH:MM:SS' with a space or 'T', optional fraction, optional 'Z'.
API_TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z?\z"
# 'YYYY-MM-DD HH:MM:SS' with a space or 'T', no fraction or zone.
PLAIN_TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}\z"
# Exact 'YYYY-MM-DD'.
ISO_DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}\z"
# 'YYYY-MM-DD' optionally followed by 'T' or a space and a time of day.
DATE_PREFIX_PATTERN = r"^(\d{4}-\d{2}-\d{2})([T ]\d{1,2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:?\d{2})?)?\z"

# Expiration sentinel of open dimension versions.
END_OF_TIME = _dt.datetime(9999, 12, 31, 0, 0, 0)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_api_timestamp(c) -> Column:
    """API time text -> timestamp_ntz; anything else (junk, impossible dates) -> NULL."""
    c = _col(c)
    return F.when(
        c.rlike(API_TIMESTAMP_PATTERN),
        F.regexp_replace(c, "Z$", "").try_cast("timestamp_ntz"),
    )


def parse_plain_timestamp(c) -> Column:
    """'YYYY-MM-DD HH:MM:SS' (or with 'T') -> timestamp_ntz, else NULL."""
    c = _col(c)
    return F.when(c.rlike(PLAIN_TIMESTAMP_PATTERN), c.try_cast("timestamp_ntz"))


def parse_iso_date(c) -> Column:
    """Exact 'YYYY-MM-DD' text of a real date -> date, else NULL."""
    c = _col(c)
    return F.when(c.rlike(ISO_DATE_PATTERN), c.try_cast("date"))


def parse_date_prefix(c) -> Column:
    """Date of text 'YYYY-MM-DD', optionally followed by 'T' or a space and a time."""
    c = _col(c)
    return F.when(
        c.rlike(DATE_PREFIX_PATTERN),
        F.regexp_extract(c, DATE_PREFIX_PATTERN, 1).try_cast("date"),
    )


def date_key(c) -> Column:
    """Integer yyyymmdd key of a date or timestamp; NULL stays NULL."""
    d = F.to_date(_col(c))
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def ts_literal(value: _dt.datetime) -> Column:
    """A timestamp_ntz literal (independent of the session time zone)."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def date_literal(value: _dt.date) -> Column:
    return F.lit(value.strftime("%Y-%m-%d")).cast("date")


def seconds_between(start, end) -> Column:
    """Exact seconds from start to end (wall-clock timestamps), as double."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end)) / F.lit(1_000_000.0)
