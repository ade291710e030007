"""Time conversions, all independent of the session time zone.

Score and raw files carry epoch milliseconds (UTC instants); log files and
file names carry naive UTC wall-clock text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000
#: Last millisecond of the year 9999, the end of the timestamp range.
LAST_MS = 253_402_300_799_999
_EPOCH_NTZ = "timestamp_ntz'1970-01-01 00:00:00'"

# App time text: whole seconds, '_' may stand for ':'.
_WHOLE_SECONDS = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
# App time text with a mandatory fraction of 1 to 9 digits.
_WITH_FRACTION = r"^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2})\.(\d{1,9})$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def millis_to_ts(t: str | Column) -> Column:
    """Epoch milliseconds -> TIMESTAMP (a UTC instant); null past the year 9999."""
    return F.timestamp_millis(F.when(_col(t) <= LAST_MS, _col(t)))


def ts_to_millis(ts: str | Column) -> Column:
    """TIMESTAMP -> epoch milliseconds."""
    return F.unix_millis(_col(ts))


def ntz_to_micros(ts: str | Column) -> Column:
    """TIMESTAMP_NTZ read as UTC wall time -> epoch microseconds."""
    return F.timestamp_diff("MICROSECOND", F.expr(_EPOCH_NTZ), _col(ts))


def ntz_to_millis(ts: str | Column) -> Column:
    """TIMESTAMP_NTZ read as UTC -> epoch ms, truncated toward minus infinity."""
    us = ntz_to_micros(ts)
    return ((us - F.pmod(us, F.lit(1000))) / 1000).cast("bigint")


def ntz_as_utc(ts: str | Column) -> Column:
    """TIMESTAMP_NTZ read as UTC wall time -> TIMESTAMP instant."""
    return F.timestamp_micros(ntz_to_micros(ts))


def ts_micros(ts: str | Column) -> Column:
    return F.unix_micros(_col(ts))


def utc_day_of_millis(t: str | Column) -> Column:
    """UTC calendar date of an epoch-ms value."""
    return F.date_from_unix_date(F.floor(_col(t) / MS_PER_DAY).cast("int"))


def utc_day(ts: str | Column) -> Column:
    """UTC calendar date of a TIMESTAMP, whatever the session zone."""
    return utc_day_of_millis(F.unix_millis(_col(ts)))


def parse_whole_seconds(text: str | Column) -> Column:
    """Text with '_' for ':' allowed -> TIMESTAMP_NTZ; it must read exactly
    as ``yyyy-MM-dd HH:mm:ss`` (a real calendar time), else null."""
    s = F.replace(_col(text), F.lit("_"), F.lit(":"))
    return F.when(s.rlike(_WHOLE_SECONDS), s.try_cast("timestamp_ntz"))


def parse_app_time(text: str | Column) -> Column:
    """App time text -> TIMESTAMP_NTZ in whole seconds, null when unreadable.

    Cut at the first '.', every '_' becomes ':', then the text must read
    exactly as ``yyyy-MM-dd HH:mm:ss`` (leading blanks fail).
    """
    return parse_whole_seconds(F.substring_index(_col(text), ".", 1))


def parse_app_time_frac(text: str | Column) -> Column:
    """App time text that must end in a fraction of 1-9 digits.

    Read to microseconds; digits beyond the sixth are cut.
    """
    s = F.replace(_col(text), F.lit("_"), F.lit(":"))
    base = F.regexp_extract(s, _WITH_FRACTION, 1)
    frac = F.substring(F.regexp_extract(s, _WITH_FRACTION, 2), 1, 6)
    return F.when(s.rlike(_WITH_FRACTION),
                  F.concat_ws(".", base, frac).try_cast("timestamp_ntz"))


def utc_instant(value) -> Column:
    """A TIMESTAMP literal for a date/datetime taken as UTC wall time."""
    import calendar
    import datetime as _dt

    if isinstance(value, str):
        value = _dt.datetime.fromisoformat(value)
    if isinstance(value, _dt.date) and not isinstance(value, _dt.datetime):
        value = _dt.datetime(value.year, value.month, value.day)
    if value.tzinfo is not None:
        value = value.astimezone(_dt.timezone.utc).replace(tzinfo=None)
    micros = calendar.timegm(value.timetuple()) * 1_000_000 + value.microsecond
    return F.timestamp_micros(F.lit(micros))


def to_date_value(value):
    """Accept a date, datetime or ISO text and return a ``datetime.date``."""
    import datetime as _dt

    if isinstance(value, str):
        return _dt.date.fromisoformat(value[:10])
    if isinstance(value, _dt.datetime):
        return value.date()
    return value
