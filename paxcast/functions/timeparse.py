"""Parsing of day-first local time text and time arithmetic that ignores the session zone.

Feed times look like ``03.02.2016 17:45`` (day, month and hour may have one digit).  The
whole text must match; anything else -- trailing spaces, other layouts, impossible dates --
gives NULL.  Parsed times are read as UTC wall time, and hour, month and elapsed minutes
are computed from epoch seconds, so the results do not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DATE = r"([0-9]{1,2})\.([0-9]{1,2})\.([0-9]{4})"
_CLOCK = r"([0-9]{1,2}):([0-9]{2})"
_SECONDS = r"(:[0-5][0-9])"

# What is taken from a text that matches as a whole.  Any other text matches the last branch, which leaves
# all groups empty, so that one pass over the text both checks and rewrites it.
_ELSE = r"|[\s\S]*)\z"
PATTERNS = {
    "never": "^(?:" + _DATE + " " + _CLOCK + _ELSE,
    "required": "^(?:" + _DATE + " " + _CLOCK + _SECONDS + _ELSE,
    # For text with ":00" put after it: these are the seconds where it has none of its own.
    "optional": "^(?:" + _DATE + " " + _CLOCK + _SECONDS + "(?::00)?" + _ELSE,
}

_SECONDS_PER_DAY = 86400


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_day_first(text: Column | str, seconds: str = "never") -> Column:
    """Parse ``d.M.yyyy H:mm[:ss]`` text into a timestamp holding that wall time in UTC.

    ``seconds`` is ``"never"``, ``"optional"`` or ``"required"``.  Returns NULL for NULL
    text, for text that does not match as a whole, and for dates or clock times that do
    not exist (31 February, hour 24, minute 60).
    """
    text = _col(text)
    if seconds == "optional":
        text = F.concat(text, F.lit(":00"))
    iso = F.regexp_replace(text, PATTERNS[seconds], "$3-$2-$1T$4:$5" + (":00Z" if seconds == "never" else "$6Z"))
    return iso.try_cast("timestamp")


def utc_hour(ts: Column | str) -> Column:
    """Hour of day (0-23) of a timestamp, in UTC; NULL stays NULL."""
    return F.floor(F.pmod(F.unix_seconds(_col(ts)), F.lit(_SECONDS_PER_DAY)) / 3600).cast("int")


def utc_month(ts: Column | str) -> Column:
    """Calendar month (1-12) of a timestamp, in UTC; NULL stays NULL."""
    day = F.floor(F.unix_seconds(_col(ts)) / _SECONDS_PER_DAY).cast("int")
    return F.month(F.date_from_unix_date(day))


def start_of_hour(ts: Column | str) -> Column:
    """The full hour that a timestamp lies in, in UTC."""
    seconds = F.unix_seconds(_col(ts))
    return F.timestamp_seconds(seconds - F.pmod(seconds, F.lit(3600)))


def elapsed_minutes(start: Column | str, end: Column | str) -> Column:
    """Whole minutes from ``start`` to ``end``, truncated toward zero (-90 s gives -1).

    Elapsed time of the two instants, so daylight-saving changes have no effect.  NULL
    when either side is NULL, or when the result does not fit an int.
    """
    seconds = F.unix_seconds(_col(end)) - F.unix_seconds(_col(start))
    return (seconds / 60).try_cast("int")
