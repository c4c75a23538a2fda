"""Instants: parsing ISO-8601 text, cutting to milliseconds, rendering.

Event times travel as ISO-8601 UTC text (``2026-03-01T10:00:00.123Z``).  They
are compared in epoch milliseconds, so parsed times are cut (floored) to the
millisecond, and they are rendered back with millisecond precision, omitting
a zero fraction, as ``java.time.Instant.toString`` does for millisecond
instants.  All functions are independent of the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted event-time text: date, 'T', time, an optional fraction of 1 to 9
# digits, and 'Z'.  Offsets such as +01:00, a space for 'T' and date-only text
# are rejected.
INSTANT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?Z\z"



def parse_instant(text: Column) -> Column:
    """Timestamp of an instant text cut to milliseconds; null if the text
    does not match ``INSTANT_PATTERN`` or names no real time."""
    ts = text.try_cast("timestamp")
    return F.when(text.rlike(INSTANT_PATTERN), F.timestamp_millis(F.unix_millis(ts)))


def at_least_epoch(ts: Column) -> Column:
    """The time, but never before 1970-01-01T00:00:00Z."""
    return F.greatest(ts, F.timestamp_millis(F.lit(0)))


def format_instant(ts: Column) -> Column:
    """Render a timestamp as ``yyyy-MM-ddTHH:mm:ss.SSSZ`` in UTC, leaving the
    fraction out when it is zero."""
    ms = F.pmod(F.unix_millis(ts), F.lit(86_400_000))
    part = lambda unit, size: F.floor(ms / unit) % size
    clock = F.format_string("T%02d:%02d:%02d", part(3_600_000, 24), part(60_000, 60), part(1000, 60))
    fraction = F.when(ms % 1000 == 0, "").otherwise(F.format_string(".%03d", ms % 1000))
    return F.when(ts.isNotNull(), F.concat(utc_day(ts).cast("string"), clock, fraction, F.lit("Z")))


def utc_day(ts: Column) -> Column:
    """The UTC calendar day of a timestamp (days before 1970 included)."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))
