"""Event time from ISO-8601 text, and zone-less ISO text from timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading date, `T` or space, time, and up to three fraction digits.  Further
# fraction digits and any zone suffix are not part of the match.
ISO_HEAD = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,3})?"


def event_time(text: Column | str) -> Column:
    """Trade time as the candle job reads it.

    The leading ``YYYY-MM-DD[T ]HH:MM:SS[.fff]`` is read as UTC wall clock,
    so the time is truncated (never rounded) to the millisecond and a zone
    suffix such as ``+00:00``, ``Z`` or ``-05:00`` is ignored.  Text that does
    not start that way, or names an impossible date or time, gives null.
    """
    text = F.col(text) if isinstance(text, str) else text
    head = F.regexp_extract(text, ISO_HEAD, 0)
    # The text is already validated and cut to the millisecond; Spark's own
    # string-to-timestamp cast reads it (rejecting impossible dates), and the
    # appended "Z" makes it UTC whatever the session time zone is.
    return F.when(head != "", F.concat(head, F.lit("Z")).try_cast("timestamp"))


def iso_text(ts: Column | str) -> Column:
    """Zone-less ISO-8601 text of a timestamp in the session time zone.

    ``YYYY-MM-DDTHH:MM:SS``, followed by a fraction only when the time has
    one (trailing zeros dropped), as candle messages carry their windows.
    """
    ts = F.col(ts) if isinstance(ts, str) else ts
    micros = F.pmod(F.unix_micros(ts), F.lit(1_000_000))
    fraction = F.regexp_replace(F.lpad(micros.cast("string"), 6, "0"), "0+$", "")
    return F.when(ts.isNotNull(), F.concat(
        F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss"),
        F.when(micros != 0, F.concat(F.lit("."), fraction)).otherwise(F.lit("")),
    ))


def wall_clock_text(ts: Column) -> Column:
    """Zone-less ISO text to the microsecond, as a processing-time stamp."""
    return F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
