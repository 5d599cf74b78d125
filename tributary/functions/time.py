"""Time parsing and zone-aware labels.

Sessions run in UTC (see ``tributary.session``); zones only change how a
timestamp is printed, never which window it falls in.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_timestamp(text: Column | str, pattern: str) -> Column:
    """Text read with a whole-string pattern as UTC; anything else gives null."""
    return F.try_to_timestamp(_col(text), F.lit(pattern))


def epoch_seconds_to_timestamp(seconds: Column | str) -> Column:
    """Epoch seconds (a number, or digits held as text) to a timestamp."""
    c = _col(seconds)
    return F.timestamp_seconds(c.try_cast("long"))


def zone_offset_seconds(ts: Column | str, zone: str) -> Column:
    """Offset of the zone from UTC at the instant, in seconds."""
    ts = _col(ts)
    return F.unix_seconds(F.from_utc_timestamp(ts, zone)) - F.unix_seconds(ts)


def zone_offset_label(ts: Column | str, zone: str) -> Column:
    """The zone's numeric offset at the instant, printed as +HHMM or -HHMM."""
    off = zone_offset_seconds(ts, zone)
    mins = F.abs(off) / 60
    return F.concat(
        F.when(off < 0, F.lit("-")).otherwise(F.lit("+")),
        F.lpad(F.floor(mins / 60).cast("string"), 2, "0"),
        F.lpad(F.floor(mins % 60).cast("string"), 2, "0"),
    )


def format_in_zone(ts: Column | str, pattern: str, zone: str) -> Column:
    """Local time in the zone printed with the pattern, followed by the zone's numeric offset."""
    ts = _col(ts)
    local = F.from_utc_timestamp(ts, zone)
    return F.when(ts.isNotNull(), F.concat(F.date_format(local, pattern), zone_offset_label(ts, zone)))


# Date shapes found in order-creation text, tried in this order: the regular
# expression that finds the shape anywhere in the text, and the pattern that
# reads the matched part. Two-digit years mean 2000 to 2099.
DATE_SHAPES = [
    (r"\d{2}/\d{2}/\d{4}", "dd/MM/yyyy"),
    (r"\d{2}/\d{2}/\d{2}", "dd/MM/yy"),
    (r"\d{4}-\d{2}-\d{2}", "yyyy-MM-dd"),
]


def parse_date_multi(text: Column | str, shapes=DATE_SHAPES) -> Column:
    """Date from the first shape found anywhere in the text; the matched part only is read.

    A matched part that is no real date (31/02/2025) gives null, as does text
    without any shape.
    """
    text = _col(text)
    result = F.lit(None).cast("date")
    for regex, pattern in reversed(shapes):
        found = F.regexp_extract(text, regex, 0)
        parsed = F.try_to_timestamp(found, F.lit(pattern)).cast("date")
        result = F.when(F.length(found) > 0, parsed).otherwise(result)
    return result
