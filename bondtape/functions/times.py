"""Dates and times as the feeds write them.

Times of day arrive as text in three forms that vary by report day: ``HHMMSS``, ``HMMSS`` (the
leading zero lost) and ``H:MM:SS``. All become seconds since midnight, so the written form never
changes a comparison or an ordering. Dates arrive as ``YYYYMMDD`` or ``YYYY-MM-DD``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DIGITS_TIME = r"^[0-9]{1,6}$"
COLON_TIME = r"^[0-9]{1,2}:[0-9]{2}:[0-9]{2}$"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_time_seconds(col: Column | str) -> Column:
    """Seconds since midnight from a text time; NULL when unreadable or past 23:59:59.

    Digits only are left-padded to six and read ``HHMMSS``; ``H:MM:SS`` and ``HH:MM:SS`` are
    read as written.
    """
    c = _c(col)
    parts = F.split(c, ":")
    hhmmss = (
        F.when(c.rlike(DIGITS_TIME), F.lpad(c, 6, "0"))
        .when(
            c.rlike(COLON_TIME),
            F.concat(F.lpad(parts.getItem(0), 2, "0"), parts.getItem(1), parts.getItem(2)),
        )
    )
    h = F.substring(hhmmss, 1, 2).cast("int")
    m = F.substring(hhmmss, 3, 2).cast("int")
    s = F.substring(hhmmss, 5, 2).cast("int")
    return F.when((h < 24) & (m < 60) & (s < 60), h * 3600 + m * 60 + s).cast("int")


def parse_date_text(col: Column | str) -> Column:
    """A date from ``YYYYMMDD`` or ``YYYY-MM-DD`` text; NULL when it is neither or not a real day."""
    c = _c(col)
    return (
        F.when(c.rlike(r"^[0-9]{8}$"), F.try_to_date(c, "yyyyMMdd"))
        .when(c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(c, "yyyy-MM-dd"))
    )


def timestamp_at(date_col: Column | str, seconds_col: Column | str) -> Column:
    """A zone-free timestamp from a date and seconds since midnight; NULL if either is NULL."""
    d, s = _c(date_col), _c(seconds_col)
    ts = F.timestamp_add("SECOND", s, d.cast("timestamp_ntz"))
    return F.when(d.isNotNull() & s.isNotNull(), ts)


def file_date_from_name(name_col: Column | str, stem: str) -> Column:
    """The date in a delivery file name ``<stem>YYYY-MM-DD.txt``, any case, any folder.

    NULL when the base name does not have that form or the date is not a real calendar day.
    """
    base = F.regexp_extract(_c(name_col), r"([^/]*)$", 1)
    pattern = "(?i)^" + stem.replace("-", r"\-") + r"([0-9]{4}-[0-9]{2}-[0-9]{2})\.txt$"
    text = F.regexp_extract(base, pattern, 1)
    return F.when(text != "", F.try_to_date(text, "yyyy-MM-dd"))
