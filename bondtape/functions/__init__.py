"""Column expressions shared by every job: blank codes, text times and dates, timestamps."""

from bondtape.functions.codes import blank, blank_all_text, is_blank, nan_to_null, resolve_give_up
from bondtape.functions.times import (
    file_date_from_name,
    parse_date_text,
    parse_time_seconds,
    timestamp_at,
)

__all__ = [
    "blank",
    "blank_all_text",
    "file_date_from_name",
    "is_blank",
    "nan_to_null",
    "parse_date_text",
    "parse_time_seconds",
    "resolve_give_up",
    "timestamp_at",
]
