"""Column expressions shared by the warehouse jobs."""

from firecube.functions.calendar import (
    calendar_columns,
    iso_weekday,
    season,
    semester,
)
from firecube.functions.text import label_concat, parse_int_code, sentinel_to_null

__all__ = [
    "calendar_columns",
    "iso_weekday",
    "season",
    "semester",
    "label_concat",
    "parse_int_code",
    "sentinel_to_null",
]
