"""Column-expression helpers: every rule here is a built-in Spark expression."""

from vitalflow.functions.columns import (
    number_or_null,
    parse_number,
    short_type_name,
    strip_ws,
    is_blank,
)
from vitalflow.functions.times import parse_time_text, shift_minutes, duration_seconds

__all__ = [
    "number_or_null",
    "parse_number",
    "short_type_name",
    "strip_ws",
    "is_blank",
    "parse_time_text",
    "shift_minutes",
    "duration_seconds",
]
