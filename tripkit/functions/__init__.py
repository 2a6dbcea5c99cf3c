"""Column expressions evaluated in the JVM, plus the column-name rule for snake case."""

from tripkit.functions.columns import (
    money,
    month_start,
    ntz_literal,
    parse_timestamp,
    round_half_even_int,
    row_fingerprint,
    seconds_between,
    snake_case,
    timestamp_text,
    to_int,
    vendor_name,
)

__all__ = [
    "money",
    "month_start",
    "ntz_literal",
    "parse_timestamp",
    "round_half_even_int",
    "row_fingerprint",
    "seconds_between",
    "snake_case",
    "timestamp_text",
    "to_int",
    "vendor_name",
]
