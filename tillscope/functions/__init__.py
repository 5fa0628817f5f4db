"""Reusable column expressions, all built from Spark's own functions."""

from .text import decode_log_bytes, file_base_name, split_lines, station_of, strip_ws
from .values import (
    dotted_amount,
    excise_flag_from_text,
    plain_decimal,
    receipt_wallclock,
    stage_wallclock,
    utc_date,
)

__all__ = [
    "decode_log_bytes",
    "dotted_amount",
    "excise_flag_from_text",
    "file_base_name",
    "plain_decimal",
    "receipt_wallclock",
    "split_lines",
    "stage_wallclock",
    "station_of",
    "strip_ws",
    "utc_date",
]
