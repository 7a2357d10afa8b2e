"""Column expressions shared by the jobs; all are built-in Spark functions."""

from pitwall.functions.clock import clock_text, parse_clock, clock_is_valid, ms_between
from pitwall.functions.text import name_key, status_key, ALLOWED_STATUSES, ALLOWED_DRIVETRAINS
from pitwall.functions.laps import split_sum, split_check_fails, is_valid_lap

__all__ = [
    "clock_text", "parse_clock", "clock_is_valid", "ms_between", "name_key", "status_key",
    "ALLOWED_STATUSES", "ALLOWED_DRIVETRAINS", "split_sum", "split_check_fails", "is_valid_lap",
]
