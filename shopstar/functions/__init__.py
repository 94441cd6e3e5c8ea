"""Column expressions shared by the jobs. All are built-in Spark functions, so they stay
inside whole-stage code generation; none is a Python UDF."""

from shopstar.functions.money import exact_sum, exact_total, rounded_half_up
from shopstar.functions.text import (
    humanize_label, plain_name, tidy_name, title_case, trim_spaces)
from shopstar.functions.time import TIMESTAMP_PATTERN, is_bad_timestamp, parse_timestamp

__all__ = [
    "TIMESTAMP_PATTERN", "exact_sum", "exact_total", "humanize_label", "is_bad_timestamp",
    "parse_timestamp", "plain_name", "rounded_half_up", "tidy_name", "title_case", "trim_spaces",
]
