"""Column expressions shared by the operators; all are built-in Spark functions."""

from crease.functions.columns import (
    UNICODE_SPACE,
    is_credited,
    parse_ymd,
    ratio_half_up,
    strip_space,
    unordered_pair,
)

__all__ = [
    "UNICODE_SPACE",
    "is_credited",
    "parse_ymd",
    "ratio_half_up",
    "strip_space",
    "unordered_pair",
]
