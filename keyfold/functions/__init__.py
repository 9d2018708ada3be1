"""Column functions: id resolution, strict time parsing, partition values, hashing."""

from keyfold.functions.columns import (
    day_of_time_text,
    day_text,
    distinct_estimate,
    epoch_seconds,
    first_failed_rule,
    hash_label,
    hash_number,
    prefixed_label,
    preferred_id,
    strip_space,
    time_text_of_seconds,
    two_digit_hour,
    uniform,
    utc_timestamp,
    valid_day,
    valid_hour,
    valid_time_text,
    whole_number,
)

__all__ = [
    "day_of_time_text",
    "day_text",
    "distinct_estimate",
    "epoch_seconds",
    "first_failed_rule",
    "hash_label",
    "hash_number",
    "prefixed_label",
    "preferred_id",
    "strip_space",
    "time_text_of_seconds",
    "two_digit_hour",
    "uniform",
    "utc_timestamp",
    "valid_day",
    "valid_hour",
    "valid_time_text",
    "whole_number",
]
