"""Column expressions: text cleansing, sentinel decoding and clock shifts."""

from tablewright.functions.text import (
    SENTINEL_LABELS,
    UNKNOWN,
    blank_fill,
    contains_ignore_case,
    decode_sentinel,
    digits_only,
    ilike_pattern,
    is_blank,
    is_sentinel,
    normalize_code,
    starts_with_ignore_case,
    trim_spaces,
    zero_pad_right,
)
from tablewright.functions.time import load_timestamp, shift_hours

__all__ = [
    "SENTINEL_LABELS", "UNKNOWN", "blank_fill", "contains_ignore_case", "decode_sentinel",
    "digits_only", "ilike_pattern", "is_blank", "is_sentinel", "load_timestamp",
    "normalize_code", "shift_hours", "starts_with_ignore_case", "trim_spaces", "zero_pad_right",
]
