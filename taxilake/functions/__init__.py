"""Column expressions: canonical text, fingerprints, code decoding, times, numbers."""
from .numbers import decimal_text_to_double, round_to_integer, strict_integer, whole_number_text
from .times import (
    date_parts,
    duration_hours,
    epoch_seconds,
    int_divide,
    nanos_to_timestamp,
    to_naive_timestamp,
)

__all__ = [
     "date_parts", "decimal_text_to_double",
    "duration_hours", "epoch_seconds",
     "int_divide", "nanos_to_timestamp", "round_to_integer",
    "strict_integer", "to_naive_timestamp", "whole_number_text",
]
