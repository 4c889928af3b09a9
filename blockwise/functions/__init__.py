"""Column expressions used by the study's operators.

All of them are built from Spark SQL functions, so they run inside
whole-stage generated code on the executors.
"""

from blockwise.functions.scalars import (
    bucket_fraction,
    bucket_fraction_exact,
    bucket_int,
    decode_flag,
    flag_columns_match,
    flag_equals,
    flag_in_set,
    lower_key,
    make_point,
    parse_currency,
    parse_date,
    round_half_even,
    round_values,
    strict_date,
    strip_word,
    year_month,
)

__all__ = [
    "bucket_fraction",
    "bucket_fraction_exact",
    "bucket_int",
    "decode_flag",
    "flag_columns_match",
    "flag_equals",
    "flag_in_set",
    "lower_key",
    "make_point",
    "parse_currency",
    "parse_date",
    "round_half_even",
    "round_values",
    "strict_date",
    "strip_word",
    "year_month",
]
