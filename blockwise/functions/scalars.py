"""Scalar column expressions: parsing, bucketing, flags, dates and rounding.

Each function takes and returns a ``Column`` and uses only built-in Spark SQL
functions.  Parsers use the ``try_*`` family so malformed input becomes null
instead of failing the job, whether or not the session runs in ANSI mode.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Strict calendar-date text: two-digit month and day, four-digit year.
STRICT_MDY_PATTERN = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


# A decimal number; casts also take forms such as `85d` and `0x1p3`.
_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def parse_currency(c: ColumnOrName, thousands: bool = False) -> Column:
    """Money text such as ``$85.00`` to a double; unreadable text gives null.

    Every ``$`` is removed.  With ``thousands=False`` a grouping comma makes
    the value unreadable (``$1,250.00`` gives null); ``thousands=True`` removes
    commas too.
    """
    pattern = r"[$,]" if thousands else r"\$"
    plain = F.btrim(F.regexp_replace(_col(c), pattern, ""))
    return F.when(plain.rlike(_DECIMAL), plain.try_cast("double"))


def bucket_int(c: ColumnOrName, width: int = 10) -> Column:
    """Truncate toward zero to a multiple of ``width``, as an int.

    ``9.99`` gives 0, ``-15`` gives -10; values outside the int range give null.
    """
    units = (_col(c) / F.lit(width)).try_cast("int")
    return F.try_multiply(units, F.lit(width)).try_cast("int")


def bucket_fraction(c: ColumnOrName, width: float = 0.05, scale: int = 2) -> Column:
    """Floor to a multiple of a fractional ``width`` in double arithmetic.

    The quotient is floored as a double, so binary representation error can
    put a value one step low (4.8 gives 4.75); the result is rounded half up
    to ``scale`` places.  NaN gives null.
    """
    x = F.when(~F.isnan(_col(c)), _col(c))
    steps = F.floor(x / F.lit(width)).cast("double")
    return F.round(steps * F.lit(width), scale)


def bucket_fraction_exact(
    c: ColumnOrName, width: str = "0.05", scale: int = 2, precision: int = 30
) -> Column:
    """Floor to a multiple of ``width`` computed exactly in decimal.

    The value is first rounded half up to ``scale`` places, then the largest
    multiple of ``width`` not above it is taken; 4.8 stays 4.8.  Returned as a
    double.
    """
    decimal_type = f"decimal({precision},{max(scale, 10)})"
    rounded = F.round(_col(c).try_cast(decimal_type), scale)
    step = F.lit(width).cast(f"decimal({precision},{scale})")
    steps = F.floor(rounded / step)
    return (steps * step).cast("double")


def lower_key(c: ColumnOrName) -> Column:
    """Lower-case a join key; spaces are kept."""
    return F.lower(_col(c))


def parse_date(c: ColumnOrName, fmt: str = "MM/dd/yyyy") -> Column:
    """Text to date with ``fmt``; unreadable text gives null."""
    return F.try_to_date(_col(c), fmt)


def strict_date(c: ColumnOrName) -> Column:
    """``MM/dd/yyyy`` text to a date, only for zero-padded real calendar dates.

    ``3/4/2020``, ``02/30/2021``, ISO dates and ``n/a`` give null.
    """
    x = _col(c)
    return F.when(x.rlike(STRICT_MDY_PATTERN), parse_date(x, "MM/dd/yyyy"))


def year_month(d: ColumnOrName) -> Column:
    """A date as its month key ``yyyy-MM``."""
    return F.date_format(_col(d), "yyyy-MM")


def strip_word(c: ColumnOrName, word: str = "and") -> Column:
    """Delete every whole, case-sensitive ``word``; surrounding spaces stay.

    ``Highland`` and ``Sand`` are left intact.
    """
    return F.regexp_replace(_col(c), rf"\b{word}\b", "")


def flag_in_set(c: ColumnOrName, values: Iterable[str] = ("FELONY",)) -> Column:
    """1 when the value is in ``values`` (case and spaces count), else 0."""
    return F.when(_col(c).isin(list(values)), F.lit(1)).otherwise(F.lit(0))


def flag_equals(c: ColumnOrName, value: str = "t") -> Column:
    """1 when the value equals ``value`` exactly, else 0; null gives 0."""
    return F.when(_col(c) == F.lit(value), F.lit(1)).otherwise(F.lit(0))


def flag_columns_match(a: ColumnOrName, b: ColumnOrName) -> Column:
    """1 when two text columns are equal ignoring case only, else 0.

    Spaces count and two nulls give 0.
    """
    return F.when(F.lower(_col(a)) == F.lower(_col(b)), F.lit(1)).otherwise(F.lit(0))


def decode_flag(c: ColumnOrName) -> Column:
    """Show 0 and 1 as ``false`` and ``true``; other values as their text."""
    x = _col(c)
    return (
        F.when(x == 0, F.lit("false"))
        .when(x == 1, F.lit("true"))
        .otherwise(x.cast("string"))
    )


def round_half_even(c: ColumnOrName, scale: int = 2) -> Column:
    """Round a double to ``scale`` places the way NumPy does.

    The double is multiplied by ``10**scale``, rounded to the nearest integer
    with exact halves to the even one, and divided back: 0.125 gives 0.12,
    2.675 gives 2.68, 1.005 gives 1.0 and 1.015 gives 1.01.  Null stays null.
    """
    factor = F.lit(float(10**scale))
    return F.rint(_col(c) * factor) / factor


def make_point(lon: ColumnOrName, lat: ColumnOrName) -> Column:
    """A WGS84 point as ``struct<x: longitude, y: latitude>``."""
    return F.struct(_col(lon).cast("double").alias("x"), _col(lat).cast("double").alias("y"))


def round_values(df, cols, scale: int = 2):
    """Round the named double columns of ``df`` with :func:`round_half_even`."""
    return df.withColumns({c: round_half_even(c, scale) for c in cols})
