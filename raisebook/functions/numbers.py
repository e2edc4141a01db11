"""Numeric parsing and monetary arithmetic whose results are independent of partitioning."""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, rint, try_divide, try_mod, when

MONEY_TYPE = "decimal(20,2)"
MONEY_TOTAL_TYPE = "decimal(38,2)"

# Spark's cast also accepts `5d`, `inf` and hexadecimal; this character allowlist rejects them.
_NUMERIC_CHARS_PATTERN = r"\A[0123456789.eE+\- \t\n\x0b\f\r]+\z"

_EXACT_DECIMAL_TYPE = "decimal(38,4)"
_MAX_DOUBLE = sys.float_info.max
_DOUBLE_EXACT_INT_LIMIT = float(2**53)


def parse_amount(text: Column) -> Column:
    """Parse a finite, non-negative amount in plain or scientific notation; null otherwise."""
    number = text.try_cast("double")
    return when(
        text.rlike(_NUMERIC_CHARS_PATTERN) & number.between(0.0, _MAX_DOUBLE),
        F.abs(number),
    )


def parse_count(text: Column) -> Column:
    """Parse a number and truncate it to an int; return 0 if null, malformed or out of range."""
    truncated = text.try_cast("double").try_cast("int")
    return coalesce(when(text.rlike(_NUMERIC_CHARS_PATTERN), truncated), lit(0))


def cap_amount_sold(sold: Column, offering: Column) -> Column:
    """Cap `sold` at `offering`. Unlike with `least`, a null `sold` stays null."""
    return when(sold > offering, offering).otherwise(sold)


def fraction_raised(sold: Column, offering: Column) -> Column:
    """Return `sold / offering` rounded half-even to four decimals, or null if `offering` is 0."""
    return rint(try_divide(sold, offering) * 10000.0) / 10000.0


def to_money(amount: Column) -> Column:
    """Round a double's shortest decimal representation half-up to cents; null on overflow."""
    # Before Java 19, casting very large doubles produces more digits than needed to round-trip.
    integral = amount.try_cast("long").cast("decimal(20,0)")
    candidates = [F.round(integral, -digits) for digits in (3, 2, 1)]
    shortest = coalesce(
        *[when(c.cast("double") == amount, c) for c in candidates], integral
    )
    return when(
        amount >= _DOUBLE_EXACT_INT_LIMIT, shortest.try_cast(MONEY_TYPE)
    ).otherwise(amount.try_cast(MONEY_TYPE))


def to_money_total(total: Column) -> Column:
    """Cast a monetary sum to `MONEY_TOTAL_TYPE`, replacing null with 0."""
    return coalesce(total, lit(0)).cast(MONEY_TOTAL_TYPE)


def rounded_ratio(
    numerator: Column, denominator: Column | int, decimals: int = 2
) -> Column:
    """Divide two non-negative values exactly and round half-up; null on division by zero.

    Avoids the double rounding caused by decimal division followed by `round`.
    """
    scale_factor = 10**decimals
    divisor = lit(denominator).cast(_EXACT_DECIMAL_TYPE)
    shifted = numerator.cast(_EXACT_DECIMAL_TYPE) * (2 * scale_factor) + divisor
    step = divisor * 2
    return try_divide(shifted - try_mod(shifted, step), step * scale_factor)


def percent(part: Column, total: Column) -> Column:
    """Return `part` as a percentage of `total`, rounded to two decimals."""
    return (rounded_ratio(part, total, 4) * 100).cast("double")


def to_millions(dollars: Column, per: Column | int = 1) -> Column:
    """Convert dollars to millions at two decimals, optionally averaged over the count `per`."""
    return rounded_ratio(dollars, lit(per).cast(_EXACT_DECIMAL_TYPE) * 10**6).cast(
        "double"
    )


def to_billions(dollars: Column) -> Column:
    return rounded_ratio(dollars, 10**9).cast("double")


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles without rounding; return null if `denominator` is 0."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))
