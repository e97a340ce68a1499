"""Reusable column expressions.

Everything here builds a ``Column`` from built-in Spark functions, so it stays
inside whole-stage code generation and never calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def half_up_pct(numerator: str | Column, denominator: str | Column) -> Column:
    """100 * num / den rounded half-up to two decimals, from integer counts.

    Rounding is done in exact integer arithmetic, so 1/8 gives 12.5 and 1/3
    gives 33.33 on every engine; a zero or null denominator gives null.
    """
    num = _col(numerator).cast("long")
    den = _col(denominator).cast("long")
    scaled = F.floor((num * 20000 + den) / (den * 2))
    return F.when(den > 0, scaled / F.lit(100.0)).cast("double")


def erfc(x: str | Column) -> Column:
    """Complementary error function for x >= 0 (Abramowitz and Stegun 7.1.26).

    Absolute error is below 1.5e-7. Neither Spark nor common SQL engines ship
    ``erfc``, so one polynomial is used everywhere.
    """
    # Coefficients of formula 7.1.26: p, then a1 .. a5.
    p = 0.3275911
    a1, a2, a3, a4, a5 = 0.254829592, -0.284496736, 1.421413741, -1.453152027, 1.061405429
    x = _col(x)
    t = F.lit(1.0) / (F.lit(1.0) + F.lit(p) * x)
    poly = t * (a1 + t * (a2 + t * (a3 + t * (a4 + t * a5))))
    return poly * F.exp(-(x * x))


def normal_two_sided_p(z: str | Column) -> Column:
    """Two-sided standard-normal tail probability of |z|, rounded to 6 decimals."""
    z = _col(z)
    return F.round(erfc(F.abs(z) / F.sqrt(F.lit(2.0))), 6)


def epoch_day(ts: str | Column) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    micros = F.unix_micros(_col(ts).cast("timestamp"))
    return F.date_from_unix_date(F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int"))


def normalized_email(c: str | Column) -> Column:
    """Trimmed, lower-cased email; empty becomes null."""
    v = F.lower(F.trim(_col(c)))
    return F.when(v != "", v)


def normalized_phone(c: str | Column) -> Column:
    """Digits only; a leading 886 country code becomes 0; nine digits starting
    with 9 get the leading 0 back. Empty becomes null."""
    digits = F.regexp_replace(_col(c), r"[^0-9]", "")
    local = F.when(digits.startswith("886"), F.concat(F.lit("0"), F.substring(digits, 4, 1 << 20))).otherwise(digits)
    fixed = F.when((F.length(local) == 9) & local.startswith("9"), F.concat(F.lit("0"), local)).otherwise(local)
    return F.when(fixed != "", fixed)


def phone_from_user_id(c: str | Column) -> Column:
    """A visitor number is the 8 digits after the mobile prefix 09."""
    digits = _col(c).cast("string")
    return F.concat(F.lit("09"), F.when(F.length(digits) < 8, F.lpad(digits, 8, "0")).otherwise(digits))
