"""Exact decimal arithmetic for the planning numbers.

Planning values are stored as ``decimal(38,9)``: every quotient is the exact quotient
rounded half away from zero to nine places. Spark's own decimal division widens the
result type and then cuts the scale to six digits once precision runs out, and casting
a wider quotient back to nine places rounds twice. Both give wrong last digits, so the
quotient is computed on integers instead:

    a / b rounded to 9 places = floor((2·A·10⁹ + B) / (2·B)) · 10⁻⁹,   A = |a|·10⁹, B = |b|·10⁹

with the sign applied afterwards. Everything stays a JVM-side decimal expression, so it
runs inside whole-stage code generation. It is exact while |a|, |b| < 10¹⁹ and the
quotient is below 10²⁰, far beyond any amount, count or target in a plan.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

NUMERIC = DecimalType(38, 9)
"""Type of every stored planning decimal: 38 digits, 9 after the point."""



def _units() -> Column:
    return F.lit(Decimal(10**9)).cast(DecimalType(10, 0))


def _integer_units(value: Column) -> Column:
    """|value| · 10⁹ as an exact ``decimal(38,0)``; value must have at most 9 decimals."""
    return (F.abs(value.cast(NUMERIC)) * _units()).cast(DecimalType(38, 0))


def _sign(value: Column) -> Column:
    return F.when(value < 0, F.lit(-1)).otherwise(F.lit(1))


def exact_quotient(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator, exact, rounded half away from zero to 9 places.

    NULL if either side is NULL. A zero denominator raises (ANSI division by zero), as the
    planning model treats it as an error rather than a value.
    """
    a = _integer_units(numerator)
    b = _integer_units(denominator)
    n = (a * F.lit(Decimal(2 * 10**9)).cast(DecimalType(10, 0)) + b).cast(DecimalType(38, 0))
    d = (b * F.lit(2)).cast(DecimalType(38, 0))
    q = ((n - n % d) / d).cast(DecimalType(29, 0))
    magnitude = (q / _units()).cast(NUMERIC)
    signed = F.when(_sign(numerator) * _sign(denominator) < 0, -magnitude).otherwise(magnitude)
    return signed.cast(NUMERIC)


def to_numeric(value: Column) -> Column:
    """Store a number as ``decimal(38,9)``; extra digits round half away from zero."""
    return value.cast(NUMERIC)
