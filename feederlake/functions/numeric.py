"""Exact rounding helpers.

Reports round half away from zero.  Ratios of counts are rounded with integer
arithmetic, so 100 x 5471 / 5760 is decided exactly instead of through a double
or a second decimal rounding; means of measured values round their decimal form.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType


def int_div(a: Column, b: Column) -> Column:
    """Floor division of non-negative LONG columns (SQL ``div``); NULL when the divisor is 0."""
    a = a.cast("long")
    b = F.nullif(b.cast("long"), F.lit(0).cast("long"))
    return ((a - F.pmod(a, b)) / b).cast("long")


def ratio_half_up(numerator: Column, denominator: Column, scale: int, precision: int = 18,
                  factor: int = 1) -> Column:
    """round_half_up(factor * numerator / denominator, scale) for non-negative integer
    columns, as DECIMAL(precision, scale); NULL when the denominator is 0 or NULL."""
    p10 = 10 ** scale
    n = numerator.cast("long") * F.lit(factor * p10)
    d = denominator.cast("long")
    q = int_div(n * 2 + d, d * 2)
    return F.when(d > 0, (q.cast("decimal(38,0)") / F.lit(p10)).cast(DecimalType(precision, scale)))


def half_up(col: Column, scale: int, precision: int = 18) -> Column:
    """Round a number half away from zero to ``scale`` places, as DECIMAL(precision, scale)."""
    return F.round(col, scale).cast(DecimalType(precision, scale))


def seconds_between(later: Column, earlier: Column) -> Column:
    """Seconds from ``earlier`` to ``later`` with microsecond fractions, as DOUBLE."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)


def bucket_15min(ts: Column) -> Column:
    """Start of the UTC 15-minute bucket holding ``ts``."""
    micros = F.unix_micros(ts)
    width = 900 * 1_000_000
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(width)))


def plain_number(name: str) -> Column:
    """A double as text without an exponent: ``12500000.0``, not ``1.25E7``."""
    text = F.col(name).cast("string")
    digits = F.format_string("%s", text.try_cast("decimal(38,12)"))
    return F.when(text.contains("E"), F.regexp_replace(digits, r"(\.\d+?)0+$", "$1")).otherwise(text)
