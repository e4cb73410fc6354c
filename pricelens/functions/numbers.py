"""Number parsing and rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricelens.functions.text import trim_ws

# A plain decimal number: optional sign, digits with an optional fraction or
# a fraction alone, optional exponent.  Nothing else (no inf, NaN, hex or
# type suffix) is a number.
_PLAIN_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# What a price text must look like after separator handling.
_PRICE_NUMBER = r"^([0-9]+\.?[0-9]*|\.[0-9]+)$"

_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _finite(c: Column) -> Column:
    """NULL for numbers too large for a double, which would spoil means and bins, and for NaN."""
    return F.when(F.abs(c) < float("inf"), c)


def coerce_number(c: Column, dtype: T.DataType | None = None) -> Column:
    """Plain number parsing: valid decimal text gives its value, anything else NULL.

    Numeric input is cast to double with NaN and infinity mapped to NULL.  Text is trimmed
    of white space first, so ``' 5200.0 '`` gives 5200 while ``5,200`` and
    ``n/d`` give NULL.
    """
    if dtype is not None and isinstance(dtype, T.NumericType):
        return _finite(c.cast("double"))
    t = trim_ws(c.cast("string"))
    return F.when(t.rlike(_PLAIN_NUMBER), _finite(t.try_cast("double")))


def parse_price(c: Column) -> Column:
    """Convert price text with mixed dot and comma separators to a number.

    Everything but ASCII digits, dots and commas is deleted.  With both kinds
    left, the kind appearing last is the decimal mark.  Commas alone are
    thousands separators when exactly three digits follow the last one, else
    decimal marks.  Two or more dots are thousands separators; one dot is one
    when exactly three digits follow it.  Text that is then not a number is
    NULL.
    """
    t = F.regexp_replace(c.cast("string"), r"[^0-9.,]", "")
    rev = F.reverse(t)
    # 1-based position counted from the end; 0 when absent.
    last_comma = F.instr(rev, ",")
    last_dot = F.instr(rev, ".")
    dots = F.length(t) - F.length(F.replace(t, F.lit("."), F.lit("")))
    no_dots = F.replace(t, F.lit("."), F.lit(""))
    no_commas = F.replace(t, F.lit(","), F.lit(""))
    x = (
        F.when(t == "", F.lit(None).cast("string"))
        .when(
            (last_comma > 0) & (last_dot > 0) & (last_comma < last_dot),
            F.replace(no_dots, F.lit(","), F.lit(".")),
        )
        .when((last_comma > 0) & (last_dot > 0), no_commas)
        .when(last_comma == 4, no_commas)
        .when(last_comma > 0, F.replace(t, F.lit(","), F.lit(".")))
        .when(dots > 1, no_dots)
        .when(last_dot == 4, no_dots)
        .otherwise(t)
    )
    return F.when(x.rlike(_PRICE_NUMBER), _finite(x.try_cast("double")))


def round_cents(c: Column) -> Column:
    """Round to 2 decimals the binary way: ``rint(x * 100) / 100`` (ties to even)."""
    return F.rint(c * 100.0) / 100.0


def to_cents(c: Column) -> Column:
    """Whole cents of an amount that is already rounded to cents, as ``decimal(28, 0)``.

    Infinite amounts and those beyond 28 digits have no cents (NULL) and so take
    no part in means and medians.
    """
    return F.rint(c * 100.0).try_cast("decimal(28,0)")


def cents_mean(sum_cents: Column, n: Column) -> Column:
    """Exact mean of whole-cent amounts, rounded to the cent with ties to even."""
    return F.rint(F.try_divide(sum_cents.cast("double"), n.cast("double"))) / 100.0


def iso_date(c: Column, dtype: T.DataType | None = None) -> Column:
    """A date from ISO ``yyyy-MM-dd`` text; anything else (or an impossible date) is NULL."""
    if dtype is not None and isinstance(dtype, T.DateType):
        return c
    if dtype is not None and isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.to_date(c)
    t = c.cast("string")
    return F.when(t.rlike(_ISO_DATE), F.try_to_date(t, "yyyy-MM-dd"))


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / 86_400_000_000).cast("int"))


__all__ = [
    "coerce_number",
    "parse_price",
    "round_cents",
    "to_cents",
    "cents_mean",
    "iso_date",
    "utc_date",
]
