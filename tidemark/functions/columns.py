"""Column helpers shared by the operators; all stay JVM-side expressions."""

from __future__ import annotations

from pyspark.sql import Column, Window
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def usable_price(c: str | Column) -> Column:
    """Non-NULL, not NaN and strictly positive (NaN compares greater than any number in Spark)."""
    c = col(c)
    return c.isNotNull() & ~F.isnan(c) & (c > 0)


def nan_to_null(c: str | Column) -> Column:
    c = col(c)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def safe_div(num: Column, den: Column) -> Column:
    """num / den, NULL when den is 0 or NULL (no error under ANSI mode)."""
    return F.try_divide(num, F.when(den != 0, den))


def utc_date(ts: str | Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col(ts)) / MICROS_PER_DAY).cast("int"))


def utc_midnight(d: str | Column) -> Column:
    """00:00 UTC of a date, as an instant."""
    return F.timestamp_micros(F.unix_date(col(d)).cast("long") * MICROS_PER_DAY)


def hour_start(ts: str | Column) -> Column:
    """Start of the UTC hour holding an instant."""
    return F.timestamp_micros(F.floor(F.unix_micros(col(ts)) / MICROS_PER_HOUR) * MICROS_PER_HOUR)


def normalized_side(c: str | Column) -> Column:
    """Side trimmed and upper-cased; NULL unless it is BUY or SELL."""
    s = F.upper(F.trim(col(c)))
    return F.when(s.isin("BUY", "SELL"), s)


def series_window(keys: list[str], order: str | list[str] = "ts") -> Window:
    order = [order] if isinstance(order, str) else order
    return Window.partitionBy(*keys).orderBy(*order)


def trailing(w: Window, n: int) -> Window:
    """The last n rows up to and including the current one."""
    return w.rowsBetween(-(n - 1), 0)


def running(w: Window) -> Window:
    return w.rowsBetween(Window.unboundedPreceding, 0)


def normal_cdf(x: Column) -> Column:
    """Standard normal CDF by Abramowitz and Stegun 26.2.17 (error below 7.5e-8).

    Spark has no erf, so the polynomial keeps the computation a plain
    expression.  Coefficients of formula 26.2.17, in order b1..b5, and p.
    """
    p = 0.2316419
    b1, b2, b3, b4, b5 = 0.319381530, -0.356563782, 1.781477937, -1.821255978, 1.330274429
    ax = F.abs(x)
    t = 1.0 / (1.0 + p * ax)
    pdf = F.exp(-ax * ax / 2.0) / F.sqrt(F.lit(2.0 * 3.141592653589793))
    poly = t * (b1 + t * (b2 + t * (b3 + t * (b4 + t * b5))))
    upper = 1.0 - pdf * poly
    return F.when(x.isNull(), None).when(x >= 0, upper).otherwise(1.0 - upper)
