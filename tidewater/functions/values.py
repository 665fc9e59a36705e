"""Scalar helpers shared by the feed parsers and operators (all JVM-side expressions)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

def nan() -> Column:
    """A NaN double literal."""
    return F.lit(float("nan"))


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def finite(c: Column | str) -> Column:
    """True when the value is a real number: not null, not NaN, not +/-infinity."""
    x = _c(c)
    return (
        x.isNotNull() & ~F.isnan(x)
        & (x != F.lit(float("inf"))) & (x != F.lit(float("-inf")))
    )


def nan_if_missing(c: Column | str) -> Column:
    """Null and +/-infinity become NaN; other values are kept (NaN stays NaN)."""
    x = _c(c).cast("double")
    bad = x.isNull() | (x == F.lit(float("inf"))) | (x == F.lit(float("-inf")))
    return F.when(bad, nan()).otherwise(x)


def null_if_not_finite(c: Column | str) -> Column:
    """NaN and +/-infinity become null."""
    x = _c(c)
    return F.when(finite(x), x)


def parse_number(text: Column | str) -> Column:
    """Decimal text to double: thousands separators and surrounding spaces are removed.

    Anything that is not a number (suppression codes, '.', empty text, null) gives null.
    """
    cleaned = F.trim(F.regexp_replace(_c(text), ",", ""))
    return cleaned.try_cast("double")


def parse_number_or_nan(text: Column | str) -> Column:
    """As :func:`parse_number`, but missing values become NaN."""
    return F.coalesce(parse_number(text), nan())


def utc_from_text(text: Column | str, fmt: str | None = None) -> Column:
    """Parse zoneless or 'Z'-suffixed text as a UTC timestamp (the session zone is UTC)."""
    x = _c(text)
    if fmt is not None:
        return F.try_to_timestamp(x, F.lit(fmt))
    return x.try_cast("timestamp")


def epoch_to_timestamp(value: Column | str, micros: Column | bool) -> Column:
    """Epoch number to timestamp, in microseconds when ``micros`` is true, else milliseconds."""
    v = _c(value).cast("long")
    if isinstance(micros, bool):
        return F.timestamp_micros(v) if micros else F.timestamp_millis(v)
    return F.when(micros, F.timestamp_micros(v)).otherwise(F.timestamp_millis(v))
