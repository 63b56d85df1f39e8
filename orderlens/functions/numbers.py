"""Numeric helpers that return null, rather than NaN or an error, for missing or undefined values."""

from __future__ import annotations

import json
from fractions import Fraction
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

_DECIMAL_NUMBER = r"\A *[+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *\z"


def is_finite(value: Column | str) -> Column:
    """Check that the value is neither NaN nor infinite."""
    return F.abs(value) < float("inf")


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(value), value)


def parse_number(text: Column) -> Column:
    """Parse a finite decimal number. Anything else, such as '12,50' or 'NaN', becomes null."""
    return F.when(text.rlike(_DECIMAL_NUMBER), finite_or_null(text.try_cast("double")))


def clip(value: Column, low: float | None = None, high: float | None = None) -> Column:
    """Clip a value to the given bounds. Unlike `least` and `greatest`, this preserves nulls."""
    clipped = value
    if low is not None:
        clipped = F.when(value < low, low).otherwise(clipped)
    if high is not None:
        clipped = F.when(value > high, high).otherwise(clipped)
    return clipped


def fill_null(value: Column | str, default: Any) -> Column:
    """Replace nulls with `default`."""
    return F.coalesce(value, F.lit(default))


def as_double(value: Column | str) -> Column:
    """Cast a column to double. Sum monetary amounts before casting so that the sum is exact."""
    return (F.col(value) if isinstance(value, str) else value).cast("double")


def safe_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return `numerator / denominator` as a double, or null if the denominator is 0."""
    return F.try_divide(as_double(numerator), as_double(denominator))


def positive_share(numerator: Column | str, denominator: Column | str) -> Column:
    """Return `numerator / denominator` as a double, or null if the denominator is not positive."""
    return F.when(as_double(denominator) > 0, safe_ratio(numerator, denominator))


def rate(condition: Column | str) -> Column:
    """Aggregate to the fraction of rows where `condition` is true, ignoring nulls."""
    return F.avg(as_double(condition))


def exact_fraction(value: float) -> Fraction:
    """Convert a float to a fraction via its decimal string, so 0.2 becomes exactly 1/5."""
    return Fraction(str(value))


def constant(value: Any, data_type: str) -> Column:
    """Encode nested Python data, such as fitted parameters, as a single literal.

    Spark does not inline such literals in generated code, so the iterations of a model fit
    reuse one compiled plan even though the values change.
    """
    return F.from_json(F.lit(json.dumps(value)), data_type)
