"""Column expressions derived from order status and timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderlens.functions.numbers import fill_null
from orderlens.functions.times import month_start
from orderlens.schema import (
    DELIVERED_TS_COL,
    ESTIMATED_DELIVERY_COL,
    LEAD_TIME_COL,
    PURCHASE_TS_COL,
)


def _status_is(status_regex: str, padding: str = r"\p{IsWhite_Space}*") -> Column:
    """Match the status with a single regex, at half the cost of trimming and lowercasing it."""
    pattern = rf"\A{padding}(?i:{status_regex}){padding}\z"
    return fill_null(F.regexp_like("order_status", F.lit(pattern)), False)


def is_marked_canceled() -> Column:
    """Match 'canceled' case-insensitively, with no surrounding whitespace (dataset build rule)."""
    return _status_is("canceled", padding="")


def is_canceled() -> Column:
    """Match 'canceled' or 'cancelled', ignoring case and padding (reporting rule). Never null."""
    return _status_is("canceled|cancelled")


def is_delivered() -> Column:
    """Match 'delivered', ignoring case and padding. Never null."""
    return _status_is("delivered")


def is_late() -> Column:
    """Check whether delivery was after the estimate, comparing timestamps rather than dates."""
    return F.col(DELIVERED_TS_COL) > F.col(ESTIMATED_DELIVERY_COL)


def purchase_month() -> Column:
    """Return the first day of the purchase month, aliased as `month`."""
    return month_start(PURCHASE_TS_COL).alias("month")


def plausible_lead_time() -> Column:
    """Return the days from purchase to delivery, or null if negative due to a clock error."""
    return F.when(F.col(LEAD_TIME_COL) >= 0, F.col(LEAD_TIME_COL))
