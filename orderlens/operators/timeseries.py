"""Monthly time series in long format: a key, a `month` date and a value, usually `y`.

All series are processed in a single query plan. A series has at most one row per calendar month,
which bounds the size of every window partition and collected list regardless of order volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from orderlens.functions.numbers import fill_null, safe_ratio
from orderlens.functions.times import calendar_part, month_range
from orderlens.session import materialize

LAGS = ("lag1", "lag2", "lag3")


def monthly_window(*keys: str) -> WindowSpec:
    """Return a window partitioned by `keys` and ordered by month."""
    return Window.partitionBy(*keys).orderBy("month")


def series_length(key: str) -> Column:
    """Count the rows in the current row's series."""
    window = monthly_window(key).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return F.count("*").over(window)


def months_remaining(key: str) -> Column:
    """Count the rows that follow the current row in its series."""
    return series_length(key) - F.row_number().over(monthly_window(key))


def moving_average(value_col: str, months: int, *keys: str) -> Column:
    """Compute the trailing mean over up to `months` rows, including the current row."""
    return F.avg(value_col).over(monthly_window(*keys).rowsBetween(1 - months, 0))


def monthly_growth(value_col: str, *keys: str) -> Column:
    """Compute the percent change from the previous observed month; null for the first month."""
    previous = F.lag(value_col).over(monthly_window(*keys))
    return safe_ratio((F.col(value_col) - previous) * 100, previous)


def top_series_by_volume(monthly: DataFrame, key: str, top_n: int) -> DataFrame:
    """Return the rows of the `top_n` series by total `y`, breaking ties by ascending key."""
    return (
        monthly.groupBy(key)
        .agg(
            F.sum("y").alias("volume"),
            F.collect_list(F.struct("month", "y")).alias("rows"),
        )
        .orderBy(F.desc("volume"), key)
        .limit(top_n)
        .select(key, F.inline("rows"))
    )


def densify_months(monthly: DataFrame, key: str, value_col: str) -> DataFrame:
    """Expand each series to the month range across all series, with nulls for missing months."""
    observed = materialize(monthly.select(key, "month", value_col))
    min_month, max_month = observed.agg(F.min("month"), F.max("month")).first()
    calendar = month_range(F.lit(min_month).cast("date"), F.lit(max_month).cast("date"))
    return (
        observed.groupBy(key)
        .agg(
            F.map_from_entries(F.collect_list(F.struct("month", value_col))).alias(
                "by_month"
            )
        )
        .select(key, "by_month", F.explode(calendar).alias("month"))
        .select(key, "month", F.try_element_at("by_month", "month").alias(value_col))
    )


def zero_fill_months(monthly: DataFrame, key: str) -> DataFrame:
    """Densify each series, setting `y` to 0 for missing months."""
    return densify_months(monthly, key, "y").withColumn("y", fill_null("y", 0))


def filter_eligible_series(series: DataFrame, key: str, min_months: int) -> DataFrame:
    """Keep only series with at least `min_months` rows."""
    with_length = series.withColumn("_months", series_length(key))
    return with_length.where(F.col("_months") >= min_months).drop("_months")


def with_next_month(series: DataFrame, key: str) -> DataFrame:
    """Extend each series by one month with a null `y`."""
    offset = F.col("_ahead")
    return (
        series.withColumn("_ahead", (months_remaining(key) == 0).cast("int"))
        .withColumn("_ahead", F.explode(F.sequence(F.lit(0), offset)))
        .withColumns(
            {
                "month": F.add_months("month", offset),
                "y": F.when(offset == 0, F.col("y")),
            }
        )
        .drop("_ahead")
    )


def lag_features(series: DataFrame, key: str) -> DataFrame:
    """Add `lag1` to `lag3`, `roll3` (the mean of the non-null lags) and `month_num`."""
    lags = {
        name: F.lag("y", step).over(monthly_window(key))
        for step, name in enumerate(LAGS, 1)
    }
    lag_sum = sum(fill_null(name, 0) for name in LAGS)
    non_null_count = sum(F.isnotnull(name).cast("int") for name in LAGS)
    return series.withColumns(lags).withColumns(
        {
            "roll3": safe_ratio(lag_sum, non_null_count),
            "month_num": calendar_part("month", "month"),
        }
    )


def temporal_split(
    series: DataFrame, key: str, horizon: int, min_months: int = 0
) -> DataFrame:
    """Add `split`: 'test' for the last `horizon` months and 'train' for earlier months.

    Drop series that are shorter than `min_months` or have no training month with all lags.
    """
    split = F.when(months_remaining(key) < horizon, "test").otherwise("train")
    required_months = max(min_months, horizon + len(LAGS) + 1)
    return filter_eligible_series(
        series.withColumn("split", split), key, required_months
    )


def fill_gaps(series: DataFrame, key: str, value_col: str) -> DataFrame:
    """Forward-fill nulls, then backward-fill, recording each value's source in `fill_kind`."""
    running_window = monthly_window(key).rowsBetween(Window.unboundedPreceding, 0)
    window = monthly_window(key).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    last_non_null = F.last(value_col, ignorenulls=True).over(running_window)
    first_non_null = F.first(value_col, ignorenulls=True).over(window)
    fill_kind = (
        F.when(F.isnotnull(value_col), "observed")
        .when(F.isnotnull("_latest"), "forward")
        .otherwise("backward")
    )
    return (
        series.withColumns({"_latest": last_non_null, "_earliest": first_non_null})
        .withColumns(
            {value_col: F.coalesce("_latest", "_earliest"), "fill_kind": fill_kind}
        )
        .drop("_latest", "_earliest")
    )
