"""Customer recency, frequency and monetary value (RFM), with feature scaling for clustering."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.analytics.kpis import SalesTotals
from orderlens.analytics.selection import valid_orders
from orderlens.functions.numbers import as_double, clip
from orderlens.functions.times import timestamp_literal, whole_days
from orderlens.operators.joins import aggregate_by
from orderlens.operators.preprocessing import (
    Scaling,
    fit_robust_scalings,
    robust_scale,
    winsor_bounds,
)
from orderlens.schema import PURCHASE_TS_COL, conform_schema, filter_not_null
from orderlens.session import materialize
from orderlens.settings import SegmentSettings

REQUIRED_COLUMNS = ("order_id", "customer_id", PURCHASE_TS_COL, "payment_value")
RFM_COLUMNS = ("customer_id", "frequency_orders", "monetary_value", "recency_days")

# Maps each feature to its scaled column name.
SCALED = {
    "recency_days": "recency_scaled",
    "frequency_orders": "frequency_scaled",
    "monetary_value": "monetary_scaled",
}


def with_recency(histories: DataFrame, purchases: DataFrame | None = None) -> DataFrame:
    """Add `recency_days` to materialized purchase histories and drop null customer IDs.

    Recency is the number of whole days from `last_purchase` to one day after the latest purchase
    overall, so it is at least 1. The row with a null customer ID counts towards that maximum. If
    `purchases`, a smaller summary of the same orders, is provided, the maximum is read from it.
    """
    purchases = histories if purchases is None else purchases
    (latest_ts,) = purchases.agg(F.max("last_purchase").cast("string")).first()
    recency = whole_days("last_purchase", timestamp_literal(latest_ts)) + 1
    return filter_not_null(histories, "customer_id").withColumns(
        {"monetary_value": as_double("monetary_value"), "recency_days": recency}
    )


def history_aggregates() -> list[Column]:
    """Return the per-customer aggregates of valid rows that RFM needs besides the order count."""
    return [
        as_double(F.sum("payment_value")).alias("monetary_value"),
        F.max(PURCHASE_TS_COL).alias("last_purchase"),
    ]


def customer_rfm(fact: DataFrame, totals: SalesTotals | None = None) -> DataFrame:
    """Compute frequency, unclipped spend and recency for each customer with valid orders.

    Passing `totals` built with `history_aggregates` avoids rescanning the fact table.
    """
    if totals:
        histories = totals.customers.withColumnRenamed("orders", "frequency_orders")
        return with_recency(histories, totals.categories).select(*RFM_COLUMNS)
    valid_df = valid_orders(conform_schema(fact, "fact table", REQUIRED_COLUMNS))
    frequency = F.count_distinct("order_id").alias("frequency_orders")
    histories = aggregate_by(
        valid_df, ["customer_id"], frequency, *history_aggregates()
    )
    return with_recency(materialize(histories)).select(*RFM_COLUMNS)


def _winsorize(rfm: DataFrame, low: float | None, high: float | None) -> DataFrame:
    return rfm.withColumn("monetary_value", clip(F.col("monetary_value"), low, high))


def _filter_buyers(rfm: DataFrame) -> DataFrame:
    return rfm.where((F.col("frequency_orders") >= 1) & (F.col("monetary_value") >= 0))


@dataclass(frozen=True)
class RfmScaler:
    """Spend winsorization and per-feature robust scaling, to limit the influence of outliers."""

    spend_low: float | None
    spend_high: float | None
    scalings: Mapping[str, Scaling]

    @classmethod
    def fit(
        cls, rfm: DataFrame, settings: SegmentSettings = SegmentSettings()
    ) -> RfmScaler:
        """Fit spend bounds on all customers, and scaling parameters on those `points` retains."""
        low, high = winsor_bounds(
            rfm, "monetary_value", settings.winsor_low, settings.winsor_high
        )
        buyers = _filter_buyers(_winsorize(rfm, low, high))
        return cls(low, high, fit_robust_scalings(buyers, list(SCALED)))

    def transform(self, rfm: DataFrame) -> DataFrame:
        """Clip every customer's spend and add the scaled features."""
        scaled_cols = {
            SCALED[name]: robust_scale(name, self.scalings[name]) for name in SCALED
        }
        return _winsorize(rfm, self.spend_low, self.spend_high).withColumns(scaled_cols)

    def points(self, rfm: DataFrame) -> DataFrame:
        """Transform customers for clustering, excluding those with negative clipped spend."""
        return _filter_buyers(self.transform(rfm))


def rfm_scaled(
    fact: DataFrame,
    settings: SegmentSettings = SegmentSettings(),
    totals: SalesTotals | None = None,
) -> DataFrame:
    """Compute RFM features, then clip and scale them with a scaler fitted on the same data."""
    rfm = customer_rfm(fact, totals)
    return RfmScaler.fit(rfm, settings).points(rfm)
