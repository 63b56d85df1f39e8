"""Repeat purchase prediction from historical recency, frequency and spend.

With T as the latest purchase timestamp, the model is trained on customer features as of two
horizons before T, validated as of one horizon before T, and used for scoring as of T.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.analytics.rfm import REQUIRED_COLUMNS
from orderlens.analytics.selection import days_before, latest_purchase, valid_orders
from orderlens.functions.numbers import as_double, clip
from orderlens.functions.times import whole_days
from orderlens.operators.logistic import Design, fit_logistic, with_probability
from orderlens.schema import PURCHASE_TS_COL, conform_schema, filter_not_null
from orderlens.session import materialize
from orderlens.settings import RepeatPurchaseSettings

# Maps each period to the number of horizons between its cutoff and the latest purchase.
_PERIODS = {"training": 2, "holdout": 1, "current": 0}


def _design(period: str) -> Design:
    features = [f"{period}_{name}" for name in ("recency", "orders", "spend")]
    return Design(f"{period}_label", features)


def _customer_features(valid_df: DataFrame, horizon_days: int) -> DataFrame:
    """Build customer features and labels per cutoff. Labels are null before the first purchase."""
    latest_ts = latest_purchase(valid_df)
    purchase_ts = F.col(PURCHASE_TS_COL)
    order_aggs, customer_aggs = [], []
    for period, horizons in _PERIODS.items():
        cutoff, horizon_end = (
            days_before(latest_ts, n * horizon_days) for n in (horizons, horizons - 1)
        )
        last_ts_col, paid_col, repeat_col = (
            f"{period}_{name}" for name in ("last", "paid", "returns")
        )
        order_aggs += [
            F.max(F.when(purchase_ts <= cutoff, purchase_ts)).alias(last_ts_col),
            F.sum(F.when(purchase_ts <= cutoff, F.col("payment_value"))).alias(
                paid_col
            ),
            F.bool_or((purchase_ts > cutoff) & (purchase_ts <= horizon_end)).alias(
                repeat_col
            ),
        ]
        design = _design(period)
        label = F.when(F.count(last_ts_col) > 0, F.bool_or(repeat_col).cast("int"))
        features = (
            whole_days(F.max(last_ts_col), cutoff) + 1,
            F.count(last_ts_col),
            F.sum(paid_col),
        )
        customer_aggs.append(label.alias(design.label))
        for name, feature in zip(design.numeric, features, strict=True):
            customer_aggs.append(F.log1p(clip(as_double(feature), low=0.0)).alias(name))
    orders = (
        filter_not_null(valid_df, "customer_id")
        .groupBy("customer_id", "order_id")
        .agg(*order_aggs)
    )
    return orders.groupBy("customer_id").agg(*customer_aggs)


def repeat_probabilities(
    fact: DataFrame, settings: RepeatPurchaseSettings = RepeatPurchaseSettings()
) -> DataFrame:
    """Return each customer's `prob_repeat`, `holdout_prob` and `holdout_label`.

    The holdout columns are as of one horizon ago and are null for newer customers. Both
    probabilities are null if the training data is missing a class.
    """
    valid_df = valid_orders(conform_schema(fact, "fact table", REQUIRED_COLUMNS))
    customers = _customer_features(
        materialize(valid_df.select(*REQUIRED_COLUMNS)), settings.horizon_days
    )
    customers = materialize(customers).withColumn("fold", F.lit(0))
    train_design = _design("training")
    models = fit_logistic(
        filter_not_null(customers, train_design.label),
        train_design,
        [0],
        settings.max_iterations,
        balanced=False,
    )
    scored_df = with_probability(customers, _design("current"), models, "prob_repeat")
    scored_df = with_probability(scored_df, _design("holdout"), models, "holdout_prob")
    holdout_prob = F.when(F.isnotnull("holdout_label"), F.col("holdout_prob")).alias(
        "holdout_prob"
    )
    return scored_df.select("customer_id", "prob_repeat", holdout_prob, "holdout_label")
