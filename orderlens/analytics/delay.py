"""Late-delivery classifier: feature engineering, time-series cross-validation and scoring.

To avoid leakage, features use only information available before delivery, and each fold is scored
with preprocessing and weights fitted only on earlier orders.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.analytics.selection import delivered_orders, open_orders
from orderlens.functions.numbers import as_double, constant, safe_ratio
from orderlens.functions.orders import is_late, purchase_month
from orderlens.functions.times import calendar_part, elapsed
from orderlens.operators.drift import feature_drift
from orderlens.operators.joins import lookup_join
from orderlens.operators.logistic import (
    Coefficients,
    Design,
    fit_logistic,
    with_probability,
)
from orderlens.operators.ordering import with_position
from orderlens.operators.preprocessing import (
    Levels,
    Scaling,
    Scalings,
    fit_levels,
    fit_scalings,
    one_hot,
    standard_scale,
)
from orderlens.schema import (
    APPROVED_TS_COL,
    DEFAULT_CATEGORY,
    DEFAULT_STATE,
    DELIVERED_TS_COL,
    ESTIMATED_DELIVERY_COL,
    PURCHASE_TS_COL,
    conform_schema,
    add_missing_columns,
)
from orderlens.session import (
    drop_materialized,
    ensure_materialized,
    run_in_parallel,
    materialize,
    scratch_scope,
    create_local_df,
)
from orderlens.settings import DelaySettings

REQUIRED_COLUMNS = (
    "order_id",
    "order_status",
    PURCHASE_TS_COL,
    ESTIMATED_DELIVERY_COL,
    DELIVERED_TS_COL,
)

# Model features.
NUMERIC = (
    "promised_lead_time_days",
    "time_to_approve_hours",
    "items",
    "payment_value",
    "dow",
    "hour",
)
CATEGORICAL = ("dominant_category", "customer_state")
# Fact columns used to derive the label and features.
SOURCE_COLUMNS = (
    *REQUIRED_COLUMNS,
    APPROVED_TS_COL,
    "items",
    "payment_value",
    *CATEGORICAL,
)

DESIGN = Design("late", NUMERIC, tuple(f"{name}_slot" for name in CATEGORICAL))


def with_features(fact: DataFrame) -> DataFrame:
    """Add model features to fact rows, delivered or not. Missing source columns get defaults."""
    defaults = {
        APPROVED_TS_COL: F.lit(None).cast("timestamp_ntz"),
        "items": F.lit(None),
        "payment_value": F.lit(None),
        "dominant_category": F.lit(DEFAULT_CATEGORY),
        "customer_state": F.lit(DEFAULT_STATE),
    }
    return add_missing_columns(fact, defaults).withColumns(
        {
            "promised_lead_time_days": elapsed(
                PURCHASE_TS_COL, ESTIMATED_DELIVERY_COL, "days"
            ),
            "time_to_approve_hours": elapsed(PURCHASE_TS_COL, APPROVED_TS_COL, "hours"),
            "items": as_double("items"),
            "payment_value": as_double("payment_value"),
            "dow": as_double(calendar_part(PURCHASE_TS_COL, "weekday")),
            "hour": as_double(calendar_part(PURCHASE_TS_COL, "hour")),
        }
    )


def delay_features(fact: DataFrame) -> DataFrame:
    """Return the delivered fact rows with the `late` label and model features."""
    delivered = delivered_orders(conform_schema(fact, "fact table", REQUIRED_COLUMNS))
    label = is_late().cast("int").alias("late")
    return with_features(delivered).select(
        "order_id", PURCHASE_TS_COL, purchase_month(), label, *NUMERIC, *CATEGORICAL
    )


def late_rate_by_level(features: DataFrame) -> DataFrame:
    """Compute the late rate and lift by category, state, weekday, hour and promised lead time."""
    levels = {
        "dominant_category": F.col("dominant_category"),
        "customer_state": F.col("customer_state"),
        "dow": F.col("dow").cast("int"),
        "hour": F.col("hour").cast("int"),
        "promised_days": F.floor("promised_lead_time_days"),
    }
    counts = materialize(
        features.withColumns(
            {name: value.cast("string") for name, value in levels.items()}
        )
        .unpivot("late", list(levels), "feature", "level")
        .groupBy("feature", "level")
        .agg(F.count("*").alias("order_rows"), F.sum("late").alias("late_rows"))
    )
    overall_rate = counts.agg(
        safe_ratio(F.sum("late_rows"), F.sum("order_rows"))
    ).scalar()
    rates = counts.withColumn("late_rate", safe_ratio("late_rows", "order_rows"))
    return rates.withColumn("lift", safe_ratio("late_rate", overall_rate))


def carrier_risk_score_counts(quotes: DataFrame, orders: DataFrame) -> DataFrame:
    """Join carriers' late-risk scores to the observed counts of late and on-time deliveries.

    Orders are pre-aggregated so that duplicate orders and quotes do not cause join fan-out.
    """
    outcomes = delivered_orders(orders).groupBy("order_id")
    outcomes = outcomes.agg(
        F.count_if(is_late()).alias("positives"),
        F.count_if(~is_late()).alias("negatives"),
    )
    scores = quotes.select("order_id", "carrier", F.col("late_risk").alias("score"))
    valid_scores = scores.where(F.isnotnull("score") & ~F.isnan("score"))
    return lookup_join(valid_scores, outcomes, ["order_id"], "inner").drop("order_id")


def _fit_folds(
    train: DataFrame, num_folds: int, max_iterations: int
) -> tuple[Scalings, Levels, list[Coefficients | None]]:
    """Fit preprocessing and a model per fold. Each row is used from its `first_fold` onward."""
    first_fold = F.col("first_fold")
    scalings, levels = run_in_parallel(
        train.sparkSession,
        lambda: fit_scalings(train, NUMERIC, first_fold, num_folds),
        lambda: fit_levels(train, CATEGORICAL, first_fold, num_folds),
    )
    by_fold = train.withColumn(
        "fold", F.explode(F.sequence(first_fold, F.lit(num_folds - 1)))
    )
    preprocessed = one_hot(standard_scale(by_fold, scalings), levels)
    return (
        scalings,
        levels,
        fit_logistic(preprocessed, DESIGN, levels.widths, max_iterations),
    )


@dataclass(frozen=True)
class ExpandingFolds:
    """A time-ordered split into an initial training block and equal-sized validation folds."""

    rows: DataFrame
    """Feature rows with `position` and `fold`, which is -1 for the initial training block."""
    starts: tuple[int, ...]
    """Start position of each fold. All earlier rows form that fold's training set."""

    @classmethod
    def of(cls, features: DataFrame, num_folds: int) -> ExpandingFolds:
        """Split by row count, using all columns as tie-breakers so the split is deterministic."""
        sort_prefix = [PURCHASE_TS_COL, "order_id"]
        sort_keys = sort_prefix + [
            name for name in features.columns if name not in sort_prefix
        ]
        indexed, row_count = with_position(
            unsorted := ensure_materialized(features), sort_keys
        )
        drop_materialized(unsorted)
        fold_size = row_count // (num_folds + 1)
        starts = tuple(
            row_count - (num_folds - fold) * fold_size for fold in range(num_folds)
        )
        fold = sum((F.col("position") >= start).cast("int") for start in starts) - 1
        return cls(indexed.withColumn("fold", fold), starts)

    def training_rows(self) -> DataFrame:
        """Return all training rows, with `first_fold` as the earliest fold that uses each row."""
        train = self.rows.where(F.col("position") < self.starts[-1])
        return train.withColumn("first_fold", F.col("fold") + 1).drop("fold")

    def validation_rows(self) -> DataFrame:
        """Return the rows of all validation folds, excluding the initial training block."""
        return self.rows.where(F.col("fold") >= 0)

    def scaled_features(self) -> DataFrame:
        """Impute and standardise each fold's numeric features using its training statistics."""
        train = self.training_rows()
        num_folds = len(self.starts)
        scalings = fit_scalings(train, NUMERIC, F.col("first_fold"), num_folds)
        return standard_scale(self.validation_rows(), scalings).select(
            "position", "fold", *NUMERIC
        )

    def indicators(self) -> DataFrame:
        """Return each fold's one-hot vectors in sparse form, as `width` and `active_slots`."""
        train = self.training_rows()
        num_folds = len(self.starts)
        levels = fit_levels(train, CATEGORICAL, F.col("first_fold"), num_folds)
        return one_hot(self.validation_rows(), levels).select(
            "position",
            "fold",
            F.get(F.lit(levels.widths), "fold").alias("width"),
            F.array_compact(F.array(*DESIGN.slots)).alias("active_slots"),
        )

    def out_of_fold_scores(self, max_iterations: int) -> DataFrame:
        """Predict `prob_late` for each row using its fold's model.

        It is 0 for the unscored initial block, and null if a class is missing from the training set.
        """
        scalings, levels, models = _fit_folds(
            self.training_rows(), len(self.starts), max_iterations
        )
        preprocessed = one_hot(standard_scale(self.rows, scalings), levels)
        scored = with_probability(preprocessed, DESIGN, models, "prob_late")
        probability = F.when(F.col("fold") >= 0, F.col("prob_late")).otherwise(0.0)
        return scored.select(
            "position",
            "order_id",
            "month",
            "late",
            "fold",
            probability.alias("prob_late"),
        )


def out_of_fold_scores(
    fact: DataFrame, settings: DelaySettings = DelaySettings()
) -> DataFrame:
    """Score each delivered order in a fact table with a model trained on earlier orders."""
    folds = ExpandingFolds.of(delay_features(fact), settings.folds)
    return folds.out_of_fold_scores(settings.max_iterations)


def materialize_source_columns(fact: DataFrame) -> DataFrame:
    """Materialize the model's source columns once for reuse in training and scoring."""
    return materialize(
        fact.select(*(name for name in fact.columns if name in SOURCE_COLUMNS))
    )


def input_drift(
    fact: DataFrame, settings: DelaySettings = DelaySettings()
) -> DataFrame:
    """Measure feature drift for each fold and for open orders, relative to their training data."""
    fact = materialize_source_columns(fact)
    num_folds = settings.folds
    delivered_features = ExpandingFolds.of(delay_features(fact), num_folds).rows
    open_features = with_features(open_orders(fact)).withColumn(
        "fold", F.lit(num_folds)
    )
    columns = [F.col("fold").alias("block"), *NUMERIC, *CATEGORICAL]
    scope_names = [*map(str, range(num_folds)), "open"]
    scopes = {
        name: (range(-1, block), [block]) for block, name in enumerate(scope_names)
    }
    features = delivered_features.select(columns).union(open_features.select(columns))
    return feature_drift(features, NUMERIC, CATEGORICAL, scopes)


class DelayModel:
    """A fitted model stored as one row per term; empty if the training set is missing a class.

    Only the few numeric terms and imputation levels are collected. Level weights are joined in.
    """

    SCHEMA = """term string, feature string, level string, is_most_frequent boolean,
        fill_value double, center double, scale double, weight double"""

    def __init__(self, terms: DataFrame) -> None:
        self.terms = terms
        driver_terms = terms.where(F.isnull("level") | F.col("is_most_frequent"))
        self._by_feature = {row.feature: row for row in driver_terms.collect()}

    @classmethod
    def fit(
        cls, features: DataFrame, settings: DelaySettings = DelaySettings()
    ) -> DelayModel:
        """Fit on all rows of `delay_features`."""
        spark = features.sparkSession
        first_fold = F.lit(0).alias("first_fold")
        with scratch_scope() as retain:
            train = materialize(
                features.select("late", *NUMERIC, *CATEGORICAL, first_fold)
            )
            scalings, levels, (model,) = _fit_folds(train, 1, settings.max_iterations)
            if model is None:
                return cls(create_local_df(spark, [], cls.SCHEMA))
            dense_terms = [("intercept", *[None] * 6, model.intercept)] + [
                (name, name, None, None, *astuple(scalings[name][0]), weight)
                for name, weight in zip(NUMERIC, model.numeric, strict=True)
                if scalings[name][0]
            ]
            fill_values = constant(levels.fills, "map<string, array<string>>")
            categorical_terms = levels.table.select(
                F.concat_ws("=", "feature", "level").alias("term"),
                "feature",
                "level",
                (F.col("level") == fill_values[F.col("feature")][0]).alias(
                    "is_most_frequent"
                ),
                F.get(constant(model.slots, "array<double>"), "slot").alias("weight"),
            )
            terms = create_local_df(spark, dense_terms, cls.SCHEMA).coalesce(1)
            return cls(
                retain(terms.unionByName(categorical_terms, allowMissingColumns=True))
            )

    def score(self, fact: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Return the `keep` columns and predicted `prob_late`, which is null for an empty model."""
        if not (terms := self._by_feature):
            return fact.select(*keep, F.lit(None).cast("double").alias("prob_late"))
        numeric_terms = [terms[name] for name in NUMERIC if name in terms]
        scalings = {
            t.feature: [Scaling(t.fill_value, t.center, t.scale)] for t in numeric_terms
        }
        fill_values = {
            name: [terms[name].level] for name in CATEGORICAL if name in terms
        }
        levels = Levels(self.terms.withColumn("fold", F.lit(0)), fill_values)
        design = Design(
            "late", [*scalings, *(f"{name}_weight" for name in fill_values)]
        )
        weights = [term.weight for term in numeric_terms] + [1.0] * len(fill_values)
        model = Coefficients(terms[None].weight, tuple(weights))

        features = with_features(fact.withColumn("_kept", F.struct(*keep))).withColumn(
            "fold", F.lit(0)
        )
        preprocessed = one_hot(standard_scale(features, scalings), levels, "weight")
        scored = with_probability(preprocessed, design, [model], "prob_late")
        return scored.select("_kept.*", "prob_late")
