"""Feature drift: exact distances between the training and scoring distributions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.numbers import as_double, constant, safe_ratio
from orderlens.operators.ordering import running_totals
from orderlens.session import create_local_df

_SIDES = ("train", "scored")


def feature_drift(
    df: DataFrame,
    numeric: Sequence[str],
    categorical: Sequence[str],
    scopes: Mapping[str, tuple[Sequence[int], Sequence[int]]],
) -> DataFrame:
    """Compute drift per scope and feature. A scope lists its training and scored `block` values.

    `distance` is the Kolmogorov-Smirnov statistic for numeric features and the total variation
    distance for categorical ones. `unseen_share` is the fraction of scored values outside the
    training range or categories. Both ignore nulls, and are null unless both sides have values.
    """
    totals = running_totals(
        _value_counts(df, numeric, categorical, scopes),
        ["number", "text"],
        _SIDES,
        by=["scope", "feature"],
    )
    is_numeric = F.col("feature").isin(*numeric)
    train_count = F.col("train")
    running_train = F.col("running_train")
    pmfs = [safe_ratio(side, f"total_{side}") for side in _SIDES]
    cdfs = [safe_ratio(f"running_{side}", f"total_{side}") for side in _SIDES]
    ks_statistic = F.max(F.abs(cdfs[0] - cdfs[1]))
    distance = F.when(is_numeric, ks_statistic).otherwise(
        F.sum(F.abs(pmfs[0] - pmfs[1])) / 2
    )
    is_out_of_range = (running_train == 0) | (running_train == F.col("total_train"))
    unseen = F.when(
        (train_count == 0) & (~is_numeric | is_out_of_range), F.col("scored")
    ).otherwise(0)
    metrics = totals.groupBy("scope", "feature").agg(
        *(F.sum(f"{side}_rows").alias(f"{side}_rows") for side in _SIDES),
        *(
            (F.sum(f"{side}_rows") - F.sum(side)).alias(f"{side}_nulls")
            for side in _SIDES
        ),
        distance.alias("distance"),
        F.when(
            F.sum(train_count) > 0, safe_ratio(F.sum(unseen), F.sum("scored"))
        ).alias("unseen_share"),
    )
    scope_features = [
        (scope, feature) for scope in scopes for feature in (*numeric, *categorical)
    ]
    scope_features_df = create_local_df(
        df.sparkSession, scope_features, "scope string, feature string"
    )
    count_columns = [f"{side}_{kind}" for side in _SIDES for kind in ("rows", "nulls")]
    return scope_features_df.join(metrics, scope_features_df.columns, "left").fillna(
        0, count_columns
    )


def _value_counts(
    df: DataFrame,
    numeric: Sequence[str],
    categorical: Sequence[str],
    scopes: Mapping[str, tuple[Sequence[int], Sequence[int]]],
) -> DataFrame:
    """Count each side's rows per scope, feature and value, reusing block counts across scopes."""
    null_double = F.lit(None).cast("double")
    null_string = F.lit(None).cast("string")
    values = [(name, as_double(name), null_string) for name in numeric]
    values += [(name, null_double, F.col(name)) for name in categorical]
    feature_structs = [
        F.struct(
            F.lit(name).alias("feature"), number.alias("number"), text.alias("text")
        )
        for name, number, text in values
    ]
    scopes_by_block: dict[int, list[dict]] = {}
    for scope, sides in scopes.items():
        for side, blocks in zip(_SIDES, sides, strict=True):
            for block in blocks:
                scopes_by_block.setdefault(block, []).append(
                    {"scope": scope, "side": side}
                )
    scope_lookup = constant(
        scopes_by_block, "map<string, array<struct<scope: string, side: string>>>"
    )
    has_value = (F.isnotnull("number") | F.isnotnull("text")).cast("long")
    side_counts = {
        s: F.when(F.col("side") == s, F.col("count")).otherwise(0) for s in _SIDES
    }
    return (
        df.select("block", F.inline(F.array(*feature_structs)))
        .groupBy("block", "feature", "number", "text")
        .count()
        .select(
            "*", F.inline(F.try_element_at(scope_lookup, F.col("block").cast("string")))
        )
        .groupBy("scope", "feature", "number", "text")
        .agg(
            *(F.sum(count).alias(f"{side}_rows") for side, count in side_counts.items())
        )
        .withColumns({side: F.col(f"{side}_rows") * has_value for side in _SIDES})
    )
