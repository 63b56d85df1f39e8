"""Test the repeat-purchase model against a single-machine reference with the same objective."""

import numpy as np
import pandas as pd
import pytest

from orderlens.jobs.segments import repeat_purchase_model_job
from orderlens.plans.inputs_sql import VALID_ROWS
from orderlens.sources.outputs import OutputFolder
from tests import brute_force
from tests.support import connect_duckdb

HORIZON = pd.Timedelta(days=90)


def _features_and_labels_at(
    purchases: pd.DataFrame, cutoff: pd.Timestamp
) -> tuple[pd.DataFrame, np.ndarray]:
    history = purchases[purchases["bought"] <= cutoff].groupby("customer_id")
    recency = (cutoff + pd.Timedelta(days=1) - history["bought"].max()).dt.days
    features = pd.concat(
        [recency, history["order_id"].nunique(), history["paid"].sum()], axis=1
    )
    design_matrix = np.log1p(features.clip(lower=0))
    design_matrix.insert(0, "intercept", 1.0)
    future_buyers = purchases[
        purchases["bought"].between(cutoff, cutoff + HORIZON, "right")
    ]["customer_id"]
    return design_matrix, np.array(design_matrix.index.isin(future_buyers), int)


@pytest.mark.parametrize("shop", ["sample_dir", "messy_dir"])
def test_scores_and_holdout_metrics_match_reference(request, spark, tmp_path, shop):
    data_dir = request.getfixturevalue(shop)
    columns = "customer_id, order_id, order_purchase_timestamp bought, payment_value::DOUBLE paid"
    purchases = (
        connect_duckdb(data_dir)
        .sql(f"WITH {VALID_ROWS} SELECT {columns} FROM valid")
        .df()
    )
    (x_train, y_train), (x_holdout, y_holdout), (x_current, _) = (
        _features_and_labels_at(purchases, purchases["bought"].max() - offset * HORIZON)
        for offset in (2, 1, 0)
    )
    weights = brute_force.fit_logistic_weights(x_train.values, y_train, balanced=False)
    current_probs, holdout_probs = (
        1 / (1 + np.exp(-x @ weights)) for x in (x_current, x_holdout)
    )
    expected = pd.concat(
        [current_probs, holdout_probs, pd.Series(y_holdout, x_holdout.index)], axis=1
    ).reset_index()

    actual = repeat_purchase_model_job(spark, data_dir, str(tmp_path)).orderBy(
        "customer_id"
    )
    expected_approx = pytest.approx(
        expected.astype(float).values, abs=1e-6, nan_ok=True
    )
    assert actual.toPandas().values == expected_approx
    metrics = (
        OutputFolder(spark, str(tmp_path))
        .read("repeat_purchase_metrics", "csv")
        .first()
    )
    scores = holdout_probs.values.round(12)
    expected_metrics = brute_force.roc_auc(
        y_holdout, scores
    ), brute_force.average_precision(y_holdout, scores)
    assert list(map(float, metrics[2:])) == pytest.approx(
        [*expected_metrics, y_holdout.mean()]
    )


def test_insufficient_training_history_returns_null_scores(
    spark, seven_orders_dir, empty_dir
):
    actual = repeat_purchase_model_job(spark, seven_orders_dir).collect()
    assert {(row.prob_repeat, row.holdout_prob) for row in actual} == {(None, None)}
    assert repeat_purchase_model_job(spark, empty_dir).isEmpty()
