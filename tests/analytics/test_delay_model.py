"""Test the late-delivery model against a single-machine reference with the same objective."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from orderlens.analytics import delay
from orderlens.analytics.selection import open_orders
from orderlens.jobs import delay as jobs
from orderlens.plans import delay as plans
from orderlens.plans.inputs import fact_view
from orderlens.schema import (
    APPROVED_TS_COL,
    DELIVERED_TS_COL,
    ESTIMATED_DELIVERY_COL,
    PURCHASE_TS_COL,
)
from orderlens.session import materialize
from orderlens.sources.outputs import OutputFolder
from tests import brute_force
from tests.support import collect_sorted_rows


@pytest.fixture(scope="module")
def fact(spark, messy_dir):
    return materialize(fact_view(spark, messy_dir))


@pytest.fixture(scope="module")
def expected(fact) -> pd.DataFrame:
    """Return the feature rows in time order, with their fold and out-of-fold probability."""
    pdf = delay.delay_features(fact).toPandas()
    sort_cols = list(dict.fromkeys([PURCHASE_TS_COL, "order_id", *pdf.columns]))
    pdf = pdf.sort_values(sort_cols, na_position="first", ignore_index=True)
    pdf, fold_size = pdf.assign(fold=-1, prob_late=0.0), len(pdf) // 4
    for fold in range(3):
        start = len(pdf) - (3 - fold) * fold_size
        test_index = pdf.index[start : start + fold_size]
        pdf.loc[test_index, "prob_late"] = brute_force.DelayModel(pdf[:start]).score(
            pdf.loc[test_index]
        )
        pdf.loc[test_index, "fold"] = fold
    return pdf


def _reference_metrics(pdf: pd.DataFrame) -> list[float]:
    labels = pdf["late"].values
    scores = pdf["prob_late"].values.round(12)
    return [
        brute_force.roc_auc(labels, scores),
        brute_force.average_precision(labels, scores),
        *brute_force.precision_recall_f1(labels, scores >= 0.5),
    ]


def test_out_of_fold_scores_match_reference(
    spark, large_data_paths, messy_dir, expected
):
    actual = plans.delay_oof_scores(spark, messy_dir).toPandas().sort_values("position")
    assert actual["position"].tolist() == list(range(len(expected)))
    assert (
        actual[["fold", "late"]].values.tolist()
        == expected[["fold", "late"]].values.tolist()
    )
    assert actual["prob_late"].values == pytest.approx(
        expected["prob_late"].values, abs=1e-6
    )


def test_fold_metrics_match_reference(spark, messy_dir, expected):
    fold_metrics = [
        _reference_metrics(expected[expected["fold"] == fold]) for fold in range(3)
    ]
    actual = collect_sorted_rows(plans.delay_cv_folds(spark, messy_dir))
    assert [row[0] for row in actual] == ["0", "1", "2", "mean"]
    assert np.array([row[1:] for row in actual]) == pytest.approx(
        np.r_[fold_metrics, [np.mean(fold_metrics, 0)]]
    )


def test_pooled_confusion_matrices_match_reference(spark, messy_dir, expected):
    scored = expected[expected["fold"] >= 0]
    matrices = plans.delay_model_confusion(spark, messy_dir).collect()
    assert sorted(row.policy for row in matrices) == ["at_50", "best", "never_late"]
    for row in matrices:
        predicted_late = scored["prob_late"] >= (row.threshold or np.inf)
        expected_counts = np.bincount(2 * scored["late"] + predicted_late, minlength=4)
        assert [row.tn, row.fp, row.fn, row.tp] == expected_counts.tolist()


def test_pooled_calibration_matches_reference(spark, messy_dir, expected):
    scored = expected[expected["fold"] >= 0]
    bins = scored.groupby((scored["prob_late"] * 20).astype(int).clip(upper=19))
    expected_stats = bins.agg(
        {"late": ["size", "sum", "mean"], "prob_late": "mean"}
    ).reset_index()
    actual = plans.delay_calibration(spark, messy_dir).toPandas().sort_values("band")
    assert actual["band"].tolist() == list(range(20))
    totals = actual[["total_rows", "total_late_rows"]].values.tolist()
    assert totals == [[len(scored), scored["late"].sum()]] * 20
    columns = ["band", "scored_rows", "late_rows", "late_rate", "mean_prob_late"]
    assert actual.dropna()[columns].values == pytest.approx(
        expected_stats.values, abs=1e-6
    )


@pytest.mark.parametrize("levels", [5, 5000])
def test_fit_converges_for_low_and_high_cardinality(spark, levels):
    rng = np.random.default_rng(levels)
    num_rows = 10_000
    pdf = pd.DataFrame({name: rng.normal(size=num_rows) for name in delay.NUMERIC})
    category = np.arange(num_rows) % levels
    pdf["dominant_category"] = category.astype(str)
    pdf["customer_state"] = (category % 5 + rng.integers(3, size=num_rows)).astype(str)
    pdf["late"] = (
        pdf["items"] + category % 2 + rng.logistic(size=num_rows) > 2
    ).astype("int32")
    terms = delay.DelayModel.fit(spark.createDataFrame(pdf)).terms
    weights = terms.toPandas().set_index("term")["weight"]

    numeric = pdf[list(delay.NUMERIC)]
    dense = ((numeric - numeric.mean()) / numeric.std(ddof=0)).assign(intercept=1)
    categorical_terms = [f"{name}=" + pdf[name] for name in delay.CATEGORICAL]
    margins = dense @ weights[dense.columns] + sum(
        term.map(weights) for term in categorical_terms
    )
    sample_weights = num_rows / (2 * pdf.groupby("late")["late"].transform("size"))
    residuals = sample_weights * (1 / (1 + np.exp(-margins)) - pdf["late"])
    gradient = pd.concat(
        [
            dense.T @ residuals,
            *(residuals.groupby(term).sum() for term in categorical_terms),
        ]
    )
    gradient = gradient.add(weights.drop("intercept"), fill_value=0)
    assert len(weights) == levels + 14 and np.linalg.norm(gradient) < 1e-3


def test_job_returns_pooled_metrics_and_writes_tables(
    spark, messy_dir, expected, tmp_path
):
    actual = jobs.delay_model_job(spark, messy_dir, str(tmp_path)).first()
    scored = expected[expected["fold"] >= 0]
    f1_scores = [
        brute_force.precision_recall_f1(
            scored["late"], scored["prob_late"] >= step / 20
        )[2]
        for step in range(1, 20)
    ]
    best_threshold = (np.argmax(f1_scores) + 1) / 20
    expected_metrics = [
        len(expected),
        expected["late"].mean(),
        *_reference_metrics(scored)[:2],
        best_threshold,
    ]
    assert list(actual) == pytest.approx(expected_metrics)
    out = OutputFolder(spark, str(tmp_path))
    num_curve_points = scored["prob_late"].round(12).nunique()
    row_counts = {
        "predictions_oof": len(expected),
        "cv_folds": 3,
        "cv_mean": 1,
        "confusion_matrices": 3,
    }
    row_counts |= {"charts/roc_pr_curves": num_curve_points}
    assert {name: out.count_csv_rows(name) for name in row_counts} == row_counts


def test_saved_model_has_optimal_weights(spark, messy_dir, expected, tmp_path):
    terms = jobs.delay_model_weights(spark, messy_dir, str(tmp_path))
    expected_weights = brute_force.DelayModel(expected).weights().to_dict()
    assert dict(terms.select("term", "weight").collect()) == pytest.approx(
        expected_weights, abs=1e-6
    )
    reloaded = jobs.load_model(OutputFolder(spark, str(tmp_path))).terms
    assert collect_sorted_rows(reloaded, *terms.columns) == collect_sorted_rows(terms)


def test_open_order_scores_match_reference_and_preserve_null_customer_state(
    spark, messy_dir, fact, expected
):
    features = delay.with_features(open_orders(fact)).toPandas()
    expected_scores = brute_force.DelayModel(expected).score(features)
    actual = jobs.open_order_risk(spark, messy_dir).toPandas()
    assert np.sort(actual["prob_late"]) == pytest.approx(
        np.sort(expected_scores), abs=1e-6
    )
    assert (
        actual["customer_state"].isna().sum()
        == features["customer_state"].isna().sum()
        > 0
    )


def test_missing_optional_columns_use_defaults(fact):
    minimal_df = fact.drop(
        APPROVED_TS_COL, "items", "payment_value", "dominant_category", "customer_state"
    )
    features = delay.delay_features(minimal_df)
    terms = delay.DelayModel.fit(features).terms.select("term", "weight")
    expected_weights = brute_force.DelayModel(features.toPandas()).weights().to_dict()
    assert dict(terms.collect()) == pytest.approx(expected_weights, abs=1e-6)
    assert {"dominant_category=Otros", "customer_state=NA"} < set(expected_weights)


def test_single_class_input_returns_null_scores(fact):
    on_time_df = fact.withColumn(DELIVERED_TS_COL, F.col(ESTIMATED_DELIVERY_COL))
    scores = delay.out_of_fold_scores(on_time_df).select("fold", "prob_late").distinct()
    assert collect_sorted_rows(scores) == [(-1, 0.0), (0, None), (1, None), (2, None)]


def test_jobs_handle_empty_input(spark, empty_dir):
    assert collect_sorted_rows(jobs.delay_model_job(spark, empty_dir)) == [
        (0, None, None, 0.0, 0.05)
    ]
    assert jobs.delay_model_weights(spark, empty_dir).isEmpty()
    assert jobs.open_order_risk(spark, empty_dir).isEmpty()


def test_roc_auc_beats_random_baseline_on_every_fold(spark, sample_dir):
    assert all(
        row.roc_auc > 0.6 for row in plans.delay_cv_folds(spark, sample_dir).collect()
    )
