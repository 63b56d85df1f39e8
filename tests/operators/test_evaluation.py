"""Tests for classification metrics against hand-computed values."""

import math

import pytest

from orderlens.operators import evaluation
from orderlens.session import create_local_df
from tests.support import collect_sorted_rows


def _labelled_scores(spark, rows):
    return evaluation.labelled_scores(
        create_local_df(spark, rows, "label int, p double"), "label", "p"
    )


@pytest.fixture
def four(spark):
    return _labelled_scores(
        spark, [(0, 0.1), (0, 0.4), (1, 0.35), (1, 0.8), (1, None), (0, math.nan)]
    )


def test_ranking_quality(four):
    actual = evaluation.ranking_quality(evaluation.curve_points(four)).first()
    assert tuple(actual) == pytest.approx((4, 2, 0.75, 5 / 6))


def test_confusion_matrix_and_alert_policies(four):
    assert tuple(evaluation.confusion_matrix(four, 0.5).first()) == (
        2,
        0,
        1,
        1,
        1.0,
        0.5,
        2 / 3,
    )
    assert collect_sorted_rows(
        evaluation.alert_policies(four), "policy", "threshold", "tp", "f1"
    ) == [
        ("at_50", 0.5, 1, 2 / 3),
        ("best", 0.15, 2, 0.8),
        ("never_late", None, 0, 0.0),
    ]


def test_threshold_sweep_handles_boundary_and_out_of_range_scores(spark):
    thresholds = [step / 20 for step in range(1, 20)]
    adjacent_scores = [
        math.nextafter(threshold, direction)
        for threshold in thresholds
        for direction in (0, 1)
    ]
    scores = [*thresholds, *adjacent_scores, -3.0, 7.0, math.inf]
    sweep_df = evaluation.threshold_sweep(
        _labelled_scores(spark, [(1, score) for score in scores])
    )
    expected = [
        (threshold, sum(score >= threshold for score in scores))
        for threshold in thresholds
    ]
    assert collect_sorted_rows(sweep_df, "threshold", "tp") == expected


def test_roc_auc_is_null_for_single_class(spark):
    points = evaluation.curve_points(_labelled_scores(spark, [(0, 0.2), (0, 0.2)]))
    assert tuple(evaluation.ranking_quality(points).first()) == (2, 0, None, 0.0)


def test_calibration_matches_hand_computed_values(spark):
    rows = [(0.0, 0, 1), (0.2, 1, 2), (0.25, 1, 1), (1.0, 2, 0)]
    counts_df = create_local_df(
        spark, rows, "score double, positives long, negatives long"
    )
    assert collect_sorted_rows(evaluation.calibration(counts_df, bands=4)) == [
        pytest.approx((0, 0.0, 0.25, 4, 1, 0.15, 0.25, -0.1, 8, 4)),
        (1, 0.25, 0.5, 2, 1, 0.25, 0.5, -0.25, 8, 4),
        (2, 0.5, 0.75, 0, 0, None, None, None, 8, 4),
        (3, 0.75, 1.0, 2, 2, 1.0, 1.0, 0.0, 8, 4),
    ]
