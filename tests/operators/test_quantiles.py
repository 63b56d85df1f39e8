"""Quantiles and histograms match NumPy regardless of the execution strategy."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderlens.operators import quantiles
from orderlens.operators.histogram import histogram
from orderlens.session import create_local_df
from tests.support import collect_sorted_rows

FRACTIONS = [0, 0.01, 0.5, 0.95, 1]


def _samples() -> dict[str | None, np.ndarray]:
    rng = np.random.default_rng(3)
    return {
        "normal": rng.normal(size=700),
        "one far outlier": np.r_[rng.random(500), 1e15],
        "mostly one value": np.r_[np.ones(400), 1 + rng.normal(size=60) * 1e-9, 50],
        "constant": np.full(30, -2.5),
        "zeros of both signs": np.array([0.0, -0.0] * 10 + [1.0]),
        None: np.array([4.0]),
    }


@pytest.mark.parametrize("limit", [5, 10_000])
def test_grouped_quantiles_match_numpy(spark, monkeypatch, limit):
    monkeypatch.setattr(quantiles, "MAX_VALUES_PER_TASK", limit)
    samples = _samples()
    rows = [
        (name, value) for name, values in samples.items() for value in values.tolist()
    ]
    rows += [("normal", None), ("normal", float("nan")), ("without values", None)]
    df = create_local_df(spark, rows, "name string, x double")
    actual = dict(quantiles.exact_quantiles(df, "x", FRACTIONS, by=["name"]).collect())
    assert actual.keys() == samples.keys()
    for name, values in samples.items():
        assert actual[name] == pytest.approx(np.quantile(values, FRACTIONS), rel=1e-14)


def test_column_quantiles_interpolate_and_handle_all_null_columns(spark):
    df = create_local_df(
        spark, [(value, None) for value in (1, 2, 3, 10)], "a int, b double"
    )
    actual = quantiles.column_quantiles(df, ["a", "b"], [0.5, 0.95])
    assert actual == {"a": pytest.approx([2.5, 8.95]), "b": [None, None]}


def test_histograms_match_numpy_including_values_on_bin_edges(spark):
    values = (np.arange(301) / 10).tolist()
    df = create_local_df(spark, [(value,) for value in values], "x double")
    measures = {"spread": F.col("x") / 7, "constant": F.lit(5), "absent": F.lit(None)}
    actual = collect_sorted_rows(histogram(df, measures, 30))
    assert {row[0] for row in actual} == {"spread", "constant"}
    for name, sample in {"spread": np.array(values) / 7, "constant": [5] * 301}.items():
        counts, edges = np.histogram(sample, 30)
        expected = list(zip(range(30), edges[:-1], edges[1:], counts))
        assert [row[1:] for row in actual if row[0] == name] == expected


def test_cumulative_quantiles_match_numpy(spark):
    samples = {
        f"x{i}": np.resize(values, 600) for i, values in enumerate(_samples().values())
    }
    rows = [(i % 3, *row) for i, row in enumerate(np.column_stack([*samples.values()]))]
    columns_ddl = ", ".join(f"{name} double" for name in samples)
    df = create_local_df(spark, rows, f"block int, {columns_ddl}")
    actual = quantiles.cumulative_quantiles(
        df, list(samples), FRACTIONS, df["block"], 3
    )
    for last_block, quantiles_by_column in enumerate(actual):
        for name, values in samples.items():
            expected = np.quantile(values[np.arange(600) % 3 <= last_block], FRACTIONS)
            assert quantiles_by_column[name] == pytest.approx(expected, rel=1e-12)
