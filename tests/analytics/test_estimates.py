"""Test that the approximate reports stay within their documented error bounds."""

import math
from collections import Counter

import pytest

from orderlens.plans import estimates
from orderlens.plans.inputs_sql import VALID_ROWS
from orderlens.plans.segments_sql import CUSTOMER_RFM
from tests.support import connect_duckdb


@pytest.fixture(params=["sample_dir", "messy_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def _fetch_valid_rows(data_dir: str, columns: str) -> list[tuple]:
    return (
        connect_duckdb(data_dir)
        .sql(f"WITH {VALID_ROWS} SELECT {columns} FROM valid")
        .fetchall()
    )


def _assert_within_rank_error(
    values: list[float], probabilities: list[float], quantiles: list[float]
) -> None:
    sorted_values, count = sorted(values), len(values)
    for probability, estimate in zip(probabilities, quantiles, strict=True):
        min_rank = max(1, math.floor((probability - 0.001) * count))
        max_rank = min(count, math.ceil((probability + 0.001) * count) + 1)
        assert sorted_values[min_rank - 1] <= estimate <= sorted_values[max_rank - 1]


def test_active_customers(spark, data_dir):
    rows = _fetch_valid_rows(
        data_dir, "year(month) * 12 + month(month), order_id, customer_id"
    )
    actual = estimates.approx_active_customers(spark, data_dir).collect()
    assert len(actual) == len({row[0] for row in rows})
    for month, *approx_counts in actual:
        month_index = month.year * 12 + month.month
        for approx_count, (col_index, window_months) in zip(
            approx_counts, [(1, 1), (2, 1), (2, 3), (2, math.inf)]
        ):
            exact_count = len(
                {
                    row[col_index]
                    for row in rows
                    if 0 <= month_index - row[0] < window_months
                }
                - {None}
            )
            assert approx_count == pytest.approx(exact_count, rel=0.05, abs=2)


def test_lead_time_quantiles(spark, data_dir):
    lead_times = _fetch_valid_rows(data_dir, "strftime(month, '%Y-%m'), lead_time")
    rows = [
        (row_period, days)
        for month, days in lead_times
        if days is not None
        for row_period in (month, "all")
    ]
    actual = estimates.approx_lead_time_quantiles(spark, data_dir).collect()
    assert {row.period for row in actual} == {period for period, _ in rows}
    for period, count, *quantiles in actual:
        values = [days for row_period, days in rows if row_period == period]
        assert count == len(values)
        _assert_within_rank_error(values, [0.5, 0.95, 0.99], quantiles)


def test_rfm_quantiles(spark, data_dir):
    exact_rfm = connect_duckdb(data_dir).sql(CUSTOMER_RFM)
    columns = dict(zip(exact_rfm.columns, zip(*exact_rfm.fetchall())))
    actual = estimates.approx_rfm_cuts(spark, data_dir).collect()
    assert {row.feature for row in actual} == set(columns) - {"customer_id"}
    for feature, count, *quantiles in actual:
        assert count == len(columns[feature])
        _assert_within_rank_error(
            columns[feature], [0.01, 0.25, 0.5, 0.75, 0.99], quantiles
        )


def test_top_products(spark, data_dir):
    sold_items = connect_duckdb(data_dir).sql(
        "SELECT product_id FROM order_items WHERE product_id NOT NULL"
    )
    units = Counter(product for (product,) in sold_items.fetchall())
    top_products = estimates.approx_top_products(spark, data_dir).collect()
    actual = {row.product_id: row for row in top_products}
    assert {
        product for product in units if units[product] >= 0.005 * units.total()
    } <= set(actual)
    for product, row in actual.items():
        assert (
            row.total_units == units.total() and units[product] >= 0.004 * units.total()
        )
        assert row.units == pytest.approx(units[product], abs=0.001 * units.total())
