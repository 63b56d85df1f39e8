"""Test that the optional preparation steps can be enabled independently and are idempotent."""

import pytest
from pyspark.sql import functions as F

from orderlens.analytics import prepare
from orderlens.schema import DELIVERED_TS_COL, ORDER_TIMESTAMP_COLUMNS
from orderlens.settings import PreparationSettings
from orderlens.sources.tables import read_shop
from tests.support import at, collect_sorted_rows


@pytest.fixture(scope="module")
def shop(spark, messy_dir):
    return read_shop(spark, messy_dir)


def _column_values(shop) -> dict[str, list[str]]:
    columns = shop.orders.toArrow().to_pydict() | shop.products.toArrow().to_pydict()
    return {name: sorted(map(repr, values)) for name, values in columns.items()}


@pytest.mark.parametrize(
    "switch, changed",
    [
        ("shift_dates", set(ORDER_TIMESTAMP_COLUMNS)),
        ("recode_categories", {"product_category_name"}),
        ("reassign_customers", {"customer_id"}),
        ("cancel_orders", {"order_status", DELIVERED_TS_COL}),
    ],
)
def test_each_flag_changes_only_its_target_columns(shop, switch, changed):
    baseline = _column_values(prepare.prepare_shop(shop))
    actual = _column_values(
        prepare.prepare_shop(shop, PreparationSettings(**{switch: True}))
    )
    assert list(actual) == list(baseline)
    assert {name for name in baseline if baseline[name] != actual[name]} == changed


def test_shift_dates_aligns_to_target_date_and_is_idempotent(shop):
    shifted = prepare.shift_dates(shop.orders, "2020-02-01")
    assert shifted.agg(F.max(DELIVERED_TS_COL)).first()[0] == at("2020-02-01")
    assert collect_sorted_rows(
        prepare.shift_dates(shifted, "2020-02-01")
    ) == collect_sorted_rows(shifted)


def test_shift_dates_is_noop_without_delivery_timestamps(shop):
    for orders in (
        shop.orders.drop(DELIVERED_TS_COL),
        shop.orders.where(F.isnull(DELIVERED_TS_COL)),
    ):
        assert prepare.shift_dates(orders, "2020-02-01") is orders


def test_cancel_sampled_orders_is_idempotent_after_repartition(shop):
    first_run = prepare.cancel_sampled_orders(shop.orders, 0.3, seed=1)
    assert collect_sorted_rows(
        prepare.cancel_sampled_orders(first_run.repartition(5), 0.3, seed=1)
    ) == collect_sorted_rows(first_run)
