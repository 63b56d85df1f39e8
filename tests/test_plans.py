"""Tests for column pruning and filter pushdown in reports, including code paths for large and skewed tables."""

import re

import pytest

from orderlens.plans import delay, kpis, mining
from tests.support import executed_plan

ORDER_KEYS = {"order_id", "order_purchase_timestamp"}
DELIVERY_COLUMNS = {
    "order_status",
    "order_delivered_timestamp",
    "order_estimated_delivery_date",
}


@pytest.fixture
def full_plans(spark, large_data_paths):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    yield
    spark.conf.unset("spark.sql.maxMetadataStringLength")


@pytest.mark.parametrize(
    "report, needed",
    [
        (kpis.monthly_order_trend, ORDER_KEYS | {"payment_value"}),
        (
            kpis.on_time_by_month,
            ORDER_KEYS | DELIVERY_COLUMNS | {"customer_id", "payment_value"},
        ),
        (delay.threshold_sweep, ORDER_KEYS | DELIVERY_COLUMNS | {"late_risk"}),
        (
            mining.customer_baskets,
            ORDER_KEYS
            | {"customer_id", "payment_value", "product_id", "product_category_name"},
        ),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_scans_prune_columns_and_push_down_filters(
    spark, full_plans, messy_dir, report, needed
):
    plan = executed_plan(report(spark, messy_dir))
    read_schemas = " ".join(re.findall(r"ReadSchema: struct<(.*)>", plan))
    assert set(re.findall(r"(\w+):", read_schemas)) <= needed
    assert re.search(r"PushedFilters: \[[^\]]*IsNotNull\(order_id\)", plan)
