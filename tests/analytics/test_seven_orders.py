"""Test the analyses against hand-calculated results for a seven-order dataset."""

from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql import functions as F

from orderlens.analytics import affinity, cohorts, revenue_classes, rfm
from orderlens.analytics.fact import build_fact
from orderlens.analytics.kpis import SalesSummary
from orderlens.analytics.prepare import prepare_shop
from orderlens.analytics.selection import valid_orders
from orderlens.plans.inputs import fact_view
from orderlens.schema import DELAY_COL, DELIVERED_TS_COL, LEAD_TIME_COL, InputError
from orderlens.session import materialize, create_local_df
from orderlens.sources.tables import read_shop
from tests.support import collect_sorted_rows

ABC_THRESHOLDS = (0.8, 0.95)
EXPECTED_KPIS = {
    "orders": 5,
    "customers": 3,
    "gmv": 200,
    "mean_ticket": 40,
    "cancel_rate": 0.2,
    "repeat_share": 2 / 3,
    "on_time_rate": 0.4,
    "lead_time_mean": 11.75 / 3,
    "lead_time_p95": 5.325,
    "delay_mean": -1 / 6,
    "late_share": 1 / 3,
    "top20_customer_share": 0.75,
    "monthly_growth_mean": -25,
    "categories": 3,
    "top3_category_share": 1,
}


@pytest.fixture(scope="module")
def fact(spark, seven_orders_dir):
    return materialize(fact_view(spark, seven_orders_dir))


def _kpis(fact_df) -> dict:
    return dict(SalesSummary.of(fact_df).kpi_table().collect())


def test_fact_rows(fact):
    columns = [
        "order_id",
        "items",
        "payment_value",
        "dominant_category",
        LEAD_TIME_COL,
        DELAY_COL,
    ]
    assert collect_sorted_rows(fact, *columns, "on_time", "customer_state") == [
        (1, 3, 100, "x", 2.5, -1, True, "AA"),
        (2, 2, 50, "y", 5.5, 0.5, False, "AA"),
        (3, 1, 30, "x", None, None, False, "AA"),
        (4, 1, 20, "z", 3.75, 0, True, "AA"),
        (5, 1, 0, None, None, None, False, "AA"),
        (6, 1, None, "x", 2, -7, True, "AA"),
        (7, None, 10, None, None, 2, False, None),
    ]


@pytest.mark.parametrize(
    "table, absent, column, value",
    [
        ("orders", "order_status", "order_status", "delivered"),
        ("order_items", "order_item_id", "items", 3),
        ("order_items", "order_id", "items", None),
        ("order_items", "product_id", "dominant_category", "Otros"),
        ("payments", "payment_value", "payment_value", None),
        ("products", "product_category_name", "dominant_category", "Otros"),
        ("customers", "customer_city", "customer_state", "AA"),
    ],
)
def test_missing_input_columns_use_fallbacks(
    spark, seven_orders_dir, table, absent, column, value
):
    shop = read_shop(spark, seven_orders_dir)
    fact_df = build_fact(
        prepare_shop(replace(shop, **{table: getattr(shop, table).drop(absent)}))
    )
    assert collect_sorted_rows(fact_df.where("order_id = 1"), column) == [(value,)]


def test_kpis_match_with_existing_or_derived_delivery_columns(fact):
    assert _kpis(fact) == pytest.approx(EXPECTED_KPIS)
    assert _kpis(fact.drop(LEAD_TIME_COL, DELAY_COL, "on_time")) == pytest.approx(
        EXPECTED_KPIS
    )


def test_kpis_are_null_when_optional_inputs_are_missing(fact):
    actual = _kpis(
        fact.drop(
            LEAD_TIME_COL, DELAY_COL, "on_time", DELIVERED_TS_COL, "dominant_category"
        )
    )
    null_kpis = [
        "on_time_rate",
        "lead_time_mean",
        "lead_time_p95",
        "delay_mean",
        "late_share",
    ]
    null_kpis += ["categories", "top3_category_share"]
    assert actual == pytest.approx(EXPECTED_KPIS | dict.fromkeys(null_kpis))


def test_required_column_error_lists_missing_and_available_columns(fact):
    with pytest.raises(
        InputError, match=r"\['payment_value'\]; available: .*'order_id'"
    ):
        SalesSummary.of(fact.drop("payment_value"))


def test_rfm_before_and_after_clipping(fact):
    assert collect_sorted_rows(rfm.customer_rfm(fact)) == [
        (1, 2, 150, 52),
        (2, 2, 50, 1),
        (3, 1, 0, 42),
    ]
    clipped = dict(
        rfm.rfm_scaled(fact).select("customer_id", "monetary_value").collect()
    )
    assert clipped == pytest.approx({1: 148, 2: 50, 3: 1})


def test_cohort_matrix_is_null_for_inactive_periods(fact):
    matrix_df = cohorts.cohort_matrix(
        cohorts.cohort_retention(valid_orders(fact), 3), 3
    )
    assert collect_sorted_rows(matrix_df) == [
        (date(2024, 1, 1), "2024-01", 1, 0.5, None, 0.5),
        (date(2024, 2, 1), "2024-02", 1, None, None, None),
    ]


def test_top_association_rules(fact):
    rules_df = affinity.association_rules(
        affinity.category_baskets(valid_orders(fact)), 0.005
    )
    assert [tuple(row)[:5] for row in affinity.top_rules(rules_df, 3).collect()] == [
        ("y", "x", 0.5, 1, 1),
        ("z", "x", 0.5, 1, 1),
        ("x", "y", 0.5, 0.5, 1),
    ]


def test_abc_classification_by_category(fact):
    classes_df = revenue_classes.abc_categories(valid_orders(fact), ABC_THRESHOLDS)
    assert collect_sorted_rows(
        classes_df, "dominant_category", "gmv_share_cum", "abc_class"
    ) == [
        ("Otros", 1, "C"),
        ("x", 0.65, "A"),
        ("y", 0.9, "B"),
        ("z", 1, "C"),
    ]


@pytest.mark.parametrize(
    "amounts, expected",
    [
        (["90", "10"], "B C"),
        (["0", "0"], "NA NA"),
        (["0.70", "0.10", "0.08", "0.07", "0.05"], "A A B B C"),
    ],
)
def test_abc_classification_at_threshold_boundaries(spark, amounts, expected):
    totals_df = create_local_df(spark, list(enumerate(amounts)), "key int, gmv string")
    decimal_df = totals_df.withColumn("gmv", F.col("gmv").cast("decimal(18,2)"))
    classes = collect_sorted_rows(
        revenue_classes.abc_classes(decimal_df, "key", ABC_THRESHOLDS),
        "gmv_rank",
        "abc_class",
    )
    assert [label for _, label in classes] == expected.split()
