"""Test that analyses using shared aggregates match their standalone results with fewer scans."""

from decimal import Decimal

import pytest
from pyspark.sql import DataFrame

from orderlens.analytics import kpis, rfm
from orderlens.analytics.audit import order_totals
from orderlens.analytics.revenue_classes import category_revenue
from orderlens.analytics.selection import valid_orders
from orderlens.jobs import refresh, run_all
from orderlens.jobs.refresh_sql import REFRESH_ANALYSES_JOB
from orderlens.operators.joins import aggregate_by
from orderlens.schema import PURCHASE_TS_COL
from orderlens.session import materialize, create_local_df
from tests.event_log import recorded
from tests.support import assert_same_rows, at, connect_duckdb, collect_sorted_rows

SCHEMA = f"""order_id bigint, customer_id bigint, {PURCHASE_TS_COL} timestamp_ntz,
    dominant_category string, payment_value decimal(18,2)"""
NULL_CUSTOMER_ROWS = [(9, None, at("2024-06-01"), "tea", Decimal(7))]
EDGE_CASE_ROWS = [
    *[(1, 1, at("2024-01-05"), "tea", Decimal("10.10"))] * 2,
    (2, 1, at("2024-02-05"), "tea", Decimal(-30)),
    (2, 2, at("2024-02-06"), " tea ", Decimal(4)),
    (None, 3, at("2024-03-05"), None, Decimal(5)),
    (4, 4, at("2024-03-06"), "", Decimal(0)),
    (5, 4, at("2024-03-07"), "returns", Decimal(-2)),
    (6, 5, None, "tea", Decimal(8)),
    (7, 6, at("2024-09-01"), "tea", None),
    *NULL_CUSTOMER_ROWS,
]


@pytest.fixture
def customer_passes(monkeypatch) -> list[DataFrame]:
    """Capture the input DataFrame of each per-customer aggregation."""
    input_dfs = []

    def spy_aggregate_by(df, *args):
        input_dfs.append(df)
        return aggregate_by(df, *args)

    for module in (kpis, rfm):
        monkeypatch.setattr(module, "aggregate_by", spy_aggregate_by)
    return input_dfs


@pytest.mark.parametrize(
    "records", [EDGE_CASE_ROWS, NULL_CUSTOMER_ROWS, []], ids=["odd", "guest", "empty"]
)
def test_shared_totals_give_same_results_without_fact_scan(spark, tmp_path, records):
    fact_df = materialize(create_local_df(spark, records, SCHEMA))
    valid_df = valid_orders(fact_df)
    totals = run_all.shared_totals(fact_df)
    with recorded(spark, tmp_path / "events") as activity:
        actual = [
            collect_sorted_rows(rfm.customer_rfm(fact_df, totals)),
            collect_sorted_rows(order_totals(valid_df, totals)),
            collect_sorted_rows(kpis.gmv_by(totals.categories, "dominant_category")),
            collect_sorted_rows(category_revenue(totals.categories)),
        ]
    assert activity.rows_read == totals.customer_count
    assert actual == [
        collect_sorted_rows(rfm.customer_rfm(fact_df)),
        collect_sorted_rows(order_totals(valid_df)),
        collect_sorted_rows(kpis.gmv_by(valid_df, "dominant_category")),
        collect_sorted_rows(category_revenue(valid_df)),
    ]


def test_refresh_aggregates_customers_once_before_and_once_after_changes(
    spark, messy_dir, customer_passes
):
    metrics_df = refresh.refresh_analyses_job(spark, messy_dir)
    assert len(customer_passes) == 2
    assert_same_rows(
        metrics_df.toArrow(), connect_duckdb(messy_dir).sql(REFRESH_ANALYSES_JOB)
    )


def test_customers_are_aggregated_once_across_full_run_and_rerun(
    spark, messy_dir, tmp_path, customer_passes
):
    counts = collect_sorted_rows(run_all.run_all_jobs(spark, messy_dir, str(tmp_path)))
    assert (
        collect_sorted_rows(run_all.run_all_jobs(spark, messy_dir, str(tmp_path)))
        == counts
    )
    assert len(customer_passes) == 1
