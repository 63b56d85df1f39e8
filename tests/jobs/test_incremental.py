"""Test that merging split, out-of-order or replayed change logs matches a full rebuild."""

import pytest

from orderlens.jobs import dataset, incremental, kpis, refresh
from orderlens.jobs.incremental_sql import (
    CHANGED_ORDERS,
    FACT_INCREMENTAL_MERGE,
    MONTHLY_KPI_REFRESH,
)
from orderlens.jobs.kpis_sql import KPI_REPORT
from orderlens.jobs.refresh_sql import REFRESH_ANALYSES_JOB
from orderlens.plans.inputs import fact_view
from orderlens.sources.outputs import OutputFolder
from orderlens.sources.stored_fact import read_fact
from orderlens.sources.tables import ORDER_UPDATES
from tests import shops
from tests.support import (
    assert_same_rows,
    at,
    connect_duckdb,
    collect_sorted_rows,
    write_tables,
)


def test_fact_merge_ignores_duplicate_and_stale_updates(spark, tmp_path, messy_dir):
    contents = shops.messy()
    output_dir = tmp_path / "out"
    updates_desc = sorted(contents[ORDER_UPDATES], key=lambda row: row[1], reverse=True)
    for i, batch in enumerate([updates_desc[:70], updates_desc[60:]]):
        data_dir = write_tables(tmp_path / str(i), contents | {ORDER_UPDATES: batch})
        incremental.fact_incremental_merge(spark, data_dir, str(output_dir))
    paths_before = sorted(output_dir.rglob("*"))
    merged_df = incremental.fact_incremental_merge(spark, messy_dir, str(output_dir))
    assert sorted(output_dir.rglob("*")) == paths_before
    assert_same_rows(
        merged_df.toArrow(), connect_duckdb(messy_dir).sql(FACT_INCREMENTAL_MERGE)
    )


def test_build_merge_and_analyses_share_one_fact_table(spark, tmp_path, messy_dir):
    initial_files = dataset.fact_orders(spark, messy_dir, str(tmp_path)).inputFiles()
    merged_df = incremental.fact_incremental_merge(spark, messy_dir, str(tmp_path))
    assert set(initial_files) < set(merged_df.inputFiles())
    conn = connect_duckdb(messy_dir)
    stored_df = read_fact(spark, f"{tmp_path}/fact_orders.parquet")
    assert_same_rows(stored_df.toArrow(), conn.sql(FACT_INCREMENTAL_MERGE))
    updated_kpis_sql = f"WITH shop_orders AS (FROM changed_orders) FROM ({KPI_REPORT})"
    rebuild_sql = f"WITH {CHANGED_ORDERS} FROM ({updated_kpis_sql})"
    assert_same_rows(
        kpis.kpi_report(spark, str(tmp_path)).toArrow(), conn.sql(rebuild_sql)
    )


def test_merge_preserves_extra_order_columns(spark, tmp_path):
    update = (1, at("2024-07-01"), 4, 2, "canceled", at("2024-05-01"))
    data_dir = write_tables(
        tmp_path / "in", shops.seven_orders() | {ORDER_UPDATES: [update]}
    )
    out = OutputFolder(spark, str(tmp_path / "out"))
    initial_df = fact_view(spark, data_dir).selectExpr("*", "'yesterday' AS updated_at")
    out.write("fact_orders", initial_df, "parquet")
    merged_df = incremental.fact_incremental_merge(spark, data_dir, out.root)
    extra_values_df = merged_df.selectExpr("order_id = 4", "updated_at").distinct()
    assert collect_sorted_rows(extra_values_df) == [(False, "yesterday"), (True, None)]


def test_refresh_after_merge_matches_full_rebuild(spark, tmp_path, messy_dir):
    contents = shops.messy()
    out = OutputFolder(spark, str(tmp_path / "out"))
    updates = contents[ORDER_UPDATES]
    first_dir, second_dir = (
        write_tables(tmp_path / str(part), contents | {ORDER_UPDATES: updates[part::2]})
        for part in (1, 0)
    )
    incremental.fact_incremental_merge(spark, first_dir, out.root)
    metrics_df = refresh.refresh_analyses_job(spark, second_dir, out.root)
    conn = connect_duckdb(messy_dir)
    assert_same_rows(metrics_df.toArrow(), conn.sql(REFRESH_ANALYSES_JOB))
    assert out.count_csv_rows("fact_orders") == len(conn.sql(FACT_INCREMENTAL_MERGE))
    shares = [
        float(share) for _, share in out.read("cluster_revenue_share", "csv").collect()
    ]
    assert shares == sorted(shares, reverse=True) and len(shares) == 4


def test_monthly_summary_accumulates_disjoint_update_batches(
    spark, tmp_path, messy_dir
):
    contents = shops.messy()
    for part in (1, 0):
        batch = {ORDER_UPDATES: contents[ORDER_UPDATES][part::2]}
        data_dir = write_tables(tmp_path / str(part), contents | batch)
        summary_df = incremental.monthly_kpi_refresh(
            spark, data_dir, str(tmp_path / "out")
        )
    assert_same_rows(
        summary_df.toArrow(), connect_duckdb(messy_dir).sql(MONTHLY_KPI_REFRESH)
    )


@pytest.mark.parametrize("final_month", ["2024-04-02", "2024-06-01"])
def test_monthly_summary_handles_purchase_month_changes(spark, tmp_path, final_month):
    updates = [
        (1, at("2024-07-01"), 4, 2, "canceled", at("2024-05-01")),
        (2, at("2024-07-02"), 4, 2, "shipped", at(final_month)),
    ]
    for i, batch in enumerate([updates[:1], updates, updates]):
        data_dir = write_tables(
            tmp_path / str(i), shops.seven_orders() | {ORDER_UPDATES: batch}
        )
        summary_df = incremental.monthly_kpi_refresh(
            spark, data_dir, str(tmp_path / "out")
        )
        assert_same_rows(
            summary_df.toArrow(), connect_duckdb(data_dir).sql(MONTHLY_KPI_REFRESH)
        )
