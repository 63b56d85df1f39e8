"""Test that jobs avoid unnecessary copies and shuffles of a stored fact table."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from orderlens import session
from orderlens.analytics.changes import changed_fact_rows
from orderlens.analytics.kpis import SalesSummary, customer_totals
from orderlens.jobs import refresh
from orderlens.plans.inputs import fact_view
from orderlens.sources.outputs import OutputFolder
from orderlens.sources.stored_fact import FACT, read_fact
from orderlens.sources.tables import ORDER_ITEMS, ORDERS, PRODUCTS, read_shop
from tests.event_log import recorded
from tests.support import executed_plan, collect_sorted_rows, write_tables


def test_kpis_read_stored_fact_table_without_copying(spark, seven_orders_dir, tmp_path):
    out = OutputFolder(spark, str(tmp_path))
    out.write(FACT, fact_view(spark, seven_orders_dir), "parquet")
    fact_df = read_fact(spark, out.path(FACT, "parquet"))
    assert sorted(SalesSummary.of(fact_df).rows.inputFiles()) == sorted(
        fact_df.inputFiles()
    )


def test_customer_totals_shuffle_each_order_once(spark, tmp_path, large_data_paths):
    customer_id = F.when(F.col("id") < 600, F.col("id")).otherwise(-1)
    orders_df = spark.range(1000).select("id", customer_id, F.lit(2))
    fact_df = session.materialize(
        orders_df.toDF("order_id", "customer_id", "payment_value")
    )
    totals_df = customer_totals(fact_df)
    with recorded(spark, tmp_path / "events") as activity:
        assert collect_sorted_rows(totals_df) == [
            (-1, 400, 800),
            *((n, 1, 2) for n in range(600)),
        ]
    assert activity.shuffled_rows < 1100


def test_materialize_encodes_sequential_integers_compactly(spark):
    (path,) = session.materialize(spark.range(100_000, numPartitions=1)).inputFiles()
    assert pq.read_metadata(path).row_group(0).column(0).total_compressed_size < 10_000


def test_only_deterministic_parquet_scans_count_as_materialized(spark):
    df = session.materialize(spark.range(10))
    session.drop_materialized(session.ensure_materialized(df))
    assert df.count() == 10 and session.is_materialized(df.where("id > 3"))
    assert not session.is_materialized(df.distinct())
    assert not session.is_materialized(df.select(F.rand()))


def test_refresh_applies_changes_once_for_all_analyses(spark, messy_dir, monkeypatch):
    plans = []

    def capture_plan_and_fail(fact_df, out, settings):
        plans.append(executed_plan(fact_df))
        raise RuntimeError("stopped")

    monkeypatch.setattr(refresh, "_published_results", capture_plan_and_fail)
    with pytest.raises(RuntimeError, match="stopped"):
        refresh.refresh_analyses_job(spark, messy_dir)
    assert "Join" not in plans[0] and "Exchange" not in plans[0]


def test_changed_fact_rows_scans_order_items_once(spark, tmp_path):
    edge_case_items = [(1, 1, 7), (1, 1, 7), (1, None, 8), (2, 1, None), (None, 1, 7)]
    items = edge_case_items + [(n, 1, 7) for n in range(10, 5000)]
    contents = {
        ORDERS: [(1,), (2,), (3,), (None,)],
        ORDER_ITEMS: items,
        PRODUCTS: [(7, "tea")],
    }
    shop = read_shop(spark, write_tables(tmp_path / "in", contents))
    with recorded(spark, tmp_path / "events") as activity:
        fact_df = changed_fact_rows(shop, shop.orders)
        actual = collect_sorted_rows(fact_df, "order_id", "items", "dominant_category")
    assert actual == [(None, None, None), (1, 2, "tea"), (2, 1, None), (3, None, None)]
    assert activity.rows_read < 1.1 * len(items)
