"""Test that a full run writes all twenty tables and a restart reruns only incomplete steps."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyarrow import csv

from orderlens.jobs import dataset_sql, forecast_sql, kpis_sql, mining_sql, run_all
from orderlens.plans import delay_sql, segments_sql
from orderlens.plans import kpis_sql as charts_sql
from orderlens.plans.forecast_sql import FORECAST_BACKTEST, FORECAST_METRICS
from orderlens.plans.mining_sql import ABC_CATEGORIES, COHORT_MATRIX, COHORT_RETENTION
from orderlens.schema import InputError
from orderlens.settings import MiningSettings, Settings
from orderlens.sources.tables import PAYMENTS, SHOP_TABLES
from tests import shops
from tests.event_log import recorded
from tests.support import (
    assert_distributed,
    assert_same_rows,
    connect_duckdb,
    write_tables,
)

EXPECTED_SQL = {
    **{
        f"{name}_processed": f"FROM {table.name}" for name, table in SHOP_TABLES.items()
    },
    "fact_orders": dataset_sql.FACT_ORDERS,
    "kpis_eda": kpis_sql.KPI_REPORT,
    "forecast_metrics": FORECAST_METRICS,
    "forecast_predictions_test": FORECAST_BACKTEST,
    "forecast_winners_summary": forecast_sql.DEMAND_FORECAST_JOB,
    "metrics": "FROM range(1)",
    "cv_folds": "FROM range(3)",
    "predictions_oof": delay_sql.DELAY_FEATURES,
    "customers_with_cluster": segments_sql.RFM_SCALED,
    "cluster_profile": "FROM range(4)",
    "cluster_sizes": "FROM range(4)",
    "market_basket_rules": mining_sql.PATTERN_MINING_JOB,
    "cohort_retention_long": COHORT_RETENTION,
    "cohort_retention_matrix": COHORT_MATRIX,
    "abc_categories": ABC_CATEGORIES,
}


def test_rerun_resumes_after_failure(spark, messy_dir, tmp_path, monkeypatch):
    def list_part_files() -> dict[str, set]:
        return {name: set(tmp_path.glob(f"{name}.csv/part-*")) for name in EXPECTED_SQL}

    def fail_after_partial_write(fact_df, out, settings):
        out.write("abc_categories", fact_df.limit(1), "csv")
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setitem(run_all.ANALYSES, "mining", fail_after_partial_write)
        run_all.run_all_jobs(spark, messy_dir, str(tmp_path))
    (tmp_path / "fact_orders.csv" / "_SUCCESS").unlink()

    files_before = list_part_files()
    conn = connect_duckdb(messy_dir)
    counts = dict(run_all.run_all_jobs(spark, messy_dir, str(tmp_path)).collect())
    assert counts == {
        name: len(conn.sql(sql).fetchall()) for name, sql in EXPECTED_SQL.items()
    }
    rewritten_tables = {
        name for name, files in list_part_files().items() if files != files_before[name]
    }
    assert rewritten_tables == {"fact_orders", *run_all.OUTPUTS["mining"]}

    new_settings = Settings(mining=MiningSettings(top_rules=2))
    new_counts = dict(
        run_all.run_all_jobs(spark, messy_dir, str(tmp_path), new_settings).collect()
    )
    assert new_counts == counts | {"market_basket_rules": 2}


@pytest.fixture(scope="module")
def csv_run(spark, sample_dir, tmp_path_factory):
    """Run all jobs on the sample dataset exported as raw CSV.

    Return the output directory, row counts, DuckDB connection and execution metrics.
    """
    root = tmp_path_factory.mktemp("csv_run")
    conn = connect_duckdb(sample_dir)
    (root / "in").mkdir()
    for name, table in SHOP_TABLES.items():
        conn.sql(f"FROM {table.name}").write_csv(f"{root}/in/{name}.csv")
    # CSV does not distinguish empty strings from nulls.
    conn.sql(f"""
        CREATE OR REPLACE VIEW shop_products AS
        SELECT * REPLACE (nullif(product_category_name, '') AS product_category_name)
        FROM '{SHOP_TABLES["products"].path(sample_dir)}'""")
    with recorded(spark, root / "events") as activity:
        counts_df = run_all.run_all_jobs(
            spark, f"{root}/in", f"{root}/out", input_format="csv"
        )
    return root / "out", dict(counts_df.collect()), conn, activity


def _written(output_dir, name: str, schema: pa.Schema) -> pa.Table:
    """Read a CSV output table, concatenating its part files in file name order."""
    options = csv.ConvertOptions(column_types=schema)
    part_files = sorted(output_dir.glob(f"{name}.csv/part-*"))
    return pa.concat_tables(
        csv.read_csv(path, convert_options=options) for path in part_files
    )


def test_csv_input_produces_all_tables_with_distributed_plans(csv_run):
    _, counts, conn, activity = csv_run
    assert counts == {
        name: len(conn.sql(sql).fetchall()) for name, sql in EXPECTED_SQL.items()
    }
    assert_distributed(activity.operators)


@pytest.mark.parametrize(
    "chart",
    [
        "monthly_order_trend",
        "category_pareto",
        "delivery_histograms",
        "on_time_by_month",
        "orders_per_customer_histogram",
        "customer_gmv_histogram",
        "customer_concentration",
    ],
)
def test_chart_tables_match_reference_sql(csv_run, chart):
    output_dir, _, conn, _ = csv_run
    expected = conn.sql(getattr(charts_sql, chart.upper()))
    assert_same_rows(
        _written(output_dir / "charts", chart, expected.to_arrow_table().schema),
        expected,
    )


@pytest.mark.parametrize(
    "name, keys, order",
    [
        (
            "forecast_winners_summary",
            ["category", "winner_model"],
            "wape, mae, category",
        ),
        (
            "market_basket_rules",
            ["antecedent", "consequent"],
            "lift DESC, confidence DESC, support DESC, antecedent, consequent",
        ),
    ],
)
def test_ranked_tables_are_written_in_order(csv_run, name, keys, order):
    output_dir, _, conn, _ = csv_run
    reference = conn.sql(EXPECTED_SQL[name])
    expected = reference.order(order).to_arrow_table()
    actual = _written(output_dir, name, expected.schema)
    assert actual.select(keys) == expected.select(keys) and len(actual) > 1
    assert_same_rows(actual, reference)


def test_fingerprint_changes_when_input_is_rewritten(spark, tmp_path):
    path = PAYMENTS.path(write_tables(tmp_path, shops.seven_orders()))
    original_fingerprint = run_all.fingerprint(spark, [path])
    assert run_all.fingerprint(spark, [path]) == original_fingerprint
    pq.write_table(pq.read_table(path).slice(1), path)
    assert run_all.fingerprint(spark, [path]) != original_fingerprint


def test_inputs_are_validated_before_writing_output(spark, tmp_path):
    data_dir = write_tables(tmp_path / "in", shops.seven_orders())
    output_dir = tmp_path / "out"
    payments_path = tmp_path / "in" / "order_payments.parquet"
    pq.write_table(
        pq.read_table(payments_path).drop_columns("payment_value"), payments_path
    )
    with pytest.raises(
        InputError, match=r"order_payments lacks columns \['payment_value'\]"
    ):
        run_all.run_all_jobs(spark, data_dir, str(output_dir))
    payments_path.unlink()
    with pytest.raises(InputError, match=r"lacks tables \['order_payments'\]"):
        run_all.run_all_jobs(spark, data_dir, str(output_dir))
    assert not output_dir.exists()
