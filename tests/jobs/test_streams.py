"""Test that streams match batch results regardless of arrival order, batch size or restarts."""

from decimal import Decimal
from pathlib import Path

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from orderlens.analytics.delay import delay_features
from orderlens.plans.delay_sql import DELAY_FEATURES
from orderlens.plans.inputs import fact_view
from orderlens.plans.inputs_sql import STATUS
from orderlens.settings import StreamSettings
from orderlens.sources.keyed_table import KeyedTable
from orderlens.sources.tables import (
    CUSTOMERS,
    ORDER_ITEMS,
    ORDER_UPDATES,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
)
from orderlens.streaming import orders, orders_sql, summaries, summaries_sql
from tests import brute_force, shops
from tests.event_log import recorded
from tests.support import (
    arrow_table,
    assert_distributed,
    assert_same_rows,
    at,
    connect_duckdb,
    collect_sorted_rows,
)

ONE_FILE_PER_BATCH = StreamSettings(files_per_batch=1)
NUM_PARTS = 3


class IncrementalSource:
    """File source that writes static tables up front and streaming tables incrementally."""

    def __init__(self, spark, root: Path, streamed, contents=None) -> None:
        self.spark = spark
        self.data_dir = str(root / "in")
        self.output_dir = str(root / "out")
        self.contents = contents or shops.messy()
        self.streamed = streamed
        for table, rows in self.contents.items():
            Path(table.path(self.data_dir)).mkdir(parents=True)
            if table not in streamed:
                self._write(table, rows, "all")

    def deliver(self, *parts: int) -> None:
        """Write the given parts of each streaming table to the input directory."""
        for table in self.streamed:
            for part in parts:
                self._write(table, self.contents[table][part::NUM_PARTS], part)

    def run(self, stream):
        """Start or resume a stream, process all available input and return its output table."""
        return stream(self.spark, self.data_dir, self.output_dir, ONE_FILE_PER_BATCH)

    def _write(self, table, rows, name) -> None:
        pq.write_table(
            arrow_table(table, rows), f"{table.path(self.data_dir)}/{name}.parquet"
        )


@pytest.mark.parametrize(
    "stream, streamed, statement",
    [
        (orders.stream_order_upsert, [ORDER_UPDATES], orders_sql.STREAM_ORDER_UPSERT),
        (orders.stream_paid_orders, [ORDERS, PAYMENTS], orders_sql.STREAM_PAID_ORDERS),
        (
            summaries.stream_monthly_demand,
            [ORDERS],
            summaries_sql.STREAM_MONTHLY_DEMAND,
        ),
        (summaries.stream_customer_rfm, [ORDERS], summaries_sql.STREAM_CUSTOMER_RFM),
        (
            summaries.stream_daily_late_rate,
            [ORDERS],
            summaries_sql.STREAM_DAILY_LATE_RATE,
        ),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_resumed_stream_matches_batch_result(
    spark, tmp_path, stream, streamed, statement
):
    source = IncrementalSource(spark, tmp_path, streamed)
    source.deliver(2)
    source.run(stream)
    source.deliver(0, 1)
    assert_same_rows(
        source.run(stream).toArrow(), connect_duckdb(source.data_dir).sql(statement)
    )


@pytest.mark.parametrize("stored_first", [False, True])
def test_retried_batch_is_counted_exactly_once(
    spark, tmp_path, monkeypatch, stored_first
):
    original_upsert = KeyedTable.upsert

    def fail_in_second_batch(table, df, version):
        if version == 0 or stored_first:
            original_upsert(table, df, version)
        if version == 1:
            raise RuntimeError("stopped")
        return True

    source = IncrementalSource(spark, tmp_path, [PAYMENTS])
    source.deliver(0, 1, 2)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(KeyedTable, "upsert", fail_in_second_batch)
        source.run(orders.stream_payment_totals)
    expected = connect_duckdb(source.data_dir).sql(orders_sql.STREAM_PAYMENT_TOTALS)
    assert_same_rows(source.run(orders.stream_payment_totals).toArrow(), expected)


def test_totals_batch_shuffles_once_and_writes_one_file_per_bucket(spark, tmp_path):
    payments = [(n, 1, "card", 1, Decimal(n)) for n in range(200)]
    source = IncrementalSource(spark, tmp_path, [], {PAYMENTS: payments})
    with recorded(spark, tmp_path / "events") as activity:
        totals_df = source.run(orders.stream_payment_totals)
    buckets = [Path(path).parent.name for path in totals_df.inputFiles()]
    assert len(buckets) == len(set(buckets)) > 1
    assert activity.batch_shuffle_rows == totals_df.count() == 200


@pytest.mark.parametrize("begun_with_other_buckets", [False, True])
def test_resumed_totals_have_one_row_per_order(
    spark, tmp_path, monkeypatch, begun_with_other_buckets
):
    def create_default_table(df, path, keys):
        return KeyedTable(spark, path, keys, df.schema)

    paid_at = at("2024-01-05")
    source = IncrementalSource(
        spark, tmp_path, [], {PAYMENTS: [(n, 1, "card", 1, None) for n in range(40)]}
    )
    with monkeypatch.context() as patch:
        if begun_with_other_buckets:
            patch.setattr(KeyedTable, "for_aggregate", create_default_table)
        source.run(orders.stream_payment_totals)
    source._write(
        PAYMENTS,
        [(n, 2, "card", 1, Decimal(-3), paid_at) for n in (1, 1, None)],
        "refunds",
    )
    expected = [(1, 3, -6, paid_at) if n == 1 else (n, 1, 0, None) for n in range(40)]
    assert collect_sorted_rows(source.run(orders.stream_payment_totals)) == expected
    data_files = Path(source.output_dir).glob(
        "payment_totals.table/*/*/_bucket=*/*.parquet"
    )
    order_buckets = {
        path.parent.name
        for path in data_files
        if 1 in pd.read_parquet(path)["order_id"].values
    }
    assert len(order_buckets) == 1


@pytest.mark.parametrize(
    "stream",
    [
        summaries.stream_monthly_demand,
        summaries.stream_customer_rfm,
        orders.stream_late_risk,
    ],
    ids=lambda stream: stream.__name__,
)
def test_small_batch_does_not_shuffle_static_tables(
    spark, tmp_path, large_data_paths, stream
):
    ids, purchased_at = range(5000), at("2024-01-05")
    order_rows = [
        (n, n, "shipped", purchased_at, None, None, at("2024-01-20")) for n in range(10)
    ]
    contents = {
        ORDERS: order_rows,
        ORDER_UPDATES: [
            (n, purchased_at, *order) for n, order in enumerate(order_rows)
        ],
        ORDER_ITEMS: [(n, 1, 1) for n in ids],
        PAYMENTS: [(n, 1, "card", 1, Decimal(5)) for n in ids],
        CUSTOMERS: [(n, "00001", "town", "AA") for n in ids] * 2,
        PRODUCTS: [(1, "tea")],
    }
    with recorded(spark, tmp_path / "events") as activity:
        assert (
            not IncrementalSource(spark, tmp_path, [], contents).run(stream).isEmpty()
        )
    assert 10 <= activity.batch_shuffle_rows < 300
    assert_distributed(activity.operators)


def test_payments_with_skewed_join_key_are_spread_across_tasks(spark, tmp_path):
    payment = (1, "card", 1, Decimal(5), at("2024-01-06"))
    contents = {
        ORDERS: [(0, 1, "shipped", at("2024-01-05"))],
        PAYMENTS: [(n if n % 3 else 0, *payment) for n in range(300)],
    }
    joined_df = IncrementalSource(spark, tmp_path, [], contents).run(
        orders.stream_paid_orders
    )
    rows_per_task = [
        count for _, count in joined_df.groupBy("_metadata.file_name").count().collect()
    ]
    assert (
        sum(rows_per_task) == 100
        and len(rows_per_task) > 1
        and joined_df.distinct().count() == 1
    )


def test_join_does_not_replicate_orders_with_few_payments(spark, tmp_path):
    contents = {
        ORDERS: [(n, 1, "shipped", at("2024-01-05")) for n in range(200)],
        PAYMENTS: [(n, 1, "card", 1, Decimal(5), at("2024-01-06")) for n in range(200)],
    }
    with recorded(spark, tmp_path / "events") as activity:
        joined_df = IncrementalSource(spark, tmp_path, [], contents).run(
            orders.stream_paid_orders
        )
    assert (joined_df.count(), activity.batch_shuffle_rows) == (200, 400)


@pytest.mark.parametrize("all_keys_salted", [False, True])
def test_new_hot_key_after_restart_does_not_drop_payments(
    spark, tmp_path, all_keys_salted
):
    payment = (1, "card", 1, Decimal(5), at("2024-01-06"))
    contents = {
        ORDERS: [(0, 1, "shipped", at("2024-01-05"))],
        PAYMENTS: [(0 if n % NUM_PARTS else n, *payment) for n in range(300)],
    }
    source = IncrementalSource(spark, tmp_path, [PAYMENTS], contents)
    if all_keys_salted:
        Path(source.output_dir).mkdir()
        Path(source.output_dir, "paid_orders.salts").write_text("8")
    source.deliver(0)
    assert source.run(orders.stream_paid_orders).count() == 1
    source.deliver(1)
    assert source.run(orders.stream_paid_orders).count() == 101


def _features_of_open_updates(data_dir: str) -> pd.DataFrame:
    """Compute features per open-order update, marking it delivered so the feature SQL applies."""
    conn = connect_duckdb(data_dir)
    conn.sql("""
        CREATE TABLE addresses AS SELECT customer_id, min(COLUMNS(* EXCLUDE (customer_id)))
        FROM shop_customers GROUP BY 1""")
    conn.sql("CREATE OR REPLACE VIEW shop_customers AS FROM addresses")
    update_ids = conn.sql(
        f"""
        SELECT DISTINCT update_id FROM order_updates WHERE order_delivered_timestamp IS NULL
        AND coalesce({STATUS}, '') NOT IN ('delivered', 'canceled', 'cancelled')"""
    ).fetchall()
    features = {}
    for (update_id,) in update_ids:
        conn.sql(f"""
            CREATE OR REPLACE VIEW shop_orders AS
            SELECT * REPLACE ('delivered' AS order_status, updated_at AS order_delivered_timestamp)
            FROM order_updates WHERE update_id = {update_id}""")
        result = conn.sql(DELAY_FEATURES)
        features |= {
            update_id: dict(zip(result.columns, row)) for row in result.fetchall()
        }
    return pd.DataFrame.from_dict(features, orient="index")


def test_open_updates_are_scored_once_without_retraining(spark, tmp_path):
    source = IncrementalSource(spark, tmp_path, [ORDER_UPDATES])
    source.deliver(1)
    source.run(orders.stream_late_risk)
    model_files = sorted(tmp_path.glob("out/models/*/part-*"))
    source.deliver(0, 2)
    actual = (
        source.run(orders.stream_late_risk).select("update_id", "prob_late").collect()
    )

    features_df = _features_of_open_updates(source.data_dir)
    model = brute_force.DelayModel(
        delay_features(fact_view(spark, source.data_dir)).toPandas()
    )
    assert len(actual) == len(features_df) > 10
    assert dict(actual) == pytest.approx(
        dict(zip(features_df.index, model.score(features_df))), abs=1e-6
    )
    assert sorted(tmp_path.glob("out/models/*/part-*")) == model_files != []
