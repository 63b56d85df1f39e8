"""Order-level streaming jobs: current state, payments and late-delivery risk.

Each job returns its output table. Rerunning with the same `output_dir` resumes from the
checkpoint and processes only new files.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.analytics import fact
from orderlens.analytics.changes import latest_updates
from orderlens.analytics.delay import DelayModel, delay_features
from orderlens.analytics.prepare import clear_canceled_delivery, prepare_shop
from orderlens.analytics.selection import delivered_orders, open_orders
from orderlens.functions.times import elapsed, month_range, month_start
from orderlens.jobs.delay import has_model, load_model, save_model
from orderlens.operators.joins import SkewProbe
from orderlens.schema import PURCHASE_TS_COL, ShopTables, filter_not_null
from orderlens.session import run_in_parallel
from orderlens.settings import StreamSettings
from orderlens.sources import files
from orderlens.sources.keyed_table import KeyedTable
from orderlens.sources.outputs import OutputFolder
from orderlens.sources.tables import (
    ORDER_UPDATES,
    ORDERS,
    PAYMENTS,
    read_shop,
    stream_table,
)
from orderlens.streaming.dedupe import deduplicate_stream
from orderlens.streaming.sinks import (
    append_stream,
    upsert_stream_with_lookup,
    upsert_stream,
)

_PAYMENT_KEY = ("order_id", "month")


def stream_order_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: StreamSettings = StreamSettings(),
) -> DataFrame:
    """Upsert the latest state of each order. An older update never overwrites a newer one."""
    updates = stream_table(spark, data_dir, ORDER_UPDATES, settings.files_per_batch)
    current_orders = clear_canceled_delivery(latest_updates(updates))
    out = OutputFolder.at(spark, output_dir)
    return upsert_stream(current_orders, out, "current_orders", ["order_id"], settings)


def stream_payment_totals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: StreamSettings = StreamSettings(),
) -> DataFrame:
    """Maintain a running payment total per order as payments and refunds arrive."""
    payments = stream_table(spark, data_dir, PAYMENTS, settings.files_per_batch)
    totals = (
        filter_not_null(payments, "order_id")
        .groupBy("order_id")
        .agg(
            F.count("*").alias("payment_rows"),
            fact.payment_total(payments),
            F.max("paid_at").alias("last_paid_at"),
        )
    )
    out = OutputFolder.at(spark, output_dir)
    return upsert_stream(totals, out, "payment_totals", ["order_id"], settings)


def _find_hot_payment_keys(spark: SparkSession, data_dir: str) -> list[int]:
    """Return the hashes of the skewed join keys in the payments received so far."""
    payments = spark.read.schema(PAYMENTS.schema).parquet(PAYMENTS.path(data_dir))
    keyed_payments = filter_not_null(payments, "order_id", "paid_at").withColumn(
        "month", month_start("paid_at")
    )
    splits = SkewProbe(keyed_payments, _PAYMENT_KEY, exact=True).splits(_PAYMENT_KEY)
    return sorted(key_hash for hashes in splits.values() for key_hash in hashes)


def _salt_count_for_key(
    out: OutputFolder, data_dir: str, settings: StreamSettings
) -> Column:
    """Return a column with the number of salt buckets for each row's join key.

    The join state depends on the salting, so it is fixed on the first run. A checkpoint with no
    hot-key marker has every order replicated across all salts, and keeps that behavior.
    """
    spark = out.spark
    salts_marker = out.path("paid_orders", "salts")
    hot_keys_marker = out.path("paid_orders", "hot_keys")
    if not (num_salts := int(files.read_marker(spark, salts_marker) or 0)):
        files.write_marker(
            spark, hot_keys_marker, json.dumps(_find_hot_payment_keys(spark, data_dir))
        )
        files.write_marker(spark, salts_marker, str(num_salts := settings.join_salts))
    if (hot_keys_json := files.read_marker(spark, hot_keys_marker)) is None:
        return F.lit(num_salts)
    return F.when(
        F.xxhash64(*_PAYMENT_KEY).isin(json.loads(hot_keys_json)), num_salts
    ).otherwise(1)


def stream_paid_orders(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: StreamSettings = StreamSettings(),
    within_hours: int = 168,
) -> DataFrame:
    """Join orders to payments made up to `within_hours` after purchase, in any arrival order.

    The join key includes the payment month to limit comparisons to rows close in time. Hot keys
    detected on the first run are also salted to spread their payments across tasks: payments are
    salted by file path and row index, and orders are replicated across all salts. All other
    orders are stored in the join state only once per month of their payment window.
    """
    out = OutputFolder.at(spark, output_dir)
    orders = stream_table(spark, data_dir, ORDERS, settings.files_per_batch)
    payments = stream_table(spark, data_dir, PAYMENTS, settings.files_per_batch)
    num_salts = _salt_count_for_key(out, data_dir, settings)
    deadline = F.col(PURCHASE_TS_COL) + F.make_dt_interval(hours=F.lit(within_hours))
    months = F.explode(
        month_range(month_start(PURCHASE_TS_COL), month_start(deadline))
    ).alias("month")
    order_months = orders.select("order_id", months, "customer_id", PURCHASE_TS_COL)
    salted_payments = payments.select(
        "order_id",
        month_start("paid_at").alias("month"),
        F.pmod(F.hash("_metadata.file_path", "_metadata.row_index"), num_salts).alias(
            "salt"
        ),
        "payment_sequential",
        "payment_value",
        "paid_at",
    )
    paid_orders = (
        order_months.withColumn("salt", F.explode(F.sequence(F.lit(0), num_salts - 1)))
        .join(salted_payments, [*_PAYMENT_KEY, "salt"])
        .withColumn("hours_to_pay", elapsed(PURCHASE_TS_COL, "paid_at", "hours"))
        .where(F.col("hours_to_pay").between(0, within_hours))
        .drop("month", "salt")
    )
    return append_stream(paid_orders, out, "paid_orders", settings)


def _with_order_facts(
    orders: DataFrame, customers: DataFrame, rollups: Sequence[DataFrame]
) -> DataFrame:
    """Join geography and rollups to orders. Detect skew up front so each join runs only once."""
    probe = SkewProbe(orders, ["order_id"], ["customer_id"])
    orders_with_geography = fact.attach_geography(orders, customers, probe=probe)
    return fact.attach_order_rollups(orders_with_geography, rollups, probe=probe)


def stream_late_risk(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: StreamSettings = StreamSettings(),
) -> DataFrame:
    """Score each update to an open order once, using the delay model saved in the output folder.

    The model is trained on delivered orders on the first run and reused across restarts.
    """
    out = OutputFolder.at(spark, output_dir)
    shop = prepare_shop(read_shop(spark, data_dir))
    state_per_customer = shop.customers.groupBy("customer_id").agg(
        F.min("customer_state").alias("customer_state")
    )
    customer_table, *rollup_tables = run_in_parallel(
        spark,
        partial(KeyedTable.for_lookups, state_per_customer, ["customer_id"]),
        *(
            partial(KeyedTable.for_lookups, df, ["order_id"])
            for df in fact.order_rollups(shop)
        ),
    )
    if not has_model(out):
        rollups = [table.read() for table in rollup_tables]
        training_orders = _with_order_facts(
            delivered_orders(shop.orders), shop.customers, rollups
        )
        save_model(DelayModel.fit(delay_features(training_orders)), out)
    model = load_model(out)

    def score_batch(batch_df: DataFrame, _: KeyedTable) -> DataFrame:
        lookups = [
            partial(table.near, batch_df) for table in (customer_table, *rollup_tables)
        ]
        batch_customers, *batch_rollups = run_in_parallel(spark, *lookups)
        enriched_df = _with_order_facts(batch_df, batch_customers, batch_rollups)
        return model.score(enriched_df, keep=["update_id", "order_id"])

    updates = stream_table(spark, data_dir, ORDER_UPDATES, settings.files_per_batch)
    unique_updates = deduplicate_stream(
        open_orders(updates.drop("order_note")), ["update_id"]
    )
    schema = "update_id bigint, order_id bigint, prob_late double"
    return upsert_stream_with_lookup(
        unique_updates, score_batch, out, "late_risk", ["update_id"], schema, settings
    )
