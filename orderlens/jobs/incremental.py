"""Incrementally update stored tables from the change log, without a full rebuild."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.analytics import changes
from orderlens.analytics.fact import build_fact
from orderlens.analytics.prepare import prepare_shop
from orderlens.schema import ShopTables, add_missing_columns
from orderlens.session import materialize_summary, materialize, scratch_scope
from orderlens.sources.keyed_table import KeyedTable
from orderlens.sources.outputs import OutputFolder
from orderlens.sources.stored_fact import FACT, fact_table, read_fact
from orderlens.sources.tables import (
    ORDER_UPDATES,
    ORDERS,
    read_shop,
    read_table,
    read_tables,
)


def _pending_updates(table: KeyedTable, updates: DataFrame) -> DataFrame:
    """Return each order's latest update, unless the table already has that or a newer version."""
    latest = materialize(changes.with_update_stamp(changes.latest_updates(updates)))
    return materialize(changes.filter_pending_updates(latest, table.near(latest)))


def ensure_fact_table(shop: ShopTables, out: OutputFolder) -> str:
    """Return the fact table's path, building the table first if it is missing or incomplete."""
    if not out.is_complete(FACT, "parquet"):
        out.write(FACT, build_fact(prepare_shop(shop)), "parquet")
    return out.path(FACT, "parquet")


def merge_updates(table: KeyedTable, shop: ShopTables, updates: DataFrame) -> None:
    """Upsert fact rows for the new and changed orders in `updates`.

    Stored rows track their last applied update, so duplicate and stale updates are ignored.
    Order columns missing from the change log are set to null in the upserted rows.
    """
    with scratch_scope():
        pending = _pending_updates(table, updates)
        if not pending.isEmpty():
            null_defaults = dict.fromkeys(table.schema.names, F.lit(None))
            table.upsert(
                add_missing_columns(
                    changes.changed_fact_rows(shop, pending), null_defaults
                )
            )


def fact_incremental_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the change log into the stored fact table, building the table first if needed.

    The merge is a single atomic upsert, so an interrupted run leaves the table consistent and can
    be retried.
    """
    shop = read_shop(spark, data_dir)
    updates = read_table(spark, data_dir, ORDER_UPDATES)
    path = ensure_fact_table(shop, OutputFolder.at(spark, output_dir))
    merge_updates(fact_table(spark, path), shop, updates)
    return read_fact(spark, path)


def monthly_kpi_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Restate the stored monthly summary for late-arriving updates and flag the restated months.

    Each order's latest update is stored alongside the summary, so the change log can arrive in
    batches and out of order. Counts are recomputed from their initial values, which makes reruns
    idempotent. Only months that differ from the stored summary are written.
    """
    orders, updates = read_tables(spark, data_dir, ORDERS, ORDER_UPDATES)
    out = OutputFolder.at(spark, output_dir)
    updates = updates.drop("order_note")
    initial = changes.initial_summary(orders)
    change_schema = changes.with_update_stamp(updates).schema
    summary = KeyedTable(
        spark, out.path("monthly_summary", "table"), ["month"], initial.schema
    )
    applied = KeyedTable(
        spark, out.path("monthly_changes", "table"), ["order_id"], change_schema
    )
    with scratch_scope():
        summary.upsert(initial, version=0)
        if not (pending := _pending_updates(applied, updates)).isEmpty():
            applied.upsert(pending)
        stored_summary = summary.read()
        restated = changes.restate_summary(stored_summary, orders, applied.read())
        if not (
            changed_months := materialize_summary(restated.subtract(stored_summary))
        ).isEmpty():
            summary.upsert(changed_months)
    return (
        summary.read().where((F.col("orders") > 0) | F.col("changed")).drop("initial")
    )
