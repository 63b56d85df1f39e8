"""Streaming jobs that incrementally update demand, customer and delivery summaries.

Each job returns its output table. Rerunning with the same `output_dir` resumes from the
checkpoint and processes only new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.analytics.fact import order_contents, payments_per_order
from orderlens.analytics.rfm import with_recency
from orderlens.analytics.selection import delivered_orders
from orderlens.functions.numbers import fill_null, safe_ratio
from orderlens.functions.orders import is_late, purchase_month
from orderlens.functions.times import elapsed, month_start
from orderlens.operators.joins import lookup_join
from orderlens.schema import (
    DELIVERED_TS_COL,
    ESTIMATED_DELIVERY_COL,
    PURCHASE_TS_COL,
    filter_not_null,
)
from orderlens.session import run_in_parallel
from orderlens.settings import StreamSettings
from orderlens.sources.keyed_table import KeyedTable
from orderlens.sources.outputs import OutputFolder
from orderlens.sources.tables import (
    CUSTOMERS,
    ORDER_ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    read_tables,
    stream_table,
)
from orderlens.streaming.dedupe import deduplicate_stream
from orderlens.streaming.sinks import (
    merge_with_stored_totals,
    upsert_stream_with_lookup,
    upsert_stream,
)


def stream_monthly_demand(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: StreamSettings = StreamSettings(),
) -> DataFrame:
    """Maintain the distinct order count `y` per category and month, ignoring duplicate orders."""
    contents = order_contents(*read_tables(spark, data_dir, ORDER_ITEMS, PRODUCTS))
    categories = contents.select(
        "order_id", F.col("dominant_category").alias("category")
    ).dropna()
    categories = KeyedTable.for_lookups(categories, ["order_id"])

    def merge_order_counts(
        new_orders: DataFrame, demand_table: KeyedTable
    ) -> DataFrame:
        categorized_orders = new_orders.join(categories.near(new_orders), "order_id")
        counts = categorized_orders.groupBy("category", "month").agg(
            F.count("*").alias("y")
        )
        return merge_with_stored_totals(demand_table, counts, F.sum("y").alias("y"))

    orders = stream_table(spark, data_dir, ORDERS, settings.files_per_batch)
    new_orders = deduplicate_stream(
        orders.select("order_id", purchase_month()).dropna()
    )
    out = OutputFolder.at(spark, output_dir)
    schema = "category string, month date, y bigint"
    keys = ["category", "month"]
    return upsert_stream_with_lookup(
        new_orders, merge_order_counts, out, "monthly_demand", keys, schema, settings
    )


def stream_customer_rfm(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: StreamSettings = StreamSettings(),
) -> DataFrame:
    """Maintain each customer's frequency, spend, cohort and last purchase, and derive recency.

    Frequency counts the first occurrence of each order, which avoids keeping a list of orders per
    customer in state. Recency is computed on read because a new order changes it for all customers.
    """
    payments, customers = read_tables(spark, data_dir, PAYMENTS, CUSTOMERS)
    duplicate_customers = (
        customers.groupBy("customer_id").count().where(F.col("count") > 1)
    )
    payment_totals, address_counts = run_in_parallel(
        spark,
        lambda: KeyedTable.for_lookups(payments_per_order(payments), ["order_id"]),
        lambda: KeyedTable.for_lookups(duplicate_customers, ["customer_id"]),
    )

    def merge_customer_totals(batch_df: DataFrame, rfm_table: KeyedTable) -> DataFrame:
        paid_orders = lookup_join(
            batch_df, payment_totals.near(batch_df), ["order_id"], "inner"
        )
        increments = paid_orders.groupBy("customer_id").agg(
            F.count_if("is_first").alias("frequency_orders"),
            F.sum(F.when(~F.col("is_first"), F.col("payment_value"))).alias(
                "monetary_value"
            ),
            month_start(F.min(PURCHASE_TS_COL)).alias("cohort_month"),
            F.max(PURCHASE_TS_COL).alias("last_purchase"),
        )
        # Match the fact table's join fan-out: a customer's rows count once per address.
        weighted_spend = F.col("monetary_value") * fill_null("count", 1)
        joined_df = increments.join(
            address_counts.near(batch_df), "customer_id", "left"
        )
        return merge_with_stored_totals(
            rfm_table,
            joined_df.withColumn("monetary_value", weighted_spend).drop("count"),
            F.sum("frequency_orders").alias("frequency_orders"),
            F.sum("monetary_value").alias("monetary_value"),
            F.min("cohort_month").alias("cohort_month"),
            F.max("last_purchase").alias("last_purchase"),
        )

    orders = filter_not_null(
        stream_table(spark, data_dir, ORDERS, settings.files_per_batch), PURCHASE_TS_COL
    )
    order_rows = orders.select(
        "order_id", "customer_id", PURCHASE_TS_COL, F.lit(False).alias("is_first")
    )
    unique_orders = deduplicate_stream(order_rows.select("order_id", "customer_id"))
    combined_df = order_rows.unionByName(
        unique_orders.withColumn("is_first", F.lit(True)), allowMissingColumns=True
    )
    is_decimal = dict(payments.dtypes)["payment_value"].startswith("decimal")
    schema = f"""customer_id bigint, frequency_orders bigint,
        monetary_value {"decimal(38,6)" if is_decimal else "double"},
        cohort_month date, last_purchase timestamp_ntz"""
    out = OutputFolder.at(spark, output_dir)
    totals = upsert_stream_with_lookup(
        combined_df,
        merge_customer_totals,
        out,
        "customer_rfm",
        ["customer_id"],
        schema,
        settings,
    )
    return with_recency(totals)


def stream_daily_late_rate(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: StreamSettings = StreamSettings(),
) -> DataFrame:
    """Maintain the late-delivery rate per delivery day, updating past days as data arrives."""
    daily_stats = (
        delivered_orders(
            stream_table(spark, data_dir, ORDERS, settings.files_per_batch)
        )
        .groupBy(F.col(DELIVERED_TS_COL).cast("date").alias("delivery_day"))
        .agg(
            F.count("*").alias("delivered_rows"),
            F.count_if(is_late()).alias("late_rows"),
            safe_ratio(F.count_if(is_late()), F.count("*")).alias("late_rate"),
            F.max(elapsed(ESTIMATED_DELIVERY_COL, DELIVERED_TS_COL)).alias(
                "max_delay_days"
            ),
        )
    )
    out = OutputFolder.at(spark, output_dir)
    return upsert_stream(
        daily_stats, out, "daily_late_rate", ["delivery_day"], settings
    )
