"""Build the processed tables and the fact table for a single shop."""

from __future__ import annotations

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from orderlens.analytics.audit import dataset_sanity
from orderlens.analytics.fact import build_fact
from orderlens.analytics.prepare import prepare_shop
from orderlens.plans.inputs import fact_view
from orderlens.schema import ShopTables
from orderlens.session import run_in_parallel, materialize
from orderlens.settings import PreparationSettings
from orderlens.sources.outputs import OutputFolder
from orderlens.sources.stored_fact import FACT
from orderlens.sources.tables import read_shop

log = logging.getLogger(__name__)

ALL_ADAPTATIONS = PreparationSettings(
    shift_dates=True,
    recode_categories=True,
    reassign_customers=True,
    cancel_orders=True,
)


def run(
    shop: ShopTables,
    out: OutputFolder,
    settings: PreparationSettings = PreparationSettings(),
    processed_format: str = "parquet",
) -> DataFrame:
    """Write the `*_processed` tables, fact table and sanity metrics; return the fact table."""
    shop = prepare_shop(shop, settings)
    if settings.reassign_customers:
        shop = replace(shop, orders=materialize(shop.orders))
    processed_tables = {
        f"{name}_processed": table for name, table in shop.tables().items()
    }
    if shop.quarantine is not None:
        processed_tables["quarantine"] = shop.quarantine
        log.info("Setting %d malformed records aside", shop.quarantine.count())
    fact, sanity_metrics, _ = run_in_parallel(
        out.spark,
        lambda: out.store(FACT, build_fact(shop)),
        lambda: out.store("dataset_sanity", dataset_sanity(shop.orders), "csv").first(),
        lambda: out.publish(processed_tables, processed_format),
    )
    log.info("Built the fact table: %s", sanity_metrics.asDict())
    return fact


def fact_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and store the order-level fact table that every analysis reads."""
    return run(read_shop(spark, data_dir), OutputFolder.at(spark, output_dir))


def build_adapted_dataset(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: PreparationSettings = ALL_ADAPTATIONS,
) -> DataFrame:
    """Build the fact table with shifted dates, recoded categories, repeat buyers and cancellations.

    `settings` enables or disables each of the four transformations.
    """
    return run(read_shop(spark, data_dir), OutputFolder.at(spark, output_dir), settings)


def fact_csv_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the fact table as CSV for downstream tools, then read it back and return it."""
    return OutputFolder.at(spark, output_dir).store(
        FACT, fact_view(spark, data_dir), "csv"
    )
