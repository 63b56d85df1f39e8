"""Validate and load raw CSV exports from multiple shops, with one folder per shop."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.analytics.audit import dataset_sanity
from orderlens.analytics.fact import build_fact
from orderlens.analytics.prepare import prepare_shop
from orderlens.operators.joins import SkewProbe, lookup_join
from orderlens.schema import (
    DEFAULT_CATEGORY,
    FACT_MEASURES,
    ORDER_COLUMNS,
    ShopTables,
    filter_not_null,
)
from orderlens.session import materialize, scratch_scope
from orderlens.sources import export_lines
from orderlens.sources.csv_layout import EXPECTED_COLUMNS, match_files
from orderlens.sources.export_lines import file_has_column
from orderlens.sources.outputs import OutputFolder
from orderlens.sources.stored_fact import FACT
from orderlens.sources.tables import EXPORT_LINES, read_table

_SCOPE = ["folder"]
_FACT_COLUMNS = (*_SCOPE, *ORDER_COLUMNS, *FACT_MEASURES)


def _read_lines_and_headers(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    lines = read_table(spark, data_dir, EXPORT_LINES)
    return lines, export_lines.read_headers(lines, export_lines.list_files(lines))


def _read_table_records(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    lines, headers = _read_lines_and_headers(spark, data_dir)
    table_headers = materialize(headers.where(F.col("table_name") == table_name))
    return export_lines.read_records(lines, table_headers)


def resolve_export_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Resolve the source file for each of the five tables in each folder.

    If a table is missing, the folder's CSV files are listed in the `missing_tables` output.
    """
    listing = materialize(
        export_lines.list_files(read_table(spark, data_dir, EXPORT_LINES))
    )
    out = OutputFolder.at(spark, output_dir)
    out.write(
        "missing_tables", export_lines.list_files_for_missing_tables(listing), "csv"
    )
    return match_files(listing)


def export_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each matched file's normalised column names and any missing expected columns."""
    _, headers = _read_lines_and_headers(spark, data_dir)
    return filter_not_null(headers, "file_name")


def orders_csv_scan(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse all folders' orders into one typed table, writing malformed records to `quarantine`."""
    records = _read_table_records(spark, data_dir, "orders")
    out = OutputFolder.at(spark, output_dir)
    out.write("quarantine", export_lines.malformed_records(records), "csv")
    return export_lines.build_typed_table(records, "orders").drop(
        "available", "extra_fields"
    )


def payments_csv_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum payments per order from the raw CSV lines and count unparseable amounts."""
    return export_lines.payment_totals(_read_table_records(spark, data_dir, "payments"))


def build_dataset_from_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build processed tables and fact rows for every valid folder, and return the fact table.

    All outputs are CSV with a `folder` column; folder-specific columns are stored as JSON in
    `extra_fields`. In addition to the six tables, `rejected_folders` and `missing_tables` record
    why a folder was rejected, `quarantine` holds the malformed records, and `dataset_sanity` has
    each folder's order count, cancellation rate and repeat share.
    """
    with scratch_scope() as materialize_result:
        outputs = _build_dataset(read_table(spark, data_dir, EXPORT_LINES))
        outputs[FACT] = materialize_result(outputs[FACT])
        OutputFolder.at(spark, output_dir).publish(outputs)
    return outputs[FACT].select(*_FACT_COLUMNS)


def _build_dataset(lines: DataFrame) -> dict[str, DataFrame]:
    listing = materialize(export_lines.list_files(lines))
    headers = materialize(export_lines.read_headers(lines, listing))
    invalid_tables = export_lines.find_invalid_tables(headers)
    valid_headers = headers.join(invalid_tables, _SCOPE, "anti")
    records = materialize(
        export_lines.read_records(lines, valid_headers), ["table_name"]
    )
    tables = {
        name: export_lines.build_typed_table(records, name) for name in EXPECTED_COLUMNS
    }
    shop = prepare_shop(ShopTables(**tables))

    available_cols = F.array_join("available", ", ").alias("available_columns")
    outputs = {
        FACT: _build_folder_facts(shop, valid_headers),
        "dataset_sanity": dataset_sanity(shop.orders, by=_SCOPE),
        "quarantine": export_lines.malformed_records(records),
        "rejected_folders": invalid_tables.select(
            "folder", "table_name", "problem", available_cols
        ),
        "missing_tables": export_lines.list_files_for_missing_tables(listing),
    }
    for name, table in shop.tables().items():
        outputs[f"{name}_processed"] = table.drop("line_no", "available")
    return outputs


def _build_folder_facts(shop: ShopTables, headers: DataFrame) -> DataFrame:
    """Build fact rows for all folders, applying per-folder fallbacks for missing columns."""
    has_item_id = file_has_column("order_item_id")
    item_id = F.when(has_item_id, F.col("order_item_id")).otherwise(F.col("product_id"))
    inputs = replace(
        shop,
        orders=shop.orders.drop("line_no", "available"),
        order_items=shop.order_items.withColumn("order_item_id", item_id),
        payments=shop.payments.where(file_has_column("payment_value")),
    )
    missing_join_key = ~(file_has_column("order_id") & file_has_column("product_id"))
    fallbacks = headers.where(
        (F.col("table_name") == "order_items") & missing_join_key
    ).select(*_SCOPE, F.lit(DEFAULT_CATEGORY).alias("_fallback"))
    fact = lookup_join(
        build_fact(inputs, _SCOPE),
        fallbacks,
        _SCOPE,
        probe=SkewProbe(inputs.orders, _SCOPE),
    )
    category = F.coalesce("_fallback", "dominant_category")
    return fact.withColumn("dominant_category", category).drop("_fallback")
