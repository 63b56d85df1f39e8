"""Paths, schemas and readers for the shop's Parquet tables."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.numbers import finite_or_null, parse_number
from orderlens.functions.times import parse_iso_time, parse_timestamp
from orderlens.schema import (
    DELAY_COL,
    LEAD_TIME_COL,
    ORDER_TIMESTAMP_COLUMNS,
    PURCHASE_TS_COL,
    InputError,
    ShopTables,
    conform_schema,
)
from orderlens.session import run_in_parallel
from orderlens.sources import files


@dataclass(frozen=True)
class Table:
    """A table stored as `<name>.parquet`, either a single file or a folder of part files."""

    name: str
    schema: str
    required: tuple[str, ...]

    def path(self, data_dir: str) -> str:
        """Return the table's path under `data_dir`."""
        return f"{data_dir}/{self.name}.parquet"


_ORDER_FIELDS = """
    order_id bigint, customer_id bigint, order_status string,
    order_purchase_timestamp timestamp_ntz, order_approved_at timestamp_ntz,
    order_delivered_timestamp timestamp_ntz, order_estimated_delivery_date timestamp_ntz,
    order_note string"""

ORDERS = Table(
    "shop_orders", _ORDER_FIELDS, ("order_id", "customer_id", PURCHASE_TS_COL)
)
ORDER_ITEMS = Table(
    "order_items",
    """order_id bigint, order_item_id bigint, product_id bigint, price decimal(18,2),
    shipping_charges decimal(18,2)""",
    ("order_id", "product_id"),
)
PAYMENTS = Table(
    "order_payments",
    """order_id bigint, payment_sequential int, payment_type string, payment_installments int,
    payment_value decimal(18,2), paid_at timestamp_ntz""",
    ("order_id", "payment_value"),
)
CUSTOMERS = Table(
    "shop_customers",
    """customer_id bigint, customer_zip_code_prefix string, customer_city string,
    customer_state string""",
    ("customer_id",),
)
PRODUCTS = Table(
    "shop_products",
    """product_id bigint, product_category_name string, product_weight_g int,
    product_description string""",
    ("product_id",),
)
ORDER_UPDATES = Table(
    "order_updates",
    f"update_id bigint, updated_at timestamp_ntz, {_ORDER_FIELDS}",
    ("update_id", "updated_at", "order_id"),
)
CARRIER_QUOTES = Table(
    "carrier_quotes",
    "order_id bigint, carrier string, late_risk double",
    ("order_id", "carrier", "late_risk"),
)
EXPORT_LINES = Table(
    "export_lines",
    "folder string, file_name string, line_no bigint, line_text string",
    ("folder", "file_name", "line_no", "line_text"),
)

SHOP_TABLES = {
    "orders": ORDERS,
    "order_items": ORDER_ITEMS,
    "payments": PAYMENTS,
    "customers": CUSTOMERS,
    "products": PRODUCTS,
}

_MEASURES = ("items", "payment_value", LEAD_TIME_COL, DELAY_COL)


def coerce_types(df: DataFrame) -> DataFrame:
    """Cast timestamp, measure and flag columns to their expected types; invalid values become null."""
    casts: dict[str, Column] = {}
    for name, dtype in df.dtypes:
        if name in ORDER_TIMESTAMP_COLUMNS and dtype == "string":
            casts[name] = parse_iso_time(F.col(name))
        elif name in ORDER_TIMESTAMP_COLUMNS and dtype != "timestamp_ntz":
            casts[name] = parse_timestamp(name)
        elif name in _MEASURES and dtype == "string":
            casts[name] = parse_number(F.col(name))
        elif name in _MEASURES and dtype in ("float", "double"):
            casts[name] = finite_or_null(F.col(name))
        elif name == "on_time" and dtype != "boolean":
            casts[name] = F.col(name).try_cast("boolean")
    return df.withColumns(casts) if casts else df


def _require_tables(
    spark: SparkSession, data_dir: str, tables: Sequence[Table]
) -> None:
    missing = [
        table.name for table in tables if not files.exists(spark, table.path(data_dir))
    ]
    if missing:
        available = [entry.name for entry in files.list_folder(spark, str(data_dir))]
        raise InputError(f"{data_dir} lacks tables {missing}; available: {available}")


def _scan(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    df = spark.read.parquet(table.path(data_dir))
    return coerce_types(conform_schema(df, table.name, table.required))


def read_tables(spark: SparkSession, data_dir: str, *tables: Table) -> list[DataFrame]:
    """Read several tables, raising an error that names any missing tables or required columns."""
    _require_tables(spark, data_dir, tables)
    return run_in_parallel(
        spark, *(partial(_scan, spark, data_dir, table) for table in tables)
    )


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read one table, raising an error if it or a required column is missing."""
    _require_tables(spark, data_dir, [table])
    return _scan(spark, data_dir, table)


def read_shop(
    spark: SparkSession, data_dir: str, names: Sequence[str] = tuple(SHOP_TABLES)
) -> ShopTables:
    """Read the named shop tables (all five by default)."""
    tables = read_tables(spark, data_dir, *(SHOP_TABLES[name] for name in names))
    return ShopTables(**dict(zip(names, tables, strict=True)))


def stream_table(
    spark: SparkSession, data_dir: str, table: Table, files_per_batch: int
) -> DataFrame:
    """Stream a table with its declared schema, reading up to `files_per_batch` files per trigger."""
    _require_tables(spark, data_dir, [table])
    path = table.path(data_dir)
    if files.is_file(spark, path):
        # The streaming file source needs a folder or a glob, so use a glob matching just this file.
        path = f"{data_dir}/{{{table.name}}}.parquet"
    reader = spark.readStream.schema(table.schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # By default, Spark skips files more than a week older than the newest file it has seen.
    return reader.option("maxFileAge", "36500d").parquet(path)
