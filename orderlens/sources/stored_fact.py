"""The persisted fact table: written by the build, updated by merges and read by the analyses.

The build writes immutable, plain Parquet files. Merged changes are stored in the `_merged`
subfolder, so a rebuild replaces both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.schema import ROW_VERSION_COL, ROW_VERSION_TYPE, InputError
from orderlens.sources import files
from orderlens.sources.csv_files import csv_scan
from orderlens.sources.csv_layout import CSV_SUFFIX
from orderlens.sources.keyed_table import KeyedTable
from orderlens.sources.tables import coerce_types

FACT = "fact_orders"


def fact_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open a Parquet fact table keyed by `order_id`. Merged rows carry their update's row version."""
    base_df = spark.read.parquet(path).withColumn(
        ROW_VERSION_COL, F.lit(None).cast(ROW_VERSION_TYPE)
    )
    return KeyedTable(
        spark, f"{path.rstrip('/')}/_merged", ["order_id"], base_df.schema, base=base_df
    )


def read_fact(spark: SparkSession, path: str) -> DataFrame:
    """Read a fact table as CSV if `path` ends in `.csv`, otherwise as Parquet with merges applied."""
    if not files.exists(spark, path):
        raise InputError(f"There is no fact table at {path}")
    if not path.rstrip("/").endswith(CSV_SUFFIX):
        return coerce_types(fact_table(spark, path).read().drop(ROW_VERSION_COL))
    fact_df, malformed_df = csv_scan(spark, path, null_tokens=[""])
    if bad_record := malformed_df.first():
        raise InputError(
            f"{bad_record.file} has {bad_record.flaw} in record {bad_record.line_no}"
        )
    return fact_df
