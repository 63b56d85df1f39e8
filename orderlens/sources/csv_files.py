"""Read and write CSV files with headers (RFC 4180, UTF-8): raw shop exports and published tables."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderlens.schema import InputError, ShopTables, conform_schema, filter_not_null
from orderlens.session import (
    drop_materialized,
    run_in_parallel,
    materialize_summary,
    materialize,
    create_local_df,
)
from orderlens.sources import csv_records, files
from orderlens.sources.csv_layout import (
    CSV_SUFFIX,
    NULL_TOKENS,
    REQUIRED_COLUMNS,
    match_files,
    nullify_tokens,
)
from orderlens.sources.tables import coerce_types

# Spark's defaults escape with backslashes, drop NULs, trim whitespace and truncate to milliseconds.
_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write a DataFrame as CSV part files with headers, overwriting any existing output."""
    df.write.mode("overwrite").options(**_CSV_OPTIONS, lineSep="\n", emptyValue="").csv(
        path
    )


def read_written_csv(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read the output of `write_csv`. Values round-trip, except that empty strings become null.

    The line separator is explicit because auto-detection would rewrite carriage returns in values.
    """
    return spark.read.options(**_CSV_OPTIONS, lineSep="\n", multiLine="true").csv(
        path, schema=schema
    )


def csv_scan(
    spark: SparkSession,
    path: str,
    quoted_line_breaks: bool = True,
    null_tokens: Sequence[str] = NULL_TOKENS,
) -> tuple[DataFrame, DataFrame]:
    """Read a CSV file, or a folder of files sharing a header, as (valid rows, malformed records).

    Column names are normalised; for duplicate names, the first column is used. Timestamps and
    amounts are parsed. All other columns remain strings, so IDs and zip codes keep leading zeros.
    See `csv_records.scan_records` for `quoted_line_breaks`.
    """
    records = csv_records.scan_raw_records(
        spark, files.escape_glob(path), quoted_line_breaks
    )
    column_names = _read_first_header(records)
    field_cols = [f"field_{index}" for index in range(len(column_names))]
    parsed_df = materialize(_parse_records(records, field_cols))
    first_id = F.min_by("id", F.struct("block", "id")).alias("id")
    block_starts = parsed_df.groupBy("file", "block").agg(F.min("id").alias("id"))
    # Safe to broadcast: one ID per file is smaller than the file listing Spark already holds.
    header_ids = F.broadcast(
        materialize_summary(block_starts.groupBy("file").agg(first_id).select("id"))
    )
    if not any(column_names) or _has_header_mismatch(
        parsed_df.join(header_ids, "id", "semi"), field_cols, column_names
    ):
        drop_materialized(parsed_df)
        raise InputError(
            f"{path} has no readable header, or its files differ in theirs"
        )

    columns = {
        name: nullify_tokens(
            F.col(field_cols[column_names.index(name)]), null_tokens
        ).alias(name)
        for name in filter(None, column_names)
    }
    valid_df = parsed_df.where(F.isnull("flaw") & ~F.col("is_empty")).join(
        header_ids, "id", "anti"
    )
    numbered_df = csv_records.add_line_numbers(parsed_df.drop("is_empty", *field_cols))
    malformed_df = csv_records.filter_data_records(filter_not_null(numbered_df, "flaw"))
    return coerce_types(valid_df.select(*columns.values())), malformed_df


def _read_first_header(records: DataFrame) -> list[str]:
    """Return any one file's column names. Reads one record unless files start with a blank block."""
    header_expr = csv_records.parse_header("line_text")
    header = records.drop("id").where(F.col("block") == 0).select(header_expr).first()
    header = (
        header
        or records.orderBy("file", "block", "id").limit(1).select(header_expr).first()
    )
    return header[0] if header else []


def _parse_records(records: DataFrame, field_cols: Sequence[str]) -> DataFrame:
    """Split each record into `field_cols`, along with its source position and any parse error."""
    flagged_df = records.withColumn("is_empty", F.col("line_text") == "")
    parsed_df = csv_records.with_fields(flagged_df, F.lit(len(field_cols)))
    values = [
        F.get("fields", index).alias(name) for index, name in enumerate(field_cols)
    ]
    return parsed_df.select(
        "file", "block", "id", "is_empty", "flaw", "line_text", *values
    )


def _has_header_mismatch(
    headers: DataFrame, field_cols: Sequence[str], expected_names: Sequence[str]
) -> bool:
    """Return whether any parsed header record differs from `expected_names`."""
    header_text = F.coalesce("line_text", csv_records.join_fields(F.array(*field_cols)))
    distinct_headers = (
        headers.select(csv_records.parse_header(header_text)).distinct().take(2)
    )
    return [row[0] for row in distinct_headers] != [expected_names]


def load_raw_tables(
    spark: SparkSession, folder: str, quoted_line_breaks: bool = True
) -> ShopTables:
    """Load a shop's five CSV files. If any are missing, the error lists them and what is available."""
    entries = files.list_folder(spark, folder)
    file_names = [entry.name for entry in entries if entry.name.endswith(CSV_SUFFIX)]
    if not file_names:
        raise InputError(f"{folder} holds no CSV files")
    listing = create_local_df(
        spark,
        [(folder, name, None) for name in file_names],
        "folder string, file_name string, data_lines bigint",
    )
    file_by_table = {
        row.table_name: row.file_name for row in match_files(listing).collect()
    }
    missing = sorted(table for table, name in file_by_table.items() if name is None)
    if missing:
        raise InputError(
            f"{folder} has no file for tables {missing}; available: {file_names}"
        )
    paths = [f"{folder}/{name}" for name in file_by_table.values()]
    scans = [partial(csv_scan, spark, path, quoted_line_breaks) for path in paths]
    valid_dfs, malformed_dfs = zip(*run_in_parallel(spark, *scans), strict=True)
    tables = {
        table: conform_schema(df, file_by_table[table], REQUIRED_COLUMNS.get(table, ()))
        for table, df in zip(file_by_table, valid_dfs, strict=True)
    }
    return ShopTables(**tables, quarantine=reduce(DataFrame.union, malformed_dfs))
