"""Ingest and parse the CSV exports of many shops as a single table with one row per record.

Every file has its own header. Headers are therefore treated as data and joined to the records,
so one query plan reads any number of folders and large files are distributed across tasks.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.numbers import constant, fill_null, parse_number
from orderlens.functions.times import parse_iso_time
from orderlens.operators.joins import lookup_join
from orderlens.schema import (
    DEFAULT_CATEGORY,
    DEFAULT_STATUS,
    ORDER_TIMESTAMP_COLUMNS,
    filter_not_null,
)
from orderlens.sources import csv_records, files
from orderlens.sources.csv_layout import (
    CSV_SUFFIX,
    EXPECTED_COLUMNS,
    REQUIRED_COLUMNS,
    match_files,
    nullify_tokens,
)

_FILE_KEY = ["folder", "file_name"]

_COLUMN_DEFAULTS = {
    "order_status": DEFAULT_STATUS,
    "product_category_name": DEFAULT_CATEGORY,
}


def _missing_columns(columns_by_table: Mapping[str, Sequence[str]]) -> Column:
    columns_map = constant(columns_by_table, "map<string, array<string>>")
    return F.sort_array(
        F.array_except(F.try_element_at(columns_map, "table_name"), "available")
    )


def ingest_exports(
    spark: SparkSession, root: str, quoted_line_breaks: bool = True
) -> DataFrame:
    """Build the export lines table from the CSV files in the immediate subfolders of `root`."""
    pattern = f"{files.escape_glob(root)}/*/*{CSV_SUFFIX}"
    records = csv_records.scan_records(spark, pattern, quoted_line_breaks)
    path = F.url_decode(F.replace("file", F.lit("+"), F.lit("%2B")))
    folder, file_name = (
        F.split_part(path, F.lit("/"), F.lit(index)) for index in (-2, -1)
    )
    return records.select(
        folder.alias("folder"), file_name.alias("file_name"), "line_no", "line_text"
    )


def list_files(lines: DataFrame) -> DataFrame:
    """List the files in each folder with their line counts, excluding the header."""
    return lines.groupBy(*_FILE_KEY).agg(
        F.count_if(F.col("line_no") > 1).alias("data_lines")
    )


def list_files_for_missing_tables(listing: DataFrame) -> DataFrame:
    """For each table missing from a folder, return one row per CSV file available in that folder."""
    missing = (
        match_files(listing).where(F.isnull("file_name")).select("folder", "table_name")
    )
    csv_files = listing.where(F.col("file_name").endswith(CSV_SUFFIX))
    available = csv_files.select("folder", F.col("file_name").alias("available_file"))
    return missing.join(available, "folder", "left")


def read_headers(lines: DataFrame, listing: DataFrame) -> DataFrame:
    """Return the matched file, if any, and the available and missing columns per folder and table."""
    header_expr = csv_records.parse_header("line_text")
    headers = lines.where(F.col("line_no") == 1).select(
        *_FILE_KEY, header_expr.alias("available")
    )
    return (
        match_files(listing)
        .join(headers, _FILE_KEY, "left")
        .select(
            "folder",
            "table_name",
            "file_name",
            fill_null("available", []).alias("available"),
        )
        .withColumn("missing", _missing_columns(EXPECTED_COLUMNS))
    )


def find_invalid_tables(headers: DataFrame) -> DataFrame:
    """Return the rows of `headers` that invalidate their folder, with the reason in `problem`."""
    missing_required = _missing_columns(REQUIRED_COLUMNS)
    problem = F.when(F.isnull("file_name"), "no file").when(
        F.array_size(missing_required) > 0,
        F.concat(F.lit("no column "), F.array_join(missing_required, ", ")),
    )
    return headers.withColumn("problem", problem).dropna(subset="problem")


def read_records(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Parse the non-empty data lines of the files in `headers`, setting `flaw` on malformed ones."""
    layout = headers.select(*_FILE_KEY, "table_name", "available")
    records = lookup_join(
        csv_records.filter_data_records(lines), layout, _FILE_KEY, "inner"
    )
    return csv_records.with_fields(records, F.array_size("available"))


def malformed_records(records: DataFrame) -> DataFrame:
    """Return the records to quarantine, with their source position, parse error and raw text."""
    malformed_df = filter_not_null(records, "flaw")
    return malformed_df.select(*_FILE_KEY, "line_no", "table_name", "flaw", "line_text")


def file_has_column(name: str) -> Column:
    """Check whether the source file of a record or header has the column `name`."""
    return F.array_contains("available", name)


def text_field(name: str) -> Column:
    """Return a record's first field called `name`, or null if it is absent or a null token."""
    position = F.array_position("available", name).cast("int")
    return nullify_tokens(F.get("fields", position - 1))


def _typed_field(name: str) -> Column:
    field = F.col(name)
    if name in ORDER_TIMESTAMP_COLUMNS:
        return parse_iso_time(field)
    if name == "payment_value":
        return parse_number(field)
    if name in _COLUMN_DEFAULTS:
        return F.when(file_has_column(name), field).otherwise(_COLUMN_DEFAULTS[name])
    return field


def _filter_valid_records(records: DataFrame, table_name: str) -> DataFrame:
    return records.where((F.col("table_name") == table_name) & F.isnull("flaw"))


def _extra_fields(expected_cols: Sequence[str]) -> Column:
    """Return the fields not in `expected_cols` as a JSON object, or null if there are none."""
    entries = F.transform(
        "available", lambda name, i: F.struct(name.alias("name"), i.alias("at"))
    )
    sorted_extras = F.array_sort(
        F.filter(entries, lambda entry: ~entry["name"].isin(*expected_cols))
    )

    def encode_json(extras: Column) -> Column:
        deduplicated = F.filter(
            extras, lambda e, i: ~e["name"].eqNullSafe(F.get(extras, i - 1)["name"])
        )
        values = F.transform(
            deduplicated, lambda e: nullify_tokens(F.get("fields", e["at"]))
        )
        return F.when(
            F.size(extras) > 0,
            F.to_json(F.map_from_arrays(deduplicated["name"], values)),
        )

    # Bind the sorted entries to a lambda variable to evaluate them once, regardless of header width.
    return F.transform(F.array(sorted_extras), encode_json)[0]


def build_typed_table(records: DataFrame, table_name: str) -> DataFrame:
    """Return a table's valid records: folder, line_no, available, typed columns and extra_fields."""
    expected_cols = EXPECTED_COLUMNS[table_name]
    fields = [text_field(name).alias(name) for name in expected_cols]
    extras = _extra_fields(expected_cols).alias("extra_fields")
    untyped_df = _filter_valid_records(records, table_name).select(
        "folder", "line_no", "available", *fields, extras
    )
    return untyped_df.withColumns({name: _typed_field(name) for name in expected_cols})


def payment_totals(records: DataFrame) -> DataFrame:
    """Aggregate payments by folder and order: row count, unparseable value count and total amount."""
    payments = _filter_valid_records(records, "payments").select(
        "folder",
        text_field("order_id").alias("order_id"),
        text_field("payment_value").alias("text"),
        file_has_column("payment_value").alias("has_amounts"),
    )
    return (
        filter_not_null(payments, "order_id")
        .withColumn("amount", parse_number(F.col("text")))
        .groupBy("folder", "order_id")
        .agg(
            F.count("*").alias("payment_rows"),
            (F.count("text") - F.count("amount")).alias("unreadable_values"),
            F.sum(F.when(F.col("has_amounts"), fill_null("amount", 0.0))).alias(
                "payment_value"
            ),
        )
    )
