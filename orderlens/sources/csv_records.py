"""Parse untrusted CSV exports into records and fields (RFC 4180).

Spark's CSV reader finds the record boundaries. It tolerates invalid quoting, so the raw text is
then validated and split with the same expression that is used for ingested exports.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.functions.numbers import fill_null
from orderlens.functions.text import normalize_name
from orderlens.operators.joins import lookup_join
from orderlens.session import materialize_summary, materialize

# No real record parses as a single boolean, so its full text goes to the corrupt-record column.
_RAW_SCHEMA = "only_field boolean, line_text string"
# The line separator is explicit because auto-detection would rewrite carriage returns in values.
_RAW_OPTIONS = {
    "columnNameOfCorruptRecord": "line_text",
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "maxColumns": 1 << 20,
}

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_QUOTED_TEXT}"|[^",]*+)'
_RECORD = rf"\A{_FIELD}(?:,{_FIELD})*+\z"


def _unquote(field: Column) -> Column:
    unescaped = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unescaped).otherwise(field)


def split_record(text: Column) -> Column:
    """Split a record into fields, returning null if its quoting is invalid."""
    quoted_fields = F.regexp_extract_all(
        F.concat(text, F.lit(",")), F.lit(f"({_FIELD}),")
    )
    return F.when(~text.contains('"'), F.split(text, ",")).when(
        text.rlike(_RECORD), F.transform(quoted_fields, _unquote)
    )


def join_fields(fields: Column) -> Column:
    """Join the non-null `fields` into a CSV record. This is the inverse of `split_record`."""

    def quote_if_needed(field: Column) -> Column:
        escaped = F.concat(
            F.lit('"'), F.replace(field, F.lit('"'), F.lit('""')), F.lit('"')
        )
        return F.when(field.rlike('[",]'), escaped).otherwise(field)

    return F.array_join(F.transform(fields, quote_if_needed), ",")


def parse_header(text: Column | str) -> Column:
    """Return a header's normalised column names, or an empty array if it is empty or malformed."""
    without_bom = F.regexp_replace(text, r"\A\x{FEFF}", "")
    fields = split_record(F.nullif(without_bom, F.lit("")))
    return fill_null(F.transform(fields, normalize_name), [])


def filter_data_records(records: DataFrame) -> DataFrame:
    """Filter out headers and empty records."""
    return records.where((F.col("line_no") > 1) & (F.col("line_text") != ""))


def with_fields(records: DataFrame, header_size: Column) -> DataFrame:
    """Add the parsed `fields`. Only malformed records get a `flaw` and retain their `line_text`."""
    parse_error = F.when(F.isnull("fields"), "wrong quoting").when(
        F.array_size("fields") > header_size, "more fields than the header"
    )
    return (
        records.withColumn("fields", split_record(F.col("line_text")))
        .withColumn("flaw", parse_error)
        .withColumn("line_text", F.when(F.isnotnull("flaw"), F.col("line_text")))
    )


def scan_records(
    spark: SparkSession, pattern: str, quoted_line_breaks: bool = True
) -> DataFrame:
    """Read non-empty records from matching files as `file`, `line_no` (1-based) and `line_text`.

    With `quoted_line_breaks`, quoted fields may span any number of lines. Each file is then read
    by a single task, and a record with an unterminated quote extends to the next quote. Otherwise,
    files are split across tasks and every non-blank line is a record.
    """
    return add_line_numbers(
        materialize(scan_raw_records(spark, pattern, quoted_line_breaks))
    )


def scan_raw_records(
    spark: SparkSession, pattern: str, quoted_line_breaks: bool
) -> DataFrame:
    """Read records like `scan_records`, with `block` and a unique `id` as sort keys, not `line_no`.

    IDs are not stable across scans, so materialize the records before relying on them.
    """
    raw_df = spark.read.options(**_RAW_OPTIONS, multiLine=quoted_line_breaks).csv(
        pattern, _RAW_SCHEMA
    )
    text = F.coalesce("line_text", F.col("only_field").cast("string"), F.lit('""'))
    return raw_df.select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("id"),
        F.regexp_replace(text, r"\A\n+|\r?\n?\z", "").alias("line_text"),
    )


def add_line_numbers(records: DataFrame) -> DataFrame:
    """Replace `block` and `id` with `line_no` in the materialized output of `scan_raw_records`."""
    cumulative_count = F.sum("size").over(Window.partitionBy("file").orderBy("block"))
    block_offsets = materialize_summary(
        records.groupBy("file", "block")
        .agg(F.count("*").alias("size"), F.max("id").alias("last_id"))
        .select("file", "block", (cumulative_count - F.col("last_id")).alias("shift"))
    )
    line_no = (F.col("id") + F.col("shift")).alias("line_no")
    data_cols = records.drop("file", "block", "id").columns
    return lookup_join(records, block_offsets, ["file", "block"], "inner").select(
        "file", line_no, *data_cols
    )
