"""Layout of a shop's CSV export: file names, headers and null tokens."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.schema import GEOGRAPHY_COLUMNS, ORDER_COLUMNS

CSV_SUFFIX = ".csv"

# Accepted file stems for each table, in order of preference.
FILE_ALIASES = {
    "orders": ("df_orders", "df_orders_dataset", "orders"),
    "order_items": ("df_orderitems", "df_order_items", "orderitems", "order_items"),
    "payments": ("df_payments", "payments"),
    "customers": ("df_customers", "customers"),
    "products": ("df_products", "products"),
}

# Columns expected in a complete export.
EXPECTED_COLUMNS = {
    "orders": ORDER_COLUMNS,
    "order_items": ("order_id", "order_item_id", "product_id"),
    "payments": ("order_id", "payment_value"),
    "customers": ("customer_id", *GEOGRAPHY_COLUMNS),
    "products": ("product_id", "product_category_name"),
}

# An export is rejected if any of these columns is missing.
REQUIRED_COLUMNS = {"orders": ("order_id",), "products": ("product_id",)}

# Strings that represent a missing value in exports.
NULL_TOKENS = ("", "NA", "N/A", "NULL", "null", "NaN")


def nullify_tokens(field: Column, tokens: Sequence[str] = NULL_TOKENS) -> Column:
    """Replace values that exactly match one of `tokens` with null."""
    return F.when(~field.isin(*tokens), field)


def _match_rank(stem: Column, aliases: Sequence[str]) -> Column:
    """Rank a file stem against `aliases` as a struct that sorts best first, or null if unmatched."""

    def build_match(rank: Column, match_kind: str) -> Column:
        kind_col = F.lit(match_kind).alias("match_kind")
        return F.struct(
            rank.cast("int").alias("rank"), "file_name", kind_col, "data_lines"
        )

    exact_rank = F.array_position(F.lit(list(aliases)), stem)
    alias_pattern = "|".join(alias.replace("_", "") for alias in aliases)
    return F.when(exact_rank > 0, build_match(exact_rank, "exact")).when(
        F.translate(stem, "_", "").rlike(alias_pattern),
        build_match(F.lit(len(aliases) + 1), "substring"),
    )


def match_files(listing: DataFrame) -> DataFrame:
    """Select the best file per folder and table from `listing` (folder, file_name, data_lines).

    An 'exact' match (the stem equals an alias) takes precedence over a 'substring' match, which
    ignores underscores. Ties go to the file name that sorts first. Unmatched tables are 'missing'.
    """
    file_name = F.col("file_name")
    stem = F.lower(F.left(file_name, F.length(file_name) - len(CSV_SUFFIX)))
    candidates = [
        F.struct(
            F.lit(table).alias("table_name"),
            _match_rank(F.col("stem"), aliases).alias("match"),
        )
        for table, aliases in FILE_ALIASES.items()
    ]
    return (
        listing.withColumn("stem", F.when(file_name.endswith(CSV_SUFFIX), stem))
        .select("folder", F.inline(F.array(*candidates)))
        .groupBy("folder", "table_name")
        .agg(F.min("match").alias("match"))
        .select(
            "folder",
            "table_name",
            "match.file_name",
            F.coalesce("match.match_kind", F.lit("missing")).alias("match_kind"),
            "match.data_lines",
        )
    )
