"""Column names for the shop data model and schema validation for input tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame

PURCHASE_TS_COL = "order_purchase_timestamp"
APPROVED_TS_COL = "order_approved_at"
DELIVERED_TS_COL = "order_delivered_timestamp"
ESTIMATED_DELIVERY_COL = "order_estimated_delivery_date"
LEAD_TIME_COL = "delivery_lead_time_days"
DELAY_COL = "delay_vs_estimated_days"

ORDER_TIMESTAMP_COLUMNS = (
    PURCHASE_TS_COL,
    APPROVED_TS_COL,
    DELIVERED_TS_COL,
    ESTIMATED_DELIVERY_COL,
)
ORDER_COLUMNS = ("order_id", "customer_id", "order_status", *ORDER_TIMESTAMP_COLUMNS)
GEOGRAPHY_COLUMNS = ("customer_city", "customer_state", "customer_zip_code_prefix")
# Fact table columns in addition to ORDER_COLUMNS.
FACT_MEASURES = (
    "items",
    "payment_value",
    "dominant_category",
    *GEOGRAPHY_COLUMNS,
    LEAD_TIME_COL,
    DELAY_COL,
    "on_time",
)

# Version column in merge target tables. Identifies the change that produced each row.
ROW_VERSION_COL = "_stamp"
ROW_VERSION_TYPE = "struct<updated_at: timestamp_ntz, update_id: bigint>"

# Defaults for a status, category or state missing from the input.
DEFAULT_STATUS = "delivered"
DEFAULT_CATEGORY = "Otros"
DEFAULT_STATE = "NA"


@dataclass(frozen=True)
class ShopTables:
    """The five input tables. Tables that an analysis does not need can be omitted."""

    orders: DataFrame
    order_items: DataFrame | None = None
    payments: DataFrame | None = None
    customers: DataFrame | None = None
    products: DataFrame | None = None
    quarantine: DataFrame | None = None
    """Malformed records from the raw files that could not be parsed."""

    def tables(self) -> dict[str, DataFrame]:
        """Return the available input tables by name, excluding the quarantine table."""
        inputs = vars(self) | {"quarantine": None}
        return {name: df for name, df in inputs.items() if df is not None}


class InputError(ValueError):
    """Raised when an input table, file or required column is missing."""


def has_columns(df: DataFrame, *columns: str) -> bool:
    """Return whether `df` contains all the given columns."""
    return set(columns) <= set(df.columns)


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of `columns`. Unlike `dropna`, allows predicate pushdown."""
    return df.where(" AND ".join(f"`{name}` IS NOT NULL" for name in columns))


def conform_schema(
    df: DataFrame,
    table_name: str,
    required: Iterable[str] = (),
    defaults: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Validate that required columns exist and add missing optional columns from `defaults`."""
    missing = [name for name in required if name not in df.columns]
    if missing:
        raise InputError(
            f"{table_name} lacks columns {missing}; available: {sorted(df.columns)}"
        )
    return add_missing_columns(df, defaults or {})


def add_missing_columns(df: DataFrame, defaults: Mapping[str, Column]) -> DataFrame:
    """Add any columns in `defaults` that are missing from `df`."""
    missing = {
        name: value for name, value in defaults.items() if name not in df.columns
    }
    return df.withColumns(missing) if missing else df
