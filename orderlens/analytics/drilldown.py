"""A cube of the headline KPIs by month, category and state, including all subtotals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.numbers import as_double, fill_null, safe_ratio
from orderlens.functions.orders import is_canceled, purchase_month
from orderlens.operators.joins import colocate
from orderlens.schema import filter_not_null
from orderlens.session import materialize

_GROUPING_FLAGS = {
    "by_month": "month",
    "by_category": "category",
    "by_state": "customer_state",
}
_DIMENSIONS = list(_GROUPING_FLAGS.values())
_ID_COLUMNS = {"orders": "order_id", "customers": "customer_id"}


def _expand_grouping_sets(df: DataFrame) -> DataFrame:
    """Explode each row into the eight grouping sets, setting excluded dimensions to null."""
    expanded = df.withColumn(
        "subset", F.explode(F.lit(list(range(2 ** len(_DIMENSIONS)))))
    )
    return expanded.withColumns(
        {name: F.when(_is_in_grouping_set(name), F.col(name)) for name in _DIMENSIONS}
    )


def _is_in_grouping_set(dimension: str) -> Column:
    return F.getbit("subset", F.lit(_DIMENSIONS.index(dimension))) == 1


def _distinct_counts(df: DataFrame, id_column: str, output_column: str) -> DataFrame:
    """Return partial distinct ID counts that sum to the exact count for each group.

    Most IDs occur in a single cube cell, so they are pre-aggregated before the grouping sets are
    expanded. IDs that span cells are deduplicated in the partition that already holds their rows.
    """
    non_null = filter_not_null(df, id_column).select(id_column, *_DIMENSIONS)
    spans_cells = F.count("*").over(Window.partitionBy(id_column)) > 1
    id_cells = (
        colocate(non_null, [id_column])
        .distinct()
        .withColumn("spans_cells", spans_cells)
    )
    count = F.count("*").alias(output_column)
    single_cell_counts = _expand_grouping_sets(
        id_cells.where(~F.col("spans_cells")).groupBy(*_DIMENSIONS).agg(count)
    )
    multi_cell_ids = _expand_grouping_sets(id_cells.where("spans_cells")).distinct()
    return (
        multi_cell_ids.groupBy("subset", *_DIMENSIONS)
        .agg(count)
        .unionByName(single_cell_counts)
    )


def kpi_drilldown(df: DataFrame) -> DataFrame:
    """Compute exact KPIs for every grouping set from valid fact rows.

    The KPIs are orders, customers, GMV, mean ticket, cancel rate and on-time rate. The `by_` flags
    distinguish a subtotal from a group whose category or state is null.
    """
    df = materialize(
        df.select(
            purchase_month(),
            F.col("dominant_category").alias("category"),
            "customer_state",
            *_ID_COLUMNS.values(),
            "payment_value",
            is_canceled().alias("canceled"),
            "on_time",
        )
    )
    partial_aggs = _expand_grouping_sets(
        df.groupBy(*_DIMENSIONS).agg(
            F.count("*").alias("rows"),
            F.sum("payment_value").alias("gmv"),
            F.count_if("canceled").alias("canceled"),
            F.count_if("on_time").alias("on_time"),
        )
    )
    for name, id_column in _ID_COLUMNS.items():
        partial_aggs = partial_aggs.unionByName(
            _distinct_counts(df, id_column, name), allowMissingColumns=True
        )
    totals = partial_aggs.groupBy("subset", *_DIMENSIONS).agg(
        *(fill_null(F.sum(name), 0).alias(name) for name in _ID_COLUMNS),
        as_double(F.sum("gmv")).alias("gmv"),
        safe_ratio(F.sum("gmv"), F.sum("orders")).alias("mean_ticket"),
        safe_ratio(F.sum("canceled"), F.sum("rows")).alias("cancel_rate"),
        safe_ratio(F.sum("on_time"), F.sum("rows")).alias("on_time_rate"),
    )
    flags = [
        _is_in_grouping_set(dimension).alias(flag)
        for flag, dimension in _GROUPING_FLAGS.items()
    ]
    return totals.select(*flags, "*").drop("subset")
