"""Row numbers, lagged values and running totals over a global sort order.

A window over all rows, or over one huge group, runs in a single task. These operators use sorted
range partitions of similar size instead. Each partition is processed independently and then offset
using a summary with one row per partition. Spark samples the data to find the range boundaries,
which runs the input's last stage twice, so materialise an input that ends in an expensive join.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from decimal import Decimal
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from orderlens.functions.numbers import constant
from orderlens.operators.joins import null_safe_group_key
from orderlens.session import materialize_summary, materialize

Order = Sequence[Column | str]


class Ranked(NamedTuple):
    """A DataFrame with a `position` column, and its row count."""

    rows: DataFrame
    total: int


def _partition_by_range(df: DataFrame, order_by: Order) -> DataFrame:
    """Range-partition and sort rows, adding the partition ID as `_range`. Materialise before reuse.

    The source partition ID breaks ties, so even a heavily skewed sort key is split.
    """
    return (
        df.withColumn("_range", F.spark_partition_id())
        .repartitionByRange(*order_by, "_range")
        .sortWithinPartitions(*order_by)
        .withColumn("_range", F.spark_partition_id())
    )


def with_position(df: DataFrame, order_by: Order) -> Ranked:
    """Add `position`, a gapless zero-based row number. Tied rows get consecutive positions."""
    partitioned_df = materialize(
        _partition_by_range(df, order_by).withColumn(
            "position", F.monotonically_increasing_id()
        )
    )
    partition_stats = sorted(
        partitioned_df.groupBy("_range").agg(F.min("position"), F.count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 0)
    total_rows = 0
    for partition_id, first_id, row_count in partition_stats:
        offsets[partition_id] = total_rows - first_id
        total_rows += row_count
    position = F.col("position") + F.get(constant(offsets, "array<bigint>"), "_range")
    return Ranked(
        partitioned_df.withColumn("position", position).drop("_range"), total_rows
    )


def with_previous(
    df: DataFrame, order_by: Order, columns: Sequence[str], block_rows: int = 50_000
) -> DataFrame:
    """Add `previous`, a struct of `columns` from the preceding row; null for the first row.

    The last row of each block is replicated into the next so that `lag` works across boundaries.
    """
    position = F.col("position")
    block_id = F.floor(position / block_rows)
    next_row_block_id = F.floor((position + 1) / block_rows)
    block_window = Window.partitionBy("_block").orderBy(position)
    return (
        with_position(df, order_by)
        .rows.withColumn("_block", F.explode(F.sequence(block_id, next_row_block_id)))
        .withColumn("previous", F.lag(F.struct(*columns)).over(block_window))
        .where(F.col("_block") == block_id)
        .drop("_block", "position")
    )


def _with_range_sums(partitioned_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add `running_<column>`, a per-partition cumulative sum computed in the task that sorted it.

    A window would shuffle and sort the rows again. Decimals are summed as unscaled integers.
    """
    running_names = {name: f"running_{name}" for name in columns}
    sum_schema = partitioned_df.agg(
        *(F.sum(name).alias(name) for name in columns)
    ).schema
    addends, decimal_sums = {}, {}
    for name, running_name in running_names.items():
        sum_type = sum_schema[name].dataType
        addends[running_name] = F.col(name).cast(sum_type)
        if isinstance(sum_type, DecimalType):
            addends[running_name] = (F.col(name) * 10**sum_type.scale).cast("long")
            decimal_sums[running_name] = (
                F.col(running_name) * F.lit(Decimal(1).scaleb(-sum_type.scale))
            ).cast(sum_type)

    def accumulate(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_totals = dict.fromkeys(running_names.values(), 0)
        for batch in batches:
            for name, start in last_totals.items():
                totals = pc.cumulative_sum_checked(batch[name], start)
                batch = batch.set_column(
                    batch.schema.get_field_index(name), name, totals
                )
                last_totals[name] = totals[-1]
            yield batch

    addends_df = partitioned_df.withColumns(addends)
    return addends_df.mapInArrow(accumulate, addends_df.schema).withColumns(
        decimal_sums
    )


def running_totals(
    df: DataFrame, order_by: Order, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Add `running_<column>`, the cumulative sum including the current row, and `total_<column>`.

    Both are computed per `by` group; null keys form their own group. `columns` must not be null.
    """
    join_keys = ["_group", "_range"]
    id_cols = {
        "_group": null_safe_group_key(by),
        "_row": F.monotonically_increasing_id(),
    }
    partial_sums_df = materialize(
        _with_range_sums(
            _partition_by_range(df, [*by, *order_by]), columns
        ).withColumns(id_cols)
    )

    running_window = Window.partitionBy("_group").orderBy("_range")
    group_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    agg_exprs = []
    for name in columns:
        group_sum = F.sum(F.sum(name))
        last_partial_sum = F.max_by(f"running_{name}", "_row")
        agg_exprs.append(
            (group_sum.over(running_window) - last_partial_sum).alias(f"_offset_{name}")
        )
        agg_exprs.append(group_sum.over(group_window).alias(f"total_{name}"))
    offsets_df = materialize_summary(
        partial_sums_df.groupBy(*join_keys).agg(*agg_exprs)
    )

    running_cols = {
        f"running_{name}": F.col(f"running_{name}") + F.col(f"_offset_{name}")
        for name in columns
    }
    temp_cols = [*join_keys, "_row", *(f"_offset_{name}" for name in columns)]
    return (
        partial_sums_df.join(offsets_df, join_keys)
        .withColumns(running_cols)
        .drop(*temp_cols)
    )
