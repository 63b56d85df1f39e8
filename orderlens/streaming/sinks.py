"""Streaming table sinks with exactly-once semantics across restarts.

Offsets and state are checkpointed next to the table. The streams have no watermark because shop
data can arrive months late and late rows must not be dropped. State therefore grows with the
number of keys, and is kept on disk in RocksDB unless the session configures another state store.
"""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from orderlens.session import materialize, scratch_scope
from orderlens.settings import StreamSettings
from orderlens.sources.keyed_table import KeyedTable
from orderlens.sources.outputs import OutputFolder

_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count for progress metrics adds a read before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_start_lock = threading.Lock()


@contextmanager
def _state_store_config(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply the state store defaults to any unset config keys.

    A query copies the session config when it starts, so they are only needed during startup.
    """
    unset_keys = [
        key for key in _STATE_STORE_DEFAULTS if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, _STATE_STORE_DEFAULTS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def _run(
    writer: DataStreamWriter, out: OutputFolder, name: str, settings: StreamSettings
) -> None:
    trigger = (
        {"processingTime": settings.interval}
        if settings.interval
        else {"availableNow": True}
    )
    writer = writer.trigger(**trigger).option(
        "checkpointLocation", out.path(name, "checkpoint")
    )
    with _start_lock, _state_store_config(out.spark):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def upsert_stream(
    stream_df: DataFrame,
    out: OutputFolder,
    name: str,
    keys: Sequence[str],
    settings: StreamSettings,
) -> DataFrame:
    """Upsert the changed rows of a streaming aggregate into a keyed table, and return the table.

    The batch ID is used as the table version, so replaying a batch after a restart is idempotent.
    """
    table = KeyedTable.for_aggregate(stream_df, out.path(name, "table"), keys)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not table.upsert(batch_df, version=batch_id):
            # The batch was already written, but it must still run to commit its streaming state.
            batch_df.write.format("noop").mode("append").save()

    _run(
        stream_df.writeStream.outputMode("update").foreachBatch(upsert_batch),
        out,
        name,
        settings,
    )
    return table.read()


def upsert_stream_with_lookup(
    stream_df: DataFrame,
    transform: Callable[[DataFrame, KeyedTable], DataFrame],
    out: OutputFolder,
    name: str,
    keys: Sequence[str],
    schema: str,
    settings: StreamSettings,
) -> DataFrame:
    """Upsert `transform(batch_df, table)` once per micro-batch, and return the keyed table.

    A stream-static join would shuffle the entire static table in every batch. Instead, `transform`
    receives a materialized batch, so it can inspect the keys and read only the data it needs.
    """
    table = KeyedTable(
        out.spark, out.path(name, "table"), keys, StructType.fromDDL(schema)
    )

    @scratch_scope()
    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        materialized_df = materialize(batch_df)
        if batch_id > table.version():
            table.upsert(transform(materialized_df, table), batch_id)

    _run(stream_df.writeStream.foreachBatch(upsert_batch), out, name, settings)
    return table.read()


def merge_with_stored_totals(
    table: KeyedTable, increments: DataFrame, *agg_exprs: Column
) -> DataFrame:
    """Apply `agg_exprs` to the new and stored rows, returning only the keys in `increments`."""
    increments = materialize(increments.withColumn("_is_new", F.lit(True)))
    return (
        increments.unionByName(table.near(increments), allowMissingColumns=True)
        .groupBy(*table.keys)
        .agg(F.bool_or("_is_new").alias("_is_new"), *agg_exprs)
        .where("_is_new")
    )


def append_stream(
    stream_df: DataFrame, out: OutputFolder, name: str, settings: StreamSettings
) -> DataFrame:
    """Append a stream to a Parquet table using the file sink's commit log, and return the table."""
    path = out.path(name, "parquet")
    _run(
        stream_df.writeStream.format("parquet").option("path", path),
        out,
        name,
        settings,
    )
    return out.spark.read.schema(stream_df.schema).parquet(path)
