"""Spark session setup and shared scratch storage for intermediate tables."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from orderlens.sources import files

CHECKPOINT_DIR = "spark.checkpoint.dir"
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
MAX_SUMMARY_ROWS = 20_000

PARQUET_OPTIONS = {"compression": "zstd"}
# Only Spark reads scratch tables, so they can use delta encodings unsupported by some other tools.
_SCRATCH_OPTIONS = {**PARQUET_OPTIONS, "parquet.writer.version": "v2"}

SESSION_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Jobs reuse generated code across passes and exceed the default cache size of 100 entries.
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.sql.session.timeZone": "UTC",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

_scratch_lock = threading.Lock()
_scratch_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_scope_tables: ContextVar[list[DataFrame] | None] = ContextVar(
    "scope_tables", default=None
)


def build_session(
    master: str | None = None, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. `master` defaults to the value passed to spark-submit."""
    builder = SparkSession.builder.appName("orderlens")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_DEFAULTS, **(options or {})}).getOrCreate()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by `spark.checkpoint.dir`.

    Only a single-machine session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    with _scratch_lock:
        checkpoint_dir = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
        if checkpoint_dir:
            return checkpoint_dir.rstrip("/")
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR} to a folder that all executors share."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="orderlens-"))
        return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/orderlens/{label}-{uuid.uuid4().hex}"


def scratch_folder(spark: SparkSession) -> str:
    """Create an empty directory under the checkpoint directory, deleted on application exit."""
    hadoop_path, fs = files.resolve_hadoop_path(
        spark, path := new_scratch_path(spark, "scratch")
    )
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


@contextmanager
def _shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete shuffle files after each action instead of on garbage collection."""
    if spark.conf.get(SHUFFLE_CLEANUP) == "true":
        yield
        return
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, "false")


def materialize(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write `df` to a scratch Parquet table and return a DataFrame that reads it.

    Unlike caching, this survives executor loss and truncates the lineage. It also allows column
    pruning and gives Spark accurate size statistics for join planning. The table is deleted by
    `drop_materialized`, when the enclosing `scratch_scope` exits, or on application exit.
    """
    spark = df.sparkSession
    path = scratch_folder(spark)
    with _shuffle_cleanup(spark):
        df.write.mode("append").options(**_SCRATCH_OPTIONS).partitionBy(
            *partition_by
        ).parquet(path)
    materialized_df = spark.read.schema(df.schema).parquet(path)
    _scratch_paths[materialized_df] = path
    if (scoped_dfs := _scope_tables.get()) is not None:
        scoped_dfs.append(materialized_df)
    return materialized_df


def is_materialized(df: DataFrame) -> bool:
    """Return whether `df` only filters and projects a Parquet scan, making it cheap to reread."""
    plan = df._jdf.queryExecution().optimizedPlan()
    while plan.nodeName() in ("Project", "Filter") and plan.deterministic():
        plan = plan.child()
    return (
        plan.nodeName() == "LogicalRelation" and plan.relation().toString() == "parquet"
    )


def ensure_materialized(df: DataFrame) -> DataFrame:
    """Materialize `df` for repeated reads, unless it is already materialized.

    Always returns a new DataFrame, so dropping the result never deletes the caller's table.
    """
    return df.select("*") if is_materialized(df) else materialize(df)


def drop_materialized(*dfs: DataFrame) -> None:
    """Delete the files backing DataFrames returned by `materialize`, ignoring any others."""
    for df in dfs:
        if path := _scratch_paths.pop(df, None):
            files.delete(df.sparkSession, path)


@contextmanager
def scratch_scope() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Drop all tables materialized within the block on exit.

    Yields a function that materializes a result in the outer scope so that it outlives the block.
    """
    outer_context, scoped_dfs = copy_context(), []
    token = _scope_tables.set(scoped_dfs)
    try:
        yield lambda df: outer_context.copy().run(materialize, df)
    finally:
        _scope_tables.reset(token)
        drop_materialized(*scoped_dfs)


def materialize_summary(df: DataFrame) -> DataFrame:
    """Collect a typically small aggregate into a local relation to avoid storage reads.

    Falls back to `materialize` if the result has more than `MAX_SUMMARY_ROWS` rows.
    """
    arrow_table = df.limit(MAX_SUMMARY_ROWS + 1).toArrow()
    if len(arrow_table) > MAX_SUMMARY_ROWS:
        return materialize(df)
    return df.sparkSession.createDataFrame(arrow_table, df.schema)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist `df` for iterative model fitting and unpersist it on exit."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def create_local_df(
    spark: SparkSession, rows: Sequence[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a small local DataFrame (e.g. model parameters) that needs no Python workers."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of `df` is within the session's broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()) <= threshold
    )


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the DataFrame's session."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def run_in_parallel(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently so small jobs do not leave the cluster idle."""
    with ThreadPoolExecutor(max_workers=max(1, len(actions))) as pool:
        targets = [inheritable_thread_target(spark)(action) for action in actions]
        futures = [pool.submit(copy_context().run, target) for target in targets]
        return [future.result() for future in futures]
