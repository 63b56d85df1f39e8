"""Upserts and keyed lookups on plain Parquet, for incremental and streaming jobs."""

from __future__ import annotations

from collections import Counter
from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderlens.functions.text import quoted
from orderlens.operators.joins import FILTER_WORDS, KeyFilter, lookup_join
from orderlens.session import scratch_folder, create_local_df
from orderlens.sources import files


class _Layer(NamedTuple):
    """The output of one write. A snapshot includes, and sorts after, the changes of its version."""

    version: int
    kind: str


class _Part(NamedTuple):
    layer: _Layer
    bucket: int


class KeyedTable:
    """A Parquet table, hash-partitioned by key, where an upsert replaces all rows for its keys.

    Upserts are atomic: each writes only its own rows to a new versioned folder that becomes visible
    once Spark commits it, so an interrupted write leaves the table unchanged. After `max_changes`
    changes, a bucket is compacted into a new snapshot without rewriting other buckets. An optional
    read-only `base`, stored elsewhere, provides the initial rows.

    Concurrent writers are not supported. A writer deletes only folders it wrote, one compaction
    after they are superseded. The first writer's shuffle partition count sets the bucket count.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        schema: StructType,
        max_changes: int = 16,
        base: DataFrame | None = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self.keys = keys
        self.schema = schema.toNullable()
        self.max_changes, self.base = max_changes, base
        default_buckets = min(
            int(spark.conf.get("spark.sql.shuffle.partitions")), FILTER_WORDS
        )
        self.buckets = int(
            files.read_marker(spark, f"{path}/_buckets") or default_buckets
        )
        self._written: set[_Layer] = set()
        self._superseded: list[_Part] = []

    @staticmethod
    def for_lookups(df: DataFrame, keys: Sequence[str]) -> KeyedTable:
        """Write an aggregate grouped by `keys` to a scratch table for per-batch `near` lookups."""
        spark = df.sparkSession
        table = _LookupTable(spark, scratch_folder(spark), keys, df.schema)
        table.upsert(df)
        return table

    @staticmethod
    def for_aggregate(df: DataFrame, path: str, keys: Sequence[str]) -> KeyedTable:
        """Open the table at `path` for a streaming aggregate by `keys`, with one bucket per task.

        A table created with another bucketing scheme keeps it, so keys never move between buckets.
        """
        spark = df.sparkSession
        marker_path = f"{path}/_bucketed_by_shuffle"
        if not files.exists(spark, f"{path}/_buckets"):
            files.write_marker(spark, marker_path, "")
        table_cls = _StreamTable if files.exists(spark, marker_path) else KeyedTable
        return table_cls(spark, path, keys, df.schema)

    def version(self) -> int:
        """Return the latest committed version, or -1 before the first upsert."""
        return max((layer.version for layer in self._layers()), default=-1)

    def upsert(self, df: DataFrame, version: int | None = None) -> bool:
        """Commit `df` as `version` (default: the next one). Return False if already committed."""
        latest_version = self.version()
        version = latest_version + 1 if version is None else version
        if version <= latest_version:
            return False
        if latest_version < 0:
            files.write_marker(self.spark, f"{self.path}/_buckets", str(self.buckets))
        is_initial_load = latest_version < 0 and self.base is None
        self._write(df, _Layer(version, "snapshot" if is_initial_load else "changes"))
        self._compact(version)
        return True

    def read(self) -> DataFrame:
        """Return the current rows. Key comparison is null-safe."""
        return self._current(range(self.buckets), F.lit(True), self.base)

    def near(self, keys_df: DataFrame) -> DataFrame:
        """Look up upserted rows for the keys in materialized `keys_df`; may return false positives.

        Only the buckets for those keys are read, and a bitmap of key hashes filters the scan.
        """
        key_filter = KeyFilter(keys_df, self._key_hash())
        return self._current(
            self._buckets_of(keys_df, key_filter), key_filter.admits(), None
        )

    def _buckets_of(self, keys_df: DataFrame, key_filter: KeyFilter) -> set[int]:
        return {word % self.buckets for word in key_filter.words}

    def _typed_keys(self) -> list[Column]:
        return [F.col(key).cast(self.schema[key].dataType) for key in self.keys]

    def _key_hash(self) -> Column:
        return F.xxhash64(*self._typed_keys())

    def _bucket(self) -> Column:
        return KeyFilter.word(self._key_hash()) % self.buckets

    def _current(
        self, buckets: Collection[int], predicate: Column, base: DataFrame | None
    ) -> DataFrame:
        """Merge snapshots and changes on read. Buckets unchanged since their snapshot skip the join."""
        parts = [part for part in self._live_parts() if part.bucket in buckets]
        snapshots = [part for part in parts if part.layer.kind == "snapshot"]
        changes = [part for part in parts if part.layer.kind == "changes"]
        changed_buckets = {part.bucket for part in changes}
        unchanged_df = self._scan(
            [part for part in snapshots if part.bucket not in changed_buckets],
            predicate,
        )
        df = self._scan(
            [part for part in snapshots if part.bucket in changed_buckets], predicate
        )
        if base is not None and (
            base_buckets := set(buckets) - {part.bucket for part in snapshots}
        ):
            if len(base_buckets) < self.buckets:
                base = base.where(self._bucket().isin(base_buckets))
            df = df.unionByName(base.withColumn("_version", F.lit(-1)))
        if changes:
            changes_df = self._scan(changes, predicate)
            join_key = F.struct(*self.keys).alias("_key")
            latest_versions = changes_df.groupBy(join_key).agg(
                F.max("_version").alias("_newest")
            )
            df = lookup_join(
                df.unionByName(changes_df).select("*", join_key),
                latest_versions,
                ["_key"],
            )
            df = df.where(F.col("_version") == F.coalesce("_newest", "_version"))
        return unchanged_df.unionByName(df.drop("_key", "_newest")).drop("_version")

    def _compact(self, version: int) -> None:
        parts = self._live_parts()
        change_counts = Counter(
            part.bucket for part in parts if part.layer.kind == "changes"
        )
        if not (
            to_compact := {
                bucket
                for bucket, count in change_counts.items()
                if count >= self.max_changes
            }
        ):
            return
        self._write(
            self._current(to_compact, F.lit(True), self.base),
            _Layer(version, "snapshot"),
        )
        for layer, bucket in self._superseded:
            files.delete(self.spark, self._folder(layer, bucket))
            if not self._numbers(self._folder(layer), "_bucket"):
                files.delete(self.spark, self._folder(layer))
        self._superseded = [
            p for p in parts if p.bucket in to_compact and p.layer in self._written
        ]

    def _folder(self, layer: _Layer, bucket: int | None = None) -> str:
        folder = f"{self.path}/{layer.kind}/_version={layer.version}"
        return folder if bucket is None else f"{folder}/_bucket={bucket}"

    def _numbers(self, folder: str, partition_col: str) -> list[int]:
        partition_specs = (
            entry.name.partition("=") for entry in files.list_folder(self.spark, folder)
        )
        return [
            int(value) for name, _, value in partition_specs if name == partition_col
        ]

    def _layers(self) -> list[_Layer]:
        layers = [
            _Layer(version, kind)
            for kind in ("changes", "snapshot")
            for version in self._numbers(f"{self.path}/{kind}", "_version")
        ]
        return [
            layer
            for layer in layers
            if files.is_committed(self.spark, self._folder(layer))
        ]

    def _live_parts(self) -> list[_Part]:
        """Return each bucket's latest snapshot and all subsequent changes."""
        parts, resolved_buckets = [], set()
        for layer in sorted(self._layers(), reverse=True):
            buckets = (
                set(self._numbers(self._folder(layer), "_bucket")) - resolved_buckets
            )
            parts += [_Part(layer, bucket) for bucket in buckets]
            if layer.kind == "snapshot":
                resolved_buckets |= buckets
        return parts

    def _scan(self, parts: Sequence[_Part], predicate: Column) -> DataFrame:
        """Read matching rows and their `_version` from `parts`, which must all be of one kind."""
        schema = f"{self.schema.toDDL()}, _version bigint"
        if not parts:
            return create_local_df(self.spark, [], schema)
        reader = self.spark.read.option(
            "basePath", f"{self.path}/{parts[0].layer.kind}"
        )
        df = reader.schema(schema).parquet(*(self._folder(*part) for part in parts))
        return df.where(predicate).drop("_bucket")

    def _by_bucket(self, df: DataFrame) -> DataFrame:
        return df.hint("rebalance", "_bucket")

    def _write(self, df: DataFrame, layer: _Layer) -> None:
        typed_cols = [
            F.col(quoted(field.name)).cast(field.dataType) for field in self.schema
        ]
        bucketed_df = self._by_bucket(
            df.select(*typed_cols, self._bucket().alias("_bucket"))
        )
        bucketed_df.write.mode("overwrite").partitionBy("_bucket").parquet(
            self._folder(layer)
        )
        self._written.add(layer)


class _LookupTable(KeyedTable):
    """A table with few rows per key, whose buckets match Spark's shuffle partitions for its keys.

    An aggregate grouped by those keys can therefore be written without another shuffle.
    """

    def _bucket(self) -> Column:
        return F.pmod(F.hash(*self._typed_keys()), self.buckets)

    def _buckets_of(self, keys_df: DataFrame, key_filter: KeyFilter) -> set[int]:
        return {
            bucket for (bucket,) in keys_df.select(self._bucket()).distinct().collect()
        }

    def _by_bucket(self, df: DataFrame) -> DataFrame:
        return df.repartition(*self.keys)


class _StreamTable(_LookupTable):
    """A table whose buckets match the state partitions of a streaming aggregate on its keys.

    Spark ignores the rebalance hint in stateful streams, so with any other bucketing scheme every
    task would write a file to every bucket.
    """

    def _by_bucket(self, df: DataFrame) -> DataFrame:
        return df
