"""Skew-aware joins and shuffles that keep partitions balanced when a few hot keys dominate."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions.numbers import constant
from orderlens.session import (
    fits_broadcast,
    is_materialized,
    materialize,
    get_shuffle_partitions,
)

PROBE_FRACTION = 0.01
FILTER_WORDS = 1 << 14

# Maps a salt count to the hashes of the hot keys to split into that many buckets.
Splits = Mapping[int, Sequence[int]]


class SkewProbe:
    """Lazily detects a DataFrame's hot keys for one or more key sets in a single scan.

    A key, including null, is hot if it would fill half a shuffle partition, so there are at most
    twice as many hot keys as partitions. Counts are sampled: errors affect performance, never
    correctness. A join can use the probe of another DataFrame with the same keys that is cheaper
    to scan. An `exact` probe counts all rows, for decisions that cannot be revised.
    """

    def __init__(
        self, df: DataFrame, *key_sets: Sequence[str], exact: bool = False
    ) -> None:
        self.rows = df
        self.fraction = 1.0 if exact else PROBE_FRACTION
        self.key_sets = [
            tuple(keys) for keys in key_sets if set(keys) <= set(df.columns)
        ]

    def splits(self, keys: Sequence[str]) -> Splits:
        """Return hot key salt counts, proportional to row count and rounded up to a power of 2."""
        return self._splits[self.key_sets.index(tuple(keys))]

    @cached_property
    def _splits(self) -> list[Splits]:
        num_partitions = get_shuffle_partitions(self.rows)
        hashes = F.array(*(F.xxhash64(*keys) for keys in self.key_sets))
        sample = self.rows.select(hashes.alias("hashes")).sample(self.fraction, seed=0)
        top_counts = (
            sample.select(F.posexplode("hashes").alias("choice", "key"))
            .groupingSets([["choice", "key"], ["choice"]], "choice", "key")
            .count()
            .where(F.col("count") > 1)
            .orderBy(F.desc("count"))
            .take((2 * num_partitions + 1) * len(self.key_sets))
        )
        splits: list[dict[int, list[int]]] = [defaultdict(list) for _ in self.key_sets]
        for key_set_index, key_hash, count in top_counts:
            skew_ratio = 2 * num_partitions * count / top_counts[0]["count"]
            if key_hash is not None and skew_ratio > 1:
                splits[key_set_index][2 ** math.ceil(math.log2(skew_ratio))].append(
                    key_hash
                )
        return splits


def _salt_count(keys: Sequence[str], splits: Splits) -> Column:
    """Return the number of salt buckets for each row's key."""
    num_salts = F.lit(1)
    for count, hashes in splits.items():
        num_salts = F.when(F.xxhash64(*keys).isin(*hashes), count).otherwise(num_salts)
    return num_salts


def _salted_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str, num_salts: Column
) -> DataFrame:
    """Join after salting `left` into `num_salts` buckets per key and replicating `right` to each.

    The salt is derived from the partition id. Unlike a row hash it spreads duplicate rows, and
    unlike a random salt it is stable across task retries.
    """
    salted = left.withColumn("_salt", F.spark_partition_id() % num_salts)
    replicated = right.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def _can_salt(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> bool:
    """Return whether the join needs a shuffle and the key types match, so that hashes agree."""
    return (
        not fits_broadcast(right)
        and left.select(*keys).dtypes == right.select(*keys).dtypes
    )


def lookup_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    probe: SkewProbe | None = None,
) -> DataFrame:
    """Join lookup table `right` onto a possibly skewed `left` ('left', 'inner', 'semi' or 'anti').

    If `right` is within the broadcast threshold, broadcasting is left to Spark. Otherwise, the hot
    keys of `left` are salted and all others are joined as usual. Use `fan_out_join` if `right` may
    also have hot keys.
    """
    if _can_salt(left, right, keys) and (
        splits := (probe or SkewProbe(left, keys)).splits(keys)
    ):
        return _salted_join(left, right, keys, how, _salt_count(keys, splits))
    return left.join(right, list(keys), how)


def fan_out_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    probe: SkewProbe | None = None,
) -> DataFrame:
    """Left join two DataFrames, handling hot keys on either or both sides.

    Hot keys in `right` are split into buckets, and matching `left` rows are replicated to each. A
    key that is hot on both sides forms a grid of tasks, each joining one bucket from each side.
    """
    if not (
        _can_salt(left, right, keys)
        and (right_splits := SkewProbe(right, keys).splits(keys))
    ):
        return lookup_join(left, right, keys, probe=probe)
    num_buckets = _salt_count(keys, right_splits)
    salted_right = materialize(
        right.withColumn("_part", F.spark_partition_id() % num_buckets)
    )
    # Safe to broadcast: there are fewer than four buckets per shuffle partition.
    hot_buckets = F.broadcast(
        salted_right.where(num_buckets > 1).select(*keys, "_part").distinct()
    )
    replicated_left = left.join(hot_buckets, list(keys), "left")
    replicated_left = replicated_left.withColumn("_part", F.coalesce("_part", F.lit(0)))
    num_salts = _salt_count(keys, (probe or SkewProbe(left, keys)).splits(keys))
    return _salted_join(
        replicated_left, salted_right, [*keys, "_part"], "left", num_salts
    ).drop("_part")


def colocate(
    df: DataFrame, keys: Sequence[str], probe: SkewProbe | None = None
) -> DataFrame:
    """Repartition by `keys` so downstream aggregations and joins on them need no further shuffle.

    If any key is hot, `df` is returned unchanged so that each aggregation can combine rows
    map-side before its shuffle.
    """
    return df if (probe or SkewProbe(df, keys)).splits(keys) else df.repartition(*keys)


def aggregate_by(df: DataFrame, keys: Sequence[str], *aggregates: Column) -> DataFrame:
    """Compute `aggregates` that include a distinct count by `keys`, in one shuffle instead of two.

    Hot keys still use both shuffles to spread their load. So do all keys if `df` is not
    materialized, because detecting hot keys would recompute it.
    """
    if not is_materialized(df):
        return df.groupBy(*keys).agg(*aggregates)
    is_hot = _salt_count(keys, SkewProbe(df, keys).splits(keys)) > 1
    non_hot_groups = (
        df.where(~is_hot).repartition(*keys).groupBy(*keys).agg(*aggregates)
    )
    return non_hot_groups.union(df.where(is_hot).groupBy(*keys).agg(*aggregates))


class KeyFilter:
    """A fixed-size, single-hash Bloom filter for pruning a join's input at scan time.

    It has no false negatives. The false positive rate grows with the number of keys.
    """

    def __init__(self, build_df: DataFrame, key_hash: Column) -> None:
        self.key_hash = key_hash
        self._bit = F.pmod(key_hash, 64).cast("int")
        mask = F.call_function("shiftleft", F.lit(1).cast("long"), self._bit)
        self.words = dict(
            build_df.groupBy(self.word(key_hash)).agg(F.bit_or(mask)).collect()
        )

    @staticmethod
    def word(key_hash: Column) -> Column:
        """Return the index of the 64-bit bitmap word for a key hash."""
        return F.pmod(F.shiftright(key_hash, 6), FILTER_WORDS).cast("int")

    def admits(self) -> Column:
        """Return a predicate that is true if the filter might contain the row's key."""
        bitmap = constant(
            [self.words.get(n, 0) for n in range(FILTER_WORDS)], "array<bigint>"
        )
        return F.bit_get(F.get(bitmap, self.word(self.key_hash)), self._bit) == 1


def null_safe_group_key(by: Sequence[str]) -> Column:
    """Combine the `by` columns into one null-safe join key, or a constant if `by` is empty."""
    return F.struct(*by) if by else F.lit(0)
