"""Exact top-k inner product search using the threshold algorithm (Fagin, Lotem and Naor, 2001).

Candidates are hash-partitioned into shards and queries into blocks. Each task sorts its shard along
every dimension, scans those lists from the highest-scoring end, and computes the full score of each
row it encounters. A query terminates once the upper bound at the current depth falls below its k-th
best score. Merging the per-shard results gives the exact global top k.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.vectors import (
    Hits,
    Vectors,
    union_candidates_and_queries,
    filter_finite_vectors,
    merge_hits,
    deduplicate_by_id,
    search_tiles,
)
from orderlens.session import materialize

INT64_MIN = np.iinfo(np.int64).min
# By Cauchy-Schwarz, inner products of vectors within this squared norm cannot overflow a long.
MAX_SQUARED_NORM = 9e18


class SortedLists:
    """A shard of integer vectors, indexed in ascending order along each dimension."""

    def __init__(self, shard: Vectors):
        self.shard = shard
        self.rows = np.argsort(shard.matrix, axis=0)
        self.values = np.take_along_axis(shard.matrix, self.rows, axis=0).astype(float)

    def bound(self, weights: np.ndarray, depth: int) -> np.ndarray:
        """Return each query's upper bound on the score of rows beyond `depth` from both ends."""
        terms = weights * np.where(
            weights > 0, self.values[-1 - depth], self.values[depth]
        )
        rounding_margin = 1e-12 * np.abs(terms).sum(axis=1)
        return terms.sum(axis=1) + rounding_margin

    def top(self, queries: Vectors, k: int) -> tuple[Hits, int]:
        """Return the top `k` hits per query and the number of rows scored.

        Queries scan together in steps of doubling size and share the fetched rows. A query stays
        active when its bound equals the k-th score, because a row with a smaller id could tie.
        """
        size = len(self.shard.ids)
        seen = np.zeros(len(self.shard.ids), bool)
        top_scores = np.full((len(queries.ids), k), INT64_MIN)
        hits = []
        depth = 0
        while len(queries.ids) and not seen.all():
            scan_range = slice(depth, depth := min(2 * depth + 1, size))
            from_top = self.rows[::-1][scan_range][:, (queries.matrix > 0).any(axis=0)]
            from_bottom = self.rows[scan_range][:, (queries.matrix <= 0).any(axis=0)]
            scanned = np.union1d(from_top, from_bottom)
            candidates, seen[scanned] = self.shard.take(scanned[~seen[scanned]]), True

            scores = queries.matrix @ candidates.matrix.T
            scores[queries.ids[:, None] == candidates.ids] = INT64_MIN
            top_scores = np.partition(np.hstack([top_scores, scores]), -k, axis=1)[
                :, -k:
            ]
            query_idx, candidate_idx = np.nonzero(
                (scores >= top_scores[:, :1]) & (scores > INT64_MIN)
            )
            hits.append(
                Hits(
                    queries.ids[query_idx],
                    candidates.ids[candidate_idx],
                    scores[query_idx, candidate_idx],
                ).best(k)
            )

            is_active = (
                self.bound(queries.matrix, min(depth, size - 1)) >= top_scores[:, 0]
            )
            queries = queries.take(is_active)
            top_scores = top_scores[is_active]
        return Hits.concatenate(hits, np.int64).best(k), int(seen.sum())


def _quantise_vectors(
    df: DataFrame, id_column: str, vector: str, scale: float
) -> DataFrame:
    valid_df = filter_finite_vectors(df, id_column, vector)
    scaled = F.transform("vector", lambda x: x.cast("double") * scale)
    squared_norm = F.aggregate(scaled, F.lit(0.0), lambda acc, x: acc + x * x)
    valid_df = valid_df.where(squared_norm <= MAX_SQUARED_NORM)
    quantised = F.transform(scaled, lambda x: F.floor(x))
    return materialize(deduplicate_by_id(valid_df).withColumn("vector", quantised))


def exact_top_k(
    candidates: DataFrame,
    queries: DataFrame,
    k: int,
    id_column: str = "vec_id",
    vector: str = "embedding",
    scale: float = 256,
    shard_rows: int = 8192,
    block_queries: int = 4096,
) -> DataFrame:
    """Return each query's top `k` candidates by integer inner product.

    The output columns are `query_id`, `rank`, the id column and `score`. Each component x is
    quantised to `floor(scale * x)`, and shorter vectors are zero-padded. Self-matches are excluded
    and ties go to the smaller id. If there are fewer than `k` candidates, all are returned.

    Rows are dropped if their id or vector is null, a component is null or non-finite, or their
    squared norm could overflow a long. Rows are deduplicated by id, keeping the greatest vector.
    Other columns are ignored.
    """
    candidates, queries = (
        _quantise_vectors(df, id_column, vector, scale) for df in (candidates, queries)
    )
    n_shards = max(math.ceil(candidates.count() / shard_rows), 1)
    n_blocks = max(math.ceil(queries.count() / block_queries), 1)

    def partition_and_replicate(
        df: DataFrame,
        partition_column: str,
        n_partitions: int,
        replica_column: str,
        n_replicas: int,
    ) -> DataFrame:
        df = df.withColumn(
            partition_column, F.pmod(F.xxhash64("id"), F.lit(n_partitions))
        )
        return df.withColumn(
            replica_column, F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1)))
        )

    def search_shard(query_block: Vectors, shard: Vectors) -> Iterator[Hits]:
        index = SortedLists(_with_zero_column(shard))
        return (
            index.top(batch, k)[0]
            for batch in _with_zero_column(query_block).portions()
        )

    tiles_df = union_candidates_and_queries(
        partition_and_replicate(candidates, "shard", n_shards, "block", n_blocks),
        partition_and_replicate(queries, "block", n_blocks, "shard", n_shards),
    )
    tiles_df = tiles_df.withColumn("tile", F.col("shard") * n_blocks + F.col("block"))
    return merge_hits(search_tiles(tiles_df, search_shard, "long"), k, id_column)


def _with_zero_column(vectors: Vectors) -> Vectors:
    """Append a zero component so that even empty vectors appear in a sorted list."""
    return Vectors(vectors.ids, np.pad(vectors.matrix, ((0, 0), (0, 1))))
