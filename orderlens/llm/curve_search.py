"""Approximate nearest neighbour search using shifted Hilbert curves.

Spark range-partitions the rows by their Hilbert key on each of several curves. Each query is
compared with the candidates in a window around its position on each curve, and the results are
merged and reranked by exact score. The required window size depends on the data, so it is
calibrated to a target recall against brute-force results for a bounded sample of the queries.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.batches import map_chunks, columns_to_numpy
from orderlens.llm.hilbert import Curves
from orderlens.llm.vectors import (
    Hits,
    Vectors,
    union_candidates_and_queries,
    filter_finite_vectors,
    hit_list_schema,
    merge_hits,
    deduplicate_by_id,
    search_tiles,
)
from orderlens.operators.joins import lookup_join
from orderlens.operators.ordering import running_totals
from orderlens.session import materialize, scratch_scope, create_local_df

CHUNK_COMPONENTS = 1 << 18


@dataclass(frozen=True)
class CurveSettings:
    """Tuning parameters for the Hilbert curve search.

    The grids are fitted on `grid_sample` candidates, and the window is calibrated on
    `recall_sample` queries. A tile holds `block_rows` consecutive candidates of one curve and about
    `block_queries` queries.
    """

    curves: int = 24
    recall: float = 0.95
    grid_sample: int = 2048
    recall_sample: int = 256
    block_rows: int = 512
    block_queries: int = 4096
    seed: int = 0


class SearchResult(NamedTuple):
    """The neighbours, the window radius in candidates (`reach`), and the recall on the sample."""

    neighbours: DataFrame
    reach: int
    sample_recall: float


def nearest_neighbours(
    candidates: DataFrame,
    queries: DataFrame,
    k: int,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    settings: CurveSettings = CurveSettings(),
) -> SearchResult:
    """Find the approximate top `k` candidates for each query by inner product.

    The result has `query_id`, `rank`, the id column and `score`. Scores are exact, in double
    precision; shorter vectors are zero-padded. A query never matches its own id, and ties go to the
    smaller id. If there are fewer than `k` candidates, all are returned.

    Rows are dropped if their id is null, or their vector is null, zero, or has a null or non-finite
    component. Duplicate ids keep the greatest vector. Other columns are ignored.
    """
    with scratch_scope() as keep:
        inputs = [
            _select_valid_vectors(df, id_column, vector_column)
            for df in (candidates, queries)
        ]
        vectors_df = materialize(union_candidates_and_queries(*inputs))
        curves = _fit_curves(vectors_df, settings)
        if curves is None:
            empty_df = create_local_df(
                vectors_df.sparkSession, [], hit_list_schema("double")
            )
            return SearchResult(merge_hits(empty_df, k, id_column), 0, 1.0)
        positions = materialize(_curve_positions(vectors_df, curves))
        radius, recall = _calibrate_window_radius(
            vectors_df, positions, curves.width, k, settings
        )
        tiles = _assign_tiles(positions, radius, settings).join(
            vectors_df, ["id", "is_query"]
        )
        hit_lists = search_tiles(tiles, partial(rerank, k=k), "double")
        return SearchResult(keep(merge_hits(hit_lists, k, id_column)), radius, recall)


def rerank(queries: Vectors, candidates: Vectors, k: int) -> Iterator[Hits]:
    """Yield the top `k` candidates for each query.

    Candidates are shortlisted with a matrix product. Their scores are then summed in component
    order, so that a pair has an identical score in every tile and equal vectors tie.
    """
    max_norm = np.linalg.norm(candidates.matrix, axis=1).max()
    kth_idx = max(len(candidates.ids) - k, 0)
    for query_batch in queries.portions():
        approx_scores = query_batch.matrix @ candidates.matrix.T
        approx_scores[query_batch.ids[:, None] == candidates.ids] = -np.inf
        tolerance = 1e-12 * max_norm * np.linalg.norm(query_batch.matrix, axis=1)
        cutoff = np.partition(approx_scores, kth_idx, axis=1)[:, kth_idx] - tolerance
        query_idx, candidate_idx = np.nonzero(
            (approx_scores >= cutoff[:, None]) & (approx_scores > -np.inf)
        )
        scores = np.zeros(len(candidate_idx))
        for left, right in zip(query_batch.matrix.T, candidates.matrix.T):
            scores += left[query_idx] * right[candidate_idx]
        yield Hits(
            query_batch.ids[query_idx], candidates.ids[candidate_idx], scores
        ).best(k)


def _vector_norm() -> Column:
    return F.sqrt(F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + F.pow(x, 2)))


def _select_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    valid_df = deduplicate_by_id(
        filter_finite_vectors(df, id_column, vector_column).where(_vector_norm() > 0)
    )
    is_float32 = dict(valid_df.dtypes)["vector"] == "array<float>"
    return (
        valid_df
        if is_float32
        else valid_df.withColumn("vector", F.col("vector").cast("array<double>"))
    )


def _sample_vectors(df: DataFrame, sample_size: int, dim: int) -> Vectors:
    sample = df.orderBy(F.xxhash64("id")).limit(sample_size).toArrow()
    return Vectors.of(pa.concat_batches(sample.to_batches()), dim)


def _fit_curves(df: DataFrame, settings: CurveSettings) -> Curves | None:
    """Fit the curves on sampled candidates. Return None if there are no queries or candidates."""
    is_query = F.col("is_query")
    agg_exprs = (
        F.max(F.size("vector")),
        F.max(F.when(~is_query, _vector_norm())),
        F.bool_or(is_query),
    )
    dim, max_norm, has_queries = df.agg(*agg_exprs).first()
    if not (max_norm and has_queries):
        return None
    sample = _sample_vectors(df.where(~is_query), settings.grid_sample, dim)
    return Curves.fit(sample.matrix, max_norm, settings.curves, settings.seed)


def _curve_positions(df: DataFrame, curves: Curves) -> DataFrame:
    """Compute each row's `place` on each `curve`: how many of the `total` candidates precede it."""

    def compute_keys(batch: pa.RecordBatch) -> pa.RecordBatch:
        (is_query,), vectors = columns_to_numpy(batch, "is_query"), Vectors.of(
            batch, curves.width
        )
        keys = curves.keys(vectors.matrix, is_query)
        curve_idx, row_idx = np.indices(keys.shape).reshape(2, -1)
        columns = [curve_idx, keys.ravel(), vectors.ids[row_idx], is_query[row_idx]]
        return pa.record_batch(columns, ["curve", "key", "id", "is_query"])

    schema = "curve long, key long, id long, is_query boolean"
    keyed_df = materialize(
        map_chunks(df, "vector", compute_keys, schema, CHUNK_COMPONENTS)
    )
    keyed_df = keyed_df.withColumn("counted", (~F.col("is_query")).cast("long"))
    ordered_df = running_totals(
        keyed_df, ["key", "id", "is_query"], ["counted"], by=["curve"]
    )
    position = (F.col("running_counted") - F.col("counted")).alias("place")
    return ordered_df.select(
        "curve", "id", "is_query", position, F.col("total_counted").alias("total")
    )


def _calibrate_window_radius(
    df: DataFrame, positions: DataFrame, dim: int, k: int, settings: CurveSettings
) -> tuple[int, float]:
    """Return the window radius that meets the target recall on sampled queries, and its recall."""
    sample = _sample_vectors(df.where("is_query"), settings.recall_sample, dim)

    def search_brute_force(batch: pa.RecordBatch) -> pa.RecordBatch:
        return Hits.concatenate(
            rerank(sample, Vectors.of(batch, dim), k), float
        ).to_lists()

    schema = hit_list_schema("double")
    is_candidate = ~F.col("is_query")
    candidates = df.where(is_candidate)
    hit_lists = map_chunks(
        candidates, "vector", search_brute_force, schema, CHUNK_COMPONENTS
    )
    # Both broadcasts hold at most `recall_sample * k * curves` narrow rows.
    ground_truth = F.broadcast(merge_hits(hit_lists, k, "id").select("query_id", "id"))
    query_positions = positions.where("is_query").select("curve", "id", "place")
    query_positions = F.broadcast(
        query_positions.toDF("curve", "query_id", "origin").join(
            ground_truth, "query_id"
        )
    )
    min_distances = (
        positions.where(is_candidate)
        .join(query_positions, ["curve", "id"])
        .groupBy("query_id", "id")
        .agg(F.min(F.abs(F.col("place") - F.col("origin"))).alias("gap"))
    )
    required_radii = np.sort([row.gap for row in min_distances.collect()] or [0])
    radius = max(
        int(required_radii[math.ceil(settings.recall * len(required_radii)) - 1]), k + 1
    )
    return radius, float(np.mean(required_radii <= radius))


def _assign_tiles(
    positions: DataFrame, radius: int, settings: CurveSettings
) -> DataFrame:
    """Assign each query to the blocks its windows overlap, salting hot blocks to limit skew."""

    def block_index(position: Column) -> Column:
        return F.floor(position / settings.block_rows)

    position = F.col("place")
    block_keys = ["curve", "block"]
    low = F.greatest(position - radius, F.lit(0))
    high = F.least(position + radius, F.col("total") - 1)
    overlapping_blocks = F.explode(F.sequence(block_index(low), block_index(high)))
    probes = positions.where("is_query").withColumn("block", overlapping_blocks)
    num_replicas = F.ceil(F.count("*") / settings.block_queries).alias("copies")
    replica_counts = materialize(probes.groupBy(*block_keys).agg(num_replicas))

    queries = lookup_join(probes, replica_counts, block_keys, "inner")
    queries = queries.withColumn("copy", F.pmod(F.xxhash64("id"), "copies"))
    candidates = positions.where(~F.col("is_query")).withColumn(
        "block", block_index(position)
    )
    all_salts = F.explode(F.sequence(F.lit(0), F.col("copies") - 1))
    candidates = candidates.join(replica_counts, block_keys).withColumn(
        "copy", all_salts
    )
    tile = F.xxhash64(*block_keys, "copy").alias("tile")
    return queries.unionByName(candidates).select(tile, "id", "is_query")
