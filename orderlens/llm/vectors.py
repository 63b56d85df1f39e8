"""Shared vector search utilities: input filtering, tiled search and top-k merging."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.numbers import is_finite
from orderlens.llm.batches import map_groups, columns_to_numpy
from orderlens.llm.ragged import Ragged, changes, run_start_indices

QUERY_BATCH_SIZE = 256


class Vectors(NamedTuple):
    """A batch of vectors, stored as an id array and a matrix with one row per id."""

    ids: np.ndarray
    matrix: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch, min_width: int = 0) -> Vectors:
        """Build from the `id` and `vector` columns, right-padding short vectors with zeros."""
        vectors = Ragged.of_lists(batch["vector"])
        width = vectors.lengths.max(initial=min_width)
        dtype = np.result_type(vectors.values, "i8")
        matrix = np.zeros((len(vectors), width), dtype)
        matrix[np.arange(width) < vectors.lengths[:, None]] = vectors.values
        return cls(batch["id"].to_numpy(), matrix)

    def take(self, indexer: np.ndarray | slice) -> Vectors:
        return Vectors(self.ids[indexer], self.matrix[indexer])

    def portions(self) -> Iterator[Vectors]:
        for start in range(0, len(self.ids), QUERY_BATCH_SIZE):
            yield self.take(slice(start, start + QUERY_BATCH_SIZE))


class Hits(NamedTuple):
    """Search hits, stored as parallel arrays of query ids, candidate ids and scores."""

    queries: np.ndarray
    ids: np.ndarray
    scores: np.ndarray

    @classmethod
    def concatenate(cls, parts: Iterable[Hits], score_type: np.dtype) -> Hits:
        empty = cls(
            np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, score_type)
        )
        return cls(*map(np.concatenate, zip(empty, *parts)))

    def take(self, indexer: np.ndarray) -> Hits:
        return Hits(*(column[indexer] for column in self))

    def ranks(self) -> np.ndarray:
        """Return each hit's 1-based rank within its query. Hits must be sorted by query."""
        return np.arange(1, len(self.ids) + 1) - run_start_indices(
            changes(self.queries)
        )

    def best(self, k: int) -> Hits:
        """Return the top `k` distinct hits per query, by descending score, then ascending id."""
        sorted_hits = self.take(np.lexsort((self.ids, -self.scores, self.queries)))
        distinct_hits = sorted_hits.take(changes(sorted_hits.queries, sorted_hits.ids))
        return distinct_hits.take(distinct_hits.ranks() <= k)

    def to_lists(self) -> pa.RecordBatch:
        """Group consecutive hits for the same query into one row of id and score lists."""
        run_starts = np.flatnonzero(changes(self.queries))
        offsets = np.append(run_starts, len(self.ids))
        lists = [
            Ragged(column, offsets).to_lists() for column in (self.ids, self.scores)
        ]
        return pa.record_batch(
            [self.queries[run_starts], *lists], ["query_id", "ids", "scores"]
        )


TileSearch = Callable[[Vectors, Vectors], Iterable[Hits]]


def hit_list_schema(score_type: str) -> str:
    return f"query_id long, ids array<long>, scores array<{score_type}>"


def filter_finite_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    """Return `id` and `vector` for rows with a non-null id and only finite vector components."""
    vectors = df.select(
        F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector")
    )
    return vectors.where(F.col("id").isNotNull() & F.forall("vector", is_finite))


def deduplicate_by_id(vectors: DataFrame) -> DataFrame:
    """Deduplicate by id, keeping the lexicographically greatest vector."""
    return vectors.groupBy("id").agg(F.max("vector").alias("vector"))


def union_candidates_and_queries(
    candidates: DataFrame, queries: DataFrame
) -> DataFrame:
    """Union candidates and queries, adding an `is_query` flag."""
    flagged_queries = queries.withColumn("is_query", F.lit(True))
    return candidates.withColumn("is_query", F.lit(False)).unionByName(flagged_queries)


def search_tiles(df: DataFrame, search: TileSearch, score_type: str) -> DataFrame:
    """Run `search(queries, candidates)` on each bounded-size `tile` and return the hit lists."""

    def search_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        tiles, is_query = columns_to_numpy(batch, "tile", "is_query")
        vectors, hits = Vectors.of(batch), []
        for start, end in pairwise([*np.flatnonzero(changes(tiles)), len(tiles)]):
            tile = vectors.take(slice(start, end))
            query_mask = is_query[start:end]
            if query_mask.any() and not query_mask.all():
                hits += search(tile.take(query_mask), tile.take(~query_mask))
        return Hits.concatenate(hits, vectors.matrix.dtype).to_lists()

    df = df.select("tile", "is_query", "id", "vector")
    return map_groups(df, "tile", "vector", search_batch, hit_list_schema(score_type))


def merge_hits(hit_lists: DataFrame, k: int, id_column: str) -> DataFrame:
    """Merge hit lists into the top `k` per query, as `query_id`, `rank`, `id_column` and `score`.

    Lists are merged one batch at a time, so memory use does not grow with the lists per query.
    """

    def to_ranked_batch(hits: Hits) -> pa.RecordBatch:
        columns = [hits.queries, hits.ranks().astype(np.int32), hits.ids, hits.scores]
        return pa.record_batch(columns, ["query_id", "rank", "id", "score"])

    def merge_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending_hits: list[Hits] = []
        for batch in batches:
            ids = Ragged.of_lists(batch["ids"])
            scores = Ragged.of_lists(batch["scores"]).values
            batch_hits = Hits(
                batch["query_id"].to_numpy()[ids.rows], ids.values, scores
            )
            top_hits = Hits.concatenate([*pending_hits, batch_hits], scores.dtype).best(
                k
            )
            is_last_query = top_hits.queries == top_hits.queries[-1]
            pending_hits = [top_hits.take(is_last_query)]
            yield to_ranked_batch(top_hits.take(~is_last_query))
        yield from map(to_ranked_batch, pending_hits)

    score_type = hit_lists.schema["scores"].dataType.elementType.simpleString()
    return (
        hit_lists.repartition("query_id")
        .sortWithinPartitions("query_id")
        .mapInArrow(
            merge_partition, f"query_id long, rank int, id long, score {score_type}"
        )
        .withColumnRenamed("id", id_column)
    )
